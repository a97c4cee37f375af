"""Clustering of sites by species composition."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywing.analytics.checklists import count_checklists_per_species
from tallywing.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from tallywing.sources.warehouse import Warehouse

_MAX_RESTARTS = 5


def _build_profile_vectors(
    shares: DataFrame, species_index: DataFrame, num_species: int
) -> DataFrame:
    """Convert each site's shares to a dense feature vector with one element per species."""

    def pad_with_leading_zeros(entry: Column, i: Column) -> Column:
        prev_index = F.coalesce(F.get("entries", i - 1)["place"], F.lit(-1))
        return F.array_append(
            F.array_repeat(F.lit(0.0), entry["place"] - prev_index - 1), entry["share"]
        )

    trailing_zeros = F.array_repeat(
        F.lit(0.0), num_species - 1 - F.element_at("entries", -1)["place"]
    )
    profile = F.concat(
        F.flatten(F.transform("entries", pad_with_leading_zeros)), trailing_zeros
    )
    return (
        shares.join(species_index, "species_code")
        .repartition(shares.sparkSession.sparkContext.defaultParallelism, "loc_id")
        .groupBy("loc_id")
        .agg(F.sort_array(F.collect_list(F.struct("place", "share"))).alias("entries"))
        .sortWithinPartitions("loc_id")
        .select("loc_id", array_to_vector(profile).alias("features"))
    )


def _assign_clusters(vectors: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Assign each site a `cluster` with k-means, retrying with a new seed if any cluster is empty."""
    vectors.persist()
    try:
        for attempt in range(_MAX_RESTARTS):
            kmeans = KMeans(
                k=num_clusters,
                seed=seed + attempt,
                maxIter=15,
                tol=0.01,
                predictionCol="cluster",
            )
            model = kmeans.fit(vectors)
            clusters = model.transform(vectors).select("loc_id", "cluster")
            clusters, metrics = materialize_with_metrics(
                clusters, "site-clusters", used=F.size(F.collect_set("cluster"))
            )
            if metrics["used"] == len(model.clusterCenters()):
                break
        return clusters
    finally:
        vectors.unpersist()


def cluster_sites(
    observations: DataFrame, warehouse: Warehouse, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster sites by their profile: for every species, the share of the site's checklists that report it.

    Returns each site's `n_checklists`, `cluster` and Euclidean `distance` from the cluster centroid. The centroids
    are written to `community_profiles`, with one row per cluster and species that occurs in it.
    """
    share = F.col("share")
    mean_share = F.col("mean_share")
    counts = count_checklists_per_species(observations, ["loc_id"]).filter(
        F.col("species_code").isNotNull()
    )
    shares = materialize(
        counts.withColumn("share", F.col("n_reporting") / F.col("n_checklists")),
        "site-shares",
    )
    codes = shares.select(
        F.posexplode(F.sort_array(F.collect_set("species_code"))).alias(
            "place", "species_code"
        )
    )
    species_index, num_species = materialize_with_count(codes, "numbered-species")
    if num_species:
        clusters = _assign_clusters(
            _build_profile_vectors(shares, species_index, num_species),
            num_clusters,
            seed,
        )
    else:
        clusters = shares.select("loc_id", F.lit(0).alias("cluster"))

    members = shares.join(clusters, "loc_id")
    centroids = (
        members.groupBy("cluster", "species_code")
        .agg(F.sum(share).alias("share"))
        .join(clusters.groupBy("cluster").count(), "cluster")
        .select("cluster", "species_code", (share / F.col("count")).alias("mean_share"))
    )
    warehouse.replace("community_profiles", centroids)

    # Start from the centroid's squared norm (the squared distance of an all-zero profile), then adjust for each
    # species that the site reports.
    sq_norm = F.sum(mean_share * mean_share).over(Window.partitionBy("cluster"))
    sq_distance = F.max("length") + F.sum(share * (share - 2 * mean_share))
    return (
        members.join(
            warehouse.read("community_profiles").withColumn("length", sq_norm),
            ["cluster", "species_code"],
        )
        .groupBy("loc_id", "n_checklists", "cluster")
        .agg(F.sqrt(F.greatest(sq_distance, F.lit(0.0))).alias("distance"))
    )
