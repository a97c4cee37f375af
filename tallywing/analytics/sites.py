"""Site analytics: spatial distribution, cohort retention and corroboration of sightings by nearby sites."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywing.functions.dates import calendar_year, try_make_date
from tallywing.functions.geo import has_valid_coordinates, to_cartesian
from tallywing.operators.joins import null_safe_join
from tallywing.operators.spatial import (
    single_linkage_clusters,
    count_within,
    nearest_neighbours,
)
from tallywing.plans.models import IS_ACCEPTED_EXPR
from tallywing.session import tasks_sized_for
from tallywing.sources.datasets import SITE_KEY
from tallywing.sources.scratch import materialize

_STRETCH_DAYS = 32


def compute_site_retention(birds: DataFrame) -> DataFrame:
    """Compute site retention per season, with cohorts defined by each site's first season."""
    active_sites = birds.select(*SITE_KEY).dropna().distinct()
    cohorts = active_sites.groupBy("loc_id").agg(
        F.min("proj_period_id").alias("first_period")
    )
    return (
        null_safe_join(active_sites, cohorts, ["loc_id"])
        .groupBy("first_period", "proj_period_id")
        .agg(F.count("*").alias("n_sites"))
        .withColumn(
            "cohort_size", F.max("n_sites").over(Window.partitionBy("first_period"))
        )
        .withColumn("retention", F.col("n_sites") / F.col("cohort_size"))
    )


def compute_grid_density(
    observations: DataFrame, cells_per_degree: int = 2
) -> DataFrame:
    """Aggregate survey effort, species richness and total count per year and latitude/longitude grid cell."""
    return (
        observations.filter(F.col("obs_date").isNotNull() & has_valid_coordinates())
        .groupBy(
            calendar_year("obs_date").alias("year"),
            F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_lat"),
            F.floor(F.col("longitude") * cells_per_degree)
            .cast("int")
            .alias("cell_lon"),
        )
        .agg(
            F.count_distinct("loc_id").alias("n_sites"),
            F.count_distinct("checklist_id").alias("n_checklists"),
            F.count_distinct("species_code").alias("n_species"),
            F.sum("species_count").alias("total_count"),
        )
    )


def site_points(birds: DataFrame) -> DataFrame:
    """Materialize each site's id (`name`) and Cartesian position (`place`).

    Uses the site's most frequent valid coordinates, since individual rows may contain typos.
    """
    coord_counts = (
        birds.filter(F.col("loc_id").isNotNull() & has_valid_coordinates())
        .groupBy("loc_id", "latitude", "longitude")
        .count()
    )
    modal_coords = coord_counts.groupBy("loc_id").agg(
        F.min(F.struct(-F.col("count"), "latitude", "longitude")).alias("usual")
    )
    position = to_cartesian("usual.latitude", "usual.longitude")
    return materialize(
        modal_coords.select(F.col("loc_id").alias("name"), position.alias("place")),
        "site-points",
    )


def find_nearest_sites(
    birds: DataFrame, count: int = 5, radius_m: int = 50_000
) -> DataFrame:
    """Find each site's `count` nearest neighbours within `radius_m`."""
    neighbours = nearest_neighbours(site_points(birds), count, radius_m)
    return neighbours.toDF("loc_id", "neighbour_rank", "neighbour_id", "distance_m")


def site_clusters(birds: DataFrame, threshold_m: int = 500) -> DataFrame:
    """Cluster sites using single linkage within `threshold_m`, since nearby sites may count the same birds."""
    return single_linkage_clusters(site_points(birds), threshold_m).withColumnRenamed(
        "name", "loc_id"
    )


def _day_bucket(day: Column) -> Column:
    return F.floor(day / _STRETCH_DAYS)


def _build_sighting_bitmaps(accepted: DataFrame, days: int) -> DataFrame:
    """Aggregate sightings to one row per site, species and date bucket (`stretch`).

    `witnessed` is a bitmap with one bit per day in the bucket, set if a sighting falls within `days` of that day.
    Each site therefore counts once per day, and the row count is independent of the number of rejected sightings.
    """
    day = F.unix_date("obs_date")
    bucket_start = F.col("stretch") * _STRETCH_DAYS
    first_bit = F.greatest(day - days - bucket_start, F.lit(0))
    last_bit = F.least(day + days - bucket_start, F.lit(_STRETCH_DAYS - 1))
    return (
        accepted.withColumn(
            "stretch",
            F.explode(F.sequence(_day_bucket(day - days), _day_bucket(day + days))),
        )
        .withColumns({"first": first_bit.cast("int"), "last": last_bit.cast("int")})
        .groupBy("name", "species_code", "stretch")
        .agg(
            F.expr("bit_or(shiftleft(2L, last) - shiftleft(1L, first))").alias(
                "witnessed"
            )
        )
    )


def corroborate_rejections(
    birds: DataFrame, radius_m: int = 50_000, days: int = 7
) -> DataFrame:
    """For each rejected sighting, count other nearby sites with an accepted sighting of the species within `days`."""
    keys = ["species_code", "obs_date"]
    day = F.unix_date("obs_date")
    is_corroborated = F.bit_get("witnessed", F.pmod(day, _STRETCH_DAYS)) == 1

    def select_sightings(predicate: Column) -> DataFrame:
        df = birds.filter(predicate).select(
            F.col("loc_id").alias("name"),
            "species_code",
            try_make_date().alias("obs_date"),
        )
        return df.dropna()

    with tasks_sized_for(birds):
        points = site_points(birds)
        rejected = (
            select_sightings(~F.expr(IS_ACCEPTED_EXPR)).distinct().join(points, "name")
        )
        rejected = materialize(
            rejected.withColumn("stretch", _day_bucket(day)), "rejected-sightings"
        )
        bitmaps = _build_sighting_bitmaps(
            select_sightings(F.expr(IS_ACCEPTED_EXPR)), days
        ).join(points, "name")
        counts = count_within(
            rejected, bitmaps, [*keys, "stretch"], radius_m, applies=is_corroborated
        )
        counts = materialize(counts, "witness-counts")
    return counts.select(
        F.col("name").alias("loc_id"),
        *keys,
        F.col("num_points").alias("n_witnesses"),
        "nearest_m",
    )
