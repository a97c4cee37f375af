"""Select observations and checklists for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.operators.joins import null_safe_join
from tallywing.operators.quantiles import cumulative_counts, percentile
from tallywing.operators.sampling import stratified_sample
from tallywing.sources.scratch import materialize
from tallywing.sources.warehouse import Warehouse


def find_count_outliers(observations: DataFrame, percent: int = 99) -> DataFrame:
    """Find observations whose count exceeds the given exact percentile for their species."""
    thresholds = (
        cumulative_counts(observations, ["species_code"], "species_count")
        .groupBy("species_code")
        .agg(
            percentile("species_count", 50).alias("median_count"),
            percentile("species_count", percent).alias("count_limit"),
        )
    )
    # Materialize the thresholds so Spark knows their size and can broadcast them before shuffling the observations.
    thresholds = materialize(thresholds, "count-limits")
    counts = observations.select(
        "observation_id", "loc_id", "obs_date", "species_code", "species_count"
    )
    return null_safe_join(counts, thresholds, ["species_code"]).filter(
        F.col("species_count") > F.col("count_limit")
    )


def sample_checklists(
    birds: DataFrame, warehouse: Warehouse, one_in_n: int = 10, seed: int = 0
) -> DataFrame:
    """Return a reproducible checklist sample stratified by region, and write all its rows to `sampled_birds`."""
    checklists = (
        birds.filter(F.col("sub_id").isNotNull())
        .groupBy("sub_id", "subnational1_code")
        .count()
        .groupBy("sub_id")
        .agg(
            F.min("subnational1_code").alias("stratum"),
            F.sum("count").alias("num_rows"),
        )
    )
    warehouse.replace("checklist_strata", checklists)
    sample = stratified_sample(
        warehouse.read("checklist_strata"), "sub_id", "stratum", one_in_n, seed
    )
    warehouse.replace(
        "sampled_checklists",
        sample.select("sub_id", "stratum", "stratum_size", "num_rows"),
    )
    sampled_checklists = warehouse.read("sampled_checklists")
    warehouse.replace(
        "sampled_birds", birds.join(sampled_checklists, "sub_id", "left_semi")
    )
    return sampled_checklists
