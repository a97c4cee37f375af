"""Fast summaries of the main model that shuffle a small aggregation state per group instead of raw rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywing.operators.quantiles import cumulative_counts, percentile
from tallywing.plans.reports import obs_year

# 2 ** 14 entries per sketch gives a standard error of 0.8%.
_SKETCH_LG_NOM_ENTRIES = 14


def _estimate_distinct(column: str) -> Column:
    # A theta sketch retains the smallest hashes, so duplicates and row order don't affect the estimate.
    # Hash the values first because the sketch ignores empty strings.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.theta_sketch_estimate(F.theta_sketch_agg(hashed, _SKETCH_LG_NOM_ENTRIES))


def approximate_yearly_counts(observations: DataFrame) -> DataFrame:
    """Compute approximate distinct counts of checklists and observations per year, plus the exact total bird count."""
    return observations.groupBy(obs_year()).agg(
        _estimate_distinct("checklist_id").alias("n_checklists"),
        _estimate_distinct("observation_id").alias("n_observations"),
        F.sum("species_count").alias("total_species"),
    )


def monthly_site_sketches(observations: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch (at most 16 kB) of the distinct sites per species and month."""
    return (
        observations.filter(F.col("obs_date").isNotNull())
        .groupBy("species_code", F.trunc("obs_date", "month").alias("month"))
        .agg(
            F.hll_sketch_agg(F.xxhash64("loc_id"), _SKETCH_LG_NOM_ENTRIES).alias(
                "sites"
            ),
            F.count("*").alias("num_rows"),
        )
    )


def estimate_site_reach(sketches: DataFrame) -> DataFrame:
    """Merge the output of `monthly_site_sketches` to estimate distinct sites per species by month, year and all time."""
    periods = F.array(
        F.format_string("%04d-%02d", F.year("month"), F.month("month")),
        F.format_string("%04d", F.year("month")),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("species_code", "period")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sites")).alias("n_sites"),
            F.sum("num_rows").alias("num_rows"),
        )
    )


def compute_flock_size_quantiles(observations: DataFrame) -> DataFrame:
    """Compute the min, max, p50, p90 and p99 flock size per species.

    Counts have low cardinality, so an exact histogram is smaller than a quantile sketch.
    """
    quantiles = (
        percentile("species_count", percent).alias(f"p{percent}")
        for percent in (50, 90, 99)
    )
    return (
        cumulative_counts(observations, ["species_code"], "species_count")
        .groupBy("species_code")
        .agg(
            F.sum("weight").alias("num_rows"),
            F.min("species_count").alias("min_count"),
            F.max("species_count").alias("max_count"),
            *quantiles,
        )
    )
