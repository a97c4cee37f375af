"""Version history of the bird count sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.functions.ordering import nulls_last_key
from tallywing.operators.sequences import collapse_runs
from tallywing.sources.datasets import SITE_KEY

_TRACKED_COLUMNS = [
    "nearby_feeders",
    "population_atleast",
    "count_area_size_sq_m_atleast",
]


def build_site_history(sites: DataFrame) -> DataFrame:
    """Build an SCD Type 2 site history, deduplicating each site and season to the row that sorts first."""
    min_row = F.min(nulls_last_key(**{name: F.col(name) for name in _TRACKED_COLUMNS}))
    seasons = (
        sites.dropna(subset=SITE_KEY)
        .groupBy(*SITE_KEY)
        .agg(min_row.alias("kept"))
        .select(*SITE_KEY, "kept.*")
    )
    return collapse_runs(
        seasons, ["loc_id"], ["proj_period_id"], _TRACKED_COLUMNS
    ).select(
        "loc_id",
        F.col("first.proj_period_id").alias("first_period"),
        F.col("last.proj_period_id").alias("last_period"),
        F.col("num_rows").alias("num_periods"),
        *_TRACKED_COLUMNS,
        F.col("next").isNull().alias("is_current"),
    )
