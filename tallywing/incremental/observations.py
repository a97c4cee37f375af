"""Apply corrections and late-arriving records to the stored observations, the main model and the yearly totals."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.functions.dates import calendar_year
from tallywing.operators.joins import null_safe_join
from tallywing.operators.merge import MergedTable, latest_per_key
from tallywing.plans.models import all_birds
from tallywing.session import run_concurrently, tasks_sized_for
from tallywing.sources.datasets import OBSERVATION_COLUMNS
from tallywing.sources.warehouse import Warehouse

UPDATE_ORDER = ["edited_at", "update_id"]


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each observation, dropping updates with a null obs_id."""
    return latest_per_key(
        updates.filter(F.col("obs_id").isNotNull()), ["obs_id"], UPDATE_ORDER
    )


def apply_updates(birds: DataFrame, updates: DataFrame) -> DataFrame:
    """Return `birds` with the latest update per obs_id upserted, replacing all existing rows for that key."""
    unchanged = null_safe_join(
        birds, updates.select("obs_id").dropna().distinct(), ["obs_id"], "left_anti"
    )
    return unchanged.select(*OBSERVATION_COLUMNS).union(
        get_latest_updates(updates).select(*OBSERVATION_COLUMNS)
    )


def upsert_birds(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Upsert updates into the `birds` table with the semantics of `apply_updates`, and return the merged table.

    Updates with a null obs_id are written to `rejected_updates`.
    """
    birds = MergedTable(warehouse, "birds", ["obs_id"])
    run_concurrently(
        warehouse.spark,
        partial(birds.merge, get_latest_updates(updates)),
        partial(
            warehouse.replace,
            "rejected_updates",
            updates.filter(F.col("obs_id").isNull()),
        ),
    )
    return birds.read()


def write_partitioned_by_year(
    warehouse: Warehouse, birds: DataFrame, sites: DataFrame, species: DataFrame
) -> None:
    """Write the main model to the `all_birds` table, partitioned by year with a separate partition for null dates."""
    with tasks_sized_for(birds):
        warehouse.replace_divided(
            "all_birds", all_birds(birds, sites, species), F.year("obs_date")
        )


def rebuild_year(
    warehouse: Warehouse,
    year: int,
    birds: DataFrame,
    sites: DataFrame,
    species: DataFrame,
) -> None:
    """Overwrite one year partition written by `write_partitioned_by_year`, leaving other partitions untouched."""
    # The first filter is pushed down to the scan; the second drops that year's rows with a missing month or day.
    observations = all_birds(
        birds.filter(F.col("year").try_cast("long") == year), sites, species
    )
    with tasks_sized_for(warehouse.read("all_birds")):
        warehouse.replace_division(
            "all_birds", observations.filter(F.col("obs_date").isNotNull()), year
        )


def summarize_years(observations: DataFrame) -> DataFrame:
    """Aggregate the main model into row counts and total bird counts by year, country and region."""
    grouped = observations.groupBy(
        calendar_year("obs_date").alias("year"), "country", "region"
    )
    return grouped.agg(
        F.count("*").alias("num_rows"), F.sum("species_count").alias("total_count")
    )
