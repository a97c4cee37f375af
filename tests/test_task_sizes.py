"""Tests that jobs sorting or grouping all observations size partitions by row count, despite low session parallelism."""

import pytest
from pyspark.sql import functions as F

from tallywing import session
from tallywing.incremental import observations
from tallywing.quality import duplicates, screening
from tallywing.sources.scratch import materialize
from tests.helpers import table

ROWS, TASKS = 12_000, 12
LOW_PARALLELISM_CONF = {
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


@pytest.fixture(scope="module")
def birds(spark):
    """Return observations where each checklist has two rows with conflicting counts for the same species."""
    defaults = {
        name: F.lit(value)
        for name, value in table(spark, "birds", {}).first().asDict().items()
    }
    overrides = {
        "sub_id": F.col("id") % (ROWS // 2),
        "obs_id": F.col("id"),
        "how_many": F.col("id"),
    }
    df = spark.range(0, ROWS, 1, TASKS).withColumns(
        defaults | {k: col.cast("string") for k, col in overrides.items()}
    )
    return materialize(df.drop("id"), "birds")


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(session, "_ROWS_PER_TASK", ROWS // TASKS)
    monkeypatch.setitem(
        session._PARTITION_SIZES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "1k",
    )
    with session.overridden(spark, LOW_PARALLELISM_CONF):
        yield


def max_rows_per_task(stored_df):
    """Return the largest row count per task, measured per file since each task writes its own file."""
    return stored_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]


def test_conflicts_are_grouped_in_small_tasks(birds):
    conflicts = duplicates.checklist_conflicts(birds)
    assert conflicts.filter("num_rows = 2 AND num_disputed = 1").count() == ROWS // 2
    assert max_rows_per_task(conflicts) <= ROWS // TASKS


def test_observations_are_deduplicated_in_small_tasks(birds, warehouse):
    deduped = duplicates.deduplicate(birds, warehouse)
    assert deduped.count() == ROWS and max_rows_per_task(deduped) <= 2 * ROWS // TASKS


def test_year_partitions_are_written_and_rebuilt_in_small_tasks(
    spark, birds, warehouse
):
    lookups = table(spark, "sites", {}), table(spark, "species", {})
    observations.write_partitioned_by_year(warehouse, birds, *lookups)
    initial_df = warehouse.read("all_birds")
    observations.rebuild_year(warehouse, 2020, birds, *lookups)
    for stored_df in (initial_df, warehouse.read("all_birds")):
        assert (
            stored_df.count() == ROWS
            and max_rows_per_task(stored_df) <= 2 * ROWS // TASKS
        )


def test_observations_are_screened_in_small_tasks(spark, birds, warehouse, monkeypatch):
    def materialize_spy(*args):
        flagged.append(materialize(*args))
        return flagged[-1]

    flagged = []
    monkeypatch.setattr(screening, "materialize", materialize_spy)
    screening.screen_observations(
        birds, table(spark, "sites", {}), table(spark, "species", {}), warehouse
    )
    assert (
        warehouse.read("birds_clean").count() == ROWS
        and max_rows_per_task(flagged[0]) <= 2 * ROWS // TASKS
    )
