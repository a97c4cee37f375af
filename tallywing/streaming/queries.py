"""Streaming queries over a data directory. Each replays a full source table and returns the stored result.

When rerun with the same `warehouse`, a job resumes from its checkpoint and processes any new source files.
Without a `warehouse`, it starts with empty state in the shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tallywing.sources.datasets import read_table, read_tables
from tallywing.sources.warehouse import Warehouse
from tallywing.streaming import jobs
from tallywing.streaming.ingest import ingest_archives
from tallywing.streaming.replay import replay_table


def _prepare_replay(
    spark: SparkSession, data_dir: str, table_name: str, warehouse: Warehouse | None
) -> tuple[DataFrame, Warehouse]:
    warehouse = warehouse or Warehouse.scratch(spark, "stream")
    return replay_table(warehouse, data_dir, table_name), warehouse


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest checklist archives as they arrive and return a per-archive load summary."""
    return ingest_archives(
        *_prepare_replay(spark, data_dir, "zip_archives", warehouse)
    ).catch_up()


def stream_all_birds(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Enrich observations as they arrive."""
    birds, warehouse = _prepare_replay(spark, data_dir, "birds", warehouse)
    return jobs.enrich_observations(
        birds, *read_tables(spark, data_dir, "sites", "species"), warehouse
    ).catch_up()


def stream_count_birds(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update the yearly checklist, observation and individual counts."""
    birds, warehouse = _prepare_replay(spark, data_dir, "birds", warehouse)
    return jobs.count_observations(
        birds, *read_tables(spark, data_dir, "sites", "species"), warehouse
    ).catch_up()


def stream_first_sightings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update the first and latest sighting per site and species."""
    return jobs.track_first_sightings(
        *_prepare_replay(spark, data_dir, "birds", warehouse)
    ).catch_up()


def stream_daily_tickets(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update ticket counts per day and channel."""
    return jobs.count_tickets(
        *_prepare_replay(spark, data_dir, "tickets", warehouse)
    ).catch_up()


def stream_ticket_backlog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update ticket counts per channel and status from the change feed."""
    changes, warehouse = _prepare_replay(spark, data_dir, "ticket_changes", warehouse)
    return jobs.track_backlog(
        read_table(spark, data_dir, "tickets"), changes, warehouse
    ).catch_up()


def stream_hashtag_windows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count hashtags over sliding one-day windows."""
    return jobs.count_hashtags(
        *_prepare_replay(spark, data_dir, "posts", warehouse)
    ).catch_up()
