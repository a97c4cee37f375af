"""Incremental and history jobs that run on a data directory. Tables are written to the shared scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tallywing.incremental import observations, sites, tickets
from tallywing.incremental.batches import split_into_batches
from tallywing.incremental.totals import YearlyTotals
from tallywing.sources.datasets import read_table, read_tables
from tallywing.sources.warehouse import Warehouse


def tickets_incremental_merge(
    spark: SparkSession, data_dir: str, max_batches: int = 3
) -> DataFrame:
    """Load the ticket snapshot, merge its change feed in batches, and return the non-deleted tickets."""
    warehouse = Warehouse.scratch(spark, "tickets")
    tickets.store_snapshot(warehouse, read_table(spark, data_dir, "tickets"))
    for batch in split_into_batches(
        read_table(spark, data_dir, "ticket_changes"), "change_id", max_batches
    ):
        tickets.merge_changes(warehouse, batch)
    return tickets.read_current_tickets(warehouse)


def birds_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the observations, then upsert corrections and late-arriving records."""
    warehouse = Warehouse.scratch(spark, "birds")
    warehouse.replace("birds", read_table(spark, data_dir, "birds"))
    return observations.upsert_birds(
        warehouse, read_table(spark, data_dir, "bird_updates")
    )


def top_birds_incremental(
    spark: SparkSession, data_dir: str, max_batches: int = 3
) -> DataFrame:
    """Materialize the yearly totals, then update them incrementally for each batch of corrections."""
    sources = read_tables(spark, data_dir, "birds", "sites", "species")
    totals = YearlyTotals(Warehouse.scratch(spark, "totals"), *sources)
    totals.start()
    for batch in split_into_batches(
        read_table(spark, data_dir, "bird_updates"), "update_id", max_batches
    ):
        totals.apply(batch)
    return totals.read()


def all_birds_year_backfill(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Write the main model partitioned by year, backfill one year with corrections, and summarize the table."""
    birds, updates, *lookups = read_tables(
        spark, data_dir, "birds", "bird_updates", "sites", "species"
    )
    warehouse = Warehouse.scratch(spark, "backfill")
    observations.write_partitioned_by_year(warehouse, birds, *lookups)
    observations.rebuild_year(
        warehouse, year, observations.apply_updates(birds, updates), *lookups
    )
    return observations.summarize_years(warehouse.read("all_birds"))


def site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history from the seasonal site descriptions."""
    return sites.build_site_history(read_table(spark, data_dir, "sites"))


def ticket_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the status history of each ticket."""
    warehouse = Warehouse.scratch(spark, "history")
    snapshot, changes = read_tables(spark, data_dir, "tickets", "ticket_changes")
    warehouse.replace(
        "ticket_status_history", tickets.build_status_history(snapshot, changes)
    )
    return warehouse.read("ticket_status_history")
