"""Change data capture (CDC) merges and status history for support tickets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.operators.merge import MergedTable
from tallywing.operators.sequences import collapse_runs
from tallywing.sources.datasets import TICKET_COLUMNS
from tallywing.sources.warehouse import Warehouse

TABLE = "ticket_versions"
# Snapshot rows have a null change_id, so they sort before any change with the same timestamp.
_VERSION_ORDER = ["updated_at", "change_id"]


def _snapshot_versions(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        *TICKET_COLUMNS,
        F.lit(None).cast("long").alias("change_id"),
        F.lit(False).alias("is_deleted"),
    )


def _change_versions(changes: DataFrame) -> DataFrame:
    return changes.select(
        *TICKET_COLUMNS,
        "change_id",
        (F.col("change_kind") == "delete").alias("is_deleted"),
    )


def _versions(warehouse: Warehouse) -> MergedTable:
    return MergedTable(warehouse, TABLE, ["id"], _VERSION_ORDER)


def store_snapshot(warehouse: Warehouse, tickets: DataFrame) -> None:
    """Initialize the ticket table from a snapshot if the table does not exist."""
    if not warehouse.exists(TABLE):
        warehouse.replace(TABLE, _snapshot_versions(tickets))


def merge_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Merge a batch of inserts, updates and deletes, keeping the latest version of each ticket.

    Deleted tickets are retained as tombstones with their deletion time, so batches can be replayed or arrive out
    of order without an older change restoring a deleted ticket.
    """
    _versions(warehouse).merge(_change_versions(changes))


def read_current_tickets(warehouse: Warehouse) -> DataFrame:
    """Read the latest version of each ticket, excluding deleted tickets."""
    return (
        _versions(warehouse).read().filter(~F.col("is_deleted")).select(*TICKET_COLUMNS)
    )


def build_status_history(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ticket's status and deletion flag, with one row per validity interval."""
    state_columns = ["status", "is_deleted"]
    change_rows = _change_versions(changes).withColumn(
        "status", F.when(~F.col("is_deleted"), F.col("status"))
    )
    columns = ["id", *_VERSION_ORDER, *state_columns]
    versions = (
        _snapshot_versions(tickets)
        .select(*columns)
        .union(change_rows.select(*columns).distinct())
    )
    return collapse_runs(versions, ["id"], _VERSION_ORDER, state_columns).select(
        "id",
        F.col("run_no").alias("period_no"),
        *state_columns,
        F.col("first.updated_at").alias("valid_from"),
        F.col("next.updated_at").alias("valid_to"),
    )
