"""Streaming ingestion of checklist archives."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.functions.csv_fields import field_columns
from tallywing.functions.csv_types import cast_or_null
from tallywing.plans.deliveries import BIRDS, get_raw_folder
from tallywing.session import run_concurrently
from tallywing.sources.archives import (
    select_csv_files,
    extract_archives,
    rejected_archives,
)
from tallywing.sources.csv_reader import FILE_KEY, is_kind, read_records
from tallywing.sources.scratch import materialize
from tallywing.sources.warehouse import Warehouse
from tallywing.streaming.sinks import BatchTable, StreamJob

_LOADED_ARCHIVES_TABLE = "loaded_archives"


def _parse_records(entries: DataFrame) -> DataFrame:
    is_accepted = (F.col("num_columns") == len(BIRDS.columns)).alias("accepted")
    typed_columns = (
        cast_or_null(name, data_type) for name, data_type in BIRDS.columns.items()
    )
    records = read_records(select_csv_files(entries)).select(
        "*", *field_columns(BIRDS.columns)
    )
    return records.select(
        *FILE_KEY, "member", "kind", "raw_text", is_accepted, *typed_columns
    )


def _build_rejections(entries: DataFrame, records: DataFrame) -> DataFrame:
    reason = F.coalesce(
        F.when(is_kind("malformed"), "The record is not as wide as its header."),
        F.when(
            is_kind("header") & ~F.col("accepted"),
            "The file has another number of columns.",
        ),
    )
    csv_rejections = records.select(
        *FILE_KEY, "member", reason.alias("reason"), "raw_text"
    ).dropna(subset="reason")
    return csv_rejections.unionByName(
        rejected_archives(entries).drop("status"), allowMissingColumns=True
    )


def _summarize_archive_loads(entries: DataFrame, records: DataFrame) -> DataFrame:
    file_count = F.count_if(is_kind("header"))
    row_count = F.count_if(is_kind("record"))
    load_counts = (
        records.filter("accepted")
        .groupBy("archive_id")
        .agg(file_count.alias("files_loaded"), row_count.alias("rows_loaded"))
    )
    return (
        entries.select("archive_id", "status")
        .distinct()
        .join(load_counts, "archive_id", "left")
        .fillna(0)
    )


def _load_batch(warehouse: Warehouse, archives: DataFrame, batch_id: int) -> None:
    entries = materialize(
        extract_archives(archives, get_raw_folder(warehouse)), "archive-entries"
    )
    records = materialize(_parse_records(entries), "csv-records")
    outputs_by_table = {
        BIRDS.table: records.filter(F.col("accepted") & is_kind("record")).select(
            *BIRDS.columns
        ),
        "ingest_rejections": _build_rejections(entries, records),
        _LOADED_ARCHIVES_TABLE: _summarize_archive_loads(entries, records),
    }
    write_tasks = (
        partial(BatchTable(warehouse, name).add, df, batch_id)
        for name, df in outputs_by_table.items()
    )
    run_concurrently(archives.sparkSession, *write_tasks)


def ingest_archives(archives: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that appends checklist archive records to `birds`. Its result is a per-archive load summary.

    Rejected archives, files and records are written to `ingest_rejections` with the rejection reason.
    """
    checklists = archives.filter(BIRDS.is_source).select("archive_id", "content")
    return StreamJob(
        checklists,
        BatchTable(warehouse, _LOADED_ARCHIVES_TABLE),
        write_batch=partial(_load_batch, warehouse),
    )
