"""Load CSV files into a table, unioned by position or by name, with an inferred or declared schema."""

import logging
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallywing.functions.csv_fields import Dialect, field_columns, field_value
from tallywing.functions.csv_types import (
    aggregate_type_masks,
    narrowest_types,
    cast_or_null,
    cast_or_fail,
    spark_type,
)
from tallywing.functions.names import quoted
from tallywing.functions.text import lower_case
from tallywing.operators.joins import null_safe_join
from tallywing.plans.tables import load_table
from tallywing.session import run_concurrently
from tallywing.sources.csv_reader import (
    FILE_KEY,
    RECORD_ORDER,
    is_kind,
    malformed_records,
    read_records,
)
from tallywing.sources.csv_schema import (
    first_records,
    read_header_names,
    resolve_column_names,
    read_headers,
)
from tallywing.sources.datasets import column_types
from tallywing.sources.scratch import materialize
from tallywing.sources.warehouse import Warehouse

MAX_COLUMNS = 5000

_log = logging.getLogger(__name__)


def _stage_text(
    files: DataFrame, field_names: Sequence[str], dialect: Dialect
) -> DataFrame:
    """Parse the files once into a columnar staging table used for both type inference and casting."""
    is_accepted = (F.col("num_columns") == len(field_names)).alias("accepted")
    records = read_records(files, dialect=dialect).select(
        *FILE_KEY,
        *RECORD_ORDER,
        "member",
        "kind",
        "raw_text",
        is_accepted,
        F.when(
            is_kind("header"),
            F.struct("member", "path", F.col("fields").alias("header"), is_accepted),
        ).alias("file"),
        *field_columns(field_names),
    )
    return materialize(records, "csv-text")


def _describe_files(
    staged: DataFrame, field_names: Sequence[str], sample_size: int | None
) -> DataFrame:
    """Return one row per file with its header, record counts and `masks`, the bitmasks of valid types per field."""
    inference_filter = "kind = 'record' AND accepted"
    if sample_size is not None:
        position = f"struct({', '.join(RECORD_ORDER)})"
        sample_ends = (
            first_records(staged, sample_size)
            .groupBy(*FILE_KEY)
            .agg(F.expr(f"max({position}) AS sample_end"))
        )
        staged = null_safe_join(staged, sample_ends, FILE_KEY, "left")
        inference_filter = f"{inference_filter} AND {position} <= sample_end"
    # Group by the header (set on only one row per file) so the first aggregation uses only fixed-width numbers.
    count_exprs = [
        "count_if(kind = 'record') AS num_records",
        "count_if(kind = 'malformed') AS num_malformed",
    ]
    partial_stats = staged.groupBy(*FILE_KEY, "file").agg(
        *map(F.expr, count_exprs),
        aggregate_type_masks(field_names, inference_filter).alias("masks"),
    )
    stat_cols = ["num_records", "num_malformed", "masks"]
    file_stats = partial_stats.groupBy(*FILE_KEY).agg(
        *(F.expr(f"max({name}) AS {name}") for name in ("file", *stat_cols))
    )
    return file_stats.select(*FILE_KEY, "file.*", *stat_cols)


def load_csv(
    warehouse: Warehouse,
    table: str,
    files: DataFrame,
    columns: Sequence[str] | None = None,
    sample_size: int | None = None,
    description: str = "",
    dialect: Dialect = Dialect(),
    code_cols: Collection[str] = (),
) -> DataFrame:
    """Overwrite `table` with the well-formed records in `files`, and return those records as strings.

    Files are unioned by position and named by `columns`, which defaults to the first file's header. Files with a
    different column count are rejected. Types are inferred from all records of each file and then widened across
    files, so a single late `NA` makes the column a string without dropping rows. With `sample_size`, inference uses
    only the first records of each file, and a later incompatible value fails the load. A failed load leaves the
    existing table unchanged. Columns in `code_cols` (lowercase names) remain strings unless the inferred type
    preserves every value's formatting.

    `<table>_files` lists each source file with its path, header, types, counts and whether it was accepted.
    `<table>_malformed` holds the quarantined records.
    """
    columns = list(columns or read_header_names(files, dialect))
    if not columns:
        raise ValueError(
            f"No file of table {table} has a header to take column names from."
        )
    field_names = [f"field_{index}" for index in range(len(columns))]
    staged = _stage_text(files, field_names, dialect)

    observation = Observation()
    masks = ", ".join(f"bit_and(masks[{index}])" for index in range(len(field_names)))
    metric_exprs = [
        narrowest_types(f"array({masks})").alias("types"),
        F.count_if("accepted").alias("num_files"),
        F.count_if(~F.col("accepted")).alias("num_rejected"),
        F.sum("num_malformed").alias("num_malformed"),
    ]
    file_stats = _describe_files(staged, field_names, sample_size).observe(
        observation, *metric_exprs
    )
    file_stats = file_stats.withColumn("types", narrowest_types("masks")).drop("masks")
    run_concurrently(
        warehouse.spark,
        partial(warehouse.replace, f"{table}_files", file_stats),
        partial(warehouse.replace, f"{table}_malformed", malformed_records(staged)),
    )
    metrics = observation.get
    if metrics["num_rejected"] or metrics["num_malformed"]:
        _log.warning(
            "Table %s leaves out %d files and %d records.",
            table,
            metrics["num_rejected"],
            metrics["num_malformed"],
        )

    records = (
        staged.filter(is_kind("record") & F.col("accepted"))
        .select(*field_names)
        .toDF(*columns)
    )
    dtypes = [
        (
            "string"
            if column.lower() in code_cols and dtype not in ("bigint", "date")
            else dtype
        )
        for column, dtype in zip(columns, metrics["types"])
    ]
    typed_cols = [
        (
            F.col(quoted(column)).cast(spark_type(dtype))
            if sample_size is None
            else cast_or_fail(column, dtype)
        )
        for column, dtype in zip(columns, dtypes)
    ]
    load_table(
        warehouse,
        table,
        records.select(*typed_cols),
        f"{table}_files",
        description,
        metrics["num_files"],
    )
    return records


def _quarantine_malformed(
    warehouse: Warehouse, table: str, records: DataFrame, values: Sequence[Column]
) -> DataFrame:
    """Parse `records` once, write malformed ones to `<table>_malformed`, and return `values` for the valid ones."""
    row = F.when(is_kind("record"), F.struct(*values)).alias("row")
    records = materialize(
        records.select(*FILE_KEY, *RECORD_ORDER, "member", "kind", "raw_text", row),
        "csv-text",
    )
    warehouse.replace(f"{table}_malformed", malformed_records(records))
    if num_malformed := warehouse.notes(f"{table}_malformed")["num_rows"]:
        _log.warning("Table %s leaves out %d records.", table, num_malformed)
    return records.filter(is_kind("record")).select("row.*")


def _load_with_file_count(
    warehouse: Warehouse, table: str, df: DataFrame, description: str
) -> None:
    load_table(
        warehouse,
        table,
        df,
        f"{table}_files",
        description,
        warehouse.notes(f"{table}_files")["num_rows"],
    )


def load_csv_by_name(
    warehouse: Warehouse,
    table: str,
    files: DataFrame,
    expected_types: Mapping[str, str],
    description: str = "",
    dialect: Dialect = Dialect(),
) -> None:
    """Overwrite `table` with the well-formed records in `files`, unioned by name (see `resolve_column_names`).

    Columns in `expected_types` come first and are cast to those types; invalid values become null. Extra columns from
    any file follow as strings. `<table>_files` lists each file, with its missing expected columns in `lacking`.
    """
    expected_names = F.lit(list(expected_types)).cast("array<string>")
    missing_names = F.array_except(
        expected_names, F.transform("header", lambda field: lower_case(field))
    )
    header_cols = {
        "names": resolve_column_names(F.col("header"), expected_types),
        "lacking": missing_names,
    }
    warehouse.replace(
        f"{table}_files", read_headers(files, dialect).withColumns(header_cols)
    )
    file_headers = warehouse.read(f"{table}_files")
    extra_names = (
        file_headers.select(F.explode(F.array_except("names", expected_names)))
        .distinct()
        .limit(MAX_COLUMNS)
        .collect()
    )
    columns = [*expected_types, *sorted(column for (column,) in extra_names)]
    if len(columns) >= MAX_COLUMNS:
        raise ValueError(
            f"The files of table {table} have {MAX_COLUMNS} names or more; do they all have a header?"
        )

    field_indexes = F.transform(
        F.lit(columns), lambda column: F.array_position("names", column).cast("int") - 1
    )
    records = read_records(
        file_headers.select(*files.columns, field_indexes.alias("places")),
        dialect=dialect,
    )
    values = [
        field_value(f"get(fields, places[{index}])").alias(column)
        for index, column in enumerate(columns)
    ]
    raw_df = _quarantine_malformed(warehouse, table, records, values)
    _load_with_file_count(
        warehouse,
        table,
        raw_df.select(
            *(cast_or_null(c, expected_types.get(c, "string")) for c in columns)
        ),
        description,
    )


def load_declared_csv(
    warehouse: Warehouse,
    table: str,
    files: DataFrame,
    schema: str,
    description: str = "",
    dialect: Dialect = Dialect(),
    quarantine: bool = False,
) -> None:
    """Overwrite `table` with the records in `files` in a single pass, failing on any `schema` mismatch.

    With `quarantine`, records with the wrong field count go to `<table>_malformed` instead, which costs a second pass.
    """
    types = column_types(schema)
    warehouse.replace(f"{table}_files", files)
    records = read_records(files, dialect=dialect, width=len(types)).filter(
        F.col("record_no") > 0
    )
    is_fatal = (is_kind("malformed") & F.lit(not quarantine)) | (
        F.col("num_columns") != len(types)
    )
    error = F.raise_error(
        F.concat(
            F.lit(f"Table {table} has {len(types)} columns, unlike a record of "),
            "path",
        )
    )
    records = records.withColumn(
        "fields", F.when(is_fatal, error).otherwise(F.col("fields"))
    )
    if quarantine:
        raw_df = _quarantine_malformed(warehouse, table, records, field_columns(types))
    else:
        raw_df = records.select(*field_columns(types))
    _load_with_file_count(
        warehouse,
        table,
        raw_df.select(*(cast_or_fail(*column) for column in types.items())),
        description,
    )
