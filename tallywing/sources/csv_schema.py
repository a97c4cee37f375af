"""Infer CSV schemas from `csv_reader.read_records` output and reconcile them across files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywing.functions.csv_fields import Dialect, field_value
from tallywing.functions.csv_types import infer_type_mask, narrowest_type
from tallywing.functions.text import lower_case
from tallywing.operators.joins import null_safe_join
from tallywing.operators.ranking import top_per_group
from tallywing.sources.csv_reader import FILE_KEY, RECORD_ORDER, is_kind, read_records
from tallywing.sources.scratch import materialize

_COLUMN_KEY = [*FILE_KEY, "column_index"]


def read_headers(files: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Add a `header` column with each file's header fields, without reading the data rows."""
    # The header is read regardless of the listed file size, so a size of zero reads only the header.
    headers = read_records(
        files.withColumns({"size": F.col("num_bytes"), "num_bytes": F.expr("0L")}),
        dialect=dialect,
    )
    header = F.coalesce("fields", F.array()).alias("header")
    return headers.withColumn("num_bytes", F.col("size")).select(*files.columns, header)


def resolve_column_names(header: Column, expected_names: Sequence[str]) -> Column:
    """Derive lowercase column names from a header, suffixing blank and duplicate names with their position.

    A missing expected name is assigned to the column at its position, unless that column already has an expected name.
    """
    actual = F.transform(header, lambda x: lower_case(x))
    expected = F.lit(list(expected_names)).cast("array<string>")

    def resolve_name(name: Column, index: Column) -> Column:
        expected_name = F.get(expected, index)
        return (
            F.when(
                ~F.array_contains(actual, expected_name)
                & ~F.array_contains(expected, name),
                expected_name,
            )
            .when(name == "", F.concat(F.lit("column_"), index + 1))
            .when(
                F.array_position(actual, name) <= index,
                F.concat_ws("_", name, index + 1),
            )
            .otherwise(name)
        )

    return F.transform(actual, resolve_name)


def read_header_names(files: DataFrame, dialect: Dialect = Dialect()) -> list[str]:
    """Return column names from the first non-empty header, suffixing blank and duplicate names with their position."""
    first_file = (
        read_headers(files, dialect)
        .filter(F.size("header") > 0)
        .orderBy(*FILE_KEY)
        .first()
    )
    names = []
    for position, name in enumerate(first_file.header if first_file else [], start=1):
        name = name if dialect.header else ""
        while not name or name.lower() in map(str.lower, names):
            name = f"{name or 'column'}_{position}"
        names.append(name)
    return names


def _count_type_masks(
    records: DataFrame, extra_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate each column's fields into one row for its `column_name` and one row per type `mask`."""
    fields = F.posexplode(F.when(~is_kind("malformed"), F.col("fields"))).alias(
        "offset", "field"
    )
    return (
        records.select("*", fields)
        .withColumns(
            {"column_index": F.col("offset") + 1, "value": field_value("field")}
        )
        .withColumn("column_name", F.when(is_kind("header"), F.col("value")))
        .withColumn("mask", F.when(is_kind("record"), infer_type_mask("value")))
        .groupBy(*_COLUMN_KEY, *extra_cols, "column_name", "mask")
        .agg(F.count("mask").alias("num_values"), *aggregates)
    )


def infer_column_types(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the header name and the narrowest type that fits all values, for each column of each file."""
    return (
        _count_type_masks(records, extra_cols)
        .groupBy(*_COLUMN_KEY, *extra_cols)
        .agg(
            F.max("column_name").alias("column_name"),
            F.bit_and("mask").alias("mask"),
            F.sum("num_values").alias("num_values"),
        )
        .withColumn("inferred_type", narrowest_type("mask"))
    )


def first_records(records: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` well-formed records of each file."""
    return top_per_group(
        records.filter(is_kind("record")), FILE_KEY, RECORD_ORDER, limit
    ).drop("rank")


def infer_types_from_sample(records: DataFrame, sample_size: int = 100) -> DataFrame:
    """Infer column types from each file's first `sample_size` records, and count type conflicts in the rest."""
    position = F.shiftleft("block", 32) + F.col("record_no")
    sample_ends = (
        first_records(records, sample_size)
        .groupBy(*FILE_KEY)
        .agg(F.max(position).alias("sample_end"))
    )
    sample_mask = F.bit_and(
        F.when(F.col("first_place") <= F.col("sample_end"), F.col("mask"))
    )
    # A mask's lowest set bit is its narrowest type. All sampled values have that bit, so only later ones can conflict.
    conflicts = F.expr(
        "if(sampled <> 0 AND mask & sampled & -sampled = 0, num_values, 0)"
    )
    return (
        _count_type_masks(records, [], F.min(position).alias("first_place"))
        .join(sample_ends, FILE_KEY, "left")
        .withColumn("sampled", sample_mask.over(Window.partitionBy(*_COLUMN_KEY)))
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.max("column_name").alias("column_name"),
            narrowest_type("max(sampled)").alias("sampled_type"),
            F.sum(conflicts).alias("num_conflicts"),
        )
    )


def reconcile_schemas(
    columns: DataFrame, target: Column, file_order: list[str]
) -> DataFrame:
    """Derive a common schema for a positional union of each `target`'s files, and report schema drift.

    `columns` comes from `infer_column_types`. The first file in `file_order` defines the column count and names; files
    with a different count are rejected. A column's common type is the narrowest that fits it in every accepted file.
    """
    columns = materialize(columns.withColumn("target", target), "csv-columns")
    files = columns.groupBy("target", *file_order).agg(
        F.max("column_index").alias("width")
    )
    targets = files.groupBy("target").agg(
        F.min(F.struct(*file_order, "width")).alias("first"),
        F.count("*").alias("all_files"),
    )
    base_columns = columns.join(
        targets.select("target", "first.*", "all_files"), ["target", *file_order]
    ).select(
        "target",
        "width",
        "column_index",
        F.col("column_name").alias("first_name"),
        "all_files",
    )

    def normalize_name(name: str) -> Column:
        return lower_case(F.coalesce(name, F.lit("")))

    return (
        null_safe_join(
            columns.join(files, ["target", *file_order]),
            base_columns,
            ["target", "width", "column_index"],
        )
        .groupBy("target", "column_index", F.col("first_name").alias("column_name"))
        .agg(
            narrowest_type("bit_and(mask)").alias("common_type"),
            F.count("*").alias("num_files"),
            (F.max("all_files") - F.count("*")).alias("num_rejected"),
            F.count_if(
                normalize_name("column_name") != normalize_name("first_name")
            ).alias("num_renamed"),
        )
    )
