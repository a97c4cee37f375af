"""Test helpers for building small tables and comparing results."""

import io
import math
import zipfile
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywing.sources.datasets import SCHEMAS, table_path

# Default row values, so each test only needs to override the fields relevant to it.
_DEFAULT_OBSERVATION = {
    "sub_id": "c1",
    "obs_id": "o1",
    "loc_id": "L1",
    "proj_period_id": "P1",
    "latitude": 40.0,
    "longitude": -75.0,
    "subnational1_code": "US-CA",
    "year": 2020,
    "month": 1,
    "day": 5,
    "species_code": "q",
    "how_many": "1",
    "valid": 1,
    "reviewed": 0,
}
_DEFAULT_TICKET = {
    "created_at": datetime(2023, 1, 2),
    "updated_at": datetime(2023, 1, 2),
    "channel": "email",
    "status": "open",
}
_DEFAULTS = {
    "birds": _DEFAULT_OBSERVATION,
    "bird_updates": {"edited_at": datetime(2023, 5, 1), **_DEFAULT_OBSERVATION},
    "sites": {
        "loc_id": "L1",
        "proj_period_id": "P1",
        "nearby_feeders": "1",
        "population_atleast": "1",
        "count_area_size_sq_m_atleast": "0.01",
    },
    "species": {"species_code": "q", "american_english_name": "California Quail"},
    "zip_archives": {
        "dataset": "checklist_2020",
        "source_url": "https://example.invalid/delivery.zip",
    },
    "tickets": _DEFAULT_TICKET,
    "ticket_changes": {"change_kind": "update", **_DEFAULT_TICKET},
    "app_events": {"stored_at": datetime(2023, 1, 1)},
    "posts": {"account_id": 1, "created_at": datetime(2023, 1, 2)},
}


def create_df(spark, schema, records):
    """Build a DataFrame from tuples or dicts."""
    struct_type = StructType.fromDDL(schema)
    records = [
        (
            record
            if isinstance(record, dict)
            else dict(zip(struct_type.names, record, strict=True))
        )
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def table(spark, name, *records):
    """Build a source table from dicts that override the default row values."""
    return create_df(
        spark, SCHEMAS[name], [_DEFAULTS[name] | record for record in records]
    )


def build_zip(*members, compression=zipfile.ZIP_DEFLATED):
    """Build a zip archive from (name, content) pairs and return its bytes."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def inject_failure(df):
    """Return rows of the same schema whose computation raises 'Broken on purpose'."""
    error = F.raise_error(F.concat(F.lit("Broken on purpose "), "id"))
    return df.union(
        df.sparkSession.range(1).select(
            *(error.cast(field.dataType) for field in df.schema)
        )
    )


def collect_rows(result):
    """Return a DataFrame, an Arrow table or an iterable of rows as a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_key(row):
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return (
        non_float_key,
        [
            (
                (math.isnan(value), 0 if math.isnan(value) else value)
                if isinstance(value, float)
                else ()
            )
            for value in row
        ],
    )


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows(actual, expected):
    """Assert that two results contain the same rows, including duplicates, in any order."""
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_equal, actual_row, expected_row))
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_duckdb(data_dir, sql):
    """Run a DuckDB query against the source tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in (
            path.stem for path in Path(data_dir).glob("*.parquet") if path.stem in sql
        ):
            # Read with PyArrow: DuckDB's Parquet reader lets NaN pass range filters because file statistics omit it.
            connection.register(name, pq.read_table(table_path(data_dir, name)))
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame has the same column names, types and rows as the SQL query result."""
    actual = df.toArrow()
    expected = run_duckdb(data_dir, sql)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_rows(actual, expected)
