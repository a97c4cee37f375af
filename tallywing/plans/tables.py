"""Write tables with their load metadata, and summarize loaded tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.sources.warehouse import Warehouse

_LOAD_METADATA_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "database_name": pa.string(),
        "schema_name": pa.string(),
        "num_rows": pa.int64(),
        "column_count": pa.int64(),
        "description": pa.string(),
        "source": pa.string(),
        "num_source_files": pa.int64(),
    }
)


def load_table(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    source: str,
    description: str = "",
    num_source_files: int | None = None,
) -> None:
    """Overwrite a table and record its load metadata, including the source, in the same operation."""
    warehouse.replace(
        name,
        df,
        table_name=name,
        database_name=warehouse.spark.catalog.currentCatalog(),
        schema_name=warehouse.database,
        column_count=len(df.columns),
        description=description,
        source=source,
        num_source_files=num_source_files,
    )


def copy_table(
    warehouse: Warehouse, source: str, name: str, description: str = ""
) -> None:
    """Create a physical copy of a table, unaffected by later changes to the source."""
    load_table(warehouse, name, warehouse.read(source), source, description)


def read_load_metadata(warehouse: Warehouse, names: Sequence[str]) -> DataFrame:
    """Return the metadata `load_table` recorded for each table. `estimated_size` is always the exact row count."""
    metadata = pa.Table.from_pylist(
        [warehouse.notes(name) for name in names], _LOAD_METADATA_SCHEMA
    )
    return warehouse.spark.createDataFrame(metadata).withColumn(
        "estimated_size", F.col("num_rows")
    )


def summarize_tables(
    tables: Mapping[str, DataFrame], measures: Mapping[str, str | None] | None = None
) -> DataFrame:
    """Scan each table and return its `name`, `num_rows`, `column_count` and the `total` of its measure column."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        measure = (measures or {}).get(name)
        return df.agg(
            F.lit(name).alias("name"),
            F.count("*").alias("num_rows"),
            F.lit(len(df.columns)).cast("long").alias("column_count"),
            (F.sum(measure) if measure else F.lit(None)).cast("long").alias("total"),
        )

    return reduce(
        DataFrame.union, (summarize_table(name, df) for name, df in tables.items())
    )
