"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywing.operators.sequences import assign_ordered_chunks
from tallywing.sources.scratch import new_scratch_path

_MAX_BUCKETS = 100_000


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def materialize_bucketed(df: DataFrame, label: str, key: str) -> DataFrame:
    """Materialize `df` bucketed by `key`, so later aggregations and joins on that key do not need to shuffle it."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table_name = path.rpartition("/")[2].replace("-", "_")
    df.write.bucketBy(min(num_buckets, _MAX_BUCKETS), key).saveAsTable(
        table_name, "parquet", path=path
    )
    # Bucketing requires a catalog table. Dropping it leaves the DataFrame's bucket spec and the files intact.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add `output_col` with the sum of `value` over all preceding rows, ordered by `order_by` with nulls first.

    Sums are computed within range-partitioned chunks. Only the per-chunk totals go through one task and are broadcast.
    """
    chunks_df = assign_ordered_chunks(df.withColumn(output_col, value), order_by)

    def exclusive_sum(window: Window) -> Column:
        return F.sum(output_col).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - F.col(output_col)

    totals_df = chunks_df.groupBy("chunk").agg(F.sum(output_col).alias(output_col))
    offsets_df = totals_df.select(
        "chunk", exclusive_sum(Window.orderBy("chunk")).alias("carried")
    )
    return (
        chunks_df.join(F.broadcast(offsets_df), "chunk")
        .withColumn(
            output_col,
            F.col("carried")
            + exclusive_sum(Window.partitionBy("chunk").orderBy(*order_by)),
        )
        .drop("chunk", "carried")
    )
