"""Exact quantiles per group, computed from value counts instead of sorting all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywing.operators.joins import null_safe_join


def cumulative_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *aggregates: Column,
    band: Column | None = None
) -> DataFrame:
    """Return `weight`, `at_or_below`, `group_size` and `aggregates` for each group and distinct non-null value.

    By default, one task processes all distinct values of a group. For high-cardinality values, pass `band`, a coarse,
    monotonically non-decreasing bucketing of the value, to partition the window by group and band instead.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("weight"), *aggregates)
    )
    window = Window.partitionBy(*keys)
    if band is None:
        return counts.withColumns(
            {
                "at_or_below": F.sum("weight").over(window.orderBy(value_col)),
                "group_size": F.sum("weight").over(window),
            }
        )

    counts = counts.withColumn("band", band)
    band_offset = F.sum("weight").over(window.orderBy("band")) - F.col("weight")
    bands = (
        counts.groupBy(*keys, "band")
        .agg(F.sum("weight").alias("weight"))
        .select(
            *keys,
            "band",
            band_offset.alias("below"),
            F.sum("weight").over(window).alias("group_size")
        )
    )
    local_counts = counts.withColumn(
        "at_or_below",
        F.sum("weight").over(Window.partitionBy(*keys, "band").orderBy(value_col)),
    )
    return (
        null_safe_join(local_counts, bands, [*keys, "band"])
        .withColumn("at_or_below", F.col("below") + F.col("at_or_below"))
        .drop("band", "below")
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate `cumulative_counts` to the smallest value with at least `percent` % of the rows at or below it."""
    return F.min(
        F.when(
            F.col("at_or_below") * 100 >= F.col("group_size") * percent,
            F.col(value_col),
        )
    )
