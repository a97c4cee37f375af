"""Joins that stay eligible for Spark's skew join optimization.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle. A side
that was just grouped by the join key is not reshuffled, so the common "aggregate, then join back" pattern leaves a
hot key in one task. Null-safe equality hashes differently from the grouping, which forces a shuffle on both sides
and enables the split. Small sides are still broadcast once Spark has checked their size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left_df`."""
    key_aliases = {key: f"_group_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def with_match_count(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the number of `lookup_df` rows that a regular equi-join on `keys` would match, without join fan-out."""
    match_counts = (
        lookup_df.select(*keys)
        .dropna()
        .groupBy(*keys)
        .agg(F.count("*").alias(output_col))
    )
    return null_safe_join(df, match_counts, keys, "left").withColumn(
        output_col, F.coalesce(output_col, F.lit(0))
    )
