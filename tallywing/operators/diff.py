"""Row-level comparison of two tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.operators.fingerprints import HASH_COLUMNS, with_hash_columns


def differing_keys(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ between two tables, compared as multisets with null-safe equality.

    Includes `old_rows`, `new_rows` and `difference` ('added', 'removed' or 'changed'). To avoid a join, row hashes are
    summed per key with the old rows negated, so each task shuffles only one narrow row per key.
    """
    sign = F.col("_sign")
    combined_df = old_df.withColumn("_sign", F.lit(-1)).unionByName(
        new_df.withColumn("_sign", F.lit(1))
    )
    hash_deltas = F.array(*(F.sum(sign * F.col(hash_col)) for hash_col in HASH_COLUMNS))
    key_stats = (
        with_hash_columns(combined_df, old_df.columns)
        .groupBy(*keys)
        .agg(
            F.count_if(sign < 0).alias("old_rows"),
            F.count_if(sign > 0).alias("new_rows"),
            (hash_deltas != F.lit([0] * len(HASH_COLUMNS))).alias("_differs"),
        )
    )
    change_type = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return key_stats.filter("_differs").select(
        *keys, change_type.alias("difference"), "old_rows", "new_rows"
    )
