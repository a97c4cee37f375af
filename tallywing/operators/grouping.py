"""Two-level grouping in a single shuffle, whose row count scales with the outer groups rather than the inner ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_sets_per_key(
    df: DataFrame, group_cols: Sequence[str], key: Column, member: Column
) -> DataFrame:
    """Return one row per group with `sets`, an array of each `key` in the group and its sorted, distinct `members`.

    Each group is shuffled once with all its keys, not once per key. Its distinct (key, member) pairs are collected into
    one row, so their number must be bounded; the input row count need not be. Nulls are treated as regular values.
    """
    pairs = F.col("pairs")

    # Sorting puts each key's pairs in one contiguous run, which avoids a second groupBy.
    def is_run_end(end: Column) -> Column:
        return (end == F.size(pairs)) | ~F.get(pairs, end - 1)["key"].eqNullSafe(
            F.get(pairs, end)["key"]
        )

    def extract_run(end: Column, run_index: Column) -> Column:
        start = F.coalesce(F.get("ends", run_index - 1), F.lit(0))
        members = F.slice(pairs, start + 1, end - start)["member"]
        return F.struct(
            F.get(pairs, start)["key"].alias("key"), members.alias("members")
        )

    return (
        df.groupBy(*group_cols)
        .agg(
            F.sort_array(
                F.collect_set(F.struct(key.alias("key"), member.alias("member")))
            ).alias("pairs")
        )
        .withColumn("ends", F.filter(F.sequence(F.lit(1), F.size(pairs)), is_run_end))
        .select(*group_cols, F.transform("ends", extract_run).alias("sets"))
    )
