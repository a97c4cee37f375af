"""Reconcile a replica with its source table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.functions.names import quoted
from tallywing.operators.fingerprints import HASH_COLUMNS, with_hash_columns
from tallywing.sources.scratch import materialize
from tallywing.sources.warehouse import Warehouse


def reconcile(
    source: DataFrame,
    replica: DataFrame,
    warehouse: Warehouse,
    key: str = "id",
    range_width: int = 1000,
) -> DataFrame:
    """List the values of the integer `key` that are 'missing', 'extra', 'changed' or 'repeated' in the replica.

    The key must be non-null, and unique in the source. Key ranges are compared by fingerprint first, so only rows
    in mismatched ranges are shuffled. Counts for every non-empty range are written to the `replica_ranges` table.
    """
    value_columns = [name for name in source.columns if name != key]
    sign = F.col("sign")
    remainder = f"{quoted(key)} % {range_width:d}"
    range_no = F.expr(
        f"{quoted(key)} DIV {range_width:d} - if({remainder} < 0, 1, 0)"
    ).alias("range_no")
    aliases = {f"value_{index}": name for index, name in enumerate(value_columns)}

    def with_range_and_sign(df: DataFrame, sign_value: int) -> DataFrame:
        renamed = (
            F.col(quoted(name)).alias(alias)
            for alias, name in {"key": key, **aliases}.items()
        )
        return df.select(range_no, F.lit(sign_value).alias("sign"), *renamed)

    combined = with_range_and_sign(source, -1).union(with_range_and_sign(replica, 1))
    ranges = with_hash_columns(combined, ["key", *aliases]).groupBy("range_no")
    ranges = materialize(
        ranges.agg(
            F.count_if(sign < 0).alias("range_source_rows"),
            F.count_if(sign > 0).alias("range_replica_rows"),
            (
                F.array(*(F.sum(sign * F.col(name)) for name in HASH_COLUMNS))
                != F.lit([0] * len(HASH_COLUMNS))
            ).alias("differs"),
        ),
        "key-ranges",
    )

    # Wrap values in a struct so that min and max don't skip nulls.
    changed = (
        F.when(F.min(F.struct(alias)) != F.max(F.struct(alias)), name)
        for alias, name in aliases.items()
    )
    difference = F.expr(
        """CASE WHEN replica_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra'
                WHEN changed <> '' THEN 'changed' WHEN replica_rows > 1 THEN 'repeated' END"""
    )
    differences = materialize(
        combined.join(ranges.filter("differs"), "range_no", "left_semi")
        .groupBy("key")
        .agg(
            F.min("range_no").alias("range_no"),
            F.count_if(sign < 0).alias("source_rows"),
            F.count_if(sign > 0).alias("replica_rows"),
            F.concat_ws("|", *changed).alias("changed"),
        )
        .withColumn("difference", difference)
        .dropna(subset="difference"),
        "replica-differences",
    )

    diff_counts = differences.groupBy("range_no").agg(
        F.count("*").alias("differing_keys")
    )
    warehouse.replace(
        "replica_ranges",
        ranges.drop("differs").join(diff_counts, "range_no", "left").fillna(0),
    )
    return differences.join(ranges, "range_no").select(
        F.col("key").alias(key),
        "difference",
        "replica_rows",
        F.when(F.col("difference") == "changed", F.col("changed")).alias(
            "changed_columns"
        ),
        "range_no",
        "range_source_rows",
        "range_replica_rows",
    )
