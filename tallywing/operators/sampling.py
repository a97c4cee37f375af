"""Stratified sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywing.operators.joins import null_safe_join

_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame, id_col: str, stratum_col: str, one_in_n: int, seed: int
) -> DataFrame:
    """Sample exactly `ceil(stratum_size / one_in_n)` rows from each stratum, and add the `stratum_size` column.

    Selects the rows with the smallest seeded hashes, so the sample is independent of row order and task retries.
    To avoid ranking an entire stratum, rows are counted per hash bucket and only the lowest buckets are ranked.
    """
    id_hash = F.xxhash64(F.lit(seed), id_col)
    hashed_df = df.withColumns(
        {"_hash": id_hash, "_bucket": F.shiftright(id_hash, 64 - _BUCKET_BITS)}
    )
    window = Window.partitionBy(stratum_col)
    bucket_offset = F.sum("count").over(window.orderBy("_bucket")) - F.col("count")
    candidate_buckets = (
        hashed_df.groupBy(stratum_col, "_bucket")
        .count()
        .select(
            stratum_col,
            "_bucket",
            bucket_offset.alias("_before"),
            F.sum("count").over(window).alias("stratum_size"),
        )
        .filter(F.col("_before") * one_in_n < F.col("stratum_size"))
    )
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy(stratum_col, "_bucket").orderBy("_hash", id_col)
        )
        - 1
    )
    return (
        null_safe_join(hashed_df, candidate_buckets, [stratum_col, "_bucket"])
        .withColumn("_before", F.col("_before") + rank_in_bucket)
        .filter(F.col("_before") * one_in_n < F.col("stratum_size"))
        .select(*df.columns, "stratum_size")
    )
