"""Checks for duplicate files and late-arriving events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.operators.joins import null_safe_join
from tallywing.operators.quantiles import cumulative_counts, percentile
from tallywing.sources.archives import select_csv_files
from tallywing.sources.csv_reader import FILE_KEY


def find_duplicate_files(entries: DataFrame) -> DataFrame:
    """Find extracted CSV files with the same checksum as an earlier file, since loading them duplicates rows."""
    files = select_csv_files(entries, "sha256")
    originals = files.groupBy("sha256").agg(F.min(F.struct(*FILE_KEY)).alias("first"))
    return (
        null_safe_join(files, originals, ["sha256"])
        .filter(F.struct(*FILE_KEY) != F.col("first"))
        .select(
            *FILE_KEY,
            "member",
            "num_bytes",
            *(F.col(f"first.{key}").alias(f"first_{key}") for key in FILE_KEY),
        )
    )


def event_delays(events: DataFrame) -> DataFrame:
    """Summarize ingestion latency per event day in whole minutes, to show when a day's data is complete."""
    delays = events.select(
        F.col("occurred_at").cast("date").alias("event_day"),
        F.expr("(stored_at - occurred_at) DIV INTERVAL '1' MINUTE").alias("minutes"),
    )
    return (
        cumulative_counts(delays, ["event_day"], "minutes")
        .groupBy("event_day")
        .agg(
            F.sum("weight").alias("num_events"),
            percentile("minutes", 50).alias("median_minutes"),
            percentile("minutes", 99).alias("p99_minutes"),
            F.max("minutes").alias("max_minutes"),
        )
    )
