"""Skew-resistant operators over each key's ordered rows.

A window partitioned by key alone would send all of a key's rows to one task. These operators range-partition on
the key and ordering columns together, splitting long sequences into evenly sized chunks. Windows run per key and
chunk, and state from preceding chunks is carried forward through a summary with one row per chunk.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywing.operators.joins import null_safe_join
from tallywing.sources.scratch import materialize


def assign_ordered_chunks(
    df: DataFrame, order_cols: Sequence[str], num_chunks: int | None = None
) -> DataFrame:
    """Add a `chunk` ID that is non-decreasing in `order_cols`, materialized so all readers see the same boundaries."""
    partitioned = (
        df.repartitionByRange(num_chunks, *order_cols)
        if num_chunks
        else df.repartitionByRange(*order_cols)
    )
    return materialize(
        partitioned.withColumn("chunk", F.spark_partition_id()), "ordered-chunks"
    )


def _with_carryover(
    df: DataFrame, carryover: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast-join `carryover`, which only covers keys continued from an earlier chunk (at most one per chunk)."""
    return null_safe_join(df, F.broadcast(carryover), [*keys, "chunk"], "left")


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    state_cols: Sequence[str],
    num_chunks: int | None = None,
) -> DataFrame:
    """Collapse consecutive rows with equal `state_cols` into one row per run (gaps and islands).

    Nulls compare equal and sort first. `order_cols` must uniquely identify a row within its key. The result has the
    key and state columns, a 1-based `run_no`, `num_rows`, and the structs `first`, `last` and `next`, which hold the
    `order_cols` of the run's first row, its last row and the next run's first row.
    """
    chunked = assign_ordered_chunks(
        df.select(*keys, *order_cols, *state_cols), [*keys, *order_cols], num_chunks
    )
    packed = chunked.select(
        *keys,
        "chunk",
        F.struct(*order_cols).alias("place"),
        F.struct(*state_cols).alias("state")
    )
    chunk_window = Window.partitionBy(*keys, "chunk").orderBy("place")
    partial_runs = (
        packed.withColumn(
            "changed", ~F.col("state").eqNullSafe(F.lag("state").over(chunk_window))
        )
        .withColumn("piece", F.count_if("changed").over(chunk_window))
        .groupBy(*keys, "chunk", "piece", "state")
        .agg(
            F.min("place").alias("first"),
            F.max("place").alias("last"),
            F.count("*").alias("num_rows"),
        )
    )

    key_window = Window.partitionBy(*keys).orderBy("chunk")
    num_preceding_partial_runs = F.sum("pieces").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partial_runs.groupBy(*keys, "chunk")
        .agg(
            F.max("piece").alias("pieces"),
            F.min_by("state", "piece").alias("opens"),
            F.max_by("state", "piece").alias("closes"),
        )
        .withColumn(
            "continues", F.col("opens").eqNullSafe(F.lag("closes").over(key_window))
        )
        .select(
            *keys,
            "chunk",
            (
                num_preceding_partial_runs - F.count_if("continues").over(key_window)
            ).alias("offset")
        )
        .filter(F.col("offset").isNotNull())
    )

    # Emit each partial run twice: once for its own run, and once to supply `next` for the previous run.
    is_own_run = F.col("back") == 0
    return (
        _with_carryover(partial_runs, offsets, keys)
        .withColumn("back", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn(
            "run_no", F.col("piece") + F.coalesce("offset", F.lit(0)) - F.col("back")
        )
        .filter(F.col("run_no") > 0)
        .groupBy(*keys, "run_no")
        .agg(
            F.min(F.when(is_own_run, F.col("state"))).alias("state"),
            F.sum(F.when(is_own_run, F.col("num_rows"))).alias("num_rows"),
            F.min(F.when(is_own_run, F.col("first"))).alias("first"),
            F.max(F.when(is_own_run, F.col("last"))).alias("last"),
            F.min(F.when(~is_own_run, F.col("first"))).alias("next"),
        )
        .select(*keys, "run_no", "state.*", "num_rows", "first", "last", "next")
    )


def as_of_join(
    queries: DataFrame,
    events: DataFrame,
    lookback: timedelta,
    num_chunks: int | None = None,
) -> DataFrame:
    """As-of join `queries` (`id`, `key`, `time`) to `events` (`id`, `key`, `time`, ...).

    Returns each query's `id`, the `latest` event for its key at or before its time (as a struct, with ties going to
    the highest id), and `recent`, the number of events at most `lookback` earlier. Null keys and times never match.
    """

    def build_markers(df: DataFrame, time: Column, side: int) -> DataFrame:
        return df.select("key", time.alias("time"), F.lit(side).alias("side"), "id")

    # Mark both ends of each query's lookback window on its key's timeline; `recent` counts the events in between.
    event_rows = events.dropna(subset=["key", "time"]).select(
        "key", "time", F.lit(0).alias("side"), "id", F.struct("*").alias("event")
    )
    markers = build_markers(queries, F.col("time") - F.lit(lookback), -1).union(
        build_markers(queries, F.col("time"), 1)
    )
    order_cols = ["time", "side", "id"]
    timeline = assign_ordered_chunks(
        event_rows.unionByName(markers, allowMissingColumns=True),
        ["key", *order_cols],
        num_chunks,
    )

    preceding_window = (
        Window.partitionBy("key")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_event = F.max_by("event", F.when(F.col("side") == 0, F.struct(*order_cols)))
    carryover = (
        timeline.groupBy("key", "chunk")
        .agg(F.count("event").alias("events"), last_event.alias("event"))
        .select(
            "key",
            "chunk",
            F.sum("events").over(preceding_window).alias("carried"),
            F.last("event", True).over(preceding_window).alias("carried_event"),
        )
        .filter(F.col("carried") > 0)
    )
    running_window = (
        Window.partitionBy("key", "chunk")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative = timeline.withColumns(
        {
            "events": F.count("event").over(running_window),
            "event": F.last("event", True).over(running_window),
        }
    )
    return (
        _with_carryover(cumulative.filter(F.col("side") != 0), carryover, ["key"])
        .groupBy("id")
        .agg(
            F.max_by(F.coalesce("event", "carried_event"), "side").alias("latest"),
            F.sum(
                F.col("side") * (F.col("events") + F.coalesce("carried", F.lit(0)))
            ).alias("recent"),
        )
    )
