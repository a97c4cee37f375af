"""Spark session configuration and concurrent execution of independent jobs."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Observations compress to about ten bytes per row, so even a small file benefits from multiple tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # A refresh compiles more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ROWS_PER_TASK = 500_000
# AQE coalesces and splits shuffle partitions by compressed size, which is a fraction of their in-memory size.
_PARTITION_SIZES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}

# Maps (session, config key) to the original value followed by the active overrides, oldest first.
_OVERRIDES: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_OVERRIDING = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by `settings`."""
    builder = SparkSession.builder.appName("tallywing").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit.

    Contexts opened by different threads may exit in any order.
    """
    token = object()

    def apply_latest_value(key: str) -> None:
        *_, value = _OVERRIDES[spark, key].values()
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

    try:
        with _OVERRIDING:
            for key, value in settings.items():
                _OVERRIDES.setdefault((spark, key), {None: spark.conf.get(key, None)})[
                    token
                ] = value
            for key in settings:
                apply_latest_value(key)
        yield
    finally:
        with _OVERRIDING:
            for key in settings:
                del _OVERRIDES[spark, key][token]
                apply_latest_value(key)
                if len(_OVERRIDES[spark, key]) == 1:
                    del _OVERRIDES[spark, key]


@contextmanager
def tasks_sized_for(table: DataFrame) -> Iterator[None]:
    """Temporarily scale scan and shuffle parallelism in proportion to the row count of `table`.

    By default, Spark splits scans by compressed size and uses a fixed number of shuffle partitions, so the rows per
    sort or aggregation task grow with the table. This calls `count()` on `table`, so it should be materialized.
    """
    spark = table.sparkSession
    num_tasks = -(-table.count() // _ROWS_PER_TASK)
    defaults = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": spark.conf.get(
            "spark.sql.shuffle.partitions"
        ),
    }
    counts = {
        key: str(max(num_tasks, int(spark.conf.get(key, None) or default)))
        for key, default in defaults.items()
    }
    with overridden(spark, _PARTITION_SIZES | counts):
        yield


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so that one job's straggler tasks don't leave executors idle.

    Every job runs to completion even if another fails; the first failure in submission order is then raised.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
