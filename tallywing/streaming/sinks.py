"""Exactly-once streaming sinks for warehouse tables.

On restart, Spark replays the last uncommitted micro-batch with the same batch ID. Each table commits the batch ID
atomically with the batch's rows, so it can detect a replay.
"""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallywing.session import overridden
from tallywing.sources.warehouse import Warehouse

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A streaming query copies the session config at startup, so queries that override it must start one at a time.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class BatchTable:
    """A warehouse table with idempotent micro-batch appends.

    If `fold` is set, the rows are partial aggregates, such as counts, that `fold` merges into one row per key. Each
    batch writes only its own partial aggregates, which are merged on read or during compaction.
    """

    warehouse: Warehouse
    name: str
    fold: Callable[[DataFrame], DataFrame] | None = None

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it has already been committed."""
        if self.warehouse.notes(self.name).get("batch_id", -1) < batch_id:
            self.warehouse.append(
                self.name, self._folded(df), self.fold, batch_id=batch_id
            )
        else:
            # Force evaluation: the state store only advances when the batch is computed.
            df.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        """Return the combined result of all committed batches."""
        return self._folded(self.warehouse.read(self.name))

    def _folded(self, df: DataFrame) -> DataFrame:
        return self.fold(df) if self.fold else df


@dataclass(frozen=True)
class StreamJob:
    """A stream and its result table. Micro-batches are appended to the table unless `write_batch` handles them."""

    stream: DataFrame
    result: BatchTable
    mode: str = "append"
    write_batch: Callable[[DataFrame, int], None] | None = None

    def start(self, **trigger) -> StreamingQuery:
        """Start the job in the background, or resume it from its checkpoint in the warehouse.

        `trigger` is passed to `DataStreamWriter.trigger`, e.g. `processingTime="1 minute"`. Unless the session is
        configured otherwise, state is stored off-heap in RocksDB, with one partition per core.
        """
        spark = self.stream.sparkSession
        writer = self.stream.writeStream.outputMode(self.mode).foreachBatch(
            self.write_batch or self.result.add
        )
        if trigger:
            writer = writer.trigger(**trigger)
        defaults = {
            **_ROCKSDB_STATE_CONF,
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        }
        with _QUERY_START_LOCK, overridden(
            spark,
            {
                key: spark.conf.get(key, None) or value
                for key, value in defaults.items()
            },
        ):
            return writer.start(
                checkpointLocation=self.result.warehouse.checkpoint(self.result.name)
            )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.result.read()


@dataclass(frozen=True)
class ChainedStreamJob:
    """Two concurrent streaming jobs, where the second consumes the output of the first."""

    first: StreamJob
    second: StreamJob

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start or resume both jobs in the background; see `StreamJob.start`."""
        return [self.first.start(**trigger), self.second.start(**trigger)]

    def catch_up(self) -> DataFrame:
        """Process all available input and return the second job's stored result."""
        downstream_query = self.second.start()
        try:
            self.first.start(availableNow=True).awaitTermination()
        finally:
            downstream_query.processAllAvailable()
            downstream_query.stop()
        # Run once more: a file listing that started just before the last upstream write may have missed its files.
        return self.second.catch_up()
