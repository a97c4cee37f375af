"""Replay source tables as file streams."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywing.sources.datasets import read_table, table_path
from tallywing.sources.warehouse import Warehouse

_MAX_FILES_PER_CORE = 4


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly added Parquet files directly from `path`, regardless of file age."""
    max_files = _MAX_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    options = {
        "maxFilesPerTrigger": min(files_per_batch or max_files, max_files),
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(schema).options(**options).parquet(path)


def replay_table(
    warehouse: Warehouse, data_dir: str, name: str, num_batches: int = 3
) -> DataFrame:
    """Stream a full source table in `num_batches` micro-batches, or more if they would be too large.

    Micro-batches consist of whole files, so the table is first split into files in a warehouse staging directory.
    Staging is checkpointed: later calls copy only new source files and stream from the same directory.
    """
    spark = warehouse.spark
    staging_dir = f"{warehouse.root}/inbox-{name}"
    table = read_table(spark, data_dir, name)
    # A glob pattern lets the path refer to either a file or a directory.
    source = stream_folder(spark, table_path(data_dir, f"{{{name}}}"), table.schema)
    writer = source.writeStream.trigger(availableNow=True).option(
        "maxRecordsPerFile", ceil(table.count() / num_batches)
    )
    writer.start(
        staging_dir, "parquet", checkpointLocation=warehouse.checkpoint(f"inbox-{name}")
    ).awaitTermination()

    num_files = len(spark.read.schema(table.schema).parquet(staging_dir).inputFiles())
    max_batch_size = (
        (num_files - 1) // (num_batches - 1) if num_batches > 1 else num_files
    )  # Reserve a file for the last batch.
    return stream_folder(
        spark,
        staging_dir,
        table.schema,
        max(min(ceil(num_files / num_batches), max_batch_size), 1),
    )
