"""Run file I/O (downloading, unzipping, reading byte ranges) inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallywing

_BATCH_SIZE = 8 << 20


def pickle_by_value(func: Callable) -> Callable:
    """Register this package for pickling by value, so executors can run `func` without installing it."""
    cloudpickle.register_pickle_by_value(tallywing)
    return func


def spread(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition `df` if it has fewer input files than there are cores, to parallelize expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if len(df.inputFiles()) >= parallelism
        else df.repartition(parallelism, partition_key)
    )


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[dict]],
    arg_cols: Sequence[str],
    result_schema: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Call `func` with each row's `arg_cols` values, and return one row per dict that it yields.

    The output has the input columns except `drop`, followed by those in `result_schema`. Output batches are flushed
    by estimated size rather than row count, to limit memory use when individual values are large.
    """
    passthrough_cols = [name for name in df.columns if name not in drop]
    output_schema = StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(result_schema),
        ]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, estimated_bytes = [], 0
        for batch in batches:
            for index in range(batch.num_rows):
                (row,) = batch.slice(index, 1).to_pylist()
                passthrough_values = {name: row[name] for name in passthrough_cols}
                for result in func(*(row[name] for name in arg_cols)):
                    buffer.append(passthrough_values | result)
                    estimated_bytes += 256 + sum(
                        len(value)
                        for value in result.values()
                        if isinstance(value, str)
                    )
                    if estimated_bytes >= _BATCH_SIZE:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, estimated_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(pickle_by_value(process_partition), output_schema)
