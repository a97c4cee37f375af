"""Sum values by 64-bit key across the blocks of a corpus, and join the totals back to the blocks.

This is a grouped sum and a join for cases with too many keys to shuffle one row per key. Each block pre-aggregates its
keys, so a hot key costs one entry per block. It then partitions them by hash range into *messages*: one row per shard,
with the keys and their values as packed arrays. Tables use the same layout, with one row per shard.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    retain_freed_memory,
    run_offsets,
)
from tallywing.sources.scratch import materialize
from tallywing.sources.tasks import pickle_by_value

MESSAGE_SCHEMA = "block long, shard long, keys binary, values binary"


def pack_rows(values: np.ndarray, offsets: Sequence[int] | None = None) -> pa.Array:
    """Pack each row range in `offsets` (default: all rows) into one binary value using byte stream split encoding.

    The first byte of every row is stored first, then the second, and so on. Small numbers and sorted keys then form
    long runs, which compress well in Spark's shuffle and output files.
    """
    offsets = [0, len(values)] if offsets is None else offsets
    row_bytes = values.itemsize * math.prod(values.shape[1:])
    planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(len(values), row_bytes).T
    )
    separator = pa.scalar(b"", pa.large_binary())
    return pc.binary_join_element_wise(
        *(binary_array(plane, offsets) for plane in planes), separator
    ).cast("binary")


def unpack_rows(column: pa.ChunkedArray, dtype: type, width: int = 1) -> np.ndarray:
    """Decode a column written by `pack_rows`, with `width` values per row, into one flat array."""
    data, offsets = to_byte_buffer(column.combine_chunks())
    row_bytes = width * np.dtype(dtype).itemsize
    planes = binary_array(
        data, lengths_to_offsets(np.repeat(np.diff(offsets) // row_bytes, row_bytes))
    )
    rows = np.empty((len(data) // row_bytes, row_bytes), np.uint8)
    for byte_index in range(row_bytes):
        rows[:, byte_index] = to_byte_buffer(
            planes.take(np.arange(byte_index, len(planes), row_bytes))
        )[0]
    return rows.reshape(-1).view(dtype)


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, and each input key's index into them.

    A plain sort is several times faster than an argsort, so each key's low bits are replaced by its position.
    The few keys that differ only in those bits are reordered afterwards.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = keys & ~index_mask
    order |= np.arange(len(keys), dtype=np.uint32)
    order.sort()
    order = np.bitwise_and(order, index_mask, out=order).view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = keys[order]
    is_new = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
    ranks = is_new.astype(np.int32)
    key_indices = np.empty(len(keys), np.int32)
    key_indices[order] = np.cumsum(ranks, out=ranks)
    key_indices -= 1
    return sorted_keys[np.flatnonzero(is_new)], key_indices


def _rows(
    block_ids: pa.Array, shard_ids: pa.Array, keys: pa.Array, values: pa.Array
) -> pa.Table:
    return pa.table(
        {"block": block_ids, "shard": shard_ids, "keys": keys, "values": values}
    )


def build_shard_messages(
    block_id: int, keys: np.ndarray, values: np.ndarray, shard_count: int
) -> pa.Table:
    """Partition a block's sorted distinct `keys`, each with a row of `values`, into one message per shard."""
    shard_ids = (
        (keys >> np.uint64(32)) * np.uint64(shard_count) >> np.uint64(32)
    ).view(np.int64)
    offsets = run_offsets(shard_ids)
    block_ids = np.full(len(offsets) - 1, block_id)
    return _rows(
        block_ids,
        shard_ids[offsets[:-1]],
        pack_rows(keys, offsets),
        pack_rows(values, offsets),
    )


def _answers(requests: pa.Table, values: np.ndarray) -> pa.Table:
    """Build one response per request. Values follow the request's key order, so the keys need not be shuffled back."""
    offsets = to_byte_buffer(requests["keys"].combine_chunks())[1] // 8
    return _rows(
        requests["block"],
        requests["shard"],
        pa.nulls(len(requests), "binary"),
        pack_rows(values, offsets),
    )


def sum_by_key(
    messages: DataFrame,
    width: int,
    label: str,
    finalize: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> tuple[DataFrame, DataFrame]:
    """Sum the messages' `width` values by key, apply `finalize`, and return the materialized table and responses.

    Keys whose first sum is zero are omitted from the table and get zeros in the responses.
    """

    def reduce_shard(requests: pa.Table) -> pa.Table:
        retain_freed_memory()
        keys, key_indices = distinct_keys(unpack_rows(requests["keys"], np.uint64))
        values = unpack_rows(requests["values"], np.float64, width).reshape(-1, width)
        sums = np.column_stack(
            [np.bincount(key_indices, column) for column in values.T]
        )
        keep_mask = sums[:, 0] > 0
        results = finalize(sums) * keep_mask[:, None]
        table_row = _rows(
            pa.nulls(1, "int64"),
            requests["shard"][:1],
            pack_rows(keys[keep_mask]),
            pack_rows(results[keep_mask]),
        )
        return pa.concat_tables([table_row, _answers(requests, results[key_indices])])

    reduced = messages.groupBy("shard").applyInArrow(
        pickle_by_value(reduce_shard), MESSAGE_SCHEMA
    )
    kind = F.when(F.col("block").isNull(), "table").otherwise("answers")
    materialized = materialize(reduced.withColumn("kind", kind), label, "kind")
    return materialized.filter("kind = 'table'").drop(
        "kind", "block"
    ), materialized.filter("kind = 'answers'").drop("kind")


def lookup_by_key(
    messages: DataFrame, table: DataFrame, width: int, label: str
) -> DataFrame:
    """Look up the messages' keys in a `sum_by_key` table with `width` values per key. Missing keys get zeros."""

    def search_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        lookup_keys = unpack_rows(requests["keys"], np.uint64)
        keys = unpack_rows(shard["keys"], np.uint64)
        values = np.vstack(
            [
                unpack_rows(shard["values"], np.float64, width).reshape(-1, width),
                np.zeros(width),
            ]
        )
        key_indices = np.searchsorted(keys, lookup_keys)
        key_indices[np.append(keys, np.uint64(0))[key_indices] != lookup_keys] = len(
            keys
        )
        return _answers(requests, values[key_indices])

    cogrouped = messages.groupBy("shard").cogroup(table.groupBy("shard"))
    return materialize(
        cogrouped.applyInArrow(pickle_by_value(search_shard), MESSAGE_SCHEMA), label
    )
