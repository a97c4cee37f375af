"""Store a corpus as grammar-compressed token id shards, sorted by ascending `doc_id`, with random access.

The output directory contains the shard files under `shards/` and a Parquet `manifest` table with each shard's `name`,
`first_token`, `n_tokens` and `n_documents`. The manifest is written last and readers only open the files it lists,
so orphan files from failed or retried tasks are ignored.

File layout: `MAGIC`, the symbol width in bytes, the byte size of each of `_SECTIONS` (all as 64-bit integers), and
then the section data. All numbers are little-endian.
"""

import io
from collections.abc import Callable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    sanitize_utf8,
    slice_texts,
)
from tallywing.llm.frames import with_exclusive_prefix_sum
from tallywing.llm.grammar import Grammar, compress
from tallywing.llm.tokens import END_ID, ID_TYPE, text_encoder
from tallywing.sources.files import open_file, qualify_path, writing_files
from tallywing.sources.scratch import materialize
from tallywing.sources.tasks import pickle_by_value

MAGIC = b"REPAIR01"

# Section names and dtypes, in file order. None means the section uses the symbol dtype.
_SECTIONS = {
    "terminals": "<u4",
    "rules": None,
    "rule_lengths": "<u4",
    "marks": "<i8",
    "doc_ids": "<i8",
    "doc_id_is_null": "?",
    "doc_bounds": "<i8",
    "symbols": None,
}
# `marks` is a sparse index: one token offset per `_INDEX_INTERVAL` symbols, plus the end offset.
_INDEX_INTERVAL = 1024
_SHARDS_PER_TASK = 4


class ShardReader:
    """Random-access shard reader that decodes a token range from only the grammar and the symbol blocks covering it."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        if stream.read(len(MAGIC)) != MAGIC:
            raise ValueError("This is not a token file.")
        symbol_width, *sizes = np.frombuffer(
            stream.read(8 + 8 * len(_SECTIONS)), "<i8"
        ).tolist()
        offsets = (stream.tell() + lengths_to_offsets(np.array(sizes))).tolist()
        self._sections = {
            name: (np.dtype(dtype or f"<u{symbol_width}"), offset, size)
            for (name, dtype), offset, size in zip(_SECTIONS.items(), offsets, sizes)
        }
        self._grammar = Grammar(
            self._read("terminals"),
            self._read("rules").reshape(-1, 2),
            self._read("rule_lengths"),
        )
        self._marks = self._read("marks")

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the shard's document ids and the token offsets of the document boundaries."""
        return pa.array(
            self._read("doc_ids"), mask=self._read("doc_id_is_null")
        ), self._read("doc_bounds")

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the tokens in the range [`start`, `stop`), relative to this shard."""
        start_block = np.searchsorted(self._marks, start, "right") - 1
        stop_block = np.searchsorted(self._marks, stop)
        tokens = self._grammar.expand(
            self._read(
                "symbols",
                slice(start_block * _INDEX_INTERVAL, stop_block * _INDEX_INTERVAL),
            )
        )
        return tokens[
            start - self._marks[start_block] : stop - self._marks[start_block]
        ]

    def _read(self, section: str, item_slice: slice = slice(None)) -> np.ndarray:
        dtype, offset, size = self._sections[section]
        indices = range(size // dtype.itemsize)[item_slice]
        self._stream.seek(offset + indices.start * dtype.itemsize)
        return np.frombuffer(
            self._stream.read(len(indices) * dtype.itemsize), dtype, len(indices)
        )


def _serialize_shard(doc_ids: pa.Array, ids: pa.Array) -> bytes:
    data, byte_offsets = to_byte_buffer(ids)
    grammar, symbols = compress(data.view(ID_TYPE))
    block_lengths = np.add.reduceat(
        grammar.lengths()[symbols],
        np.arange(0, len(symbols), _INDEX_INTERVAL),
        dtype=np.int64,
    )
    values = grammar._asdict() | {
        "marks": lengths_to_offsets(block_lengths),
        "doc_ids": doc_ids.fill_null(0),
        "doc_id_is_null": doc_ids.is_null(),
        "doc_bounds": byte_offsets // ID_TYPE.itemsize,
        "symbols": symbols,
    }
    sections = [
        np.asarray(values[name], dtype).tobytes() for name, dtype in _SECTIONS.items()
    ]
    return b"".join(
        [
            MAGIC,
            np.array([symbols.itemsize, *map(len, sections)], "<i8").tobytes(),
            *sections,
        ]
    )


def _write_shard(
    output_dir: str, documents: pa.RecordBatch, encode: Callable[[pa.Array], pa.Array]
) -> dict:
    ids = pa.concat_arrays(
        [
            encode(documents["text"][row_slice])
            for row_slice in slice_texts(documents["text"])
        ]
    )
    with writing_files(f"{output_dir}/shards") as writer:
        file_info = writer.copy(
            io.BytesIO(_serialize_shard(documents["doc_id"], ids)), "tokens-", ".repair"
        )
    return {
        "name": file_info["path"].rpartition("/")[2],
        "n_bytes": file_info["num_bytes"],
        "n_documents": len(documents),
        "n_tokens": ids.total_values_length // ID_TYPE.itemsize,
    }


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize each `text` in full, write the ids to a new `output_dir` on shared storage, and return the manifest.

    Each shard has its own grammar and holds complete documents totaling about `shard_bytes` of text. Null or empty
    text encodes to just `end_id`. Null document ids sort last. Rows with duplicate ids are all written, ordered by
    text hash, and may span shards. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    output_dir, encode = qualify_path(spark, output_dir), text_encoder(
        spark, tokenizer_path, end_id
    )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["text"], shard_bytes)
        )
        for shard_index, shard in enumerate(shards):
            sort_key = {"task": TaskContext.get().partitionId(), "number": shard_index}
            yield pa.RecordBatch.from_pylist(
                [sort_key | _write_shard(output_dir, shard, encode)]
            )

    order_by = [F.asc_nulls_last("doc_id"), "digest", "row"]
    shards_df = (
        documents.select(
            F.col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
        )
        .withColumns(
            {"digest": F.xxhash64("text"), "row": F.monotonically_increasing_id()}
        )
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .select("doc_id", "text")
        .mapInArrow(
            pickle_by_value(write_shards),
            "task long, number long, name string, n_bytes long, n_documents long, n_tokens long",
        )
    )
    manifest = with_exclusive_prefix_sum(
        materialize(shards_df, "shards"),
        ["task", "number"],
        F.col("n_tokens"),
        "first_token",
    )
    manifest.drop("task", "number").write.parquet(f"{output_dir}/manifest")
    return spark.read.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode the shards into one row per document: `doc_id`, `start` (global token offset) and packed `ids`."""
    input_dir = qualify_path(spark, input_dir)
    manifest = spark.read.parquet(f"{input_dir}/manifest").select("name", "first_token")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with open_file(f"{input_dir}/shards/{shard['name']}") as stream:
                reader = ShardReader(stream)
                doc_ids, offsets = reader.documents()
                ids = binary_array(reader.tokens(0, offsets[-1]), offsets).cast(
                    pa.binary()
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": shard["first_token"] + offsets[:-1],
                    "ids": ids,
                }
            )

    num_partitions = max(
        spark.sparkContext.defaultParallelism, manifest.count() // _SHARDS_PER_TASK
    )
    return manifest.repartition(num_partitions).mapInArrow(
        pickle_by_value(read_shards), "doc_id long, start long, ids binary"
    )
