"""Vectorized helpers that process batches of texts as flat arrays, avoiding per-word Python loops in tasks.

`bounds` always means the n + 1 offsets of n consecutive segments: segment i is `bounds[i]:bounds[i + 1]`.
"""

import ctypes
import platform
import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallywing.sources.tasks import pickle_by_value

# Word tokenization patterns, both applied after ASCII lowercasing.
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WHITESPACE_DELIMITED_WORD = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 4 << 20

# Parameter IDs for glibc's `mallopt`.
_M_TRIM_THRESHOLD, _M_MMAP_THRESHOLD = -1, -3


def retain_freed_memory(max_bytes: int = 192 << 20) -> None:
    """Let this worker keep up to `max_bytes` of freed memory for reuse, avoiding page faults on each new array."""
    if platform.libc_ver()[0] == "glibc":
        mallopt = ctypes.CDLL(None).mallopt
        mallopt(_M_TRIM_THRESHOLD, max_bytes)
        mallopt(_M_MMAP_THRESHOLD, 32 << 20)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert n segment lengths to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def extend_hashes(prefix_hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Extend the 64-bit hash of each sequence by one element."""
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + values
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment of `values`."""
    values = np.ascontiguousarray(values)
    offsets = np.asarray(bounds, np.int64) * (
        values.itemsize * int(np.prod(values.shape[1:]))
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.reshape(-1))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def match_bytes(data: np.ndarray, pattern: str) -> np.ndarray:
    """Return a boolean mask of the bytes that individually match `pattern`."""
    fullmatch = re.compile(pattern.encode()).fullmatch
    lookup_table = bytes(fullmatch(bytes([value])) is not None for value in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def split_words(texts: pa.Array, word_pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Tokenize ASCII-lowercased texts, returning a flat binary array of words and each text's offsets into it.

    `word_pattern` must be a repeated character class that excludes only ASCII characters.
    """
    data, bounds = to_byte_buffer(pc.ascii_lower(texts))
    in_word = match_bytes(data, word_pattern)
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[bounds] = True
    is_word_start = in_word & after_boundary[:-1]
    word_bytes = data[in_word]
    words = binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), bounds)


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into slices whose sizes sum to about `target_size`, exceeding it by less than one row."""
    bounds = lengths_to_offsets(sizes)
    num_slices = max(1, -(-bounds[-1] // target_size))
    return [
        slice(start, stop)
        for start, stop in pairwise(
            run_offsets(bounds[:-1] * num_slices // (bounds[-1] + 1))
        )
    ]


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split texts into slices of about `target_bytes` to bound memory usage during processing."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so that Python can always decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_text_batches(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column
) -> Column:
    """Apply `func` as an Arrow UDF of type `return_type` to size-bounded batches of whole texts and `extra_cols`."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slice_texts(columns[0]):
                yield func(*(column[row_slice] for column in columns)).cast(arrow_type)

    return F.arrow_udf(pickle_by_value(apply_to_slices), spark_type)(
        F.struct(sanitize_utf8(text), *extra_cols)
    )
