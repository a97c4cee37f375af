"""Detect and remove benchmark contamination in training documents.

The word n-grams of the benchmark items are broadcast as a hash index. Each document's n-grams are looked up within
its own partition, so the corpus is never shuffled. Matches are verified word by word to rule out hash collisions.
"""

import re
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywing.llm.arrays import (
    ALPHANUMERIC_WORD,
    extend_hashes,
    list_array,
    map_text_batches,
    concat_ranges,
    sanitize_utf8,
    run_offsets,
    split_words,
    struct_array,
)
from tallywing.llm.frames import unique_column_name, with_exclusive_prefix_sum
from tallywing.sources.scratch import materialize, materialize_with_metrics

_HITS_SCHEMA = "struct<n_words: long, n_hit: long, spans: array<struct<start: long, end: long>>, items: array<string>>"
_MIXED_CASE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _window_hashes(
    codes: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length up to `max_length` with the hashes of all n-grams of that length."""
    values = codes.astype(np.uint64)
    hashes = np.ones(len(codes) + 1, np.uint64)
    for length in range(1, min(max_length, len(codes)) + 1):
        hashes = extend_hashes(hashes[:-1], values[length - 1 :])
        yield length, hashes


def _build_ngram_index(items: pa.Table, window: int) -> SimpleNamespace:
    """Dictionary-encode the items' words and index the distinct n-grams by length and hash, with their source items."""
    words, offsets = split_words(items["text"].combine_chunks(), ALPHANUMERIC_WORD)
    encoded = words.dictionary_encode()
    sizes = np.diff(offsets)
    codes = encoded.indices.to_numpy()
    ngrams_by_length = {}
    for length, hashes in _window_hashes(codes, window):
        counts = np.where(np.minimum(sizes, window) == length, sizes - length + 1, 0)
        if not counts.any():
            continue
        starts = concat_ranges(offsets[:-1], counts)
        item_idx = np.repeat(np.arange(len(sizes), dtype=np.int32), counts)
        order = np.argsort(hashes[starts], kind="stable")
        starts, item_idx = starts[order], item_idx[order]
        is_new = np.append(
            True, ~_windows_equal(codes, starts[1:], codes, starts[:-1], length)
        )
        # A prefilter keyed on the top hash bits rejects most n-grams without a binary search.
        bits = max(20, len(starts).bit_length() + 3)
        present = np.zeros(1 << bits, bool)
        present[hashes[starts] >> np.uint64(64 - bits)] = True
        ngrams_by_length[length] = SimpleNamespace(
            shift=np.uint64(64 - bits),
            present=present,
            hashes=hashes[starts[is_new]],
            starts=starts[is_new].astype(np.int32),
            item_bounds=np.append(np.flatnonzero(is_new), len(starts)).astype(np.int32),
            items=item_idx,
        )
    return SimpleNamespace(
        words=encoded.dictionary,
        codes=codes,
        sets=ngrams_by_length,
        item_ids=items["item_id"].combine_chunks(),
    )


def _windows_equal(
    a: np.ndarray,
    a_starts: np.ndarray,
    b: np.ndarray,
    b_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    is_equal = np.ones(len(a_starts), bool)
    for offset in range(length):
        is_equal &= a[a_starts + offset] == b[b_starts + offset]
    return is_equal


def _find_matches(
    index: SimpleNamespace, words: pa.Array, offsets: np.ndarray
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """For each n-gram length, yield the verified spans (`doc`, `start`, `end`) and matched items (`doc`, `item`)."""
    codes = pc.index_in(words, index.words).fill_null(len(index.words)).to_numpy()
    for length, hashes in _window_hashes(codes, max(index.sets, default=0)):
        if (ngrams := index.sets.get(length)) is None:
            continue
        starts = np.flatnonzero(ngrams.present[(hashes >> ngrams.shift).view(np.int64)])
        lower, upper = (
            np.searchsorted(ngrams.hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        starts, ngram_ids = np.repeat(starts, upper - lower), concat_ranges(
            lower, upper - lower
        )
        docs = np.searchsorted(offsets, starts, "right") - 1
        is_match = (starts + length <= offsets[docs + 1]) & _windows_equal(
            codes, starts, index.codes, ngrams.starts[ngram_ids], length
        )
        docs, starts, ngram_ids = (
            docs[is_match],
            starts[is_match] - offsets[docs[is_match]],
            ngram_ids[is_match],
        )
        matches = pa.table({"doc": docs, "start": starts, "end": starts + length})

        docs, ngram_ids = np.divmod(
            np.unique(docs * len(ngrams.hashes) + ngram_ids), len(ngrams.hashes)
        )
        counts = ngrams.item_bounds[ngram_ids + 1] - ngrams.item_bounds[ngram_ids]
        item_idx = ngrams.items[concat_ranges(ngrams.item_bounds[ngram_ids], counts)]
        yield matches, pa.table(
            {"doc": np.repeat(docs, counts), "item": index.item_ids.take(item_idx)}
        )


def _find_hits(
    index: SimpleNamespace, texts: pa.Array, prev_hits: pa.Array
) -> pa.Array:
    """Match texts against the index and merge the results with `prev_hits`."""
    words, offsets = split_words(texts, ALPHANUMERIC_WORD)
    _, _, prev_spans, prev_items = prev_hits.flatten()
    prev_tables = (
        pa.table(
            [pc.list_parent_indices(prev_spans), *prev_spans.flatten().flatten()],
            ["doc", "start", "end"],
        ),
        pa.table(
            [pc.list_parent_indices(prev_items), prev_items.flatten()], ["doc", "item"]
        ),
    )
    matches, items = map(
        pa.concat_tables, zip(prev_tables, *_find_matches(index, words, offsets))
    )

    # Merge overlapping or adjacent spans using batch-wide offsets, padded so that spans never merge across documents.
    bases = offsets + np.arange(len(offsets))
    starts, ends = (
        np.sort(bases[matches["doc"].to_numpy()] + matches[side].to_numpy())
        for side in ("start", "end")
    )
    group_offsets = run_offsets(np.cumsum(starts > np.roll(ends, 1)))
    starts = starts[group_offsets[:-1]]
    ends = ends[group_offsets[1:] - 1]
    docs = np.searchsorted(bases, starts, "right") - 1
    spans = struct_array(start=starts - bases[docs], end=ends - bases[docs])

    items = (
        items.drop_null().group_by(items.column_names, use_threads=False).aggregate([])
    )
    items = items.sort_by([("doc", "ascending"), ("item", "ascending")])
    doc_indices = np.arange(len(offsets))
    return struct_array(
        n_words=np.diff(offsets),
        n_hit=np.bincount(docs, ends - starts, len(texts)).astype(np.int64),
        spans=list_array(spans, np.searchsorted(docs, doc_indices)),
        items=list_array(
            items["item"].combine_chunks(),
            np.searchsorted(items["doc"].to_numpy(), doc_indices),
        ),
    )


def _scan_texts(index: Broadcast, prev_hits: Column) -> Column:
    return map_text_batches(
        lambda texts, hits: _find_hits(index.value, texts, hits),
        _HITS_SCHEMA,
        "text",
        prev_hits,
    )


def _iter_benchmark_chunks(
    benchmark: DataFrame, chunk_bytes: int
) -> Iterator[pa.Table]:
    """Collect the items in chunks that exceed `chunk_bytes` by less than one item. Always yields at least one chunk."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), sanitize_utf8("text").alias("text")
    ).distinct()
    size = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    offsets_df = with_exclusive_prefix_sum(
        items_df.withColumn("lot", F.xxhash64("item_id", "text")),
        ["lot"],
        size,
        "before",
    )
    chunks_df = offsets_df.select(
        "item_id", "text", F.floor(F.col("before") / chunk_bytes).alias("part")
    )
    chunks_df, metrics = materialize_with_metrics(
        chunks_df, "benchmark", numbers=F.collect_set("part")
    )
    for chunk_id in sorted(metrics["numbers"]) or [0]:
        yield chunks_df.filter(F.col("part") == chunk_id).toArrow()


def with_benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    output_col: str = "hits",
    window: int = 13,
    chunk_bytes: int = 16 << 20,
) -> DataFrame:
    """Add or replace `output_col` with the overlap between each full `text` and `benchmark` (`item_id`, `text`).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. Items are split into n-grams of
    `window` words; a shorter item is one n-gram, and a null or wordless item has none. The column is a struct:

    - `n_words` and `n_hit`: the total word count and the count covered by matching n-grams. A null text has no words.
    - `spans`: the matched words as disjoint, zero-based, half-open ranges (`start`, `end`).
    - `items`: the distinct ids of matched items, sorted as strings. An item with a null id matches but isn't listed.

    Each broadcast covers at most roughly `chunk_bytes` of items. A larger benchmark takes one pass per chunk.
    """
    hits_df = documents.withColumn(output_col, F.lit(None).cast(_HITS_SCHEMA))
    for i, chunk in enumerate(_iter_benchmark_chunks(benchmark, chunk_bytes)):
        if i:
            hits_df = materialize(hits_df, "benchmark-hits")
        index = documents.sparkSession.sparkContext.broadcast(
            _build_ngram_index(chunk, window)
        )
        hits_df = hits_df.withColumn(output_col, _scan_texts(index, F.col(output_col)))
    return hits_df


def is_contaminated(hits: Column, min_percent: int = 5) -> Column:
    """Return whether a document has matches and they cover at least `min_percent` percent of its words."""
    return (hits["n_hit"] > 0) & (100 * hits["n_hit"] >= min_percent * hits["n_words"])


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Filter out contaminated rows. All other rows, including those with null or empty text, are returned unchanged."""
    hits_col = unique_column_name(documents, "hits")
    hits_df = with_benchmark_hits(documents, benchmark, hits_col, window)
    return hits_df.filter(~is_contaminated(F.col(hits_col), min_percent)).drop(hits_col)


def _remove_spans(text: pa.Scalar, spans: list[dict]) -> str | None:
    if not spans:
        return None
    raw = text.as_py()
    words = [word.span() for word in _MIXED_CASE_WORD.finditer(raw)]
    offsets = [
        0,
        *(
            pos
            for span in spans
            for pos in (words[span["start"]][0], words[span["end"] - 1][1])
        ),
        len(raw),
    ]
    return "".join(raw[start:end] for start, end in zip(offsets[::2], offsets[1::2]))


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window: int = 13
) -> DataFrame:
    """Remove matched spans from `text` without dropping any rows. Texts with no matches are unchanged."""

    def remove_batch_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(_remove_spans, texts, spans.to_pylist()), pa.string())

    hits_col = unique_column_name(documents, "hits")
    hits_df = with_benchmark_hits(documents, benchmark, hits_col, window)
    cleaned_text = map_text_batches(
        remove_batch_spans, "string", "text", F.col(hits_col)["spans"]
    )
    return hits_df.withColumn("text", F.coalesce(cleaned_text, "text")).drop(hits_col)
