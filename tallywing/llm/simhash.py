"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and sharded BK-trees.

Fingerprints are deduplicated before searching, then sharded so that any two within the Hamming radius share a shard.
Each shard's tree is searched in the task that builds it. The trees are not broadcast: together they hold every
fingerprint, and all neighbours of a fingerprint can be found in the trees that contain it.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywing.llm.arrays import (
    WHITESPACE_DELIMITED_WORD,
    lengths_to_offsets,
    to_byte_buffer,
    map_text_batches,
    concat_ranges,
    slice_by_size,
    split_words,
)
from tallywing.llm.bk_trees import BKForest
from tallywing.llm.frames import unique_column_name
from tallywing.operators.graphs import connected_components
from tallywing.operators.joins import null_safe_join
from tallywing.sources.scratch import materialize, materialize_with_count
from tallywing.sources.tasks import pickle_by_value

_SEED = 42
_UNION_FIND_SIZE = 1 << 16


def _fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    words, text_offsets = split_words(texts, WHITESPACE_DELIMITED_WORD)
    space = pa.scalar(b" ", words.type)
    empty = pa.scalar(b"", words.type)
    data, word_offsets = to_byte_buffer(
        pc.binary_join_element_wise(words, space, empty)
    )
    widths = np.minimum(np.diff(text_offsets), shingle)
    shingle_counts = np.where(widths > 0, np.diff(text_offsets) - widths + 1, 0)
    starts = concat_ranges(text_offsets[:-1], shingle_counts)
    spans = map(
        slice,
        word_offsets[starts].data,
        (word_offsets[starts + np.repeat(widths, shingle_counts)] - 1).data,
    )
    shingles = map(data.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )

    # Count set bits eight positions at a time, using a per-text histogram of each hash byte's values.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    histogram_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
    bit_counts = [
        np.bincount(histogram_offsets + byte, minlength=256 * len(texts))
        .reshape(-1, 256)
        .astype(float)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1)
        .view("<i8")
        .ravel()
    )


def simhash(text: Column | str, shingle: int = 4) -> Column:
    """Return the 64-bit SimHash fingerprint of each full text as a long.

    Text is split on ASCII whitespace, with A-Z lowercased. Every run of `shingle` words, or all words if there are
    fewer, is joined with spaces and hashed with XXH64 (seed 42). A bit is set if it is set in more than half of these
    hashes. Null text or text with no words has fingerprint zero.
    """
    return map_text_batches(lambda texts: _fingerprints(texts, shingle), "long", text)


def _refine_masks(mask: Column, block_count: int) -> Column:
    """Split the bits outside `mask` round-robin into `block_count` blocks and return `mask` ORed with each block."""
    all_bits = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda n: F.call_function("shiftleft", F.expr("1L"), n),
    )
    unset_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(mask) == 0)

    def extend_mask(block_id: Column) -> Column:
        block = F.filter(unset_bits, lambda _, index: index % block_count == block_id)
        return F.aggregate(block, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.transform(F.sequence(F.lit(0), F.lit(block_count - 1)), extend_mask)


def _build_shards(fingerprints: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Return the sorted `members` of size-bounded shards. Any two fingerprints within `radius` share at least one.

    By the pigeonhole principle, fingerprints that differ in at most `radius` bits match on one of any `radius + 1`
    disjoint blocks of bits. A shard holds the fingerprints that match under a mask. Oversized shards are split again
    in the same way on their remaining bits.
    """
    shard_keys, finalized = ["mask", "bits"], []
    (initial_masks,) = (
        fingerprints.sparkSession.range(1)
        .select(_refine_masks(F.col("id"), radius + 1))
        .first()
    )
    members = fingerprints.withColumn("finer", F.lit(initial_masks).cast("array<long>"))
    while True:
        assignments = members.select("fingerprint", F.explode("finer").alias("mask"))
        assignments = assignments.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        needs_split = (F.col("count") > shard_size) & (
            64 - F.bit_count("mask") > radius
        )
        oversized = assignments.groupBy(*shard_keys).count().filter(needs_split)
        oversized, oversized_count = materialize_with_count(
            oversized.select(
                *shard_keys, _refine_masks(F.col("mask"), radius + 1).alias("finer")
            ),
            "crowded-shards",
        )
        if not oversized_count:
            break
        members = materialize(
            null_safe_join(assignments, oversized, shard_keys, "left"), "shards"
        )
        finalized.append(members.filter(F.col("finer").isNull()).drop("finer"))
    shards = reduce(DataFrame.union, finalized, assignments).groupBy(*shard_keys)
    return shards.agg(
        F.sort_array(F.collect_set("fingerprint")).alias("members")
    ).filter(F.size("members") > 1)


def fingerprint_groups(
    fingerprints: DataFrame, radius: int = 4, shard_size: int = 2048
) -> DataFrame:
    """Add `group`, the connected component id, where `fingerprint`s within Hamming distance `radius` are adjacent.

    The components are exact. Each shard emits at most one edge per member, however many pairs match within it.
    """

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            for row_slice in slice_by_size(sizes, _UNION_FIND_SIZE):
                values = batch["members"][row_slice].flatten().to_numpy()
                roots = values[
                    BKForest(
                        values.view(np.uint64), lengths_to_offsets(sizes[row_slice])
                    ).leaders(radius)
                ]
                yield pa.record_batch(
                    {"a": roots[roots != values], "b": values[roots != values]}
                )

    shards = _build_shards(
        fingerprints.select("fingerprint").distinct(), radius, shard_size
    )
    edges = shards.select("members").mapInArrow(
        pickle_by_value(generate_edges), "a long, b long"
    )
    components = connected_components(edges).toDF("fingerprint", "group")
    grouped = null_safe_join(fingerprints, components, ["fingerprint"], "left")
    return grouped.withColumn("group", F.coalesce("group", "fingerprint"))


def _group_documents(
    documents: DataFrame, key: Column, shingle: int, radius: int
) -> DataFrame:
    fingerprints = documents.select(
        key.alias("key"), simhash("text", shingle).alias("fingerprint")
    )
    return fingerprint_groups(materialize(fingerprints, "fingerprints"), radius)


def near_duplicates(
    documents: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most `radius` bits, including those with no words or a
    null id. `component_id` is null only if every id in the component is null. Duplicate rows are preserved, and
    other columns are ignored.
    """
    grouped = materialize(
        _group_documents(documents, F.col("doc_id"), shingle, radius), "groups"
    )
    component_ids = grouped.groupBy("group").agg(F.min("key").alias("component_id"))
    return null_safe_join(grouped, component_ids, ["group"]).select(
        F.col("key").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Deduplicate each `near_duplicates` group, keeping the row with the smallest `doc_id` unchanged.

    Null ids sort last. Ties on id are broken by a hash of the text, and only one copy of a duplicate row is kept.
    """
    key = F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64("text").alias("digest")
    )
    key_col = unique_column_name(documents, "key")
    row_number_col = unique_column_name(documents, "copy")
    canonical_keys = (
        _group_documents(documents, key, shingle, radius)
        .groupBy("group")
        .agg(F.min("key").alias(key_col))
    )
    # Match the materialized key's exact type so the join needs no cast and reuses the window's shuffle of the texts.
    return (
        documents.withColumn(key_col, key.cast(canonical_keys.schema[key_col].dataType))
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(F.col(row_number_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )
