"""Market basket analysis. A basket is an array of distinct string `items`, so the item catalog bounds its size.

Pairs and larger itemsets are counted map-side with NumPy, in chunks of bounded size. Baskets are never reshuffled
or exploded into one row per pair or itemset.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.sources.scratch import materialize, materialize_with_count
from tallywing.sources.tasks import pickle_by_value

_ITEMS_PER_SLAB = 1_000_000
_SETS_PER_GROUP = 50_000
_WORDS_PER_STEP = 1 << 15


def to_baskets(df: DataFrame, basket: str, item: str) -> DataFrame:
    """Return the distinct `items` of each non-null basket."""
    return (
        df.dropna(subset=[basket, item])
        .groupBy(basket)
        .agg(F.collect_set(item).alias("items"))
        .select("items")
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch["items"])
        size += len(batch["items"].values)
        if size >= _ITEMS_PER_SLAB:
            yield pa.concat_arrays(buffer)
            buffer, size = [], 0
    if size:
        yield pa.concat_arrays(buffer)


def _concat_ranges(ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [end - size, end) for each pair of `ends` and `sizes`."""
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count item pairs by multiplying each chunk's sparse item-basket matrix by its transpose, one row at a time."""
    for baskets in _coalesce_batches(batches):
        item_names = baskets.flatten().unique().sort()
        codes = pc.index_in(baskets.flatten(), item_names).to_numpy()
        sizes = baskets.value_lengths().to_numpy().astype(np.int64)
        ends = np.cumsum(sizes)
        baskets_by_item = baskets.value_parent_indices().to_numpy()[np.argsort(codes)]
        pair_counts = []
        for code, basket_indices in enumerate(
            np.split(baskets_by_item, np.cumsum(np.bincount(codes))[:-1])
        ):
            row = np.bincount(
                codes[_concat_ranges(ends[basket_indices], sizes[basket_indices])]
            )
            paired_codes = code + np.flatnonzero(row[code:])
            pair_counts.append(
                np.stack(
                    [np.full(len(paired_codes), code), paired_codes, row[paired_codes]]
                )
            )
        a_codes, b_codes, counts = np.concatenate(pair_counts, axis=1)
        yield pa.record_batch(
            {"a": item_names.take(a_codes), "b": item_names.take(b_codes), "n": counts}
        )


def cooccurrence(baskets: DataFrame) -> DataFrame:
    """Return basket counts for each co-occurring item pair `a` < `b`: `n_both`, `n_a`, `n_b` and total `n_baskets`."""
    baskets, num_baskets = materialize_with_count(baskets, "baskets")
    partial_counts = baskets.mapInArrow(
        pickle_by_value(_count_pairs), "a string, b string, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("a", "b").agg(F.sum("n").alias("n_both")), "cooccurrence"
    )
    item_counts = counts.filter(F.col("a") == F.col("b"))
    return (
        counts.filter(F.col("a") != F.col("b"))
        .join(item_counts.select("a", F.col("n_both").alias("n_a")), "a")
        .join(item_counts.select("b", F.col("n_both").alias("n_b")), "b")
        .withColumn("n_baskets", F.lit(num_baskets).cast("long"))
    )


def _to_bitmaps(
    items: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each chunk as one row of `bitmaps`, in `items` order, with one bit per basket packed into 64-bit words."""
    for baskets in _coalesce_batches(batches):
        codes = pc.index_in(baskets.flatten(), pa.array(items))
        basket_indices = (
            baskets.value_parent_indices()
            .filter(codes.is_valid())
            .to_numpy()
            .astype(np.uint64)
        )
        bitmaps = np.zeros((len(items), -(-len(baskets) // 64)), np.uint64)
        np.bitwise_or.at(
            bitmaps,
            (codes.drop_null().to_numpy(), basket_indices // 64),
            1 << basket_indices % 64,
        )
        yield pa.record_batch({"bitmaps": [bitmaps.tobytes()]})


def _count_itemsets(
    items: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the support of each row's candidate `sets` in its `bitmaps`. All itemsets must be the same size."""
    for batch in batches:
        for chunk, group in zip(batch["bitmaps"], batch["sets"]):
            bitmaps = np.frombuffer(chunk.as_py(), np.uint64).reshape(len(items), -1)
            sets = group.values
            codes = (
                pc.index_in(sets.flatten(), pa.array(items))
                .to_numpy()
                .reshape(len(sets), -1)
            )
            counts = np.empty(len(sets), np.int64)
            step = max(_WORDS_PER_STEP // bitmaps.shape[1], 1)
            for start in range(0, len(sets), step):
                intersection = np.bitwise_and.reduce(
                    bitmaps[codes[start : start + step].T]
                )
                counts[start : start + step] = np.bitwise_count(intersection).sum(
                    axis=1
                )
            yield pa.record_batch({"items": sets, "n": counts}).filter(counts > 0)


def _generate_candidates(sets: DataFrame, size: int) -> DataFrame:
    """Generate candidates by merging pairs of sorted itemsets of length `size` that differ only in their last item."""
    split_df = sets.select(
        "items",
        F.slice("items", 1, size - 1).alias("stem"),
        F.col("items")[size - 1].alias("last"),
    )
    pairs = split_df.join(
        split_df.select("stem", F.col("last").alias("added")), "stem"
    ).filter("last < added")
    return pairs.select(F.array_append("items", F.col("added")).alias("items"))


def frequent_itemsets(
    baskets: DataFrame, min_percent: int, min_baskets: int
) -> DataFrame:
    """Return the sorted `items` and the `freq` of every itemset that meets the minimum support.

    Uses a level-wise search, as in Apriori: frequent itemsets of size k generate the candidates of size k + 1. Support
    is counted on basket bitmaps, so only candidates and counts are shuffled. Only the frequent single items are
    collected to the driver.
    """
    baskets, num_baskets = materialize_with_count(baskets.select("items"), "baskets")
    min_support = max(min_baskets, -(-num_baskets * min_percent // 100), 1)

    def filter_frequent(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy("items").agg(F.sum("n").alias("freq"))
        return materialize(totals.filter(F.col("freq") >= min_support), "frequent-sets")

    item_counts = (
        baskets.select(F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count("*").alias("n"))
    )
    levels = [filter_frequent(item_counts.select(F.array("item").alias("items"), "n"))]
    items = [row["items"][0] for row in levels[0].collect()]
    if len(items) < 2:
        return levels[0]
    bitmaps = materialize(
        baskets.mapInArrow(
            pickle_by_value(partial(_to_bitmaps, items)), "bitmaps binary"
        ),
        "bitmaps",
    )
    while True:
        candidates, num_candidates = materialize_with_count(
            _generate_candidates(levels[-1], len(levels)), "candidate-sets"
        )
        if not num_candidates:
            return reduce(DataFrame.union, levels)
        num_groups = -(-num_candidates // _SETS_PER_GROUP)
        groups = (
            candidates.withColumn("group", F.pmod(F.xxhash64("items"), num_groups))
            .repartition(num_groups, "group")
            .groupBy("group")
            .agg(F.collect_list("items").alias("sets"))
        )
        # Cross join bitmap chunks with candidate groups. Neither side is known to be small enough to broadcast.
        joined_df = bitmaps.hint("shuffle_replicate_nl").crossJoin(
            groups.select("sets")
        )
        counts = joined_df.mapInArrow(
            pickle_by_value(partial(_count_itemsets, items)),
            "items array<string>, n bigint",
        )
        levels.append(filter_frequent(counts))
