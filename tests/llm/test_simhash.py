import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallywing.llm import simhash
from tallywing.llm.bk_trees import BKForest
from tallywing.llm.queries import simhash_groups
from tallywing.session import overridden
from tests.helpers import assert_rows, create_df


def label_connected_components(fingerprints):
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    labels = np.arange(len(fingerprints))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels


@pytest.fixture(scope="module")
def values():
    """Return random fingerprints, a dense cluster, a chain at Hamming distance 4, and pairs at distance 5."""
    rng = np.random.default_rng(0)

    def random_bitmask(num_bits, width=64):
        return sum(
            1 << bit for bit in rng.choice(width, num_bits, replace=False).tolist()
        )

    unrelated = [random_bitmask(32) for _ in range(300)]
    cluster = [unrelated[0] ^ random_bitmask(rng.integers(8), 30) for _ in range(600)]
    chain = np.bitwise_xor.accumulate(
        np.array([unrelated[1], *(random_bitmask(4) for _ in range(60))], np.uint64)
    ).tolist()
    near_misses = [value ^ random_bitmask(5) for value in unrelated[2:60]]
    return rng.permutation(
        np.unique(
            np.array(
                [*unrelated, *cluster, *chain, *near_misses, 0, 2**64 - 1], np.uint64
            )
        )
    )


def test_bk_forest_close_pairs_match_brute_force_within_each_shard(values, monkeypatch):
    monkeypatch.setattr("tallywing.llm.bk_trees._MAX_FRONTIER", 500)
    bounds = np.array([0, 1, 400, len(values)])
    shard_ids = np.searchsorted(bounds, np.arange(len(values)), "right")
    is_close = np.tril(np.bitwise_count(values[:, None] ^ values) <= 4, -1) & (
        shard_ids[:, None] == shard_ids
    )
    actual = [
        pair
        for a, b in BKForest(values, bounds).close_pairs(4)
        for pair in np.column_stack([a, b]).tolist()
    ]
    assert sorted(actual) == np.argwhere(is_close).tolist()


@pytest.mark.parametrize("uncertainty", [0.15, 0.25, 0.4])
def test_skipping_search_for_majority_component_preserves_connectivity(uncertainty):
    rng = np.random.default_rng(1)
    bit_scores = rng.normal(size=64) + rng.normal(
        0, uncertainty, (2000, 64)
    ) * rng.random((2000, 1))
    cluster = rng.permutation(
        np.unique(np.packbits(bit_scores > 0, axis=1).view(np.uint64))
    )
    assert (
        BKForest(cluster, np.array([0, len(cluster)])).leaders(4).tolist()
        == label_connected_components(cluster).tolist()
    )


@pytest.mark.parametrize("shard_size", [120, 2048])
def test_groups_match_brute_force_with_and_without_shard_splitting(
    spark, values, shard_size
):
    fingerprints_df = create_df(
        spark,
        "id bigint, fingerprint bigint",
        list(enumerate(values.view(np.int64).tolist())),
    )
    groups_df = simhash.fingerprint_groups(fingerprints_df, 4, shard_size)
    labels_df = groups_df.selectExpr("id", "min(id) OVER (PARTITION BY group)")
    assert_rows(labels_df, enumerate(label_connected_components(values).tolist()))


def test_shards_do_not_exceed_max_size(spark, values):
    fingerprints_df = create_df(
        spark,
        "fingerprint bigint",
        [(value,) for value in values.view(np.int64).tolist()],
    )
    assert (
        simhash._build_shards(fingerprints_df, 4, 120)
        .agg(F.max(F.size("members")))
        .first()[0]
        <= 120
    )
