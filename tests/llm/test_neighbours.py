import numpy as np
import pytest

from tallywing.llm.neighbours import build_index, search_index
from tallywing.llm.pruned_graph import beam_search, build_graph, robust_prune
from tests.helpers import assert_rows, create_df, collect_rows

RNG = np.random.default_rng(0)
VECTOR_DISTRIBUTIONS = {
    "uniform": RNG.normal(size=(5000, 64)),
    "clusters": RNG.normal(size=(50, 32)).repeat(60, axis=0)
    + 0.05 * RNG.normal(size=(3000, 32)),
    "a third near one vector": np.vstack(
        [RNG.normal(size=(2000, 64)), 1 + 0.01 * RNG.normal(size=(1000, 64))]
    ),
    "a third copies": np.vstack([RNG.normal(size=(2000, 64)), np.ones((1000, 64))]),
}


def create_vector_df(spark, vectors):
    return create_df(
        spark,
        "vec_id bigint, embedding array<float>",
        list(enumerate(vectors.tolist())),
    )


def brute_force_neighbours(vectors, query_ids):
    vectors = vectors.astype(np.float32).astype(float)
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")[:11].tolist()
            if vec_id != query_id
        ][:10]
        yield from (
            (query_id, rank, vec_id, distances[vec_id].item())
            for rank, vec_id in enumerate(nearest, start=1)
        )


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_recall_against_brute_force(spark, shape):
    vectors_df = create_vector_df(spark, VECTOR_DISTRIBUTIONS[shape])
    index = build_index(vectors_df)
    actual = {
        (row[0], row[2]): row[3]
        for row in collect_rows(
            search_index(index, vectors_df.filter("vec_id % 25 = 0"))
        )
    }
    exact = {
        (row[0], row[2]): row[3]
        for row in brute_force_neighbours(
            VECTOR_DISTRIBUTIONS[shape], range(0, len(VECTOR_DISTRIBUTIONS[shape]), 25)
        )
    }
    assert len(actual) == len(exact) and len(
        actual.keys() & exact.keys()
    ) >= 0.97 * len(exact)
    assert all(
        actual[pair] == pytest.approx(exact[pair], rel=1e-12)
        for pair in actual.keys() & exact.keys()
    )
    assert_rows(index.nodes.selectExpr("explode(vec_ids)"), vectors_df.select("vec_id"))


def test_ties_break_by_smallest_id_across_shards_and_blocks(spark):
    vectors = np.random.default_rng(1).integers(1, 4, size=(200, 3)).astype(float)
    vectors_df = create_vector_df(spark, vectors)
    assert_rows(
        search_index(build_index(vectors_df, shard_size=60), vectors_df, block_size=70),
        brute_force_neighbours(vectors, range(200)),
    )


def test_robust_prune_drops_occluded_edge_unless_relaxed():
    vectors = np.array([[0.0, 0], [1, 0], [2, 0], [0.6, 1.5], [-3, 0]])
    point = np.array([0])
    candidates = np.array([[4, 3, 2, 1, -1]])
    assert robust_prune(vectors, point, candidates, 4, 1.0).tolist() == [[1, 4, -1, -1]]
    assert robust_prune(vectors, point, candidates, 4, 1.2).tolist() == [[1, 4, 3, -1]]


def test_beam_search_expands_few_nodes():
    vectors = np.random.default_rng(2).normal(size=(3000, 6))
    beams, expanded = beam_search(
        vectors, build_graph(vectors, 12, 32, 1.2), vectors[::10], 8
    )
    assert (beams[:, 0] == np.arange(0, 3000, 10)).mean() > 0.99
    assert (expanded >= 0).sum(axis=1).mean() < 20
