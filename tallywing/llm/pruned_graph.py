"""A robust-pruned proximity graph over one shard of vectors (Subramanya et al., "DiskANN", 2019).

`edges` has one row of out-neighbours per vector, padded with -1. Searches are vectorized over batches of queries.
"""

import numpy as np

from tallywing.llm.arrays import concat_ranges, run_offsets

MAX_NODES = (1 << 19) - 1

_BATCH_SIZE = 256
_ENTRY_POINTS = 16
# A beam entry is packed into one sortable integer: the high bits of the squared distance, node id, and expanded flag.
_LOW_BITS_MASK = 2 * MAX_NODES + 1
_EMPTY = np.iinfo(np.int64).max


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _EMPTY, -1, (entries & _LOW_BITS_MASK) >> 1)


def beam_search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each query's nearest unexpanded node until its `beam_width` nearest candidates are all expanded.

    The first nodes of the graph are the entry points. Returns the final beams and all nodes expanded during the
    search, each with one row per query, padded with -1.
    """
    visited = np.zeros((len(queries), len(vectors) + 1), bool)
    visited[:, -1] = True
    beams = np.full((len(queries), beam_width), _EMPTY)
    expanded = []
    active = np.arange(len(queries))
    candidates = np.tile(np.arange(min(_ENTRY_POINTS, len(vectors))), (len(queries), 1))
    while len(active):
        rows, columns = np.nonzero(~visited[active[:, None], candidates])
        query_rows = active[rows]
        nodes = candidates[rows, columns]
        visited[query_rows, nodes] = True
        deltas = vectors.take(nodes, axis=0)
        deltas -= queries.take(query_rows, axis=0)
        entries = np.full(candidates.shape, _EMPTY)
        entries[rows, columns] = (
            _squared_norms(deltas).view(np.int64) & ~_LOW_BITS_MASK | nodes << 1
        )
        beams[active] = merged = np.sort(np.hstack([beams[active], entries]), axis=1)[
            :, :beam_width
        ]

        nearest_unexpanded = (merged & 1).argmin(axis=1)
        has_unexpanded = beams[active, nearest_unexpanded] & 1 == 0
        active = active[has_unexpanded]
        nearest_unexpanded = nearest_unexpanded[has_unexpanded]
        beams[active, nearest_unexpanded] |= 1
        expanded.append(np.full(len(queries), -1))
        expanded[-1][active] = _unpack_node_ids(beams[active, nearest_unexpanded])
        candidates = edges[expanded[-1][active]]
    return _unpack_node_ids(beams), np.column_stack(expanded)


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to `degree` neighbours from each node's distinct candidates, nearest first.

    A candidate is pruned if it is at least `alpha` times closer to a selected neighbour than to the node. Candidates
    that are closer by a smaller factor are deferred until no others remain, which prioritizes edges in new directions.
    """
    rows = np.arange(len(nodes))
    deltas = vectors[candidates] - vectors[nodes, None]
    sq_distances = _squared_norms(deltas)
    dot_products = deltas @ deltas.transpose(0, 2, 1)
    ranks = np.where(
        candidates < 0, np.inf, sq_distances.argsort(axis=1).argsort(axis=1)
    )
    deferred = np.zeros(candidates.shape, bool)
    selected = np.full((len(nodes), degree), -1)
    for slot in range(degree):
        best = (ranks + deferred * candidates.shape[1]).argmin(axis=1)
        selected[:, slot] = np.where(
            np.isfinite(ranks[rows, best]), candidates[rows, best], -1
        )
        sq_distances_to_best = (
            sq_distances[rows, best, None] + sq_distances - 2 * dot_products[rows, best]
        )
        deferred |= sq_distances_to_best <= sq_distances
        ranks[alpha**2 * sq_distances_to_best <= sq_distances] = ranks[rows, best] = (
            np.inf
        )
    return selected


def insertion_order(vectors: np.ndarray) -> np.ndarray:
    """Return a seeded random permutation that starts with the vector nearest to the centroid."""
    order = np.random.default_rng(0).permutation(len(vectors))
    return np.roll(
        order, -_squared_norms(vectors[order] - vectors.mean(axis=0)).argmin()
    )


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the graph by inserting vectors in order: search for candidates, prune them, then add reverse edges.

    A node may accumulate about 1.5 times `degree` edges before it is pruned again.
    """
    capacity = degree + max(1, degree // 2)
    edges = np.full((len(vectors), capacity), -1)
    inserted = 1
    while inserted < len(vectors):
        new_nodes = np.arange(
            inserted, min(len(vectors), inserted + min(inserted // 4 + 1, _BATCH_SIZE))
        )
        _, expanded = beam_search(
            vectors[:inserted], edges, vectors[new_nodes], beam_width
        )
        edges[new_nodes, :degree] = robust_prune(
            vectors, new_nodes, expanded, degree, alpha
        )
        inserted += len(new_nodes)

        targets = edges[new_nodes, :degree].ravel()
        sources = np.repeat(new_nodes, degree)
        order = np.argsort(targets, kind="stable")[np.count_nonzero(targets < 0) :]
        targets, sources = targets[order], sources[order]
        while len(targets):
            target_offsets = run_offsets(targets)
            slots = concat_ranges(
                (edges[targets[target_offsets[:-1]]] >= 0).sum(axis=1),
                np.diff(target_offsets),
            )
            fits = slots < capacity
            edges[targets[fits], slots[fits]] = sources[fits]
            targets, sources = targets[~fits], sources[~fits]
            if len(full_nodes := np.unique(targets)):
                edges[full_nodes, :degree] = robust_prune(
                    vectors, full_nodes, edges[full_nodes], degree, alpha
                )
                edges[full_nodes, degree:] = -1
    return edges
