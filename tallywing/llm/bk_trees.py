"""BK-trees of 64-bit fingerprints (Burkhard and Keller, "Some approaches to best-match file searching", 1973).

A node's children are keyed by their Hamming distance to it, and a child's whole subtree has that same distance. By
the triangle inequality, a query at distance d from the node need only follow the keys within the search radius of d.
The trees of many shards are built and searched together, level by level.
"""

from collections.abc import Iterator

import numpy as np

from tallywing.llm.arrays import offsets_to_segment_ids, concat_ranges

_NUM_EDGE_KEYS = 65
_MAX_FRONTIER = 1 << 16


class BKForest:
    """One BK-tree per segment of `values`. A node's ID is its index in `values` and is greater than its parent's."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        self._values = values
        self._roots = bounds[offsets_to_segment_ids(bounds)]
        self._ends = bounds[offsets_to_segment_ids(bounds) + 1]
        edges = [np.empty(0, np.int64)]
        children = [np.empty(0, np.int64)]
        pending = np.flatnonzero(self._roots != np.arange(len(values)))
        parents = self._roots[pending]
        while len(pending):
            edge_keys = parents * _NUM_EDGE_KEYS + np.bitwise_count(
                values[pending] ^ values[parents]
            )
            new_edges, first_indices, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(pending[first_indices])
            parents = children[-1][inverse]
            pending, parents = pending[pending != parents], parents[pending != parents]
        edges = np.concatenate(edges)
        order = np.argsort(edges)
        self._edges = edges[order]
        self._children = np.concatenate(children)[order]

    def close_pairs(
        self, radius: int, limits: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of index pairs for values in the same tree within Hamming distance `radius`.

        Each value is compared only with indices below its entry in `limits`, which defaults to its own index.
        """
        limits = np.arange(len(self._values)) if limits is None else limits
        active_queries = np.flatnonzero(self._roots < limits)
        frontiers = [(active_queries, self._roots[active_queries])]
        while frontiers:
            queries, nodes = frontiers.pop()
            if len(queries) > _MAX_FRONTIER:
                frontiers.append((queries[_MAX_FRONTIER:], nodes[_MAX_FRONTIER:]))
                queries = queries[:_MAX_FRONTIER]
                nodes = nodes[:_MAX_FRONTIER]
            distances = np.bitwise_count(
                self._values[queries] ^ self._values[nodes]
            ).astype(np.int64)
            yield queries[distances <= radius], nodes[distances <= radius]

            starts = np.searchsorted(
                self._edges, nodes * _NUM_EDGE_KEYS + np.maximum(distances - radius, 0)
            )
            counts = (
                np.searchsorted(
                    self._edges,
                    nodes * _NUM_EDGE_KEYS
                    + np.minimum(distances + radius + 1, _NUM_EDGE_KEYS),
                )
                - starts
            )
            queries = np.repeat(queries, counts)
            nodes = self._children[concat_ranges(starts, counts)]
            if (below_limit := nodes < limits[queries]).any():
                frontiers.append((queries[below_limit], nodes[below_limit]))

    def leaders(self, radius: int) -> np.ndarray:
        """Return the lowest index in each value's connected component, linking same-tree values within `radius`.

        Uses union-find. With many near-duplicates, cheap searches at small radii already merge most of a tree into
        one component. Any remaining link has an endpoint outside that majority component, so only the values
        outside it are queried at larger radii.
        """
        all_nodes = np.arange(len(self._values))
        leaders = np.arange(len(self._values))

        def find(nodes: np.ndarray) -> np.ndarray:
            while not np.array_equal(
                grandparents := leaders[leaders[nodes]], leaders[nodes]
            ):
                leaders[nodes] = grandparents
            return grandparents

        for search_radius in sorted({min(1, radius), min(2, radius), radius}):
            in_majority = (
                2 * np.bincount(find(all_nodes))[leaders] > self._ends - self._roots
            )
            tree_has_majority = np.isin(self._roots, self._roots[in_majority])
            for a, b in self.close_pairs(
                search_radius,
                np.select([in_majority, tree_has_majority], [0, self._ends], all_nodes),
            ):
                while len(a):
                    a, b = find(a), find(b)
                    a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
                    np.minimum.at(leaders, a, b)
        return find(all_nodes)
