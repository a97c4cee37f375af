"""Approximate nearest neighbour search by Euclidean distance, using one robust-pruned graph per shard.

Vector tables have `vec_id` and `embedding` columns. A row is dropped if its id is null, or if its vector is null, all
zeros, or has a null or non-finite component. Rows are deduplicated. Only vectors of the same dimension are compared.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallywing.llm.arrays import (
    lengths_to_offsets,
    list_array,
    concat_ranges,
    run_offsets,
)
from tallywing.llm.pruned_graph import (
    MAX_NODES,
    beam_search,
    build_graph,
    insertion_order,
)
from tallywing.sources.scratch import materialize, materialize_with_count
from tallywing.sources.tasks import pickle_by_value

_QUERY_BATCH_SIZE = 256
_TASKS_PER_CORE = 64
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "digest": pa.int64(),
        "vec_id": pa.int64(),
        "distance": pa.float64(),
    }
)


class GraphIndex(NamedTuple):
    """A sharded graph index. `nodes` has one row per distinct vector in a shard: its node id, `vec_ids` and `edges`."""

    nodes: DataFrame
    shard_count: int


def _materialize_valid_vectors(vectors: DataFrame, label: str) -> tuple[DataFrame, int]:
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    valid_vectors = (
        vectors.select(F.col("vec_id").cast("long"), "embedding")
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("embedding", lambda value: value != 0)
        )
        .distinct()
        .withColumns(
            {"length": F.size("embedding"), "digest": F.xxhash64("vec_id", "embedding")}
        )
    )
    return materialize_with_count(valid_vectors, label)


def _to_matrix(lists: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return (
        lists.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(dtype)
        .reshape(len(lists), -1)
    )


def _bucket_id(bucket_count: int) -> Column:
    return F.pmod("digest", F.lit(bucket_count)).cast("int")


def _explode_bucket_ids(bucket_count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(bucket_count - 1)))


def build_index(
    vectors: DataFrame,
    shard_size: int = 4096,
    degree: int = 32,
    beam_width: int = 64,
    alpha: float = 1.2,
) -> GraphIndex:
    """Build a graph index over all valid vectors, in shards of about `shard_size` rows.

    Rows are hash-partitioned on id and vector, so duplicates and dense clusters spread evenly. Within a shard,
    identical vectors share one node. Each node's `degree` edges are selected by robust pruning, with relaxation factor
    `alpha`, from the nodes expanded by a beam search of width `beam_width`.
    """
    if 2 * shard_size > MAX_NODES:
        raise ValueError(f"shard_size can be at most {MAX_NODES // 2}.")

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("vec_id", "ascending"), ("digest", "ascending")])
        matrix = _to_matrix(shard["embedding"], np.float64)
        _, unique_indices, inverse = np.unique(
            matrix, axis=0, return_index=True, return_inverse=True
        )
        order = insertion_order(matrix[unique_indices])
        unique_indices = unique_indices[order]
        row_to_node = np.argsort(order)[inverse]
        edges = build_graph(matrix[unique_indices], degree, beam_width, alpha).astype(
            np.int32
        )
        ids = shard["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
        return (
            shard.select(["length", "shard", "embedding"])
            .take(unique_indices)
            .append_column("node", pa.array(range(len(unique_indices)), pa.int32()))
            .append_column(
                "vec_ids", list_array(ids, lengths_to_offsets(np.bincount(row_to_node)))
            )
            .append_column(
                "edges",
                list_array(edges.ravel(), np.arange(len(edges) + 1) * edges.shape[1]),
            )
        )

    valid_vectors, row_count = _materialize_valid_vectors(vectors, "vectors")
    shard_count = max(1, -(-row_count // shard_size))
    embedding_type = valid_vectors.schema["embedding"].dataType.simpleString()
    schema = f"length int, shard int, embedding {embedding_type}, node int, vec_ids array<long>, edges array<int>"
    shards = _partition_and_group(
        valid_vectors.withColumn("shard", _bucket_id(shard_count)),
        F.col("shard"),
        shard_count,
    )
    nodes = shards.applyInArrow(pickle_by_value(build_shard), schema)
    return GraphIndex(materialize(nodes, "graph-index"), shard_count)


def _partition_and_group(
    df: DataFrame, group_id: Column, group_count: int
) -> GroupedData:
    """Group rows by vector dimension and `group_id`, assigning the `group_count` ids to partitions round-robin.

    Groups are small but compute-heavy, so hash partitioning or size-based coalescing could overload a single task.
    """
    task_count = min(
        group_count, _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    keyed = df.withColumns(
        {"group": group_id, "task": (group_id % task_count).cast("int")}
    )
    return keyed.repartitionById(task_count, "task").groupBy("task", "group", "length")


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, beam_width: int
) -> pa.Table:
    """Return the `k` nearest rows in each query's final beam."""
    if not len(nodes) or not len(queries):
        return _RESULT_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    vectors = _to_matrix(nodes["embedding"], np.float64)
    edges = _to_matrix(nodes["edges"], np.int64)
    id_lists = nodes["vec_ids"].combine_chunks()
    ids = id_lists.flatten().to_numpy()
    id_offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_vectors = _to_matrix(batch["embedding"], np.float64)
        query_ids = batch["vec_id"].to_numpy()
        beams, _ = beam_search(vectors, edges, query_vectors, beam_width)
        query_rows = np.nonzero(beams >= 0)[0]
        hits = beams[beams >= 0]
        distances = np.sqrt(
            np.square(vectors[hits] - query_vectors[query_rows]).sum(axis=1)
        )
        # Ties go to the smaller id, so only a node's first k ids can qualify. Take one extra in case of a self-match.
        repeats = np.minimum(np.diff(id_offsets)[hits], k + 1)
        query_rows = query_rows.repeat(repeats)
        distances = distances.repeat(repeats)
        hits = ids[concat_ranges(id_offsets[hits], repeats)]
        order = np.lexsort((hits, distances, query_rows))
        order = order[hits[order] != query_ids[query_rows[order]]]
        query_offsets = run_offsets(query_rows[order])
        top_k = order[
            concat_ranges(query_offsets[:-1], np.minimum(np.diff(query_offsets), k))
        ]
        columns = [
            query_ids[query_rows[top_k]],
            batch["digest"].to_numpy()[query_rows[top_k]],
            hits[top_k],
            distances[top_k],
        ]
        results.append(pa.table(columns, _RESULT_SCHEMA))
    return pa.concat_tables(results)


def search_index(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 96,
    block_size: int = 16_384,
) -> DataFrame:
    """Run a beam search on every shard and return `query_id`, `rank` (1-based), `vec_id` and `distance`.

    Each valid query gets up to `k` of the nearest rows found, excluding those with its own id. Ties go to the
    smaller id. Distances are exact, in double precision. Queries that share an id are ranked separately.
    Each task processes one shard and one block of about `block_size` queries at a time.
    """
    queries, query_count = _materialize_valid_vectors(queries, "queries")
    block_count = max(1, -(-query_count // block_size))
    pair_id = F.col("shard").cast("long") * block_count + F.col("block")
    pair_count = index.shard_count * block_count
    shard_queries = queries.withColumn("block", _bucket_id(block_count)).withColumn(
        "shard", _explode_bucket_ids(index.shard_count)
    )
    nodes = index.nodes.withColumn("block", _explode_bucket_ids(block_count))

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, k, max(beam_width, k + 1))

    cogrouped = _partition_and_group(nodes, pair_id, pair_count).cogroup(
        _partition_and_group(shard_queries, pair_id, pair_count)
    )
    candidates = cogrouped.applyInArrow(
        pickle_by_value(search),
        "query_id long, digest long, vec_id long, distance double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "digest").orderBy("distance", "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    ).filter(F.col("rank") <= k)
