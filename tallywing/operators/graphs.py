"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is materialized to shared scratch storage, so plans stay small and executor loss costs at most one iteration.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywing.operators.joins import null_safe_join, with_match_count
from tallywing.sources.scratch import materialize, materialize_with_count

_JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the root of each distinct `node` by following `parent` until it is null or not a known node.

    Returns `node`, `root` and `depth`; the last two are null if the path leads into a cycle. Uses pointer jumping: each
    node replaces its ancestor pointer with that ancestor's pointer, multiplying the distance covered in each iteration.
    """
    nodes = edges.select(F.col("node").alias("parent"))
    is_root = F.col("depth") == 0
    initial_state = with_match_count(edges, nodes, ["parent"], "depth").select(
        "node",
        F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("root"),
        "depth",
        is_root.alias("done"),
    )
    state, num_active = materialize_with_count(
        initial_state, "ancestors", ~F.col("done")
    )
    roots, resolved_dfs = state.filter("done"), []
    while num_active:
        active_df = state.filter("NOT done")
        pointers = reduce(DataFrame.union, resolved_dfs, active_df).toDF(
            "root", "next_root", "next_depth", "next_done"
        )
        for _ in range(_JUMPS_PER_PASS):
            # Roots have no pointer, so an unmatched ancestor is the root.
            active_df = active_df.join(pointers, "root", "left").select(
                "node",
                F.coalesce("next_root", "root").alias("root"),
                (F.col("depth") + F.coalesce("next_depth", F.lit(0))).alias("depth"),
                F.coalesce("next_done", F.lit(True)).alias("done"),
            )
        state, num_remaining = materialize_with_count(
            active_df, "ancestors", ~F.col("done")
        )
        resolved_dfs.append(state.filter("done"))
        # The active node closest to a root always resolves, so no progress means all remaining paths lead into cycles.
        num_active = num_remaining if num_remaining < num_active else 0
    unresolved_df = state.filter("NOT done").select("node")
    return (
        reduce(DataFrame.union, resolved_dfs, roots)
        .drop("done")
        .unionByName(unresolved_df, allowMissingColumns=True)
    )


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Select each node's leader: the minimum of the node and its neighbors under this iteration's ordering.

    Even iterations order nodes by value, which contracts a star centered on its smallest node in one step. Odd
    iterations order them by a reseeded hash, which shrinks any graph by a constant fraction.
    """

    def build_sort_key(endpoint_col: str) -> Column:
        priority = (
            F.xxhash64(F.lit(iteration), endpoint_col) if iteration % 2 else F.lit(0)
        )
        return F.struct(priority.alias("lot"), F.col(endpoint_col).alias("node"))

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(build_sort_key("a"), build_sort_key("b")).alias("best"),
    )
    return endpoints.groupBy("node").agg(F.min("best")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "new_a"), "a")
        .join(leaders.toDF("b", "new_b"), "b")
        .filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its connected `component`.

    Each iteration contracts nodes into a neighbor until no edges remain (Boegeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Labels are then propagated back through the contractions in reverse order.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    leader_mappings = []
    while True:
        leader_mappings.append(
            materialize(_select_leaders(edges, len(leader_mappings)), "leaders")
        )
        edges, num_edges = materialize_with_count(
            _contract_edges(edges, leader_mappings[-1]), "edges"
        )
        if not num_edges:
            break

    components = leader_mappings.pop().toDF("node", "component")
    for leaders in reversed(leader_mappings):
        resolved_df = null_safe_join(
            leaders, components.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        components = resolved_df.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components
