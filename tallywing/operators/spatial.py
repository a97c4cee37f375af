"""Exact neighbour searches over points with `name` and `place` columns (see `functions.geo`).

A fixed-grid join compares all pairs within a cell, so its cost is quadratic in point density. These searches adapt
the cell size to the density instead, so they stay efficient in dense areas and with duplicate coordinates.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywing.functions import geo
from tallywing.operators.graphs import connected_components
from tallywing.operators.joins import null_safe_join
from tallywing.operators.ranking import top_per_group
from tallywing.operators.sequences import assign_ordered_chunks
from tallywing.sources.scratch import materialize, materialize_with_count

_SMALLEST_CELL_M = 0.001
# Precision limit of the `place` coordinates.
_FINEST_CELL_M = 1e-9
_POINT, _BOX = ("place", "place"), ("low", "high")


def with_cells(
    rows: DataFrame, side: str | float, margin_m: str | int, box: geo.Box = _POINT
) -> DataFrame:
    """Explode each row into one row per grid `cell` that overlaps its point or bounding box, buffered by `margin_m`.

    The planner's size estimate ignores the added rows, so a merge hint keeps the result from being broadcast.
    """
    for axis in geo.AXES:
        lower = f"{box[0]}.{axis} - ({margin_m})"
        upper = f"{box[1]}.{axis} + ({margin_m})"
        indexes = f"sequence(floor(({lower}) / double({side})), floor(({upper}) / double({side})))"
        rows = rows.selectExpr("*", f"explode({indexes}) AS {axis}")
    return rows.withColumn("cell", F.struct(*geo.AXES)).drop(*geo.AXES).hint("merge")


def _z_order() -> Column:
    """Return the Z-order (Morton) code of `place`. Points with close codes are usually close in space."""

    def spread_bits(angle: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit between adjacent bits.
        return F.conv(F.bin(F.floor((angle + 4) * (1 << 28))), 4, 10).cast("long")

    latitude = F.asin(F.col("place.z") / geo.EARTH_RADIUS_M)
    longitude = F.atan2("place.y", "place.x")
    return 2 * spread_bits(latitude) + spread_bits(longitude)


def _nearest_in_cells(
    probes: DataFrame, points: DataFrame, count: int, leaf_size: int
) -> DataFrame:
    """Return the top `count` points by `distance_m`, then name, for each query `place` from the cells it probes.

    A cell is searched by brute force only if it has at most `leaf_size` points or at most `leaf_size` probes. In a
    dense cell, only the first few points by name are compared and the rest are split into subcells. A subcell is
    probed only if its bounding box and minimum name could still improve on the query's current results.
    """
    cell_key = ["side", "cell"]
    order_cols = ["distance_m", "neighbour"]
    previous_results = []

    def find_large_cells(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*cell_key)
            .count()
            .filter((F.col("count") > leaf_size) & (F.col("side") > _FINEST_CELL_M))
        )

    while True:
        dense_cells, num_dense = materialize_with_count(
            find_large_cells(
                points.join(find_large_cells(probes), cell_key, "left_semi")
            ),
            "crowded-cells",
        )
        candidates = points
        if num_dense:
            top_points = top_per_group(
                points.join(dense_cells, cell_key, "left_semi"),
                cell_key,
                ["neighbour"],
                4 * count,
            )
            top_points = materialize(top_points.drop("rank"), "leading-points")
            candidates = points.join(dense_cells, cell_key, "left_anti").unionByName(
                top_points
            )
        pairs = (
            probes.join(candidates, cell_key)
            .withColumn("gap", geo.gap("place", "other"))
            .filter("gap < (reach + 1) * (reach + 1)")
            .select(
                "place",
                geo.squared_chord_to_metres(F.col("gap")).alias("distance_m"),
                "neighbour",
            )
        )
        nearest = top_per_group(
            reduce(DataFrame.union, previous_results, pairs),
            ["place"],
            order_cols,
            count,
        )
        if not num_dense:
            return nearest

        nearest = materialize(nearest, "closest-points")
        previous_results = [nearest.drop("rank")]
        points = materialize(
            points.join(dense_cells, cell_key, "left_semi")
            .join(top_points, [*cell_key, "neighbour"], "left_anti")
            .select(
                "neighbour",
                "other",
                F.struct(*cell_key).alias("parent"),
                (F.col("side") / 4).alias("side"),
            )
            .withColumn("cell", geo.cartesian_grid_cell("other", "side")),
            "crowded-points",
        )
        boxes = points.groupBy("parent", *cell_key).agg(
            F.min("neighbour").alias("neighbour"), *geo.bounding_box("other")
        )
        kth_nearest = nearest.filter(F.col("rank") == count).select(
            "place", F.struct(*order_cols).alias("to_beat")
        )
        probes = materialize(
            probes.select("place", "reach", F.struct(*cell_key).alias("parent"))
            .join(kth_nearest, "place", "left")
            .join(boxes, "parent")
            .withColumn(
                "distance_m",
                geo.squared_chord_to_metres(geo.min_squared_distance(_POINT, _BOX)),
            )
            .filter(
                F.coalesce(
                    F.struct(*order_cols) < F.col("to_beat"),
                    F.col("distance_m") <= F.col("reach"),
                )
            )
            .select("place", "reach", *cell_key),
            "cell-visits",
        )
        points = points.drop("parent")


def nearest_neighbours(
    points: DataFrame, count: int, radius_m: int, leaf_size: int = 512
) -> DataFrame:
    """Return `name`, `rank`, `neighbour` and `distance_m` for each point's nearest neighbours, breaking ties by name.

    A point's neighbours in Z-order give an upper bound on its search radius, and only cells of about that size are
    probed. These hold few points, unless many lie at the same distance in whole metres; see `_nearest_in_cells`.
    `points` is read twice.
    """
    # Among co-located points, only the first few by name can be neighbours, and one search serves them all.
    candidates = top_per_group(points, ["place"], ["name"], count + 1)
    candidates = assign_ordered_chunks(
        candidates.withColumn("curve", _z_order()), ["curve"]
    )

    z_order_window = Window.partitionBy("chunk").orderBy("curve", "name")
    adjacent_cols = {
        f"around_{count + offset}": F.lag("place", offset).over(z_order_window)
        for offset in range(-count, count + 1)
    }
    squared_distances = F.sort_array(
        F.array(
            *(
                F.coalesce(geo.gap("place", column), F.lit(math.inf))
                for column in adjacent_cols
            )
        )
    )
    queries = (
        candidates.withColumns(adjacent_cols)
        .filter(F.col("rank") == 1)
        .select("place", squared_distances[count].alias("gap"))
        .select(
            "place",
            F.least(geo.squared_chord_to_metres(F.col("gap")), F.lit(radius_m)).alias(
                "reach"
            ),
        )
        .withColumn("side", F.pow(4, F.ceil(F.log(4.0, F.col("reach") + 2))))
    )
    cell_sides = [
        4.0**level for level in range(1, math.ceil(math.log(radius_m + 3, 4)) + 1)
    ]
    indexed_points = candidates.select(
        F.col("name").alias("neighbour"),
        F.col("place").alias("other"),
        F.explode(F.lit(cell_sides)).alias("side"),
    ).withColumn("cell", geo.cartesian_grid_cell("other", "side"))
    probes = with_cells(materialize(queries, "searches"), "side", "reach + 1")
    nearest = (
        _nearest_in_cells(probes, indexed_points, count + 1, leaf_size)
        .filter(F.col("distance_m") <= radius_m)
        .groupBy("place")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_m", "neighbour"))).alias(
                "closest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("closest", lambda entry: entry["neighbour"] != F.col("name")), 1, count
    )
    return (
        null_safe_join(points, nearest, ["place"])
        .select("name", F.posexplode(neighbours).alias("offset", "entry"))
        .select(
            "name",
            (F.col("offset") + 1).alias("rank"),
            "entry.neighbour",
            "entry.distance_m",
        )
    )


def _select_partial_result(
    rows: DataFrame,
    keys: Sequence[str],
    count_expr: str,
    squared_distance_expr: str = "NULL",
) -> DataFrame:
    return rows.selectExpr(
        *keys,
        "name",
        f"bigint({count_expr}) AS num_points",
        f"double({squared_distance_expr}) AS gap",
    )


def _pairs_within_radius(
    probes: DataFrame, points: DataFrame, join_keys: list[str], radius_m: int
) -> DataFrame:
    pairs = probes.hint("merge").join(
        points.withColumnsRenamed({"name": "neighbour", "place": "other"}), join_keys
    )
    return pairs.withColumn("gap", geo.gap("place", "other")).filter(
        F.col("gap") < geo.squared_chord_threshold(radius_m)
    )


def _count_in_dense_cells(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    side: float,
    radius_m: int,
    leaf_size: int,
) -> list[DataFrame]:
    """Return partial counts and candidate minimum squared distances per origin, subdividing cells as needed."""
    origin_key = [*keys, "name"]
    cell_key = [*keys, "cell"]
    threshold = geo.squared_chord_threshold(radius_m)
    # An origin that is also in `points` matches itself once, so start its count at -1.
    partial_results = [
        _select_partial_result(points.join(probes, origin_key, "left_semi"), keys, "-1")
    ]
    probes = probes.withColumn("counting", F.lit(True))
    is_contained = F.col("far") < threshold
    needs_count = F.col("counting") & ~is_contained
    while True:
        points = points.withColumn("cell", geo.cartesian_grid_cell("place", side))
        cells = points.groupBy(*cell_key).agg(
            F.count("*").alias("size"), *geo.bounding_box("place")
        )
        is_large = (F.col("size") > leaf_size) & F.lit(side > _SMALLEST_CELL_M)
        hot_cells = (
            probes.groupBy(*cell_key).agg(F.count("*").alias("size")).filter(is_large)
        )
        dense_cells = cells.filter(is_large).join(hot_cells, cell_key, "left_semi")
        dense_cells, num_dense = materialize_with_count(dense_cells, "crowded-cells")
        leaf_points = (
            points.join(dense_cells, cell_key, "left_anti") if num_dense else points
        )
        pairs = _pairs_within_radius(probes, leaf_points, cell_key, radius_m)
        partial_results.append(
            _select_partial_result(
                pairs, keys, "counting", "if(neighbour <> name, gap, NULL)"
            )
        )
        if not num_dense:
            return partial_results

        overlaps = (
            probes.join(dense_cells, cell_key)
            .withColumns(
                {
                    "near": geo.min_squared_distance(_POINT, _BOX),
                    "far": geo.max_squared_distance(_POINT, _BOX),
                }
            )
            .filter(F.col("near") < threshold)
            .withColumn("best", F.min("far").over(Window.partitionBy(*origin_key)))
            .withColumn(
                "open",
                needs_count
                | (
                    geo.squared_chord_to_metres(F.col("near"))
                    < geo.squared_chord_to_metres(F.col("best"))
                ),
            )
        )
        overlaps, num_unresolved = materialize_with_count(
            overlaps, "cell-visits", F.col("open")
        )
        partial_results.append(
            _select_partial_result(
                overlaps.filter(is_contained), keys, "if(counting, size, 0)", "far"
            )
        )
        if not num_unresolved:
            return partial_results
        side /= 4
        points = materialize(
            points.join(dense_cells, cell_key, "left_semi"), "crowded-points"
        )
        probes = with_cells(overlaps.filter("open"), side, 0, _BOX)
        probes = probes.select(
            *origin_key, "place", needs_count.alias("counting"), "cell"
        )


def _filter_hot_keys(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Return the rows whose key occurs more than `size` times."""
    if not keys:
        return rows
    # Materialize so the keys are broadcast only when there are few; otherwise a skewed partition can be split.
    hot_keys = materialize(
        rows.groupBy(*keys).count().filter(F.col("count") > size).select(*keys),
        "common-keys",
    )
    return rows.join(hot_keys, list(keys), "left_semi")


def count_within(
    origins: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    radius_m: int,
    leaf_size: int = 512,
    applies: Column | None = None,
) -> DataFrame:
    """Return `num_points` and `nearest_m` per origin, over the other points with matching keys within `radius_m`.

    `points` may omit some key columns. A point then matches every value of those keys that satisfies `applies`, a
    predicate on the keys and the point's other columns, without being replicated per value.

    On both sides, the keys and name must be non-null and uniquely identify a row. `origins` is read several times and
    `points` at most twice. Pairwise comparison is limited to cells where either side has at most `leaf_size` rows,
    which keeps its cost linear. Any other cell is counted in bulk if it lies entirely within an origin's radius, and
    subdivided only if it straddles the boundary or may contain the nearest point.
    """
    side = 2.0 * (radius_m + 1)
    cell_key = [*keys, "cell"]
    applies = F.lit(True) if applies is None else applies
    origins = origins.select(*keys, "name", "place")
    probes = with_cells(origins, side, radius_m + 1)
    points = points.withColumn("cell", geo.cartesian_grid_cell("place", side))
    join_keys = [key for key in cell_key if key in points.columns]

    # An origin probes each cell only once, so keys with few origins have no hot cells and can skip the per-cell count.
    hot_key_probes = with_cells(
        _filter_hot_keys(origins, keys, leaf_size), side, radius_m + 1
    )
    hot_cells = (
        hot_key_probes.groupBy(*cell_key)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > leaf_size)
    )
    hot_cells, num_hot = materialize_with_count(
        hot_cells.select(*cell_key), "busy-cells"
    )
    leaf_probes = probes.join(hot_cells, cell_key, "left_anti") if num_hot else probes
    pairs = (
        _pairs_within_radius(leaf_probes, points, join_keys, radius_m)
        .filter(applies)
        .filter("neighbour <> name")
    )
    partial_results = [
        _select_partial_result(origins, keys, "0"),
        _select_partial_result(pairs, keys, "1", "gap"),
    ]
    if num_hot:
        points = materialize(
            points.join(hot_cells, join_keys)
            .filter(applies)
            .select(*keys, "name", "place"),
            "busy-points",
        )
        probes = probes.join(hot_cells, cell_key, "left_semi").hint("merge")
        partial_results += _count_in_dense_cells(
            probes, points, keys, side, radius_m, leaf_size
        )

    grouped = reduce(DataFrame.union, partial_results).groupBy(*keys, "name")
    return grouped.agg(
        F.sum("num_points").alias("num_points"),
        geo.squared_chord_to_metres(F.min("gap")).alias("nearest_m"),
    )


def _summarize_cells(locations: DataFrame, side: float, sample_size: int) -> DataFrame:
    """Return a `node` struct per non-empty cell with its index, minimum name, size, bounding box and a sample."""
    indexed_locations = locations.withColumn(
        "cell", geo.cartesian_grid_cell("place", side)
    )
    samples = (
        top_per_group(
            indexed_locations, ["cell"], [F.xxhash64("place"), "place"], sample_size
        )
        .groupBy("cell")
        .agg(F.collect_list("place").alias("sample"))
    )
    cells = indexed_locations.groupBy("cell").agg(
        F.min("name").alias("name"),
        F.count("*").alias("size"),
        *geo.bounding_box("place"),
    )
    return materialize(
        cells.join(samples, "cell").select(F.struct("*").alias("node")),
        "cell-summaries",
    )


def _key_by_parent_cell(nodes: DataFrame, side: float, alias: str) -> DataFrame:
    return nodes.select(
        geo.cartesian_grid_cell("node.low", side).alias(f"{alias}_cell"),
        F.col("node").alias(alias),
    )


def _find_linked_cells(
    locations: DataFrame,
    cells: DataFrame,
    side: float,
    max_distance_m: int,
    sample_size: int,
) -> DataFrame:
    """Return edges (`a`, `b`), by cell name, between cells with a pair of locations within `max_distance_m`.

    Sampled locations confirm most edges, and bounding boxes prune most other pairs. Only unresolved cell pairs are
    subdivided, and their subcells are tested the same way.
    """
    threshold = geo.squared_chord_threshold(max_distance_m)
    edges = []
    pairs = (
        with_cells(
            cells.toDF("one"), 4 * side, max_distance_m + 1, ("one.low", "one.high")
        )
        .join(
            _key_by_parent_cell(cells, 4 * side, "other"),
            F.expr("cell = other_cell AND one.name < other.name"),
        )
        .selectExpr("one", "other", "one.name AS a", "other.name AS b")
    )
    while True:
        tested_pairs = (
            pairs.filter(
                geo.min_squared_distance(
                    ("one.low", "one.high"), ("other.low", "other.high")
                )
                < threshold
            )
            .withColumn("here", F.explode("one.sample"))
            .withColumn("there", F.explode("other.sample"))
            .groupBy(
                "a",
                "b",
                F.col("one.cell").alias("one_cell"),
                F.col("other.cell").alias("other_cell"),
            )
            .agg(
                F.bool_or(geo.gap("here", "there") < threshold).alias("linked"),
                F.max(F.greatest("one.size", "other.size")).alias("size"),
            )
            .filter(F.col("linked") | (F.col("size") > sample_size))
        )
        tested_pairs, num_unresolved = materialize_with_count(
            tested_pairs, "cell-pairs", ~F.col("linked")
        )
        edges.append(tested_pairs.filter("linked").select("a", "b"))
        if not num_unresolved:
            return reduce(DataFrame.union, edges)

        unresolved_pairs = tested_pairs.join(edges[-1], ["a", "b"], "left_anti")
        unresolved_cells = unresolved_pairs.select(
            F.explode(F.array("one_cell", "other_cell")).alias("involved")
        )
        locations = locations.join(
            unresolved_cells,
            geo.cartesian_grid_cell("place", side) == F.col("involved"),
            "left_semi",
        )
        locations = materialize(locations, "places")
        subcells = _summarize_cells(locations, side / 2, sample_size)
        pairs = unresolved_pairs.join(
            _key_by_parent_cell(subcells, side, "one"), "one_cell"
        )
        pairs = pairs.join(_key_by_parent_cell(subcells, side, "other"), "other_cell")
        side /= 2


def single_linkage_clusters(
    points: DataFrame, max_distance_m: int, sample_size: int = 16
) -> DataFrame:
    """Cluster points by single linkage, transitively connecting those at most `max_distance_m` apart.

    Returns `name`, `cluster_id` (the minimum name in the cluster) and `cluster_size`. Cells are small enough that all
    points in a cell are connected, so the graph needs one node per cell rather than one edge per pair of points.
    `points` is read several times.
    """
    side = (max_distance_m + 0.25) / math.sqrt(3) * 0.99
    locations = points.groupBy("place").agg(F.min("name").alias("name"))
    cells = _summarize_cells(locations, side, sample_size)
    components = connected_components(
        _find_linked_cells(locations, cells, side, max_distance_m, sample_size)
    )
    cell_components = cells.select("node.cell", F.col("node.name").alias("node")).join(
        components, "node", "left"
    )
    members = materialize(
        points.select("name", geo.cartesian_grid_cell("place", side).alias("cell"))
        .join(cell_components, "cell")
        .select("name", F.coalesce("component", "node").alias("component")),
        "cluster-members",
    )
    clusters = members.groupBy("component").agg(
        F.min("name").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return null_safe_join(members, clusters, ["component"]).drop("component")
