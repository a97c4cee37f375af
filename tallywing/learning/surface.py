"""Kernel-smoothed weekly abundance maps that interpolate between survey sites."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.analytics.checklists import filter_dated_checklists
from tallywing.functions.geo import lat_lon_grid_cell
from tallywing.sources.tasks import pickle_by_value

_WEEKS = 52
_AXES = ("row", "column", "week")
# Kernels are truncated at this many cells or weeks; no estimate is made farther than this from any checklist.
_KERNEL_RADIUS = 2
# Weight of the species' prior relative to the local data for a cell and week, as a pseudo-count of checklists.
_PRIOR_CHECKLISTS = 60.0
_MAX_GRID_VALUES = 20_000_000
_MAP_SCHEMA = "species_code string, week int, latitude double, longitude double, abundance double, has_sites boolean"


class _Grid(NamedTuple):
    """The rows, columns and weeks within the kernel radius of a checklist, per-axis smoothing matrices, and effort."""

    ticks: list[np.ndarray]
    kernels: list[np.ndarray]
    effort: np.ndarray
    smooth_effort: np.ndarray


def _to_dense(ticks: list[np.ndarray], cells: pa.Table, value_col: str) -> np.ndarray:
    values = np.zeros([len(axis) for axis in ticks])
    indices = tuple(
        np.searchsorted(axis, cells[name].to_numpy())
        for axis, name in zip(ticks, _AXES)
    )
    values[indices] = cells[value_col].to_numpy()
    return values


def _smooth(kernels: list[np.ndarray], values: np.ndarray) -> np.ndarray:
    for kernel in kernels:
        values = np.tensordot(values, kernel, axes=(0, 0))
    return values


def _build_effort_grid(effort: pa.Table, num_rows: int, bandwidth: float) -> _Grid:
    ticks, kernels = [], []
    # Longitude and week of year wrap around; latitude doesn't.
    for name, size, periodic in zip(
        _AXES, (num_rows, 2 * num_rows, _WEEKS), (False, True, True)
    ):
        neighbours = np.unique(effort[name].to_numpy())[:, None] + np.arange(
            -_KERNEL_RADIUS, _KERNEL_RADIUS + 1
        )
        axis = np.unique(
            neighbours % size if periodic else neighbours.clip(0, size - 1)
        )
        distances = np.abs(axis[:, None] - axis)
        distances = np.minimum(distances, size - distances) if periodic else distances
        ticks.append(axis)
        kernels.append(
            np.exp(-((distances / bandwidth) ** 2) / 2) * (distances <= _KERNEL_RADIUS)
        )
    checklists = _to_dense(ticks, effort, "checklists")
    return _Grid(ticks, kernels, checklists, _smooth(kernels, checklists))


def _estimate_species_abundance(grid: _Grid, counts: pa.Table) -> np.ndarray:
    """Estimate individuals per checklist as a local kernel mean.

    Where data is sparse, the estimate shrinks toward a prior of spatial rate times seasonal effect.
    """
    smoothed_counts = _smooth(
        grid.kernels, _to_dense(grid.ticks, counts, "individuals")
    )
    effort = grid.smooth_effort

    def marginal_rate(exposure: np.ndarray, axes: tuple[int, ...]) -> np.ndarray:
        return smoothed_counts.sum(axes, keepdims=True) / np.maximum(
            exposure.sum(axes, keepdims=True), 1e-12
        )

    spatial_rate = marginal_rate(effort, (2,))
    prior = spatial_rate * marginal_rate(effort * spatial_rate, (0, 1))
    is_surveyed_week = grid.effort.any((0, 1), keepdims=True)
    return (
        is_surveyed_week
        * (smoothed_counts + _PRIOR_CHECKLISTS * prior)
        / (effort + _PRIOR_CHECKLISTS)
    )


def estimate_abundance_surface(
    observations: DataFrame, cell_degrees: float = 3, bandwidth: float = 1.0
) -> DataFrame:
    """Estimate each species' expected individuals per checklist for every grid cell and surveyed week of the year.

    Each row gives the cell's centre and whether it `has_sites`. The output is sparse: within two cells of a site, a
    missing row means exactly zero. `bandwidth` is the kernel width in cells and in weeks.
    Spark aggregates the observations to the grid, whose validated size bounds the memory used by the broadcast
    effort grid and by each species' task.
    """
    num_rows = round(180 / cell_degrees)
    if (
        not np.isclose(num_rows * cell_degrees, 180)
        or 2 * num_rows**2 * _WEEKS > _MAX_GRID_VALUES
    ):
        raise ValueError(
            "The cell size must divide 180 degrees and be at least half a degree."
        )
    week = F.least(F.floor((F.dayofyear("obs_date") - 1) / 7), F.lit(_WEEKS - 1))
    gridded = (
        filter_dated_checklists(observations)
        .withColumn("cell", lat_lon_grid_cell(cell_degrees))
        .dropna(subset="cell")
        .select("*", "cell.*", week.alias("week"))
    )
    effort = (
        gridded.groupBy(*_AXES)
        .agg(F.count_distinct("checklist_id").alias("checklists"))
        .toArrow()
    )
    broadcast_grid = observations.sparkSession.sparkContext.broadcast(
        tuple(_build_effort_grid(effort, num_rows, bandwidth))
    )

    def build_species_surface(counts: pa.Table) -> pa.Table:
        grid = _Grid(*broadcast_grid.value)
        abundance = _estimate_species_abundance(grid, counts)
        row, column, week = np.nonzero(abundance)
        return pa.table(
            {
                "species_code": pa.repeat(counts["species_code"][0], len(row)),
                "week": (grid.ticks[2][week] + 1).astype(np.int32),
                "latitude": (grid.ticks[0][row] + 0.5) * cell_degrees - 90,
                "longitude": (grid.ticks[1][column] + 0.5) * cell_degrees - 180,
                "abundance": abundance[row, column, week],
                "has_sites": grid.effort.any(2)[row, column],
            }
        )

    counts = (
        gridded.filter(F.col("species_count") > 0)
        .groupBy("species_code", *_AXES)
        .agg(F.sum("species_count").alias("individuals"))
    )
    num_partitions = observations.sparkSession.sparkContext.defaultParallelism
    return (
        counts.repartition(num_partitions, "species_code")
        .groupBy("species_code")
        .applyInArrow(pickle_by_value(build_species_surface), _MAP_SCHEMA)
    )
