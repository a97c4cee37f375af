"""Tests that compare the neighbour searches with a brute-force distance matrix."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywing.analytics import sites
from tallywing.functions.geo import to_cartesian
from tallywing.operators import spatial
from tallywing.operators.spatial import (
    single_linkage_clusters,
    count_within,
    nearest_neighbours,
)
from tests.helpers import assert_rows, create_df, collect_rows, table


@pytest.fixture(scope="module")
def positions():
    """Return coordinates covering sparse and dense clusters, duplicates, a chain, the antimeridian and both poles."""
    rng = np.random.default_rng(3)

    def sample_around(latitude, longitude, stddev_degrees, count):
        return np.array([latitude, longitude]) + rng.normal(
            0, stddev_degrees, (count, 2)
        )

    coords = np.concatenate(
        [
            sample_around(40, -75, 1.0, 120),
            sample_around(40, -75, 0.02, 120),
            sample_around(40.4497, -75, 0.0002, 60),
            sample_around(40.4549, -75, 0.0002, 60),
            sample_around(41, -74, 0.000003, 30),
            sample_around(40.1, -75.1, 0, 30),
            [(10, 20 + 0.0045 * step) for step in range(60)],
            sample_around(52, 180, 0.004, 20),
            [
                (90, 0),
                (90, 77),
                (89.998, -100),
                (89.998, 80),
                (-90, 0),
                (-89.7, 12),
                (0, 1),
            ],
        ]
    )
    coords[:, 1] = (coords[:, 1] + 180) % 360 - 180
    return rng.permutation(coords)


@pytest.fixture(scope="module")
def metres(positions):
    latitude, longitude = np.radians(positions).T
    cosines = np.outer(np.cos(latitude), np.cos(latitude))
    haversine = (
        np.sin((latitude[:, None] - latitude) / 2) ** 2
        + cosines * np.sin((longitude[:, None] - longitude) / 2) ** 2
    )
    return np.floor(
        2 * 6_371_000 * np.arcsin(np.sqrt(haversine.clip(0, 1))) + 0.5
    ).astype(int)


@pytest.fixture(scope="module")
def points(spark, positions):
    df = create_df(
        spark,
        "name int, latitude double, longitude double",
        [(name, *pos) for name, pos in enumerate(positions)],
    )
    return df.select("name", to_cartesian("latitude", "longitude").alias("place"))


@pytest.mark.parametrize(
    ("count", "radius_m", "leaf_size"),
    [(5, 50_000, 512), (2, 300, 512), (1, 50_000, 6)],
)
def test_nearest_neighbours(points, metres, count, radius_m, leaf_size):
    expected = []
    for name, row in enumerate(metres):
        nearest = sorted(
            (distance, other)
            for other, distance in enumerate(row.tolist())
            if other != name and distance <= radius_m
        )
        expected += [
            (name, rank, other, distance)
            for rank, (distance, other) in enumerate(nearest[:count], start=1)
        ]
    assert_rows(nearest_neighbours(points, count, radius_m, leaf_size), expected)


@pytest.mark.parametrize(
    ("size", "names_follow_latitude"), [(50_000, False), (4_000, True)]
)
def test_nearest_neighbours_in_dense_cluster(spark, size, names_follow_latitude):
    coords = np.random.default_rng(5).normal((41, -74), 0.000005, (size, 2))
    coords = coords[np.argsort(coords[:, 0])] if names_follow_latitude else coords
    df = create_df(
        spark,
        "name int, latitude double, longitude double",
        [(name, *pos) for name, pos in enumerate(coords)],
    )
    dense_points = df.select(
        "name", to_cartesian("latitude", "longitude").alias("place")
    )

    xyz = dense_points.orderBy("name").select("place.*").toPandas().to_numpy()
    expected = []
    for name in range(0, size, 25):
        distances = np.floor(np.linalg.norm(xyz - xyz[name], axis=1) + 0.5).astype(int)
        nearest = [
            other
            for other in np.argsort(distances, kind="stable")[:6].tolist()
            if other != name
        ][:5]
        expected += [
            (name, rank, other, distances[other].item())
            for rank, other in enumerate(nearest, start=1)
        ]
    actual = collect_rows(nearest_neighbours(dense_points, 5, 50_000))
    assert len(actual) == 5 * size
    assert_rows([row for row in actual if row[0] % 25 == 0], expected)


@pytest.mark.parametrize("leaf_size", [12, 1000])
def test_count_within(points, metres, leaf_size):
    grouped = points.withColumn("group", F.col("name") % 2)
    expected = []
    for name in range(300):
        distances = [
            metres[name, other].item()
            for other in range(100, len(metres))
            if other != name and (other - name) % 2 == 0
        ]
        distances = [distance for distance in distances if distance <= 50_000]
        expected.append((name % 2, name, len(distances), min(distances, default=None)))
    counts = count_within(
        grouped.where("name < 300"),
        grouped.where("name >= 100"),
        ["group"],
        50_000,
        leaf_size,
    )
    assert_rows(counts, expected)


@pytest.mark.parametrize("leaf_size", [40, 1000])
def test_count_within_with_points_in_multiple_groups(points, metres, leaf_size):
    origins = points.where("name < 300").withColumn("group", F.col("name") % 2)
    candidates = points.where("name >= 100").withColumn("groups", F.col("name") % 4)
    expected = []
    for name in range(300):
        candidate_ids = [
            other
            for other in range(100, len(metres))
            if other != name and other >> name % 2 & 1
        ]
        distances = [
            distance
            for distance in metres[name, candidate_ids].tolist()
            if distance <= 50_000
        ]
        expected.append((name % 2, name, len(distances), min(distances, default=None)))
    counts = count_within(
        origins,
        candidates,
        ["group"],
        50_000,
        leaf_size,
        F.bit_get("groups", "group") == 1,
    )
    assert_rows(counts, expected)


def test_dense_cell_detection_only_scans_keys_with_many_origins(spark, monkeypatch):
    def with_cells_spy(df, *args):
        row_counts.append(df.count())
        return original_with_cells(df, *args)

    row_counts = []
    original_with_cells = spatial.with_cells
    position = F.expr("named_struct('x', 6371000D, 'y', 0D, 'z', 0D)")
    dense_points = spark.range(0, 7, 1, 1).select(
        (F.col("id") < 4).alias("group"), F.col("id").alias("name")
    )
    dense_points = dense_points.withColumn("place", position)
    monkeypatch.setattr(spatial, "with_cells", with_cells_spy)
    counts = count_within(
        dense_points,
        dense_points.where("name IN (0, 1, 6)"),
        ["group"],
        100,
        leaf_size=3,
    )
    expected = [(True, name, 1 + (name > 1), 0) for name in range(4)] + [
        (False, 4, 1, 0),
        (False, 5, 1, 0),
    ]
    assert_rows(counts, [*expected, (False, 6, 0, None)])
    assert sorted(row_counts) == [4, 7]


def test_corroboration_ignores_incomplete_and_duplicate_sightings(spark):
    def make_sighting(site, species, day, valid):
        return {
            "loc_id": site,
            "species_code": species,
            "year": 1970,
            "month": 1,
            "day": day,
            "valid": valid,
        }

    incomplete = [(None, "p", 25), ("A", None, 25), ("A", "p", None)]
    rows = [make_sighting(*row, valid) for row in incomplete for valid in (0, 1)] + [
        make_sighting("A", "p", 25, None)
    ]
    rows += [
        make_sighting("A", "p", 10, 1),
        make_sighting("B", "p", 17, 0),
        make_sighting("B", "p", 25, 0),
    ] * 2
    expected = [
        ("B", "p", date(1970, 1, 17), 1, 0),
        ("B", "p", date(1970, 1, 25), 0, None),
    ]
    assert_rows(sites.corroborate_rejections(table(spark, "birds", *rows)), expected)
    assert_rows(sites.corroborate_rejections(table(spark, "birds", {}).limit(0)), [])


def test_accepted_sightings_are_not_replicated_per_rejection_date(spark, monkeypatch):
    def make_sighting(site, day, valid):
        return {
            "loc_id": site,
            "year": day.year,
            "month": day.month,
            "day": day.day,
            "valid": valid,
        }

    def count_within_spy(origins, candidates, *args, **kwargs):
        row_counts.append(candidates.count())
        return count_within(origins, candidates, *args, **kwargs)

    days = [date(1969, 11, 20) + timedelta(offset) for offset in range(100)]
    row_counts = []
    obs_dates = {"A": [days[8], days[42], days[44]], "B": [days[49], days[75]]}
    accepted = [
        make_sighting(site, day, 1) for site in obs_dates for day in obs_dates[site]
    ]
    rejected = [make_sighting(site, day, 0) for site in ("A", "C") for day in days]
    expected = []
    for site in ("A", "C"):
        for day in days:
            count = sum(
                other != site
                and any(abs((day - d).days) <= 7 for d in obs_dates[other])
                for other in obs_dates
            )
            expected.append((site, "q", day, count, 0 if count else None))
    monkeypatch.setattr(sites, "count_within", count_within_spy)
    assert_rows(
        sites.corroborate_rejections(table(spark, "birds", *accepted, *rejected)),
        expected,
    )
    assert row_counts[0] <= 2 * len(accepted)


@pytest.mark.parametrize("sample_size", [1, 16])
def test_single_linkage_clusters(points, metres, sample_size):
    labels = np.arange(len(metres))
    while (
        (min_labels := np.where(metres <= 500, labels, len(labels)).min(axis=1))
        != labels
    ).any():
        labels = min_labels
    expected = zip(
        range(len(labels)), labels.tolist(), np.bincount(labels)[labels].tolist()
    )
    assert_rows(single_linkage_clusters(points, 500, sample_size), expected)
