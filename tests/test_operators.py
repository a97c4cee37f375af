"""Test generic operators against brute-force results, forcing the code paths for large and skewed data."""

import random
import re
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from tallywing.operators import baskets
from tallywing.operators.cubes import cube
from tallywing.operators.diff import differing_keys
from tallywing.operators.graphs import connected_components, find_roots
from tallywing.operators.grouping import collect_sets_per_key
from tallywing.operators.quantiles import cumulative_counts, percentile
from tallywing.operators.sampling import stratified_sample
from tallywing.operators.search import match_phrases
from tallywing.operators.sequences import collapse_runs, as_of_join
from tallywing.operators.union import union_by_position
from tallywing.session import overridden
from tests.helpers import assert_rows, create_df, collect_rows


@pytest.fixture
def pick():
    return random.Random(7).choice


def test_union_by_position_widens_types(spark):
    first = create_df(
        spark, "a int, b int, c date, `d.e` boolean", [(1, 1, date(2020, 1, 1), True)]
    )
    second = create_df(
        spark,
        "w string, x double, y timestamp_ntz, z int",
        [("NA", 0.5, datetime(2020, 1, 2, 3), 2)],
    )
    result = union_by_position([first, second, second])
    assert result.dtypes == [
        ("a", "string"),
        ("b", "double"),
        ("c", "timestamp_ntz"),
        ("d.e", "string"),
    ]
    assert_rows(
        result,
        [("1", 1.0, datetime(2020, 1, 1), "true")]
        + [("NA", 0.5, datetime(2020, 1, 2, 3), "2")] * 2,
    )
    for dfs in ([], [first, second.drop("z")]):
        with pytest.raises(ValueError, match="equal widths"):
            union_by_position(dfs)


@pytest.mark.parametrize("num_chunks", [1, 5, 40])
def test_collapse_runs_merges_across_chunk_boundaries(spark, pick, num_chunks):
    rows = [("long", position, "same") for position in range(100)]
    rows += [
        (
            pick(["hot", "hot", "hot", "a", "b", None]),
            position,
            pick(["x", "x", "x", "y", None]),
        )
        for position in range(300)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        runs = [
            list(run)
            for _, run in groupby(
                (row for row in rows if row[0] == key), lambda row: row[2]
            )
        ]
        for run_no, (run, next_run) in enumerate(zip(runs, [*runs[1:], None]), start=1):
            expected.append(
                (
                    key,
                    run_no,
                    run[0][2],
                    len(run),
                    run[0][1],
                    run[-1][1],
                    next_run and next_run[0][1],
                )
            )

    runs = collapse_runs(
        create_df(spark, "key string, at int, value string", rows),
        ["key"],
        ["at"],
        ["value"],
        num_chunks,
    )
    assert_rows(
        runs.select(
            "key", "run_no", "value", "num_rows", "first.at", "last.at", "next.at"
        ),
        expected,
    )


@pytest.mark.parametrize("num_chunks", [1, 30])
def test_as_of_join_matches_across_chunk_boundaries(spark, pick, num_chunks):
    def generate_rows(count):
        times = [
            datetime(2023, 3, 12) + timedelta(minutes=30 * step) for step in range(12)
        ] + [None]
        return [
            (row_id, pick([1, 1, 1, 2, 3, None]), pick(times))
            for row_id in range(count)
        ]

    left_rows = generate_rows(200)
    events = generate_rows(40)
    expected = []
    for row_id, user, ts in left_rows:
        prior_events = [
            (event_ts, event_id)
            for event_id, event_user, event_ts in events
            if user and event_user == user and ts and event_ts and event_ts <= ts
        ]
        expected.append(
            (
                row_id,
                max(prior_events)[1] if prior_events else None,
                sum(
                    ts - event_ts <= timedelta(hours=1) for event_ts, _ in prior_events
                ),
            )
        )

    schema = "id bigint, key bigint, time timestamp_ntz"
    result = as_of_join(
        create_df(spark, schema, left_rows),
        create_df(spark, schema, events),
        timedelta(hours=1),
        num_chunks,
    )
    assert_rows(result.select("id", "latest.id", "recent"), expected)


@pytest.mark.parametrize("banded", [False, True])
def test_exact_percentiles(spark, pick, banded):
    groups = {
        key: sorted(pick(range(-40, 40)) for _ in range(size))
        for key, size in (("a", 1), ("b", 100), (None, 301))
    }
    df = create_df(
        spark,
        "key string, n int",
        [(key, n) for key, values in groups.items() for n in [*values, None]],
    )
    counts = cumulative_counts(
        df, ["key"], "n", band=F.floor(F.col("n") / 7) if banded else None
    )
    expected = [
        (
            key,
            *(values[-(-len(values) * percent // 100) - 1] for percent in (1, 50, 99)),
        )
        for key, values in groups.items()
    ]
    assert_rows(
        counts.groupBy("key").agg(
            *(percentile("n", percent) for percent in (1, 50, 99))
        ),
        expected,
    )


def test_cube_matches_builtin_cube(spark, pick):
    records = [
        tuple(pick([*range(size), None]) for size in (2, 3, 2, 30, 5))
        for _ in range(400)
    ]
    df = create_df(spark, "key int, a int, b int, member int, n int", records)
    builtin_cube = df.cube("key", "a", "b").agg(
        F.grouping_id().alias("id"), F.count_distinct("member"), F.sum("n")
    )
    assert_rows(
        cube(df, ["key"], ["a", "b"], {"members": "member"}, {"total": "n"}),
        builtin_cube.filter("id < 4"),
    )


def test_cube_includes_groups_with_only_null_values(spark):
    df = create_df(
        spark,
        "key int, a int, member int",
        [(1, 1, None), (None, None, 7), (None, None, 7), (None, 2, 7)],
    )
    expected = [
        (1, 1, 0, 0),
        (1, None, 1, 0),
        (None, None, 0, 1),
        (None, 2, 0, 1),
        (None, None, 1, 1),
    ]
    assert_rows(cube(df, ["key"], ["a"], {"members": "member"}, {}), expected)
    assert_rows(
        cube(df, [], ["a"], {"members": "member"}, {}),
        [(1, 0, 0), (None, 0, 1), (2, 0, 1), (None, 1, 1)],
    )
    assert_rows(cube(df.limit(0), ["key"], ["a"], {"members": "member"}, {}), [])


def test_cube_shuffles_once_on_distinct_count_column(spark):
    df = create_df(spark, "key int, a int, member int", [(1, 1, 1)])
    plan = (
        cube(df, ["key"], ["a"], {"members": "member"}, {})
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        len(re.findall(r"hashpartitioning\(member#\d+, \d+\)", plan))
        == plan.count("hashpartitioning(member")
        == 1
    )


def test_collect_sets_per_key_preserves_nulls_and_deduplicates(spark):
    records = [
        (1, "b", 2),
        (1, "b", 1),
        (1, "b", 2),
        (1, None, None),
        (1, "a", 2),
        (None, None, 3),
        (None, None, 3),
    ]
    result = collect_sets_per_key(
        create_df(spark, "id int, k string, m int", records),
        ["id"],
        F.col("k"),
        F.col("m"),
    )
    assert {
        row.id: [tuple(entry) for entry in row.sets] for row in result.collect()
    } == {
        1: [(None, [None]), ("a", [2]), ("b", [1, 2])],
        None: [(None, [3])],
    }


def test_differing_keys_handles_duplicates_and_nulls(spark):
    schema = "key string, n int"
    old = create_df(
        spark,
        schema,
        [
            ("same", None),
            ("gone", 1),
            ("shifted", 1),
            ("shifted", 1),
            ("shifted", 2),
            (None, 1),
        ],
    )
    new = create_df(
        spark,
        schema,
        [
            ("same", None),
            ("new", 1),
            ("shifted", 1),
            ("shifted", 2),
            ("shifted", 2),
            (None, 2),
        ],
    )
    expected = [
        ("gone", "removed", 1, 0),
        ("new", "added", 0, 1),
        ("shifted", "changed", 3, 3),
        (None, "changed", 1, 1),
    ]
    assert_rows(differing_keys(old, new, ["key"]), expected)


def test_stratified_sample_is_exact_uniform_and_deterministic(spark):
    stratum = (
        F.when(F.col("id") < 1, "one")
        .when(F.col("id") < 11, "ten")
        .when(F.col("id") < 22, "eleven")
    )
    df = spark.range(50_022).withColumn("stratum", stratum)
    sample = collect_rows(stratified_sample(df, "id", "stratum", 10, seed=1))
    assert Counter(row[1:] for row in sample) == {
        ("one", 1): 1,
        ("ten", 10): 1,
        ("eleven", 11): 2,
        (None, 50_000): 5000,
    }
    assert all(
        400 < count < 600
        for count in Counter(row[0] // 5003 for row in sample).values()
    )
    assert_rows(
        stratified_sample(
            df.orderBy(F.desc("id")).repartition(3), "id", "stratum", 10, seed=1
        ),
        sample,
    )
    assert (
        len(
            set(collect_rows(stratified_sample(df, "id", "stratum", 10, seed=2)))
            & set(sample)
        )
        < 700
    )


def test_phrases_match_whole_words_and_may_overlap(spark):
    texts = create_df(
        spark,
        "id int, text string",
        [
            (1, "Blue JAY"),
            (2, "blue jays, a jay!"),
            (3, "blue  jay"),
            (4, "x(a) (a)"),
            (5, ""),
            (6, None),
        ],
    )
    phrases = create_df(
        spark,
        "name string, phrase string",
        [(phrase, phrase) for phrase in ("blue jay", "Jay", "(a)", "", "blue jay too")],
    )
    expected = [(1, "blue jay"), (1, "Jay"), (2, "Jay"), (3, "Jay"), (4, "(a)")]
    assert_rows(match_phrases(texts, "text", phrases, "phrase"), expected)


@pytest.fixture
def random_baskets(pick):
    return [
        sorted({pick("aaabbcdefgé𝒜") for _ in range(pick(range(1, 8)))})
        for _ in range(200)
    ]


def test_cooccurrence(spark, random_baskets, monkeypatch):
    monkeypatch.setattr(baskets, "_ITEMS_PER_SLAB", 50)
    item_counts = Counter(item for basket in random_baskets for item in basket)
    pair_counts = Counter(
        pair for basket in random_baskets for pair in combinations(basket, 2)
    )
    result = baskets.cooccurrence(
        create_df(
            spark, "items array<string>", [(basket[::-1],) for basket in random_baskets]
        )
    )
    expected = [
        (a, b, n_both, item_counts[a], item_counts[b], 200)
        for (a, b), n_both in pair_counts.items()
    ]
    assert_rows(result.select("a", "b", "n_both", "n_a", "n_b", "n_baskets"), expected)


@pytest.mark.parametrize(
    ("min_percent", "min_baskets", "needed"), [(3, 1, 6), (1, 7, 7), (1, 201, 201)]
)
def test_frequent_itemsets(spark, random_baskets, min_percent, min_baskets, needed):
    support = Counter(
        items
        for basket in random_baskets
        for size in range(1, 8)
        for items in combinations(basket, size)
    )
    df = create_df(spark, "items array<string>", zip(random_baskets))
    result = baskets.frequent_itemsets(df, min_percent, min_baskets)
    assert_rows(
        result,
        [(list(items), count) for items, count in support.items() if count >= needed],
    )


def test_frequent_itemsets_sums_support_across_batches_and_candidate_groups(
    spark, random_baskets, monkeypatch
):
    monkeypatch.setattr(baskets, "_ITEMS_PER_SLAB", 50)
    monkeypatch.setattr(baskets, "_SETS_PER_GROUP", 30)
    monkeypatch.setattr(baskets, "_WORDS_PER_STEP", 8)
    input_baskets = [*random_baskets, [], ["rare"]]
    support = Counter(
        items
        for basket in input_baskets
        for size in range(1, 8)
        for items in combinations(basket, size)
    )
    df = create_df(
        spark,
        "items array<string>",
        [(basket[::-1],) for basket in input_baskets] + [(None,)],
    ).coalesce(1)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        result = baskets.frequent_itemsets(df, 1, 4)
    assert_rows(
        result, [(list(items), count) for items, count in support.items() if count >= 4]
    )


def test_find_roots_handles_long_chains_and_cycles(spark):
    chain = [(node, node - 1) for node in range(3000)]
    cycle_with_tail = [
        (5000, 5002),
        *((node, node - 1) for node in range(5001, 5100)),
        (6000, 6000),
    ]
    edges = create_df(
        spark, "node bigint, parent bigint", [*chain, *cycle_with_tail, (7000, None)]
    )
    expected = (
        [(node, 0, node) for node, _ in chain]
        + [(node, None, None) for node, _ in cycle_with_tail]
        + [(7000, 7000, 0)]
    )
    assert_rows(find_roots(edges), expected)


def test_connected_components_on_path_star_and_ring_graphs(spark):
    path = [(node, node + 1) for node in range(999)]
    star = [(1000, node) for node in range(1001, 1500)]
    ring = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    components = connected_components(
        create_df(spark, "a int, b int", path + star + ring)
    )
    summary = (
        components.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert_rows(summary, [(0, 999, 1000), (1000, 1499, 500), (2000, 2002, 3)])
