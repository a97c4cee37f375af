"""Tests for data quality job outputs and the accuracy of approximate aggregations."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tallywing.analytics import queries, summaries
from tallywing.plans.deliveries import DELIVERIES
from tallywing.plans.queries_sql import ALL_BIRDS_SQL, COUNT_BIRDS_SQL, MODEL_CTE
from tallywing.quality import deliveries, duplicates, replicas, screening, spot_checks
from tallywing.quality.queries import (
    delivery_rejections,
    repeated_deliveries,
    species_list_impact,
)
from tallywing.sources.csv_reader import read_records
from tallywing.sources.datasets import read_table, read_tables
from tests import plain_csv
from tests.awkward_tables import write_tables
from tests.helpers import assert_rows, collect_rows, run_duckdb, table


def test_clean_and_quarantined_rows_add_up_to_input(spark, awkward_data_dir, warehouse):
    birds, sites, species = read_tables(
        spark, awkward_data_dir, "birds", "sites", "species"
    )
    quarantine = screening.screen_observations(birds, sites, species, warehouse)
    assert_rows(
        quarantine.drop(*screening.FAULTS).union(warehouse.read("birds_clean")), birds
    )


def test_duplicate_files_reference_first_delivery(spark, data_dir):
    first_seen, expected = {}, []
    for archive in sorted(
        plain_csv.archives(data_dir), key=lambda archive: archive["archive_id"]
    ):
        for position, (name, content) in enumerate(
            plain_csv.unzip(archive["content"])[1], start=1
        ):
            entry_key = (archive["archive_id"], position)
            if (
                name.lower().endswith(".csv")
                and first_seen.setdefault(content, entry_key) != entry_key
            ):
                expected.append((*entry_key, name, len(content), *first_seen[content]))
    assert expected
    assert_rows(repeated_deliveries(spark, data_dir), expected)


def expected_rejections(archive):
    widths = {
        dataset: len(delivery.columns)
        for delivery in DELIVERIES
        for dataset in delivery.datasets
    }
    (status, entries), width = plain_csv.unzip(archive["content"]), widths.get(
        archive["dataset"]
    )
    if status != "sound" or not width:
        yield "archive", None, None, None, (
            status if status != "sound" else "unknown_dataset"
        ), None
        return
    for position, (name, content) in enumerate(entries, start=1):
        header, *records = plain_csv.parse_csv(content) or [[]]
        if not name.lower().endswith(".csv"):
            yield from (
                []
                if name.endswith("/")
                else [("file", position, name, None, "not_csv", None)]
            )
        elif len(header) != width:
            yield "file", position, name, None, "wrong_width", len(header)
        else:
            for number, size in enumerate(map(len, records), start=1):
                if size != width:
                    yield "record", position, name, number, f"too_{'few' if size < width else 'many'}_fields", size


def test_rejected_records_are_numbered_across_file_blocks(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        deliveries, "read_records", partial(read_records, block_size=3000)
    )
    archives = plain_csv.archives(data_dir)
    archives += [
        archive | {"archive_id": -archive["archive_id"] - 1, "dataset": "Sites"}
        for archive in archives
    ]
    expected = [
        (a["archive_id"], a["dataset"], *row)
        for a in archives
        for row in expected_rejections(a)
    ]
    assert_rows(
        delivery_rejections(spark, write_tables(tmp_path, {"zip_archives": archives})),
        expected,
    )
    assert len({row[6] for row in expected}) == 7


@pytest.mark.parametrize("range_width", [1, 7])
def test_range_width_only_affects_reconciliation_summary(
    spark, awkward_data_dir, warehouse, range_width
):
    source, replica = read_tables(
        spark, awkward_data_dir, "app_events", "app_events_replica"
    )
    assert replicas.reconcile(
        source, source, warehouse, range_width=range_width
    ).isEmpty()
    mismatched_ids = replicas.reconcile(
        source, replica, warehouse, range_width=range_width
    ).select("id")
    assert_rows(
        mismatched_ids,
        source.exceptAll(replica)
        .union(replica.exceptAll(source))
        .select("id")
        .distinct(),
    )
    totals = (
        warehouse.read("replica_ranges")
        .groupBy()
        .sum("range_source_rows", "range_replica_rows", "differing_keys")
    )
    assert_rows(totals, [(source.count(), replica.count(), mismatched_ids.count())])


def test_species_list_impact_reports_each_change_type(spark):
    def species(*rows):
        return table(
            spark,
            "species",
            *(
                {"species_code": code, "american_english_name": name}
                for code, name in rows
            ),
        )

    old = species(
        ("same", None), ("gone", "G"), ("q", "Q"), ("r", "B"), ("r", None), (None, "X")
    )
    new = species(("same", None), ("new", "N"), ("q", "Q"), ("q", "Q"), ("r", "B"))
    birds = table(
        spark,
        "birds",
        {"how_many": "3"},
        {"species_code": "gone"},
        {"species_code": "r", "how_many": "NA"},
    )
    expected = [
        ("new", "added", None, "N", 0, 0, None, None),
        ("gone", "removed", "G", None, 1, 0, 1, None),
        ("r", "renamed", "B", "B", 2, 1, None, None),
        ("q", "repeats", "Q", "Q", 1, 2, 3, 6),
    ]
    assert_rows(
        deliveries.species_list_impact(old, new, birds, table(spark, "sites", {})),
        expected,
    )


def test_species_list_impact_matches_change_in_model_totals(spark, data_dir, tmp_path):
    tables = {
        name: run_duckdb(data_dir, f"FROM {name}").to_pylist()
        for name in ("birds", "sites")
    }
    new_species = plain_csv.read_rows_by_position(data_dir, ["species"], ["string"] * 4)
    tables["species"] = [
        {"species_code": row[0], "american_english_name": row[1]} for row in new_species
    ]
    totals_sql = f"SELECT count(*), sum(species_count)::BIGINT FROM ({ALL_BIRDS_SQL})"
    (old,), (new,) = (
        collect_rows(run_duckdb(path, totals_sql))
        for path in (data_dir, write_tables(tmp_path, tables))
    )
    impact = species_list_impact(spark, data_dir)
    change = impact.selectExpr(
        "sum(new_rows - old_rows)", "sum(new_count) - sum(old_count)"
    )
    assert old != new
    assert_rows(change, [(new[0] - old[0], new[1] - old[1])])


def test_deduplication_accounts_for_all_rows_and_is_idempotent(
    spark, awkward_data_dir, warehouse
):
    birds = read_table(spark, awkward_data_dir, "birds")
    deduped = duplicates.deduplicate(birds, warehouse)
    assert (
        deduped.agg(F.sum("num_copies")).first()[0]
        + warehouse.read("birds_without_id").count()
        == birds.count()
    )
    assert_rows(
        duplicates.deduplicate_by_obs_id(deduped.drop("num_copies")),
        deduped.withColumn("num_copies", F.lit(1)),
    )


def test_stratified_sample_keeps_ten_percent_of_checklists_with_all_their_rows(
    spark, data_dir, warehouse
):
    sample = spot_checks.sample_checklists(
        read_table(spark, data_dir, "birds"), warehouse
    )
    checklists_sql = """
        SELECT sub_id, min(subnational1_code) AS stratum, count(*) OVER (PARTITION BY min(subnational1_code)), count(*)
        FROM birds WHERE sub_id IS NOT NULL GROUP BY sub_id"""
    assert set(collect_rows(sample)) <= set(
        collect_rows(run_duckdb(data_dir, checklists_sql))
    )
    expected_sizes = run_duckdb(
        data_dir,
        f"SELECT stratum, (count(*) + 9) // 10 FROM ({checklists_sql}) GROUP BY 1",
    )
    assert_rows(
        sample.groupBy("stratum").agg(F.count_distinct("sub_id")), expected_sizes
    )
    assert_rows(
        warehouse.read("sampled_birds").groupBy("sub_id").count(),
        sample.select("sub_id", "num_rows"),
    )


def test_yearly_estimates_are_within_five_percent(spark, large_data_dir):
    exact = {
        year: counts
        for year, *counts in collect_rows(run_duckdb(large_data_dir, COUNT_BIRDS_SQL))
    }
    estimated = {
        year: counts
        for year, *counts in collect_rows(
            queries.count_birds_approx(spark, large_data_dir)
        )
    }
    assert estimated.keys() == exact.keys()
    for year, (checklists, observations, individuals) in exact.items():
        assert abs(estimated[year][0] - checklists) <= max(2, 0.05 * checklists)
        assert abs(estimated[year][1] - observations) <= max(2, 0.05 * observations)
        assert estimated[year][2] == individuals


def test_duplicates_and_partitioning_do_not_affect_estimates(spark):
    df = spark.range(0, 200_000, 1, 1).selectExpr(
        "DATE '2020-01-01' AS obs_date",
        "string(id DIV 9) AS checklist_id",
        "string(id) AS observation_id",
        "1 AS species_count",
    )
    baseline, duplicated = (
        summaries.approximate_yearly_counts(source)
        for source in (df, df.union(df).repartition(7))
    )
    assert_rows(duplicated.drop("total_species"), baseline.drop("total_species"))


def test_site_reach_estimates_are_within_tolerance_for_every_period(
    spark, large_data_dir
):
    sql = f"""
        WITH {MODEL_CTE}
        SELECT species_code, period, count(DISTINCT loc_id), count(*)
        FROM (SELECT *, unnest([strftime(obs_date, '%Y-%m'), strftime(obs_date, '%Y'), 'all']) AS period
              FROM model WHERE obs_date IS NOT NULL)
        GROUP BY 1, 2"""
    exact = sorted(collect_rows(run_duckdb(large_data_dir, sql)))
    estimated = sorted(collect_rows(queries.site_reach_rollup(spark, large_data_dir)))
    assert [(*row[:2], row[3]) for row in estimated] == [
        (*row[:2], row[3]) for row in exact
    ]
    assert all(
        abs(actual[2] - expected[2]) <= max(2, 0.05 * expected[2])
        for actual, expected in zip(estimated, exact)
    )
