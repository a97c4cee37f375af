"""Tests for incremental loads with out-of-order, replayed and interrupted batches."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallywing.incremental import observations, queries_sql, tickets
from tallywing.incremental.batches import split_into_batches
from tallywing.incremental.events import append_new_rows
from tallywing.incremental.totals import YearlyTotals
from tallywing.sources.datasets import read_tables
from tests.helpers import assert_matches_sql, assert_rows, inject_failure, table


def stop(*arguments, **notes):
    raise InterruptedError


def test_split_into_batches_distributes_rows_evenly(spark):
    feed = spark.range(90).select(F.pow(2, "id").alias("position"))
    assert [batch.count() for batch in split_into_batches(feed, "position", 3)] == [
        30,
        30,
        30,
    ]
    assert [batch.count() for batch in split_into_batches(feed, "position", 1)] == [90]


def test_ticket_merge_is_order_independent_and_idempotent(
    spark, awkward_data_dir, warehouse
):
    snapshot, changes = read_tables(
        spark, awkward_data_dir, "tickets", "ticket_changes"
    )
    batches = split_into_batches(changes, "change_id", 3)
    for batch in [*reversed(batches), batches[1]]:
        tickets.store_snapshot(warehouse, snapshot)
        tickets.merge_changes(warehouse, batch)
    with pytest.raises(Exception, match="Broken on purpose"):
        tickets.merge_changes(
            warehouse,
            inject_failure(changes.withColumn("change_id", F.col("change_id") + 1000)),
        )
    assert_matches_sql(
        tickets.read_current_tickets(warehouse),
        awkward_data_dir,
        queries_sql.TICKETS_INCREMENTAL_MERGE_SQL,
    )


def test_stale_update_does_not_restore_deleted_ticket(spark, warehouse):
    tickets.store_snapshot(warehouse, table(spark, "tickets", {"id": 1}))
    for change_id, (kind, day, expected_count) in enumerate(
        [("delete", 9, 0), ("update", 8, 0), ("update", 9, 1)]
    ):
        change = {
            "id": 1,
            "change_id": change_id,
            "change_kind": kind,
            "updated_at": datetime(2023, 7, day),
        }
        tickets.merge_changes(warehouse, table(spark, "ticket_changes", change))
        assert tickets.read_current_tickets(warehouse).count() == expected_count


def test_events_load_exactly_once_with_timestamp_ties_and_interruption(
    spark, warehouse, monkeypatch
):
    minute_by_id = {1: 0, 2: 5, 3: 5, 4: 6, 5: 6}
    events = table(
        spark,
        "app_events",
        *(
            {"id": key, "stored_at": datetime(2023, 3, 12, 2, minute)}
            for key, minute in minute_by_id.items()
        ),
    )
    append_new_rows(warehouse, "events", events.filter("id <= 2"))
    initial_files = set(warehouse.read("events").inputFiles())
    failing_journal = SimpleNamespace(
        latest=warehouse.journal("events").latest, add=stop
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(warehouse, "journal", lambda name: failing_journal)
        append_new_rows(warehouse, "events", events.filter("id <= 4"))
    for max_id in (4, 5, 5):
        append_new_rows(warehouse, "events", events.filter(F.col("id") <= max_id))
    assert_rows(
        warehouse.read("events").select("id", "load_run"),
        [(1, 1), (2, 1), (3, 2), (4, 2), (5, 3)],
    )
    assert initial_files <= set(warehouse.read("events").inputFiles())


def test_upsert_is_idempotent_and_quarantines_null_ids(
    spark, awkward_data_dir, warehouse
):
    birds, updates = read_tables(spark, awkward_data_dir, "birds", "bird_updates")
    warehouse.replace("birds", birds.repartition(40))
    for _ in range(2):
        merged = observations.upsert_birds(warehouse, updates)
    assert_matches_sql(merged, awkward_data_dir, queries_sql.BIRDS_UPSERT_SQL)
    assert_rows(warehouse.read("rejected_updates"), updates.filter("obs_id IS NULL"))


def test_totals_handle_late_replayed_and_interrupted_batches(
    spark, awkward_data_dir, warehouse, monkeypatch
):
    monkeypatch.setattr("tallywing.sources.warehouse._FAN_IN", 2)
    *sources, updates = read_tables(
        spark, awkward_data_dir, "birds", "sites", "species", "bird_updates"
    )
    totals = YearlyTotals(warehouse, *sources)
    totals.start()
    first_batch, second_batch, third_batch = split_into_batches(updates, "update_id", 3)
    totals.apply(third_batch)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(YearlyTotals, "_tally", stop)
        totals.apply(second_batch)
    totals.start()
    totals.apply(first_batch)
    count_before_replay = warehouse.read("yearly_totals").count()
    totals.apply(second_batch)
    assert warehouse.read("yearly_totals").count() == count_before_replay
    assert_matches_sql(
        totals.read(), awkward_data_dir, queries_sql.TOP_BIRDS_INCREMENTAL_SQL
    )


def test_updates_can_remove_group_or_set_its_total_to_null(spark, warehouse):
    birds = table(
        spark,
        "birds",
        *({"obs_id": f"o{year}", "year": year} for year in (2019, 2020, 2021)),
    )
    totals = YearlyTotals(
        warehouse, birds, table(spark, "sites", {}), table(spark, "species", {})
    )
    totals.start()
    invalidating_update = {"update_id": 1, "obs_id": "o2019", "valid": 0}
    non_numeric_update = {"update_id": 2, "obs_id": "o2020", "how_many": "NA"}
    totals.apply(table(spark, "bird_updates", invalidating_update, non_numeric_update))
    assert_rows(
        totals.read().select("year", "species_count"), [(2020, None), (2021, 1)]
    )


def test_rebuild_year_clears_partition_when_no_rows_remain(spark, warehouse):
    lookups = table(spark, "sites", {}), table(spark, "species", {})
    birds = table(
        spark, "birds", {"year": 2022}, {"year": 2023}, {"year": 2023, "day": None}
    )
    observations.write_partitioned_by_year(warehouse, birds, *lookups)
    observations.rebuild_year(warehouse, 2023, birds.filter("day IS NULL"), *lookups)
    assert_rows(
        observations.summarize_years(warehouse.read("all_birds")).select(
            "year", "num_rows"
        ),
        [(2022, 1), (None, 1)],
    )
