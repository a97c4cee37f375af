"""Test that physical plans retain the optimizations needed for large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from tallywing.analytics import queries as analytics
from tallywing.incremental.observations import apply_updates
from tallywing.incremental.totals import YearlyTotals
from tallywing.operators.joins import null_safe_join
from tallywing.plans import models, queries, reports
from tallywing.quality import queries as quality
from tallywing.session import overridden
from tallywing.streaming.jobs import enrich_observations, build_yearly_partials
from tallywing.streaming.sinks import BatchTable
from tests.helpers import table

# Disable auto-broadcast and lower the AQE skew thresholds so small inputs are planned like billion-row tables.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 60_000, 1, 8).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 500)
        .otherwise(0)
        .cast("string")
        .alias("key"),
        F.hash("id").cast("string").alias("value"),
    )


def add_default_columns(table_name, df):
    defaults = table(df.sparkSession, table_name, {"update_id": 1}).first().asDict()
    return df.withColumns(
        {
            column: F.lit(value)
            for column, value in defaults.items()
            if column not in df.columns
        }
    )


@pytest.fixture
def busy_sources(spark, skewed):
    birds = add_default_columns("birds", skewed.toDF("loc_id", "how_many"))
    sites = add_default_columns(
        "sites", spark.range(500).select(F.col("id").cast("string").alias("loc_id"))
    )
    return birds, sites, table(spark, "species", {})


def test_all_birds_uses_skew_join_for_hot_site(spark, busy_sources, plan_of):
    with overridden(spark, LARGE_TABLE_CONF):
        result = reports.top_states(models.all_birds(*busy_sources))
        result.collect()
    assert "SortMergeJoin(skew=true)" in plan_of(result)


def test_micro_batch_uses_skew_join_for_hot_site(
    spark, busy_sources, plan_of, warehouse, tmp_path, monkeypatch
):
    birds, *lookups = busy_sources
    birds.write.parquet(str(tmp_path / "birds"))
    results = []

    def capture_batch_report(self, batch_df, batch_id):
        results.append(reports.top_states(batch_df))
        results[-1].collect()

    monkeypatch.setattr(BatchTable, "add", capture_batch_report)
    stream = spark.readStream.schema(birds.schema).parquet(str(tmp_path / "birds"))
    with overridden(spark, LARGE_TABLE_CONF):
        enrich_observations(stream, *lookups, warehouse).start(
            availableNow=True
        ).awaitTermination()
    assert "SortMergeJoin(skew=true)" in plan_of(results[0])


def test_yearly_partials_use_skew_join_for_hot_site(spark, busy_sources, plan_of):
    with overridden(spark, LARGE_TABLE_CONF):
        result = build_yearly_partials(models.all_birds(*busy_sources), 0)
        assert len(result.collect()) == 3
    assert "SortMergeJoin(skew=true)" in plan_of(result)


def test_apply_updates_deduplicates_updates_before_skew_join(spark, skewed, plan_of):
    birds, updates = (
        add_default_columns(name, skewed.toDF("obs_id", "how_many"))
        for name in ("birds", "bird_updates")
    )
    with overridden(spark, LARGE_TABLE_CONF):
        result = apply_updates(birds, updates)
        assert len(result.collect()) == 500
    assert re.search(
        r"(?s)SortMergeJoin\(skew=true\) LeftAnti.*Functions: \[\]", plan_of(result)
    )


def test_yearly_totals_use_skew_join_and_log_only_latest_updates(
    spark, skewed, plan_of, warehouse
):
    birds, updates = (
        add_default_columns(name, skewed.toDF("obs_id", "how_many"))
        for name in ("birds", "bird_updates")
    )
    totals = YearlyTotals(
        warehouse, birds, table(spark, "sites", {}), table(spark, "species", {})
    )
    totals.start()
    totals.apply(updates)
    assert warehouse.read("update_log").count() == 500
    with overridden(spark, LARGE_TABLE_CONF):
        result = totals._signed_changes(0).agg(F.sum("sign"), F.max("how_many"))
        assert result.collect()[0][0] == 500 - 60_000
    assert "SortMergeJoin(skew=true) LeftSemi" in plan_of(result)


def test_null_safe_join_to_aggregate_uses_skew_join(spark, skewed, plan_of):
    with overridden(spark, LARGE_TABLE_CONF):
        result = null_safe_join(skewed, skewed.groupBy("key").count(), ["key"]).agg(
            F.max("value"), F.max("count")
        )
        result.collect()
    assert "SortMergeJoin(skew=true)" in plan_of(result)


def test_report_uses_column_pruning_and_predicate_pushdown(
    spark, small_data_dir, plan_of
):
    plan = plan_of(queries.top_states(spark, small_data_dir))
    read_schema = re.search(r"ReadSchema: struct<(.*how_many.*)>", plan)[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "loc_id",
        "proj_period_id",
        "subnational1_code",
        "species_code",
        "how_many",
        "valid",
    ]
    assert "Not(EqualTo(valid,0))" in plan and "TakeOrderedAndProject" in plan


def test_rank_limit_is_applied_before_shuffle(spark, small_data_dir, plan_of):
    assert "row_number(), 5, Partial" in plan_of(
        queries.regional_birds(spark, small_data_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.top_birds_by_year,
        queries.headline_metrics,
        queries.table_search,
        queries.top_toots,
        quality.refresh_parity,
        quality.source_tests,
        analytics.habitat_cube,
        analytics.nearest_sites,
        analytics.sighting_corroboration,
        analytics.species_mentions,
        analytics.ticket_calendar,
        analytics.ticket_prior_events,
        analytics.zero_filled_counts,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_data_dir, plan_of, job):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InArrow",
        plan_of(job(spark, small_data_dir)),
    )
