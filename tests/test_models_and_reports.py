"""Test every model and report on a small dataset with hand-computed expected results."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallywing.operators.search import filter_containing
from tallywing.plans import models, queries, reports, steps
from tests.helpers import assert_rows, collect_rows, table

QUAIL, JAY = "California Quail", "Blue Jay"


@pytest.fixture(scope="module")
def sources(spark):
    fields = "sub_id obs_id loc_id proj_period_id subnational1_code year month day species_code how_many valid".split()
    birds = [
        ("c1", "o1", "L1", "P1", "US-CA", 2020, 1, 5, "q", "3", 1),
        ("c1", "o2", "L1", "P1", "US-CA", 2020, 1, 5, "j", "NA", 1),
        ("c2", "o3", "L2", "P1", "CA-ON", 2020, 2, 29, "j", "4", 1),
        ("c3", "o4", "L1", "P2", "US-CA", 2021, 1, 9, "q", "5", 0),
        ("c3", "o5", "L1", "P2", "US-CA", 2021, 1, 9, "q", "6", None),
        ("c3", "o6", "L1", "P2", "US-CA", 2021, 1, 9, "zz", "8", 1),
        ("c4", "o7", "L2", "P2", "CA-ON", 2021, 3, 1, "j", "7", 1),
        ("c5", "o8", "L3", "P2", "ES-CA", 2021, 1, 20, "q", "2.5", 1),
        ("c6", "o9", "L4", "P2", "MX-OAX", 2021, 4, 2, "j", "1", 1),
        ("c7", "o10", None, "P1", "US-NY", 2020, 5, 5, "j", "9", 1),
    ]
    site_fields = [
        "loc_id",
        "proj_period_id",
        "population_atleast",
        "count_area_size_sq_m_atleast",
    ]
    sites = [
        ("L1", "P1", "1", "0.01"),
        ("L1", "P2", "2", "1.01"),
        ("L2", "P1", "2", "100.01"),
        ("L2", "P1", "3", "375.01"),
        ("L3", "P2", "1.4", "1.010"),
        ("L4", "P2", "4", "1.01"),
    ]
    tickets = [("email", 9), ("email", 9), ("email", 10), (None, 10)]
    return {
        "birds": table(spark, "birds", *(dict(zip(fields, row)) for row in birds)),
        "sites": table(spark, "sites", *(dict(zip(site_fields, row)) for row in sites)),
        "species": table(
            spark, "species", {}, {"species_code": "j", "american_english_name": JAY}
        ),
        "tickets": table(
            spark,
            "tickets",
            *(
                {"channel": name, "created_at": datetime(2023, 1, 2, hour)}
                for name, hour in tickets
            )
        ),
    }


@pytest.fixture(scope="module")
def observations(sources):
    return models.all_birds(sources["birds"], sources["sites"], sources["species"])


def test_all_birds_model(observations):
    assert_rows(
        observations.select(
            "observation_id",
            "region",
            "species_count",
            "population_city",
            "survey_site_size",
        ),
        [
            ("o1", "CA", 3, "a. <5,000", "a. <1 sq. m"),
            ("o2", "CA", None, "a. <5,000", "a. <1 sq. m"),
            ("o3", "ON", 4, "b. 5,0001 - 25,000", "c. 100 - 375 sq. m"),
            ("o3", "ON", 4, "c. 25,000 - 100,000", "d. >375 sq. m"),
            ("o8", "CA", 3, None, None),
            ("o9", "AX", 1, "d. >100,000", "b. 1 - 100 sq. m"),
        ],
    )


def test_population_labels_can_be_overridden(sources):
    model = models.all_birds(
        sources["birds"],
        sources["sites"],
        sources["species"],
        population_labels={4: "It's big"},
    )
    assert_rows(
        model.dropna(subset="population_city").select("loc_id", "population_city"),
        [("L4", "It's big")],
    )


def test_invalid_date_raises_only_when_evaluated_on_retained_row(
    spark, sources, warehouse
):
    invalid_date = {"month": 2, "day": 30}
    excluded_rows = [
        invalid_date | override
        for override in (
            {"valid": 0},
            {"loc_id": "unknown"},
            {"species_code": "unknown"},
        )
    ]
    warehouse.replace("birds", table(spark, "birds", {}, *excluded_rows))
    model = models.all_birds(
        warehouse.read("birds"), sources["sites"], sources["species"]
    )
    assert model.filter(F.year("obs_date") == 2020).count() == 1

    warehouse.replace("birds", table(spark, "birds", invalid_date))
    model = models.all_birds(
        warehouse.read("birds"), sources["sites"], sources["species"]
    )
    assert_rows(reports.top_states(model), [("US", "CA", 1)])
    with pytest.raises(Exception, match="FEBRUARY 30"):
        model.collect()


def test_top_birds_by_year_returns_sorted_totals(observations):
    assert collect_rows(models.top_birds_by_year(observations)) == [
        (2020, JAY, "CA", "ON", 8),
        (2020, QUAIL, "US", "CA", 3),
        (2020, JAY, "US", "CA", None),
        (2021, QUAIL, "ES", "CA", 3),
        (2021, JAY, "MX", "AX", 1),
    ]


def test_ticket_counts_by_timestamp_and_by_date(sources):
    assert_rows(
        models.daily_tickets(sources["tickets"]).drop("created_at"),
        [("email", 2), ("email", 1), (None, 1)],
    )
    assert_rows(
        models.tickets_per_day(sources["tickets"]),
        [(date(2023, 1, 2), "email", 3), (date(2023, 1, 2), None, 1)],
    )


def test_yearly_counts_are_sorted_by_year_descending(observations):
    assert collect_rows(reports.yearly_counts(observations)) == [
        (date(2021, 1, 1), 2, 2, 4),
        (date(2020, 1, 1), 2, 3, 11),
    ]
    metrics = (
        reports.headline_metrics(observations)
        .filter("metric = 'total_species'")
        .drop("metric")
    )
    assert_rows(
        metrics,
        [
            (date(2020, 1, 1), 11, date(2021, 1, 1), 4),
            (date(2021, 1, 1), 4, date(2021, 1, 1), 4),
        ],
    )


def test_trend_and_rankings(observations):
    assert_rows(
        reports.monthly_trend(observations),
        [(date(2020, 1, 1), "CA", 3), (date(2021, 1, 1), "CA", 3)],
    )
    assert collect_rows(reports.top_states(observations, 3)) == [
        ("CA", "ON", 8),
        ("ES", "CA", 3),
        ("US", "CA", 3),
    ]
    assert_rows(
        reports.regional_birds(observations, count=1),
        [("ES", "CA", QUAIL, 3), ("CA", "ON", JAY, 8)],
    )


@pytest.mark.parametrize(
    ("term", "found"),
    [("qUAIL", ["o1", "o8"]), ("%", []), ("USCA", []), (">375", ["o3"])],
)
def test_search_matches_literal_text_within_single_column(observations, term, found):
    assert_rows(
        filter_containing(observations, term).select("observation_id"),
        [(key,) for key in found],
    )


def test_build_report_overwrites_previous_report(spark, observations, tmp_path):
    reports.build_report(observations.limit(1), table(spark, "posts"), str(tmp_path))
    report = reports.build_report(
        observations,
        table(spark, "posts", {"post_id": 1, "content": "#A #a"}),
        str(tmp_path),
    )
    assert_rows(report.read("top_toots"), [("a", 1)])
    assert_rows(report.read("birds_preview"), observations)
    assert_rows(report.read("count_birds"), reports.yearly_counts(observations))
    assert_rows(report.read("quail"), reports.monthly_trend(observations))
    assert_rows(report.read("top_states"), reports.top_states(observations))
    assert_rows(report.read("regional_birds"), reports.regional_birds(observations))


def test_published_models_reflect_source_data_and_type_changes(
    sources, observations, warehouse
):
    for name, df in sources.items():
        warehouse.replace(name, df)
    models.publish_models(warehouse.catalog)
    assert_rows(warehouse.catalog.read("all_birds"), observations)
    assert collect_rows(warehouse.catalog.read("top_birds_by_year")) == collect_rows(
        models.top_birds_by_year(observations)
    )
    assert_rows(
        warehouse.catalog.read("daily_tickets"),
        models.daily_tickets(sources["tickets"]),
    )

    size_col = "count_area_size_sq_m_atleast"
    retyped_cols = {"how_many": F.col("how_many").cast("double"), "valid": F.lit("Yes")}
    warehouse.replace(
        "birds", sources["birds"].filter("obs_id = 'o8'").withColumns(retyped_cols)
    )
    warehouse.replace(
        "sites", sources["sites"].withColumn(size_col, F.col(size_col).cast("double"))
    )
    result = warehouse.catalog.read("all_birds").select(
        "species_count", "is_valid", "survey_site_size"
    )
    assert_rows(result, [(2, "Yes", "b. 1 - 100 sq. m")])
    assert_rows(
        warehouse.catalog.read("top_birds_by_year"), [(2021, QUAIL, "ES", "CA", 2)]
    )


def test_publish_models_reports_missing_tables_and_columns(sources, warehouse):
    with pytest.raises(LookupError, match="source table .*birds"):
        models.publish_models(warehouse.catalog)
    warehouse.replace("birds", sources["birds"].drop("how_many"))
    with pytest.raises(LookupError, match="lacks the columns how_many"):
        models.publish_models(warehouse.catalog)


def test_preview_is_subset_of_source_table(spark, data_dir):
    preview = spark.createDataFrame(queries.birds_preview(spark, data_dir).toArrow())
    assert preview.count() == steps.raw_preview(spark, data_dir).count() == 600
    assert preview.exceptAll(queries.all_birds(spark, data_dir)).isEmpty()


def test_season_totals_are_sorted_by_season_then_total_descending(spark, data_dir):
    sort_keys = [
        (
            row.proj_period_id is None,
            row.proj_period_id or "",
            row.total_count is None,
            -(row.total_count or 0),
        )
        for row in steps.sorted_season_totals(spark, data_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys) and len(set(sort_keys)) > 100


def test_channels_are_sorted_by_ticket_count_descending(spark, data_dir):
    counts = [row[1] for row in steps.busiest_channels(spark, data_dir).collect()]
    assert counts == sorted(counts, reverse=True) and len(set(counts)) > 5
