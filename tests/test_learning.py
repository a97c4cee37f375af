"""Test fitted models against reference implementations or held-out data."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallywing.learning import classifiers, populations, queries
from tallywing.learning.communities import cluster_sites
from tallywing.learning.forecast import forecast_tickets
from tallywing.learning.surface import estimate_abundance_surface
from tallywing.plans.models import all_birds, read_all_birds
from tallywing.plans.queries_sql import MODEL_CTE
from tallywing.sources.datasets import read_table
from tests.helpers import assert_rows, collect_rows, run_duckdb, table

DATED_CHECKLIST_FILTER = "checklist_id IS NOT NULL AND obs_date IS NOT NULL"


def model_rows(data_dir, condition):
    return run_duckdb(
        data_dir,
        f"WITH {MODEL_CTE} SELECT *, year(obs_date) AS year FROM model WHERE {condition}",
    ).to_pandas()


def area_under_curve(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


@pytest.fixture(params=["small_data_dir", "awkward_data_dir"])
def any_data_dir(request):
    return request.getfixturevalue(request.param)


def expected_abundance_index(data_dir, iterations):
    rows = model_rows(data_dir, DATED_CHECKLIST_FILTER)
    effort = (
        rows.groupby(["loc_id", "year"]).checklist_id.nunique().unstack(fill_value=0)
    )
    for code, sightings in rows[rows.species_count > 0].groupby("species_code"):
        site_totals = (
            sightings.groupby("loc_id")
            .species_count.sum()
            .reindex(effort.index, fill_value=0)
        )
        year_totals = (
            sightings.groupby("year")
            .species_count.sum()
            .reindex(effort.columns, fill_value=0)
        )
        year_effects = pd.Series(1.0, effort.columns)
        for _ in range(iterations):
            site_effects = (site_totals / (effort @ year_effects)).fillna(0)
            year_effects = (year_totals / (site_effects @ effort)).fillna(0)
        yield from (
            (
                code,
                int(year),
                int(year_totals[year]),
                float(year_effects[year] / year_effects.mean()),
            )
            for year in effort.columns
        )


def test_abundance_index(spark, any_data_dir):
    assert_rows(
        queries.abundance_index(spark, any_data_dir),
        expected_abundance_index(any_data_dir, 20),
    )


def test_abundance_index_with_few_iterations(spark, small_data_dir):
    index = populations.abundance_index(
        read_all_birds(spark, small_data_dir), iterations=3
    )
    assert_rows(index, expected_abundance_index(small_data_dir, 3))


def test_occupancy(spark, any_data_dir):
    expected = []
    for year, rows in model_rows(any_data_dir, DATED_CHECKLIST_FILTER).groupby("year"):
        visits = rows.groupby("loc_id").checklist_id.nunique()
        for code, sightings in rows.groupby("species_code"):
            detections = (
                sightings.groupby("loc_id")
                .checklist_id.nunique()
                .reindex(visits.index, fill_value=0)
                .to_numpy()
            )
            occupancy = detection_prob = 0.5
            for _ in range(25):
                weights = np.ones(len(visits))
                undetected_prob = (
                    occupancy
                    * (1 - detection_prob) ** visits.to_numpy()[detections == 0]
                )
                weights[detections == 0] = undetected_prob / (
                    undetected_prob + 1 - occupancy
                )
                occupancy = weights.mean()
                detection_prob = detections.sum() / (weights @ visits.to_numpy())
            expected.append(
                (
                    int(year),
                    code,
                    len(visits),
                    int((detections > 0).sum()),
                    occupancy,
                    detection_prob,
                )
            )
    assert_rows(queries.occupancy_estimates(spark, any_data_dir), expected)


def test_validity_classifier_predicts_rejections_in_holdout_years(
    spark, large_data_dir
):
    scored = queries.validity_classifier(spark, large_data_dir).toArrow()
    holdout_sql = "SELECT obs_id, species_code, how_many, valid = 0 FROM birds WHERE year > 2021 AND valid IS NOT NULL"
    assert Counter(collect_rows(scored.drop_columns("reject_score"))) == Counter(
        collect_rows(run_duckdb(large_data_dir, holdout_sql))
    )
    scored = scored.to_pandas()
    assert area_under_curve(scored.rejected, scored.reject_score) >= 0.75
    assert scored.reject_score.mean() == pytest.approx(scored.rejected.mean(), rel=0.25)


def test_rejection_scoring_ignores_labels_and_handles_nulls_and_unseen_categories(
    spark, awkward_data_dir, tmp_path
):
    birds = read_table(spark, awkward_data_dir, "birds")
    model_path = str(tmp_path / "model")
    classifiers.fit_rejections(birds.where("year <= 2021"), model_path)
    scoring_df = birds.union(
        table(
            spark,
            "birds",
            dict.fromkeys(birds.columns),
            {"species_code": "new", "subnational1_code": "new"},
        )
    )
    scores = classifiers.score_rejections(scoring_df, model_path).drop(
        "valid", "reviewed"
    )
    assert scores.where("reject_score BETWEEN 0 AND 1").count() == scoring_df.count()
    assert_rows(
        classifiers.score_rejections(scoring_df.drop("valid", "reviewed"), model_path),
        scores,
    )


def test_presence_model_generalizes_to_holdout_checklists(spark, data_dir):
    scored = queries.quail_presence_model(spark, data_dir).toArrow()
    holdout_sql = f"""
        WITH {MODEL_CTE} SELECT checklist_id, bool_or(bird_name IS NOT DISTINCT FROM 'California Quail')
        FROM model WHERE {DATED_CHECKLIST_FILTER} GROUP BY 1 HAVING year(min(obs_date)) >= 2022"""
    assert_rows(scored.drop_columns("probability"), run_duckdb(data_dir, holdout_sql))
    scored = scored.to_pandas()
    assert scored.probability.between(0, 1).all()
    assert area_under_curve(scored.present, scored.probability) >= 0.8


def test_site_clusters_explain_profile_variance(spark, data_dir, warehouse):
    sites = (
        cluster_sites(read_all_birds(spark, data_dir), warehouse)
        .toArrow()
        .to_pandas()
        .set_index("loc_id")
        .sort_index()
    )
    rows = model_rows(data_dir, "checklist_id IS NOT NULL")
    checklist_counts = rows.groupby("loc_id").checklist_id.nunique()
    profiles = (
        rows.groupby(["loc_id", "species_code"])
        .checklist_id.nunique()
        .unstack(fill_value=0)
        .div(checklist_counts, axis=0)
    )
    assert sites.n_checklists.to_dict() == checklist_counts.to_dict()
    assert set(sites.cluster) == set(range(6))
    residuals = profiles - profiles.groupby(sites.cluster).transform("mean")
    assert np.allclose(
        sites.distance, np.linalg.norm(residuals, axis=1), rtol=0, atol=1e-6
    )
    assert (sites.distance**2).sum() <= 0.9 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    centroids = profiles.groupby(sites.cluster).mean().stack()
    assert_rows(
        warehouse.read("community_profiles"),
        [
            (int(cluster), code, share)
            for (cluster, code), share in centroids.items()
            if share
        ],
    )


def get_suggestions_and_baseline(spark, data_dir):
    history = model_rows(data_dir, "year(obs_date) < 2022")
    popular_species = (
        history.groupby("species_code")
        .loc_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    suggestions = (
        queries.site_species_suggestions(spark, data_dir).toArrow().to_pandas()
    )
    suggestions_by_site = dict(list(suggestions.groupby("loc_id")))
    baseline = set()
    for site, observed_species in (
        history.groupby("loc_id").species_code.agg(set).items()
    ):
        candidates = [code for code in popular_species if code not in observed_species]
        baseline |= {(site, code) for code in candidates[:5]}
        site_suggestions = suggestions_by_site.pop(site, suggestions[:0])
        assert sorted(site_suggestions.suggestion_rank) == list(
            range(1, len(candidates[:5]) + 1)
        )
        assert site_suggestions.species_code.is_unique and set(
            site_suggestions.species_code
        ) <= set(candidates)
    assert not suggestions_by_site
    return set(zip(suggestions.loc_id, suggestions.species_code)), baseline


def test_suggestions_outperform_popularity_baseline(spark, large_data_dir):
    suggestions, baseline = get_suggestions_and_baseline(spark, large_data_dir)
    holdout = model_rows(large_data_dir, "year(obs_date) >= 2022")
    holdout_pairs = set(zip(holdout.loc_id, holdout.species_code))
    assert len(suggestions & holdout_pairs) > len(baseline & holdout_pairs)


def test_suggestions_are_limited_to_available_candidates(spark, awkward_data_dir):
    get_suggestions_and_baseline(spark, awkward_data_dir)


def test_forecast_outperforms_trailing_mean_baseline(spark, large_data_dir):
    forecast = (
        queries.ticket_volume_forecast(spark, large_data_dir)
        .toArrow()
        .to_pandas()
        .fillna({"channel": "(none)"})
    )
    tickets = run_duckdb(
        large_data_dir,
        "SELECT created_at::DATE, coalesce(channel, '(none)') FROM tickets",
    )
    daily_counts = Counter(collect_rows(tickets))
    start = date(2023, 6, 3)
    channels = {channel for day, channel in daily_counts if day and day < start}
    days = [start + timedelta(offset) for offset in range(28)]
    expected = [
        (day, channel, daily_counts[day, channel])
        for day in days
        for channel in channels
    ]
    assert_rows(forecast.drop(columns="forecast").itertuples(index=False), expected)
    baseline = forecast.channel.map(
        {
            channel: np.mean(
                [daily_counts[day - timedelta(28), channel] for day in days]
            )
            for channel in channels
        }
    )
    assert (forecast.forecast - forecast.actual).abs().sum() <= 0.8 * (
        baseline - forecast.actual
    ).abs().sum()


def test_forecast_ignores_future_tickets_and_handles_short_history(
    spark, awkward_data_dir
):
    tickets = read_table(spark, awkward_data_dir, "tickets")
    for start in (
        date(2023, 2, 28),
        date(2023, 3, 13),
        date(2023, 6, 3),
        date(2025, 1, 1),
    ):
        forecast = forecast_tickets(tickets, start).drop("actual")
        assert (
            forecast.count()
            == forecast.where("forecast BETWEEN 0 AND 1000").count()
            > 0
        )
        assert_rows(
            forecast_tickets(
                tickets.where(F.to_date("created_at") < start), start
            ).drop("actual"),
            forecast,
        )


def test_forecast_training_includes_older_history(spark):
    def compute_mean_forecast(old_volume):
        volumes = {age: old_volume if age > 200 else 2 for age in range(1, 281)}
        days = (
            datetime(2023, 6, 3) - timedelta(age)
            for age, volume in volumes.items()
            for _ in range(volume)
        )
        tickets = table(spark, "tickets", *({"created_at": day} for day in days))
        return (
            forecast_tickets(tickets, date(2023, 6, 3))
            .agg(F.avg("forecast"))
            .first()[0]
        )

    assert (
        compute_mean_forecast(2) == pytest.approx(2)
        and 0 < compute_mean_forecast(4) < 1.99
    )


def test_surface_includes_species_with_single_observation(spark):
    birds = table(
        spark,
        "birds",
        *({"sub_id": str(n)} for n in range(500)),
        {"sub_id": "0", "species_code": "rare"},
    )
    species = table(spark, "species", {}, {"species_code": "rare"})
    surface = estimate_abundance_surface(
        all_birds(birds, table(spark, "sites", {}), species)
    )
    assert_rows(
        surface.where("has_sites").select("species_code", "abundance"),
        [("q", 1.0), ("rare", 0.002)],
    )


def test_surface_wraps_at_antimeridian_and_preserves_constant_abundance(spark):
    days = [datetime(2020, 1, 1) + timedelta(weeks=week) for week in range(4)]
    visits = (
        {
            "sub_id": str(day),
            "day": day.day,
            "latitude": 52.0,
            "longitude": 179.0,
            "how_many": "3",
        }
        for day in days
    )
    observations = all_birds(
        table(spark, "birds", *visits),
        table(spark, "sites", {}),
        table(spark, "species", {}),
    )
    surface = (
        estimate_abundance_surface(observations, cell_degrees=2).toArrow().to_pandas()
    )
    assert set(surface.longitude) == {175, 177, 179, -179, -177} and set(
        surface.week
    ) == {1, 2, 3, 4}
    assert surface.has_sites.sum() == 4 and np.allclose(surface.abundance, 3)


def test_surface_outperforms_baseline_on_holdout_cells(spark, large_data_dir):
    def snap_to_cell_center(column):
        return (F.floor(F.col(column) / 3) + 0.5) * 3.0

    observations = read_all_birds(spark, large_data_dir).where(
        f"{DATED_CHECKLIST_FILTER} AND latitude > 20 AND species_count > 0"
    )
    observations = observations.withColumns(
        {
            "latitude": snap_to_cell_center("latitude"),
            "longitude": snap_to_cell_center("longitude"),
        }
    )
    is_holdout = F.pmod(F.xxhash64("latitude", "longitude"), 5) == 0
    train = observations.where(~is_holdout)
    holdout = observations.where(is_holdout)
    holdout = (
        holdout.withColumn(
            "week", F.least(F.ceil(F.dayofyear("obs_date") / 7), F.lit(52))
        )
        .toArrow()
        .to_pandas()
    )
    surface = (
        estimate_abundance_surface(train).where("NOT has_sites").toArrow().to_pandas()
    )
    train = train.toArrow().to_pandas()

    cell_keys = ["latitude", "longitude"]
    effort = (
        holdout.groupby([*cell_keys, "week"])
        .checklist_id.nunique()
        .rename("checklists")
        .reset_index()
    )
    predicted = (
        effort.merge(surface)
        .eval("birds = checklists * abundance")
        .pivot_table("birds", cell_keys, "species_code", "sum")
    )
    rates = (
        train.groupby("species_code").species_count.sum() / train.checklist_id.nunique()
    )
    baseline = (
        effort.groupby(cell_keys)
        .checklists.sum()
        .apply(lambda num_checklists: num_checklists * rates)
    )
    actual = holdout.pivot_table("species_count", cell_keys, "species_code", "sum")
    surface_error, baseline_error = (
        estimate.sub(actual, fill_value=0).abs().sum().sum()
        for estimate in (predicted, baseline)
    )
    assert surface_error < 0.8 * baseline_error


@pytest.mark.parametrize("folder", ["empty_data_dir", "awkward_data_dir"])
@pytest.mark.parametrize(
    "job",
    [
        queries.abundance_index,
        queries.occupancy_estimates,
        queries.abundance_surface,
        queries.validity_classifier,
        queries.quail_presence_model,
        queries.site_community_clusters,
        queries.site_species_suggestions,
        queries.ticket_volume_forecast,
    ],
)
def test_models_return_finite_values_for_edge_cases_and_no_rows_for_empty_input(
    spark, request, folder, job
):
    result = job(spark, request.getfixturevalue(folder)).toArrow().to_pandas()
    assert result.empty == (folder == "empty_data_dir")
    assert np.isfinite(result.select_dtypes("number")).all(axis=None)
