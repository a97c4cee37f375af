"""Classifiers that predict observation rejection and species presence on checklists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywing.analytics.checklists import filter_dated_checklists
from tallywing.functions.geo import lat_lon_grid_cell
from tallywing.functions.ordering import nulls_last_key
from tallywing.learning.logistic import fit_classifier, predict_probability
from tallywing.operators.joins import null_safe_join
from tallywing.plans.models import IS_ACCEPTED_EXPR, SPECIES_COUNT_EXPR
from tallywing.plans.reports import FEATURED_BIRD

_REJECTION_FEATURES = ["rarity", "excess", "flock", "rarity_and_excess"]
_SITE_ATTRIBUTES = ["nearby_feeders", "population_city", "survey_site_size"]
_CHECKLIST_ATTRIBUTES = [
    "obs_date",
    "latitude",
    "longitude",
    "country",
    "region",
    *_SITE_ATTRIBUTES,
]
_PRESENCE_FEATURES = ["area", "wide_cell", "narrow_cell", "month", *_SITE_ATTRIBUTES]


def _log_count() -> Column:
    """Return 1000 * log2(count + 1), rounded to an integer so that sums don't depend on row order."""
    return F.floor(1000 * F.log2(F.expr(SPECIES_COUNT_EXPR).cast("double") + 1) + 0.5)


def _compute_baseline_stats(history: DataFrame) -> DataFrame:
    """Count accepted rows per species and region, with the totals needed for each species' mean log count."""
    accepted = history.filter(IS_ACCEPTED_EXPR).withColumn("log_count", _log_count())
    return accepted.groupBy("species_code", "subnational1_code").agg(
        F.count("*").alias("local_rows"),
        F.sum("log_count").alias("log_counts"),
        F.count("log_count").alias("counted_rows"),
    )


def _rejection_features(
    birds: DataFrame, baseline: DataFrame, own_rows: Column
) -> DataFrame:
    """Add binned features for the species' regional rarity and the count's deviation from the species baseline."""
    species_means = baseline.groupBy("species_code").agg(
        F.try_divide(F.sum("log_counts"), F.sum("counted_rows")).alias("usual_flock")
    )
    region_totals = baseline.groupBy("subnational1_code").agg(
        F.sum("local_rows").alias("region_rows")
    )
    birds = null_safe_join(
        birds, baseline, ["species_code", "subnational1_code"], "left"
    )
    birds = null_safe_join(birds, species_means, ["species_code"], "left")
    birds = null_safe_join(birds, region_totals, ["subnational1_code"], "left")
    share = (F.coalesce("local_rows", F.lit(0)) - own_rows + 0.5) / (
        F.coalesce("region_rows", F.lit(0)) + 100
    )
    return (
        birds.withColumn("log_count", _log_count())
        .withColumns(
            {
                "rarity": F.floor(-F.log2(share)),
                "excess": F.floor((F.col("log_count") - F.col("usual_flock")) / 500),
                "flock": F.floor(F.col("log_count") / 1000),
            }
        )
        .withColumn(
            "rarity_and_excess",
            F.struct(F.shiftright("rarity", 1), F.shiftright("excess", 1)),
        )
    )


def fit_rejections(history: DataFrame, model_dir: str) -> None:
    """Train the rejection classifier on labelled observations and save it to `model_dir`, which must be new."""
    _compute_baseline_stats(history).write.parquet(f"{model_dir}/usual_sightings")
    baseline = history.sparkSession.read.parquet(f"{model_dir}/usual_sightings")
    labelled = history.withColumn("rejected", ~F.expr(IS_ACCEPTED_EXPR)).dropna(
        subset="rejected"
    )
    # Leave each row out of its own species count to avoid target leakage: new rows are never in the baseline.
    features_df = _rejection_features(
        labelled, baseline, own_rows=(~F.col("rejected")).cast("int")
    )
    fit_classifier(
        features_df,
        _REJECTION_FEATURES,
        "rejected",
        f"{model_dir}/classifier",
        penalty=1e-4,
    )


def score_rejections(birds: DataFrame, model_dir: str) -> DataFrame:
    """Add `reject_score`, the saved model's rejection probability. Does not use `valid` or `reviewed`."""
    baseline = birds.sparkSession.read.parquet(f"{model_dir}/usual_sightings")
    features_df = _rejection_features(birds, baseline, own_rows=F.lit(0))
    scored = predict_probability(
        features_df, _REJECTION_FEATURES, f"{model_dir}/classifier", "reject_score"
    )
    return scored.select(*birds.columns, "reject_score")


def label_checklist_presence(
    observations: DataFrame, bird_name: str = FEATURED_BIRD
) -> DataFrame:
    """Return one row per dated checklist, with a `present` label for whether it reports `bird_name`.

    Date, location and site attributes come from the checklist's earliest row.
    """
    present = F.bool_or("present").alias("present")
    earliest = F.min(
        nulls_last_key(**{name: F.col(name) for name in _CHECKLIST_ATTRIBUTES})
    )
    return (
        filter_dated_checklists(observations)
        .withColumn("present", F.col("bird_name").eqNullSafe(bird_name))
        .groupBy("checklist_id", *_CHECKLIST_ATTRIBUTES)
        .agg(present)
        .groupBy("checklist_id")
        .agg(present, earliest.alias("traits"))
        .select(
            "checklist_id",
            "present",
            *(f"traits.{name}" for name in _CHECKLIST_ATTRIBUTES),
        )
    )


def _presence_features(checklists: DataFrame) -> DataFrame:
    """Add month and multi-resolution location features; coarse ones dominate where a fine cell has little data."""
    return checklists.withColumns(
        {
            "area": F.struct("country", "region"),
            "wide_cell": lat_lon_grid_cell(8),
            "narrow_cell": lat_lon_grid_cell(2),
            "month": F.month("obs_date"),
        }
    )


def fit_presence(checklists: DataFrame, path: str) -> None:
    """Train the presence classifier on the output of `label_checklist_presence` and save it to `path`."""
    fit_classifier(
        _presence_features(checklists),
        _PRESENCE_FEATURES,
        "present",
        path,
        penalty=3e-4,
    )


def score_presence(checklists: DataFrame, path: str) -> DataFrame:
    """Add the saved model's `probability` that each checklist reports the bird."""
    scored = predict_probability(
        _presence_features(checklists), _PRESENCE_FEATURES, path, "probability"
    )
    return scored.select(*checklists.columns, "probability")
