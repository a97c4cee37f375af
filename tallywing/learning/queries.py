"""Jobs that fit and apply each model on a data directory. Artifacts are written to the shared scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.learning import classifiers, populations, surface
from tallywing.learning.communities import cluster_sites
from tallywing.learning.forecast import forecast_tickets
from tallywing.learning.suggestions import suggest_species
from tallywing.plans.models import read_all_birds
from tallywing.sources.datasets import read_table
from tallywing.sources.scratch import materialize, new_scratch_path
from tallywing.sources.warehouse import Warehouse

# Models train on earlier years; this year and later ones are held out for evaluation.
FIRST_SCORED_YEAR = 2022


def abundance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each species' yearly abundance trend, corrected for sites and effort."""
    return populations.abundance_index(read_all_birds(spark, data_dir))


def occupancy_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of occupied sites per species and year."""
    return populations.estimate_occupancy(read_all_birds(spark, data_dir))


def abundance_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smoothed weekly abundance maps for every species."""
    return surface.estimate_abundance_surface(read_all_birds(spark, data_dir))


def validity_classifier(
    spark: SparkSession, data_dir: str, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Train the rejection classifier and return scores and true labels for the held-out years."""
    labelled = read_table(spark, data_dir, "birds").filter(F.col("valid").isNotNull())
    model_dir = new_scratch_path(spark, "rejection-model")
    classifiers.fit_rejections(
        labelled.filter(F.col("year") < first_scored_year), model_dir
    )
    scored = classifiers.score_rejections(
        labelled.filter(F.col("year") >= first_scored_year), model_dir
    )
    return scored.select(
        "obs_id",
        "species_code",
        "how_many",
        (F.col("valid") == 0).alias("rejected"),
        "reject_score",
    )


def quail_presence_model(
    spark: SparkSession, data_dir: str, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Train the featured bird's presence classifier and return scores and true labels for the held-out years."""
    checklists = materialize(
        classifiers.label_checklist_presence(read_all_birds(spark, data_dir)),
        "checklists",
    )
    is_training = F.year("obs_date") < first_scored_year
    model_path = new_scratch_path(spark, "presence-model")
    classifiers.fit_presence(checklists.filter(is_training), model_path)
    scored = classifiers.score_presence(checklists.filter(~is_training), model_path)
    return scored.select("checklist_id", "present", "probability")


def site_community_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites into six clusters by species composition."""
    return cluster_sites(
        read_all_birds(spark, data_dir), Warehouse.scratch(spark, "communities")
    )


def site_species_suggestions(
    spark: SparkSession, data_dir: str, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Recommend five species per site that it had not reported before `first_scored_year`."""
    return suggest_species(
        read_all_birds(spark, data_dir).filter(F.year("obs_date") < first_scored_year)
    )


def ticket_volume_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2023, 6, 3)
) -> DataFrame:
    """Forecast four weeks of daily tickets per channel."""
    return forecast_tickets(read_table(spark, data_dir, "tickets"), start)
