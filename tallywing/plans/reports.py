"""Report datasets. Throughout this module, `observations` refers to the `models.all_birds` model."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywing.functions.text import extract_hashtags, lower_case
from tallywing.operators.ranking import descending_order, top_per_group, top_rows
from tallywing.plans.tables import summarize_tables
from tallywing.session import run_concurrently
from tallywing.sources.scratch import materialize
from tallywing.sources.warehouse import Warehouse

FEATURED_BIRD = "California Quail"
FEATURED_REGIONS = ("CA", "ON", "NY", "PA", "VA")
HEADLINE_METRICS = ("n_checklists", "n_observations", "total_species")
DATASET_MEASURES = {
    "birds_preview": None,
    "count_birds": "total_species",
    "top_toots": "count",
    "quail": "species_count",
    "top_states": "total_count",
    "regional_birds": "total_count",
}


def obs_year() -> Column:
    """Truncate `obs_date` to the start of the year."""
    return F.trunc("obs_date", "year").alias("obs_year")


def preview(observations: DataFrame, count: int = 600) -> DataFrame:
    """Return up to `count` arbitrary observations for the preview table. The scan stops at the limit."""
    return observations.limit(count)


def yearly_counts(observations: DataFrame) -> DataFrame:
    """Count distinct checklists, distinct observations and individual birds per year, latest year first."""
    counts = observations.groupBy(obs_year()).agg(
        F.count_distinct("checklist_id").alias("n_checklists"),
        F.count_distinct("observation_id").alias("n_observations"),
        F.sum("species_count").alias("total_species"),
    )
    return counts.orderBy(F.desc_nulls_last("obs_year"))


def headline_metrics(observations: DataFrame) -> DataFrame:
    """Return each metric's yearly values alongside its latest value, for the summary tiles."""
    yearly_metrics = yearly_counts(
        observations.filter(F.col("obs_date").isNotNull())
    ).unpivot("obs_year", list(HEADLINE_METRICS), "metric", "metric_value")
    metric_window = Window.partitionBy("metric").orderBy(F.desc("obs_year"))
    return yearly_metrics.select(
        "metric",
        "obs_year",
        "metric_value",
        F.first("obs_year").over(metric_window).alias("latest_period"),
        F.first("metric_value").over(metric_window).alias("latest_value"),
    )


def tag_uses(posts: DataFrame) -> DataFrame:
    """Return post_id, created_at and the lowercased hashtag for each hashtag occurrence, including duplicates."""
    tagged_posts = posts.filter(F.col("content").contains("#"))
    tags = tagged_posts.select(
        "post_id",
        "created_at",
        F.explode(extract_hashtags(F.col("content"))).alias("hashtag"),
    )
    return tags.withColumn("hashtag", lower_case(F.col("hashtag")))


def top_hashtags(posts: DataFrame, count: int = 10) -> DataFrame:
    """Find the hashtags used in the most posts. A post fetched twice counts once."""
    counts = (
        tag_uses(posts)
        .groupBy("hashtag")
        .agg(F.count_distinct("post_id").alias("count"))
    )
    return top_rows(counts, descending_order("count", "hashtag"), count)


def monthly_trend(observations: DataFrame, bird_name: str = FEATURED_BIRD) -> DataFrame:
    """Sum the counts for `bird_name` by month and region code, ignoring country."""
    return (
        observations.filter(F.col("bird_name") == bird_name)
        .groupBy(F.trunc("obs_date", "month").alias("obs_month"), "region")
        .agg(F.sum("species_count").alias("species_count"))
    )


def top_states(observations: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` (country, region) pairs by total bird count, in descending order."""
    totals = observations.groupBy("country", "region").agg(
        F.sum("species_count").alias("total_count")
    )
    return top_rows(totals, descending_order("total_count", "country", "region"), count)


def regional_birds(
    observations: DataFrame, regions: Sequence[str] = FEATURED_REGIONS, count: int = 5
) -> DataFrame:
    """Return each region's top birds by total count. Countries that share a region code are ranked together."""
    totals = (
        observations.filter(F.col("region").isin(list(regions)))
        .groupBy("country", "region", "bird_name")
        .agg(F.sum("species_count").alias("total_count"))
    )
    return top_per_group(
        totals,
        ["region"],
        descending_order("total_count", "country", "bird_name"),
        count,
    ).drop("rank")


def build_report(
    observations: DataFrame, posts: DataFrame, output_dir: str
) -> Warehouse:
    """Write the six report datasets to `output_dir`, overwriting those from any previous run.

    A DataFrame lists its files once, so all datasets read the same snapshot of the sources. The three that only
    sum bird counts share a materialized monthly aggregate, so they need just one scan of the observations.
    """
    spark = observations.sparkSession
    report = Warehouse(spark, output_dir)

    def write(**datasets: DataFrame) -> None:
        run_concurrently(
            spark, *(partial(report.replace, name, df) for name, df in datasets.items())
        )

    def write_totals() -> None:
        month = F.trunc("obs_date", "month").alias("obs_date")
        grouped = observations.groupBy(month, "country", "region", "bird_name")
        totals = materialize(
            grouped.agg(F.sum("species_count").alias("species_count")), "monthly-totals"
        )
        write(
            quail=monthly_trend(totals),
            top_states=top_states(totals),
            regional_birds=regional_birds(totals),
        )

    def write_remaining_datasets() -> None:
        write(
            birds_preview=preview(observations),
            count_birds=yearly_counts(observations),
            top_toots=top_hashtags(posts),
        )

    run_concurrently(spark, write_totals, write_remaining_datasets)
    return report


def describe_report(report: Warehouse) -> DataFrame:
    """Read back each report dataset and return its row count and the sum of its measure."""
    stats = summarize_tables(
        {name: report.read(name) for name in DATASET_MEASURES}, DATASET_MEASURES
    )
    return stats.select(F.col("name").alias("dataset"), "num_rows", "total")
