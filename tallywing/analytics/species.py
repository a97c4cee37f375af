"""Species trends across years, regions and habitats. `observations` is the main model.

Window functions here run on aggregated data, so partition size is bounded by the number of species or dates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywing.functions.dates import calendar_year, winter_season
from tallywing.functions.geo import has_valid_coordinates
from tallywing.operators.cubes import cube
from tallywing.operators.quantiles import cumulative_counts, percentile
from tallywing.plans.models import yearly_totals


def _previous_year_value(column: str, *keys: str) -> Column:
    return F.max(column).over(
        Window.partitionBy(*keys).orderBy("year").rangeBetween(-1, -1)
    )


def compute_year_over_year(observations: DataFrame) -> DataFrame:
    """Compare each species' regional total and rank with the previous calendar year."""
    count = F.col("species_count")
    group_keys = ("bird_name", "country", "region")
    rank = F.rank().over(
        Window.partitionBy("year", "country", "region").orderBy(count.desc_nulls_last())
    )
    return (
        yearly_totals(observations)
        .filter(F.col("year").isNotNull())
        .withColumn("count_rank", F.when(count.isNotNull(), rank.cast("long")))
        .withColumns(
            {
                "previous_count": _previous_year_value("species_count", *group_keys),
                "previous_rank": _previous_year_value("count_rank", *group_keys),
            }
        )
        .withColumn(
            "growth", F.try_divide(count - F.col("previous_count"), "previous_count")
        )
    )


def compute_regional_diversity(observations: DataFrame) -> DataFrame:
    """Compute species richness and the Shannon and Simpson diversity indices per year and region."""
    group_keys = ["year", "country", "region"]
    share = F.col("share")
    return (
        observations.filter(
            F.col("obs_date").isNotNull() & (F.col("species_count") > 0)
        )
        .withColumn("year", calendar_year("obs_date"))
        .groupBy(*group_keys, "species_code")
        .agg(F.sum("species_count").alias("individuals"))
        .withColumn(
            "share",
            F.col("individuals")
            / F.sum("individuals").over(Window.partitionBy(*group_keys)),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("individuals").alias("total_count"),
            F.count("*").alias("richness"),
            F.abs(F.sum(share * F.ln(share))).alias("shannon"),
            (1 - F.sum(share * share)).alias("simpson"),
        )
    )


def build_habitat_cube(observations: DataFrame) -> DataFrame:
    """Build a cube of each species' counts over town size, site size and nearby feeders, including all subtotals."""
    return cube(
        observations,
        keys=["bird_name"],
        dimensions=["population_city", "survey_site_size", "nearby_feeders"],
        distinct={"n_sites": "loc_id", "n_checklists": "checklist_id"},
        sums={"total_count": "species_count"},
    )


def compute_arrival_dates(observations: DataFrame) -> DataFrame:
    """Compute first arrival, median arrival and last-seen dates across sites, per species, region and winter season."""
    group_keys = ["season", "country", "region", "species_code"]
    arrivals = (
        observations.withColumn("season", winter_season("obs_date"))
        .groupBy(*group_keys, "loc_id")
        .agg(F.min("obs_date").alias("arrival"), F.max("obs_date").alias("last_seen"))
    )
    last_seen = F.max("last_seen").alias("last_seen")
    return (
        cumulative_counts(arrivals, group_keys, "arrival", last_seen)
        .groupBy(*group_keys)
        .agg(
            F.sum("weight").alias("n_sites"),
            F.min("arrival").alias("first_arrival"),
            percentile("arrival", 50).alias("median_arrival"),
            last_seen,
        )
    )


def compute_range_shift(observations: DataFrame) -> DataFrame:
    """Compute each species' yearly mean site latitude, range edges (p10 and p90) and year-over-year northward shift."""
    group_keys = ["species_code", "year"]
    sites = (
        observations.filter(F.col("obs_date").isNotNull() & has_valid_coordinates())
        .withColumn("year", calendar_year("obs_date"))
        .groupBy(*group_keys, "loc_id")
        .agg(F.max("latitude").alias("latitude"))
    )
    return (
        cumulative_counts(
            sites, group_keys, "latitude", band=F.floor(F.col("latitude") * 4)
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("weight").alias("n_sites"),
            (F.sum(F.col("latitude") * F.col("weight")) / F.sum("weight")).alias(
                "mean_latitude"
            ),
            percentile("latitude", 10).alias("south_edge"),
            percentile("latitude", 90).alias("north_edge"),
        )
        .withColumn(
            "north_shift",
            F.col("mean_latitude")
            - _previous_year_value("mean_latitude", "species_code"),
        )
    )
