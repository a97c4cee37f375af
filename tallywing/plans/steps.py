"""Individual load, model and report steps, each runnable in isolation against a data directory.

Use these to debug a report metric by inspecting the effect of a single scan, filter, join, cast or ranking on the
raw tables. The SQL steps also serve as templates for ad hoc queries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywing.functions.dates import calendar_year, try_make_date
from tallywing.operators.ranking import descending_order, top_per_group, top_rows
from tallywing.operators.union import union_by_position
from tallywing.plans import deliveries, models
from tallywing.plans.csv_loads import load_csv
from tallywing.plans.replication import (
    SUPPORT_TABLES,
    replica_name,
    replicate,
    stage_and_load,
    support_snapshot,
)
from tallywing.plans.reports import FEATURED_BIRD, FEATURED_REGIONS, obs_year
from tallywing.plans.tables import read_load_metadata
from tallywing.sources.archives import select_csv_files
from tallywing.sources.csv_schema import read_header_names
from tallywing.sources.datasets import (
    OBSERVATION_COLUMNS,
    SITE_KEY,
    read_table,
    read_tables,
)
from tallywing.sources.scratch import new_scratch_path
from tallywing.sources.warehouse import Warehouse


def _load_by_header(
    spark: SparkSession, data_dir: str, delivery: deliveries.Delivery
) -> DataFrame:
    warehouse = Warehouse.scratch(spark, delivery.table)
    entries = deliveries.extract(
        warehouse,
        read_table(spark, data_dir, "zip_archives").filter(delivery.is_source),
    )
    files = select_csv_files(entries)
    load_csv(
        warehouse,
        delivery.table,
        files,
        read_header_names(files) or list(delivery.columns),
    )
    return warehouse.read(delivery.table)


def _derive_observation_column(
    spark: SparkSession, data_dir: str, raw_col: str, expr: str, alias: str
) -> DataFrame:
    return read_table(spark, data_dir, "birds").select(
        "obs_id", raw_col, F.expr(expr).alias(alias)
    )


def _derive_site_column(
    spark: SparkSession, data_dir: str, raw_col: str, expr: str, alias: str
) -> DataFrame:
    return read_table(spark, data_dir, "sites").select(
        *SITE_KEY, raw_col, F.expr(expr).alias(alias)
    )


def _count_per_period(spark: SparkSession, data_dir: str, period: Column) -> DataFrame:
    return (
        observation_dates(spark, data_dir)
        .groupBy(period)
        .agg(F.count("*").alias("num_rows"))
    )


def tickets_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tickets table through the catalog, as the models do."""
    return models.create_model_database(spark, data_dir).read("tickets")


def sites_as_detected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the site descriptions without a declared schema, using header names and inferred types."""
    return _load_by_header(spark, data_dir, deliveries.SITES)


def birds_as_detected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the checklist files without a declared schema, using the first file's header and widening types."""
    return _load_by_header(spark, data_dir, deliveries.BIRDS)


def published_ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the models and read the `daily_tickets` view."""
    return models.create_model_database(spark, data_dir).read("daily_tickets")


def replica_load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the support tables and return their load metadata."""
    warehouse = Warehouse.scratch(spark, "replicas", in_catalog=True)
    replicate(support_snapshot(spark, data_dir), list(SUPPORT_TABLES), warehouse)
    return read_load_metadata(
        warehouse, [replica_name(table) for table in SUPPORT_TABLES]
    )


def events_through_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the events as Parquet and load them into a table."""
    warehouse = Warehouse.scratch(spark, "replicas")
    stage_and_load(
        support_snapshot(spark, data_dir),
        ["public.events"],
        new_scratch_path(spark, "staging"),
        warehouse,
    )
    return warehouse.read("public_events")


def raw_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the raw sites table."""
    return read_table(spark, data_dir, "sites")


def renamed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ID and flag columns of all observations, renamed to match `all_birds`."""
    column_map = {
        "sub_id": "checklist_id",
        "obs_id": "observation_id",
        "valid": "is_valid",
        "reviewed": "is_reviewed",
    }
    return (
        read_table(spark, data_dir, "birds")
        .select(*column_map)
        .withColumnsRenamed(column_map)
    )


def accepted_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to observations whose `valid` flag evaluates to true."""
    return read_table(spark, data_dir, "birds").filter(models.IS_ACCEPTED_EXPR)


def observations_for_bird(
    spark: SparkSession, data_dir: str, bird_name: str = FEATURED_BIRD
) -> DataFrame:
    """Filter `all_birds` to the given bird name."""
    return models.read_all_birds(spark, data_dir).filter(
        F.col("bird_name") == bird_name
    )


def observations_in_regions(
    spark: SparkSession, data_dir: str, regions: Sequence[str] = FEATURED_REGIONS
) -> DataFrame:
    """Filter `all_birds` to the given regions."""
    return models.read_all_birds(spark, data_dir).filter(
        F.col("region").isin(list(regions))
    )


def small_flocks(spark: SparkSession, data_dir: str, max_count: int = 5) -> DataFrame:
    """Filter to raw observations whose cleaned count is at most `max_count`."""
    return read_table(spark, data_dir, "birds").filter(
        F.expr(models.SPECIES_COUNT_EXPR) <= max_count
    )


def observations_with_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join observations to site descriptions on site and season."""
    birds, sites = read_tables(spark, data_dir, "birds", "sites")
    return birds.select("obs_id", *SITE_KEY).join(sites, SITE_KEY)


def observations_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join observations to species names on `species_code`."""
    birds, species = read_tables(spark, data_dir, "birds", "species")
    return birds.select("obs_id", "species_code").join(species, "species_code")


def observation_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all raw observations."""
    return read_table(spark, data_dir, "birds").agg(F.count("*").alias("num_rows"))


def tickets_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by channel."""
    return (
        read_table(spark, data_dir, "tickets")
        .groupBy("channel")
        .agg(F.count("*").alias("num_tickets"))
    )


def individuals_per_species(
    spark: SparkSession, data_dir: str, *group_cols: str
) -> DataFrame:
    """Sum accepted bird counts by `group_cols` and species code, before any join drops or duplicates rows."""
    grouped = accepted_observations(spark, data_dir).groupBy(
        *group_cols, "species_code"
    )
    return grouped.agg(F.sum(F.expr(models.SPECIES_COUNT_EXPR)).alias("total_count"))


def distinct_ids_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct checklists and observations per season."""
    grouped = read_table(spark, data_dir, "birds").groupBy("proj_period_id")
    return grouped.agg(
        F.count_distinct("sub_id").alias("n_checklists"),
        F.count_distinct("obs_id").alias("n_observations"),
    )


def individuals_per_town_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bird counts by country and population bucket using SQL `GROUP BY ALL`."""
    query = "SELECT country, population_city, sum(species_count) AS total_count FROM {model} GROUP BY ALL"
    return spark.sql(query, model=models.read_all_birds(spark, data_dir))


def tickets_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by channel and status using SQL `GROUP BY` ordinals."""
    query = (
        "SELECT channel, status, count(*) AS num_tickets FROM {tickets} GROUP BY 1, 2"
    )
    return spark.sql(query, tickets=read_table(spark, data_dir, "tickets"))


def species_ranks_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank species codes by total bird count within each season."""
    season_window = Window.partitionBy("proj_period_id").orderBy(
        *descending_order("total_count", "species_code")
    )
    totals = individuals_per_species(spark, data_dir, "proj_period_id")
    return totals.withColumn(
        "species_rank", F.row_number().over(season_window).cast("long")
    )


def sorted_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return species totals, sorted by season ascending and then by bird count descending."""
    totals = individuals_per_species(spark, data_dir, "proj_period_id")
    return totals.orderBy(
        F.asc_nulls_last("proj_period_id"), *descending_order("total_count")
    )


def busiest_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort channels by ticket count descending using a SQL `ORDER BY` ordinal."""
    return spark.sql(
        "SELECT * FROM {counts} ORDER BY 2 DESC",
        counts=tickets_per_channel(spark, data_dir),
    )


def raw_preview(spark: SparkSession, data_dir: str, count: int = 600) -> DataFrame:
    """Return up to `count` arbitrary raw observations."""
    return read_table(spark, data_dir, "birds").limit(count)


def top_species(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top `count` species codes by total bird count."""
    return top_rows(
        individuals_per_species(spark, data_dir),
        descending_order("total_count", "species_code"),
        count,
    )


def top_species_per_site(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top `count` species codes by total bird count for each site."""
    totals = individuals_per_species(spark, data_dir, "loc_id")
    return top_per_group(
        totals,
        ["loc_id"],
        descending_order("total_count", "species_code"),
        count,
        "species_rank",
    )


def all_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the observations with their updates, keeping every version."""
    birds, updates = read_tables(spark, data_dir, "birds", "bird_updates")
    return union_by_position([birds, updates.select(*OBSERVATION_COLUMNS)])


def observation_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the country from each observation's `subnational1_code`."""
    return _derive_observation_column(
        spark, data_dir, "subnational1_code", models.COUNTRY_EXPR, "country"
    )


def observation_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the region from each observation's `subnational1_code`."""
    return _derive_observation_column(
        spark, data_dir, "subnational1_code", models.REGION_EXPR, "region"
    )


def observation_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each observation's date. Invalid dates, which would raise an error in `all_birds`, become null."""
    return read_table(spark, data_dir, "birds").select(
        "obs_id", "year", "month", "day", try_make_date().alias("obs_date")
    )


def rows_per_year_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw observations by year start date, the time grain of the summary tiles."""
    return _count_per_period(spark, data_dir, obs_year())


def rows_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw observations by month start date, the time grain of the trend chart."""
    return _count_per_period(
        spark, data_dir, F.trunc("obs_date", "month").alias("obs_month")
    )


def rows_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw observations by calendar year, the time grain of the yearly totals."""
    return _count_per_period(spark, data_dir, calendar_year("obs_date").alias("year"))


def cleaned_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each observation's raw `how_many` value as an integer."""
    return _derive_observation_column(
        spark, data_dir, "how_many", models.SPECIES_COUNT_EXPR, "species_count"
    )


def cleaned_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each observation's `valid` flag as a boolean."""
    return _derive_observation_column(
        spark, data_dir, "valid", models.IS_ACCEPTED_EXPR, "is_accepted"
    )


def cleaned_population_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each site's population code as a decimal."""
    return _derive_site_column(
        spark,
        data_dir,
        "population_atleast",
        models.POPULATION_CODE_EXPR,
        "population_code",
    )


def town_size_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each site's population code to its label."""
    return _derive_site_column(
        spark,
        data_dir,
        "population_atleast",
        models.POPULATION_CITY_EXPR,
        "population_city",
    )


def site_size_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each site's size code to its label."""
    return _derive_site_column(
        spark,
        data_dir,
        "count_area_size_sq_m_atleast",
        models.SITE_SIZE_EXPR,
        "survey_site_size",
    )
