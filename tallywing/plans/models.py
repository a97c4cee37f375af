"""The three core models, available as DataFrame transformations and as SQL views."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywing.functions.casts import (
    as_boolean,
    as_code,
    as_decimal,
    as_integer,
    decoded,
)
from tallywing.functions.dates import calendar_year
from tallywing.sources.catalog import CatalogDatabase
from tallywing.sources.datasets import (
    OBSERVATION_COLUMNS,
    SCHEMAS,
    SITE_KEY,
    read_tables,
    table_path,
)
from tallywing.sources.warehouse import Warehouse

# Labels for the population and site size codes. These are output values, so the "5,0001" typo must be preserved.
POPULATION_LABELS = {
    1: "a. <5,000",
    2: "b. 5,0001 - 25,000",
    3: "c. 25,000 - 100,000",
    4: "d. >100,000",
}
SITE_SIZE_LABELS = {
    "0.01": "a. <1 sq. m",
    "1.01": "b. 1 - 100 sq. m",
    "100.01": "c. 100 - 375 sq. m",
    "375.01": "d. >375 sq. m",
}

# SQL expressions that parse the raw columns for `all_birds`. Shared with the data quality checks.
IS_ACCEPTED_EXPR = as_boolean("valid")
SPECIES_COUNT_EXPR = as_integer("how_many")
COUNTRY_EXPR = "left(subnational1_code, 2)"
REGION_EXPR = "right(subnational1_code, 2)"
POPULATION_CODE_EXPR = as_decimal("population_atleast")
POPULATION_CITY_EXPR = decoded(POPULATION_CODE_EXPR, POPULATION_LABELS)
SITE_SIZE_EXPR = decoded(as_code("count_area_size_sq_m_atleast"), SITE_SIZE_LABELS)

SOURCE_COLUMNS = {
    "birds": OBSERVATION_COLUMNS,
    "sites": [
        *SITE_KEY,
        "nearby_feeders",
        "population_atleast",
        "count_area_size_sq_m_atleast",
    ],
    "species": ["species_code", "american_english_name"],
    "tickets": ["created_at", "channel"],
}
# Dependencies of each model, with the models in topological order.
MODEL_INPUTS = {
    "all_birds": ("birds", "sites", "species"),
    "top_birds_by_year": ("all_birds",),
    "daily_tickets": ("tickets",),
}
MODEL_MEASURES = {
    "all_birds": "species_count",
    "top_birds_by_year": "species_count",
    "daily_tickets": "num_tickets",
}

# Types are inferred per load, so join keys are compared as strings and columns are cast to the model's schema.
_SPECIES_COLUMNS = [
    "string(species_code) AS listed_code",
    "species_code IS NOT NULL AS has_species",
    "string(american_english_name) AS bird_name",
]
_SITE_JOIN_CONDITION = (
    "string(loc_id) = site_id AND string(proj_period_id) = site_period"
)
_SPECIES_JOIN_CONDITION = "string(species_code) = listed_code"
# An invalid date should raise only for rows the model keeps. Referencing a flag from each joined table prevents
# the optimizer from pushing a date predicate below the joins, where it would also be evaluated on unmatched rows.
_OBS_DATE_EXPR = (
    "CASE WHEN has_site AND has_species AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL"
    " THEN make_date(try_cast(year AS BIGINT), try_cast(month AS BIGINT), try_cast(day AS BIGINT)) END"
)
_ALL_BIRDS_COLUMNS = [
    "string(sub_id) AS checklist_id",
    "string(obs_id) AS observation_id",
    "string(loc_id) AS loc_id",
    "try_cast(latitude AS DOUBLE) AS latitude",
    "try_cast(longitude AS DOUBLE) AS longitude",
    f"{COUNTRY_EXPR} AS country",
    f"{REGION_EXPR} AS region",
    f"{_OBS_DATE_EXPR} AS obs_date",
    "string(species_code) AS species_code",
    f"{SPECIES_COUNT_EXPR} AS species_count",
    "valid AS is_valid",
    "try_cast(reviewed AS BIGINT) AS is_reviewed",
    "bird_name",
    "nearby_feeders",
    "population_city",
    "survey_site_size",
]


def _site_columns(
    population_labels: Mapping[int, str] = POPULATION_LABELS,
) -> list[str]:
    """Return the site select expressions. Decoding before the join runs once per site, not per observation."""
    return [
        "string(loc_id) AS site_id",
        "string(proj_period_id) AS site_period",
        "loc_id IS NOT NULL AS has_site",
        "string(nearby_feeders) AS nearby_feeders",
        f"{decoded(POPULATION_CODE_EXPR, population_labels)} AS population_city",
        f"{SITE_SIZE_EXPR} AS survey_site_size",
    ]


def all_birds(
    birds: DataFrame,
    sites: DataFrame,
    species: DataFrame,
    *passthrough_cols: str,
    population_labels: Mapping[int, str] = POPULATION_LABELS,
) -> DataFrame:
    """Enrich every accepted observation with its site, species name, region, date and cleaned count.

    The inner joins drop observations with no matching site or species and fan out on duplicate join keys. `birds`
    may be a streaming DataFrame, and its `passthrough_cols` are appended after the model's columns.

    Spark broadcasts a lookup table only if it is small enough. `sites` grows with the data, so it is joined last,
    after any filter on the bird name. If that join shuffles, the rows of skewed sites are split across tasks.
    """
    return (
        birds.select(*OBSERVATION_COLUMNS, *passthrough_cols)
        .filter(IS_ACCEPTED_EXPR)
        .join(species.selectExpr(*_SPECIES_COLUMNS), F.expr(_SPECIES_JOIN_CONDITION))
        .join(
            sites.selectExpr(*_site_columns(population_labels)),
            F.expr(_SITE_JOIN_CONDITION),
        )
        .selectExpr(*_ALL_BIRDS_COLUMNS, *passthrough_cols)
    )


def read_all_birds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the `all_birds` model from the source tables in `data_dir`."""
    return all_birds(*read_tables(spark, data_dir, "birds", "sites", "species"))


def yearly_totals(observations: DataFrame) -> DataFrame:
    """Sum the bird counts in `all_birds` by year, bird name, country and region. The result is unsorted."""
    grouped = observations.groupBy(
        calendar_year("obs_date").alias("year"), "bird_name", "country", "region"
    )
    return grouped.agg(F.sum("species_count").alias("species_count"))


def top_birds_by_year(observations: DataFrame) -> DataFrame:
    """Return all yearly totals, sorted by year ascending and then by bird count descending."""
    return yearly_totals(observations).orderBy(
        F.asc_nulls_last("year"), F.desc_nulls_last("species_count")
    )


def daily_tickets(tickets: DataFrame) -> DataFrame:
    """Count tickets by channel and raw `created_at` value. The grain is daily only if that column is a date."""
    return tickets.groupBy("created_at", "channel").agg(
        F.count("*").alias("num_tickets")
    )


def tickets_per_day(tickets: DataFrame) -> DataFrame:
    """Count tickets by channel and calendar day. `tickets` may be a streaming DataFrame."""
    daily_counts = daily_tickets(
        tickets.withColumn("created_at", F.col("created_at").cast("date"))
    )
    return daily_counts.withColumnRenamed("created_at", "ticket_day")


def _view_definitions(table_names: Mapping[str, str]) -> dict[str, str]:
    """Return each model's SELECT statement using the given catalog names, in dependency order."""
    return {
        "all_birds": f"""
            SELECT {", ".join(_ALL_BIRDS_COLUMNS)}
            FROM (SELECT {", ".join(OBSERVATION_COLUMNS)} FROM {table_names["birds"]} WHERE {IS_ACCEPTED_EXPR})
            JOIN (SELECT {", ".join(_SPECIES_COLUMNS)} FROM {table_names["species"]}) ON {_SPECIES_JOIN_CONDITION}
            JOIN (SELECT {", ".join(_site_columns())} FROM {table_names["sites"]}) ON {_SITE_JOIN_CONDITION}""",
        "top_birds_by_year": f"""
            SELECT CAST(year(obs_date) AS BIGINT) AS year, bird_name, country, region,
                   sum(species_count) AS species_count
            FROM {table_names["all_birds"]}
            GROUP BY 1, 2, 3, 4
            ORDER BY 1 NULLS LAST, 5 DESC NULLS LAST""",
        "daily_tickets": f"""
            SELECT created_at, channel, count(*) AS num_tickets
            FROM {table_names["tickets"]}
            GROUP BY created_at, channel""",
    }


def _check_sources(
    spark: SparkSession,
    table_names: Mapping[str, str],
    models: Collection[str] = MODEL_INPUTS,
) -> None:
    for source, required_cols in SOURCE_COLUMNS.items():
        if not any(source in MODEL_INPUTS[model] for model in models):
            continue
        if not spark.catalog.tableExists(table_names[source]):
            raise LookupError(
                f"The models need the source table {table_names[source]}."
            )
        actual_cols = {
            column.lower() for column in spark.table(table_names[source]).columns
        }
        if missing_cols := [
            column for column in required_cols if column not in actual_cols
        ]:
            raise LookupError(
                f"The source table {table_names[source]} lacks the columns {', '.join(missing_cols)}."
            )


def publish_models(
    database: CatalogDatabase, models: Collection[str] = MODEL_INPUTS
) -> None:
    """Publish `models` as views over the birds, sites, species and tickets tables in the same database.

    A view created from a DataFrame would be pinned to its current file listing. These views are stored as SQL, so
    they stay up to date when a source table is replaced, even if its column types change.
    """
    table_names = {
        name: database.full_name(name) for name in (*SOURCE_COLUMNS, *MODEL_MEASURES)
    }
    _check_sources(database.spark, table_names, models)
    for model, query in _view_definitions(table_names).items():
        if model in models:
            database.define_view(model, query)


def register_temp_views(spark: SparkSession, sources: Mapping[str, DataFrame]) -> None:
    """Register the four sources and three models as temporary views with unqualified names, for ad hoc SQL."""
    for name, df in sources.items():
        df.createOrReplaceTempView(name)
    table_names = {name: name for name in (*SOURCE_COLUMNS, *MODEL_MEASURES)}
    _check_sources(spark, table_names)
    for model, query in _view_definitions(table_names).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {model} AS {query}")


def create_model_database(spark: SparkSession, data_dir: str) -> CatalogDatabase:
    """Create a database with the four sources in `data_dir` as external tables, and publish the models."""
    database = Warehouse.scratch(spark, "models", in_catalog=True).catalog
    for source in SOURCE_COLUMNS:
        database.point_table(
            source, table_path(data_dir, source), StructType.fromDDL(SCHEMAS[source])
        )
    publish_models(database)
    return database
