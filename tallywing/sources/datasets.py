"""Schemas and readers for the source tables, stored as `<table>.parquet` files or folders in one data directory."""

from pyspark.sql import DataFrame, SparkSession

_OBSERVATION_SCHEMA = (
    "sub_id string, obs_id string, loc_id string, proj_period_id string, latitude double, longitude double, "
    "subnational1_code string, year bigint, month bigint, day bigint, species_code string, how_many string, "
    "valid bigint, reviewed bigint"
)
_TICKET_SCHEMA = (
    "id bigint, user_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, channel string, "
    "status string, subject string"
)
_EVENT_SCHEMA = "id bigint, user_id bigint, occurred_at timestamp_ntz, stored_at timestamp_ntz, event_name string, payload string"

SCHEMAS = {
    "birds": _OBSERVATION_SCHEMA,
    "bird_updates": f"update_id bigint, edited_at timestamp_ntz, {_OBSERVATION_SCHEMA}",
    "sites": (
        "loc_id string, proj_period_id string, nearby_feeders string, population_atleast string, "
        "count_area_size_sq_m_atleast string"
    ),
    "species": "species_code string, american_english_name string",
    "zip_archives": "archive_id bigint, dataset string, source_url string, description string, content binary",
    "tickets": _TICKET_SCHEMA,
    "ticket_changes": f"change_id bigint, change_kind string, {_TICKET_SCHEMA}",
    "app_events": _EVENT_SCHEMA,
    "app_events_replica": _EVENT_SCHEMA,
    "posts": "post_id bigint, account_id bigint, created_at timestamp_ntz, in_reply_to_id bigint, content string",
}


def column_types(schema: str) -> dict[str, str]:
    """Parse a flat `name type, ...` DDL schema into an ordered mapping of column names to types."""
    return dict(column.split() for column in schema.split(","))


OBSERVATION_COLUMNS = list(column_types(_OBSERVATION_SCHEMA))
TICKET_COLUMNS = list(column_types(_TICKET_SCHEMA))
SITE_KEY = ["loc_id", "proj_period_id"]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
