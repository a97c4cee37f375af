"""Load, model and report jobs that run against a data directory. All writes go to the shared scratch directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallywing.operators.search import filter_containing
from tallywing.plans import deliveries, models, reports
from tallywing.plans.models import read_all_birds
from tallywing.plans.refresh import refresh
from tallywing.plans.tables import summarize_tables
from tallywing.sources.archives import (
    select_csv_files,
    extracted_entries,
    summarize_archives,
)
from tallywing.sources.csv_reader import (
    FILE_KEY,
    count_records,
    malformed_records,
    read_records,
    tally_records,
)
from tallywing.sources.csv_schema import (
    infer_column_types,
    infer_types_from_sample,
    reconcile_schemas,
)
from tallywing.sources.datasets import read_table
from tallywing.sources.scratch import materialize, new_scratch_path
from tallywing.sources.warehouse import Warehouse


def _extract(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> tuple[Warehouse, DataFrame]:
    warehouse = warehouse or Warehouse.scratch(spark, "archives")
    return warehouse, deliveries.extract(
        warehouse, read_table(spark, data_dir, "zip_archives")
    )


def _read_delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    _, entries = _extract(spark, data_dir)
    return read_records(select_csv_files(entries, "dataset"))


def _load(
    spark: SparkSession, data_dir: str, delivery: deliveries.Delivery
) -> DataFrame:
    archives = read_table(spark, data_dir, "zip_archives")
    return deliveries.load_delivery(
        Warehouse.scratch(spark, delivery.table), archives, delivery
    )


def archive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all valid archives and list their entries."""
    _, entries = _extract(spark, data_dir)
    return extracted_entries(entries).select(
        "archive_id", "position", "member", "is_dir", "num_bytes", "sha256"
    )


def archive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all archives and write one row of load metadata per archive."""
    warehouse, entries = _extract(spark, data_dir)
    warehouse.replace(
        "archive_summary",
        summarize_archives(entries, "dataset", "source_url", "description"),
    )
    return warehouse.read("archive_summary")


def csv_record_check(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count the records in each CSV file and quarantine malformed ones in the `malformed_records` table."""
    warehouse, entries = _extract(spark, data_dir, warehouse)
    record_stats = materialize(
        tally_records(read_records(select_csv_files(entries))), "csv-tallies"
    )
    warehouse.replace("malformed_records", malformed_records(record_stats))
    return count_records(record_stats)


def csv_scan_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types from a full scan."""
    column_types = infer_column_types(_read_delivered_records(spark, data_dir))
    return column_types.select(
        *FILE_KEY, "column_index", "column_name", "inferred_type", "num_values"
    )


def csv_scan_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types from its first records, and count type mismatches in the rest."""
    return infer_types_from_sample(_read_delivered_records(spark, data_dir))


def csv_schema_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a common schema for each table's files and report schema drift."""
    column_types = infer_column_types(
        _read_delivered_records(spark, data_dir), "dataset"
    )
    return reconcile_schemas(
        column_types, deliveries.target_table(), ["dataset", *FILE_KEY]
    )


def species_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zipped species list."""
    return _load(spark, data_dir, deliveries.SPECIES)


def sites_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zipped site descriptions."""
    return _load(spark, data_dir, deliveries.SITES)


def birds_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all zipped checklist files into one table."""
    return _load(spark, data_dir, deliveries.BIRDS)


def refresh_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries, matching columns by name instead of position, and return the `all_birds` model."""
    warehouse = Warehouse.scratch(spark, "refresh", in_catalog=True)
    by_name_deliveries = [
        replace(delivery, by_name=True) for delivery in deliveries.DELIVERIES
    ]
    refresh(
        read_table(spark, data_dir, "zip_archives"),
        None,
        warehouse,
        deliveries=by_name_deliveries,
        copies={},
    )
    return warehouse.catalog.read("all_birds")


def models_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three models as views, then read each from the catalog and summarize it."""
    database = models.create_model_database(spark, data_dir)
    views = {name: database.read(name) for name in models.MODEL_MEASURES}
    return summarize_tables(views, models.MODEL_MEASURES).withColumnRenamed(
        "name", "model_name"
    )


def all_birds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every accepted observation with its site, species name, region, date and count."""
    return read_all_birds(spark, data_dir)


def top_birds_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bird counts by year, bird name, country and region."""
    return models.top_birds_by_year(read_all_birds(spark, data_dir))


def daily_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count support tickets by `created_at` and channel."""
    return models.daily_tickets(read_table(spark, data_dir, "tickets"))


def report_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six report datasets, then read each back and summarize it."""
    posts = read_table(spark, data_dir, "posts")
    report = reports.build_report(
        read_all_birds(spark, data_dir), posts, new_scratch_path(spark, "report")
    )
    return reports.describe_report(report)


def birds_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 600 arbitrary enriched observations."""
    return reports.preview(read_all_birds(spark, data_dir))


def count_birds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checklists, observations and individual birds per year."""
    return reports.yearly_counts(read_all_birds(spark, data_dir))


def top_toots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten hashtags used in the most posts."""
    return reports.top_hashtags(read_table(spark, data_dir, "posts"))


def quail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the featured bird's counts by month and region."""
    return reports.monthly_trend(read_all_birds(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (country, region) pairs by total bird count."""
    return reports.top_states(read_all_birds(spark, data_dir))


def regional_birds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five birds by total count in each featured region."""
    return reports.regional_birds(read_all_birds(spark, data_dir))


def table_search(spark: SparkSession, data_dir: str, term: str = "Ca") -> DataFrame:
    """Return the enriched observations that contain `term` in any string column."""
    return filter_containing(read_all_birds(spark, data_dir), term)


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value and yearly series for each of the report's three summary tiles."""
    return reports.headline_metrics(read_all_birds(spark, data_dir))
