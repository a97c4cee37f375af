"""Data quality jobs that run against a data directory. Output tables are written to the shared scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tallywing.incremental.observations import apply_updates
from tallywing.operators.diff import differing_keys
from tallywing.plans.deliveries import SPECIES, extract, load_delivery
from tallywing.plans.models import SOURCE_COLUMNS, all_birds, read_all_birds
from tallywing.quality import (
    arrivals,
    deliveries,
    duplicates,
    replicas,
    screening,
    spot_checks,
)
from tallywing.quality.profiling import profile_columns
from tallywing.sources.datasets import read_table, read_tables
from tallywing.sources.warehouse import Warehouse


def observation_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the observations that the main model would drop, fail on or leave with a null count."""
    sources = read_tables(spark, data_dir, "birds", "sites", "species")
    quarantined = screening.screen_observations(
        *sources, Warehouse.scratch(spark, "screening")
    )
    return quarantined.select(
        "sub_id", "obs_id", "loc_id", "species_code", *screening.FAULTS
    )


def source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the models' four source tables for null, duplicate and orphaned keys."""
    return screening.check_sources(
        *read_tables(spark, data_dir, "birds", "sites", "species", "tickets")
    )


def cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the main model casts or decodes each distinct raw count, flag and code."""
    return screening.audit_casts(*read_tables(spark, data_dir, "birds", "sites"))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how missing and duplicate site or species join keys change the main model's totals."""
    return screening.audit_fanout(
        *read_tables(spark, data_dir, "birds", "sites", "species")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the models' four source tables."""
    return profile_columns(
        {name: read_table(spark, data_dir, name) for name in SOURCE_COLUMNS}
    )


def checklist_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checklists with conflicting rows."""
    return duplicates.checklist_conflicts(read_table(spark, data_dir, "birds"))


def birds_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations by obs_id, preferring the reviewed version."""
    return duplicates.deduplicate(
        read_table(spark, data_dir, "birds"), Warehouse.scratch(spark, "dedup")
    )


def duplicate_checklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate checklists submitted under different IDs."""
    return duplicates.find_duplicate_checklists(read_table(spark, data_dir, "birds"))


def refresh_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observations that differ in the main model before and after applying the pending updates."""
    birds, sites, species, updates = read_tables(
        spark, data_dir, "birds", "sites", "species", "bird_updates"
    )
    updated_model = all_birds(apply_updates(birds, updates), sites, species)
    return differing_keys(
        all_birds(birds, sites, species), updated_model, ["observation_id"]
    )


def count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accepted observations whose count exceeds the 99th percentile for their species."""
    return spot_checks.find_count_outliers(read_all_birds(spark, data_dir))


def checklist_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 10% random sample of checklists, stratified by region."""
    return spot_checks.sample_checklists(
        read_table(spark, data_dir, "birds"), Warehouse.scratch(spark, "sample")
    )


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the CSV files that were delivered more than once."""
    entries = extract(
        Warehouse.scratch(spark, "archives"),
        read_table(spark, data_dir, "zip_archives"),
    )
    return arrivals.find_duplicate_files(entries)


def event_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the support database's ingestion latency per event day."""
    return arrivals.event_delays(read_table(spark, data_dir, "app_events"))


def delivery_rejections(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return a report of every archive, file and record that a refresh rejects, with the reason."""
    warehouse = warehouse or Warehouse.scratch(spark, "rejections")
    entries = extract(warehouse, read_table(spark, data_dir, "zip_archives"))
    warehouse.replace("delivery_rejections", deliveries.rejections(entries))
    return warehouse.read("delivery_rejections")


def replica_reconciliation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the events that are missing, extra, changed or duplicated in the replica."""
    tables = read_tables(spark, data_dir, "app_events", "app_events_replica")
    return replicas.reconcile(
        *tables, warehouse or Warehouse.scratch(spark, "reconciliation")
    )


def species_list_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which codes the delivered species list adds, removes or renames, and the impact on their totals."""
    archives, species, birds, sites = read_tables(
        spark, data_dir, "zip_archives", "species", "birds", "sites"
    )
    new_species = load_delivery(Warehouse.scratch(spark, "species"), archives, SPECIES)
    return deliveries.species_list_impact(species, new_species, birds, sites)
