"""Define the bird count's zipped CSV deliveries and load them into tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallywing.functions.csv_fields import Dialect
from tallywing.functions.csv_types import cast_or_null
from tallywing.plans.csv_loads import load_csv, load_csv_by_name, load_declared_csv
from tallywing.sources.archives import (
    select_csv_files,
    extract_archives,
    fetch_archives,
    list_archives,
    rejected_archives,
)
from tallywing.sources.datasets import SCHEMAS, column_types
from tallywing.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Delivery:
    """Load configuration for a table: its source datasets and its columns, in file order, with their expected types.

    Files are unioned by position, using the names in `columns` or else the first file's header. With `by_name`,
    columns are matched using each file's own header, and extra columns are kept.
    """

    table: str
    datasets: tuple[str, ...]
    columns: dict[str, str] | None = None
    description: str = ""
    dialect: Dialect = Dialect()
    by_name: bool = False

    @property
    def is_source(self) -> Column:
        """Return a predicate matching this table's source archives or extracted entries."""
        return F.col("dataset").isin(*self.datasets)


SPECIES = Delivery(
    "species",
    ("species",),
    column_types(f"{SCHEMAS['species']}, scientific_name string, taxon_order bigint"),
    "Species codes with their names",
)
SITES = Delivery(
    "sites",
    ("sites",),
    column_types(
        f"{SCHEMAS['sites']}, has_water boolean, elevation_m double, described_at timestamp_ntz, "
        "plot_code string, notes string"
    ),
    "Descriptions of the count sites, per season",
)
BIRDS = Delivery(
    "birds",
    ("checklist_2020", "checklist_2023"),
    # Deliveries encode the `valid` flag inconsistently, so pass it through as a string.
    column_types(SCHEMAS["birds"]) | {"valid": "string"},
    "Observations of all checklist deliveries",
)
DELIVERIES = (SPECIES, SITES, BIRDS)
# Columns that the models compare or display as strings, even when the values look numeric.
CODES = (
    "sub_id",
    "obs_id",
    "loc_id",
    "proj_period_id",
    "species_code",
    "subnational1_code",
    "nearby_feeders",
)
FETCHED = "fetched_archives"
ENTRIES = "archive_entries"

_log = logging.getLogger(__name__)


def target_table() -> Column:
    """Map each row's `dataset` to its target table name, falling back to the dataset name if it is unknown."""
    return F.coalesce(
        *(F.when(delivery.is_source, delivery.table) for delivery in DELIVERIES),
        "dataset",
    )


def get_raw_folder(warehouse: Warehouse) -> str:
    """Return the warehouse folder for files extracted from archives."""
    return f"{warehouse.root}/raw-files"


def fetch(warehouse: Warehouse, manifest: DataFrame) -> None:
    """Download the manifest's archives to the landing folder and record the results in `fetched_archives`."""
    warehouse.replace(
        FETCHED, fetch_archives(manifest, f"{warehouse.root}/landed-archives")
    )


def fetch_all(warehouse: Warehouse, manifest: DataFrame) -> None:
    """Like `fetch`, but fail if an archive is missing, since a load would overwrite its table with incomplete data."""
    fetch(warehouse, manifest)
    if missing := warehouse.read(FETCHED).filter(F.col("status") == "missing").first():
        raise ConnectionError(
            f"Archive {missing.archive_id} is missing ({missing.reason}); see table {FETCHED}."
        )


def extract(warehouse: Warehouse, archives: DataFrame) -> DataFrame:
    """Extract archives to the warehouse's raw folder, then write and return the `archive_entries` table.

    The table also lists each rejected archive with its status and rejection reason.
    """
    observation = Observation()
    entries = extract_archives(archives, get_raw_folder(warehouse))
    warehouse.replace(
        ENTRIES,
        entries.observe(
            observation, F.count_if(F.col("status") != "sound").alias("rejected")
        ),
    )
    if num_rejected := observation.get["rejected"]:
        _log.warning("Rejected %d archives; see table %s.", num_rejected, ENTRIES)
    return warehouse.read(ENTRIES)


def load_extracted(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Load one table from the latest extraction, and return its rows with the types in `delivery.columns`.

    The stored types are inferred and may change between loads. If an inferred type loses a string column's
    formatting (e.g. `1.010` stored as a number), the raw strings are also written to `<table>_text`, and the result
    is read from there.
    """
    table = delivery.table
    files = select_csv_files(warehouse.read(ENTRIES).filter(delivery.is_source))
    if delivery.by_name:
        load_csv_by_name(
            warehouse,
            table,
            files,
            delivery.columns or {},
            delivery.description,
            delivery.dialect,
        )
        return warehouse.read(table)
    raw_df = load_csv(
        warehouse,
        table,
        files,
        delivery.columns,
        None,
        delivery.description,
        delivery.dialect,
        CODES,
    )
    df = warehouse.read(table)
    if delivery.columns is None:
        return df
    if any(
        dtype not in ("string", delivery.columns[column]) for column, dtype in df.dtypes
    ):
        warehouse.replace(f"{table}_text", raw_df)
        df = warehouse.read(f"{table}_text")
    string_cols = [column for column, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {
            column: cast_or_null(column, delivery.columns[column])
            for column in string_cols
        }
    )


def load_delivery(
    warehouse: Warehouse, archives: DataFrame, delivery: Delivery
) -> DataFrame:
    """Extract one table's archives and load the table; see `load_extracted`."""
    extract(warehouse, archives.filter(delivery.is_source))
    return load_extracted(warehouse, delivery)


def reload_birds(warehouse: Warehouse, *folders: str) -> DataFrame:
    """Overwrite `birds` with the full history from the zip files under `folders`, and return the table.

    A reload must not drop data, so a rejected archive or a value that does not match the schema raises an error.
    """
    entries = extract(warehouse, list_archives(warehouse.spark, *folders))
    if rejected := rejected_archives(entries).first():
        raise ValueError(
            f"An archive of the reload is {rejected.status}: {rejected.reason}"
        )
    load_declared_csv(
        warehouse,
        BIRDS.table,
        select_csv_files(entries),
        SCHEMAS["birds"],
        BIRDS.description,
    )
    return warehouse.read(BIRDS.table)
