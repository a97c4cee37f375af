"""Full refresh pipeline: load zip archives and database tables into the warehouse, then publish the three models."""

import logging
import threading
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.plans.deliveries import (
    DELIVERIES,
    ENTRIES,
    FETCHED,
    Delivery,
    extract,
    fetch_all,
    load_extracted,
)
from tallywing.plans.models import MODEL_INPUTS, publish_models
from tallywing.plans.replication import TableReader, replica_name, replicate_table
from tallywing.plans.tables import copy_table, summarize_tables
from tallywing.session import run_concurrently
from tallywing.sources.warehouse import Warehouse

MAX_RETRIES = 3
# Maps each source database table to the name of the copy that the models read.
REPLICATED_TABLES = {"public.tickets": "tickets", "public.events": "events"}

_INITIAL_BACKOFF_SECONDS = 0.2
_log = logging.getLogger(__name__)


def _with_retries(table: str, build_fn: Callable[[], object], retries: int) -> None:
    for attempt in range(retries):
        try:
            build_fn()
            return
        except Exception:
            _log.warning("Building %s failed and is tried again.", table, exc_info=True)
            time.sleep(_INITIAL_BACKOFF_SECONDS * 2**attempt)
    build_fn()


class _RefreshCheckpoint:
    """Tracks the tables a refresh has completed. State is persisted in the warehouse so a restart can resume."""

    def __init__(self, warehouse: Warehouse, due: list[str], resume: bool):
        self._warehouse, self._due = warehouse, due
        self._journal = warehouse.journal("refresh")
        last_state = self._journal.latest() or {}
        self._finished = (
            last_state["finished"] if resume and last_state.get("due") == due else []
        )
        self._record()
        self._lock = threading.Lock()

    def build_once(
        self,
        table: str,
        build_fn: Callable[..., object],
        *args,
        retries: int = MAX_RETRIES,
    ) -> None:
        if table in self._finished:
            # Republish the table, since the catalog may have been lost with the interrupted session.
            self._warehouse.publish(table)
            return
        _with_retries(table, partial(build_fn, *args), retries)
        with self._lock:
            self._finished.append(table)
            self._record()

    def close(self) -> None:
        self._finished = []
        self._record()

    def _record(self) -> None:
        self._journal.add({"due": self._due, "finished": self._finished})


def _due(
    dependencies: Mapping[str, Sequence[str]],
    chosen: Collection[str] | None,
    warehouse: Warehouse,
) -> list[str]:
    """Return `chosen` and its downstream targets in dependency order, or all buildable targets if it is None."""
    if unknown := sorted(set(chosen or ()) - dependencies.keys()):
        raise LookupError(f"A refresh knows no table or model {', '.join(unknown)}.")
    if chosen is not None and not chosen:
        raise ValueError("Choose at least one table or model.")
    targets, available = [], set()
    for name, sources in dependencies.items():
        is_ready = all(
            source in available or warehouse.exists(source) for source in sources
        )
        if name in (chosen or ()) and not is_ready:
            raise LookupError(
                f"{name} needs {', '.join(sources)}, which have not all been built or chosen."
            )
        if is_ready and (
            chosen is None
            or name in chosen
            or any(source in targets for source in sources)
        ):
            targets.append(name)
        if name in targets or (is_ready and name in MODEL_INPUTS):
            available.add(name)
    return targets


def _publish(warehouse: Warehouse, name: str) -> None:
    """Publish a table or model, first publishing any dependencies missing from the session catalog."""
    if name not in MODEL_INPUTS:
        return warehouse.publish(name)
    for source in MODEL_INPUTS[name]:
        if not warehouse.spark.catalog.tableExists(warehouse.catalog.full_name(source)):
            _publish(warehouse, source)
    publish_models(warehouse.catalog, [name])


def refresh(
    archives: DataFrame,
    table_reader: TableReader | None,
    warehouse: Warehouse,
    resume: bool = True,
    deliveries: Sequence[Delivery] = DELIVERIES,
    copies: Mapping[str, str] = REPLICATED_TABLES,
    chosen: Collection[str] | None = None,
) -> DataFrame:
    """Load `deliveries`, replicate and copy the tables in `copies`, and publish the models whose sources exist.

    If `chosen` is given, only those tables and models and their downstream dependents are rebuilt. Returns the row
    and column counts of everything built.

    `archives` must have `archive_id`, `dataset` and one of `content`, `path` or a download `address`.
    Rerunning an interrupted refresh with the same arguments skips completed tables, unless `resume` is False.
    Rejected archives, files and records don't fail the run: they are recorded in `archive_entries`, `<table>_files`
    and `<table>_malformed`. A failed download aborts the run before any delivery's table is replaced.
    """
    dependencies = dict.fromkeys(
        [*(d.table for d in deliveries), *map(replica_name, copies)], ()
    )
    dependencies |= {
        copy_name: [replica_name(table)] for table, copy_name in copies.items()
    } | MODEL_INPUTS
    targets = _due(dependencies, chosen, warehouse)
    spark = warehouse.spark
    checkpoint = _RefreshCheckpoint(warehouse, targets, resume)

    def load_archives(to_load: Sequence[Delivery]) -> None:
        selected_archives = archives.filter(
            F.col("dataset").isin([dataset for d in to_load for dataset in d.datasets])
        )
        if "address" in archives.columns:
            # Downloads are retried individually, so don't retry the whole step.
            checkpoint.build_once(
                FETCHED, fetch_all, warehouse, selected_archives, retries=0
            )
            selected_archives = warehouse.read(FETCHED).select(
                *archives.columns, "path"
            )
        checkpoint.build_once(ENTRIES, extract, warehouse, selected_archives)
        run_concurrently(
            spark,
            *(
                partial(checkpoint.build_once, d.table, load_extracted, warehouse, d)
                for d in to_load
            ),
        )

    def replicate_and_copy(table: str, copy_name: str) -> None:
        if (replica := replica_name(table)) in targets:
            checkpoint.build_once(
                replica, replicate_table, table_reader, table, warehouse
            )
        if copy_name in targets:
            checkpoint.build_once(
                copy_name,
                copy_table,
                warehouse,
                replica,
                copy_name,
                f"Copy of the replicated {table}",
            )

    tasks = [partial(replicate_and_copy, *table_pair) for table_pair in copies.items()]
    if selected_deliveries := [d for d in deliveries if d.table in targets]:
        tasks.insert(0, partial(load_archives, selected_deliveries))
    run_concurrently(spark, *tasks)
    for model in (name for name in targets if name in MODEL_INPUTS):
        _publish(warehouse, model)
    checkpoint.close()

    stats = summarize_tables(
        {
            name: (warehouse.catalog if name in MODEL_INPUTS else warehouse).read(name)
            for name in targets
        }
    )
    kind = F.when(F.col("name").isin(*MODEL_INPUTS), "model").otherwise("table")
    return stats.select(
        F.col("name").alias("table_name"),
        kind.alias("kind"),
        "num_rows",
        "column_count",
    )
