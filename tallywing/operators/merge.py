"""Deduplicate to the latest record per key, and upsert records into a stored table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.functions.names import quoted
from tallywing.sources.warehouse import Warehouse


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`, treating nulls as oldest. Aggregates map-side before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_newest")
    )
    return latest_df.select(*keys, "_newest.*").select(*df.columns)


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table: a base table plus a change log, applied by `read` and the catalog view `current_<name>`.

    A merge only appends its batch to the `<name>_changes` table, so its cost is proportional to the batch size. Once
    the log has more rows than the base table, it is compacted into the base table.

    For each changed key, the latest version by `order` replaces all base rows, with ties going to the most recent
    merge. Rows of other keys are left unchanged, including duplicates.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    order: Sequence[str] = ()

    @property
    def _log(self) -> str:
        return f"{self.name}_changes"

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch that has the table's columns. The operation is atomic and idempotent."""
        warehouse = self.warehouse
        step = warehouse.notes(self._log).get("step", 0) + 1
        batch = changes.select(
            *warehouse.read(self.name).columns, F.lit(step).alias("_step")
        )
        warehouse.append(
            self._log,
            latest_per_key(batch, self.keys, [*self.order, "_step"]),
            step=step,
        )
        if warehouse.notes(self._log)["num_rows"] > warehouse.notes(self.name).get(
            "num_rows", 0
        ):
            # A failure between these two writes is safe because replaying the change log is idempotent.
            warehouse.replace(self.name, self.read())
            warehouse.replace(self._log, batch.limit(0), step=step)
        if warehouse.database:
            tables = map(warehouse.catalog.full_name, (self.name, self._log))
            warehouse.catalog.define_view(f"current_{self.name}", self._select(*tables))

    def read(self) -> DataFrame:
        """Return the current snapshot, with all merged changes applied."""
        base_df = self.warehouse.read(self.name)
        if not self.warehouse.exists(self._log):
            return base_df
        query = self._select("{stored}", "{changes}")
        return self.warehouse.spark.sql(
            query, stored=base_df, changes=self.warehouse.read(self._log)
        )

    def _select(self, base_table: str, changes_table: str) -> str:
        columns, keys, order_by = (
            ", ".join(map(quoted, names))
            for names in (
                self.warehouse.read(self.name).columns,
                self.keys,
                [*self.order, "_step"],
            )
        )
        join_condition = " AND ".join(
            f"stored.{key} <=> changed.{key}" for key in map(quoted, self.keys)
        )
        join_clause = f"JOIN (SELECT DISTINCT {keys} FROM {changes_table}) changed ON {join_condition}"
        base_versions_sql = (
            f"UNION ALL SELECT *, 0 FROM {base_table} stored SEMI {join_clause}"
            if self.order
            else ""
        )
        return f"""
            SELECT * FROM {base_table} stored ANTI {join_clause}
            UNION ALL
            SELECT newest.* FROM (
                SELECT max_by(struct({columns}), struct({order_by})) AS newest
                FROM (SELECT * FROM {changes_table} {base_versions_sql}) GROUP BY {keys})"""
