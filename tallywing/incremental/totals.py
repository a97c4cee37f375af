"""Materialized yearly totals, updated incrementally as corrections arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.functions.dates import calendar_year
from tallywing.incremental.observations import UPDATE_ORDER, get_latest_updates
from tallywing.operators.joins import null_safe_join
from tallywing.plans.models import all_birds
from tallywing.sources.datasets import OBSERVATION_COLUMNS
from tallywing.sources.warehouse import Warehouse

_TOTALS = "yearly_totals"
_UPDATE_LOG = "update_log"
_GROUP_KEYS = ["year", "bird_name", "country", "region"]
# `num_rows` and `num_counts` distinguish empty groups and groups with only unparseable counts from a total of zero.
_MEASURE_COLUMNS = ["num_rows", "num_counts", "individuals"]


def _sum_measures(tallies: DataFrame) -> DataFrame:
    totals = tallies.groupBy(*_GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS)
    )
    return totals.filter("num_rows <> 0 OR num_counts <> 0 OR individuals <> 0")


@dataclass(frozen=True)
class YearlyTotals:
    """Maintains `models.yearly_totals` over static sources with the semantics of `observations.apply_updates`.

    Each batch is first appended to an update log. One delta row per changed group is then appended to the totals
    table, along with the batch's step number in the log. If a run fails between the two writes, the next batch also
    applies the pending one. Replays are idempotent: the latest updates don't change, so no deltas are produced.
    """

    warehouse: Warehouse
    birds: DataFrame
    sites: DataFrame
    species: DataFrame

    def start(self) -> None:
        """Initialize the totals table from the uncorrected observations if it does not exist."""
        if not self.warehouse.exists(_TOTALS):
            self.warehouse.replace(
                _TOTALS, self._tally(self.birds.withColumn("sign", F.lit(1))), step=0
            )

    def apply(self, updates: DataFrame) -> None:
        """Apply a batch of updates to the totals. Batches may arrive late or be replayed."""
        step = self.warehouse.notes(_UPDATE_LOG).get("step", 0) + 1
        log_rows = get_latest_updates(updates).select(
            *UPDATE_ORDER, *OBSERVATION_COLUMNS, F.lit(step).alias("step")
        )
        self.warehouse.append(_UPDATE_LOG, log_rows, step=step)
        changes = self._signed_changes(self.warehouse.notes(_TOTALS)["step"])
        self.warehouse.append(_TOTALS, self._tally(changes), _sum_measures, step=step)

    def read(self) -> DataFrame:
        """Return the current totals."""
        totals = _sum_measures(self.warehouse.read(_TOTALS))
        return totals.select(
            *_GROUP_KEYS,
            F.when(F.col("num_counts") > 0, F.col("individuals")).alias("species_count")
        )

    def _signed_changes(self, last_applied_step: int) -> DataFrame:
        """Return retractions (`sign` -1) and insertions (`sign` 1) for log entries after `last_applied_step`."""
        log = self.warehouse.read(_UPDATE_LOG)
        is_applied = F.col("step") <= last_applied_step
        pending_ids = log.filter(~is_applied).select("obs_id").distinct()
        row = F.struct(*OBSERVATION_COLUMNS)
        sort_key = F.struct(*UPDATE_ORDER)
        before = F.max_by(row, F.when(is_applied, sort_key))
        after = F.max_by(row, sort_key)
        signed_updates = (
            log.join(pending_ids, "obs_id", "left_semi")
            .groupBy("obs_id")
            .agg(F.create_map(F.lit(-1), before, F.lit(1), after).alias("rows"))
            .select(F.explode("rows").alias("sign", "row"))
            .filter(F.col("row").isNotNull())
            .select("row.*", "sign")
        )
        first_update_ids = pending_ids.join(
            log.filter(is_applied).select("obs_id").distinct(), "obs_id", "left_anti"
        )
        original_rows = null_safe_join(
            self.birds, first_update_ids, ["obs_id"], "left_semi"
        )
        return signed_updates.union(
            original_rows.select(*OBSERVATION_COLUMNS, F.lit(-1))
        )

    def _tally(self, signed_birds: DataFrame) -> DataFrame:
        sign = F.col("sign").cast("long")
        count = F.col("species_count")
        return _sum_measures(
            all_birds(signed_birds, self.sites, self.species, "sign").withColumns(
                {
                    "year": calendar_year("obs_date"),
                    "num_rows": sign,
                    "num_counts": F.when(count.isNotNull(), sign).otherwise(0),
                    "individuals": sign * F.coalesce(count, F.lit(0)),
                }
            )
        )
