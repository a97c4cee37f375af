"""Deduplicate observations, and detect duplicate or inconsistent checklists."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.functions.ordering import nulls_last_key
from tallywing.operators.fingerprints import HASH_COLUMNS, with_hash_columns
from tallywing.operators.joins import null_safe_join
from tallywing.session import run_concurrently, tasks_sized_for
from tallywing.sources.datasets import SITE_KEY
from tallywing.sources.scratch import materialize
from tallywing.sources.warehouse import Warehouse

_DATE_PARTS = ["year", "month", "day"]
_CONTENT_COLUMNS = ["loc_id", *_DATE_PARTS, "species_code", "how_many"]


def deduplicate_by_obs_id(birds: DataFrame) -> DataFrame:
    """Keep the row with the highest `reviewed` per obs_id and add `num_copies`. Ties go to the row that sorts first."""
    # Bitwise NOT reverses the sort order and, unlike negation, can't overflow.
    sort_key = nulls_last_key(
        unreviewed=F.bitwise_not("reviewed"),
        **{name: F.col(name) for name in birds.columns}
    )
    deduplicated = (
        birds.filter(F.col("obs_id").isNotNull())
        .groupBy("obs_id")
        .agg(F.min(sort_key).alias("kept"), F.count("*").alias("num_copies"))
    )
    return deduplicated.select(
        *(F.col("kept")[name].alias(name) for name in birds.columns), "num_copies"
    )


def deduplicate(birds: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return the deduplicated `birds_unique` table. Rows with a null obs_id go to `birds_without_id`."""
    with tasks_sized_for(birds):
        run_concurrently(
            warehouse.spark,
            partial(warehouse.replace, "birds_unique", deduplicate_by_obs_id(birds)),
            partial(
                warehouse.replace,
                "birds_without_id",
                birds.filter(F.col("obs_id").isNull()),
            ),
        )
    return warehouse.read("birds_unique")


def find_duplicate_checklists(birds: DataFrame) -> DataFrame:
    """Find checklists with the same set of entries under different IDs, and the lowest ID in each duplicate group.

    Each checklist is reduced to a fingerprint of its distinct entries, to avoid collecting or comparing them pairwise.
    """
    entries = (
        birds.filter(F.col("sub_id").isNotNull())
        .select("sub_id", *_CONTENT_COLUMNS)
        .distinct()
    )
    fingerprints = (
        with_hash_columns(entries, _CONTENT_COLUMNS)
        .groupBy("sub_id")
        .agg(
            F.count("*").alias("num_entries"),
            *(F.sum(hash_col).alias(hash_col) for hash_col in HASH_COLUMNS)
        )
    )
    checklists = materialize(fingerprints, "checklist-fingerprints")
    join_keys = ["num_entries", *HASH_COLUMNS]
    groups = checklists.groupBy(*join_keys).agg(
        F.min("sub_id").alias("first_sub_id"), F.count("*").alias("group_size")
    )
    return null_safe_join(
        checklists, groups.filter(F.col("group_size") > 1), join_keys
    ).select("sub_id", "first_sub_id", "group_size", "num_entries")


def checklist_conflicts(birds: DataFrame) -> DataFrame:
    """Find checklists with conflicting sites or dates, or with different counts for the same species."""
    column_sets = [SITE_KEY, _DATE_PARTS, ["species_code", "how_many"]]
    grouping_label = F.when(F.grouping("loc_id") == 0, "site").when(
        F.grouping("year") == 0, "date"
    )
    distinct_counts = (
        birds.filter(F.col("sub_id").isNotNull())
        .groupingSets(
            [["sub_id", *cols] for cols in column_sets],
            "sub_id",
            *(c for cols in column_sets for c in cols)
        )
        .agg(grouping_label.alias("aspect"), F.count("*").alias("rows"))
        .groupBy("sub_id", "aspect", "species_code")
        .agg(F.count("*").alias("variants"), F.sum("rows").alias("rows"))
    )
    conflicts = (
        distinct_counts.groupBy("sub_id")
        .agg(
            F.sum(F.when(F.col("aspect") == "site", F.col("rows"))).alias("num_rows"),
            F.sum(F.when(F.col("aspect") == "site", F.col("variants"))).alias(
                "num_sites"
            ),
            F.sum(F.when(F.col("aspect") == "date", F.col("variants"))).alias(
                "num_dates"
            ),
            F.count_if(
                F.col("species_code").isNotNull() & (F.col("variants") > 1)
            ).alias("num_disputed"),
        )
        .filter("num_sites > 1 OR num_dates > 1 OR num_disputed > 0")
    )
    with tasks_sized_for(birds):
        return materialize(conflicts, "checklist-conflicts")
