"""Streaming jobs that maintain models and aggregates. All retain late data and resume from their checkpoints."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.functions.dates import try_make_date
from tallywing.functions.ordering import nulls_last_key
from tallywing.incremental.tickets import (
    read_current_tickets,
    merge_changes,
    store_snapshot,
)
from tallywing.plans.models import IS_ACCEPTED_EXPR, all_birds, tickets_per_day
from tallywing.plans.reports import HEADLINE_METRICS, obs_year, tag_uses
from tallywing.sources.files import make_folder
from tallywing.sources.warehouse import Warehouse
from tallywing.streaming.replay import stream_folder
from tallywing.streaming.sinks import BatchTable, ChainedStreamJob, StreamJob


def _sum_by_keys(
    keys: Sequence[str], measures: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    return lambda parts: parts.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )


def _build_distinct_count_pipeline(
    stream: DataFrame,
    build_partials: Callable[[DataFrame, int], DataFrame],
    dedup_keys: list[str],
    table: BatchTable,
) -> ChainedStreamJob:
    """Build a pipeline that appends partial aggregates to `table`, deduplicated across batches on `dedup_keys`.

    `build_partials` runs as a batch job, which splits skewed keys and emits one row per key. A second stream tracks
    the keys in Spark's state store, so it also drops the duplicates from a batch that was written twice.
    """
    warehouse = table.warehouse
    staging_dir = f"{warehouse.root}/marks-{table.name}"
    make_folder(staging_dir)

    def write_partials(batch_df: DataFrame, batch_id: int) -> None:
        build_partials(batch_df, batch_id).write.mode("append").parquet(staging_dir)

    staging_job = StreamJob(
        stream, BatchTable(warehouse, f"{table.name}_marks"), write_batch=write_partials
    )
    deduplicated = stream_folder(
        warehouse.spark, staging_dir, build_partials(stream, 0).schema
    ).dropDuplicates(dedup_keys)
    return ChainedStreamJob(staging_job, StreamJob(deduplicated, table))


def enrich_observations(
    birds: DataFrame, sites: DataFrame, species: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Enrich incoming observations and append them to the materialized `all_birds` model."""
    table = BatchTable(warehouse, "all_birds")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Use a batch join so adaptive query execution can split partitions skewed by a high-volume site.
        table.add(all_birds(batch_df, sites, species), batch_id)

    return StreamJob(birds, table, write_batch=write_batch)


def build_yearly_partials(observations: DataFrame, batch_id: int) -> DataFrame:
    """Pre-aggregate an `all_birds` batch by year into distinct checklists, distinct observations and total individuals."""
    ids = observations.select(
        obs_year(),
        "species_count",
        F.col("checklist_id").alias("checklist"),
        F.col("observation_id").alias("observation"),
        F.lit(str(batch_id)).alias("batch"),
    )
    unpivoted = ids.unpivot(["obs_year", "species_count"], None, "kind", "id").dropna(
        subset="id"
    )
    return unpivoted.groupBy("obs_year", "kind", "id").agg(
        (F.col("kind") == "checklist").cast("long").alias("n_checklists"),
        (F.col("kind") == "observation").cast("long").alias("n_observations"),
        F.sum(F.when(F.col("kind") == "batch", F.col("species_count"))).alias(
            "total_species"
        ),
    )


def count_observations(
    birds: DataFrame, sites: DataFrame, species: DataFrame, warehouse: Warehouse
) -> ChainedStreamJob:
    """Maintain exact yearly counts of checklists, observations and individuals for the `all_birds` model."""
    return _build_distinct_count_pipeline(
        birds,
        lambda batch_df, batch_id: build_yearly_partials(
            all_birds(batch_df, sites, species), batch_id
        ),
        ["obs_year", "kind", "id"],
        BatchTable(
            warehouse, "count_birds", _sum_by_keys(["obs_year"], HEADLINE_METRICS)
        ),
    )


def _merge_sightings(parts: DataFrame) -> DataFrame:
    return parts.groupBy("loc_id", "species_code").agg(
        F.min("first_date").alias("first_date"),
        F.min(nulls_last_key(date=F.col("first_date"), id=F.col("first_obs_id")))[
            "id"
        ].alias("first_obs_id"),
        F.max("last_date").alias("last_date"),
        F.sum("num_rows").alias("num_rows"),
    )


def track_first_sightings(birds: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain the first and latest accepted sighting per site and species."""
    valid_birds = (
        birds.filter(IS_ACCEPTED_EXPR)
        .withColumn("date", try_make_date())
        .dropna(subset=["loc_id", "species_code", "date"])
    )
    sightings = valid_birds.selectExpr(
        "loc_id",
        "species_code",
        "date AS first_date",
        "obs_id AS first_obs_id",
        "date AS last_date",
        "1L AS num_rows",
    )
    return StreamJob(
        sightings, BatchTable(warehouse, "first_sightings", _merge_sightings)
    )


def count_tickets(tickets: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain ticket counts per calendar day and channel."""
    table = BatchTable(warehouse, "tickets_per_day")

    def write_batch(counts: DataFrame, _: int) -> None:
        warehouse.replace(table.name, counts)

    return StreamJob(tickets_per_day(tickets), table, "complete", write_batch)


def track_backlog(
    tickets: DataFrame, changes: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Merge the streaming change feed into the ticket snapshot and maintain ticket counts per channel and status."""
    table = BatchTable(warehouse, "ticket_backlog")

    def refresh_backlog() -> None:
        grouped = read_current_tickets(warehouse).groupBy("channel", "status")
        counts = grouped.agg(
            F.count("*").alias("num_tickets"),
            F.min("created_at").alias("oldest_created_at"),
        )
        warehouse.replace(table.name, counts)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        merge_changes(warehouse, batch_df)
        refresh_backlog()

    if not warehouse.exists(table.name):
        store_snapshot(warehouse, tickets)
        refresh_backlog()
    return StreamJob(changes, table, write_batch=write_batch)


def count_hashtags(
    posts: DataFrame,
    warehouse: Warehouse,
    window_duration: str = "1 day",
    slide_duration: str = "6 hours",
) -> ChainedStreamJob:
    """Maintain distinct post counts per hashtag and sliding window."""
    keys = ["window_start", "hashtag"]

    def build_partials(batch_df: DataFrame, _: int) -> DataFrame:
        windowed_tags = tag_uses(batch_df).withColumn(
            "window_start",
            F.window("created_at", window_duration, slide_duration)["start"],
        )
        return windowed_tags.selectExpr(*keys, "post_id", "1L AS n_posts").distinct()

    table = BatchTable(warehouse, "hashtag_windows", _sum_by_keys(keys, ["n_posts"]))
    return _build_distinct_count_pipeline(
        posts, build_partials, [*keys, "post_id"], table
    )
