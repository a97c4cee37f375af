"""Support desk analytics: ticket volume and the user activity that precedes tickets."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywing.operators.joins import null_safe_join
from tallywing.operators.sequences import as_of_join
from tallywing.plans.models import tickets_per_day
from tallywing.sources.scratch import materialize


def count_daily_tickets(tickets: DataFrame) -> DataFrame:
    """Count tickets per channel for every day from the first ticket to the last, with a seven-day rolling mean."""
    daily_counts = tickets_per_day(tickets.filter(F.col("created_at").isNotNull()))
    days = daily_counts.agg(
        F.sequence(F.min(F.unix_date("ticket_day")), F.max(F.unix_date("ticket_day")))
    ).scalar()
    date_spine = (
        daily_counts.select("channel")
        .distinct()
        .withColumn("days", days)
        .select("channel", F.explode("days").alias("day"))
        .select(F.date_from_unix_date("day").alias("ticket_day"), "channel")
    )
    rolling_window = (
        Window.partitionBy("channel").orderBy("ticket_day").rowsBetween(-6, 0)
    )
    zero_filled = null_safe_join(
        date_spine, daily_counts, ["ticket_day", "channel"], "left"
    ).fillna({"num_tickets": 0})
    return zero_filled.withColumn("mean_7d", F.avg("num_tickets").over(rolling_window))


def join_prior_events(tickets: DataFrame, events: DataFrame) -> DataFrame:
    """As-of join each ticket to its user's latest event, and count that user's events in the preceding hour."""
    keyed_tickets = tickets.select(
        "id", F.col("user_id").alias("key"), F.col("created_at").alias("time")
    )
    keyed_events = events.select(
        "id",
        F.col("user_id").alias("key"),
        F.col("occurred_at").alias("time"),
        "event_name",
    )
    return as_of_join(keyed_tickets, keyed_events, timedelta(hours=1)).select(
        F.col("id").alias("ticket_id"),
        F.col("latest.id").alias("last_event_id"),
        F.col("latest.event_name").alias("last_event_name"),
        F.col("latest.time").alias("last_event_at"),
        F.col("recent").alias("events_last_hour"),
    )


def sessionize_events(
    events: DataFrame, tickets: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group each user's events into sessions, starting a new session after more than `gap` of inactivity.

    Each session also counts the user's tickets from its start until `gap` after its end. Events are pre-aggregated
    into time buckets too short to span two sessions, so even the most active user has only one row per bucket.
    """
    gap_micros = gap // timedelta(microseconds=1)

    def add_time_bucket(df: DataFrame, time_col: str) -> DataFrame:
        epoch_micros = F.expr(
            f"({time_col} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL '0.000001' SECOND"
        )
        valid_rows = df.dropna(subset=["user_id", time_col]).withColumn(
            "time", epoch_micros
        )
        return valid_rows.withColumn(
            "slot", F.col("time") - F.pmod("time", F.lit(gap_micros + 1))
        )

    def build_boundary_aggs(first: Column, last: Column) -> list[Column]:
        return [F.min(first).alias("first"), F.max(last).alias("last")]

    event = F.struct("time", "id", "occurred_at", "event_name")
    user_window = Window.partitionBy("user_id").orderBy("slot")
    count_aggs = F.count("*").alias("events"), F.count_if(
        F.col("event_name") == "error"
    ).alias("errors")
    buckets = materialize(
        add_time_bucket(events, "occurred_at")
        .groupBy("user_id", "slot")
        .agg(*build_boundary_aggs(event, event), *count_aggs)
        .withColumn("pause", F.col("first.time") - F.lag("last.time").over(user_window))
        .withColumn(
            "until",
            F.least(
                F.col("last.time") + gap_micros,
                F.lead("first.time").over(user_window) - 1,
            ),
        )
        .withColumn(
            "session_no", 1 + F.count_if(F.col("pause") > gap_micros).over(user_window)
        ),
        "event-slots",
    )
    # A ticket can only match events in its own time bucket or the previous one.
    ticket_counts = (
        add_time_bucket(tickets, "created_at")
        .select(
            "user_id",
            "time",
            F.explode(F.array("slot", F.col("slot") - gap_micros - 1)).alias("slot"),
        )
        .join(buckets, ["user_id", "slot"])
        .filter(F.col("time").between(F.col("first.time"), F.col("until")))
        .groupBy("user_id", "session_no")
        .agg(F.count("*").alias("tickets"))
    )
    return (
        buckets.groupBy("user_id", "session_no")
        .agg(
            *build_boundary_aggs(F.col("first"), F.col("last")),
            *(F.sum(name).alias(name) for name in ("events", "errors")),
        )
        .join(ticket_counts, ["user_id", "session_no"], "left")
        .selectExpr(
            "user_id",
            "session_no",
            "first.occurred_at AS started_at",
            "last.occurred_at AS ended_at",
            "first.event_name AS first_event",
            "last.event_name AS last_event",
            "events AS num_events",
            "errors AS num_errors",
            "coalesce(tickets, 0) AS num_tickets",
        )
    )
