"""Forecasting of daily support ticket volume."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywing.operators.joins import null_safe_join
from tallywing.plans.models import tickets_per_day
from tallywing.sources.scratch import materialize

# Cap the volume of an incident day at about this multiple of the weekday baseline.
_SPIKE_FACTOR = 2
# The slope is shrunk by half when the training dates have this standard deviation, and barely at all well above it.
_TREND_SHRINKAGE_DAYS = 10


def forecast_tickets(
    tickets: DataFrame, start: date, days: int = 28, half_weight_days: float = 90
) -> DataFrame:
    """Forecast daily tickets per known channel for `days` days from `start`, alongside the `actual` counts.

    The forecast is a day-of-week seasonality shared by all channels, times a linear trend per channel. Both are
    fitted to all earlier tickets, with a recency weight that falls to 0.5 at an age of `half_weight_days`. For
    robustness to outliers, the seasonality is averaged in log space and spikes are capped when fitting the trend.
    Weeks with no tickets are treated as closures and excluded.
    """
    age, volume = F.col("age"), F.col("num_tickets")
    daily = tickets_per_day(tickets).select(
        F.datediff(F.lit(start), "ticket_day").alias("age"), "channel", volume
    )
    daily = materialize(daily, "daily-tickets")
    history = daily.filter(age > 0)

    # One row per day of the training and forecast periods; `age` is the number of days before `start`.
    weeks = history.select((age - (age - 1) % 7).alias("age")).distinct()
    calendar = weeks.select(F.explode(F.sequence(age, age + 6)).alias("age")).union(
        tickets.sparkSession.range(1 - days, 1, 1, 1).select(F.col("id").cast("int"))
    )
    total = F.coalesce("total", F.lit(0))
    weekday_window = Window.partitionBy(F.pmod(age, 7))
    recency = F.when(age > 0, 1 / (1 + (age / half_weight_days) ** 4))
    baseline = F.expm1(
        F.sum(recency * F.log1p(total)).over(weekday_window)
        / F.sum(recency).over(weekday_window)
    )
    seasonality = (
        calendar.join(
            history.groupBy("age").agg(F.sum(volume).alias("total")), "age", "left"
        )
        .withColumn("ordinary", F.greatest(baseline, F.lit(0.5)))
        .withColumn(
            "damping",
            F.least(
                _SPIKE_FACTOR * (F.col("ordinary") + 1) / F.col("total"), F.lit(1.0)
            ),
        )
    )

    # Weighted least squares of volume / ordinary on age, using `ordinary` as the weight because this is count data.
    def weighted_mean(value: Column) -> Column:
        return F.sum(recency * F.col("ordinary") * value).over(
            Window.partitionBy()
        ) / F.col("exposure")

    seasonality = (
        seasonality.withColumn(
            "exposure", F.sum(recency * F.col("ordinary")).over(Window.partitionBy())
        )
        .withColumn("offset", age - weighted_mean(age))
        .withColumn(
            "spread", weighted_mean(F.col("offset") ** 2) + _TREND_SHRINKAGE_DAYS**2
        )
    )
    contribution = recency * volume * F.col("damping") / F.col("exposure")
    trends = (
        history.join(seasonality, "age")
        .groupBy("channel")
        .agg(
            F.sum(contribution).alias("level"),
            F.sum(contribution * F.col("offset") / F.col("spread")).alias("slope"),
        )
    )
    future = trends.withColumn(
        "age", F.explode(F.sequence(F.lit(1 - days), F.lit(0)))
    ).join(seasonality, "age")
    return null_safe_join(future, daily, ["channel", "age"], "left").select(
        F.date_sub(F.lit(start), age).alias("ticket_day"),
        "channel",
        F.coalesce(volume, F.lit(0)).alias("actual"),
        F.expr("ordinary * greatest(level + slope * offset, 0D) AS forecast"),
    )
