"""Calendar helpers that don't depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def try_make_date(
    year_col: str = "year", month_col: str = "month", day_col: str = "day"
) -> Column:
    """Build a date from three columns, returning null if it is invalid or outside the years 1 to 9999."""
    y = F.col(year_col)
    m = F.col(month_col)
    d = F.col(day_col)
    day_exists = (d <= 28) | (
        d <= F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    )
    return F.when(
        y.between(1, 9999) & m.between(1, 12) & (d >= 1),
        F.when(day_exists, F.make_date(y, m, d)),
    )


def calendar_year(date_col: str) -> Column:
    """Return the year of a date as a 64-bit integer."""
    return F.year(date_col).cast("long")


def winter_season(date_col: str) -> Column:
    """Return the year in which a date's winter season ends. Dates from July onward map to the next year."""
    return calendar_year(date_col) + (F.month(date_col) >= 7).cast("long")


def week_start(time_col: str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    day = F.col(time_col).cast("date")
    return F.date_sub(day, F.weekday(day))
