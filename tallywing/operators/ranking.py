"""Top-N selection, globally and per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def descending_order(measure: str, *tiebreakers: str) -> list[Column]:
    """Order by `measure` descending, then by `tiebreakers` ascending, with nulls last throughout."""
    return [F.desc_nulls_last(measure), *map(F.asc_nulls_last, tiebreakers)]


def top_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows. Each task keeps only its local top `n`, which avoids a global sort."""
    return df.orderBy(*order_by).limit(n)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `rank_col`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the limit in every task
    before the shuffle, so even a heavily skewed group sends only a few rows to the task that ranks it.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n)
