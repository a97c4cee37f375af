"""Column profiles of loaded tables."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywing.functions.names import quoted


def _value_counts(df: DataFrame) -> DataFrame:
    """Compute value counts for every column in a single scan. `place` holds the column index.

    Each value is stored in a column named after its data type, so numbers compare by value and are not cast to strings.
    """
    dtypes = list(dict.fromkeys(["string", *(dtype for _, dtype in df.dtypes)]))

    def build_value_struct(index: int, column: str, dtype: str) -> Column:
        typed_fields = (
            (F.col(quoted(column)) if t == dtype else F.lit(None).cast(t)).alias(t)
            for t in dtypes
        )
        return F.struct(F.lit(index).alias("place"), *typed_fields)

    unpivoted = df.select(
        F.inline(
            F.array(
                *(build_value_struct(i, *column) for i, column in enumerate(df.dtypes))
            )
        )
    )
    # Add a zero count per column so that the columns of an empty table still appear in the result.
    zero_counts = df.sparkSession.range(0, len(df.columns), 1, 1).selectExpr(
        "int(id) AS place", "0L AS count"
    )
    return (
        unpivoted.groupBy(*map(quoted, unpivoted.columns))
        .count()
        .unionByName(zero_counts, allowMissingColumns=True)
    )


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    counts = _value_counts(df)
    string_value = F.col("string")
    is_null = reduce(
        operator.and_,
        (
            F.col(quoted(dtype)).isNull()
            for dtype in counts.drop("place", "count").columns
        ),
    )
    is_string = F.get(F.lit([dtype == "string" for _, dtype in df.dtypes]), "place")
    return (
        counts.groupBy("place")
        .agg(
            F.lit(name).alias("table_name"),
            F.get(F.lit(df.columns), "place").alias("column_name"),
            F.sum("count").alias("num_rows"),
            count_rows_where(is_null).alias("num_nulls"),
            F.count_if(~is_null).alias("num_distinct"),
            F.when(is_string, count_rows_where(string_value == "NA")).alias("num_na"),
            F.max(F.length(string_value)).cast("long").alias("max_length"),
        )
        .drop("place")
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts per column, plus the `NA` count and maximum length for string columns."""
    return reduce(
        DataFrame.union, (_profile_table(name, df) for name, df in tables.items())
    )
