"""Positional union of DataFrames with mismatched column types."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tallywing.functions.names import quoted

# Spark can safely widen types within each of these families.
_TYPE_FAMILIES = (NumericType, (DateType, TimestampNTZType), (DateType, TimestampType))


def _are_compatible_types(types: Sequence[DataType]) -> bool:
    return len(set(types)) == 1 or any(
        all(isinstance(dtype, family) for dtype in types) for family in _TYPE_FAMILIES
    )


def union_by_position(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with equal column counts by position, keeping duplicates and the first one's column names.

    Mixed numeric types are widened, and dates mixed with timestamps become timestamps. Any other combination is
    cast to string, whereas a plain `union` would cast strings to numbers and fail on the first `NA`.
    """
    column_counts = {len(df.columns) for df in dfs}
    if len(column_counts) != 1:
        raise ValueError(
            f"Stacking needs at least one table and equal widths, not {sorted(column_counts)}."
        )
    compatible_flags = [
        _are_compatible_types([field.dataType for field in fields])
        for fields in zip(*(df.schema for df in dfs))
    ]

    def align_types(df: DataFrame) -> DataFrame:
        columns = (df[quoted(name)] for name in df.columns)
        return df.select(
            *(
                column if is_compatible else column.cast("string")
                for column, is_compatible in zip(columns, compatible_flags)
            )
        )

    return reduce(DataFrame.union, map(align_types, dfs))
