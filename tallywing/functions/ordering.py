"""Sort keys for selecting one row per group with an aggregate instead of a window."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_key(**fields: Column) -> Column:
    """Build a struct that sorts by the given fields in order, nulls last. Field names are preserved."""
    parts = []
    for name, value in fields.items():
        parts += [value.isNull().alias(f"{name}_is_null"), value.alias(name)]
    return F.struct(*parts)
