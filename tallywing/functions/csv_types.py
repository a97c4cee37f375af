"""Type inference and casting for CSV values. `column` is always the name of a string column.

A value's compatible types are encoded as a bitmask. `bit_and` over a column gives the types compatible with every
value. It is commutative and associative, so the same aggregate works for a sample, a file or a whole table.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywing.functions.names import quoted

# Bit flags for the inferable types, narrowest first. Values that match none fall back to 'string'.
TYPE_BITS = {"boolean": 1, "bigint": 2, "double": 4, "date": 8, "timestamp": 16}

# Leading zeros, a leading plus or surrounding spaces indicate a code rather than a number, so no pattern matches.
_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS = {
    "boolean": r"(?i:true|false|t|f|yes|no)",
    "bigint": _INTEGER,
    "double": rf"{_INTEGER}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?",
    "date": _DATE,
    "timestamp": rf"{_DATE}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
}
_DECLARED_ONLY_PATTERNS = {
    "double": r"(?i:nan|-?inf|-?infinity)",
    "timestamp_ntz": rf"{_DATE} [0-9:]{{8}}\.[0-9]{{1,6}}",
}


def _matches(value: str, pattern: str) -> str:
    return rf"{value} RLIKE r'^{pattern}\z'"


def _cast_if_matches(value: str, type_name: str, pattern: str | None = None) -> str:
    pattern = pattern or _PATTERNS[type_name.removesuffix("_ntz")]
    return f"CASE WHEN {_matches(value, pattern)} THEN try_cast({value} AS {spark_type(type_name)}) END"


def spark_type(type_name: str) -> str:
    """Return the Spark type used to store an inferred type. Timestamps have no time zone."""
    return "timestamp_ntz" if type_name == "timestamp" else type_name


def cast_or_null(column: str, type_name: str) -> Column:
    """Cast a column to `type_name`. Invalid values become null."""
    value = quoted(column)
    return F.expr(
        value if type_name == "string" else _cast_if_matches(value, type_name)
    ).alias(column)


def cast_or_fail(column: str, type_name: str) -> Column:
    """Cast like `cast_or_null`, but fail the job on an invalid value.

    Also accepts NaN and infinity for doubles, and microseconds for timestamps.
    """
    value = quoted(column)
    if type_name == "string":
        return F.col(value)
    cast_attempts = [F.expr(_cast_if_matches(value, type_name))]
    if pattern := _DECLARED_ONLY_PATTERNS.get(spark_type(type_name)):
        cast_attempts.append(F.expr(_cast_if_matches(value, type_name, pattern)))
    cast_error = F.raise_error(
        F.concat(F.lit(f"Column {column} is of type {type_name}, but holds: "), value)
    )
    return F.when(
        F.col(value).isNotNull(), F.coalesce(*cast_attempts, cast_error)
    ).alias(column)


def _type_mask_sql(value: str) -> str:
    """Build the type mask SQL. It runs on every field, so cheap length and first-character checks precede regexes."""
    int_mask = TYPE_BITS["bigint"] | TYPE_BITS["double"]
    date_mask = TYPE_BITS["date"] | TYPE_BITS["timestamp"]
    return f"""
        CASE WHEN {value} IS NULL THEN NULL
             WHEN {value} >= ':' THEN
                 if(octet_length({value}) <= 5 AND {_matches(value, _PATTERNS["boolean"])}, {TYPE_BITS["boolean"]}, 0)
             WHEN {value} >= '0' AND octet_length({value}) = 1 THEN {int_mask}
             WHEN NOT contains({value}, '.') AND {_cast_if_matches(value, "bigint")} IS NOT NULL THEN {int_mask}
             WHEN {_matches(value, _PATTERNS["double"])} THEN {TYPE_BITS["double"]}
             WHEN {_cast_if_matches(value, "timestamp")} IS NOT NULL THEN
                 if(contains({value}, ' '), {TYPE_BITS["timestamp"]}, {date_mask})
             ELSE 0 END"""


def infer_type_mask(column: str) -> Column:
    """Return the bitmask of types compatible with each value, or null for null input."""
    return F.expr(_type_mask_sql(quoted(column)))


def aggregate_type_masks(columns: Iterable[str], predicate: str) -> Column:
    """Aggregate the rows matching the SQL `predicate` into an array with one type mask per column."""
    masks = ", ".join(
        f"bit_and(if({predicate}, {_type_mask_sql(quoted(name))}, NULL))"
        for name in columns
    )
    return F.expr(f"array({masks})")


def _narrowest_type_sql(mask: str) -> str:
    branches = " ".join(
        f"WHEN {mask} & {bit} <> 0 THEN '{type_name}'"
        for type_name, bit in TYPE_BITS.items()
    )
    return f"CASE {branches} ELSE 'string' END"


def narrowest_type(mask: str) -> Column:
    """Return the narrowest type name in the SQL expression `mask`, or 'string' if the mask is zero or null."""
    return F.expr(_narrowest_type_sql(mask))


def narrowest_types(masks: str) -> Column:
    """Apply `narrowest_type` to each element of the SQL array expression `masks`."""
    return F.expr(f"transform({masks}, mask -> {_narrowest_type_sql('mask')})")
