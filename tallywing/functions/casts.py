"""Lenient casts for manually entered values, returned as SQL strings for use in both views and DataFrames.

Column types are inferred on every load, so a column can be a string in one run and numeric in the next. Type-specific
casts therefore branch on `typeof`, which the optimizer constant-folds so that only the matching branch runs.
Strings are validated with a regex before casting, because a failing `try_cast` costs an exception per row.
"""

from collections.abc import Mapping

_DIGITS_PATTERN = r"^[0-9]{1,9}\z"
_DECIMAL_PATTERN = r"^\s*[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\s*\z"
# Accepted string representations of booleans.
_TRUE_PATTERN = r"(?i)^(1|t|true|y|yes)\z"
_FALSE_PATTERN = r"(?i)^(0|f|false|n|no)\z"


def _matches(column: str, pattern: str) -> str:
    return f"CAST({column} AS STRING) RLIKE r'{pattern}'"


def as_double(column: str) -> str:
    """Cast to double, allowing a sign, an exponent and surrounding whitespace. Invalid values become null."""
    return f"CASE WHEN {_matches(column, _DECIMAL_PATTERN)} THEN CAST(CAST({column} AS STRING) AS DOUBLE) END"


def as_decimal(column: str, scale: int = 3) -> str:
    """Parse like `as_double` and cast to decimal, rounding half away from zero to `scale` digits (at most 18)."""
    # Check the magnitude first: exact rescaling of a value such as 1e-999999999 would stall the task.
    magnitude = f"abs({as_double(column)})"
    return (
        f"try_cast(CASE WHEN {magnitude} < 1e-20 THEN '0' WHEN {magnitude} < 1e20 THEN CAST({column} AS STRING) END"
        f" AS DECIMAL(18, {scale}))"
    )


def as_integer(column: str) -> str:
    """Cast to a 32-bit integer or null. Floating-point types round half to even, others half away from zero."""
    text = f"CAST({column} AS STRING)"
    is_digit = f"octet_length({text}) = 1 AND {text} >= '0' AND {text} <= '9'"
    return (
        f"CASE WHEN typeof({column}) IN ('boolean', 'int', 'bigint', 'float', 'double')"
        f" THEN try_cast(rint(try_cast({column} AS DOUBLE)) AS INT)"
        f" WHEN {is_digit} OR {_matches(column, _DIGITS_PATTERN)} THEN CAST({text} AS INT)"
        f" ELSE try_cast({as_decimal(column, 0)} AS INT) END"
    )


def as_boolean(column: str) -> str:
    """Cast to boolean. Nonzero numbers are true; strings must match a true or false pattern and are not trimmed."""
    return (
        f"CASE WHEN typeof({column}) <> 'string' THEN {column} <> '0'"
        f" WHEN {_matches(column, _TRUE_PATTERN)} THEN true WHEN {_matches(column, _FALSE_PATTERN)} THEN false END"
    )


def as_code(column: str) -> str:
    """Cast a fractional code to string. Strings are unchanged; numbers use their shortest double representation."""
    return f"if(typeof({column}) = 'string', CAST({column} AS STRING), CAST(try_cast({column} AS DOUBLE) AS STRING))"


def decoded(code: str, labels: Mapping[int | str, str]) -> str:
    """Map a code to its label. Unmapped codes become null."""
    branches = " ".join(
        f"WHEN {value!r} THEN {label!r}" for value, label in labels.items()
    )
    return f"CASE {code} {branches} END"
