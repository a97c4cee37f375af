"""Parse delimited text into records and fields.

Records end with LF or CRLF, and empty lines are skipped. A double quote opens a quoted section only at the start of
a field. The section may contain delimiters, line breaks and doubled quotes, and extends to the end of the input if
unterminated. Backslashes are literal and whitespace is not trimmed.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_QUOTED_FIELD = rf'(?s)^"({_QUOTED_TEXT})"?(.*)'


@dataclass(frozen=True)
class Dialect:
    """CSV format options: the field delimiter and whether files have a header row."""

    delimiter: str = ","
    header: bool = True

    def __post_init__(self):
        if len(self.delimiter.encode()) != 1 or self.delimiter in '"\r\n':
            raise ValueError(
                f"The delimiter must be one ASCII character, and no quote or line end: {self.delimiter!r}"
            )

    @property
    def pattern(self) -> str:
        """The delimiter, escaped for use in a regular expression."""
        return self.delimiter if self.delimiter.isalnum() else f"\\{self.delimiter}"


def split_records(text: Column, dialect: Dialect = Dialect()) -> Column:
    """Split text into records. The text must start at a record boundary."""
    record_pattern = (
        rf'(?:[^"\r\n]++|\r(?!\n)|(?<![^{dialect.pattern}\n])"{_QUOTED_TEXT}"?|")++'
    )
    return F.regexp_extract_all(text, F.lit(record_pattern), 0)


def _unquote(field: Column) -> Column:
    content = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"'),
        F.concat(content, F.regexp_extract(field, _QUOTED_FIELD, 2)),
    ).otherwise(field)


def split_fields(record: Column, dialect: Dialect = Dialect()) -> Column:
    """Split a record into unquoted fields. Empty fields are returned as empty strings; see `field_value`.

    Many CSV writers quote every string. When no field contains an embedded delimiter or quote, a fast path strips
    the quotes from the whole record at once, which is much cheaper than unquoting each field.
    """
    simple_field_pattern = rf'(?:"[^"{dialect.pattern}]*+"|[^"{dialect.pattern}]*+)'
    can_strip_quotes = record.rlike(
        rf"^{simple_field_pattern}(?:{dialect.pattern}{simple_field_pattern})*+\z"
    )
    field_pattern = rf'{dialect.pattern}((?:"{_QUOTED_TEXT}"?)?+[^{dialect.pattern}]*+)'
    fields = F.regexp_extract_all(
        F.concat(F.lit(dialect.delimiter), record), F.lit(field_pattern), 1
    )
    return (
        F.when(~record.contains('"'), F.split(record, dialect.pattern))
        .when(can_strip_quotes, F.split(F.replace(record, F.lit('"')), dialect.pattern))
        .otherwise(F.transform(fields, _unquote))
    )


def field_value(field: str) -> Column:
    """Return the SQL expression `field` with empty strings converted to null. `NA` is not treated as null."""
    return F.expr(f"CASE WHEN {field} <> '' THEN {field} END")


def field_columns(names: Iterable[str]) -> list[Column]:
    """Expand the `fields` array by position into columns with the given names."""
    return [
        field_value(f"get(fields, {index})").alias(name)
        for index, name in enumerate(names)
    ]
