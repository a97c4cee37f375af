"""Naive Python reference implementations of archive extraction, CSV parsing and type inference."""

import io
import re
import zipfile
from datetime import datetime
from typing import NamedTuple

import pyarrow.parquet as pq

from tallywing.plans.deliveries import DELIVERIES
from tallywing.sources.datasets import table_path
from tests.awkward_tables import write_tables


class CsvFile(NamedTuple):
    archive_id: int
    position: int
    member: str
    dataset: str
    header: list
    records: list
    malformed: list

    def values(self, index):
        return [record[index] for record in self.records if record[index] is not None]


def parse_csv(content: bytes) -> list[list]:
    text = content.removeprefix(b"\xef\xbb\xbf").decode(errors="replace")
    records, fields, pos, in_quotes, at_field_start, is_blank_line = (
        [],
        [""],
        0,
        False,
        True,
        True,
    )
    while pos < len(text):
        char, pos = text[pos], pos + 1
        if in_quotes:
            if char == '"' and text[pos : pos + 1] != '"':
                in_quotes = False
            else:
                fields[-1] += char
                pos += char == '"'
        elif char == "\n":
            records += [] if is_blank_line else [fields]
            fields, at_field_start, is_blank_line = [""], True, True
        elif char != "\r" or text[pos : pos + 1] != "\n":
            if char == ",":
                fields.append("")
            elif char == '"' and at_field_start:
                in_quotes = True
            else:
                fields[-1] += char
            at_field_start, is_blank_line = char == ",", False
    return [
        [field or None for field in record]
        for record in records + ([] if is_blank_line else [fields])
    ]


def convert(value, kind):
    """Cast `value` to the data type `kind`, returning None if the cast fails."""
    if value is None or kind == "string":
        return value
    if kind == "boolean":
        return {
            "true": True,
            "t": True,
            "yes": True,
            "false": False,
            "f": False,
            "no": False,
        }.get(value.lower())
    if kind in ("bigint", "double"):
        number_match = re.fullmatch(
            r"-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?", value, re.ASCII
        )
        if number_match and kind == "double":
            return float(value)
        return (
            int(value)
            if number_match
            and number_match.lastindex == 1
            and -(2**63) <= int(value) < 2**63
            else None
        )
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d" + ("" if kind == "date" else r"( \d\d:\d\d:\d\d)?"),
        value,
        re.ASCII,
    ):
        return None
    try:
        timestamp = datetime(*map(int, re.findall(r"\d+", value)))
    except ValueError:
        return None
    return timestamp.date() if kind == "date" else timestamp


def infer_type(values):
    candidate_types = (
        ("boolean", "bigint", "double", "date", "timestamp", "string")
        if values
        else ("string",)
    )
    return next(
        dtype
        for dtype in candidate_types
        if all(convert(value, dtype) is not None for value in values)
    )


def unzip(content):
    """Return an archive's status and its (name, bytes) entries."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            entries = [
                (info.filename, archive.read(info)) for info in archive.infolist()
            ]
    except Exception:
        return "unreadable", []
    if any(name.startswith("/") or ".." in name.split("/") for name, _ in entries):
        return "unsafe", []
    return "sound", entries


def archives(data_dir):
    return pq.read_table(table_path(data_dir, "zip_archives")).to_pylist()


def read_csv_files(data_dir):
    for archive in archives(data_dir):
        for position, (name, content) in enumerate(
            unzip(archive["content"])[1], start=1
        ):
            if name.lower().endswith(".csv"):
                header, *body = parse_csv(content) or [[]]
                records = [record for record in body if len(record) == len(header)]
                malformed = [record for record in body if len(record) != len(header)]
                yield CsvFile(
                    archive["archive_id"],
                    position,
                    name,
                    archive["dataset"],
                    header,
                    records,
                    malformed,
                )


def read_rows_by_position(data_dir, datasets, dtypes):
    """Return the datasets' well-formed records cast to `dtypes`, skipping files with a different column count."""
    files = (
        file
        for file in read_csv_files(data_dir)
        if file.dataset in datasets and len(file.header) == len(dtypes)
    )
    return [
        tuple(map(convert, record, dtypes)) for file in files for record in file.records
    ]


def read_rows_by_name(data_dir, datasets, schema):
    """Yield the datasets' well-formed records cast to `schema`, resolving columns by name, then by position."""
    for file in (file for file in read_csv_files(data_dir) if file.dataset in datasets):
        header = [(name or "").lower() for name in file.header]
        indices = {
            name: i
            for i, (name, header_name) in enumerate(zip(schema, header))
            if header_name not in schema
        }
        indices |= {name: header.index(name) for name in schema if name in header}
        for record in file.records:
            yield [
                convert(record[indices[name]], dtype) if name in indices else None
                for name, dtype in schema.items()
            ]


def write_tables_from_archives(data_dir, output_dir, by_name=False):
    """Write the archives' records as tables in `output_dir`, parsing the string flag `valid` as the models do."""
    tables = {}
    for delivery in DELIVERIES:
        rows = read_rows_by_position(
            data_dir, delivery.datasets, delivery.columns.values()
        )
        rows = (
            read_rows_by_name(data_dir, delivery.datasets, delivery.columns)
            if by_name
            else rows
        )
        tables[delivery.table] = [dict(zip(delivery.columns, row)) for row in rows]
    assert (
        infer_type([row["valid"] for row in tables["birds"] if row["valid"]])
        == "string"
    )
    for row in tables["birds"]:
        row["valid"] = int(
            (row["valid"] or "").lower() in ("1", "t", "true", "y", "yes")
        )
    return write_tables(output_dir, tables)
