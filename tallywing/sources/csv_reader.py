"""Read CSV files of any size in parallel, with support for multiline records and per-file headers.

Spark's CSV source either splits a file and breaks on quoted newlines, or preserves them and reads the file in a
single task. It also applies one schema to all files. This reader splits large files into blocks aligned to record
boundaries, reads the blocks as text in tasks, and parses the text into records and fields with SQL expressions.
"""

import codecs
import io
import re
from collections.abc import Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywing.functions.csv_fields import Dialect, split_fields, split_records
from tallywing.sources.files import open_file
from tallywing.sources.tasks import flat_map_rows

FILE_KEY = ["archive_id", "position"]
RECORD_ORDER = ["block", "record_no"]
BLOCK_SIZE = 4 << 20

_BYTES_PER_TASK = 128 << 20
# Every task reads its file's header, so cap the size in case the header has an unterminated quote.
_MAX_HEADER_SIZE = 4 << 20


def list_csv_files(spark: SparkSession, inputs: Sequence[str]) -> DataFrame:
    """List plain CSV files for `read_records`, treating each input file or folder as one extracted archive."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.[cC][sS][vV]", recursiveFileLookup=True
    )
    listings = (
        reader.load(path).select(
            F.lit(archive_id).cast("long").alias("archive_id"), "path", "length"
        )
        for archive_id, path in enumerate(inputs, start=1)
    )
    return reduce(DataFrame.union, listings).select(
        "archive_id",
        F.row_number()
        .over(Window.partitionBy("archive_id").orderBy("path"))
        .alias("position"),
        F.substring_index("path", "/", -1).alias("member"),
        "path",
        F.col("length").alias("num_bytes"),
    )


def _complete_quote_pattern(dialect: Dialect) -> bytes:
    """Return a regex that matches a complete quoted field or a literal quote inside an unquoted field."""
    return rf'(?<![^{dialect.pattern}\n])"(?:[^"]++|"")*+"|(?<=[^{dialect.pattern}\n])"'.encode()


def _ends_in_quotes(lines: bytes, dialect: Dialect, starts_in_quotes: bool) -> bool:
    if b'"' not in lines:
        return starts_in_quotes
    lines = b'"' + lines if starts_in_quotes else lines
    return re.match(
        rb'(?:[^"]++|%s)*+' % _complete_quote_pattern(dialect), lines
    ).end() < len(lines)


def _quote_exit_states(lines: bytes, dialect: Dialect) -> tuple[bool, bool]:
    """Return whether `lines` end inside quotes for each initial state: (outside quotes, inside quotes).

    An odd-length run of quotes that doesn't start a field either closes a quoted field or is literal text. The parser
    is then outside quotes regardless of its prior state, so only the text after the last such run needs scanning.
    """
    if b'"' in lines and (
        reset := re.match(
            rf'(?s).*"(?<=[^{dialect.pattern}\n"]")(?:"")*+(?!")'.encode(), lines
        )
    ):
        return (
            _ends_in_quotes(lines[reset.end() :], dialect, starts_in_quotes=False),
        ) * 2
    return _ends_in_quotes(lines, dialect, False), _ends_in_quotes(lines, dialect, True)


def _read_header(stream: io.BufferedReader, dialect: Dialect) -> bytes:
    """Read the first record and position the stream at the start of the data."""
    line = stream.readline().removeprefix(codecs.BOM_UTF8)
    while line in (b"\n", b"\r\n"):
        line = stream.readline()
    lines = [line]
    while lines[-1] and _ends_in_quotes(
        lines[-1], dialect, starts_in_quotes=len(lines) > 1
    ):
        lines.append(stream.readline() if stream.tell() < _MAX_HEADER_SIZE else b"")
    header = b"".join(lines)
    if not dialect.header:
        stream.seek(stream.tell() - len(header))
    return header


def _probe_block(
    dialect: Dialect, block_size: int, path: str, block: int
) -> Iterator[dict]:
    """Scan the lines that start in a block; yield the first record offset and exit state per initial quote state."""
    with io.BufferedReader(open_file(path)) as stream:
        _read_header(stream, dialect)
        if block * block_size > stream.tell():
            stream.seek(block * block_size - 1)
            stream.readline()
        start = stream.tell()
        lines = stream.read(max((block + 1) * block_size - start, 0))
        if lines and not lines.endswith(b"\n"):
            lines += stream.readline()
    record_pattern = rb'(?:[^"\n]++|%s)*+\n' % _complete_quote_pattern(dialect)
    rest_of_record = re.match(record_pattern, b'"' + lines) if b'"' in lines else None
    exit_outside, exit_inside = _quote_exit_states(lines, dialect)
    yield {
        "start_outside": start,
        "start_inside": start + rest_of_record.end() - 1 if rest_of_record else None,
        "exit_outside": int(exit_outside),
        "exit_inside": int(exit_inside),
    }


def _read_block(dialect: Dialect, path: str, start: int, end: int) -> Iterator[dict]:
    with io.BufferedReader(open_file(path)) as stream:
        header = _read_header(stream, dialect)
        start = stream.seek(max(start, stream.tell()))
        text = stream.read(max(end - start, 0))
    yield {
        "header": header.decode(errors="replace"),
        "text": text.decode(errors="replace"),
    }


def _split_into_blocks(
    files: DataFrame, dialect: Dialect, block_size: int, num_tasks: int
) -> DataFrame:
    """Split each file into byte ranges aligned to record boundaries, adding `block`, `start` and `end`.

    Whether a block starts inside quotes depends on all preceding bytes, so blocks are probed in parallel for both
    initial states. Each block preserves the quote state, flips it or resets it to a fixed value. A window over the
    probe results then derives each block's actual state from the last reset and the number of flips since.
    """
    last_block = F.expr(f"(num_bytes - 1) DIV {block_size:d}")
    blocks = files.withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), last_block))
    )
    probes = flat_map_rows(
        blocks.repartition(num_tasks),
        partial(_probe_block, dialect, block_size),
        ["path", "block"],
        "start_outside bigint, start_inside bigint, exit_outside int, exit_inside int",
    )
    window = Window.partitionBy(*FILE_KEY).orderBy("block")
    reset_state = F.when(
        F.col("exit_outside") == F.col("exit_inside"),
        F.col("exit_outside") + F.col("flips"),
    )
    exit_state = (
        F.coalesce(F.last(reset_state, ignorenulls=True).over(window), F.lit(0))
        + F.col("flips")
    ) % 2
    starts_in_quotes = F.lag("exit_state", default=0).over(window) == 1
    return (
        probes.withColumn(
            "flips",
            F.count_if(F.col("exit_outside") > F.col("exit_inside")).over(window),
        )
        .withColumn("exit_state", exit_state)
        .withColumn(
            "start",
            F.when(starts_in_quotes, F.col("start_inside")).otherwise(
                F.col("start_outside")
            ),
        )
        .filter(F.col("start").isNotNull())
        .select(
            *files.columns,
            "block",
            "start",
            F.coalesce(F.lead("start").over(window), "num_bytes").alias("end"),
        )
    )


def _read_blocks(files: DataFrame, dialect: Dialect, block_size: int) -> DataFrame:
    total_bytes, max_file_bytes = files.agg(
        F.sum("num_bytes"), F.max("num_bytes")
    ).first()
    num_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism,
        (total_bytes or 0) // _BYTES_PER_TASK,
    )
    is_large = F.col("num_bytes") > block_size
    zero = F.lit(0).cast("long")
    blocks = files.filter(~is_large).withColumns(
        {"block": zero, "start": zero, "end": F.col("num_bytes")}
    )
    if (max_file_bytes or 0) > block_size:
        blocks = blocks.union(
            _split_into_blocks(files.filter(is_large), dialect, block_size, num_tasks)
        )
    read = partial(_read_block, dialect)
    arg_cols = ["path", "start", "end"]
    return flat_map_rows(
        blocks.repartition(num_tasks),
        read,
        arg_cols,
        "header string, text string",
        ["start", "end"],
    )


def read_records(
    files: DataFrame,
    block_size: int = BLOCK_SIZE,
    dialect: Dialect = Dialect(),
    width: int | None = None,
) -> DataFrame:
    """Parse UTF-8 CSV files, listed with `archive_id`, `position`, `path` and `num_bytes`, into one row per record.

    In addition to the columns of `files`, each row has:

    - `kind`: 'header' once per file, even an empty one; 'record' if the field count matches the header; otherwise
      'malformed'. If the `dialect` has no header, the first record is emitted both as the header and as data,
      and `width`, if given, overrides the expected column count.
    - `block` and `record_no`, which order the records within a file.
    - `num_columns` (the expected column count), `fields`, and `raw_text` (malformed records only).
    """
    header = F.get(split_records(F.col("header"), dialect), 0)
    # The header is prepended to every block as record 0, but only kept for the file's first block.
    records = F.concat(F.array("header"), split_records(F.col("text"), dialect))
    is_header = F.col("record_no") == 0
    kind = (
        F.when(is_header, "header")
        .when(F.size("fields") == F.col("num_columns"), "record")
        .otherwise("malformed")
    )
    header_width = F.coalesce(
        F.array_size(split_fields(F.col("header"), dialect)), F.lit(0)
    )
    return (
        _read_blocks(files, dialect, block_size)
        .withColumn("header", header)
        .withColumn(
            "num_columns",
            header_width if dialect.header or width is None else F.lit(width),
        )
        .select(
            *files.columns,
            "num_columns",
            "block",
            F.posexplode(records).alias("record_no", "raw_text"),
        )
        .filter(~is_header | (F.col("block") == 0))
        .withColumn("fields", split_fields(F.col("raw_text"), dialect))
        .withColumn("kind", kind)
        .withColumn("raw_text", F.when(is_kind("malformed"), F.col("raw_text")))
    )


def is_kind(kind: str) -> Column:
    """Return a predicate that matches `read_records` rows of the given `kind`: 'header', 'record' or 'malformed'."""
    return F.col("kind") == kind


def malformed_records(records: DataFrame) -> DataFrame:
    """Return the raw text of each malformed record, with its archive, file and position in the file."""
    return records.filter(is_kind("malformed")).select(
        *FILE_KEY, "member", *RECORD_ORDER, "raw_text"
    )


def tally_records(records: DataFrame) -> DataFrame:
    """Aggregate each file's well-formed records into one row of counts, keeping one row per malformed record."""
    position_cols = (
        F.when(is_kind("malformed"), F.col(name)).alias(name) for name in RECORD_ORDER
    )
    empty_fields = F.size("fields") - F.size(F.array_remove("fields", ""))
    return records.groupBy(
        *FILE_KEY, "member", "num_columns", "kind", *position_cols, "raw_text"
    ).agg(F.count("*").alias("records"), F.sum(empty_fields).alias("empty_fields"))


def count_records(record_counts: DataFrame) -> DataFrame:
    """Sum `tally_records` output per file: well-formed records, their empty fields, and malformed records."""

    def sum_for_kind(kind: str, column: str) -> Column:
        return F.sum(F.when(is_kind(kind), F.col(column)).otherwise(0))

    return record_counts.groupBy(*FILE_KEY, "member", "num_columns").agg(
        sum_for_kind("record", "records").alias("num_records"),
        sum_for_kind("malformed", "records").alias("num_malformed"),
        sum_for_kind("record", "empty_fields").alias("num_null_fields"),
    )
