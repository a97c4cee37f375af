"""Download zip archives and extract them to shared storage inside Spark tasks."""

import http.client
import io
import lzma
import re
import struct
import time
import urllib.error
import urllib.request
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.sources.files import (
    CHUNK_SIZE,
    make_folder,
    open_file,
    qualify_path,
    writing_files,
)
from tallywing.sources.tasks import flat_map_rows, spread

_FETCH_SCHEMA = (
    "status string, reason string, path string, num_bytes bigint, sha256 string"
)
_EXTRACT_SCHEMA = (
    "status string, reason string, elapsed_time double, position int, member string, is_dir boolean, "
    "num_bytes bigint, sha256 string, path string"
)
# Raised by corrupt or encrypted archives and unsupported compression. Storage errors are left to Spark's task retries.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    RuntimeError,
    ValueError,
    OverflowError,
)


def _download(address: str, folder: str, archive_id: int, timeout: float) -> dict:
    is_http = address.startswith(("http://", "https://"))
    source = (
        urllib.request.urlopen(address, timeout=timeout)
        if is_http
        else open_file(address)
    )
    with source, writing_files(folder) as pending:
        file_metadata = pending.copy(source, f"{archive_id:d}-", ".zip")
        if is_http and source.length:
            raise ConnectionError(f"The connection closed {source.length} bytes early.")
    return file_metadata


def _fetch(
    folder: str, attempts: int, timeout: float, archive_id: int, address: str | None
) -> list[dict]:
    reason = "There is no address."
    for attempt in range(attempts if address else 0):
        time.sleep(2**attempt - 1)
        try:
            return [
                {"status": "fetched", **_download(address, folder, archive_id, timeout)}
            ]
        except (OSError, ValueError, http.client.HTTPException) as error:
            reason = repr(error)
            is_permanent_http_error = isinstance(
                error, urllib.error.HTTPError
            ) and error.code in (403, 404, 410)
            if is_permanent_http_error or isinstance(
                error, (FileNotFoundError, ValueError)
            ):
                break
    return [{"status": "missing", "reason": reason}]


def fetch_archives(
    manifest: DataFrame, landing_folder: str, attempts: int = 3, timeout: float = 60
) -> DataFrame:
    """Atomically download each `archive_id` from its `address` (HTTP URL or file path) to `landing_folder`.

    Adds `status` ('fetched' or 'missing'), `reason`, `path`, `num_bytes` and `sha256`. A failed download does not
    affect the others. Downloads run every time the result is evaluated, so materialize it before reuse.
    """
    spark = manifest.sparkSession
    fetch = partial(_fetch, qualify_path(spark, landing_folder), attempts, timeout)
    repartitioned = manifest.repartition(
        spark.sparkContext.defaultParallelism, "archive_id"
    )
    return flat_map_rows(repartitioned, fetch, ["archive_id", "address"], _FETCH_SCHEMA)


def list_archives(spark: SparkSession, *folders: str) -> DataFrame:
    """Recursively list the zip files in `folders` without reading them; `archive_id` is a hash of the `path`."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.[zZ][iI][pP]", recursiveFileLookup=True
    )
    return reader.load(list(folders)).select(
        F.xxhash64("path").alias("archive_id"), "path"
    )


def _verify_member(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> None:
    with archive.open(info) as source:
        while source.read(CHUNK_SIZE):
            pass


def _unpack(archive: zipfile.ZipFile, folder: str) -> list[dict]:
    members = archive.infolist()
    if unsafe_names := [
        info.filename
        for info in members
        if re.search(r"^/|(^|/)\.\.(/|\Z)", info.filename)
    ]:
        for info in members:
            _verify_member(archive, info)
        return [
            {
                "status": "unsafe",
                "reason": f"The entry {unsafe_names[0]!r} would leave the target folder.",
            }
        ]

    entries = []
    with writing_files(folder) as pending:
        for position, info in enumerate(members, start=1):
            # Output names are flattened and sanitized so they cannot collide or be interpreted as glob patterns.
            sanitized_name = re.sub(
                r"[^A-Za-z0-9._-]+", "_", info.filename.rstrip("/")
            )[-100:]
            if is_dir := info.filename.endswith("/"):
                _verify_member(archive, info)
                file_metadata = {
                    "path": f"{folder}/{position}-{sanitized_name}",
                    "num_bytes": 0,
                }
            else:
                with archive.open(info) as source:
                    file_metadata = pending.copy(
                        source, f"{position}-", f"-{sanitized_name}"
                    )
            entries.append(
                {
                    "position": position,
                    "member": info.filename,
                    "is_dir": is_dir,
                    **file_metadata,
                }
            )
    for entry in entries:
        if entry["is_dir"]:
            make_folder(entry["path"])
    return [{"status": "sound", **entry} for entry in entries or [{}]]


def _extract(
    raw_folder: str, archive_id: int, source: bytes | str | None
) -> Iterator[dict]:
    start_time = time.monotonic()
    with (
        open_file(source) if isinstance(source, str) else io.BytesIO(source or b"")
    ) as stream:
        try:
            with zipfile.ZipFile(stream) as archive:
                entries = _unpack(archive, f"{raw_folder}/{archive_id:d}")
        except (*_CORRUPT_ARCHIVE_ERRORS, OSError) as error:
            # Invalid bzip2 data is the only corruption that is reported as an OSError.
            if (
                not isinstance(error, _CORRUPT_ARCHIVE_ERRORS)
                and str(error) != "Invalid data stream"
            ):
                raise
            entries = [
                {
                    "status": "unreadable",
                    "reason": repr(error) if source else "There is no content.",
                }
            ]
    elapsed = time.monotonic() - start_time
    return (entry | {"elapsed_time": elapsed} for entry in entries)


def extract_archives(archives: DataFrame, raw_folder: str) -> DataFrame:
    """Extract archives, given by `archive_id` and either `content` or `path`, into `raw_folder/<archive_id>`.

    The status is 'unreadable' if any part of the archive is missing or corrupt, otherwise 'unsafe' if an entry name
    would escape the target folder (path traversal), otherwise 'sound'. Only 'sound' archives produce files.
    Returns one row per entry of a 'sound' archive, and one row with a null `position` per rejected or empty archive.
    Other input columns pass through. Extraction runs on every evaluation, so materialize the result before reuse.
    """
    source = "content" if "content" in archives.columns else "path"
    extract = partial(_extract, qualify_path(archives.sparkSession, raw_folder))
    return flat_map_rows(
        spread(archives, "archive_id"),
        extract,
        ["archive_id", source],
        _EXTRACT_SCHEMA,
        drop=[source],
    )


def extracted_entries(entries: DataFrame) -> DataFrame:
    """Filter extraction results to the rows that represent a file or directory."""
    return entries.filter(F.col("position").isNotNull())


def rejected_archives(entries: DataFrame) -> DataFrame:
    """Return the archives rejected during extraction, with their status and reason."""
    return entries.filter(F.col("status") != "sound").select(
        "archive_id", "status", "reason"
    )


def is_csv_file() -> Column:
    """Return a predicate that matches extracted entries with a `.csv` extension."""
    return F.col("member").rlike(r"(?i)\.csv\z")


def select_csv_files(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the extracted CSV files, with the columns that the CSV reader expects."""
    return entries.filter(is_csv_file()).select(
        "archive_id", "position", "member", *extra_cols, "path", "num_bytes"
    )


def summarize_archives(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per archive with its status, entry count, pipe-delimited entry names and elapsed seconds."""
    is_valid = F.col("status") == "sound"
    names = F.array_join(
        F.sort_array(F.collect_list(F.struct("position", "member")))["member"], "|"
    )
    return entries.groupBy("archive_id", *extra_cols, "status").agg(
        F.when(is_valid, F.count("position")).alias("num_files"),
        F.when(is_valid, names).alias("names"),
        F.max("elapsed_time").alias("elapsed_time"),
    )
