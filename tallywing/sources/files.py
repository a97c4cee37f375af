"""File utilities for shared storage that work the same on the driver and on executors."""

import hashlib
import json
import os
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import SparkSession

CHUNK_SIZE = 1 << 20

_JOURNAL_ENTRY_FORMAT = "{:012d}.json"
_SCHEME_PATTERN = re.compile(r"([a-z][a-z0-9+.-]*):/")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` against Spark's default file system, so that tasks resolve it to the same location."""
    if _SCHEME_PATTERN.match(path):
        return path.rstrip("/")
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return os.path.abspath(path)
    return f"{default_fs.rstrip('/')}/{path.strip('/')}"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme = _SCHEME_PATTERN.match(uri)
    if scheme is None or scheme[1] == "file":
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def open_file(uri: str) -> BinaryIO:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def make_folder(uri: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path)


def list_visible_names(folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding the marker and temporary files that Spark also ignores."""
    filesystem, path = _resolve_filesystem(folder)
    names = (
        entry.base_name
        for entry in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


class PendingFiles:
    """Files staged under hidden temporary names in `folder` until published; see `writing_files`."""

    def __init__(self, folder: str):
        self._uri = folder
        self._system, self._folder = _resolve_filesystem(folder)
        self._names: dict[str, str] = {}

    def create(self, name: str) -> BinaryIO:
        """Open a new staged file that will be published as `name`."""
        return self._open(uuid.uuid4().hex, name)

    def copy(self, source: BinaryIO, prefix: str, suffix: str) -> dict:
        """Copy a stream to a staged file, and return its final `path`, `num_bytes` and `sha256`.

        The name has a truncated checksum between `prefix` and `suffix`, so different content gets a different name.
        """
        temp_id = uuid.uuid4().hex
        digest = hashlib.sha256()
        num_bytes = 0
        with self._open(temp_id, prefix + suffix) as target:
            while chunk := source.read(CHUNK_SIZE):
                digest.update(chunk)
                num_bytes += target.write(chunk)
        name = self._names[temp_id] = prefix + digest.hexdigest()[:16] + suffix
        return {
            "path": f"{self._uri}/{name}",
            "num_bytes": num_bytes,
            "sha256": digest.hexdigest(),
        }

    def publish(self) -> None:
        """Move each staged file to its final path, unless that path already exists from an earlier attempt."""
        for temp_id, name in list(self._names.items()):
            target = f"{self._folder}/{name}"
            if self._system.get_file_info(target).type == fs.FileType.NotFound:
                self._system.move(self._hidden(temp_id), target)
                del self._names[temp_id]

    def discard(self) -> None:
        """Delete the files that this instance staged but did not publish."""
        for temp_id in self._names:
            self._system.delete_file(self._hidden(temp_id))

    def _hidden(self, temp_id: str) -> str:
        return f"{self._folder}/.{temp_id}.part"

    def _open(self, temp_id: str, name: str) -> BinaryIO:
        self._system.create_dir(self._folder)
        stream = self._system.open_output_stream(
            self._hidden(temp_id), compression=None
        )
        self._names[temp_id] = name
        return stream


@contextmanager
def writing_files(folder: str) -> Iterator[PendingFiles]:
    """Stage files and publish each atomically if the `with` block succeeds. Existing files are never overwritten."""
    pending = PendingFiles(folder)
    try:
        yield pending
        pending.publish()
    finally:
        pending.discard()


class Journal:
    """A durable, single-writer progress log of numbered JSON files. The latest entry holds the current state."""

    def __init__(self, folder: str):
        self.folder = folder

    def latest(self) -> dict | None:
        """Return the latest entry, or None if the journal is empty."""
        count = self._count()
        return json.loads(self._read(count)) if count else None

    def add(self, entry: dict) -> None:
        """Atomically append `entry` to the journal."""
        seq_no = self._count() + 1
        content = json.dumps(entry).encode()
        with writing_files(self.folder) as pending, pending.create(
            _JOURNAL_ENTRY_FORMAT.format(seq_no)
        ) as stream:
            stream.write(content)
        if self._read(seq_no) != content:
            raise RuntimeError(
                f"Another writer added to {self.folder} at the same moment."
            )

    def _count(self) -> int:
        """Find the latest sequence number by binary search; listing the folder would slow down as the journal grows."""
        filesystem, path = _resolve_filesystem(self.folder)

        def is_unused(n: int) -> bool:
            return (
                filesystem.get_file_info(
                    f"{path}/{_JOURNAL_ENTRY_FORMAT.format(n)}"
                ).type
                == fs.FileType.NotFound
            )

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unused
        )

    def _read(self, seq_no: int) -> bytes:
        with open_file(
            f"{self.folder}/{_JOURNAL_ENTRY_FORMAT.format(seq_no)}"
        ) as stream:
            return stream.read()
