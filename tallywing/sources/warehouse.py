"""Named Parquet tables with atomic commits.

Overwriting a directory in place loses the old table if the write fails, and Spark rejects it when the table is
also the input. Every write therefore goes to a new directory, then commits a small manifest listing the table's
directories. Readers see either the old version or the new one, never a mix, and nothing is ever deleted.
"""

import re
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywing.functions.names import quoted
from tallywing.sources.catalog import CatalogDatabase
from tallywing.sources.files import Journal, qualify_path, list_visible_names
from tallywing.sources.scratch import new_scratch_path

# Number of appended directories in the same size tier that are compacted into one.
_FAN_IN = 8


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its data directories (`folders`, appended ones last), append count and metadata (`notes`)."""

    schema: dict
    folders: list[str] = field(default_factory=list)
    appends: int = 0
    notes: dict = field(default_factory=dict)


class Warehouse:
    """Versioned tables under a root directory. Each table supports a single writer at a time.

    If `database` is set, each table is also registered in the session catalog as `database.table`.
    Extra keyword arguments to a write (`notes`) are committed atomically with the data as metadata.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.database = database
        self._catalog = (
            CatalogDatabase(spark, database, f"{self.root}/_catalog")
            if database
            else None
        )

    @classmethod
    def scratch(
        cls, spark: SparkSession, label: str, in_catalog: bool = False
    ) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory."""
        root = new_scratch_path(spark, label)
        return cls(
            spark,
            root,
            re.sub(r"\W", "_", root.rpartition("/")[2]) if in_catalog else None,
        )

    @property
    def catalog(self) -> CatalogDatabase:
        """The catalog database that exposes these tables to SQL queries."""
        if self._catalog is None:
            raise ValueError(
                f"The warehouse at {self.root} was opened without a database."
            )
        return self._catalog

    def journal(self, name: str) -> Journal:
        """Open a progress journal persisted in the warehouse."""
        return Journal(f"{self.root}/_progress/{name}")

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the stream `name`."""
        return f"{self.root}/_checkpoints/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self._versions(name).latest() is not None

    def version(self, name: str) -> TableVersion:
        """Return the table's current version."""
        entry = self._versions(name).latest()
        if entry is None:
            raise LookupError(f"There is no table {name} in {self.root}.")
        return TableVersion(**entry)

    def notes(self, name: str) -> dict:
        """Return the latest commit's metadata, or an empty dict if the table does not exist."""
        return (self._versions(name).latest() or {}).get("notes", {})

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Later writes don't affect the result."""
        version = self.version(name)
        return self._read(name, version, version.folders)

    def replace(self, name: str, df: DataFrame, **notes) -> None:
        """Create the table or overwrite its schema and data. `df` may read from the table itself."""
        observation = Observation()
        folder = self._write(
            name, df.observe(observation, F.count("*").alias("num_rows"))
        )
        self._switch(
            name,
            TableVersion(
                df.schema.jsonValue(), [folder], notes={**notes, **observation.get}
            ),
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        **notes,
    ) -> None:
        """Append `df` as a new directory and add its row count to the `num_rows` metadata.

        Appended directories undergo tiered compaction, which applies `fold` if given. Both the directory count
        and the write amplification therefore grow only logarithmically with the number of appends.
        """
        if not self.exists(name):
            return self.replace(name, df, **notes)
        current = self._matching_version(name, df)
        compaction_levels = 0
        while (current.appends + 1) % _FAN_IN ** (compaction_levels + 1) == 0:
            compaction_levels += 1
        num_retained = len(current.folders) - compaction_levels * (_FAN_IN - 1)
        observation = Observation()
        df = df.observe(observation, F.count("*").alias("num_rows"))
        if compaction_levels:
            df = df.union(self._read(name, current, current.folders[num_retained:]))
            df = fold(df) if fold else df
        folders = [*current.folders[:num_retained], self._write(name, df)]
        notes["num_rows"] = (
            current.notes.get("num_rows", 0) + observation.get["num_rows"]
        )
        self._switch(
            name, TableVersion(current.schema, folders, current.appends + 1, notes)
        )

    def replace_divided(
        self, name: str, df: DataFrame, partition_expr: Column, **notes
    ) -> None:
        """Like `replace`, but partition by `partition_expr`, which must evaluate to an integer or null."""
        parent = uuid.uuid4().hex
        location = f"{self._folder(name)}/{parent}"
        df.withColumn("division", partition_expr).write.partitionBy("division").parquet(
            location
        )
        folders = [f"{parent}/{child}" for child in list_visible_names(location)] or [
            self._write(name, df.limit(0))
        ]
        self._switch(name, TableVersion(df.schema.jsonValue(), folders, notes=notes))

    def replace_division(
        self, name: str, df: DataFrame, partition_value: int, **notes
    ) -> None:
        """Overwrite one partition, even if `df` is empty, leaving the other partitions' files untouched."""
        current = self._matching_version(name, df)
        suffix = f"/division={partition_value}"
        folders = [folder for folder in current.folders if not folder.endswith(suffix)]
        self._switch(
            name,
            TableVersion(
                current.schema, [*folders, self._write(name, df, suffix)], notes=notes
            ),
        )

    def unused_folders(self, name: str) -> list[str]:
        """List the table's unreferenced directories. They are safe to delete once no reader or writer is running."""
        referenced = {folder.partition("/")[0] for folder in self.version(name).folders}
        return [
            f"{self._folder(name)}/{folder}"
            for folder in list_visible_names(self._folder(name))
            if folder not in referenced
        ]

    def publish(self, name: str) -> None:
        """Point the catalog at the table's current files. Called automatically after each write."""
        version = self.version(name)
        folder = self._folder(name)
        if len(version.folders) == 1:
            self.catalog.point_table(
                name,
                f"{folder}/{version.folders[0]}",
                StructType.fromJson(version.schema),
            )
        else:
            path_glob = quoted(f"{folder}/{{{','.join(version.folders)}}}")
            self.catalog.define_view(name, f"SELECT * FROM parquet.{path_glob}")

    def _folder(self, name: str) -> str:
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(
                f"A table name starts with a letter and holds letters, digits and '_': {name!r}"
            )
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> Journal:
        return Journal(f"{self._folder(name)}/_versions")

    def _matching_version(self, name: str, df: DataFrame) -> TableVersion:
        current = self.version(name)
        stored_schema = StructType.fromJson(current.schema).simpleString()
        if df.schema.simpleString() != stored_schema:
            raise ValueError(
                f"Table {name} holds {stored_schema}, not {df.schema.simpleString()}."
            )
        return current

    def _read(self, name: str, version: TableVersion, folders: list[str]) -> DataFrame:
        paths = (f"{self._folder(name)}/{folder}" for folder in folders)
        return self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *paths
        )

    def _write(self, name: str, df: DataFrame, suffix: str = "") -> str:
        folder = uuid.uuid4().hex + suffix
        df.write.parquet(f"{self._folder(name)}/{folder}")
        return folder

    def _switch(self, name: str, version: TableVersion) -> None:
        self._versions(name).add(asdict(version))
        if self.database:
            self.publish(name)
