"""Register external Parquet tables and views in the Spark catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywing.functions.names import quoted
from tallywing.sources.files import qualify_path


class CatalogDatabase:
    """A database in the session catalog. Its tables are external, so catalog changes never modify data files."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self._database = quoted(database)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {location!r}"
        )

    def full_name(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{self._database}.{quoted(name)}"

    def read(self, name: str) -> DataFrame:
        """Read a table or view through the catalog."""
        return self.spark.table(self.full_name(name))

    def point_table(self, name: str, path: str, schema: StructType) -> None:
        """Create or update the external table `name` to point to the Parquet files at `path`.

        The update is atomic if the schema is unchanged. The Spark catalog can only change column types by dropping
        and recreating the table, which leaves it briefly unavailable.
        """
        table = self.full_name(name)
        location = qualify_path(self.spark, path)
        if (
            self._kind(name) == "EXTERNAL"
            and self.read(name).schema.simpleString() == schema.simpleString()
        ):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location!r}")
            return
        self._forget(name, "EXTERNAL", "VIEW")
        columns_ddl = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        self.spark.sql(
            f"CREATE TABLE {table} ({columns_ddl}) USING parquet LOCATION {location!r}"
        )

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view with schema evolution, so it picks up column type changes in its sources."""
        self._forget(name, "EXTERNAL")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.full_name(name)} WITH SCHEMA EVOLUTION AS {query}"
        )

    def _kind(self, name: str) -> str | None:
        catalog = self.spark.catalog
        table = self.full_name(name)
        return catalog.getTable(table).tableType if catalog.tableExists(table) else None

    def _forget(self, name: str, *table_types: str) -> None:
        """Drop `name` if its type is in `table_types`. Never pass 'MANAGED', as that would delete the data files."""
        if (table_type := self._kind(name)) in table_types:
            self.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {self.full_name(name)}"
            )
