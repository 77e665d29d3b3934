"""Read and write tables by name within a Spark catalog schema."""

import re

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.expressions import literal
from duecast.sources.store import MissingTableError, TableStore


class CatalogSchema:
    """A catalog schema with atomic table overwrites.

    Data is written to a new ``TableStore`` version before the catalog table's location is updated,
    so queries see either the old data or the new data. Files from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, name: str):
        if not re.fullmatch(r"\w+(\.\w+)?", name):
            raise ValueError(f"{name!r} is not the name of a schema")
        self.spark = spark
        self.name = name

    def create(self, location: str | None = None) -> None:
        """Create the schema if it does not exist, by default in the session's warehouse directory."""
        location_clause = f"LOCATION {literal(location)}" if location else ""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.name} {location_clause}")

    def has(self, table: str) -> bool:
        """Return whether the table exists in this schema."""
        return self.spark.catalog.tableExists(f"{self.name}.{table}")

    def read(self, table: str) -> DataFrame:
        """Read the current version of a table."""
        if not self.has(table):
            raise MissingTableError(
                f"there is no table {table!r} in the schema {self.name}"
            )
        return self.spark.table(f"{self.name}.{table}")

    def replace(self, table: str, df: DataFrame) -> None:
        """Create or overwrite a table with ``df``."""
        self.create()
        catalog = self.spark.catalog
        qualified_name = f"{self.name}.{table}"
        schema_changed = self.has(table) and self.read(table).dtypes != df.dtypes
        if schema_changed and catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} has other columns, and dropping it would remove its files"
            )

        store = TableStore(
            self.spark, f"{catalog.getDatabase(self.name).locationUri}/versions"
        )
        store.replace(table, df, verify=True)
        if schema_changed:
            self.spark.sql(f"DROP TABLE {qualified_name}")
        location_clause = f"LOCATION {literal(store.location(table))}"
        if self.has(table):
            self.spark.sql(f"ALTER TABLE {qualified_name} SET {location_clause}")
        else:
            self.spark.sql(
                f"CREATE TABLE {qualified_name} USING parquet {location_clause}"
            )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a log table, creating it if needed."""
        self.create()
        df.write.saveAsTable(f"{self.name}.{table}", format="parquet", mode="append")
