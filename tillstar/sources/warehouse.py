"""External tables that serve dashboards: catalog tables, warehouse connectors and databases."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.jdbc import Database, append_jdbc, scan_jdbc

_FILE_FORMATS = {"avro", "csv", "json", "orc", "parquet", "text", "xml"}


@dataclass(frozen=True)
class CatalogTable:
    """A table in the session's catalog."""

    name: str
    format: str = "parquet"

    def write(self, rows: DataFrame, mode: str) -> None:
        rows.write.saveAsTable(self.name, format=self.format, mode=mode)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)


@dataclass(frozen=True)
class ConnectorTable:
    """A table accessed through a Spark data source, such as ``ConnectorTable("bigquery", "project.dataset.table")``."""

    format: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def write(self, rows: DataFrame, mode: str) -> None:
        if mode == "overwrite" and self.format.lower() in _FILE_FORMATS:
            raise ValueError(
                f"replacing plain {self.format} files would empty their folder first; use a store"
            )
        rows.write.save(self.name, format=self.format, mode=mode, **self.options)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(self.name, format=self.format, **self.options)


@dataclass(frozen=True)
class DatabaseTable:
    """A table in a relational database. Each write runs in one transaction and preserves the table definition."""

    database: Database
    name: str

    def write(self, rows: DataFrame, mode: str) -> None:
        append_jdbc(rows, self.database, self.name, replace=mode == "overwrite")

    def read(self, spark: SparkSession) -> DataFrame:
        return scan_jdbc(spark, self.database, f"SELECT * FROM {self.name}")


ExternalTable = CatalogTable | ConnectorTable | DatabaseTable


def replace_table(rows: DataFrame, target: ExternalTable) -> None:
    """Overwrite the target and block until done. Whether existing rows survive a failure depends on its format."""
    target.write(rows, "overwrite")


def append_table(rows: DataFrame, target: ExternalTable) -> None:
    """Append ``rows`` to the target, creating it if it does not exist."""
    target.write(rows, "append")
