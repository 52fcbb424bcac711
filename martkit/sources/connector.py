"""A mart behind a Spark connector: tables saved and read by name through a data source."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martkit.sources.tables_apart import column_types_each, read_each, write_each


@dataclass(frozen=True)
class ConnectorStore:
    """Tables of the data source ``format``, whose option ``name_option`` names the table.

    ``options`` (address, credentials, ...) are always the caller's. ``database``, if given,
    qualifies every table name.
    """

    format: str
    options: dict[str, str] = field(default_factory=dict)
    name_option: str = "dbtable"
    database: str | None = None

    def qualified(self, table: str) -> str:
        """The name the connector is given for ``table``."""
        return f"{self.database}.{table}" if self.database else table

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read ``table`` through the connector."""
        return (spark.read.format(self.format).options(**self.options)
                .option(self.name_option, self.qualified(table)).load())

    def write(self, df: DataFrame, table: str, mode: str = "overwrite") -> int:
        """Replace (or append to) ``table``; returns the rows written."""
        counted = Observation()
        (df.observe(counted, F.count(F.lit(1)).alias("rows")).write.format(self.format).options(**self.options)
         .option(self.name_option, self.qualified(table)).mode(mode).save())
        return int(counted.get["rows"])

    def column_types(self, spark: SparkSession, tables: list[str]) -> dict[str, tuple[tuple[str, str], ...]]:
        """Names and types of the columns of each table."""
        return column_types_each(self, spark, tables)

    def read_tagged(self, spark: SparkSession, tables: list[str], column: str) -> DataFrame:
        """The rows of all ``tables`` with the table's name in ``column``."""
        return read_each(self, spark, tables, column)

    def write_split(self, df: DataFrame, column: str, tables: dict[str, str], folder: str = "",
                    keep_column: bool = True) -> dict[str, int]:
        """Write one table per value of ``column``; returns the rows written per value."""
        return write_each(self, df, column, tables, keep_column)
