"""Tables in a Spark catalog database: the mart, or an operational store kept as Parquet.

Tables are addressed by qualified name ``database.table``; names compare case-insensitively, as the catalog does.

A table's name is a view of one of its versions. Overwriting a table writes a new version beside the
old one and then points the view to it in one catalog step. Readers see the old or the new table at any
moment, a failed write leaves the old one, and a DataFrame opened before a write can still be read after it:
the version before the current one is only dropped by the next write.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NAME_PROPERTY = "martkit.table_name"
# The version a table shows, the one before it, and for tables written together the table's part of it.
VERSION_PROPERTY = "martkit.version"
BEFORE_PROPERTY = "martkit.version_before"
PART_PROPERTY = "martkit.part"
PART_COLUMN = "_part"
VERSION_MARK = "__version_"
# Ends the name of what several tables show parts of.
SHARED_MARK = "__parts"
# Catalog steps taken at once.
CATALOG_THREADS = 8
# Parts named one by one in a query, so that only their folders are read. More are joined: every name would lengthen the plan.
NAMED_PARTS = 500
# A table's own properties as a listing of the catalog spells them; only the part is free text.
LISTED_PROPERTIES = re.compile(
    rf"(?:^|, )(?:{re.escape(PART_PROPERTY)}=(?P<part>.*), )?{re.escape(NAME_PROPERTY)}=(?P<name>\w+), "
    rf"{re.escape(VERSION_PROPERTY)}=(?P<version>\w+)(?:, {re.escape(BEFORE_PROPERTY)}=(?P<before>\w+))?[,\]]", re.DOTALL)


def rebalanced(df: DataFrame, key: str) -> DataFrame:
    """Gather the rows of each ``key`` for writing; adaptive execution splits large keys and merges small ones."""
    return df.hint("rebalance", F.col(key))


def _text(value: str) -> str:
    """``value`` as an SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _own_properties(text: str) -> dict[str, str]:
    """The properties this library gave a table, read from the catalog's description of it."""
    found = LISTED_PROPERTIES.search(text)
    if found is None:
        return {}
    own = {PART_PROPERTY: found["part"] or "", NAME_PROPERTY: found["name"], VERSION_PROPERTY: found["version"]}
    return own | ({BEFORE_PROPERTY: found["before"]} if found["before"] else {})


def _of_parts(rows: DataFrame, values: list[str]) -> DataFrame:
    """The rows whose part is one of ``values``."""
    if len(values) <= NAMED_PARTS:
        return rows.where(F.col(PART_COLUMN).isin(values))
    wanted = rows.sparkSession.createDataFrame([(v,) for v in values], f"{PART_COLUMN} string")
    return rows.join(F.broadcast(wanted), PART_COLUMN, "left_semi")


@dataclass(frozen=True)
class CatalogStore:
    """A catalog database. ``location`` places its files (a shared folder on a cluster)."""

    database: str
    location: str | None = None
    format: str = "parquet"
    write_options: dict[str, str] = field(default_factory=dict)
    # Table -> (buckets, columns). Tables bucketed alike on their join key
    # join later without a shuffle on either side.
    buckets: dict[str, tuple[int, tuple[str, ...]]] = field(default_factory=dict)

    def ensure(self, spark: SparkSession) -> CatalogStore:
        """Create the database if it does not exist yet."""
        where = f" LOCATION '{self.location}'" if self.location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")
        return self

    def qualified(self, table: str) -> str:
        """``database.table``, quoted."""
        return f"`{self.database}`.`{table}`"

    def read(self, spark: SparkSession, table: str, schema: T.StructType | None = None,
             alias: str | None = None) -> DataFrame:
        """Read ``table`` by its qualified name, optionally cast to ``schema`` and aliased."""
        df = spark.table(self.qualified(table))
        if schema is not None:
            df = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        return df.alias(alias) if alias else df

    def write(self, df: DataFrame, table: str, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> None:
        """Replace ``table``, its schema included, or append to it.

        Appended rows are matched by column name; columns that only the table has become NULL.
        """
        spark = df.sparkSession
        self.ensure(spark)
        if mode == "append" and self.exists(spark, table):
            spark.sql(f"INSERT INTO {self.stored_as(spark, table)} BY NAME SELECT * FROM {{rows}}", rows=df)
            return
        version = self._new_version(table)
        writer = df.write.format(self.format).options(**self.write_options)
        spec = self.buckets.get(table) or self.buckets.get(table.lower())
        if spec is not None:
            count, columns = spec
            writer = writer.bucketBy(count, *columns).sortBy(*columns)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(version))
        before = self.properties(spark, table) if self.exists(spark, table) else None
        self._release(spark, [self._show(spark, table, version, df.columns, before)])

    @staticmethod
    def _new_version(table: str) -> str:
        return f"{table}{VERSION_MARK}{time.time_ns():x}_{uuid.uuid4().hex[:6]}"

    def _show(self, spark: SparkSession, table: str, version: str, columns: list[str],
              before: dict[str, str] | None, part: str | None = None) -> str | None:
        """Point ``table`` to ``version``, or to its rows of ``part``; returns the version that no reader needs any more.

        ``before`` holds the properties of the table so far, ``None`` if there is none.
        """
        shown = ", ".join("`" + c.replace("`", "``") + "`" for c in columns)
        query = f"SELECT {shown} FROM {self.qualified(version)}" + (f" WHERE {PART_COLUMN} = {_text(part)}" if part is not None else "")
        own = {NAME_PROPERTY: table, VERSION_PROPERTY: version, PART_PROPERTY: part or ""}
        unneeded = None
        if before is not None:
            if VERSION_PROPERTY in before:
                spark.sql(f"ALTER VIEW {self.qualified(table)} AS {query}")
                own[BEFORE_PROPERTY] = before[VERSION_PROPERTY]
                unneeded = before.get(BEFORE_PROPERTY)
            else:  # a plain table that something else made
                spark.sql(f"DROP TABLE {self.qualified(table)}")
        properties = ", ".join(f"{_text(k)} = {_text(v)}" for k, v in own.items())
        if BEFORE_PROPERTY in own:
            spark.sql(f"ALTER VIEW {self.qualified(table)} SET TBLPROPERTIES ({properties})")
        else:
            spark.sql(f"CREATE VIEW {self.qualified(table)} TBLPROPERTIES ({properties}) AS {query}")
        return unneeded

    def _release(self, spark: SparkSession, versions: Iterable[str | None]) -> None:
        """Drop ``versions``, except those that other tables, written together with these, show or showed last."""
        unneeded = {v for v in versions if v}
        if any(SHARED_MARK + VERSION_MARK in v for v in unneeded):
            for own in self._listed(spark).values():
                unneeded -= {own.get(VERSION_PROPERTY), own.get(BEFORE_PROPERTY)}
        for version in unneeded:
            spark.sql(f"DROP TABLE IF EXISTS {self.qualified(version)}")

    def stored_as(self, spark: SparkSession, table: str) -> str:
        """Qualified name of the version that ``table`` shows, for statements that add to it in place."""
        return self.qualified(self.properties(spark, table).get(VERSION_PROPERTY, table))

    def properties(self, spark: SparkSession, table: str) -> dict[str, str]:
        """The table's properties."""
        return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()}

    def _listed(self, spark: SparkSession) -> dict[str, dict[str, str]]:
        """This library's properties of every table, by the catalog's name for it; one listing, however many tables."""
        try:
            found = (spark.sql(f"SHOW TABLE EXTENDED IN `{self.database}` LIKE '*'").where("NOT isTemporary")
                     .select("tableName", F.substring_index("information", "\nTable Properties: [", -1)).collect())
        except AnalysisException:  # another write dropped an old version meanwhile
            names = [t.name for t in spark.catalog.listTables(self.database) if not t.isTemporary and VERSION_MARK not in t.name]
            return {name: self.properties(spark, name) for name in names}
        return {name: _own_properties(text) for name, text in found if VERSION_MARK not in name}

    def exists(self, spark: SparkSession, table: str) -> bool:
        """Whether ``table`` exists (names compare case-insensitively)."""
        return spark.catalog.tableExists(f"{self.qualified(table)}")

    def tables(self, spark: SparkSession) -> list[str]:
        """Names of the database's tables, spelled as they were written."""
        return [own.get(NAME_PROPERTY, name) for name, own in self._listed(spark).items()]

    def column_types(self, spark: SparkSession, tables: list[str]) -> dict[str, tuple[tuple[str, str], ...]]:
        """Names and types of the columns of each table; tables written together are alike and looked up once."""
        listed, found = self._listed(spark), {}

        def source(table: str) -> str:
            own = listed.get(table.lower(), {})
            return own[VERSION_PROPERTY] if own.get(PART_PROPERTY) else table

        for table in tables:
            if source(table) not in found:
                found[source(table)] = tuple(self.read(spark, table).dtypes)
        return {table: found[source(table)] for table in tables}

    def write_split(self, df: DataFrame, column: str, tables: dict[str, str], folder: str,
                    keep_column: bool = True) -> dict[str, int]:
        """Write ``df`` as one table per value of ``column`` in a single job.

        The rows form one version, named after ``folder`` and partitioned by the value, of which each table in ``tables``
        shows its part; a value without rows gives an empty table. With ``keep_column`` the column stays in the
        tables' rows. A value holding a large share of the rows is written by several tasks.
        Returns the rows written per value, counted from the written files' footers.
        """
        spark = df.sparkSession
        self.ensure(spark)
        data = df.withColumn(PART_COLUMN, F.col(column)) if keep_column else df.withColumnRenamed(column, PART_COLUMN)
        data = _of_parts(data, list(tables))
        version = self._new_version(folder + SHARED_MARK)
        (rebalanced(data, PART_COLUMN).write.format(self.format).options(**self.write_options)
         .partitionBy(PART_COLUMN).saveAsTable(self.qualified(version)))
        columns = [c for c in data.columns if c != PART_COLUMN]
        listed = self._listed(spark)
        # Pointing a table to its part is catalog work only; several run at once.
        with ThreadPoolExecutor(max_workers=CATALOG_THREADS) as pool:
            unneeded = list(pool.map(lambda item: self._show(spark, item[1], version, columns, listed.get(item[1].lower()), item[0]), tables.items()))
        self._release(spark, unneeded)
        counts = {r[0]: int(r[1]) for r in spark.table(self.qualified(version)).groupBy(PART_COLUMN).count().collect()}
        return {value: counts.get(value, 0) for value in tables}

    def read_tagged(self, spark: SparkSession, tables: list[str], column: str) -> DataFrame:
        """The rows of all ``tables``, alike in their columns, with the table's name in ``column``.

        Tables written together by ``write_split`` are read in one scan, however many there are; each
        other table is a scan of its own.
        """
        together: dict[str, dict[str, str]] = {}
        frames = []
        listed = self._listed(spark)
        for table in tables:
            own = listed.get(table.lower(), {})
            if own.get(PART_PROPERTY):
                together.setdefault(own[VERSION_PROPERTY], {})[own[PART_PROPERTY]] = table
            else:
                frames.append(self.read(spark, table).withColumn(column, F.lit(table)))
        for version, names in together.items():
            parts = _of_parts(spark.table(self.qualified(version)), list(names))
            if all(part == table for part, table in names.items()):
                frames.append(parts.withColumnRenamed(PART_COLUMN, column))
            else:
                named = spark.createDataFrame(list(names.items()), f"{PART_COLUMN} string, `{column}` string")
                frames.append(parts.join(F.broadcast(named), PART_COLUMN).drop(PART_COLUMN))
        return reduce(lambda a, b: a.unionByName(b), frames)
