"""Profiles of Parquet tables that read each data file once.

The column states of every data file are kept in a folder. A later run lists the table's files, reads those that are
new or changed, and merges the stored states of all files that the table has now. A state takes a few kilobytes a
column and file.
"""

from __future__ import annotations

import uuid
import zlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.column_states import STATE_FIELDS, column_states, merged_profile
from martkit.operators.profile import PROFILE_COLUMNS
from martkit.session import shared_folder
from martkit.tables import SOURCE_TABLES, table_path

# What tells one version of a data file from another.
FILE = {"file": "file_path", "changed": "file_modification_time", "bytes": "file_size"}
STATE_SCHEMA = ("file string, changed timestamp, bytes long, `column` string, position int, kind string, rows long, n long, "
                "integral long, fractional long, boolean long, numbers long, mean double, deviation double, min double, "
                "max double, sketch binary, columns long, run string")


def _of_file(field: str):
    return F.col(f"_metadata.{FILE[field]}").alias(field)


def _stored(spark: SparkSession, states: str) -> DataFrame:
    """The states below ``states``; none where nothing was stored yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(states)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(states)


def profile_files(spark: SparkSession, table: str, states: str) -> DataFrame:
    """The profile of the Parquet table in the folder or file ``table``, as ``profile`` gives it.

    ``states`` is the table's own folder of stored states. Files of the same path, time of change and size count as
    unchanged; if the table's columns change, all files are read again. Runs may overlap or stop halfway: a file profiled
    twice counts once. States of files that are gone stay in the folder but no longer count. The driver holds the names of
    changed files, as it does for any scan of them.
    """
    data = spark.read.parquet(table)
    columns = zlib.crc32(data.schema.json().encode())
    # Lists the files without opening them.
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table)
             .select("path", *[_of_file(f) for f in FILE]))
    known = _stored(spark, states).where(F.col("columns") == columns)
    new = [r["path"] for r in files.join(known.select(*FILE).distinct(), list(FILE), "left_anti").select("path").collect()]
    if new:
        whole = not known.take(1)
        # Named files keep the columns that their folders stand for.
        read = data if whole else spark.read.schema(data.schema).option("basePath", table).parquet(*new)
        tagged = read.select(*[F.col("`" + c.replace("`", "``") + "`").alias(c) for c in data.columns],
                             *[_of_file(f).alias(f"_data_{f}") for f in FILE])
        found = column_states(tagged, [f"_data_{f}" for f in FILE], columns=data.columns)
        (found.withColumnsRenamed({f"_data_{f}": f for f in FILE})
         .withColumns({"columns": F.lit(columns).cast("long"), "run": F.lit(uuid.uuid4().hex)})
         .write.mode("append").parquet(states))
        known = _stored(spark, states).where(F.col("columns") == columns)
    current = (known.join(files.select(*FILE), list(FILE), "left_semi")
               .groupBy(*FILE).agg(F.min("run").alias("run")))
    # States of no rows name every column, also those of an empty table.
    none = column_states(spark.createDataFrame([], data.schema), [])
    counted = known.join(current, [*FILE, "run"], "left_semi").select(*STATE_FIELDS).union(none)
    return merged_profile(counted, []).orderBy("position").select(*PROFILE_COLUMNS)


def source_profiles_into(spark: SparkSession, sf_dir: str, states: str) -> DataFrame:
    """Profiles of every source table, reading only files that ``states`` (a folder a table) does not know."""
    profiles = [profile_files(spark, table_path(sf_dir, t), f"{states}/{t}").select(F.lit(t).alias("table_name"), "*")
                for t in SOURCE_TABLES]
    return reduce(DataFrame.unionByName, profiles)


def source_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profiles of every source table, with column states stored anew in the shared folder."""
    return source_profiles_into(spark, sf_dir, shared_folder(spark, "column-states"))
