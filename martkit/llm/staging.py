"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martkit.session import shared_folder


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder below the shared checkpoint folder and read it back.

    This cuts the lineage: whatever reads the result scans files that every executor can reach, so
    a lost executor repeats a scan and not the steps before it. Unlike ``checkpoint()``, the rows
    are computed once, and later reads only load the columns they need.
    """
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
