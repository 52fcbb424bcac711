"""Replacing catalog tables by versions: whole tables at any moment, and failed writes that change nothing."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F

from martkit.plans.operational import new_catalog_store


def versions(spark, store):
    return [t.name for t in spark.catalog.listTables(store.database) if t.tableType != "VIEW"]


def test_readers_see_the_old_or_the_new_table(spark):
    store = new_catalog_store(spark, "ops")
    store.write(spark.range(10).withColumn("old", F.lit(1)), "trade")
    seen, stop = set(), threading.Event()

    def watch():
        while not stop.is_set():
            df = store.read(spark, "trade")
            seen.add((tuple(df.columns), df.count()))

    reader = threading.Thread(target=watch)
    reader.start()
    try:
        for n in (20, 30, 40):
            store.write(spark.range(n).withColumn(f"new{n}", F.lit(1)), "trade")
    finally:
        stop.set()
        reader.join()
    assert seen <= {(("id", "old"), 10)} | {(("id", f"new{n}"), n) for n in (20, 30, 40)}
    assert len(versions(spark, store)) == 2


def test_a_failed_write_leaves_the_old_table(spark):
    store = new_catalog_store(spark, "ops")
    store.write(spark.range(10), "trade")
    before = store.read(spark, "trade")
    with pytest.raises(Exception, match="made-up failure"):
        store.write(spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id")).alias("id")),
                    "trade")
    assert store.read(spark, "trade").count() == 10
    store.write(store.read(spark, "trade").where("id > 5"), "trade")  # a table can be read while it is replaced
    assert (store.read(spark, "trade").count(), before.count()) == (4, 10)


def test_tables_written_together_empty_out_and_keep_shared_versions(spark):
    store = new_catalog_store(spark, "ops")
    names = {"A": "stock_A", "it's": "stock_its", "007": "stock_007"}
    frame = spark.createDataFrame([(t, n) for t in names for n in range(3)], "ticker string, n int")
    store.write_split(frame, "ticker", names, "bars")
    assert store.write_split(frame.where("ticker != 'A'"), "ticker", names, "bars") == {"A": 0, "it's": 3, "007": 3}
    assert store.read(spark, "stock_A").count() == 0 and store.read(spark, "stock_A").columns == ["ticker", "n"]
    for _ in range(3):  # the other tables still show the second version
        store.write_split(frame.where("ticker = 'A'"), "ticker", {"A": "stock_A"}, "bars")
    assert {t: store.read(spark, n).count() for t, n in names.items()} == {"A": 3, "it's": 3, "007": 3}
    assert len(versions(spark, store)) == 4  # the two that the others show or showed, and the last two of A
    assert sorted(store.tables(spark)) == sorted(names.values())


def test_appended_rows_are_matched_by_name(spark):
    store = new_catalog_store(spark, "ops")
    store.write(spark.sql("SELECT 1 AS a, 'x' AS b"), "t", mode="append")
    store.write(spark.sql("SELECT 'y' AS b, 2 AS a"), "t", mode="append")
    store.write(spark.sql("SELECT 3 AS a"), "t", mode="append")
    assert sorted(map(tuple, store.read(spark, "t").collect())) == [(1, "x"), (2, "y"), (3, None)]
