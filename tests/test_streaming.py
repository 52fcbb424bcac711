"""Streaming jobs stopped and restarted part-way still land every row exactly once."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from martkit.operators.orders import orders_by_day
from martkit.plans import jobs
from martkit.plans.operational import new_catalog_store
from martkit.session import local_path, shared_folder
from martkit.streaming import daily_counts, ingest
from martkit.tables import ORDER_SCHEMA, UPLOAD_SCHEMA
from tests.helpers import rows


def _land(df, folder, rows_per_file):
    df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(folder)


def _run_some_batches(query, batches: int, timeout: float = 60.0):
    deadline = time.time() + timeout
    while time.time() < deadline:
        progress = query.lastProgress
        if progress is not None and progress["batchId"] >= batches - 1:
            break
        time.sleep(0.2)
    query.stop()


def test_ingest_survives_stop_and_restart(spark, sf_small):
    uploads = spark.read.parquet(f"{sf_small}/trade_upload.parquet")
    landing, ckpt = (shared_folder(spark, p) for p in ("landing", "ckpt"))
    store = new_catalog_store(spark, "ops")
    earlier = spark.read.parquet(f"{sf_small}/trades.parquet")
    store.write(earlier, "trade")
    names = sorted(r[0] for r in uploads.select("file_name").distinct().collect())
    middle = names[len(names) // 2]
    _land(uploads.where(F.col("file_name") < middle), landing, 50)
    # A first run stopped after two micro-batches of one file each.
    stream = ingest.upload_stream(spark, landing, max_bytes_per_trigger=1)
    query = ingest.start_ingest(stream, store, ckpt, available_now=False, processing_time="0 seconds")
    _run_some_batches(query, 2)
    # More files arrive; the restarted job resumes from its checkpoint.
    _land(uploads.where(F.col("file_name") >= middle), landing, 50)
    ingest.ingest_available(spark, landing, store, ckpt, max_bytes_per_trigger=20_000)
    ingest.ingest_available(spark, landing, store, ckpt)
    got = ingest.read_ingested(spark, store)
    expected = ingest.parsed_orders(uploads)
    assert got.count() == got.select("file_name", "line_no").distinct().count()
    assert rows(got.collect()) == rows(expected.collect())
    # The streamed rows stand in the store's own trade table, beside the orders it held before.
    orders = ORDER_SCHEMA.fieldNames()
    assert rows(store.read(spark, "trade").select(*orders).collect()) == rows(
        earlier.select(*orders).union(expected.select(*orders)).collect())


def test_a_repeated_batch_replaces_itself(spark):
    # One made-up upload row; the batch's commit is withheld, as when the job dies just before it.
    cells = ("1", "2", "3", "매수", "4", "2024-12-02 09:00", "in/trade_1.csv", 2)
    landing, ckpt = (shared_folder(spark, p) for p in ("landing", "ckpt"))
    store = new_catalog_store(spark, "ops")
    spark.createDataFrame([cells], UPLOAD_SCHEMA).write.parquet(landing)
    ingest.ingest_available(spark, landing, store, ckpt)
    for name in ("0", ".0.crc"):
        os.rename(f"{local_path(ckpt)}/commits/{name}", f"{local_path(ckpt)}/withheld{name}")
    ingest.ingest_available(spark, landing, store, ckpt)
    assert [tuple(r)[:3] for r in ingest.read_ingested(spark, store).collect()] == [(1, 2, 3)]


def test_daily_counts_survive_restart_and_count_late_rows(spark, sf_small):
    trades = spark.read.parquet(f"{sf_small}/trades.parquet")
    landing, result, ckpt = (shared_folder(spark, p) for p in ("landing", "daily", "ckpt"))
    cut = trades.agg(F.percentile_approx("order_id", 0.5)).first()[0]
    first = trades.where(F.col("order_id") < cut)
    second = trades.where((F.col("order_id") >= cut) | F.col("order_id").isNull())
    _land(first, landing, 500)
    query = daily_counts.start_daily_counts(
        daily_counts.order_stream(spark, landing, max_bytes_per_trigger=1), result, ckpt,
        available_now=False, processing_time="0 seconds")
    _run_some_batches(query, 2)
    _land(second, landing, 500)
    daily_counts.count_available(spark, landing, result, ckpt, max_bytes_per_trigger=20_000)
    got = daily_counts.read_daily_counts(spark, result).collect()
    assert rows(got) == rows(orders_by_day(trades).collect())


def test_stream_append_and_merge_follow_each_other_in_any_order(spark, sf_small):
    uploads = spark.read.parquet(f"{sf_small}/trade_upload.parquet")
    store, mart = new_catalog_store(spark, "ops"), new_catalog_store(spark, "mart")
    landing, ckpt = (shared_folder(spark, p) for p in ("landing", "ckpt"))
    first, second = uploads.where("line_no % 2 = 0"), uploads.where("line_no % 2 = 1")
    _land(first, landing, 1)
    ingest.ingest_available(spark, landing, store, ckpt)
    streamed = ingest.parsed_orders(first).count()
    appended = jobs.load_trade_upload_into(spark, second, store, mart).count()
    assert store.read(spark, "trade").count() == streamed + appended
    assert ingest.read_ingested(spark, store).count() == streamed
    merged = jobs.merge_upload_into(uploads, store)
    assert merged.columns == ORDER_SCHEMA.fieldNames()
    count = merged.count()
    _land(second, landing, 1)
    ingest.ingest_available(spark, landing, store, ckpt)
    assert store.read(spark, "trade").count() == count + ingest.parsed_orders(second).count()
