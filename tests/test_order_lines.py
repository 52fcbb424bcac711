"""Line numbers of uploaded order files that several tasks read."""

from __future__ import annotations

import os

import pytest

from martkit.plans import jobs
from martkit.plans.operational import new_catalog_store
from martkit.session import local_path, shared_folder
from tests.helpers import rows

HEADER = "주문id,고객id,주식,거래종류,주문량,주문일시"


@pytest.fixture
def small_blocks(spark):
    """Blocks of a few hundred bytes, so that short files are split as large ones are."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write_files(spark, files: dict[str, list[str]], ending: str = "\n") -> str:
    folder = shared_folder(spark, "inbox")
    os.makedirs(local_path(folder))
    for name, lines in files.items():
        with open(f"{local_path(folder)}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(ending.join(lines))
    return folder


def test_the_later_line_of_an_order_is_merged(spark, small_blocks):
    store = new_catalog_store(spark, "ops")
    store.write(spark.createDataFrame([(1, 7, 1001, "매수", 5, None), (900, 7, 1001, "매도", 5, None)],
                                      "order_id long, customer_id long, stock_id int, trade_type string, quantity int, "
                                      "order_datetime timestamp_ntz"), "trade")
    # Made-up corrections: each of 100 orders comes five times, the last time with quantity 5.
    lines = [f"{i},7,1001,매수,{again},2024-12-23 09:00" for again in range(1, 6) for i in range(1, 101)]
    folder = write_files(spark, {"trade_1.csv": [HEADER, *lines]})
    merged = jobs.merge_order_files_into(spark, folder, store)
    assert merged.where("quantity = 5").count() == merged.count() == 101
