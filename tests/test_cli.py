"""The command line runs a query into a folder, loads a store and refreshes a mart."""

from __future__ import annotations

import os

from martkit.__main__ import main
from martkit.plans import mart
from martkit.session import local_path, shared_folder
from tests.helpers import rows


def test_query_to_a_folder(spark, sf_small):
    out = shared_folder(spark, "cli")
    assert main(["query", "orders_by_day_of_month", "--source", sf_small, "--out", out]) == 0
    back = spark.read.parquet(out)
    assert rows(back.collect()) == rows(mart.orders_by_day_of_month(spark, sf_small).collect())


def test_load_and_refresh(spark, sf_small):
    ops = f"ops_cli_{abs(hash(sf_small)) % 10000}"
    assert main(["load", "--source", sf_small, "--database", ops,
                 "--location", shared_folder(spark, "ops")]) == 0
    profiles = shared_folder(spark, "profiles")
    assert main(["refresh", "--database", ops, "--mart", f"{ops}_mart",
                 "--mart-location", shared_folder(spark, "mart"), "--profiles", profiles]) == 0
    assert spark.catalog.tableExists("verification_trade", f"{ops}_mart")
    snapshots = os.listdir(local_path(profiles))
    assert any(name.startswith("trade_") and name.endswith("_profile.json") for name in snapshots)


def test_database_refresh_arguments(spark, monkeypatch):
    seen = {}

    def fake(session, store, target, tables, profiles):
        seen.update(store=store, target=target, tables=tables)
        return session.range(1)

    monkeypatch.setattr("martkit.plans.jobs.refresh_from_database", fake)
    assert main(["refresh-database", "trade", "customer", "--url", "jdbc:x:db", "--option", "user=a=b",
                 "--range", "trade=order_id:32", "--mart", "m", "--connector", "some.source"]) == 0
    assert seen["tables"] == ["trade", "customer"]
    assert seen["store"].options == {"user": "a=b"} and seen["store"].ranges == {"trade": ("order_id", 32)}
    assert seen["target"].format == "some.source" and seen["target"].qualified("trade") == "m.trade"
