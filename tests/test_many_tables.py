"""Stores with very many bar tables: they are copied, listed and profiled together, not one by one."""

from __future__ import annotations

import datetime

from martkit.plans import jobs
from martkit.plans.operational import new_catalog_store
from martkit.sources import catalog
from tests.helpers import rows

BARS = "Datetime timestamp, Close double, Volume int, ticker string"
AT = datetime.datetime(2024, 1, 2, 9, 30)


def made_up_bars(spark, tickers):
    return spark.createDataFrame([(AT, float(k), k, t) for k, t in enumerate(tickers) for _ in range(k + 1)], BARS)


def test_bar_tables_are_replicated_in_one_write(spark):
    source, mart = new_catalog_store(spark, "ops"), new_catalog_store(spark, "mart")
    bars = made_up_bars(spark, ["A", "B", "C"])
    jobs.load_frames({"stocks": bars.select("ticker")}, bars, source)
    copied = jobs.replicate_tables(spark, source, mart, "all")
    assert rows(copied.collect()) == [("stock_A", 1), ("stock_B", 2), ("stock_C", 3), ("stocks", 6)]
    names = ["stock_A", "stock_B", "stock_C"]
    assert len({mart.properties(spark, t)[catalog.VERSION_PROPERTY] for t in names}) == 1
    for name in names:
        assert mart.read(spark, name).columns == source.read(spark, name).columns
        assert rows(mart.read(spark, name).collect()) == rows(source.read(spark, name).collect())


def test_parts_are_found_in_the_listing_whatever_they_are_called(spark, monkeypatch):
    store = new_catalog_store(spark, "ops")
    # Made-up values that look like the listing's own marks.
    tables = {"a, b": "Stock_A", "c]'x=\n1": "stock_c", "d": "stock_d"}
    for named in (catalog.NAMED_PARTS, 1):
        monkeypatch.setattr(catalog, "NAMED_PARTS", named)
        counts = store.write_split(made_up_bars(spark, [*tables, "left out"]), "ticker", tables, folder="_bars")
        assert counts == {"a, b": 1, "c]'x=\n1": 2, "d": 3}
        assert sorted(store.tables(spark)) == ["Stock_A", "stock_c", "stock_d"]
        tagged = store.read_tagged(spark, ["Stock_A", "stock_c"], "table_name")
        assert rows(tagged.groupBy("table_name", "ticker").count().collect()) == [("Stock_A", "a, b", 1), ("stock_c", "c]'x=\n1", 2)]


def test_bar_snapshots_are_written_in_one_job_and_replaced(spark, tmp_path, monkeypatch):
    def one_by_one(*_):
        raise AssertionError("a job for a single bar table")
    monkeypatch.setattr(jobs, "write_json_snapshot", one_by_one)
    for last in (3, 5):
        bars = made_up_bars(spark, ["A", "b c+d", "한"]).where(f"Volume < {last}").limit(last)
        found = jobs._snapshots(spark, {}, bars, str(tmp_path), AT)
        assert found.select("table_name").distinct().count() == bars.select("ticker").distinct().count()
        expected = jobs.profile(bars.withColumn("_table", bars.ticker), columns=bars.columns, by=["_table"])
        assert rows(found.drop("table_name").collect()) == rows(expected.drop("_table").collect())
    assert sorted(p.name for p in tmp_path.iterdir()) == [
        f"stock_{t}_2024-01-02_09:30_profile.json" for t in ("A", "b c+d", "한")]
