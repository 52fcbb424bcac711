"""Constraint semantics on small frames built here, including odd rows."""

from __future__ import annotations

import datetime
from concurrent.futures import ThreadPoolExecutor

import pytest

from martkit.functions.value_class import FRACTIONAL, INTEGRAL, STRING
from martkit.quality import Check, check_status_summary, constraint_metrics, verify
from martkit.quality import suites


def _metric(spark, rows, schema, check):
    df = spark.createDataFrame(rows, schema)
    r = constraint_metrics(df, check).orderBy("idx").collect()
    return [(x["metric"], x["constraint_status"]) for x in r]


def test_completeness_counts_empty_string_as_value(spark):
    got = _metric(spark, [("a",), ("",), (None,)], "c string", Check("t").is_complete("c"))
    assert got == [(pytest.approx(2 / 3), "Failure")]


def test_uniqueness_ignores_null(spark):
    assert _metric(spark, [(1,), (1,), (2,)], "c int", Check("t").is_unique("c")) == [
        (pytest.approx(1 / 3), "Failure")]
    assert _metric(spark, [(1,), (2,), (None,), (None,)], "c int", Check("t").is_unique("c")) == [
        (1.0, "Success")]


def test_integral_text_values(spark):
    rows = [("1",), ("-2",), ("3.5",), ("x",), (None,), ("+7",), (" 8",), ("３",), ("3000000000",)]
    got = _metric(spark, rows, "c string", Check("t").has_data_type("c", INTEGRAL))
    assert got == [(pytest.approx(4 / 8), "Failure")]


def test_fractional_and_string_classes(spark):
    assert _metric(spark, [(1.0,), (1e7,), (float("nan"),)], "c double",
                   Check("t").has_data_type("c", FRACTIONAL)) == [(1.0, "Success")]
    ts = [(datetime.datetime(2024, 12, 26, 9, 30),), (None,)]
    assert _metric(spark, ts, "c timestamp_ntz", Check("t").has_data_type("c", STRING)) == [(1.0, "Success")]
    text = [("30.0",), (".5",), ("-2.",)]
    assert _metric(spark, text, "c string", Check("t").has_data_type("c", FRACTIONAL)) == [(1.0, "Success")]


def test_non_negative_never_raises(spark):
    got = _metric(spark, [(0,), (None,), (-1,), (-10_000_000_000,)], "c bigint",
                  Check("t").is_non_negative("c"))
    assert got == [(0.5, "Failure")]
    got = _metric(spark, [("1.5",), ("-1",), ("x",), (None,)], "c string", Check("t").is_non_negative("c"))
    assert got == [(0.5, "Failure")]


def test_contained_in_is_exact_and_lets_null_through(spark):
    # Made-up trade types: one known, one NULL, one unknown.
    got = _metric(spark, [("매수",), (None,), ("x",)], "c string",
                  Check("t").is_contained_in("c", ("매수", "매도")))
    assert got == [(pytest.approx(2 / 3), "Failure")]


def test_satisfies_counts_null_as_failing(spark):
    got = _metric(spark, [(18,), (19,), (149,), (150,), (None,)], "age int",
                  Check("t").satisfies("age > 18 and age < 150", "adult"))
    assert got == [(0.4, "Failure")]


def test_empty_table_fails_every_rule(spark):
    df = spark.createDataFrame([], "c int")
    check = Check("t").is_complete("c").is_unique("c").has_data_type("c", INTEGRAL).satisfies("c > 0", "p")
    report = verify(df, check).collect()
    assert {r["constraint_status"] for r in report} == {"Failure"}
    assert {r["constraint_message"] for r in report} == {"No values to evaluate."}


def test_missing_column_fails_alone(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    check = Check("t").is_complete("a").is_complete("nope").satisfies("nope2 > 1", "bad rule")
    report = {r["constraint"]: r for r in verify(df, check).collect()}
    ok = report["CompletenessConstraint(Completeness(a,None,None))"]
    assert ok["constraint_status"] == "Success"
    missing = report["CompletenessConstraint(Completeness(nope,None,None))"]
    assert missing["constraint_status"] == "Failure"
    assert "nope" in missing["constraint_message"]
    assert ok["check_status"] == "Warning"


@pytest.mark.parametrize("by", [[], ["ticker"]])
def test_predicates_that_fail_to_evaluate_fail_alone(spark, by):
    rows = spark.createDataFrame([(1, "buy", 0, "A"), (2, "sell", 5, "A")], "id int, side string, q int, ticker string")
    check = Check("Odd rules", "Warning").is_complete("id")
    for predicate in ("side > 5", "10 / q > 1", "count(id) > 0"):
        check = check.satisfies(predicate, predicate)
    report = verify(rows, check, by=by).collect()
    assert [r["constraint_status"] for r in report] == ["Success", "Failure", "Failure", "Failure"]


def test_message_format_and_hint(spark):
    df = spark.createDataFrame([(1,), (None,)] + [(2,)] * 1998, "c int")
    report = verify(df, Check("t").is_complete("c", hint="No nulls in c")).first()
    assert report["constraint_message"] == (
        "Value: 0.9995 does not meet the constraint requirement! No nulls in c")
    df = spark.createDataFrame([(None,)] + [(2,)] * 2, "c int")
    msg = verify(df, Check("t").is_complete("c")).first()["constraint_message"]
    assert msg == f"Value: {2 / 3} does not meet the constraint requirement!"
    df = spark.createDataFrame([(1,)] + [(None,)] * 1999, "c int")
    msg = verify(df, Check("t").is_complete("c")).first()["constraint_message"]
    assert msg == "Value: 5.0E-4 does not meet the constraint requirement!"


def test_constraint_texts():
    texts = [c.text for c in suites.trade_check().constraints]
    assert "ComplianceConstraint(Compliance(trade_type contained in 매수,매도,`trade_type` IS NULL OR " \
           "`trade_type` IN ('매수','매도'),None,List(trade_type),None))" in texts
    assert ("ComplianceConstraint(Compliance(quantity is non-negative,COALESCE(CAST(quantity AS "
            "DECIMAL(20,10)), 0.0) >= 0,None,List(quantity),None))") in texts
    assert ("AnalysisBasedConstraint(DataType(order_datetime,None),<function1>,Some(<function1>),"
            "Some(order_datetime is a string))") in texts
    unhinted = Check("t").has_data_type("stock_id", INTEGRAL).constraints[0].text
    assert unhinted.endswith(",Some(<function1>),None)")
    assert len(suites.budget_check().constraints) == 7
    assert len(suites.customer_check().constraints) == 10
    assert len(suites.trade_check().constraints) == 14
    assert len(suites.bars_check().constraints) == 17


def _seed_orders(spark):
    # Made-up orders in the shape of the seed file: ids, customers, stocks, sides, quantities, times.
    rows = [(101 + i, 1 + i % 20, 1 + i % 5, "매수" if i % 3 else "매도", 5 + i, datetime.datetime(2024, 12, 26 + i % 3, 9, i))
            for i in range(20)]
    return spark.createDataFrame(rows, "order_id bigint, customer_id bigint, stock_id int, trade_type string, "
                                       "quantity int, order_datetime timestamp_ntz")


def test_trade_suite_passes_on_clean_orders(spark):
    report = verify(_seed_orders(spark), suites.trade_check()).collect()
    assert len(report) == 14
    assert {r["constraint_status"] for r in report} == {"Success"}
    assert {r["check_status"] for r in report} == {"Success"}


def test_customer_suite_fails_only_on_declared_sex_values(spark):
    rows = [(i, f"name{i}", "남" if i % 2 else "여", 20 + i, 100000 + i) for i in range(1, 21)]
    df = spark.createDataFrame(rows, "customer_id bigint, name string, sex string, age int, budget_id bigint")
    report = verify(df, suites.customer_check()).collect()
    failed = [r for r in report if r["constraint_status"] == "Failure"]
    assert len(report) == 10 and len(failed) == 1
    assert failed[0]["constraint_message"] == "Value: 0.0 does not meet the constraint requirement!"
    assert {r["check_status"] for r in report} == {"Warning"}
    summary = check_status_summary(verify(df, suites.customer_check())).first()
    assert (summary["constraints"], summary["failed"], summary["check_status"]) == (10, 1, "Warning")


def test_bar_suite_per_ticker(spark):
    t = datetime.datetime(2024, 12, 26, 14, 30, tzinfo=datetime.timezone.utc)
    rows = [(t, 100.5, 101.0, 99.5, 100.0, 1200, "Apple", "AAPL"),
            (t, 10.0, 9.0, 11.0, 10.0, 5, "Bad", "BAD")]
    df = spark.createDataFrame(rows, "Datetime timestamp, Close double, High double, Low double, Open double, "
                                     "Volume int, Company string, ticker string")
    report = verify(df, suites.bars_check(), by=["ticker"]).collect()
    assert len(report) == 34
    failed = {(r["ticker"], r["constraint"]) for r in report if r["constraint_status"] == "Failure"}
    assert {t for t, _ in failed} == {"BAD"}
    assert len(failed) == 2
    assert any("Completeness(Ticker," in r["constraint"] for r in report)


def test_expected_group_without_rows_fails_every_rule(spark):
    t = datetime.datetime(2024, 12, 26, 14, 30, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(t, 100.5, 101.0, 99.5, 100.0, 1200, "Apple", "AAPL")],
                               "Datetime timestamp, Close double, High double, Low double, Open double, "
                               "Volume int, Company string, ticker string")
    expected = spark.createDataFrame([("AAPL",), ("MSFT",)], "ticker string")
    report = verify(df, suites.bars_check(), by=["ticker"], expected=expected).collect()
    msft = [r for r in report if r["ticker"] == "MSFT"]
    assert len(msft) == 17 and {r["constraint_status"] for r in msft} == {"Failure"}
    assert {r["check_status"] for r in msft} == {"Warning"}
    assert {r["check_status"] for r in report if r["ticker"] == "AAPL"} == {"Success"}


def test_non_boolean_predicate_fails_alone(spark):
    df = spark.createDataFrame([(1,), (2,)], "quantity int")
    check = Check("t").satisfies("quantity + 1", "not a test").is_complete("quantity")
    report = {r["constraint"]: r for r in verify(df, check).collect()}
    bad = report["ComplianceConstraint(Compliance(not a test,quantity + 1,None,List(),None))"]
    assert bad["constraint_status"] == "Failure" and "boolean" in bad["constraint_message"]
    assert report["CompletenessConstraint(Completeness(quantity,None,None))"]["constraint_status"] == "Success"


def test_non_negative_on_a_time_column_fails_alone(spark):
    df = spark.createDataFrame([(datetime.datetime(2024, 12, 26, 9, 30), 1)], "t timestamp_ntz, n int")
    check = Check("t").is_non_negative("t").is_non_negative("n")
    got = [r["constraint_status"] for r in constraint_metrics(df, check).orderBy("idx").collect()]
    assert got == ["Failure", "Success"]


def test_grouped_uniqueness(spark):
    rows = [("A", 1, "x"), ("A", 1, "y"), ("A", 2, "y"), ("B", None, "z"), ("B", None, None), (None, 5, "x")]
    df = spark.createDataFrame(rows, "g string, a int, b string")
    check = Check("t").is_unique("a").is_unique("b").is_complete("a")
    got = {(r["g"], r["idx"]): (r["numerator"], r["denominator"], r["constraint_status"])
           for r in constraint_metrics(df, check, by=["g"]).collect()}
    assert got[("A", 0)] == (1, 3, "Failure")
    assert got[("A", 1)] == (1, 3, "Failure")
    assert got[("B", 0)] == (0, 0, "Failure")
    assert got[("B", 1)] == (1, 1, "Success")
    assert got[(None, 0)] == (1, 1, "Success")
    assert got[("B", 2)] == (0, 2, "Failure")
    assert len(got) == 9


def test_parallel_checks_leave_the_session_as_it_is(spark):
    frame = spark.createDataFrame([("1", 0), ("x", 2), (None, None)], "a string, b int")
    check = Check("mixed").satisfies("a > 0", "number").satisfies("1 / b > 0", "divided").is_complete("a")
    settings = dict(spark.conf.getAll)
    with ThreadPoolExecutor(8) as pool:
        reports = list(pool.map(lambda _: sorted(map(tuple, verify(frame, check).collect())), range(24)))
    assert all(r == reports[0] for r in reports) and len(reports[0]) == 3
    assert dict(spark.conf.getAll) == settings and spark.conf.get("spark.sql.ansi.enabled") == "true"
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        frame.selectExpr("CAST(a AS INT)").collect()
    assert not [t.name for t in spark.catalog.listTables("global_temp") if t.name.startswith("check_")]
