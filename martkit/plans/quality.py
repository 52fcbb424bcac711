"""Quality queries: single-rule metrics, the table suites and their statuses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.dates import order_date
from martkit.functions.value_class import FRACTIONAL, INTEGRAL, STRING
from martkit.operators.filters import TRADE_SIDES
from martkit.quality import Check, check_status_summary, constraint_metrics, verify
from martkit.quality import suites
from martkit.tables import BAR_TABLE_PREFIX, read_table


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def _metrics(df: DataFrame, check: Check, table_name: str | None = None) -> DataFrame:
    m = constraint_metrics(df, check)
    cols = [F.col("target").alias("column"), "metric", "constraint_status"]
    if table_name is not None:
        cols.insert(0, F.lit(table_name).alias("table_name"))
    return m.select(*cols)


def _per_column(spark, sf_dir, spec: dict[str, tuple[str, ...]], build) -> DataFrame:
    frames = []
    for table_name, columns in spec.items():
        check = Check(f"{table_name} rules")
        for c in columns:
            check = build(check, c)
        frames.append(_metrics(read_table(spark, sf_dir, table_name), check, table_name))
    return _union(frames)


def dq_type_integral(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of integral values in the upload's numeric text and the order ids."""
    spec = {"trade_upload": ("jumun_id", "gogaek_id", "jusik", "jumunryang"),
            "trades": ("order_id", "customer_id", "stock_id", "quantity")}
    return _per_column(spark, sf_dir, spec, lambda ch, c: ch.has_data_type(c, INTEGRAL))


def dq_type_fractional(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of fractional values in bar prices and the raw quantity text."""
    spec = {"price_bars": ("Close", "High", "Low", "Open"), "trade_upload": ("jumunryang",)}
    return _per_column(spark, sf_dir, spec, lambda ch, c: ch.has_data_type(c, FRACTIONAL))


def dq_type_string(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of catch-all text values in time columns and raw text columns."""
    spec = {"trades": ("order_datetime",), "price_bars": ("Datetime",),
            "trade_upload": ("georae_jongryu", "jumun_ilsi")}
    return _per_column(spark, sf_dir, spec, lambda ch, c: ch.has_data_type(c, STRING))


def dq_non_negative(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of rows not below zero for amounts, quantities and volumes."""
    spec = {"budgets": ("budget",), "trades": ("quantity",), "price_bars": ("Volume",)}
    return _per_column(spark, sf_dir, spec, lambda ch, c: ch.is_non_negative(c))


def dq_is_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Uniqueness of the id columns the suites check."""
    spec = {"budgets": ("budget_id",), "traders": ("customer_id", "budget_id"), "trades": ("order_id",)}
    return _per_column(spark, sf_dir, spec, lambda ch, c: ch.is_unique(c))


def dq_is_complete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Completeness of every traders column."""
    traders = read_table(spark, sf_dir, "traders")
    check = Check("traders completeness")
    for c in traders.columns:
        check = check.is_complete(c)
    return _metrics(traders, check)


def dq_contained_in(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of rows whose value is NULL or in an allowed list, per rule."""
    traders = read_table(spark, sf_dir, "traders")
    trades = read_table(spark, sf_dir, "trades")
    sex = (Check("sex values")
           .is_contained_in("sex", suites.DECLARED_SEX_VALUES)
           .is_contained_in("sex", suites.OBSERVED_SEX_VALUES))
    rule_of_sex = F.when(F.col("idx") == 0, "sex_declared").otherwise("sex_observed")
    side = Check("trade sides").is_contained_in("trade_type", TRADE_SIDES)
    a = constraint_metrics(traders, sex).select(rule_of_sex.alias("rule"), "metric", "constraint_status")
    b = constraint_metrics(trades, side).select(F.lit("trade_type").alias("rule"), "metric",
                                                "constraint_status")
    return a.unionByName(b)


# Rules of the suites with their tables: name, table, predicate.
SATISFIES_RULES = (
    ("Valid budget range", "budgets", "budget < 100000000"),
    ("age is greater than 18", "traders", "age > 18 and age < 150"),
    ("quantity is greater than 0", "trades", "quantity > 0"),
    ("Close is within High and Low", "price_bars", "Close >= Low AND Close <= High"),
    ("High is greater than or equal to Low", "price_bars", "High >= Low"),
)


def dq_satisfies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of rows meeting each declared predicate of the suites."""
    by_table: dict[str, Check] = {}
    for name, table, predicate in SATISFIES_RULES:
        by_table[table] = by_table.get(table, Check(f"{table} rules")).satisfies(predicate, name)
    frames = []
    for table, check in by_table.items():
        m = constraint_metrics(read_table(spark, sf_dir, table), check)
        frames.append(m.select(F.col("target").alias("rule"), F.lit(table).alias("table_name"),
                               "metric", "constraint_status"))
    return _union(frames)


def verify_budget(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The budget suite's report."""
    return verify(read_table(spark, sf_dir, "budgets"), suites.budget_check())


def verify_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The customer suite's report."""
    return verify(read_table(spark, sf_dir, "traders"), suites.customer_check())


def verify_trade(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The trade suite's report."""
    return verify(read_table(spark, sf_dir, "trades"), suites.trade_check())


def trade_quality_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every trade rule's metric per order date, beside its metric on the previous date with orders.

    Each date is judged as if it were the whole table. Orders without a time form a group of their
    own that precedes and follows nothing.
    """
    trades = read_table(spark, sf_dir, "trades").withColumn("trade_date", order_date("order_datetime"))
    metrics = constraint_metrics(trades, suites.trade_check(), by=["trade_date"])
    dates = Window.partitionBy("constraint", F.col("trade_date").isNull()).orderBy("trade_date")
    return metrics.select("trade_date", "constraint", "constraint_status", "metric",
                          F.lag("metric").over(dates).alias("previous_metric"))


def verify_bars_frame(bars: DataFrame) -> DataFrame:
    """The bar suite's report per ticker, from one grouped pass over all bars."""
    return verify(bars, suites.bars_check(), by=["ticker"])


def verify_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The bar suite's report, 17 rows per ticker."""
    return verify_bars_frame(read_table(spark, sf_dir, "price_bars"))


def verify_listed_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The bar suite per ticker, reporting every listed ticker even without bars.

    A listed stock whose bars never arrived gets its 17 rows, all failing,
    instead of silently missing from the report.
    """
    bars = read_table(spark, sf_dir, "price_bars")
    listed = read_table(spark, sf_dir, "stock_list").where(F.col("ticker").isNotNull()).select("ticker")
    return verify(bars, suites.bars_check(), by=["ticker"], expected=listed)


def dq_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The six-column report of the upload check."""
    return verify(read_table(spark, sf_dir, "trade_upload"), suites.upload_check())


def dq_check_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overall status of each table's check."""
    cols = ["table_name", "check", "check_level", "check_status", "constraints", "failed"]
    frames = [
        check_status_summary(verify_budget(spark, sf_dir)).select(F.lit("budget").alias("table_name"), "*"),
        check_status_summary(verify_customer(spark, sf_dir)).select(F.lit("customer").alias("table_name"), "*"),
        check_status_summary(verify_trade(spark, sf_dir)).select(F.lit("trade").alias("table_name"), "*"),
        check_status_summary(verify_bars(spark, sf_dir), by=["ticker"]).select(
            F.concat(F.lit(BAR_TABLE_PREFIX), F.col("ticker")).alias("table_name"), "*"),
    ]
    return _union([f.select(*cols) for f in frames])


AD_HOC_PREDICATE = "quantity > 0 AND trade_type IN ('매수','매도')"


def dq_verify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A user-declared check where a rule on a missing column fails alone."""
    check = (Check("Ad hoc order check", "Warning")
             .is_complete("order_id")
             .is_complete("price")
             .has_data_type("stock_id", INTEGRAL)
             .satisfies(AD_HOC_PREDICATE, "positive known order"))
    return verify(read_table(spark, sf_dir, "trades"), check)


# Reference SQL (DuckDB dialect) for the queries above. Metrics are
# numerator / denominator; a rule passes when both are equal and not zero.

_INTEGRAL_RE = "'[+-]?[0-9]+'"
_FRACTIONAL_RE = "'[+-]?([0-9]+\\.[0-9]*|\\.[0-9]+)'"


def _status_sql(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) > 0 AND ({num}) = ({den}) THEN 'Success' ELSE 'Failure' END"


def _metric_sql(num: str, den: str) -> str:
    return f"CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0)"


def _class_count_sql(column: str, text: bool, value_class: str) -> str:
    if not text:
        typed = {"integral": True}.get(value_class, False)
        return f"COUNT({column})" if typed else "0"
    if value_class == "integral":
        return f"COUNT(*) FILTER (WHERE regexp_full_match({column}, {_INTEGRAL_RE}))"
    if value_class == "fractional":
        return f"COUNT(*) FILTER (WHERE regexp_full_match({column}, {_FRACTIONAL_RE}))"
    return (f"COUNT(*) FILTER (WHERE {column} IS NOT NULL AND NOT regexp_full_match({column}, {_INTEGRAL_RE})"
            f" AND NOT regexp_full_match({column}, {_FRACTIONAL_RE}) AND {column} NOT IN ('true', 'false'))")


def _type_row_sql(table: str, column: str, text: bool, value_class: str, typed_count: str | None = None):
    num = typed_count if typed_count is not None else _class_count_sql(column, text, value_class)
    den = f"COUNT({column})"
    return (f"SELECT '{table}' AS table_name, '{column}' AS \"column\", {_metric_sql(num, den)} AS metric, "
            f"{_status_sql(num, den)} AS constraint_status FROM {table}")


DQ_TYPE_INTEGRAL_SQL = "\nUNION ALL ".join(
    [_type_row_sql("trade_upload", c, True, "integral") for c in ("jumun_id", "gogaek_id", "jusik", "jumunryang")]
    + [_type_row_sql("trades", c, False, "integral") for c in ("order_id", "customer_id", "stock_id", "quantity")])

DQ_TYPE_FRACTIONAL_SQL = "\nUNION ALL ".join(
    [_type_row_sql("price_bars", c, False, "fractional", f"COUNT({c})") for c in ("Close", "High", "Low", "Open")]
    + [_type_row_sql("trade_upload", "jumunryang", True, "fractional")])

DQ_TYPE_STRING_SQL = "\nUNION ALL ".join(
    [_type_row_sql("trades", "order_datetime", False, "string", "COUNT(order_datetime)"),
     _type_row_sql("price_bars", "Datetime", False, "string", "COUNT(Datetime)")]
    + [_type_row_sql("trade_upload", c, True, "string") for c in ("georae_jongryu", "jumun_ilsi")])


def _ratio_row_sql(table: str, column: str, num: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS \"column\", {_metric_sql(num, 'COUNT(*)')} AS metric, "
            f"{_status_sql(num, 'COUNT(*)')} AS constraint_status FROM {table}")


DQ_NON_NEGATIVE_SQL = "\nUNION ALL ".join(
    _ratio_row_sql(t, c, f"COUNT(*) FILTER (WHERE {c} IS NULL OR {c} >= 0)")
    for t, c in (("budgets", "budget"), ("trades", "quantity"), ("price_bars", "Volume")))

DQ_IS_COMPLETE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {_metric_sql(f'COUNT({c})', 'COUNT(*)')} AS metric, "
    f"{_status_sql(f'COUNT({c})', 'COUNT(*)')} AS constraint_status FROM traders"
    for c in ("customer_id", "name", "sex", "age", "budget_id"))


def _unique_row_sql(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS \"column\", "
            f"{_metric_sql('COALESCE(SUM(CASE WHEN n = 1 THEN 1 ELSE 0 END), 0)', 'COALESCE(SUM(n), 0)')} AS metric, "
            f"{_status_sql('COALESCE(SUM(CASE WHEN n = 1 THEN 1 ELSE 0 END), 0)', 'COALESCE(SUM(n), 0)')} "
            f"AS constraint_status "
            f"FROM (SELECT {column}, COUNT(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})")


DQ_IS_UNIQUE_SQL = "\nUNION ALL ".join(
    _unique_row_sql(t, c) for t, c in (("budgets", "budget_id"), ("traders", "customer_id"),
                                       ("traders", "budget_id"), ("trades", "order_id")))


def _rule_row_sql(rule: str, table: str, condition: str, with_table: bool = False) -> str:
    num = f"COUNT(*) FILTER (WHERE COALESCE({condition}, false))"
    table_col = f"'{table}' AS table_name, " if with_table else ""
    return (f"SELECT '{rule}' AS rule, {table_col}{_metric_sql(num, 'COUNT(*)')} AS metric, "
            f"{_status_sql(num, 'COUNT(*)')} AS constraint_status FROM {table}")


DQ_CONTAINED_IN_SQL = "\nUNION ALL ".join([
    _rule_row_sql("sex_declared", "traders", "sex IS NULL OR sex IN ('남자', '여자')"),
    _rule_row_sql("sex_observed", "traders", "sex IS NULL OR sex IN ('남', '여')"),
    _rule_row_sql("trade_type", "trades", "trade_type IS NULL OR trade_type IN ('매수', '매도')"),
])

DQ_SATISFIES_SQL = "\nUNION ALL ".join(
    _rule_row_sql(name.replace("'", "''"), table, predicate, with_table=True)
    for name, table, predicate in SATISFIES_RULES)


# Report rows: constraint text, hint, numerator, denominator.
def _java_double_sql(m: str) -> str:
    """A double printed the way the report prints metrics."""
    exp = f"CAST(floor(log10({m})) AS INTEGER)"
    return (f"CASE WHEN {m} = 0 THEN '0.0' WHEN {m} >= 0.001 THEN CAST({m} AS VARCHAR) "
            f"ELSE CAST(round({m} / pow(10, {exp}), 15) AS VARCHAR) || 'E' || CAST({exp} AS VARCHAR) END")


def _report_sql(rows_sql: str, by: str = "", check: str = "Comprehensive Data Quality Check",
                with_error: bool = False) -> str:
    part = f"PARTITION BY {by}" if by else ""
    by_col = f"{by}, " if by else ""
    rows = rows_sql if with_error else f"SELECT *, CAST(NULL AS VARCHAR) AS error FROM ({rows_sql})"
    return f"""
WITH r AS ({rows}),
m AS (SELECT *, CAST(num AS DOUBLE) / NULLIF(CAST(den AS DOUBLE), 0) AS metric,
             (den > 0 AND num = den) AS ok FROM r)
SELECT {by_col}'{check}' AS "check", 'Warning' AS check_level,
       CASE WHEN bool_and(COALESCE(ok, false)) OVER ({part}) THEN 'Success' ELSE 'Warning' END AS check_status,
       "constraint",
       CASE WHEN ok THEN 'Success' ELSE 'Failure' END AS constraint_status,
       CASE WHEN ok THEN ''
            WHEN error IS NOT NULL THEN error
            WHEN COALESCE(den, 0) = 0 THEN 'No values to evaluate.'
            ELSE 'Value: ' || {_java_double_sql('metric')} || ' does not meet the constraint requirement!'
                 || COALESCE(' ' || hint, '') END AS constraint_message
FROM m"""


def _completeness(table, c, hint, by=""):
    return (f"SELECT {by + ', ' if by else ''}'CompletenessConstraint(Completeness({c},None,None))' AS \"constraint\", "
            f"{_q(hint)} AS hint, COUNT({c}) AS num, COUNT(*) AS den FROM {table}"
            f"{' GROUP BY ' + by if by else ''}")


def _uniqueness(table, c, hint, by=""):
    return (f"SELECT {by + ', ' if by else ''}'UniquenessConstraint(Uniqueness(List({c}),None,None))' AS \"constraint\", "
            f"{_q(hint)} AS hint, COUNT({c}) FILTER (WHERE n = 1) AS num, COUNT({c}) AS den "
            f"FROM (SELECT *, COUNT(*) OVER (PARTITION BY {by + ', ' if by else ''}{c}) AS n FROM {table})"
            f"{' GROUP BY ' + by if by else ''}")


def _typed(table, c, hint, num=None, by=""):
    text = (f"AnalysisBasedConstraint(DataType({c},None),<function1>,Some(<function1>),"
            f"{'Some(' + hint + ')' if hint else 'None'})")
    return (f"SELECT {by + ', ' if by else ''}'{text}' AS \"constraint\", {_q(hint)} AS hint, "
            f"{num or f'COUNT({c})'} AS num, COUNT({c}) AS den FROM {table}{' GROUP BY ' + by if by else ''}")


def _non_negative(table, c, hint, by=""):
    text = (f"ComplianceConstraint(Compliance({c} is non-negative,COALESCE(CAST({c} AS DECIMAL(20,10)), 0.0) >= 0,"
            f"None,List({c}),None))")
    return (f"SELECT {by + ', ' if by else ''}'{text}' AS \"constraint\", {_q(hint)} AS hint, "
            f"COUNT(*) FILTER (WHERE {c} IS NULL OR {c} >= 0) AS num, COUNT(*) AS den FROM {table}"
            f"{' GROUP BY ' + by if by else ''}")


def _contained(table, c, a, b, by=""):
    text = (f"ComplianceConstraint(Compliance({c} contained in {a},{b},`{c}` IS NULL OR `{c}` IN (''{a}'',''{b}''),"
            f"None,List({c}),None))")
    return (f"SELECT {by + ', ' if by else ''}'{text}' AS \"constraint\", NULL AS hint, "
            f"COUNT(*) FILTER (WHERE {c} IS NULL OR {c} IN ('{a}', '{b}')) AS num, COUNT(*) AS den FROM {table}"
            f"{' GROUP BY ' + by if by else ''}")


def _satisfies(table, name, predicate, by=""):
    text = f"ComplianceConstraint(Compliance({name},{predicate},None,List(),None))".replace("'", "''")
    return (f"SELECT {by + ', ' if by else ''}'{text}' AS \"constraint\", NULL AS hint, "
            f"COUNT(*) FILTER (WHERE COALESCE({predicate}, false)) AS num, COUNT(*) AS den FROM {table}"
            f"{' GROUP BY ' + by if by else ''}")


def _q(hint):
    return "NULL" if hint is None else f"'{hint}'"


VERIFY_BUDGET_SQL = _report_sql("\nUNION ALL ".join([
    _completeness("budgets", "budget_id", "No nulls in budget_id"),
    _completeness("budgets", "budget", "No nulls in budget"),
    _uniqueness("budgets", "budget_id", "Unique budget_id"),
    _non_negative("budgets", "budget", "Non-negative budget"),
    _typed("budgets", "budget_id", "budget_id is an integer"),
    _typed("budgets", "budget", "budget is an integer"),
    _satisfies("budgets", "Valid budget range", "budget < 100000000"),
]))

_TICKER_RULE = "length(ticker) BETWEEN 3 AND 4 AND ticker NOT RLIKE '[^A-Z]'"
STOCK_LIST_QUALITY_SQL = _report_sql("\nUNION ALL ".join([
    _completeness("stock_list", "stock_id", "No nulls in stock_id"),
    _uniqueness("stock_list", "stock_id", "Unique stock_id"),
    _typed("stock_list", "stock_id", "stock_id is an integer"),
    _completeness("stock_list", "company", "No nulls in company"),
    _completeness("stock_list", "ticker", "No nulls in ticker"),
    # The rule is reported as declared, but RLIKE is spelled regexp_matches here.
    _satisfies("stock_list", "ticker is 3-4 upper-case letters", _TICKER_RULE).replace(
        f"COALESCE({_TICKER_RULE}", "COALESCE(regexp_full_match(ticker, '[A-Z]{3,4}')"),
]))

VERIFY_CUSTOMER_SQL = _report_sql("\nUNION ALL ".join([
    _completeness("traders", "customer_id", "No nulls in id"),
    _uniqueness("traders", "customer_id", "Unique id"),
    _typed("traders", "customer_id", "id is an integer"),
    _completeness("traders", "name", "No nulls in name"),
    _contained("traders", "sex", "남자", "여자"),
    _satisfies("traders", "age is greater than 18", "age > 18 and age < 150"),
    _typed("traders", "age", "age is an integer"),
    _completeness("traders", "budget_id", "No nulls in budget_id"),
    _uniqueness("traders", "budget_id", "Unique budget_id"),
    _typed("traders", "budget_id", "budget_id is an integer"),
]))

def _trade_rules(table, by=""):
    return "\nUNION ALL ".join([
        _completeness(table, "order_id", "No nulls in order_id", by=by),
        _uniqueness(table, "order_id", "Unique order_id", by=by),
        _typed(table, "order_id", "order_id is an integer", by=by),
        _completeness(table, "customer_id", "No nulls in customer_id", by=by),
        _typed(table, "customer_id", "customer_id is an integer", by=by),
        _completeness(table, "stock_id", "No nulls in stock_id", by=by),
        _typed(table, "stock_id", "stock_id is an integer", by=by),
        _completeness(table, "trade_type", "No nulls in transaction_type", by=by),
        _contained(table, "trade_type", "매수", "매도", by=by),
        _completeness(table, "quantity", "No nulls in quantity", by=by),
        _non_negative(table, "quantity", "quantity is non-negative", by=by),
        _typed(table, "quantity", "quantity is an integer", by=by),
        _satisfies(table, "quantity is greater than 0", "quantity > 0", by=by),
        _typed(table, "order_datetime", "order_datetime is a string", by=by),
    ])


VERIFY_TRADE_SQL = _report_sql(_trade_rules("trades"))

TRADE_QUALITY_BY_DATE_SQL = f"""
WITH dated AS (SELECT *, CAST(order_datetime AS DATE) AS trade_date FROM trades),
counts AS ({_trade_rules("dated", by="trade_date")}),
metrics AS (SELECT *, CAST(num AS DOUBLE) / NULLIF(CAST(den AS DOUBLE), 0) AS metric FROM counts)
SELECT trade_date, "constraint", CASE WHEN den > 0 AND num = den THEN 'Success' ELSE 'Failure' END AS constraint_status,
       metric, LAG(metric) OVER (PARTITION BY "constraint", trade_date IS NULL ORDER BY trade_date) AS previous_metric
FROM metrics"""

VERIFY_BARS_SQL = _report_sql("\nUNION ALL ".join(
    [_completeness("price_bars", c, f"{c} is complete", by="ticker")
     for c in ("Datetime", "Close", "High", "Low", "Open", "Volume", "Company")]
    + [_completeness("price_bars", "ticker", "Ticker is complete", by="ticker").replace(
        "Completeness(ticker,", "Completeness(Ticker,")]
    + [_typed("price_bars", "Datetime", "Datetime is a string", by="ticker")]
    + [_typed("price_bars", c, f"{c} is a decimal", by="ticker") for c in ("Close", "High", "Low", "Open")]
    + [_non_negative("price_bars", "Volume", "Volume is non-negative", by="ticker"),
       _typed("price_bars", "Volume", "Volume is an integer", by="ticker"),
       _satisfies("price_bars", "Close is within High and Low", "Close >= Low AND Close <= High", by="ticker"),
       _satisfies("price_bars", "High is greater than or equal to Low", "High >= Low", by="ticker")]),
    by="ticker")

DQ_REPORT_SQL = _report_sql("\nUNION ALL ".join([
    _completeness("trade_upload", "jumun_id", None),
    _uniqueness("trade_upload", "jumun_id", None),
    _typed("trade_upload", "jumunryang", "jumunryang is an integer",
           num=f"COUNT(*) FILTER (WHERE regexp_full_match(jumunryang, {_INTEGRAL_RE}))"),
    _contained("trade_upload", "georae_jongryu", "매수", "매도"),
]))

DQ_CHECK_STATUS_SQL = "\nUNION ALL ".join(
    f"""SELECT {name} AS table_name, "check", check_level, MAX(check_status) AS check_status,
       COUNT(*) AS constraints, COUNT(*) FILTER (WHERE constraint_status = 'Failure') AS failed
FROM ({sql}) GROUP BY {group}"""
    for name, sql, group in (
        ("'budget'", VERIFY_BUDGET_SQL, '"check", check_level'),
        ("'customer'", VERIFY_CUSTOMER_SQL, '"check", check_level'),
        ("'trade'", VERIFY_TRADE_SQL, '"check", check_level'),
        ("'stock_' || ticker", VERIFY_BARS_SQL, 'ticker, "check", check_level'),
    ))

DQ_VERIFY_SQL = _report_sql("\nUNION ALL ".join([
    "SELECT 'CompletenessConstraint(Completeness(order_id,None,None))' AS \"constraint\", NULL AS hint, "
    "COUNT(order_id) AS num, COUNT(*) AS den, CAST(NULL AS VARCHAR) AS error FROM trades",
    "SELECT 'CompletenessConstraint(Completeness(price,None,None))', NULL, NULL, NULL, "
    "'Input data does not include column price!'",
    "SELECT 'AnalysisBasedConstraint(DataType(stock_id,None),<function1>,Some(<function1>),None)', NULL, "
    "COUNT(stock_id), COUNT(stock_id), NULL FROM trades",
    "SELECT 'ComplianceConstraint(Compliance(positive known order,quantity > 0 AND trade_type IN "
    "(''매수'',''매도''),None,List(),None))', NULL, "
    "COUNT(*) FILTER (WHERE COALESCE(quantity > 0 AND trade_type IN ('매수', '매도'), false)), COUNT(*), NULL "
    "FROM trades",
]), check="Ad hoc order check", with_error=True)

VERIFY_LISTED_BARS_SQL = f"""
WITH checked AS ({VERIFY_BARS_SQL}),
texts AS (SELECT DISTINCT "constraint" FROM checked),
missing AS (SELECT DISTINCT ticker FROM stock_list
            WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM price_bars))
SELECT * FROM checked
UNION ALL
SELECT m.ticker, 'Comprehensive Data Quality Check', 'Warning', 'Warning', t."constraint", 'Failure',
       'No values to evaluate.'
FROM missing m, texts t"""
