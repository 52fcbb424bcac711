"""The mart's questions over the source tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.bands import AGE_BANDS, SEVENTY_AND_OVER, UNKNOWN_BAND, age_band
from martkit.functions.dates import date_parts as _date_parts
from martkit.functions.dates import order_date
from martkit.functions.decimals import coalesce_cast_decimal as _coalesce_cast_decimal
from martkit.operators import bars as bar_ops
from martkit.operators import buys, dedup, filters, integrity, joins, orders, prices
from martkit.plans.operational import OPERATIONAL_SOURCES
from martkit.tables import read_table

DEFAULT_TICKER = "ARV"


def _t(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return read_table(spark, sf_dir, name)


def orders_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All orders per calendar date, busiest first."""
    return orders.orders_by_day(_t(spark, sf_dir, "trades"))


def orders_per_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All orders per calendar date, unsorted: a count grouped by a computed key."""
    trades = _t(spark, sf_dir, "trades")
    return trades.groupBy(order_date("order_datetime").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("total_orders"))


def buy_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders whose trade type equals the buy literal exactly (the mart's equality filter)."""
    return filters.buys(_t(spark, sf_dir, "trades"))


def _age_band_sql(age: str) -> str:
    """The age bands as a SQL expression."""
    bands = " ".join(f"WHEN {age} BETWEEN {low} AND {high} THEN '{label}'" for low, high, label in AGE_BANDS)
    return f"CASE {bands} WHEN {age} >= 70 THEN '{SEVENTY_AND_OVER}' ELSE '{UNKNOWN_BAND}' END"


# How many customers of each age band buy, and how much: a chain of named steps.
BUYERS_BY_AGE_BAND_SQL = f"""
WITH purchases AS (
  SELECT customer_id, COUNT(*) AS orders, SUM(quantity) AS shares
  FROM trades WHERE trade_type = '매수' AND customer_id IS NOT NULL GROUP BY customer_id),
registered AS (
  SELECT customer_id, MAX(age) AS age FROM traders GROUP BY customer_id)
SELECT {_age_band_sql("r.age")} AS age_group, COUNT(*) AS buyers, SUM(p.orders) AS buy_orders, SUM(p.shares) AS shares
FROM purchases p JOIN registered r ON p.customer_id = r.customer_id
GROUP BY 1 ORDER BY 1"""


def buyers_by_age_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buying customers, their orders and shares per age band (latest age), through the SQL API's WITH chain."""
    query = BUYERS_BY_AGE_BAND_SQL.replace("FROM trades", "FROM {trades}").replace("FROM traders", "FROM {traders}")
    return spark.sql(query, trades=_t(spark, sf_dir, "trades"), traders=_t(spark, sf_dir, "traders"))


def snapshot_labels(spark: SparkSession, sf_dir: str, run_time=None) -> DataFrame:
    """Snapshot label of every operational table for a run minute (default: now).

    Tables are budget, customer, trade, stocks and one stock_<ticker> per ticker of the bars.
    """
    bars = _t(spark, sf_dir, "price_bars")
    fixed = spark.createDataFrame([(n,) for n in OPERATIONAL_SOURCES], "table_name string")
    per_ticker = (bars.where(F.col("ticker").isNotNull()).select("ticker").distinct()
                  .select(F.concat(F.lit("stock_"), "ticker").alias("table_name")))
    run = F.lit(run_time).cast("timestamp") if run_time is not None else F.current_timestamp()
    stamp = F.date_format(run, "yyyy-MM-dd_HH:mm")
    return fixed.unionByName(per_ticker).select(
        "table_name", F.concat_ws("_", F.col("table_name"), stamp).alias("snapshot"))


def orders_by_day_of_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily order counts summed by day of month."""
    return orders.orders_by_day_of_month(_t(spark, sf_dir, "trades"))


def orders_by_day_and_side(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders and shares per date and trade type."""
    return orders.orders_by_day_and_side(_t(spark, sf_dir, "trades"))


def buy_sell_by_ticker_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buy and sell orders and shares per ticker and date."""
    return orders.buy_sell_by_ticker_day(_t(spark, sf_dir, "trades"), _t(spark, sf_dir, "stock_list"))


def customer_trade_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per customer order counts, shares and first and last order time."""
    return orders.customer_trade_summary(_t(spark, sf_dir, "trades"))


def top1_per_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each trading date, the stock with the most orders."""
    return orders.busiest_stock_per_day(_t(spark, sf_dir, "trades"))


def _star(spark, sf_dir):
    return _t(spark, sf_dir, "trades"), _t(spark, sf_dir, "traders"), _t(spark, sf_dir, "stock_list")


def top_ticker_by_age_sex(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The most bought ticker of each age band and sex."""
    return buys.top_ticker_by_age_sex(*_star(spark, sf_dir))


def count_by_ordinals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buy orders per age band, sex and ticker."""
    return buys.count_by_ordinals(*_star(spark, sf_dir))


def row_number_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tickers numbered per age band and sex by buy count."""
    return buys.rank_tickers(*_star(spark, sf_dir))


def ticker_buys_by_age(spark: SparkSession, sf_dir: str, ticker: str = DEFAULT_TICKER) -> DataFrame:
    """Buy orders of one ticker per age band."""
    return buys.ticker_buys_by_age(*_star(spark, sf_dir), ticker)


def ticker_buys_by_age_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buy orders per ticker and age band, all tickers at once."""
    return buys.ticker_buys_by_age_all(*_star(spark, sf_dir))


def join_trade_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders with their customers' attributes."""
    return joins.join_trade_customer(_t(spark, sf_dir, "trades"), _t(spark, sf_dir, "traders"))


def join_trade_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders joined to customers and listed stocks."""
    return joins.join_trade_star(*_star(spark, sf_dir))


def timestamp_to_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calendar date of each order time."""
    trades = _t(spark, sf_dir, "trades")
    return trades.select("order_id", "order_datetime", order_date("order_datetime").alias("trade_date"))


def date_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Day of month and year of each order date."""
    trades = _t(spark, sf_dir, "trades")
    d = order_date("order_datetime")
    day, year = _date_parts(d)
    return trades.select("order_id", d.alias("trade_date"), day.alias("day"), year.alias("year"))


def age_band_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each trader with the band of their age."""
    traders = _t(spark, sf_dir, "traders")
    return traders.select("customer_id", "age", age_band("age").alias("age_group"))


def coalesce_cast_decimal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each budget as the decimal the non-negative rule compares."""
    budgets = _t(spark, sf_dir, "budgets")
    dec = _coalesce_cast_decimal("budget")
    return budgets.select("budget_id", "budget", dec.alias("budget_dec"), (dec >= 0).alias("non_negative"))


def null_or_in(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders whose trade type is NULL, buy or sell."""
    return filters.known_side_orders(_t(spark, sf_dir, "trades"))


def range_predicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bars satisfying both price-range rules."""
    return filters.consistent_bars(_t(spark, sf_dir, "price_bars"))


BARS_SLICE_TICKERS = ("ARV", "CDM")
BARS_SLICE_START = "2024-12-24T00:00:00+00:00"
BARS_SLICE_END = "2024-12-27T00:00:00+00:00"


def bars_time_slice(spark: SparkSession, sf_dir: str, tickers=BARS_SLICE_TICKERS,
                    start: str = BARS_SLICE_START, end: str = BARS_SLICE_END) -> DataFrame:
    """Bars of chosen tickers over a half-open time range."""
    return filters.bars_time_slice(_t(spark, sf_dir, "price_bars"), tickers, start, end)


def preview_rows(spark: SparkSession, sf_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the stock list in a repeatable order (a top-n report)."""
    stocks = _t(spark, sf_dir, "stock_list")
    return stocks.orderBy(F.asc_nulls_last("stock_id"), F.asc_nulls_last("ticker"),
                          F.asc_nulls_last("company")).limit(n)


def drop_index_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price bars without the downloaded file's index column."""
    return bar_ops.drop_index_column(_t(spark, sf_dir, "price_bars"))


def bars_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One bar per ticker and minute, the latest revision."""
    return bar_ops.dedup_bars(_t(spark, sf_dir, "price_bars"))


def ohlcv_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly OHLCV bars per ticker."""
    return bar_ops.hourly_bars(_t(spark, sf_dir, "price_bars"))


def tag_instrument(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each bar with its listed stock id and company."""
    return bar_ops.tag_instrument(_t(spark, sf_dir, "price_bars"), _t(spark, sf_dir, "stock_list"))


def trade_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct orders with their version counts."""
    return dedup.dedup_trades(_t(spark, sf_dir, "trades"))


def customer_holdings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each customer holds of each stock, at the stock's last price."""
    return prices.customer_holdings(*(_t(spark, sf_dir, name) for name in ("trades", "stock_list", "price_history")))


def orphan_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders the star joins drop, per reason."""
    return integrity.orphan_trades(*_star(spark, sf_dir))


def customer_budget_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers breaking the one-account rule, per problem."""
    return integrity.customer_budget_integrity(_t(spark, sf_dir, "traders"), _t(spark, sf_dir, "budgets"))


# Reference SQL (DuckDB dialect) stating what each query above returns; the
# tests compare the queries with it over the same tables.

AGE_GROUP_SQL = """CASE
    WHEN age BETWEEN 10 AND 19 THEN '10대'
    WHEN age BETWEEN 20 AND 29 THEN '20대'
    WHEN age BETWEEN 30 AND 39 THEN '30대'
    WHEN age BETWEEN 40 AND 49 THEN '40대'
    WHEN age BETWEEN 50 AND 59 THEN '50대'
    WHEN age BETWEEN 60 AND 69 THEN '60대'
    WHEN age >= 70 THEN '70대 이상'
    ELSE '미확인' END"""

ORDERS_BY_DAY_SQL = """
SELECT CAST(order_datetime AS DATE) AS trade_date, COUNT(*) AS total_orders
FROM trades GROUP BY 1
ORDER BY total_orders DESC, trade_date ASC NULLS LAST"""

ORDERS_BY_DAY_OF_MONTH_SQL = """
SELECT CAST(day(CAST(order_datetime AS DATE)) AS INTEGER) AS day, COUNT(*) AS total_orders
FROM trades GROUP BY 1 ORDER BY day ASC NULLS LAST"""

ORDERS_BY_DAY_AND_SIDE_SQL = """
SELECT CAST(order_datetime AS DATE) AS trade_date, trade_type, COUNT(*) AS orders,
       CAST(SUM(quantity) AS BIGINT) AS shares
FROM trades GROUP BY 1, 2 ORDER BY trade_date ASC NULLS LAST, trade_type ASC NULLS LAST"""

BUY_SELL_BY_TICKER_DAY_SQL = """
SELECT s.ticker, CAST(t.order_datetime AS DATE) AS trade_date,
       COUNT(*) FILTER (WHERE t.trade_type = '매수') AS buy_orders,
       COUNT(*) FILTER (WHERE t.trade_type = '매도') AS sell_orders,
       CAST(COALESCE(SUM(t.quantity) FILTER (WHERE t.trade_type = '매수'), 0) AS BIGINT) AS buy_shares,
       CAST(COALESCE(SUM(t.quantity) FILTER (WHERE t.trade_type = '매도'), 0) AS BIGINT) AS sell_shares
FROM trades t JOIN stock_list s ON t.stock_id = s.stock_id
WHERE t.trade_type IN ('매수', '매도') AND t.order_datetime IS NOT NULL
GROUP BY 1, 2 ORDER BY ticker ASC NULLS LAST, trade_date"""

CUSTOMER_TRADE_SUMMARY_SQL = """
SELECT customer_id, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE trade_type = '매수') AS buys,
       COUNT(*) FILTER (WHERE trade_type = '매도') AS sells,
       CAST(SUM(quantity) AS BIGINT) AS shares,
       MIN(order_datetime) AS first_order, MAX(order_datetime) AS last_order
FROM trades GROUP BY customer_id ORDER BY orders DESC, customer_id ASC NULLS LAST"""

BUSIEST_STOCK_PER_DAY_SQL = """
WITH c AS (
  SELECT CAST(order_datetime AS DATE) AS trade_date, stock_id, COUNT(*) AS orders
  FROM trades WHERE order_datetime IS NOT NULL AND stock_id IS NOT NULL GROUP BY 1, 2)
SELECT trade_date, stock_id, orders FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY trade_date ORDER BY orders DESC, stock_id ASC) AS rn FROM c)
WHERE rn = 1 ORDER BY trade_date"""

BUY_COUNTS_SQL = f"""
WITH joined AS (
  SELECT {AGE_GROUP_SQL} AS age_group, c.sex, s.ticker, t.order_id
  FROM trades t
  JOIN traders c ON t.customer_id = c.customer_id
  JOIN stock_list s ON t.stock_id = s.stock_id
  WHERE t.trade_type = '매수')
SELECT age_group, sex, ticker, COUNT(*) AS trade_count, MIN(order_id) AS first_order
FROM joined GROUP BY 1, 2, 3"""

COUNT_BY_ORDINALS_SQL = f"""
SELECT age_group, sex, ticker, trade_count FROM ({BUY_COUNTS_SQL})"""

RANKED_TICKERS_SQL = f"""
SELECT age_group, sex, ticker, trade_count,
       CAST(ROW_NUMBER() OVER (PARTITION BY age_group, sex
            ORDER BY trade_count DESC, first_order ASC NULLS LAST, ticker ASC NULLS LAST) AS INTEGER) AS rn
FROM ({BUY_COUNTS_SQL})"""

TOP_TICKER_BY_AGE_SEX_SQL = f"""
SELECT age_group, sex, ticker, trade_count FROM ({RANKED_TICKERS_SQL}) WHERE rn = 1
ORDER BY age_group ASC NULLS LAST, sex ASC NULLS LAST"""

TICKER_BUYS_BY_AGE_SQL = f"""
SELECT {AGE_GROUP_SQL} AS age_group, COUNT(*) AS total_count
FROM trades t
JOIN traders c ON t.customer_id = c.customer_id
JOIN stock_list s ON t.stock_id = s.stock_id
WHERE t.trade_type = '매수' AND s.ticker = 'ARV'
GROUP BY 1 ORDER BY age_group"""

TICKER_BUYS_BY_AGE_ALL_SQL = f"""
SELECT s.ticker, {AGE_GROUP_SQL} AS age_group, COUNT(*) AS total_count
FROM trades t
JOIN traders c ON t.customer_id = c.customer_id
JOIN stock_list s ON t.stock_id = s.stock_id
WHERE t.trade_type = '매수'
GROUP BY 1, 2 ORDER BY ticker ASC NULLS LAST, age_group"""

JOIN_TRADE_CUSTOMER_SQL = """
SELECT t.order_id, t.customer_id, t.stock_id, t.trade_type, t.quantity, t.order_datetime,
       c.name, c.sex, c.age, c.budget_id
FROM trades t JOIN traders c ON t.customer_id = c.customer_id"""

JOIN_TRADE_STAR_SQL = """
SELECT t.order_id, t.customer_id, t.stock_id, t.trade_type, t.quantity, t.order_datetime,
       c.sex, c.age, s.ticker, s.company
FROM trades t JOIN traders c ON t.customer_id = c.customer_id
JOIN stock_list s ON t.stock_id = s.stock_id"""

BUY_ORDERS_SQL = "SELECT * FROM trades WHERE trade_type = '매수'"

ORDERS_PER_DATE_SQL = """
SELECT CAST(order_datetime AS DATE) AS trade_date, COUNT(*) AS total_orders FROM trades GROUP BY 1"""

TIMESTAMP_TO_DATE_SQL = """
SELECT order_id, order_datetime, CAST(order_datetime AS DATE) AS trade_date FROM trades"""

DATE_PARTS_SQL = """
SELECT order_id, CAST(order_datetime AS DATE) AS trade_date,
       CAST(day(CAST(order_datetime AS DATE)) AS INTEGER) AS day,
       CAST(year(CAST(order_datetime AS DATE)) AS INTEGER) AS year
FROM trades"""

AGE_BAND_SQL = f"SELECT customer_id, age, {AGE_GROUP_SQL} AS age_group FROM traders"

COALESCE_CAST_DECIMAL_SQL = """
SELECT budget_id, budget,
       COALESCE(TRY_CAST(budget AS DECIMAL(20,10)), CAST(0 AS DECIMAL(20,10))) AS budget_dec,
       COALESCE(TRY_CAST(budget AS DECIMAL(20,10)), CAST(0 AS DECIMAL(20,10))) >= 0 AS non_negative
FROM budgets"""

NULL_OR_IN_SQL = """
SELECT * FROM trades WHERE trade_type IS NULL OR trade_type IN ('매수', '매도')"""

RANGE_PREDICATES_SQL = """
SELECT * FROM price_bars WHERE Close >= Low AND Close <= High AND High >= Low"""

BARS_TIME_SLICE_SQL = """
SELECT * FROM price_bars
WHERE ticker IN ('ARV', 'CDM')
  AND Datetime >= TIMESTAMPTZ '2024-12-24 00:00:00+00' AND Datetime < TIMESTAMPTZ '2024-12-27 00:00:00+00'"""

PREVIEW_ROWS_SQL = """
SELECT * FROM stock_list
ORDER BY stock_id ASC NULLS LAST, ticker ASC NULLS LAST, company ASC NULLS LAST LIMIT 20"""

DROP_INDEX_COLUMN_SQL = """
SELECT Datetime, Close, High, Low, Open, Volume, Company, ticker FROM price_bars"""

BARS_DEDUP_SQL = """
SELECT _c0, Datetime, Close, High, Low, Open, Volume, Company, ticker FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker, Datetime
      ORDER BY _c0 DESC, Close DESC NULLS LAST, Volume DESC NULLS LAST, High DESC NULLS LAST,
               Low DESC NULLS LAST, Open DESC NULLS LAST, Company DESC NULLS LAST) AS rn
  FROM price_bars)
WHERE rn = 1"""

OHLCV_BARS_SQL = f"""
SELECT ticker, date_trunc('hour', Datetime AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS bar_start,
       first(Open ORDER BY Datetime) AS Open, MAX(High) AS High, MIN(Low) AS Low,
       last(Close ORDER BY Datetime) AS Close, CAST(SUM(Volume) AS BIGINT) AS Volume,
       COUNT(*) AS minutes
FROM ({BARS_DEDUP_SQL})
GROUP BY 1, 2 ORDER BY ticker ASC NULLS LAST, bar_start"""

TAG_INSTRUMENT_SQL = """
SELECT b._c0, b.Datetime, b.Close, b.High, b.Low, b.Open, b.Volume, b.Company, b.ticker,
       s.stock_id, s.company AS listed_company
FROM price_bars b LEFT JOIN stock_list s ON b.ticker = s.ticker"""

TRADE_DEDUP_SQL = """
WITH d AS (SELECT DISTINCT order_id, customer_id, stock_id, trade_type, quantity, order_datetime FROM trades)
SELECT *, COUNT(*) OVER (PARTITION BY order_id) AS versions FROM d"""

ORPHAN_TRADES_SQL = """
SELECT 'customer_null' AS reason, COUNT(*) AS orders FROM trades WHERE customer_id IS NULL
UNION ALL
SELECT 'customer_unknown', COUNT(*) FROM trades t WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM traders c WHERE c.customer_id = t.customer_id)
UNION ALL
SELECT 'stock_null', COUNT(*) FROM trades WHERE stock_id IS NULL
UNION ALL
SELECT 'stock_unknown', COUNT(*) FROM trades t WHERE stock_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stock_list s WHERE s.stock_id = t.stock_id)"""

CUSTOMER_BUDGET_INTEGRITY_SQL = """
WITH shared AS (
  SELECT budget_id FROM traders WHERE budget_id IS NOT NULL AND customer_id IS NOT NULL
  GROUP BY budget_id HAVING COUNT(DISTINCT customer_id) >= 2)
SELECT 'budget_null' AS problem, COUNT(DISTINCT customer_id) AS customers
FROM traders WHERE budget_id IS NULL
UNION ALL
SELECT 'budget_unknown', COUNT(DISTINCT customer_id) FROM traders t
WHERE budget_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM budgets b WHERE b.budget_id = t.budget_id)
UNION ALL
SELECT 'budget_shared', COUNT(DISTINCT customer_id) FROM traders
WHERE budget_id IN (SELECT budget_id FROM shared)"""
