"""Profile queries over the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.profile import is_numeric_class, profile, profile_tables
from martkit.tables import SOURCE_TABLES, read_table


def _all_profiles(spark: SparkSession, sf_dir: str, *fields: str) -> DataFrame:
    """Profiles of every source table, computing only ``fields`` (and the value class)."""
    return profile_tables({t: read_table(spark, sf_dir, t) for t in SOURCE_TABLES},
                          fields=("dataType", *fields))


def profile_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile of every column of the trades table."""
    return profile(read_table(spark, sf_dir, "trades"))


def profile_data_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Value class of every column of every source table."""
    return _all_profiles(spark, sf_dir).select("table_name", "column", "dataType")


def profile_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of non-NULL values of every column of every source table."""
    return _all_profiles(spark, sf_dir, "completeness").select("table_name", "column", "completeness")


def profile_approx_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct values of every column of every source table."""
    return _all_profiles(spark, sf_dir, "approxDistinctCount").select(
        "table_name", "column", "approxDistinctCount")


def profile_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean of every numeric column."""
    return _all_profiles(spark, sf_dir, "mean").where(is_numeric_class()).select(
        "table_name", "column", "mean")


def profile_stddev(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Population standard deviation of every numeric column."""
    return _all_profiles(spark, sf_dir, "stdDev").where(is_numeric_class()).select(
        "table_name", "column", "stdDev")


def profile_min_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Smallest and largest value of every numeric column."""
    return _all_profiles(spark, sf_dir, "min", "max").where(is_numeric_class()).select(
        "table_name", "column", "min", "max")




# Reference SQL (DuckDB dialect) for the exact profile statistics. The
# columns of the source tables and their kinds: n numeric, s text, o other.
_PROFILED = {
    "stock_list": (("stock_id", "n"), ("company", "s"), ("ticker", "s")),
    "budgets": (("budget_id", "n"), ("budget", "n")),
    "traders": (("customer_id", "n"), ("name", "s"), ("sex", "s"), ("age", "n"), ("budget_id", "n")),
    "trades": (("order_id", "n"), ("customer_id", "n"), ("stock_id", "n"), ("trade_type", "s"),
               ("quantity", "n"), ("order_datetime", "o")),
    "price_bars": (("_c0", "n"), ("Datetime", "o"), ("Close", "f"), ("High", "f"), ("Low", "f"),
                   ("Open", "f"), ("Volume", "n"), ("Company", "s"), ("ticker", "s")),
    "trade_upload": (("jumun_id", "s"), ("gogaek_id", "s"), ("jusik", "s"), ("georae_jongryu", "s"),
                     ("jumunryang", "s"), ("jumun_ilsi", "s"), ("file_name", "s"), ("line_no", "n")),
}


def _class_sql(c: str, kind: str) -> str:
    fixed = {"n": "Integral", "f": "Fractional", "o": "String"}.get(kind)
    if fixed is not None:
        return f"CASE WHEN COUNT(*) >= 0 THEN '{fixed}' END"
    i = f"COUNT(*) FILTER (WHERE regexp_full_match({c}, '[+-]?[0-9]+'))"
    f = f"COUNT(*) FILTER (WHERE regexp_full_match({c}, '[+-]?([0-9]+\\.[0-9]*|\\.[0-9]+)'))"
    b = f"COUNT(*) FILTER (WHERE {c} IN ('true', 'false'))"
    n = f"COUNT({c})"
    return (f"CASE WHEN {n} = 0 THEN 'Unknown' WHEN {i} = {n} THEN 'Integral' "
            f"WHEN {i} + {f} = {n} THEN 'Fractional' WHEN {b} = {n} THEN 'Boolean' ELSE 'String' END")


def _profile_rows_sql(select) -> str:
    parts = []
    for table, cols in _PROFILED.items():
        for c, kind in cols:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS \"column\", {select(c, kind)} FROM {table}")
    return "\nUNION ALL ".join(parts)


PROFILE_DATA_TYPE_SQL = _profile_rows_sql(lambda c, k: f"{_class_sql(c, k)} AS dataType")
PROFILE_COMPLETENESS_SQL = _profile_rows_sql(
    lambda c, k: f"CAST(COUNT({c}) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS completeness")


def _numeric_sql(fields) -> str:
    def select(c, k):
        x = f"TRY_CAST({c} AS DOUBLE)"
        stats = ", ".join(f"{fn.format(x=x)} AS {name}" for name, fn in fields)
        return f"{_class_sql(c, k)} AS cls, {stats}"
    inner = _profile_rows_sql(select)
    names = ", ".join(name for name, _ in fields)
    return f"SELECT table_name, \"column\", {names} FROM ({inner}) WHERE cls IN ('Integral', 'Fractional')"


PROFILE_MEAN_SQL = _numeric_sql((("mean", "AVG({x})"),))
PROFILE_STDDEV_SQL = _numeric_sql((("stdDev", "STDDEV_POP({x})"),))
# NaN is larger than every number, so any NaN is the maximum.
PROFILE_MIN_MAX_SQL = _numeric_sql((
    ("min", "CASE WHEN COUNT({x}) FILTER (WHERE NOT isnan({x})) = 0 AND COUNT({x}) > 0 "
            "THEN 'NaN'::DOUBLE ELSE MIN({x}) FILTER (WHERE NOT isnan({x})) END"),
    ("max", "CASE WHEN COUNT({x}) FILTER (WHERE isnan({x})) > 0 THEN 'NaN'::DOUBLE ELSE MAX({x}) END")))
