"""Source tables, their declared schemas, and the operational table names.

The source folder holds one Parquet file (or folder) per table. The mart and
the operational store use the shorter names the reports and queries use:
``budget``, ``customer``, ``trade``, ``stocks`` and one ``stock_<TICKER>``
table per ticker of the price bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SOURCE_TABLES = ("stock_list", "budgets", "traders", "trades", "price_bars", "trade_upload")

BAR_TABLE_PREFIX = "stock_"

BUDGET_SCHEMA = T.StructType([
    T.StructField("budget_id", T.LongType()),
    T.StructField("budget", T.LongType()),
])

CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("budget_id", T.LongType()),
])

ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("stock_id", T.IntegerType()),
    T.StructField("trade_type", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("order_datetime", T.TimestampNTZType()),
])

BAR_SCHEMA = T.StructType([
    T.StructField("_c0", T.LongType()),
    T.StructField("Datetime", T.TimestampType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("Volume", T.IntegerType()),
    T.StructField("Company", T.StringType()),
    T.StructField("ticker", T.StringType()),
])

# Raw upload rows: the six order cells as text, with the file and line.
UPLOAD_CELL_COLUMNS = ("jumun_id", "gogaek_id", "jusik", "georae_jongryu", "jumunryang", "jumun_ilsi")
UPLOAD_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in UPLOAD_CELL_COLUMNS]
    + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
)

def table_path(source_dir: str, name: str) -> str:
    """Where source table ``name`` lives in ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table from ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to its types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def bar_table_name(ticker: str) -> str:
    """The operational table holding one ticker's bars."""
    return f"{BAR_TABLE_PREFIX}{ticker}"
