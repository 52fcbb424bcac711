"""The operational tables derived from the source folder, and where jobs keep them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martkit.operators.bars import drop_index_column
from martkit.operators.uploads import typed_cell
from martkit.session import shared_folder
from martkit.sources.catalog import CatalogStore
from martkit.sources.files import csv_read_options
from martkit.tables import BUDGET_SCHEMA, CUSTOMER_SCHEMA, ORDER_SCHEMA, conform, read_table

# Source table -> (operational table, declared schema). The stock list keeps
# the schema it is read with; bars split into one table per ticker.
OPERATIONAL_SOURCES = {
    "budget": ("budgets", BUDGET_SCHEMA),
    "customer": ("traders", CUSTOMER_SCHEMA),
    "trade": ("trades", ORDER_SCHEMA),
    "stocks": ("stock_list", None),
}
BARS_SOURCE = "price_bars"
CHECKED_TABLES = ("budget", "customer", "trade")


def operational_frames(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    """budget, customer, trade and stocks as the initial load writes them."""
    out = {}
    for name, (source, schema) in OPERATIONAL_SOURCES.items():
        df = read_table(spark, sf_dir, source)
        out[name] = conform(df, schema) if schema is not None else df
    return out


def csv_frames(spark: SparkSession, files: dict[str, str],
               multi_line: bool = False) -> tuple[dict[str, DataFrame], DataFrame | None]:
    """Operational frames read from CSV files with a header line.

    ``files`` maps budget, customer, trade, stocks and bars to a file or
    folder (bars: every ticker's file). budget, customer and trade bind their
    header by position to the declared schema, reading every cell as text and
    parsing it strictly, so a malformed cell is NULL (an unquoted empty cell
    is NULL, a quoted one the empty string); stocks and bars infer
    their types, and the bars lose the unnamed index column. Large files are read by
    many tasks, unless ``multi_line`` asks for cells that hold line breaks.
    """
    options = csv_read_options(multi_line)
    frames = {}
    for name, (_, schema) in OPERATIONAL_SOURCES.items():
        if name not in files:
            continue
        if schema is None:
            frames[name] = spark.read.options(**options).option("inferSchema", "true").csv(files[name])
            continue
        text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
        cells = (spark.read.schema(text).options(**options).option("enforceSchema", "true")
                 .csv(files[name]))
        frames[name] = cells.select([typed_cell(f.name, f, blank_is_null=False) for f in schema.fields])
    bars = None
    if "bars" in files:
        raw = spark.read.options(**options).option("inferSchema", "true").csv(files["bars"])
        bars = drop_index_column(raw)
    return frames, bars


def bar_frame(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All price bars without the index column: the rows of every stock_<ticker> table."""
    return drop_index_column(read_table(spark, sf_dir, BARS_SOURCE))


def new_catalog_store(spark: SparkSession, purpose: str) -> CatalogStore:
    """A fresh catalog database whose files live in the shared folder."""
    name = f"{purpose}_{uuid.uuid4().hex[:10]}"
    return CatalogStore(name, location=shared_folder(spark, purpose)).ensure(spark)


