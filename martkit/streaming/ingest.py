"""Continuous ingest of uploaded order files into the trade table.

Files arriving in a landing folder are read as a stream with a declared
schema, parsed exactly as a batch load parses them, and appended to the
store's trade table. Each micro-batch is a partition of that table, named by
stream and batch. A batch that is repeated after a restart replaces its own
partition, so a stop at any point neither loses nor repeats rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martkit.operators.uploads import drop_header_lines, parse_order_cells
from martkit.session import shared_folder
from martkit.sources.catalog import CatalogStore
from martkit.sources.files import csv_read_options
from martkit.tables import ORDER_SCHEMA, UPLOAD_CELL_COLUMNS, UPLOAD_SCHEMA

TRADE_TABLE = "trade"
# The trade table's partition column: which load a row came with.
LOAD = "load"
EARLIER_LOAD = "earlier"
INGESTED_COLUMNS = (*ORDER_SCHEMA.fieldNames(), "file_name", "line_no")


def upload_stream(spark: SparkSession, landing_dir: str, fmt: str = "parquet",
                  schema: T.StructType = UPLOAD_SCHEMA, max_bytes_per_trigger: int | None = None,
                  options: dict[str, str] | None = None) -> DataFrame:
    """Upload rows from files arriving in ``landing_dir`` (schema declared, not inferred).

    With ``fmt="csv"`` the files are the uploaded order files themselves:
    their header binds by position to the six text cells, ``file_name`` is
    the file's path and ``line_no`` is unknown (NULL). A large file is read
    by many tasks; pass ``options={"multiLine": "true"}`` for cells with line breaks.
    """
    if fmt == "csv":
        cells = T.StructType([T.StructField(c, T.StringType()) for c in UPLOAD_CELL_COLUMNS])
        reader = spark.readStream.format("csv").schema(cells).options(**csv_read_options())
        reader = reader.option("enforceSchema", "true")
    else:
        reader = spark.readStream.format(fmt).schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load(landing_dir)
    if fmt == "csv":
        df = df.select(*UPLOAD_CELL_COLUMNS, F.col("_metadata.file_path").alias("file_name"),
                       F.lit(None).cast("bigint").alias("line_no"))
    return df


def parsed_orders(uploads: DataFrame) -> DataFrame:
    """Upload rows typed as orders, repeated header lines removed."""
    return parse_order_cells(drop_header_lines(uploads))


def prepare_trade_table(spark: SparkSession, store: CatalogStore, table: str = TRADE_TABLE) -> None:
    """Make the store's trade table ready for streamed loads: partitioned by load, with file and line.

    Orders already in the table are kept, as a load of their own without file and line.
    """
    store.ensure(spark)
    if not store.exists(spark, table):
        orders = spark.createDataFrame([], ORDER_SCHEMA)
    elif LOAD in store.read(spark, table).columns:
        return
    else:
        before = shared_folder(spark, "earlier-trades")
        store.read(spark, table).select(*ORDER_SCHEMA.fieldNames()).write.parquet(before)
        orders = spark.read.parquet(before)
    store.write(orders.select("*", F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"),
                              F.lit(EARLIER_LOAD).alias(LOAD)), table, partition_by=(LOAD,))


def start_ingest(uploads: DataFrame, store: CatalogStore, checkpoint_path: str, table: str = TRADE_TABLE,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start appending parsed upload rows to the store's trade table."""
    prepare_trade_table(uploads.sparkSession, store, table)
    stream = hashlib.sha256(checkpoint_path.encode()).hexdigest()[:12]

    def append(batch: DataFrame, batch_id: int) -> None:
        # Naming the partition limits the overwrite to what an earlier try of this batch wrote.
        batch.sparkSession.sql(
            f"INSERT OVERWRITE {store.stored_as(batch.sparkSession, table)} PARTITION ({LOAD} = '{stream}-{batch_id}') "
            f"SELECT {', '.join(INGESTED_COLUMNS)} FROM {{batch}}", batch=batch)

    writer = parsed_orders(uploads).writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(append)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_available(spark: SparkSession, landing_dir: str, store: CatalogStore, checkpoint_path: str,
                     fmt: str = "parquet", max_bytes_per_trigger: int | None = None) -> None:
    """Ingest every file present now, in micro-batches, then stop."""
    query = start_ingest(upload_stream(spark, landing_dir, fmt, max_bytes_per_trigger=max_bytes_per_trigger),
                         store, checkpoint_path)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_ingested(spark: SparkSession, store: CatalogStore, table: str = TRADE_TABLE) -> DataFrame:
    """The streamed rows of the store's trade table, with the file and line they came from."""
    spark.catalog.refreshTable(store.stored_as(spark, table))  # the stream wrote to it in a session of its own
    return store.read(spark, table).where(F.col(LOAD) != EARLIER_LOAD).select(*INGESTED_COLUMNS)
