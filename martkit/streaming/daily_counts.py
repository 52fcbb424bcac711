"""Orders per date kept current while orders arrive as a stream.

The count per date lives in the streaming aggregation's state store. There
is no watermark, because a late order must still count for its own date;
the state holds one row per calendar date, so it stays small however long
the stream runs. Each micro-batch emits the dates it changed ("update"
mode), and ``foreachBatch`` rewrites exactly those date partitions of the
result table. Replaying a batch after a restart rewrites the same values, so
the result is exact once every batch has committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martkit.functions.dates import order_date
from martkit.tables import ORDER_SCHEMA

RESULT_SCHEMA = T.StructType([
    T.StructField("total_orders", T.LongType()),
    T.StructField("trade_date", T.DateType()),
])


def order_stream(spark: SparkSession, landing_dir: str, fmt: str = "parquet",
                 schema: T.StructType = ORDER_SCHEMA, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Orders from files arriving in ``landing_dir``, with a declared schema."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.load(landing_dir)


def running_counts(orders: DataFrame) -> DataFrame:
    """Streaming count of orders per local date (NULL date is a group)."""
    return (orders.groupBy(order_date("order_datetime").alias("trade_date"))
            .agg(F.count(F.lit(1)).alias("total_orders")))


def _upsert_dates(result_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select("total_orders", "trade_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("trade_date")
         .parquet(result_path))
    return write


def start_daily_counts(orders: DataFrame, result_path: str, checkpoint_path: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start keeping the per-date counts of ``orders`` at ``result_path``."""
    writer = (running_counts(orders).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(_upsert_dates(result_path)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def count_available(spark: SparkSession, landing_dir: str, result_path: str, checkpoint_path: str,
                    max_bytes_per_trigger: int | None = None) -> None:
    """Consume every order file present now, then stop."""
    query = start_daily_counts(order_stream(spark, landing_dir, max_bytes_per_trigger=max_bytes_per_trigger),
                               result_path, checkpoint_path)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_daily_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """The result table: trade_date and total_orders."""
    df = spark.read.schema(RESULT_SCHEMA).parquet(result_path)
    return df.select("trade_date", "total_orders")
