"""Streams of orders: hourly counts under a watermark, and the incremental sales fact.

``hourly_orders`` counts orders per purchase hour with an event-time
watermark: an hour's count is final, and emitted, once the stream's newest
purchase time passes the hour's end by the allowed lateness; rows arriving
later than that are dropped. The aggregation state holds only open hours.

``incremental_fact_sales`` joins the order, item and payment streams as the
batch sales fact does, at item x payment grain. Matching rows may arrive in
any order and any time apart, so the joins keep every row in state (no
watermark); the RocksDB state store keeps that state on local disk with
checkpointed changes instead of on the JVM heap.

Both write to Parquet file sinks, whose commit log makes the output exactly
once across restarts from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.staging import stg_order_items, stg_order_payments, stg_orders

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def hourly_orders(raw_orders_stream: DataFrame, lateness: str = "6 hours") -> DataFrame:
    """Orders per purchase hour from a raw order stream, with a watermark of ``lateness``."""
    orders = stg_orders(raw_orders_stream).select("order_id", "order_purchase_timestamp")
    return (orders.withWatermark("order_purchase_timestamp", lateness)
            .groupBy(F.window("order_purchase_timestamp", "1 hour").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"))
            .select(F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"),
                    "orders"))


def incremental_fact_sales(raw_orders_stream: DataFrame, raw_items_stream: DataFrame,
                           raw_payments_stream: DataFrame) -> DataFrame:
    """The sales fact from three raw streams, typed as staging types them."""
    orders = stg_orders(raw_orders_stream).select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_status")
    items = stg_order_items(raw_items_stream).select(F.col("order_id").alias("i_order_id"), "product_id")
    payments = stg_order_payments(raw_payments_stream).select(
        F.col("order_id").alias("p_order_id"), "payment_value")
    joined = (orders.join(items, orders.order_id == items.i_order_id, "inner")
              .join(payments, orders.order_id == payments.p_order_id, "inner"))
    return joined.select("order_id", "customer_id", "order_purchase_timestamp", "product_id",
                         "payment_value", "order_status")


def start_to_parquet(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "append",
                     available_now: bool = True) -> StreamingQuery:
    """Write a streaming DataFrame to a Parquet file sink (exactly once)."""
    writer = (stream.writeStream.format("parquet").outputMode(output_mode)
              .option("path", path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, where each batch saves only its changes (takes effect for new checkpoints)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def raw_stream(spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int | None = None):
    """A stream of raw rows from the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
