"""Keyed upserts into a stored table, in batch or from a stream.

``KeyedTable`` keeps every batch as a folder of its own and never rewrites an
older one, so a batch costs its own size and a crash can lose nothing that was
stored. A batch counts once Spark has marked its folder as complete. Reading takes
the newest row of every key: that of the latest batch, and within a batch the one
that arrived last. The choice is an aggregation with map-side combine, so a key
that is updated very often stays cheap.

Replaying a batch replaces its own folder, so ``start_payments_upsert`` gets
exactly-once results from ``foreachBatch`` and the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.staging import stg_order_payments

ARRIVAL = "_arrival"


class KeyedTable:
    """Rows of ``keys`` and other columns, stored as one Parquet folder per batch under ``root``."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), list(keys)

    def _batches(self) -> list[int]:
        """Numbers of the batches that were written in full."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.root}/batch=*/_SUCCESS")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return sorted(int(f.getPath().getParent().getName().partition("=")[2]) for f in found or [])

    def read(self) -> DataFrame:
        """The newest row of every key."""
        paths = [f"{self.root}/batch={n}" for n in self._batches()]
        rows = self.spark.read.option("basePath", self.root).parquet(*paths)
        columns = [c for c in rows.columns if c not in ("batch", ARRIVAL)]
        newest = F.max_by(F.struct(*columns), F.struct(F.col("batch").cast("long"), ARRIVAL))
        return rows.groupBy(*self.keys).agg(newest.alias("_row")).select("_row.*")

    def upsert(self, batch: DataFrame, number: int | None = None) -> None:
        """Insert or replace the batch's rows by key; of rows with one key the last wins.

        A ``number`` that was used before replaces that batch.
        """
        number = max(self._batches(), default=-1) + 1 if number is None else number
        batch.withColumn(ARRIVAL, F.monotonically_increasing_id()).write.mode("overwrite").parquet(f"{self.root}/batch={number}")


PAYMENT_KEY = ["order_id", "payment_sequential"]


def start_payments_upsert(spark: SparkSession, raw_payments_stream: DataFrame, table: KeyedTable,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Type a stream of raw payment rows and upsert them by (order, payment number)."""
    typed = stg_order_payments(raw_payments_stream)
    writer = (typed.writeStream
              .foreachBatch(lambda df, batch_id: table.upsert(df, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
