"""Writing intermediate tables where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.session import new_work_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Later stages start from the files, so a lost executor costs no recomputation
    of what came before, and the plan does not grow. The shuffle files behind
    ``df`` are dropped at once: Spark keeps them until the driver collects its
    garbage, which may be long after.
    """
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)
