"""Reading the marketplace tables from a folder of Parquet files.

``MarketplaceTables`` gives lazy DataFrames for the raw tables stored as
``<folder>/<table>.parquet`` and for the staging models applied to them, so an
analytic query reads only the columns and rows its plan needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.staging import STAGING_MODELS
from starloom.session import configure


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class MarketplaceTables:
    """Raw and staged marketplace tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def staged(self, name: str) -> DataFrame:
        raw_name, model = STAGING_MODELS[name]
        return model(self.raw(raw_name))

    def table(self, name: str) -> DataFrame:
        """A raw table, a staging table, or any other table in the folder."""
        if name in STAGING_MODELS:
            return self.staged(name)
        return self.raw(name)
