"""Stored tables that are replaced in full, keeping the old rows if a write fails.

A plain ``mode("overwrite")`` deletes the old table before the new rows are
written, so a failing query (a strict conversion error, say) would leave no
table at all. ``TableStore`` writes each replacement into a new version folder
``<root>/<table>/v<time>-<id>`` and only a version with Spark's ``_SUCCESS``
marker counts; readers take the newest such version. One writer per table is
assumed. Old versions are kept; expiring them is left to the operator.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.session import configure


class TableStore:
    """Named Parquet tables under one root folder, replaced atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")

    # -- file-system access through the session's Hadoop configuration --
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def folder_exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        folder = f"{self.root}/{name}"
        fs, p = self._fs(folder)
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            child = status.getPath()
            child_name = child.getName()
            if status.isDirectory() and child_name.startswith("v") and fs.exists(
                    self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                found.append(child_name)
        return [f"{folder}/{v}" for v in sorted(found)]

    def current_path(self, name: str) -> str | None:
        versions = self.versions(name)
        return versions[-1] if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def rows(self, name: str) -> int:
        return self.read(name).count()

    def replace(self, name: str, df: DataFrame) -> int:
        """Store ``df`` as the new version of ``name``; returns its row count.

        The count is read from the written Parquet files' metadata.

        If the write fails, the exception propagates and the previous version
        stays current; the failed version folder, made by this call, is removed.
        """
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{version}"
        try:
            df.write.mode("errorifexists").parquet(path)
        except Exception:
            fs, p = self._fs(path)
            if fs.exists(p):
                fs.delete(p, True)
            raise
        return self.spark.read.parquet(path).count()

    def register_views(self, names) -> None:
        """Expose the current version of each named table as a temporary view."""
        for name in names:
            if self.exists(name):
                self.read(name).createOrReplaceTempView(name)
