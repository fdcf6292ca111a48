"""Refreshes that readers see as a whole, or not at all.

Each refresh builds its tables in a folder of its own, out of readers' sight. Once they
are all there and pass the audit, one small table, the catalogue, is replaced: it names
the folder of every table. As that is a single atomic step, an interrupted refresh
changes nothing, and readers never find tables of different refreshes side by side.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import RAW_TABLES
from starloom.sources.tables import TableStore

CATALOGUE = "catalogue"
CATALOGUE_SCHEMA = "table string, path string, rows bigint"

# A raw table with a smaller share of the rows that readers see was cut short.
LEAST_SHARE = 0.5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Refresh:
    """What a refresh built, and why it was rejected, if it was."""

    rows: dict[str, int]
    problems: list[str]

    @property
    def accepted(self) -> bool:
        return not self.problems


@dataclass(frozen=True)
class Snapshot:
    """The tables of one refresh, which stay the same while they are read."""

    spark: SparkSession
    paths: dict[str, str]
    rows: dict[str, int]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.paths[name])


def cut_short(built: dict[str, int], visible: dict[str, int], least_share: float = LEAST_SHARE) -> list[str]:
    """One line per raw table that holds too few rows beside the visible one."""
    return [f"{t.name} has {built.get(t.name, 0)} rows, readers see {visible[t.name]}" for t in RAW_TABLES
            if t.name in visible and built.get(t.name, 0) < least_share * visible[t.name]]


class PublishedTables:
    """The tables under ``root`` that readers see."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.catalogue = TableStore(spark, f"{self.root}/published")

    def snapshot(self) -> Snapshot:
        """The tables of the last accepted refresh; none before the first."""
        rows = self.catalogue.read(CATALOGUE).collect() if self.catalogue.exists(CATALOGUE) else []
        return Snapshot(self.spark, {r["table"]: r["path"] for r in rows}, {r["table"]: r["rows"] for r in rows})

    def refresh(self, build: Callable[[TableStore, str], list[tuple[str, int]]]) -> Refresh:
        """Build all tables, and publish them if every raw table came whole.

        ``build`` gets an empty table store and a folder for its working files, and
        returns (table, rows) pairs. If it fails, its error is raised and readers keep
        what they have.
        """
        folder = f"{self.root}/refreshes/{uuid.uuid4().hex}"
        store = TableStore(self.spark, f"{folder}/tables")
        rows = dict(build(store, f"{folder}/work"))
        problems = cut_short(rows, self.snapshot().rows)
        if problems:
            log.warning("refresh rejected: %s", "; ".join(problems))
        else:
            entries = [(name, store.current_path(name), n) for name, n in rows.items()]
            self.catalogue.replace(CATALOGUE, self.spark.createDataFrame(entries, CATALOGUE_SCHEMA))
        return Refresh(rows, problems)
