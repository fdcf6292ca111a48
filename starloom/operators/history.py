"""The history of a table that is reloaded in full each time.

``TableHistory`` keeps, for every key, one row per version with the period in which
it held. The current versions are one table, replaced by each load; versions that a
load ends go to a folder of that load's own and are never rewritten. A load therefore
costs its own size, however long the history has grown.

A load writes the ended versions first. They count only once the new current table,
which carries the time of the last load, has replaced the old one: until then readers
see the previous state, and a load that died is simply run again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.merge import check_unique_keys
from starloom.sources.tables import TableStore


class TableHistory:
    """Versions of the rows of one table, told apart by ``keys``, in a table store."""

    def __init__(self, store: TableStore, name: str, keys: list[str]):
        self.store, self.name, self.keys = store, name, list(keys)

    def _ended_root(self) -> str:
        return f"{self.store.root}/{self.name}_ended"

    def last_load(self) -> int | None:
        """The time of the last load that was applied, in microseconds since 1970."""
        if not self.store.exists(self.name):
            return None
        return self.store.read(self.name).select(F.unix_micros(F.max("loaded_at"))).first()[0]

    def update(self, load: DataFrame, at: datetime) -> None:
        """Apply the full reload ``load``, taken at ``at``.

        A row with a new key opens a version. One that differs from its key's current
        version in any column (NULL equals NULL) ends that version and opens another.
        An equal row changes nothing, and a key that the load lacks keeps its version.
        A load that was applied already is left alone; one older than the last, or
        with a key twice, is an error.
        """
        last, time = self.last_load(), round(at.timestamp() * 1_000_000)
        if last is not None and time <= last:
            if time < last:
                raise ValueError(f"the load of {at} is older than the last one")
            return
        check_unique_keys(load, self.keys)
        columns = load.columns
        fresh = load.select(*self.keys, F.struct(*columns).alias("new"))
        if last is None:
            current = fresh.select("new.*", F.lit(at).alias("valid_from"))
        else:
            known = self.store.read(self.name)
            known = known.select(*self.keys, F.struct(*columns).alias("old"), "valid_from")
            same_key = [F.col(f"known.{k}").eqNullSafe(F.col(f"fresh.{k}")) for k in self.keys]
            both = known.alias("known").join(fresh.alias("fresh"), same_key, "full").select("old", "new", "valid_from")
            changed = F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))
            ended = both.where(changed).select("old.*", "valid_from", F.lit(at).alias("valid_to"))
            ended.write.mode("overwrite").parquet(f"{self._ended_root()}/load={time}")
            row = F.coalesce("new", "old")
            opened = F.when(changed | F.col("old").isNull(), F.lit(at)).otherwise(F.col("valid_from"))
            current = both.select(row.alias("row"), opened.alias("valid_from")).select("row.*", "valid_from")
        self.store.replace(self.name, current.withColumn("loaded_at", F.lit(at)))

    def read(self) -> DataFrame:
        """Every version with ``valid_from`` and ``valid_to``, which is NULL while current."""
        current = self.store.read(self.name)
        versions = current.drop("loaded_at").withColumn("valid_to", F.lit(None).cast("timestamp"))
        if not self.store.folder_exists(self._ended_root()):
            return versions
        ended = (self.store.spark.read.schema(versions.schema).option("recursiveFileLookup", "true")
                 .parquet(self._ended_root()).where(F.col("valid_to") <= F.timestamp_micros(F.lit(self.last_load()))))
        return versions.unionByName(ended)
