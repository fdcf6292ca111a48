"""Numbering rows in order without gathering a large group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir


def ranked_within(rows: DataFrame, group: str, order: list[str], partitions: int | None = None) -> DataFrame:
    """Rows of each ``group`` numbered by ``order``, with the previous row's ``order[0]``.

    Adds ``rank`` (1-based) and ``previous`` (the first ordering column of the
    row before, NULL for the first). A group may be arbitrarily large: rows are
    range-partitioned on (group, order), so one group can span many tasks.
    Each task numbers its run of a group; a small table of runs (one row per
    task and group) gives every run its offset and the last value of the run
    before it. The partitioned rows are checkpointed once: range boundaries come
    from a sample, and both uses must see the same ones.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    n = partitions or rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    keys = [group, *order]
    sorted_rows = (rows.repartitionByRange(int(n), *keys)
                   .sortWithinPartitions(*keys)
                   .withColumn("_task", F.spark_partition_id())
                   .withColumn("_pos", F.monotonically_increasing_id())
                   .checkpoint())
    local = Window.partitionBy("_task", group).orderBy("_pos")
    numbered = sorted_rows.select(
        "*", F.row_number().over(local).alias("_local"),
        F.lag(order[0]).over(local).alias("_lag"))
    runs = (sorted_rows.groupBy("_task", group)
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.max_by(order[0], "_pos").alias("_last")))
    across = Window.partitionBy(group).orderBy("_task")
    offsets = runs.select(
        "_task", F.col(group).alias("_group"),
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
        F.lag("_last").over(across).alias("_before"))
    joined = numbered.join(offsets, (numbered["_task"] == offsets["_task"]) & numbered[group].eqNullSafe(F.col("_group")))
    return joined.select(
        *rows.columns,
        (F.col("_offset") + F.col("_local")).cast("bigint").alias("rank"),
        F.when(F.col("_local") == 1, F.col("_before")).otherwise(F.col("_lag")).alias("previous"))
