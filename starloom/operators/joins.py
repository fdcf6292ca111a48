"""Join helpers.

``broadcast_if_small`` broadcasts a join side only after proving it small: it
counts at most ``max_rows + 1`` rows of the side (a bounded scan that stops
early) and falls back to the planner's shuffle join, with AQE skew splitting,
when the side is larger.

``fanout_join`` is an inner equi-join for keys that may match many rows on both
sides (n x m output per key). AQE can split a skewed key only when both join
inputs are shuffles, which is not the case once the left side is itself a join.
So the join first counts rows per key on both sides (one aggregation with
map-side partial counts over the key column only). Keys whose n x m output
exceeds ``split_rows`` are spread over a grid of cells: each left row of such a
key goes to one row bucket and every column bucket, each right row to one
column bucket and every row bucket, so every pair meets in exactly one cell and
each cell emits at most ``cell_side`` squared rows. Buckets come from a hash of
the row, so a recomputed task assigns the same buckets. Keys below the bound
keep the plain join; with no hot key the plan is the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir

# Largest lookup side the library broadcasts on its own (rows).
BROADCAST_MAX_ROWS = 1_000_000

# A key whose n x m join output exceeds this many rows is split over cells.
FANOUT_SPLIT_ROWS = 1 << 22

# Rows of one side per cell of a split key; a cell emits at most its square.
FANOUT_CELL_SIDE = 2048


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``F.broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def hot_fanout_keys(left_keys: DataFrame, right_keys: DataFrame, key: str,
                    split_rows: int = FANOUT_SPLIT_ROWS,
                    cell_side: int = FANOUT_CELL_SIDE) -> DataFrame:
    """Keys whose join output exceeds ``split_rows``, with their row and column bucket counts.

    ``left_keys`` and ``right_keys`` need only the ``key`` column; each row is
    one row of that side. Counts are compared as doubles, so no product of
    large counts overflows.
    """
    sides = (left_keys.select(F.col(key), F.lit(1).alias("_left"), F.lit(0).alias("_right"))
             .unionByName(right_keys.select(F.col(key), F.lit(0).alias("_left"), F.lit(1).alias("_right"))))
    counts = (sides.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.sum("_left").alias("_n"), F.sum("_right").alias("_m")))
    side = float(cell_side)
    return (counts.where(F.col("_n").cast("double") * F.col("_m").cast("double") > float(split_rows))
            .select(key, F.ceil(F.col("_n") / side).cast("int").alias("_rows"),
                    F.ceil(F.col("_m") / side).cast("int").alias("_cols")))


def _spread(df: DataFrame, key: str, hot: DataFrame, own: str, other: str) -> DataFrame:
    """``df`` with cell coordinates: one hashed ``own`` bucket, every ``other`` bucket."""
    columns = df.columns
    tagged = df.join(hot, key, "left")
    own_bucket = F.when(F.col(own).isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.col(own)).cast("int"))
    other_buckets = F.when(F.col(other).isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.col(other) - 1))
    return tagged.select(*columns, own_bucket.alias(f"{own}_cell"),
                         F.explode(other_buckets).alias(f"{other}_cell"))


def fanout_join(left: DataFrame, right: DataFrame, key: str, left_keys: DataFrame,
                right_keys: DataFrame, split_rows: int = FANOUT_SPLIT_ROWS,
                cell_side: int = FANOUT_CELL_SIDE) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``key``, spreading keys with a large n x m output.

    ``left_keys`` / ``right_keys`` give one ``key`` row per row of each side
    (a cheap projection of the side's source); the hot-key test runs on them
    once, when the join is built.
    """
    hot = hot_fanout_keys(left_keys, right_keys, key, split_rows, cell_side)
    if hot.limit(1).count() == 0:
        return left.join(right, key, "inner")
    ensure_checkpoint_dir(left.sparkSession)
    hot = broadcast_if_small(hot.checkpoint())
    cells = [key, "_rows_cell", "_cols_cell"]
    joined = _spread(left, key, hot, "_rows", "_cols").join(
        _spread(right, key, hot, "_cols", "_rows"), cells, "inner")
    return joined.select(key, *[c for c in left.columns if c != key],
                         *[c for c in right.columns if c != key])
