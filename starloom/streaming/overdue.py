"""Alerts for orders whose promised date passes without delivery.

Time is that of the events. Open orders wait in state, many to a bucket, and a bucket
has a timer at its earliest promised date. The timer fires once newer events of any
order have come, so an alert needs no event of its own order. A delivery in time takes
the order out of the state, and so does an alert.

A delivery may come before its purchase, or after its alert, when nothing is known of
the order. It is remembered for ``EARLY_DELIVERY`` and then forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

EARLY_DELIVERY = 30 * 24 * 3600 * 1000  # milliseconds
NEVER = 1 << 62  # the time of what has not happened, or is not known
BUCKETS = 1024   # a bucket's orders are looked through at once; a checkpoint keeps its number

ALERT = "order_id string, customer_id string, overdue_since long"
OPEN_ORDERS = "order_id array<string>, customer_id array<string>, promised array<long>, delivered array<long>"
COLUMNS = ["order_id", "customer_id", "promised", "delivered"]


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in new events of a bucket's orders, or its timer; give an alert for each order that is overdue."""
    now = state.getCurrentWatermarkMs()
    known = [pd.DataFrame(dict(zip(COLUMNS, state.get)))] if state.exists else []
    orders = pd.concat([*known, *(events[COLUMNS] for events in batches if len(events))])
    if orders["order_id"].duplicated().any():
        orders = orders.groupby("order_id", sort=False, dropna=False, as_index=False).agg(
            {"customer_id": "first", "promised": "min", "delivered": "min"})
    promised, delivered = orders["promised"], orders["delivered"]
    bought = promised < NEVER
    in_time = bought & (delivered <= promised)
    overdue = bought & ~in_time & ((delivered < NEVER) | (promised <= now))
    due = promised.where(bought, delivered + EARLY_DELIVERY)
    waiting = ~in_time & ~overdue & (due > now)
    if waiting.any():
        left = orders[waiting]
        customers = [c if isinstance(c, str) else None for c in left["customer_id"]]
        state.update((left["order_id"].tolist(), customers, left["promised"].tolist(), left["delivered"].tolist()))
        state.setTimeoutTimestamp(int(due[waiting].min()) - 1)  # it fires when the watermark is past it
    elif state.exists:
        state.remove()
    if overdue.any():
        yield orders.loc[overdue, COLUMNS[:3]].rename(columns={"promised": "overdue_since"})


def overdue_orders(events: DataFrame) -> DataFrame:
    """One alert per order whose promised date has passed without delivery.

    ``events`` is a stream, in order of ``at``. A purchase has ``order_id``,
    ``customer_id`` and ``promised``; a delivery has only ``order_id``. A delivery at
    the promised date is in time. Times count to the millisecond.
    """
    never = F.lit(NEVER)
    # The watermark stays just below the newest event, as events of its very time may follow.
    timed = events.withWatermark("at", "1 millisecond").select(
        "at", "order_id", "customer_id", F.coalesce(F.unix_millis("promised"), never).alias("promised"),
        F.when(F.col("promised").isNull(), F.unix_millis("at")).otherwise(never).alias("delivered"),
        F.pmod(F.xxhash64("order_id"), F.lit(BUCKETS)).alias("bucket"))
    alerts = timed.groupBy("bucket").applyInPandasWithState(
        _follow, ALERT, OPEN_ORDERS, "append", GroupStateTimeout.EventTimeTimeout)
    return alerts.select("order_id", "customer_id", F.timestamp_millis("overdue_since").alias("overdue_since"))
