"""Alerts for overdue orders, over a stream that stops and restarts."""

from __future__ import annotations

import tempfile
from datetime import datetime
from pathlib import Path

from starloom.streaming import overdue
from starloom.streaming.orders import raw_stream, start_to_parquet, use_rocksdb_state
from starloom.streaming.overdue import overdue_orders

EVENT = "at timestamp, order_id string, customer_id string, promised timestamp"


def day(n, hour=0):
    return datetime(2024, 1, n, hour)


WAVES = [
    [(day(1), "in time", "a", day(5)), (day(1), "late", "b", day(4)), (day(2), "never", "c", day(3)),
     (day(2), "at the very time", "d", day(6)), (day(2), "early delivery", "e", day(7)), (day(2, 5), "in time", None, None)],
    [(day(5), "late", None, None), (day(5), "bought too late", "f", day(4)), (day(5), "delivered first", None, None)],
    [(day(6), "at the very time", None, None), (day(6), "delivered first", "g", day(6)), (day(6), "early delivery", None, None)],
    [(day(8), "due at the end", "h", day(9)), (day(9), "open", "i", day(20))],
]
ALERTS = [[], ["bought too late", "late", "never"], [], []]  # new after each wave


def test_each_overdue_order_gives_one_alert(spark):
    work = tempfile.mkdtemp()
    use_rocksdb_state(spark)
    seen = []
    for n, (wave, expected) in enumerate(zip(WAVES, ALERTS)):
        spark.createDataFrame(wave, EVENT).coalesce(1).write.parquet(f"{work}/source/wave={n}")
        events = raw_stream(spark, f"{work}/source", EVENT)
        start_to_parquet(overdue_orders(events), f"{work}/sink", f"{work}/checkpoint").awaitTermination()
        seen += expected
        alerts = spark.read.parquet(f"{work}/sink")
        assert sorted(r.order_id for r in alerts.collect()) == seen
    since = {r.order_id: r.overdue_since for r in alerts.collect()}
    assert since == {"late": day(4), "never": day(3), "bought too late": day(4)}


def test_open_orders_share_the_rows_of_the_state(spark, monkeypatch):
    monkeypatch.setattr(overdue, "BUCKETS", 2)
    work = tempfile.mkdtemp()
    use_rocksdb_state(spark)
    purchases = [(day(1, n), f"order {n}", "a", day(3 + n)) for n in range(9)] + [(day(6), "last", "b", day(20))]
    spark.createDataFrame(purchases, EVENT).write.parquet(f"{work}/source/wave=0")
    query = start_to_parquet(overdue.overdue_orders(raw_stream(spark, f"{work}/source", EVENT)), f"{work}/sink", f"{work}/checkpoint")
    query.awaitTermination()
    assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= 2
    assert {r.order_id for r in spark.read.parquet(f"{work}/sink").collect()} == {"order 0", "order 1", "order 2"}


def test_a_batch_saves_only_its_changes_of_the_state(spark):
    work = tempfile.mkdtemp()
    use_rocksdb_state(spark)
    spark.createDataFrame([(day(1), "waits", "a", day(9))], EVENT).write.parquet(f"{work}/source/wave=0")
    start_to_parquet(overdue_orders(raw_stream(spark, f"{work}/source", EVENT)), f"{work}/sink", f"{work}/checkpoint").awaitTermination()
    assert list(Path(f"{work}/checkpoint/state").rglob("*.changelog"))
