"""Hot keys: one group holding most rows must give the same answer as a plain computation."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from starloom.operators.ordering import ranked_within


def test_ranked_within_splits_a_hot_group_across_tasks(spark):
    random.seed(5)
    base = datetime.datetime(2018, 1, 1)
    rows = [("hot", f"o{i:05d}", base + datetime.timedelta(minutes=random.randint(0, 5000)))
            for i in range(6000)]
    rows += [(f"p{i % 37}", f"x{i:05d}", base + datetime.timedelta(minutes=random.randint(0, 5000)))
             for i in range(900)]
    df = spark.createDataFrame(rows, "person string, order_id string, ts timestamp")
    ranked = ranked_within(df, "person", ["ts", "order_id"], partitions=16)
    spread = (df.repartitionByRange(16, "person", "ts", "order_id").where("person = 'hot'")
              .select(F.spark_partition_id()).distinct().count())
    assert spread > 4
    got = {r.order_id: (r.rank, r.previous) for r in ranked.collect()}
    expected = {}
    by_person = {}
    for person, oid, ts in rows:
        by_person.setdefault(person, []).append((ts, oid))
    for person, items in by_person.items():
        items.sort()
        for i, (ts, oid) in enumerate(items):
            expected[oid] = (i + 1, items[i - 1][0] if i else None)
    assert got == expected


def test_fanout_join_spreads_a_hot_key_and_keeps_every_pair(spark):
    from collections import Counter

    from starloom.operators.joins import fanout_join, hot_fanout_keys

    # Made-up rows: key "hot" has 300 left and 120 right rows; repeats and NULL keys included.
    left = [("hot", i, f"a{i % 7}") for i in range(300)] + [("k1", 1, "x"), ("k1", 1, "x"),
                                                          ("k2", 2, "y"), (None, 3, "z")]
    right = [("hot", j * 1.5) for j in range(120)] + [("k1", 9.0), ("k1", 9.0), ("k3", 4.0),
                                                     (None, 5.0)]
    ldf = spark.createDataFrame(left, "k string, n int, tag string")
    rdf = spark.createDataFrame(right, "k string, v double")
    hot = {r.k: (r._rows, r._cols) for r in hot_fanout_keys(ldf.select("k"), rdf.select("k"), "k",
                                                            split_rows=1000, cell_side=40).collect()}
    assert hot == {"hot": (8, 3)}
    joined = fanout_join(ldf, rdf, "k", ldf.select("k"), rdf.select("k"), split_rows=1000, cell_side=40)
    assert joined.columns == ["k", "n", "tag", "v"]
    expected = Counter((lk, n, tag, v) for lk, n, tag in left for rk, v in right
                       if lk is not None and lk == rk)
    assert Counter(tuple(r) for r in joined.collect()) == expected
    # Small test shuffles would otherwise be merged into one partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = joined.where("k = 'hot'").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tasks > 4


def test_fanout_join_without_hot_keys_is_the_plain_join(spark):
    from starloom.operators.joins import fanout_join

    ldf = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3)], "k string, n int")
    rdf = spark.createDataFrame([("b", 1.0), ("c", 2.0)], "k string, v double")
    joined = fanout_join(ldf, rdf, "k", ldf.select("k"), rdf.select("k"))
    assert "_rows_cell" not in joined.columns
    assert sorted(tuple(r) for r in joined.collect()) == [("b", 2, 1.0), ("b", 3, 1.0)]
