"""Approximate aggregates, sampling, components and streams against exact answers."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starloom import queries
from starloom.operators import delivery
from starloom.operators.customers import person_orders
from starloom.operators.graph import purchase_edges
from starloom.plans import marts, staging
from starloom.schemas import raw_table
from starloom.sources.parquet import MarketplaceTables
from starloom.streaming import orders as order_streams
from starloom.streaming.upsert import PAYMENT_KEY, KeyedTable, start_payments_upsert


def test_approx_distinct_customers_within_five_percent(spark, medium_dir):
    t = MarketplaceTables(spark, medium_dir)
    exact = dict(person_orders(t.staged("stg_orders"), t.staged("stg_customers"))
                 .groupBy(F.trunc("order_purchase_timestamp", "month").alias("m"))
                 .agg(F.countDistinct("customer_unique_id").alias("n")).collect())
    got = dict(queries.approx_distinct_customers_monthly(spark, medium_dir).collect())
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_quantiles_within_rank_error(spark, medium_dir):
    t = MarketplaceTables(spark, medium_dir)
    states = t.staged("stg_customers").select("customer_id", "customer_state")
    values = defaultdict(list)
    for r in (delivery.delivered_orders(t.staged("stg_orders")).join(states, "customer_id", "left")
              .select("customer_state", "delivery_days").collect()):
        values[r.customer_state].append(r.delivery_days)
    for r in queries.approx_delivery_time_quantiles(spark, medium_dir).collect():
        vals = sorted(values[r.customer_state])
        assert r.orders == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(v < got for v in vals)
            hi = sum(v <= got for v in vals)
            target = q * len(vals)
            slack = 0.01 * len(vals) + 1
            assert lo - slack <= target <= hi + slack, (r.customer_state, q)


def test_approx_top_products_are_the_heaviest(spark, medium_dir):
    items = MarketplaceTables(spark, medium_dir).staged("stg_order_items")
    exact = Counter(dict(items.groupBy("product_id").count().collect()))
    got = {r.product_id: r.est_items for r in queries.approx_top_products(spark, medium_dir).collect()}
    assert len(got) == min(20, len(exact))
    total = sum(exact.values())
    assert all(abs(got[p] - exact[p]) <= 0.001 * total for p in got)
    twentieth = sorted(exact.values(), reverse=True)[len(got) - 1]
    assert all(p in got for p, n in exact.items() if n > twentieth + 0.002 * total)


def test_sample_orders_by_state_sizes(spark, medium_dir):
    t = MarketplaceTables(spark, medium_dir)
    states = t.staged("stg_customers").select("customer_id", "customer_state")
    per_state = Counter(dict(t.staged("stg_orders").join(states, "customer_id", "left")
                             .groupBy("customer_state").count().collect()))
    sample = queries.sample_orders_by_state(spark, medium_dir)
    kept = Counter(dict(sample.groupBy("customer_state").count().collect()))
    for state, n in per_state.items():
        assert abs(kept.get(state, 0) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1, state
    assert sample.select("order_id").distinct().count() == sample.count()
    again = {r.order_id for r in queries.sample_orders_by_state(spark, medium_dir).collect()}
    assert again == {r.order_id for r in sample.collect()}


def union_find_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(m[1] for m in members) for members in groups.values() for n in members}


def test_components_match_union_find(spark, medium_dir):
    t = MarketplaceTables(spark, medium_dir)
    edges = [(("seller", r.seller), ("person", r.person)) for r in
             purchase_edges(t.staged("stg_orders"), t.staged("stg_order_items"),
                            t.staged("stg_customers")).collect()]
    sellers = {("seller", r[0]) for r in t.staged("stg_order_items").select("seller_id").distinct().collect()}
    people = {("person", r[0]) for r in
              t.staged("stg_customers").select("customer_unique_id").distinct().collect()}
    expected = union_find_components(sellers | people, edges)
    got = {(r.kind, r.node): r.component for r in queries.seller_customer_components(spark, medium_dir).collect()}
    assert got == expected


def scratch():
    return tempfile.mkdtemp(prefix="starloom-stream-")


def write_file(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    tmp = path + ".tmp"
    with open(tmp, "w") as f:
        f.write(text)
    os.rename(tmp, path)


def test_payments_upsert_stream(spark):
    work = scratch()
    schema = raw_table("raw_order_payments").schema
    waves = [[("o1", "1", "card", "1", "10.0"), ("o2", "1", "card", "2", "5.0"), ("o2", "1", "card", "2", "5.0")],
             [("o2", "1", "card", "2", "5.0"), ("o3", "1", "boleto", "1", "7.5")]]
    table = KeyedTable(spark, f"{work}/table", PAYMENT_KEY)
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{work}/stage/{i}")
        part = [f for f in os.listdir(f"{work}/stage/{i}") if f.endswith(".parquet")][0]
        os.makedirs(f"{work}/source", exist_ok=True)
        os.rename(f"{work}/stage/{i}/{part}", f"{work}/source/wave-{i}.parquet")
        stream = order_streams.raw_stream(spark, f"{work}/source", schema)
        start_payments_upsert(spark, stream, table, f"{work}/ckpt").awaitTermination()
    got = sorted((r.order_id, r.payment_sequential, float(r.payment_value)) for r in table.read().collect())
    assert got == [("o1", 1, 10.0), ("o2", 1, 5.0), ("o3", 1, 7.5)]


def test_hourly_watermark_drops_rows_beyond_lateness(spark):
    work = scratch()
    schema = raw_table("raw_orders").schema

    def order(oid, ts):
        return (oid, "c", "delivered", ts, None, None, None, ts)
    waves = [[order("a", "2018-01-01 10:05:00"), order("b", "2018-01-01 10:40:00")],
             [order("c", "2018-01-01 20:00:00")],
             [order("e", "2018-01-01 19:10:00")],
             [order("d", "2018-01-01 10:30:00"), order("f", "2018-01-02 09:00:00")]]
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{work}/stage/{i}")
        part = [f for f in os.listdir(f"{work}/stage/{i}") if f.endswith(".parquet")][0]
        os.makedirs(f"{work}/source", exist_ok=True)
        os.rename(f"{work}/stage/{i}/{part}", f"{work}/source/wave-{i}.parquet")
        # The file source takes new files oldest first; space their times apart.
        os.utime(f"{work}/source/wave-{i}.parquet", (1_600_000_000 + i * 10, 1_600_000_000 + i * 10))
    stream = order_streams.raw_stream(spark, f"{work}/source", schema, max_files_per_trigger=1)
    order_streams.start_to_parquet(order_streams.hourly_orders(stream, "2 hours"), f"{work}/sink",
                                   f"{work}/ckpt").awaitTermination()
    got = {r.hour_start.strftime("%H"): r.orders for r in spark.read.parquet(f"{work}/sink").collect()}
    # After order c (20:00) the watermark is 18:00; a batch drops rows older than
    # the watermark its predecessor ended with, so order d (10:30), two batches
    # later, is dropped, while order e (19:10), late but within two hours, counts.
    assert got["10"] == 2 and got["19"] == 1 and got["20"] == 1


def test_incremental_fact_equals_batch_fact(spark, small_dir):
    work = scratch()
    order_streams.use_rocksdb_state(spark)
    t = MarketplaceTables(spark, small_dir)
    names = {"orders": "raw_orders", "items": "raw_order_items", "payments": "raw_order_payments"}
    for k, name in names.items():
        df = t.raw(name).withColumn("_half", F.pmod(F.xxhash64(F.col("order_id")), F.lit(2)))
        for h in (0, 1):
            df.where(F.col("_half") == h).drop("_half").coalesce(1).write.parquet(f"{work}/stage/{k}/{h}")
    order = [("items", 0), ("payments", 0), ("orders", 1), ("items", 1), ("orders", 0), ("payments", 1)]
    for k in names:
        os.makedirs(f"{work}/source/{k}", exist_ok=True)
    for k, h in order:
        folder = f"{work}/stage/{k}/{h}"
        part = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
        os.rename(f"{folder}/{part}", f"{work}/source/{k}/part-{h}.parquet")
        streams = {key: order_streams.raw_stream(spark, f"{work}/source/{key}", raw_table(n).schema)
                   for key, n in names.items()}
        fact = order_streams.incremental_fact_sales(streams["orders"], streams["items"], streams["payments"])
        order_streams.start_to_parquet(fact, f"{work}/sink", f"{work}/ckpt").awaitTermination()
    got = Counter(tuple(r) for r in spark.read.parquet(f"{work}/sink").collect())
    expected = Counter(tuple(r) for r in marts.fact_sales(
        staging.stg_orders(t.raw("raw_orders")), staging.stg_order_items(t.raw("raw_order_items")),
        staging.stg_order_payments(t.raw("raw_order_payments"))).collect())
    assert got == expected
