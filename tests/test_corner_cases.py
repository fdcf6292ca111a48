"""Cases worked out by hand: conversions, distances, joins, numbering, upserts and components."""

from __future__ import annotations

import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions import conversions
from starloom.operators.graph import connected_components
from starloom.operators.ordering import ranked_within
from starloom.operators.sales import payment_type_mix
from starloom.plans import marts
from starloom.schemas import export_table
from starloom.sources import csv_files, landing
from starloom.streaming.upsert import KeyedTable


def test_numbers_with_a_trailing_line_break_are_rejected(spark):
    rows = spark.createDataFrame([("12",), ("12\n",)], "x string")
    found = rows.select(conversions.is_integer_text("x"), conversions.is_decimal_text("x")).collect()
    assert [tuple(r) for r in found] == [(True, True), (False, False)]


def test_long_integers_keep_all_digits(spark):
    digits = "9" * 60
    rows = spark.createDataFrame([("000" + digits,), ("+5",), ("-007",), ("000",), ("-0",)], "x string")
    assert [r[0] for r in rows.select(landing.int_text(F.col("x"))).collect()] == [digits, "5", "-7", "0", "0"]


def test_payment_shares_of_a_zero_total_are_null(spark):
    rows = spark.createDataFrame([("o", 1, "voucher", 1, Decimal(0))],
                                 "order_id string, payment_sequential long, payment_type string, payment_installments long, payment_value decimal(38,9)")
    assert payment_type_mix(rows).first()["value_share"] is None


def test_an_order_of_two_items_and_two_payments_sells_four_times(spark):
    at = datetime(2018, 1, 2)
    orders = spark.createDataFrame([("o1", "c1", "delivered", at), ("o2", "c2", "created", at)],
                                   "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp")
    items = spark.createDataFrame([("o1", 1, "p1", "s"), ("o1", 2, "p2", "s"), ("o3", 1, "p1", "s")],
                                  "order_id string, order_item_id long, product_id string, seller_id string")
    payments = spark.createDataFrame([("o1", 1, Decimal(3)), ("o1", 2, Decimal(4))],
                                     "order_id string, payment_sequential long, payment_value decimal(38,9)")
    found = {(r.order_id, r.product_id, int(r.payment_value)) for r in marts.fact_sales(orders, items, payments).collect()}
    assert found == {("o1", "p1", 3), ("o1", "p1", 4), ("o1", "p2", 3), ("o1", "p2", 4)}


def test_ranks_do_not_depend_on_a_reused_shuffle(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(20_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("t"), "id", F.lit("x").alias("more"))
        ranked = ranked_within(rows, "g", ["t", "id"], partitions=7)
        assert ranked.select("g", "rank").distinct().count() == 20_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(edges.union(spark.sql("select 5000L, 5000L"))).collect()
    assert len(found) == 1002 and {r.component for r in found if r.node <= 1000} == {0}


def test_the_last_row_of_a_key_wins_and_replays_change_nothing(spark):
    table = KeyedTable(spark, tempfile.mkdtemp() + "/t", ["k"])
    first = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k int, v string").coalesce(1)
    table.upsert(first, 0)
    table.upsert(spark.createDataFrame([(2, "d")], "k int, v string"), 1)
    table.upsert(first, 0)
    assert sorted(map(tuple, table.read().collect())) == [(1, "b"), (2, "d")]


def test_cleaned_csv_keeps_odd_fields_and_rejects_short_lines(spark):
    table = export_table("sellers")
    rows = [("#1", 'a "b"', "x\ry", " z "), ("2", "a,b", "\\", None)]  # made up to be awkward
    folder = tempfile.mkdtemp() + "/csv"
    csv_files.write_clean_csv(spark.createDataFrame(rows, table.schema).coalesce(1), folder)
    assert any(r.value.startswith("#1,") for r in spark.read.option("lineSep", "\n").text(folder).collect())
    assert sorted(map(tuple, csv_files.load_clean_csv(spark, folder, table).collect())) == sorted(rows)
    short = tempfile.mkdtemp() + "/short"
    spark.createDataFrame([("a,b,c,d\n1,2,3",)], "value string").write.text(short)
    for read in (lambda df: df.count(), lambda df: df.select("seller_id").collect()):
        with pytest.raises(Exception):
            read(csv_files.load_clean_csv(spark, short, table))
