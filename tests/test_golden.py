"""Golden cases for cleaning, normalization, conversions, joins and loads.

Inputs are small rows built here, including odd ones (ragged lines, null
tokens, quoted commas, bad timestamps, NULL keys, repeated rows).
"""

from __future__ import annotations

import decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starloom.functions import conversions as conv
from starloom.plans import jobs, marts, staging
from starloom.schemas import RAW_TABLES, export_table
from starloom.sources import csv_files, landing
from starloom.sources.tables import TableStore


def lines_df(spark, path, texts):
    return spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(texts)], landing.LINE_COLUMNS)


# --- quote-blind cleaning -------------------------------------------------------------

RAGGED = ["k,m,z", "a,ok,x", 'b,"one, two",x', "c,short", "", 'd,"q",x', "e,NA,", "f,p,q,",
          'g,"first', 'second",x', "h, NA ,Null"]


def test_ragged_lines_are_dropped_or_padded(spark):
    got = landing.clean_lines(lines_df(spark, "landing/t/t_000.csv", RAGGED)).orderBy("line_no").collect()
    assert [r.fields for r in got] == [
        ["a", "ok", "x"], ["c", "short", None], ["d", '"q"', "x"], ["e", None, None],
        ["g", '"first', None], ['second"', "x", None], ["h", " NA ", "Null"]]
    assert [r.line_no for r in got] == [2, 4, 6, 7, 9, 10, 11]


def test_fixed_width_cleaning_matches_header_width(spark):
    df = lines_df(spark, "landing/t/t_000.csv", RAGGED)
    assert landing.clean_lines(df, width=3).collect() == landing.clean_lines(df).collect()


def test_every_null_token_becomes_null(spark):
    texts = ["a"] + list(landing.NULL_TOKENS) + ["NAN", " null"]
    got = landing.clean_lines(lines_df(spark, "landing/t/t_000.csv", texts)).orderBy("line_no").collect()
    values = [r.fields[0] for r in got]
    # The empty line is dropped; every other token is NULL; near-misses stay.
    assert values == [None] * (len(landing.NULL_TOKENS) - 1) + ["NAN", " null"]


def test_line_report_counts(spark):
    got = landing.line_report(lines_df(spark, "landing/t/t_000.csv", RAGGED)).first()
    assert (got.export, got.lines, got.blank, got.too_long, got.padded, got.kept) == ("t", 11, 1, 2, 3, 7)


# --- column normalization ------------------------------------------------------------

NORMALIZE_CASES = [
    (["01037", "20000"], ["1037", "20000"]),
    (["3", "NA"], ["3.0", None]),
    (["58.90", "7"], ["58.9", "7.0"]),
    (["12345678.50", "0.00010"], ["12345678.5", "0.0001"]),
    (["TRUE", "false"], ["True", "False"]),
    (["007", "12f"], ["007", "12f"]),
    (["1e-05", "-2.5"], ["1e-05", "-2.5"]),
    (["1e16", "0"], ["1e+16", "0.0"]),
]


@pytest.mark.parametrize("values,expected", NORMALIZE_CASES)
def test_column_normalization(spark, values, expected):
    df = lines_df(spark, "landing/t/t_000.csv", ["v"] + values)
    got = landing.normalize_columns(landing.clean_lines(df)).orderBy("line_no").collect()
    assert [r.fields[0] for r in got] == expected


def test_columns_are_judged_per_export_over_all_files(spark):
    rows = [("landing/a/a_000.csv", 1, "v"), ("landing/a/a_000.csv", 2, "1"),
            ("landing/a/a_001.csv", 1, "v"), ("landing/a/a_001.csv", 2, "2.5"),
            ("landing/b/b_000.csv", 1, "v"), ("landing/b/b_000.csv", 2, "1")]
    df = spark.createDataFrame(rows, landing.LINE_COLUMNS)
    got = {(r.path, r.fields[0]) for r in landing.normalize_columns(landing.clean_lines(df)).collect()}
    assert got == {("landing/a/a_000.csv", "1.0"), ("landing/a/a_001.csv", "2.5"),
                   ("landing/b/b_000.csv", "1")}


# --- conversions -------------------------------------------------------------------


def convert(spark, fn, value):
    return spark.createDataFrame([(value,)], "v string").select(fn(F.col("v")).alias("out")).first().out


@pytest.mark.parametrize("value,expected", [
    ("58.9", decimal.Decimal("58.900000000")), ("1e-05", decimal.Decimal("0.000010000")),
    ("-0.0000000005", decimal.Decimal("-0.000000001")), (None, None)])
def test_decimal_conversion(spark, value, expected):
    assert convert(spark, conv.to_decimal_strict, value) == expected


@pytest.mark.parametrize("bad", ['"1.5"', "1,5", "12f", " 1.5"])
def test_decimal_conversion_rejects(spark, bad):
    with pytest.raises(Exception, match="conversion error"):
        convert(spark, conv.to_decimal_strict, bad)


def test_integer_conversion(spark):
    assert convert(spark, conv.to_long_strict, "3") == 3
    with pytest.raises(Exception, match="conversion error"):
        convert(spark, conv.to_long_strict, "3.0")


@pytest.mark.parametrize("value,expected", [
    ("2018-01-02 03:04:05", "2018-01-02 03:04:05"), ("2018-1-2  3:4:5", "2018-01-02 03:04:05"),
    (" 2018-3-7 9:05:00 ", "2018-03-07 09:05:00")])
def test_timestamp_parsing(spark, value, expected):
    got = convert(spark, conv.parse_timestamp_strict, value)
    assert got.strftime("%Y-%m-%d %H:%M:%S") == expected


@pytest.mark.parametrize("bad", ["2018-01-02", "2018-02-30 00:00:00", "2018-01-02T03:04:05",
                                 "2018-01-02 03:04:05.5", "31/12/2017 10:00", "not a date",
                                 "2018-01-02 03:04:60"])
def test_timestamp_strict_fails_and_safe_gives_null(spark, bad):
    with pytest.raises(Exception, match="conversion error"):
        convert(spark, conv.parse_timestamp_strict, bad)
    assert convert(spark, conv.parse_timestamp_safe, bad) is None


# --- joins ---------------------------------------------------------------------------

ORDER_COLS = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
    "order_approved_at string, order_delivered_carrier_date string, "
    "order_delivered_customer_date string, order_estimated_delivery_date string")


def test_fact_sales_fan_out(spark):
    ts = "2018-01-01 00:00:00"
    orders = spark.createDataFrame(
        [(o, "c", s, ts, None, None, None, ts) for o, s in
         [("o1", "delivered"), ("o2", "delivered"), ("o3", "delivered"), ("o4", "delivered"),
          ("o5", "delivered"), ("o6", "canceled"), (None, "delivered")]], ORDER_COLS)
    items = spark.createDataFrame(
        [(o, "1", p, "s", ts, "1.0", "1.0") for o, p in
         [("o1", "p1"), ("o2", "p1"), ("o2", "p2"), ("o3", "p1"), ("o3", "p1"), ("o5", "p2"),
          ("o6", "p3"), ("o7", "p1"), (None, "p1")]],
        "order_id string, order_item_id string, product_id string, seller_id string, "
        "shipping_limit_date string, price string, freight_value string")
    payments = spark.createDataFrame(
        [(o, "1", "card", "1", v) for o, v in
         [("o1", "10"), ("o2", "5"), ("o2", "7"), ("o2", "8"), ("o3", "30"), ("o4", "9"),
          ("o6", "4"), ("o7", "6"), (None, "2")]],
        "order_id string, payment_sequential string, payment_type string, "
        "payment_installments string, payment_value string")
    fact = marts.fact_sales(staging.stg_orders(orders), staging.stg_order_items(items),
                            staging.stg_order_payments(payments))
    rows = fact.collect()
    assert len(rows) == 10
    assert sum(r.payment_value for r in rows) == 114
    assert sum(1 for r in rows if r.order_id == "o3") == 2
    dim = marts.dim_orders(staging.stg_orders(orders), staging.stg_order_items(items),
                           staging.stg_order_payments(payments))
    assert dim.count() == 10


def test_category_lookup(spark):
    products = spark.createDataFrame(
        [("p1", "casa"), ("p2", "jogos"), ("p3", None), ("p4", "Casa")],
        "product_id string, product_category_name string")
    names = spark.createDataFrame([("casa", "home"), ("jogos", "games"), ("jogos", "toys")],
                                  "product_category_name string, product_category_name_english string")
    got = sorted(tuple(r) for r in marts.dim_products(products, names).collect())
    assert got == [("p1", "home"), ("p2", "games"), ("p2", "toys")]


# --- files and loads ----------------------------------------------------------------


def scratch():
    return tempfile.mkdtemp(prefix="starloom-test-")


def test_read_landing_lines_numbers_lines_across_splits(spark):
    root = os.path.join(scratch(), "landing")
    os.makedirs(os.path.join(root, "t"))
    texts = ["k,v"] + [f"key{i},{'x' * (i % 50)}" for i in range(3000)]
    with open(os.path.join(root, "t", "t_000.csv"), "w") as f:
        f.write("\n".join(texts) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = landing.read_landing_lines(spark, root)
        assert df.rdd.getNumPartitions() > 5
        got = sorted((r.line_no, r.line) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == [(i + 1, t) for i, t in enumerate(texts)]
    assert df.select("path").distinct().first().path == "landing/t/t_000.csv"


def test_cleaned_csv_round_trip(spark):
    table = export_table("order_reviews")
    values = [("r1", "o1", "5", None, 'he said "great", thanks', "2018-01-01 00:00:00", None),
              ("r2", "o2", "1", "#1", " leading and trailing ", "x", "y"),
              ("r2", "o2", "1", "#1", " leading and trailing ", "x", "y")]
    df = spark.createDataFrame(values, table.schema)
    folder = os.path.join(scratch(), "reviews")
    csv_files.write_clean_csv(df, folder)
    back = csv_files.load_clean_csv(spark, folder, table)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    text = "".join(open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.endswith(".csv"))
    assert '"he said ""great"", thanks"' in text


def test_load_with_wrong_field_count_fails(spark):
    folder = os.path.join(scratch(), "bad")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write("a,b\n1,2,3,4,5,6,7\n1,2\n")
    with pytest.raises(Exception):
        csv_files.load_clean_csv(spark, folder, export_table("order_reviews")).collect()


def test_table_store_keeps_old_rows_when_a_write_fails(spark):
    store = TableStore(spark, os.path.join(scratch(), "tables"))
    assert store.replace("t", spark.createDataFrame([("1",), ("2",), ("3",)], "v string")) == 3
    assert store.replace("t", spark.createDataFrame([("4",), ("5",)], "v string")) == 2
    bad = spark.createDataFrame([("x",)], "v string").select(
        conv.to_long_strict(F.col("v"), "t.v").alias("v"))
    with pytest.raises(Exception, match="conversion error"):
        store.replace("t", bad)
    assert sorted(r.v for r in store.read("t").collect()) == ["4", "5"]
    assert len(store.versions("t")) == 2


def landing_for(spark, tables, rows_per_table=2, widen=None):
    rows = []
    for t in tables:
        path = f"landing/{t.export}/{t.export}_000.csv"
        header = ",".join(t.columns) + (",extra" if t.export == widen else "")
        rows.append((path, 1, header))
        for i in range(rows_per_table):
            rows.append((path, i + 2, ",".join(f"{c}{i}" for c in t.columns)))
    return spark.createDataFrame(rows, landing.LINE_COLUMNS)


def test_ingest_all_stops_at_first_failure(spark):
    work = scratch()
    store = TableStore(spark, os.path.join(work, "tables"))
    report = jobs.ingest_all(spark, landing_for(spark, RAW_TABLES), store, os.path.join(work, "clean"))
    assert [t for t, _ in report] == [t.name for t in RAW_TABLES] and all(n == 2 for _, n in report)
    before = {t.name: store.current_path(t.name) for t in RAW_TABLES}
    third = RAW_TABLES[2]
    with pytest.raises(jobs.ExportHeaderError):
        jobs.ingest_all(spark, landing_for(spark, RAW_TABLES, widen=third.export), store,
                        os.path.join(work, "clean"))
    after = {t.name: store.current_path(t.name) for t in RAW_TABLES}
    assert [after[t.name] != before[t.name] for t in RAW_TABLES] == [True, True] + [False] * 9


def test_missing_export_fails(spark):
    work = scratch()
    store = TableStore(spark, os.path.join(work, "tables"))
    with pytest.raises(FileNotFoundError):
        jobs.ingest_export(spark, landing_for(spark, RAW_TABLES[:1]), "orders", store, work)


def test_header_only_export_gives_empty_table_and_names_bind_by_position(spark):
    work = scratch()
    store = TableStore(spark, os.path.join(work, "tables"))
    sellers = export_table("sellers")
    only_header = spark.createDataFrame([("landing/sellers/s.csv", 1, "a,b,c,d")], landing.LINE_COLUMNS)
    assert jobs.ingest_export(spark, only_header, "sellers", store, work) == 0
    assert store.read("raw_sellers").columns == list(sellers.columns)
    renamed = spark.createDataFrame([("landing/sellers/s.csv", 1, "a,b,c,d"),
                                     ("landing/sellers/s.csv", 2, "s1,01037,city,SP")],
                                    landing.LINE_COLUMNS)
    assert jobs.ingest_export(spark, renamed, "sellers", store, work) == 1
    assert tuple(store.read("raw_sellers").first()) == ("s1", "1037", "city", "SP")


def test_unknown_table_read_fails(spark):
    with pytest.raises((FileNotFoundError, AnalysisException)):
        TableStore(spark, os.path.join(scratch(), "none")).read("missing")
