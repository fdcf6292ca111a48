"""Job reruns are idempotent, and the physical plans have the intended shape."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from starloom import queries
from starloom.plans import jobs
from starloom.schemas import export_table
from starloom.sources.parquet import MarketplaceTables
from starloom.sources.tables import TableStore


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_build_star_rerun_gives_identical_tables(spark, small_dir):
    store = TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="starloom-rerun-"), "tables"))
    raw = MarketplaceTables(spark, small_dir).raw
    first = jobs.build_star(store, raw)
    before = {name: rows(store.read(name)) for name, _ in first}
    second = jobs.build_star(store, raw)
    assert first == second and len(first) == 16
    assert all(rows(store.read(name)) == before[name] for name, _ in second)
    assert all(len(store.versions(name)) == 2 for name, _ in second)


def test_full_refresh_rerun_gives_identical_report(spark, small_dir):
    work = tempfile.mkdtemp(prefix="starloom-refresh-")
    store = TableStore(spark, os.path.join(work, "tables"))
    lines = queries.landing_lines(spark, small_dir)
    first = jobs.full_refresh(spark, lines, store, os.path.join(work, "clean"))
    second = jobs.full_refresh(spark, lines, store, os.path.join(work, "clean"))
    assert first == second and len(first) == 27
    assert [t for t, _ in first][:11] == [
        "raw_closed_deals", "raw_customers", "raw_geolocation", "raw_marketing_qualified_leads",
        "raw_order_items", "raw_order_payments", "raw_order_reviews", "raw_orders", "raw_products",
        "raw_sellers", "raw_product_category_name"]


def test_category_lookup_is_broadcast(spark, small_dir):
    assert "BroadcastHashJoin" in executed_plan(queries.dim_products(spark, small_dir))


def test_scans_read_only_needed_columns_and_push_filters(spark, small_dir):
    plan = executed_plan(queries.fact_sales(spark, small_dir))
    assert "ReadSchema: struct<order_id:string,product_id:string>" in plan
    assert "ReadSchema: struct<order_id:string,payment_value:string>" in plan
    assert "PushedFilters: [IsNotNull(order_id)]" in plan
    late = executed_plan(queries.late_delivery_rate_by_seller(spark, small_dir))
    assert "EqualTo(order_status,delivered)" in late


def test_hot_key_aggregations_combine_before_the_shuffle(spark, small_dir):
    plan = executed_plan(queries.seller_sales_summary(spark, small_dir))
    assert "partial_count" in plan and "partial_sum" in plan


def test_loading_cleaned_csv_returns_the_rows_written(spark, medium_dir):
    table = export_table("order_reviews")
    lines = jobs.export_lines(queries.landing_lines(spark, medium_dir), "order_reviews")
    written = jobs.cleaned_table(lines, table)
    loaded = queries.csv_load_schema(spark, medium_dir)
    assert loaded.columns == list(table.columns)
    assert rows(loaded) == rows(written) and sum(rows(loaded).values()) > 0


def test_ingested_table_holds_the_cleaned_rows(spark, medium_dir):
    table = export_table("orders")
    lines = jobs.export_lines(queries.landing_lines(spark, medium_dir), "orders")
    assert rows(queries.ingest_table(spark, medium_dir)) == rows(jobs.cleaned_table(lines, table))
