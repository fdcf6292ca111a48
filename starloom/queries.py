"""Queries over a folder of marketplace tables, each a function of (spark, folder).

Each function reads the raw tables it needs from ``folder`` (Parquet, one file
per table), applies the staging models in the same plan and returns a lazy
DataFrame. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import (approx, baskets, customers, delivery, forecast, graph, leads, names,
                                quality, release, sales, track_record)
from starloom.plans import jobs, marts
from starloom.schemas import RAW_TABLES, export_table
from starloom.session import configure, new_work_folder
from starloom.sources import csv_files, landing, records
from starloom.sources.parquet import MarketplaceTables, read_table
from starloom.sources.tables import TableStore

# --- staging -----------------------------------------------------------------


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    return MarketplaceTables(spark, folder).staged("stg_customers")


def stg_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    return MarketplaceTables(spark, folder).staged("stg_geolocation")


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return MarketplaceTables(spark, folder).staged("stg_order_items")


def stg_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    return MarketplaceTables(spark, folder).staged("stg_order_payments")


def stg_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return MarketplaceTables(spark, folder).staged("stg_order_reviews")


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    return MarketplaceTables(spark, folder).staged("stg_orders")


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    return MarketplaceTables(spark, folder).staged("stg_products")


def stg_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return MarketplaceTables(spark, folder).staged("stg_sellers")


def stg_product_category_name_translation(spark: SparkSession, folder: str) -> DataFrame:
    return MarketplaceTables(spark, folder).staged("stg_product_category_name_translation")


# --- star schema -------------------------------------------------------------


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_customers(MarketplaceTables(spark, folder).staged("stg_customers"))


def dim_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_geolocation(MarketplaceTables(spark, folder).staged("stg_geolocation"))


def dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_sellers(MarketplaceTables(spark, folder).staged("stg_sellers"))


def dim_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_reviews(MarketplaceTables(spark, folder).staged("stg_order_reviews"))


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return marts.dim_products(t.staged("stg_products"),
                              t.staged("stg_product_category_name_translation"))


def dim_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return marts.dim_orders(t.staged("stg_orders"), t.staged("stg_order_items"),
                            t.staged("stg_order_payments"))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return marts.fact_sales(t.staged("stg_orders"), t.staged("stg_order_items"),
                            t.staged("stg_order_payments"))


# --- landing exports ------------------------------------------------------------


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landing files' text as (path, line_no, line), stored under ``folder``."""
    return read_table(configure(spark), folder, "landing_lines")


def clean_landing_file(spark: SparkSession, folder: str) -> DataFrame:
    """Landing data lines split into fields by the quote-blind cleaner."""
    return landing.clean_lines(landing_lines(spark, folder))


def csv_infer_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned fields rewritten in the canonical text of each column's inferred type."""
    return landing.normalize_columns(landing.clean_lines(landing_lines(spark, folder)))


def landing_bad_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: lines in all, blank, too long, padded and kept."""
    return landing.line_report(landing_lines(spark, folder))


def write_cleaned_exports(spark: SparkSession, folder: str, clean_root: str) -> None:
    """Write every export's normalized rows as cleaned CSV under ``clean_root/<export>``."""
    _, written, failure = jobs.write_cleaned_exports(landing_lines(spark, folder), list(RAW_TABLES),
                                                     clean_root)
    for future in written:
        future.result()
    if failure is not None:
        raise failure


def csv_write_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned CSV of every export, as the (export, line) data lines written."""
    clean_root = new_work_folder(spark, "cleaned")
    write_cleaned_exports(spark, folder, clean_root)
    return csv_files.written_lines(spark, clean_root)


def csv_load_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The review export written as cleaned CSV, loaded back under its declared schema."""
    table = export_table("order_reviews")
    clean_folder = f"{new_work_folder(spark, 'cleaned')}/{table.export}"
    lines = jobs.export_lines(landing_lines(spark, folder), table.export)
    jobs.check_export(lines, table)
    csv_files.write_clean_csv(jobs.cleaned_table(lines, table), clean_folder)
    return csv_files.load_clean_csv(spark, clean_folder, table)


def load_valid_files(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the landing files that are valid quoted CSV throughout, loaded without the cleaner."""
    store = TableStore(spark, f"{new_work_folder(spark, 'valid-files')}/tables")
    records.load_valid_files(store, landing_lines(spark, folder))
    return store.read("landing_records")


def recover_quoted_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Landing reviews with their quoted commas and line breaks intact."""
    store = TableStore(spark, f"{new_work_folder(spark, 'reviews')}/tables")
    records.recover_reviews(store, landing_lines(spark, folder))
    return store.read("recovered_reviews")


def _ingest_one(spark: SparkSession, folder: str, export: str) -> DataFrame:
    work = new_work_folder(spark, "ingest")
    store = TableStore(spark, f"{work}/tables")
    jobs.ingest_export(spark, landing_lines(spark, folder), export, store, f"{work}/cleaned")
    return store.read(export_table(export).name)


def ingest_table(spark: SparkSession, folder: str) -> DataFrame:
    """The orders export ingested: the rows raw_orders holds afterwards."""
    return _ingest_one(spark, folder, "orders")


def raw_closed_deals(spark: SparkSession, folder: str) -> DataFrame:
    """The won-lead export ingested into its all-string raw table."""
    return _ingest_one(spark, folder, "closed_deals")


def raw_marketing_qualified_leads(spark: SparkSession, folder: str) -> DataFrame:
    """The marketing-lead export ingested into its all-string raw table."""
    return _ingest_one(spark, folder, "marketing_qualified_leads")


def ingest_all(spark: SparkSession, folder: str) -> DataFrame:
    """All eleven exports ingested in order; rows per raw table."""
    work = new_work_folder(spark, "ingest")
    store = TableStore(spark, f"{work}/tables")
    report = jobs.ingest_all(spark, landing_lines(spark, folder), store, f"{work}/cleaned")
    return jobs.report_frame(spark, report)


def build_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The nine staging tables stored from the folder's raw tables; rows per table."""
    store = TableStore(spark, f"{new_work_folder(spark, 'warehouse')}/tables")
    report = jobs.build_staging(store, MarketplaceTables(spark, folder).raw)
    return jobs.report_frame(spark, report)


def build_star(spark: SparkSession, folder: str) -> DataFrame:
    """Staging, then the six dimensions and the fact, stored; rows per table."""
    store = TableStore(spark, f"{new_work_folder(spark, 'warehouse')}/tables")
    report = jobs.build_star(store, MarketplaceTables(spark, folder).raw)
    return jobs.report_frame(spark, report)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run over the landing exports: 27 tables and their rows."""
    work = new_work_folder(spark, "refresh")
    store = TableStore(spark, f"{work}/tables")
    report = jobs.full_refresh(spark, landing_lines(spark, folder), store, f"{work}/cleaned")
    return jobs.report_frame(spark, report)


# --- delivery and order lifecycle -------------------------------------------------


def delivery_delay_by_state(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return delivery.delivery_delay_by_state(t.staged("stg_orders"), t.staged("stg_customers"))


def late_delivery_rate_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return delivery.late_delivery_rate_by_seller(t.staged("stg_orders"), t.staged("stg_order_items"))


def review_score_vs_delay(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return delivery.review_score_vs_delay(t.staged("stg_orders"), t.staged("stg_order_reviews"))


def review_response_time(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.review_response_time(MarketplaceTables(spark, folder).staged("stg_order_reviews"))


def review_text_quality(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.review_text_quality(MarketplaceTables(spark, folder).staged("stg_order_reviews"))


def review_word_scores(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.review_word_scores(MarketplaceTables(spark, folder).staged("stg_order_reviews"))


def order_status_daily(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.order_status_daily(MarketplaceTables(spark, folder).staged("stg_orders"))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return delivery.basket_size_distribution(t.staged("stg_orders"), t.staged("stg_order_items"))


# --- customers --------------------------------------------------------------------


def customer_repeat_purchase(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return customers.customer_repeat_purchase(t.staged("stg_orders"), t.staged("stg_customers"))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return customers.customer_rfm(t.staged("stg_orders"), t.staged("stg_order_payments"),
                                  t.staged("stg_customers"))


def cohort_retention_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return customers.cohort_retention_monthly(t.staged("stg_orders"), t.staged("stg_customers"))


def customer_order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return customers.customer_order_sequence(t.staged("stg_orders"), t.staged("stg_customers"))


# --- sales ------------------------------------------------------------------------


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return sales.monthly_revenue(t.staged("stg_orders"), t.staged("stg_order_payments"))


def orders_order_grain(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return sales.orders_order_grain(t.staged("stg_orders"), t.staged("stg_order_items"),
                                    t.staged("stg_order_payments"))


def order_value_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return sales.order_value_reconciliation(t.staged("stg_orders"), t.staged("stg_order_items"),
                                            t.staged("stg_order_payments"))


def seller_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return sales.seller_sales_summary(t.staged("stg_orders"), t.staged("stg_order_items"),
                                      t.staged("stg_sellers"))


def top_sellers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_sellers_by_revenue(seller_sales_summary(spark, folder))


def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return sales.category_sales(t.staged("stg_orders"), t.staged("stg_order_items"),
                                t.staged("stg_products"),
                                t.staged("stg_product_category_name_translation"))


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return forecast.category_demand_forecast(t.staged("stg_orders"), t.staged("stg_order_items"), t.staged("stg_products"),
                                             t.staged("stg_product_category_name_translation"))


def freight_ratio_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return sales.freight_ratio_by_category(t.staged("stg_orders"), t.staged("stg_order_items"),
                                           t.staged("stg_products"),
                                           t.staged("stg_product_category_name_translation"))


def payment_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return sales.payment_type_mix(MarketplaceTables(spark, folder).staged("stg_order_payments"))


def installment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return sales.installment_distribution(MarketplaceTables(spark, folder).staged("stg_order_payments"))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Item sales with every subtotal, stored as a table for dashboards."""
    t = MarketplaceTables(spark, folder)
    store = TableStore(spark, f"{new_work_folder(spark, 'dashboard')}/tables")
    store.replace("sales_cube", sales.sales_cube(
        t.staged("stg_orders"), t.staged("stg_order_items"), t.staged("stg_customers"), t.staged("stg_products"),
        t.staged("stg_product_category_name_translation")))
    return store.read("sales_cube")


def item_payment_allocation(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return sales.item_payment_allocation(t.staged("stg_orders"), t.staged("stg_order_items"),
                                         t.staged("stg_order_payments"))


def product_pairs_min_support(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products bought together in at least two orders."""
    t = MarketplaceTables(spark, folder)
    return baskets.product_pairs_min_support(t.staged("stg_orders"), t.staged("stg_order_items"), min_orders=2)


def seller_monthly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return sales.seller_monthly_scorecard(t.staged("stg_orders"), t.staged("stg_order_items"),
                                          t.staged("stg_order_reviews"))


def seller_record_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return track_record.seller_record_at_purchase(t.staged("stg_orders"), t.staged("stg_order_items"),
                                                  t.staged("stg_order_reviews"))


def anonymous_order_release(spark: SparkSession, folder: str) -> DataFrame:
    """Orders for outsiders, stored as a table: every month and area covers at least five people."""
    t = MarketplaceTables(spark, folder)
    store = TableStore(spark, f"{new_work_folder(spark, 'release')}/tables")
    store.replace("orders", release.anonymous_order_release(t.staged("stg_orders"), t.staged("stg_order_items"),
                                                            t.staged("stg_customers")))
    return store.read("orders")


def seller_rolling_7day_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return sales.seller_rolling_7day_revenue(t.staged("stg_orders"), t.staged("stg_order_items"))


# --- locations --------------------------------------------------------------------


def standard_city_names(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return names.standard_city_names(t.staged("stg_customers"), t.staged("stg_sellers"), t.staged("stg_geolocation"))


# --- leads ------------------------------------------------------------------------


def lead_funnel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return leads.lead_funnel_conversion(t.raw("raw_marketing_qualified_leads"), t.raw("raw_closed_deals"))


def lead_time_to_close(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return leads.lead_time_to_close(t.raw("raw_marketing_qualified_leads"), t.raw("raw_closed_deals"))


def deal_to_first_sale(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return leads.deal_to_first_sale(t.raw("raw_closed_deals"), t.staged("stg_orders"),
                                    t.staged("stg_order_items"))


# --- data quality -----------------------------------------------------------------


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Uniqueness test of stg_order_reviews.review_id."""
    return quality.check_unique(MarketplaceTables(spark, folder).staged("stg_order_reviews"), "review_id")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Not-null test of stg_orders.order_approved_at."""
    return quality.check_not_null(MarketplaceTables(spark, folder).staged("stg_orders"), "order_approved_at")


def _raw_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    t = MarketplaceTables(spark, folder)
    return {n: t.raw(n) for n in names}


def conversion_error_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conversion_error_report(_raw_tables(spark, folder, quality.CONVERSIONS))


def orphan_key_report(spark: SparkSession, folder: str) -> DataFrame:
    names = {n for rel in quality.RELATIONS for n in (rel[0], rel[2])}
    return quality.orphan_key_report(_raw_tables(spark, folder, sorted(names)))


def profile_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the eleven raw tables with its rows, NULLs, distinct values and range."""
    return quality.profile_columns(_raw_tables(spark, folder, [t.name for t in RAW_TABLES]))


def duplicate_row_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_row_report(_raw_tables(spark, folder, quality.RAW_TABLE_NAMES))


# --- approximate aggregates and sampling ------------------------------------------


def approx_distinct_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return approx.approx_distinct_customers_monthly(t.staged("stg_orders"), t.staged("stg_customers"))


def approx_delivery_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return approx.approx_delivery_time_quantiles(t.staged("stg_orders"), t.staged("stg_customers"))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_products(MarketplaceTables(spark, folder).staged("stg_order_items"))


def sample_orders_by_state(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return approx.sample_orders_by_state(t.staged("stg_orders"), t.staged("stg_customers"))


# --- graph and models -------------------------------------------------------------


def seller_customer_components(spark: SparkSession, folder: str) -> DataFrame:
    t = MarketplaceTables(spark, folder)
    return graph.seller_customer_components(t.staged("stg_orders"), t.staged("stg_order_items"),
                                            t.staged("stg_customers"))
