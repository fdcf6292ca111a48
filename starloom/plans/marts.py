"""Star-schema models: six dimensions and the sales fact, built from staging.

Grain matters here. ``dim_orders`` and ``fact_sales`` have one row per
item x payment of an order: an order with n item rows and m payment rows gives
n*m rows, and orders lacking either give none. Repeated source rows multiply and
identical output rows are kept. A sum of ``payment_value`` over the fact
therefore overstates revenue; order-grain totals come from
``starloom.operators.sales``.

Both fan-out models share one join: orders, items and payments all hash-partition
on ``order_id``, so the second join reuses the first join's partitioning and the
plan has one shuffle per input. An order whose item x payment output is huge is
spread over many tasks by ``fanout_join``; that test reads only the key columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.operators.joins import broadcast_if_small, fanout_join
from starloom.plans.staging import with_staging_sql


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    """Full copy of staged customers, one row per customer id (not per person)."""
    return stg_customers.select("*")


def dim_geolocation(stg_geolocation: DataFrame) -> DataFrame:
    """Full copy of staged locations; repeated rows and prefixes stay."""
    return stg_geolocation.select("*")


def dim_sellers(stg_sellers: DataFrame) -> DataFrame:
    """Full copy of staged sellers."""
    return stg_sellers.select("*")


def dim_reviews(stg_order_reviews: DataFrame) -> DataFrame:
    """All staged review rows, ``order_id`` moved to the last column."""
    return stg_order_reviews.select(
        "review_id", "review_score", "review_comment_title", "review_comment_message",
        "review_creation_date", "review_answer_timestamp", "order_id")


def dim_products(stg_products: DataFrame, stg_translation: DataFrame) -> DataFrame:
    """Product id with its English category, for products whose category is translated.

    Exact, case-sensitive match; NULL categories never match; a category
    translated twice yields two rows. The translation lookup is broadcast when
    small, so the product scan is not shuffled.
    """
    names = broadcast_if_small(
        stg_translation.select("product_category_name", "product_category_name_english"))
    return (stg_products.select("product_id", "product_category_name")
            .join(names, "product_category_name", "inner")
            .select("product_id", "product_category_name_english"))


ORDER_COLUMNS = ["order_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                 "order_delivered_carrier_date", "order_delivered_customer_date",
                 "order_estimated_delivery_date", "customer_id"]


def order_item_payment_rows(stg_orders: DataFrame, stg_order_items: DataFrame,
                            stg_order_payments: DataFrame, order_columns: list[str],
                            item_columns: list[str], payment_columns: list[str]) -> DataFrame:
    """Orders joined to their items and payments on ``order_id``: n*m rows per order.

    Only the named columns of each input are read. Orders meet items in a
    plain join (AQE splits an order with very many items); the item x payment
    fan-out goes through ``fanout_join``, which spreads an order with a huge
    n*m output over many tasks.
    """
    orders = stg_orders.select("order_id", *order_columns)
    items = stg_order_items.select("order_id", *item_columns)
    payments = stg_order_payments.select("order_id", *payment_columns)
    return fanout_join(orders.join(items, "order_id", "inner"), payments, "order_id",
                       stg_order_items.select("order_id"), stg_order_payments.select("order_id"))


def dim_orders(stg_orders: DataFrame, stg_order_items: DataFrame,
               stg_order_payments: DataFrame) -> DataFrame:
    """Order dates with item and payment detail, one row per item x payment."""
    rows = order_item_payment_rows(
        stg_orders, stg_order_items, stg_order_payments, ORDER_COLUMNS[1:],
        ["shipping_limit_date", "order_item_id", "price", "freight_value", "seller_id"],
        ["payment_sequential", "payment_type", "payment_installments", "payment_value"])
    return rows.select(
        *ORDER_COLUMNS, "shipping_limit_date", "order_item_id", "price", "freight_value",
        "seller_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")


def fact_sales(stg_orders: DataFrame, stg_order_items: DataFrame,
               stg_order_payments: DataFrame) -> DataFrame:
    """Sales fact at item x payment grain; no status filter, repeats kept."""
    rows = order_item_payment_rows(
        stg_orders, stg_order_items, stg_order_payments,
        ["customer_id", "order_purchase_timestamp", "order_status"],
        ["product_id", "order_item_id", "seller_id"], ["payment_sequential", "payment_value"])
    return rows.select("order_id", "customer_id", "order_purchase_timestamp", "product_id",
                       "payment_value", "order_status")


# --- reference SQL (DuckDB) over raw-table views -------------------------------

DIM_CUSTOMERS_SQL = with_staging_sql("select * from stg_customers", "stg_customers")

DIM_GEOLOCATION_SQL = with_staging_sql("select * from stg_geolocation", "stg_geolocation")

DIM_SELLERS_SQL = with_staging_sql("select * from stg_sellers", "stg_sellers")

DIM_REVIEWS_SQL = with_staging_sql(
    """select review_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp, order_id
from stg_order_reviews""", "stg_order_reviews")
