"""Staging models: typed 1:1 copies of the raw tables.

Each model keeps its raw table's rows (repeats included) and column order, only
converting the columns that carry numbers or times. Ids, zip prefixes,
coordinates and review scores stay text. Strict conversions fail the build on
bad text; the two review dates use safe parsing and become NULL instead.

Every model is a single ``select`` over its raw table, so Spark reads only the
columns a downstream plan uses and fuses the conversions into the scan stage.
``STAGING_MODELS`` maps each staging table to its raw input and model function.
The ``*_SQL`` constants state the same models in DuckDB SQL over views named
after the raw tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.conversions import (
    parse_timestamp_safe,
    parse_timestamp_safe_sql,
    parse_timestamp_strict,
    parse_timestamp_strict_sql,
    to_decimal_strict,
    to_decimal_strict_sql,
    to_long_strict,
    to_long_strict_sql,
)


def _text(name: str):
    return F.col(name).cast("string").alias(name)


def stg_customers(raw: DataFrame) -> DataFrame:
    """Customers, five string columns unchanged (not merged by person)."""
    return raw.select(*[_text(c) for c in (
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state")])


def stg_geolocation(raw: DataFrame) -> DataFrame:
    """Locations, five string columns unchanged; coordinates stay text."""
    return raw.select(*[_text(c) for c in (
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
        "geolocation_city", "geolocation_state")])


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Order items: string ids, strict ship-by time, decimal price and freight."""
    return raw.select(
        _text("order_id"), _text("order_item_id"), _text("product_id"), _text("seller_id"),
        parse_timestamp_strict("shipping_limit_date", "raw_order_items.shipping_limit_date")
        .alias("shipping_limit_date"),
        to_decimal_strict("price", "raw_order_items.price").alias("price"),
        to_decimal_strict("freight_value", "raw_order_items.freight_value").alias("freight_value"),
    )


def stg_order_payments(raw: DataFrame) -> DataFrame:
    """Payments: integer sequence and installments, decimal value; repeats kept."""
    return raw.select(
        _text("order_id"),
        to_long_strict("payment_sequential", "raw_order_payments.payment_sequential")
        .alias("payment_sequential"),
        _text("payment_type"),
        to_long_strict("payment_installments", "raw_order_payments.payment_installments")
        .alias("payment_installments"),
        to_decimal_strict("payment_value", "raw_order_payments.payment_value").alias("payment_value"),
    )


def stg_order_reviews(raw: DataFrame) -> DataFrame:
    """Reviews: text kept as is; the two dates parsed safely (NULL when invalid)."""
    return raw.select(
        _text("review_id"), _text("order_id"), _text("review_score"),
        _text("review_comment_title"), _text("review_comment_message"),
        parse_timestamp_safe("review_creation_date").alias("review_creation_date"),
        parse_timestamp_safe("review_answer_timestamp").alias("review_answer_timestamp"),
    )


ORDER_TIMESTAMPS = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date")


def stg_orders(raw: DataFrame) -> DataFrame:
    """Orders: string ids and status, five strictly parsed timestamps."""
    return raw.select(
        _text("order_id"), _text("customer_id"), _text("order_status"),
        *[parse_timestamp_strict(c, f"raw_orders.{c}").alias(c) for c in ORDER_TIMESTAMPS],
    )


# Raw product measure columns and their staged names (two misspellings corrected).
PRODUCT_MEASURES = (
    ("product_name_lenght", "product_name_length"),
    ("product_description_lenght", "product_description_length"),
    ("product_photos_qty", "product_photos_qty"),
    ("product_weight_g", "product_weight_g"),
    ("product_length_cm", "product_length_cm"),
    ("product_height_cm", "product_height_cm"),
    ("product_width_cm", "product_width_cm"),
)


def stg_products(raw: DataFrame) -> DataFrame:
    """Products: id and category text, seven measures as exact decimals."""
    return raw.select(
        _text("product_id"), _text("product_category_name"),
        *[to_decimal_strict(src, f"raw_products.{src}").alias(dst) for src, dst in PRODUCT_MEASURES],
    )


def stg_sellers(raw: DataFrame) -> DataFrame:
    """Sellers, four string columns unchanged."""
    return raw.select(*[_text(c) for c in (
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")])


def stg_product_category_name_translation(raw: DataFrame) -> DataFrame:
    """Category translations, two string columns unchanged (double entries kept)."""
    return raw.select(_text("product_category_name"), _text("product_category_name_english"))


# Staging table -> (raw table it reads, model function), in build order.
STAGING_MODELS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "stg_customers": ("raw_customers", stg_customers),
    "stg_geolocation": ("raw_geolocation", stg_geolocation),
    "stg_order_items": ("raw_order_items", stg_order_items),
    "stg_order_payments": ("raw_order_payments", stg_order_payments),
    "stg_order_reviews": ("raw_order_reviews", stg_order_reviews),
    "stg_orders": ("raw_orders", stg_orders),
    "stg_products": ("raw_products", stg_products),
    "stg_sellers": ("raw_sellers", stg_sellers),
    "stg_product_category_name_translation":
        ("raw_product_category_name", stg_product_category_name_translation),
}


# --- reference SQL (DuckDB) ------------------------------------------------------

STG_CUSTOMERS_SQL = """select customer_id, customer_unique_id, customer_zip_code_prefix,
       customer_city, customer_state
from raw_customers"""

STG_GEOLOCATION_SQL = """select geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
       geolocation_city, geolocation_state
from raw_geolocation"""

STG_ORDER_ITEMS_SQL = f"""select order_id, order_item_id, product_id, seller_id,
       {parse_timestamp_strict_sql('shipping_limit_date')} as shipping_limit_date,
       {to_decimal_strict_sql('price')} as price,
       {to_decimal_strict_sql('freight_value')} as freight_value
from raw_order_items"""

STG_ORDER_PAYMENTS_SQL = f"""select order_id,
       {to_long_strict_sql('payment_sequential')} as payment_sequential,
       payment_type,
       {to_long_strict_sql('payment_installments')} as payment_installments,
       {to_decimal_strict_sql('payment_value')} as payment_value
from raw_order_payments"""

STG_ORDER_REVIEWS_SQL = f"""select review_id, order_id, review_score, review_comment_title,
       review_comment_message,
       {parse_timestamp_safe_sql('review_creation_date')} as review_creation_date,
       {parse_timestamp_safe_sql('review_answer_timestamp')} as review_answer_timestamp
from raw_order_reviews"""

STG_ORDERS_SQL = "select order_id, customer_id, order_status,\n" + ",\n".join(
    f"       {parse_timestamp_strict_sql(c)} as {c}" for c in ORDER_TIMESTAMPS) + "\nfrom raw_orders"

STG_PRODUCTS_SQL = "select product_id, product_category_name,\n" + ",\n".join(
    f"       {to_decimal_strict_sql(src)} as {dst}" for src, dst in PRODUCT_MEASURES) + "\nfrom raw_products"

STG_SELLERS_SQL = """select seller_id, seller_zip_code_prefix, seller_city, seller_state
from raw_sellers"""

STG_PRODUCT_CATEGORY_NAME_TRANSLATION_SQL = """select product_category_name, product_category_name_english
from raw_product_category_name"""

STAGING_SQL = {
    "stg_customers": STG_CUSTOMERS_SQL,
    "stg_geolocation": STG_GEOLOCATION_SQL,
    "stg_order_items": STG_ORDER_ITEMS_SQL,
    "stg_order_payments": STG_ORDER_PAYMENTS_SQL,
    "stg_order_reviews": STG_ORDER_REVIEWS_SQL,
    "stg_orders": STG_ORDERS_SQL,
    "stg_products": STG_PRODUCTS_SQL,
    "stg_sellers": STG_SELLERS_SQL,
    "stg_product_category_name_translation": STG_PRODUCT_CATEGORY_NAME_TRANSLATION_SQL,
}


def with_staging_sql(body: str, *tables: str) -> str:
    """Prefix DuckDB SQL with CTEs defining the named staging tables."""
    ctes = ",\n".join(f"{t} as (\n{STAGING_SQL[t]}\n)" for t in tables)
    return f"with {ctes}\n{body}"
