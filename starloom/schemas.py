"""Declared layouts of the eleven raw tables and their landing exports.

Raw tables are bound to an export's columns by position and every column is a
nullable string. Names keep the export's spelling (``*_lenght``,
``has_comnpany``). ``RAW_TABLES`` is in load order: the daily ingest replaces
the tables in exactly this sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class RawTable:
    """A raw table: its name, the landing export that feeds it, its columns."""

    name: str
    export: str
    columns: tuple[str, ...]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])

    @property
    def width(self) -> int:
        return len(self.columns)


# The eleven raw tables in load order, with their column names as exported.
RAW_TABLES: tuple[RawTable, ...] = (
    RawTable("raw_closed_deals", "closed_deals", (
        "mql_id", "seller_id", "sdr_id", "sr_id", "won_date", "business_segment",
        "lead_type", "lead_behaviour_profile", "has_comnpany", "has_gtin",
        "average_stock", "business_type", "declared_product_catalog_size",
        "declared_monthly_revenue")),
    RawTable("raw_customers", "customers", (
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state")),
    RawTable("raw_geolocation", "geolocation", (
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
        "geolocation_city", "geolocation_state")),
    RawTable("raw_marketing_qualified_leads", "marketing_qualified_leads", (
        "mql_id", "first_contact_date", "landing_page_id", "origin")),
    RawTable("raw_order_items", "order_items", (
        "order_id", "order_item_id", "product_id", "seller_id",
        "shipping_limit_date", "price", "freight_value")),
    RawTable("raw_order_payments", "order_payments", (
        "order_id", "payment_sequential", "payment_type", "payment_installments",
        "payment_value")),
    RawTable("raw_order_reviews", "order_reviews", (
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_date", "review_answer_timestamp")),
    RawTable("raw_orders", "orders", (
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date")),
    RawTable("raw_products", "products", (
        "product_id", "product_category_name", "product_name_lenght",
        "product_description_lenght", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm")),
    RawTable("raw_sellers", "sellers", (
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")),
    RawTable("raw_product_category_name", "product_category_name_translation", (
        "product_category_name", "product_category_name_english")),
)

RAW_BY_NAME = {t.name: t for t in RAW_TABLES}
RAW_BY_EXPORT = {t.export: t for t in RAW_TABLES}


def raw_table(name: str) -> RawTable:
    return RAW_BY_NAME[name]


def export_table(export: str) -> RawTable:
    return RAW_BY_EXPORT[export]
