"""Approximate aggregates and sampling for dashboards and manual review.

* Distinct people per month: HyperLogLog++ (``approx_count_distinct``) with a
  1% relative standard deviation; sketches merge map-side, so a busy month
  costs one small sketch per task.
* Delivery-time quantiles: Greenwald-Khanna summaries (``percentile_approx``)
  with accuracy 10 000, i.e. a rank error of at most 0.01% of a state's orders.
* Heaviest products: an exact count per product (map-side combined) and a
  distributed top-k; exact counts are within any error bound a sketch allows.
* Stratified sample: each order is kept with probability ``fraction`` by a
  seeded hash of its id, so the choice is independent per order, the same on a
  recomputed task, and needs no per-state fraction table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.customers import person_orders
from starloom.operators.delivery import delivered_orders

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000
SAMPLE_BUCKETS = 1_000_000


def approx_distinct_customers_monthly(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Per UTC purchase month: estimated number of distinct people buying."""
    return (person_orders(stg_orders, stg_customers)
            .groupBy(F.trunc("order_purchase_timestamp", "month").alias("month"))
            .agg(F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).alias("customers")))


def approx_delivery_time_quantiles(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Per customer state: delivered orders and approximate median and 90th percentile days."""
    states = stg_customers.select("customer_id", "customer_state")
    rows = delivered_orders(stg_orders).join(states, "customer_id", "left")
    q = F.percentile_approx("delivery_days", [0.5, 0.9], QUANTILE_ACCURACY)
    return (rows.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("customer_state", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_top_products(stg_order_items: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the most item rows, with their counts."""
    return (stg_order_items.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("est_items"))
            .orderBy(F.col("est_items").desc(), F.col("product_id").asc())
            .limit(n))


def keep_with_probability(key, fraction: float, seed: int):
    """True for about ``fraction`` of keys, decided by a seeded hash of the key."""
    bucket = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(SAMPLE_BUCKETS))
    return bucket < F.lit(int(round(fraction * SAMPLE_BUCKETS)))


def sample_orders_by_state(stg_orders: DataFrame, stg_customers: DataFrame,
                           fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Orders kept independently with probability ``fraction``, with the customer's state."""
    states = stg_customers.select("customer_id", "customer_state")
    kept = stg_orders.where(keep_with_probability(F.col("order_id"), fraction, seed))
    return kept.join(states, "customer_id", "left").select(
        "customer_state", "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date")
