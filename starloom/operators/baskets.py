"""Products bought together, counted without pairing everything in a huge order.

A pair can reach ``min_orders`` only if both products do, so rare products go first.
Orders of ordinary size then give all their pairs, which are summed per task before
the shuffle. An order with thousands of products would give millions of pairs that
mostly occur nowhere else. Such orders are looked up instead: every product knows the
set of large orders it is in, so the pairs from ordinary orders add the number of large
orders that both sets share. Pairs that meet in large orders only are made from groups
of products with the same set, and only where two sets share ``min_orders`` or more:
every pair made that way belongs to the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import fanout_join
from starloom.plans.staging import with_staging_sql
from starloom.session import ensure_checkpoint_dir

LARGE_ORDER = 1000  # products; half a million pairs


def product_pairs_min_support(stg_orders: DataFrame, stg_order_items: DataFrame, min_orders: int,
                              large_order: int = LARGE_ORDER) -> DataFrame:
    """Pairs of products (``product_a`` < ``product_b``) in at least ``min_orders`` orders together.

    ``orders`` counts the orders that hold both, however often and whatever their
    status. Items of unknown orders do not count.
    """
    ensure_checkpoint_dir(stg_orders.sparkSession)
    bought = (stg_order_items.select("order_id", "product_id").where("product_id is not null").distinct()
              .join(stg_orders.select("order_id"), "order_id", "left_semi"))
    frequent = bought.groupBy("product_id").count().where(F.col("count") >= min_orders).select("product_id")
    baskets = (bought.join(frequent, "product_id", "left_semi").groupBy("order_id")
               .agg(F.sort_array(F.collect_list("product_id")).alias("products")).where(F.size("products") > 1)
               .checkpoint())
    large = F.size("products") > large_order
    pairs = (baskets.where(~large).select("products", F.posexplode("products").alias("i", "product_a"))
             .select("product_a", F.explode(F.slice("products", F.col("i") + 2, F.size("products"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    huge = baskets.where(large)
    if not huge.isEmpty():
        pairs = _with_large_orders(pairs, huge, min_orders)
    return pairs.where(F.col("orders") >= min_orders)


def _with_large_orders(pairs: DataFrame, huge: DataFrame, min_orders: int) -> DataFrame:
    """``pairs`` with the large orders that hold both, and the pairs that only those orders make frequent."""
    members = (huge.select("order_id", F.explode("products").alias("product")).groupBy("product")
               .agg(F.sort_array(F.collect_list("order_id")).alias("large_orders"))
               .withColumn("same_orders", F.array_join("large_orders", ",")).checkpoint())
    pairs = pairs.checkpoint()
    sides = [members.select(F.col("product").alias(f"product_{x}"), F.col("large_orders").alias(f"orders_{x}")) for x in "ab"]
    shared = F.coalesce(F.size(F.array_intersect("orders_a", "orders_b")), F.lit(0))
    counted = (pairs.join(sides[0], "product_a", "left").join(sides[1], "product_b", "left")
               .select("product_a", "product_b", (F.col("orders") + F.when(shared > 0, shared).otherwise(0)).alias("orders")))

    groups = members.select("same_orders", F.explode("large_orders").alias("order_id")).distinct()
    meeting = (groups.join(groups.withColumnRenamed("same_orders", "other"), "order_id")
               .groupBy("same_orders", "other").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders))
    first = (members.select("same_orders", F.col("product").alias("product_a")).join(meeting, "same_orders")
             .select(F.col("other").alias("same_orders"), "product_a", "orders").checkpoint())
    second = members.select("same_orders", F.col("product").alias("product_b"))
    only_large = (fanout_join(first, second, "same_orders", first.select("same_orders"), second.select("same_orders"))
                  .where("product_a < product_b").select("product_a", "product_b", "orders")
                  .join(pairs, ["product_a", "product_b"], "left_anti"))
    return counted.unionByName(only_large)


# Reference SQL (DuckDB) for pairs in at least two orders.
PRODUCT_PAIRS_MIN_SUPPORT_SQL = with_staging_sql("""
, bought as (
  select distinct order_id, product_id from stg_order_items
  where order_id in (select order_id from stg_orders)
)
select a.product_id as product_a, b.product_id as product_b, count(*) as orders
from bought a join bought b on a.order_id = b.order_id and a.product_id < b.product_id
group by all having count(*) >= 2""", "stg_orders", "stg_order_items")
