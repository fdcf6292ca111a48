"""Each seller's record as it stood when an order was placed.

What becomes known about a seller is a series of events in time: an order was
purchased, delivered, reviewed. The record at a purchase is the sum of the seller's
events strictly before it. Sums run in two steps, so that a seller with a large share
of all sales does not end up in one task: within each day of a seller, and over the
totals of the days before, of which there is one row per seller and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.plans.staging import with_staging_sql

COUNTS = ["orders", "delivered", "late", "reviews", "stars"]


def sales_of_sellers(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """One row per order and seller among its items, with the order's times."""
    orders = stg_orders.where("order_purchase_timestamp is not null").select(
        "order_id", F.col("order_purchase_timestamp").alias("purchased"),
        F.col("order_delivered_customer_date").alias("arrived"), F.col("order_estimated_delivery_date").alias("promised"))
    sellers = stg_order_items.where("seller_id is not null").select("order_id", "seller_id").distinct()
    return sellers.join(orders, "order_id")


def valid_reviews(stg_order_reviews: DataFrame) -> DataFrame:
    """Answered reviews of one to five stars, exact repeats once."""
    # Long texts are compared by hash; the constants between them keep NULLs in place.
    rest = F.xxhash64("review_comment_title", F.lit(0), "review_comment_message", F.lit(0), "review_creation_date")
    return (stg_order_reviews
            .where(F.col("review_score").isin("1", "2", "3", "4", "5") & F.col("review_answer_timestamp").isNotNull())
            .select("order_id", "review_id", F.col("review_score").cast("int").alias("stars"),
                    F.col("review_answer_timestamp").alias("answered"), rest.alias("rest"))
            .distinct())


def seller_record_at_purchase(stg_orders: DataFrame, stg_order_items: DataFrame,
                              stg_order_reviews: DataFrame) -> DataFrame:
    """Per order and seller in it: the seller's earlier orders, deliveries and reviews.

    Only what happened strictly before the purchase counts, so orders purchased at the
    same time do not count for each other. Items without a seller are left out.
    """
    sales = sales_of_sellers(stg_orders, stg_order_items)
    one = F.lit(1)
    purchases = sales.select("seller_id", "order_id", F.col("purchased").alias("at"), one.alias("orders"))
    deliveries = sales.where("arrived is not null").select(
        "seller_id", F.greatest("purchased", "arrived").alias("at"), one.alias("delivered"),
        (F.col("arrived") > F.col("promised")).cast("int").alias("late"))
    reviews = sales.join(valid_reviews(stg_order_reviews), "order_id").select(
        "seller_id", F.greatest("purchased", "answered").alias("at"), one.alias("reviews"), "stars")
    events = (purchases.unionByName(deliveries, allowMissingColumns=True)
              .unionByName(reviews, allowMissingColumns=True).withColumn("day", F.to_date("at")))

    days = events.groupBy("seller_id", "day").agg(*[F.sum(c).alias(c) for c in COUNTS])
    earlier_days = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    past = days.select("seller_id", "day", *[F.sum(c).over(earlier_days).alias(f"past_{c}") for c in COUNTS])
    earlier_today = (Window.partitionBy("seller_id", "day").orderBy(F.unix_micros("at"))
                     .rangeBetween(Window.unboundedPreceding, -1))
    today = events.select("seller_id", "day", "order_id", *[F.sum(c).over(earlier_today).alias(c) for c in COUNTS])
    known = {c: F.coalesce(c, F.lit(0)) + F.coalesce(f"past_{c}", F.lit(0)) for c in COUNTS}
    return today.where("order_id is not null").join(past, ["seller_id", "day"]).select(
        "order_id", "seller_id", *[known[c].alias(f"{c}_before") for c in COUNTS[:-1]],
        F.when(known["reviews"] > 0, known["stars"] / known["reviews"]).alias("mean_score_before"))


SELLER_RECORD_AT_PURCHASE_SQL = with_staging_sql(""", sales as (
  select distinct i.seller_id, o.order_id, o.order_purchase_timestamp as purchased,
         o.order_delivered_customer_date as arrived, o.order_estimated_delivery_date as promised
  from stg_order_items i join stg_orders o on i.order_id = o.order_id where i.seller_id is not null
), sold as (
  select a.order_id, a.seller_id, count(b.order_id) as orders_before,
         count(*) filter (b.arrived < a.purchased) as delivered_before,
         count(*) filter (b.arrived < a.purchased and b.arrived > b.promised) as late_before
  from sales a left join sales b on a.seller_id = b.seller_id and b.purchased < a.purchased
  group by all
), reviewed as (
  select a.order_id, a.seller_id, count(*) as reviews_before, avg(cast(r.review_score as int)) as mean_score_before
  from sales a join sales b on a.seller_id = b.seller_id and b.purchased < a.purchased
  join (select distinct * from stg_order_reviews) r
    on r.order_id = b.order_id and r.review_answer_timestamp < a.purchased and r.review_score in ('1', '2', '3', '4', '5')
  group by all
)
select s.*, coalesce(reviews_before, 0) as reviews_before, mean_score_before
from sold s left join reviewed r on s.order_id = r.order_id and s.seller_id = r.seller_id""",
    "stg_orders", "stg_order_items", "stg_order_reviews")
