"""Delivery and order-lifecycle metrics.

A delivered order is a staged order with status exactly ``delivered`` and a
delivery time; it is late when delivered strictly after the promised date.
Durations are seconds between timestamps divided by 86 400 (days) or 3 600
(hours), as doubles. Every metric is one aggregation after at most two joins on
keys that are unique on the small side (order, customer), so Spark combines
partial aggregates map-side and AQE may broadcast the dimension side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.folding import folded
from starloom.plans.staging import with_staging_sql

DAY = 86400.0
HOUR = 3600.0


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds (double); NULL if either is NULL."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)).cast("double") / 1e6


def delivered_orders(stg_orders: DataFrame) -> DataFrame:
    """Delivered orders with delivery days, delay days and a late flag."""
    return (stg_orders
            .where((F.col("order_status") == "delivered")
                   & F.col("order_delivered_customer_date").isNotNull())
            .select("order_id", "customer_id", "order_purchase_timestamp",
                    "order_delivered_customer_date", "order_estimated_delivery_date",
                    (seconds_between("order_delivered_customer_date", "order_purchase_timestamp") / DAY)
                    .alias("delivery_days"),
                    (seconds_between("order_delivered_customer_date", "order_estimated_delivery_date")
                     / DAY).alias("delay_days"),
                    (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
                    .alias("late")))


def delivery_delay_by_state(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, mean delivery days, late orders and share."""
    states = stg_customers.select("customer_id", "customer_state")
    rows = delivered_orders(stg_orders).join(states, "customer_id", "left")
    return (rows.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg("delivery_days").alias("mean_delivery_days"),
                 F.count(F.when(F.col("late"), 1)).alias("late_orders"))
            .select("customer_state", "orders", "mean_delivery_days", "late_orders",
                    (F.col("late_orders") / F.col("orders")).alias("late_share")))


def late_delivery_rate_by_seller(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Per seller: delivered orders it took part in, how many were late, and the share."""
    delivered = delivered_orders(stg_orders).select("order_id", "late")
    pairs = (stg_order_items.select("order_id", "seller_id")
             .join(delivered, "order_id", "inner")
             .distinct())
    return (pairs.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("late"), 1)).alias("late_orders"))
            .select("seller_id", "orders", "late_orders",
                    (F.col("late_orders") / F.col("orders")).alias("late_share")))


def review_score_vs_delay(stg_orders: DataFrame, stg_order_reviews: DataFrame) -> DataFrame:
    """Per review score: reviews of delivered orders, mean delay days and late share."""
    reviews = stg_order_reviews.select("review_id", "order_id", "review_score").distinct()
    delivered = delivered_orders(stg_orders).select("order_id", "delay_days", "late")
    rows = reviews.join(delivered, "order_id", "inner")
    return (rows.groupBy("review_score")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg("delay_days").alias("mean_delay_days"),
                 F.avg(F.col("late").cast("double")).alias("late_share")))


def review_response_time(stg_order_reviews: DataFrame) -> DataFrame:
    """Per review and order: hours from the survey being sent to its answer."""
    needed = ["review_id", "order_id", "review_score", "review_answer_timestamp", "review_creation_date"]
    return (stg_order_reviews.select(*needed).distinct()
            .select("review_id", "order_id", "review_score",
                    (seconds_between("review_answer_timestamp", "review_creation_date") / HOUR)
                    .alias("response_hours")))


def review_word_scores(stg_order_reviews: DataFrame) -> DataFrame:
    """For every word of review messages, how often the review's score is 1 or 2.

    Words are unbroken runs of letters of any script, without accents and in lower
    case, and count once per review; exact repeats of a review count once. ``lift``
    compares the word's share of low scores with that of all these reviews.
    """
    reviews = stg_order_reviews.where(F.col("review_score").isin(*"12345") & F.col("review_comment_message").isNotNull()).distinct()
    reviews = reviews.select(F.col("review_score").isin("1", "2").cast("int").alias("low"), "review_comment_message")
    low_share = F.nullif(reviews.select(F.avg("low")).scalar(), F.lit(0.0))
    words = F.array_distinct(F.regexp_extract_all(folded("review_comment_message"), F.lit(r"\p{L}+"), F.lit(0)))
    return (reviews.select("low", F.explode(words).alias("word")).groupBy("word")
            .agg(F.count(F.lit(1)).alias("reviews"), F.sum("low").alias("low_reviews"))
            .select("*", (F.col("low_reviews") / F.col("reviews")).alias("low_share"))
            .select("*", (F.col("low_share") / low_share).alias("lift")))


def order_status_daily(stg_orders: DataFrame) -> DataFrame:
    """Orders per UTC purchase date and status."""
    return (stg_orders.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date"),
                               "order_status")
            .agg(F.count(F.lit(1)).alias("orders")))


def basket_size_distribution(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """How many orders have 0, 1, 2, ... item rows."""
    per_order = stg_order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("k"))
    sizes = (stg_orders.select("order_id")
             .join(per_order, "order_id", "left")
             .select(F.coalesce(F.col("k"), F.lit(0)).cast("bigint").alias("item_rows")))
    return sizes.groupBy("item_rows").agg(F.count(F.lit(1)).alias("orders"))


def review_text_quality(stg_order_reviews: DataFrame) -> DataFrame:
    """Per review score and month the survey was sent: how often customers write.

    Reviews are distinct staged rows; the month is that of the creation date
    (NULL when the date did not parse). Shares are over all reviews of the
    group; the mean message length (characters) is over reviews with a message.
    """
    reviews = stg_order_reviews.select(
        "review_id", "order_id", "review_score", "review_creation_date", F.col("review_comment_title").isNotNull().alias("titled"),
        F.length("review_comment_message").alias("message_chars")).distinct()
    return (reviews.groupBy("review_score",
                            F.trunc("review_creation_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg(F.col("titled").cast("double")).alias("title_share"),
                 F.avg(F.col("message_chars").isNotNull().cast("double")).alias("message_share"),
                 F.avg(F.col("message_chars").cast("double")).alias("mean_message_chars")))


# --- reference SQL (DuckDB) -------------------------------------------------------

_DELIVERED_SQL = """delivered as (
  select order_id, customer_id, order_purchase_timestamp,
         (epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) / 86400.0 as delivery_days,
         (epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date)) / 86400.0 as delay_days,
         order_delivered_customer_date > order_estimated_delivery_date as late
  from stg_orders
  where order_status = 'delivered' and order_delivered_customer_date is not null
)"""

DELIVERY_DELAY_BY_STATE_SQL = with_staging_sql(f""", {_DELIVERED_SQL}
select c.customer_state, count(*) as orders, avg(d.delivery_days) as mean_delivery_days,
       count(*) filter (where d.late) as late_orders,
       count(*) filter (where d.late) / count(*) as late_share
from delivered d left join stg_customers c on d.customer_id = c.customer_id
group by c.customer_state""", "stg_orders", "stg_customers")

LATE_DELIVERY_RATE_BY_SELLER_SQL = with_staging_sql(f""", {_DELIVERED_SQL}
select seller_id, count(*) as orders, count(*) filter (where late) as late_orders,
       count(*) filter (where late) / count(*) as late_share
from (select distinct i.order_id, i.seller_id, d.late
      from stg_order_items i join delivered d on i.order_id = d.order_id) t
group by seller_id""", "stg_orders", "stg_order_items")

REVIEW_SCORE_VS_DELAY_SQL = with_staging_sql(f""", {_DELIVERED_SQL}
select r.review_score, count(*) as reviews, avg(d.delay_days) as mean_delay_days,
       avg(case when d.late then 1.0 else 0.0 end) as late_share
from (select distinct * from stg_order_reviews) r join delivered d on r.order_id = d.order_id
group by r.review_score""", "stg_orders", "stg_order_reviews")

REVIEW_RESPONSE_TIME_SQL = with_staging_sql("""
select review_id, order_id, review_score,
       (epoch(review_answer_timestamp) - epoch(review_creation_date)) / 3600.0 as response_hours
from (select distinct * from stg_order_reviews) r""", "stg_order_reviews")

ORDER_STATUS_DAILY_SQL = with_staging_sql("""
select cast(order_purchase_timestamp as date) as purchase_date, order_status, count(*) as orders
from stg_orders group by 1, 2""", "stg_orders")

BASKET_SIZE_DISTRIBUTION_SQL = with_staging_sql("""
select coalesce(k, 0) as item_rows, count(*) as orders
from stg_orders o left join (select order_id, count(*) as k from stg_order_items group by order_id) i
  on o.order_id = i.order_id
group by 1""", "stg_orders", "stg_order_items")

REVIEW_TEXT_QUALITY_SQL = with_staging_sql("""
select review_score, cast(date_trunc('month', review_creation_date) as date) as month,
       count(*) as reviews,
       avg(case when review_comment_title is not null then 1.0 else 0.0 end) as title_share,
       avg(case when review_comment_message is not null then 1.0 else 0.0 end) as message_share,
       avg(cast(length(review_comment_message) as double)) as mean_message_chars
from (select distinct * from stg_order_reviews) r
group by 1, 2""", "stg_order_reviews")
