"""Customer behaviour: repeat buying, RFM, monthly cohorts and order sequences.

A person is a ``customer_unique_id``; orders reach a person through the
per-order ``customer_id`` (orders whose customer is unknown are left out).
Payments are aggregated to one row per order before they meet the orders, so
a hot order or person never drags raw payment rows through a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.delivery import DAY, seconds_between
from starloom.operators.ordering import ranked_within
from starloom.plans.staging import with_staging_sql

DECIMAL = "decimal(38,9)"


def person_orders(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Orders with the person who placed them (inner match on ``customer_id``)."""
    people = stg_customers.select("customer_id", "customer_unique_id")
    return stg_orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        people, "customer_id", "inner")


def customer_repeat_purchase(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Per person: distinct orders, first and last purchase, and the span in days."""
    return (person_orders(stg_orders, stg_customers)
            .groupBy("customer_unique_id")
            .agg(F.countDistinct("order_id").alias("orders"),
                 F.min("order_purchase_timestamp").alias("first_purchase"),
                 F.max("order_purchase_timestamp").alias("last_purchase"))
            .withColumn("span_days", seconds_between("last_purchase", "first_purchase") / DAY))


def order_payment_totals(stg_order_payments: DataFrame) -> DataFrame:
    """Per order: payment rows and exact payment total, exact repeats counted once."""
    return (stg_order_payments.distinct()
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("payment_rows"),
                 F.sum("payment_value").alias("payments_total")))


def customer_rfm(stg_orders: DataFrame, stg_order_payments: DataFrame,
                 stg_customers: DataFrame) -> DataFrame:
    """Per person: days since the latest purchase, distinct orders, money paid.

    Recency is measured from the latest purchase of all orders, computed as a
    scalar subquery.
    """
    as_of = stg_orders.select(F.max("order_purchase_timestamp")).scalar()
    paid = order_payment_totals(stg_order_payments).select("order_id", "payments_total")
    rows = person_orders(stg_orders, stg_customers).join(paid, "order_id", "left")
    per_person = rows.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.countDistinct("order_id").alias("frequency"),
        F.sum("payments_total").alias("monetary"))
    return per_person.select(
        "customer_unique_id",
        F.floor(seconds_between(as_of, F.col("last_purchase")) / DAY).cast("bigint").alias("recency_days"),
        "frequency",
        F.coalesce(F.col("monetary"), F.lit(0)).cast(DECIMAL).alias("monetary"))


def _month_number(ts) -> F.Column:
    return F.year(ts) * 12 + F.month(ts)


def cohort_retention_monthly(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """People of each first-purchase month who buy again k calendar months later."""
    active = (person_orders(stg_orders, stg_customers)
              .select("customer_unique_id",
                      F.trunc("order_purchase_timestamp", "month").alias("month"))
              .distinct())
    cohorts = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (active.join(cohorts, "customer_unique_id")
               .select("cohort_month",
                       (_month_number("month") - _month_number("cohort_month")).cast("int")
                       .alias("month_offset")))
    return (offsets.groupBy("cohort_month", "month_offset")
            .agg(F.count(F.lit(1)).alias("customers"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "customers", "cohort_size"))


def customer_order_sequence(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Each person's orders numbered in time, with days since the previous one.

    Ties in purchase time are ordered by order id. A person with a very large
    share of all orders is split over many tasks (see ``ranked_within``).
    """
    rows = person_orders(stg_orders, stg_customers).select(
        "order_id", "customer_unique_id", "order_purchase_timestamp")
    ranked = ranked_within(rows, "customer_unique_id", ["order_purchase_timestamp", "order_id"])
    return ranked.select(
        "order_id", "customer_unique_id", F.col("rank").alias("order_seq"),
        (seconds_between(F.col("order_purchase_timestamp"), F.col("previous")) / DAY)
        .alias("days_since_previous"))


# --- reference SQL (DuckDB) -------------------------------------------------------

_PERSON_ORDERS_SQL = """person_orders as (
  select o.order_id, o.order_purchase_timestamp, c.customer_unique_id
  from stg_orders o join stg_customers c on o.customer_id = c.customer_id
)"""

CUSTOMER_REPEAT_PURCHASE_SQL = with_staging_sql(f""", {_PERSON_ORDERS_SQL}
select customer_unique_id, count(distinct order_id) as orders,
       min(order_purchase_timestamp) as first_purchase, max(order_purchase_timestamp) as last_purchase,
       (epoch(max(order_purchase_timestamp)) - epoch(min(order_purchase_timestamp))) / 86400.0 as span_days
from person_orders group by customer_unique_id""", "stg_orders", "stg_customers")

CUSTOMER_RFM_SQL = with_staging_sql(f""", {_PERSON_ORDERS_SQL},
paid as (select order_id, sum(payment_value) as total
         from (select distinct * from stg_order_payments) p group by order_id),
as_of as (select max(order_purchase_timestamp) as t from stg_orders)
select po.customer_unique_id,
       cast(floor((epoch((select t from as_of)) - epoch(max(po.order_purchase_timestamp))) / 86400.0) as bigint)
         as recency_days,
       count(distinct po.order_id) as frequency,
       cast(coalesce(sum(paid.total), 0) as decimal(38, 9)) as monetary
from person_orders po left join paid on po.order_id = paid.order_id
group by po.customer_unique_id""", "stg_orders", "stg_customers", "stg_order_payments")

COHORT_RETENTION_MONTHLY_SQL = with_staging_sql(f""", {_PERSON_ORDERS_SQL},
active as (select distinct customer_unique_id,
                  cast(date_trunc('month', order_purchase_timestamp) as date) as month
           from person_orders),
cohorts as (select customer_unique_id, min(month) as cohort_month from active group by 1),
sizes as (select cohort_month, count(*) as cohort_size from cohorts group by 1)
select c.cohort_month,
       cast((year(a.month) * 12 + month(a.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month))
            as integer) as month_offset,
       count(*) as customers, any_value(s.cohort_size) as cohort_size
from active a join cohorts c on a.customer_unique_id = c.customer_unique_id
join sizes s on s.cohort_month = c.cohort_month
group by 1, 2""", "stg_orders", "stg_customers")

CUSTOMER_ORDER_SEQUENCE_SQL = with_staging_sql(f""", {_PERSON_ORDERS_SQL}
select order_id, customer_unique_id,
       row_number() over w as order_seq,
       (epoch(order_purchase_timestamp) - epoch(lag(order_purchase_timestamp) over w)) / 86400.0
         as days_since_previous
from person_orders
window w as (partition by customer_unique_id order by order_purchase_timestamp, order_id)""",
    "stg_orders", "stg_customers")
