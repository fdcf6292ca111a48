"""Order data for outsiders, with places only as exact as keeps people unrecognizable.

A place is a beginning of the customer's zip-code prefix. Within each month, places are
split digit by digit: all orders that share a beginning get one more digit only if every
longer beginning among them still belongs to enough people.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.sales import DECIMAL
from starloom.plans.staging import with_staging_sql

LEAST_PEOPLE = 5
DIGITS = 5


def exact_digits(people: DataFrame, least: int = LEAST_PEOPLE, digits: int = DIGITS) -> DataFrame:
    """How many characters of ``zip`` may be told, per ``month`` and ``zip``.

    ``people`` has a row per month, zip and person. Months of fewer than ``least``
    people are absent.
    """
    people = people.distinct()
    lengths = F.explode(F.sequence(F.lit(0), F.lit(digits))).alias("m")
    areas = (people.select("month", "zip", "person", lengths)
             .groupBy("month", "m", F.expr("left(zip, m)").alias("area")).agg(F.countDistinct("person").alias("people")))
    splits = (areas.groupBy("month", "m", F.expr("left(area, greatest(m - 1, 0))").alias("parent"))
              .agg((F.min("people") >= least).alias("allowed")))
    zips = people.select("month", "zip").distinct().select("month", "zip", lengths)
    zips = zips.withColumn("parent", F.expr("left(zip, greatest(m - 1, 0))"))
    first_refused = F.min(F.when(~F.col("allowed"), F.col("m")))
    return (zips.join(splits, ["month", "m", "parent"]).groupBy("month", "zip")
            .agg((F.coalesce(first_refused, F.lit(digits + 1)) - 1).alias("digits")).where("digits >= 0"))


def anonymous_order_release(stg_orders: DataFrame, stg_order_items: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """One row per order: month, area, status, item rows and their price.

    Every pair of month and area covers at least five people. Orders of unknown
    customers, and months of fewer than five people, are left out.
    """
    customers = stg_customers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip"),
                                     F.col("customer_unique_id").alias("person"))
    orders = (stg_orders.select("order_id", "customer_id", "order_status",
                                F.trunc("order_purchase_timestamp", "month").alias("month"))
              .join(customers, "customer_id"))
    items = stg_order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("item_rows"), F.sum("price").alias("price"))
    return (orders.join(exact_digits(orders.select("month", "zip", "person")), ["month", "zip"])
            .join(items, "order_id", "left")
            .select(F.col("month").alias("purchase_month"), F.expr("left(zip, digits)").alias("area"), "order_status",
                    F.coalesce("item_rows", F.lit(0)).alias("item_rows"),
                    F.coalesce("price", F.lit(0)).cast(DECIMAL).alias("price_total")))


ANONYMOUS_ORDER_RELEASE_SQL = with_staging_sql(f""", placed as (
  select o.order_id, o.order_status, cast(date_trunc('month', o.order_purchase_timestamp) as date) as month,
         c.customer_zip_code_prefix as zip, c.customer_unique_id as person
  from stg_orders o join stg_customers c on o.customer_id = c.customer_id
), areas as (
  select month, m, left(zip, m) as area, count(distinct person) as people
  from placed, range(1, {DIGITS + 1}) r(m) group by all
), refused as (
  select month, m, left(area, m - 1) as parent from areas group by all having min(people) < {LEAST_PEOPLE}
), exact as (
  select p.month, p.zip, coalesce(min(r.m) - 1, {DIGITS}) as digits
  from (select distinct month, zip from placed) p
  left join refused r on p.month = r.month and left(p.zip, r.m - 1) = r.parent group by all
)
select p.month as purchase_month, left(p.zip, e.digits) as area, p.order_status, coalesce(i.n, 0) as item_rows,
       cast(coalesce(i.price, 0) as decimal(38, 9)) as price_total
from placed p join exact e on p.month = e.month and p.zip = e.zip
left join (select order_id, count(*) as n, sum(price) as price from stg_order_items group by 1) i on p.order_id = i.order_id
where p.month in (select month from placed group by 1 having count(distinct person) >= {LEAST_PEOPLE})""",
    "stg_orders", "stg_order_items", "stg_customers")
