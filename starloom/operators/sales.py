"""Sales analytics at the right grain.

The sales fact repeats each payment once per item of its order, so revenue
here never comes from it: item measures are summed over item rows and payment
measures over payment rows (exact repeats counted once), each aggregated per
order before the two meet. Money stays ``decimal(38,9)`` and is summed exactly.

Sums of two ``decimal(38,9)`` values would lose a digit of scale in Spark, so
operands are narrowed to ``decimal(37,9)`` first and the result is exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.customers import order_payment_totals
from starloom.plans.staging import with_staging_sql
from starloom.session import ensure_checkpoint_dir

DECIMAL = "decimal(38,9)"


def zero() -> Column:
    return F.lit(0).cast(DECIMAL)


def exact_add(a: Column, b: Column) -> Column:
    return (a.cast("decimal(37,9)") + b.cast("decimal(37,9)")).cast(DECIMAL)


def exact_sub(a: Column, b: Column) -> Column:
    return (a.cast("decimal(37,9)") - b.cast("decimal(37,9)")).cast(DECIMAL)


def items_of_orders(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Item rows whose order exists, with the order's purchase time."""
    orders = stg_orders.select("order_id", "order_purchase_timestamp")
    return stg_order_items.join(orders, "order_id", "inner")


def monthly_revenue(stg_orders: DataFrame, stg_order_payments: DataFrame) -> DataFrame:
    """Per purchase month: orders paid, payment rows and exact revenue."""
    payments = stg_order_payments.distinct().select("order_id", "payment_value")
    orders = stg_orders.select("order_id", F.trunc("order_purchase_timestamp", "month").alias("month"))
    return (payments.join(orders, "order_id", "inner")
            .groupBy("month")
            .agg(F.countDistinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("payments"),
                 F.sum("payment_value").cast(DECIMAL).alias("revenue")))


def orders_order_grain(stg_orders: DataFrame, stg_order_items: DataFrame,
                       stg_order_payments: DataFrame) -> DataFrame:
    """One row per order with item and payment counts and totals (0 when none)."""
    items = stg_order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum("price").alias("items_price"),
        F.sum("freight_value").alias("items_freight"))
    paid = order_payment_totals(stg_order_payments)
    rows = (stg_orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
            .join(items, "order_id", "left")
            .join(paid, "order_id", "left"))
    return rows.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        F.coalesce("item_rows", F.lit(0)).cast("bigint").alias("item_rows"),
        F.coalesce(F.col("items_price"), zero()).cast(DECIMAL).alias("items_price"),
        F.coalesce(F.col("items_freight"), zero()).cast(DECIMAL).alias("items_freight"),
        F.coalesce("payment_rows", F.lit(0)).cast("bigint").alias("payment_rows"),
        F.coalesce(F.col("payments_total"), zero()).cast(DECIMAL).alias("payments_total"))


def order_value_reconciliation(stg_orders: DataFrame, stg_order_items: DataFrame,
                               stg_order_payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from their items' price plus freight."""
    grain = orders_order_grain(stg_orders, stg_order_items, stg_order_payments)
    items_total = exact_add(F.col("items_price"), F.col("items_freight"))
    rows = grain.select("order_id", "item_rows", "payment_rows",
                        items_total.alias("items_total"), "payments_total")
    rows = rows.withColumn("difference", exact_sub(F.col("payments_total"), F.col("items_total")))
    return rows.where(F.col("difference") != 0)


def seller_sales_summary(stg_orders: DataFrame, stg_order_items: DataFrame,
                         stg_sellers: DataFrame) -> DataFrame:
    """Per seller: item rows, orders, price and freight totals, activity span, state."""
    per_seller = (items_of_orders(stg_orders, stg_order_items)
                  .groupBy("seller_id")
                  .agg(F.count(F.lit(1)).alias("items"),
                       F.countDistinct("order_id").alias("orders"),
                       F.sum("price").cast(DECIMAL).alias("price_total"),
                       F.sum("freight_value").cast(DECIMAL).alias("freight_total"),
                       F.min("order_purchase_timestamp").alias("first_purchase"),
                       F.max("order_purchase_timestamp").alias("last_purchase")))
    states = stg_sellers.select("seller_id", "seller_state")
    return per_seller.join(states, "seller_id", "left").select(
        "seller_id", "items", "orders", "price_total", "freight_total",
        "first_purchase", "last_purchase", "seller_state")


def top_sellers_by_revenue(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the largest item revenue, ties by seller id.

    A distributed top-k: each partition keeps its best ``n`` rows and only
    those meet in the final ranking.
    """
    top = summary.orderBy(F.col("price_total").desc(), F.col("seller_id").asc()).limit(n)
    w = Window.orderBy(F.col("price_total").desc(), F.col("seller_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "seller_id", "price_total", "items")


def english_categories(stg_products: DataFrame, stg_translation: DataFrame) -> DataFrame:
    """Per product: its English category (outer spaces removed, smallest of several)."""
    names = (stg_translation
             .groupBy("product_category_name")
             .agg(F.min(F.regexp_replace("product_category_name_english", r"^\s+|\s+$", ""))
                  .alias("category_english")))
    return (stg_products.select("product_id", "product_category_name", "product_weight_g")
            .join(names, "product_category_name", "left")
            .select("product_id", "category_english", "product_weight_g"))


def categorized_items(stg_orders, stg_order_items, stg_products, stg_translation) -> DataFrame:
    """Items of known orders with their English category, NULL if they have none."""
    products = english_categories(stg_products, stg_translation)
    return (items_of_orders(stg_orders, stg_order_items)
            .join(products, "product_id", "left"))


def category_sales(stg_orders: DataFrame, stg_order_items: DataFrame, stg_products: DataFrame,
                   stg_translation: DataFrame) -> DataFrame:
    """Per English category (NULL a group): item rows, orders, price and freight totals."""
    return (categorized_items(stg_orders, stg_order_items, stg_products, stg_translation)
            .groupBy("category_english")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.countDistinct("order_id").alias("orders"),
                 F.sum("price").cast(DECIMAL).alias("price_total"),
                 F.sum("freight_value").cast(DECIMAL).alias("freight_total")))


def sales_cube(stg_orders: DataFrame, stg_order_items: DataFrame, stg_customers: DataFrame,
               stg_products: DataFrame, stg_translation: DataFrame) -> DataFrame:
    """Item sales by purchase month, customer state and category, with every subtotal and the grand total.

    ``by_month``, ``by_state`` and ``by_category`` tell which of the three a row is
    broken down by, as NULL is also a value of each. ``orders`` is exact at every level.
    Items are summed per order and category first, so the eightfold expansion of the
    cube sees far fewer rows than there are items.
    """
    customers = stg_customers.select("customer_id", "customer_state")
    orders = (stg_orders.select("order_id", "customer_id", F.trunc("order_purchase_timestamp", "month").alias("month"))
              .join(customers, "customer_id", "left"))
    products = english_categories(stg_products, stg_translation).select("product_id", "category_english")
    per_order = (stg_order_items.join(products, "product_id", "left").groupBy("order_id", "category_english")
                 .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"))
                 .join(orders, "order_id"))
    dimensions = {"by_month": "month", "by_state": "customer_state", "by_category": "category_english"}
    return (per_order.cube(*dimensions.values())
            .agg(*[(F.grouping(column) == 0).alias(flag) for flag, column in dimensions.items()],
                 F.sum("items").alias("items"), F.countDistinct("order_id").alias("orders"),
                 F.sum("price").cast(DECIMAL).alias("price_total"), F.sum("freight").cast(DECIMAL).alias("freight_total"))
            .select(*dimensions, *dimensions.values(), "items", "orders", "price_total", "freight_total"))


def item_payment_allocation(stg_orders: DataFrame, stg_order_items: DataFrame, stg_order_payments: DataFrame) -> DataFrame:
    """Each item's share of what was paid for its order, by price plus freight.

    Shares are exact before they are cut to whole cents; what then remains of the
    payments goes to the item with the greatest weight (of equals the smallest
    number), so an order's shares add up to exactly its payments. Items of an order
    without any weight count alike. Amounts of a billion or more are an error.

    The totals of orders are stored before they meet the items again, which lets
    Spark divide an order with very many items among tasks.
    """
    ensure_checkpoint_dir(stg_orders.sparkSession)
    exact = "decimal(18,9)"
    items = (stg_order_items.join(stg_orders.select("order_id"), "order_id", "left_semi")
             .select("order_id", "order_item_id", "product_id", "seller_id",
                     exact_add(F.col("price"), F.col("freight_value")).cast(exact).alias("weight")))
    paid = order_payment_totals(stg_order_payments).select("order_id", "payments_total")
    orders = (items.groupBy("order_id")
              .agg(F.sum("weight").alias("weights"), F.count(F.lit(1)).alias("n"), F.min("order_item_id").alias("first"),
                   F.min(F.struct((-F.col("weight")).alias("w"), "order_item_id")).alias("greatest"))
              .join(paid, "order_id", "left")
              .select("order_id", (F.col("weights") == 0).alias("alike"), F.coalesce("payments_total", zero()).cast(exact).alias("paid"),
                      F.when(F.col("weights") == 0, F.col("n")).otherwise(F.col("weights")).cast(exact).alias("weights"),
                      F.when(F.col("weights") == 0, F.col("first")).otherwise(F.col("greatest.order_item_id")).alias("top"))
              .checkpoint())
    own = F.when(F.col("alike"), F.lit(1)).otherwise(F.col("weight")).cast(exact).alias("own")
    cents = F.expr("(paid * own) div (weights * 0.01BD)")
    shares = (items.join(orders, "order_id").select("*", own)
              .select("order_id", "order_item_id", "product_id", "seller_id", "paid", "top",
                      (cents.cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast(exact).alias("share")))
    copy = F.row_number().over(Window.partitionBy("order_id", "order_item_id").orderBy("product_id", "seller_id"))
    rest = (shares.groupBy("order_id", F.col("top").alias("order_item_id"))
            .agg((F.first("paid") - F.sum("share")).cast(exact).alias("rest")).withColumn("copy", F.lit(1)).checkpoint())
    return (shares.withColumn("copy", copy).join(rest, ["order_id", "order_item_id", "copy"], "left")
            .select("order_id", "order_item_id", "product_id", "seller_id",
                    (F.col("share") + F.coalesce("rest", zero().cast(exact))).cast(DECIMAL).alias("paid_value")))


def freight_ratio_by_category(stg_orders: DataFrame, stg_order_items: DataFrame,
                              stg_products: DataFrame, stg_translation: DataFrame) -> DataFrame:
    """Per English category: item rows, freight over price, mean package weight."""
    agg = (categorized_items(stg_orders, stg_order_items, stg_products, stg_translation)
           .groupBy("category_english")
           .agg(F.count(F.lit(1)).alias("items"),
                F.sum("freight_value").alias("freight"),
                F.sum("price").alias("price"),
                F.avg(F.col("product_weight_g").cast("double")).alias("mean_weight_g")))
    ratio = F.when(F.col("price") != 0, F.col("freight").cast("double") / F.col("price").cast("double"))
    return agg.select("category_english", "items", ratio.alias("freight_ratio"), "mean_weight_g")


def payment_type_mix(stg_order_payments: DataFrame) -> DataFrame:
    """Per payment type: payments, orders, exact value and share of all value."""
    per_type = (stg_order_payments.distinct()
                .groupBy("payment_type")
                .agg(F.count(F.lit(1)).alias("payments"),
                     F.countDistinct("order_id").alias("orders"),
                     F.sum("payment_value").cast(DECIMAL).alias("value")))
    total = per_type.select(F.sum("value")).scalar()
    return per_type.select("payment_type", "payments", "orders", "value",
                           (F.col("value").cast("double") / F.nullif(total.cast("double"), F.lit(0.0))).alias("value_share"))


def installment_distribution(stg_order_payments: DataFrame) -> DataFrame:
    """Credit-card payments per installment count, with their mean value."""
    return (stg_order_payments.distinct()
            .where(F.col("payment_type") == "credit_card")
            .groupBy("payment_installments")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.avg(F.col("payment_value").cast("double")).alias("mean_value")))


def seller_rolling_7day_revenue(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Per seller and day it sold: that day's revenue and the trailing 7-day revenue.

    Items are first summed to one row per seller and day, so the window below
    sees at most one row per calendar day of each seller, however many items a
    hot seller has.
    """
    daily = (items_of_orders(stg_orders, stg_order_items)
             .groupBy("seller_id", F.to_date("order_purchase_timestamp").alias("day"))
             .agg(F.sum("price").cast(DECIMAL).alias("day_revenue")))
    day_number = F.unix_date("day")
    w = (Window.partitionBy("seller_id").orderBy(day_number).rangeBetween(-6, 0))
    return daily.select("seller_id", "day", "day_revenue",
                        F.sum("day_revenue").over(w).cast(DECIMAL).alias("revenue_7d"))


def seller_monthly_scorecard(stg_orders: DataFrame, stg_order_items: DataFrame,
                             stg_order_reviews: DataFrame) -> DataFrame:
    """Per seller and purchase month: items, orders, revenue, late share, mean review score.

    Items are reduced to one row per seller, month and order before reviews
    join in, so a review counts once per seller however many of its items the
    order held. Late share is over the seller's delivered orders of the month
    (NULL if none); the mean score is over distinct reviews with a score of
    1 to 5 of those orders (NULL if none).
    """
    orders = stg_orders.select(
        "order_id", F.trunc("order_purchase_timestamp", "month").alias("month"),
        ((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())
        .alias("delivered"),
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late"))
    items = stg_order_items.select("order_id", "seller_id", "price").join(orders, "order_id", "inner")
    per_month = items.groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("price").cast(DECIMAL).alias("revenue"))
    seller_orders = items.select("seller_id", "month", "order_id", "delivered", "late").distinct()
    delivery = seller_orders.where("delivered").groupBy("seller_id", "month").agg(
        F.avg(F.col("late").cast("double")).alias("late_share"))
    scores = (stg_order_reviews.select("review_id", "order_id", "review_score").distinct()
              .where(F.col("review_score").isin("1", "2", "3", "4", "5"))
              .select("order_id", F.col("review_score").cast("int").alias("score")))
    reviewed = (seller_orders.select("seller_id", "month", "order_id").join(scores, "order_id")
                .groupBy("seller_id", "month").agg(F.avg("score").alias("mean_review_score")))
    return (per_month.join(delivery, ["seller_id", "month"], "left")
            .join(reviewed, ["seller_id", "month"], "left")
            .select("seller_id", "month", "items", "orders", "revenue", "late_share",
                    "mean_review_score"))


# --- reference SQL (DuckDB) -------------------------------------------------------

_ITEMS_OF_ORDERS_SQL = """items as (
  select i.*, o.order_purchase_timestamp
  from stg_order_items i join stg_orders o on i.order_id = o.order_id
)"""

MONTHLY_REVENUE_SQL = with_staging_sql("""
select cast(date_trunc('month', o.order_purchase_timestamp) as date) as month,
       count(distinct p.order_id) as orders, count(*) as payments,
       cast(sum(p.payment_value) as decimal(38, 9)) as revenue
from (select distinct * from stg_order_payments) p join stg_orders o on p.order_id = o.order_id
group by 1""", "stg_orders", "stg_order_payments")

ORDERS_ORDER_GRAIN_SQL = with_staging_sql("""
select o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
       coalesce(i.item_rows, 0) as item_rows,
       cast(coalesce(i.items_price, 0) as decimal(38, 9)) as items_price,
       cast(coalesce(i.items_freight, 0) as decimal(38, 9)) as items_freight,
       coalesce(p.payment_rows, 0) as payment_rows,
       cast(coalesce(p.payments_total, 0) as decimal(38, 9)) as payments_total
from stg_orders o
left join (select order_id, count(*) as item_rows, sum(price) as items_price,
                  sum(freight_value) as items_freight
           from stg_order_items group by order_id) i on o.order_id = i.order_id
left join (select order_id, count(*) as payment_rows, sum(payment_value) as payments_total
           from (select distinct * from stg_order_payments) d group by order_id) p
  on o.order_id = p.order_id""", "stg_orders", "stg_order_items", "stg_order_payments")

ORDER_VALUE_RECONCILIATION_SQL = f"""with grain as (
{ORDERS_ORDER_GRAIN_SQL}
)
select order_id, item_rows, payment_rows,
       cast(items_price + items_freight as decimal(38, 9)) as items_total,
       payments_total,
       cast(payments_total - (items_price + items_freight) as decimal(38, 9)) as difference
from grain
where payments_total - (items_price + items_freight) <> 0"""

SELLER_SALES_SUMMARY_SQL = with_staging_sql(f""", {_ITEMS_OF_ORDERS_SQL}
select i.seller_id, count(*) as items, count(distinct i.order_id) as orders,
       cast(sum(i.price) as decimal(38, 9)) as price_total,
       cast(sum(i.freight_value) as decimal(38, 9)) as freight_total,
       min(i.order_purchase_timestamp) as first_purchase,
       max(i.order_purchase_timestamp) as last_purchase,
       any_value(s.seller_state) as seller_state
from items i left join stg_sellers s on i.seller_id = s.seller_id
group by i.seller_id""", "stg_orders", "stg_order_items", "stg_sellers")

TOP_SELLERS_BY_REVENUE_SQL = f"""with summary as (
{SELLER_SALES_SUMMARY_SQL}
)
select cast(row_number() over (order by price_total desc, seller_id) as integer) as rank,
       seller_id, price_total, items
from summary
order by price_total desc, seller_id
limit 10"""

CATEGORIZED_SQL = f"""{_ITEMS_OF_ORDERS_SQL},
names as (
  select product_category_name,
         min(regexp_replace(product_category_name_english, '^\\s+|\\s+$', '', 'g')) as category_english
  from stg_product_category_name_translation group by 1
),
categorized as (
  select i.*, n.category_english, p.product_weight_g
  from items i
  left join stg_products p on i.product_id = p.product_id
  left join names n on p.product_category_name = n.product_category_name
)"""

CATEGORY_TABLES = ("stg_orders", "stg_order_items", "stg_products",
                    "stg_product_category_name_translation")

SALES_CUBE_SQL = with_staging_sql(f""", {CATEGORIZED_SQL},
placed as (
  select cast(date_trunc('month', i.order_purchase_timestamp) as date) as month, c.customer_state, i.*
  from categorized i join stg_orders o on i.order_id = o.order_id
  left join stg_customers c on o.customer_id = c.customer_id
)
select grouping(month) = 0 as by_month, grouping(customer_state) = 0 as by_state,
       grouping(category_english) = 0 as by_category, month, customer_state, category_english,
       count(*) as items, count(distinct order_id) as orders,
       cast(sum(price) as decimal(38, 9)) as price_total, cast(sum(freight_value) as decimal(38, 9)) as freight_total
from placed group by cube (month, customer_state, category_english)""", "stg_customers", *CATEGORY_TABLES)

# Amounts as whole billionths, whose products fit in 128 bits.
ITEM_PAYMENT_ALLOCATION_SQL = with_staging_sql(""", paid as (
  select order_id, cast(sum(payment_value) * 1000000000 as hugeint) as paid
  from (select distinct * from stg_order_payments) group by order_id
), weighed as (
  select i.order_id, i.order_item_id, i.product_id, i.seller_id, coalesce(p.paid, 0) as paid,
         cast((i.price + i.freight_value) * 1000000000 as hugeint) as weight
  from stg_order_items i join stg_orders o on i.order_id = o.order_id left join paid p on i.order_id = p.order_id
), relative as (
  select *, case when sum(weight) over w = 0 then 1 else weight end as own,
         case when sum(weight) over w = 0 then count(*) over w else sum(weight) over w end as weights
  from weighed window w as (partition by order_id)
), cut as (
  select *, cast(paid * own as hugeint) // cast(weights * 10000000 as hugeint) * 10000000 as share from relative
), ranked as (
  select *, paid - sum(share) over (partition by order_id) as rest,
         row_number() over (partition by order_id order by own desc, order_item_id) as place from cut
)
select order_id, order_item_id, product_id, seller_id,
       cast(cast(share + case when place = 1 then rest else 0 end as decimal(29, 0)) * 0.000000001 as decimal(38, 9)) as paid_value
from ranked""", "stg_orders", "stg_order_items", "stg_order_payments")

CATEGORY_SALES_SQL = with_staging_sql(f""", {CATEGORIZED_SQL}
select category_english, count(*) as items, count(distinct order_id) as orders,
       cast(sum(price) as decimal(38, 9)) as price_total,
       cast(sum(freight_value) as decimal(38, 9)) as freight_total
from categorized group by 1""", *CATEGORY_TABLES)

FREIGHT_RATIO_BY_CATEGORY_SQL = with_staging_sql(f""", {CATEGORIZED_SQL}
select category_english, count(*) as items,
       case when sum(price) <> 0 then cast(sum(freight_value) as double) / cast(sum(price) as double) end
         as freight_ratio,
       avg(cast(product_weight_g as double)) as mean_weight_g
from categorized group by 1""", *CATEGORY_TABLES)

PAYMENT_TYPE_MIX_SQL = with_staging_sql("""
, per_type as (
  select payment_type, count(*) as payments, count(distinct order_id) as orders,
         cast(sum(payment_value) as decimal(38, 9)) as value
  from (select distinct * from stg_order_payments) p group by 1
)
select payment_type, payments, orders, value,
       cast(value as double) / cast((select sum(value) from per_type) as double) as value_share
from per_type""", "stg_order_payments")

INSTALLMENT_DISTRIBUTION_SQL = with_staging_sql("""
select payment_installments, count(*) as payments, avg(cast(payment_value as double)) as mean_value
from (select distinct * from stg_order_payments) p
where payment_type = 'credit_card'
group by 1""", "stg_order_payments")

SELLER_ROLLING_7DAY_REVENUE_SQL = with_staging_sql(f""", {_ITEMS_OF_ORDERS_SQL},
daily as (
  select seller_id, cast(order_purchase_timestamp as date) as day,
         cast(sum(price) as decimal(38, 9)) as day_revenue
  from items group by 1, 2
)
select d.seller_id, d.day, d.day_revenue,
       cast(sum(d.day_revenue) over (partition by d.seller_id order by d.day
                                     range between interval 6 days preceding and current row)
            as decimal(38, 9)) as revenue_7d
from daily d""", "stg_orders", "stg_order_items")

SELLER_MONTHLY_SCORECARD_SQL = with_staging_sql("""
, orders as (
  select order_id, cast(date_trunc('month', order_purchase_timestamp) as date) as month,
         order_status = 'delivered' and order_delivered_customer_date is not null as delivered,
         order_delivered_customer_date > order_estimated_delivery_date as late
  from stg_orders
), items as (
  select i.order_id, i.seller_id, i.price, o.month, o.delivered, o.late
  from stg_order_items i join orders o on i.order_id = o.order_id
), per_month as (
  select seller_id, month, count(*) as items, count(distinct order_id) as orders,
         cast(sum(price) as decimal(38, 9)) as revenue
  from items group by 1, 2
), seller_orders as (
  select distinct seller_id, month, order_id, delivered, late from items
), delivery as (
  select seller_id, month, avg(case when late then 1.0 else 0.0 end) as late_share
  from seller_orders where delivered group by 1, 2
), scores as (
  select order_id, cast(review_score as integer) as score
  from (select distinct review_id, order_id, review_score from stg_order_reviews) r
  where review_score in ('1', '2', '3', '4', '5')
), reviewed as (
  select so.seller_id, so.month, avg(s.score) as mean_review_score
  from (select distinct seller_id, month, order_id from seller_orders) so
  join scores s on so.order_id = s.order_id
  group by 1, 2
)
select p.seller_id, p.month, p.items, p.orders, p.revenue, d.late_share, r.mean_review_score
from per_month p
left join delivery d on p.seller_id = d.seller_id and p.month = d.month
left join reviewed r on p.seller_id = r.seller_id and p.month = r.month""",
    "stg_orders", "stg_order_items", "stg_order_reviews")
