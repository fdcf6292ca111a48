"""Marketing leads and won deals: funnel conversion and time to close.

Leads and deals are raw, all-string tables (no staging model reads them), so
dates are parsed here with the same rules staging uses: deal times like order
timestamps, first-contact dates as year-month-day; unparseable text gives NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.conversions import parse_date_safe, parse_timestamp_safe, parse_timestamp_safe_sql
from starloom.operators.delivery import DAY, seconds_between
from starloom.operators.sales import items_of_orders
from starloom.plans.staging import with_staging_sql


def lead_funnel_conversion(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Per origin and month of first contact: leads, won deals and the rate."""
    won_ids = deals.select("mql_id").distinct().withColumn("won", F.lit(1))
    rows = (leads.select("mql_id", "origin",
                         F.trunc(parse_date_safe("first_contact_date"), "month").alias("contact_month"))
            .join(won_ids, "mql_id", "left"))
    return (rows.groupBy("origin", "contact_month")
            .agg(F.count(F.lit(1)).alias("leads"), F.count("won").alias("won"))
            .select("origin", "contact_month", "leads", "won",
                    (F.col("won") / F.col("leads")).alias("rate")))


def lead_time_to_close(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Per won deal with a known lead: days from first contact to the win."""
    contact = leads.select("mql_id", parse_date_safe("first_contact_date").alias("contact_date"))
    rows = deals.select("mql_id", "business_segment",
                        parse_timestamp_safe("won_date").alias("won_at")).join(contact, "mql_id", "inner")
    return rows.select("mql_id", "business_segment",
                       (seconds_between(F.col("won_at"), F.col("contact_date").cast("timestamp")) / DAY)
                       .alias("days_to_close"))


def deal_to_first_sale(deals: DataFrame, stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Per won deal: when its seller first sold and how many days after the win."""
    first_sales = (items_of_orders(stg_orders, stg_order_items)
                   .groupBy("seller_id")
                   .agg(F.min("order_purchase_timestamp").alias("first_sale")))
    rows = (deals.select("mql_id", "seller_id", parse_timestamp_safe("won_date").alias("won_at"))
            .join(first_sales, "seller_id", "left"))
    return rows.select("mql_id", "seller_id", "won_at", "first_sale",
                       (seconds_between("first_sale", "won_at") / DAY).alias("days_to_first_sale"))


# --- reference SQL (DuckDB) -------------------------------------------------------

_CONTACT_DATE_SQL = ("case when regexp_full_match(trim(first_contact_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
                     "then cast(try_strptime(trim(first_contact_date), '%Y-%m-%d') as date) end")

LEAD_FUNNEL_CONVERSION_SQL = f"""
select l.origin, cast(date_trunc('month', {_CONTACT_DATE_SQL}) as date) as contact_month,
       count(*) as leads, count(w.mql_id) as won, count(w.mql_id) / count(*) as rate
from raw_marketing_qualified_leads l
left join (select distinct mql_id from raw_closed_deals) w on l.mql_id = w.mql_id
group by 1, 2"""

LEAD_TIME_TO_CLOSE_SQL = f"""
select d.mql_id, d.business_segment,
       (epoch({parse_timestamp_safe_sql('d.won_date')}) - epoch(cast(l.contact_date as timestamp))) / 86400.0
         as days_to_close
from raw_closed_deals d
join (select mql_id, {_CONTACT_DATE_SQL} as contact_date from raw_marketing_qualified_leads) l
  on d.mql_id = l.mql_id"""

DEAL_TO_FIRST_SALE_SQL = with_staging_sql(f""",
first_sales as (
  select i.seller_id, min(o.order_purchase_timestamp) as first_sale
  from stg_order_items i join stg_orders o on i.order_id = o.order_id
  group by i.seller_id
), deals as (
  select mql_id, seller_id, {parse_timestamp_safe_sql('won_date')} as won_at from raw_closed_deals
)
select d.mql_id, d.seller_id, d.won_at, f.first_sale,
       (epoch(f.first_sale) - epoch(d.won_at)) / 86400.0 as days_to_first_sale
from deals d left join first_sales f on d.seller_id = f.seller_id""", "stg_orders", "stg_order_items")
