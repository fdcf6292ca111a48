"""Weekly demand of every category, forecast from its own past and the trend of all sales.

A single category sells too few items for a trend of its own. The forecast is
therefore the category's share of past sales times the expected total, a straight
line through the latest weeks. How many weeks the share and the line are taken from
is learned: each choice forecasts several past periods of the same length, and the
one with the smallest squared error over all categories makes the real forecast.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.sales import categorized_items

HORIZON = 4  # weeks
SHARE_WEEKS = (26, 52)
TREND_WEEKS = (26, 52)
TRIALS = 6  # past periods


def trend(totals: np.ndarray, weeks: int) -> np.ndarray:
    """The next ``HORIZON`` weeks on the line through the last ``weeks`` totals, which come newest first."""
    past = totals[:weeks][::-1]
    slope, level = np.polyfit(np.arange(1 - len(past), 1), past, 1) if len(past) > 1 else (0.0, past.sum())
    return np.maximum(level + slope * np.arange(1, HORIZON + 1), 0.0)


def _choices(totals: np.ndarray, trial: int) -> list[Column]:
    """Every choice of weeks, as it stood ``trial`` periods ago: all items of the share's weeks, and the line."""
    known = totals[HORIZON * trial:]
    return [F.struct(F.lit(i).alias("number"), F.lit(trial).alias("trial"), F.lit(share).alias("weeks"),
                     F.lit(float(max(known[:share].sum(), 1))).alias("all_items"),
                     F.lit(trend(known, line).tolist()).alias("totals"))
            for i, (share, line) in enumerate(product(SHARE_WEEKS, TREND_WEEKS))]


def _expected(weekly: Column, choice: Column) -> Column:
    """Expected items in each week ahead, from counts by week that come newest first."""
    mine = F.reduce(F.slice(weekly, HORIZON * choice["trial"] + 1, choice["weeks"]), F.lit(0.0), lambda a, b: a + b)
    return F.transform(choice["totals"], lambda total: total * mine / choice["all_items"])


def category_demand_forecast(stg_orders: DataFrame, stg_order_items: DataFrame, stg_products: DataFrame,
                             stg_translation: DataFrame) -> DataFrame:
    """Expected items per English category in each of the last four weeks of the data.

    These end on the latest purchase date; only earlier orders are used. A category
    without an earlier item has no forecast. The driver sees one number per week.
    """
    start = stg_orders.select(F.date_sub(F.max(F.to_date("order_purchase_timestamp")), 7 * HORIZON - 1)).scalar()
    items = categorized_items(stg_orders, stg_order_items, stg_products, stg_translation)
    week = F.floor((F.date_diff(start, F.to_date("order_purchase_timestamp")) - 1) / 7).cast("int")
    # Weeks are numbered backwards from 0, the last one before the forecast.
    sold = (items.select("category_english", week.alias("week")).where("week >= 0")
            .groupBy("category_english", "week").agg(F.count(F.lit(1)).alias("items")))
    known_weeks = HORIZON * TRIALS + max(*SHARE_WEEKS, *TREND_WEEKS)
    totals = np.zeros(known_weeks)
    for row in sold.where(F.col("week") < known_weeks).groupBy("week").agg(F.sum("items").alias("items")).collect():
        totals[row["week"]] = row["items"]

    counts = F.map_from_entries(F.collect_list(F.struct("week", "items")))
    weekly = (sold.groupBy("category_english").agg(counts.alias("counts"))
              .select("category_english", F.transform(F.sequence(F.lit(0), F.lit(known_weeks - 1)), lambda week: F.coalesce(
                  F.try_element_at("counts", week), F.lit(0)).cast("double")).alias("weekly")))
    trials = weekly.select("weekly", F.explode(F.array(*[
        c for trial in range(1, TRIALS + 1) for c in _choices(totals, trial)])).alias("choice"))
    actual = F.reverse(F.slice("weekly", HORIZON * (F.col("choice.trial") - 1) + 1, F.lit(HORIZON)))
    misses = F.zip_with(_expected(F.col("weekly"), F.col("choice")), actual, lambda e, n: F.pow(e - n, F.lit(2.0)))
    error = F.reduce(misses, F.lit(0.0), lambda a, b: a + b)
    best = (trials.select("choice.number", error.alias("error")).groupBy("number").agg(F.sum("error").alias("error"))
            .orderBy("error", "number").first())
    ahead = _expected(F.col("weekly"), _choices(totals, 0)[best["number"] if best else 0])
    return (weekly.select("category_english", F.posexplode(ahead).alias("ahead", "expected_items"))
            .select("category_english", (F.col("ahead") + 1).alias("week"), "expected_items"))
