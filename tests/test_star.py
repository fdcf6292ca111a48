"""Staging and star-schema models against their reference SQL."""

from __future__ import annotations

import pytest
from oracle import assert_matches_sql

from starloom import queries
from starloom.plans import marts, staging

STAGING = list(staging.STAGING_SQL)
STAR = {
    "dim_customers": marts.DIM_CUSTOMERS_SQL,
    "dim_geolocation": marts.DIM_GEOLOCATION_SQL,
    "dim_sellers": marts.DIM_SELLERS_SQL,
    "dim_reviews": marts.DIM_REVIEWS_SQL,
}


@pytest.mark.parametrize("name", STAGING)
def test_staging_matches_sql(spark, medium_dir, name):
    df = getattr(queries, name)(spark, medium_dir)
    assert_matches_sql(df, staging.STAGING_SQL[name], medium_dir)


@pytest.mark.parametrize("name", list(STAR))
def test_star_matches_sql(spark, medium_dir, name):
    df = getattr(queries, name)(spark, medium_dir)
    assert_matches_sql(df, STAR[name], medium_dir)


@pytest.mark.parametrize("name", STAGING + list(STAR))
def test_models_on_odd_rows(spark, odd_dir, name):
    df = getattr(queries, name)(spark, odd_dir)
    sql = staging.STAGING_SQL.get(name) or STAR[name]
    assert_matches_sql(df, sql, odd_dir)


def test_spread_fanout_equals_plain_join_on_stored_tables(spark, odd_dir):
    from collections import Counter

    from starloom.operators.joins import fanout_join, hot_fanout_keys
    from starloom.sources.parquet import MarketplaceTables

    t = MarketplaceTables(spark, odd_dir)
    items, payments = t.staged("stg_order_items"), t.staged("stg_order_payments")
    left = t.staged("stg_orders").join(items, "order_id", "inner")
    plain = left.join(payments, "order_id", "inner")
    # A bound of one row makes every order with two or more pairs take the spread path.
    assert hot_fanout_keys(items.select("order_id"), payments.select("order_id"), "order_id",
                           split_rows=1, cell_side=1).count() > 0
    spread = fanout_join(left, payments, "order_id", items.select("order_id"),
                         payments.select("order_id"), split_rows=1, cell_side=1)
    assert spread.columns == plain.columns
    got = Counter(tuple(r) for r in spread.collect())
    assert got == Counter(tuple(r) for r in plain.collect()) and sum(got.values()) > 0
