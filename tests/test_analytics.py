"""Analytic, landing and data-quality queries against their reference SQL."""

from __future__ import annotations

import pytest
from oracle import assert_matches_sql

from starloom import queries
from starloom.operators import baskets, customers, delivery, leads, quality, release, sales, track_record
from starloom.sources import landing

REFERENCE_SQL = {
    "clean_landing_file": landing.CLEAN_LANDING_FILE_SQL,
    "csv_infer_normalize": landing.CSV_INFER_NORMALIZE_SQL,
    "landing_bad_line_report": landing.LANDING_BAD_LINE_REPORT_SQL,
    "delivery_delay_by_state": delivery.DELIVERY_DELAY_BY_STATE_SQL,
    "late_delivery_rate_by_seller": delivery.LATE_DELIVERY_RATE_BY_SELLER_SQL,
    "review_score_vs_delay": delivery.REVIEW_SCORE_VS_DELAY_SQL,
    "review_response_time": delivery.REVIEW_RESPONSE_TIME_SQL,
    "review_text_quality": delivery.REVIEW_TEXT_QUALITY_SQL,
    "order_status_daily": delivery.ORDER_STATUS_DAILY_SQL,
    "basket_size_distribution": delivery.BASKET_SIZE_DISTRIBUTION_SQL,
    "customer_repeat_purchase": customers.CUSTOMER_REPEAT_PURCHASE_SQL,
    "customer_rfm": customers.CUSTOMER_RFM_SQL,
    "cohort_retention_monthly": customers.COHORT_RETENTION_MONTHLY_SQL,
    "customer_order_sequence": customers.CUSTOMER_ORDER_SEQUENCE_SQL,
    "monthly_revenue": sales.MONTHLY_REVENUE_SQL,
    "orders_order_grain": sales.ORDERS_ORDER_GRAIN_SQL,
    "order_value_reconciliation": sales.ORDER_VALUE_RECONCILIATION_SQL,
    "seller_sales_summary": sales.SELLER_SALES_SUMMARY_SQL,
    "top_sellers_by_revenue": sales.TOP_SELLERS_BY_REVENUE_SQL,
    "category_sales": sales.CATEGORY_SALES_SQL,
    "sales_cube": sales.SALES_CUBE_SQL,
    "item_payment_allocation": sales.ITEM_PAYMENT_ALLOCATION_SQL,
    "product_pairs_min_support": baskets.PRODUCT_PAIRS_MIN_SUPPORT_SQL,
    "freight_ratio_by_category": sales.FREIGHT_RATIO_BY_CATEGORY_SQL,
    "payment_type_mix": sales.PAYMENT_TYPE_MIX_SQL,
    "installment_distribution": sales.INSTALLMENT_DISTRIBUTION_SQL,
    "seller_rolling_7day_revenue": sales.SELLER_ROLLING_7DAY_REVENUE_SQL,
    "seller_monthly_scorecard": sales.SELLER_MONTHLY_SCORECARD_SQL,
    "seller_record_at_purchase": track_record.SELLER_RECORD_AT_PURCHASE_SQL,
    "anonymous_order_release": release.ANONYMOUS_ORDER_RELEASE_SQL,
    "lead_funnel_conversion": leads.LEAD_FUNNEL_CONVERSION_SQL,
    "lead_time_to_close": leads.LEAD_TIME_TO_CLOSE_SQL,
    "deal_to_first_sale": leads.DEAL_TO_FIRST_SALE_SQL,
    "check_unique": quality.CHECK_UNIQUE_REVIEW_ID_SQL,
    "check_not_null": quality.CHECK_NOT_NULL_ORDER_APPROVED_AT_SQL,
    "conversion_error_report": quality.CONVERSION_ERROR_REPORT_SQL,
    "orphan_key_report": quality.ORPHAN_KEY_REPORT_SQL,
    "profile_raw_tables": quality.PROFILE_RAW_TABLES_SQL,
    "duplicate_row_report": quality.DUPLICATE_ROW_REPORT_SQL,
}


@pytest.mark.parametrize("name", list(REFERENCE_SQL))
def test_query_matches_sql(spark, medium_dir, name):
    df = getattr(queries, name)(spark, medium_dir)
    assert_matches_sql(df, REFERENCE_SQL[name], medium_dir)


@pytest.mark.parametrize("name", list(REFERENCE_SQL))
def test_query_on_odd_rows(spark, odd_dir, name):
    df = getattr(queries, name)(spark, odd_dir)
    assert_matches_sql(df, REFERENCE_SQL[name], odd_dir)
