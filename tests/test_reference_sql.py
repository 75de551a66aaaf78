"""Each query against its reference SQL, run by DuckDB over the same tables.

Runs on the smallest generated tables and on the odd copy (nulls, repeated
rows and repeated keys).
"""

from __future__ import annotations

import pytest

from sparkfold.plans import accounts, events, files, orders, payments
from sparkfold.streaming import jobs
from tests.conftest import ODD, SMALL, assert_same_rows, duck

CASES = [
    ("revenue_by_region", orders.revenue_by_region, orders.REVENUE_BY_REGION_SQL),
    ("returnflag_summary", orders.returnflag_summary, orders.RETURNFLAG_SUMMARY_SQL),
    ("order_totals_rollup", orders.order_totals_rollup, orders.ORDER_TOTALS_ROLLUP_SQL),
    ("order_totals_cube", orders.order_totals_cube, orders.ORDER_TOTALS_CUBE_SQL),
    ("price_statistics", orders.price_statistics, orders.PRICE_STATISTICS_SQL),
    ("price_quantiles", orders.price_quantiles, orders.PRICE_QUANTILES_SQL),
    ("filter_project", orders.filter_project, orders.FILTER_PROJECT_SQL),
    ("orders_left_lines", orders.orders_left_lines, orders.ORDERS_LEFT_LINES_SQL),
    ("orders_lines_full", orders.orders_lines_full, orders.ORDERS_LINES_FULL_SQL),
    ("orders_with_lines", orders.orders_with_lines, orders.ORDERS_WITH_LINES_SQL),
    ("orders_without_lines", orders.orders_without_lines, orders.ORDERS_WITHOUT_LINES_SQL),
    ("shipping_delay_buckets", orders.shipping_delay_buckets,
     orders.SHIPPING_DELAY_BUCKETS_SQL),
    ("orders_rank_per_customer", orders.orders_rank_per_customer,
     orders.ORDERS_RANK_PER_CUSTOMER_SQL),
    ("orders_prev_next", orders.orders_prev_next, orders.ORDERS_PREV_NEXT_SQL),
    ("customer_running_total", orders.customer_running_total,
     orders.CUSTOMER_RUNNING_TOTAL_SQL),
    ("top_orders", orders.top_orders, orders.TOP_ORDERS_SQL),
    ("top_orders_per_customer", orders.top_orders_per_customer,
     orders.TOP_ORDERS_PER_CUSTOMER_SQL),
    ("customers_either_year", orders.customers_either_year, orders.CUSTOMERS_EITHER_YEAR_SQL),
    ("customers_both_years", orders.customers_both_years, orders.CUSTOMERS_BOTH_YEARS_SQL),
    ("customers_first_year_only", orders.customers_first_year_only,
     orders.CUSTOMERS_FIRST_YEAR_ONLY_SQL),
    ("order_years_except_all", orders.order_years_except_all,
     orders.ORDER_YEARS_EXCEPT_ALL_SQL),
    ("order_years_intersect_all", orders.order_years_intersect_all,
     orders.ORDER_YEARS_INTERSECT_ALL_SQL),
    ("file_roundtrip", files.file_roundtrip, files.FILE_ROUNDTRIP_SQL),
    ("partitioned_scan", files.partitioned_scan, files.PARTITIONED_SCAN_SQL),
    ("event_counts_pivot", events.event_counts_pivot, events.EVENT_COUNTS_PIVOT_SQL),
    ("event_counts_unpivot", events.event_counts_unpivot, events.EVENT_COUNTS_UNPIVOT_SQL),
    ("signup_followups", events.signup_followups, events.SIGNUP_FOLLOWUPS_SQL),
    ("last_click_before_purchase", events.last_click_before_purchase,
     events.LAST_CLICK_BEFORE_PURCHASE_SQL),
    ("trailing_hour_value", events.trailing_hour_value, events.TRAILING_HOUR_VALUE_SQL),
    ("event_props", events.event_props, events.EVENT_PROPS_SQL),
    ("user_sessions", jobs.user_sessions_stream, events.USER_SESSIONS_SQL),
    ("user_funnel_state", jobs.user_funnel_stream, events.USER_FUNNEL_STATE_SQL),
    ("event_type_tumbling", jobs.event_type_tumbling, jobs.EVENT_TYPE_TUMBLING_SQL),
    ("event_type_sliding", jobs.event_type_sliding, jobs.EVENT_TYPE_SLIDING_SQL),
    ("clicks_to_purchases", jobs.clicks_to_purchases, jobs.CLICKS_TO_PURCHASES_SQL),
    ("payments_clean", payments.payments_clean, payments.PAYMENTS_CLEAN_SQL),
    ("payments_rejects", payments.payments_rejects, payments.PAYMENTS_REJECTS_SQL),
    ("settlements_clean", payments.settlements_clean, payments.SETTLEMENTS_CLEAN_SQL),
    ("payments_usd", payments.payments_usd, payments.PAYMENTS_USD_SQL),
    ("payment_fees", payments.payment_fees, payments.PAYMENT_FEES_SQL),
    ("top_merchants_by_volume", payments.top_merchants_by_volume,
     payments.TOP_MERCHANTS_BY_VOLUME_SQL),
    ("merchant_daily_net", payments.merchant_daily_net, payments.MERCHANT_DAILY_NET_SQL),
    ("merchant_chargeback_rates", payments.merchant_chargeback_rates,
     payments.MERCHANT_CHARGEBACK_RATES_SQL),
    ("settlement_reconciliation", payments.settlement_reconciliation,
     payments.SETTLEMENT_RECONCILIATION_SQL),
    ("late_arrival_profile", payments.late_arrival_profile, payments.LATE_ARRIVAL_PROFILE_SQL),
    ("tag_counts", payments.tag_counts, payments.TAG_COUNTS_SQL),
    ("payload_fields", payments.payload_fields, payments.PAYLOAD_FIELDS_SQL),
    ("fx_daily_close", payments.fx_daily_close, payments.FX_DAILY_CLOSE_SQL),
    ("payments_incremental_merge", payments.payments_incremental_merge,
     payments.PAYMENTS_CLEAN_SQL),
    ("account_merge", accounts.account_merge, accounts.ACCOUNT_MERGE_SQL),
    ("account_history", accounts.account_history, accounts.ACCOUNT_HISTORY_SQL),
    ("duplicate_email_accounts", accounts.duplicate_email_accounts,
     accounts.DUPLICATE_EMAIL_ACCOUNTS_SQL),
    ("merchant_name_keys", accounts.merchant_name_keys, accounts.MERCHANT_NAME_KEYS_SQL),
    ("stream_payment_dedup", jobs.stream_payment_dedup, jobs.STREAM_PAYMENT_DEDUP_SQL),
    ("stream_merchant_hourly", jobs.stream_merchant_hourly, jobs.STREAM_MERCHANT_HOURLY_SQL),
    ("stream_capture_join", jobs.stream_capture_join, jobs.STREAM_CAPTURE_JOIN_SQL),
    ("payment_lifecycle_state", jobs.payment_lifecycle_state,
     jobs.PAYMENT_LIFECYCLE_STATE_SQL),
    ("account_payment_sessions", jobs.account_payment_sessions,
     jobs.ACCOUNT_PAYMENT_SESSIONS_SQL),
]


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, base, name, query, sql):
    actual = query(spark, base).collect()
    expected = duck(base).execute(sql).fetchall()
    assert_same_rows(actual, expected)
