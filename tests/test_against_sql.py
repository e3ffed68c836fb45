"""Each report and job outcome equals its SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from clubops import queries
from clubops.operators import activity, carts, inventory, members, payments, sales
from clubops.plans import validation
from clubops.sources import sinks, tables
from tests.helpers import assert_same

CASES = [
    (queries.latest_expiry, members.LATEST_EXPIRY_SQL),
    (queries.member_roster, members.MEMBER_ROSTER_SQL),
    (queries.classify_members, members.CLASSIFY_MEMBERS_SQL),
    (queries.members_by_segment, members.MEMBERS_BY_SEGMENT_SQL),
    (queries.search_members, members.SEARCH_MEMBERS_SQL),
    (queries.member_stats, members.MEMBER_STATS_SQL),
    (queries.roster_report, members.ROSTER_REPORT_SQL),
    (queries.member_status_by_day, members.MEMBER_STATUS_BY_DAY_SQL),
    (queries.enroll_members, members.ENROLL_MEMBERS_SQL),
    (queries.update_members, members.UPDATE_MEMBERS_SQL),
    (queries.delete_members, members.DELETE_MEMBERS_SQL),
    (queries.payment_history, payments.PAYMENT_HISTORY_SQL),
    (queries.quote_renewals, payments.QUOTE_RENEWALS_SQL),
    (queries.record_payments, payments.RECORD_PAYMENTS_SQL),
    (queries.product_catalog, inventory.PRODUCT_CATALOG_SQL),
    (queries.search_products, inventory.SEARCH_PRODUCTS_SQL),
    (queries.low_stock, inventory.LOW_STOCK_SQL),
    (queries.out_of_stock, inventory.OUT_OF_STOCK_SQL),
    (queries.sellable_products, inventory.SELLABLE_PRODUCTS_SQL),
    (queries.stock_report, inventory.STOCK_REPORT_SQL),
    (queries.inventory_stats, inventory.INVENTORY_STATS_SQL),
    (queries.add_products, inventory.ADD_PRODUCTS_SQL),
    (queries.delete_products, inventory.DELETE_PRODUCTS_SQL),
    (queries.daily_sales, sales.DAILY_SALES_SQL),
    (queries.monthly_sales, sales.MONTHLY_SALES_SQL),
    (queries.monthly_top_products, sales.MONTHLY_TOP_PRODUCTS_SQL),
    (queries.reconcile_sale_totals, sales.RECONCILE_SALE_TOTALS_SQL),
    (queries.sales_history, sales.SALES_HISTORY_SQL),
    (queries.sales_history_range, sales.SALES_HISTORY_RANGE_SQL),
    (queries.sale_details, sales.SALE_DETAILS_SQL),
    (queries.sales_today, sales.SALES_TODAY_SQL),
    (queries.sales_this_month, sales.SALES_THIS_MONTH_SQL),
    (queries.top_products, sales.TOP_PRODUCTS_SQL),
    (queries.cancel_sales, sales.CANCEL_SALES_SQL),
    (queries.cart_totals, carts.CART_TOTALS_SQL),
    (queries.validate_carts, carts.VALIDATE_CARTS_SQL),
    (queries.recent_activity, activity.RECENT_ACTIVITY_SQL),
    (queries.activity_feed, activity.ACTIVITY_FEED_SQL),
    (queries.attendance_today, activity.ATTENDANCE_TODAY_SQL),
    (queries.daily_attendance, activity.DAILY_ATTENDANCE_SQL),
    (queries.dashboard, activity.DASHBOARD_SQL),
    (queries.log_sessions, activity.LOG_SESSIONS_SQL),
    (queries.load_tables_report, tables.TABLE_ROW_COUNTS_SQL),
    (queries.write_tables, sinks.SNAPSHOT_REPORT_SQL),
    (queries.validate_tables, validation.VALIDATE_TABLES_SQL),
    (queries.daily_close, activity.DASHBOARD_SQL),
    (queries.membership_revenue, members.MEMBERSHIP_REVENUE_SQL),
    (queries.member_visits, members.MEMBER_VISITS_SQL),
    (queries.lapsed_members, members.LAPSED_MEMBERS_SQL),
    (queries.busiest_hours, activity.BUSIEST_HOURS_SQL),
    (queries.seller_sales, sales.SELLER_SALES_SQL),
    (queries.restock_report, sales.RESTOCK_REPORT_SQL),
    (queries.payment_anomalies, payments.PAYMENT_ANOMALIES_SQL),
    (queries.coverage_gaps, payments.COVERAGE_GAPS_SQL),
    (queries.top_visitors, activity.TOP_VISITORS_SQL),
    (queries.expiring_soon, members.EXPIRING_SOON_SQL),
    (queries.dormant_members, members.DORMANT_MEMBERS_SQL),
    (queries.daily_revenue, sales.DAILY_REVENUE_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql_on_odd_rows(spark, data_root, query, sql):
    folder = f"{data_root}/odd"
    assert_same(query(spark, folder), folder, sql)
