"""Physical plans stay JVM-side and push the reporting day and month into the Parquet scan."""

from __future__ import annotations

import pytest

from clubops import queries

BATCH_QUERIES = [
    "latest_expiry", "member_roster", "classify_members", "members_by_segment", "search_members", "member_stats",
    "roster_report", "member_profiles", "member_status_by_day", "payment_history", "quote_renewals",
    "record_payments", "enroll_members", "update_members", "delete_members", "assign_ids", "product_catalog",
    "search_products", "low_stock", "out_of_stock", "sellable_products", "stock_report", "inventory_stats",
    "add_products", "update_products", "set_stock", "step_stock", "delete_products", "daily_sales",
    "monthly_sales", "monthly_top_products", "reconcile_sale_totals", "approx_top_products", "sales_history",
    "sales_history_range", "sale_details", "sales_today", "sales_this_month", "top_products", "sales_stats",
    "cancel_sales", "build_carts", "cart_totals", "validate_carts", "checkout", "point_of_sale",
    "recent_activity", "activity_feed", "attendance_today", "daily_attendance", "dashboard", "log_sessions",
    "load_tables_report", "validate_tables", "membership_revenue", "member_visits", "lapsed_members",
    "busiest_hours", "seller_sales", "restock_report", "payment_anomalies", "coverage_gaps", "top_visitors",
    "expiring_soon", "dormant_members", "daily_revenue", "apply_member_requests",
]


@pytest.fixture(autouse=True)
def full_plan_strings(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_evaluation(spark, sf0001, name):
    plan = plan_text(getattr(queries, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("sales_today", "GreaterThanOrEqual(sold_at,2024-01-30T00:00)"),
        ("sales_this_month", "GreaterThanOrEqual(sold_at,2024-01-01T00:00)"),
        ("sales_this_month", "LessThan(sold_at,2024-02-01T00:00)"),
        ("attendance_today", "LessThan(checked_in_at,2024-01-31T00:00)"),
        ("recent_activity", "GreaterThanOrEqual(occurred_at,2024-01-23T00:00)"),
        ("sales_history_range", "LessThan(sold_at,2024-02-01T00:00)"),
    ],
)
def test_day_and_month_filters_reach_the_scan(spark, sf0001, name, pushed):
    plan = plan_text(getattr(queries, name)(spark, sf0001))
    assert pushed in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_text(queries.sales_this_month(spark, sf0001))
    assert "ReadSchema: struct<sold_at:timestamp_ntz,total:decimal(12,2)>" in plan


def test_monthly_best_sellers_limit_before_the_shuffle(spark, sf0001):
    assert "WindowGroupLimit" in plan_text(queries.monthly_top_products(spark, sf0001))


def test_newest_lists_use_a_top_k(spark, sf0001):
    for name in ("sales_history", "recent_activity"):
        assert "TakeOrderedAndProject" in plan_text(getattr(queries, name)(spark, sf0001))
