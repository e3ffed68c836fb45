"""Ready-to-run reports and jobs over a folder of desk tables.

Each function takes a Spark session and the folder holding the tables, reads what it needs with
the declared schemas, and returns a DataFrame. The reporting day is 2024-01-30 and "now" is
2024-01-30 23:58:00, the last day of the desk's data; the other parameters are the desk's own
defaults (threshold 5, 50 feed rows, 100 sales, 5 best sellers). Bulk jobs write a new snapshot with
their tables and rejections under `target` (by default a fresh folder in the shared checkpoint
folder) and return their per-request outcome.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clubops.operators import activity, carts, coverage, inventory, keys, members, payments, sales, shifts
from clubops.operators.jobs import JobResult
from clubops.plans import close, member_replay, request_replay, sync, validation
from clubops.plans.commit import commit
from clubops.session import fresh_dir
from clubops.sources import load_tables, table_row_counts
from clubops.sources.schemas import STORED_TABLES

AS_OF = dt.date(2024, 1, 30)
NOW = dt.datetime(2024, 1, 30, 23, 58, 0)
HISTORY_FIRST = dt.date(2023, 1, 1)
HISTORY_LAST = dt.date(2024, 1, 31)


def _tables(spark: SparkSession, path: str, *names: str) -> dict[str, DataFrame]:
    return load_tables(spark, path, names)


def _committed(result: JobResult, path: str, target: str | None, table: str = "outcome") -> DataFrame:
    """Write what a job made of the tables in `path` as a new snapshot; return one table of it."""
    spark = result.outcome.sparkSession
    target = target or fresh_dir(spark, "job")
    commit(result, target, path)
    schema = result.outcome.schema if table == "outcome" else result.tables[table].schema
    return spark.read.schema(schema).parquet(f"{target.rstrip('/')}/{table}")


# ---- members and payments ----


def latest_expiry(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "payments")
    return members.latest_expiry(t["payments"])


def member_roster(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "members", "payments")
    return members.member_roster(t["members"], t["payments"], AS_OF)


def classify_members(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "members", "payments")
    return members.classify_members(t["members"], t["payments"], AS_OF).select("member_id", "days_left", "segment")


def members_by_segment(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "members", "payments")
    return members.members_by_segment(members.classify_members(t["members"], t["payments"], AS_OF), "proximo-vencer")


def search_members(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "members", "payments")
    return members.search_members(t["members"], t["payments"], "pena", AS_OF)


def member_stats(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "members", "payments")
    return members.member_stats(t["members"], t["payments"], AS_OF)


def roster_report(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "members", "payments")
    return members.roster_report(t["members"], t["payments"], AS_OF)


def member_profiles(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "members", "payments", "plans")
    return members.member_profiles(t["members"], t["payments"], t["plans"], AS_OF)


def member_status_by_day(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "members", "payments")
    return members.member_status_by_day(t["members"], t["payments"], HISTORY_FIRST, HISTORY_LAST)


def membership_revenue(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "payments", "plans")
    return members.membership_revenue(t["payments"], t["plans"])


def member_visits(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "members", "checkins")
    return members.member_visits(t["members"], t["checkins"])


def lapsed_members(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "members", "payments", "checkins")
    return members.lapsed_members(t["members"], t["payments"], t["checkins"], AS_OF, 30)


def expiring_soon(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "members", "payments")
    return members.expiring_soon(t["members"], t["payments"], AS_OF, 7)


def dormant_members(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "members", "payments", "checkins")
    return members.dormant_members(t["members"], t["payments"], t["checkins"], AS_OF, 14)


def payment_history(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "payments", "plans")
    return payments.payment_history(t["payments"], t["plans"])


def payment_anomalies(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "payments", "plans")
    return payments.payment_anomalies(t["payments"], t["plans"])


def coverage_gaps(spark: SparkSession, path: str) -> DataFrame:
    return payments.coverage_gaps(_tables(spark, path, "payments")["payments"])


def unpaid_visits(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "checkins", "payments", "members")
    return coverage.unpaid_visits(t["checkins"], t["payments"], t["members"])


def deferred_revenue(spark: SparkSession, path: str) -> DataFrame:
    return coverage.deferred_revenue(_tables(spark, path, "payments")["payments"])


def quote_renewals(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "requests")
    return payments.quote_renewals(t["requests"], AS_OF)


def record_payments(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    t = _tables(spark, path, "payments", "members", "plans", "requests")
    result = payments.record_payments(t["payments"], t["members"], t["plans"], t["requests"])
    return _committed(result, path, target)


def enroll_members(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    t = _tables(spark, path, "requests", "plans", "members", "payments")
    result = members.enroll_members(t["requests"], t["plans"], t["members"], t["payments"])
    return _committed(result, path, target)


def update_members(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    t = _tables(spark, path, "members", "requests")
    result = members.update_members(t["members"], t["requests"])
    return _committed(result, path, target, "members")


def delete_members(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    t = _tables(spark, path, "members", "payments", "checkins", "requests")
    result = members.delete_members(t["members"], t["payments"], t["checkins"], t["requests"])
    return _committed(result, path, target)


def apply_member_requests(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    t = _tables(spark, path, "members", "payments", "plans", "checkins", "requests")
    result = member_replay.replay_member_requests(
        t["members"], t["payments"], t["plans"], t["checkins"], t["requests"]
    )
    return _committed(result, path, target)


def assign_ids(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "requests", "members", "payments", "products")
    return keys.assign_ids(t["requests"], t["members"], t["payments"], t["products"])


# ---- products ----


def product_catalog(spark: SparkSession, path: str) -> DataFrame:
    return inventory.product_catalog(_tables(spark, path, "products")["products"])


def search_products(spark: SparkSession, path: str) -> DataFrame:
    return inventory.search_products(_tables(spark, path, "products")["products"], "proteina")


def low_stock(spark: SparkSession, path: str) -> DataFrame:
    return inventory.low_stock(_tables(spark, path, "products")["products"], 5)


def out_of_stock(spark: SparkSession, path: str) -> DataFrame:
    return inventory.out_of_stock(_tables(spark, path, "products")["products"])


def sellable_products(spark: SparkSession, path: str) -> DataFrame:
    return inventory.sellable_products(_tables(spark, path, "products")["products"], "Proteína")


def stock_report(spark: SparkSession, path: str) -> DataFrame:
    return inventory.stock_report(_tables(spark, path, "products")["products"])


def inventory_stats(spark: SparkSession, path: str) -> DataFrame:
    return inventory.inventory_stats(_tables(spark, path, "products")["products"])


def add_products(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    t = _tables(spark, path, "products", "requests")
    result = inventory.add_products(t["products"], t["requests"])
    return _committed(result, path, target)


def update_products(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    t = _tables(spark, path, "products", "requests")
    result = inventory.update_products(t["products"], t["requests"])
    return _committed(result, path, target, "products")


def set_stock(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    t = _tables(spark, path, "products", "activity_log", "requests")
    result = inventory.set_stock(t["products"], t["activity_log"], t["requests"])
    return _committed(result, path, target)


def step_stock(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    t = _tables(spark, path, "products", "activity_log", "requests")
    result = inventory.step_stock(t["products"], t["activity_log"], t["requests"])
    return _committed(result, path, target)


def delete_products(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    t = _tables(spark, path, "products", "ticket_lines", "requests")
    result = inventory.delete_products(t["products"], t["ticket_lines"], t["requests"])
    return _committed(result, path, target)


# ---- sales ----


def daily_sales(spark: SparkSession, path: str) -> DataFrame:
    return sales.daily_sales(_tables(spark, path, "tickets")["tickets"])


def monthly_sales(spark: SparkSession, path: str) -> DataFrame:
    return sales.monthly_sales(_tables(spark, path, "tickets")["tickets"])


def monthly_top_products(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "tickets", "ticket_lines", "products")
    return sales.monthly_top_products(t["tickets"], t["ticket_lines"], t["products"], 5)


def reconcile_sale_totals(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "tickets", "ticket_lines")
    return sales.reconcile_sale_totals(t["tickets"], t["ticket_lines"])


def approx_top_products(spark: SparkSession, path: str) -> DataFrame:
    return sales.approx_top_products(_tables(spark, path, "ticket_lines")["ticket_lines"], 10)


def daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "tickets", "payments")
    return sales.daily_revenue(t["tickets"], t["payments"])


def seller_sales(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "tickets", "staff")
    return sales.seller_sales(t["tickets"], t["staff"])


def restock_report(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "tickets", "ticket_lines", "products")
    return sales.restock_report(t["tickets"], t["ticket_lines"], t["products"], AS_OF, 30)


def sales_history(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "tickets", "staff")
    return sales.sales_history(t["tickets"], t["staff"], limit=100)


def sales_history_range(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "tickets", "staff")
    return sales.sales_history(t["tickets"], t["staff"], dt.date(2024, 1, 1), dt.date(2024, 1, 31), 100)


def sale_details(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "tickets", "ticket_lines", "products", "staff")
    return sales.sale_details(t["tickets"], t["ticket_lines"], t["products"], t["staff"])


def sales_today(spark: SparkSession, path: str) -> DataFrame:
    return sales.sales_today(_tables(spark, path, "tickets")["tickets"], AS_OF)


def sales_this_month(spark: SparkSession, path: str) -> DataFrame:
    return sales.sales_this_month(_tables(spark, path, "tickets")["tickets"], AS_OF)


def top_products(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "tickets", "ticket_lines", "products")
    return sales.top_products(t["tickets"], t["ticket_lines"], t["products"], AS_OF, 5)


def sales_stats(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "tickets", "ticket_lines", "products")
    return sales.sales_stats(t["tickets"], t["ticket_lines"], t["products"], AS_OF, 5)


def cancel_sales(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    t = _tables(spark, path, "tickets", "ticket_lines", "products", "activity_log", "requests")
    result = sales.cancel_sales(t["tickets"], t["ticket_lines"], t["products"], t["activity_log"], t["requests"])
    return _committed(result, path, target)


# ---- carts and checkout ----


def build_carts(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "cart_events", "products")
    return carts.build_carts(t["cart_events"], t["products"])


def cart_totals(spark: SparkSession, path: str) -> DataFrame:
    return carts.cart_totals(_tables(spark, path, "requests")["requests"])


def validate_carts(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "requests", "products")
    return carts.validate_carts(t["requests"], t["products"])


def checkout(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    t = _tables(spark, path, "tickets", "ticket_lines", "products", "requests")
    result = carts.checkout(t["tickets"], t["ticket_lines"], t["products"], t["requests"])
    return _committed(result, path, target)


def point_of_sale(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    t = _tables(spark, path, "cart_events", "products", "tickets", "ticket_lines")
    result = carts.point_of_sale(t["cart_events"], t["products"], t["tickets"], t["ticket_lines"])
    return _committed(result, path, target)


# ---- activity, attendance and dashboard ----


def recent_activity(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "activity_log", "staff")
    return activity.recent_activity(t["activity_log"], t["staff"], "semana", AS_OF, 50)


def activity_feed(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "activity_log", "staff")
    return activity.activity_feed(t["activity_log"], t["staff"], NOW)


def attendance_today(spark: SparkSession, path: str) -> DataFrame:
    return activity.attendance_today(_tables(spark, path, "checkins")["checkins"], AS_OF)


def top_visitors(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "checkins", "members")
    return activity.top_visitors(t["checkins"], t["members"], AS_OF, 30, 10)


def busiest_hours(spark: SparkSession, path: str) -> DataFrame:
    return activity.busiest_hours(_tables(spark, path, "checkins")["checkins"])


def daily_attendance(spark: SparkSession, path: str) -> DataFrame:
    return activity.daily_attendance(_tables(spark, path, "checkins")["checkins"])


def dashboard(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "tickets", "members", "payments", "products", "checkins")
    return activity.dashboard(t["tickets"], t["members"], t["payments"], t["products"], t["checkins"], AS_OF)


def log_sessions(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    t = _tables(spark, path, "activity_log", "staff", "requests")
    result = activity.log_sessions(t["activity_log"], t["staff"], t["requests"])
    return _committed(result, path, target)


# ---- tables, validation and the daily close ----


def load_tables_report(spark: SparkSession, path: str) -> DataFrame:
    return table_row_counts(load_tables(spark, path))


def validate_tables(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    return validation.quarantine(_tables(spark, path, *STORED_TABLES), target or fresh_dir(spark, "validation"))


def daily_close(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    return close.daily_close(_tables(spark, path, *STORED_TABLES), AS_OF, NOW, target)


def write_tables(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    return close.write_snapshot(_tables(spark, path, *STORED_TABLES), target)


def apply_requests(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Every request of the log with its reason, after all channels were applied in order."""
    t = _tables(spark, path, *STORED_TABLES, "requests")
    replay = request_replay.replay_requests(t, t["requests"])
    tables = {name: change.apply(t[name]) for name, change in replay.changes.items()}
    return _committed(JobResult(replay.outcome, tables), path, target)


def month_close(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """The report of January 2024 after all requests and follow-ups."""
    t = _tables(spark, path, *STORED_TABLES, "requests", "followups")
    waiting = t["requests"].unionByName(t["followups"], allowMissingColumns=True)
    return close.month_close(t, waiting, HISTORY_LAST, target or fresh_dir(spark, "month-close"))


def sync_changes(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Rows to insert, update and delete per table after all requests and follow-ups."""
    t = _tables(spark, path, *STORED_TABLES, "requests", "followups")
    waiting = t["requests"].unionByName(t["followups"], allowMissingColumns=True)
    return sync.sync_changes(t, waiting, target or fresh_dir(spark, "sync"))


# ---- figures over the whole history ----


def shift_takings(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "activity_log", "tickets", "payments")
    return shifts.shift_takings(t["activity_log"], t["tickets"], t["payments"])


def bought_together(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "ticket_lines", "products")
    return sales.bought_together(t["ticket_lines"], t["products"])


def member_retention(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path, "members", "payments")
    return members.member_retention(t["members"], t["payments"], HISTORY_LAST)


def stock_trail(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """The trail of logged stock changes; rows that cannot be read are written to `target`."""
    log = _tables(spark, path, "activity_log")["activity_log"]
    shifts.unreadable_stock_rows(log).write.parquet(target or fresh_dir(spark, "unreadable-stock-rows"))
    return shifts.stock_trail(log)
