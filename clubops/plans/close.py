"""End-of-day and end-of-month runs, and snapshot writing.

The daily close writes the day's report tables (roster, stock report, sales statistics and the
week's activity feed) under one new folder, published only when all are written, and returns
the dashboard tiles. The monthly close applies all waiting requests, saves the tables as a new
snapshot and reports the month from what it reads back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubops.functions.dates import in_month
from clubops.operators import activity, inventory, members, sales
from clubops.plans.request_replay import replay_requests
from clubops.session import fresh_dir
from clubops.sources import STORED_TABLES, load_tables
from clubops.sources.schemas import TOTAL
from clubops.sources.sinks import path_exists, write_tables


def close_reports(tables: dict[str, DataFrame], as_of: dt.date, now: dt.datetime) -> dict[str, DataFrame]:
    """The report tables of the daily close."""
    t = tables
    recent = activity.recent_activity(t["activity_log"], t["staff"], "semana", as_of)
    feed = activity.activity_feed(
        recent.select("activity_id", "user_id", "action", "description", "occurred_at"), t["staff"], now
    )
    return {
        "roster_report": members.roster_report(t["members"], t["payments"], as_of),
        "stock_report": inventory.stock_report(t["products"]),
        "sales_stats": sales.sales_stats(t["tickets"], t["ticket_lines"], t["products"], as_of),
        "activity_feed": feed,
    }


def daily_close(
    tables: dict[str, DataFrame], as_of: dt.date, now: dt.datetime, target: str | None = None
) -> DataFrame:
    """Write the close's reports under `target` (a fresh folder by default); return the tiles."""
    spark = next(iter(tables.values())).sparkSession
    write_tables(close_reports(tables, as_of, now), target or fresh_dir(spark, "daily-close"))
    t = tables
    return activity.dashboard(t["tickets"], t["members"], t["payments"], t["products"], t["checkins"], as_of)


def write_snapshot(tables: dict[str, DataFrame], target: str | None = None) -> DataFrame:
    """Write the tables as a new snapshot (a fresh folder by default); one report row per table."""
    spark = next(iter(tables.values())).sparkSession
    return write_tables(tables, target or fresh_dir(spark, "snapshot"))


def month_report(tables: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """One row: what the calendar month of `as_of` took in, and members and stock as they stand."""
    t = tables
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast(TOTAL)
    rows = F.count(F.lit(1))
    stock_changes = F.col("action").isin(inventory.INCREASE, inventory.DECREASE)
    parts = [
        t["tickets"].where(in_month("sold_at", as_of)).agg(rows.alias("sales"), total("total").alias("revenue")),
        t["payments"].where(in_month("paid_at", as_of)).agg(rows.alias("payments"), total("amount").alias("membership_revenue")),
        t["checkins"].where(in_month("checked_in_at", as_of)).agg(F.count_distinct("attendance_id").alias("checkins")),
        t["activity_log"].where(in_month("occurred_at", as_of) & stock_changes).agg(rows.alias("stock_changes")),
        members.member_stats(t["members"], t["payments"], as_of).select("active", "expiring", "expired", "students"),
        inventory.inventory_stats(t["products"]).select("products", "out_of_stock", "stock_value"),
    ]
    # Every part is one row.
    return reduce(DataFrame.crossJoin, parts)


def month_close(tables: dict[str, DataFrame], requests: DataFrame, as_of: dt.date, target: str) -> DataFrame:
    """Apply the waiting requests, write all nine tables as the snapshot `target`, and report from it.

    The snapshot appears in one step, so a run that was stopped before has applied nothing, and one
    that runs again afterwards only reads the report. The given tables stay as they are.
    """
    spark = requests.sparkSession
    if not path_exists(spark, target):
        changes = replay_requests(tables, requests).changes
        write_tables({n: changes[n].apply(tables[n]) if n in changes else tables[n] for n in STORED_TABLES}, target)
    return month_report(load_tables(spark, target, STORED_TABLES), as_of)


# The report of the month of 2024-01-31, as a SQL statement over the same tables.
MONTH_REPORT_SQL = """
WITH expiry AS (
  SELECT m.institute, date_diff('day', DATE '2024-01-31', max(p.end_date)) AS days
  FROM members m LEFT JOIN payments p USING (member_id) GROUP BY m.member_id, m.institute
)
SELECT t.*, p.*, c.*, a.*, m.*, s.* FROM
  (SELECT count(*) AS sales, CAST(coalesce(sum(total), 0) AS DECIMAL(18,2)) AS revenue
   FROM tickets WHERE date_trunc('month', sold_at) = DATE '2024-01-01') t,
  (SELECT count(*) AS payments, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS membership_revenue
   FROM payments WHERE date_trunc('month', paid_at) = DATE '2024-01-01') p,
  (SELECT count(DISTINCT attendance_id) AS checkins FROM checkins WHERE date_trunc('month', checked_in_at) = DATE '2024-01-01') c,
  (SELECT count(*) AS stock_changes FROM activity_log
   WHERE action IN ('Aumentar stock', 'Reducir stock') AND date_trunc('month', occurred_at) = DATE '2024-01-01') a,
  (SELECT count(*) FILTER (days > 1) AS active, count(*) FILTER (days BETWEEN 0 AND 1) AS expiring,
          count(*) FILTER (days IS NULL OR days < 0) AS expired, count(*) FILTER (institute != '') AS students FROM expiry) m,
  (SELECT count(*) AS products, count(*) FILTER (stock = 0) AS out_of_stock,
          CAST(coalesce(sum(price * stock), 0) AS DECIMAL(18,2)) AS stock_value FROM products) s
"""
