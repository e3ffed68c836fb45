"""Streams drained in several micro-batches, with a restart from the checkpoint, equal the batch answers."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from clubops.operators import activity, carts, sales
from clubops.sources import load_tables
from clubops.streaming import jobs
from tests.helpers import spark_rows

AS_OF = dt.date(2024, 1, 30)


def _write_files(df, path, parts):
    df.repartition(parts).write.mode("append").parquet(path)


def _drain(start):
    query = start()
    query.awaitTermination()
    assert query.exception() is None


def test_checkin_stream_drops_copies_across_batches_and_restarts(spark, sf001):
    t = load_tables(spark, sf001, ("checkins",))
    root = tempfile.mkdtemp(prefix="stream-checkins-")
    source = f"{root}/src/checkins.parquet"
    checkins = t["checkins"]
    early = checkins.where(F.col("attendance_id") % 2 == 0)
    late = checkins.where(F.col("attendance_id") % 2 == 1).unionByName(checkins.limit(500))
    _write_files(early, source, 3)

    def start():
        stream = jobs.table_stream(spark, f"{root}/src", "checkins", max_files=1)
        return jobs.stream_checkins(stream, f"{root}/out", f"{root}/cp", True)

    _drain(start)
    _write_files(late, source, 3)
    _drain(start)
    got = spark_rows(jobs.read_checkins(spark, f"{root}/out"))
    assert got == spark_rows(checkins.distinct())
    assert max(got.values()) == 1


def test_live_dashboard_equals_batch_tiles(spark, sf001):
    t = load_tables(spark, sf001, ("tickets", "checkins", "members", "payments", "products"))
    root = tempfile.mkdtemp(prefix="live-dashboard-")
    early_tickets = t["tickets"].where(F.col("sale_id") % 2 == 0)
    late_tickets = t["tickets"].where(F.col("sale_id") % 2 == 1)
    resent = t["checkins"].unionByName(t["checkins"].limit(300))

    def start():
        return jobs.live_dashboard(
            jobs.table_stream(spark, f"{root}/src", "tickets", max_files=1),
            jobs.table_stream(spark, f"{root}/src", "checkins", max_files=1),
            {n: t[n] for n in ("members", "payments", "products")},
            AS_OF,
            f"{root}/out",
            f"{root}/cp",
            True,
        )

    _write_files(early_tickets, f"{root}/src/tickets.parquet", 2)
    _write_files(resent.where(F.col("attendance_id") % 2 == 0), f"{root}/src/checkins.parquet", 2)
    _drain(start)
    _write_files(late_tickets, f"{root}/src/tickets.parquet", 2)
    _write_files(resent.where(F.col("attendance_id") % 2 == 1), f"{root}/src/checkins.parquet", 2)
    _write_files(t["checkins"].limit(200), f"{root}/src/checkins.parquet", 1)
    _drain(start)
    live = jobs.read_live_days(spark, f"{root}/out")
    day = live.where(F.col("report_day") == F.lit(AS_OF)).first()
    tiles = activity.dashboard(t["tickets"], t["members"], t["payments"], t["products"], t["checkins"], AS_OF).first()
    assert day.revenue == tiles.sales_today
    assert day.checkins == tiles.checkins_today
    got = {r.report_day: r.checkins for r in live.collect() if r.checkins}
    want = {r.visit_day: r.checkins for r in activity.daily_attendance(t["checkins"]).collect()}
    assert got == want
    tiles_now = jobs.read_live_tiles(spark, f"{root}/out").first()
    assert (tiles_now.active, tiles_now.in_stock) == (tiles.active_members, tiles.in_stock)
    revenue = {r.report_day: r.revenue for r in live.collect() if r.revenue}
    assert revenue == {r.sale_day: r.revenue for r in sales.daily_sales(t["tickets"]).collect() if r.revenue}


def test_live_feed_equals_recent_activity(spark, sf001):
    t = load_tables(spark, sf001, ("activity_log", "staff"))
    root = tempfile.mkdtemp(prefix="live-feed-")
    _write_files(t["activity_log"], f"{root}/src/activity_log.parquet", 4)
    since = dt.datetime(2024, 1, 23)
    _drain(
        lambda: jobs.live_activity_feed(
            jobs.table_stream(spark, f"{root}/src", "activity_log", max_files=1),
            t["staff"],
            since,
            f"{root}/out",
            f"{root}/cp",
            available_now=True,
        )
    )
    got = spark_rows(jobs.read_live_feed(spark, f"{root}/out", t["staff"]))
    assert got == spark_rows(activity.recent_activity(t["activity_log"], t["staff"], "semana", AS_OF, 50))


def test_cart_stream_equals_build_carts(spark, sf001):
    t = load_tables(spark, sf001, ("cart_events", "products"))
    root = tempfile.mkdtemp(prefix="stream-carts-")
    # Later clicks arrive first for half the carts, so state must reorder them by seq.
    late_first = t["cart_events"].where(F.col("seq") % 3 == 0)
    rest = t["cart_events"].where(F.col("seq") % 3 != 0)
    _write_files(late_first, f"{root}/src/cart_events.parquet", 2)

    def start():
        stream = jobs.table_stream(spark, f"{root}/src", "cart_events", max_files=1)
        return jobs.stream_carts(stream, t["products"], f"{root}/out", f"{root}/cp", True)

    _drain(start)
    _write_files(rest, f"{root}/src/cart_events.parquet", 2)
    _drain(start)
    got = spark_rows(jobs.read_live_carts(spark, f"{root}/out"))
    assert got == spark_rows(carts.build_carts(t["cart_events"], t["products"]))


def test_checkout_stream_equals_batch_checkout(spark, sf001):
    t = load_tables(spark, sf001, ("requests", "products", "tickets", "ticket_lines"))
    root = tempfile.mkdtemp(prefix="stream-checkout-")
    requests = t["requests"]
    cut = requests.agg(F.percentile_approx("seq", 0.5)).first()[0]
    for part in (requests.where(F.col("seq") <= cut), requests.where(F.col("seq") > cut)):
        part.coalesce(1).write.mode("append").parquet(f"{root}/src/requests.parquet")
    _drain(
        lambda: jobs.stream_checkout(
            jobs.table_stream(spark, f"{root}/src", "requests", max_files=1),
            t["products"],
            t["tickets"],
            t["ticket_lines"],
            f"{root}/out",
            f"{root}/cp",
            True,
        )
    )
    got = spark_rows(jobs.read_checkout_outcome(spark, f"{root}/out"))
    want = spark_rows(carts.checkout(t["tickets"], t["ticket_lines"], t["products"], requests).outcome)
    assert got == want
