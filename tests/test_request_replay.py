"""Replaying the whole request log equals applying it one request at a time."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clubops.plans.close import MONTH_REPORT_SQL, month_close, month_report
from clubops.plans.member_replay import MEMBER_CHANNELS
from clubops.plans.request_replay import replay_requests
from clubops.sources import STORED_TABLES, load_tables
from clubops.sources.change_log import read_current, read_outcome
from clubops.streaming import jobs
from tests import models
from tests.helpers import assert_same, spark_rows


def plain(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def serial(t, requests):
    """Reasons and final tables of a loop over the log."""
    rows = plain(requests)
    shop = [r for r in rows if r["channel"] not in MEMBER_CHANNELS]
    tables = {n: plain(t[n]) for n in ("staff", "products", "tickets", "ticket_lines")}
    reasons, products, tickets, lines, audit = models.replay_shop(shop, tables)
    people = [r for r in rows if r["channel"] in MEMBER_CHANNELS]
    base = max(r.member_id for r in t["members"].collect())
    for r in people:
        if r["member_id"] is None and r.get("made_by") is not None:
            r["member_id"] = base + r["made_by"]
    members = {r["member_id"]: {k: v for k, v in r.items() if k not in ("member_id", "created_by")} for r in plain(t["members"])}
    payments = {r.payment_id: r.member_id for r in t["payments"].collect()}
    plans = {models.fold(r.plan): (r.plan_id, r.duration_days, r.price) for r in t["plans"].collect()}
    member_reasons, members, payments = models.replay_members(people, members, payments, plans)
    return reasons | member_reasons, products, tickets, lines, audit, members, payments


def assert_state(t, before, requests, reasons):
    """`t` is what `before` becomes by the log."""
    expected, products, tickets, lines, audit, members, payments = serial(before, requests)
    assert reasons == expected
    assert {r["product_id"]: r for r in plain(t["products"])} == {
        k: {c: p[c] for c in ("product_id", "name", "price", "stock", "updated_by")} for k, p in products.items()
    }
    assert {r.sale_id: r.total for r in t["tickets"].collect()} == {k: v["total"] for k, v in tickets.items()}
    flat = lambda rows: Counter((r["sale_id"], r["product_id"], r["quantity"], r["unit_price"]) for r in rows)
    assert flat(plain(t["ticket_lines"])) == flat([{**r, "sale_id": s} for s, sale in lines.items() for r in sale])
    base = max(r.activity_id for r in before["activity_log"].select("activity_id").collect())
    new = t["activity_log"].where(F.col("activity_id") > base).collect()
    assert sorted((r.activity_id - base, r.action, r.description) for r in new) == sorted(audit)
    assert {r["member_id"]: {c: r[c] for c in r if c not in ("member_id", "created_by")} for r in plain(t["members"])} == members
    assert {r.payment_id: r.member_id for r in t["payments"].collect()} == payments
    gone = {r.member_id for r in before["members"].collect()} - set(members)
    assert not gone & {r.member_id for r in t["checkins"].select("member_id").distinct().collect()}


def whole_log(t):
    return t["requests"].unionByName(t["followups"], allowMissingColumns=True)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_same_as_a_loop_over_the_log(spark, data_root, folder):
    t = load_tables(spark, f"{data_root}/{folder}", (*STORED_TABLES, "requests", "followups"))
    result = replay_requests(t, whole_log(t))
    after = {n: result.changes[n].apply(t[n]) if n in result.changes else t[n] for n in STORED_TABLES}
    assert_state(after, t, whole_log(t), {r.seq: r.reason for r in result.outcome.collect()})


def test_a_stream_in_parts_with_a_restart_ends_the_same(spark, sf0001):
    t = load_tables(spark, sf0001, (*STORED_TABLES, "requests", "followups"))
    log, root = whole_log(t), tempfile.mkdtemp(prefix="stream-requests-")
    last = log.agg(F.max("seq")).first()[0]

    def drain(low, high):
        log.where((F.col("seq") > low) & (F.col("seq") <= high)).coalesce(1).write.mode("append").parquet(f"{root}/src/followups.parquet")
        stream = jobs.table_stream(spark, f"{root}/src", "followups", max_files=1)
        query = jobs.stream_requests(stream, {n: t[n] for n in STORED_TABLES}, f"{root}/out", f"{root}/checkpoint", True)
        query.awaitTermination()
        assert query.exception() is None

    for low, high in ((0, last // 3), (last // 3, last // 2), (last // 2, last)):
        drain(low, high)
    now = read_current({n: t[n] for n in STORED_TABLES}, f"{root}/out")
    assert_state(now, t, log, {r.seq: r.reason for r in read_outcome(spark, f"{root}/out").collect()})


def test_month_report_equals_its_sql(spark, sf001):
    t = load_tables(spark, sf001, STORED_TABLES)
    assert_same(month_report(t, dt.date(2024, 1, 31)), sf001, MONTH_REPORT_SQL)


def test_month_close_reports_from_its_snapshot_and_runs_again(spark, sf0001):
    t = load_tables(spark, sf0001, (*STORED_TABLES, "requests", "followups"))
    target = f"{tempfile.mkdtemp(prefix='month-close-')}/snapshot"
    first = month_close(t, whole_log(t), dt.date(2024, 1, 31), target).collect()
    assert month_close(t, whole_log(t), dt.date(2024, 1, 31), target).collect() == first
    changes = replay_requests(t, whole_log(t)).changes
    after = {n: changes[n].apply(t[n]) if n in changes else t[n] for n in STORED_TABLES}
    stored = load_tables(spark, target, STORED_TABLES)
    assert all(spark_rows(stored[n]) == spark_rows(after[n]) for n in STORED_TABLES)
    assert first == month_report(after, dt.date(2024, 1, 31)).collect()
