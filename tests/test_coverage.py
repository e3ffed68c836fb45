"""Unpaid visits and deferred revenue against SQL, and their odd cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from clubops import queries
from clubops.operators import coverage
from clubops.sources.schemas import SCHEMAS
from tests.helpers import assert_same

REPORTS = {"unpaid_visits": coverage.UNPAID_VISITS_SQL, "deferred_revenue": coverage.DEFERRED_REVENUE_SQL}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_equals_its_sql(spark, data_root, folder, name):
    assert_same(getattr(queries, name)(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", REPORTS[name])


def day(month, number):
    return dt.date(2024, month, number)


def payment(number, member, amount, start, end, paid=None):
    paid = dt.datetime.combine(paid or start, dt.time(9))
    return (number, member, 1, paid, Decimal(amount), start, end, 1)


def test_visits_around_a_lapse(spark):
    paid = [
        payment(1, 7, "1", day(1, 1), day(1, 10)), payment(2, 7, "1", day(1, 3), day(1, 5)), payment(3, 7, "1", day(1, 20), day(1, 30)),
        payment(4, 7, "1", day(1, 25), day(1, 13)),  # ends before it starts, so it covers nothing
    ]
    visits = [(i, member, dt.datetime(2024, 1, d, 8)) for i, member, d in [(1, 7, 10), (2, 7, 11), (2, 7, 11), (3, 7, 15), (4, 7, 15), (5, 9, 1), (6, None, 1), (7, 7, 31)]]
    members = spark.createDataFrame([(7, "Ana")], "member_id long, name string")
    checkins = spark.createDataFrame(visits, "attendance_id long, member_id long, checked_in_at timestamp_ntz")
    payments = spark.createDataFrame(paid, SCHEMAS["payments"])
    found = coverage.unpaid_visits(checkins, payments, members).collect()
    assert sorted((r.attendance_id, r.name, r.lapsed_on, r.days_lapsed, r.renewed_on) for r in found) == [
        (2, "Ana", day(1, 10), 1, day(1, 20)), (3, "Ana", day(1, 13), 2, day(1, 20)), (4, "Ana", day(1, 13), 2, day(1, 20)),
        (5, None, None, None, None), (6, None, None, None, None), (7, "Ana", day(1, 30), 1, None),
    ]


def test_shares_add_up_and_months_have_no_gaps(spark):
    paid = [
        payment(1, 7, "0.01", day(1, 31), day(2, 1)), payment(2, 7, "-0.01", day(1, 31), day(2, 1)), payment(3, 7, "10", day(1, 31), day(2, 2)),
        payment(4, 7, "5", day(4, 9), day(4, 1), paid=day(5, 2)),
    ]
    rows = coverage.deferred_revenue(spark.createDataFrame(paid, SCHEMAS["payments"])).orderBy("month").collect()
    assert [(r.month.month, *map(str, r[1:])) for r in rows] == [
        (1, "10.00", "3.33", "6.67"), (2, "0.00", "6.67", "0.00"), (3, "0.00", "0.00", "0.00"), (4, "0.00", "5.00", "-5.00"), (5, "5.00", "0.00", "0.00"),
    ]
    assert coverage.deferred_revenue(spark.createDataFrame([], SCHEMAS["payments"])).collect() == []
