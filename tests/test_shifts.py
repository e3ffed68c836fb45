"""Reports over the whole history against SQL, and their odd cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from clubops import queries
from clubops.operators import members, sales, shifts
from clubops.sources.schemas import SCHEMAS
from tests.helpers import assert_same

REPORTS = {
    "shift_takings": shifts.SHIFT_TAKINGS_SQL,
    "stock_trail": shifts.STOCK_TRAIL_SQL,
    "bought_together": sales.BOUGHT_TOGETHER_SQL,
    "member_retention": members.MEMBER_RETENTION_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_equals_its_sql(spark, data_root, folder, name):
    assert_same(getattr(queries, name)(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", REPORTS[name])


def at(day, hour):
    return dt.datetime(2024, 1, day, hour)


def test_takings_at_the_edges_of_sessions(spark):
    login, logout = "Inicio de sesión", "Cierre de sesión"
    # Made-up sessions: 2 begins the moment 1 is replaced, 5 stays open over days.
    log = [(1, 7, login, "", at(1, 8)), (2, 7, login, "", at(1, 10)), (3, 7, logout, "", at(1, 12)), (4, None, login, "", at(1, 8)), (5, 8, login, "", at(2, 9))]
    tickets = [(i, user, when, 1) for i, (user, when) in enumerate([(7, at(1, 7)), (7, at(1, 8)), (7, at(1, 10)), (7, at(1, 12)), (None, at(1, 9)), (8, at(9, 9)), (9, at(1, 9))])]
    payments = [(1, 1, 1, at(1, 11), 5, None, None, 7), (2, 1, 1, at(2, 8), None, None, None, 8)]
    table = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name].simpleString()) if rows else spark.createDataFrame([], SCHEMAS[name])
    money = lambda rows, i: [(*r[:i], None if r[i] is None else Decimal(r[i]), *r[i + 1 :]) for r in rows]
    found = shifts.shift_takings(table("activity_log", log), table("tickets", money(tickets, 3)), table("payments", money(payments, 4)))
    assert {r.session_id: (r.ended_at, r.sales, int(r.revenue), r.payments, int(r.membership_revenue)) for r in found.collect()} == {
        0: (None, 4, 4, 1, 0), 1: (at(1, 10), 1, 1, 0, 0), 2: (at(1, 12), 1, 1, 1, 5), 5: (None, 1, 1, 0, 0),
    }
    empty = shifts.shift_takings(*(table(n, []) for n in ("activity_log", "tickets", "payments")))
    assert [tuple(r)[:5] for r in empty.collect()] == [(0, None, None, None, 0)]


def test_stock_texts_with_quotes_and_notes(spark):
    texts = [
        'Stock de "Barra "Max" 5" cambió de 3 a -2 (-5)', 'Stock de "Barra "Max" 5" cambió de 0 a 4 (+4) nota: "x"',
        'Stock de "Agua" cambió de uno a 4 (+3)', "otra cosa", 'Stock de "Agua" cambió de 99999999999 a 4 (-1)', 'Stock de "" cambió de 1 a 1 (0)',
    ]  # made-up texts, some of them broken
    log = spark.createDataFrame([(i, 1, "Reducir stock", t, at(1 + i, 8)) for i, t in enumerate(texts)], SCHEMAS["activity_log"])
    trail = {r.activity_id: (r.product_name, r.old_stock, r.new_stock, r.delta, r.unlogged) for r in shifts.stock_trail(log).collect()}
    assert trail == {0: ('Barra "Max" 5', 3, -2, -5, None), 1: ('Barra "Max" 5', 0, 4, 4, 2), 5: ("", 1, 1, 0, None)}
    assert sorted(r.activity_id for r in shifts.unreadable_stock_rows(log).collect()) == [2, 3, 4]
