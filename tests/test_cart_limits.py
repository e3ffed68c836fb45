"""Carts with extreme quantities, and the time of a sale from the till."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from clubops.operators import carts
from clubops.sources.schemas import SCHEMAS

MOST = 2**31 - 1


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([(1, "Agua", Decimal("10.00"), 5, 1), (2, "Barra", Decimal("20.00"), MOST, 1)], SCHEMAS["products"])


def clicks(spark, *events):
    rows = [(cart, seq, op, product, qty, dt.datetime(2024, 1, 30, 10, minute)) for cart, seq, op, product, qty, minute in events]
    return spark.createDataFrame(rows, SCHEMAS["cart_events"])


def test_a_change_beyond_int_is_ignored_as_above_stock(spark, products):
    events = clicks(spark, (1, 1, "add", 1, None, 0), (1, 2, "change", 1, MOST, 0), (2, 3, "add", 2, None, 0), (2, 4, "change", 2, MOST, 0))
    assert {r.cart_id: r.quantity for r in carts.build_carts(events, products).collect()} == {1: 1, 2: 1}


def test_quantities_that_sum_beyond_int_reject_only_their_cart(spark, products):
    item = lambda product, quantity: (product, quantity, Decimal("1.00"))
    asked = {1: [item(1, MOST), item(1, MOST)], 2: [item(1, 5)], 3: [item(1, 1)], 4: [item(2, MOST)]}
    names = SCHEMAS["requests"].fieldNames()
    rows = [tuple({"seq": seq, "channel": "procesar-venta", "cart": cart}.get(n) for n in names) for seq, cart in asked.items()]
    requests = spark.createDataFrame(rows, SCHEMAS["requests"])
    alone = {r.seq: (r.reason, r.available, r.requested) for r in carts.validate_carts(requests, products).collect()}
    short = "insufficient_stock"
    assert alone == {1: (short, 5, None), 2: (None, None, None), 3: (None, None, None), 4: (None, None, None)}
    none = [spark.createDataFrame([], SCHEMAS[n]) for n in ("tickets", "ticket_lines")]
    outcome = carts.checkout(*none, products, requests).outcome.collect()
    assert {r.seq: (r.reason, r.available, r.requested) for r in outcome} == alone | {3: (short, 0, 1)}


def test_a_sale_is_dated_at_the_last_click_by_order(spark, products):
    events = clicks(spark, (1, 1, "add", 1, None, 9), (1, 2, "add", 1, None, 3))
    none = [spark.createDataFrame([], SCHEMAS[n]) for n in ("tickets", "ticket_lines")]
    ticket = carts.point_of_sale(events, products, *none).tables["tickets"].first()
    assert (ticket.sold_at.minute, ticket.total) == (3, 20)
