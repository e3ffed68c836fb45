"""Jobs whose requests apply in order agree with a one-at-a-time Python loop."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clubops.operators import carts, inventory
from clubops.sources import load_tables
from clubops.sources.schemas import SCHEMAS
from tests import models

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _tables(spark, data_root, folder):
    return load_tables(spark, f"{data_root}/{folder}")


@pytest.mark.parametrize("folder", FOLDERS)
def test_checkout_matches_serial_loop(spark, data_root, folder):
    t = _tables(spark, data_root, folder)
    requests = t["requests"].where("channel = 'procesar-venta'").collect()
    cart_list = [
        (r.seq, [(i.product_id, i.quantity, i.unit_price) for i in (r.cart or [])]) for r in requests
    ]
    stock = {r.product_id: r.stock for r in t["products"].collect()}
    expected, final_stock = models.checkout(cart_list, stock)
    result = carts.checkout(t["tickets"], t["ticket_lines"], t["products"], t["requests"])
    got = {r.seq: (r.reason, r.product_id, r.available, r.requested, r.total) for r in result.outcome.collect()}
    assert got == expected
    assert {r.product_id: r.stock for r in result.tables["products"].collect()} == final_stock
    accepted = sum(1 for v in expected.values() if v[0] is None)
    assert result.appended["tickets"].count() == accepted


@pytest.mark.parametrize("folder", FOLDERS)
def test_set_stock_matches_serial_loop(spark, data_root, folder):
    t = _tables(spark, data_root, folder)
    rows = [
        (r.seq, r.product_id, r.product.new_stock if r.product else None)
        for r in t["requests"].where("channel = 'update-stock'").collect()
    ]
    products = {r.product_id: (r.name, r.stock) for r in t["products"].collect()}
    expected, final_stock = models.set_stock(rows, products)
    result = inventory.set_stock(t["products"], t["activity_log"], t["requests"])
    got = {r.seq: (r.reason, r.old_stock, r.new_stock, r.delta) for r in result.outcome.collect()}
    assert got == expected
    assert {r.product_id: r.stock for r in result.tables["products"].collect()} == final_stock
    assert result.appended["activity_log"].count() == sum(1 for v in expected.values() if v[0] is None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_step_stock_matches_serial_loop(spark, data_root, folder):
    t = _tables(spark, data_root, folder)
    rows = [
        (r.seq, r.product_id, r.product.step if r.product else None)
        for r in t["requests"].where("channel = 'ajustar-stock'").collect()
    ]
    products = {r.product_id: (r.name, r.stock) for r in t["products"].collect()}
    expected, final_stock = models.step_stock(rows, products)
    result = inventory.step_stock(t["products"], t["activity_log"], t["requests"])
    got = {r.seq: (r.reason, r.old_stock, r.new_stock) for r in result.outcome.collect()}
    assert got == expected
    assert {r.product_id: r.stock for r in result.tables["products"].collect()} == final_stock


@pytest.mark.parametrize("folder", FOLDERS)
def test_build_carts_matches_serial_loop(spark, data_root, folder):
    t = _tables(spark, data_root, folder)
    events = [(r.cart_id, r.seq, r.op, r.product_id, r.qty) for r in t["cart_events"].collect()]
    products = {r.product_id: (r.price, r.stock) for r in t["products"].collect()}
    expected = sorted(models.build_carts(events, products))
    got = sorted(tuple(r) for r in carts.build_carts(t["cart_events"], t["products"]).collect())
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_point_of_sale_matches_serial_loop(spark, data_root, folder):
    t = _tables(spark, data_root, folder)
    events = [(r.cart_id, r.seq, r.op, r.product_id, r.qty) for r in t["cart_events"].collect()]
    products = {r.product_id: (r.price, r.stock) for r in t["products"].collect()}
    lines = models.build_carts(events, products)
    first_seq = {}
    for cart_id, seq, *_ in events:
        first_seq[cart_id] = min(seq, first_seq.get(cart_id, seq))
    by_cart = {c: [] for c in first_seq}
    for cart_id, rank, pid, q, price in sorted(lines):
        by_cart[cart_id].append((pid, q, price))
    decided, _ = models.checkout(
        [(first_seq[c], items) for c, items in by_cart.items()], {p: s for p, (_, s) in products.items()}
    )
    expected = {c: (decided[first_seq[c]][0], decided[first_seq[c]][4]) for c in first_seq}
    result = carts.point_of_sale(t["cart_events"], t["products"], t["tickets"], t["ticket_lines"])
    got = {r.cart_id: (r.reason, r.total) for r in result.outcome.collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_update_products_matches_serial_loop(spark, data_root, folder):
    t = _tables(spark, data_root, folder)
    rows = [
        (
            r.seq,
            r.product_id,
            r.product.name if r.product else None,
            r.product.price if r.product else None,
            r.product.stock if r.product else None,
            r.user_id,
        )
        for r in t["requests"].where("channel = 'actualizar-producto'").collect()
    ]
    products = {r.product_id: (r.name, r.price, r.stock, r.updated_by) for r in t["products"].collect()}
    expected, final = models.update_products(rows, products)
    result = inventory.update_products(t["products"], t["requests"])
    got = {r.seq: r.reason for r in result.outcome.collect()}
    assert got == expected
    assert {r.product_id: (r.name, r.price, r.stock, r.updated_by) for r in result.tables["products"].collect()} == final


@pytest.fixture()
def tiny_buckets(spark):
    """Buckets and pieces so small that most products and carts are split over several."""
    spark.conf.set("spark.clubops.scan.bucketWidth", "7")
    spark.conf.set("spark.clubops.carts.chunkWidth", "5")
    yield
    spark.conf.unset("spark.clubops.scan.bucketWidth")
    spark.conf.unset("spark.clubops.carts.chunkWidth")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ordered_jobs_with_tiny_scan_buckets(spark, data_root, folder, tiny_buckets):
    test_checkout_matches_serial_loop(spark, data_root, folder)
    test_point_of_sale_matches_serial_loop(spark, data_root, folder)
    test_build_carts_matches_serial_loop(spark, data_root, folder)
    test_set_stock_matches_serial_loop(spark, data_root, folder)
    test_step_stock_matches_serial_loop(spark, data_root, folder)


cart_strategy = st.lists(
    st.lists(st.tuples(st.sampled_from([1, 1, 1, 2, 3, 9]), st.integers(-1, 4)), max_size=4),
    min_size=1,
    max_size=40,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cart_list=cart_strategy, hot_stock=st.integers(0, 12))
def test_checkout_random_carts_on_a_hot_product(spark, cart_list, hot_stock):
    products = spark.createDataFrame(
        [(1, "Agua", Decimal("10.00"), hot_stock, 1), (2, "Barra", Decimal("5.00"), 6, 1), (3, "Toalla", Decimal("80.00"), 2, 1)],
        SCHEMAS["products"],
    )
    names = SCHEMAS["requests"].fieldNames()
    rows = []
    for i, items in enumerate(cart_list, start=1):
        values = {"seq": i * 3, "channel": "procesar-venta", "requested_at": dt.datetime(2024, 1, 30, 12),
                  "cart": [(p, q, Decimal("1.50")) for p, q in items]}
        rows.append(tuple(values.get(n) for n in names))
    requests = spark.createDataFrame(rows, SCHEMAS["requests"])
    empty_tickets = spark.createDataFrame([], SCHEMAS["tickets"])
    empty_lines = spark.createDataFrame([], SCHEMAS["ticket_lines"])
    expected, final_stock = models.checkout(
        [(i * 3, [(p, q, Decimal("1.50")) for p, q in items]) for i, items in enumerate(cart_list, start=1)],
        {1: hot_stock, 2: 6, 3: 2},
    )
    result = carts.checkout(empty_tickets, empty_lines, products, requests)
    got = {r.seq: (r.reason, r.product_id, r.available, r.requested, r.total) for r in result.outcome.collect()}
    assert got == expected
    assert {r.product_id: r.stock for r in result.tables["products"].collect()} == final_stock


def test_member_scans(spark, sf001):
    from clubops import queries
    from clubops.operators import payments
    from tests.helpers import assert_same

    assert_same(queries.payment_history(spark, sf001), sf001, payments.PAYMENT_HISTORY_SQL)
    assert_same(queries.coverage_gaps(spark, sf001), sf001, payments.COVERAGE_GAPS_SQL)
