"""Properties that hold for any batch: partitions, one outcome per request, reversibility, no orphans."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clubops.operators import activity, carts, inventory, members, payments, sales
from clubops.sources import load_tables
from clubops.sources.schemas import SCHEMAS
from tests import models

AS_OF = dt.date(2024, 1, 30)


@pytest.fixture(scope="module")
def desk(spark, data_root):
    return load_tables(spark, f"{data_root}/sf0.01")


def test_segments_partition_the_members(desk):
    classified = members.classify_members(desk["members"], desk["payments"], AS_OF)
    by_segment = {r.segment: r["count"] for r in classified.groupBy("segment").count().collect()}
    assert sum(by_segment.values()) == desk["members"].count()
    stats = members.member_stats(desk["members"], desk["payments"], AS_OF).first()
    assert stats.active + stats.expiring + stats.expired == desk["members"].count()
    assert by_segment["vencido"] == stats.expired


def test_every_request_gets_exactly_one_outcome(desk):
    t = desk
    jobs = {
        "registrar-pago": payments.record_payments(t["payments"], t["members"], t["plans"], t["requests"]),
        "registrar-socio": members.enroll_members(t["requests"], t["plans"], t["members"], t["payments"]),
        "actualizar-socio": members.update_members(t["members"], t["requests"]),
        "eliminar-socio": members.delete_members(t["members"], t["payments"], t["checkins"], t["requests"]),
        "add-producto": inventory.add_products(t["products"], t["requests"]),
        "actualizar-producto": inventory.update_products(t["products"], t["requests"]),
        "update-stock": inventory.set_stock(t["products"], t["activity_log"], t["requests"]),
        "ajustar-stock": inventory.step_stock(t["products"], t["activity_log"], t["requests"]),
        "eliminar-producto": inventory.delete_products(t["products"], t["ticket_lines"], t["requests"]),
        "procesar-venta": carts.checkout(t["tickets"], t["ticket_lines"], t["products"], t["requests"]),
        "cancelar-venta": sales.cancel_sales(t["tickets"], t["ticket_lines"], t["products"], t["activity_log"], t["requests"]),
    }
    for name, result in jobs.items():
        asked = sorted(r.seq for r in t["requests"].where(F.col("channel") == name).select("seq").collect())
        judged = sorted(r.seq for r in result.outcome.select("seq").collect())
        assert judged == asked, name
    sessions = activity.log_sessions(t["activity_log"], t["staff"], t["requests"]).outcome
    assert sessions.count() == t["requests"].where(F.col("channel").isin("login-success", "logout")).count()


def test_checkout_then_cancel_restores_stock(spark, desk):
    t = desk
    sold = carts.checkout(t["tickets"], t["ticket_lines"], t["products"], t["requests"])
    new_sales = sold.appended["tickets"].select("sale_id").collect()
    after = sold.tables
    cancels = spark.createDataFrame(
        [
            tuple({"seq": i, "channel": "cancelar-venta", "sale_id": r.sale_id, "requested_at": dt.datetime(2024, 1, 31)}.get(n)
                  for n in SCHEMAS["requests"].fieldNames())
            for i, r in enumerate(new_sales, start=1)
        ],
        SCHEMAS["requests"],
    )
    undone = sales.cancel_sales(after["tickets"], after["ticket_lines"], after["products"], t["activity_log"], cancels)
    before = {r.product_id: r.stock for r in t["products"].collect()}
    restored = {r.product_id: r.stock for r in undone.tables["products"].collect()}
    assert restored == before
    lowered = {r.product_id: r.stock for r in after["products"].collect()}
    assert all(lowered[p] >= 0 for p, s in before.items() if s >= 0)


def test_deleting_members_leaves_no_orphans(desk):
    t = desk
    result = members.delete_members(t["members"], t["payments"], t["checkins"], t["requests"])
    kept = result.tables["members"].select("member_id")
    gone = result.outcome.where(F.col("reason").isNull()).select("member_id")
    for name in ("payments", "checkins"):
        assert result.tables[name].join(gone, "member_id", "left_semi").count() == 0
    removed = t["members"].count() - result.tables["members"].count()
    assert removed == gone.count()
    assert kept.join(gone, "member_id", "left_semi").count() == 0


click = st.tuples(
    st.sampled_from(["add", "add", "add", "change", "set", "remove", "clear"]),
    st.sampled_from([1, 2, 3, 4, None]),
    st.one_of(st.none(), st.integers(-3, 6)),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(clicks=st.lists(st.tuples(st.integers(1, 4), click), min_size=1, max_size=50))
def test_random_clicks_fold_like_the_till(spark, clicks):
    stock = {1: 3, 2: 1, 3: 0}
    products = spark.createDataFrame(
        [(p, f"p{p}", Decimal("2.50"), s, 1) for p, s in stock.items()], SCHEMAS["products"]
    )
    rows = [
        (cart, seq * 5, op, None if op == "clear" else pid, qty, dt.datetime(2024, 1, 30))
        for seq, (cart, (op, pid, qty)) in enumerate(clicks, start=1)
    ]
    events = spark.createDataFrame(rows, SCHEMAS["cart_events"])
    want = sorted(models.build_carts([r[:5] for r in rows], {p: (Decimal("2.50"), s) for p, s in stock.items()}))
    got = sorted(tuple(r) for r in carts.build_carts(events, products).collect())
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    steps=st.lists(st.tuples(st.sampled_from([1, 2]), st.sampled_from([1, -1, -1, 2, None])), min_size=1, max_size=40),
    starts=st.tuples(st.integers(-3, 3), st.integers(-3, 3)),
)
def test_random_steps_never_go_below_zero(spark, steps, starts):
    names = SCHEMAS["requests"].fieldNames()
    products = spark.createDataFrame(
        [(1, "Agua", Decimal("1.00"), starts[0], 1), (2, "Barra", Decimal("1.00"), starts[1], 1)], SCHEMAS["products"]
    )
    rows = []
    for i, (pid, step) in enumerate(steps, start=1):
        values = {"seq": i * 2, "channel": "ajustar-stock", "product_id": pid, "requested_at": dt.datetime(2024, 1, 30),
                  "product": (None, None, None, None, step)}
        rows.append(tuple(values.get(n) for n in names))
    requests = spark.createDataFrame(rows, SCHEMAS["requests"])
    log = spark.createDataFrame([], SCHEMAS["activity_log"])
    expected, final = models.step_stock(
        [(i * 2, pid, step) for i, (pid, step) in enumerate(steps, start=1)], {1: ("Agua", starts[0]), 2: ("Barra", starts[1])}
    )
    result = inventory.step_stock(products, log, requests)
    assert {r.seq: (r.reason, r.old_stock, r.new_stock) for r in result.outcome.collect()} == expected
    assert {r.product_id: r.stock for r in result.tables["products"].collect()} == final


rename = st.tuples(
    st.sampled_from([1, 2, 3, 9, None]),
    st.sampled_from(["Agua", "agua ", "ÁGUA", "Barra", " barra", "Toalla", "", "  "]),
    st.sampled_from([Decimal("5.00"), Decimal("0.00"), None]),
    st.sampled_from([0, 4, -1, None]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(renames=st.lists(rename, min_size=1, max_size=25))
def test_random_renames_follow_the_first_claim(spark, renames):
    catalogue = [(1, "Agua", Decimal("10.00"), 3, 1), (2, "Barra", Decimal("5.00"), 1, 1), (3, "agua", Decimal("9.00"), 0, 1)]
    products = spark.createDataFrame(catalogue, SCHEMAS["products"])
    names = SCHEMAS["requests"].fieldNames()
    rows = []
    for i, (pid, name, price, stock) in enumerate(renames, start=1):
        values = {"seq": i * 4, "channel": "actualizar-producto", "product_id": pid, "user_id": 7,
                  "requested_at": dt.datetime(2024, 1, 30), "product": (name, price, stock, None, None)}
        rows.append(tuple(values.get(n) for n in names))
    requests = spark.createDataFrame(rows, SCHEMAS["requests"])
    expected, final = models.update_products(
        [(i * 4, pid, name, price, stock, 7) for i, (pid, name, price, stock) in enumerate(renames, start=1)],
        {p: (n, pr, s, by) for p, n, pr, s, by in catalogue},
    )
    result = inventory.update_products(products, requests)
    assert {r.seq: r.reason for r in result.outcome.collect()} == expected
    assert {r.product_id: (r.name, r.price, r.stock, r.updated_by) for r in result.tables["products"].collect()} == final
