"""Small hand-made tables (invented for these tests) covering the desk's rules one by one."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from clubops.operators import activity, carts, inventory, members, payments, sales
from clubops.sources.schemas import SCHEMAS

AS_OF = dt.date(2024, 1, 30)
NOW = dt.datetime(2024, 1, 30, 23, 58)
T = dt.datetime
d = dt.date


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def request_rows(spark, rows):
    """Requests from partial dicts; every other column is NULL."""
    names = SCHEMAS["requests"].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS["requests"])


@pytest.fixture(scope="module")
def club(spark):
    member_rows = [
        (1, "José Peña", "5550001", "matutino", "Tec Norte", d(2023, 5, 1), "Mayo", 1),
        (2, "Ana Ruiz", "5550002", "vespertino", "", d(2023, 5, 2), "Mayo", 1),
        (3, "Luis Mora", None, "matutino", None, d(2023, 5, 3), "Mayo", 1),
        (4, "Eva Sol", "", "matutino", None, d(2023, 5, 4), "Mayo", 1),
        (5, "Noa Gil", "5550005", "matutino", None, d(2023, 5, 5), "Mayo", 1),
        (6, "Max Rey", "5550006", "vespertino", None, d(2023, 5, 6), "Mayo", 1),
    ]
    plan_rows = [(1, "diaria", 1, D("30.00")), (2, "semanal", 7, D("150.00")), (3, "mensual", 30, D("300.00"))]
    pay = [
        (1, 1, 3, d(2024, 1, 2), 30),
        (2, 2, 2, d(2024, 1, 24), 7),
        (3, 3, 1, d(2024, 1, 29), 1),
        (4, 4, 3, d(2023, 12, 30), 30),
        (5, 6, 3, d(2024, 1, 20), 30),
        (6, 6, 1, d(2024, 1, 25), 1),
    ]
    payment_rows = [
        (pid, mid, plan, T(s.year, s.month, s.day), D("1.00"), s, s + dt.timedelta(days=days), 1)
        for pid, mid, plan, s, days in pay
    ]
    product_rows = [
        (1, "Proteína", D("500.00"), 11, 1),
        (2, "Agua", D("15.50"), 10, 1),
        (3, "Barra", D("25.00"), 6, 1),
        (4, "Toalla", D("80.00"), 5, 1),
        (5, "Guantes", D("120.00"), 1, 1),
        (6, "Shaker", D("60.00"), 0, 1),
    ]
    ticket_rows = [
        (1, 1, T(2024, 1, 30, 0, 0, 0), D("56.00")),
        (2, None, T(2024, 1, 29, 23, 59, 59), D("450.00")),
        (3, 2, T(2024, 1, 1, 0, 0, 0), D("25.00")),
        (4, 1, T(2023, 1, 15, 10, 0, 0), D("3600.00")),
    ]
    line_rows = [
        (1, 2, 2, D("15.50")),
        (1, 3, 1, D("25.00")),
        (2, 1, 1, D("450.00")),
        (3, 3, 1, D("25.00")),
        (4, 1, 9, D("400.00")),
    ]
    staff_rows = [(1, "Marta ", "marta", "administrador"), (2, "Rene", "rene", "empleado")]
    return {
        "members": table(spark, "members", member_rows),
        "plans": table(spark, "plans", plan_rows),
        "payments": table(spark, "payments", payment_rows),
        "products": table(spark, "products", product_rows),
        "tickets": table(spark, "tickets", ticket_rows),
        "ticket_lines": table(spark, "ticket_lines", line_rows),
        "staff": table(spark, "staff", staff_rows),
        "activity_log": table(spark, "activity_log", []),
        "checkins": table(spark, "checkins", []),
    }


def by_id(df, key):
    return {r[key]: r for r in df.collect()}


def test_roster_status_and_segments(club):
    roster = by_id(members.member_roster(club["members"], club["payments"], AS_OF), "member_id")
    assert {k: (r.days_left, r.status) for k, r in roster.items()} == {
        1: (2, "activo"),
        2: (1, "activo"),
        3: (0, "activo"),
        4: (-1, "vencido"),
        5: (None, "vencido"),
        6: (20, "activo"),
    }
    assert roster[6].expires_on == d(2024, 2, 19)
    assert [roster[k].name_rank for k in (2, 4, 1, 3, 6, 5)] == [1, 2, 3, 4, 5, 6]
    classified = by_id(members.classify_members(club["members"], club["payments"], AS_OF), "member_id")
    assert [classified[k].segment for k in range(1, 7)] == [
        "activo",
        "proximo-vencer",
        "proximo-vencer",
        "vencido",
        "vencido",
        "activo",
    ]
    stats = members.member_stats(club["members"], club["payments"], AS_OF).first()
    assert (stats.active, stats.expiring, stats.expired, stats.students) == (2, 2, 2, 1)


def test_segment_filter_empty_and_unknown(club):
    classified = members.classify_members(club["members"], club["payments"], AS_OF)
    assert members.members_by_segment(classified, "").count() == 6
    assert members.members_by_segment(classified, "nada").count() == 0
    assert {r.member_id for r in members.members_by_segment(classified, "proximo-vencer").collect()} == {2, 3}


def test_search_folds_case_and_accents_and_keeps_wildcards(club):
    def found(query):
        return {r.member_id for r in members.search_members(club["members"], club["payments"], query, AS_OF).collect()}

    assert found("jose pena") == {1}
    assert found("JOSÉ PEÑA") == {1}
    assert found("%") == set(range(1, 7))
    assert found("   ") == set(range(1, 7))
    assert found("555000_") == {1, 2, 5, 6}
    assert found("zz") == set()


def test_roster_report_texts(club):
    report = by_id(members.roster_report(club["members"], club["payments"], AS_OF), "member_id")
    assert report[1].code == "0001"
    assert report[1].institute_text == "🎓 Tec Norte"
    assert report[2].institute_text == "-"
    assert report[3].phone_text == "N/A" and report[4].phone_text == "N/A"
    assert report[5].expires_text == "Sin pago" and report[5].days_text == "0 días" and report[5].label == "Vencido"
    assert report[4].days_text == "Vencido"
    assert report[3].label == "Por Vencer" and report[1].label == "Activo"
    assert report[1].expires_text == "01/02/2024"


def test_quote_defaults_and_unknown_plans(spark):
    reqs = request_rows(
        spark,
        [
            {"seq": 1, "channel": "registrar-pago", "requested_at": NOW, "payment": ("mensual", d(2024, 1, 31), "efectivo", None)},
            {"seq": 2, "channel": "registrar-pago", "requested_at": NOW, "payment": ("Mensual", None, "efectivo", None)},
            {"seq": 3, "channel": "registrar-pago", "requested_at": NOW, "payment": ("diaria", None, "tarjeta", None)},
        ],
    )
    quotes = by_id(payments.quote_renewals(reqs, AS_OF), "seq")
    assert quotes[1].end_date == d(2024, 3, 1) and quotes[1].price == D("300.00")
    assert quotes[2].start_date == AS_OF and quotes[2].end_date == d(2024, 2, 29)
    assert quotes[3].end_date == d(2024, 1, 31) and quotes[3].price == D("30.00")


def test_record_payments_reasons_and_list_price(spark, club):
    reqs = request_rows(
        spark,
        [
            {"seq": 1, "channel": "registrar-pago", "member_id": 5, "user_id": 2, "requested_at": T(2024, 1, 30, 9),
             "payment": ("SEMANAL", None, "efectivo", "nota")},
            {"seq": 2, "channel": "registrar-pago", "member_id": 5, "requested_at": NOW, "payment": ("semanal", None, "", None)},
            {"seq": 3, "channel": "registrar-pago", "member_id": 5, "requested_at": NOW, "payment": ("anual", None, "efectivo", None)},
            {"seq": 4, "channel": "registrar-pago", "member_id": 99, "requested_at": NOW, "payment": ("diaria", None, "efectivo", None)},
        ],
    )
    result = payments.record_payments(club["payments"], club["members"], club["plans"], reqs)
    out = by_id(result.outcome, "seq")
    assert [out[k].reason for k in (1, 2, 3, 4)] == [None, "missing_field", "invalid_plan", "member_not_found"]
    assert (out[1].amount, out[1].start_date, out[1].end_date, out[1].created_by) == (
        D("150.00"),
        AS_OF,
        d(2024, 2, 6),
        2,
    )
    new = result.appended["payments"].first()
    assert new.payment_id > 6 and new.member_id == 5


def test_product_views(club):
    p = club["products"]
    report = by_id(inventory.stock_report(p), "product_id")
    assert [(report[k].band, report[k].badge) for k in range(1, 7)] == [
        ("stock-alto", "Disponible"),
        ("stock-medio", "Disponible"),
        ("stock-medio", "Disponible"),
        ("stock-bajo", "Stock Bajo"),
        ("stock-bajo", "Stock Bajo"),
        ("stock-bajo", "Sin Stock"),
    ]
    assert report[2].price_text == "$15.50" and report[1].code == "0001"
    assert {r.product_id: r.row_rank for r in inventory.low_stock(p, 5).collect()} == {5: 1, 4: 2}
    assert [r.product_id for r in inventory.out_of_stock(p).collect()] == [6]
    sellable = by_id(inventory.sellable_products(p, ""), "product_id")
    assert set(sellable) == {1, 2, 3, 4, 5}
    assert sorted(k for k, r in sellable.items() if r.is_low) == [3, 4, 5]
    assert {r.product_id for r in inventory.search_products(p, "proteina").collect()} == {1}
    assert inventory.sellable_products(p, "proteina").count() == 0
    assert inventory.sellable_products(p, "PROTEÍNA").count() == 1
    stats = inventory.inventory_stats(p).first()
    assert tuple(stats) == (6, 2, 1, 5, D("6325.00"))


def test_one_row_summaries_on_empty_tables(spark):
    empty = {n: table(spark, n, []) for n in ("members", "payments", "products", "tickets", "checkins", "ticket_lines")}
    assert tuple(inventory.inventory_stats(empty["products"]).first()) == (0, 0, 0, 0, D("0.00"))
    assert tuple(members.member_stats(empty["members"], empty["payments"], AS_OF).first()) == (0, 0, 0, 0)
    assert tuple(sales.sales_today(empty["tickets"], AS_OF).first()) == (D("0.00"),)
    assert tuple(sales.sales_this_month(empty["tickets"], AS_OF).first()) == (D("0.00"),)
    assert tuple(activity.attendance_today(empty["checkins"], AS_OF).first()) == (0,)
    tiles = activity.dashboard(
        empty["tickets"], empty["members"], empty["payments"], empty["products"], empty["checkins"], AS_OF
    )
    assert tuple(tiles.first()) == (D("0.00"), 0, 0, 0)
    stats = sales.sales_stats(empty["tickets"], empty["ticket_lines"], empty["products"], AS_OF).collect()
    assert len(stats) == 1 and stats[0].top_products == []


def test_sales_tiles_and_best_sellers(club):
    t = club
    assert sales.sales_today(t["tickets"], AS_OF).first().total == D("56.00")
    assert sales.sales_this_month(t["tickets"], AS_OF).first().total == D("531.00")
    best = sales.top_products(t["tickets"], t["ticket_lines"], t["products"], AS_OF, 5).orderBy("row_rank").collect()
    assert [(r.name, r.units) for r in best] == [("Agua", 2), ("Barra", 2), ("Proteína", 1)]
    stats = sales.sales_stats(t["tickets"], t["ticket_lines"], t["products"], AS_OF).first()
    assert [x.product_id for x in stats.top_products] == [2, 3, 1]
    assert sales.sales_history(t["tickets"], t["staff"], first="2024-01-01").count() == 4
    in_range = sales.sales_history(t["tickets"], t["staff"], "2024-01-29", "2024-01-30")
    assert {r.sale_id: r.seller for r in in_range.collect()} == {1: "Marta ", 2: None}


def test_checkout_contention(spark, club):
    carts_in = [
        (1, [(4, 3)]),
        (2, [(5, 1), (4, 3)]),
        (3, [(5, 1)]),
        (4, [(99, 1)]),
        (5, []),
        (6, [(3, 4), (3, 4)]),
        (7, [(2, 0)]),
    ]
    reqs = request_rows(
        spark,
        [
            {"seq": s, "channel": "procesar-venta", "user_id": 1, "requested_at": NOW,
             "cart": [(p, q, D("1.00")) for p, q in items]}
            for s, items in carts_in
        ],
    )
    result = carts.checkout(club["tickets"], club["ticket_lines"], club["products"], reqs)
    out = by_id(result.outcome, "seq")
    assert (out[1].reason, out[1].total) == (None, D("3.00"))
    assert (out[2].reason, out[2].product_id, out[2].available, out[2].requested) == ("insufficient_stock", 4, 2, 3)
    assert out[3].reason is None
    assert (out[4].reason, out[4].product_id) == ("product_not_found", 99)
    assert out[5].reason == "empty_cart"
    assert (out[6].reason, out[6].available, out[6].requested) == ("insufficient_stock", 6, 8)
    assert out[7].reason == "invalid_quantity"
    stock = {r.product_id: r.stock for r in result.tables["products"].collect()}
    assert stock[4] == 2 and stock[5] == 0
    alone = by_id(carts.validate_carts(reqs, club["products"]), "seq")
    assert alone[2].reason is None and alone[6].reason == "insufficient_stock"


def test_set_and_step_stock(spark, club):
    sets = request_rows(
        spark,
        [
            {"seq": i, "channel": "update-stock", "product_id": 2, "user_id": 1, "requested_at": NOW,
             "product": (None, None, None, v, None)}
            for i, v in enumerate([12, 12, 3, -1], start=1)
        ],
    )
    result = inventory.set_stock(club["products"], club["activity_log"], sets)
    out = by_id(result.outcome, "seq")
    assert [(out[i].action, out[i].delta) for i in (1, 2, 3)] == [("Aumentar stock", 2), ("Reducir stock", 0), ("Reducir stock", -9)]
    assert out[1].description == 'Stock de "Agua" cambió de 10 a 12 (+2)'
    assert out[3].description == 'Stock de "Agua" cambió de 12 a 3 (-9)'
    assert out[4].reason == "invalid_stock"
    assert by_id(result.tables["products"], "product_id")[2].stock == 3
    steps = request_rows(
        spark,
        [
            {"seq": i, "channel": "ajustar-stock", "product_id": 5, "user_id": 1, "requested_at": NOW,
             "product": (None, None, None, None, v)}
            for i, v in enumerate([-1, -1, 1, 2], start=1)
        ],
    )
    stepped = inventory.step_stock(club["products"], club["activity_log"], steps)
    got = by_id(stepped.outcome, "seq")
    assert [(got[i].reason, got[i].new_stock) for i in (1, 2, 3, 4)] == [
        (None, 0),
        ("below_zero", None),
        (None, 1),
        ("invalid_step", None),
    ]
    assert stepped.appended["activity_log"].count() == 2


def test_delete_products_and_cancel_sales(spark, club):
    deletes = request_rows(
        spark,
        [{"seq": i, "channel": "eliminar-producto", "product_id": p} for i, p in enumerate([1, 6, 99, 6], start=1)],
    )
    out = by_id(inventory.delete_products(club["products"], club["ticket_lines"], deletes).outcome, "seq")
    assert [out[i].reason for i in (1, 2, 3, 4)] == ["has_sales", None, "product_not_found", "product_not_found"]
    cancels = request_rows(
        spark,
        [{"seq": i, "channel": "cancelar-venta", "sale_id": 1, "user_id": 1, "requested_at": NOW} for i in (1, 2)],
    )
    result = sales.cancel_sales(club["tickets"], club["ticket_lines"], club["products"], club["activity_log"], cancels)
    got = by_id(result.outcome, "seq")
    assert (got[1].units_returned, got[1].description) == (3, "Venta #1 cancelada y stock restaurado")
    assert got[2].reason == "sale_not_found"
    stock = by_id(result.tables["products"], "product_id")
    assert (stock[2].stock, stock[3].stock) == (12, 7)
    assert result.tables["tickets"].where("sale_id = 1").count() == 0
    assert result.appended["activity_log"].count() == 1


def test_build_carts_from_clicks(spark, club):
    clicks = [("add", 4, None), ("add", 4, None), ("set", 4, 9), ("change", 4, 1), ("add", 5, None), ("add", 5, None),
              ("add", 6, None), ("set", 3, 2)]
    events = spark.createDataFrame(
        [(1, i, op, p, q, NOW) for i, (op, p, q) in enumerate(clicks, start=1)], SCHEMAS["cart_events"]
    )
    lines = sorted(tuple(r) for r in carts.build_carts(events, club["products"]).collect())
    assert lines == [(1, 1, 4, 3, D("80.00")), (1, 2, 5, 1, D("120.00"))]


@pytest.mark.parametrize(
    "occurred, hoy, semana, mes, age",
    [
        (T(2024, 1, 31, 8, 0, 0), False, True, True, "Justo ahora"),
        (T(2024, 1, 30, 22, 58, 1), True, True, True, "Hace 59 min"),
        (T(2024, 1, 30, 22, 58, 0), True, True, True, "Hace 1 hora"),
        (T(2024, 1, 30, 0, 0, 0), True, True, True, "Hace 23 horas"),
        (T(2024, 1, 28, 23, 58, 1), False, True, True, "Ayer"),
        (T(2024, 1, 28, 23, 58, 0), False, True, True, "Hace 2 días"),
        (T(2024, 1, 23, 0, 0, 0), False, True, True, "23 ene, 00:00"),
        (T(2024, 1, 22, 23, 59, 59), False, False, True, "22 ene, 23:59"),
        (T(2023, 12, 31, 0, 0, 0), False, False, True, "31 dic, 00:00"),
        (T(2023, 12, 30, 23, 59, 59), False, False, False, "30 dic, 23:59"),
    ],
)
def test_activity_periods_and_ages(spark, club, occurred, hoy, semana, mes, age):
    log = table(spark, "activity_log", [(1, None, "Reducir stock", "x", occurred)])
    for period, expected in (("hoy", hoy), ("semana", semana), ("mes", mes), ("otro", hoy)):
        assert activity.recent_activity(log, club["staff"], period, AS_OF).count() == int(expected)
    feed = activity.activity_feed(log, club["staff"], NOW).first()
    assert (feed.actor, feed.icon, feed.age) == ("Sistema", "📝", age)


def test_lookups_for_chosen_ids(spark, club):
    ids = spark.createDataFrame([(6,), (5,), (6,)], "member_id bigint")
    history = payments.payment_history(club["payments"], club["plans"], ids).collect()
    assert sorted((r.member_id, r.row_rank, r.payment_id) for r in history) == [(6, 1, 6), (6, 2, 5)]
    profiles = members.member_profiles(club["members"], club["payments"], club["plans"], AS_OF, ids).collect()
    assert sorted((r.member_id, r.history_rank) for r in profiles) == [(5, None), (6, 1), (6, 2)]
    assert [r.expires_text for r in profiles if r.member_id == 5] == ["Sin pago registrado"]
    assert [r.joined_text for r in profiles if r.member_id == 5] == ["viernes, 5 de mayo de 2023"]
    sales_ids = spark.createDataFrame([(1,), (99,)], "sale_id bigint")
    details = sales.sale_details(club["tickets"], club["ticket_lines"], club["products"], club["staff"], sales_ids)
    assert sorted((r.sale_id, r.product_name, r.subtotal) for r in details.collect()) == [
        (1, "Agua", D("31.00")),
        (1, "Barra", D("25.00")),
    ]


def test_global_ranks(spark, sf001):
    from clubops import queries
    from tests.helpers import assert_same

    assert_same(queries.member_roster(spark, sf001), sf001, members.MEMBER_ROSTER_SQL)
    assert_same(queries.product_catalog(spark, sf001), sf001, inventory.PRODUCT_CATALOG_SQL)
    assert_same(queries.low_stock(spark, sf001), sf001, inventory.LOW_STOCK_SQL)
