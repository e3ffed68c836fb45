"""Jobs write their tables as snapshots that later jobs start from, and apply nothing twice."""

from __future__ import annotations

import pytest

from clubops import queries
from clubops.operators import carts, inventory
from clubops.plans.commit import commit, pending
from clubops.sources import STORED_TABLES, load_tables
from tests.helpers import spark_rows

JOBS = {
    queries.record_payments: {"payments"},
    queries.enroll_members: {"members", "payments"},
    queries.update_members: {"members"},
    queries.delete_members: {"members", "payments", "checkins"},
    queries.add_products: {"products"},
    queries.update_products: {"products"},
    queries.set_stock: {"products", "activity_log"},
    queries.step_stock: {"products", "activity_log"},
    queries.delete_products: {"products"},
    queries.cancel_sales: {"products", "tickets", "ticket_lines", "activity_log"},
    queries.checkout: {"products", "tickets", "ticket_lines"},
    queries.point_of_sale: {"products", "tickets", "ticket_lines"},
    queries.log_sessions: {"activity_log"},
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_write_their_tables_and_rejections(spark, sf0001, tmp_path, job):
    target = f"{tmp_path}/snapshot"
    job(spark, sf0001, target)
    written = {p.name for p in (tmp_path / "snapshot").iterdir()}
    assert written & set(STORED_TABLES) == JOBS[job]
    outcome, rejected = (spark.read.parquet(f"{target}/{name}") for name in ("outcome", "rejected"))
    assert rejected.count() == outcome.where("reason IS NOT NULL").count()
    before, after = (load_tables(spark, folder, STORED_TABLES) for folder in (sf0001, target))
    for name in set(STORED_TABLES) - JOBS[job]:
        assert after[name].count() == before[name].count()


def test_three_jobs_in_a_row_apply_everything_once(spark, sf0001, tmp_path):
    raw = load_tables(spark, sf0001, ("requests", "cart_events"))
    stores = [sf0001, *(f"{tmp_path}/snapshot-{n}" for n in (1, 2, 3))]

    t = load_tables(spark, stores[0], STORED_TABLES)
    commit(inventory.set_stock(t["products"], t["activity_log"], raw["requests"]), stores[1], stores[0])

    t = load_tables(spark, stores[1], STORED_TABLES)
    clicks = pending(spark, raw["cart_events"], stores[1], "cart_id")
    assert clicks.count() == raw["cart_events"].count()
    commit(carts.point_of_sale(clicks, t["products"], t["tickets"], t["ticket_lines"]), stores[2], stores[1])

    t = load_tables(spark, stores[2], STORED_TABLES)
    todo = pending(spark, raw["requests"], stores[2])
    assert spark_rows(todo.select("seq")) == spark_rows(raw["requests"].where("channel != 'update-stock'").select("seq"))
    commit(inventory.step_stock(t["products"], t["activity_log"], todo), stores[3], stores[2])

    left = pending(spark, raw["requests"], stores[3])
    judged = "channel IN ('update-stock', 'ajustar-stock')"
    assert left.where(judged).count() == 0
    assert left.count() == raw["requests"].where(f"NOT {judged}").count()
    assert pending(spark, raw["cart_events"], stores[3], "cart_id").count() == 0
    t = load_tables(spark, stores[3], STORED_TABLES)
    assert t["tickets"].count() == spark.read.parquet(f"{stores[2]}/tickets").count()


def test_reading_a_value_of_another_type_fails(spark, sf0001, tmp_path):
    """The stock text is made up for the test."""
    for name, df in load_tables(spark, sf0001).items():
        if name == "products":
            df = df.selectExpr("product_id", "name", "price", "if(product_id = 2, 'muchos', '1') AS stock", "updated_by")
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(Exception, match="muchos"):
        queries.load_tables_report(spark, str(tmp_path)).collect()


def test_feed_ages_do_not_depend_on_the_time_zone(spark, sf0001):
    """02:30 on 12 March 2023 does not exist in New York."""
    import datetime as dt

    from clubops.operators import activity

    staff = load_tables(spark, sf0001, ("staff",))["staff"]
    log = spark.sql(
        "SELECT 1L AS activity_id, 1L AS user_id, 'x' AS action, TIMESTAMP_NTZ '2023-03-12 02:30:00' AS occurred_at"
    )
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        late = activity.activity_feed(log, staff, dt.datetime(2024, 1, 30)).first().age
        soon = activity.activity_feed(log, staff, dt.datetime(2023, 3, 12, 3, 0)).first().age
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (late, soon) == ("12 mar, 02:30", "Hace 30 min")


def test_search_text_may_hold_backslashes(spark, sf0001):
    products = load_tables(spark, sf0001, ("products",))["products"]
    assert inventory.search_products(products, r"a\\b").count() == 0
