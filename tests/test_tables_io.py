"""Reading with declared schemas, snapshot writing, validation and new keys."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clubops.operators import keys
from clubops.plans import validation
from clubops.sources import load_tables, read_table, table_row_counts, write_tables
from clubops.sources.schemas import SPANISH_COLUMNS, STORED_TABLES, TABLE_NAMES
from clubops.sources.sinks import read_snapshot_table
from clubops.sources.tables import SchemaMismatch
from tests.helpers import spark_rows


def test_row_counts_include_repeats(spark, data_root):
    folder = f"{data_root}/odd"
    counts = {r.table_name: r.row_count for r in table_row_counts(load_tables(spark, folder)).collect()}
    raw = {name: spark.read.parquet(f"{folder}/{name}.parquet").count() for name in TABLE_NAMES}
    assert counts == raw


def test_spanish_names_read_the_same(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="spanish-")
    english = read_table(spark, sf0001, "members")
    renamed = english
    for spanish, name in SPANISH_COLUMNS["members"].items():
        renamed = renamed.withColumnRenamed(name, spanish)
    renamed.write.parquet(f"{scratch}/socios.parquet")
    spanish = read_table(spark, scratch, "members")
    assert spanish.schema == english.schema
    assert spark_rows(spanish) == spark_rows(english)


def test_missing_column_fails(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="missing-")
    spark.read.parquet(f"{sf0001}/products.parquet").drop("stock").write.parquet(f"{scratch}/products.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "products")


def test_unreadable_value_fails(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="unreadable-")
    products = spark.read.parquet(f"{sf0001}/products.parquet")
    # A stock written as text that is not a number, made up for this test.
    broken = products.withColumn("stock", F.when(F.col("product_id") == 1, F.lit("muchos")).otherwise(F.col("stock").cast("string")))
    broken.write.parquet(f"{scratch}/products.parquet")
    with pytest.raises(Exception):
        read_table(spark, scratch, "products").collect()


def test_snapshot_round_trip_and_month_partitions(spark, data_root):
    tables = load_tables(spark, f"{data_root}/odd", STORED_TABLES)
    target = f"{tempfile.mkdtemp(prefix='snapshot-')}/snap"
    report = {r.table_name: (r.row_count, r.month_count) for r in write_tables(tables, target).collect()}
    for name, df in tables.items():
        back = read_snapshot_table(spark, target, name)
        assert back.schema.simpleString() == df.schema.simpleString()
        assert spark_rows(back) == spark_rows(df)
        assert report[name][0] == df.count()
    months = tables["payments"].select(F.trunc(F.to_date("paid_at"), "month")).distinct().count()
    assert report["payments"][1] == months and report["plans"][1] == 0
    with pytest.raises(FileExistsError):
        write_tables(tables, target)


def test_validation_flags_and_quarantine(spark, data_root):
    tables = load_tables(spark, f"{data_root}/sf0.01", STORED_TABLES)
    problems = validation.find_problems(tables)
    kinds = Counter((r.table_name, r.problem) for r in problems.collect())
    assert kinds[("checkins", "repeated_row")] > 0
    assert kinds[("payments", "unknown_member")] > 0
    assert kinds[("tickets", "total_mismatch")] > 0
    assert kinds[("products", "negative_stock")] > 0
    target = f"{tempfile.mkdtemp(prefix='quarantine-')}/run"
    validation.quarantine(tables, target)
    for name, df in tables.items():
        clean = read_snapshot_table(spark, f"{target}/clean", name).count()
        flagged = read_snapshot_table(spark, f"{target}/quarantine", name).count()
        assert clean + flagged == df.count()
    negative = read_snapshot_table(spark, f"{target}/clean", "products").where("stock < 0").count()
    assert negative == 0


def test_new_keys_follow_their_laws(spark, sf001):
    t = load_tables(spark, sf001, ("requests", "members", "payments", "products"))
    ids = keys.assign_ids(t["requests"], t["members"], t["payments"], t["products"]).collect()
    top = {
        "members": t["members"].agg(F.max("member_id")).first()[0],
        "payments": t["payments"].agg(F.max("payment_id")).first()[0],
        "products": t["products"].agg(F.max("product_id")).first()[0],
    }
    for target in top:
        rows = sorted((r.seq, r.new_id) for r in ids if r.target == target)
        assert all(new > top[target] for _, new in rows)
        assert len({new for _, new in rows}) == len(rows)
        assert [new for _, new in rows] == sorted(new for _, new in rows)
    channels = Counter(r.channel for r in t["requests"].collect())
    assert sum(1 for r in ids if r.target == "members") == channels["registrar-socio"]
    assert sum(1 for r in ids if r.target == "payments") == channels["registrar-socio"] + channels["registrar-pago"]


def test_committed_job_is_not_applied_twice(spark, sf0001):
    from clubops.operators import inventory
    from clubops.plans.commit import commit, pending

    t = load_tables(spark, sf0001, ("products", "activity_log", "requests"))
    root = tempfile.mkdtemp(prefix="commit-")
    first = inventory.set_stock(t["products"], t["activity_log"], t["requests"])
    commit(first, f"{root}/snap-1")
    applied_log = read_snapshot_table(spark, f"{root}/snap-1", "activity_log")
    assert applied_log.count() == t["activity_log"].count() + first.appended["activity_log"].count()
    again = pending(spark, t["requests"], f"{root}/snap-1")
    assert again.where("channel = 'update-stock'").count() == 0
    products = read_snapshot_table(spark, f"{root}/snap-1", "products")
    rerun = inventory.set_stock(products, applied_log, again)
    assert rerun.appended["activity_log"].count() == 0
    assert spark_rows(rerun.tables["products"]) == spark_rows(products)


def test_daily_close_writes_its_reports_and_returns_the_tiles(spark, sf0001):
    import datetime as dt

    from clubops.operators import activity, inventory, members
    from clubops.plans import close

    tables = load_tables(spark, sf0001, STORED_TABLES)
    as_of, now = dt.date(2024, 1, 30), dt.datetime(2024, 1, 30, 23, 58)
    target = f"{tempfile.mkdtemp(prefix='close-')}/close"
    tiles = close.daily_close(tables, as_of, now, target)
    t = tables
    want = activity.dashboard(t["tickets"], t["members"], t["payments"], t["products"], t["checkins"], as_of)
    assert spark_rows(tiles) == spark_rows(want)
    roster = spark.read.parquet(f"{target}/roster_report")
    assert spark_rows(roster) == spark_rows(members.roster_report(t["members"], t["payments"], as_of))
    assert spark_rows(spark.read.parquet(f"{target}/stock_report")) == spark_rows(inventory.stock_report(t["products"]))
    assert spark.read.parquet(f"{target}/sales_stats").count() == 1
    feed = spark.read.parquet(f"{target}/activity_feed")
    assert feed.count() == activity.recent_activity(t["activity_log"], t["staff"], "semana", as_of).count()
