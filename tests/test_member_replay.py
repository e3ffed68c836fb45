"""Replaying the member-side channels together equals applying them one request at a time."""

from __future__ import annotations

import pytest

from clubops.plans.member_replay import MEMBER_CHANNELS, replay_member_requests
from clubops.sources import load_tables
from pyspark.sql import functions as F
from tests import models


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_member_replay_matches_serial_loop(spark, data_root, folder):
    t = load_tables(spark, f"{data_root}/{folder}")
    rows = [r.asDict(recursive=True) for r in t["requests"].where(F.col("channel").isin(*MEMBER_CHANNELS)).collect()]
    members = {
        r.member_id: {"name": r.name, "phone": r.phone, "shift": r.shift, "institute": r.institute,
                      "joined_on": r.joined_on, "join_month": r.join_month}
        for r in t["members"].collect()
    }
    payments = {r.payment_id: r.member_id for r in t["payments"].collect()}
    plans = {models.fold(r.plan): (r.plan_id, r.duration_days, r.price) for r in t["plans"].collect()}
    expected, final_members, final_payments = models.replay_members(rows, members, payments, plans)
    result = replay_member_requests(t["members"], t["payments"], t["plans"], t["checkins"], t["requests"])
    assert {r.seq: r.reason for r in result.outcome.collect()} == expected
    got_members = {
        r.member_id: {"name": r.name, "phone": r.phone, "shift": r.shift, "institute": r.institute,
                      "joined_on": r.joined_on, "join_month": r.join_month}
        for r in result.tables["members"].collect()
    }
    assert got_members == final_members
    assert {r.payment_id: r.member_id for r in result.tables["payments"].collect()} == final_payments
    kept = {r.member_id for r in result.tables["checkins"].select("member_id").distinct().collect()}
    deleted = set(members) - set(final_members)
    assert not kept & deleted


def test_requests_can_follow_a_member_created_in_the_batch(spark, sf0001):
    import datetime as dt

    from clubops.sources.schemas import SCHEMAS

    t = load_tables(spark, sf0001, ("members", "payments", "plans", "checkins"))
    new_id = t["members"].agg(F.max("member_id")).first()[0] + 5
    when = dt.datetime(2024, 1, 30, 10)
    # Made-up requests: enrol a member, then pay for, delete and pay again for the new key.
    asked = [
        {"seq": 5, "channel": "registrar-socio", "user_id": 1, "requested_at": when,
         "member": ("Nadia Prueba", "5551234", "matutino", False, None, dt.date(2024, 1, 30), "diaria", None)},
        {"seq": 7, "channel": "registrar-pago", "user_id": 1, "requested_at": when, "member_id": new_id,
         "payment": ("semanal", None, "efectivo", None)},
        {"seq": 9, "channel": "eliminar-socio", "requested_at": when, "member_id": new_id},
        {"seq": 11, "channel": "registrar-pago", "user_id": 1, "requested_at": when, "member_id": new_id,
         "payment": ("semanal", None, "efectivo", None)},
        {"seq": 13, "channel": "eliminar-socio", "requested_at": when, "member_id": new_id},
    ]
    names = SCHEMAS["requests"].fieldNames()
    requests = spark.createDataFrame([tuple(r.get(n) for n in names) for r in asked], SCHEMAS["requests"])
    result = replay_member_requests(t["members"], t["payments"], t["plans"], t["checkins"], requests)
    reasons = {r.seq: r.reason for r in result.outcome.collect()}
    assert reasons == {5: None, 7: None, 9: None, 11: "member_not_found", 13: "member_not_found"}
    assert result.tables["members"].where(F.col("member_id") == new_id).count() == 0
    assert result.tables["payments"].where(F.col("member_id") == new_id).count() == 0
    assert result.appended["payments"].where(F.col("member_id") == new_id).count() == 2
