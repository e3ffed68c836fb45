"""Membership status, member lists and reports, and the member bulk jobs.

Status rules: a member's expiry is the furthest `end_date` over all payments (not the end of the
newest one), and the end day is still valid. The roster's two-way `status` counts a member as
`activo` while `days_left >= 0`; segments, statistics and the dashboard call a member active only
when `days_left > 1`, and `proximo-vencer` when it is 0 or 1. Never-paid members are `vencido`.
`as_of` is only "today": later and future-dated payments still count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubops.functions.dates import as_date, long_spanish_date, month_name
from clubops.functions.rank import global_rank
from clubops.functions.text import contains_pattern, fold, is_blank, is_missing, zero_padded
from clubops.operators.jobs import JobResult, channel, first_failure, known_keys
from clubops.operators.keys import with_new_key
from clubops.operators.payments import payment_history

ACTIVE = "activo"
EXPIRED = "vencido"
EXPIRING = "proximo-vencer"


def latest_expiry(payments: DataFrame) -> DataFrame:
    """`expires_on` = greatest `end_date` per member over every payment (partial aggregation)."""
    return payments.groupBy("member_id").agg(F.max("end_date").alias("expires_on"))


def _days_left(as_of: str | dt.date) -> Column:
    return F.datediff(F.col("expires_on"), F.lit(as_date(as_of))).cast("int")


def _segment(days_left: Column) -> Column:
    return (
        F.when(days_left.isNull() | (days_left < 0), F.lit(EXPIRED))
        .when(days_left <= 1, F.lit(EXPIRING))
        .otherwise(F.lit(ACTIVE))
    )


def with_expiry(members: DataFrame, payments: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Members with `expires_on` and `days_left` (NULL when never paid)."""
    return members.join(latest_expiry(payments), "member_id", "left").withColumn("days_left", _days_left(as_of))


def member_roster(members: DataFrame, payments: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Every member with expiry, days left, two-way status and `name_rank` (folded name, then id)."""
    roster = with_expiry(members, payments, as_of).withColumn(
        "status", F.when(F.col("days_left") >= 0, F.lit(ACTIVE)).otherwise(F.lit(EXPIRED))
    )
    ranked = global_rank(roster, [fold("name"), F.col("member_id")], "name_rank")
    return ranked.select(
        "member_id",
        "name",
        "phone",
        "shift",
        "institute",
        "joined_on",
        "join_month",
        "expires_on",
        "days_left",
        "status",
        "name_rank",
    )


def classify_members(members: DataFrame, payments: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Members with `expires_on`, `days_left` and the three-way `segment` of the member screens."""
    return with_expiry(members, payments, as_of).withColumn("segment", _segment(F.col("days_left")))


def members_by_segment(classified: DataFrame, segment: str) -> DataFrame:
    """Keep one segment; an empty segment keeps everyone and an unknown one keeps no one."""
    kept = classified if segment == "" else classified.where(F.col("segment") == F.lit(segment))
    return kept.select("member_id", "name", "expires_on", "days_left", "segment")


def search_members(members: DataFrame, payments: DataFrame, query: str, as_of: str | dt.date) -> DataFrame:
    """Roster rows whose folded name or phone contains the folded query (`%`, `_` are wildcards).

    The filter runs on the members table before the join with the payment aggregate.
    """
    matching = members.where(contains_pattern(fold("name"), query) | contains_pattern(F.col("phone"), query))
    return (
        with_expiry(matching, payments, as_of)
        .withColumn("status", F.when(F.col("days_left") >= 0, F.lit(ACTIVE)).otherwise(F.lit(EXPIRED)))
        .select("member_id", "name", "phone", "expires_on", "days_left", "status")
    )


def member_stats(members: DataFrame, payments: DataFrame, as_of: str | dt.date) -> DataFrame:
    """One row: active (> 1 day left), expiring (0 or 1), expired (< 0 or never paid), students."""
    d = F.col("days_left")
    return with_expiry(members, payments, as_of).agg(
        F.count_if(d > 1).alias("active"),
        F.count_if((d >= 0) & (d <= 1)).alias("expiring"),
        F.count_if(d.isNull() | (d < 0)).alias("expired"),
        F.count_if(~is_blank("institute")).alias("students"),
    )


def roster_report(members: DataFrame, payments: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Roster with the member table's display texts (padded code, dates, days and label)."""
    base = with_expiry(members, payments, as_of)
    days = F.coalesce(F.col("days_left"), F.lit(0))
    never_paid = F.col("expires_on").isNull()
    return base.select(
        "member_id",
        zero_padded("member_id").alias("code"),
        "name",
        F.when(is_missing("phone"), F.lit("N/A")).otherwise(F.col("phone")).alias("phone_text"),
        "shift",
        F.when(is_missing("institute"), F.lit("-"))
        .otherwise(F.concat(F.lit("🎓 "), F.col("institute")))
        .alias("institute_text"),
        F.date_format("joined_on", "dd/MM/yyyy").alias("joined_text"),
        F.when(never_paid, F.lit("Sin pago")).otherwise(F.date_format("expires_on", "dd/MM/yyyy")).alias("expires_text"),
        F.when(days >= 0, F.concat(days.cast("string"), F.lit(" días"))).otherwise(F.lit("Vencido")).alias("days_text"),
        F.when(never_paid | (days < 0), F.lit("Vencido"))
        .when(days <= 1, F.lit("Por Vencer"))
        .otherwise(F.lit("Activo"))
        .alias("label"),
    )


def member_profiles(
    members: DataFrame,
    payments: DataFrame,
    plans: DataFrame,
    as_of: str | dt.date,
    member_ids: DataFrame | None = None,
) -> DataFrame:
    """One statement per member, one row per line: details, segment, long Spanish dates, history.

    The header repeats on each history line, and `history_rank` numbers the payments newest first
    (by `paid_at`, then payment id). A member without payments has one line with
    `Sin pago registrado`; a member who is not a student shows `No es estudiante`. The history is
    kept as rows rather than one nested array, so a member with a very long history (the walk-in
    account) never becomes a single oversized row. `member_ids` limits the statements to those
    members.
    """
    if member_ids is not None:
        wanted = member_ids.select("member_id").distinct()
        members = members.join(wanted, "member_id", "left_semi")
        payments = payments.join(wanted, "member_id", "left_semi")
    base = classify_members(members, payments, as_of)
    history = payment_history(payments, plans).withColumnRenamed("row_rank", "history_rank")
    joined = base.join(history, "member_id", "left")
    return joined.select(
        "member_id",
        "name",
        F.coalesce(F.nullif(F.col("phone"), F.lit("")), F.lit("N/A")).alias("phone_text"),
        "shift",
        F.when(is_missing("institute"), F.lit("No es estudiante")).otherwise(F.col("institute")).alias("institute_text"),
        long_spanish_date("joined_on").alias("joined_text"),
        F.when(F.col("expires_on").isNull(), F.lit("Sin pago registrado"))
        .otherwise(long_spanish_date("expires_on"))
        .alias("expires_text"),
        "days_left",
        "segment",
        F.col("history_rank").cast("int").alias("history_rank"),
        "payment_id",
        "paid_at",
        "plan",
        "amount",
        long_spanish_date("start_date").alias("start_text"),
        long_spanish_date("end_date").alias("end_text"),
    )


def member_status_by_day(
    members: DataFrame, payments: DataFrame, first: str | dt.date, last: str | dt.date
) -> DataFrame:
    """Active, expiring and expired counts as the statistics read at the end of each day.

    For a member, the expiry known at the end of day d is the running maximum of `end_date` over
    payments paid by then, a step function of d. Each step becomes day intervals in which the
    member is active (d <= E - 2) or expiring (E - 1 <= d <= E); the intervals become +1/-1
    changes per day, summed per day and accumulated over the calendar. Payments are first reduced
    to one row per member and pay day, so no member has more rows than there are calendar days.
    """
    first_d, last_d = as_date(first), as_date(last)
    known = members.select("member_id", "joined_on")
    per_day = (
        payments.join(known.select("member_id"), "member_id", "left_semi")
        .groupBy("member_id", F.to_date("paid_at").alias("pay_day"))
        .agg(F.max("end_date").alias("day_end"))
    )
    by_member = Window.partitionBy("member_id").orderBy("pay_day")
    steps = (
        per_day.withColumn(
            "expiry", F.max("day_end").over(by_member.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
        .withColumn("until", F.lead("pay_day").over(by_member))
        .join(known, "member_id")
        .withColumn("lo", F.greatest("pay_day", "joined_on"))
        .withColumn("hi", F.coalesce(F.col("until"), F.lit(last_d + dt.timedelta(days=1))))
    )
    active_hi = F.least(F.col("hi"), F.date_sub("expiry", 1))
    expiring_lo = F.greatest(F.col("lo"), F.date_sub("expiry", 1))
    expiring_hi = F.least(F.col("hi"), F.date_add("expiry", 1))
    changes = steps.select(
        F.explode(
            F.array(
                F.struct(F.col("lo").alias("day"), F.lit(1).alias("active"), F.lit(0).alias("expiring"), F.lit(0).alias("members")),
                F.struct(active_hi.alias("day"), F.lit(-1).alias("active"), F.lit(0).alias("expiring"), F.lit(0).alias("members")),
                F.struct(expiring_lo.alias("day"), F.lit(0).alias("active"), F.lit(1).alias("expiring"), F.lit(0).alias("members")),
                F.struct(expiring_hi.alias("day"), F.lit(0).alias("active"), F.lit(-1).alias("expiring"), F.lit(0).alias("members")),
            )
        ).alias("c"),
        F.col("lo"),
        active_hi.alias("active_hi"),
        expiring_lo.alias("expiring_lo"),
        expiring_hi.alias("expiring_hi"),
    )
    valid = (
        ((F.col("c.active") != 0) & (F.col("lo") < F.col("active_hi")))
        | ((F.col("c.expiring") != 0) & (F.col("expiring_lo") < F.col("expiring_hi")))
    )
    joins = known.select(
        F.col("joined_on").alias("day"),
        F.lit(0).alias("active"),
        F.lit(0).alias("expiring"),
        F.lit(1).alias("members"),
    )
    all_changes = changes.where(valid).select("c.day", "c.active", "c.expiring", "c.members").unionByName(joins)
    start = F.lit(first_d)
    daily = (
        all_changes.where(F.col("day") <= F.lit(last_d))
        .withColumn("day", F.greatest(F.col("day"), start))
        .groupBy("day")
        .agg(
            F.sum("active").alias("d_active"),
            F.sum("expiring").alias("d_expiring"),
            F.sum("members").alias("d_members"),
        )
    )
    calendar = known.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_d), F.lit(last_d))).alias("day")
    )
    # The calendar has one row per reported day, so this ordered window is bounded by the range.
    over_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = (
        calendar.join(daily, "day", "left")
        .select(
            F.col("day").alias("status_day"),
            F.sum(F.coalesce("d_members", F.lit(0))).over(over_days).alias("members"),
            F.sum(F.coalesce("d_active", F.lit(0))).over(over_days).alias("active"),
            F.sum(F.coalesce("d_expiring", F.lit(0))).over(over_days).alias("expiring"),
        )
    )
    return totals.select(
        "status_day",
        F.col("members").cast("bigint"),
        F.col("active").cast("bigint"),
        F.col("expiring").cast("bigint"),
        (F.col("members") - F.col("active") - F.col("expiring")).cast("bigint").alias("expired"),
    )


def membership_revenue(payments: DataFrame, plans: DataFrame) -> DataFrame:
    """Membership payments and revenue per calendar month of `paid_at` and plan.

    The counter tiles leave membership payments out; this is their side of the till. Payments of
    a plan missing from `plans` keep their `plan_id` with a NULL plan name. Aggregated per
    (month, plan) before the small plan table is joined.
    """
    per_month = payments.groupBy(
        F.trunc(F.to_date("paid_at"), "month").alias("pay_month"), "plan_id"
    ).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(18,2)").alias("revenue"))
    return per_month.join(plans.select("plan_id", "plan"), "plan_id", "left").select(
        "pay_month", "plan_id", "plan", "payments", "revenue"
    )


def member_visits(members: DataFrame, checkins: DataFrame) -> DataFrame:
    """Visits per member: distinct check-ins, first and last check-in time (NULL and 0 if none).

    Re-sent check-ins count once. The distinct count is aggregated by (member, check-in id)
    first, so the walk-in account's rows spread over many tasks before the per-member total.
    """
    visits = (
        checkins.groupBy("member_id", "attendance_id")
        .agg(F.min("checked_in_at").alias("_at"))
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("visits"), F.min("_at").alias("first_visit"), F.max("_at").alias("last_visit"))
    )
    return members.select("member_id", "name").join(visits, "member_id", "left").select(
        "member_id",
        "name",
        F.coalesce(F.col("visits"), F.lit(0)).cast("bigint").alias("visits"),
        "first_visit",
        "last_visit",
    )


def lapsed_members(
    members: DataFrame, payments: DataFrame, checkins: DataFrame, as_of: str | dt.date, within_days: int = 30
) -> DataFrame:
    """Members whose membership ran out in the last `within_days` days and who have not renewed.

    A member is listed when the furthest payment end date lies in [as_of - within_days, as_of):
    expired, but recently, so worth a renewal call. `days_since` counts days since the last valid
    day; `last_visit` is the latest check-in, NULL if none.
    """
    day = as_date(as_of)
    recent = with_expiry(members, payments, day).where(
        (F.col("expires_on") < F.lit(day)) & (F.col("expires_on") >= F.lit(day - dt.timedelta(days=within_days)))
    )
    last_visits = checkins.join(recent.select("member_id"), "member_id", "left_semi").groupBy("member_id").agg(
        F.max("checked_in_at").alias("last_visit")
    )
    return recent.join(last_visits, "member_id", "left").select(
        "member_id",
        "name",
        "phone",
        "expires_on",
        F.datediff(F.lit(day), F.col("expires_on")).cast("int").alias("days_since"),
        "last_visit",
    )


def expiring_soon(members: DataFrame, payments: DataFrame, as_of: str | dt.date, days: int = 7) -> DataFrame:
    """Members whose membership's last valid day falls in the next `days` days from `as_of` on.

    For reminder calls: `days_left` from 0 (today is the last day) to `days - 1`, with the phone.
    """
    return (
        with_expiry(members, payments, as_of)
        .where((F.col("days_left") >= 0) & (F.col("days_left") < days))
        .select("member_id", "name", "phone", "expires_on", "days_left")
    )


def dormant_members(
    members: DataFrame, payments: DataFrame, checkins: DataFrame, as_of: str | dt.date, idle_days: int = 14
) -> DataFrame:
    """Active members (more than one day left) with no check-in in the `idle_days` days up to `as_of`.

    `last_visit` is the member's latest check-in ever (NULL if none). Check-ins are reduced to one
    latest time per member before the join.
    """
    day = as_date(as_of)
    since = dt.datetime.combine(day - dt.timedelta(days=idle_days - 1), dt.time())
    active = with_expiry(members, payments, day).where(F.col("days_left") > 1)
    last = checkins.where(F.col("checked_in_at") < F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())).cast(
        "timestamp_ntz"
    )).groupBy("member_id").agg(F.max("checked_in_at").alias("last_visit"))
    return (
        active.join(last, "member_id", "left")
        .where(F.col("last_visit").isNull() | (F.col("last_visit") < F.lit(since).cast("timestamp_ntz")))
        .select("member_id", "name", "phone", "expires_on", "last_visit")
    )


# ---- bulk jobs ---------------------------------------------------------------------------------


def _institute_for(payload: str) -> Column:
    student = F.coalesce(F.col(f"{payload}.is_student"), F.lit(False))
    institute = F.col(f"{payload}.institute")
    return F.when(student & ~is_missing(institute), institute).otherwise(F.lit(None).cast("string"))


def enroll_members(requests: DataFrame, plans: DataFrame, members: DataFrame, payments: DataFrame) -> JobResult:
    """Add a member and a first payment per valid `registrar-socio` request.

    Rejects `missing_field` (name, phone, joined_on or plan NULL or empty) and then
    `invalid_plan` (no plan equal after folding). The payment starts and is paid on the join
    date, ends `duration_days` later and takes the submitted amount. No duplicate check.
    """
    plan_names = plans.select(fold("plan").alias("_plan_key"), "plan_id", "duration_days")
    m = "member"
    asked = channel(requests, "registrar-socio").withColumn("_plan_key", fold(F.col(f"{m}.plan")))
    judged = asked.join(plan_names, "_plan_key", "left").withColumn(
        "reason",
        first_failure(
            (
                is_missing(F.col(f"{m}.name"))
                | is_missing(F.col(f"{m}.phone"))
                | F.col(f"{m}.joined_on").isNull()
                | is_missing(F.col(f"{m}.plan")),
                "missing_field",
            ),
            (F.col("plan_id").isNull(), "invalid_plan"),
        ),
    )
    ok = F.col("reason").isNull()

    def keep(value: Column) -> Column:
        return F.when(ok, value)

    joined_on = F.col(f"{m}.joined_on")
    outcome = judged.select(
        "seq",
        "reason",
        keep(F.col(f"{m}.name")).alias("name"),
        keep(F.col(f"{m}.phone")).alias("phone"),
        keep(F.col(f"{m}.shift")).alias("shift"),
        keep(_institute_for(m)).alias("institute"),
        keep(joined_on).alias("joined_on"),
        keep(month_name(joined_on)).alias("join_month"),
        keep(F.col("plan_id")).alias("plan_id"),
        keep(joined_on).alias("start_date"),
        keep(F.date_add(joined_on, F.col("duration_days"))).alias("end_date"),
        keep(joined_on.cast("timestamp_ntz")).alias("paid_at"),
        keep(F.col(f"{m}.amount")).alias("amount"),
        keep(F.col("user_id")).alias("created_by"),
    )
    accepted = outcome.where(ok)
    accepted = with_new_key(accepted, members, "member_id", "member_id")
    accepted = with_new_key(accepted, payments, "payment_id", "payment_id")
    new_members = accepted.select(*members.columns)
    new_payments = accepted.select(*payments.columns)
    return JobResult(
        outcome=outcome,
        tables={"members": members.unionByName(new_members), "payments": payments.unionByName(new_payments)},
        appended={"members": new_members, "payments": new_payments},
    )


def update_members(members: DataFrame, requests: DataFrame) -> JobResult:
    """Overwrite member details from valid `actualizar-socio` requests; the latest per member wins.

    Rejects `missing_field` (name, phone or joined_on NULL or empty). A valid request for an
    unknown member is a silent no-op. The institute becomes NULL unless the member is a student
    with a non-empty institute: NULL is a real new value. `member_id` and `created_by` stay.
    """
    m = "member"
    asked = channel(requests, "actualizar-socio").withColumn(
        "reason",
        first_failure(
            (
                is_missing(F.col(f"{m}.name")) | is_missing(F.col(f"{m}.phone")) | F.col(f"{m}.joined_on").isNull(),
                "missing_field",
            )
        ),
    )
    latest = (
        asked.where(F.col("reason").isNull() & F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.max_by(
                F.struct(
                    F.col(f"{m}.name").alias("name"),
                    F.col(f"{m}.phone").alias("phone"),
                    F.col(f"{m}.shift").alias("shift"),
                    _institute_for(m).alias("institute"),
                    F.col(f"{m}.joined_on").alias("joined_on"),
                ),
                "seq",
            ).alias("new")
        )
    )
    joined = members.join(latest, "member_id", "left")
    changed = F.col("new").isNotNull()

    def pick(name: str) -> Column:
        return F.when(changed, F.col(f"new.{name}")).otherwise(F.col(name)).alias(name)

    updated = joined.select(
        "member_id",
        pick("name"),
        pick("phone"),
        pick("shift"),
        pick("institute"),
        pick("joined_on"),
        F.when(changed, month_name("new.joined_on")).otherwise(F.col("join_month")).alias("join_month"),
        "created_by",
    )
    outcome = asked.select("seq", "member_id", "reason")
    return JobResult(outcome=outcome, tables={"members": updated})


def delete_members(
    members: DataFrame, payments: DataFrame, checkins: DataFrame, requests: DataFrame
) -> JobResult:
    """Remove members with their payments and check-ins; the first request per id wins.

    Rejects `member_not_found` for a NULL or unknown id and for repeats of an id deleted earlier
    in the batch. Removed rows are counted per member with partial aggregation before joining.
    """
    asked = channel(requests, "eliminar-socio").select("seq", "member_id")
    first = asked.groupBy("member_id").agg(F.min("seq").alias("_first"))
    accepted_ids = first.join(known_keys(members, "member_id", first), "member_id")
    pay_counts = payments.join(accepted_ids.select("member_id"), "member_id", "left_semi").groupBy("member_id").agg(F.count(F.lit(1)).alias("payments_removed"))
    visit_counts = checkins.join(accepted_ids.select("member_id"), "member_id", "left_semi").groupBy("member_id").agg(F.count(F.lit(1)).alias("checkins_removed"))
    judged = (
        asked.join(accepted_ids.withColumn("_known", F.lit(True)), "member_id", "left")
        .withColumn(
            "reason",
            first_failure(
                (
                    F.col("member_id").isNull() | F.col("_known").isNull() | (F.col("seq") != F.col("_first")),
                    "member_not_found",
                )
            ),
        )
        .join(pay_counts, "member_id", "left")
        .join(visit_counts, "member_id", "left")
    )
    ok = F.col("reason").isNull()
    outcome = judged.select(
        "seq",
        "member_id",
        "reason",
        F.when(ok, F.coalesce("payments_removed", F.lit(0))).cast("bigint").alias("payments_removed"),
        F.when(ok, F.coalesce("checkins_removed", F.lit(0))).cast("bigint").alias("checkins_removed"),
    )
    gone = accepted_ids.select("member_id")
    return JobResult(
        outcome=outcome,
        tables={
            "members": members.join(gone, "member_id", "left_anti"),
            "payments": payments.join(gone, "member_id", "left_anti"),
            "checkins": checkins.join(gone, "member_id", "left_anti"),
        },
    )


# ---- SQL statements of the same results, for DuckDB over the same tables ------------------------

_FOLD = "translate(lower({x}), 'áéíóúüñ', 'aeiouun')"

def member_retention(members: DataFrame, payments: DataFrame, last: str | dt.date) -> DataFrame:
    """How many of each month's new members hold a membership in every month up to that of `last`.

    A member holds one in a month that a payment's span touches, of any plan and amount, also after a
    lapse. Every cohort has a row for each month, down to months with nobody left. A member's months are
    made distinct before they move, so an account with very many payments stays small.
    """
    month = lambda day: F.trunc(day, "month").cast("date")
    final = month(F.lit(as_date(last)))
    joined = members.select("member_id", month("joined_on").alias("cohort_month")).where(F.col("cohort_month") <= final)
    sizes = joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("members"))
    first, end = month("start_date"), F.least(month("end_date"), final)
    spans = payments.where((F.col("start_date") <= F.col("end_date")) & (first <= end))
    held = spans.select("member_id", F.explode(F.sequence(first, end, F.expr("INTERVAL 1 MONTH"))).alias("month")).distinct()
    retained = held.join(joined, "member_id").groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("_retained"))
    months = F.sequence(F.col("cohort_month"), final, F.expr("INTERVAL 1 MONTH"))
    every = sizes.select("cohort_month", "members", F.posexplode(months).alias("month_no", "month"))
    number = F.coalesce(F.col("_retained"), F.lit(0)).cast("bigint")
    return every.join(retained, ["cohort_month", "month"], "left").select(
        "cohort_month", "month_no", "members", number.alias("retained"), (number / F.col("members")).alias("retention")
    )


LATEST_EXPIRY_SQL = """
SELECT member_id, max(end_date) AS expires_on FROM payments GROUP BY member_id
"""

MEMBER_ROSTER_SQL = f"""
WITH e AS (SELECT member_id, max(end_date) AS expires_on FROM payments GROUP BY member_id)
SELECT m.member_id, m.name, m.phone, m.shift, m.institute, m.joined_on, m.join_month, e.expires_on,
       CAST(e.expires_on - DATE '2024-01-30' AS INTEGER) AS days_left,
       CASE WHEN e.expires_on >= DATE '2024-01-30' THEN 'activo' ELSE 'vencido' END AS status,
       row_number() OVER (ORDER BY {_FOLD.format(x='m.name')}, m.member_id) AS name_rank
FROM members m LEFT JOIN e USING (member_id)
"""

CLASSIFY_MEMBERS_SQL = """
WITH e AS (SELECT member_id, max(end_date) AS expires_on FROM payments GROUP BY member_id),
d AS (SELECT m.member_id, CAST(e.expires_on - DATE '2024-01-30' AS INTEGER) AS days_left
      FROM members m LEFT JOIN e USING (member_id))
SELECT member_id, days_left,
       CASE WHEN days_left IS NULL OR days_left < 0 THEN 'vencido'
            WHEN days_left <= 1 THEN 'proximo-vencer' ELSE 'activo' END AS segment
FROM d
"""

MEMBERS_BY_SEGMENT_SQL = """
WITH e AS (SELECT member_id, max(end_date) AS expires_on FROM payments GROUP BY member_id),
d AS (SELECT m.member_id, m.name, e.expires_on, CAST(e.expires_on - DATE '2024-01-30' AS INTEGER) AS days_left
      FROM members m LEFT JOIN e USING (member_id)),
s AS (SELECT *, CASE WHEN days_left IS NULL OR days_left < 0 THEN 'vencido'
                     WHEN days_left <= 1 THEN 'proximo-vencer' ELSE 'activo' END AS segment FROM d)
SELECT member_id, name, expires_on, days_left, segment FROM s WHERE segment = 'proximo-vencer'
"""

SEARCH_MEMBERS_SQL = f"""
WITH e AS (SELECT member_id, max(end_date) AS expires_on FROM payments GROUP BY member_id)
SELECT m.member_id, m.name, m.phone, e.expires_on,
       CAST(e.expires_on - DATE '2024-01-30' AS INTEGER) AS days_left,
       CASE WHEN e.expires_on >= DATE '2024-01-30' THEN 'activo' ELSE 'vencido' END AS status
FROM members m LEFT JOIN e USING (member_id)
WHERE {_FOLD.format(x='m.name')} LIKE '%pena%' OR m.phone LIKE '%pena%'
"""

MEMBER_STATS_SQL = """
WITH e AS (SELECT member_id, max(end_date) AS expires_on FROM payments GROUP BY member_id),
d AS (SELECT m.institute, CAST(e.expires_on - DATE '2024-01-30' AS INTEGER) AS days_left
      FROM members m LEFT JOIN e USING (member_id))
SELECT CAST(count(*) FILTER (WHERE days_left > 1) AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE days_left BETWEEN 0 AND 1) AS BIGINT) AS expiring,
       CAST(count(*) FILTER (WHERE days_left IS NULL OR days_left < 0) AS BIGINT) AS expired,
       CAST(count(*) FILTER (WHERE institute IS NOT NULL
            AND regexp_replace(institute, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g') <> '') AS BIGINT) AS students
FROM d
"""

ROSTER_REPORT_SQL = """
WITH e AS (SELECT member_id, max(end_date) AS expires_on FROM payments GROUP BY member_id),
d AS (SELECT m.*, e.expires_on, coalesce(CAST(e.expires_on - DATE '2024-01-30' AS INTEGER), 0) AS days
      FROM members m LEFT JOIN e USING (member_id))
SELECT member_id, printf('%04d', member_id) AS code,
       name,
       CASE WHEN phone IS NULL OR phone = '' THEN 'N/A' ELSE phone END AS phone_text,
       shift,
       CASE WHEN institute IS NULL OR institute = '' THEN '-' ELSE '🎓 ' || institute END AS institute_text,
       strftime(joined_on, '%d/%m/%Y') AS joined_text,
       CASE WHEN expires_on IS NULL THEN 'Sin pago' ELSE strftime(expires_on, '%d/%m/%Y') END AS expires_text,
       CASE WHEN days >= 0 THEN CAST(days AS VARCHAR) || ' días' ELSE 'Vencido' END AS days_text,
       CASE WHEN expires_on IS NULL OR days < 0 THEN 'Vencido' WHEN days <= 1 THEN 'Por Vencer' ELSE 'Activo' END AS label
FROM d
"""

MEMBER_STATUS_BY_DAY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS status_day
              FROM generate_series(DATE '2023-01-01', DATE '2024-01-31', INTERVAL 1 DAY) t(d)),
known AS (SELECT p.member_id, p.paid_at, p.end_date FROM payments p JOIN members m USING (member_id)),
per AS (
  SELECT d.status_day, m.member_id,
         (SELECT max(k.end_date) FROM known k
          WHERE k.member_id = m.member_id AND k.paid_at < d.status_day + INTERVAL 1 DAY) AS expiry
  FROM days d JOIN members m ON m.joined_on <= d.status_day
),
s AS (SELECT status_day, CAST(expiry - status_day AS INTEGER) AS days_left FROM per)
SELECT d.status_day,
       CAST(count(s.status_day) AS BIGINT) AS members,
       CAST(count(*) FILTER (WHERE s.days_left > 1) AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE s.days_left BETWEEN 0 AND 1) AS BIGINT) AS expiring,
       CAST(count(s.status_day) FILTER (WHERE s.days_left IS NULL OR s.days_left < 0) AS BIGINT) AS expired
FROM days d LEFT JOIN s USING (status_day)
GROUP BY d.status_day
"""

ENROLL_MEMBERS_SQL = f"""
WITH r AS (SELECT seq, user_id, member AS m FROM requests WHERE channel = 'registrar-socio'),
j AS (
  SELECT r.*, p.plan_id, p.duration_days,
    CASE WHEN m.name IS NULL OR m.name = '' OR m.phone IS NULL OR m.phone = '' OR m.joined_on IS NULL
              OR m.plan IS NULL OR m.plan = '' THEN 'missing_field'
         WHEN p.plan_id IS NULL THEN 'invalid_plan' END AS reason
  FROM r LEFT JOIN plans p ON {_FOLD.format(x='p.plan')} = {_FOLD.format(x='r.m.plan')}
)
SELECT seq, reason,
  CASE WHEN reason IS NULL THEN m.name END AS name,
  CASE WHEN reason IS NULL THEN m.phone END AS phone,
  CASE WHEN reason IS NULL THEN m.shift END AS shift,
  CASE WHEN reason IS NULL AND coalesce(m.is_student, false) AND m.institute IS NOT NULL AND m.institute <> ''
       THEN m.institute END AS institute,
  CASE WHEN reason IS NULL THEN m.joined_on END AS joined_on,
  CASE WHEN reason IS NULL THEN ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre',
       'Octubre','Noviembre','Diciembre'][month(m.joined_on)] END AS join_month,
  CASE WHEN reason IS NULL THEN plan_id END AS plan_id,
  CASE WHEN reason IS NULL THEN m.joined_on END AS start_date,
  CASE WHEN reason IS NULL THEN CAST(m.joined_on + duration_days AS DATE) END AS end_date,
  CASE WHEN reason IS NULL THEN CAST(m.joined_on AS TIMESTAMP) END AS paid_at,
  CASE WHEN reason IS NULL THEN m.amount END AS amount,
  CASE WHEN reason IS NULL THEN user_id END AS created_by
FROM j
"""

UPDATE_MEMBERS_SQL = """
WITH r AS (SELECT seq, member_id, member AS m FROM requests
           WHERE channel = 'actualizar-socio' AND member_id IS NOT NULL
             AND NOT (member.name IS NULL OR member.name = '' OR member.phone IS NULL OR member.phone = ''
                      OR member.joined_on IS NULL)),
w AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY seq DESC) = 1)
SELECT mb.member_id,
  CASE WHEN w.seq IS NULL THEN mb.name ELSE w.m.name END AS name,
  CASE WHEN w.seq IS NULL THEN mb.phone ELSE w.m.phone END AS phone,
  CASE WHEN w.seq IS NULL THEN mb.shift ELSE w.m.shift END AS shift,
  CASE WHEN w.seq IS NULL THEN mb.institute
       WHEN coalesce(w.m.is_student, false) AND w.m.institute IS NOT NULL AND w.m.institute <> '' THEN w.m.institute
  END AS institute,
  CASE WHEN w.seq IS NULL THEN mb.joined_on ELSE w.m.joined_on END AS joined_on,
  CASE WHEN w.seq IS NULL THEN mb.join_month ELSE ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto',
       'Septiembre','Octubre','Noviembre','Diciembre'][month(w.m.joined_on)] END AS join_month,
  mb.created_by
FROM members mb LEFT JOIN w USING (member_id)
"""

DELETE_MEMBERS_SQL = """
WITH r AS (SELECT seq, member_id FROM requests WHERE channel = 'eliminar-socio'),
f AS (SELECT member_id, min(seq) AS first_seq FROM r GROUP BY member_id),
pc AS (SELECT member_id, count(*) AS n FROM payments GROUP BY member_id),
cc AS (SELECT member_id, count(*) AS n FROM checkins GROUP BY member_id),
j AS (
  SELECT r.seq, r.member_id,
    CASE WHEN r.member_id IS NULL OR r.member_id NOT IN (SELECT member_id FROM members)
              OR r.seq <> f.first_seq THEN 'member_not_found' END AS reason
  FROM r LEFT JOIN f USING (member_id)
)
SELECT j.seq, j.member_id, j.reason,
  CAST(CASE WHEN j.reason IS NULL THEN coalesce(pc.n, 0) END AS BIGINT) AS payments_removed,
  CAST(CASE WHEN j.reason IS NULL THEN coalesce(cc.n, 0) END AS BIGINT) AS checkins_removed
FROM j LEFT JOIN pc USING (member_id) LEFT JOIN cc USING (member_id)
"""

MEMBERSHIP_REVENUE_SQL = """
SELECT CAST(date_trunc('month', p.paid_at) AS DATE) AS pay_month, p.plan_id, pl.plan,
       CAST(count(*) AS BIGINT) AS payments, CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue
FROM payments p LEFT JOIN plans pl USING (plan_id)
GROUP BY 1, 2, 3
"""

MEMBER_VISITS_SQL = """
WITH v AS (SELECT member_id, count(DISTINCT attendance_id) AS visits, min(checked_in_at) AS first_visit,
                  max(checked_in_at) AS last_visit FROM checkins GROUP BY member_id)
SELECT m.member_id, m.name, CAST(coalesce(v.visits, 0) AS BIGINT) AS visits, v.first_visit, v.last_visit
FROM members m LEFT JOIN v USING (member_id)
"""

LAPSED_MEMBERS_SQL = """
WITH e AS (SELECT member_id, max(end_date) AS expires_on FROM payments GROUP BY member_id),
r AS (SELECT m.member_id, m.name, m.phone, e.expires_on FROM members m JOIN e USING (member_id)
      WHERE e.expires_on < DATE '2024-01-30' AND e.expires_on >= DATE '2023-12-31')
SELECT r.member_id, r.name, r.phone, r.expires_on, CAST(DATE '2024-01-30' - r.expires_on AS INTEGER) AS days_since,
       (SELECT max(c.checked_in_at) FROM checkins c WHERE c.member_id = r.member_id) AS last_visit
FROM r
"""

EXPIRING_SOON_SQL = """
WITH e AS (SELECT member_id, max(end_date) AS expires_on FROM payments GROUP BY member_id)
SELECT m.member_id, m.name, m.phone, e.expires_on, CAST(e.expires_on - DATE '2024-01-30' AS INTEGER) AS days_left
FROM members m JOIN e USING (member_id)
WHERE e.expires_on - DATE '2024-01-30' BETWEEN 0 AND 6
"""

DORMANT_MEMBERS_SQL = """
WITH e AS (SELECT member_id, max(end_date) AS expires_on FROM payments GROUP BY member_id),
l AS (SELECT member_id, max(checked_in_at) AS last_visit FROM checkins
      WHERE checked_in_at < TIMESTAMP '2024-01-31 00:00:00' GROUP BY member_id)
SELECT m.member_id, m.name, m.phone, e.expires_on, l.last_visit
FROM members m JOIN e USING (member_id) LEFT JOIN l USING (member_id)
WHERE e.expires_on - DATE '2024-01-30' > 1
  AND (l.last_visit IS NULL OR l.last_visit < TIMESTAMP '2024-01-17 00:00:00')
"""

MEMBER_RETENTION_SQL = """
WITH m AS (SELECT member_id, date_trunc('month', joined_on) AS cohort FROM members WHERE joined_on < DATE '2024-02-01'),
c AS (SELECT cohort, count(*) AS members FROM m GROUP BY 1),
g AS (SELECT cohort, members, unnest(generate_series(CAST(cohort AS TIMESTAMP), TIMESTAMP '2024-01-01', INTERVAL 1 MONTH)) AS mon FROM c),
r AS (SELECT m.cohort, g.mon, count(DISTINCT m.member_id) AS n FROM g JOIN m USING (cohort)
      JOIN payments p ON p.member_id = m.member_id AND p.start_date < g.mon + INTERVAL 1 MONTH AND p.end_date >= g.mon
                     AND p.start_date <= p.end_date GROUP BY ALL)
SELECT CAST(g.cohort AS DATE) AS cohort_month, CAST(date_diff('month', g.cohort, g.mon) AS INTEGER) AS month_no, members,
       coalesce(n, 0) AS retained, coalesce(n, 0) / members AS retention
FROM g LEFT JOIN r ON r.cohort = g.cohort AND r.mon = g.mon
"""
