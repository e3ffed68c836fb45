"""Membership payments: history per member, renewal quotes and recording renewals.

Renewals do not stack: a payment starts on its own start date (or the request day) and ends
`duration_days` later, and that end day is still valid. `mensual` is 30 days, not a month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubops.functions.dates import as_date
from clubops.functions.scan import rank_within, running
from clubops.functions.text import fold, is_missing
from clubops.operators.jobs import JobResult, channel, first_failure, known_keys
from clubops.operators.keys import with_new_key
from clubops.sources.schemas import MONEY

# The payment dialog's plan list: name, days covered and list price.
QUOTED_PLANS = [("diaria", 1, "30.00"), ("semanal", 7, "150.00"), ("mensual", 30, "300.00")]
# What the dialog quotes for a plan it does not know.
FALLBACK_DAYS, FALLBACK_PRICE = 30, "300.00"

_EPOCH = dt.date(1970, 1, 1)


def payment_history(payments: DataFrame, plans: DataFrame, member_ids: DataFrame | None = None) -> DataFrame:
    """Every payment with a known plan, named, numbered newest first per member (`row_rank`).

    Payments of a plan missing from `plans` drop out; payments of removed members stay. Members
    with very many payments (the walk-in account) are numbered in monthly slices of `paid_at`, so
    no single task has to hold a member's whole history. `member_ids` (a DataFrame with a
    `member_id` column) limits the history to those members, as the member screen asks for one.
    """
    if member_ids is not None:
        payments = payments.join(member_ids.select("member_id").distinct(), "member_id", "left_semi")
    named = payments.join(plans.select("plan_id", "plan"), "plan_id")
    newest_first = [F.col("paid_at").desc(), F.col("payment_id").desc()]
    month_slice = -F.floor(F.datediff(F.to_date("paid_at"), F.lit(_EPOCH)) / F.lit(31))
    ranked = rank_within(named, "member_id", newest_first, month_slice, "row_rank")
    return ranked.select("member_id", "payment_id", "paid_at", "plan", "amount", "start_date", "end_date", "row_rank")


def quote_renewals(requests: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Price and end date the payment dialog shows per `registrar-pago` request; nothing recorded.

    Known plans match exactly (case and accents included); anything else, NULL included, is
    quoted at 30 days and 300.00. The start defaults to `as_of`.
    """
    plan = F.col("payment.plan")
    days = F.lit(FALLBACK_DAYS)
    price = F.lit(FALLBACK_PRICE).cast(MONEY)
    for name, d, p in reversed(QUOTED_PLANS):
        days = F.when(plan == F.lit(name), F.lit(d)).otherwise(days)
        price = F.when(plan == F.lit(name), F.lit(p).cast(MONEY)).otherwise(price)
    start = F.coalesce(F.col("payment.start_date"), F.lit(as_date(as_of)))
    return channel(requests, "registrar-pago").select(
        "seq",
        plan.alias("plan"),
        price.alias("price"),
        start.alias("start_date"),
        F.date_add(start, days).alias("end_date"),
    )


def record_payments(payments: DataFrame, members: DataFrame, plans: DataFrame, requests: DataFrame) -> JobResult:
    """Append a payment at list price per valid `registrar-pago` request.

    Rejects, in order: `missing_field` (plan or method NULL or empty), `invalid_plan` (no plan
    equal after folding), `member_not_found`. The payment is paid at `requested_at`, starts on the
    payload's start date or the request day, and ends `duration_days` later. Method and notes are
    not stored.
    """
    asked = channel(requests, "registrar-pago").withColumn("_plan_key", fold(F.col("payment.plan")))
    plan_names = plans.select(fold("plan").alias("_plan_key"), "plan_id", "duration_days", F.col("price").alias("_price"))
    known = known_keys(members, "member_id", asked).withColumn("_member_known", F.lit(True))
    judged = (
        asked.join(plan_names, "_plan_key", "left")
        .join(known, "member_id", "left")
        .withColumn(
            "reason",
            first_failure(
                (is_missing(F.col("payment.plan")) | is_missing(F.col("payment.method")), "missing_field"),
                (F.col("plan_id").isNull(), "invalid_plan"),
                (F.col("member_id").isNull() | F.col("_member_known").isNull(), "member_not_found"),
            ),
        )
    )
    ok = F.col("reason").isNull()
    start = F.coalesce(F.col("payment.start_date"), F.to_date("requested_at"))
    outcome = judged.select(
        "seq",
        "member_id",
        "reason",
        F.when(ok, F.col("plan_id")).alias("plan_id"),
        F.when(ok, F.col("_price")).alias("amount"),
        F.when(ok, start).alias("start_date"),
        F.when(ok, F.date_add(start, F.col("duration_days"))).alias("end_date"),
        F.when(ok, F.col("requested_at")).alias("paid_at"),
        F.when(ok, F.col("user_id")).alias("created_by"),
    )
    new_rows = with_new_key(outcome.where(ok), payments, "payment_id", "payment_id").select(*payments.columns)
    return JobResult(
        outcome=outcome,
        tables={"payments": payments.unionByName(new_rows)},
        appended={"payments": new_rows},
    )


def payment_anomalies(payments: DataFrame, plans: DataFrame) -> DataFrame:
    """Payments whose amount differs from their plan's list price (zero amounts included).

    Payments of a plan missing from `plans` are not listed here; table validation reports them.
    """
    listed = plans.select("plan_id", "plan", F.col("price").alias("list_price"))
    return (
        payments.join(listed, "plan_id")
        .where(F.col("amount") != F.col("list_price"))
        .select(
            "payment_id",
            "member_id",
            "plan",
            "paid_at",
            "amount",
            "list_price",
            (F.col("amount") - F.col("list_price")).cast("decimal(18,2)").alias("difference"),
        )
    )


def coverage_gaps(payments: DataFrame) -> DataFrame:
    """Uncovered stretches between a member's consecutive payments, in order of start date.

    For each payment after a member's first (by start date, then payment id), the days between
    the furthest end date covered so far and this start: a gap when it is more than one day
    (the end day is still valid). Overlapping renewals give no gap. The furthest end so far is a
    running maximum per member, split into buckets of start dates so the walk-in account's
    many day passes spread over many tasks.
    """
    start_day = F.datediff("start_date", F.lit(_EPOCH))
    scanned = running(
        payments.select("member_id", "payment_id", "start_date", F.datediff("end_date", F.lit(_EPOCH)).alias("_end_day")),
        "member_id",
        [F.col("start_date"), F.col("payment_id")],
        maxs={"_until": "_end_day"},
        before=("_until",),
        bucket=F.floor(start_day / F.lit(31)),
    )
    gap = start_day - F.col("_until") - 1
    return scanned.where(F.col("_until").isNotNull() & (gap > 0)).select(
        "member_id",
        "payment_id",
        F.date_add(F.lit(_EPOCH), F.col("_until").cast("int")).alias("covered_until"),
        "start_date",
        gap.cast("int").alias("gap_days"),
    )


_FOLD = "translate(lower({x}), 'áéíóúüñ', 'aeiouun')"

PAYMENT_HISTORY_SQL = """
SELECT p.member_id, p.payment_id, p.paid_at, pl.plan, p.amount, p.start_date, p.end_date,
       CAST(row_number() OVER (PARTITION BY p.member_id ORDER BY p.paid_at DESC, p.payment_id DESC) AS INTEGER) AS row_rank
FROM payments p JOIN plans pl USING (plan_id)
"""

QUOTE_RENEWALS_SQL = """
WITH r AS (SELECT seq, payment.plan AS plan, coalesce(payment.start_date, DATE '2024-01-30') AS start_date
           FROM requests WHERE channel = 'registrar-pago')
SELECT seq, plan,
  CAST(CASE plan WHEN 'diaria' THEN 30.00 WHEN 'semanal' THEN 150.00 ELSE 300.00 END AS DECIMAL(12,2)) AS price,
  start_date,
  CAST(start_date + CASE plan WHEN 'diaria' THEN 1 WHEN 'semanal' THEN 7 ELSE 30 END AS DATE) AS end_date
FROM r
"""

RECORD_PAYMENTS_SQL = f"""
WITH r AS (SELECT * FROM requests WHERE channel = 'registrar-pago'),
j AS (
  SELECT r.seq, r.member_id, r.user_id, r.requested_at, r.payment AS pay, p.plan_id, p.duration_days, p.price,
    CASE WHEN r.payment.plan IS NULL OR r.payment.plan = '' OR r.payment.method IS NULL OR r.payment.method = ''
           THEN 'missing_field'
         WHEN p.plan_id IS NULL THEN 'invalid_plan'
         WHEN r.member_id IS NULL OR r.member_id NOT IN (SELECT member_id FROM members) THEN 'member_not_found'
    END AS reason
  FROM r LEFT JOIN plans p ON {_FOLD.format(x='p.plan')} = {_FOLD.format(x='r.payment.plan')}
)
SELECT seq, member_id, reason,
  CASE WHEN reason IS NULL THEN plan_id END AS plan_id,
  CASE WHEN reason IS NULL THEN price END AS amount,
  CASE WHEN reason IS NULL THEN coalesce(pay.start_date, CAST(requested_at AS DATE)) END AS start_date,
  CASE WHEN reason IS NULL THEN CAST(coalesce(pay.start_date, CAST(requested_at AS DATE)) + duration_days AS DATE) END
    AS end_date,
  CASE WHEN reason IS NULL THEN requested_at END AS paid_at,
  CASE WHEN reason IS NULL THEN user_id END AS created_by
FROM j
"""

PAYMENT_ANOMALIES_SQL = """
SELECT p.payment_id, p.member_id, pl.plan, p.paid_at, p.amount, pl.price AS list_price,
       CAST(p.amount - pl.price AS DECIMAL(18,2)) AS difference
FROM payments p JOIN plans pl USING (plan_id) WHERE p.amount <> pl.price
"""

COVERAGE_GAPS_SQL = """
WITH o AS (
  SELECT member_id, payment_id, start_date,
         max(end_date) OVER (PARTITION BY member_id ORDER BY start_date, payment_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
  FROM payments
)
SELECT member_id, payment_id, covered_until, start_date, CAST(start_date - covered_until - 1 AS INTEGER) AS gap_days
FROM o WHERE covered_until IS NOT NULL AND start_date - covered_until - 1 > 0
"""
