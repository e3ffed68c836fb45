"""What memberships cover, day by day: visits nobody paid for, and revenue that is still owed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubops.functions.spread import spread
from clubops.sources.schemas import TOTAL


def unpaid_visits(checkins: DataFrame, payments: DataFrame, members: DataFrame) -> DataFrame:
    """Check-ins on days that no membership of the visitor covered, with the lapse before and the renewal after.

    Re-sent check-ins count once. Visits of unknown members, and those without a member, stay in.
    Visits and payments meet as one row per member and day, so that a member's rows are bounded by
    the calendar, however often they come or pay. Both tables are counted first, to bound each task's rows.
    """
    day = F.to_date("checked_in_at")
    came = checkins.count()
    visits = spread(checkins.select("attendance_id", "member_id", "checked_in_at"), came, "attendance_id")
    visits = visits.dropDuplicates(["attendance_id"]).withColumn("day", day)
    paid = payments.where(F.col("member_id").isNotNull())
    marks = (
        checkins.select("member_id", day.alias("day"), F.lit(True).alias("visited"))
        .unionByName(
            paid.select("member_id", F.col("start_date").alias("day"), F.col("start_date").alias("start"), F.col("end_date").alias("until")),
            allowMissingColumns=True,
        )
        .unionByName(paid.select("member_id", F.col("end_date").alias("day"), F.col("end_date").alias("end")), allowMissingColumns=True)
    )
    marked = came + 2 * payments.count()
    days = spread(marks.where(F.col("day").isNotNull()), marked, "member_id", "day").groupBy("member_id", "day")
    days = spread(days.agg(*(F.max(c).alias(c) for c in ("visited", "start", "until", "end"))), marked, "member_id")
    onward = Window.partitionBy("member_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = onward.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("member_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    judged = days.select(
        "member_id", "day", "visited", F.max("until").over(onward).alias("covered_until"),
        F.max("end").over(earlier).alias("lapsed_on"), F.min("start").over(later).alias("renewed_on"),
    )
    open_days = judged.where(F.col("visited") & (F.col("covered_until").isNull() | (F.col("covered_until") < F.col("day"))))
    named = open_days.join(members.select("member_id", "name"), "member_id", "left")
    found = named.select(F.col("member_id").alias("visitor"), F.col("day").alias("open_day"), "name", "lapsed_on", "renewed_on")
    same = F.col("member_id").eqNullSafe(F.col("visitor")) & (F.col("day") == F.col("open_day"))
    return visits.join(found, same).select(
        "attendance_id", "member_id", "name", "checked_in_at", "lapsed_on",
        F.datediff("day", "lapsed_on").alias("days_lapsed"), "renewed_on",
    )


def _earned(days: Column) -> Column:
    """Cents earned after so many of the `days` of a payment, half a cent rounded away from zero."""
    part = F.call_function("div", 2 * F.abs("cents") * days + F.col("days"), 2 * F.col("days"))
    return F.when(F.col("cents") < 0, -part).otherwise(part)


def deferred_revenue(payments: DataFrame) -> DataFrame:
    """Membership money received, earned and still owed as service, for every month without gaps.

    A payment is earned evenly over its days, and its monthly shares add up to its amount. If it ends
    before it starts, or has no end, it is earned on its first day; without a first day, when it was
    paid. Payments with equal amount and days are spread over the months only once.
    """
    paid_on = F.coalesce(F.to_date("paid_at"), "start_date")
    cents = F.coalesce(F.col("amount") * 100, F.lit(0)).cast("bigint")
    first = F.coalesce("start_date", F.to_date("paid_at"))
    spans = payments.select(first.alias("first"), F.greatest(first, "end_date").alias("last"), cents.alias("cents"))
    spans = spans.where(F.col("first").isNotNull()).groupBy("first", "last", "cents").agg(F.count("*").alias("copies"))
    months = F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH"))
    spread = spans.select("*", (F.datediff("last", "first") + 1).cast("bigint").alias("days"), F.explode(months).alias("month"))
    so_far = F.datediff(F.least("last", F.last_day("month")), "first") + 1
    before = F.greatest(F.datediff("month", "first"), F.lit(0))
    share = (_earned(so_far) - _earned(before)) * F.col("copies")
    received = payments.select(F.trunc(paid_on, "month").alias("month"), cents.alias("received"), F.lit(0).alias("earned"))
    moved = received.where(F.col("month").isNotNull()).unionByName(spread.select("month", F.lit(0).alias("received"), share.alias("earned")))
    sums = moved.groupBy("month").agg(F.sum("received").alias("received"), F.sum("earned").alias("earned"))
    span = sums.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    monthly = calendar.join(sums, "month", "left").fillna(0, ["received", "earned"])
    # One row per month is left, so one window over all of them stays small.
    until = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    monthly = monthly.withColumn("deferred", F.sum(F.col("received") - F.col("earned")).over(until))
    money = lambda c: (F.col(c).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(TOTAL).alias(c)
    return monthly.select("month", money("received"), money("earned"), money("deferred"))


UNPAID_VISITS_SQL = """
WITH v AS (SELECT DISTINCT attendance_id, member_id, checked_in_at, CAST(checked_in_at AS DATE) AS day FROM checkins),
u AS (
  SELECT v.attendance_id, v.member_id, v.checked_in_at, v.day,
         max(p.end_date) FILTER (WHERE p.end_date < v.day) AS lapsed_on,
         min(p.start_date) FILTER (WHERE p.start_date > v.day) AS renewed_on
  FROM v LEFT JOIN payments p ON p.member_id = v.member_id
  GROUP BY ALL
  HAVING count(*) FILTER (WHERE v.day BETWEEN p.start_date AND p.end_date) = 0
)
SELECT u.attendance_id, u.member_id, m.name, u.checked_in_at, u.lapsed_on,
       CAST(u.day - u.lapsed_on AS INTEGER) AS days_lapsed, u.renewed_on
FROM u LEFT JOIN members m ON m.member_id = u.member_id
"""

DEFERRED_REVENUE_SQL = """
WITH p AS (
  SELECT CAST(paid_at AS DATE) AS paid_on, CAST(amount AS DECIMAL(18, 2)) AS amount,
         start_date AS a, greatest(start_date, end_date) AS b
  FROM payments
),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(least(paid_on, a))), max(greatest(paid_on, b)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM p
),
totals AS (  -- what all payments together received and earned up to the end of each month
  SELECT month,
         coalesce(sum(amount) FILTER (WHERE paid_on <= last_day(month)), 0) AS received,
         coalesce(sum(CASE WHEN b <= last_day(month) THEN amount
                           ELSE sign(amount) * CAST(
                             (CAST(200 * abs(amount) AS BIGINT) * (last_day(month) - a + 1) + (b - a + 1)) // (2 * (b - a + 1))
                             AS DECIMAL(18, 2)) / 100
                      END) FILTER (WHERE a <= last_day(month)), 0) AS earned
  FROM months, p GROUP BY month
)
SELECT month, CAST(received - lag(received, 1, 0) OVER (ORDER BY month) AS DECIMAL(18, 2)) AS received,
       CAST(earned - lag(earned, 1, 0) OVER (ORDER BY month) AS DECIMAL(18, 2)) AS earned,
       CAST(received - earned AS DECIMAL(18, 2)) AS deferred
FROM totals
"""
