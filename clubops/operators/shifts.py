"""Figures that follow the audit log through time: takings per desk session, and stock movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubops.functions.scan import running
from clubops.operators.activity import LOGIN, LOGOUT
from clubops.operators.inventory import DECREASE, INCREASE
from clubops.sources.schemas import TOTAL

#: What a logged stock change says; a name can contain quotes, and notes can follow.
STOCK_TEXT = r'(?s)^Stock de "(.*?)" cambió de (-?\d+) a (-?\d+) \([+-]?\d+\)'

_SUMS = ("sales", "revenue", "payments", "membership_revenue")


def _at_or_before(rows: DataFrame, key: str, out: str, before: bool = False) -> DataFrame:
    """Carry each key's last `event` forward to the rows after it (with `before`, not to its own row).

    Rows have `at`, `kind` (events first) and `id`. Each day is scanned on its own, and only its last
    event goes on to the next, so a key with many rows is spread over its days.
    """
    order = [F.col("at"), F.col("kind"), F.col("id")]
    return running(rows, key, order, maxs={out: "event"}, bucket=F.to_date("at"), before=(out,) if before else ())


def shift_takings(activity_log: DataFrame, tickets: DataFrame, payments: DataFrame) -> DataFrame:
    """Counter sales and membership payments that each desk user took between logging in and out.

    A session runs from a login (included) to the user's next login or logout (excluded); without one
    it stays open. Everything that falls in no session, or has no user, is summed up as session 0, so
    each ticket and payment counts exactly once. Sessions without takings show zeros.
    """
    marks = activity_log.where(F.col("action").isin(LOGIN, LOGOUT) & F.col("user_id").isNotNull()).select(
        "user_id", F.col("occurred_at").alias("at"), F.lit(0).alias("kind"), F.col("activity_id").alias("id"),
        F.struct("occurred_at", "activity_id", (F.col("action") == LOGIN).alias("opens")).alias("event"),
    )
    closed = _at_or_before(marks, "user_id", "last", before=True).where("last.opens")
    ends = closed.select(F.col("last.activity_id").alias("session_id"), F.col("at").alias("ended_at"))
    sessions = marks.where("event.opens").select(F.col("id").alias("session_id"), "user_id", F.col("at").alias("started_at"))

    none = F.lit(None)
    taken = tickets.select(
        "user_id", F.col("sold_at").alias("at"), F.lit(1).alias("kind"), F.col("sale_id").alias("id"), none.alias("event"),
        F.lit(1).alias("sales"), F.col("total").alias("revenue"), F.lit(0).alias("payments"), none.alias("membership_revenue"),
    ).unionByName(
        payments.select(
            F.col("created_by").alias("user_id"), F.col("paid_at").alias("at"), F.lit(2).alias("kind"),
            F.col("payment_id").alias("id"), none.alias("event"),
            F.lit(0).alias("sales"), none.alias("revenue"), F.lit(1).alias("payments"), F.col("amount").alias("membership_revenue"),
        )
    )
    someone = F.col("user_id").isNotNull()
    carried = _at_or_before(marks.unionByName(taken.where(someone), allowMissingColumns=True), "user_id", "last").where("kind > 0")
    session = F.when(F.col("last.opens"), F.col("last.activity_id")).otherwise(F.lit(0)).cast("bigint")
    found = carried.select(session.alias("session_id"), *_SUMS).unionByName(
        taken.where(~someone).select(F.lit(0).cast("bigint").alias("session_id"), *_SUMS)
    )
    sums = found.groupBy("session_id").agg(*(F.sum(c).alias(c) for c in _SUMS))
    outside = activity_log.sparkSession.range(1).select(F.col("id").alias("session_id"))
    every = sessions.join(ends, "session_id", "left").unionByName(outside, allowMissingColumns=True)
    value = lambda c, t: F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)
    return every.join(sums, "session_id", "left").select(
        "session_id", "user_id", "started_at", "ended_at", value("sales", "bigint"), value("revenue", TOTAL),
        value("payments", "bigint"), value("membership_revenue", TOTAL),
    )


def _stock_rows(activity_log: DataFrame) -> DataFrame:
    """Logged stock changes with the figures in their text; a number that is no int counts as unread."""
    part = lambda i: F.regexp_extract("description", STOCK_TEXT, i)
    number = lambda i: part(i).try_cast("int")
    changes = activity_log.where(F.col("action").isin(INCREASE, DECREASE))
    return changes.withColumns({"product_name": part(1), "old_stock": number(2), "new_stock": number(3)})


def unreadable_stock_rows(activity_log: DataFrame) -> DataFrame:
    """Stock rows of the log whose text does not give the figures, as they are stored."""
    unread = F.col("old_stock").isNull() | F.col("new_stock").isNull()
    return _stock_rows(activity_log).where(unread).select(activity_log.columns)


def stock_trail(activity_log: DataFrame) -> DataFrame:
    """Every logged stock change in figures, with what moved unlogged since the name's previous one.

    Names are compared exactly as written. `unlogged` is what sales, cancellations and edits moved in
    between, NULL for a name's first row. Rows that cannot be read are left to `unreadable_stock_rows`.
    """
    read = _stock_rows(activity_log).where("old_stock IS NOT NULL AND new_stock IS NOT NULL")
    rows = read.withColumns(
        {
            "at": F.col("occurred_at"), "kind": F.lit(0), "id": F.col("activity_id"),
            "event": F.struct("occurred_at", "activity_id", "new_stock"),
        }
    )
    difference = lambda a, b: (a.cast("bigint") - b.cast("bigint")).try_cast("int")
    old, new = F.col("old_stock"), F.col("new_stock")
    return _at_or_before(rows, "product_name", "last", before=True).select(
        "activity_id", "user_id", "occurred_at", "product_name", "old_stock", "new_stock",
        difference(new, old).alias("delta"), difference(old, F.col("last.new_stock")).alias("unlogged"),
    )


SHIFT_TAKINGS_SQL = """
WITH marks AS (
  SELECT activity_id, user_id, action, occurred_at,
         lead(occurred_at) OVER (PARTITION BY user_id ORDER BY occurred_at, activity_id) AS ended_at
  FROM activity_log WHERE user_id IS NOT NULL AND action IN ('Inicio de sesión', 'Cierre de sesión')
), sessions AS (SELECT * FROM marks WHERE action = 'Inicio de sesión'),
taken AS (
  SELECT user_id, sold_at AS at, 1 AS s, total AS r, 0 AS p, 0.00 AS m FROM tickets
  UNION ALL SELECT created_by, paid_at, 0, 0.00, 1, amount FROM payments
), placed AS (
  SELECT coalesce(x.activity_id, 0) AS session_id, t.s, t.r, t.p, t.m FROM taken t
  LEFT JOIN sessions x ON x.user_id = t.user_id AND t.at >= x.occurred_at AND (x.ended_at IS NULL OR t.at < x.ended_at)
), every_session AS (
  SELECT activity_id AS session_id, user_id, occurred_at AS started_at, ended_at FROM sessions
  UNION ALL SELECT 0, NULL, NULL, NULL
)
SELECT e.session_id, e.user_id, e.started_at, e.ended_at, CAST(coalesce(sum(s), 0) AS BIGINT) AS sales,
       CAST(coalesce(sum(r), 0) AS DECIMAL(18,2)) AS revenue, CAST(coalesce(sum(p), 0) AS BIGINT) AS payments,
       CAST(coalesce(sum(m), 0) AS DECIMAL(18,2)) AS membership_revenue
FROM every_session e LEFT JOIN placed USING (session_id) GROUP BY ALL
"""

STOCK_TRAIL_SQL = r"""
WITH parts AS (
  SELECT activity_id, user_id, occurred_at,
         regexp_extract(description, '^Stock de "(.*?)" cambió de (-?\d+) a (-?\d+) \([+-]?\d+\)', ['name', 'old', 'new'], 's') AS x
  FROM activity_log WHERE action IN ('Aumentar stock', 'Reducir stock')
), figures AS (
  SELECT activity_id, user_id, occurred_at, x.name AS product_name, TRY_CAST(x.old AS INTEGER) AS old_stock,
         TRY_CAST(x.new AS INTEGER) AS new_stock FROM parts
)
SELECT *, new_stock - old_stock AS delta,
       old_stock - lag(new_stock) OVER (PARTITION BY product_name ORDER BY occurred_at, activity_id) AS unlogged
FROM figures WHERE old_stock IS NOT NULL AND new_stock IS NOT NULL
"""
