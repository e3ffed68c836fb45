"""Audit log views, door check-ins, the dashboard tiles, and session audit rows.

"Month" is a rolling 30 days for the activity list (`mes`), while sales use calendar months.
`semana` and `mes` have no upper bound. Check-in rows may be sent twice with the same
`attendance_id`; tiles count distinct ids, so a re-sent row counts once and a member who enters
twice counts twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubops.functions.dates import as_date, midnight, on_day, short_spanish_stamp
from clubops.functions.rank import top_k
from clubops.operators.jobs import JobResult, first_failure
from clubops.operators.keys import with_new_key
from clubops.operators.members import with_expiry
from clubops.sources.schemas import TOTAL

LOGIN = "Inicio de sesión"
LOGOUT = "Cierre de sesión"

# Feed icon per logged action; anything else shows the default icon.
ACTION_ICONS = {
    "Inicio de sesión": "🔐",
    "Cierre de sesión": "🚪",
    "Realizar venta": "💰",
    "Agregar producto": "📦",
    "Actualizar stock": "📊",
    "Registrar socio": "👤",
    "Registrar pago": "💳",
    "Registrar asistencia": "✅",
}
DEFAULT_ICON = "📝"

# Days back from `as_of` at whose midnight each period starts; other periods mean that day only.
PERIOD_DAYS = {"semana": 7, "mes": 30}


def period_filter(ts: str, period: str, as_of: str | dt.date):
    day = as_date(as_of)
    if period in PERIOD_DAYS:
        start = midnight(day - dt.timedelta(days=PERIOD_DAYS[period]))
        return F.col(ts) >= F.lit(start).cast("timestamp_ntz")
    return on_day(ts, day)


def recent_activity(
    activity_log: DataFrame, staff: DataFrame, period: str, as_of: str | dt.date, limit: int = 50
) -> DataFrame:
    """The newest `limit` log rows of the period, with the acting user's name."""
    kept = activity_log.where(period_filter("occurred_at", period, as_of))
    newest = top_k(kept, [F.col("occurred_at").desc(), F.col("activity_id").desc()], limit, "row_rank")
    names = staff.select("user_id", F.col("name").alias("user_name"))
    return newest.join(names, "user_id", "left").select(
        "row_rank", "activity_id", "occurred_at", "action", "description", "user_id", "user_name"
    )


def activity_feed(activity: DataFrame, staff: DataFrame, now: str | dt.datetime) -> DataFrame:
    """Actor, icon and Spanish relative age per log row, as the dashboard feed shows them."""
    now_ts = now if isinstance(now, dt.datetime) else dt.datetime.fromisoformat(now)
    names = staff.select("user_id", F.col("name").alias("_actor"))
    icons = F.create_map(*(F.lit(x) for pair in ACTION_ICONS.items() for x in pair))
    # The difference of two wall-clock times, whatever the session's time zone.
    passed = F.lit(now_ts.isoformat(sep=" ")).cast("timestamp_ntz") - F.col("occurred_at")
    minutes = passed.cast("interval minute").cast("bigint")
    hours = F.floor(minutes / F.lit(60))
    days = F.floor(minutes / F.lit(1440))
    age = (
        F.when(minutes < 1, F.lit("Justo ahora"))
        .when(minutes < 60, F.format_string("Hace %d min", minutes))
        .when(hours < 24, F.format_string("Hace %d hora%s", hours, F.when(hours > 1, F.lit("s")).otherwise(F.lit(""))))
        .when(days == 1, F.lit("Ayer"))
        .when(days < 7, F.format_string("Hace %d días", days))
        .otherwise(short_spanish_stamp("occurred_at"))
    )
    return activity.join(names, "user_id", "left").select(
        "activity_id",
        F.coalesce(F.col("_actor"), F.lit("Sistema")).alias("actor"),
        F.coalesce(F.try_element_at(icons, F.col("action")), F.lit(DEFAULT_ICON)).alias("icon"),
        age.alias("age"),
    )


def attendance_today(checkins: DataFrame, as_of: str | dt.date) -> DataFrame:
    """One row: distinct check-in ids on `as_of`."""
    return checkins.where(on_day("checked_in_at", as_of)).agg(
        F.count_distinct("attendance_id").cast("bigint").alias("checkins")
    )


def daily_attendance(checkins: DataFrame) -> DataFrame:
    """Distinct check-in ids per calendar day of `checked_in_at`."""
    return checkins.groupBy(F.to_date("checked_in_at").alias("visit_day")).agg(
        F.count_distinct("attendance_id").cast("bigint").alias("checkins")
    )


def dashboard(
    tickets: DataFrame,
    members: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    checkins: DataFrame,
    as_of: str | dt.date,
) -> DataFrame:
    """One row of tiles: today's sales, active members (> 1 day left), products in stock, check-ins."""
    sales = tickets.where(on_day("sold_at", as_of)).agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast(TOTAL).alias("sales_today")
    )
    active = with_expiry(members, payments, as_of).agg(F.count_if(F.col("days_left") > 1).alias("active_members"))
    in_stock = products.agg(F.count_if(F.col("stock") > 0).alias("in_stock"))
    visits = attendance_today(checkins, as_of).select(F.col("checkins").alias("checkins_today"))
    return sales.crossJoin(active).crossJoin(in_stock).crossJoin(visits)


def busiest_hours(checkins: DataFrame) -> DataFrame:
    """Distinct check-ins per weekday (1 = Monday) and hour of the day, for staffing the desk."""
    return checkins.groupBy(
        (F.weekday(F.to_date("checked_in_at")) + 1).alias("weekday"), F.hour("checked_in_at").alias("hour")
    ).agg(F.count_distinct("attendance_id").cast("bigint").alias("checkins"))


def top_visitors(
    checkins: DataFrame, members: DataFrame, as_of: str | dt.date, days: int = 30, k: int = 10
) -> DataFrame:
    """The k members with most distinct check-ins in the `days` days up to `as_of`, ties by id.

    Only members still in `members` are ranked (the walk-in account included). Visits are
    counted per (member, check-in id) first, so a very frequent member spreads over many tasks.
    """
    last = as_date(as_of)
    start = midnight(last - dt.timedelta(days=days - 1))
    end = midnight(last + dt.timedelta(days=1))
    recent = checkins.where(
        (F.col("checked_in_at") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("checked_in_at") < F.lit(end).cast("timestamp_ntz"))
    )
    visits = (
        recent.select("member_id", "attendance_id")
        .distinct()
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("visits"))
        .join(members.select("member_id", "name"), "member_id")
    )
    ranked = top_k(visits, [F.col("visits").desc(), F.col("member_id")], k, "row_rank", "int")
    return ranked.select("row_rank", "member_id", "name", "visits")


def log_sessions(activity_log: DataFrame, staff: DataFrame, requests: DataFrame) -> JobResult:
    """Audit rows for `login-success` and `logout` requests of known desk users.

    Rejects `user_not_found` for a NULL or unknown user. Passwords are not part of this job.
    """
    asked = requests.where(F.col("channel").isin("login-success", "logout"))
    names = staff.select("user_id", F.col("name").alias("_name"))
    judged = asked.join(names, "user_id", "left").withColumn(
        "reason", first_failure((F.col("user_id").isNull() | F.col("_name").isNull(), "user_not_found"))
    )
    ok = F.col("reason").isNull()
    login = F.col("channel") == F.lit("login-success")
    outcome = judged.select(
        "seq",
        "user_id",
        "reason",
        F.when(ok, F.when(login, F.lit(LOGIN)).otherwise(F.lit(LOGOUT))).alias("action"),
        F.when(
            ok,
            F.when(login, F.concat(F.lit("Usuario "), F.col("_name"), F.lit(" inició sesión"))).otherwise(
                F.lit("Usuario cerró sesión")
            ),
        ).alias("description"),
        F.when(ok, F.col("requested_at")).alias("occurred_at"),
    )
    audit = with_new_key(outcome.where(ok), activity_log, "activity_id", "activity_id").select(*activity_log.columns)
    return JobResult(
        outcome=outcome,
        tables={"activity_log": activity_log.unionByName(audit)},
        appended={"activity_log": audit},
    )


RECENT_ACTIVITY_SQL = """
SELECT row_number() OVER (ORDER BY a.occurred_at DESC, a.activity_id DESC) AS row_rank, a.activity_id, a.occurred_at,
       a.action, a.description, a.user_id, s.name AS user_name
FROM (SELECT * FROM activity_log WHERE occurred_at >= TIMESTAMP '2024-01-23 00:00:00'
      ORDER BY occurred_at DESC, activity_id DESC LIMIT 50) a
LEFT JOIN staff s USING (user_id)
"""

ACTIVITY_FEED_SQL = """
WITH e AS (
  SELECT a.activity_id, a.action, a.occurred_at, s.name AS actor_name,
         epoch_us(TIMESTAMP '2024-01-30 23:58:00') - epoch_us(a.occurred_at) AS us
  FROM activity_log a LEFT JOIN staff s USING (user_id)
), f AS (SELECT *, floor(us / 60000000) AS m, floor(us / 3600000000) AS h, floor(us / 86400000000) AS d FROM e)
SELECT activity_id, coalesce(actor_name, 'Sistema') AS actor,
  CASE action WHEN 'Inicio de sesión' THEN '🔐' WHEN 'Cierre de sesión' THEN '🚪' WHEN 'Realizar venta' THEN '💰'
    WHEN 'Agregar producto' THEN '📦' WHEN 'Actualizar stock' THEN '📊' WHEN 'Registrar socio' THEN '👤'
    WHEN 'Registrar pago' THEN '💳' WHEN 'Registrar asistencia' THEN '✅' ELSE '📝' END AS icon,
  CASE WHEN m < 1 THEN 'Justo ahora'
       WHEN m < 60 THEN 'Hace ' || CAST(CAST(m AS BIGINT) AS VARCHAR) || ' min'
       WHEN h < 24 THEN 'Hace ' || CAST(CAST(h AS BIGINT) AS VARCHAR) || ' hora' || CASE WHEN h > 1 THEN 's' ELSE '' END
       WHEN d = 1 THEN 'Ayer'
       WHEN d < 7 THEN 'Hace ' || CAST(CAST(d AS BIGINT) AS VARCHAR) || ' días'
       ELSE strftime(occurred_at, '%d') || ' ' ||
            ['ene','feb','mar','abr','may','jun','jul','ago','sept','oct','nov','dic'][month(occurred_at)] || ', ' ||
            strftime(occurred_at, '%H:%M')
  END AS age
FROM f
"""

ATTENDANCE_TODAY_SQL = """
SELECT CAST(count(DISTINCT attendance_id) AS BIGINT) AS checkins FROM checkins
WHERE CAST(checked_in_at AS DATE) = DATE '2024-01-30'
"""

DAILY_ATTENDANCE_SQL = """
SELECT CAST(checked_in_at AS DATE) AS visit_day, CAST(count(DISTINCT attendance_id) AS BIGINT) AS checkins
FROM checkins GROUP BY 1
"""

DASHBOARD_SQL = """
WITH e AS (SELECT member_id, max(end_date) AS expires_on FROM payments GROUP BY member_id)
SELECT
  (SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(18,2)) FROM tickets WHERE CAST(sold_at AS DATE) = DATE '2024-01-30')
    AS sales_today,
  (SELECT CAST(count(*) AS BIGINT) FROM members m JOIN e USING (member_id) WHERE e.expires_on - DATE '2024-01-30' > 1)
    AS active_members,
  (SELECT CAST(count(*) AS BIGINT) FROM products WHERE stock > 0) AS in_stock,
  (SELECT CAST(count(DISTINCT attendance_id) AS BIGINT) FROM checkins WHERE CAST(checked_in_at AS DATE) = DATE '2024-01-30')
    AS checkins_today
"""

LOG_SESSIONS_SQL = """
WITH r AS (SELECT * FROM requests WHERE channel IN ('login-success', 'logout')),
j AS (SELECT r.seq, r.user_id, r.channel, r.requested_at, s.name,
        CASE WHEN r.user_id IS NULL OR s.user_id IS NULL THEN 'user_not_found' END AS reason
      FROM r LEFT JOIN staff s USING (user_id))
SELECT seq, user_id, reason,
  CASE WHEN reason IS NULL THEN CASE WHEN channel = 'login-success' THEN 'Inicio de sesión' ELSE 'Cierre de sesión' END END
    AS action,
  CASE WHEN reason IS NULL THEN CASE WHEN channel = 'login-success' THEN 'Usuario ' || name || ' inició sesión'
                                     ELSE 'Usuario cerró sesión' END END AS description,
  CASE WHEN reason IS NULL THEN requested_at END AS occurred_at
FROM j
"""

LIVE_DASHBOARD_SQL = """
WITH s AS (SELECT CAST(sold_at AS DATE) AS report_day, sum(total) AS revenue FROM tickets GROUP BY 1),
c AS (SELECT CAST(checked_in_at AS DATE) AS report_day, count(DISTINCT attendance_id) AS checkins FROM checkins GROUP BY 1)
SELECT report_day, CAST(coalesce(s.revenue, 0) AS DECIMAL(18,2)) AS revenue, CAST(coalesce(c.checkins, 0) AS BIGINT) AS checkins
FROM s FULL OUTER JOIN c USING (report_day)
"""

DISTINCT_CHECKINS_SQL = """
SELECT DISTINCT attendance_id, member_id, checked_in_at FROM checkins
"""

BUSIEST_HOURS_SQL = """
SELECT CAST(isodow(checked_in_at) AS INTEGER) AS weekday, CAST(hour(checked_in_at) AS INTEGER) AS hour,
       CAST(count(DISTINCT attendance_id) AS BIGINT) AS checkins
FROM checkins GROUP BY 1, 2
"""

TOP_VISITORS_SQL = """
WITH v AS (SELECT c.member_id, count(DISTINCT c.attendance_id) AS visits FROM checkins c
           WHERE c.checked_in_at >= TIMESTAMP '2024-01-01 00:00:00' AND c.checked_in_at < TIMESTAMP '2024-01-31 00:00:00'
           GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY v.visits DESC, v.member_id) AS INTEGER) AS row_rank, v.member_id, m.name,
       CAST(v.visits AS BIGINT) AS visits
FROM v JOIN members m USING (member_id)
ORDER BY v.visits DESC, v.member_id LIMIT 10
"""
