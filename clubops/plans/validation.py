"""Find stored rows that break the data model, and split tables into clean and quarantined rows.

Every check is a join or a grouped count, so the work is spread over the cluster and each
problem row is named by its table's first column (`sale_id` for sale lines).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubops.functions.spread import spread
from clubops.functions.text import fold, trim_blanks
from clubops.operators.sales import line_totals
from clubops.sources.sinks import write_tables
from clubops.sources.schemas import TOTAL

ROW_ID = {
    "staff": "user_id",
    "plans": "plan_id",
    "members": "member_id",
    "payments": "payment_id",
    "products": "product_id",
    "tickets": "sale_id",
    "ticket_lines": "sale_id",
    "checkins": "attendance_id",
    "activity_log": "activity_id",
}
#: Tasks over which the rows of one key are spread where unknown keys are looked up.
SHARES = 16


def _flag(rows: DataFrame, table: str, problem: str) -> DataFrame:
    return rows.select(
        F.lit(table).alias("table_name"), F.col(ROW_ID[table]).cast("bigint").alias("row_id"), F.lit(problem).alias("problem")
    )


def _unknown(tables: dict[str, DataFrame], table: str, key: str, known: str) -> DataFrame:
    """Rows of a table whose `key` is NULL or not in the table `known`.

    The distinct keys are looked up first, so that only unknown ones meet the rows. There the rows of
    a key are spread, as one member or product can hold a large share of them.
    """
    rows = tables[table].select(ROW_ID[table], key)
    unknown = rows.select(key).distinct().join(tables[known].select(key), key, "left_anti")
    unknown = unknown.select(F.col(key).alias("unknown"), F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("part"))
    shared = rows.withColumn("share", F.pmod(F.xxhash64(ROW_ID[table]), F.lit(SHARES)).cast("int"))
    return shared.join(unknown, F.col(key).eqNullSafe(F.col("unknown")) & (F.col("share") == F.col("part")), "left_semi")


def find_problems(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct (table_name, row_id, problem).

    Check-ins and sale lines are counted first, to bound the rows that a task groups.
    """
    t = tables
    checkins = spread(t["checkins"].select("attendance_id"), t["checkins"].count(), "attendance_id")
    lines = spread(t["ticket_lines"], t["ticket_lines"].count(), "sale_id")
    checks = [
        _flag(_unknown(t, "payments", "member_id", "members"), "payments", "unknown_member"),
        _flag(t["payments"].join(t["plans"].select("plan_id"), "plan_id", "left_anti"), "payments", "unknown_plan"),
        _flag(t["ticket_lines"].join(t["tickets"].select("sale_id"), "sale_id", "left_anti"), "ticket_lines", "unknown_sale"),
        _flag(_unknown(t, "ticket_lines", "product_id", "products"), "ticket_lines", "unknown_product"),
        _flag(_unknown(t, "checkins", "member_id", "members"), "checkins", "unknown_member"),
        _flag(
            checkins.groupBy("attendance_id").count().where(F.col("count") > 1),
            "checkins",
            "repeated_row",
        ),
        _flag(
            t["tickets"]
            .join(line_totals(lines), "sale_id", "left")
            .where(F.col("total") != F.coalesce(F.col("line_total"), F.lit(0).cast(TOTAL))),
            "tickets",
            "total_mismatch",
        ),
        _flag(t["products"].where(F.col("stock") < 0), "products", "negative_stock"),
        _flag(_shared_names(t["products"]), "products", "duplicate_name"),
        _flag(
            t["activity_log"]
            .where(F.col("user_id").isNotNull())
            .join(t["staff"].select("user_id"), "user_id", "left_anti"),
            "activity_log",
            "unknown_user",
        ),
    ]
    return reduce(DataFrame.unionByName, checks).distinct()


def _shared_names(products: DataFrame) -> DataFrame:
    keyed = products.withColumn("_name_key", fold(trim_blanks("name")))
    shared = keyed.groupBy("_name_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return keyed.join(shared, "_name_key", "left_semi")


def split_tables(tables: dict[str, DataFrame], problems: DataFrame) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """(clean, quarantined) versions of each table, by whether its row id was flagged for it."""
    clean, flagged = {}, {}
    for name, df in tables.items():
        ids = problems.where(F.col("table_name") == name).select(F.col("row_id").alias(ROW_ID[name])).distinct()
        clean[name] = df.join(ids, ROW_ID[name], "left_anti")
        flagged[name] = df.join(ids, ROW_ID[name], "left_semi")
    return clean, flagged


def quarantine(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write clean tables under `target/clean` and flagged rows under `target/quarantine`.

    Problems are materialised once (a written table), so both outputs see the same flags.
    Returns the problem list read back from `target/problems`.
    """
    spark = next(iter(tables.values())).sparkSession
    base = target.rstrip("/")
    write_tables({"problems": find_problems(tables)}, f"{base}/problems")
    problems = spark.read.parquet(f"{base}/problems/problems")
    clean, flagged = split_tables(tables, problems)
    write_tables(clean, f"{base}/clean")
    write_tables(flagged, f"{base}/quarantine")
    return problems


_FOLDED_TRIMMED = (
    "translate(lower(regexp_replace(name, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')), "
    "'áéíóúüñ', 'aeiouun')"
)

VALIDATE_TABLES_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'payments' AS table_name, payment_id AS row_id, 'unknown_member' AS problem FROM payments
    WHERE member_id NOT IN (SELECT member_id FROM members)
  UNION ALL SELECT 'payments', payment_id, 'unknown_plan' FROM payments WHERE plan_id NOT IN (SELECT plan_id FROM plans)
  UNION ALL SELECT 'ticket_lines', sale_id, 'unknown_sale' FROM ticket_lines WHERE sale_id NOT IN (SELECT sale_id FROM tickets)
  UNION ALL SELECT 'ticket_lines', sale_id, 'unknown_product' FROM ticket_lines
    WHERE product_id NOT IN (SELECT product_id FROM products)
  UNION ALL SELECT 'checkins', attendance_id, 'unknown_member' FROM checkins WHERE member_id NOT IN (SELECT member_id FROM members)
  UNION ALL SELECT 'checkins', attendance_id, 'repeated_row' FROM checkins GROUP BY attendance_id HAVING count(*) > 1
  UNION ALL SELECT 'tickets', t.sale_id, 'total_mismatch' FROM tickets t
    LEFT JOIN (SELECT sale_id, sum(quantity * unit_price) AS s FROM ticket_lines GROUP BY sale_id) l USING (sale_id)
    WHERE t.total <> coalesce(l.s, 0)
  UNION ALL SELECT 'products', product_id, 'negative_stock' FROM products WHERE stock < 0
  UNION ALL SELECT 'products', product_id, 'duplicate_name' FROM products
    WHERE {_FOLDED_TRIMMED} IN (SELECT {_FOLDED_TRIMMED} FROM products GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'activity_log', activity_id, 'unknown_user' FROM activity_log
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM staff)
)
"""
