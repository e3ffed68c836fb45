"""Counter sales: tiles, history, details, best sellers, reconciliation and cancellations.

Money sums are DECIMAL(18,2). Day and month filters are half-open timestamp ranges, which Parquet
scans prune; month means the calendar month and year. Line aggregates are computed per sale or
per product before joining, so the join sees one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubops.functions.dates import as_date, in_month, on_day
from clubops.functions.rank import top_k
from clubops.operators.jobs import JobResult, channel, first_failure, known_keys
from clubops.operators.keys import with_new_key
from clubops.session import cut_lineage
from clubops.sources.schemas import TOTAL

CANCEL = "Cancelar venta"


def _line_value():
    return F.col("quantity") * F.col("unit_price")


def daily_sales(tickets: DataFrame) -> DataFrame:
    """Tickets and revenue per calendar day of `sold_at`."""
    return tickets.groupBy(F.to_date("sold_at").alias("sale_day")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("total").cast(TOTAL).alias("revenue")
    )


def monthly_sales(tickets: DataFrame) -> DataFrame:
    """Tickets and revenue per calendar month (first day of the month) of `sold_at`."""
    return tickets.groupBy(F.trunc(F.to_date("sold_at"), "month").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("total").cast(TOTAL).alias("revenue")
    )


def _units_by_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    return (
        lines.groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
        .join(products.select("product_id"), "product_id", "left_semi")
    )


def monthly_top_products(
    tickets: DataFrame, ticket_lines: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """The k products with most units per calendar month, ties by product id.

    Units are summed per (month, product) first, so each month's ranking window holds at most one
    row per catalogue product.
    """
    months = tickets.select("sale_id", F.trunc(F.to_date("sold_at"), "month").alias("sale_month"))
    units = (
        ticket_lines.join(months, "sale_id")
        .groupBy("sale_month", "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
        .join(products.select("product_id"), "product_id", "left_semi")
    )
    by_month = Window.partitionBy("sale_month").orderBy(F.col("units").desc(), F.col("product_id"))
    return (
        units.withColumn("row_rank", F.row_number().over(by_month).cast("int"))
        .where(F.col("row_rank") <= k)
        .select("sale_month", "row_rank", "product_id", "units")
    )


def line_totals(ticket_lines: DataFrame) -> DataFrame:
    """Sum of quantity x unit price per sale, repeated rows included."""
    return ticket_lines.groupBy("sale_id").agg(F.sum(_line_value()).cast(TOTAL).alias("line_total"))


def reconcile_sale_totals(tickets: DataFrame, ticket_lines: DataFrame) -> DataFrame:
    """Tickets whose stored total differs from the sum of their lines (0 when they have none)."""
    joined = tickets.join(line_totals(ticket_lines), "sale_id", "left").withColumn(
        "line_total", F.coalesce(F.col("line_total"), F.lit(0).cast(TOTAL))
    )
    return joined.where(F.col("total") != F.col("line_total")).select(
        "sale_id",
        "total",
        "line_total",
        (F.col("total") - F.col("line_total")).cast(TOTAL).alias("difference"),
    )


def approx_top_products(ticket_lines: DataFrame, k: int = 10) -> DataFrame:
    """All-time best sellers by units over the whole line history.

    Units are summed exactly with map-side partial aggregation, so the shuffle carries at most one
    row per product per task whatever the size of the line table; exact sums satisfy any error
    bound. Only the k largest are kept.
    """
    units = ticket_lines.groupBy("product_id").agg(F.sum("quantity").cast("double").alias("units_estimate"))
    ranked = top_k(units, [F.col("units_estimate").desc(), F.col("product_id")], k, "row_rank", "int")
    return ranked.select("row_rank", "product_id", "units_estimate")


def sales_history(
    tickets: DataFrame,
    staff: DataFrame,
    first: str | dt.date | None = None,
    last: str | dt.date | None = None,
    limit: int = 100,
) -> DataFrame:
    """The newest `limit` tickets with the seller's name; the day range applies only with both bounds.

    The top-k runs before the name join, so only `limit` rows meet the staff table.
    """
    kept = tickets
    if first is not None and last is not None:
        start = dt.datetime.combine(as_date(first), dt.time())
        end = dt.datetime.combine(as_date(last) + dt.timedelta(days=1), dt.time())
        kept = kept.where(
            (F.col("sold_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("sold_at") < F.lit(end).cast("timestamp_ntz"))
        )
    newest = top_k(kept, [F.col("sold_at").desc(), F.col("sale_id").desc()], limit, "row_rank")
    sellers = staff.select("user_id", F.col("name").alias("seller"))
    return newest.join(sellers, "user_id", "left").select("row_rank", "sale_id", "sold_at", "total", "user_id", "seller")


def sale_details(
    tickets: DataFrame,
    ticket_lines: DataFrame,
    products: DataFrame,
    staff: DataFrame,
    sale_ids: DataFrame | None = None,
) -> DataFrame:
    """Each sale line with the ticket header, seller, current product name and line subtotal.

    Lines of vanished products drop out; a ticket left with no line still shows once. `sale_ids`
    (a DataFrame with a `sale_id` column) limits the details to those sales; unknown ids give no row.
    """
    if sale_ids is not None:
        wanted = sale_ids.select("sale_id").distinct()
        tickets = tickets.join(wanted, "sale_id", "left_semi")
        ticket_lines = ticket_lines.join(wanted, "sale_id", "left_semi")
    lines = ticket_lines.join(products.select("product_id", F.col("name").alias("product_name")), "product_id").select(
        "sale_id",
        "product_id",
        "product_name",
        "quantity",
        "unit_price",
        _line_value().cast(TOTAL).alias("subtotal"),
    )
    sellers = staff.select("user_id", F.col("name").alias("seller"))
    headers = tickets.join(sellers, "user_id", "left").select("sale_id", "sold_at", "total", "seller")
    return headers.join(lines, "sale_id", "left").select(
        "sale_id", "sold_at", "total", "seller", "product_id", "product_name", "quantity", "unit_price", "subtotal"
    )


def sales_today(tickets: DataFrame, as_of: str | dt.date) -> DataFrame:
    """One row: sum of totals sold on `as_of`, 0 when none."""
    return tickets.where(on_day("sold_at", as_of)).agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast(TOTAL).alias("total")
    )


def sales_this_month(tickets: DataFrame, as_of: str | dt.date) -> DataFrame:
    """One row: sum of totals in the calendar month of `as_of` (later days included), 0 when none."""
    return tickets.where(in_month("sold_at", as_of)).agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast(TOTAL).alias("total")
    )


def top_products(
    tickets: DataFrame, ticket_lines: DataFrame, products: DataFrame, as_of: str | dt.date, k: int = 5
) -> DataFrame:
    """The k best sellers by units in the month of `as_of`, with current names; ties by id."""
    month_sales = tickets.where(in_month("sold_at", as_of)).select("sale_id")
    lines = ticket_lines.join(month_sales, "sale_id", "left_semi")
    units = _units_by_product(lines, products)
    ranked = top_k(units, [F.col("units").desc(), F.col("product_id")], k, "row_rank", "int")
    names = products.select("product_id", "name")
    return ranked.join(names, "product_id").select("row_rank", "product_id", "name", "units")


def sales_stats(
    tickets: DataFrame, ticket_lines: DataFrame, products: DataFrame, as_of: str | dt.date, k: int = 5
) -> DataFrame:
    """One row: today's revenue, the month's revenue and the month's k best sellers, in order."""
    tiles = tickets.where(in_month("sold_at", as_of)).agg(
        F.coalesce(F.sum(F.when(on_day("sold_at", as_of), F.col("total"))), F.lit(0)).cast(TOTAL).alias("today_total"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(TOTAL).alias("month_total"),
    )
    best = top_products(tickets, ticket_lines, products, as_of, k).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("row_rank", "product_id", "name", "units"))),
            lambda x: F.struct(
                x["product_id"].alias("product_id"), x["name"].alias("name"), x["units"].alias("units")
            ),
        ).alias("top_products")
    )
    return tiles.crossJoin(best).select("today_total", "month_total", "top_products")


def seller_sales(tickets: DataFrame, staff: DataFrame) -> DataFrame:
    """Tickets and revenue per seller and calendar month; tickets without a known seller have NULL names."""
    per_seller = tickets.groupBy(F.trunc(F.to_date("sold_at"), "month").alias("sale_month"), "user_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("total").cast(TOTAL).alias("revenue")
    )
    names = staff.select("user_id", F.col("name").alias("seller"))
    return per_seller.join(names, "user_id", "left").select("sale_month", "user_id", "seller", "sales", "revenue")


def restock_report(
    tickets: DataFrame, ticket_lines: DataFrame, products: DataFrame, as_of: str | dt.date, days: int = 30
) -> DataFrame:
    """Per product: stock, units sold in the `days` days up to `as_of`, daily rate and days of cover.

    `days_of_cover` is stock divided by the daily rate, NULL when nothing sold; products that
    sold nothing in the window show 0 units. Lines are summed per product before the join.
    """
    last = as_date(as_of)
    start = dt.datetime.combine(last - dt.timedelta(days=days - 1), dt.time())
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    window_sales = tickets.where(
        (F.col("sold_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("sold_at") < F.lit(end).cast("timestamp_ntz"))
    ).select("sale_id")
    units = (
        ticket_lines.join(window_sales, "sale_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units_sold"))
    )
    rate = F.col("units_sold") / F.lit(float(days))
    return products.join(units, "product_id", "left").select(
        "product_id",
        "name",
        "stock",
        F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.round(F.coalesce(rate, F.lit(0.0)), 4).alias("daily_rate"),
        F.when(F.col("units_sold") > 0, F.round(F.col("stock") / rate, 2)).alias("days_of_cover"),
    )


def daily_revenue(tickets: DataFrame, payments: DataFrame) -> DataFrame:
    """Per calendar day: counter revenue, membership revenue and their sum (0 where a side has none).

    Each side is aggregated per day on its own and the two small day tables are joined.
    """
    counter = tickets.groupBy(F.to_date("sold_at").alias("day")).agg(F.sum("total").alias("_counter"))
    memberships = payments.groupBy(F.to_date("paid_at").alias("day")).agg(F.sum("amount").alias("_memberships"))
    both = counter.join(memberships, "day", "full")
    counter_total = F.coalesce(F.col("_counter"), F.lit(0)).cast(TOTAL)
    membership_total = F.coalesce(F.col("_memberships"), F.lit(0)).cast(TOTAL)
    return both.select(
        "day",
        counter_total.alias("counter_revenue"),
        membership_total.alias("membership_revenue"),
        (counter_total + membership_total).cast(TOTAL).alias("total_revenue"),
    )


def bought_together(ticket_lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """For every product, the `k` others that are most often on the same ticket, ties by id.

    A ticket counts once for a pair, whatever its quantities and repeated lines. `share` is the part of
    the product's own tickets. Lines of products that no longer exist count for nothing. Each pair is
    counted once and read from both sides, and only the best `k` per task are moved to rank them.
    """
    known = products.select("product_id")
    lines = ticket_lines.select("sale_id", "product_id").join(known, "product_id", "left_semi").distinct()
    other = lines.select("sale_id", F.col("product_id").alias("companion_id"))
    pairs = lines.join(other, "sale_id").where("product_id < companion_id")
    pairs = pairs.groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("tickets_together"))
    both = pairs.unionByName(
        pairs.select(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"), "tickets_together")
    )
    order = Window.partitionBy("product_id").orderBy(F.desc("tickets_together"), "companion_id")
    best = both.withColumn("row_rank", F.row_number().over(order)).where(F.col("row_rank") <= k)
    alone = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_tickets"))
    names = products.select(F.col("product_id").alias("companion_id"), F.col("name").alias("companion"))
    return best.join(alone, "product_id").join(names, "companion_id").select(
        "product_id",
        F.col("row_rank").cast("int").alias("row_rank"),
        "companion_id",
        "companion",
        "tickets_together",
        (F.col("tickets_together") / F.col("_tickets")).alias("share"),
    )


def cancel_sales(
    tickets: DataFrame,
    ticket_lines: DataFrame,
    products: DataFrame,
    activity_log: DataFrame,
    requests: DataFrame,
) -> JobResult:
    """Return sold units to stock, delete the sale and its lines, and log each cancellation once.

    Rejects `sale_not_found` for a NULL or unknown sale and for repeats of a sale cancelled earlier
    in the batch, so stock comes back once. Lines of vanished products return nothing.
    """
    asked = channel(requests, "cancelar-venta").select("seq", "sale_id", "user_id", "requested_at")
    first = asked.groupBy("sale_id").agg(F.min("seq").alias("_first"))
    accepted_ids = first.join(known_keys(tickets, "sale_id", first), "sale_id")
    lines = ticket_lines.join(accepted_ids.select("sale_id"), "sale_id", "left_semi")
    units = lines.groupBy("sale_id").agg(F.sum("quantity").cast("bigint").alias("_units"))
    judged = (
        asked.join(accepted_ids.withColumn("_known", F.lit(True)), "sale_id", "left")
        .join(units, "sale_id", "left")
        .withColumn(
            "reason",
            first_failure(
                (
                    F.col("sale_id").isNull() | F.col("_known").isNull() | (F.col("seq") != F.col("_first")),
                    "sale_not_found",
                )
            ),
        )
    )
    judged = cut_lineage(judged, "judged-cancellations")
    ok = F.col("reason").isNull()
    outcome = judged.select(
        "seq",
        "sale_id",
        "reason",
        F.when(ok, F.coalesce(F.col("_units"), F.lit(0))).cast("bigint").alias("units_returned"),
        F.when(ok, F.lit(CANCEL)).alias("action"),
        F.when(ok, F.format_string("Venta #%d cancelada y stock restaurado", F.col("sale_id"))).alias("description"),
    )
    returned = lines.groupBy("product_id").agg(F.sum("quantity").alias("_back"))
    restored = products.join(returned, "product_id", "left").select(
        "product_id",
        "name",
        "price",
        (F.col("stock") + F.coalesce(F.col("_back"), F.lit(0))).cast("int").alias("stock"),
        "updated_by",
    )
    gone = judged.where(ok).select("sale_id")
    audit_rows = judged.where(ok).select(
        "seq",
        "user_id",
        F.lit(CANCEL).alias("action"),
        F.format_string("Venta #%d cancelada y stock restaurado", F.col("sale_id")).alias("description"),
        F.col("requested_at").alias("occurred_at"),
    )
    audit = with_new_key(audit_rows, activity_log, "activity_id", "activity_id").select(*activity_log.columns)
    return JobResult(
        outcome=outcome,
        tables={
            "tickets": tickets.join(gone, "sale_id", "left_anti"),
            "ticket_lines": ticket_lines.join(gone, "sale_id", "left_anti"),
            "products": restored,
            "activity_log": activity_log.unionByName(audit),
        },
        appended={"activity_log": audit},
    )


DAILY_SALES_SQL = """
SELECT CAST(sold_at AS DATE) AS sale_day, CAST(count(*) AS BIGINT) AS sales, CAST(sum(total) AS DECIMAL(18,2)) AS revenue
FROM tickets GROUP BY 1
"""

MONTHLY_SALES_SQL = """
SELECT CAST(date_trunc('month', sold_at) AS DATE) AS sale_month, CAST(count(*) AS BIGINT) AS sales,
       CAST(sum(total) AS DECIMAL(18,2)) AS revenue
FROM tickets GROUP BY 1
"""

MONTHLY_TOP_PRODUCTS_SQL = """
WITH u AS (
  SELECT CAST(date_trunc('month', t.sold_at) AS DATE) AS sale_month, l.product_id, CAST(sum(l.quantity) AS BIGINT) AS units
  FROM ticket_lines l JOIN tickets t USING (sale_id)
  WHERE l.product_id IN (SELECT product_id FROM products)
  GROUP BY 1, 2
)
SELECT sale_month, CAST(rk AS INTEGER) AS row_rank, product_id, units FROM (
  SELECT *, row_number() OVER (PARTITION BY sale_month ORDER BY units DESC, product_id) AS rk FROM u
) WHERE rk <= 5
"""

RECONCILE_SALE_TOTALS_SQL = """
WITH lt AS (SELECT sale_id, sum(quantity * unit_price) AS s FROM ticket_lines GROUP BY sale_id)
SELECT t.sale_id, t.total, CAST(coalesce(lt.s, 0) AS DECIMAL(18,2)) AS line_total,
       CAST(t.total - coalesce(lt.s, 0) AS DECIMAL(18,2)) AS difference
FROM tickets t LEFT JOIN lt USING (sale_id)
WHERE t.total <> coalesce(lt.s, 0)
"""

SALES_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY t.sold_at DESC, t.sale_id DESC) AS row_rank, t.sale_id, t.sold_at, t.total, t.user_id,
       s.name AS seller
FROM (SELECT * FROM tickets ORDER BY sold_at DESC, sale_id DESC LIMIT 100) t LEFT JOIN staff s USING (user_id)
"""

SALES_HISTORY_RANGE_SQL = """
SELECT row_number() OVER (ORDER BY t.sold_at DESC, t.sale_id DESC) AS row_rank, t.sale_id, t.sold_at, t.total, t.user_id,
       s.name AS seller
FROM (SELECT * FROM tickets WHERE CAST(sold_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
      ORDER BY sold_at DESC, sale_id DESC LIMIT 100) t
LEFT JOIN staff s USING (user_id)
"""

SALE_DETAILS_SQL = """
WITH l AS (SELECT l.sale_id, l.product_id, p.name AS product_name, l.quantity, l.unit_price,
                  CAST(l.quantity * l.unit_price AS DECIMAL(18,2)) AS subtotal
           FROM ticket_lines l JOIN products p USING (product_id))
SELECT t.sale_id, t.sold_at, t.total, s.name AS seller, l.product_id, l.product_name, l.quantity, l.unit_price, l.subtotal
FROM tickets t LEFT JOIN staff s USING (user_id) LEFT JOIN l USING (sale_id)
"""

SALES_TODAY_SQL = """
SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(18,2)) AS total FROM tickets WHERE CAST(sold_at AS DATE) = DATE '2024-01-30'
"""

SALES_THIS_MONTH_SQL = """
SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(18,2)) AS total FROM tickets
WHERE sold_at >= TIMESTAMP '2024-01-01 00:00:00' AND sold_at < TIMESTAMP '2024-02-01 00:00:00'
"""

TOP_PRODUCTS_SQL = """
WITH u AS (
  SELECT l.product_id, CAST(sum(l.quantity) AS BIGINT) AS units
  FROM ticket_lines l JOIN tickets t USING (sale_id)
  WHERE t.sold_at >= TIMESTAMP '2024-01-01 00:00:00' AND t.sold_at < TIMESTAMP '2024-02-01 00:00:00'
    AND l.product_id IN (SELECT product_id FROM products)
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INTEGER) AS row_rank, u.product_id, p.name, u.units
FROM u JOIN products p USING (product_id)
ORDER BY units DESC, product_id LIMIT 5
"""

CANCEL_SALES_SQL = """
WITH r AS (SELECT seq, sale_id FROM requests WHERE channel = 'cancelar-venta'),
f AS (SELECT sale_id, min(seq) AS first_seq FROM r GROUP BY sale_id),
u AS (SELECT sale_id, sum(quantity) AS n FROM ticket_lines GROUP BY sale_id),
j AS (SELECT r.seq, r.sale_id,
        CASE WHEN r.sale_id IS NULL OR r.sale_id NOT IN (SELECT sale_id FROM tickets) OR r.seq <> f.first_seq
             THEN 'sale_not_found' END AS reason
      FROM r LEFT JOIN f USING (sale_id))
SELECT j.seq, j.sale_id, j.reason,
  CAST(CASE WHEN j.reason IS NULL THEN coalesce(u.n, 0) END AS BIGINT) AS units_returned,
  CASE WHEN j.reason IS NULL THEN 'Cancelar venta' END AS action,
  CASE WHEN j.reason IS NULL THEN 'Venta #' || CAST(j.sale_id AS VARCHAR) || ' cancelada y stock restaurado' END AS description
FROM j LEFT JOIN u USING (sale_id)
"""

SELLER_SALES_SQL = """
WITH s AS (SELECT CAST(date_trunc('month', sold_at) AS DATE) AS sale_month, user_id, CAST(count(*) AS BIGINT) AS sales,
                  CAST(sum(total) AS DECIMAL(18,2)) AS revenue FROM tickets GROUP BY 1, 2)
SELECT s.sale_month, s.user_id, st.name AS seller, s.sales, s.revenue FROM s LEFT JOIN staff st USING (user_id)
"""

RESTOCK_REPORT_SQL = """
WITH u AS (SELECT l.product_id, sum(l.quantity) AS units FROM ticket_lines l
           WHERE l.sale_id IN (SELECT sale_id FROM tickets
                               WHERE sold_at >= TIMESTAMP '2024-01-01 00:00:00' AND sold_at < TIMESTAMP '2024-01-31 00:00:00')
           GROUP BY 1)
SELECT p.product_id, p.name, p.stock, CAST(coalesce(u.units, 0) AS BIGINT) AS units_sold,
       round(coalesce(u.units, 0) / 30.0, 4) AS daily_rate,
       CASE WHEN u.units > 0 THEN round(p.stock / (u.units / 30.0), 2) END AS days_of_cover
FROM products p LEFT JOIN u USING (product_id)
"""

DAILY_REVENUE_SQL = """
WITH c AS (SELECT CAST(sold_at AS DATE) AS day, sum(total) AS s FROM tickets GROUP BY 1),
m AS (SELECT CAST(paid_at AS DATE) AS day, sum(amount) AS s FROM payments GROUP BY 1)
SELECT day, CAST(coalesce(c.s, 0) AS DECIMAL(18,2)) AS counter_revenue, CAST(coalesce(m.s, 0) AS DECIMAL(18,2)) AS membership_revenue,
       CAST(coalesce(c.s, 0) + coalesce(m.s, 0) AS DECIMAL(18,2)) AS total_revenue
FROM c FULL OUTER JOIN m USING (day)
"""

BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT sale_id, product_id FROM ticket_lines WHERE product_id IN (SELECT product_id FROM products)),
p AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS n FROM l a JOIN l b USING (sale_id)
      WHERE a.product_id != b.product_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, companion_id) AS row_rank FROM p)
SELECT r.product_id, CAST(row_rank AS INTEGER) AS row_rank, companion_id, c.name AS companion, n AS tickets_together,
       n / (SELECT count(*) FROM l WHERE l.product_id = r.product_id) AS share
FROM r JOIN products c ON c.product_id = companion_id WHERE row_rank <= 5
"""
