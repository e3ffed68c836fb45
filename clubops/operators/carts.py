"""Till carts: building them from clicks, totals, validation, and checkout against shared stock.

Checkout decides carts one at a time in `seq` order: a cart is accepted only if, for every
product, its summed quantity fits in the stock left by earlier *accepted* carts, and a rejected
cart consumes nothing. Carts that compete for a product form groups, which `contention` decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubops.operators.contention import SELL, cart_lists, contested_items, decide, node, plentiful
from clubops.operators.jobs import JobResult, channel, first_failure
from clubops.operators.keys import with_new_key
from clubops.session import cut_lineage
from clubops.sources.schemas import TOTAL

# Click lists are folded in pieces of at most this many consecutive seq values.
DEFAULT_CHUNK_WIDTH = 1 << 20
CHUNK_KEY = "spark.clubops.carts.chunkWidth"


# ---- building carts from till clicks -----------------------------------------------------------


def _line(q: Column, created: Column) -> Column:
    return F.struct(q.cast("int").alias("q"), created.cast("bigint").alias("created"))


def _click(stock: Column):
    def step(acc: Column, e: Column) -> Column:
        q, created, op, qty = acc["q"], acc["created"], e["op"], e["qty"]
        changed = q.cast("bigint") + qty
        gone = _line(F.lit(0), F.lit(None))
        add = (
            F.when(q == 0, _line(F.lit(1), e["seq"]))
            .when(q < stock, _line(q + 1, created))
            .otherwise(acc)
        )
        change = (
            F.when((q == 0) | qty.isNull(), acc)
            .when(changed <= 0, gone)
            .when(changed > stock, acc)
            .otherwise(_line(changed, created))
        )
        set_to = (
            F.when(q == 0, acc)
            .when(qty.isNull() | (qty <= 0), gone)
            .when(qty > stock, acc)
            .otherwise(_line(qty, created))
        )
        return (
            F.when(op == "add", add)
            .when(op == "change", change)
            .when(op == "set", set_to)
            .when(op == "remove", gone)
            .otherwise(acc)
        )

    return step


def build_carts(cart_events: DataFrame, products: DataFrame) -> DataFrame:
    """Fold click events into each cart's final lines at catalogue price.

    Events before a cart's last `clear` cannot matter and are dropped first. Events on unknown or
    unsellable products (stock <= 0) are ignored, since `add` never creates their line. The rest
    is folded per (cart, product) in `seq` order with a JVM-side `aggregate`; `row_rank` is the
    order in which the final lines were (last) created. A repeated copy of an event counts once.

    A (cart, product) click list is folded in pieces of at most `spark.clubops.carts.chunkWidth`
    consecutive `seq` values, each piece starting from the state the previous one left, so no row
    ever holds an unbounded list; there are as many passes as the longest list has pieces (one
    for any realistic till).
    """
    spark = cart_events.sparkSession
    width = int(spark.conf.get(CHUNK_KEY, str(DEFAULT_CHUNK_WIDTH)))
    last_clear = cart_events.where(F.col("op") == "clear").groupBy("cart_id").agg(F.max("seq").alias("_cleared"))
    sellable = products.where(F.col("stock") > 0).select("product_id", "stock", F.col("price").alias("unit_price"))
    live = (
        cart_events.where(F.col("op") != "clear")
        .join(last_clear, "cart_id", "left")
        .where(F.col("_cleared").isNull() | (F.col("seq") > F.col("_cleared")))
        .join(sellable, "product_id")
    )
    group = ["cart_id", "product_id", "stock", "unit_price"]
    pieces = live.groupBy(*group, F.floor(F.col("seq") / F.lit(width)).alias("_chunk")).agg(
        F.array_sort(F.collect_set(F.struct("seq", "op", "qty"))).alias("_events")
    )
    # One row per piece, so this window holds at most (seq range / width) rows per list.
    numbered = pieces.withColumn(
        "_piece", F.row_number().over(Window.partitionBy("cart_id", "product_id").orderBy("_chunk"))
    )
    empty = _line(F.lit(0), F.lit(None))
    passes = numbered.agg(F.max("_piece")).first()[0] or 0
    if passes <= 1:
        state = numbered.withColumn("_line", F.aggregate("_events", empty, _click(F.col("stock")))).select(
            *group, "_line"
        )
    else:
        numbered = cut_lineage(numbered, "cart-pieces")
        state = None
        for k in range(1, passes + 1):
            piece = numbered.where(F.col("_piece") == k).select(*group, "_events")
            if state is None:
                start = piece.withColumn("_line", empty)
            else:
                start = state.join(piece.select("cart_id", "product_id", "_events"), ["cart_id", "product_id"], "left")
            folded = start.withColumn(
                "_line",
                F.when(F.col("_events").isNull(), F.col("_line")).otherwise(
                    F.aggregate("_events", F.col("_line"), _click(F.col("stock")))
                ),
            ).select(*group, "_line")
            state = cut_lineage(folded, "cart-state")
    final = state.where(F.col("_line.q") > 0)
    by_cart = Window.partitionBy("cart_id").orderBy(F.col("_line.created"), F.col("product_id"))
    return final.select(
        "cart_id",
        F.row_number().over(by_cart).cast("int").alias("row_rank"),
        "product_id",
        F.col("_line.q").alias("quantity"),
        "unit_price",
    )


# ---- totals and one-cart validation ------------------------------------------------------------


def cart_totals(requests: DataFrame) -> DataFrame:
    """Line count and total per `procesar-venta` cart, items as given (NULL factors count as 0)."""
    carts = channel(requests, "procesar-venta")
    zero = F.lit(0).cast(TOTAL)
    total = F.aggregate(
        F.coalesce(F.col("cart"), F.array()),
        zero,
        lambda acc, x: (
            acc + (F.coalesce(x["quantity"], F.lit(0)) * F.coalesce(x["unit_price"], F.lit(0))).cast(TOTAL)
        ).cast(TOTAL),
    )
    return carts.select(
        "seq",
        F.greatest(F.coalesce(F.size("cart"), F.lit(0)), F.lit(0)).cast("int").alias("lines"),
        total.alias("subtotal"),
        total.alias("total"),
    )


def cart_items(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`procesar-venta` carts as (carts, items): one row per cart and one per item with its position."""
    carts = channel(requests, "procesar-venta").select(
        "seq", "user_id", "requested_at", F.coalesce(F.size("cart"), F.lit(0)).alias("_size"), "cart"
    )
    items = carts.select("seq", F.posexplode("cart").alias("pos", "item")).select(
        "seq",
        "pos",
        F.col("item.product_id").alias("product_id"),
        F.col("item.quantity").alias("quantity"),
        F.col("item.unit_price").alias("unit_price"),
    )
    return carts.withColumn("_size", F.greatest(F.col("_size"), F.lit(0))).drop("cart"), items


def _judged_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items with the product's stock, the cart's summed quantity of that product and static checks."""
    stock = products.select("product_id", F.col("stock").alias("_stock"))
    per_product = Window.partitionBy("seq", "product_id")
    return (
        items.join(stock, "product_id", "left")
        .withColumn("_summed", F.sum("quantity").over(per_product))
        .withColumn(
            "_static",
            first_failure(
                (F.col("quantity").isNull() | (F.col("quantity") <= 0), "invalid_quantity"),
                (F.col("product_id").isNull() | F.col("_stock").isNull(), "product_not_found"),
            ),
        )
    )


def _first_failures(judged: DataFrame, available: Column) -> DataFrame:
    """Per cart, the first item (by position) that fails, with its product, available and requested."""
    reason = F.coalesce(
        F.col("_static"),
        F.when(F.col("_summed") > available, F.lit("insufficient_stock")),
    )
    failing = judged.withColumn("_reason", reason).withColumn("_available", available).where(F.col("_reason").isNotNull())
    short = F.col("_reason") == "insufficient_stock"
    return failing.groupBy("seq").agg(
        F.min_by(
            F.struct(
                F.col("_reason").alias("reason"),
                F.col("product_id").alias("product_id"),
                F.when(short, F.col("_available")).alias("available"),
                F.when(short, F.col("_summed")).alias("requested"),
            ),
            "pos",
        ).alias("_fail")
    )


def _with_failures(carts: DataFrame, failures: DataFrame) -> DataFrame:
    """Each cart with its failure; a requested quantity beyond the range of `int` shows as NULL."""
    empty = F.col("_size") == 0
    return carts.join(failures, "seq", "left").select(
        "seq",
        F.when(empty, F.lit("empty_cart")).otherwise(F.col("_fail.reason")).alias("reason"),
        F.when(empty, F.lit(None)).otherwise(F.col("_fail.product_id")).cast("bigint").alias("product_id"),
        F.when(empty, F.lit(None)).otherwise(F.col("_fail.available")).cast("int").alias("available"),
        F.when(empty, F.lit(None)).otherwise(F.col("_fail.requested")).try_cast("int").alias("requested"),
    )


def validate_carts(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Judge each `procesar-venta` cart alone against stored stock; report its first problem."""
    carts, items = cart_items(requests)
    judged = _judged_items(items, products)
    return _with_failures(carts, _first_failures(judged, F.col("_stock")))


# ---- checkout ----------------------------------------------------------------------------------


def decide_carts(carts: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Decide carts in `seq` order against shared stock; one row per cart with reason and failure.

    `carts` has `seq` and `_size` (item count); `items` has `seq`, `pos`, `product_id`,
    `quantity`. Returns `seq, reason, product_id, available, requested`.
    """
    plenty = cut_lineage(plentiful(products, items), "plentiful-products")
    contested = cut_lineage(contested_items(items, plenty), "contested-items")
    links = contested.where("plenty IS NULL AND product_id IS NOT NULL")
    links = links.join(products, "product_id", "left_semi").select(node("request ", "seq").alias("a"), node("product ", "product_id").alias("b"))
    stocked = products.join(contested.select("product_id").distinct(), "product_id", "left_semi").join(plenty, "product_id", "left_anti")
    rows = stocked.select(node("product ", "product_id").alias("node"), F.lit("product").alias("kind"), F.lit(-1).alias("seq"), "product_id", "stock")
    rows = rows.unionByName(
        cart_lists(contested).select(node("request ", "seq").alias("node"), F.lit(SELL).alias("kind"), "seq", "items"), allowMissingColumns=True
    )
    decided = decide(rows, links).where("seq IS NOT NULL")
    failures = decided.where("reason IS NOT NULL").select(
        "seq", F.struct("reason", "product_id", "available", "requested").alias("_fail")
    )
    return _with_failures(carts, failures)


def _cart_total(items: DataFrame) -> DataFrame:
    return items.groupBy("seq").agg(
        F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0)).cast(TOTAL).alias("total")
    )


def checkout(
    tickets: DataFrame,
    ticket_lines: DataFrame,
    products: DataFrame,
    requests: DataFrame,
) -> JobResult:
    """Apply `procesar-venta` carts in `seq` order: record the sales stock covers, reject the rest.

    An accepted cart becomes a ticket (sold at `requested_at` by the request's user) with its
    items as lines at the cart's prices, and lowers stock. No audit row is written.
    """
    carts, items = cart_items(requests)
    decided = decide_carts(carts, items, products)
    totals = _cart_total(items)
    outcome = cut_lineage(
        decided.join(totals, "seq", "left").select(
            "seq",
            "reason",
            "product_id",
            "available",
            "requested",
            F.when(F.col("reason").isNull(), F.coalesce(F.col("total"), F.lit(0).cast(TOTAL))).alias("total"),
        ),
        "checkout-outcome",
    )
    accepted = outcome.where(F.col("reason").isNull()).select("seq", "total")
    headers = with_new_key(accepted.join(carts, "seq"), tickets, "sale_id", "sale_id")
    new_tickets = headers.select(
        "sale_id", "user_id", F.col("requested_at").alias("sold_at"), F.col("total").cast("decimal(12,2)").alias("total")
    )
    new_lines = items.join(headers.select("seq", "sale_id"), "seq").select(*ticket_lines.columns)
    sold = new_lines.groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    lowered = products.join(sold, "product_id", "left").select(
        "product_id",
        "name",
        "price",
        (F.col("stock") - F.coalesce(F.col("_sold"), F.lit(0))).cast("int").alias("stock"),
        "updated_by",
    )
    return JobResult(
        outcome=outcome,
        tables={
            "tickets": tickets.unionByName(new_tickets),
            "ticket_lines": ticket_lines.unionByName(new_lines),
            "products": lowered,
        },
        appended={"tickets": new_tickets, "ticket_lines": new_lines},
    )


def point_of_sale(
    cart_events: DataFrame,
    products: DataFrame,
    tickets: DataFrame,
    ticket_lines: DataFrame,
) -> JobResult:
    """Build carts from clicks, then check them out in the order of each cart's first click.

    Lines are charged at catalogue price. A cart whose lines all vanished is `empty_cart`. The
    sale is dated at the cart's last click and has no seller.
    """
    lines = build_carts(cart_events, products)
    order = cart_events.groupBy("cart_id").agg(
        F.min("seq").alias("seq"), F.max_by("clicked_at", "seq").alias("requested_at")
    )
    sizes = lines.groupBy("cart_id").agg(F.count(F.lit(1)).alias("_size"))
    carts = order.join(sizes, "cart_id", "left").select(
        "cart_id",
        "seq",
        "requested_at",
        F.lit(None).cast("bigint").alias("user_id"),
        F.coalesce(F.col("_size"), F.lit(0)).alias("_size"),
    )
    items = lines.join(carts.select("cart_id", "seq"), "cart_id").select(
        "seq", F.col("row_rank").alias("pos"), "product_id", "quantity", "unit_price"
    )
    decided = decide_carts(carts.drop("cart_id"), items, products)
    totals = _cart_total(items)
    outcome = cut_lineage(
        decided.join(totals, "seq", "left")
        .join(carts.select("seq", "cart_id"), "seq")
        .select(
            "cart_id",
            "reason",
            F.when(F.col("reason").isNull(), F.col("total")).alias("total"),
            "seq",
        ),
        "pos-outcome",
    )
    accepted = outcome.where(F.col("reason").isNull()).select("seq", "total")
    headers = with_new_key(accepted.join(carts, "seq"), tickets, "sale_id", "sale_id")
    new_tickets = headers.select(
        "sale_id", "user_id", F.col("requested_at").alias("sold_at"), F.col("total").cast("decimal(12,2)").alias("total")
    )
    new_lines = items.join(headers.select("seq", "sale_id"), "seq").select(*ticket_lines.columns)
    sold = new_lines.groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    lowered = products.join(sold, "product_id", "left").select(
        "product_id",
        "name",
        "price",
        (F.col("stock") - F.coalesce(F.col("_sold"), F.lit(0))).cast("int").alias("stock"),
        "updated_by",
    )
    return JobResult(
        outcome=outcome.drop("seq"),
        tables={
            "tickets": tickets.unionByName(new_tickets),
            "ticket_lines": ticket_lines.unionByName(new_lines),
            "products": lowered,
        },
        appended={"tickets": new_tickets, "ticket_lines": new_lines},
        key="cart_id",
    )


CART_TOTALS_SQL = """
SELECT seq, CAST(coalesce(len(cart), 0) AS INTEGER) AS lines,
  CAST(coalesce((SELECT sum(coalesce(x.quantity, 0) * coalesce(x.unit_price, 0)) FROM unnest(cart) AS t(x)), 0)
       AS DECIMAL(18,2)) AS subtotal,
  CAST(coalesce((SELECT sum(coalesce(x.quantity, 0) * coalesce(x.unit_price, 0)) FROM unnest(cart) AS t(x)), 0)
       AS DECIMAL(18,2)) AS total
FROM requests WHERE channel = 'procesar-venta'
"""

VALIDATE_CARTS_SQL = """
WITH c AS (SELECT seq, cart FROM requests WHERE channel = 'procesar-venta'),
i AS (SELECT seq, generate_subscripts(cart, 1) AS pos, unnest(cart) AS it FROM c),
j AS (SELECT i.seq, i.pos, i.it.product_id AS product_id, i.it.quantity AS quantity, p.stock,
             sum(i.it.quantity) OVER (PARTITION BY i.seq, i.it.product_id) AS summed,
             p.product_id IS NOT NULL AS known
      FROM i LEFT JOIN products p ON p.product_id = i.it.product_id),
f AS (SELECT *, CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'invalid_quantity'
                     WHEN product_id IS NULL OR NOT known THEN 'product_not_found'
                     WHEN summed > stock THEN 'insufficient_stock' END AS reason FROM j),
ff AS (SELECT * FROM f WHERE reason IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq ORDER BY pos) = 1)
SELECT c.seq,
  CASE WHEN coalesce(len(c.cart), 0) = 0 THEN 'empty_cart' ELSE ff.reason END AS reason,
  CASE WHEN coalesce(len(c.cart), 0) = 0 THEN NULL ELSE ff.product_id END AS product_id,
  CAST(CASE WHEN ff.reason = 'insufficient_stock' THEN ff.stock END AS INTEGER) AS available,
  TRY_CAST(CASE WHEN ff.reason = 'insufficient_stock' THEN ff.summed END AS INTEGER) AS requested
FROM c LEFT JOIN ff USING (seq)
"""
