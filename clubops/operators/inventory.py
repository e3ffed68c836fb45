"""Product catalogue views, inventory health, and the product and stock bulk jobs.

"Low stock" has three meanings on the desk: 1 to 5 for the list and the count, up to 5 including
zero and negative values for the band and badge, and under 10 for the sales screen. Stock jobs
apply one product's requests in `seq` order; running scans (`clubops.functions.scan`) keep a
product with very many requests spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubops.functions.rank import global_rank
from clubops.functions.scan import running
from clubops.functions.text import contains_pattern, fold, trim_blanks, zero_padded
from clubops.operators.jobs import JobResult, channel, first_failure, known_keys
from clubops.operators.keys import with_new_key
from clubops.session import cut_lineage
from clubops.sources.schemas import TOTAL

INCREASE = "Aumentar stock"
DECREASE = "Reducir stock"

_COLUMNS = ["product_id", "name", "price", "stock"]


def product_catalog(products: DataFrame) -> DataFrame:
    """Every product with `name_rank` by folded name, ties by id."""
    ranked = global_rank(products, [fold("name"), F.col("product_id")], "name_rank")
    return ranked.select(*_COLUMNS, "name_rank")


def search_products(products: DataFrame, query: str) -> DataFrame:
    """Products whose folded name contains the folded query; `%` and `_` are wildcards."""
    return products.where(contains_pattern(fold("name"), query)).select(*_COLUMNS)


def low_stock(products: DataFrame, threshold: int = 5) -> DataFrame:
    """Products with 0 < stock <= threshold, ranked by stock then id."""
    kept = products.where((F.col("stock") > 0) & (F.col("stock") <= threshold))
    ranked = global_rank(kept, [F.col("stock"), F.col("product_id")], "row_rank")
    return ranked.select(*_COLUMNS, "row_rank")


def out_of_stock(products: DataFrame) -> DataFrame:
    """Products with stock exactly 0, ranked by folded name then id."""
    kept = products.where(F.col("stock") == 0)
    ranked = global_rank(kept, [fold("name"), F.col("product_id")], "row_rank")
    return ranked.select(*_COLUMNS, "row_rank")


def sellable_products(products: DataFrame, query: str = "") -> DataFrame:
    """The sales screen's list: stock > 0, name containing the literal lower-cased query.

    Here `%` and `_` are ordinary characters and accents stay distinct; `is_low` flags stock < 10.
    """
    kept = products.where(F.col("stock") > 0)
    if query != "":
        kept = kept.where(F.contains(F.lower("name"), F.lower(F.lit(query))))
    return kept.select(*_COLUMNS, (F.col("stock") < 10).alias("is_low"))


def stock_report(products: DataFrame) -> DataFrame:
    """The catalogue screen's texts: padded code, `$` price with two decimals, band and badge."""
    stock = F.col("stock")
    return products.select(
        "product_id",
        zero_padded("product_id").alias("code"),
        "name",
        F.concat(F.lit("$"), F.col("price").cast("string")).alias("price_text"),
        "stock",
        F.when(stock <= 5, F.lit("stock-bajo")).when(stock <= 10, F.lit("stock-medio")).otherwise(F.lit("stock-alto")).alias(
            "band"
        ),
        F.when(stock == 0, F.lit("Sin Stock")).when(stock <= 5, F.lit("Stock Bajo")).otherwise(F.lit("Disponible")).alias(
            "badge"
        ),
    )


def inventory_stats(products: DataFrame) -> DataFrame:
    """One row: products, low (1 to 5), out of stock (0), in stock (> 0), stock value."""
    stock = F.col("stock")
    return products.agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if((stock >= 1) & (stock <= 5)).alias("low"),
        F.count_if(stock == 0).alias("out_of_stock"),
        F.count_if(stock > 0).alias("in_stock"),
        F.coalesce(F.sum(F.col("price") * stock), F.lit(0)).cast(TOTAL).alias("stock_value"),
    )


# ---- bulk jobs ---------------------------------------------------------------------------------


def _invalid_product(name: Column) -> Column:
    price, stock = F.col("product.price"), F.col("product.stock")
    return (
        name.isNull()
        | (name == F.lit(""))
        | price.isNull()
        | (price <= 0)
        | stock.isNull()
        | (stock < 0)
    )


def _catalogue_names(products: DataFrame) -> DataFrame:
    """Per folded trimmed name: how many products hold it and the smallest such id."""
    return products.groupBy(fold(trim_blanks("name")).alias("_name_key")).agg(
        F.count(F.lit(1)).alias("_holders"), F.min("product_id").alias("_holder")
    )


def add_products(products: DataFrame, requests: DataFrame) -> JobResult:
    """Insert products from valid `add-producto` requests, with trimmed names.

    Rejects `invalid_product` (blank name, price NULL or <= 0, stock NULL or < 0), then
    `duplicate_name` when the folded name is in the catalogue or an earlier valid request claimed
    it: the earliest valid claim to a name wins.
    """
    asked = channel(requests, "add-producto").withColumn("_name", trim_blanks(F.col("product.name")))
    asked = asked.withColumn("_name_key", fold("_name")).withColumn("_invalid", _invalid_product(F.col("_name")))
    claims = (
        asked.where(~F.col("_invalid")).groupBy("_name_key").agg(F.min("seq").alias("_first_claim"))
    )
    judged = (
        asked.join(claims, "_name_key", "left")
        .join(_catalogue_names(products), "_name_key", "left")
        .withColumn(
            "reason",
            first_failure(
                (F.col("_invalid"), "invalid_product"),
                (F.col("_holders").isNotNull() | (F.col("seq") != F.col("_first_claim")), "duplicate_name"),
            ),
        )
    )
    ok = F.col("reason").isNull()
    outcome = judged.select(
        "seq",
        "reason",
        F.when(ok, F.col("_name")).alias("name"),
        F.when(ok, F.col("product.price")).alias("price"),
        F.when(ok, F.col("product.stock")).alias("stock"),
        F.when(ok, F.col("user_id")).alias("updated_by"),
    )
    new_rows = with_new_key(outcome.where(ok), products, "product_id", "product_id").select(*products.columns)
    return JobResult(
        outcome=outcome,
        tables={"products": products.unionByName(new_rows)},
        appended={"products": new_rows},
    )


def update_products(products: DataFrame, requests: DataFrame) -> JobResult:
    """Overwrite name, price, stock and `updated_by` from `actualizar-producto` requests.

    Rejects `invalid_product`, `product_not_found`, then `duplicate_name` when another product
    held the folded name before the batch or an earlier accepted request gave it to another
    product. Among requests that pass the first checks, the first one to claim a name decides
    which product may take it, so the accepted requests are exactly those for that product. For
    each product the accepted request with the greatest `seq` wins. No audit row is written.
    """
    asked = channel(requests, "actualizar-producto").withColumn("_name", trim_blanks(F.col("product.name")))
    asked = asked.withColumn("_name_key", fold("_name")).withColumn("_invalid", _invalid_product(F.col("_name")))
    known = products.select("product_id").withColumn("_known", F.lit(True))
    staged = (
        asked.join(known, "product_id", "left")
        .join(_catalogue_names(products), "_name_key", "left")
        .withColumn(
            "_held_by_other",
            F.coalesce(
                (F.col("_holders") > 1) | (F.col("_holder") != F.col("product_id")),
                F.lit(False),
            ),
        )
    )
    passes = ~F.col("_invalid") & F.col("_known").isNotNull() & ~F.col("_held_by_other")
    claims = staged.where(passes).groupBy("_name_key").agg(F.min_by("product_id", "seq").alias("_claimer"))
    judged = staged.join(claims, "_name_key", "left").withColumn(
        "reason",
        first_failure(
            (F.col("_invalid"), "invalid_product"),
            (F.col("product_id").isNull() | F.col("_known").isNull(), "product_not_found"),
            (F.col("_held_by_other") | (F.col("_claimer") != F.col("product_id")), "duplicate_name"),
        ),
    )
    latest = (
        judged.where(F.col("reason").isNull())
        .groupBy("product_id")
        .agg(
            F.max_by(
                F.struct(
                    F.col("_name").alias("name"),
                    F.col("product.price").alias("price"),
                    F.col("product.stock").alias("stock"),
                    F.col("user_id").alias("updated_by"),
                ),
                "seq",
            ).alias("new")
        )
    )
    changed = F.col("new").isNotNull()
    updated = products.join(latest, "product_id", "left").select(
        "product_id",
        *(
            F.when(changed, F.col(f"new.{c}")).otherwise(F.col(c)).alias(c)
            for c in ("name", "price", "stock", "updated_by")
        ),
    )
    outcome = judged.select("seq", "product_id", "reason")
    return JobResult(outcome=outcome, tables={"products": updated})


def _stock_text(name: Column, old: Column, new: Column, delta: Column) -> Column:
    signed = F.when(delta > 0, F.concat(F.lit("+"), delta.cast("string"))).otherwise(delta.cast("string"))
    return F.format_string('Stock de "%s" cambió de %d a %d (%s)', name, old, new, signed)


def _audit_rows(applied: DataFrame, activity_log: DataFrame) -> DataFrame:
    """Activity rows for applied stock changes, keyed above the log's largest id by seq."""
    rows = applied.select(
        "seq",
        F.col("user_id"),
        "action",
        "description",
        F.col("requested_at").alias("occurred_at"),
    )
    return with_new_key(rows, activity_log, "activity_id", "activity_id").select(*activity_log.columns)


def _apply_stock(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Set each changed product's stock and `updated_by` from its last applied change."""
    last = changes.groupBy("product_id").agg(
        F.max_by(F.struct(F.col("new_stock").alias("stock"), F.col("user_id").alias("updated_by")), "seq").alias("new")
    )
    changed = F.col("new").isNotNull()
    return products.join(last, "product_id", "left").select(
        "product_id",
        "name",
        "price",
        F.when(changed, F.col("new.stock")).otherwise(F.col("stock")).alias("stock"),
        F.when(changed, F.col("new.updated_by")).otherwise(F.col("updated_by")).alias("updated_by"),
    )


def set_stock(products: DataFrame, activity_log: DataFrame, requests: DataFrame) -> JobResult:
    """Apply `update-stock` requests (absolute stock) per product in `seq` order, auditing each.

    Rejects `invalid_stock` (NULL or negative), then `product_not_found`. The old value of an
    accepted request is the value the previous accepted request set (the table's stock for the
    first). A zero change is logged as `Reducir stock`.
    """
    asked = channel(requests, "update-stock").withColumn("new_stock", F.col("product.new_stock"))
    stock_now = products.select("product_id", F.col("name").alias("_name"), F.col("stock").alias("_stock"))
    judged = asked.join(stock_now, "product_id", "left").withColumn(
        "reason",
        first_failure(
            (F.col("new_stock").isNull() | (F.col("new_stock") < 0), "invalid_stock"),
            (F.col("product_id").isNull() | F.col("_stock").isNull(), "product_not_found"),
        ),
    )
    accepted = judged.where(F.col("reason").isNull())
    with_prev = running(accepted, "product_id", "seq", previous={"_prev": "new_stock"})
    applied = (
        with_prev.withColumn("old_stock", F.coalesce(F.col("_prev"), F.col("_stock")))
        .withColumn("delta", F.col("new_stock") - F.col("old_stock"))
        .withColumn("action", F.when(F.col("delta") > 0, F.lit(INCREASE)).otherwise(F.lit(DECREASE)))
        .withColumn("description", _stock_text(F.col("_name"), F.col("old_stock"), F.col("new_stock"), F.col("delta")))
    )
    # Outcome, stock and audit rows all derive from the applied changes, so these are computed once.
    applied = cut_lineage(applied, "stock-set")
    outcome = judged.where(F.col("reason").isNotNull()).select(
        "seq",
        "product_id",
        "reason",
        F.lit(None).cast("int").alias("old_stock"),
        F.lit(None).cast("int").alias("new_stock"),
        F.lit(None).cast("int").alias("delta"),
        F.lit(None).cast("string").alias("action"),
        F.lit(None).cast("string").alias("description"),
    ).unionByName(
        applied.select(
            "seq",
            "product_id",
            "reason",
            "old_stock",
            "new_stock",
            "delta",
            "action",
            "description",
        )
    )
    audit = _audit_rows(applied, activity_log)
    return JobResult(
        outcome=outcome,
        tables={"products": _apply_stock(products, applied), "activity_log": activity_log.unionByName(audit)},
        appended={"activity_log": audit},
    )


def step_stock(products: DataFrame, activity_log: DataFrame, requests: DataFrame) -> JobResult:
    """Apply `ajustar-stock` steps of +1 or -1 per product in `seq` order, never below zero.

    A -1 step is rejected as `below_zero` when the stock before it is 0 or less; a +1 step always
    applies. From a non-negative start s0 with running sum S of the valid steps, the stock after
    each step is `S - least(0, running_min(S))` (the walk reflected at zero). A product that starts
    negative first climbs with its +1 steps alone; once it reaches 0 (at the `-s0`-th up-step,
    found with a running count) the reflected walk continues from there. Rejected steps are exactly
    the ones that leave the stock unchanged.
    """
    asked = channel(requests, "ajustar-stock").withColumn("step", F.col("product.step"))
    stock_now = products.select("product_id", F.col("name").alias("_name"), F.col("stock").alias("_s0"))
    judged = asked.join(stock_now, "product_id", "left").withColumn(
        "_static",
        first_failure(
            (F.col("step").isNull() | ~F.col("step").isin(1, -1), "invalid_step"),
            (F.col("product_id").isNull() | F.col("_s0").isNull(), "product_not_found"),
        ),
    )
    steps = judged.where(F.col("_static").isNull()).withColumn("_up", F.when(F.col("step") == 1, 1).otherwise(0))
    counted = running(steps, "product_id", "seq", sums={"_sum": "step", "_ups": "_up"})
    # The step at which a negative start climbs back to zero (none for a non-negative start).
    climb = (
        counted.where((F.col("_s0") < 0) & (F.col("_ups") == -F.col("_s0")))
        .groupBy("product_id")
        .agg(F.min("seq").alias("_t_seq"), F.min_by("_sum", "seq").alias("_t_sum"))
    )
    after = counted.join(climb, "product_id", "left")
    negative_start = F.col("_s0") < 0
    in_climb = negative_start & (F.col("_t_seq").isNull() | (F.col("seq") <= F.col("_t_seq")))
    base = F.when(negative_start, F.lit(0)).otherwise(F.col("_s0"))
    base_sum = F.when(negative_start, F.col("_t_sum")).otherwise(F.lit(0))
    after = after.withColumn("_walk", F.when(~in_climb, base + F.col("_sum") - base_sum))
    lows = {"_low": "_walk", "_low_before": "_walk"}
    walked = running(after, "product_id", "seq", mins=lows, before=("_low_before",))
    climbed = F.col("_s0") + F.col("_ups")
    walk, floor = F.col("_walk"), F.lit(0)
    resolved = walked.withColumns(
        {
            "old_stock": F.when(in_climb, climbed - F.col("_up")).otherwise(
                walk - F.col("step") - F.least(floor, F.col("_low_before"))
            ),
            "new_stock": F.when(in_climb, climbed).otherwise(walk - F.least(floor, F.col("_low"))),
        }
    )
    moved = F.col("new_stock") != F.col("old_stock")
    decided = resolved.withColumn("reason", F.when(moved, F.lit(None).cast("string")).otherwise(F.lit("below_zero")))
    # Two scans led here; the outcome, stock and audit rows share their result.
    decided = cut_lineage(decided, "stock-steps")
    applied = (
        decided.where(moved)
        .withColumn("action", F.when(F.col("step") > 0, F.lit(INCREASE)).otherwise(F.lit(DECREASE)))
        .withColumn("description", _stock_text(F.col("_name"), F.col("old_stock"), F.col("new_stock"), F.col("step")))
    )
    empty = {
        "old_stock": F.lit(None).cast("int"),
        "new_stock": F.lit(None).cast("int"),
        "action": F.lit(None).cast("string"),
        "description": F.lit(None).cast("string"),
    }
    rejected_static = judged.where(F.col("_static").isNotNull()).select(
        "seq", "product_id", F.col("_static").alias("reason"), *(v.alias(k) for k, v in empty.items())
    )
    rejected_floor = decided.where(~moved).select("seq", "product_id", "reason", *(v.alias(k) for k, v in empty.items()))
    outcome = rejected_static.unionByName(rejected_floor).unionByName(
        applied.select(
            "seq",
            "product_id",
            "reason",
            F.col("old_stock").cast("int"),
            F.col("new_stock").cast("int"),
            "action",
            "description",
        )
    )
    audit = _audit_rows(applied, activity_log)
    return JobResult(
        outcome=outcome,
        tables={"products": _apply_stock(products, applied), "activity_log": activity_log.unionByName(audit)},
        appended={"activity_log": audit},
    )


def delete_products(products: DataFrame, ticket_lines: DataFrame, requests: DataFrame) -> JobResult:
    """Delete never-sold products from `eliminar-producto` requests; the first request per id wins.

    Rejects `product_not_found` for a NULL or unknown product and for one that an earlier request
    deleted, and `has_sales`, every time it is asked for, when any sale line names the product.
    """
    asked = channel(requests, "eliminar-producto").select("seq", "product_id")
    first = asked.groupBy("product_id").agg(F.min("seq").alias("_first"))
    known = known_keys(products, "product_id", first).withColumn("_known", F.lit(True))
    requested = first.select("product_id")
    sold = (
        ticket_lines.select("product_id")
        .join(requested, "product_id", "left_semi")
        .distinct()
        .withColumn("_sold", F.lit(True))
    )
    judged = (
        asked.join(first, "product_id", "left")
        .join(known, "product_id", "left")
        .join(sold, "product_id", "left")
        .withColumn(
            "reason",
            first_failure(
                (F.col("product_id").isNull() | F.col("_known").isNull(), "product_not_found"),
                (F.col("_sold").isNotNull(), "has_sales"),
                (F.col("seq") != F.col("_first"), "product_not_found"),
            ),
        )
    )
    outcome = judged.select("seq", "product_id", "reason")
    gone = outcome.where(F.col("reason").isNull()).select("product_id")
    return JobResult(outcome=outcome, tables={"products": products.join(gone, "product_id", "left_anti")})


_FOLD = "translate(lower({x}), 'áéíóúüñ', 'aeiouun')"
_TRIM = "regexp_replace({x}, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')"

PRODUCT_CATALOG_SQL = f"""
SELECT product_id, name, price, stock,
       row_number() OVER (ORDER BY {_FOLD.format(x='name')}, product_id) AS name_rank
FROM products
"""

SEARCH_PRODUCTS_SQL = f"""
SELECT product_id, name, price, stock FROM products WHERE {_FOLD.format(x='name')} LIKE '%proteina%'
"""

LOW_STOCK_SQL = """
SELECT product_id, name, price, stock, row_number() OVER (ORDER BY stock, product_id) AS row_rank
FROM products WHERE stock > 0 AND stock <= 5
"""

OUT_OF_STOCK_SQL = f"""
SELECT product_id, name, price, stock, row_number() OVER (ORDER BY {_FOLD.format(x='name')}, product_id) AS row_rank
FROM products WHERE stock = 0
"""

SELLABLE_PRODUCTS_SQL = """
SELECT product_id, name, price, stock, stock < 10 AS is_low
FROM products WHERE stock > 0 AND contains(lower(name), lower('Proteína'))
"""

STOCK_REPORT_SQL = """
SELECT product_id,
  printf('%04d', product_id) AS code,
  name, '$' || CAST(price AS VARCHAR) AS price_text, stock,
  CASE WHEN stock <= 5 THEN 'stock-bajo' WHEN stock <= 10 THEN 'stock-medio' ELSE 'stock-alto' END AS band,
  CASE WHEN stock = 0 THEN 'Sin Stock' WHEN stock <= 5 THEN 'Stock Bajo' ELSE 'Disponible' END AS badge
FROM products
"""

INVENTORY_STATS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS products,
  CAST(count(*) FILTER (WHERE stock BETWEEN 1 AND 5) AS BIGINT) AS low,
  CAST(count(*) FILTER (WHERE stock = 0) AS BIGINT) AS out_of_stock,
  CAST(count(*) FILTER (WHERE stock > 0) AS BIGINT) AS in_stock,
  CAST(coalesce(sum(price * stock), 0) AS DECIMAL(18,2)) AS stock_value
FROM products
"""

ADD_PRODUCTS_SQL = f"""
WITH r AS (SELECT seq, user_id, product AS p, {_TRIM.format(x='product.name')} AS nm FROM requests
           WHERE channel = 'add-producto'),
v AS (SELECT *, (nm IS NULL OR nm = '' OR p.price IS NULL OR p.price <= 0 OR p.stock IS NULL OR p.stock < 0) AS bad,
             {_FOLD.format(x='nm')} AS k FROM r),
c AS (SELECT k, min(seq) AS first_seq FROM v WHERE NOT bad GROUP BY k),
cat AS (SELECT DISTINCT {_FOLD.format(x=_TRIM.format(x='name'))} AS k FROM products),
j AS (
  SELECT v.*, CASE WHEN bad THEN 'invalid_product'
                   WHEN v.k IN (SELECT k FROM cat) OR v.seq <> c.first_seq THEN 'duplicate_name' END AS reason
  FROM v LEFT JOIN c USING (k)
)
SELECT seq, reason,
  CASE WHEN reason IS NULL THEN nm END AS name,
  CASE WHEN reason IS NULL THEN p.price END AS price,
  CASE WHEN reason IS NULL THEN p.stock END AS stock,
  CASE WHEN reason IS NULL THEN user_id END AS updated_by
FROM j
"""

DELETE_PRODUCTS_SQL = """
WITH r AS (SELECT seq, product_id FROM requests WHERE channel = 'eliminar-producto'),
f AS (SELECT product_id, min(seq) AS first_seq FROM r GROUP BY product_id)
SELECT r.seq, r.product_id,
  CASE WHEN r.product_id IS NULL OR r.product_id NOT IN (SELECT product_id FROM products) THEN 'product_not_found'
       WHEN r.product_id IN (SELECT product_id FROM ticket_lines) THEN 'has_sales'
       WHEN r.seq <> f.first_seq THEN 'product_not_found' END AS reason
FROM r LEFT JOIN f USING (product_id)
"""
