"""Replay the whole request log in arrival order, each request seeing what the earlier ones did.

Requests on members depend on each other only through the time a member exists, which joins can
tell (`member_replay`). Requests on products and sales also compete for stock and for names, so they
are linked: two requests belong together if they name the same product, sale or product name, also
through others. Each group is then decided by one ordered pass over its requests, which keeps only
the products and sales of the group in memory; different groups run side by side. A product that has
enough stock for everything asked of it, and that no other request concerns, links nobody.

The result is what changes in each table, so its size follows the requests and not the tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubops.functions.text import fold, trim_blanks
from clubops.operators import activity, inventory, sales
from clubops.operators.changes import Change
from clubops.operators.contention import (
    ADD,
    CANCEL,
    DELETE,
    EDIT,
    ITEMS,
    SELL,
    SET,
    SHOP_CHANNELS,
    STEP,
    cart_lists,
    contested_items,
    decide,
    node,
    plentiful,
)
from clubops.operators.jobs import first_failure, known_keys
from clubops.operators.keys import key_base
from clubops.plans.member_replay import MEMBER_CHANNELS, replay_member_requests
from clubops.session import cut_lineage
from clubops.sources.schemas import MONEY

SESSION_CHANNELS = ("login-success", "logout")
NEW_KEYS = {"members": "member_id", "payments": "payment_id", "products": "product_id", "tickets": "sale_id", "activity_log": "activity_id"}


def id_bases(tables: dict[str, DataFrame]) -> dict[str, int]:
    """The largest key of each table that gets new rows: a new row's key is this plus its `seq`.

    Later parts of the same log need the numbers from before its first part.
    """
    return {name: key_base(tables[name], key).first()[0] for name, key in NEW_KEYS.items()}


def resolve(requests: DataFrame, bases: dict[str, int]) -> DataFrame:
    """Requests with the ids of rows that earlier submissions make (`made_by`) filled in.

    A submission that was rejected made nothing, so its id is that of no row.
    """
    if "made_by" not in requests.columns:
        return requests
    made = lambda table: F.lit(bases[table]) + F.col("made_by")
    item = lambda x: F.struct(
        F.coalesce(x["product_id"], made("products")).alias("product_id"), x["quantity"].alias("quantity"), x["unit_price"].alias("unit_price")
    )
    channel = F.col("channel")
    return requests.withColumns(
        {
            "member_id": F.when(channel.isin(*MEMBER_CHANNELS), F.coalesce("member_id", made("members"))).otherwise(F.col("member_id")),
            "product_id": F.when(channel.isin(*SHOP_CHANNELS), F.coalesce("product_id", made("products"))).otherwise(F.col("product_id")),
            "sale_id": F.when(channel == CANCEL, F.coalesce("sale_id", made("tickets"))).otherwise(F.col("sale_id")),
            "cart": F.when(F.col("made_by").isNotNull(), F.transform("cart", item)).otherwise(F.col("cart")),
        }
    ).drop("made_by")


# ---- products and sales ------------------------------------------------------------------------


def _static(name: Column) -> Column:
    """What is wrong with a request on its own."""
    channel, payload = F.col("channel"), lambda c: F.col(f"product.{c}")
    wrong_step = payload("step").isNull() | ~payload("step").isin(1, -1)
    return first_failure(
        (channel.isin(ADD, EDIT) & inventory._invalid_product(name), "invalid_product"),
        ((channel == SET) & (payload("new_stock").isNull() | (payload("new_stock") < 0)), "invalid_stock"),
        ((channel == STEP) & wrong_step, "invalid_step"),
        (channel.isin(EDIT, SET, STEP, DELETE) & F.col("product_id").isNull(), "product_not_found"),
        ((channel == SELL) & (F.coalesce(F.size("cart"), F.lit(0)) <= 0), "empty_cart"),
        ((channel == CANCEL) & F.col("sale_id").isNull(), "sale_not_found"),
    )


@dataclass
class _ShopReplay:
    outcome: DataFrame
    changes: dict[str, Change]
    audit: DataFrame


def _replay_shop(tables: dict[str, DataFrame], requests: DataFrame, bases: dict[str, int]) -> _ShopReplay:
    products, tickets, lines = tables["products"], tables["tickets"], tables["ticket_lines"]
    name, channel = trim_blanks("product.name"), F.col("channel")
    new = lambda table: F.lit(bases[table]) + F.col("seq")
    asked = requests.where(channel.isin(*SHOP_CHANNELS)).select(
        "seq", "channel", "user_id", "requested_at", "cart",
        F.when(channel == ADD, new("products")).when(channel != SELL, F.col("product_id")).alias("product_id"),
        F.when(channel == SELL, new("tickets")).otherwise(F.col("sale_id")).alias("sale_id"),
        name.alias("name"), fold(name).alias("key"), F.col("product.price").alias("price"), F.col("product.step").alias("step"),
        F.when(channel == SET, F.col("product.new_stock")).otherwise(F.col("product.stock")).alias("stock"),
        _static(name).alias("reason"),
    )
    asked = cut_lineage(asked, "shop-requests")
    live = asked.where("reason IS NULL")
    carts, cancels = live.where(channel == SELL), live.where(channel == CANCEL)
    on_product = live.where(~channel.isin(SELL, CANCEL))
    named = live.where(channel.isin(ADD, EDIT)).select("seq", "key")
    items = carts.select("seq", "sale_id", F.posexplode("cart").alias("pos", "item")).select("seq", "sale_id", "pos", "item.*")
    keyed = products.select("*", fold(trim_blanks("name")).alias("key"))
    holders = keyed.join(named.select("key").distinct(), "key", "left_semi").select("product_id", "key")

    # Sales and cancellations are the only requests that leave a product plentiful.
    concerned = on_product.select("product_id").union(holders.select("product_id")).distinct()
    plenty = cut_lineage(plentiful(products, items).join(concerned, "product_id", "left_anti"), "plentiful-products")
    contested = contested_items(items, plenty)

    # Sales that someone cancels, with their lines, whether stored or made by a request.
    cancelled = cancels.select("sale_id").distinct()
    stored_sales = known_keys(tickets, "sale_id", cancelled)
    stored_lines = lines.join(cancelled, "sale_id", "left_semi")
    short_lines = stored_lines.join(plenty, "product_id", "left_anti")

    request = node("request ", "seq")
    links = [
        on_product.select(request, node("product ", "product_id")),
        named.select(request, node("name ", "key")),
        holders.select(node("product ", "product_id"), node("name ", "key")),
        contested.where("plenty IS NULL AND product_id IS NOT NULL").select(request, node("product ", "product_id")),
        cancels.select(request, node("sale ", "sale_id")),
        carts.join(cancelled, "sale_id", "left_semi").select(request, node("sale ", "sale_id")),
        short_lines.select(node("sale ", "sale_id"), node("product ", "product_id")),
    ]
    links = cut_lineage(reduce(DataFrame.union, links).toDF("a", "b"), "request-links")

    ends = links.select(F.col("a").alias("node")).union(links.select("b"))
    touched = ends.where(F.col("node").startswith("product ")).select(F.substring("node", 9, 20).cast("bigint").alias("product_id")).distinct()
    deleted = on_product.where(channel == DELETE).select("product_id").distinct()
    sold = lines.join(deleted, "product_id", "left_semi").groupBy("product_id").agg(F.count("*").alias("lines"))
    of_sale = short_lines.groupBy("sale_id").agg(F.collect_list(F.struct("product_id", "quantity")).alias("items"))
    of_cart = cart_lists(contested)
    # Only sales that someone cancels are remembered by their id.
    recalled = carts.join(cancelled, "sale_id", "left_semi").select("seq", F.lit(True).alias("recalled")).distinct()
    parts = [
        keyed.join(touched, "product_id", "left_semi").join(sold, "product_id", "left").select(
            "*", node("product ", "product_id").alias("node"), F.lit("product").alias("kind"), F.lit(-1).alias("seq")
        ),
        stored_sales.join(of_sale, "sale_id", "left").select(
            "*", node("sale ", "sale_id").alias("node"), F.lit("sale").alias("kind"), F.lit(-1).alias("seq")
        ),
        live.drop("reason", "cart", "requested_at").join(of_cart, "seq", "left").withColumn("items", F.coalesce("items", F.array().cast(ITEMS)))
        .join(recalled, "seq", "left").withColumn("sale_id", F.when((channel != SELL) | F.col("recalled"), F.col("sale_id"))).drop("recalled")
        .withColumnsRenamed({"channel": "kind", "user_id": "updated_by"}).withColumn("node", request),
    ]
    decided = decide(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts), links)

    verdicts = decided.where("seq IS NOT NULL").select("seq", "reason", "product_id", "available", "requested", "old_stock", "new_stock", F.col("name").alias("stock_name"))
    rejected = asked.where("reason IS NOT NULL").select("seq", "reason")
    outcome = verdicts.unionByName(rejected, allowMissingColumns=True)
    accepted = live.drop("reason", "product_id", "stock").join(verdicts.where("reason IS NULL").drop("reason", "product_id"), "seq")
    accepted = cut_lineage(accepted, "shop-accepted")
    undone = accepted.where(channel == CANCEL).select("sale_id")
    made = accepted.where(channel == SELL)
    new_lines = made.select("sale_id", F.explode("cart").alias("item")).select("sale_id", "item.*").select(*lines.columns)
    total = F.aggregate("cart", F.lit(0).cast("decimal(18,2)"), lambda sum_, x: (sum_ + F.coalesce(x["quantity"] * x["unit_price"], F.lit(0))).cast("decimal(18,2)"))
    new_tickets = made.select("sale_id", "user_id", F.col("requested_at").alias("sold_at"), total.cast(MONEY).alias("total"))

    # Plentiful products were no part of any group: their stock follows from the sales and cancellations.
    moved = new_lines.select("product_id", -F.col("quantity").cast("bigint")).union(
        stored_lines.unionByName(new_lines).join(undone, "sale_id", "left_semi").select("product_id", "quantity")
    ).toDF("product_id", "moved")
    counted = moved.join(touched, "product_id", "left_anti").groupBy("product_id").agg(F.sum("moved").alias("moved"))
    restocked = products.join(counted, "product_id").withColumn("stock", (F.col("stock") + F.col("moved")).cast("int")).drop("moved")
    left = decided.where("seq IS NULL")
    kept = left.where("NOT gone").select("product_id", "name", "price", F.col("new_stock").cast("int").alias("stock"), "updated_by")
    changes = {
        "products": Change(kept.unionByName(restocked), left.select("product_id").union(counted.select("product_id"))),
        "tickets": Change(new_tickets.join(undone, "sale_id", "left_anti"), undone),
        "ticket_lines": Change(new_lines.join(undone, "sale_id", "left_anti"), undone),
    }

    delta = F.col("new_stock") - F.col("old_stock")
    stocked = accepted.where(channel.isin(SET, STEP)).select(
        "seq", "user_id", "requested_at", F.when(delta > 0, F.lit(inventory.INCREASE)).otherwise(F.lit(inventory.DECREASE)).alias("action"),
        inventory._stock_text(F.col("stock_name"), F.col("old_stock"), F.col("new_stock"), delta).alias("description"),
    )
    text = F.format_string("Venta #%d cancelada y stock restaurado", F.col("sale_id"))
    returned = accepted.where(channel == CANCEL).select("seq", "user_id", "requested_at", F.lit(sales.CANCEL).alias("action"), text.alias("description"))
    return _ShopReplay(outcome.select("seq", "reason", "product_id", "available", "requested"), changes, stocked.unionByName(returned))


# ---- the whole log -----------------------------------------------------------------------------


@dataclass
class Replay:
    """One row per request (`seq`, `channel`, `reason`, and for sales the failing line), and the changes."""

    outcome: DataFrame
    changes: dict[str, Change]


def replay_requests(tables: dict[str, DataFrame], requests: DataFrame, bases: dict[str, int] | None = None) -> Replay:
    """Apply requests of all channels in `seq` order to the nine stored tables.

    A request is judged against the tables as all earlier ones left them: a freed product name can be
    taken at once, a cancelled sale no longer keeps its products from being deleted, and a row made
    earlier can be used. `made_by`, if the requests have it, names the `seq` that made the row meant.
    Rejections carry the reasons of the single jobs; an unknown channel is `unknown_channel`. Pass the
    `bases` of the tables before the log began (`id_bases`) to go on with a later part of it.
    """
    bases = bases or id_bases(tables)
    requests = resolve(requests, bases)
    shop = _replay_shop(tables, requests, bases)
    people = replay_member_requests(tables["members"], tables["payments"], tables["plans"], tables["checkins"], requests, bases)
    judged = cut_lineage(people.outcome, "member-outcome")
    accepted = judged.where("reason IS NULL")
    gone = accepted.where("channel = 'eliminar-socio'").select("member_id")
    touched = accepted.where("channel != 'registrar-pago'").select("member_id").distinct()
    sessions = activity.log_sessions(tables["activity_log"], tables["staff"], requests).outcome

    audit = shop.audit.withColumnRenamed("requested_at", "occurred_at").unionByName(
        sessions.where("reason IS NULL").select("seq", "user_id", "occurred_at", "action", "description")
    )
    audit = audit.withColumn("activity_id", F.lit(bases["activity_log"]) + F.col("seq"))
    nothing = lambda name, key: tables[name].select(key).limit(0)
    changes = shop.changes | {
        "members": Change(people.tables["members"].join(touched, "member_id", "left_semi"), touched),
        "payments": Change(people.appended["payments"].join(gone, "member_id", "left_anti"), gone),
        "checkins": Change(tables["checkins"].limit(0), gone),
        "activity_log": Change(audit.select(*tables["activity_log"].columns), nothing("activity_log", "activity_id")),
    }
    known = [*MEMBER_CHANNELS, *SHOP_CHANNELS, *SESSION_CHANNELS]
    unknown = requests.where(~F.col("channel").isin(known)).select("seq", F.lit("unknown_channel").alias("reason"))
    parts = [shop.outcome, judged.select("seq", "reason"), sessions.select("seq", "reason"), unknown]
    outcome = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    outcome = requests.select("seq", "channel").join(outcome, "seq")
    return Replay(cut_lineage(outcome, "replay-outcome"), changes)
