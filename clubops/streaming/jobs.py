"""Structured Streaming versions of the dashboard, the activity feed, check-in ingestion, tills
and checkout.

Every job reads a desk table as a file stream with its declared schema, keeps its progress in a
checkpoint folder, and writes with an exactly-once sink: either Spark's file sink or a
`foreachBatch` that overwrites one folder per batch id, so a retried batch replaces its own output
instead of adding to it. Restarting from the checkpoint resumes after the last committed batch.
Continuous runs refresh every 30 seconds, as the desk's dashboard does; `available_now` drains
what is there and stops.

* `stream_checkins`: drops re-sent check-ins across batches (state keyed by `attendance_id`,
  RocksDB-backed) and appends to a month-partitioned table. Late rows are kept: there is no
  event-time watermark.
* `live_dashboard`: per-day revenue and distinct check-ins, updated in place; late rows update
  their own day. Member and stock tiles come from snapshots on every batch.
* `live_activity_feed`: the newest 50 rows of the week; each batch merges its rows into the kept
  50, so the state never grows.
* `stream_carts`: per-cart click events kept in state (`applyInPandasWithState`), folded with the
  batch cart rules whenever a cart changes.
* `stream_checkout`: decides each batch's carts with the batch checkout against the stock left
  by earlier batches, which is carried from batch to batch as a table.
* `stream_requests`: applies each batch of the request log, all channels together, to the tables as
  the batches before left them, and writes only what changes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    ArrayType,
    DateType,
    TimestampNTZType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from clubops.functions.dates import as_date, midnight
from clubops.operators import activity, carts, members
from clubops.plans.request_replay import id_bases, replay_requests
from clubops.session import cut_lineage, fresh_dir
from clubops.sources import STORED_TABLES, load_tables, read_table
from clubops.sources.change_log import published, read_current, read_outcome, write_changes
from clubops.sources.schemas import MONEY, SCHEMAS, TOTAL
from clubops.sources.sinks import MONTH_COLUMN, path_exists, with_month

REFRESH = "30 seconds"
FEED_SIZE = 50


def table_stream(spark: SparkSession, source: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream a table's files: the folder `source/name.parquet`, or the file of that name in `source`."""
    folder = f"{source.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path_exists(spark, folder) and _is_dir(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=REFRESH)


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def _read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All batch folders of a per-batch output, with their `batch_id` (empty when none yet)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], StructType([*schema.fields, StructField("batch_id", LongType())]))
    return spark.read.schema(schema).parquet(root).withColumn("batch_id", F.col("batch_id").cast("bigint"))


def _latest_batch(spark: SparkSession, root: str, schema: StructType, before: int) -> DataFrame | None:
    """The output of the newest batch below `before`, or None when there is none.

    Batch ids run consecutively, so the previous batch's folder is read directly; only when it is
    missing are the batch folders listed.
    """
    if not path_exists(spark, root):
        return None
    previous = _batch_dir(root, before - 1)
    if before > 0 and path_exists(spark, previous):
        return spark.read.schema(schema).parquet(previous)
    done = spark.read.schema(schema).parquet(root).select(F.col("batch_id").cast("bigint")).where(
        F.col("batch_id") < before
    )
    last = done.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return spark.read.schema(schema).parquet(_batch_dir(root, last))


# ---- check-in ingestion -------------------------------------------------------------------------


def stream_checkins(
    checkins: DataFrame, target: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Append each distinct check-in once to a month-partitioned Parquet table."""
    _use_rocksdb(checkins.sparkSession)
    clean = with_month(checkins.dropDuplicates(["attendance_id"]), "checkins")
    writer = (
        clean.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(MONTH_COLUMN)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start(target)


def read_checkins(spark: SparkSession, target: str) -> DataFrame:
    with_partition = StructType([*SCHEMAS["checkins"].fields, StructField(MONTH_COLUMN, DateType())])
    return spark.read.schema(with_partition).parquet(target).drop(MONTH_COLUMN)


def stream_checkins_query(spark: SparkSession, path: str) -> DataFrame:
    """Drain the check-in stream of a folder into a fresh table and read it back."""
    root = fresh_dir(spark, "stream-checkins")
    stream_checkins(table_stream(spark, path, "checkins"), f"{root}/table", f"{root}/checkpoint", True).awaitTermination()
    return read_checkins(spark, f"{root}/table")


# ---- dashboard tiles ----------------------------------------------------------------------------

_DAY_TILES = StructType(
    [
        StructField("report_day", DateType()),
        StructField("revenue", TOTAL),
        StructField("checkins", LongType()),
    ]
)


def day_tiles(tickets: DataFrame, checkins: DataFrame) -> DataFrame:
    """Streaming per-day revenue and distinct check-ins (a re-sent check-in counts once)."""
    _use_rocksdb(tickets.sparkSession)
    sold = tickets.select(
        F.to_date("sold_at").alias("report_day"), F.col("total").cast(TOTAL).alias("amount"), F.lit(0).alias("visit")
    )
    visits = checkins.dropDuplicates(["attendance_id"]).select(
        F.to_date("checked_in_at").alias("report_day"), F.lit(None).cast(TOTAL).alias("amount"), F.lit(1).alias("visit")
    )
    return (
        sold.unionByName(visits)
        .groupBy("report_day")
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("revenue"),
            F.sum("visit").cast("bigint").alias("checkins"),
        )
    )


def live_dashboard(
    tickets: DataFrame,
    checkins: DataFrame,
    snapshots: dict[str, DataFrame],
    as_of: str | dt.date,
    target: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep `target/days` (per-day tiles) and `target/tiles` (member and stock tiles) current.

    Each batch writes the days it changed into its own folder; the current value of a day is the
    one from its newest batch (`read_live_days`).
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(f"{target}/days", batch_id))
        t = snapshots
        stats = members.member_stats(t["members"], t["payments"], as_of).select("active")
        stock = t["products"].agg(F.count_if(F.col("stock") > 0).alias("in_stock"))
        stats.crossJoin(stock).write.mode("overwrite").parquet(_batch_dir(f"{target}/tiles", batch_id))

    writer = (
        day_tiles(tickets, checkins)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _trigger(writer, available_now).start()


def read_live_days(spark: SparkSession, target: str) -> DataFrame:
    days = _read_batches(spark, f"{target}/days", _DAY_TILES)
    newest = days.groupBy("report_day").agg(F.max_by(F.struct("revenue", "checkins"), "batch_id").alias("t"))
    return newest.select("report_day", "t.revenue", "t.checkins")


def read_live_tiles(spark: SparkSession, target: str) -> DataFrame:
    """The member and stock tiles written by the newest batch (`active`, `in_stock`)."""
    tiles = _read_batches(spark, f"{target}/tiles", StructType([StructField("active", LongType()), StructField("in_stock", LongType())]))
    last = tiles.agg(F.max("batch_id")).first()[0]
    return tiles.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def live_dashboard_query(spark: SparkSession, path: str) -> DataFrame:
    root = fresh_dir(spark, "live-dashboard")
    snapshots = {n: read_table(spark, path, n) for n in ("members", "payments", "products")}
    live_dashboard(
        table_stream(spark, path, "tickets"),
        table_stream(spark, path, "checkins"),
        snapshots,
        dt.date(2024, 1, 30),
        f"{root}/out",
        f"{root}/checkpoint",
        True,
    ).awaitTermination()
    return read_live_days(spark, f"{root}/out")


# ---- activity feed ------------------------------------------------------------------------------

_FEED = StructType(
    [
        StructField("activity_id", LongType()),
        StructField("occurred_at", TimestampNTZType()),
        StructField("action", StringType()),
        StructField("description", StringType()),
        StructField("user_id", LongType()),
    ]
)


def live_activity_feed(
    activity_log: DataFrame,
    staff: DataFrame,
    since: dt.datetime,
    target: str,
    checkpoint: str,
    size: int = FEED_SIZE,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the newest `size` rows at or after `since` in `target`, one folder per batch."""
    spark = activity_log.sparkSession
    order = [F.col("occurred_at").desc(), F.col("activity_id").desc()]

    def merge(batch: DataFrame, batch_id: int) -> None:
        kept = _latest_batch(spark, target, _FEED, batch_id)
        fresh = batch.where(F.col("occurred_at") >= F.lit(since).cast("timestamp_ntz")).select(*_FEED.fieldNames())
        pool = fresh if kept is None else kept.unionByName(fresh)
        pool.dropDuplicates(["activity_id"]).orderBy(*order).limit(size).write.mode("overwrite").parquet(
            _batch_dir(target, batch_id)
        )

    writer = activity_log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, available_now).start()


def read_live_feed(spark: SparkSession, target: str, staff: DataFrame) -> DataFrame:
    done = _read_batches(spark, target, _FEED)
    last = done.agg(F.max("batch_id")).first()[0]
    kept = done.where(F.col("batch_id") == F.lit(last)) if last is not None else done
    ranked = kept.withColumn(
        "row_rank", F.row_number().over(Window.orderBy(F.col("occurred_at").desc(), F.col("activity_id").desc()))
    )
    names = staff.select("user_id", F.col("name").alias("user_name"))
    return ranked.join(names, "user_id", "left").select(
        F.col("row_rank").cast("bigint"), "activity_id", "occurred_at", "action", "description", "user_id", "user_name"
    )


def live_activity_feed_query(spark: SparkSession, path: str) -> DataFrame:
    root = fresh_dir(spark, "live-feed")
    staff = read_table(spark, path, "staff")
    since = midnight(as_date("2024-01-30") - dt.timedelta(days=activity.PERIOD_DAYS["semana"]))
    live_activity_feed(
        table_stream(spark, path, "activity_log"), staff, since, f"{root}/out", f"{root}/checkpoint", available_now=True
    ).awaitTermination()
    return read_live_feed(spark, f"{root}/out", staff)


# ---- till carts ---------------------------------------------------------------------------------

_CART_STATE = StructType(
    [
        StructField("seq", ArrayType(LongType())),
        StructField("op", ArrayType(StringType())),
        StructField("product_id", ArrayType(LongType())),
        StructField("qty", ArrayType(IntegerType())),
        StructField("stock", ArrayType(IntegerType())),
        StructField("price", ArrayType(StringType())),
    ]
)
_CART_LINE = StructType(
    [
        StructField("product_id", LongType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", StringType()),
    ]
)
_CART_OUT = StructType([StructField("cart_id", LongType()), StructField("lines", ArrayType(_CART_LINE))])


def fold_clicks(events: list[tuple]) -> list[tuple]:
    """Final lines of one cart from its events (seq, op, product_id, qty, stock, price).

    `stock` is None for a product missing from the catalogue. Same rules as the batch
    `build_carts`: add needs a sellable product and stops at stock; change and set touch only an
    existing line and ignore values above stock; values at or below zero remove the line.
    """
    lines: dict = {}
    for _, op, pid, qty, stock, price in sorted(events, key=lambda e: e[0]):
        have = pid in lines
        if op == "clear":
            lines.clear()
        elif op == "remove":
            lines.pop(pid, None)
        elif op == "add":
            if stock is None or stock <= 0:
                continue
            if not have:
                lines[pid] = [1, price]
            elif lines[pid][0] < stock:
                lines[pid][0] += 1
        elif op == "change" and have and qty is not None:
            new = lines[pid][0] + qty
            if new <= 0:
                del lines[pid]
            elif new <= stock:
                lines[pid][0] = new
        elif op == "set" and have:
            if qty is None or qty <= 0:
                del lines[pid]
            elif qty <= stock:
                lines[pid][0] = qty
    return [(pid, q, price) for pid, (q, price) in lines.items()]


def _cart_update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    cart_id = key[0]
    columns = ["seq", "op", "product_id", "qty", "stock", "price"]
    seen: dict[int, tuple] = {}
    if state.exists:
        old = state.get
        for row in zip(*old):
            seen[row[0]] = tuple(row)
    for pdf in batches:
        for row in pdf[columns].itertuples(index=False):
            values = tuple(None if pd.isna(v) else v for v in row)
            seen[int(values[0])] = (
                int(values[0]),
                values[1],
                None if values[2] is None else int(values[2]),
                None if values[3] is None else int(values[3]),
                None if values[4] is None else int(values[4]),
                values[5],
            )
    events = sorted(seen.values(), key=lambda e: e[0])
    clears = [e[0] for e in events if e[1] == "clear"]
    if clears:
        events = [e for e in events if e[0] >= clears[-1]]
    state.update(tuple(list(col) for col in zip(*events)) if events else ([], [], [], [], [], []))
    lines = fold_clicks(events)
    yield pd.DataFrame({"cart_id": [cart_id], "lines": [[{"product_id": p, "quantity": q, "unit_price": pr} for p, q, pr in lines]]})


def stream_carts(
    cart_events: DataFrame, products: DataFrame, target: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep each open cart's lines current; each batch writes the carts it changed."""
    catalogue = products.select("product_id", "stock", F.col("price").cast("string").alias("price"))
    enriched = cart_events.join(catalogue, "product_id", "left").select(
        "cart_id", "seq", "op", "product_id", "qty", "stock", "price"
    )
    updates = enriched.groupBy("cart_id").applyInPandasWithState(
        _cart_update, _CART_OUT, _CART_STATE, "update", GroupStateTimeout.NoTimeout
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(target, batch_id))

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now).start()


def read_live_carts(spark: SparkSession, target: str) -> DataFrame:
    done = _read_batches(spark, target, _CART_OUT)
    newest = done.groupBy("cart_id").agg(F.max_by("lines", "batch_id").alias("lines"))
    return newest.select("cart_id", F.posexplode("lines").alias("pos", "line")).select(
        "cart_id",
        (F.col("pos") + 1).cast("int").alias("row_rank"),
        F.col("line.product_id").alias("product_id"),
        F.col("line.quantity").alias("quantity"),
        F.col("line.unit_price").cast(MONEY).alias("unit_price"),
    )


def stream_carts_query(spark: SparkSession, path: str) -> DataFrame:
    root = fresh_dir(spark, "stream-carts")
    products = read_table(spark, path, "products")
    stream_carts(table_stream(spark, path, "cart_events"), products, f"{root}/out", f"{root}/checkpoint", True).awaitTermination()
    return read_live_carts(spark, f"{root}/out")


# ---- checkout -----------------------------------------------------------------------------------

_STOCK = StructType([StructField("product_id", LongType()), StructField("stock", IntegerType())])
_OUTCOME = StructType(
    [
        StructField("seq", LongType()),
        StructField("reason", StringType()),
        StructField("product_id", LongType()),
        StructField("available", IntegerType()),
        StructField("requested", IntegerType()),
        StructField("total", TOTAL),
    ]
)


def stream_checkout(
    requests: DataFrame,
    products: DataFrame,
    tickets: DataFrame,
    ticket_lines: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Decide `procesar-venta` carts batch by batch, carrying the remaining stock between batches.

    Batch N reads the stock table written by the newest earlier batch (the catalogue for the
    first), decides its carts with the batch checkout, and writes its outcome, the rejected carts with
    their reasons, new tickets and lines, and the stock left, all under folders named by N.
    """
    spark = requests.sparkSession

    def decide(batch: DataFrame, batch_id: int) -> None:
        carried = _latest_batch(spark, f"{target}/stock", _STOCK, batch_id)
        current = products if carried is None else products.drop("stock").join(carried, "product_id")
        current = current.select("product_id", "name", "price", "stock", "updated_by")
        result = carts.checkout(tickets, ticket_lines, current, batch)
        result.outcome.write.mode("overwrite").parquet(_batch_dir(f"{target}/outcome", batch_id))
        result.rejected.write.mode("overwrite").parquet(_batch_dir(f"{target}/rejected", batch_id))
        result.appended["tickets"].write.mode("overwrite").parquet(_batch_dir(f"{target}/tickets", batch_id))
        result.appended["ticket_lines"].write.mode("overwrite").parquet(_batch_dir(f"{target}/ticket_lines", batch_id))
        result.tables["products"].select("product_id", "stock").write.mode("overwrite").parquet(
            _batch_dir(f"{target}/stock", batch_id)
        )

    carts_only = requests.where(F.col("channel") == "procesar-venta")
    writer = carts_only.writeStream.option("checkpointLocation", checkpoint).foreachBatch(decide)
    return _trigger(writer, available_now).start()


def read_checkout_outcome(spark: SparkSession, target: str) -> DataFrame:
    done = _read_batches(spark, f"{target}/outcome", _OUTCOME)
    return done.drop("batch_id")


def stream_checkout_query(spark: SparkSession, path: str) -> DataFrame:
    root = fresh_dir(spark, "stream-checkout")
    t = {n: read_table(spark, path, n) for n in ("products", "tickets", "ticket_lines")}
    stream_checkout(
        table_stream(spark, path, "requests"),
        t["products"],
        t["tickets"],
        t["ticket_lines"],
        f"{root}/out",
        f"{root}/checkpoint",
        True,
    ).awaitTermination()
    return read_checkout_outcome(spark, f"{root}/out")


# ---- the whole request log ----------------------------------------------------------------------


def stream_requests(
    requests: DataFrame, tables: dict[str, DataFrame], target: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Apply the request log as it arrives and keep all tables current under `target`.

    `tables` are the nine tables from before the log's first request and stay as they are. Files must
    arrive in the order of `seq`; how the log is cut into batches then makes no difference. Read the
    tables with `change_log.read_current` and the requests' reasons with `change_log.read_outcome`. A
    batch that was published before a stop is not applied again.
    """
    spark = requests.sparkSession
    bases = id_bases(tables)

    def decide(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= published(spark, target):
            return
        replay = replay_requests(read_current(tables, target, batch_id - 1), cut_lineage(batch, "request-batch"), bases)
        write_changes(replay.changes, replay.outcome, target, batch_id)

    writer = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(decide)
    return _trigger(writer, available_now).start()


def stream_requests_query(spark: SparkSession, path: str) -> DataFrame:
    root = fresh_dir(spark, "stream-requests")
    tables = load_tables(spark, path, STORED_TABLES)
    stream_requests(table_stream(spark, path, "requests"), tables, f"{root}/out", f"{root}/checkpoint", True).awaitTermination()
    return read_outcome(spark, f"{root}/out")
