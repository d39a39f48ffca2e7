"""Continuous jobs.

Stateful work keeps its state where it survives executor loss and restarts:
in the query's checkpoint (de-duplication, window counts) or in stored
tables (per-order update summaries, placed ids), and every micro-batch
function is idempotent, so a batch replayed after a crash changes nothing
twice.  Jobs that write base tables also append one row per micro-batch to
the warehouse's change log, which the sales refresher reads as a stream.
"""

from __future__ import annotations

import datetime as _dt
import threading

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleshouse.functions.text import canonical_status, is_status
from saleshouse.operators import orders as ops
from saleshouse.plans import build, lifecycle
from saleshouse.schemas import REQUEST_SCHEMA, UPDATE_SCHEMA
from saleshouse.sources.warehouse import PARTITIONED, Warehouse, in_partitions, materialize
from saleshouse.streaming.sources import CHANGE_SCHEMA, change_stream

UPDATE_STATE = "order_update_state"
DELIVERY_EVENTS = "delivery_events"
OUTCOME_EVENTS = "request_outcome_events"
UNIQUE_REQUESTS = "unique_requests"
UNIQUE_UPDATES = "unique_updates"
SHIPMENTS = "shipments"

DELIVERY_EVENT_COLUMNS = "update_id long, order_id string, day date"
OUTCOME_EVENT_COLUMNS = "request_id long, requested_at timestamp_ntz, outcome string"
SHIPMENT_COLUMNS = "update_id long, order_id string, delivered_at timestamp_ntz, shipped_at timestamp_ntz"


def change_log_path(wh: Warehouse) -> str:
    return f"{wh.root}/_changes"


def checkpoint_path(wh: Warehouse, job: str) -> str:
    return f"{wh.root}/_streams/{job}/checkpoint"


def _note_change(wh: Warehouse, source: str, epoch: int, rows: int) -> None:
    """Append one change-log row; the refresher treats any new row as a change."""
    wh.spark.createDataFrame([(source, epoch, rows)], CHANGE_SCHEMA).write.mode("append").parquet(change_log_path(wh))


def _start(df: DataFrame, wh: Warehouse, job: str, fn, available_now: bool, every: str | None) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint_path(wh, job)).foreachBatch(fn)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def _kept(wh: Warehouse, name: str, columns: str) -> DataFrame:
    """The rows that a stream has stored under ``name`` so far; none before its first row."""
    path = f"{wh.root}/{name}"
    return wh.spark.read.schema(columns).parquet(path) if wh.has_file(path) else wh.spark.createDataFrame([], columns)


def _unseen(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not stored yet; the stored keys are first narrowed to the batch's."""
    return rows.join(stored.select(key).join(rows.select(key), key, "left_semi"), key, "left_anti")


# Placing orders ------------------------------------------------------------

def stream_orders(wh: Warehouse, requests: DataFrame, available_now: bool = False,
                  every: str | None = None) -> StreamingQuery:
    """Place orders as requests arrive.

    Each micro-batch drops requests whose id already has a recorded outcome
    (redelivered in an earlier batch), then runs the batch placement, which
    skips ids already stored.  Final outcomes and stored rows equal one batch
    placement over all requests.
    """

    def place(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        reqs = _unseen(ops.unique_requests(batch), lifecycle.stored_outcomes(wh), "request_id")
        outcomes = lifecycle.place_orders(wh, reqs, batch_name=f"orders-{epoch}")
        placed = outcomes.filter(F.col("outcome") == F.lit(ops.PLACED)).count()
        if placed:
            _note_change(wh, "orders", epoch, placed)

    return _start(requests, wh, "orders", place, available_now, every)


# Applying status changes ---------------------------------------------------

def stream_status_updates(wh: Warehouse, updates: DataFrame, available_now: bool = False,
                          every: str | None = None) -> StreamingQuery:
    """Stamp deliveries as status changes arrive.

    The per-order update summary (latest update, first and last delivery) is
    kept in a stored table, split by a hash of the order.  Each micro-batch
    merges its updates into the parts it touches, then applies the merged
    summaries to the stored orders, rewriting only their purchase months.
    Merging is order-free and idempotent, so late updates are ordered by their
    time and a replayed batch changes nothing.
    """

    def apply(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        fresh = materialize(ops.order_update_summary(batch), "update-summary")
        bucket, _, bucket_of = PARTITIONED[UPDATE_STATE]
        buckets = [r[0] for r in fresh.select(F.expr(bucket_of)).distinct().collect()]
        state = wh.stored(UPDATE_STATE).where(in_partitions(bucket, buckets)).drop(bucket)
        wh.replace_partitions(UPDATE_STATE, ops.merge_update_summaries(state, fresh), buckets)
        merged = wh.stored(UPDATE_STATE).where(in_partitions(bucket, buckets)).drop(bucket)
        merged = materialize(merged.join(fresh, "order_id", "left_semi"), "merged-updates")
        lifecycle.apply_summary_to_stored_orders(wh, merged)
        wh.remove_superseded(UPDATE_STATE)
        _note_change(wh, "status_updates", epoch, 1)

    return _start(updates, wh, "status_updates", apply, available_now, every)


# Keeping sales fresh ---------------------------------------------------------

class RefreshEnded(Exception):
    """A change came after the refresher's end time; it stays in the change log for the next start."""


def stream_sales_refresh(wh: Warehouse, every: str = "5 minutes", until: _dt.datetime | None = None,
                         available_now: bool = False, clock=_dt.datetime.now) -> StreamingQuery:
    """Rebuild ``sales`` on a fixed cadence while base tables change.

    The query reads the change log; a tick that sees new change rows
    rebuilds the table, republishes the marts and appends the log line with
    the tick time.  A tick with no change runs no micro-batch, so it appends
    nothing.  At ``until`` (default: one day after start) the query stops by
    itself.  A tick that still begins later ends the query with
    :class:`RefreshEnded` before any work, so its changes are not used up and
    the next start sees them.
    """
    end = until or (clock() + _dt.timedelta(days=1))
    if not wh.has_file(change_log_path(wh)):  # a warehouse without changes yet
        wh.spark.createDataFrame([], CHANGE_SCHEMA).write.mode("append").parquet(change_log_path(wh))

    def tick(batch: DataFrame, epoch: int) -> None:
        now = clock().replace(microsecond=0)
        if now > end:
            raise RefreshEnded(f"the refresher ended at {end}")
        if not batch.isEmpty():
            build.refresh_sales(wh, now)

    query = _start(change_stream(wh.spark, change_log_path(wh)), wh, "sales_refresh", tick, available_now, every)
    timer = threading.Timer(max(0.0, (end - clock()).total_seconds()), query.stop)
    timer.daemon = True
    if not available_now:
        timer.start()
    return query


# Stream views -----------------------------------------------------------------

def _add_to(wh: Warehouse, name: str, rows: DataFrame, available_now: bool, every: str | None) -> StreamingQuery:
    """Append a stream's rows to a Parquet table, each exactly once."""
    return (
        rows.writeStream.format("parquet")
        .option("path", f"{wh.root}/{name}")
        .option("checkpointLocation", checkpoint_path(wh, name))
        .outputMode("append")
        .trigger(**({"availableNow": True} if available_now else {"processingTime": every or "1 minute"}))
        .start()
    )


def stream_unique_requests(wh: Warehouse, requests: DataFrame, available_now: bool = False,
                           every: str | None = None) -> StreamingQuery:
    """Drop redelivered requests; seen ids live in the query's state store.

    Output: a Parquet table ``unique_requests`` appended once per new id.
    """
    return _add_to(wh, UNIQUE_REQUESTS, requests.dropDuplicates(["request_id"]), available_now, every)


def stream_unique_updates(wh: Warehouse, updates: DataFrame, available_now: bool = False,
                          every: str | None = None) -> StreamingQuery:
    """Drop redelivered status changes; the rest goes to the Parquet table ``unique_updates``."""
    return _add_to(wh, UNIQUE_UPDATES, updates.dropDuplicates(["update_id"]), available_now, every)


def stream_shipping_times(wh: Warehouse, updates: DataFrame, limit: str = "30 days", lateness: str | None = None,
                          available_now: bool = False, every: str | None = None) -> StreamingQuery:
    """Match each delivery with the shippings of its order in the time before it, as both arrive.

    The stream of shippings is joined with the stream of deliveries; what came
    first waits in the query's state for the other, in any order of arrival.
    Without ``lateness`` nothing is ever too late and the state keeps all
    shippings and deliveries; with it, updates that come later than that may be
    dropped and the state stays small.  :func:`shipping_times` picks the latest
    shipping of each delivery.
    """
    if lateness:
        updates = updates.withWatermark("updated_at", lateness)
    unique = updates.dropDuplicates(["update_id", "updated_at"] if lateness else ["update_id"])
    shipped = unique.where(is_status(F.col("new_status"), "shipped")).select(
        F.col("order_id").alias("shipped_order"), F.col("updated_at").alias("shipped_at")
    )
    delivered = unique.where(is_status(F.col("new_status"), "delivered")).select(
        "update_id", "order_id", F.col("updated_at").alias("delivered_at")
    )
    in_time = F.expr(f"shipped_order = order_id AND shipped_at <= delivered_at AND shipped_at >= delivered_at - INTERVAL {limit}")
    matched = delivered.join(shipped, in_time).drop("shipped_order")
    return _add_to(wh, SHIPMENTS, matched, available_now, every)


def shipping_times(wh: Warehouse) -> DataFrame:
    """Each matched delivery with its latest shipping and the days between them."""
    latest = _kept(wh, SHIPMENTS, SHIPMENT_COLUMNS).groupBy("update_id", "order_id", "delivered_at").agg(
        F.max("shipped_at").alias("shipped_at")
    )
    days = F.timestamp_diff("MICROSECOND", F.col("shipped_at"), F.col("delivered_at")) / F.lit(86400e6)
    return latest.select("update_id", "order_id", "shipped_at", "delivered_at", days.alias("days"))


def _span(time: str, seconds: int) -> Column:
    """The number of the time span of so many seconds that a moment lies in."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("MICROSECOND", start, F.col(time)) / F.lit(seconds * 1_000_000))


def request_sessions(requests: DataFrame, gap: _dt.timedelta = _dt.timedelta(days=7)) -> DataFrame:
    """Each person's requests in sessions: a request joins the one before if it follows within ``gap``.

    ``requests`` are unique; those without a person are left out.  Requests in one
    time span as long as the gap always belong together, so only one row per person
    and span is put in order, however many requests a person makes.
    """
    seconds = int(gap.total_seconds())
    named = requests.where("unique_id <> ''").withColumn("span", _span("requested_at", seconds))
    spans = named.groupBy("unique_id", "span").agg(
        F.min("requested_at").alias("first"), F.max("requested_at").alias("last"), F.count(F.lit(1)).alias("requests")
    )
    person = Window.partitionBy("unique_id").orderBy("span")
    before = F.lag("last").over(person)
    starts = F.when(before.isNull() | (F.timestamp_diff("MICROSECOND", before, F.col("first")) > seconds * 1_000_000), F.col("span"))
    spans = spans.withColumn("starts", starts).withColumn("session", F.last("starts", ignorenulls=True).over(person))
    sessions = spans.groupBy("unique_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("requests").alias("requests")
    )
    wanted = named.where("product_id IS NOT NULL").select("unique_id", "span", "product_id").distinct()
    wanted = wanted.join(spans.select("unique_id", "span", "session"), ["unique_id", "span"])
    products = wanted.select("unique_id", "session", "product_id").distinct().groupBy("unique_id", "session").agg(
        F.count(F.lit(1)).alias("products")
    )
    return sessions.join(products, ["unique_id", "session"], "left").select(
        "unique_id", "session_start", "session_end", "requests", F.coalesce("products", F.lit(0).cast("long")).alias("products")
    )


def stuck_orders(updates: DataFrame, wait: _dt.timedelta = _dt.timedelta(days=14)) -> DataFrame:
    """The first time each open order saw no status change for longer than ``wait``.

    ``updates`` are unique.  An order that moved on afterwards stays in the list.
    Within a time span as long as the wait no order gets stuck, so only one row
    per order and span is put in order.
    """
    seconds = int(wait.total_seconds())
    latest = updates.agg(F.max("updated_at")).scalar()
    spans = updates.groupBy("order_id", _span("updated_at", seconds).alias("span")).agg(
        F.min("updated_at").alias("first"), F.max(F.struct("updated_at", "update_id", "new_status")).alias("last")
    )
    following = F.coalesce(F.lead("first").over(Window.partitionBy("order_id").orderBy("span")), latest)
    idle = F.timestamp_diff("MICROSECOND", F.col("last.updated_at"), following) > seconds * 1_000_000
    ended = F.coalesce(canonical_status(F.col("last.new_status")).isin("delivered", "canceled", "unavailable"), F.lit(False))
    stuck = spans.withColumn("stuck", idle & ~ended).where("stuck").groupBy("order_id").agg(F.min("last").alias("last"))
    return stuck.select("order_id", F.col("last.new_status").alias("status"), F.col("last.updated_at").alias("stuck_since"))


def _request_outcomes(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """(request_id, requested_at, outcome) for a batch, resolved against the stored tables.

    Only existence matters here, so the lookups are semi-joins of the
    stored persons and products narrowed to the batch's keys.
    """
    reqs = ops.unique_requests(requests)
    persons = reqs.filter(F.col("unique_id").isNotNull() & (F.col("unique_id") != "")).select("unique_id").distinct()
    wanted = reqs.filter(F.col("product_id").isNotNull() & (F.col("product_id") != "")).select("product_id").distinct()
    known_persons = (
        wh.table("customers").select("unique_id").join(persons, "unique_id", "left_semi").distinct()
        .withColumn("known_person", F.lit(True))
    )
    known_products = (
        wh.table("products").select("product_id").join(wanted, "product_id", "left_semi").distinct()
        .withColumn("known_product", F.lit(True))
    )
    return (
        reqs.join(known_persons, "unique_id", "left")
        .join(known_products, "product_id", "left")
        .select(
            "request_id",
            "requested_at",
            F.coalesce(F.col("known_person"), F.lit(False)).alias("known_person"),
            F.coalesce(F.col("known_product"), F.lit(False)).alias("known_product"),
        )
        .select("request_id", "requested_at", ops.outcome_column().alias("outcome"))
    )


def stream_request_outcome_counts(wh: Warehouse, requests: DataFrame, available_now: bool = False,
                                  every: str | None = None) -> StreamingQuery:
    """Keep every request's outcome once; hourly counts by event time are aggregated on read.

    Each micro-batch resolves its new requests against the stored customers
    and products, narrowed to the batch's keys, drops ids already stored
    (redeliveries in earlier batches) and appends (request_id, requested_at,
    outcome).  :func:`request_outcome_counts` then counts requests per
    one-hour event-time window and outcome.  Nothing is dropped for
    lateness: a late request lands in its own hour whenever it arrives.
    """
    path = f"{wh.root}/{OUTCOME_EVENTS}"

    def keep(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        fresh = _request_outcomes(wh, batch)
        if wh.has_file(path):
            fresh = _unseen(fresh, wh.spark.read.parquet(path), "request_id")
        fresh.write.mode("append").parquet(path)

    return _start(requests, wh, "request_outcome_counts", keep, available_now, every)


def stream_daily_deliveries(wh: Warehouse, updates: DataFrame, available_now: bool = False,
                            every: str | None = None) -> StreamingQuery:
    """Keep the distinct delivery events; daily counts are aggregated on read.

    Each micro-batch appends its delivered updates whose id is not stored
    yet, so redelivered events count once.  :func:`daily_deliveries` then
    counts deliveries and distinct orders per day over the stored events;
    an exact distinct count per day cannot live in a streaming aggregate.
    """
    path = f"{wh.root}/{DELIVERY_EVENTS}"

    def keep(batch: DataFrame, epoch: int) -> None:
        fresh = (
            ops.unique_updates(batch)
            .filter(is_status(F.col("new_status"), "delivered"))
            .select("update_id", "order_id", F.to_date("updated_at").alias("day"))
        )
        if wh.has_file(path):
            fresh = _unseen(fresh, wh.spark.read.parquet(path), "update_id")
        fresh.write.mode("append").parquet(path)

    return _start(updates, wh, "daily_deliveries", keep, available_now, every)


def daily_deliveries(wh: Warehouse) -> DataFrame:
    """Deliveries and distinct orders per day over the stored delivery events."""
    return (
        _kept(wh, DELIVERY_EVENTS, DELIVERY_EVENT_COLUMNS)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count_distinct("order_id").alias("orders"))
    )


def unique_requests(wh: Warehouse) -> DataFrame:
    return wh.spark.read.schema(REQUEST_SCHEMA).parquet(f"{wh.root}/{UNIQUE_REQUESTS}")


def unique_updates(wh: Warehouse) -> DataFrame:
    return wh.spark.read.schema(UPDATE_SCHEMA).parquet(f"{wh.root}/{UNIQUE_UPDATES}")


def request_outcome_counts(wh: Warehouse) -> DataFrame:
    """Requests per (one-hour event-time window, outcome) over the stored request outcomes."""
    return (
        _kept(wh, OUTCOME_EVENTS, OUTCOME_EVENT_COLUMNS)
        .groupBy(F.window("requested_at", "1 hour").start.alias("window_start"), "outcome")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


# Reference SQL (DuckDB dialect) for the stream views, over the typed tables
# and the event tables.
UNIQUE_REQUESTS_SQL = "SELECT DISTINCT request_id, unique_id, product_id, requested_at FROM order_requests"

REQUEST_OUTCOME_COUNTS_SQL = """
SELECT date_trunc('hour', requested_at) AS window_start,
       CASE WHEN NOT known_person THEN 'Customer does not exist.'
            WHEN NOT known_product THEN 'Product does not exist.'
            ELSE 'Order has been placed successfully' END AS outcome,
       count(*) AS requests
FROM resolved GROUP BY 1, 2"""

DAILY_DELIVERIES_SQL = """
SELECT CAST(updated_at AS DATE) AS day, count(DISTINCT update_id) AS deliveries, count(DISTINCT order_id) AS orders
FROM status_updates WHERE lower(strip_accents(new_status)) = 'delivered'
GROUP BY 1"""


SHIPPING_TIMES_SQL = """
SELECT d.update_id, d.order_id, max(s.updated_at) AS shipped_at, d.updated_at AS delivered_at,
       (epoch_us(d.updated_at) - epoch_us(max(s.updated_at))) / 86400e6 AS days
FROM (SELECT DISTINCT * FROM status_updates WHERE lower(strip_accents(new_status)) = 'delivered') d
JOIN status_updates s ON s.order_id = d.order_id AND lower(strip_accents(s.new_status)) = 'shipped'
  AND s.updated_at <= d.updated_at AND s.updated_at >= d.updated_at - INTERVAL 30 DAY
GROUP BY d.update_id, d.order_id, d.updated_at"""

REQUEST_SESSIONS_SQL = """
SELECT unique_id, min(requested_at) AS session_start, max(requested_at) AS session_end, count(*) AS requests,
       count(DISTINCT product_id) AS products
FROM (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY unique_id ORDER BY requested_at, request_id) AS session
      FROM (SELECT *, coalesce(requested_at - lag(requested_at) OVER (PARTITION BY unique_id ORDER BY requested_at, request_id)
                               > INTERVAL 7 DAY, true) AS starts
            FROM (SELECT DISTINCT * FROM order_requests WHERE unique_id <> '') u) p) s
GROUP BY unique_id, session"""

STUCK_ORDERS_SQL = """
SELECT order_id, first(new_status ORDER BY updated_at, update_id) AS status,
       first(updated_at ORDER BY updated_at, update_id) AS stuck_since
FROM (SELECT *, coalesce(lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at, update_id),
                         (SELECT max(updated_at) FROM status_updates)) AS following
      FROM (SELECT DISTINCT * FROM status_updates) u) n
WHERE lower(strip_accents(new_status)) NOT IN ('delivered', 'canceled', 'unavailable')
  AND following - updated_at > INTERVAL 14 DAY
GROUP BY order_id"""
