"""Order lifecycle jobs that write: placing a batch of orders and applying a
batch of status changes to the stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from saleshouse.operators import orders as ops
from saleshouse.plans import build
from saleshouse.sources.warehouse import PARTITIONED, Warehouse, in_partitions, materialize


def _missing_from(wh: Warehouse, table: str, rows: DataFrame, key: str) -> DataFrame:
    """Rows of a batch whose ``key`` is not stored in ``table`` yet.

    The stored keys are first narrowed to the batch's keys, so a retry costs one
    semi-join against the table.
    """
    keys = rows.select(key).distinct()
    present = wh.table(table).select(key).join(keys, key, "left_semi").distinct()
    return rows.join(present, key, "left_anti")


def resolve_batch(wh: Warehouse, requests: DataFrame, batch_name: str | None) -> DataFrame:
    """Resolve a batch against the stored tables and keep the result.

    The resolved requests are written before any placement write, so every
    later step reads one fixed snapshot of the lookups.  A batch with a name is
    resolved once; a retry under the same name finds the first result.
    """
    path = f"{wh.root}/_batches/{batch_name or uuid.uuid4().hex}"
    if not wh.has_file(f"{path}/_SUCCESS"):
        if not wh.exists("product_offers"):
            build.store_offers(wh)
        resolved = ops.resolve_requests(requests, wh.table("customers"), wh.table("product_offers"))
        resolved.write.mode("overwrite").parquet(path)
    return wh.spark.read.parquet(path)


def place_orders(wh: Warehouse, requests: DataFrame, batch_name: str | None = None) -> DataFrame:
    """Place a batch of order requests; returns (request_id, outcome) per request.

    Accepted requests append one customer, one order and one item row, in
    that order (parents first).  Each append skips ids already stored, so
    running the batch again, or after a crash midway, leaves each generated
    id present exactly once.  Each request's message is recorded as well.
    """
    resolved = resolve_batch(wh, requests, batch_name)
    wh.append("customers", _missing_from(wh, "customers", ops.placed_customers(resolved), "customer_id"))
    wh.append("orders", _missing_from(wh, "orders", ops.placed_orders(resolved), "order_id"))
    wh.append("order_items", _missing_from(wh, "order_items", ops.placed_order_items(resolved), "order_id"))
    outcomes = ops.order_outcomes(resolved)
    record_outcomes(wh, outcomes)
    return outcomes


def record_outcomes(wh: Warehouse, outcomes: DataFrame) -> None:
    """Append each request's message once to the outcome log."""
    wh.append("request_outcomes", _missing_from(wh, "request_outcomes", outcomes, "request_id"))


def stored_outcomes(wh: Warehouse) -> DataFrame:
    return wh.table("request_outcomes")


def apply_summary_to_stored_orders(wh: Warehouse, summary: DataFrame, restamp: bool = True) -> None:
    """Apply per-order update summaries to the stored orders, rewriting only touched months.

    ``summary`` is read several times and should be a stored table.  The months
    of the summarised orders are a short list; every other month stays as it is.
    """
    orders, (month, _, _) = wh.stored("orders"), PARTITIONED["orders"]
    ids = summary.select("order_id")
    months = [r[0] for r in orders.join(ids, "order_id", "left_semi").select(month).distinct().collect()]
    if months:
        part = orders.where(in_partitions(month, months)).drop(month)
        wh.replace_partitions("orders", ops.apply_update_summary(part, summary, restamp=restamp), months)


def store_status_updates(wh: Warehouse, updates: DataFrame, restamp: bool = True) -> DataFrame:
    """Apply a batch of status changes to the stored orders; returns the stored orders."""
    summary = materialize(ops.order_update_summary(updates), "update-summary")
    apply_summary_to_stored_orders(wh, summary, restamp=restamp)
    return wh.table("orders")


def record_payments(wh: Warehouse, payments: DataFrame) -> None:
    """Append payment rows (order_id, payment_type, installments, payment_value)."""
    wh.append("payments", payments)


def record_reviews(wh: Warehouse, reviews: DataFrame) -> None:
    """Append review rows (order_id, review_id, score)."""
    wh.append("order_reviews", reviews)
