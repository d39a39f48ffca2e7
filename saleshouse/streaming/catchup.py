"""Catch-up runs of the continuous jobs.

Each function builds a fresh warehouse under the shared work root, loads the
exports it needs, runs the continuous job over everything currently in the
export folder (``availableNow``: as many micro-batches as the files give,
then stop) and returns what the job stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleshouse.operators.sales import build_sales
from saleshouse.plans import build, lifecycle
from saleshouse.sources.warehouse import Warehouse
from saleshouse.streaming import jobs
from saleshouse.streaming.sources import request_stream, update_stream

REQUEST_FILES = "order_requests.parquet"
UPDATE_FILES = "status_updates.parquet"


def _warehouse(spark: SparkSession, export_dir: str, tables: tuple[str, ...]) -> Warehouse:
    wh = Warehouse.fresh(spark)
    wh.ensure()
    for t in tables:
        build.load_table(wh, export_dir, t)
    return wh


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stream_orders(spark: SparkSession, export_dir: str) -> DataFrame:
    wh = _warehouse(spark, export_dir, build.BASE_TABLES)
    _drain(jobs.stream_orders(wh, request_stream(spark, export_dir, REQUEST_FILES), available_now=True))
    return lifecycle.stored_outcomes(wh)


def stream_status_updates(spark: SparkSession, export_dir: str) -> DataFrame:
    wh = _warehouse(spark, export_dir, ("orders",))
    _drain(jobs.stream_status_updates(wh, update_stream(spark, export_dir, UPDATE_FILES), available_now=True))
    return wh.table("orders")


def stream_sales_refresh(spark: SparkSession, export_dir: str) -> DataFrame:
    """Place the requests and apply the status changes as streams, then let the refresher tick once."""
    wh = _warehouse(spark, export_dir, build.BASE_TABLES)
    wh.replace("sales", build_sales(wh.tables(build.BASE_TABLES)))
    _drain(jobs.stream_orders(wh, request_stream(spark, export_dir, REQUEST_FILES), available_now=True))
    _drain(jobs.stream_status_updates(wh, update_stream(spark, export_dir, UPDATE_FILES), available_now=True))
    _drain(jobs.stream_sales_refresh(wh, available_now=True))
    return wh.table("sales")


def stream_unique_requests(spark: SparkSession, export_dir: str) -> DataFrame:
    wh = _warehouse(spark, export_dir, ())
    _drain(jobs.stream_unique_requests(wh, request_stream(spark, export_dir, REQUEST_FILES), available_now=True))
    return jobs.unique_requests(wh)


def stream_request_outcome_counts(spark: SparkSession, export_dir: str) -> DataFrame:
    wh = _warehouse(spark, export_dir, ("customers", "products"))
    _drain(
        jobs.stream_request_outcome_counts(wh, request_stream(spark, export_dir, REQUEST_FILES), available_now=True)
    )
    return jobs.request_outcome_counts(wh)


def stream_daily_deliveries(spark: SparkSession, export_dir: str) -> DataFrame:
    wh = _warehouse(spark, export_dir, ())
    _drain(jobs.stream_daily_deliveries(wh, update_stream(spark, export_dir, UPDATE_FILES), available_now=True))
    return jobs.daily_deliveries(wh)


def stream_shipping_times(spark: SparkSession, export_dir: str) -> DataFrame:
    wh = _warehouse(spark, export_dir, ())
    _drain(jobs.stream_shipping_times(wh, update_stream(spark, export_dir, UPDATE_FILES), available_now=True))
    return jobs.shipping_times(wh)


def stream_stuck_orders(spark: SparkSession, export_dir: str) -> DataFrame:
    wh = _warehouse(spark, export_dir, ())
    _drain(jobs.stream_unique_updates(wh, update_stream(spark, export_dir, UPDATE_FILES), available_now=True))
    return jobs.stuck_orders(jobs.unique_updates(wh))


def stream_request_sessions(spark: SparkSession, export_dir: str) -> DataFrame:
    wh = _warehouse(spark, export_dir, ())
    _drain(jobs.stream_unique_requests(wh, request_stream(spark, export_dir, REQUEST_FILES), available_now=True))
    return jobs.request_sessions(jobs.unique_requests(wh))
