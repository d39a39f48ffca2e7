"""Jobs that write, run against a fresh warehouse under the shared work root.

Each function takes a session and the export folder, builds a new warehouse
in its own folder under ``spark.checkpoint.dir``, runs the job there and
returns what the job stored, read back.  They are the runnable form of the
warehouse jobs for one-off runs and checks; a long-lived deployment opens
one warehouse with :func:`saleshouse.plans.build.open_warehouse` instead.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleshouse.functions.ids import minted_id
from saleshouse.operators import orders as ops
from saleshouse.operators import parts
from saleshouse.operators.sales import build_sales
from saleshouse.operators.sketches import stratified_sample
from saleshouse.plans import build, erasure, lifecycle, monthly
from saleshouse.sources.exports import read_requests, read_updates
from saleshouse.sources.warehouse import Warehouse, materialize


def _now() -> _dt.datetime:
    return _dt.datetime.now().replace(microsecond=0)


def _loaded(spark: SparkSession, export_dir: str, tables: tuple[str, ...]) -> Warehouse:
    wh = Warehouse.fresh(spark)
    wh.ensure()
    for t in tables:
        build.load_table(wh, export_dir, t)
    return wh


def _load_one(spark: SparkSession, export_dir: str, table: str) -> DataFrame:
    return _loaded(spark, export_dir, (table,)).table(table)


def load_customers(spark: SparkSession, export_dir: str) -> DataFrame:
    return _load_one(spark, export_dir, "customers")


def load_orders(spark: SparkSession, export_dir: str) -> DataFrame:
    return _load_one(spark, export_dir, "orders")


def load_sellers(spark: SparkSession, export_dir: str) -> DataFrame:
    return _load_one(spark, export_dir, "sellers")


def load_products(spark: SparkSession, export_dir: str) -> DataFrame:
    return _load_one(spark, export_dir, "products")


def load_order_items(spark: SparkSession, export_dir: str) -> DataFrame:
    return _load_one(spark, export_dir, "order_items")


def load_payments(spark: SparkSession, export_dir: str) -> DataFrame:
    return _load_one(spark, export_dir, "payments")


def load_order_reviews(spark: SparkSession, export_dir: str) -> DataFrame:
    return _load_one(spark, export_dir, "order_reviews")


def initial_load(spark: SparkSession, export_dir: str) -> DataFrame:
    return build.initial_load(Warehouse.fresh(spark), export_dir)


def full_build(spark: SparkSession, export_dir: str) -> DataFrame:
    return build.full_build(Warehouse.fresh(spark), export_dir)


def product_prices(spark: SparkSession, export_dir: str) -> DataFrame:
    wh = _loaded(spark, export_dir, ("products", "order_items"))
    build.store_prices(wh)
    return wh.table("prices")


def build_sales_stored(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load, then store the sales table and return it read back."""
    wh = _loaded(spark, export_dir, build.BASE_TABLES)
    wh.replace("sales", build_sales(wh.tables(build.BASE_TABLES)))
    return wh.table("sales")


def build_star_schema(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load, store the sales table, then store it again as facts and dimensions."""
    wh = _loaded(spark, export_dir, build.BASE_TABLES)
    wh.replace("sales", build_sales(wh.tables(build.BASE_TABLES)))
    return build.store_star_schema(wh, wh.table("sales"))


def sales_stratified_sample(spark: SparkSession, export_dir: str) -> DataFrame:
    """A one-percent sample per category of the stored sales table."""
    return stratified_sample(build_sales_stored(spark, export_dir))


def refresh_sales(spark: SparkSession, export_dir: str) -> DataFrame:
    wh = _loaded(spark, export_dir, build.BASE_TABLES)
    return build.refresh_sales(wh, _now())


def apply_status_updates(spark: SparkSession, export_dir: str) -> DataFrame:
    wh = _loaded(spark, export_dir, ("orders",))
    return lifecycle.store_status_updates(wh, read_updates(spark, export_dir), restamp=True)


def apply_status_updates_keep_first(spark: SparkSession, export_dir: str) -> DataFrame:
    wh = _loaded(spark, export_dir, ("orders",))
    return lifecycle.store_status_updates(wh, read_updates(spark, export_dir), restamp=False)


def place_orders(spark: SparkSession, export_dir: str) -> DataFrame:
    wh = _loaded(spark, export_dir, ("customers", "orders", "products", "order_items"))
    lifecycle.place_orders(wh, read_requests(spark, export_dir))
    return lifecycle.stored_outcomes(wh)


def _with_changes(spark: SparkSession, export_dir: str, before: Callable[[Warehouse], object]) -> Warehouse:
    """Build sales, run ``before``, place the request batch, apply the status batch and refresh only the changed orders."""
    wh = _loaded(spark, export_dir, build.BASE_TABLES)
    wh.replace("sales", build_sales(wh.tables(build.BASE_TABLES)))
    before(wh)
    requests = read_requests(spark, export_dir)
    updates = read_updates(spark, export_dir)
    outcomes = lifecycle.place_orders(wh, requests)
    placed = (
        outcomes.filter(F.col("outcome") == F.lit(ops.PLACED))
        .select(minted_id("order", F.col("request_id")).alias("order_id"))
    )
    lifecycle.store_status_updates(wh, updates)
    changed = placed.unionByName(updates.select("order_id"))
    build.incremental_sales_refresh(wh, changed, _now())
    return wh


def incremental_sales_refresh(spark: SparkSession, export_dir: str) -> DataFrame:
    """The sales table after a batch of requests and status changes, with only the changed orders built again."""
    return _with_changes(spark, export_dir, before=lambda wh: None).table("sales")


def update_marts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Store the marts, change the sales, and bring the marts up to date by the months that changed."""
    wh = _with_changes(spark, export_dir, before=monthly.update_marts)
    monthly.update_marts(wh)
    return monthly.stored_marts(wh)


def price_quantiles_by_period(spark: SparkSession, export_dir: str) -> DataFrame:
    """Store the sales and their monthly price summaries, then answer every range of months from the summaries."""
    wh = _loaded(spark, export_dir, build.BASE_TABLES)
    wh.replace("sales", build_sales(wh.tables(build.BASE_TABLES)))
    monthly.update_price_summaries(wh)
    return parts.price_quantiles_by_period(wh.table("price_summaries"))


def erase_persons(spark: SparkSession, export_dir: str) -> DataFrame:
    """The stored customers after the erasure of everyone who asked for a product that does not exist.

    The exports hold no erasure requests; these persons stand in for those who ask.
    """
    wh = _loaded(spark, export_dir, build.BASE_TABLES)
    wh.replace("sales", build_sales(wh.tables(build.BASE_TABLES)))
    resolved = ops.resolve_requests(read_requests(spark, export_dir), wh.table("customers"), wh.table("product_offers"))
    asked = resolved.where(ops.outcome_column() == ops.NO_PRODUCT).select("unique_id")
    erasure.erase_persons(wh, materialize(asked.distinct(), "erasure-requests"))
    return wh.table("customers")
