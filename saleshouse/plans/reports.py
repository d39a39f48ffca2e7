"""Read-only jobs over an export folder.

Each function takes a session and the folder holding the raw exports and
event files, loads what it needs with the typed loaders and returns the
result as a DataFrame.  Reports that read an intermediate result several times
store it once under the shared work root; the top lists first compute their few
keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleshouse.operators import analytics, baskets, cities, deliveries, history, integrity, marts, pricing, scoring, segments, sketches
from saleshouse.operators import orders as orders_ops
from saleshouse.operators.sales import build_sales as _build_sales
from saleshouse.operators.sales import product_prices as _product_prices
from saleshouse.schemas import EXPORT_COLUMNS
from saleshouse.sources.exports import read_export, read_requests, read_updates
from saleshouse.sources.loaders import load, load_all
from saleshouse.sources.warehouse import materialize


def sales_from_exports(spark: SparkSession, export_dir: str, payment_fanout: bool = True) -> DataFrame:
    """The sales table built straight from the exports, lazily."""
    return _build_sales(load_all(spark, export_dir), payment_fanout=payment_fanout)


def build_sales(spark: SparkSession, export_dir: str) -> DataFrame:
    return sales_from_exports(spark, export_dir)


def build_sales_no_payment_fanout(spark: SparkSession, export_dir: str) -> DataFrame:
    return sales_from_exports(spark, export_dir, payment_fanout=False)


def product_prices(spark: SparkSession, export_dir: str) -> DataFrame:
    return _product_prices(load(spark, export_dir, "products"), load(spark, export_dir, "order_items"))


def top_sellers(spark: SparkSession, export_dir: str) -> DataFrame:
    return marts.top_sellers(sales_from_exports(spark, export_dir))


def top_sellers_no_payment_fanout(spark: SparkSession, export_dir: str) -> DataFrame:
    return marts.top_sellers(sales_from_exports(spark, export_dir, payment_fanout=False))


def top_products(spark: SparkSession, export_dir: str) -> DataFrame:
    return marts.top_products(sales_from_exports(spark, export_dir))


def top_products_exact_revenue(spark: SparkSession, export_dir: str) -> DataFrame:
    return marts.top_products(sales_from_exports(spark, export_dir), exact_revenue=True)


def top_customers(spark: SparkSession, export_dir: str) -> DataFrame:
    return marts.top_customers(sales_from_exports(spark, export_dir))


def top_customers_exact_revenue(spark: SparkSession, export_dir: str) -> DataFrame:
    return marts.top_customers(sales_from_exports(spark, export_dir), exact_revenue=True)


def product_ratings(spark: SparkSession, export_dir: str) -> DataFrame:
    return marts.product_ratings(sales_from_exports(spark, export_dir))


def worst_reviews(spark: SparkSession, export_dir: str) -> DataFrame:
    return marts.worst_reviews(sales_from_exports(spark, export_dir))


def worst_reviews_with_bad(spark: SparkSession, export_dir: str) -> DataFrame:
    return marts.worst_reviews(sales_from_exports(spark, export_dir), labels=("VERY BAD", "BAD"))


def load_customers(spark: SparkSession, export_dir: str) -> DataFrame:
    return load(spark, export_dir, "customers")


def load_orders(spark: SparkSession, export_dir: str) -> DataFrame:
    return load(spark, export_dir, "orders")


def load_sellers(spark: SparkSession, export_dir: str) -> DataFrame:
    return load(spark, export_dir, "sellers")


def load_products(spark: SparkSession, export_dir: str) -> DataFrame:
    return load(spark, export_dir, "products")


def load_order_items(spark: SparkSession, export_dir: str) -> DataFrame:
    return load(spark, export_dir, "order_items")


def load_payments(spark: SparkSession, export_dir: str) -> DataFrame:
    return load(spark, export_dir, "payments")


def load_order_reviews(spark: SparkSession, export_dir: str) -> DataFrame:
    return load(spark, export_dir, "order_reviews")


# Audits ------------------------------------------------------------------

def _raw_exports(spark: SparkSession, export_dir: str) -> dict[str, DataFrame]:
    return {e: read_export(spark, export_dir, e) for e in EXPORT_COLUMNS}


def type_violations(spark: SparkSession, export_dir: str) -> DataFrame:
    return integrity.type_violations(_raw_exports(spark, export_dir))


def primary_key_violations(spark: SparkSession, export_dir: str) -> DataFrame:
    return integrity.primary_key_violations(load_all(spark, export_dir))


def foreign_key_violations(spark: SparkSession, export_dir: str) -> DataFrame:
    return integrity.foreign_key_violations(load_all(spark, export_dir))


def duplicate_export_rows(spark: SparkSession, export_dir: str) -> DataFrame:
    return integrity.duplicate_export_rows(_raw_exports(spark, export_dir))


def integrity_report(spark: SparkSession, export_dir: str) -> DataFrame:
    return integrity.integrity_report(_raw_exports(spark, export_dir), load_all(spark, export_dir))


def orders_without_payment(spark: SparkSession, export_dir: str) -> DataFrame:
    return integrity.orders_without_payment(load(spark, export_dir, "orders"), load(spark, export_dir, "payments"))


def orders_without_review(spark: SparkSession, export_dir: str) -> DataFrame:
    return integrity.orders_without_review(load(spark, export_dir, "orders"), load(spark, export_dir, "order_reviews"))


def delivery_time_anomalies(spark: SparkSession, export_dir: str) -> DataFrame:
    return integrity.delivery_time_anomalies(load(spark, export_dir, "orders"))


def sales_fanout_audit(spark: SparkSession, export_dir: str) -> DataFrame:
    tables = load_all(spark, export_dir)
    return integrity.sales_fanout_audit(tables, _build_sales(tables))


def status_spelling_audit(spark: SparkSession, export_dir: str) -> DataFrame:
    return integrity.status_spelling_audit(load(spark, export_dir, "orders"), read_updates(spark, export_dir))


def review_id_reuse(spark: SparkSession, export_dir: str) -> DataFrame:
    return integrity.review_id_reuse(load(spark, export_dir, "order_reviews"))


# Order lifecycle ---------------------------------------------------------

def resolved_requests(spark: SparkSession, export_dir: str) -> DataFrame:
    offers = orders_ops.product_offers(load(spark, export_dir, "products"), load(spark, export_dir, "order_items"))
    return orders_ops.resolve_requests(read_requests(spark, export_dir), load(spark, export_dir, "customers"), offers)


def order_outcomes(spark: SparkSession, export_dir: str) -> DataFrame:
    return orders_ops.order_outcomes(resolved_requests(spark, export_dir))


def placed_customers(spark: SparkSession, export_dir: str) -> DataFrame:
    return orders_ops.placed_customers(resolved_requests(spark, export_dir))


def placed_orders(spark: SparkSession, export_dir: str) -> DataFrame:
    return orders_ops.placed_orders(resolved_requests(spark, export_dir))


def placed_order_items(spark: SparkSession, export_dir: str) -> DataFrame:
    return orders_ops.placed_order_items(resolved_requests(spark, export_dir))


def apply_status_updates_preview(spark: SparkSession, export_dir: str, restamp: bool = True) -> DataFrame:
    """Orders after the status-change events, without storing them."""
    return orders_ops.apply_status_updates(load(spark, export_dir, "orders"), read_updates(spark, export_dir), restamp)


# Analytics ---------------------------------------------------------------

def seller_revenue(spark: SparkSession, export_dir: str) -> DataFrame:
    return analytics.seller_revenue(sales_from_exports(spark, export_dir))


def product_quantity(spark: SparkSession, export_dir: str) -> DataFrame:
    return analytics.product_quantity(sales_from_exports(spark, export_dir))


def customer_revenue(spark: SparkSession, export_dir: str) -> DataFrame:
    return analytics.customer_revenue(sales_from_exports(spark, export_dir))


def person_revenue(spark: SparkSession, export_dir: str) -> DataFrame:
    tables = load_all(spark, export_dir)
    return analytics.person_revenue(
        _build_sales(tables), tables["customers"]
    )


def category_revenue(spark: SparkSession, export_dir: str) -> DataFrame:
    return analytics.category_revenue(sales_from_exports(spark, export_dir))


def state_flows(spark: SparkSession, export_dir: str) -> DataFrame:
    return analytics.state_flows(sales_from_exports(spark, export_dir))


def monthly_revenue(spark: SparkSession, export_dir: str) -> DataFrame:
    return analytics.monthly_revenue(sales_from_exports(spark, export_dir))


def delivery_days_by_state(spark: SparkSession, export_dir: str) -> DataFrame:
    return analytics.delivery_days_by_state(sales_from_exports(spark, export_dir))


def payment_mix(spark: SparkSession, export_dir: str) -> DataFrame:
    return analytics.payment_mix(load(spark, export_dir, "payments"))


def order_value_reconciliation(spark: SparkSession, export_dir: str) -> DataFrame:
    return analytics.order_value_reconciliation(load(spark, export_dir, "order_items"), load(spark, export_dir, "payments"))


def review_score_distribution(spark: SparkSession, export_dir: str) -> DataFrame:
    return analytics.review_score_distribution(sales_from_exports(spark, export_dir))


def seller_ratings(spark: SparkSession, export_dir: str) -> DataFrame:
    return analytics.seller_ratings(sales_from_exports(spark, export_dir))


def freight_share_by_category(spark: SparkSession, export_dir: str) -> DataFrame:
    return analytics.freight_share_by_category(load(spark, export_dir, "order_items"), load(spark, export_dir, "products"))


def repeat_buyers(spark: SparkSession, export_dir: str) -> DataFrame:
    return analytics.repeat_buyers(load(spark, export_dir, "orders"), load(spark, export_dir, "customers"))


def product_price_range(spark: SparkSession, export_dir: str) -> DataFrame:
    return analytics.product_price_range(product_prices(spark, export_dir))


def top_products_per_category(spark: SparkSession, export_dir: str) -> DataFrame:
    return analytics.top_products_per_category(sales_from_exports(spark, export_dir))


def top_sellers_per_state(spark: SparkSession, export_dir: str) -> DataFrame:
    return analytics.top_sellers_per_state(sales_from_exports(spark, export_dir))


def cumulative_seller_revenue(spark: SparkSession, export_dir: str) -> DataFrame:
    return analytics.cumulative_seller_revenue(sales_from_exports(spark, export_dir))


def seller_delivery_performance(spark: SparkSession, export_dir: str) -> DataFrame:
    return analytics.seller_delivery_performance(load(spark, export_dir, "orders"), load(spark, export_dir, "order_items"))


def basket_size_distribution(spark: SparkSession, export_dir: str) -> DataFrame:
    return analytics.basket_size_distribution(load(spark, export_dir, "order_items"))


def product_catalog_quality(spark: SparkSession, export_dir: str) -> DataFrame:
    return analytics.product_catalog_quality(load(spark, export_dir, "products"))


def installment_profile(spark: SparkSession, export_dir: str) -> DataFrame:
    return analytics.installment_profile(load(spark, export_dir, "payments"))


def sales_listing(spark: SparkSession, export_dir: str) -> DataFrame:
    """The sales table, newest purchase first."""
    return sales_from_exports(spark, export_dir).orderBy(F.col("purchase_time").desc())


# Sketches, baskets and models ----------------------------------------------

def approx_distinct_buyers_per_seller(spark: SparkSession, export_dir: str) -> DataFrame:
    tables = load_all(spark, export_dir)
    return sketches.approx_distinct_buyers_per_seller(
        _build_sales(tables), tables["customers"]
    )


def approx_price_quantiles(spark: SparkSession, export_dir: str) -> DataFrame:
    return sketches.approx_price_quantiles(sales_from_exports(spark, export_dir))


def approx_heavy_hitter_products(spark: SparkSession, export_dir: str) -> DataFrame:
    return sketches.heavy_hitter_products(sales_from_exports(spark, export_dir))


def co_purchased_products(spark: SparkSession, export_dir: str) -> DataFrame:
    return baskets.co_purchased_products(load(spark, export_dir, "order_items"))


def customer_segments(spark: SparkSession, export_dir: str) -> DataFrame:
    tables = load_all(spark, export_dir)
    sales = materialize(_build_sales(tables), "sales")
    return segments.customer_segments(sales, tables["customers"])


def review_score_model(spark: SparkSession, export_dir: str) -> DataFrame:
    examples = materialize(scoring.order_examples(load_all(spark, export_dir)), "order-examples")
    return scoring.predict_poor_scores(examples)


def seller_delivery_percentiles(spark: SparkSession, export_dir: str) -> DataFrame:
    return sketches.seller_delivery_percentiles(load(spark, export_dir, "orders"), load(spark, export_dir, "order_items"))


# History -------------------------------------------------------------------

def customer_address_history(spark: SparkSession, export_dir: str) -> DataFrame:
    return history.customer_address_history(load(spark, export_dir, "customers"), load(spark, export_dir, "orders"))


def order_status_history(spark: SparkSession, export_dir: str) -> DataFrame:
    return history.order_status_history(load(spark, export_dir, "orders"), read_updates(spark, export_dir))


def buyer_cohort_retention(spark: SparkSession, export_dir: str) -> DataFrame:
    return history.buyer_cohort_retention(load(spark, export_dir, "customers"), load(spark, export_dir, "orders"))


def category_price_elasticity(spark: SparkSession, export_dir: str) -> DataFrame:
    tables = (load(spark, export_dir, t) for t in ("orders", "products", "order_items"))
    return history.category_price_elasticity(*tables)


def price_in_force(spark: SparkSession, export_dir: str) -> DataFrame:
    tables = (load(spark, export_dir, t) for t in ("orders", "products", "order_items"))
    return pricing.price_in_force(*tables)


def delivery_time_curve(spark: SparkSession, export_dir: str) -> DataFrame:
    return deliveries.delivery_time_curve(load(spark, export_dir, "orders"), load(spark, export_dir, "customers"))


def odd_status_paths(spark: SparkSession, export_dir: str) -> DataFrame:
    return deliveries.odd_status_paths(order_status_history(spark, export_dir))


def similar_city_names(spark: SparkSession, export_dir: str) -> DataFrame:
    return cities.similar_city_names(load(spark, export_dir, "customers"), load(spark, export_dir, "sellers"))


def category_buyer_overlap(spark: SparkSession, export_dir: str) -> DataFrame:
    tables = load_all(spark, export_dir)
    buyers = materialize(sketches.category_buyers(_build_sales(tables), tables["customers"]), "category-buyers")
    return sketches.category_buyer_overlap(buyers)
