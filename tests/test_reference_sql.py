"""Every query with reference SQL against DuckDB, on the odd-rows tables
(nulls, repeated rows and repeated keys) and on the smallest scale."""

from __future__ import annotations

import pytest

from saleshouse.operators import analytics as A
from saleshouse.operators import baskets as K
from saleshouse.operators import deliveries as D
from saleshouse.operators import history as H
from saleshouse.operators import integrity as I
from saleshouse.operators import marts as M
from saleshouse.operators import orders as O
from saleshouse.operators import pricing as P
from saleshouse.operators import sales as S
from saleshouse.operators import sketches as SK
from saleshouse.operators.star import DIMENSIONS, FACT, key_name, star_tables
from saleshouse.plans import build as B
from saleshouse.plans import erasure as E
from saleshouse.plans import reports as R
from saleshouse.plans import stored as ST
from saleshouse.sources import loaders as L
from saleshouse.streaming import catchup as C
from saleshouse.streaming import jobs as J
from tests.conftest import duck_for
from tests.helpers import assert_same_rows, rows_of, sql_rows

t = L.with_typed_tables
SALES = S.SALES_CTE_SQL
SALES_NP = S.SALES_NO_PAYMENT_FANOUT_CTE_SQL
PRICES = "\nprices AS (" + S.PRODUCT_PRICES_SQL + ")"
REQ = O.RESOLVED_REQUESTS_CTE_SQL

CASES = {
    "load_customers": (ST.load_customers, L.LOAD_CUSTOMERS_SQL),
    "load_orders": (ST.load_orders, L.LOAD_ORDERS_SQL),
    "load_sellers": (ST.load_sellers, L.LOAD_SELLERS_SQL),
    "load_products": (ST.load_products, L.LOAD_PRODUCTS_SQL),
    "load_order_items": (ST.load_order_items, L.LOAD_ORDER_ITEMS_SQL),
    "load_payments": (ST.load_payments, L.LOAD_PAYMENTS_SQL),
    "load_order_reviews": (ST.load_order_reviews, L.LOAD_ORDER_REVIEWS_SQL),
    "erase_persons": (ST.erase_persons, t(E.ERASED_CUSTOMERS_SQL, REQ)),
    "initial_load": (ST.initial_load, t(B.INITIAL_LOAD_SQL)),
    "product_prices": (ST.product_prices, t(S.PRODUCT_PRICES_SQL)),
    "build_sales": (ST.build_sales_stored, t("SELECT * FROM sales", SALES)),
    "build_sales_no_payment_fanout": (R.build_sales_no_payment_fanout, t("SELECT * FROM sales", SALES_NP)),
    "top_sellers": (R.top_sellers, t(M.TOP_SELLERS_SQL, SALES)),
    "top_sellers_no_payment_fanout": (R.top_sellers_no_payment_fanout, t(M.TOP_SELLERS_SQL, SALES_NP)),
    "top_products": (R.top_products, t(M.TOP_PRODUCTS_SQL, SALES)),
    "top_products_exact_revenue": (R.top_products_exact_revenue, t(M.TOP_PRODUCTS_EXACT_REVENUE_SQL, SALES)),
    "top_customers": (R.top_customers, t(M.TOP_CUSTOMERS_SQL, SALES)),
    "top_customers_exact_revenue": (R.top_customers_exact_revenue, t(M.TOP_CUSTOMERS_EXACT_REVENUE_SQL, SALES)),
    "product_ratings": (R.product_ratings, t(M.PRODUCT_RATINGS_SQL, SALES)),
    "worst_reviews": (R.worst_reviews, t(M.WORST_REVIEWS_SQL, SALES)),
    "worst_reviews_with_bad": (R.worst_reviews_with_bad, t(M.WORST_REVIEWS_WITH_BAD_SQL, SALES)),
    "type_violations": (R.type_violations, I.TYPE_VIOLATIONS_SQL),
    "primary_key_violations": (R.primary_key_violations, t(I.PRIMARY_KEY_VIOLATIONS_SQL)),
    "foreign_key_violations": (R.foreign_key_violations, t(I.FOREIGN_KEY_VIOLATIONS_SQL)),
    "duplicate_export_rows": (R.duplicate_export_rows, I.DUPLICATE_EXPORT_ROWS_SQL),
    "integrity_report": (R.integrity_report, t(I.INTEGRITY_REPORT_SQL)),
    "orders_without_payment": (R.orders_without_payment, t(I.ORDERS_WITHOUT_PAYMENT_SQL)),
    "orders_without_review": (R.orders_without_review, t(I.ORDERS_WITHOUT_REVIEW_SQL)),
    "delivery_time_anomalies": (R.delivery_time_anomalies, t(I.DELIVERY_TIME_ANOMALIES_SQL)),
    "sales_fanout_audit": (R.sales_fanout_audit, t(I.SALES_FANOUT_AUDIT_SQL, SALES)),
    "status_spelling_audit": (R.status_spelling_audit, t(I.STATUS_SPELLING_AUDIT_SQL)),
    "review_id_reuse": (R.review_id_reuse, t(I.REVIEW_ID_REUSE_SQL)),
    "order_outcomes": (R.order_outcomes, t(O.ORDER_OUTCOMES_SQL, REQ)),
    "placed_customers": (R.placed_customers, t(O.PLACED_CUSTOMERS_SQL, REQ)),
    "placed_orders": (R.placed_orders, t(O.PLACED_ORDERS_SQL, REQ)),
    "placed_order_items": (R.placed_order_items, t(O.PLACED_ORDER_ITEMS_SQL, REQ)),
    "place_orders": (ST.place_orders, t(O.ORDER_OUTCOMES_SQL, REQ)),
    "apply_status_updates": (ST.apply_status_updates, t(O.APPLY_STATUS_UPDATES_SQL)),
    "apply_status_updates_keep_first": (ST.apply_status_updates_keep_first, t(O.APPLY_STATUS_UPDATES_KEEP_FIRST_SQL)),
    "refresh_sales": (ST.refresh_sales, t("SELECT * FROM sales", SALES)),
    "seller_revenue": (R.seller_revenue, t(A.SELLER_REVENUE_SQL, SALES)),
    "product_quantity": (R.product_quantity, t(A.PRODUCT_QUANTITY_SQL, SALES)),
    "customer_revenue": (R.customer_revenue, t(A.CUSTOMER_REVENUE_SQL, SALES)),
    "person_revenue": (R.person_revenue, t(A.PERSON_REVENUE_SQL, SALES)),
    "category_revenue": (R.category_revenue, t(A.CATEGORY_REVENUE_SQL, SALES)),
    "state_flows": (R.state_flows, t(A.STATE_FLOWS_SQL, SALES)),
    "monthly_revenue": (R.monthly_revenue, t(A.MONTHLY_REVENUE_SQL, SALES)),
    "delivery_days_by_state": (R.delivery_days_by_state, t(A.DELIVERY_DAYS_BY_STATE_SQL, SALES)),
    "payment_mix": (R.payment_mix, t(A.PAYMENT_MIX_SQL)),
    "order_value_reconciliation": (R.order_value_reconciliation, t(A.ORDER_VALUE_RECONCILIATION_SQL)),
    "review_score_distribution": (R.review_score_distribution, t(A.REVIEW_SCORE_DISTRIBUTION_SQL, SALES)),
    "seller_ratings": (R.seller_ratings, t(A.SELLER_RATINGS_SQL, SALES)),
    "freight_share_by_category": (R.freight_share_by_category, t(A.FREIGHT_SHARE_BY_CATEGORY_SQL)),
    "repeat_buyers": (R.repeat_buyers, t(A.REPEAT_BUYERS_SQL)),
    "product_price_range": (R.product_price_range, t(A.PRODUCT_PRICE_RANGE_SQL, PRICES)),
    "top_products_per_category": (R.top_products_per_category, t(A.TOP_PRODUCTS_PER_CATEGORY_SQL, SALES)),
    "top_sellers_per_state": (R.top_sellers_per_state, t(A.TOP_SELLERS_PER_STATE_SQL, SALES)),
    "cumulative_seller_revenue": (R.cumulative_seller_revenue, t(A.CUMULATIVE_SELLER_REVENUE_SQL, SALES)),
    "product_catalog_quality": (R.product_catalog_quality, t(A.PRODUCT_CATALOG_QUALITY_SQL)),
    "installment_profile": (R.installment_profile, t(A.INSTALLMENT_PROFILE_SQL)),
    "seller_delivery_performance": (R.seller_delivery_performance, t(A.SELLER_DELIVERY_PERFORMANCE_SQL)),
    "basket_size_distribution": (R.basket_size_distribution, t(A.BASKET_SIZE_DISTRIBUTION_SQL)),
    "co_purchased_products": (R.co_purchased_products, t(K.CO_PURCHASED_PRODUCTS_SQL)),
    "customer_address_history": (R.customer_address_history, t(H.CUSTOMER_ADDRESS_HISTORY_SQL)),
    "order_status_history": (R.order_status_history, t(H.ORDER_STATUS_HISTORY_SQL)),
    "buyer_cohort_retention": (R.buyer_cohort_retention, t(H.BUYER_COHORT_RETENTION_SQL)),
    "category_price_elasticity": (R.category_price_elasticity, t(H.CATEGORY_PRICE_ELASTICITY_SQL)),
    "price_in_force": (R.price_in_force, t(P.PRICE_IN_FORCE_SQL, P.ITEMS_WITH_TIME_CTE_SQL)),
    "delivery_time_curve": (R.delivery_time_curve, t(D.DELIVERY_TIME_CURVE_SQL)),
    "odd_status_paths": (R.odd_status_paths, t(D.ODD_STATUS_PATHS_SQL, f"history AS ({H.ORDER_STATUS_HISTORY_SQL})")),
    "approx_heavy_hitter_products": (R.approx_heavy_hitter_products, t(SK.HEAVY_HITTER_PRODUCTS_SQL, SALES)),
    "stream_orders": (C.stream_orders, t(O.ORDER_OUTCOMES_SQL, REQ)),
    "stream_status_updates": (C.stream_status_updates, t(O.APPLY_STATUS_UPDATES_SQL)),
    "stream_unique_requests": (C.stream_unique_requests, J.UNIQUE_REQUESTS_SQL),
    "stream_request_outcome_counts": (C.stream_request_outcome_counts, t(J.REQUEST_OUTCOME_COUNTS_SQL, REQ)),
    "stream_shipping_times": (C.stream_shipping_times, J.SHIPPING_TIMES_SQL),
    "stream_stuck_orders": (C.stream_stuck_orders, J.STUCK_ORDERS_SQL),
    "stream_request_sessions": (C.stream_request_sessions, J.REQUEST_SESSIONS_SQL),
    "stream_daily_deliveries": (C.stream_daily_deliveries, J.DAILY_DELIVERIES_SQL),
}

ORDERED = {
    "top_sellers",
    "top_sellers_no_payment_fanout",
    "top_products",
    "top_products_exact_revenue",
    "top_customers",
    "top_customers_exact_revenue",
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    expected = sql_rows(duck_for(odd_dir), sql)
    got = rows_of(job(spark, odd_dir))
    assert_same_rows(got, expected, ordered=name in ORDERED)


@pytest.mark.parametrize(
    "name",
    [
        "build_sales", "top_sellers", "top_customers", "product_ratings", "integrity_report", "price_in_force", "odd_status_paths",
        "stream_shipping_times", "stream_stuck_orders", "stream_request_sessions",
    ],
)
def test_matches_reference_sql_on_smallest_scale(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same_rows(rows_of(job(spark, small_dir)), sql_rows(duck_for(small_dir), sql), ordered=name in ORDERED)


def test_sales_listing_starts_with_the_newest_purchase(spark, small_dir):
    rows = R.sales_listing(spark, small_dir).collect()
    times = [r["purchase_time"] for r in rows]
    assert len(times) == R.build_sales(spark, small_dir).count() and times == sorted(times, reverse=True)


def test_star_schema_joins_back_to_the_sales_rows(spark, small_dir):
    sales = R.build_sales(spark, small_dir)
    sales = sales.unionByName(sales.where("item_id = 1"))  # with repeated rows
    tables = star_tables(sales)
    facts = tables[FACT]
    for name in DIMENSIONS:
        key = key_name(name)
        assert tables[name].count() == tables[name].select(key).distinct().count()
        facts = facts.join(tables[name], key)
    assert_same_rows(rows_of(facts.select(*sales.columns)), rows_of(sales))
    counts = {r["table_name"]: r["rows"] for r in ST.build_star_schema(spark, small_dir).collect()}
    assert len(counts) == 6 and counts[FACT] == R.build_sales(spark, small_dir).count()
