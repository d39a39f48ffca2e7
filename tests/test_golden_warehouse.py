"""The sales build and the marts on the hand-worked warehouse."""

from __future__ import annotations

from collections import Counter

import pytest

from saleshouse.operators import marts, sales
from tests.fixtures import money, tables


@pytest.fixture(scope="module")
def base(spark):
    return tables(spark)


@pytest.fixture(scope="module")
def sales_rows(base):
    return sales.build_sales(base).cache()


def test_build_sales_counts_every_item_payment_review_combination(sales_rows):
    rows = sales_rows.collect()
    assert len(rows) == 17
    assert sum(r["price"] for r in rows) == money("411.50")
    per_order = {}
    for r in rows:
        per_order[r["order_id"]] = per_order.get(r["order_id"], 0) + 1
    # o4 is not delivered, o5 has no payment, o6 no review.
    assert per_order == {"o1": 6, "o2": 4, "o3": 6, "o7": 1}


def test_build_sales_without_payment_fanout(base):
    rows = sales.build_sales(base, payment_fanout=False).collect()
    assert len(rows) == 9
    assert sum(r["price"] for r in rows) == money("291.50")


def test_product_prices_keeps_first_items_of_known_products(base):
    got = sorted((r["product_id"], r["price"], r["item_id"]) for r in sales.product_prices(base["products"], base["order_items"]).collect())
    assert got == [
        ("p1", money(10), 1),
        ("p1", money(12), 1),
        ("p2", money(20), 1),
        ("p2", money(25), 1),
        ("p4", money("7.50"), 1),
    ]


def test_top_sellers_repeats_the_seller_total_on_each_product(sales_rows):
    got = [tuple(r) for r in marts.top_sellers(sales_rows).collect()]
    assert got == [
        ("s2", "p1", "toys", money(344)),
        ("s2", "p2", "books", money(344)),
        ("s2", "p3", "", money(344)),
        ("s1", "p1", "toys", money("67.50")),
        ("s1", "p4", "garden", money("67.50")),
    ]


def test_top_products_revenue_is_price_times_quantity(sales_rows):
    got = [tuple(r) for r in marts.top_products(sales_rows, n=2).collect()]
    assert got == [
        ("p1", "toys", 8, money(10), money(80), "s1", "SP"),
        ("p2", "books", 6, money(20), money(120), "s2", "PR"),
    ]
    exact = [tuple(r) for r in marts.top_products(sales_rows, n=2, exact_revenue=True).collect()]
    assert exact[0][4] == money(84)


def test_top_customers_ranks_on_price_times_rows_but_reports_the_sum(sales_rows):
    got = [(r["customer_id"], r["revenue"]) for r in marts.top_customers(sales_rows, n=2).collect()]
    assert got == [("c3", money(120)), ("c1", money(60))]
    exact = [(r["customer_id"], r["revenue"]) for r in marts.top_customers(sales_rows, n=2, exact_revenue=True).collect()]
    assert exact == [("c2", money(224)), ("c2", money(224)), ("c3", money(120))]


def test_product_ratings_round_half_up(sales_rows):
    got = {r["product_id"]: (r["seller_id"], r["review_count"], r["review"]) for r in marts.product_ratings(sales_rows).collect()}
    assert got == {
        "p1": ("s1", 8, "VERY BAD"),
        "p2": ("s2", 6, "BAD"),
        "p3": ("s2", 2, "MEDIOCRE"),
        "p4": ("s1", 0, "NOT AVAILABLE"),
    }


def test_worst_reviews_labels_and_threshold(sales_rows):
    assert [r["product_id"] for r in marts.worst_reviews(sales_rows).collect()] == ["p1"]
    wider = sorted(r["product_id"] for r in marts.worst_reviews(sales_rows, labels=("VERY BAD", "BAD")).collect())
    assert wider == ["p1", "p2"]
    assert marts.worst_reviews(sales_rows, more_than=8).count() == 0


def test_marts_ignore_input_partitioning(sales_rows):
    a = sorted(tuple(r) for r in marts.product_ratings(sales_rows).collect())
    b = sorted(tuple(r) for r in marts.product_ratings(sales_rows.repartition(7, "order_id")).collect())
    assert a == b


def test_salting_hot_orders_keeps_every_row(base, sales_rows):
    # With a threshold of one item every multi-item order is salted.
    salted = sales.build_sales(base, hot_rows=1)
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, sales_rows.collect()))


def test_salting_on_odd_rows_matches_the_plain_join(spark, odd_dir):
    from saleshouse.sources.loaders import load_all

    loaded = load_all(spark, odd_dir)
    plain = Counter(map(tuple, sales.build_sales(loaded).collect()))
    salted = Counter(map(tuple, sales.build_sales(loaded, hot_rows=1).collect()))
    assert plain == salted
