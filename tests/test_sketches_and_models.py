"""Approximate reports against exact brute force, the sample's bounds, and the models."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from saleshouse.operators import baskets, scoring, segments, sketches
from saleshouse.operators.analytics import account_owners
from saleshouse.operators.sales import build_sales, delivered_orders
from saleshouse.plans import stored
from saleshouse.sources.loaders import load_all


@pytest.fixture(scope="module")
def loaded(spark, odd_dir):
    return load_all(spark, odd_dir)


@pytest.fixture(scope="module")
def sales_rows(loaded):
    return build_sales(loaded).cache()


def test_distinct_buyers_within_five_percent_or_two(sales_rows, loaded):
    approx = {r["seller_id"]: (r["approx_buyers"], r["sales_rows"]) for r in
              sketches.approx_distinct_buyers_per_seller(sales_rows, loaded["customers"]).collect()}
    owners = account_owners(loaded["customers"])
    exact = {
        r["seller_id"]: (r["n"], r["rows"])
        for r in sales_rows.join(owners, "customer_id", "left").groupBy("seller_id")
        .agg(F.count_distinct("unique_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    }
    assert approx.keys() == exact.keys()
    for seller, (n, rows) in exact.items():
        est, got_rows = approx[seller]
        assert got_rows == rows
        assert abs(est - n) <= max(0.05 * n, 2)


def test_price_quantiles_are_close_in_rank(sales_rows):
    prices = {}
    for r in sales_rows.filter(F.col("price").isNotNull()).select("category", "price").collect():
        prices.setdefault(r["category"], []).append(r["price"])
    for r in sketches.approx_price_quantiles(sales_rows).collect():
        values = sorted(prices[r["category"]])
        n = len(values)
        assert r["n"] == n
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters_are_exact(sales_rows):
    rows = [r["product_id"] for r in sales_rows.select("product_id").collect()]
    counts = Counter(rows)
    expected = {p: c for p, c in counts.items() if c >= 0.01 * len(rows)}
    got = {r["product_id"]: r["approx_rows"] for r in sketches.heavy_hitter_products(sales_rows).collect()}
    assert got == expected


def test_stratified_sample_bounds(spark, odd_dir):
    table = stored.build_sales_stored(spark, odd_dir)
    sample = sketches.stratified_sample(table)
    whole = Counter(tuple(r) for r in table.collect())
    part = Counter(tuple(r) for r in sample.collect())
    assert not part - whole  # a sub-multiset, rows unchanged
    per_category = Counter(r[4] for r in table.collect())
    kept = Counter(r[4] for r in sample.collect())
    for category, n in per_category.items():
        k = kept.get(category, 0)
        assert k >= 1
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    # The draw is repeatable over the same stored table.
    assert Counter(tuple(r) for r in sketches.stratified_sample(table).collect()) == part


def test_co_purchased_pairs_match_brute_force(spark, loaded):
    baskets_by_order = {}
    for r in loaded["order_items"].filter(F.col("product_id").isNotNull()).select("order_id", "product_id").collect():
        if r["order_id"] is not None:
            baskets_by_order.setdefault(r["order_id"], set()).add(r["product_id"])
    pairs = Counter()
    for products in baskets_by_order.values():
        for a, b in combinations(sorted(products), 2):
            pairs[(a, b)] += 1
    expected = {p: c for p, c in pairs.items() if c >= 2}
    got = {(r["product_a"], r["product_b"]): r["orders"] for r in baskets.co_purchased_products(loaded["order_items"]).collect()}
    assert got == expected
    # Treating every multi-product order as hot spreads its pairs over salts; same result.
    salted = baskets.co_purchased_products(loaded["order_items"], hot_order_products=1)
    assert {(r["product_a"], r["product_b"]): r["orders"] for r in salted.collect()} == expected


def test_segments_cover_every_buyer_once(sales_rows, loaded):
    seg = segments.customer_segments(sales_rows, loaded["customers"], k=4).cache()
    rfm = segments.rfm_table(sales_rows, loaded["customers"])
    assert seg.count() == rfm.count() == seg.select("unique_id").distinct().count()
    spend = {r["segment"]: r["m"] for r in seg.groupBy("segment").agg(F.avg("monetary").alias("m")).collect()}
    assert sorted(spend) == list(range(len(spend)))
    assert [spend[i] for i in sorted(spend)] == sorted(spend.values(), reverse=True)


def test_review_model_finds_a_known_pattern(spark):
    """Made-up orders whose score is poor when they came late or cost much; a useless model gets half of them right."""
    rng = random.Random(8)
    rows = []
    for i in range(3000):
        over, price = rng.uniform(-20, 20), rng.uniform(0, 100)
        poor = float(over / 20 + price / 100 + rng.gauss(0, 0.1) > 0.5)
        rows.append((f"o{i}", over + 20, over, float(over > 7), 1.0, price, 5.0, rng.choice(["", "toys"]), None if i % 10 == 0 else poor))
    schema = "order_id string, " + ", ".join(f"{c} double" for c in scoring.NUMERIC) + ", category string, label double"
    examples = spark.createDataFrame(rows, schema)
    found = scoring.predict_poor_scores(examples).collect()
    assert len(found) == len(rows) and sum(r["was_poor"] is None for r in found) == 300
    held_out = [r for r in found if r["held_out"] and r["was_poor"] is not None]
    assert len(held_out) > 300
    assert sum(r["predicted_poor"] == r["was_poor"] for r in held_out) > 0.9 * len(held_out)
    assert scoring.predict_poor_scores(examples.where("label = 0")).agg(F.max("poor_probability")).first()[0] == 0


def test_one_example_per_delivered_order(loaded):
    examples = scoring.order_examples(loaded)
    assert examples.count() == examples.select("order_id").distinct().count() > 100
    delivered = delivered_orders(loaded["orders"]).dropna(subset=["purchase_time", "delivery_time"])
    assert examples.join(delivered, "order_id", "left_anti").count() == 0


def test_seller_delivery_percentiles(loaded):
    deliveries = {}
    times = {}
    for r in delivered_orders(loaded["orders"]).where("delivery_time is not null").collect():
        times.setdefault(r["order_id"], set()).add((r["purchase_time"], r["delivery_time"]))
    for r in loaded["order_items"].where("seller_id is not null").select("order_id", "seller_id").distinct().collect():
        for bought, came in times.get(r["order_id"], ()):
            deliveries.setdefault(r["seller_id"], []).append((came - bought).total_seconds() / 86400)
    found = sketches.seller_delivery_percentiles(loaded["orders"], loaded["order_items"]).collect()
    assert {r["seller_id"]: r["deliveries"] for r in found} == {s: len(d) for s, d in deliveries.items()}
    for r in found:
        days = sorted(deliveries[r["seller_id"]])
        for share, value in ((0.5, r["median_days"]), (0.9, r["p90_days"])):
            ranks = [i + 1 for i, d in enumerate(days) if abs(d - value) < 1e-9]
            slack = 0.01 * len(days) + 1
            assert ranks and ranks[0] - slack <= share * len(days) <= ranks[-1] + slack
