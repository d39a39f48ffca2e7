"""Tables kept by month, sketches and name pairs, against plain computations over the same rows."""

from __future__ import annotations

import bisect
import datetime
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from saleshouse.operators import marts, parts
from saleshouse.operators.cities import similar_city_names
from saleshouse.operators.sales import build_sales
from saleshouse.plans import build, monthly, reports, stored
from saleshouse.plans.build import mart_frames
from saleshouse.sources import warehouse
from saleshouse.sources.warehouse import MART_NAMES, Warehouse
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def sales(spark, small_dir):
    return warehouse.materialize(reports.build_sales(spark, small_dir), "sales")


def assert_marts_of(wh, sales):
    for name, expected in mart_frames(sales).items():
        assert_same_rows(rows_of(wh.table(name)), rows_of(expected))


def test_marts_follow_changed_months_only(spark, sales):
    wh = Warehouse.fresh(spark).ensure()
    wh.replace("sales", sales)
    assert len(monthly.update_marts(wh)) > 12
    assert_marts_of(wh, sales)
    before = {name: wh.folders(name) for name in (*MART_NAMES, *monthly.PARTS)}
    assert monthly.update_marts(wh) == []
    assert {name: wh.folders(name) for name in before} == before

    # One month loses its rows, another gets a very good seller, the others stay.
    extra = sales.where("date_format(purchase_time, 'yyyyMM') = '201803'").withColumn("seller_id", sales["customer_state"])
    wh.replace_partitions("sales", extra.unionByName(extra).unionByName(extra), [201803])
    wh.replace_partitions("sales", sales.limit(0), [201711])
    assert sorted(monthly.update_marts(wh)) == [201711, 201803]
    assert_marts_of(wh, wh.table("sales"))
    kept = {f for f in before["seller_parts"] if not f.endswith(("=201803", "=201711"))}
    assert kept == set(before["seller_parts"]) & set(wh.folders("seller_parts"))
    other = spark.newSession()
    assert other.table(wh.qualified("top_sellers")).count() == wh.table("top_sellers").count()


def test_marts_of_a_changed_warehouse(spark, small_dir):
    found = stored.update_marts(spark, small_dir)
    changed = warehouse.materialize(stored.incremental_sales_refresh(spark, small_dir), "sales")
    expected = [
        tuple(r.asDict().get(c) for c in found.columns[1:]) for name in MART_NAMES for r in mart_frames(changed)[name].collect()
    ]
    assert_same_rows([tuple(r)[1:] for r in found.collect()], expected)


def test_marts_of_parts_with_unknown_prices_and_sellers_in_two_states(sales):
    # Made up for this test: prices go missing, and a seller's state changes with the score.
    odd = sales.withColumn("price", F.expr("IF(item_id = 1 AND score < 5, NULL, price)")).withColumn(
        "seller_state", F.expr("CASE score WHEN 5 THEN NULL WHEN 4 THEN 'AA' ELSE seller_state END")
    )
    found = parts.marts_of_parts(parts.month_parts(odd))
    for name, expected in mart_frames(odd).items():
        assert_same_rows(rows_of(found[name].select(*expected.columns)), rows_of(expected))


def test_product_totals_are_added_up_once(spark, sales):
    # Made up for this test: half of the products have no score, the others a bad one, and all rows come twice.
    odd = sales.withColumn("score", F.expr("IF(xxhash64(product_id) % 2 = 0, NULL, 1)"))
    wh = Warehouse.fresh(spark).ensure()
    wh.replace("sales", odd.unionByName(odd))
    monthly.update_marts(wh)
    assert_marts_of(wh, wh.table("sales"))
    assert wh.table("worst_reviews").count() > 0
    rated = parts.marts_of_parts(wh.tables(monthly.PARTS))["worst_reviews"]
    assert rated.inputFiles() and not any("/seller_parts/" in f for f in rated.inputFiles())


def test_orders_built_again_leave_one_file_a_month(spark, small_dir):
    wh = Warehouse.fresh(spark)
    build.initial_load(wh, small_dir)
    wh.replace("sales", build_sales(wh.tables(build.BASE_TABLES)))
    before = rows_of(wh.table("sales"))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "8", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    earlier = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        build.rebuild_orders(wh, wh.table("orders"), wh.tables(build.BASE_TABLES))
    finally:
        for key, value in earlier.items():
            spark.conf.set(key, value)
    assert_same_rows(rows_of(wh.table("sales")), before)
    assert len(wh.table("sales").inputFiles()) == len(wh.folders("sales"))


def test_price_quantiles_of_every_period(spark, small_dir, sales):
    prices = defaultdict(lambda: defaultdict(list))
    for r in sales.where("price IS NOT NULL").collect():
        prices[r["category"]][r["purchase_time"].date().replace(day=1)].append(r["price"])
    found = {(r["category"], r["first_month"], r["last_month"]): r for r in stored.price_quantiles_by_period(spark, small_dir).collect()}
    periods = {(c, a, b) for c, months in prices.items() for a in months for b in months if a <= b}
    assert found.keys() == periods
    for (category, first, last), row in found.items():
        held = sorted(p for month, some in prices[category].items() if first <= month <= last for p in some)
        assert row["n"] == len(held)
        for share, price in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            lowest, highest = bisect.bisect_left(held, price) + 1, bisect.bisect_right(held, price)
            slack = 0.01 * len(held) + 1
            assert lowest <= highest and lowest - slack <= share * len(held) <= highest + slack


def test_price_sketches_stay_exact_enough_when_merged(spark):
    days = "timestampadd(DAY, id % 700, TIMESTAMP_NTZ '2016-09-01')"
    sales = spark.range(400_000).selectExpr("'x' AS category", f"{days} AS purchase_time", "CAST(id / 100 AS DECIMAL(11,2)) AS price")
    found = parts.price_quantiles_by_period(parts.price_summaries(sales)).where("n > 390000").collect()
    for r in found:
        for share, price in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert abs(float(price) * 100 / 400_000 - share) < 0.01


def test_categories_share_buyers(spark, small_dir, sales):
    owners = {}
    for r in reports.load_customers(spark, small_dir).collect():
        owners[r["customer_id"]] = min(r["unique_id"], owners.get(r["customer_id"], r["unique_id"]))
    buyers = defaultdict(set)
    for r in sales.select("category", "customer_id").collect():
        buyers[r["category"]].add(owners[r["customer_id"]])
    names = sorted(buyers)
    expected = [
        (a, b, len(buyers[a] & buyers[b]), len(buyers[a] - buyers[b]), len(buyers[b] - buyers[a]))
        for i, a in enumerate(names) for b in names[i + 1 :]
    ]
    assert_same_rows(rows_of(reports.category_buyer_overlap(spark, small_dir)), expected)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_similar_names_equal_plain_comparison(spark, small_dir):
    cities = ["São Paulo", "sao paulo ", "sao paulo", "SAO PAULO", "sao  paulo", "soa paulo", "ao paulo", "", " ", None, "a", "b", "ab", "aab", "aaab", "é", " a", "🏙a", "🏘a"]
    customers, sellers = (spark.createDataFrame([(c,) for c in some], "city string") for some in (cities, cities[:4]))
    for c, s in ((customers, sellers), (reports.load_customers(spark, small_dir), reports.load_sellers(spark, small_dir))):
        rows = defaultdict(int)
        for r in c.select("city").unionAll(s.select("city")).collect():
            rows[(r["city"] or "").strip(" ").lower()] += 1
        names = sorted(n for n in rows if n)
        expected = [(a, b, rows[a], rows[b]) for i, a in enumerate(names) for b in names[i + 1 :] if one_edit(a, b)]
        assert_same_rows(rows_of(similar_city_names(c, s)), expected)


def test_many_appends_leave_few_folders(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "MERGED_AT_ONCE", 3)
    wh = Warehouse.fresh(spark).ensure()
    start = datetime.datetime(2018, 1, 1)
    for i in range(30):
        wh.append("messages", spark.createDataFrame([(f"message {i}",)], "message string"))
        if i < 12:
            times = [(f"o{i}-{m}", f"c{i}", "created", None, start.replace(month=m)) for m in (1, 2)]
            wh.append("orders", spark.createDataFrame(times, wh.schema("orders")))
    assert sorted(r["message"] for r in wh.table("messages").collect()) == sorted(f"message {i}" for i in range(30))
    assert len(wh.folders("messages")) <= 8
    assert wh.stored("orders").groupBy("purchase_month").count().collect() and wh.table("orders").distinct().count() == 24
    assert len(wh.folders("orders")) <= 10
