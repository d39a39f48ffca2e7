"""Order placement and status changes on the hand-worked warehouse."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from saleshouse.operators import orders as ops
from saleshouse.schemas import REQUEST_SCHEMA, UPDATE_SCHEMA
from tests.fixtures import d, money, tables


@pytest.fixture(scope="module")
def base(spark):
    return tables(spark)


@pytest.fixture(scope="module")
def resolved(spark, base):
    # Made-up requests: a known person and product, unknown ones, both unknown,
    # a product never sold as a first item and a product never sold at all;
    # request 1 arrives twice.
    at = dt.datetime(2024, 3, 1, 10, 0, 0, 123456)
    requests = spark.createDataFrame(
        [
            (1, "u1", "p1", at),
            (1, "u1", "p1", at),
            (2, "u9", "p1", at),
            (3, "u1", "p9", at),
            (4, "u9", "p9", at),
            (5, "u2", "p3", at),
            (6, "u3", "p5", at),
            (7, "", "p1", at),
            (8, "u1", None, at),
        ],
        REQUEST_SCHEMA,
    )
    offers = ops.product_offers(base["products"], base["order_items"])
    return ops.resolve_requests(requests, base["customers"], offers).cache()


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def test_outcomes_are_tested_person_first(resolved):
    got = {r["request_id"]: r["outcome"] for r in ops.order_outcomes(resolved).collect()}
    assert got == {
        1: ops.PLACED,
        2: ops.NO_CUSTOMER,
        3: ops.NO_PRODUCT,
        4: ops.NO_CUSTOMER,
        5: ops.PLACED,
        6: ops.PLACED,
        7: ops.NO_CUSTOMER,
        8: ops.NO_PRODUCT,
    }


def test_placed_rows_use_hashed_ids_and_looked_up_values(resolved):
    customers = {r["customer_id"]: tuple(r) for r in ops.placed_customers(resolved).collect()}
    assert customers[md5("customer:1")] == (md5("customer:1"), "u1", "01001", "sao paulo", "SP")
    orders = {r["order_id"]: tuple(r) for r in ops.placed_orders(resolved).collect()}
    assert orders[md5("order:1")] == (
        md5("order:1"),
        md5("customer:1"),
        "created",
        None,
        dt.datetime(2024, 3, 1, 10, 0, 0),
    )
    items = {r["order_id"]: r for r in ops.placed_order_items(resolved).collect()}
    first = items[md5("order:1")]
    assert (first["item_id"], first["product_id"], first["seller_id"], first["price"]) == (1, "p1", "s1", money(12))
    # p3 was never a first item, so it has a seller but no price; p5 was never sold.
    assert (items[md5("order:5")]["seller_id"], items[md5("order:5")]["price"]) == ("s2", None)
    assert (items[md5("order:6")]["seller_id"], items[md5("order:6")]["price"]) == (None, None)


def test_freight_is_a_whole_number_from_5_to_15(resolved):
    for r in ops.placed_order_items(resolved).collect():
        assert r["freight_value"] == r["freight_value"].to_integral_value()
        assert 5 <= r["freight_value"] <= 15


def test_freight_matches_the_hash_rule(spark):
    ids = list(range(1, 200))
    df = spark.createDataFrame([(i,) for i in ids], "request_id bigint")
    from pyspark.sql import functions as F

    from saleshouse.functions.ids import freight_from_request

    got = {r["request_id"]: r["f"] for r in df.select("request_id", freight_from_request(F.col("request_id")).alias("f")).collect()}
    for i in ids:
        u = int(md5(f"freight:{i}")[:8], 16) / 2**32
        expected = int(u * 10 + 5 + 0.5)
        assert got[i] == expected


def updates_frame(spark, rows):
    return spark.createDataFrame(rows, UPDATE_SCHEMA)


def test_status_updates_restamp_and_keep_first(spark, base):
    # Made-up changes: o4 delivered twice, o1 canceled, o3 delivered then canceled,
    # an unknown order, and update 2 delivered twice.
    updates = updates_frame(
        spark,
        [
            (1, "o4", "delivered", d(1, 2)),
            (2, "o4", "Delivered", d(2, 2)),
            (2, "o4", "Delivered", d(2, 2)),
            (3, "o1", "canceled", d(3, 2)),
            (4, "o3", "delivered", d(4, 2)),
            (5, "o3", "canceled", d(5, 2)),
            (6, "o99", "delivered", d(6, 2)),
        ],
    )
    got = {r["order_id"]: (r["order_status"], r["delivery_time"]) for r in ops.apply_status_updates(base["orders"], updates).collect()}
    assert got["o4"] == ("Delivered", d(2, 2))
    assert got["o1"] == ("canceled", d(11))
    assert got["o3"] == ("canceled", d(4, 2))
    assert "o99" not in got and len(got) == 7
    kept = {
        r["order_id"]: r["delivery_time"]
        for r in ops.apply_status_updates(base["orders"], updates, restamp=False).collect()
    }
    assert kept["o4"] == d(1, 2) and kept["o1"] == d(11) and kept["o3"] == d(13)


def test_same_instant_updates_break_ties_by_update_id(spark, base):
    updates = updates_frame(spark, [(9, "o4", "canceled", d(1, 2)), (8, "o4", "delivered", d(1, 2))])
    got = {r["order_id"]: r["order_status"] for r in ops.apply_status_updates(base["orders"], updates).collect()}
    assert got["o4"] == "canceled"


def test_update_summaries_merge_in_any_order(spark):
    rows = [(i, f"o{i % 3}", "delivered" if i % 2 else "shipped", dt.datetime(2024, 1, 1, 0, 0, i)) for i in range(1, 13)]
    whole = ops.order_update_summary(updates_frame(spark, rows))
    a = ops.order_update_summary(updates_frame(spark, rows[6:]))
    b = ops.order_update_summary(updates_frame(spark, rows[:6]))
    merged = ops.merge_update_summaries(a, b)
    twice = ops.merge_update_summaries(merged, b)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, merged.collect())) == sorted(map(tuple, twice.collect()))
