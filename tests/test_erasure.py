"""Erasing persons from the stored tables.  All persons and addresses here are made up for the test or invented data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from saleshouse.operators.sales import build_sales
from saleshouse.plans import build, erasure
from saleshouse.schemas import all_text_schema
from saleshouse.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture
def shop(spark, small_dir):
    """A full warehouse in which one account id belongs to two persons and one customer row is quarantined."""
    wh = Warehouse.fresh(spark, prefix="erasure")
    build.initial_load(wh, small_dir)
    buyers = build_sales(wh.tables(build.BASE_TABLES)).select("customer_id").distinct()
    some = wh.table("customers").join(buyers, "customer_id").orderBy("customer_id").limit(4).collect()
    shared = [(some[0]["customer_id"], "someone else", "01000", "made-up town", "SP")]
    wh.append("customers", spark.createDataFrame(shared, wh.schema("customers")))
    wh.replace("sales", build_sales(wh.tables(build.BASE_TABLES)))
    build.store_star_schema(wh, wh.table("sales"))
    rejected = [("customers", "city: too long", {"unique_id": u}) for u in (some[1]["unique_id"], "a stranger", None)]
    wh.replace_partitions("rejected_rows", spark.createDataFrame(rejected, wh.schema("rejected_rows")), ["customers"])
    lines = [("customers", f'c,"{some[2]["unique_id"]}",1', 3), ("customers", "c,a stranger,1", 3)]
    wh.replace_partitions("malformed_lines", spark.createDataFrame(lines, wh.schema("malformed_lines")), ["customers"])
    persons = spark.createDataFrame([(r["unique_id"],) for r in some[:3]] * 2 + [(None,), ("nobody",)], "unique_id string")
    return wh, persons, {r["unique_id"] for r in some[:3]}


def check(wh: Warehouse, before: dict, gone: set[str]) -> None:
    erased = [(c, None, None, None, None) if u in gone else (c, u, *rest) for c, u, *rest in before["customers"]]
    assert_same_rows(rows_of(wh.table("customers")), erased)
    sales = rows_of(wh.table("sales"))
    assert_same_rows(sales, rows_of(build_sales(wh.tables(build.BASE_TABLES))))
    place = [wh.schema("sales").fieldNames().index(c) for c in ("customer_city", "customer_state")]
    rest = lambda rows: [tuple(v for i, v in enumerate(r) if i not in place) for r in rows]
    assert_same_rows(rest(sales), rest(before["sales"]))
    assert sum(r[place[0]] is None for r in sales) > sum(r[place[0]] is None for r in before["sales"])
    towns = wh.table("sales").select("customer_id", "customer_city", "customer_state").distinct()
    assert_same_rows(rows_of(wh.table("dim_customers").drop("customers_key")), rows_of(towns))
    quarantined = {r["raw"]["unique_id"] for r in wh.table("rejected_rows").where("table_name = 'customers'").collect()}
    assert quarantined == {"a stranger", None}
    assert [r["line"] for r in wh.table("malformed_lines").collect()] == ["c,a stranger,1"]
    assert all(wh.table(t).count() == n for t, n in before["counts"].items())


def state(wh: Warehouse) -> dict:
    counts = {t: wh.table(t).count() for t in (*build.BASE_TABLES, "sales", "fact_orders")}
    return {"customers": rows_of(wh.table("customers")), "sales": rows_of(wh.table("sales")), "counts": counts}


def test_persons_go_and_sales_stay(spark, shop):
    wh, persons, gone = shop
    before = state(wh)
    erasure.erase_persons(wh, persons)
    check(wh, before, gone)
    erasure.erase_persons(wh, persons)
    check(wh, before, gone)
    for table in erasure.ERASED_TABLES:  # no earlier copy is left on disk
        assert wh.superseded(table) == []
    assert spark.table("top_customers").count() > 0


@pytest.mark.parametrize("table", ["rejected_rows", "customers"])
def test_an_erasure_that_dies_can_run_again(shop, monkeypatch, table):
    wh, persons, gone = shop
    before, switch = state(wh), Warehouse._switch

    def dying(self, name, folders):
        if name == table:
            raise RuntimeError("lost")
        switch(self, name, folders)

    monkeypatch.setattr(Warehouse, "_switch", dying)
    with pytest.raises(RuntimeError, match="lost"):
        erasure.erase_persons(wh, persons)
    monkeypatch.setattr(Warehouse, "_switch", switch)
    erasure.erase_persons(wh, persons)
    check(wh, before, gone)


def test_copies_of_earlier_jobs_are_listed(spark):
    wh = Warehouse.fresh(spark, prefix="copies")
    schema = all_text_schema("shop_payments")
    build.store_table(wh, spark.createDataFrame([("o", "boleto", "x", "1")], schema), "payments")
    later = Warehouse(spark, wh.root, wh.database)
    old = later.folders("payments")
    build.store_table(later, spark.createDataFrame([("o", "boleto", "1", "1")], schema), "payments")
    later.remove_superseded("payments")
    assert later.superseded("payments") == old
    assert later.table("payments").where(F.col("installments") == 1).count() == 1
