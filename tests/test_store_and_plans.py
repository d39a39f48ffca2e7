"""Stored-table jobs (reruns, staged swaps, refresh log) and physical plan checks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from saleshouse.operators import marts
from saleshouse.operators import orders as ops
from saleshouse.operators.sales import build_sales
from saleshouse.plans import build, lifecycle, reports
from saleshouse.schemas import UPDATE_SCHEMA, all_text_schema
from saleshouse.session import work_root
from saleshouse.sources.exports import read_requests, read_updates
from saleshouse.sources.warehouse import Warehouse
from tests import fixtures
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def built(spark, small_dir):
    wh = Warehouse.fresh(spark, prefix="store")
    report = {r["object_name"]: r["rows"] for r in build.full_build(wh, small_dir).collect()}
    return wh, report


def test_full_build_counts_match_the_queries(spark, small_dir, built):
    wh, report = built
    assert len(report) == 13
    assert report["sales"] == reports.build_sales(spark, small_dir).count()
    assert report["top_sellers"] == reports.top_sellers(spark, small_dir).count()
    assert report["worst_reviews"] == reports.worst_reviews(spark, small_dir).count()
    # The marts are published by name for SQL users.
    assert spark.sql("SELECT count(*) AS n FROM top_products").first()["n"] == report["top_products"]


def test_initial_load_reruns_to_the_same_tables(spark, small_dir, built):
    wh, _ = built
    before = {t: sorted(rows_of(wh.table(t))) for t in build.BASE_TABLES}
    first = sorted(rows_of(build.initial_load(wh, small_dir)))
    second = sorted(rows_of(build.initial_load(wh, small_dir)))
    assert first == second
    for t in build.BASE_TABLES:
        assert sorted(rows_of(wh.table(t))) == before[t]
    assert wh.table("rejected_rows").groupBy("table_name").count().count() <= 7


def test_refresh_logs_after_storing(spark, small_dir, built):
    wh, _ = built
    before = wh.table("messages").count()
    out = build.refresh_sales(wh, dt.datetime(2018, 10, 1, 12, 30, 45, 999))
    assert_same_rows(rows_of(out), rows_of(build_sales(wh.tables(build.BASE_TABLES))))
    lines = [r["message"] for r in wh.table("messages").collect()]
    assert len(lines) == before + 1 and "sales updated at 2018-10-01 12:30:45" in lines


def test_failed_refresh_keeps_the_old_table_and_the_log(spark, small_dir, built):
    wh, _ = built
    old = sorted(rows_of(wh.table("sales")))
    before = wh.table("messages").count()
    broken = build_sales(wh.tables(build.BASE_TABLES)).withColumn(
        "price", F.when(F.lit(True), F.raise_error(F.lit("injected failure"))).cast("decimal(11,2)")
    )
    with pytest.raises(Exception):
        wh.replace("sales", broken)
    assert sorted(rows_of(wh.table("sales"))) == old
    assert wh.table("messages").count() == before


def test_placing_twice_adds_each_id_once(spark, small_dir):
    wh = Warehouse.fresh(spark, prefix="place")
    build.initial_load(wh, small_dir)
    requests = read_requests(spark, small_dir)
    first = sorted(rows_of(lifecycle.place_orders(wh, requests)))
    sizes = {t: wh.table(t).count() for t in ("customers", "orders", "order_items")}
    second = sorted(rows_of(lifecycle.place_orders(wh, requests)))
    assert first == second
    assert {t: wh.table(t).count() for t in sizes} == sizes
    assert lifecycle.stored_outcomes(wh).count() == requests.select("request_id").distinct().count()


def test_incremental_refresh_equals_full_rebuild(spark, small_dir):
    wh = Warehouse.fresh(spark, prefix="incr")
    build.initial_load(wh, small_dir)
    wh.replace("sales", build_sales(wh.tables(build.BASE_TABLES)))
    outcomes = lifecycle.place_orders(wh, read_requests(spark, small_dir))
    placed = outcomes.filter("outcome = 'Order has been placed successfully'").select(
        F.md5(F.concat(F.lit("order:"), F.col("request_id").cast("string"))).alias("order_id")
    )
    updates = read_updates(spark, small_dir)
    lifecycle.store_status_updates(wh, updates)
    out = build.incremental_sales_refresh(wh, placed.unionByName(updates.select("order_id")), dt.datetime(2018, 11, 1))
    assert_same_rows(rows_of(out), rows_of(build_sales(wh.tables(build.BASE_TABLES))))


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_push_filters(spark, small_dir):
    sales = reports.sales_from_exports(spark, small_dir)
    for df in (sales, marts.top_sellers(sales), marts.top_products(sales), marts.product_ratings(sales)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    scan = plan_text(reports.load_orders(spark, small_dir).filter(F.col("order_id") == "x"))
    assert "PushedFilters: [IsNotNull(order_id), EqualTo(order_id,x)]" in scan


def test_top_sellers_reads_only_the_winners_rows_again(spark, small_dir):
    text = plan_text(marts.top_sellers(reports.sales_from_exports(spark, small_dir)))
    assert "Window" not in text
    winners = {r["seller_id"] for r in reports.top_sellers(spark, small_dir).collect()}
    assert len(winners) == 10 and all(w in text for w in winners)


def test_top_lists_leave_no_stored_copy(spark, small_dir):
    def stored():
        folder = work_root(spark).removeprefix("file:") + "/_materialized"
        return set(os.listdir(folder)) if os.path.isdir(folder) else set()

    before = stored()
    for report in (reports.top_sellers, reports.top_products, reports.top_customers, reports.approx_heavy_hitter_products):
        assert report(spark, small_dir).count() > 0
    assert stored() == before


def files_by_month(wh, table):
    """The files of each stored month."""
    found = {}
    for folder in wh.folders(table):
        month = folder.split("=")[-1]
        path = f"{wh.path(table)}/{folder}".removeprefix("file:")
        found.setdefault(month, set()).update(f"{folder}/{f}" for f in os.listdir(path) if f.endswith(".parquet"))
    return found


def one_change(spark, order_id, status="canceled"):
    """A made-up status change for one order."""
    return spark.createDataFrame([(1, order_id, status, dt.datetime(2018, 12, 1, 8, 0, 0))], UPDATE_SCHEMA)


def test_one_changed_order_rewrites_only_its_month(spark, small_dir):
    wh = Warehouse.fresh(spark, prefix="months")
    build.initial_load(wh, small_dir)
    wh.replace("sales", build_sales(wh.tables(build.BASE_TABLES)))
    before = {t: files_by_month(wh, t) for t in ("orders", "sales")}
    target = wh.stored("sales").orderBy("order_id").first()
    update = one_change(spark, target["order_id"])
    lifecycle.store_status_updates(wh, update)
    build.incremental_sales_refresh(wh, update, dt.datetime(2018, 12, 2))
    for table, old in before.items():
        new = files_by_month(wh, table)
        assert {m for m in old if new.get(m) != old[m]} == {str(target["purchase_month"])}
    changed = wh.table("orders").filter(F.col("order_id") == target["order_id"]).collect()
    assert {r["order_status"] for r in changed} == {"canceled"}
    assert_same_rows(rows_of(wh.table("sales")), rows_of(build_sales(wh.tables(build.BASE_TABLES))))


def test_a_refresh_finds_the_changed_orders_rows_once(spark, shop, monkeypatch):
    """Hot orders are looked for, and sales built, in small copies of the changed orders' rows."""
    used = {}
    monkeypatch.setattr(build, "build_sales", lambda tables: used.update(tables) or build_sales(tables))
    build.rebuild_orders(shop, shop.table("sales").select("order_id").limit(5), shop.tables(build.BASE_TABLES))
    for name in ("orders", "order_items", "order_reviews"):
        assert not any(f"/{name}/" in f for f in used[name].inputFiles())
        assert used[name].select("order_id").distinct().count() <= 5


def test_orders_without_sales_rewrite_no_month(spark, shop):
    before = shop.folders("sales")
    open_orders = shop.table("orders").where("order_status = 'shipped'")
    assert open_orders.count() > 0
    build.rebuild_orders(shop, open_orders, shop.tables(build.BASE_TABLES))
    assert shop.folders("sales") == before


def test_refresh_with_repeated_orders_and_missing_values(spark):
    wh, tables = Warehouse.fresh(spark, prefix="odd").ensure(), fixtures.tables(spark)
    for name, rows in tables.items():
        wh.replace(name, rows)
    wh.replace("sales", build_sales(wh.tables(build.BASE_TABLES)))
    # Made up for this test: o1 is cancelled, o2 stands there twice, o4 arrives, o7 loses its time and one order its id.
    day = fixtures.d(20)
    changes = [("o1", "c1", "canceled", None, day), ("o2", "c2", "shipped", None, day), ("o2", "c2", "delivered", day, day)]
    changes += [("o4", "c4", "Delivered", day, day), ("o7", "c7", "delivered", day, None), (None, "c6", "delivered", day, day)]
    ids = [r[0] for r in changes if r[0]]
    kept = tables["orders"].where(~F.col("order_id").isin(ids))
    wh.replace("orders", kept.unionByName(spark.createDataFrame(changes, wh.schema("orders"))))
    for name in ("order_items", "order_reviews", "payments"):
        unnamed = tables[name].where("order_id = 'o1'").withColumn("order_id", F.lit(None).cast("string"))
        wh.replace(name, tables[name].unionByName(unnamed))
    build.rebuild_orders(wh, spark.createDataFrame(changes, wh.schema("orders")), wh.tables(build.BASE_TABLES))
    expected = rows_of(build_sales(wh.tables(build.BASE_TABLES)))
    assert {r[0] for r in expected} >= {"o2", "o4", "o7"}
    assert_same_rows(rows_of(wh.table("sales")), expected)


class Died(Exception):
    """Stands for a job that is killed."""


def stop_at(monkeypatch, step, table):
    """Kill the job before or after it writes or switches one table."""
    when, method = step.split()
    real = getattr(Warehouse, method)

    def dying(self, name, rows):
        if name != table:
            return real(self, name, rows)
        if when == "after":
            real(self, name, rows)
        raise Died

    monkeypatch.setattr(Warehouse, method, dying)


STEPS = ("before _write", "after _write", "before _switch", "after _switch")


@pytest.fixture(scope="module")
def shop(spark, small_dir):
    """A loaded warehouse with sales, and the function that copies it by its lists of files."""
    wh = Warehouse.fresh(spark, prefix="crash")
    build.initial_load(wh, small_dir)
    wh.replace("sales", build_sales(wh.tables(build.BASE_TABLES)))
    return wh


@pytest.mark.parametrize("step", STEPS)
def test_jobs_that_die_leave_a_whole_table_and_can_run_again(spark, small_dir, shop, monkeypatch, step):
    now = dt.datetime(2018, 12, 2)
    order = shop.table("sales").orderBy(F.desc("order_id")).first()["order_id"]
    update = one_change(spark, order)
    jobs = {
        "orders": lambda: lifecycle.store_status_updates(shop, update),
        "sales": lambda: build.incremental_sales_refresh(shop, update, now),
    }
    for table, job in jobs.items():
        old = sorted(rows_of(shop.table(table)))
        with monkeypatch.context() as patch, pytest.raises(Died):
            stop_at(patch, step, table)
            job()
        left = shop.table(table)
        if step != "after _switch":
            assert sorted(rows_of(left)) == old
        if table == "orders":  # an order placed before the rerun must survive it
            placed = spark.createDataFrame(
                [(f"placed {step}", "c", "created", None, dt.datetime(2018, 10, 5))], shop.schema("orders")
            )
            shop.append("orders", placed)
        job()
        assert shop.table("orders").where(F.col("order_id") == f"placed {step}").count() == 1
    with monkeypatch.context() as patch, pytest.raises(Died):
        stop_at(patch, step, "sales")
        build.refresh_sales(shop, now)
    want = rows_of(build_sales(shop.tables(build.BASE_TABLES)))
    assert_same_rows(rows_of(shop.table("sales")), want)
    assert_same_rows(rows_of(build.refresh_sales(shop, now)), want)


def test_catalog_names_follow_the_stored_tables(spark, shop):
    for table in ("orders", "products", "messages"):
        named = spark.table(shop.qualified(table))
        assert named.columns == shop.table(table).columns
        assert_same_rows(rows_of(named), rows_of(shop.table(table)))


def test_superseded_folders_go_only_when_asked(spark):
    wh = Warehouse.fresh(spark, prefix="old")
    rows = spark.createDataFrame([("a",)], "message string")
    wh.replace("messages", rows)
    old = wh.folders("messages")[0]
    wh.replace("messages", rows)
    assert wh.has_file(f"{wh.path('messages')}/{old}")
    wh.remove_superseded("messages")
    assert not wh.has_file(f"{wh.path('messages')}/{old}") and wh.table("messages").count() == 1


def test_reload_clears_earlier_rejects(spark):
    wh = Warehouse.fresh(spark, prefix="reload").ensure()
    schema = all_text_schema("shop_payments")
    build.store_table(wh, spark.createDataFrame([("o", "boleto", "x", "1"), ("o", "boleto", "1", "1")], schema), "payments")
    assert wh.table("rejected_rows").count() == 1
    build.store_table(wh, spark.createDataFrame([("o", "boleto", "1", "1")], schema), "payments")
    assert wh.table("rejected_rows").count() == 0 and wh.table("payments").count() == 1


def test_placing_orders_reads_no_items_for_its_lookups(spark, shop, small_dir):
    offers = shop.table("product_offers")
    resolved = ops.resolve_requests(read_requests(spark, small_dir), shop.table("customers"), offers)
    assert "/order_items/" not in plan_text(resolved)
    assert_same_rows(rows_of(offers), rows_of(ops.product_offers(shop.table("products"), shop.table("order_items"))))


def test_stored_ids_take_little_more_than_their_information(spark):
    """An id of 32 random hexadecimal digits holds 16 bytes."""
    wh = Warehouse.fresh(spark, prefix="size").ensure()
    ids = spark.range(50_000).select(F.md5(F.col("id").cast("string")).alias("customer_id"))
    schema = wh.schema("customers")
    wh.replace("customers", ids.select(*(F.lit(None).cast(f.dataType).alias(f.name) if f.name != "customer_id" else F.col(f.name) for f in schema)).coalesce(1))
    files = wh.table("customers").inputFiles()
    assert sum(os.path.getsize(f.removeprefix("file:").replace("///", "/")) for f in files) < 50_000 * 22
