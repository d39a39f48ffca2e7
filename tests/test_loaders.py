"""Load rules on dirty raw rows, and exports in text files."""

from __future__ import annotations

import datetime as dt

from saleshouse.plans import build
from saleshouse.sources.loaders import SPECS, field_failures, rejected_rows, valid_rows
from saleshouse.schemas import EXPORT_COLUMNS, all_text_schema
from saleshouse.sources.warehouse import Warehouse
from tests.fixtures import money


def raw(spark, export, rows):
    return spark.createDataFrame(rows, all_text_schema(export))


def test_customers_keep_their_text(spark):
    got = valid_rows(raw(spark, "shop_customers", [('"c1"', "u1", "01001", "", "SP")]), SPECS["customers"]).collect()
    assert [tuple(r) for r in got] == [('"c1"', "u1", "01001", "", "SP")]


def test_orders_na_delivery_and_bad_purchase_time(spark):
    rows = [
        ("o4", "c4", "shipped", "NA", "2024-01-04 00:00:00"),
        ("o8", "c1", "created", "NA", "NA"),
        ("o9", "c1", "created", "NA", "2024-02-30 00:00:00"),
        ("o10", "c1", "created", "NA", "2024-01-04T00:00:00"),
    ]
    df = raw(spark, "shop_orders", rows)
    got = [tuple(r) for r in valid_rows(df, SPECS["orders"]).collect()]
    assert got == [("o4", "c4", "shipped", None, dt.datetime(2024, 1, 4))]
    reasons = {(r["raw_value"], r["reason"]) for r in field_failures(df, SPECS["orders"]).collect()}
    assert reasons == {("NA", "bad timestamp"), ("2024-02-30 00:00:00", "bad timestamp"), ("2024-01-04T00:00:00", "bad timestamp")}


def test_products_unquote_and_empty_numbers(spark):
    rows = [('"p3"', "", "", "", "", "", "", "", ""), ("p4", "toys", "1", "2", "3", "12,5", "1", "1", "1")]
    df = raw(spark, "shop_products", rows)
    got = [tuple(r) for r in valid_rows(df, SPECS["products"]).collect()]
    assert got == [("p3", "", None, None, None, None, None, None, None)]
    assert [(r["column_name"], r["reason"]) for r in field_failures(df, SPECS["products"]).collect()] == [
        ("weight", "bad number")
    ]


def test_sellers_unquote_all_but_city(spark):
    rows = [('"s1"', '"01310"', '"campinas"', '"SP"'), ("s4", "013100", "santos", "SP")]
    df = raw(spark, "shop_sellers", rows)
    assert [tuple(r) for r in valid_rows(df, SPECS["sellers"]).collect()] == [("s1", "01310", '"campinas"', "SP")]
    rejected = rejected_rows(df, SPECS["sellers"]).collect()
    assert len(rejected) == 1 and rejected[0]["reasons"] == "zip_code: too long" and rejected[0]["raw"]["seller_id"] == "s4"


def test_order_items_iso_times_and_sentinels(spark):
    rows = [
        ("o1", "1", '"p1"', '"s1"', "2024-01-03T10:00:00Z", "10", "2.5"),
        ("o1", "NA", "p1", "s1", "NA", "NA", "NA"),
        ("o2", "1", "p1", "s1", "2024-01-03 10:00:00", "1000000000", "1"),
        ("o3", "1", "p1", "s1", "2024-01-03 10:00:00", "R$ 12,90", "1"),
        ("o4", "99999999999", "p1", "s1", "2024-01-03 10:00:00", "12.345", "1"),
    ]
    df = raw(spark, "shop_order_items", rows)
    got = [tuple(r) for r in valid_rows(df, SPECS["order_items"]).collect()]
    assert got == [
        ("o1", 1, "p1", "s1", dt.datetime(2024, 1, 3, 10), money(10), money("2.5")),
        ("o1", None, "p1", "s1", None, None, None),
    ]
    reasons = sorted((r["column_name"], r["raw_value"], r["reason"]) for r in field_failures(df, SPECS["order_items"]).collect())
    assert reasons == [
        ("item_id", "99999999999", "bad number"),
        ("price", "1000000000", "decimal overflow"),
        ("price", "R$ 12,90", "bad number"),
    ]


def test_decimals_round_half_away_from_zero(spark):
    df = raw(spark, "shop_payments", [("o1", "card", "1", "12.345"), ("o2", "card", "1", "-12.345")])
    got = [r["payment_value"] for r in valid_rows(df, SPECS["payments"]).collect()]
    assert got == [money("12.35"), money("-12.35")]


def test_payments_and_reviews_sentinels(spark):
    pay = valid_rows(raw(spark, "shop_payments", [("o1", "NA", "NA", "NA")]), SPECS["payments"]).collect()
    assert [tuple(r) for r in pay] == [("o1", "NA", None, None)]
    rev = valid_rows(raw(spark, "shop_reviews", [('"o7"', "NA", "NA")]), SPECS["order_reviews"]).collect()
    assert [tuple(r) for r in rev] == [("o7", None, None)]


def test_long_text_is_rejected(spark):
    long_city = "x" * 251
    df = raw(spark, "shop_customers", [("c1", "u1", "01001", long_city, "SP"), ("c2", "u1", "01001", "y" * 250, "SP")])
    assert [r["customer_id"] for r in valid_rows(df, SPECS["customers"]).collect()] == ["c2"]


def test_na_is_tested_before_the_time_form(spark):
    times = ["NA", "NAZ", "TNA", "2024-01-03T10:00:00Z"]
    df = raw(spark, "shop_order_items", [("o1", "1", "p1", "s1", t, "1", "1") for t in times])
    got = [r["shipping_limit_date"] for r in valid_rows(df, SPECS["order_items"]).collect()]
    assert got == [None, dt.datetime(2024, 1, 3, 10)]
    assert {r["raw_value"] for r in field_failures(df, SPECS["order_items"]).collect()} == {"NAZ", "TNA"}


def test_text_exports_set_malformed_lines_aside(spark, tmp_path):
    files = {
        "shop_customers": ["customerID,uniqueID,zip,city,state", '"c1",u1,01001,,SP', "c2,u2,02002,sao, paulo,SP", "", "cut", "cut"],
        "shop_payments": ["a,b,c,d", "o1,boleto,1,10", 'o1,"x\r,NA,NA', "o1,boleto,x,1"],
    }
    for export in EXPORT_COLUMNS:
        (tmp_path / export).mkdir()
        for part in ("a", "b"):  # both files start with a header
            (tmp_path / export / f"{part}.csv").write_bytes("".join(f"{x}\n" for x in files.get(export, ["h"])).encode())
    wh = Warehouse.fresh(spark, prefix="text")
    for _ in range(2):  # a rerun gives the same
        report = {r["table_name"]: tuple(r)[1:] for r in build.text_load(wh, str(tmp_path)).collect()}
        assert report["customers"] == (10, 8, 0, 2) and report["payments"] == (6, 0, 2, 4) and report["orders"] == (0, 0, 0, 0)
        lines = {tuple(r) for r in build.malformed_lines(wh).collect()}
        assert lines == {
            ("customers", "c2,u2,02002,sao, paulo,SP", 6, 5, 2),
            ("customers", "", 1, 5, 2),
            ("customers", "cut", 1, 5, 4),
        }
    assert {r["payment_type"] for r in wh.table("payments").collect()} == {"boleto", '"x\r'}


def test_bad_lines_are_looked_for_once(spark, tmp_path, monkeypatch):
    # Made up for this test: one good line, one with a bad number, one cut off, one empty, one twice.
    lines = ["a,b,c,d", "o1,boleto,1,10", "o1,boleto,x,1", "o2,bol", "", "o3,boleto,1,1,1", "o3,boleto,1,1,1"]
    (tmp_path / "payments.csv").write_text("\n".join(lines))
    wh, plans = Warehouse.fresh(spark, prefix="bad").ensure(), []
    replace = Warehouse.replace_partitions

    def noting(self, name, rows, parts):
        plans.append(rows._jdf.queryExecution().withCachedData().toString())
        replace(self, name, rows, parts)

    monkeypatch.setattr(Warehouse, "replace_partitions", noting)
    build.load_text_table(wh, str(tmp_path), "payments")
    assert len(plans) == 2 and all("InMemoryRelation" in plan for plan in plans)
    assert [r["raw"]["installments"] for r in wh.table("rejected_rows").collect()] == ["x"]
    assert sorted(r["line"] for r in wh.table("malformed_lines").collect()) == ["", "o2,bol", "o3,boleto,1,1,1", "o3,boleto,1,1,1"]
    assert wh.table("payments").count() == 1
