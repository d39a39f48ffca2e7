"""Streams equal their batch forms across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from saleshouse.operators import orders as ops
from saleshouse.operators.sales import build_sales
from saleshouse.plans import build, lifecycle
from saleshouse.sources.exports import read_requests, read_updates
from saleshouse.sources.warehouse import Warehouse
from saleshouse.streaming import catchup, jobs
from saleshouse.streaming.sources import request_stream, update_stream
from tests.helpers import assert_same_rows, rows_of


def split_events(source: str, name: str, parts: int) -> tuple[str, list[str]]:
    """Copy an event table into ``parts`` files, in file order, in a new folder."""
    table = pq.read_table(source)
    folder = tempfile.mkdtemp(prefix="events-")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return folder, paths


def hide(paths: list[str]) -> None:
    for p in paths:
        os.rename(p, p + ".later")


def reveal(paths: list[str]) -> None:
    for p in paths:
        os.rename(p + ".later", p)


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


def fresh(spark, folder, tables):
    wh = Warehouse.fresh(spark, prefix="stream")
    wh.ensure()
    for t in tables:
        build.load_table(wh, folder, t)
    return wh


@pytest.fixture(scope="module")
def request_files(odd_dir):
    return split_events(os.path.join(odd_dir, "order_requests.parquet"), "order_requests", 4)


@pytest.fixture(scope="module")
def update_files(odd_dir):
    return split_events(os.path.join(odd_dir, "status_updates.parquet"), "status_updates", 4)


def test_stream_orders_equals_batch_placement_after_a_restart(spark, odd_dir, request_files):
    folder, paths = request_files
    wh = fresh(spark, odd_dir, build.BASE_TABLES)
    batch_wh = fresh(spark, odd_dir, build.BASE_TABLES)
    hide(paths[2:])
    try:
        drain(jobs.stream_orders(wh, request_stream(spark, folder, max_files_per_trigger=1), available_now=True))
    finally:
        reveal(paths[2:])
    drain(jobs.stream_orders(wh, request_stream(spark, folder, max_files_per_trigger=1), available_now=True))
    expected = lifecycle.place_orders(batch_wh, read_requests(spark, odd_dir))
    assert_same_rows(rows_of(lifecycle.stored_outcomes(wh)), rows_of(expected))
    for table in ("customers", "orders", "order_items"):
        assert_same_rows(rows_of(wh.table(table)), rows_of(batch_wh.table(table)))


def test_stream_status_updates_orders_late_updates_by_time(spark, odd_dir, update_files):
    folder, paths = update_files
    wh = fresh(spark, odd_dir, ("orders",))
    hide(paths[1:])
    try:
        drain(jobs.stream_status_updates(wh, update_stream(spark, folder, max_files_per_trigger=1), available_now=True))
    finally:
        reveal(paths[1:])
    drain(jobs.stream_status_updates(wh, update_stream(spark, folder, max_files_per_trigger=1), available_now=True))
    loaded = fresh(spark, odd_dir, ("orders",)).table("orders")
    expected = ops.apply_status_updates(loaded, read_updates(spark, odd_dir))
    assert_same_rows(rows_of(wh.table("orders")), rows_of(expected))


@pytest.mark.parametrize("table", ["order_update_state", "orders"])
def test_status_stream_survives_a_crash_between_its_writes(spark, odd_dir, update_files, monkeypatch, table):
    """The second micro-batch dies before or after it has merged the state; the restart ends like one batch."""
    folder, _ = update_files
    wh = fresh(spark, odd_dir, ("orders",))
    real, calls = Warehouse._switch, []

    def dying(self, name, folders):
        calls.append(name)
        if calls.count(table) == 2 and name == table:
            raise RuntimeError("killed")
        real(self, name, folders)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_switch", dying)
        query = jobs.stream_status_updates(wh, update_stream(spark, folder, max_files_per_trigger=1), available_now=True)
        with pytest.raises(StreamingQueryException):
            query.awaitTermination()
    drain(jobs.stream_status_updates(wh, update_stream(spark, folder, max_files_per_trigger=1), available_now=True))
    loaded = fresh(spark, odd_dir, ("orders",)).table("orders")
    expected = ops.apply_status_updates(loaded, read_updates(spark, odd_dir))
    assert_same_rows(rows_of(wh.table("orders")), rows_of(expected))


def test_refresher_keeps_late_changes_for_the_next_start(spark, small_dir):
    wh = fresh(spark, small_dir, build.BASE_TABLES)
    drain(jobs.stream_sales_refresh(wh, available_now=True))  # nothing has changed yet
    assert wh.table("messages").count() == 0
    lifecycle.store_status_updates(wh, read_updates(spark, small_dir))
    jobs._note_change(wh, "test", 0, 1)
    start, day = dt.datetime(2018, 11, 1), dt.timedelta(days=1)
    late = jobs.stream_sales_refresh(wh, until=start, available_now=True, clock=lambda: start + day)
    with pytest.raises(StreamingQueryException, match="RefreshEnded"):
        late.awaitTermination()
    assert wh.table("messages").count() == 0
    drain(jobs.stream_sales_refresh(wh, until=start + 2 * day, available_now=True, clock=lambda: start + day))
    assert [r["message"] for r in wh.table("messages").collect()] == ["sales updated at 2018-11-02 00:00:00"]
    assert_same_rows(rows_of(wh.table("sales")), rows_of(build_sales(wh.tables(build.BASE_TABLES))))


def test_refresher_stops_by_itself(spark):
    wh = Warehouse.fresh(spark, prefix="stop").ensure()
    query = jobs.stream_sales_refresh(wh, every="1 second", until=dt.datetime.now() + dt.timedelta(seconds=3))
    assert query.isActive
    assert query.awaitTermination(60) and not query.isActive


def test_sales_refresher_ends_equal_to_a_full_build(spark, odd_dir, request_files, update_files):
    wh = fresh(spark, odd_dir, build.BASE_TABLES)
    wh.replace("sales", build_sales(wh.tables(build.BASE_TABLES)))
    drain(jobs.stream_orders(wh, request_stream(spark, request_files[0]), available_now=True))
    drain(jobs.stream_status_updates(wh, update_stream(spark, update_files[0]), available_now=True))
    drain(jobs.stream_sales_refresh(wh, available_now=True))
    assert_same_rows(rows_of(wh.table("sales")), rows_of(build_sales(wh.tables(build.BASE_TABLES))))
    log = [r["message"] for r in wh.table("messages").collect()]
    assert len(log) == 1 and log[0].startswith("sales updated at ")
    # Nothing changed since: another run appends no log line.
    drain(jobs.stream_sales_refresh(wh, available_now=True))
    assert wh.table("messages").count() == 1


def test_unique_requests_and_counts_survive_restarts(spark, odd_dir, request_files):
    folder, paths = request_files
    wh = fresh(spark, odd_dir, ("customers", "products", "order_items"))
    hide(paths[1:])
    try:
        drain(jobs.stream_unique_requests(wh, request_stream(spark, folder, max_files_per_trigger=1), available_now=True))
        drain(jobs.stream_request_outcome_counts(wh, request_stream(spark, folder, max_files_per_trigger=1), available_now=True))
    finally:
        reveal(paths[1:])
    drain(jobs.stream_unique_requests(wh, request_stream(spark, folder, max_files_per_trigger=1), available_now=True))
    drain(jobs.stream_request_outcome_counts(wh, request_stream(spark, folder, max_files_per_trigger=1), available_now=True))
    requests = read_requests(spark, odd_dir)
    assert_same_rows(rows_of(jobs.unique_requests(wh)), rows_of(requests.distinct()))
    from pyspark.sql import functions as F

    resolved = ops.resolve_requests(requests, wh.table("customers"), wh.table("product_offers"))
    expected = (
        resolved.select("requested_at", ops.outcome_column().alias("outcome"))
        .groupBy(F.window("requested_at", "1 hour").start.alias("window_start"), "outcome")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    assert_same_rows(rows_of(jobs.request_outcome_counts(wh)), rows_of(expected))


def test_daily_deliveries_count_each_update_once(spark, odd_dir, update_files):
    folder, _ = update_files
    wh = fresh(spark, odd_dir, ())
    drain(jobs.stream_daily_deliveries(wh, update_stream(spark, folder, max_files_per_trigger=2), available_now=True))
    # Replaying the whole folder in a new query changes nothing.
    again = update_stream(spark, folder)
    q = jobs.stream_daily_deliveries(wh, again, available_now=True)
    drain(q)
    from pyspark.sql import functions as F

    from saleshouse.functions.text import is_status

    delivered = read_updates(spark, odd_dir).filter(is_status(F.col("new_status"), "delivered"))
    expected = delivered.groupBy(F.to_date("updated_at").alias("day")).agg(
        F.count_distinct("update_id").alias("deliveries"), F.count_distinct("order_id").alias("orders")
    )
    assert_same_rows(rows_of(jobs.daily_deliveries(wh)), rows_of(expected))


def test_streams_read_tables_of_several_files(spark, odd_dir, request_files, update_files):
    """A table may be a folder of files under the table's name."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for (source, _), name in ((request_files, "order_requests.parquet"), (update_files, "status_updates.parquet")):
        os.symlink(source, os.path.join(folder, name))
    wh = Warehouse.fresh(spark, prefix="stream").ensure()
    drain(jobs.stream_unique_requests(wh, request_stream(spark, folder, "order_requests.parquet"), available_now=True))
    drain(jobs.stream_daily_deliveries(wh, update_stream(spark, folder), available_now=True))
    assert_same_rows(rows_of(jobs.unique_requests(wh)), rows_of(read_requests(spark, odd_dir).distinct()))
    assert wh.spark.read.parquet(f"{wh.root}/{jobs.DELIVERY_EVENTS}").count() > 0


@pytest.mark.parametrize("query", ["stream_daily_deliveries", "stream_request_outcome_counts", "stream_shipping_times"])
def test_streams_without_any_file_give_no_rows(spark, tmp_path, small_dir, query):
    for name in ("shop_customers", "shop_products"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    assert getattr(catchup, query)(spark, str(tmp_path)).collect() == []
