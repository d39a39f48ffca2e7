"""Shared fixtures: one local Spark session, the test data folders and a DuckDB
connection with the raw exports registered as views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from saleshouse.session import JOB_SETTINGS

TABLES = (
    "shop_customers",
    "shop_orders",
    "shop_sellers",
    "shop_products",
    "shop_order_items",
    "shop_payments",
    "shop_reviews",
    "order_requests",
    "status_updates",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A folder of test tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    return os.path.join(data_root().rstrip("/"), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="saleshouse-tests-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("saleshouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows tables next to the scale folders")
    return folder


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
