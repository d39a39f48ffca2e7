"""Warehouse jobs that write: the initial load, the full build and the sales refreshes."""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleshouse.operators import marts
from saleshouse.operators.orders import product_offers
from saleshouse.operators.sales import build_sales, delivered_orders, product_prices
from saleshouse.operators.star import star_tables
from saleshouse.schemas import EXPORT_COLUMNS
from saleshouse.sources.exports import read_export, read_lines, split_lines
from saleshouse.sources.loaders import LOAD_ORDER, SPECS, ExportSpec, rejected_rows, valid_rows, validity
from saleshouse.sources.warehouse import PARTITIONED, Warehouse, in_partitions, materialize

BASE_TABLES = LOAD_ORDER

# The columns of an order's items and reviews that its sales rows come from.
SALES_PARTS = {
    "order_items": ("order_id", "item_id", "product_id", "seller_id", "price"),
    "order_reviews": ("order_id", "score"),
}


def store_table(wh: Warehouse, raw: DataFrame, table: str, suspects: DataFrame | None = None) -> None:
    """Load one raw export into its typed table and set its rejected rows aside.

    Both writes replace earlier copies, so a rerun gives the same tables.
    Rejected rows are looked for in ``suspects``, if the caller knows fewer rows
    that hold all of them, and otherwise in ``raw``.
    """
    spec = SPECS[table]
    wh.replace(table, valid_rows(raw, spec))
    wh.replace_partitions("rejected_rows", rejected_rows(raw if suspects is None else suspects, spec), [table])
    if table in ("products", "order_items") and wh.exists("products") and wh.exists("order_items"):
        store_offers(wh)


def store_offers(wh: Warehouse) -> None:
    """Store the seller and price that a new order of each product gets."""
    wh.replace("product_offers", product_offers(wh.table("products"), wh.table("order_items")))


def load_table(wh: Warehouse, export_dir: str, table: str) -> None:
    """:func:`store_table` from an export folder of Parquet tables."""
    store_table(wh, read_export(wh.spark, export_dir, SPECS[table].export), table)


def bad_lines(lines: DataFrame, spec: ExportSpec) -> DataFrame:
    """Lines with a wrong number of fields, and lines with a field that a strict load rejects."""
    split = lines.withColumn("field", F.split("line", ",", -1))
    fields = [F.get("field", F.lit(i)).alias(c) for i, c in enumerate(EXPORT_COLUMNS[spec.export])]
    wrong = F.col("fields") != len(spec.fields)
    return split.select("line", "fields", *fields).where(wrong | ~validity(spec)).select("line", "fields")


def load_text_table(wh: Warehouse, path: str, table: str) -> None:
    """:func:`store_table` from comma-separated text files; lines with a wrong number of fields are set aside."""
    spec, lines = SPECS[table], read_lines(wh.spark, path)
    # Both kinds of bad lines are found in one pass over the files. They stay in the executors'
    # scratch space for that long only, as they can hold personal data.
    bad = bad_lines(lines, spec).persist(StorageLevel.DISK_ONLY)
    try:
        wrong = bad.where(F.col("fields") != len(spec.fields)).select(F.lit(table).alias("table_name"), "line", "fields")
        wh.replace_partitions("malformed_lines", wrong, [table])
        store_table(wh, split_lines(lines, spec.export), table, suspects=split_lines(bad, spec.export))
    finally:
        bad.unpersist()


def text_load(wh: Warehouse, folder: str) -> DataFrame:
    """Load all seven exports from text files, each below ``folder`` under its export's name.

    Returns (table_name, lines, malformed_lines, rejected_rows, loaded_rows),
    counted from what was stored.
    """
    wh.ensure()
    for table in LOAD_ORDER:
        load_text_table(wh, f"{folder}/{SPECS[table].export}", table)
    wrong = wh.table("malformed_lines").groupBy("table_name").agg(F.count(F.lit(1)).alias("malformed_lines"))
    malformed = F.coalesce("malformed_lines", F.lit(0))
    return load_report(wh).join(wrong, "table_name", "left").select(
        "table_name",
        (F.col("raw_rows") + malformed).alias("lines"),
        malformed.alias("malformed_lines"),
        "rejected_rows",
        "loaded_rows",
    )


def malformed_lines(wh: Warehouse) -> DataFrame:
    """Each distinct line set aside for its number of fields, with that number, the right one and how often it stood."""
    right = F.create_map(*[x for t in LOAD_ORDER for x in (F.lit(t), F.lit(len(SPECS[t].fields)))])
    counted = wh.table("malformed_lines").groupBy("table_name", "line", "fields").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.select("table_name", "line", "fields", right[F.col("table_name")].alias("expected_fields"), "occurrences")


def initial_load(wh: Warehouse, export_dir: str) -> DataFrame:
    """Create the warehouse and load all seven exports, parents before children.

    Returns (table_name, raw_rows, loaded_rows, rejected_rows), counted from
    what was stored.
    """
    wh.ensure()
    for table in LOAD_ORDER:
        load_table(wh, export_dir, table)
    return load_report(wh)


def load_report(wh: Warehouse) -> DataFrame:
    """Loaded and rejected row counts per table, counted from the stored copies."""
    rejected = wh.table("rejected_rows").groupBy("table_name").agg(F.count(F.lit(1)).alias("rejected_rows"))
    loaded = None
    for table in LOAD_ORDER:
        part = wh.table(table).agg(F.count(F.lit(1)).alias("loaded_rows")).select(
            F.lit(table).alias("table_name"), "loaded_rows"
        )
        loaded = part if loaded is None else loaded.unionByName(part)
    return loaded.join(rejected, "table_name", "left").select(
        "table_name",
        (F.col("loaded_rows") + F.coalesce(F.col("rejected_rows"), F.lit(0))).alias("raw_rows"),
        "loaded_rows",
        F.coalesce(F.col("rejected_rows"), F.lit(0)).cast("bigint").alias("rejected_rows"),
    )


def store_prices(wh: Warehouse) -> None:
    wh.replace("prices", product_prices(wh.table("products"), wh.table("order_items")))


def mart_frames(sales: DataFrame) -> dict[str, DataFrame]:
    """The four marts over a sales table, with default parameters."""
    return {
        "top_sellers": marts.top_sellers(sales),
        "top_products": marts.top_products(sales),
        "top_customers": marts.top_customers(sales),
        "worst_reviews": marts.worst_reviews(sales),
    }


def publish_marts(wh: Warehouse) -> dict[str, DataFrame]:
    """Publish the four marts over the freshly read sales table."""
    frames = mart_frames(wh.table("sales"))
    for name, df in frames.items():
        wh.publish(name, df)
    return frames


def log_refresh(wh: Warehouse, now: _dt.datetime) -> None:
    """Append ``sales updated at YYYY-MM-DD HH:MM:SS`` to the refresh log."""
    line = f"sales updated at {now.strftime('%Y-%m-%d %H:%M:%S')}"
    wh.append("messages", wh.spark.createDataFrame([(line,)], "message string"))


def refresh_sales(wh: Warehouse, now: _dt.datetime) -> DataFrame:
    """Rebuild ``sales`` from the stored base tables, republish the marts, then log.

    The new table takes effect only when it is complete, so a failed rebuild
    leaves the earlier table and appends nothing.
    """
    wh.replace("sales", build_sales(wh.tables(BASE_TABLES)))
    publish_marts(wh)
    log_refresh(wh, now)
    return wh.table("sales")


def rebuild_orders(wh: Warehouse, changed_orders: DataFrame, tables: dict[str, DataFrame]) -> None:
    """Build the sales rows of some orders again from ``tables`` and keep all others.

    ``changed_orders`` holds their ``order_id``.  Only the purchase months in
    which those orders have or had sales are written again.
    """
    changed = materialize(changed_orders.select("order_id").dropna().distinct(), "changed-orders")
    month, _, month_of = PARTITIONED["sales"]
    # The sales look at orders, items and reviews more than once, so the few rows they need are stored first.
    orders = materialize(delivered_orders(tables["orders"]).join(changed, "order_id", "left_semi"), "changed-deliveries")
    delivered = orders.select("order_id")
    narrowed = tables | {"orders": orders, "payments": tables["payments"].join(delivered, "order_id", "left_semi")}
    for name, columns in SALES_PARTS.items():
        narrowed[name] = materialize(tables[name].select(*columns).join(delivered, "order_id", "left_semi"), f"changed-{name}")
    sold = wh.stored("sales").join(changed, "order_id", "left_semi").select(month)
    months = [r[0] for r in orders.select(F.expr(month_of).alias(month)).unionByName(sold).distinct().collect()]
    same_months = wh.stored("sales").where(in_partitions(month, months)).drop(month)
    kept = same_months.join(changed, "order_id", "left_anti")
    # The few new rows of a month go to one task, or each task would leave a tiny file in every month
    # and later reads, which deal out files rather than rows, would give one task most of the rows.
    rebuilt = build_sales(narrowed).withColumn(month, F.expr(month_of)).hint("rebalance", month).drop(month)
    wh.replace_partitions("sales", kept.unionByName(rebuilt), months)


def incremental_sales_refresh(wh: Warehouse, changed_orders: DataFrame, now: _dt.datetime) -> DataFrame:
    """Bring ``sales`` up to date after changes to the given orders only.

    ``changed_orders`` holds the ``order_id`` of every order whose rows may
    differ: placed orders and orders with status changes.  The result equals a
    full rebuild when every change to the base tables belongs to those orders.
    """
    rebuild_orders(wh, changed_orders, wh.tables(BASE_TABLES))
    publish_marts(wh)
    log_refresh(wh, now)
    return wh.table("sales")


def store_star_schema(wh: Warehouse, sales: DataFrame) -> DataFrame:
    """Store the sales table as one fact and five dimension tables; one row count per table.

    ``sales`` is read once per table and should be a stored one.
    """
    counts = None
    for name, rows in star_tables(sales).items():
        wh.replace(name, rows)
        part = wh.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def full_build(wh: Warehouse, export_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    """From raw exports to published marts; one row count per stored table and mart."""
    initial_load(wh, export_dir)
    store_prices(wh)
    wh.replace("sales", build_sales(wh.tables(BASE_TABLES)))
    frames = publish_marts(wh)
    counts = [(name, wh.table(name)) for name in BASE_TABLES + ("prices", "sales")]
    counts += list(frames.items())
    out = None
    for name, df in counts:
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("object_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def open_warehouse(spark: SparkSession, root: str, database: str = "saleshouse") -> Warehouse:
    """The warehouse stored under ``root``, with its namespace and tables ensured."""
    return Warehouse(spark, root, database).ensure()


# Reference SQL (DuckDB dialect) over the typed tables of
# ``saleshouse.sources.loaders.TYPED_TABLES_SQL``.
INITIAL_LOAD_SQL = """
SELECT r.table_name, r.raw_rows, l.loaded_rows, r.raw_rows - l.loaded_rows AS rejected_rows
FROM (SELECT 'customers' AS table_name, count(*) AS raw_rows FROM shop_customers
      UNION ALL SELECT 'orders', count(*) FROM shop_orders
      UNION ALL SELECT 'sellers', count(*) FROM shop_sellers
      UNION ALL SELECT 'products', count(*) FROM shop_products
      UNION ALL SELECT 'order_items', count(*) FROM shop_order_items
      UNION ALL SELECT 'payments', count(*) FROM shop_payments
      UNION ALL SELECT 'order_reviews', count(*) FROM shop_reviews) r
JOIN (SELECT 'customers' AS table_name, count(*) AS loaded_rows FROM customers
      UNION ALL SELECT 'orders', count(*) FROM orders
      UNION ALL SELECT 'sellers', count(*) FROM sellers
      UNION ALL SELECT 'products', count(*) FROM products
      UNION ALL SELECT 'order_items', count(*) FROM order_items
      UNION ALL SELECT 'payments', count(*) FROM payments
      UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews) l USING (table_name)"""


def full_build_sql(prices_sql: str, marts_sql: dict[str, str]) -> str:
    """Reference SQL for the full build's object counts, given the price and mart queries."""
    parts = [
        "SELECT 'customers' AS object_name, count(*) AS rows FROM customers",
        "SELECT 'orders', count(*) FROM orders",
        "SELECT 'sellers', count(*) FROM sellers",
        "SELECT 'products', count(*) FROM products",
        "SELECT 'order_items', count(*) FROM order_items",
        "SELECT 'payments', count(*) FROM payments",
        "SELECT 'order_reviews', count(*) FROM order_reviews",
        f"SELECT 'prices', count(*) FROM ({prices_sql}) p",
        "SELECT 'sales', count(*) FROM sales",
    ]
    parts += [f"SELECT '{name}', count(*) FROM ({sql}) m" for name, sql in marts_sql.items()]
    return "\nUNION ALL ".join(parts)
