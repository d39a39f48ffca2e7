"""The price lookup and the denormalized sales table of delivered orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleshouse.functions.text import is_status
from saleshouse.operators.joins import HOT_ROWS, salted_join
from saleshouse.schemas import SALES_COLUMNS

COPIES_AT_ONCE = 10_000


def product_prices(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Distinct (product_id, price, item_id) over first items of known products.

    A product never sold as item 1 has no row; a product sold at several
    prices has one row per price, a NULL price being a value of its own.
    Order status does not matter.
    """
    known = products.select("product_id").distinct()
    first_items = order_items.filter(F.col("item_id") == 1).select("product_id", "price", "item_id")
    # Pre-aggregate on the full key before the semi-join so each map task
    # ships each (product, price) once, however popular the product.
    return first_items.distinct().join(known, "product_id", "left_semi")


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Order rows whose status reads ``delivered`` ignoring case and accents."""
    return orders.filter(is_status(F.col("order_status"), "delivered"))


def build_sales(tables: dict[str, DataFrame], payment_fanout: bool = True, hot_rows: int = HOT_ROWS) -> DataFrame:
    """One row per item x payment x review of each delivered order.

    ``tables`` holds the typed ``customers``, ``orders``, ``sellers``,
    ``products``, ``order_items``, ``payments`` and ``order_reviews``.  Ids
    match by exact text and NULL matches nothing, so an order missing any part
    gives no rows and repeated rows multiply.  Payments add no column: with
    ``payment_fanout`` each row repeats once per payment row; without it a
    payment only has to exist.

    Plan: items pick up seller and product columns; delivered orders pick up
    their customer and their number of payments, counted before the shuffle.
    Orders then meet their reviews and their items in joins that share out
    orders with more than ``hot_rows`` of either.  The repetition per payment is
    generated last, so no shuffle carries it.
    """
    orders = delivered_orders(tables["orders"]).select("order_id", "customer_id", "purchase_time", "delivery_time")
    customers = tables["customers"].select(
        "customer_id", F.col("city").alias("customer_city"), F.col("state").alias("customer_state")
    )
    sellers = tables["sellers"].select(
        "seller_id", F.col("city").alias("seller_city"), F.col("state").alias("seller_state")
    )
    # Rows are numbered where they are read, so a repeated task numbers them alike.
    numbered = F.monotonically_increasing_id().alias("row_number")
    items = (
        tables["order_items"]
        .select("order_id", "item_id", "product_id", "seller_id", "price", numbered)
        .join(sellers, "seller_id")
        .join(tables["products"].select("product_id", "category"), "product_id")
    )
    payments = tables["payments"].filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments")
    )
    reviews = tables["order_reviews"].select("order_id", "score", numbered)
    paid = orders.join(customers, "customer_id").join(payments, "order_id")
    joined = salted_join(
        items,
        reviews.join(paid, "order_id"),
        "order_id",
        left_keys=tables["order_items"].select("order_id"),
        right_keys=tables["order_reviews"].select("order_id"),
        hot_rows=hot_rows,
    )
    if payment_fanout:
        # In two steps, so that no row carries a list as long as its order's payments.
        blocks = F.sequence(F.lit(0), F.floor((F.col("payments") - 1) / COPIES_AT_ONCE))
        joined = joined.withColumn("block", F.explode(blocks))
        left = F.least(F.lit(COPIES_AT_ONCE), F.col("payments") - F.col("block") * COPIES_AT_ONCE)
        joined = joined.withColumn("copy", F.explode(F.array_repeat(F.lit(True), left.cast("int"))))
    return joined.select(*SALES_COLUMNS)


# Reference SQL (DuckDB dialect) over the typed tables of
# ``saleshouse.sources.loaders.TYPED_TABLES_SQL``.
DELIVERED_SQL = "lower(strip_accents(o.order_status)) = 'delivered'"

SALES_CTE_SQL = f"""
sales AS (
  SELECT o.order_id, o.purchase_time, o.delivery_time, i.product_id, p.category, i.item_id, i.price,
         c.customer_id, c.city AS customer_city, c.state AS customer_state,
         s.city AS seller_city, s.state AS seller_state, i.seller_id, r.score
  FROM orders o
  JOIN customers c ON c.customer_id = o.customer_id
  JOIN order_items i ON i.order_id = o.order_id
  JOIN sellers s ON s.seller_id = i.seller_id
  JOIN products p ON p.product_id = i.product_id
  JOIN payments pay ON pay.order_id = o.order_id
  JOIN order_reviews r ON r.order_id = o.order_id
  WHERE {DELIVERED_SQL}
)"""

SALES_NO_PAYMENT_FANOUT_CTE_SQL = f"""
sales AS (
  SELECT o.order_id, o.purchase_time, o.delivery_time, i.product_id, p.category, i.item_id, i.price,
         c.customer_id, c.city AS customer_city, c.state AS customer_state,
         s.city AS seller_city, s.state AS seller_state, i.seller_id, r.score
  FROM orders o
  JOIN customers c ON c.customer_id = o.customer_id
  JOIN order_items i ON i.order_id = o.order_id
  JOIN sellers s ON s.seller_id = i.seller_id
  JOIN products p ON p.product_id = i.product_id
  JOIN order_reviews r ON r.order_id = o.order_id
  WHERE {DELIVERED_SQL} AND EXISTS (SELECT 1 FROM payments pay WHERE pay.order_id = o.order_id)
)"""

PRODUCT_PRICES_SQL = """
SELECT DISTINCT i.product_id, i.price, i.item_id
FROM order_items i
WHERE i.item_id = 1 AND i.product_id IN (SELECT product_id FROM products)"""
