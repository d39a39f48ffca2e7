"""What a product cost before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_in_force(orders: DataFrame, products: DataFrame, order_items: DataFrame) -> DataFrame:
    """For each item row, the price at which its product last sold in an earlier order, and the change since.

    A sale is an order's first item with a known price; of several at the same
    time the highest price counts.  Only known orders and products take part, an
    order's time being its earliest.

    Plan: each product has one row per moment at which it sold, and looks back
    within its month only.  What held when a month began comes from a small table
    with one row per product and month, so no task sees all sales of a product.
    """
    times = orders.groupBy("order_id").agg(F.min("purchase_time").alias("purchase_time"))
    rows = (
        order_items.select("order_id", "item_id", "product_id", "price")
        .join(products.select("product_id").distinct(), "product_id", "left_semi")
        .join(times, "order_id")
    )
    sold = F.when(F.col("item_id") == 1, F.col("price"))
    month = F.trunc("purchase_time", "month").alias("month")
    moments = rows.where(F.col("purchase_time").isNotNull()).groupBy("product_id", month, "purchase_time").agg(F.max(sold).alias("sold"))
    sale = F.when(F.col("sold").isNotNull(), F.struct("purchase_time", "sold"))

    earlier_months = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = moments.groupBy("product_id", "month").agg(F.max(sale).alias("last_sale"))
    months = months.select("product_id", "month", F.max("last_sale").over(earlier_months).alias("before_month"))

    earlier = Window.partitionBy("product_id", "month").orderBy("purchase_time").rowsBetween(Window.unboundedPreceding, -1)
    known = moments.withColumn("in_month", F.max(sale).over(earlier)).join(months, ["product_id", "month"])
    known = known.select("product_id", "purchase_time", F.coalesce("in_month", "before_month").alias("last_sale"))
    return rows.join(known, ["product_id", "purchase_time"], "left").select(
        "order_id",
        "item_id",
        "product_id",
        "purchase_time",
        "price",
        F.col("last_sale.sold").alias("last_price"),
        F.col("last_sale.purchase_time").alias("last_sold"),
        (F.col("price") - F.col("last_sale.sold")).cast("decimal(12,2)").alias("price_change"),
    )


# Reference SQL (DuckDB dialect) over the typed tables.
PRICE_IN_FORCE_SQL = """
SELECT order_id, item_id, product_id, purchase_time, price, last.price AS last_price, last.sold AS last_sold,
       CAST(price - last.price AS DECIMAL(12,2)) AS price_change
FROM (SELECT t.*, (SELECT max({'sold': s.purchase_time, 'price': s.price}) FROM taken s
                   WHERE s.product_id = t.product_id AND s.item_id = 1 AND s.price IS NOT NULL
                     AND s.purchase_time < t.purchase_time) AS last
      FROM taken t) r"""

ITEMS_WITH_TIME_CTE_SQL = """
taken AS (
  SELECT i.order_id, i.item_id, i.product_id, i.price, o.purchase_time
  FROM order_items i
  JOIN (SELECT order_id, min(purchase_time) AS purchase_time FROM orders GROUP BY order_id) o USING (order_id)
  WHERE i.product_id IN (SELECT product_id FROM products)
)"""
