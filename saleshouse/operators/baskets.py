"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleshouse.operators.joins import salted_join


def co_purchased_products(order_items: DataFrame, min_orders: int = 2, hot_order_products: int = 2_000) -> DataFrame:
    """Pairs of different products that share at least ``min_orders`` orders.

    Steps: reduce items to distinct (order, product) pairs; drop products
    that occur in fewer than ``min_orders`` orders and orders left with one
    product, since neither can contribute to a reported pair; join the rest
    with itself on the order, keeping ``product_a < product_b``; count orders
    per pair with partial aggregation.  The self-join emits only pairs of
    surviving products, which are exactly the candidates the count needs; an
    order with more than ``hot_order_products`` products has its pairs
    generated by several tasks through a salted join.
    """
    basket = order_items.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    frequent = (
        basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_orders).select("product_id")
    )
    kept = basket.join(frequent, "product_id", "left_semi")
    multi = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("k")).filter(F.col("k") >= 2).select("order_id")
    kept = kept.join(multi, "order_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    return (
        salted_join(a, b, "order_id", hot_rows=hot_order_products)
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .filter(F.col("orders") >= min_orders)
    )


# Reference SQL (DuckDB dialect) over the typed tables.
CO_PURCHASED_PRODUCTS_SQL = """
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL) a
JOIN (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL) b
  ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2"""
