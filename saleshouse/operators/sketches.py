"""Approximate summaries and sampling over the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleshouse.operators.analytics import account_owners
from saleshouse.operators.sales import delivered_orders


def approx_distinct_buyers_per_seller(sales: DataFrame, customers: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct buying persons per seller (HyperLogLog), with exact sales rows.

    A sales row's buyer is the person (smallest ``unique_id``) owning its
    customer account.  With 2 ** 14 registers the standard error is below 1%,
    so 5% is over five standard errors.  A sketch starts as a short list and
    grows with its count, so a seller with three buyers costs a few bytes; the
    sketches are merged map-side.
    """
    owners = account_owners(customers)
    return (
        sales.select("seller_id", "customer_id")
        .join(owners, "customer_id", "left")
        .groupBy("seller_id")
        .agg(
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("unique_id", log_size)), F.lit(0)).alias("approx_buyers"),
            F.count(F.lit(1)).alias("sales_rows"),
        )
    )


def approx_price_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per category.

    Greenwald-Khanna summaries merged map-side; every returned value is a
    price that occurs in the category, with rank error at most n / accuracy.
    """
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (
        sales.filter(F.col("price").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "category",
            "n",
            F.col("q")[0].cast("decimal(11,2)").alias("p50"),
            F.col("q")[1].cast("decimal(11,2)").alias("p90"),
            F.col("q")[2].cast("decimal(11,2)").alias("p99"),
        )
    )


def seller_delivery_percentiles(orders: DataFrame, order_items: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Median and 90th percentile days from purchase to delivery per seller, with its number of deliveries.

    A delivery is a seller's part in one delivered order; several items count
    once.  The returned days occur among the seller's deliveries and their rank
    is off by at most one in ``accuracy`` of the deliveries.
    """
    delivered = delivered_orders(orders).where(F.col("delivery_time").isNotNull())
    sold = order_items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    deliveries = delivered.select("order_id", "purchase_time", "delivery_time").distinct().join(sold, "order_id")
    days = F.timestamp_diff("SECOND", F.col("purchase_time"), F.col("delivery_time")) / F.lit(86400.0)
    ranked = deliveries.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.percentile_approx(days, [0.5, 0.9], accuracy).alias("days")
    )
    return ranked.select(
        "seller_id", "deliveries", F.col("days")[0].alias("median_days"), F.col("days")[1].alias("p90_days")
    )


def heavy_hitter_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all sales rows, with their row counts.

    The product key space is the catalogue, so an exact per-product count
    (partial aggregation, one row per product and map task) is as cheap as a
    sketch and has no error at all; the total is the sum of these counts.
    """
    counts = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows").alias("total"))
    return counts.join(F.broadcast(total), F.col("approx_rows") >= F.col("total") * F.lit(share)).drop("total")


def stratified_sample(sales: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each row independently with probability ``fraction``; every category keeps at least one row.

    Each row draws ``u = rand(seed)``.  A row is kept when ``u < fraction``
    or when it has its category's smallest ``u``, which is the row the
    Bernoulli draw would keep first; so the minimum only adds a row to
    categories that drew none.  ``sales`` must be a stored table (a plain
    scan), so both passes see the same draw for every row.
    """
    drawn = sales.withColumn("_u", F.rand(seed))
    firsts = drawn.groupBy("category").agg(F.min("_u").alias("_first"))
    return (
        drawn.join(firsts, "category", "left")
        .filter((F.col("_u") < F.lit(fraction)) | (F.col("_u") == F.col("_first")))
        .select(*sales.columns)
    )


def category_buyers(sales: DataFrame, customers: DataFrame, log_size: int = 16) -> DataFrame:
    """Columns category, buyers: a theta sketch of the persons who bought in each category.

    Sketches of up to 2 ** 16 persons are exact and take 8 bytes a person; beyond
    that they stay at half a megabyte.
    """
    owners = account_owners(customers)
    bought = sales.select("category", "customer_id").distinct().join(owners, "customer_id", "left")
    return bought.groupBy("category").agg(F.theta_sketch_agg("unique_id", log_size).alias("buyers"))


def category_buyer_overlap(buyers: DataFrame) -> DataFrame:
    """For every two categories, about how many persons bought in both, and in only one of them.

    ``buyers`` is a stored table of :func:`category_buyers`.  The standard error of
    ``both`` is sqrt(both * either) / 256, where ``either`` is the number of persons
    who bought in one of the two at least: 0.4% of ``either`` at most.
    """
    names = buyers.agg(F.array_sort(F.collect_list("category")).alias("names"))
    first = names.select("names", F.posexplode("names").alias("place", "category_a"))
    pairs = first.select("category_a", F.explode(F.expr("slice(names, place + 2, size(names))")).alias("category_b"))
    a, b = (buyers.select(F.col("category").alias(f"category_{s}"), F.col("buyers").alias(s)) for s in "ab")
    return pairs.join(a, "category_a").join(b, "category_b").select(
        "category_a",
        "category_b",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("both"),
        F.theta_sketch_estimate(F.theta_difference("a", "b")).alias("only_a"),
        F.theta_sketch_estimate(F.theta_difference("b", "a")).alias("only_b"),
    )


# Reference SQL (DuckDB dialect) over a ``sales`` common table expression; the
# heavy-hitter report is exact, so it has one.
HEAVY_HITTER_PRODUCTS_SQL = """
SELECT product_id, count(*) AS approx_rows FROM sales GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM sales)"""
