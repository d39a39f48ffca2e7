"""Monthly parts of the marts, and the marts put together from them.

A part is an aggregate of one month's sales that can be added up with other
months' parts.  When sales change, only the parts of the changed months are
worked out again; the marts then come from the parts, without reading the sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleshouse.functions.labels import score_label
from saleshouse.operators.marts import rows_of_keys, top_keys
from saleshouse.sources.warehouse import materialize

def _month() -> Column:
    return F.trunc("purchase_time", "month").alias("month")


def _total(money: Column) -> Column:
    return money.cast("decimal(32,2)")


def month_parts(sales: DataFrame) -> dict[str, DataFrame]:
    """The parts of all months in ``sales``: what each seller sold of each product, and what customers bought.

    All texts are keys and all measures numbers, so rows are added up in hash tables and never sorted.
    """
    return {
        "seller_parts": sales.groupBy(_month(), "seller_id", "seller_state", "product_id", "category").agg(
            _total(F.sum("price")).alias("revenue"),
            F.count(F.lit(1)).alias("quantity"),
            F.min("price").alias("price"),
            F.count("score").alias("review_count"),
            F.sum("score").alias("score_sum"),
        ),
        "customer_parts": sales.groupBy(_month(), "customer_id", "product_id", "category", "price").agg(F.count(F.lit(1)).alias("rows")),
    }


def marts_of_parts(parts: dict[str, DataFrame], n: int = 10, more_than: int = 5) -> dict[str, DataFrame]:
    """The four marts, equal to those of :mod:`saleshouse.operators.marts` over the same sales."""
    sellers, customers = parts["seller_parts"], parts["customer_parts"]
    seller_totals = sellers.groupBy("seller_id").agg(F.sum("revenue").alias("total"))
    best_sellers = rows_of_keys(sellers, top_keys(seller_totals, "seller_id", "total", n), "seller_id")

    # The best sold and the worst rated products come from the same totals, which are worked out once.
    totals = sellers.groupBy("product_id").agg(
        F.min("seller_id").alias("seller_id"),
        F.sum("quantity").alias("sold"),
        F.sum("review_count").alias("review_count"),
        F.sum("score_sum").alias("score_sum"),
    )
    products = materialize(totals, "product-totals")
    pick = F.min(F.struct(F.col("price").isNull().alias("no_price"), "price", "seller_id", "seller_state", "category"))
    best_products = (
        rows_of_keys(sellers, top_keys(products.select("product_id", "sold"), "product_id", "sold", n), "product_id")
        .groupBy("product_id", F.col("sold").alias("quantity"))
        .agg(pick.alias("pick"))
    )
    ratings = products.select(
        "product_id", "seller_id", "review_count", score_label(F.col("score_sum") / F.col("review_count")).alias("review")
    )

    spent = customers.groupBy("customer_id").agg(
        F.sum(F.col("price") * F.col("rows")).alias("total"), (F.min("price") * F.sum("rows")).alias("measure")
    )
    chosen = top_keys(spent, "customer_id", "measure", n).select("customer_id", "total")
    return {
        "top_sellers": best_sellers.select("seller_id", "product_id", "category", _total(F.col("total")).alias("revenue")).distinct(),
        "top_products": best_products.select(
            "product_id",
            "pick.category",
            "quantity",
            "pick.price",
            _total(F.col("pick.price") * F.col("quantity")).alias("revenue"),
            "pick.seller_id",
            "pick.seller_state",
        ),
        "top_customers": rows_of_keys(customers, chosen, "customer_id")
        .select("customer_id", "product_id", "category", "price", _total(F.col("total")).alias("revenue"))
        .distinct(),
        "worst_reviews": ratings.where((F.col("review") == "VERY BAD") & (F.col("review_count") > more_than)).select(
            "product_id", "seller_id", "review_count", "review"
        ),
    }


def price_summaries(sales: DataFrame, size: int = 1600) -> DataFrame:
    """One row per category and month: the number of known prices and a KLL sketch of them in cents.

    A sketch keeps at most about three times ``size`` prices and can be merged with
    others.  With 1600 the rank error stays below 0.4% of the prices in 99 of 100 cases.
    """
    cents = (F.col("price") * 100).cast("long")
    priced = sales.where(F.col("price").isNotNull())
    return priced.groupBy("category", _month()).agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint(cents, size).alias("prices"))


def price_quantiles_by_period(summaries: DataFrame, size: int = 1600) -> DataFrame:
    """Median, 90th and 99th percentile price of each category for every range of its months, from the summaries alone."""
    first = summaries.select("category", F.col("month").alias("first_month"))
    ranges = summaries.join(first, "category").where("first_month <= month")
    so_far = Window.partitionBy("category", "first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = ranges.select(
        "category",
        "first_month",
        F.col("month").alias("last_month"),
        F.sum("n").over(so_far).alias("n"),
        F.kll_merge_agg_bigint("prices", size).over(so_far).alias("prices"),
    )
    price = lambda rank: (F.kll_sketch_get_quantile_bigint("prices", F.lit(rank)) / F.lit(100)).cast("decimal(11,2)")
    return merged.select(
        "category", "first_month", "last_month", "n", price(0.5).alias("p50"), price(0.9).alias("p90"), price(0.99).alias("p99")
    )
