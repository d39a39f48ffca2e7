"""The four data marts over the sales table: top sellers, top products,
top customers and product ratings (with its worst-reviewed filter).

Top-n marts first rank one aggregate row per key (partial aggregation keeps
hot keys cheap), cut the top n with a bounded sort, and only then go back to
the sales rows of the n winners, whose keys are named in the filter.  No window
spans a whole seller or customer, so a seller that holds a third of all rows
never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleshouse.functions.labels import score_label


def top_keys(keyed: DataFrame, key: str, measure: str, n: int) -> DataFrame:
    """The n rows with the highest ``measure`` (NULL last), ties by ``key`` ascending."""
    return keyed.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc()).limit(n)


def rows_of_keys(sales: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """The sales rows of the chosen keys, with the chosen columns.

    The few chosen rows are computed first and their keys named in the filter,
    so that it reaches the tables that ``sales`` is built from.
    """
    rows = chosen.collect()
    few = F.broadcast(sales.sparkSession.createDataFrame(rows, chosen.schema))
    return sales.where(F.col(key).isin([r[key] for r in rows])).join(few, key)


def top_sellers(sales: DataFrame, n: int = 10) -> DataFrame:
    """The n sellers with the highest revenue, each with every product it sold.

    Revenue is the seller's total of ``price`` (freight excluded, fan-out
    counted), repeated on each (seller, product, category) row, so the result
    can exceed n rows.
    """
    totals = sales.groupBy("seller_id").agg(F.sum("price").alias("revenue"))
    rows = rows_of_keys(sales.select("seller_id", "product_id", "category"), top_keys(totals, "seller_id", "revenue", n), "seller_id")
    return (
        rows.distinct()
        .select("seller_id", "product_id", "category", "revenue")
        .orderBy(F.col("revenue").desc_nulls_last(), "seller_id", "product_id", "category")
    )


def top_products(sales: DataFrame, n: int = 10, exact_revenue: bool = False) -> DataFrame:
    """The n products with the most sales rows.

    Price, seller, seller state and category come together from one row: the
    one with the smallest known price, ties by seller, state and category.
    Revenue is that price times the quantity, by design not a sum;
    ``exact_revenue`` reports the true sum of prices instead.  One aggregation
    finds all of it.
    """
    pick = F.min(F.struct(F.col("price").isNull().alias("no_price"), "price", "seller_id", "seller_state", "category"))
    products = sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("quantity"), pick.alias("r"), F.sum("price").alias("exact_revenue")
    )
    revenue = F.col("exact_revenue") if exact_revenue else F.col("r.price") * F.col("quantity")
    return top_keys(products, "product_id", "quantity", n).select(
        "product_id",
        F.col("r.category").alias("category"),
        "quantity",
        F.col("r.price").alias("price"),
        revenue.alias("revenue"),
        F.col("r.seller_id").alias("seller_id"),
        F.col("r.seller_state").alias("seller_state"),
    )


def top_customers(sales: DataFrame, n: int = 10, exact_revenue: bool = False) -> DataFrame:
    """Ten customer accounts with their distinct products and true total spend.

    A customer is a ``customer_id``, one per purchase.  They are picked by
    their smallest price times their row count (by design, not a sum), or by
    their true total with ``exact_revenue``; the reported revenue is always
    the true sum of prices.
    """
    per_customer = sales.groupBy("customer_id").agg(
        F.sum("price").alias("revenue"),
        (F.min("price") * F.count(F.lit(1))).alias("rank_measure"),
    )
    measure = "revenue" if exact_revenue else "rank_measure"
    chosen = top_keys(per_customer, "customer_id", measure, n).select("customer_id", "revenue")
    rows = rows_of_keys(sales.select("customer_id", "product_id", "category", "price"), chosen, "customer_id")
    return (
        rows.distinct()
        .select("customer_id", "product_id", "category", "price", "revenue")
        .orderBy(F.col("revenue").desc_nulls_last(), "customer_id", "product_id", "price", "category")
    )


def product_ratings(sales: DataFrame) -> DataFrame:
    """Per product: scored sales rows, smallest seller id and the mean-score label."""
    return sales.groupBy("product_id").agg(
        F.min("seller_id").alias("seller_id"),
        F.count("score").alias("review_count"),
        score_label(F.avg("score")).alias("review"),
    )


def worst_reviews(sales: DataFrame, labels: tuple[str, ...] = ("VERY BAD",), more_than: int = 5) -> DataFrame:
    """Products whose label is in ``labels`` and that have more than ``more_than`` scored rows."""
    ratings = product_ratings(sales)
    return ratings.filter(F.col("review").isin(*labels) & (F.col("review_count") > F.lit(more_than)))


# Reference SQL (DuckDB dialect) over a ``sales`` common table expression.
TOP_SELLERS_SQL = """
SELECT DISTINCT s.seller_id, s.product_id, s.category, CAST(t.revenue AS DECIMAL(21,2)) AS revenue
FROM sales s
JOIN (SELECT seller_id, sum(price) AS revenue FROM sales GROUP BY seller_id
      ORDER BY revenue DESC NULLS LAST, seller_id LIMIT 10) t USING (seller_id)
ORDER BY revenue DESC NULLS LAST, seller_id, product_id"""

_TOP_PRODUCT_PICK_SQL = """
FROM (SELECT product_id, count(*) AS quantity, sum(price) AS exact_revenue FROM sales GROUP BY product_id
      ORDER BY quantity DESC, product_id LIMIT 10) q
JOIN (SELECT s.product_id, s.price, s.seller_id, s.seller_state, s.category,
             row_number() OVER (PARTITION BY s.product_id
                                ORDER BY s.price IS NULL, s.price, s.seller_id, s.seller_state, s.category) AS rn
      FROM sales s) r ON r.product_id = q.product_id AND r.rn = 1
ORDER BY q.quantity DESC, q.product_id"""

TOP_PRODUCTS_SQL = (
    """
SELECT q.product_id, r.category, q.quantity, r.price,
       CAST(r.price * q.quantity AS DECIMAL(32,2)) AS revenue, r.seller_id, r.seller_state"""
    + _TOP_PRODUCT_PICK_SQL
)

TOP_PRODUCTS_EXACT_REVENUE_SQL = (
    """
SELECT q.product_id, r.category, q.quantity, r.price,
       CAST(q.exact_revenue AS DECIMAL(21,2)) AS revenue, r.seller_id, r.seller_state"""
    + _TOP_PRODUCT_PICK_SQL
)

TOP_CUSTOMERS_SQL = """
SELECT DISTINCT s.customer_id, s.product_id, s.category, s.price, CAST(c.revenue AS DECIMAL(21,2)) AS revenue
FROM sales s
JOIN (SELECT customer_id, sum(price) AS revenue, min(price) * count(*) AS measure FROM sales GROUP BY customer_id
      ORDER BY measure DESC NULLS LAST, customer_id LIMIT 10) c USING (customer_id)
ORDER BY revenue DESC NULLS LAST, customer_id, product_id, price"""

TOP_CUSTOMERS_EXACT_REVENUE_SQL = """
SELECT DISTINCT s.customer_id, s.product_id, s.category, s.price, CAST(c.revenue AS DECIMAL(21,2)) AS revenue
FROM sales s
JOIN (SELECT customer_id, sum(price) AS revenue FROM sales GROUP BY customer_id
      ORDER BY revenue DESC NULLS LAST, customer_id LIMIT 10) c USING (customer_id)
ORDER BY revenue DESC NULLS LAST, customer_id, product_id, price"""

PRODUCT_RATINGS_SQL = """
SELECT product_id, min(seller_id) AS seller_id, count(score) AS review_count,
       CASE round(avg(score)) WHEN 1 THEN 'VERY BAD' WHEN 2 THEN 'BAD' WHEN 3 THEN 'MEDIOCRE'
            WHEN 4 THEN 'GOOD' WHEN 5 THEN 'VERY GOOD' ELSE 'NOT AVAILABLE' END AS review
FROM sales GROUP BY product_id"""

WORST_REVIEWS_SQL = f"""
SELECT * FROM ({PRODUCT_RATINGS_SQL}) r WHERE review = 'VERY BAD' AND review_count > 5"""

WORST_REVIEWS_WITH_BAD_SQL = f"""
SELECT * FROM ({PRODUCT_RATINGS_SQL}) r WHERE review IN ('VERY BAD', 'BAD') AND review_count > 5"""
