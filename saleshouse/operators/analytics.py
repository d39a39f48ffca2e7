"""Reports over the sales table and the typed tables.

Each report is a grouped aggregation with partial (map-side) aggregation, so
a seller or product holding a third of all rows still spreads over every
map task.  Distinct counts are planned by Spark as a two-level aggregation
on (group, value), which spreads a hot group as well.  Ranked reports rank
already aggregated rows, and Spark pushes the rank limit below the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleshouse.functions.labels import score_label
from saleshouse.functions.time import month_start
from saleshouse.operators.sales import delivered_orders



def _rows() -> F.Column:
    return F.count(F.lit(1))


def seller_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, sales rows and distinct orders per seller."""
    return sales.groupBy("seller_id").agg(
        F.min("seller_state").alias("seller_state"),
        F.sum("price").alias("revenue"),
        _rows().alias("sales_rows"),
        F.count_distinct("order_id").alias("orders"),
    )


def product_quantity(sales: DataFrame) -> DataFrame:
    """Units (sales rows), distinct orders and revenue per product."""
    return sales.groupBy("product_id").agg(
        F.min("category").alias("category"),
        _rows().alias("quantity"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").alias("revenue"),
    )


def customer_revenue(sales: DataFrame) -> DataFrame:
    """Spend and rows per customer account (one account per purchase)."""
    return sales.groupBy("customer_id").agg(
        F.min("customer_state").alias("customer_state"),
        F.sum("price").alias("revenue"),
        _rows().alias("sales_rows"),
    )


def account_owners(customers: DataFrame) -> DataFrame:
    """Each customer account mapped to the smallest person id among its rows."""
    return customers.groupBy("customer_id").agg(F.min("unique_id").alias("unique_id"))


def person_revenue(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Spend, orders and accounts per person, joining accounts back to their owner."""
    owners = account_owners(customers).filter(F.col("unique_id").isNotNull())
    return (
        sales.select("customer_id", "order_id", "price")
        .join(owners, "customer_id")
        .groupBy("unique_id")
        .agg(
            F.sum("price").alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_id").alias("accounts"),
        )
    )


def category_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, rows and distinct products per category ('' is a category of its own)."""
    return sales.groupBy("category").agg(
        F.sum("price").alias("revenue"),
        _rows().alias("sales_rows"),
        F.count_distinct("product_id").alias("products"),
    )


def state_flows(sales: DataFrame) -> DataFrame:
    """Revenue flowing from customer states to seller states."""
    return sales.groupBy("customer_state", "seller_state").agg(
        F.sum("price").alias("revenue"),
        _rows().alias("sales_rows"),
        F.count_distinct("order_id").alias("orders"),
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, rows and orders per purchase month."""
    return sales.groupBy(month_start(F.col("purchase_time")).alias("month")).agg(
        F.sum("price").alias("revenue"),
        _rows().alias("sales_rows"),
        F.count_distinct("order_id").alias("orders"),
    )


def delivery_days_by_state(sales: DataFrame) -> DataFrame:
    """Mean and longest purchase-to-delivery time in days per customer state.

    Sales rows are first reduced to one row per delivered order so payment
    and review fan-out do not weight an order.
    """
    days = F.expr("timestampdiff(SECOND, purchase_time, delivery_time)") / F.lit(86400.0)
    return (
        sales.filter(F.col("delivery_time").isNotNull())
        .select("order_id", "customer_state", "purchase_time", "delivery_time")
        .distinct()
        .groupBy("customer_state")
        .agg(_rows().alias("orders"), F.avg(days).alias("avg_days"), F.max(days).alias("max_days"))
    )


def payment_mix(payments: DataFrame) -> DataFrame:
    """Count, value, mean installments and distinct orders per payment type."""
    return payments.groupBy("payment_type").agg(
        _rows().alias("payments"),
        F.sum("payment_value").alias("total_value"),
        F.avg("installments").alias("avg_installments"),
        F.count_distinct("order_id").alias("orders"),
    )


def order_value_reconciliation(order_items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments do not add up to item prices plus freight.

    Both sides are reduced to one row per order before the full outer join.
    """
    items = order_items.groupBy("order_id").agg(
        (F.coalesce(F.sum("price"), F.lit(0)) + F.coalesce(F.sum("freight_value"), F.lit(0))).alias("items_total")
    )
    paid = payments.groupBy("order_id").agg(F.coalesce(F.sum("payment_value"), F.lit(0)).alias("paid_total"))
    return (
        items.join(paid, "order_id", "full")
        .select(
            "order_id",
            F.col("items_total").cast("decimal(22,2)").alias("items_total"),
            F.col("paid_total").cast("decimal(21,2)").alias("paid_total"),
            (F.col("paid_total") - F.col("items_total")).cast("decimal(23,2)").alias("difference"),
        )
        .filter(F.col("difference").isNull() | (F.col("difference") != 0))
    )


def review_score_distribution(sales: DataFrame) -> DataFrame:
    """Rows per (category, score) and their share of the category's rows."""
    counts = sales.groupBy("category", "score").agg(_rows().alias("sales_rows"))
    # At most six scores per category, so this window spans a handful of rows.
    per_category = Window.partitionBy("category")
    return counts.withColumn("share", F.col("sales_rows") / F.sum("sales_rows").over(per_category))


def seller_ratings(sales: DataFrame) -> DataFrame:
    """Scored rows, mean score and its label per seller."""
    return (
        sales.groupBy("seller_id")
        .agg(F.count("score").alias("review_count"), F.avg("score").alias("avg_score"))
        .withColumn("review", score_label(F.col("avg_score")))
    )


def freight_share_by_category(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Freight's share of what buyers pay, per category, over all priced items."""
    priced = order_items.filter(F.col("price").isNotNull() & F.col("freight_value").isNotNull()).select(
        "product_id", "price", "freight_value"
    )
    totals = priced.join(products.select("product_id", "category"), "product_id").groupBy("category").agg(
        _rows().alias("items"), F.sum("price").alias("price_total"), F.sum("freight_value").alias("freight_total")
    )
    paid = F.col("price_total") + F.col("freight_total")
    return totals.withColumn(
        "freight_share", F.when(paid != 0, F.col("freight_total").cast("double") / paid.cast("double"))
    )


def repeat_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People with two or more distinct orders, and their first and last purchase."""
    owners = customers.select("customer_id", "unique_id").distinct()
    return (
        orders.select("order_id", "customer_id", "purchase_time")
        .join(owners, "customer_id")
        .groupBy("unique_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.min("purchase_time").alias("first_purchase"),
            F.max("purchase_time").alias("last_purchase"),
        )
        .filter(F.col("orders") >= 2)
    )


def product_price_range(prices: DataFrame) -> DataFrame:
    """Lowest, highest and number of known prices per product of the price lookup."""
    return prices.groupBy("product_id").agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count_distinct("price").alias("prices"),
        F.max(F.col("price").isNull()).alias("has_unknown"),
    )


def _ranked(keyed: DataFrame, group: str, order: list, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return keyed.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_products_per_category(sales: DataFrame, k: int = 3) -> DataFrame:
    """The k products with the most sales rows within each category."""
    quantity = sales.groupBy("category", "product_id").agg(_rows().alias("quantity"))
    return _ranked(quantity, "category", [F.col("quantity").desc(), F.col("product_id").asc()], k).select(
        "category", "rank", "product_id", "quantity"
    )


def top_sellers_per_state(sales: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-revenue sellers within each seller state."""
    revenue = sales.groupBy("seller_state", "seller_id").agg(F.sum("price").alias("revenue"))
    return _ranked(
        revenue, "seller_state", [F.col("revenue").desc_nulls_last(), F.col("seller_id").asc()], k
    ).select("seller_state", "rank", "seller_id", "revenue")


def cumulative_seller_revenue(sales: DataFrame) -> DataFrame:
    """Each seller's monthly revenue and running total over its months."""
    monthly = sales.groupBy("seller_id", month_start(F.col("purchase_time")).alias("month")).agg(
        F.coalesce(F.sum("price"), F.lit(0).cast("decimal(21,2)")).alias("month_revenue")
    )
    # One row per seller and month: the running window spans a few dozen rows per seller.
    running = Window.partitionBy("seller_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_revenue", F.sum("month_revenue").over(running))


NUMBER_COLUMNS = ("name_length", "description_length", "photos_quantity", "weight", "length", "height", "width")


def product_catalog_quality(products: DataFrame) -> DataFrame:
    """Per category: products, products missing an attribute, mean photos and weight."""
    missing = F.lit(False)
    for c in NUMBER_COLUMNS:
        missing = missing | F.col(c).isNull()
    return products.groupBy("category").agg(
        _rows().alias("products"),
        F.count(F.when(missing, True)).alias("incomplete"),
        F.avg("photos_quantity").alias("avg_photos"),
        F.avg(F.col("weight").cast("double")).alias("avg_weight"),
    )


def installment_profile(payments: DataFrame) -> DataFrame:
    """Credit-card payments per installment count: number, mean and total value."""
    return (
        payments.filter(F.col("payment_type") == F.lit("credit_card"))
        .groupBy("installments")
        .agg(
            _rows().alias("payments"),
            F.avg(F.col("payment_value").cast("double")).alias("avg_value"),
            F.sum("payment_value").alias("total_value"),
        )
    )



def seller_delivery_performance(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per seller: delivered orders, mean days to delivery and how many arrived after the shipping limit.

    The unit is a (delivered order, seller) pair with a delivery time; its
    shipping limit is the latest limit among that seller's items in the
    order, and it is late when delivered after it (pairs without a limit are
    never late).  Items are reduced to one row per pair before the join.
    """
    # A repeated order id counts once, with its earliest (purchase, delivery) pair.
    stamped = (
        delivered_orders(orders)
        .filter(F.col("delivery_time").isNotNull())
        .groupBy("order_id")
        .agg(F.min(F.struct("purchase_time", "delivery_time")).alias("t"))
        .select("order_id", "t.purchase_time", "t.delivery_time")
    )
    pairs = (
        order_items.filter(F.col("seller_id").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(F.max("shipping_limit_date").alias("shipping_limit"))
    )
    days = F.expr("timestampdiff(SECOND, purchase_time, delivery_time)") / F.lit(86400.0)
    late = F.col("delivery_time") > F.col("shipping_limit")
    return (
        pairs.join(stamped, "order_id")
        .groupBy("seller_id")
        .agg(
            _rows().alias("delivered_orders"),
            F.avg(days).alias("avg_days"),
            F.count(F.when(late, True)).alias("late_orders"),
        )
        .withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))
    )


def basket_size_distribution(order_items: DataFrame) -> DataFrame:
    """Orders by their number of item rows: how many, mean distinct products and revenue.

    Items are reduced to one row per order (partial aggregation), then
    counted per basket size.
    """
    baskets = order_items.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        _rows().alias("items"),
        F.count_distinct("product_id").alias("products"),
        F.coalesce(F.sum("price"), F.lit(0)).alias("revenue"),
    )
    return baskets.groupBy("items").agg(
        _rows().alias("orders"),
        F.avg("products").alias("avg_products"),
        F.sum("revenue").cast("decimal(21,2)").alias("revenue"),
    )


# Reference SQL (DuckDB dialect) over the typed tables and a ``sales`` common
# table expression.
SELLER_REVENUE_SQL = """
SELECT seller_id, min(seller_state) AS seller_state, CAST(sum(price) AS DECIMAL(21,2)) AS revenue,
       count(*) AS sales_rows, count(DISTINCT order_id) AS orders
FROM sales GROUP BY seller_id"""

PRODUCT_QUANTITY_SQL = """
SELECT product_id, min(category) AS category, count(*) AS quantity, count(DISTINCT order_id) AS orders,
       CAST(sum(price) AS DECIMAL(21,2)) AS revenue
FROM sales GROUP BY product_id"""

CUSTOMER_REVENUE_SQL = """
SELECT customer_id, min(customer_state) AS customer_state, CAST(sum(price) AS DECIMAL(21,2)) AS revenue,
       count(*) AS sales_rows
FROM sales GROUP BY customer_id"""

PERSON_REVENUE_SQL = """
SELECT o.unique_id, CAST(sum(s.price) AS DECIMAL(21,2)) AS revenue, count(DISTINCT s.order_id) AS orders,
       count(DISTINCT s.customer_id) AS accounts
FROM sales s
JOIN (SELECT customer_id, min(unique_id) AS unique_id FROM customers GROUP BY customer_id) o USING (customer_id)
WHERE o.unique_id IS NOT NULL
GROUP BY o.unique_id"""

CATEGORY_REVENUE_SQL = """
SELECT category, CAST(sum(price) AS DECIMAL(21,2)) AS revenue, count(*) AS sales_rows,
       count(DISTINCT product_id) AS products
FROM sales GROUP BY category"""

STATE_FLOWS_SQL = """
SELECT customer_state, seller_state, CAST(sum(price) AS DECIMAL(21,2)) AS revenue, count(*) AS sales_rows,
       count(DISTINCT order_id) AS orders
FROM sales GROUP BY customer_state, seller_state"""

MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', purchase_time) AS DATE) AS month, CAST(sum(price) AS DECIMAL(21,2)) AS revenue,
       count(*) AS sales_rows, count(DISTINCT order_id) AS orders
FROM sales GROUP BY 1"""

DELIVERY_DAYS_BY_STATE_SQL = """
SELECT customer_state, count(*) AS orders,
       avg(date_diff('second', purchase_time, delivery_time) / 86400.0) AS avg_days,
       max(date_diff('second', purchase_time, delivery_time) / 86400.0) AS max_days
FROM (SELECT DISTINCT order_id, customer_state, purchase_time, delivery_time FROM sales
      WHERE delivery_time IS NOT NULL) d
GROUP BY customer_state"""

PAYMENT_MIX_SQL = """
SELECT payment_type, count(*) AS payments, CAST(sum(payment_value) AS DECIMAL(21,2)) AS total_value,
       avg(installments) AS avg_installments, count(DISTINCT order_id) AS orders
FROM payments GROUP BY payment_type"""

ORDER_VALUE_RECONCILIATION_SQL = """
SELECT order_id, items_total, paid_total, CAST(paid_total - items_total AS DECIMAL(23,2)) AS difference
FROM (
  SELECT coalesce(i.order_id, p.order_id) AS order_id,
         CAST(i.items_total AS DECIMAL(22,2)) AS items_total, CAST(p.paid_total AS DECIMAL(21,2)) AS paid_total
  FROM (SELECT order_id, coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS items_total
        FROM order_items GROUP BY order_id) i
  FULL OUTER JOIN (SELECT order_id, coalesce(sum(payment_value), 0) AS paid_total FROM payments GROUP BY order_id) p
  ON i.order_id = p.order_id
) r
WHERE paid_total - items_total IS NULL OR paid_total - items_total <> 0"""

REVIEW_SCORE_DISTRIBUTION_SQL = """
SELECT category, score, count(*) AS sales_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM sales GROUP BY category, score"""

SELLER_RATINGS_SQL = """
SELECT seller_id, count(score) AS review_count, avg(score) AS avg_score,
       CASE round(avg(score)) WHEN 1 THEN 'VERY BAD' WHEN 2 THEN 'BAD' WHEN 3 THEN 'MEDIOCRE'
            WHEN 4 THEN 'GOOD' WHEN 5 THEN 'VERY GOOD' ELSE 'NOT AVAILABLE' END AS review
FROM sales GROUP BY seller_id"""

FREIGHT_SHARE_BY_CATEGORY_SQL = """
SELECT category, count(*) AS items, CAST(sum(price) AS DECIMAL(21,2)) AS price_total,
       CAST(sum(freight_value) AS DECIMAL(21,2)) AS freight_total,
       CASE WHEN sum(price) + sum(freight_value) <> 0
            THEN CAST(sum(freight_value) AS DOUBLE) / CAST(sum(price) + sum(freight_value) AS DOUBLE) END AS freight_share
FROM order_items i JOIN products p USING (product_id)
WHERE i.price IS NOT NULL AND i.freight_value IS NOT NULL
GROUP BY category"""

REPEAT_BUYERS_SQL = """
SELECT c.unique_id, count(DISTINCT o.order_id) AS orders, min(o.purchase_time) AS first_purchase,
       max(o.purchase_time) AS last_purchase
FROM orders o JOIN (SELECT DISTINCT customer_id, unique_id FROM customers) c USING (customer_id)
GROUP BY c.unique_id HAVING count(DISTINCT o.order_id) >= 2"""

PRODUCT_PRICE_RANGE_SQL = """
SELECT product_id, min(price) AS min_price, max(price) AS max_price, count(DISTINCT price) AS prices,
       bool_or(price IS NULL) AS has_unknown
FROM prices GROUP BY product_id"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category, rank, product_id, quantity FROM (
  SELECT category, product_id, count(*) AS quantity,
         CAST(row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, product_id) AS INTEGER) AS rank
  FROM sales GROUP BY category, product_id) r
WHERE rank <= 3"""

TOP_SELLERS_PER_STATE_SQL = """
SELECT seller_state, rank, seller_id, revenue FROM (
  SELECT seller_state, seller_id, CAST(sum(price) AS DECIMAL(21,2)) AS revenue,
         CAST(row_number() OVER (PARTITION BY seller_state ORDER BY sum(price) DESC NULLS LAST, seller_id) AS INTEGER) AS rank
  FROM sales GROUP BY seller_state, seller_id) r
WHERE rank <= 3"""

CUMULATIVE_SELLER_REVENUE_SQL = """
SELECT seller_id, month, month_revenue,
       CAST(sum(month_revenue) OVER (PARTITION BY seller_id ORDER BY month) AS DECIMAL(31,2)) AS running_revenue
FROM (SELECT seller_id, CAST(date_trunc('month', purchase_time) AS DATE) AS month,
             CAST(coalesce(sum(price), 0) AS DECIMAL(21,2)) AS month_revenue
      FROM sales GROUP BY 1, 2) m"""

PRODUCT_CATALOG_QUALITY_SQL = """
SELECT category, count(*) AS products,
       count(*) FILTER (WHERE name_length IS NULL OR description_length IS NULL OR photos_quantity IS NULL
                        OR weight IS NULL OR length IS NULL OR height IS NULL OR width IS NULL) AS incomplete,
       avg(photos_quantity) AS avg_photos, avg(CAST(weight AS DOUBLE)) AS avg_weight
FROM products GROUP BY category"""

INSTALLMENT_PROFILE_SQL = """
SELECT installments, count(*) AS payments, avg(CAST(payment_value AS DOUBLE)) AS avg_value,
       CAST(sum(payment_value) AS DECIMAL(21,2)) AS total_value
FROM payments WHERE payment_type = 'credit_card' GROUP BY installments"""

SELLER_DELIVERY_PERFORMANCE_SQL = """
SELECT p.seller_id, count(*) AS delivered_orders,
       avg(date_diff('second', o.purchase_time, o.delivery_time) / 86400.0) AS avg_days,
       count(*) FILTER (WHERE o.delivery_time > p.shipping_limit) AS late_orders,
       count(*) FILTER (WHERE o.delivery_time > p.shipping_limit) / count(*) AS late_share
FROM (SELECT order_id, seller_id, max(shipping_limit_date) AS shipping_limit FROM order_items
      WHERE seller_id IS NOT NULL GROUP BY order_id, seller_id) p
JOIN (SELECT DISTINCT ON (order_id) order_id, purchase_time, delivery_time FROM orders
      WHERE lower(strip_accents(order_status)) = 'delivered' AND delivery_time IS NOT NULL
      ORDER BY order_id, purchase_time, delivery_time) o USING (order_id)
GROUP BY p.seller_id"""

BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT items, count(*) AS orders, avg(products) AS avg_products, CAST(sum(revenue) AS DECIMAL(21,2)) AS revenue
FROM (SELECT order_id, count(*) AS items, count(DISTINCT product_id) AS products, coalesce(sum(price), 0) AS revenue
      FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id) b
GROUP BY items"""
