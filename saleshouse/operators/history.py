"""What changed over time: addresses, order statuses, returning buyers, and prices against sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleshouse.operators.orders import unique_updates


def customer_address_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per person, the periods in which their purchases show one address.

    Of several addresses at the same time the smallest counts.  The last period is open.
    """
    address = F.struct("zip_code", "city", "state")
    shown = orders.select("customer_id", "purchase_time").distinct().join(customers, "customer_id")
    shown = shown.groupBy("unique_id", "purchase_time").agg(F.min(address).alias("address"))
    person = Window.partitionBy("unique_id").orderBy("purchase_time")
    before = F.lag("address").over(person)
    starts = shown.withColumn("moved", before.isNull() | (before != F.col("address"))).where("moved")
    return starts.select(
        "unique_id",
        "address.*",
        F.col("purchase_time").alias("valid_from"),
        F.lead("purchase_time").over(person).alias("valid_to"),
    )


def order_status_history(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Every status change of known orders, with the status before it and the time it held."""
    known = orders.groupBy("order_id").agg(F.min("order_status").alias("first_status"))
    order = Window.partitionBy("order_id").orderBy("updated_at", "update_id")
    number = F.row_number().over(order)
    return unique_updates(updates).join(known, "order_id").select(
        "update_id",
        "order_id",
        F.when(number == 1, F.col("first_status")).otherwise(F.lag("new_status").over(order)).alias("old_status"),
        "new_status",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(order).alias("valid_to"),
    )


def buyer_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Of the people who first bought in a month, how many bought in each later month."""
    owners = customers.select("customer_id", "unique_id").distinct()
    month = F.trunc("purchase_time", "month").alias("month")
    bought = orders.select("customer_id", month).distinct().join(owners, "customer_id").select("unique_id", "month").distinct()
    firsts = bought.groupBy("unique_id").agg(F.min("month").alias("cohort_month"))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    counts = bought.join(firsts, "unique_id").groupBy("cohort_month", later).agg(F.count(F.lit(1)).alias("buyers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("buyers") / F.col("cohort_size"))


def category_price_elasticity(orders: DataFrame, products: DataFrame, order_items: DataFrame) -> DataFrame:
    """How monthly units of a category's products follow their mean price, as a log-log slope.

    Each product is compared only with itself in other months.  The slope is NULL
    where no product had two different mean prices.
    """
    months = orders.groupBy("order_id").agg(F.trunc(F.min("purchase_time"), "month").alias("month"))
    categories = products.groupBy("product_id").agg(F.min("category").alias("category"))
    items = order_items.where(F.col("price").isNotNull()).select("order_id", "product_id", "price")
    monthly = items.join(months, "order_id").groupBy("product_id", "month").agg(
        F.count(F.lit(1)).alias("units"), (F.sum("price") * 100).cast("long").alias("cents")
    )
    # The mean price in whole cents, rounded half up.
    monthly = monthly.withColumn("mean_cents", F.expr("(2 * cents + units) div (2 * units)")).where("mean_cents > 0")
    price, units = F.log(F.col("mean_cents") / 100), F.log("units")
    slopes = monthly.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("months"),
        (F.covar_pop(price, units) * F.count(F.lit(1))).alias("together"),
        F.when(F.min("mean_cents") < F.max("mean_cents"), F.var_pop(price) * F.count(F.lit(1))).alias("spread"),
    )
    return slopes.join(categories, "product_id").groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("months").alias("product_months"),
        F.round(F.sum(F.when(F.col("spread").isNotNull(), F.col("together"))) / F.sum("spread"), 4).alias("elasticity"),
    )


# Reference SQL (DuckDB dialect) over the typed tables and ``status_updates``.
CUSTOMER_ADDRESS_HISTORY_SQL = """
SELECT unique_id, a.zip_code, a.city, a.state, purchase_time AS valid_from,
       lead(purchase_time) OVER (PARTITION BY unique_id ORDER BY purchase_time) AS valid_to
FROM (SELECT *, lag(a) OVER (PARTITION BY unique_id ORDER BY purchase_time) AS previous
      FROM (SELECT c.unique_id, o.purchase_time,
                   min({'zip_code': c.zip_code, 'city': c.city, 'state': c.state}) AS a
            FROM orders o JOIN customers c USING (customer_id) GROUP BY ALL) s) p
WHERE previous IS NULL OR previous <> a"""

ORDER_STATUS_HISTORY_SQL = """
SELECT u.update_id, u.order_id,
       coalesce(lag(u.new_status) OVER w, (SELECT min(o.order_status) FROM orders o WHERE o.order_id = u.order_id)) AS old_status,
       u.new_status, u.updated_at AS valid_from, lead(u.updated_at) OVER w AS valid_to
FROM (SELECT DISTINCT * FROM status_updates) u
WHERE u.order_id IN (SELECT order_id FROM orders)
WINDOW w AS (PARTITION BY u.order_id ORDER BY u.updated_at, u.update_id)"""

BUYER_COHORT_RETENTION_SQL = """
SELECT cohort_month, months_later, buyers, cohort_size, buyers / cohort_size AS share
FROM (SELECT f.first_month AS cohort_month,
             CAST(date_diff('month', f.first_month, b.month) AS INTEGER) AS months_later,
             count(DISTINCT b.unique_id) AS buyers
      FROM (SELECT c.unique_id, CAST(date_trunc('month', o.purchase_time) AS DATE) AS month
            FROM orders o JOIN customers c USING (customer_id)) b
      JOIN (SELECT c.unique_id, CAST(date_trunc('month', min(o.purchase_time)) AS DATE) AS first_month
            FROM orders o JOIN customers c USING (customer_id) GROUP BY 1) f USING (unique_id)
      GROUP BY 1, 2) n
JOIN (SELECT first_month AS cohort_month, count(*) AS cohort_size
      FROM (SELECT c.unique_id, CAST(date_trunc('month', min(o.purchase_time)) AS DATE) AS first_month
            FROM orders o JOIN customers c USING (customer_id) GROUP BY 1) s GROUP BY 1) z USING (cohort_month)"""

CATEGORY_PRICE_ELASTICITY_SQL = """
SELECT category, count(DISTINCT product_id) AS products, count(*) AS product_months,
       CASE WHEN sum(x * x) > 1e-15 THEN round(sum(x * y) / sum(x * x), 4) END AS elasticity
FROM (SELECT product_id, category,
             ln(cents / 100) - avg(ln(cents / 100)) OVER (PARTITION BY product_id) AS x,
             ln(units) - avg(ln(units)) OVER (PARTITION BY product_id) AS y
      FROM (SELECT i.product_id, p.category, o.month, count(*) AS units,
                   (2 * CAST(sum(i.price) * 100 AS BIGINT) + count(*)) // (2 * count(*)) AS cents
            FROM order_items i
            JOIN (SELECT order_id, date_trunc('month', min(purchase_time)) AS month FROM orders GROUP BY 1) o USING (order_id)
            JOIN (SELECT product_id, min(category) AS category FROM products GROUP BY 1) p USING (product_id)
            WHERE i.price IS NOT NULL GROUP BY ALL) m
      WHERE cents > 0) d
GROUP BY category"""
