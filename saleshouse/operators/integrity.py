"""Table audits: what the warehouse's keys, types and statuses would reject.

The reference design enforced these rules at write time, row by row.  Here
they are set-based audits that run over whole tables: each is one scan plus
at most one aggregation keyed by the audited key, with partial aggregation,
so a key repeated a million times costs one row per map task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleshouse.functions.text import CANONICAL_STATUSES, canonical_status, is_status
from saleshouse.operators.sales import delivered_orders
from saleshouse.sources.loaders import LOAD_ORDER, SPECS, field_failures, validity

# Primary keys of the four keyed tables.
PRIMARY_KEYS = (
    ("customers", "customer_id"),
    ("orders", "order_id"),
    ("sellers", "seller_id"),
    ("products", "product_id"),
)

# The six declared relations: (name, child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("orders.customer_id -> customers", "orders", "customer_id", "customers", "customer_id"),
    ("order_items.order_id -> orders", "order_items", "order_id", "orders", "order_id"),
    ("order_items.product_id -> products", "order_items", "product_id", "products", "product_id"),
    ("order_items.seller_id -> sellers", "order_items", "seller_id", "sellers", "seller_id"),
    ("order_reviews.order_id -> orders", "order_reviews", "order_id", "orders", "order_id"),
    ("payments.order_id -> orders", "payments", "order_id", "orders", "order_id"),
)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def type_violations(raw_exports: dict[str, DataFrame]) -> DataFrame:
    """Distinct failing raw values per (export, column, reason), with the rows carrying them.

    ``raw_exports`` maps export names (``shop_*``) to their all-text tables.
    """
    failures = _union_all(
        [field_failures(raw_exports[SPECS[t].export], SPECS[t]) for t in LOAD_ORDER]
    )
    return failures.groupBy("table_name", "column_name", "raw_value", "reason").agg(F.count(F.lit(1)).alias("rows"))


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys repeated within a table, or NULL, with their number of rows."""
    parts = []
    for table, key in PRIMARY_KEYS:
        counted = tables[table].groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
        parts.append(
            counted.filter((F.col("occurrences") > 1) | F.col("key_value").isNull()).select(
                F.lit(table).alias("table_name"), "key_value", "occurrences"
            )
        )
    return _union_all(parts)


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan child keys per relation, with the child rows carrying them.

    Children are first reduced to (key, rows) with partial aggregation, so the
    anti-join against the parent keys shuffles one row per distinct key.
    """
    parts = []
    for relation, child, child_col, parent, parent_col in FOREIGN_KEYS:
        keys = (
            tables[child]
            .filter(F.col(child_col).isNotNull())
            .groupBy(F.col(child_col).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("child_rows"))
        )
        parents = tables[parent].select(F.col(parent_col).alias("key_value"))
        parts.append(
            keys.join(parents, "key_value", "left_anti").select(
                F.lit(relation).alias("relation"), "key_value", "child_rows"
            )
        )
    return _union_all(parts)


def duplicate_export_rows(raw_exports: dict[str, DataFrame]) -> DataFrame:
    """Per raw export: total rows, distinct rows, repeated rows and repeated groups."""
    parts = []
    for table in LOAD_ORDER:
        export = SPECS[table].export
        raw = raw_exports[export]
        groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count(F.when(F.col("n") > 1, True)).alias("repeated_groups"),
            ).select(
                F.lit(export).alias("table_name"),
                "total_rows",
                "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
                "repeated_groups",
            )
        )
    return _union_all(parts)


def _first_delivered_purchase(orders: DataFrame) -> DataFrame:
    return delivered_orders(orders).groupBy("order_id").agg(F.min("purchase_time").alias("first_purchase"))


def orders_without_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Delivered orders with no payment row: they vanish from the sales table."""
    paid = payments.select("order_id")
    return _first_delivered_purchase(orders).join(paid, "order_id", "left_anti")


def orders_without_review(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Delivered orders with no review row (a NULL score still counts as a review)."""
    reviewed = reviews.select("order_id")
    return _first_delivered_purchase(orders).join(reviewed, "order_id", "left_anti")


def delivery_time_anomalies(orders: DataFrame) -> DataFrame:
    """Order rows whose delivery time contradicts their status or precedes the purchase."""
    delivered = is_status(F.col("order_status"), "delivered")
    anomaly = (
        F.when(delivered & F.col("delivery_time").isNull(), F.lit("delivered without time"))
        .when(~delivered & F.col("delivery_time").isNotNull(), F.lit("time without delivery"))
        .when(F.col("delivery_time") < F.col("purchase_time"), F.lit("delivered before purchase"))
    )
    return (
        orders.select("order_id", "order_status", "delivery_time", "purchase_time", anomaly.alias("anomaly"))
        .filter(F.col("anomaly").isNotNull())
    )


def sales_fanout_audit(tables: dict[str, DataFrame], sales: DataFrame) -> DataFrame:
    """Per delivered order: order, item, payment, review and sales row counts side by side.

    Every count is a partial aggregation on ``order_id``; the five results
    meet in one co-partitioned join.
    """

    def rows_per_order(df: DataFrame, name: str) -> DataFrame:
        return df.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias(name))

    base = rows_per_order(delivered_orders(tables["orders"]), "order_rows")
    out = base
    for df, name in (
        (tables["order_items"], "item_rows"),
        (tables["payments"], "payment_rows"),
        (tables["order_reviews"], "review_rows"),
        (sales, "sales_rows"),
    ):
        out = out.join(rows_per_order(df, name), "order_id", "left")
    return out.select(
        "order_id",
        "order_rows",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("item_rows", "payment_rows", "review_rows", "sales_rows")],
    )


def status_spelling_audit(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Status texts that are not exactly canonical, what they mean, and how often they occur."""
    canonical = list(CANONICAL_STATUSES)
    order_statuses = orders.select(F.lit("orders").alias("source_table"), F.col("order_status").alias("raw_status"))
    update_statuses = (
        updates.dropDuplicates(["update_id"])
        .select(F.lit("status_updates").alias("source_table"), F.col("new_status").alias("raw_status"))
    )
    return (
        order_statuses.unionByName(update_statuses)
        .filter(F.col("raw_status").isNull() | ~F.col("raw_status").isin(*canonical))
        .groupBy("source_table", "raw_status")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("source_table", "raw_status", canonical_status(F.col("raw_status")).alias("canonical"), "rows")
    )


def review_id_reuse(reviews: DataFrame) -> DataFrame:
    """Review ids attached to two or more distinct orders."""
    return (
        reviews.filter(F.col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("orders") >= 2)
    )


def integrity_report(raw_exports: dict[str, DataFrame], tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (check, subject), zeros included: invalid rows, repeated keys, orphans, repeated lines."""
    spark = next(iter(tables.values())).sparkSession
    invalid = _union_all(
        [
            raw_exports[SPECS[t].export].agg(
                F.count(F.when(~validity(SPECS[t]), True)).alias("violations")
            ).select(F.lit("invalid_rows").alias("check_name"), F.lit(SPECS[t].export).alias("subject"), "violations")
            for t in LOAD_ORDER
        ]
    )
    subjects = spark.createDataFrame(
        [("duplicate_key", t) for t, _ in PRIMARY_KEYS] + [("orphan", r[0]) for r in FOREIGN_KEYS],
        "check_name string, subject string",
    )
    found = _union_all(
        [
            primary_key_violations(tables).groupBy(F.col("table_name").alias("subject")).agg(
                F.count(F.lit(1)).alias("violations")
            ).withColumn("check_name", F.lit("duplicate_key")),
            foreign_key_violations(tables).groupBy(F.col("relation").alias("subject")).agg(
                F.sum("child_rows").alias("violations")
            ).withColumn("check_name", F.lit("orphan")),
        ]
    )
    keyed = subjects.join(found, ["check_name", "subject"], "left").select(
        "check_name", "subject", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
    )
    repeated = duplicate_export_rows(raw_exports).select(
        F.lit("repeated_rows").alias("check_name"), F.col("table_name").alias("subject"), F.col("repeated_rows").alias("violations")
    )
    return _union_all([invalid, keyed, repeated])


# Reference SQL (DuckDB dialect).  Audits over raw exports read the views
# named after the exports; the others use the typed tables of
# ``saleshouse.sources.loaders.TYPED_TABLES_SQL``.
def _text_failure(export: str, column: str, cleaned: str, limit: int = 250) -> str:
    return (
        f"SELECT '{export}' AS table_name, '{column}' AS column_name, {column} AS raw_value, "
        f"CASE WHEN length({cleaned}) > {limit} THEN 'too long' END AS reason FROM {export}"
    )


def _int_failure(export: str, column: str, cleaned: str) -> str:
    return (
        f"SELECT '{export}', '{column}', {column}, "
        f"CASE WHEN {cleaned} IS NOT NULL AND (NOT regexp_full_match({cleaned}, '[+-]?[0-9]+') "
        f"OR try_cast({cleaned} AS INTEGER) IS NULL) THEN 'bad number' END FROM {export}"
    )


def _money_failure(export: str, column: str, cleaned: str) -> str:
    return (
        f"SELECT '{export}', '{column}', {column}, "
        f"CASE WHEN {cleaned} IS NOT NULL AND NOT regexp_full_match({cleaned}, '[+-]?[0-9]+([.][0-9]+)?') THEN 'bad number' "
        f"WHEN {cleaned} IS NOT NULL AND try_cast({cleaned} AS DECIMAL(11,2)) IS NULL THEN 'decimal overflow' END FROM {export}"
    )


def _time_failure(export: str, column: str, cleaned: str) -> str:
    return (
        f"SELECT '{export}', '{column}', {column}, "
        f"CASE WHEN {cleaned} IS NOT NULL AND (NOT regexp_full_match({cleaned}, "
        f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"OR try_cast({cleaned} AS TIMESTAMP) IS NULL) THEN 'bad timestamp' END FROM {export}"
    )


_FIELD_FAILURES_SQL = "\nUNION ALL ".join(
    [
        _text_failure("shop_customers", "customer_id", "customer_id"),
        _text_failure("shop_customers", "unique_id", "unique_id"),
        _text_failure("shop_customers", "zip_code", "zip_code", 10),
        _text_failure("shop_customers", "city", "city"),
        _text_failure("shop_customers", "state", "state"),
        _text_failure("shop_orders", "order_id", "order_id"),
        _text_failure("shop_orders", "customer_id", "customer_id"),
        _text_failure("shop_orders", "order_status", "order_status"),
        _time_failure("shop_orders", "delivery_time", "nullif(delivery_time, 'NA')"),
        _time_failure("shop_orders", "purchase_time", "purchase_time"),
        _text_failure("shop_sellers", "seller_id", "replace(seller_id, '\"', '')"),
        _text_failure("shop_sellers", "zip_code", "replace(zip_code, '\"', '')", 5),
        _text_failure("shop_sellers", "city", "city"),
        _text_failure("shop_sellers", "state", "replace(state, '\"', '')"),
        _text_failure("shop_products", "product_id", "replace(product_id, '\"', '')"),
        _text_failure("shop_products", "category", "category"),
        _int_failure("shop_products", "name_length", "nullif(name_length, '')"),
        _int_failure("shop_products", "description_length", "nullif(description_length, '')"),
        _int_failure("shop_products", "photos_quantity", "nullif(photos_quantity, '')"),
        _money_failure("shop_products", "weight", "nullif(weight, '')"),
        _money_failure("shop_products", "length", "nullif(length, '')"),
        _money_failure("shop_products", "height", "nullif(height, '')"),
        _money_failure("shop_products", "width", "nullif(width, '')"),
        _text_failure("shop_order_items", "order_id", "order_id"),
        _int_failure("shop_order_items", "item_id", "nullif(item_id, 'NA')"),
        _text_failure("shop_order_items", "product_id", "replace(product_id, '\"', '')"),
        _text_failure("shop_order_items", "seller_id", "replace(seller_id, '\"', '')"),
        _time_failure("shop_order_items", "shipping_limit_date", "nullif(translate(shipping_limit_date, 'TZ', ' '), 'NA')"),
        _money_failure("shop_order_items", "price", "nullif(price, 'NA')"),
        _money_failure("shop_order_items", "freight_value", "nullif(freight_value, 'NA')"),
        _text_failure("shop_payments", "order_id", "order_id"),
        _text_failure("shop_payments", "payment_type", "payment_type"),
        _int_failure("shop_payments", "installments", "nullif(installments, 'NA')"),
        _money_failure("shop_payments", "payment_value", "nullif(payment_value, 'NA')"),
        _text_failure("shop_reviews", "order_id", "replace(order_id, '\"', '')"),
        _text_failure("shop_reviews", "review_id", "nullif(review_id, 'NA')"),
        _int_failure("shop_reviews", "score", "nullif(score, 'NA')"),
    ]
)

TYPE_VIOLATIONS_SQL = f"""
SELECT table_name, column_name, raw_value, reason, count(*) AS rows
FROM ({_FIELD_FAILURES_SQL}) f
WHERE reason IS NOT NULL
GROUP BY table_name, column_name, raw_value, reason"""

PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT 'customers' AS table_name, customer_id AS key_value, count(*) AS occurrences FROM customers
GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL SELECT 'orders', order_id, count(*) FROM orders GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
UNION ALL SELECT 'sellers', seller_id, count(*) FROM sellers GROUP BY seller_id HAVING count(*) > 1 OR seller_id IS NULL
UNION ALL SELECT 'products', product_id, count(*) FROM products GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL"""


def _orphans(relation: str, child: str, col: str, parent: str, pcol: str) -> str:
    return (
        f"SELECT '{relation}' AS relation, {col} AS key_value, count(*) AS child_rows FROM {child} "
        f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) GROUP BY {col}"
    )


FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL ".join(
    [
        _orphans("orders.customer_id -> customers", "orders", "customer_id", "customers", "customer_id"),
        _orphans("order_items.order_id -> orders", "order_items", "order_id", "orders", "order_id"),
        _orphans("order_items.product_id -> products", "order_items", "product_id", "products", "product_id"),
        _orphans("order_items.seller_id -> sellers", "order_items", "seller_id", "sellers", "seller_id"),
        _orphans("order_reviews.order_id -> orders", "order_reviews", "order_id", "orders", "order_id"),
        _orphans("payments.order_id -> orders", "payments", "order_id", "orders", "order_id"),
    ]
)


def _repeats(export: str) -> str:
    return (
        f"SELECT '{export}' AS table_name, sum(n)::BIGINT AS total_rows, count(*) AS distinct_rows, "
        f"(sum(n) - count(*))::BIGINT AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups "
        f"FROM (SELECT *, count(*) AS n FROM {export} GROUP BY ALL) g"
    )


DUPLICATE_EXPORT_ROWS_SQL = "\nUNION ALL ".join(
    _repeats(e)
    for e in (
        "shop_customers",
        "shop_orders",
        "shop_sellers",
        "shop_products",
        "shop_order_items",
        "shop_payments",
        "shop_reviews",
    )
)

ORDERS_WITHOUT_PAYMENT_SQL = """
SELECT order_id, min(purchase_time) AS first_purchase FROM orders o
WHERE lower(strip_accents(o.order_status)) = 'delivered'
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.order_id)
GROUP BY order_id"""

ORDERS_WITHOUT_REVIEW_SQL = """
SELECT order_id, min(purchase_time) AS first_purchase FROM orders o
WHERE lower(strip_accents(o.order_status)) = 'delivered'
  AND NOT EXISTS (SELECT 1 FROM order_reviews r WHERE r.order_id = o.order_id)
GROUP BY order_id"""

DELIVERY_TIME_ANOMALIES_SQL = """
SELECT * FROM (
  SELECT order_id, order_status, delivery_time, purchase_time,
         CASE WHEN lower(strip_accents(order_status)) = 'delivered' AND delivery_time IS NULL THEN 'delivered without time'
              WHEN lower(strip_accents(order_status)) <> 'delivered' AND delivery_time IS NOT NULL THEN 'time without delivery'
              WHEN delivery_time < purchase_time THEN 'delivered before purchase' END AS anomaly
  FROM orders) a
WHERE anomaly IS NOT NULL"""

SALES_FANOUT_AUDIT_SQL = """
SELECT d.order_id, d.order_rows,
       coalesce((SELECT count(*) FROM order_items i WHERE i.order_id = d.order_id), 0) AS item_rows,
       coalesce((SELECT count(*) FROM payments p WHERE p.order_id = d.order_id), 0) AS payment_rows,
       coalesce((SELECT count(*) FROM order_reviews r WHERE r.order_id = d.order_id), 0) AS review_rows,
       coalesce((SELECT count(*) FROM sales s WHERE s.order_id = d.order_id), 0) AS sales_rows
FROM (SELECT order_id, count(*) AS order_rows FROM orders
      WHERE lower(strip_accents(order_status)) = 'delivered' GROUP BY order_id) d"""

STATUS_SPELLING_AUDIT_SQL = """
SELECT source_table, raw_status,
       CASE WHEN lower(strip_accents(raw_status)) IN
            ('delivered','shipped','canceled','unavailable','invoiced','processing','created','approved')
            THEN lower(strip_accents(raw_status)) END AS canonical,
       count(*) AS rows
FROM (SELECT 'orders' AS source_table, order_status AS raw_status FROM orders
      UNION ALL
      SELECT 'status_updates', new_status FROM (SELECT DISTINCT update_id, new_status FROM status_updates) u) s
WHERE raw_status IS NULL
   OR raw_status NOT IN ('delivered','shipped','canceled','unavailable','invoiced','processing','created','approved')
GROUP BY source_table, raw_status"""

REVIEW_ID_REUSE_SQL = """
SELECT review_id, count(DISTINCT order_id) AS orders, count(*) AS rows
FROM order_reviews WHERE review_id IS NOT NULL
GROUP BY review_id HAVING count(DISTINCT order_id) >= 2"""

INTEGRITY_REPORT_SQL = f"""
SELECT 'invalid_rows' AS check_name, e.subject, e.raw - coalesce(k.kept, 0) AS violations
FROM (SELECT 'shop_customers' AS subject, count(*) AS raw FROM shop_customers
      UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
      UNION ALL SELECT 'shop_sellers', count(*) FROM shop_sellers
      UNION ALL SELECT 'shop_products', count(*) FROM shop_products
      UNION ALL SELECT 'shop_order_items', count(*) FROM shop_order_items
      UNION ALL SELECT 'shop_payments', count(*) FROM shop_payments
      UNION ALL SELECT 'shop_reviews', count(*) FROM shop_reviews) e
LEFT JOIN (SELECT 'shop_customers' AS subject, count(*) AS kept FROM customers
      UNION ALL SELECT 'shop_orders', count(*) FROM orders
      UNION ALL SELECT 'shop_sellers', count(*) FROM sellers
      UNION ALL SELECT 'shop_products', count(*) FROM products
      UNION ALL SELECT 'shop_order_items', count(*) FROM order_items
      UNION ALL SELECT 'shop_payments', count(*) FROM payments
      UNION ALL SELECT 'shop_reviews', count(*) FROM order_reviews) k USING (subject)
UNION ALL
SELECT 'duplicate_key', t.subject, coalesce(v.n, 0)
FROM (VALUES ('customers'), ('orders'), ('sellers'), ('products')) t(subject)
LEFT JOIN (SELECT table_name AS subject, count(*) AS n FROM ({PRIMARY_KEY_VIOLATIONS_SQL}) p GROUP BY table_name) v USING (subject)
UNION ALL
SELECT 'orphan', t.subject, coalesce(v.n, 0)
FROM (VALUES ('orders.customer_id -> customers'), ('order_items.order_id -> orders'),
             ('order_items.product_id -> products'), ('order_items.seller_id -> sellers'),
             ('order_reviews.order_id -> orders'), ('payments.order_id -> orders')) t(subject)
LEFT JOIN (SELECT relation AS subject, sum(child_rows) AS n FROM ({FOREIGN_KEY_VIOLATIONS_SQL}) f GROUP BY relation) v USING (subject)
UNION ALL
SELECT 'repeated_rows', table_name, repeated_rows FROM ({DUPLICATE_EXPORT_ROWS_SQL}) d"""
