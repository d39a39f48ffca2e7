"""The order lifecycle as set operations: validating and placing a batch of
order requests, and applying a batch of status changes.

A request is (request_id, unique_id, product_id, requested_at); an update is
(update_id, order_id, new_status, updated_at).  Redelivered events share
their id and count once.  Every lookup is an equi-join against a per-key
aggregate that is first narrowed to the keys the batch mentions, so a
batch's cost follows the batch and the matching part of the tables, never
a full pass over the largest table's groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleshouse.functions.ids import freight_from_request, minted_id
from saleshouse.functions.text import is_status
from saleshouse.functions.time import truncate_to_second

PLACED = "Order has been placed successfully"
NO_CUSTOMER = "Customer does not exist."
NO_PRODUCT = "Product does not exist."


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (redelivered copies are identical)."""
    return requests.dropDuplicates(["request_id"])


def unique_updates(updates: DataFrame) -> DataFrame:
    """One row per update_id (redelivered copies are identical)."""
    return updates.dropDuplicates(["update_id"])


def _present(col: str) -> F.Column:
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def resolve_customers(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Each distinct request with whether its person exists and their address.

    The address (zip, city, state) comes together from the person's row with
    the smallest customer_id.  Customers are first narrowed to the persons the
    batch names, so the per-person aggregation covers only them.  Adds ``known_person``,
    ``zip_code``, ``city``, ``state``.
    """
    reqs = unique_requests(requests)
    persons = reqs.filter(_present("unique_id")).select("unique_id").distinct()
    addresses = (
        customers.join(persons, "unique_id", "left_semi")
        .groupBy("unique_id")
        .agg(F.min(F.struct("customer_id", "zip_code", "city", "state")).alias("a"))
        .select("unique_id", F.lit(True).alias("_person"), "a.zip_code", "a.city", "a.state")
    )
    return reqs.join(addresses, "unique_id", "left").select(
        *reqs.columns,
        (_present("unique_id") & F.coalesce(F.col("_person"), F.lit(False))).alias("known_person"),
        "zip_code",
        "city",
        "state",
    )


def product_offers(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per known product, the seller and the price at which new orders get it.

    The seller is the smallest non-NULL one among the product's item rows, the
    price the highest of its first items; either is NULL if there is none.  An
    order placed at an offer doesn't change it, so the table stays right until
    products or items are loaded anew.
    """
    sold = order_items.groupBy("product_id").agg(
        F.min("seller_id").alias("seller_id"), F.max(F.when(F.col("item_id") == 1, F.col("price"))).alias("price")
    )
    return products.select("product_id").dropna().distinct().join(sold, "product_id", "left")


def resolve_requests(requests: DataFrame, customers: DataFrame, offers: DataFrame) -> DataFrame:
    """Each distinct request with its person's address and its product's offer (:func:`product_offers`)."""
    with_person = resolve_customers(requests, customers)
    known = offers.withColumn("offered", F.lit(True))
    return with_person.join(known, "product_id", "left").select(
        "request_id",
        "unique_id",
        "product_id",
        "requested_at",
        "known_person",
        "zip_code",
        "city",
        "state",
        (_present("product_id") & F.coalesce(F.col("offered"), F.lit(False))).alias("known_product"),
        "seller_id",
        "price",
    )


def outcome_column() -> F.Column:
    return (
        F.when(~F.col("known_person"), F.lit(NO_CUSTOMER))
        .when(~F.col("known_product"), F.lit(NO_PRODUCT))
        .otherwise(F.lit(PLACED))
    )


def order_outcomes(resolved: DataFrame) -> DataFrame:
    """The placement message of every request: (request_id, outcome)."""
    return resolved.select("request_id", outcome_column().alias("outcome"))


def accepted(resolved: DataFrame) -> DataFrame:
    return resolved.filter(F.col("known_person") & F.col("known_product"))


def placed_customers(resolved: DataFrame) -> DataFrame:
    """A fresh customer account per accepted request, under the same person and address."""
    return accepted(resolved).select(
        minted_id("customer", F.col("request_id")).alias("customer_id"), "unique_id", "zip_code", "city", "state"
    )


def placed_orders(resolved: DataFrame) -> DataFrame:
    """A ``created`` order per accepted request, purchased at the request time (whole seconds)."""
    return accepted(resolved).select(
        minted_id("order", F.col("request_id")).alias("order_id"),
        minted_id("customer", F.col("request_id")).alias("customer_id"),
        F.lit("created").alias("order_status"),
        F.lit(None).cast("timestamp_ntz").alias("delivery_time"),
        truncate_to_second(F.col("requested_at")).alias("purchase_time"),
    )


def placed_order_items(resolved: DataFrame) -> DataFrame:
    """The single item of each placed order: looked-up seller and price, hashed freight."""
    return accepted(resolved).select(
        minted_id("order", F.col("request_id")).alias("order_id"),
        F.lit(1).alias("item_id"),
        "product_id",
        "seller_id",
        F.lit(None).cast("timestamp_ntz").alias("shipping_limit_date"),
        F.col("price").cast("decimal(11,2)").alias("price"),
        freight_from_request(F.col("request_id")).alias("freight_value"),
    )


def order_update_summary(updates: DataFrame) -> DataFrame:
    """Per order: the latest status and the first and last delivery stamps.

    The summary is mergeable: two summaries of the same order combine by
    taking the later status and the min / max of the stamps, which is what
    the streaming job relies on.  Columns: order_id, last_key (struct of
    updated_at, update_id), last_status, first_delivered, last_delivered.
    """
    delivered = is_status(F.col("new_status"), "delivered")
    return (
        unique_updates(updates)
        .groupBy("order_id")
        .agg(
            F.max(F.struct("updated_at", "update_id", "new_status")).alias("last"),
            F.min(F.when(delivered, F.col("updated_at"))).alias("first_delivered"),
            F.max(F.when(delivered, F.col("updated_at"))).alias("last_delivered"),
        )
        .select(
            "order_id",
            F.struct("last.updated_at", "last.update_id").alias("last_key"),
            F.col("last.new_status").alias("last_status"),
            "first_delivered",
            "last_delivered",
        )
    )


def merge_update_summaries(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two per-order summaries into one (associative and idempotent)."""
    return (
        a.unionByName(b)
        .groupBy("order_id")
        .agg(
            F.max(F.struct("last_key", "last_status")).alias("last"),
            F.min("first_delivered").alias("first_delivered"),
            F.max("last_delivered").alias("last_delivered"),
        )
        .select("order_id", "last.last_key", "last.last_status", "first_delivered", "last_delivered")
    )


def apply_update_summary(orders: DataFrame, summary: DataFrame, restamp: bool = True) -> DataFrame:
    """Apply per-order update summaries to every order row.

    The status becomes the latest update's text.  With ``restamp`` the
    delivery time becomes the last delivered update's time whenever there is
    one; otherwise an existing stamp is kept and an empty one takes the
    first delivered update's time.  Stamps are truncated to whole seconds.
    Orders without updates pass through unchanged; updates for unknown orders
    change nothing.
    """
    s = summary.select(
        "order_id",
        F.col("last_status").alias("_status"),
        truncate_to_second(F.col("first_delivered")).alias("_first"),
        truncate_to_second(F.col("last_delivered")).alias("_last"),
    )
    joined = orders.join(s, "order_id", "left")
    if restamp:
        delivery = F.coalesce(F.col("_last"), F.col("delivery_time"))
    else:
        delivery = F.coalesce(F.col("delivery_time"), F.col("_first"))
    return joined.select(
        "order_id",
        "customer_id",
        F.coalesce(F.col("_status"), F.col("order_status")).alias("order_status"),
        delivery.alias("delivery_time"),
        "purchase_time",
    )


def apply_status_updates(orders: DataFrame, updates: DataFrame, restamp: bool = True) -> DataFrame:
    """Every order row after a batch of status changes (see :func:`apply_update_summary`)."""
    return apply_update_summary(orders, order_update_summary(updates), restamp=restamp)


# Reference SQL (DuckDB dialect) over the typed tables, ``order_requests`` and
# ``status_updates``.
RESOLVED_REQUESTS_CTE_SQL = """
requests AS (SELECT DISTINCT ON (request_id) * FROM order_requests ORDER BY request_id),
resolved AS (
  SELECT r.request_id, r.unique_id, r.product_id, r.requested_at,
         coalesce(r.unique_id <> '' AND r.unique_id IN (SELECT unique_id FROM customers WHERE unique_id IS NOT NULL), false)
           AS known_person,
         coalesce(r.product_id <> '' AND r.product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL), false)
           AS known_product,
         a.zip_code, a.city, a.state,
         (SELECT min(i.seller_id) FROM order_items i WHERE i.product_id = r.product_id) AS seller_id,
         (SELECT max(p.price) FROM (SELECT DISTINCT product_id, price FROM order_items
                                    WHERE item_id = 1 AND product_id IN (SELECT product_id FROM products)) p
          WHERE p.product_id = r.product_id) AS price
  FROM requests r
  LEFT JOIN (SELECT DISTINCT ON (unique_id) unique_id, zip_code, city, state FROM customers
             ORDER BY unique_id, customer_id, zip_code, city, state) a ON a.unique_id = r.unique_id
)"""

ORDER_OUTCOMES_SQL = """
SELECT request_id,
       CASE WHEN NOT known_person THEN 'Customer does not exist.'
            WHEN NOT known_product THEN 'Product does not exist.'
            ELSE 'Order has been placed successfully' END AS outcome
FROM resolved"""

PLACED_CUSTOMERS_SQL = """
SELECT md5('customer:' || CAST(request_id AS VARCHAR)) AS customer_id, unique_id, zip_code, city, state
FROM resolved WHERE known_person AND known_product"""

PLACED_ORDERS_SQL = """
SELECT md5('order:' || CAST(request_id AS VARCHAR)) AS order_id,
       md5('customer:' || CAST(request_id AS VARCHAR)) AS customer_id, 'created' AS order_status,
       CAST(NULL AS TIMESTAMP) AS delivery_time, date_trunc('second', requested_at) AS purchase_time
FROM resolved WHERE known_person AND known_product"""

PLACED_ORDER_ITEMS_SQL = """
SELECT md5('order:' || CAST(request_id AS VARCHAR)) AS order_id, 1 AS item_id, product_id, seller_id,
       CAST(NULL AS TIMESTAMP) AS shipping_limit_date, price,
       CAST(round(CAST(('0x' || substr(md5('freight:' || CAST(request_id AS VARCHAR)), 1, 8)) AS UBIGINT)
                  / 4294967296.0 * 10 + 5) AS DECIMAL(11,2)) AS freight_value
FROM resolved WHERE known_person AND known_product"""

_UPDATE_STATE_SQL = """
SELECT o.order_id, o.customer_id, o.order_status, o.delivery_time, o.purchase_time,
       (SELECT u.new_status FROM (SELECT DISTINCT * FROM status_updates) u WHERE u.order_id = o.order_id
        ORDER BY u.updated_at DESC, u.update_id DESC LIMIT 1) AS last_status,
       (SELECT date_trunc('second', max(u.updated_at)) FROM status_updates u
        WHERE u.order_id = o.order_id AND lower(strip_accents(u.new_status)) = 'delivered') AS last_delivered,
       (SELECT date_trunc('second', min(u.updated_at)) FROM status_updates u
        WHERE u.order_id = o.order_id AND lower(strip_accents(u.new_status)) = 'delivered') AS first_delivered
FROM orders o"""

APPLY_STATUS_UPDATES_SQL = f"""
SELECT order_id, customer_id, coalesce(last_status, order_status) AS order_status,
       coalesce(last_delivered, delivery_time) AS delivery_time, purchase_time
FROM ({_UPDATE_STATE_SQL}) s"""

APPLY_STATUS_UPDATES_KEEP_FIRST_SQL = f"""
SELECT order_id, customer_id, coalesce(last_status, order_status) AS order_status,
       coalesce(delivery_time, first_delivered) AS delivery_time, purchase_time
FROM ({_UPDATE_STATE_SQL}) s"""
