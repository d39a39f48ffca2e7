"""Schemas of the raw exports, the typed warehouse tables and the event streams."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw export tables: every field is text, in file order.
EXPORT_COLUMNS = {
    "shop_customers": ("customer_id", "unique_id", "zip_code", "city", "state"),
    "shop_orders": ("order_id", "customer_id", "order_status", "delivery_time", "purchase_time"),
    "shop_sellers": ("seller_id", "zip_code", "city", "state"),
    "shop_products": (
        "product_id",
        "category",
        "name_length",
        "description_length",
        "photos_quantity",
        "weight",
        "length",
        "height",
        "width",
    ),
    "shop_order_items": (
        "order_id",
        "item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "shop_payments": ("order_id", "payment_type", "installments", "payment_value"),
    "shop_reviews": ("order_id", "review_id", "score"),
}


def all_text_schema(export: str) -> T.StructType:
    """The fixed all-text schema of one raw export."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS[export]])


MONEY = T.DecimalType(11, 2)

# Typed warehouse tables, by table name.
TABLE_SCHEMAS = {
    "customers": T.StructType(
        [
            T.StructField("customer_id", T.StringType()),
            T.StructField("unique_id", T.StringType()),
            T.StructField("zip_code", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("state", T.StringType()),
        ]
    ),
    "orders": T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("order_status", T.StringType()),
            T.StructField("delivery_time", T.TimestampNTZType()),
            T.StructField("purchase_time", T.TimestampNTZType()),
        ]
    ),
    "sellers": T.StructType(
        [
            T.StructField("seller_id", T.StringType()),
            T.StructField("zip_code", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("state", T.StringType()),
        ]
    ),
    "products": T.StructType(
        [
            T.StructField("product_id", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("name_length", T.IntegerType()),
            T.StructField("description_length", T.IntegerType()),
            T.StructField("photos_quantity", T.IntegerType()),
            T.StructField("weight", MONEY),
            T.StructField("length", MONEY),
            T.StructField("height", MONEY),
            T.StructField("width", MONEY),
        ]
    ),
    "order_items": T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("item_id", T.IntegerType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("seller_id", T.StringType()),
            T.StructField("shipping_limit_date", T.TimestampNTZType()),
            T.StructField("price", MONEY),
            T.StructField("freight_value", MONEY),
        ]
    ),
    "payments": T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("payment_type", T.StringType()),
            T.StructField("installments", T.IntegerType()),
            T.StructField("payment_value", MONEY),
        ]
    ),
    "order_reviews": T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("review_id", T.StringType()),
            T.StructField("score", T.IntegerType()),
        ]
    ),
    "prices": T.StructType(
        [
            T.StructField("product_id", T.StringType()),
            T.StructField("price", MONEY),
            T.StructField("item_id", T.IntegerType()),
        ]
    ),
    "product_offers": T.StructType(
        [
            T.StructField("product_id", T.StringType()),
            T.StructField("seller_id", T.StringType()),
            T.StructField("price", MONEY),
        ]
    ),
    "sales": T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("purchase_time", T.TimestampNTZType()),
            T.StructField("delivery_time", T.TimestampNTZType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("item_id", T.IntegerType()),
            T.StructField("price", MONEY),
            T.StructField("customer_id", T.StringType()),
            T.StructField("customer_city", T.StringType()),
            T.StructField("customer_state", T.StringType()),
            T.StructField("seller_city", T.StringType()),
            T.StructField("seller_state", T.StringType()),
            T.StructField("seller_id", T.StringType()),
            T.StructField("score", T.IntegerType()),
        ]
    ),
    "messages": T.StructType([T.StructField("message", T.StringType())]),
    "rejected_rows": T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("reasons", T.StringType()),
            T.StructField("raw", T.MapType(T.StringType(), T.StringType())),
        ]
    ),
    "malformed_lines": T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("line", T.StringType()),
            T.StructField("fields", T.IntegerType()),
        ]
    ),
    "order_update_state": T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField(
                "last_key",
                T.StructType(
                    [T.StructField("updated_at", T.TimestampNTZType()), T.StructField("update_id", T.LongType())]
                ),
            ),
            T.StructField("last_status", T.StringType()),
            T.StructField("first_delivered", T.TimestampNTZType()),
            T.StructField("last_delivered", T.TimestampNTZType()),
        ]
    ),
    "request_outcomes": T.StructType(
        [T.StructField("request_id", T.LongType()), T.StructField("outcome", T.StringType())]
    ),
}

_KEY = T.StringType()
_SALES = TABLE_SCHEMAS["sales"]


def _star_schema(keys: tuple[str, ...], *columns: str) -> T.StructType:
    """Columns of the sales table with keys of the star schema before or after them."""
    named = [T.StructField(k, _KEY) for k in keys]
    own = [_SALES[c] for c in columns]
    return T.StructType(named + own if len(keys) == 1 else own + named)


TABLE_SCHEMAS |= {
    "dim_customers": _star_schema(("customers_key",), "customer_id", "customer_city", "customer_state"),
    "dim_products": _star_schema(("products_key",), "product_id", "category"),
    "dim_sellers": _star_schema(("sellers_key",), "seller_id", "seller_city", "seller_state"),
    "dim_reviews": _star_schema(("reviews_key",), "score"),
    "dim_prices": _star_schema(("prices_key",), "price"),
    "fact_orders": _star_schema(
        ("customers_key", "products_key", "sellers_key", "reviews_key", "prices_key"),
        "order_id",
        "purchase_time",
        "delivery_time",
        "item_id",
    ),
}

# Marts, and the monthly parts that they are put together from.
_MONTH = T.StructField("month", T.DateType())
_COUNT = T.LongType()
_TOTAL = T.DecimalType(32, 2)
TABLE_SCHEMAS |= {
    "seller_parts": T.StructType(
        [
            _MONTH,
            _SALES["seller_id"],
            _SALES["seller_state"],
            _SALES["product_id"],
            _SALES["category"],
            T.StructField("revenue", _TOTAL),
            T.StructField("quantity", _COUNT),
            _SALES["price"],
            T.StructField("review_count", _COUNT),
            T.StructField("score_sum", _COUNT),
        ]
    ),
    "customer_parts": T.StructType(
        [_MONTH, _SALES["customer_id"], _SALES["product_id"], _SALES["category"], _SALES["price"], T.StructField("rows", _COUNT)]
    ),
    "price_summaries": T.StructType(
        [_SALES["category"], _MONTH, T.StructField("n", _COUNT), T.StructField("prices", T.BinaryType())]
    ),
    "top_sellers": T.StructType(
        [_SALES["seller_id"], _SALES["product_id"], _SALES["category"], T.StructField("revenue", _TOTAL)]
    ),
    "top_products": T.StructType(
        [
            _SALES["product_id"],
            _SALES["category"],
            T.StructField("quantity", _COUNT),
            _SALES["price"],
            T.StructField("revenue", _TOTAL),
            _SALES["seller_id"],
            _SALES["seller_state"],
        ]
    ),
    "top_customers": T.StructType(
        [_SALES["customer_id"], _SALES["product_id"], _SALES["category"], _SALES["price"], T.StructField("revenue", _TOTAL)]
    ),
    "worst_reviews": T.StructType(
        [_SALES["product_id"], _SALES["seller_id"], T.StructField("review_count", _COUNT), T.StructField("review", T.StringType())]
    ),
    "months_read": T.StructType([T.StructField("reader", T.StringType()), T.StructField("folder", T.StringType())]),
}

# Event streams.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("unique_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)
UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("new_status", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

SALES_COLUMNS = tuple(f.name for f in TABLE_SCHEMAS["sales"].fields)
