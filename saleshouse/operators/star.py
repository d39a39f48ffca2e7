"""The sales table as one fact table and five dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each dimension's columns; its key has the dimension's name without ``dim_`` and ends in ``_key``.
DIMENSIONS = {
    "dim_customers": ("customer_id", "customer_city", "customer_state"),
    "dim_products": ("product_id", "category"),
    "dim_sellers": ("seller_id", "seller_city", "seller_state"),
    "dim_reviews": ("score",),
    "dim_prices": ("price",),
}
FACT = "fact_orders"
FACT_COLUMNS = ("order_id", "purchase_time", "delivery_time", "item_id")


def key_name(dimension: str) -> str:
    return f"{dimension.removeprefix('dim_')}_key"


def row_key(columns: tuple[str, ...]) -> Column:
    """A key made from the values themselves, NULL counting as a value, so facts need no lookup to get it."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def star_tables(sales: DataFrame) -> dict[str, DataFrame]:
    """The six tables; joining the facts to all dimensions by key gives the sales rows again."""
    keys = {name: row_key(columns).alias(key_name(name)) for name, columns in DIMENSIONS.items()}
    tables = {name: sales.select(*columns).distinct().select(keys[name], *columns) for name, columns in DIMENSIONS.items()}
    return {FACT: sales.select(*FACT_COLUMNS, *keys.values())} | tables
