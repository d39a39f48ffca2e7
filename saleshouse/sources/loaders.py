"""Typed loaders of the seven raw exports.

Each export has a declarative field spec: which fields lose their quotes,
which sentinels become NULL and which type the text must parse as.  One
function, :func:`annotate`, applies a spec and attaches the list of failures
to every row; the loaders keep the rows without failures and the quarantine
keeps the others, with their reasons.  All of it is a single map-only
projection over the scan, so loading never shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleshouse.functions.parse import DECIMAL_PATTERN, INT_PATTERN, MONEY_TYPE, TIMESTAMP_PATTERN
from saleshouse.sources.exports import read_export

TOO_LONG = "too long"
BAD_NUMBER = "bad number"
DECIMAL_OVERFLOW = "decimal overflow"
BAD_TIMESTAMP = "bad timestamp"


@dataclass(frozen=True)
class Field:
    """How one raw text field becomes a typed column."""

    name: str
    kind: str = "text"  # text | int | decimal | timestamp
    unquote: bool = False  # remove every double quote
    null_text: str | None = None  # exact text that becomes NULL ('NA' or '')
    iso_time: bool = False  # 'T' becomes a space, 'Z' is dropped
    max_length: int = 250  # text only


@dataclass(frozen=True)
class ExportSpec:
    table: str  # typed table name
    export: str  # raw export name
    fields: tuple[Field, ...] = field(default_factory=tuple)


SPECS: dict[str, ExportSpec] = {
    "customers": ExportSpec(
        "customers",
        "shop_customers",
        (
            Field("customer_id"),
            Field("unique_id"),
            Field("zip_code", max_length=10),
            Field("city"),
            Field("state"),
        ),
    ),
    "orders": ExportSpec(
        "orders",
        "shop_orders",
        (
            Field("order_id"),
            Field("customer_id"),
            Field("order_status"),
            Field("delivery_time", "timestamp", null_text="NA"),
            Field("purchase_time", "timestamp"),
        ),
    ),
    "sellers": ExportSpec(
        "sellers",
        "shop_sellers",
        (
            Field("seller_id", unquote=True),
            Field("zip_code", unquote=True, max_length=5),
            Field("city"),
            Field("state", unquote=True),
        ),
    ),
    "products": ExportSpec(
        "products",
        "shop_products",
        (
            Field("product_id", unquote=True),
            Field("category"),
            Field("name_length", "int", null_text=""),
            Field("description_length", "int", null_text=""),
            Field("photos_quantity", "int", null_text=""),
            Field("weight", "decimal", null_text=""),
            Field("length", "decimal", null_text=""),
            Field("height", "decimal", null_text=""),
            Field("width", "decimal", null_text=""),
        ),
    ),
    "order_items": ExportSpec(
        "order_items",
        "shop_order_items",
        (
            Field("order_id"),
            Field("item_id", "int", null_text="NA"),
            Field("product_id", unquote=True),
            Field("seller_id", unquote=True),
            Field("shipping_limit_date", "timestamp", null_text="NA", iso_time=True),
            Field("price", "decimal", null_text="NA"),
            Field("freight_value", "decimal", null_text="NA"),
        ),
    ),
    "payments": ExportSpec(
        "payments",
        "shop_payments",
        (
            Field("order_id"),
            Field("payment_type"),
            Field("installments", "int", null_text="NA"),
            Field("payment_value", "decimal", null_text="NA"),
        ),
    ),
    "order_reviews": ExportSpec(
        "order_reviews",
        "shop_reviews",
        (
            Field("order_id", unquote=True),
            Field("review_id", null_text="NA"),
            Field("score", "int", null_text="NA"),
        ),
    ),
}

# Parents come before children, so a load order never leaves an orphan behind
# a half-finished run.
LOAD_ORDER = ("customers", "orders", "sellers", "products", "order_items", "payments", "order_reviews")


def _cleaned_sql(f: Field) -> str:
    """The field's text after its quote, sentinel and time-form rules, in that order, as SQL."""
    text = f"`{f.name}`"
    if f.unquote:
        text = f"replace({text}, '\"', '')"
    if f.null_text is not None:
        text = f"nullif({text}, '{f.null_text}')"
    if f.iso_time:
        text = f"translate({text}, 'TZ', ' ')"
    return text


def field_sql(f: Field) -> tuple[str, str]:
    """SQL for a field's typed value and for its failure reason (NULL when valid).

    Each rule is one SQL expression, so a whole table's rules cost a handful
    of calls to build and compile into the scan's generated code.
    """
    text = _cleaned_sql(f)
    if f.kind == "text":
        return text, f"CASE WHEN length({text}) > {f.max_length} THEN '{TOO_LONG}' END"
    if f.kind == "int":
        value = f"try_cast({text} AS INT)"
        return value, (
            f"CASE WHEN {text} IS NOT NULL AND (NOT {text} RLIKE r'{INT_PATTERN}' OR {value} IS NULL) "
            f"THEN '{BAD_NUMBER}' END"
        )
    if f.kind == "decimal":
        value = f"try_cast({text} AS {MONEY_TYPE})"
        return value, (
            f"CASE WHEN {text} IS NOT NULL AND NOT {text} RLIKE r'{DECIMAL_PATTERN}' THEN '{BAD_NUMBER}' "
            f"WHEN {text} IS NOT NULL AND {value} IS NULL THEN '{DECIMAL_OVERFLOW}' END"
        )
    if f.kind == "timestamp":
        value = f"try_cast({text} AS TIMESTAMP_NTZ)"
        return value, (
            f"CASE WHEN {text} IS NOT NULL AND (NOT {text} RLIKE r'{TIMESTAMP_PATTERN}' OR {value} IS NULL) "
            f"THEN '{BAD_TIMESTAMP}' END"
        )
    raise ValueError(f"unknown field kind {f.kind!r}")


def validity_sql(spec: ExportSpec) -> str:
    """SQL that is true for a row a strict typed load accepts: no field fails."""
    return " AND ".join(f"({field_sql(f)[1]}) IS NULL" for f in spec.fields)


def validity(spec: ExportSpec) -> Column:
    """:func:`validity_sql` as a column: a plain conjunction that compiles into the scan."""
    return F.expr(validity_sql(spec))


def annotate(raw: DataFrame, spec: ExportSpec, keep_raw: bool = False) -> DataFrame:
    """Typed columns of one export plus ``_failures``: an array of (column_name, raw_value, reason).

    The array is empty for a row a strict typed load would accept.  With
    ``keep_raw`` the raw fields also ride along as a ``_raw`` map.
    """
    typed = [F.expr(field_sql(f)[0]).alias(f.name) for f in spec.fields]
    structs = ", ".join(
        f"named_struct('column_name', '{f.name}', 'raw_value', `{f.name}`, 'reason', {field_sql(f)[1]})"
        for f in spec.fields
    )
    failures = F.expr(f"filter(array({structs}), x -> x.reason IS NOT NULL)").alias("_failures")
    extra = []
    if keep_raw:
        pairs = ", ".join(f"'{f.name}', `{f.name}`" for f in spec.fields)
        extra.append(F.expr(f"map({pairs})").alias("_raw"))
    return raw.select(*typed, failures, *extra)


def valid_rows(raw: DataFrame, spec: ExportSpec) -> DataFrame:
    """The typed rows a strict load accepts, in the table's column order.

    Values and failure checks are computed in one projection, so each
    field's cleaning and cast run once per row (common subexpressions are
    shared), and the filter then reads a single boolean.
    """
    typed = [F.expr(field_sql(f)[0]).alias(f.name) for f in spec.fields]
    return (
        raw.select(*typed, validity(spec).alias("_valid"))
        .filter(F.col("_valid"))
        .drop("_valid")
    )


def rejected_rows(raw: DataFrame, spec: ExportSpec) -> DataFrame:
    """Quarantine rows: table name, failure reasons and the raw fields."""
    reasons = F.expr("array_join(transform(_failures, x -> concat(x.column_name, ': ', x.reason)), '; ')")
    return (
        annotate(raw.filter(~validity(spec)), spec, keep_raw=True)
        .select(F.lit(spec.table).alias("table_name"), reasons.alias("reasons"), F.col("_raw").alias("raw"))
    )


def field_failures(raw: DataFrame, spec: ExportSpec) -> DataFrame:
    """One row per failing field: (table_name, column_name, raw_value, reason)."""
    return (
        annotate(raw.filter(~validity(spec)), spec)
        .select(F.explode("_failures").alias("f"))
        .select(F.lit(spec.export).alias("table_name"), "f.column_name", "f.raw_value", "f.reason")
    )


def load(spark: SparkSession, export_dir: str, table: str) -> DataFrame:
    """Valid typed rows of one table, read from its export in ``export_dir``."""
    spec = SPECS[table]
    return valid_rows(read_export(spark, export_dir, spec.export), spec)


def load_all(spark: SparkSession, export_dir: str) -> dict[str, DataFrame]:
    """Valid typed rows of all seven tables, keyed by table name."""
    return {name: load(spark, export_dir, name) for name in LOAD_ORDER}


def load_customers(spark: SparkSession, export_dir: str) -> DataFrame:
    """Customers as exported; rows with over-long text are left out."""
    return load(spark, export_dir, "customers")


def load_orders(spark: SparkSession, export_dir: str) -> DataFrame:
    """Orders with ``NA`` delivery times as NULL and both times as wall-clock values."""
    return load(spark, export_dir, "orders")


def load_sellers(spark: SparkSession, export_dir: str) -> DataFrame:
    """Sellers with id, zip and state unquoted; the city keeps its quotes."""
    return load(spark, export_dir, "sellers")


def load_products(spark: SparkSession, export_dir: str) -> DataFrame:
    """Products with unquoted ids and empty numbers as NULL."""
    return load(spark, export_dir, "products")


def load_order_items(spark: SparkSession, export_dir: str) -> DataFrame:
    """Order items: product and seller ids unquoted, ``NA`` as NULL, ISO times as wall-clock."""
    return load(spark, export_dir, "order_items")


def load_payments(spark: SparkSession, export_dir: str) -> DataFrame:
    """Payments with ``NA`` installments and values as NULL (the type keeps ``NA``)."""
    return load(spark, export_dir, "payments")


def load_order_reviews(spark: SparkSession, export_dir: str) -> DataFrame:
    """Reviews with unquoted order ids and ``NA`` review ids and scores as NULL."""
    return load(spark, export_dir, "order_reviews")


# Reference SQL (DuckDB dialect) for the seven typed tables, over views named
# after the raw exports.  It restates the load rules independently of the
# field specs above and is used to test the loaders; every query's reference
# SQL starts with these common table expressions.
def _fits(col: str, limit: int = 250) -> str:
    return f"coalesce(length({col}) <= {limit}, true)"


def _int_ok(expr: str) -> str:
    return f"({expr} IS NULL OR (regexp_full_match({expr}, '[+-]?[0-9]+') AND try_cast({expr} AS INTEGER) IS NOT NULL))"


def _money_ok(expr: str) -> str:
    return (
        f"({expr} IS NULL OR (regexp_full_match({expr}, '[+-]?[0-9]+([.][0-9]+)?') "
        f"AND try_cast({expr} AS DECIMAL(11,2)) IS NOT NULL))"
    )


def _time_ok(expr: str) -> str:
    return (
        f"({expr} IS NULL OR (regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"AND try_cast({expr} AS TIMESTAMP) IS NOT NULL))"
    )


TYPED_TABLES_SQL = f"""
customers AS (
  SELECT customer_id, unique_id, zip_code, city, state
  FROM shop_customers
  WHERE {_fits('customer_id')} AND {_fits('unique_id')} AND {_fits('zip_code', 10)}
    AND {_fits('city')} AND {_fits('state')}
),
orders AS (
  SELECT order_id, customer_id, order_status,
         try_cast(nullif(delivery_time, 'NA') AS TIMESTAMP) AS delivery_time,
         try_cast(purchase_time AS TIMESTAMP) AS purchase_time
  FROM shop_orders
  WHERE {_fits('order_id')} AND {_fits('customer_id')} AND {_fits('order_status')}
    AND {_time_ok("nullif(delivery_time, 'NA')")} AND {_time_ok('purchase_time')}
),
sellers AS (
  SELECT replace(seller_id, '"', '') AS seller_id, replace(zip_code, '"', '') AS zip_code,
         city, replace(state, '"', '') AS state
  FROM shop_sellers
  WHERE {_fits("replace(seller_id, '\"', '')")} AND {_fits("replace(zip_code, '\"', '')", 5)}
    AND {_fits('city')} AND {_fits("replace(state, '\"', '')")}
),
products AS (
  SELECT replace(product_id, '"', '') AS product_id, category,
         try_cast(nullif(name_length, '') AS INTEGER) AS name_length,
         try_cast(nullif(description_length, '') AS INTEGER) AS description_length,
         try_cast(nullif(photos_quantity, '') AS INTEGER) AS photos_quantity,
         try_cast(nullif(weight, '') AS DECIMAL(11,2)) AS weight,
         try_cast(nullif(length, '') AS DECIMAL(11,2)) AS length,
         try_cast(nullif(height, '') AS DECIMAL(11,2)) AS height,
         try_cast(nullif(width, '') AS DECIMAL(11,2)) AS width
  FROM shop_products
  WHERE {_fits("replace(product_id, '\"', '')")} AND {_fits('category')}
    AND {_int_ok("nullif(name_length, '')")} AND {_int_ok("nullif(description_length, '')")}
    AND {_int_ok("nullif(photos_quantity, '')")}
    AND {_money_ok("nullif(weight, '')")} AND {_money_ok("nullif(length, '')")}
    AND {_money_ok("nullif(height, '')")} AND {_money_ok("nullif(width, '')")}
),
order_items AS (
  SELECT order_id, try_cast(nullif(item_id, 'NA') AS INTEGER) AS item_id,
         replace(product_id, '"', '') AS product_id, replace(seller_id, '"', '') AS seller_id,
         try_cast(translate(nullif(shipping_limit_date, 'NA'), 'TZ', ' ') AS TIMESTAMP) AS shipping_limit_date,
         try_cast(nullif(price, 'NA') AS DECIMAL(11,2)) AS price,
         try_cast(nullif(freight_value, 'NA') AS DECIMAL(11,2)) AS freight_value
  FROM shop_order_items
  WHERE {_fits('order_id')} AND {_fits("replace(product_id, '\"', '')")} AND {_fits("replace(seller_id, '\"', '')")}
    AND {_int_ok("nullif(item_id, 'NA')")}
    AND {_time_ok("translate(nullif(shipping_limit_date, 'NA'), 'TZ', ' ')")}
    AND {_money_ok("nullif(price, 'NA')")} AND {_money_ok("nullif(freight_value, 'NA')")}
),
payments AS (
  SELECT order_id, payment_type,
         try_cast(nullif(installments, 'NA') AS INTEGER) AS installments,
         try_cast(nullif(payment_value, 'NA') AS DECIMAL(11,2)) AS payment_value
  FROM shop_payments
  WHERE {_fits('order_id')} AND {_fits('payment_type')}
    AND {_int_ok("nullif(installments, 'NA')")} AND {_money_ok("nullif(payment_value, 'NA')")}
),
order_reviews AS (
  SELECT replace(order_id, '"', '') AS order_id, nullif(review_id, 'NA') AS review_id,
         try_cast(nullif(score, 'NA') AS INTEGER) AS score
  FROM shop_reviews
  WHERE {_fits("replace(order_id, '\"', '')")} AND {_fits("nullif(review_id, 'NA')")}
    AND {_int_ok("nullif(score, 'NA')")}
)"""


def with_typed_tables(body: str, *ctes: str) -> str:
    """A full reference query: the typed-table expressions, extra ones, then ``body``."""
    return "WITH " + ",\n".join((TYPED_TABLES_SQL,) + ctes) + "\n" + body


LOAD_CUSTOMERS_SQL = with_typed_tables("SELECT * FROM customers")
LOAD_ORDERS_SQL = with_typed_tables("SELECT * FROM orders")
LOAD_SELLERS_SQL = with_typed_tables("SELECT * FROM sellers")
LOAD_PRODUCTS_SQL = with_typed_tables("SELECT * FROM products")
LOAD_ORDER_ITEMS_SQL = with_typed_tables("SELECT * FROM order_items")
LOAD_PAYMENTS_SQL = with_typed_tables("SELECT * FROM payments")
LOAD_ORDER_REVIEWS_SQL = with_typed_tables("SELECT * FROM order_reviews")
