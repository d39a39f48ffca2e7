"""Erasing the personal data of people who ask for it from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleshouse.plans import build
from saleshouse.sources.warehouse import Warehouse

PERSONAL = ("unique_id", "zip_code", "city", "state")
#: Tables that hold persons' data or are made from it.
ERASED_TABLES = ("sales", "dim_customers", "fact_orders", "rejected_rows", "malformed_lines", "customers")


def without_persons(customers: DataFrame, persons: DataFrame) -> DataFrame:
    """All customer rows; those of ``persons`` keep only their customer_id."""
    asked = persons.select("unique_id").dropna().distinct().withColumn("asked", F.lit(True))
    kept = [F.when(F.col("asked").isNull(), F.col(c)).alias(c) for c in PERSONAL]
    return customers.join(asked, "unique_id", "left").select("customer_id", *kept)


def erase_persons(wh: Warehouse, persons: DataFrame) -> None:
    """Erase the people whose ``unique_id`` is in ``persons`` from every stored table.

    Their accounts, orders and sales stay, without a person or an address.  The
    sales rows of their orders are built again, so repeated account ids are
    treated as in a full build.  Quarantined customer rows and malformed customer
    lines that name them go.  NULL names nobody, and an unknown person changes nothing.

    ``persons`` is read several times and should be a stored table.  The customers
    table, which tells whose orders are meant, changes last: after a failure, run
    the job again.  Running it twice changes nothing more.

    Earlier copies written by ``wh`` are deleted, so no other query may be reading
    these tables.  Copies by earlier jobs are listed by ``Warehouse.superseded`` and
    are left to whoever runs the warehouse, as are order batches kept for retries.
    """
    persons = persons.select("unique_id").dropna().distinct()
    tables = wh.tables(build.BASE_TABLES)
    accounts = tables["customers"].join(persons, "unique_id", "left_semi").select("customer_id").distinct()
    tables["customers"] = without_persons(tables["customers"], persons)
    if wh.exists("sales"):
        build.rebuild_orders(wh, tables["orders"].join(accounts, "customer_id", "left_semi"), tables)
        build.publish_marts(wh)
    if wh.exists("fact_orders"):
        build.store_star_schema(wh, wh.table("sales"))

    rejected = wh.table("rejected_rows").where(F.col("table_name") == "customers")
    named = F.col("raw")["unique_id"] == persons["unique_id"]
    wh.replace_partitions("rejected_rows", rejected.join(persons, named, "left_anti"), ["customers"])
    if wh.exists("malformed_lines"):
        lines = wh.table("malformed_lines").where(F.col("table_name") == "customers")
        fields = F.explode(F.array_union(F.split("line", ","), F.split(F.replace("line", F.lit('"')), ",")))
        naming = lines.select("line", fields.alias("unique_id")).join(persons, "unique_id", "left_semi")
        wh.replace_partitions("malformed_lines", lines.join(naming.select("line").distinct(), "line", "left_anti"), ["customers"])

    wh.replace("customers", tables["customers"])
    for name in ERASED_TABLES:
        wh.remove_superseded(name)


# Reference SQL (DuckDB dialect) over the typed tables of ``saleshouse.sources.loaders.TYPED_TABLES_SQL``
# and the resolved requests of ``saleshouse.operators.orders.RESOLVED_REQUESTS_CTE_SQL``.
ERASED_CUSTOMERS_SQL = """
SELECT c.customer_id,
       CASE WHEN a.unique_id IS NULL THEN c.unique_id END AS unique_id,
       CASE WHEN a.unique_id IS NULL THEN c.zip_code END AS zip_code,
       CASE WHEN a.unique_id IS NULL THEN c.city END AS city,
       CASE WHEN a.unique_id IS NULL THEN c.state END AS state
FROM customers c
LEFT JOIN (SELECT DISTINCT unique_id FROM resolved WHERE known_person AND NOT known_product) a
  ON a.unique_id = c.unique_id"""
