"""Tables that follow the sales table month by month: stored marts and price summaries.

Each reader of the sales notes which folders it has read.  A month whose folders
have changed since then is worked out again, whatever job changed it, and the
others stay.  The note is written last, so a run that fails is simply repeated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleshouse.operators import parts
from saleshouse.sources.warehouse import MART_NAMES, NULL_PARTITION, PARTITIONED, Warehouse, in_partitions

PARTS = ("seller_parts", "customer_parts")


def _by_month(folders: list[str]) -> dict[int | None, set[str]]:
    """The folders of a table split by purchase month, by that month."""
    found = defaultdict(set)
    for folder in folders:
        value = folder.rpartition("=")[2]
        found[None if value == NULL_PARTITION else int(value)].add(folder)
    return found


def follow_sales(wh: Warehouse, reader: str, tables: Callable[[DataFrame], dict[str, DataFrame]]) -> list[int | None]:
    """Bring a reader's tables up to date with the stored sales; returns the months that were worked out.

    ``tables`` makes the reader's tables, by name, from the sales of some months.
    """
    folders = wh.folders("sales") or []
    seen = [r["folder"] for r in wh.table("months_read").where(F.col("reader") == reader).collect()]
    old, new = _by_month(seen), _by_month(folders)
    changed = [month for month in old.keys() | new.keys() if old.get(month) != new.get(month)]
    if changed:
        column = PARTITIONED["sales"][0]
        sales = wh.stored("sales").where(in_partitions(column, changed)).drop(column)
        for name, rows in tables(sales).items():
            wh.replace_partitions(name, rows, changed)
    return changed


def note_read(wh: Warehouse, reader: str, folders: list[str]) -> None:
    """Remember the sales folders that a reader's tables stand for."""
    rows = wh.spark.createDataFrame([(reader, f) for f in folders], wh.schema("months_read"))
    wh.replace_partitions("months_read", rows, [reader])


def update_marts(wh: Warehouse) -> list[int | None]:
    """Store the four marts for the present sales, as tables that any session can read.

    Only months whose sales changed are read.  Returns these months; without any,
    nothing is written.
    """
    folders = wh.folders("sales") or []
    changed = follow_sales(wh, "mart_parts", parts.month_parts)
    if changed or not all(map(wh.exists, MART_NAMES)):
        for name, rows in parts.marts_of_parts(wh.tables(PARTS)).items():
            wh.replace(name, rows)
        note_read(wh, "mart_parts", folders)
    return changed


def stored_marts(wh: Warehouse) -> DataFrame:
    """All rows of the stored marts with their mart's name; columns that a mart lacks are NULL."""
    rows = None
    for name in MART_NAMES:
        mart = wh.table(name).withColumn("mart", F.lit(name))
        rows = mart if rows is None else rows.unionByName(mart, allowMissingColumns=True)
    return rows.select(
        "mart", "seller_id", "product_id", "customer_id", "category", "seller_state", "quantity", "price", "revenue", "review_count", "review"
    )


def update_price_summaries(wh: Warehouse) -> list[int | None]:
    """Store a summary of prices per category and month; only months whose sales changed are read."""
    folders = wh.folders("sales") or []
    changed = follow_sales(wh, "prices", lambda sales: {"price_summaries": parts.price_summaries(sales)})
    if changed:
        note_read(wh, "prices", folders)
    return changed
