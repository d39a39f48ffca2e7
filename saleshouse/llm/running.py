"""Running totals over a whole table without sorting it in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Key ranges per group; each is sorted on its own.
RANGE_BITS = 12


def spread_key(*columns: Column | str) -> Column:
    """A hash of the columns that spreads rows evenly over the 64-bit integers."""
    return F.xxhash64(F.lit("spread"), *columns)


def with_running_total(
    rows: DataFrame, groups: list[str], key: str, value: str, out: str, ties: list[str] | None = None
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the group that come earlier by ``key``.

    ``key`` must come from :func:`spread_key`.  Its leading bits cut every group
    into ranges of like size; the ranges' sums are added up over a small table
    and only rows of one range are sorted together, so a group that holds most
    of the table is still shared out.  NULL is a group like any other.
    """
    ranged = rows.withColumn("key_range", F.shiftright(key, 64 - RANGE_BITS))
    by = [*groups, "key_range"]
    before = Window.partitionBy(*groups).orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(*by)
        .agg(F.sum(value).alias("range_sum"))
        .select(*[F.col(c).alias(f"start_{c}") for c in by], F.sum("range_sum").over(
            before if groups else Window.orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("range_start"))
    )
    same = [ranged[c].eqNullSafe(starts[f"start_{c}"]) for c in by]
    within = Window.partitionBy(*by).orderBy(key, *(ties or [])).rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce("range_start", F.lit(0)) + F.coalesce(F.sum(value).over(within), F.lit(0))
    return ranged.join(starts, same).withColumn(out, total).select(*rows.columns, out)
