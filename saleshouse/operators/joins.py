"""A join that shares out keys with very many rows."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it has more than this share of a side's rows, so at most
# 1 / HOT_SHARE keys of a side can be hot, and more rows than one task takes easily.
HOT_SHARE = 1e-4
HOT_ROWS = 100_000


# Keys are first counted by this many hash values; on average one has a 65,536th of the rows.
BUCKETS = 1 << 16


def hot_keys(sides: list[DataFrame], hot_rows: int) -> list[dict]:
    """For each one-column table its hot keys, and into how many parts their rows should be split.

    One job counts the keys of all tables by a hash, which needs no shuffle of the
    keys.  Only hash values with as many rows as a hot key are looked into.  NULL
    joins nothing and isn't listed.
    """
    bucket = lambda side: F.pmod(F.xxhash64(side.columns[0]), F.lit(BUCKETS)).cast("int")
    hashed = [side.dropna().select(F.lit(i).alias("side"), bucket(side).alias("bucket")) for i, side in enumerate(sides)]
    counts = functools.reduce(DataFrame.unionAll, hashed).groupBy("side", "bucket").agg(F.count(F.lit(1)).alias("n"))
    full = F.collect_list(F.when(F.col("n") > hot_rows, F.struct("bucket", "n")))
    found: list[dict] = [{} for _ in sides]
    for i, total, buckets in counts.groupBy("side").agg(F.sum("n"), full).collect():
        most = max(hot_rows, int(total * HOT_SHARE))
        looked_into = [b["bucket"] for b in buckets if b["n"] > most]
        if looked_into:
            rows = sides[i].where(bucket(sides[i]).isin(looked_into)).dropna().groupBy(*sides[i].columns).count()
            found[i] = {key: -(-n // most) for key, n in rows.where(F.col("count") > most).collect()}
    return found


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_keys: DataFrame | None = None,
    right_keys: DataFrame | None = None,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Inner equi-join on ``key`` that splits hot keys of either side over several tasks.

    A hot key's rows are dealt out in as many parts as their number asks for,
    and the other side's rows of that key are copied for each part.  All other
    keys join as usual, and with no hot key this is the plain join.
    ``left_keys`` and ``right_keys`` are cheaper tables that hold the sides'
    keys in one column each, to count them in.  A side with a column
    ``row_number`` is dealt out by it; otherwise by the order of its rows.
    """
    sides = [keys if keys is not None else side.select(key) for side, keys in ((left, left_keys), (right, right_keys))]
    parts = hot_keys(sides, hot_rows)
    hot = parts[0].keys() | parts[1].keys()
    if not hot:
        return left.join(right, key).drop("row_number")
    listed = [(k, parts[0].get(k, 1), parts[1].get(k, 1)) for k in hot]
    kind = left.schema[key].dataType.simpleString()
    splits = F.broadcast(left.sparkSession.createDataFrame(listed, f"`{key}` {kind}, left_parts long, right_parts long"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        number = F.col("row_number") if "row_number" in side.columns else F.monotonically_increasing_id()
        numbered = side.withColumn("row_number", number).join(splits, key, "left")
        own_part = F.pmod("row_number", F.coalesce(f"{own}_parts", F.lit(1)))
        other_parts = F.sequence(F.lit(0), F.coalesce(f"{other}_parts", F.lit(1)) - 1)
        return (
            numbered.withColumn(f"{own}_part", own_part)
            .withColumn(f"{other}_part", F.explode(other_parts))
            .drop("row_number", "left_parts", "right_parts")
        )

    both = dealt(left, "left", "right").join(dealt(right, "right", "left"), [key, "left_part", "right_part"])
    return both.drop("left_part", "right_part")
