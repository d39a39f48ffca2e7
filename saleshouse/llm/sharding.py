"""Shards of like size whose documents resemble each other, cut by a k-d tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleshouse.llm.running import spread_key, with_running_total
from saleshouse.llm.storage import Scratch

#: A dimension is measured in this many steps; ties are ordered by as many steps of a hash.
STEPS = 1 << 31
#: Parts that a search for a median cuts the values into at a time.
BINS = 1024

#: What documents are told apart by.  Names are spread over their dimension by a hash.
DOCUMENT_DIMENSIONS = {
    "source": lambda: F.xxhash64("source").cast("double"),
    "lang": lambda: F.xxhash64("lang").cast("double"),
    "length": lambda: F.log1p("size"),
    "doc_id": lambda: F.col("doc_id").cast("double"),
}


def _medians(rows: DataFrame, nodes: dict[int, dict], spark) -> None:
    """Find each node's ``cut``: codes below it hold the share of the weight that its left leaves should get.

    Only the part of the values that holds the cut is looked at again, in finer
    bins, until it is one value.  One row per node comes to the driver each time.
    """
    for node in nodes.values():
        node.update(low=0, width=STEPS * STEPS // BINS, below=0, goal=node["weight"] * (node["leaves"] // 2) / node["leaves"])
    open_nodes = dict(nodes)
    while open_nodes:
        search = [(n, x["low"], x["width"], float(x["goal"]), x["below"]) for n, x in open_nodes.items()]
        searched = spark.createDataFrame(search, "node int, low long, width long, goal double, below long")
        bins = rows.join(searched, "node").withColumn("bin", F.expr("(code - low) div width"))
        bins = bins.where((F.col("code") >= F.col("low")) & (F.col("bin") < BINS))
        bins = bins.groupBy("node", "bin", "goal", "below").agg(
            F.sum("size").alias("held"), F.min("code").alias("first"), F.max("code").alias("last")
        )
        order = Window.partitionBy("node").orderBy("bin")
        reached = bins.withColumn("upto", F.col("below") + F.sum("held").over(order)).where(F.col("upto") >= F.col("goal"))
        for row in reached.groupBy("node").agg(F.min_by(F.struct("held", "first", "last", "upto"), "bin").alias("b")).collect():
            node, found = open_nodes[row["node"]], row["b"]
            before = found["upto"] - found["held"]
            if found["first"] == found["last"]:  # the cut goes to the nearer side of this value
                node["cut"] = found["first"] + (found["upto"] - node["goal"] <= node["goal"] - before)
                del open_nodes[row["node"]]
            else:
                node.update(low=found["first"], width=(found["last"] - found["first"]) // BINS + 1, below=before)


def kd_shards(rows: DataFrame, dimensions: list[str], leaves: int, scratch: Scratch) -> DataFrame:
    """Add ``shard``, from 0 to ``leaves`` - 1, to rows with a ``size``, a spread ``place`` and numeric dimensions.

    A node is split along the dimension in which it is widest, compared with all
    rows, at the weighted median (or the share that an odd number of leaves
    asks for).  Rows with equal values are parted by ``place``.
    """
    spark = rows.sparkSession
    ends = [f(F.coalesce(d, F.lit(0.0))).alias(f"{n}_{i}") for i, d in enumerate(dimensions) for n, f in (("min", F.min), ("max", F.max))]
    whole = rows.agg(F.sum("size").alias("weight"), *ends).first()
    kept = [c for c in rows.columns if c not in dimensions]

    def scaled(i: int) -> Column:
        low, high = whole[f"min_{i}"] or 0.0, whole[f"max_{i}"] or 0.0
        return (F.coalesce(dimensions[i], F.lit(0.0)) - low) / ((high - low) or 1.0)

    # From here on a node is named by its first leaf, so that a leaf's node is its shard.
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    current = rows.select(*kept, *[scaled(i).alias(a) for i, a in enumerate(axes)], F.lit(0).alias("node"))
    current, level, size_of = scratch.save(current, "level-0"), 0, {0: leaves}
    while any(n > 1 for n in size_of.values()):
        spread = [(F.max(a) - F.min(a)).alias(a) for a in axes]
        stats = current.groupBy("node").agg(F.sum("size").alias("weight"), *spread).collect()
        nodes = {
            r["node"]: {
                "leaves": size_of[r["node"]],
                "weight": r["weight"],
                "axis": max(range(len(axes)), key=lambda i: r[axes[i]]),
            }
            for r in stats
            if size_of[r["node"]] > 1
        }
        chosen = spark.createDataFrame([(n, x["axis"]) for n, x in nodes.items()], "node int, axis int")
        value = F.element_at(F.array(*axes), F.col("axis") + 1)
        code = F.shiftleft(F.floor(value * (STEPS - 1)).cast("long"), 31) + F.col("place").bitwiseAND(F.lit(STEPS - 1))
        coded = scratch.save(current.join(chosen, "node", "left").withColumn("code", code).drop("axis"), f"coded-{level}")
        _medians(coded.where(F.col("code").isNotNull()).select("node", "code", "size"), nodes, spark)
        cuts = spark.createDataFrame([(n, x["cut"], x["leaves"] // 2) for n, x in nodes.items()], "node int, cut long, step int")
        moved = F.col("node") + F.when(F.col("code") >= F.col("cut"), F.col("step")).otherwise(0)
        level += 1
        current = scratch.save(coded.join(cuts, "node", "left").withColumn("node", moved).drop("cut", "step", "code"), f"level-{level}")
        scratch.drop(f"coded-{level - 1}")
        scratch.drop(f"level-{level - 1}")
        size_of = {
            first: n
            for node, leaves_here in size_of.items()
            for first, n in (
                ((node, leaves_here // 2), (node + leaves_here // 2, leaves_here - leaves_here // 2))
                if leaves_here > 1
                else ((node, 1),)
            )
        }
    return current.select(*kept, F.col("node").alias("shard"))


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Put every document into a shard of nearly equal bytes; give ``shards`` or ``target_bytes``.

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32, shard and
    slot, the document's place in its shard without gaps.  Shards are boxes in the
    space of source, language, length and doc_id.  NULLs lie at one end of a
    dimension, a NULL text is empty, and repeated rows are documents of their own.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    text = F.coalesce("text", F.lit(""))
    measured = docs.select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        spread_key("doc_id", "text").alias("place"),
    )
    names = [f"dimension_{name}" for name in DOCUMENT_DIMENSIONS]
    rows = measured.select(
        "doc_id", "size", "text_crc32", "place", *[of().alias(n) for n, of in zip(names, DOCUMENT_DIMENSIONS.values())]
    )
    rows = scratch.save(rows, "documents")
    if shards is None:
        shards = max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    placed = kd_shards(rows, names, shards, scratch).withColumn("one", F.lit(1))
    ordered = with_running_total(placed, ["shard"], "place", "one", "slot", ties=["doc_id", "text_crc32"])
    return ordered.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))
