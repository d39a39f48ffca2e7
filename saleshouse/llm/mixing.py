"""Mixing sources to target weights, measured in words."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleshouse.llm.running import spread_key, with_running_total
from saleshouse.llm.storage import Scratch
from saleshouse.llm.words import word_count


def share_out(sizes: dict[str | None, int], weights: dict[str | None, float], most: float) -> dict[str | None, float]:
    """Divide the sum of all sizes among the sources by weight.

    No source gets more than ``most`` times its own size; what it can't take
    goes to the others by weight, until none is above.
    """
    targets = {source: 0.0 for source in sizes}
    left, free = float(sum(sizes.values())), {s for s in sizes if weights[s] > 0}
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * unit > most * sizes[s]}
        for s in full or free:
            targets[s] = float(most * sizes[s]) if full else weights[s] * unit
        if not full:
            break
        left -= sum(targets[s] for s in full)
        free -= full
    return targets


def cycle_weights(sources: Iterable[str | None], cycle: tuple[float, ...]) -> dict[str | None, float]:
    """Give the sources, by code point and with NULL last, the weights of ``cycle`` in turn."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {source: cycle[i % len(cycle)] for i, source in enumerate(ordered)}


def mix_sources(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """How many words of each document a mix by source weight takes.

    Every document gets a hash-random place in its source.  A source whose
    target is above its size is taken whole as often as fits; the rest of the
    target is filled in random order and cut at the exact word.  Reruns agree.

    Returns doc_id, source, size (words), source_size, target (words the source
    should give), taken (words taken, repeats counted), whole (how often the
    source is taken whole) and place (the document's random place).
    NULL texts have size 0; NULL is a source of its own; rows with equal doc_id
    are separate documents; an empty table gives an empty result.

    Only one total per source comes to the driver.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    sized = scratch.save(
        docs.select("doc_id", "source", word_count("text").alias("size"), spread_key("doc_id", "text").alias("place")), "sizes"
    )
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = share_out(sizes, cycle_weights(sizes, cycle), most)
    plan = docs.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s]) for s in sizes], "mix_source string, source_size long, target double"
    )
    budget = F.floor("target")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    ordered = with_running_total(sized, ["source"], "place", "size", "before", ties=["doc_id", "size"])
    rest = F.greatest(F.lit(0), budget - F.col("whole") * F.col("source_size") - F.col("before"))
    return (
        ordered.join(plan, F.col("source").eqNullSafe(F.col("mix_source")))
        .withColumn("whole", whole)
        .withColumn("rest", rest)
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            (F.col("whole") * F.col("size") + F.least("size", "rest")).cast("long").alias("taken"),
            "whole",
            "place",
        )
    )


def mix_documents(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """The mix of :func:`mix_sources` as whole documents: each row as often as the mix takes it.

    Documents that the mix leaves out are gone.  The one at a source's cut stays
    whole.  What a source gives is told by one place in its random order, so the
    texts need no shuffle.  Documents without words give nothing to a mix of
    words and are left out.
    """
    mixed = mix_sources(docs, cycle, most)
    partly = F.when(F.col("taken") > F.col("whole") * F.col("size"), F.col("place"))
    cuts = mixed.groupBy(F.col("source").alias("cut_source")).agg(F.max("whole").alias("whole"), F.max(partly).alias("cut"))
    again = F.coalesce((spread_key("own.doc_id", "own.text") <= F.col("cut")).cast("int"), F.lit(0))
    copies = F.when(word_count("own.text") > 0, F.col("whole").cast("int") + again).otherwise(0)
    # The documents' columns travel in one, so that none of them clashes with those of the cuts.
    own = docs.select(F.struct(*docs.columns).alias("own"))
    repeated = own.join(F.broadcast(cuts), F.col("own.source").eqNullSafe(F.col("cut_source")))
    return repeated.withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies))).select("own.*")
