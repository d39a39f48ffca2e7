"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared through an embedding: the 64 bits are cut into 32
segments of two, and a fingerprint becomes the vector of its segments' bit
counts.  The Manhattan distance of two such vectors never exceeds the number of
differing bits, so pairs within ``k`` bits are found among pairs within
Manhattan distance ``k``.  For that range join the segments are grouped into
``k + a`` bands.  The distance adds up over the bands, so two vectors within
``k`` agree wholly in at least ``a`` bands and meet in the grid cell that those
bands' counts name.  Near fingerprints that meet there have the same bits in these
bands too, so a cell is sorted by them and falls into groups; within a group the
exact number of differing bits decides.  ``a`` grows with the logarithm of the
number of fingerprints, so that groups stay small however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from saleshouse.llm.components import connected_components
from saleshouse.llm.storage import Scratch
from saleshouse.llm.words import shingle_hashes

SEGMENTS = 32
#: Fewest bands in which a near pair must agree; more make cells smaller and their number larger.
AGREEING = 3
#: In groups up to this size all members are compared at once.
SMALL_GROUP = 16
#: Rows gathered before their groups are compared; a session's batches may be much shorter.
GATHERED = 1 << 16
LOW_BITS = 0x5555555555555555


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash as a signed 64-bit integer: a bit is set if over half the shingle hashes have it set."""
    hashes = shingle_hashes(text, shingle)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(text: Column | str, shingle: int) -> Column:
    """Fingerprint of each text; zero for NULL and for a text without words."""

    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of((F.col(text) if isinstance(text, str) else text).cast("binary"))


def agreeing_bands(bits: int, fingerprints: int) -> int:
    """Bands to agree in, so that they hold a bit for each doubling of the number of fingerprints."""
    fitting = (a for a in range(AGREEING, SEGMENTS - bits) if 2 * SEGMENTS * a >= (bits + a) * fingerprints.bit_length())
    return next(fitting, SEGMENTS - bits)


def band_masks(bits: int, agreeing: int = AGREEING) -> list[int]:
    """For every choice of bands that a near pair may agree in, the bits of their segments (signed)."""
    bands = np.array_split(np.arange(SEGMENTS), bits + agreeing)
    masks = [sum(3 << (2 * int(s)) for b in chosen for s in b) for chosen in combinations(bands, agreeing)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a signed integer it would count the absolute value


def spanning_links(members: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever near pairs connect in one group, at most one per member.

    Each visited member is compared with those not reached yet, so a group full
    of near copies takes one comparison per member and yields one link each.
    """
    waiting = members
    while len(waiting):
        frontier, waiting = [waiting[:1]], waiting[1:]
        while frontier and len(waiting):
            for one in frontier.pop():
                near = differing(waiting, one) <= bits
                if near.any():
                    reached, waiting = waiting[near], waiting[~near]
                    yield np.full(len(reached), one), reached
                    frontier.append(reached)


def group_starts(rows: np.ndarray) -> np.ndarray:
    """Where a new cell or, within a cell, other bits begin in sorted rows of cell, same bits and fingerprint."""
    return np.flatnonzero(np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))[: len(rows)])


def near_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links a, b between distinct fingerprints that connect all pairs within ``bits`` bits."""
    low = F.col("fp").bitwiseAND(F.lit(LOW_BITS))
    high = F.shiftrightunsigned("fp", 1).bitwiseAND(F.lit(LOW_BITS))
    # Bit count of each two-bit segment, in place: 2 if both are set, 1 if one is.
    counts = F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))
    masks = F.array(*[F.lit(m).cast("long") for m in band_masks(bits, agreeing_bands(bits, prints.count()))])
    agreed = F.col("counts").bitwiseAND(F.col("mask"))
    cells = (
        prints.select("fp", counts.alias("counts"), F.posexplode(masks).alias("band", "mask"))
        .select(F.xxhash64("band", agreed).alias("cell"), F.col("fp").bitwiseAND(F.col("mask")).alias("same"), "fp")
        .repartition("cell")
        .sortWithinPartitions("cell", "same")
    )

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, waiting = [np.zeros((0, 3), np.int64)], 0  # first in it is the last group, which may go on
        for batch in batches:
            held.append(batch[["cell", "same", "fp"]].to_numpy())
            waiting += len(batch)
            if waiting < GATHERED:
                continue
            rows, waiting = np.concatenate(held), 0
            last = group_starts(rows)[-1]
            held = [rows[last:]]
            yield linked(rows[:last])
        yield linked(np.concatenate(held))

    def linked(rows: np.ndarray) -> pd.DataFrame:
        fp, starts = rows[:, 2], group_starts(rows)
        sizes = np.diff(np.append(starts, len(rows)))
        group, small = np.repeat(np.arange(len(sizes)), sizes), np.repeat(sizes <= SMALL_GROUP, sizes)
        found = [(fp[:0], fp[:0])]
        for step in range(1, min(SMALL_GROUP, len(rows))):
            near = (group[step:] == group[:-step]) & small[step:] & (differing(fp[step:], fp[:-step]) <= bits)
            found.append((fp[:-step][near], fp[step:][near]))
        for i in np.flatnonzero(sizes > SMALL_GROUP):
            found += spanning_links(fp[starts[i] : starts[i] + sizes[i]], bits)
        a, b = (np.concatenate(side) for side in zip(*found))
        return pd.DataFrame({"a": a, "b": b}).drop_duplicates()

    return cells.mapInPandas(links, "a long, b long").distinct()


def _grouped(docs: DataFrame, shingle: int, bits: int) -> DataFrame:
    """Columns doc_id, text_hash, fp, root (smallest fingerprint of the group) and component_id for every row."""
    scratch = Scratch(docs.sparkSession, "simhash")
    printed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprints("text", shingle).alias("fp"))
    printed = scratch.save(printed, "fingerprints")
    prints = scratch.save(printed.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected_components(near_links(prints, bits), scratch)
    rooted = prints.join(roots, prints["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return printed.join(rooted.select("fp", "root").join(firsts, "root"), "fp")


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints link at ``bits`` or fewer differing bits.

    Returns doc_id, fp (signed 64-bit) and component_id, the smallest doc_id that
    links lead to, itself included.  Every row of ``docs`` gives one row.  Texts
    that are NULL or have no word have fingerprint zero and are linked like any
    other.  A NULL doc_id names no group unless its whole group has none.  Copies
    share a fingerprint and are compared once.
    """
    return _grouped(docs, shingle, bits).select("doc_id", "fp", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """One document of each group of :func:`near_duplicates`, with all its columns: the one with the smallest doc_id.

    A document without a doc_id stays only if its whole group has none.  Of rows
    that agree in doc_id and text one stays.
    """
    member = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    kept = _grouped(docs, shingle, bits).groupBy("root").agg(F.min(member).alias("kept"))
    kept = kept.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"))
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["kept_hash"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
