"""Packing documents into training sequences of equal capacity with little left over.

Lengths are whole numbers up to the capacity, so a count per length says all
that a packing needs to know, however many documents there are.  The plan is
made from these counts: long documents are cut into groups of like size, every
length is rounded up to its group's largest, and a linear program over the few
rounded sizes finds which combinations fill the fewest sequences.  Real lengths
then take the places of the rounded ones, and everything else goes, from long to
short, to the fullest sequence that still has room.

The plan lists whole blocks of documents: "the next 500 of length 120 go, four
to a sequence, to sequences 9000 to 9124 from position 1500".  Spark numbers the
documents of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleshouse.llm.running import spread_key, with_running_total
from saleshouse.llm.storage import Scratch
from saleshouse.llm.token_blocks import AT_ONCE, encoder
from saleshouse.llm.words import slices

#: Lengths above this share of the capacity are planned in groups, the rest fills gaps.
LONG = 1 / 8
GROUPS = 60
#: Shares of the planned combinations that are tried.
SHARES = (1, 0.9, 0.7, 0.4, 0.1, 0.02)

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Block(NamedTuple):
    """``count`` documents of one length, from number ``first`` on, ``each`` of them side by side per sequence."""

    length: int
    first: int
    count: int
    each: int
    sequence: int
    offset: int


def best_combination(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each size so that the prices add up to the most within the capacity."""
    value = np.zeros(capacity + 1)
    steps = []
    for _ in range(capacity // int(sizes.min())):
        better, choice = value.copy(), np.full(capacity + 1, -1)
        for i, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
            offer = value[: capacity + 1 - size] + price
            gain = offer > better[size:] + 1e-12
            better[size:][gain] = offer[gain]
            choice[size:][gain] = i
        steps.append(choice)
        value = better
    taken, room = np.zeros(len(sizes), np.int64), capacity
    for choice in reversed(steps):
        if choice[room] >= 0:
            taken[choice[room]] += 1
            room -= int(sizes[choice[room]])
    return taken


def combinations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Combinations of sizes and how many sequences to fill with each, by linear programming.

    Starting with sequences of one size each, the combination that the present
    prices value most replaces one in use, until none is worth more than a
    sequence.  Numbers are rounded down; what is left over has no place yet.
    """
    used = np.diag(capacity // sizes).astype(float)
    amount = demand / used.diagonal()
    for _ in range(100 * len(sizes)):  # every step is a valid plan, so the bound only ends rounding trouble
        new = best_combination(sizes, np.linalg.solve(used.T, np.ones(len(sizes))), capacity)
        if new @ np.linalg.solve(used.T, np.ones(len(sizes))) <= 1 + 1e-7:
            break
        change = np.linalg.solve(used, new.astype(float))
        limit = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(limit.argmin())
        amount = np.maximum(amount - limit[out] * change, 0)
        amount[out] = limit[out]
        used[:, out] = new
    return [(used[:, i].astype(np.int64), int(amount[i] + 1e-6)) for i in range(len(sizes)) if amount[i] >= 1 - 1e-6]


class _Plan:
    """The blocks placed so far, the documents left of each length and the room left in sequences."""

    def __init__(self, counts: np.ndarray):
        self.capacity = len(counts) - 1
        self.left = counts.astype(np.int64)
        self.placed = np.zeros(len(counts), np.int64)
        self.blocks: list[Block] = []
        self.sequences = 0
        self.room: list[list[tuple[int, int]]] = [[] for _ in counts]
        self.has_room = np.zeros(len(counts), bool)

    def put(self, length: int, count: int, each: int, sequence: int, offset: int) -> None:
        self.blocks.append(Block(length, int(self.placed[length]), count, each, sequence, offset))
        self.placed[length] += count
        self.left[length] -= count

    def leave(self, room: int, sequence: int, count: int) -> None:
        """Note that ``count`` sequences have ``room`` left at their end."""
        if room and count:
            self.room[room].append((sequence, count))
            self.has_room[room] = True

    def longest(self, most: int, taken: list[int]) -> int:
        """The longest length up to ``most`` of which more documents are left than ``taken`` holds; 0 if none is."""
        lengths = np.flatnonzero(self.left[: most + 1])[::-1]
        return next((n for n in lengths.tolist() if self.left[n] > taken.count(n)), 0)

    def fill(self, sizes: list[int], times: int) -> None:
        """Open ``times`` sequences for one combination of rounded sizes, the largest first.

        Each place takes the longest document that its size allows, the last one
        the longest that really fits, so that little of the rounding is lost.
        """
        while times:
            real: list[int] = []
            for size in sizes[:-1]:
                real.append(self.longest(size, real))
            real.append(self.longest(self.capacity - sum(real), real))
            real = [n for n in real if n]
            if not real:
                return
            count = min(times, *(int(self.left[n]) // real.count(n) for n in real))
            offset = 0
            for length in real:
                self.put(length, count, 1, self.sequences, offset)
                offset += length
            self.leave(self.capacity - offset, self.sequences, count)
            self.sequences += count
            times -= count

    def best_fit(self, length: int) -> None:
        """Put all remaining documents of a length where least room is left over, or into new sequences."""
        while self.left[length]:
            left, open_room = int(self.left[length]), self.has_room[length:]
            room = length + int(open_room.argmax()) if open_room.any() else self.capacity
            if self.room[room]:
                sequence, count = self.room[room].pop()
                self.has_room[room] = bool(self.room[room])
            else:
                sequence, count = self.sequences, -(-left // (room // length))
                self.sequences += count
            each = min(room // length, left)
            full = min(count, left // each)
            self.put(length, full * each, each, sequence, self.capacity - room)
            self.leave(room - each * length, sequence, full)
            if full < count and left > full * each:
                rest = left - full * each
                self.put(length, rest, rest, sequence + full, self.capacity - room)
                self.leave(room - rest * length, sequence + full, 1)
                full += 1
            self.leave(room, sequence + full, count - full)


def packing_plan(counts: np.ndarray) -> list[Block]:
    """Places for ``counts[n]`` documents of each length n; the capacity is the largest length listed.

    Filling every planned sequence is best where few short documents are there
    to fill gaps.  With many of them it is better to leave more to the best fit, so
    plans with several shares of the combinations are made and the one with
    the fewest sequences is taken.
    """
    capacity, found = len(counts) - 1, []
    long = np.flatnonzero(counts * (np.arange(capacity + 1) > capacity * LONG))[::-1]
    if len(long):
        total = np.cumsum(counts[long])
        first = np.flatnonzero(np.diff((total - counts[long]) * GROUPS // total[-1], prepend=-1))
        found = combinations(long[first], np.add.reduceat(counts[long], first), capacity)
    best = None
    for share in SHARES:
        plan = _Plan(counts)
        for taken, times in found:
            plan.fill(np.repeat(long[first], taken).tolist(), int(times * share))
        for length in range(capacity, 0, -1):
            plan.best_fit(length)
        if best is None or plan.sequences < best.sequences:
            best = plan
    return best.blocks


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int | None = None) -> DataFrame:
    """Columns doc_id, piece, start, length, ids_crc32: the token ids of every text in pieces of at most ``capacity``.

    ``end_id`` is appended to each document if given.  Only documents beyond the
    capacity are cut; all their pieces but the first are full.  ``start`` counts
    the document's ids before the piece, ``ids_crc32`` is the checksum of its ids as
    little-endian uint32.  A NULL text counts as empty; a document without any id
    has no piece.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = encoder(definition.value)
        for rows in (part for whole in batches for part in slices(whole, whole["text"].map(len), AT_ONCE)):
            found = []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                ids = coder.encode(text) + end
                n = len(ids) // 4
                starts = [0, *range((n - 1) % capacity + 1, n, capacity)] if n else []
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    found.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            yield pd.DataFrame(found, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, PIECES)


def pack_pieces(pieces: DataFrame, capacity: int, scratch: Scratch) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece goes, in few sequences of at most ``capacity``.

    ``pieces`` are rows as :func:`token_pieces` returns them, of lengths from 1 to
    ``capacity``.  Sequences have no gap before their end.  Repeated rows are
    pieces of their own.  The driver sees one count per length and plans from
    these; its plan, too, grows with the capacity and not with the rows.
    """
    stored = scratch.save(pieces.withColumn("place", spread_key("doc_id", "piece", "start")), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in stored.groupBy("length").count().collect():
        if not 0 < length <= capacity:
            raise ValueError(f"a piece of length {length} does not fit into {capacity}")
        counts[length] = n
    plan = F.broadcast(
        pieces.sparkSession.createDataFrame(
            pd.DataFrame(packing_plan(counts), columns=[f"block_{f}" for f in Block._fields], dtype="int64"),
            ", ".join(f"block_{f} long" for f in Block._fields),
        )
    )
    ranked = with_running_total(
        stored.withColumn("one", F.lit(1)), ["length"], "place", "one", "number", ties=["doc_id", "piece", "ids_crc32"]
    )
    within = F.col("number") - F.col("block_first")
    here = (F.col("length") == F.col("block_length")) & (within >= 0) & (within < F.col("block_count"))
    return ranked.join(plan, here).select(
        *pieces.columns,
        (F.col("block_sequence") + F.floor(within / F.col("block_each"))).alias("sequence_id"),
        (F.col("block_offset") + within % F.col("block_each") * F.col("length")).alias("offset"),
    )
