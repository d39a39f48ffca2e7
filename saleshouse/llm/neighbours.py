"""Exact search for the vectors with the largest inner products.

Pivots divide the data into Voronoi cells, and a summary of each cell, its radius
around the pivot, bounds the score that any of its vectors can reach.  A query is
first solved in the cell that promises most.  Its k-th best score there is a floor:
only cells whose bound reaches it can hold a better vector, and the query is sent
to those alone.  The data never leaves its cell.  Large cells are split into
blocks, each small enough for one task, and queries stream past them.

How much is saved depends on the data.  In clusters most cells drop out; vectors
that all lie equally far from each other need a comparison with nearly every cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleshouse.llm.running import spread_key
from saleshouse.llm.storage import Scratch

#: Vectors to a cell on average, until there are as many cells as workers can keep pivots of.
CELL_ROWS = 2_048
MOST_PIVOTS = 4_096
#: Vectors that a task holds at once, on average; larger cells are split.
DATA_BLOCK = 16_384
#: Queries that one task compares with its block, on average at most.
QUERY_BLOCK = 1 << 20
#: Rows compared in one matrix product.
SLICE = 256
MOST_TASKS = 20_000


@dataclass
class Cells:
    """Pivots of the cells with, for each, its radius, its number of vectors, its first block and its blocks."""

    pivots: np.ndarray
    radius: np.ndarray
    rows: np.ndarray
    first: np.ndarray
    blocks: np.ndarray

    def reach(self, queries: np.ndarray) -> np.ndarray:
        """For each query and cell a score that no vector of the cell exceeds, rounding included."""
        length = np.linalg.norm(queries, axis=1)[:, None]
        spare = 1e-9 * length * (np.linalg.norm(self.pivots, axis=1) + self.radius)
        # Scores below 64 bits are reported as the smallest number, so no bound lies lower.
        return np.maximum(queries @ self.pivots.T + length * self.radius + spare, -(2.0**63))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors of whole numbers as rows, shorter ones filled with zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def _unpacked(packed: pd.Series, width: int, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(packed), kind).reshape(len(packed), width)


def _sliced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            yield batch.iloc[at : at + SLICE]


def _products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point serves as long as it holds every whole number in reach."""
    largest = lambda rows: float(np.abs(rows.astype(np.float64)).max(initial=0))
    if largest(queries) * largest(data) * queries.shape[1] < 2**53:
        return (queries.astype(np.float64) @ data.astype(np.float64).T).astype(np.int64)
    exact = queries.astype(object) @ data.astype(object).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray, k: int) -> pd.DataFrame:
    """The k best rows of ``data``, which stand in order of their ids, for each query; ties to the smaller id."""
    found = [np.zeros((3, 0), np.int64)]
    for query, score in zip(query_ids, _products(queries, data)):
        rows = np.flatnonzero(ids != query)
        if len(rows) > k:
            own = score[rows]
            least = np.partition(own, len(own) - k)[len(own) - k]
            above = np.flatnonzero(own > least)
            rows = rows[np.concatenate((above, np.flatnonzero(own == least)[: k - len(above)]))]
        found.append(np.stack((np.full(len(rows), query), ids[rows], score[rows])))
    return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["query_id", "vec_id", "score"])


def solve_in_blocks(asks: DataFrame, placed: DataFrame, tasks: int, width: int, kind: np.dtype, k: int) -> DataFrame:
    """The k best vectors of a block for every query sent there.

    Both tables have place, id and packed.  Within a place the vectors come first
    and are held; the queries follow and pass by in slices.
    """
    rows = placed.withColumn("asks", F.lit(False)).unionByName(asks.withColumn("asks", F.lit(True)))
    rows = rows.repartition(tasks, "place").sortWithinPartitions("place", "asks", "id")

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, held = None, []
        for batch in batches:
            for (place, asking), part in batch.groupby(["place", "asks"]):
                if place != current:
                    current, held = place, []
                if not asking:
                    held.append((part["id"].to_numpy(), _unpacked(part["packed"], width, kind)))
                elif held:
                    held = [tuple(np.concatenate(side) for side in zip(*held))]
                    for some in _sliced([part]):
                        yield _best(some["id"].to_numpy(), _unpacked(some["packed"], width, kind), *held[0], k)

    return rows.mapInPandas(solved, "query_id long, vec_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def top_products(queries: DataFrame, data: DataFrame, k: int, pivots: int | None = None) -> DataFrame:
    """For each query the ``k`` rows of ``data`` with the largest inner product, fewer if there are fewer.

    Both tables have id (long) and vector (array of whole numbers).  Returns
    query_id, rank from 1, vec_id and score; ties go to the smaller id.  A row
    with the query's own id is no candidate.  Vectors that are NULL or hold a NULL
    take no part, nor do rows without an id, and shorter vectors count as ending in
    zeros.  Of several queries with one id the smallest vector asks.  Scores beyond
    64 bits stop at the largest.  Without ``pivots`` their number follows the data
    up to :data:`MOST_PIVOTS`; they and one summary row for each are all that the
    driver keeps.
    """
    spark = data.sparkSession
    scratch = Scratch(spark, "neighbours")

    def whole(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))

    data, queries = whole(data), whole(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    measures = [F.count("*").alias("n"), F.max(F.size("vector")).alias("width")]
    measures += [F.min(F.array_min("vector")).alias("low"), F.max(F.array_max("vector")).alias("high")]
    sizes = [side.agg(*measures).first() for side in (data, queries)]
    if not all(s["n"] for s in sizes):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(1, *[s["width"] for s in sizes])
    # The narrowest type that holds every component.
    kind = np.min_scalar_type(min(-1, *[min(s["low"] or 0, -(s["high"] or 0) - 1) for s in sizes]))

    pivots = pivots or min(MOST_PIVOTS, max(16, sizes[0]["n"] // CELL_ROWS))
    chosen = data.select("vector").distinct().orderBy(spread_key("vector"), "vector").limit(pivots).toPandas()
    centres = _matrix(chosen["vector"], width).astype(np.float64)

    def placed_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in _sliced(batches):
            rows = _matrix(some["vector"], width)
            cell = ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
            away = np.linalg.norm(rows - centres[cell], axis=1)
            packed = [row.tobytes() for row in rows.astype(kind)]
            yield pd.DataFrame({"id": some["id"], "cell": cell, "away": away, "packed": packed})

    placed = scratch.save(data.mapInPandas(placed_rows, "id long, cell int, away double, packed binary"), "data")
    summary = placed.groupBy("cell").agg(F.max("away").alias("radius"), F.count("*").alias("n")).toPandas().sort_values("cell")
    blocks = -(-summary["n"].to_numpy() // DATA_BLOCK)
    first = np.cumsum(blocks) - blocks
    cells = Cells(centres[summary["cell"]], summary["radius"].to_numpy(), summary["n"].to_numpy(), first, blocks)
    shares = -(-sizes[1]["n"] // QUERY_BLOCK)  # of the queries; each meets its own copy of a block
    tasks = min(MOST_TASKS, int(blocks.sum()) * shares)

    layout = spark.createDataFrame(
        list(zip(summary["cell"].tolist(), first.tolist(), blocks.tolist())), "cell int, first long, blocks long"
    )
    block = F.col("first") + F.pmod(F.xxhash64("id"), "blocks")
    share = F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))
    held = placed.join(F.broadcast(layout), "cell").select("id", "packed", block.alias("block"), share.alias("share"))
    held = held.select((F.col("block") * shares + F.col("share")).alias("place"), "id", "packed")

    def sent(some: pd.DataFrame, packed: np.ndarray, wanted: np.ndarray) -> pd.DataFrame:
        """A row for each block of the cells that a query wants."""
        row, cell = np.nonzero(wanted)
        times = cells.blocks[cell]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        row, block = np.repeat(row, times), np.repeat(cells.first[cell], times) + nth
        ids = some["id"].to_numpy()[row]
        return pd.DataFrame({"place": block * shares + ids % shares, "id": ids, "packed": packed[row]})

    def home(reach: np.ndarray) -> np.ndarray:
        """Whether a cell is the one that promises most, if possible of those with enough vectors."""
        enough = cells.rows > k
        best = np.where(enough | ~enough.any(), reach, -np.inf).argmax(axis=1)
        return best[:, None] == np.arange(len(enough))

    def asked(further: bool):
        def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for some in _sliced(batches):
                rows = _matrix(some["vector"], width)
                reach = cells.reach(rows)
                wanted = home(reach)
                if further:
                    wanted = ~wanted & (reach >= some["floor"].to_numpy()[:, None])
                yield sent(some, np.array([row.tobytes() for row in rows.astype(kind)], object), wanted)

        return of

    asks = "place long, id long, packed binary"
    near = _ranked(solve_in_blocks(queries.mapInPandas(asked(further=False), asks), held, tasks, width, kind, k), k)
    near = scratch.save(near, "near")
    floors = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("floor"))
    open_queries = queries.join(floors, "id", "left").fillna(float("-inf"), "floor")
    far = solve_in_blocks(open_queries.mapInPandas(asked(further=True), asks), held, tasks, width, kind, k)
    return _ranked(near.drop("rank").unionByName(far), k)


def whole_numbers(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of every component; NULL if any is NULL or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))
