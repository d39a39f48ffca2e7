"""Exact inner-product search against a comparison with every row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleshouse.llm import neighbours


def brute(queries: dict, data: dict, k: int) -> list[tuple]:
    width = max(map(len, [*queries.values(), *data.values()]))
    full = lambda v: [*v, *[0] * (width - len(v))]
    found = []
    for q, x in queries.items():
        scores = sorted((-sum(a * b for a, b in zip(full(x), full(y))), i) for i, y in data.items() if i != q)
        found += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(found)


@pytest.mark.parametrize("spread,pivots", [(5, 8), (200, 3), (2**28, 4)])
def test_equals_brute_force(spark, monkeypatch, spread, pivots):
    monkeypatch.setattr(neighbours, "DATA_BLOCK", 90)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 12)
    random = np.random.default_rng(spread)
    centres = random.integers(-spread, spread, (5, 6))
    data = {i: (centres[i % 5] + random.integers(-2, 3, 6)).tolist() for i in range(300)}
    data |= {1000 + i: data[7] for i in range(40)} | {2000: [1, 2], 2001: []}  # copies, a short one, an empty one
    unusable = [(3000, None), (3010, [1, None]), (None, [9, 9])]
    rows = spark.createDataFrame([*data.items(), *unusable], "id long, vector array<long>")
    found = neighbours.top_products(rows.where("id % 10 = 0"), rows, k=5, pivots=pivots).collect()
    assert sorted(map(tuple, found)) == brute({i: v for i, v in data.items() if i % 10 == 0}, data, 5)


def test_few_rows(spark):
    rows = spark.createDataFrame([(1, [1, 1]), (2, [3, 0])], "id long, vector array<long>")
    assert sorted(map(tuple, neighbours.top_products(rows, rows, k=5).collect())) == [(1, 1, 2, 3), (2, 1, 1, 3)]
    assert neighbours.top_products(rows.limit(0), rows, k=5).count() == 0


def test_whole_numbers(spark):
    vectors = [[0.5, -0.001], [float("nan")], [float("inf"), 1.0], [None, 1.0], None, []]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "id int, v array<float>")
    found = [r[0] for r in rows.orderBy("id").select(neighbours.whole_numbers("v", 256).alias("w"), F.lit(1)).collect()]
    assert found == [[128, -1], None, None, None, None, []]


def test_rows_with_the_query_s_id_take_no_place(spark):
    rows = [(1, [100, 0])] * 10 + [(i, [-i, 90]) for i in range(2, 40)]
    data = spark.createDataFrame(rows, "id long, vector array<long>")
    found = neighbours.top_products(data.where("id = 1"), data, k=3, pivots=64).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(2, -200), (3, -300), (4, -400)]


def test_queries_skip_cells_that_cannot_win(spark, monkeypatch):
    """Of forty distant clusters a query asks few, and the data is never copied."""
    sent, solve = [], neighbours.solve_in_blocks

    def counted(asks, placed, *rest):
        sent.append((asks.count(), placed.count()))
        return solve(asks, placed, *rest)

    monkeypatch.setattr(neighbours, "solve_in_blocks", counted)
    random = np.random.default_rng(1)
    centres = random.normal(size=(40, 16))
    centres *= 10_000 / np.linalg.norm(centres, axis=1)[:, None]
    data = {i: (centres[i % 40] + random.integers(-50, 51, 16)).astype(int).tolist() for i in range(2000)}
    rows = spark.createDataFrame([*data.items()], "id long, vector array<long>")
    queries = {i: v for i, v in data.items() if i % 20 == 1}
    found = neighbours.top_products(rows.where("id % 20 = 1"), rows, k=5, pivots=200).collect()
    assert sorted(map(tuple, found)) == brute(queries, data, 5)
    assert [held for _, held in sent] == [2000, 2000]
    assert sent[0][0] == 100 and sent[1][0] < 0.15 * 100 * 200
