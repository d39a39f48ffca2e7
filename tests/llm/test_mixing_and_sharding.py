"""Source mixes and shards against plain sums."""

from __future__ import annotations

import random

import pytest

from saleshouse.llm.mixing import mix_sources, share_out
from saleshouse.llm.sharding import shard_documents


def corpus(spark, n: int):
    rng = random.Random(n)
    sources = ["hot"] * 6 + ["b", "c", "é", "", None]
    rows = [(i, "w " * rng.choice([1, 5, 40, 400]), rng.choice(["en", "de", None]), rng.choice(sources), "x") for i in range(n)]
    rows += [(None, "one two", "en", "b", "x"), (5, None, None, "hot", "x"), (5, "", "en", "hot", "x"), (7, "a", "en", "none", "x")]
    return spark.createDataFrame(rows * 2, "doc_id long, text string, lang string, source string, before string")


def test_share_out():
    assert share_out({"a": 90, "b": 10}, {"a": 1, "b": 1}, 3) == {"a": 70, "b": 30}
    assert share_out({"a": 50, "b": 50, "c": 0}, {"a": 3, "b": 1, "c": 9}, 3) == {"a": 75, "b": 25, "c": 0}
    assert share_out({}, {}, 3) == {}


def test_mix_reaches_targets_exactly(spark):
    docs = corpus(spark, 500)
    found = mix_sources(docs).collect()
    assert len(found) == docs.count()
    for source in {r["source"] for r in found}:
        own = [r for r in found if r["source"] == source]
        size = sum(r["size"] for r in own)
        assert {r["source_size"] for r in own} == {size}
        assert sum(r["taken"] for r in own) == int(own[0]["target"] + 1e-6)
        assert own[0]["target"] <= 3 * size + 1e-6
    assert all(r["taken"] <= 3 * r["size"] for r in found)
    assert abs(sum(r["taken"] for r in found) - sum(r["size"] for r in found)) < 10
    again = mix_sources(docs.repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_shards_are_even(spark, shards):
    docs = corpus(spark, 1500)
    found = shard_documents(docs, shards=shards).collect()
    assert len(found) == docs.count()
    sizes = [sum(r["size"] for r in found if r["shard"] == s) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 4 * max(r["size"] for r in found)
    for s in range(shards):
        slots = sorted(r["slot"] for r in found if r["shard"] == s)
        assert slots == list(range(len(slots)))


def test_shards_by_target_size(spark):
    docs = corpus(spark, 300)
    total = sum(r["size"] for r in shard_documents(docs, shards=1).collect())
    assert {r["shard"] for r in shard_documents(docs, target_bytes=total // 3 + 1).collect()} == {0, 1, 2}
    assert shard_documents(docs.limit(0), target_bytes=100).count() == 0
