"""Threshold fingerprints against exact shingle sets."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from saleshouse.llm.containment import containment, fingerprint, likeness, merged


def exact(a: str, b: str) -> tuple[float, float]:
    sets = [{tuple(t.lower().split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in (a, b)]
    both = len(sets[0] & sets[1])
    return both / len(sets[0] | sets[1]), both / len(sets[0])


def test_estimates(spark):
    rng = random.Random(1)
    long = " ".join(f"w{rng.randrange(5000)}" for _ in range(8000))
    other = " ".join(f"v{rng.randrange(5000)}" for _ in range(8000))
    part = " ".join(long.split()[1000:3000])
    cases = [(part, long), (long, part), (long, other), (long, " ".join(long.split()[:4000] + other.split()[:4000]))]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(cases)], "id int, a string, b string")
    a, b = F.col("fa"), F.col("fb")
    printed = rows.select("id", fingerprint("a").alias("fa"), fingerprint("b").alias("fb"))
    for row in printed.select("id", likeness(a, b).alias("l"), containment(a, b).alias("c")).collect():
        want = exact(*cases[row["id"]])
        assert abs(row["l"] - want[0]) < 0.06 and abs(row["c"] - want[1]) < 0.06


def test_odd_texts(spark):
    texts = [None, "", " ", "one", "One", "one two", "a b c d e f"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    codes = [r[0] for r in rows.select("id", fingerprint("text").alias("f")).orderBy("id").select("f.code").collect()]
    assert codes[0] == codes[1] and len(set(codes)) == len(texts) - 1
    pairs = rows.select(fingerprint("text").alias("f")).crossJoin(rows.select(fingerprint("text").alias("g")))
    found = pairs.select(likeness(F.col("f"), F.col("g")), containment(F.col("f"), F.col("g"))).collect()
    assert all(0 <= value <= 1 for row in found for value in row)


def test_documents_in_merged_groups(spark):
    rng = random.Random(3)
    text = lambda: " ".join(f"w{rng.randrange(900)}" for _ in range(rng.randint(40, 900)))
    rows = [(i, i % 3, text()) for i in range(30)] + [(30, 0, None), (31, 1, "short")]
    printed = spark.createDataFrame(rows, "id int, kind int, text string").withColumn("own", fingerprint("text"))
    groups = printed.groupBy("kind").agg(merged("own").alias("all"))
    pairs = printed.select("id", F.col("kind").alias("home"), "own").crossJoin(groups)
    shingles = lambda t: {tuple((t or "").split()[i : i + 5]) for i in range(len((t or "").split()) - 4)}
    for r in pairs.select("id", "home", "kind", "all.code", containment(F.col("own"), F.col("all")).alias("c")).collect():
        own, others = shingles(rows[r["id"]][2]), set().union(*(shingles(t) for _, kind, t in rows if kind == r["kind"]))
        assert abs(r["c"] - len(own & others) / max(len(own), 1)) < (0.001 if r["home"] == r["kind"] else 0.1)
    twice = printed.unionAll(printed).groupBy("kind").agg(merged("own").alias("all"))
    assert {tuple(r) for r in twice.select("kind", "all.code").collect()} == {tuple(r) for r in groups.select("kind", "all.code").collect()}
