"""Repeating stretches against a plain search over all periods."""

import random
import time

from saleshouse.llm.repetition import find_repetition, strongest_run


def plain_runs(words, shortest, periods):
    """Every maximal stretch for every period, without those that have a smaller one."""
    runs, n = set(), len(words)
    for q in range(1, n // periods + 1):
        start = 0
        while start < n - q:
            end = start
            while end < n - q and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if end > start and length >= max(shortest, periods * q):
                stretch = words[start : start + length]
                if not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                    runs.add((start, length, q))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def random_texts(rng):
    for _ in range(400):
        words = []
        for _ in range(rng.randint(0, 6)):
            block = rng.choices("abcde", k=rng.randint(1, 9))
            words += block * rng.choice([1, 1, 2, 3, 4, 7]) + block[: rng.randint(0, len(block))]
        yield words


def found_in(spark, texts, **options):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = rows.select("id", find_repetition("text", **options).alias("f")).select("id", "f.*")
    found = found.select("id", "runs", "collapsed", strongest_run(found["runs"]).alias("best"))
    return {r["id"]: r for r in found.collect()}


def test_runs_equal_plain_search(spark):
    cases = list(random_texts(random.Random(3)))
    for options in ({}, {"shortest": 6, "periods": 3}, {"shortest": 10, "periods": 4}):
        found = found_in(spark, [" ".join(words) for words in cases], **options)
        for i, words in enumerate(cases):
            expected = plain_runs(words, options.get("shortest", 24), options.get("periods", 3))
            assert [tuple(r) for r in found[i]["runs"]] == expected, words
            assert found[i]["collapsed"] == plain_collapse(words, expected)
            if expected:
                best = max(expected, key=lambda r: (r[1] * 10**6 // r[2], -r[0], -r[2]))
                assert tuple(found[i]["best"]) == best
            else:
                assert found[i]["best"] is None


def test_odd_and_very_long_texts(spark):
    # A no-break space (U+00A0) is part of a word.
    texts = [None, "", " \t\n", "no repeats here", "a\u00a0b\u00a0c " * 30, "X x " * 20, "spam " * 300_000]
    texts.append(" ".join(str(i % 7919) for i in range(200_000)))
    started = time.time()
    found = found_in(spark, texts)
    assert time.time() - started < 60
    assert [len(found[i]["runs"]) for i in range(8)] == [0, 0, 0, 0, 1, 1, 1, 1]
    assert [found[i]["collapsed"] for i in range(4)] == ["", "", "", "no repeats here"]
    assert tuple(found[4]["best"]) == (0, 30, 1)
    assert tuple(found[5]["best"]) == (0, 40, 2)
    assert tuple(found[6]["best"]) == (0, 300_000, 1) and found[6]["collapsed"] == "spam"
    assert tuple(found[7]["best"]) == (0, 200_000, 7919)


def test_empty_table(spark):
    assert found_in(spark, []) == {}
