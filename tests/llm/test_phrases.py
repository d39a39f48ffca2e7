"""Phrases against a plain count of all n-grams."""

import random
import re
from collections import Counter, defaultdict

import pytest

from saleshouse.llm import phrases
from saleshouse.llm.phrases import collocations, frequent_phrases
from saleshouse.llm.storage import Scratch


def plain_counts(rows):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"][""] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
    return counts


def plain_collocations(rows, enough, absorbed, most):
    found = []
    for lang, f in plain_counts(rows).items():
        candidates = {p: a for p, a in f.items() if " " in p and a >= enough}
        kept = []
        for phrase, a in candidates.items():
            words = phrase.split(" ")
            parts = [(f[" ".join(words[:k])], f[" ".join(words[k:])], k) for k in range(1, len(words))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for l, r, k in parts)
            around = [b for q, b in candidates.items() if len(q) > len(phrase) and f" {phrase} " in f" {q} "]
            if not any(100 * b >= absorbed * a for b in around):
                kept.append((-score, -a, phrase.encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, f[""], -score))
    return sorted(found)


def made_up_rows(rng, n):
    vocabulary = ["new", "York", "city", "the", "of", "Éclair", "éclair", "a b", "x\x1fy", "\x00", "bank", "und"]
    for _ in range(n):
        words = rng.choices(vocabulary, weights=range(len(vocabulary), 0, -1), k=rng.randint(0, 60))
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r", "\x0b"]) for w in words)
        yield rng.choice(["en", "de", None, "und"]), text


@pytest.mark.parametrize("shard, pairs_of", [(phrases.SHARD, phrases.PAIRS_OF), (500, 2000)])
def test_phrases_equal_plain_counts(spark, monkeypatch, shard, pairs_of):
    monkeypatch.setattr(phrases, "SHARD", shard)
    monkeypatch.setattr(phrases, "PAIRS_OF", pairs_of)
    rows = [*made_up_rows(random.Random(1), 300), ("en", None), ("en", ""), ("fr", "one two"), (None, "the the the " * 40)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(3)
    found = frequent_phrases(docs, Scratch(spark, "phrases"), enough=12).collect()
    expected = {(g, p, n) for g, f in plain_counts(rows).items() for p, n in f.items() if n >= 12}
    assert {(r["lang"], r["phrase"], r["n"]) for r in found} == expected
    assert len(found) == len(expected)
    for absorbed, most in ((80, 2000), (50, 7)):
        ranked = collocations(docs, Scratch(spark, "phrases"), enough=12, absorbed=absorbed, most=most).collect()
        assert sorted(map(tuple, ranked)) == plain_collocations(rows, 12, absorbed, most)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations(docs, Scratch(spark, "phrases")).collect() == []


def test_scores_stay_exact_beyond_64_bits(spark):
    (row,) = spark.sql("SELECT (CAST(a AS DECIMAL(19, 0)) * 2000000) div (l + r) AS score FROM VALUES (9000000000000, 9000000000001, 9000000000002) AS t(a, l, r)").collect()
    assert row["score"] == 2_000_000 * 9_000_000_000_000 // (9_000_000_000_001 + 9_000_000_000_002)
