"""Word model scores against plain counting."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleshouse.llm import scoring
from saleshouse.session import work_root


def tokens(text: str | None) -> list[str]:
    return (text or "").lower().split() + ["\n"]


def pairs(text: str | None) -> list[tuple[str, ...]]:
    found = tokens(text)
    return list(zip(["\n", *found], found))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    follow = {w: rng.sample("abcdefghij", 2) for w in "abcdefghij"}
    texts = [None, "", " ", "Unseen words only"]
    for _ in range(300):
        word = rng.choice("abcdefghij")
        texts.append(" ".join([word, *(word := rng.choice(follow[word]) for _ in range(rng.randint(0, 60)))]) + f" x{rng.randrange(80)}")
    return [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "a b", "clash"), (9, "a b", "clash")]


class PlainModel:
    """The model of some texts, from plain counts."""

    def __init__(self, texts, common):
        self.counts = Counter(t for text in texts for t in tokens(text))
        self.total, self.distinct = sum(self.counts.values()), len(self.counts)
        self.all = self.total + 0.1 * (self.distinct + 1)
        self.common = {w for w, n in self.counts.items() if n >= common * self.total}
        self.pairs = Counter(p for t in texts for p in pairs(t))
        # Words with like counts share their probability.
        self.classes = Counter(map(self.class_of, self.common))
        self.shares = Counter()
        for w in self.common:
            self.shares[self.class_of(w)] += self.base(w) / self.classes[self.class_of(w)]

    def class_of(self, word):
        return math.floor(7 * math.log2(self.counts[word]))

    def base(self, word):
        return (self.counts[word] + 0.1) / self.all

    def alone(self, word):
        left = 1 - sum(map(self.base, self.common))
        return self.shares[self.class_of(word)] if word in self.common else left / (self.distinct - len(self.common) + 1)

    def pair(self, pair):
        return (self.pairs[pair] + 10 * self.alone(pair[1])) / (self.counts[pair[0]] + 10)


@pytest.mark.parametrize("common_pair, segment_of", [(scoring.COMMON_PAIR, scoring.SEGMENT_OF), (0.01, 2000), (2, 500)])
def test_scores(spark, rows, monkeypatch, common_pair, segment_of):
    monkeypatch.setattr(scoring, "COMMON_PAIR", common_pair)
    monkeypatch.setattr(scoring, "SEGMENT_OF", segment_of)
    monkeypatch.setattr(scoring, "COMMON", 0.001)  # so that some words are joined
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    found = scoring.score_documents(docs, learn=F.coalesce(F.col("doc_id"), F.lit(0)) >= 50).collect()
    model = PlainModel([text for i, text, _ in rows if (i or 0) >= 50], 0.001)
    log = lambda probabilities: round(sum(map(math.log10, probabilities)), 4)
    want = sorted(
        (str(i), len(tokens(t)), sum(w in model.counts for w in tokens(t)), model.total, log(map(model.base, tokens(t))), log(map(model.pair, pairs(t))))
        for i, t, _ in rows
    )
    got = sorted((str(r[0]), *r[1:4], round(r["base_score"], 4), round(r["score"], 4)) for r in found)
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert np.allclose([r[4:] for r in got], [r[4:] for r in want], atol=2e-4)
    # Pairs follow a pattern here, so on texts that were held out the model must beat single words clearly.
    held_out = [r for r in found if 4 <= (r["doc_id"] or 0) < 50]
    assert sum(r["score"] for r in held_out) > 0.9 * sum(r["base_score"] for r in held_out)


def test_probabilities_of_all_texts_add_up(spark):
    """The texts of any length, all unseen words taken as one, have a probability of 1 together."""
    texts = ["a a b", "a b c c", "c", "", "a b", "b a b a", "d"] * 3
    vocabulary = ["a", "b", "c", "d", "unseen"]
    asked = ["", *vocabulary, *(f"{a} {b}" for a in vocabulary for b in vocabulary)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(100 + i, t) for i, t in enumerate(asked)], "doc_id long, text string")
    found = {r["doc_id"]: 10 ** r["score"] for r in scoring.score_documents(docs, learn=F.col("doc_id") < 100).collect()}
    single, double = np.array([found[101 + i] for i in range(5)]), np.array([found[106 + i] for i in range(25)]).reshape(5, 5)
    # One more word before a text multiplies its probability by that of the two words over that of the second one.
    by_first_word = np.linalg.solve(np.eye(5) - double / single, single)
    assert found[100] + by_first_word.sum() == pytest.approx(1)


def test_every_pair_of_neighbours_counts(spark):
    """Texts that differ in one pair only, at an odd or at an even place, are told apart."""
    texts = ["a b c d e f"] * 50 + ["a", "b", "c", "d", "e", "f"] * 50
    asked = ["a b c d e f", "b a c d e f", "a c b d e f", "x a b", "x b a"]
    docs = spark.createDataFrame(list(enumerate(texts + asked)), "doc_id long, text string")
    found = {r["doc_id"] - len(texts): r["score"] for r in scoring.score_documents(docs, learn=F.col("doc_id") < len(texts)).collect()}
    assert found[0] > found[1] + 1 and found[0] > found[2] + 1 and found[3] > found[4] + 0.5


def test_filter_keeps_counts():
    rng = np.random.default_rng(1)
    pairs = rng.permutation(np.unique(rng.integers(0, 2**32, 20_000))).astype(np.uint32)
    counts = rng.integers(1, 5000, len(pairs))
    segment = scoring.PairFilter.of(pairs[:10_000], counts[:10_000])
    assert (segment.levels(pairs[:10_000]) == scoring.levels_of(counts[:10_000])).all()
    assert not segment.levels(pairs[10_000:]).any()
    assert (segment.counts(pairs[:10_000]) == counts[:10_000]).all()


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = scoring.score_documents(docs, learn=F.lit(False)).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0)
    assert scoring.score_documents(docs.limit(0)).count() == 0


def test_pairs_of_rare_words_count_in_a_large_corpus(spark):
    texts = ["a b c d " * 300] * 400 + ["zorb quill", "mard venk"] * 2 + ["zorb quill", "zorb venk"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in scoring.score_documents(docs, learn=F.col("doc_id") < 404).collect()}
    assert found[404] > found[405] + 3  # only the first pair was seen


def test_what_stays_on_disk_is_smaller_than_the_texts(spark):
    """Pairs of neighbours are looked up on their way, not stored for each text."""
    rng = random.Random(3)
    texts = [" ".join(str(rng.randrange(3000)) for _ in range(400)) for _ in range(1000)]
    root = Path(work_root(spark).removeprefix("file:"))
    before = set(root.glob("scores-*"))
    assert scoring.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).count() == 1000
    (folder,) = set(root.glob("scores-*")) - before
    assert sum(f.stat().st_size for f in folder.rglob("*") if f.is_file()) < sum(map(len, texts)) / 2
