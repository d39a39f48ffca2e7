"""Language identification on made-up languages with known letter habits."""

from __future__ import annotations

import random

import numpy as np
import pytest

from saleshouse.llm import language

SYLLABLES = {"aa": ["ka", "lu", "mi"], "bb": ["sch", "ert", "ung"], "cc": ["oux", "ais", "que"], "dd": ["ño", "ción", "lla"]}


def text(lang: str, rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(text(lang, rng, 30), lang) for lang in SYLLABLES for _ in range(5 + 20 * (lang == "aa"))]
    rows += [(None, "aa"), ("no label", None), ("", "bb")]
    return language.train(spark.createDataFrame(rows, "text string, lang string"))


def test_held_out_accuracy(spark, model):
    rng = random.Random(2)
    cases = [(text(lang, rng, 8), lang) for lang in SYLLABLES for _ in range(25)]
    rows = spark.createDataFrame(cases, "text string, lang string")
    found = rows.select("lang", language.identify(rows, model).alias("p")).collect()
    assert sum(r["lang"] == r["p"]["lang"] for r in found) >= 98
    assert all(0 <= r["p"]["score"] <= 1 for r in found)


def test_texts_without_letters(model):
    for odd in (None, "", " \n", "12 + 30 = 42", "²½ …"):
        assert model.predict(odd) == (language.UNKNOWN, 0.0, True)


def test_mixed_text_is_ambiguous(model):
    rng = random.Random(3)
    leads = [model.predict(text("aa", rng, 5) + " " + text("bb", rng, 5))[1] for _ in range(20)]
    assert model.predict(text("aa", rng, 10))[1] > np.mean(leads)


def test_nothing_to_learn(spark):
    empty = language.train(spark.createDataFrame([], "text string, lang string"))
    assert empty.predict("words") == (language.UNKNOWN, 0.0, True)
    one = language.train(spark.createDataFrame([("words", "xx")], "text string, lang string"))
    assert one.predict("other words")[0] == "xx"


@pytest.mark.parametrize("n", [2, 4, 6, 7, 20])
def test_codewords_lie_apart(n):
    code = language.codewords(n)
    apart = [(code[a] != code[b]).sum() for a in range(n) for b in range(a)]
    assert min(apart) >= code.shape[1] // 4 and (np.abs(code.sum(axis=0)) < n).all()
