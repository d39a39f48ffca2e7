"""Language identification with error-correcting output codes.

Each language has a codeword.  For every bit of the codewords a linear
classifier over hashed letter trigrams tells the languages with a one from
those with a zero.  A text goes to the language whose codeword costs the least
loss against the classifiers' margins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

BUCKETS = 1 << 16
#: Up to so many languages the code holds every split of them into two groups.
EXHAUSTIVE = 6
#: Below this lead of the best codeword over the next, a prediction is ambiguous.
LEAD = 0.2
UNKNOWN = "und"

_PREDICTED = StructType(
    [StructField("lang", StringType()), StructField("score", DoubleType()), StructField("ambiguous", BooleanType())]
)


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str) -> np.ndarray:
    """Buckets of the text's letter trigrams; anything but letters counts as one blank."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.zeros(0, np.uint32)
    keep = letter | np.concatenate(([True], letter[:-1]))  # one blank after each word
    points = np.concatenate(([0], np.where(letter, points, 0)[keep], [0])).astype(np.uint32)
    mixed = points[:-2] * np.uint32(0x9E3779B1) + points[1:-1] * np.uint32(0x85EBCA77) + points[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """A row of +1 and -1 for each language, no column constant and none the mirror of another.

    Few languages get every possible column; more get the random code, of
    several drawn, whose closest rows lie farthest apart.
    """
    if languages < 2:
        return np.zeros((languages, 0), np.float32)
    if languages <= EXHAUSTIVE:
        return np.array([(1, *rest) for rest in product((1, -1), repeat=languages - 1)][1:], np.float32).T
    random, length, best = np.random.default_rng(seed), int(np.ceil(10 * np.log2(languages))), (-1, None)
    for _ in range(50):
        code = np.where(random.random((languages, length)) < 0.5, 1, -1).astype(np.float32)
        code = code[:, np.abs(code.sum(axis=0)) < languages]
        apart = (code[:, None] != code[None]).sum(axis=2) + np.eye(languages, dtype=int) * length
        best = max(best, (int(apart.min()), code), key=lambda x: x[0])
    return best[1]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords and the classifiers' weights by trigram bucket (a column per bit)."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether another language comes close."""
        found = trigrams(text) if text else ()
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        margins = np.zeros(self.code.shape[1])
        for at in range(0, len(found), 1 << 16):
            margins += self.weights[found[at : at + (1 << 16)]].sum(axis=0, dtype=np.float64)
        margins /= np.sqrt(len(found))  # evidence grows with the text, but its trigrams depend on each other
        loss = np.logaddexp(0, -self.code * margins).sum(axis=1)
        chance = np.exp(loss.min() - loss)
        chance /= chance.sum()
        best, second = np.argsort(-chance, kind="stable")[:2]
        return self.languages[best], float(chance[best]), bool(chance[best] - chance[second] < LEAD)


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit the classifiers on every row that has a text and a language.

    Tasks count trigram buckets by language; only these counts, at most
    :data:`BUCKETS` for each language, are added up and come to the driver.
    A bit's weights are the log-odds of a bucket under its two groups of
    languages, each language counting alike however many texts it has.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                own = counts.setdefault(name, np.zeros(BUCKETS, np.int64))
                for one in texts:
                    np.add.at(own, trigrams(one), 1)
        for name, own in counts.items():
            used = np.flatnonzero(own)
            yield pd.DataFrame({"lang": name, "bucket": used, "n": own[used]})

    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    totals = rows.mapInPandas(counted, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = totals.toPandas()
    languages = sorted(table["lang"].unique())
    shares = np.zeros((len(languages), BUCKETS))
    shares[table["lang"].map({name: i for i, name in enumerate(languages)}).astype(int), table["bucket"]] = table["n"]
    shares = (shares + 0.5) / (shares.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
    code = codewords(len(languages))
    ones, zeros = (np.clip(sign * code, 0, 1) for sign in (1, -1))
    mean = lambda side: (side.T @ shares) / np.maximum(side.sum(axis=0), 1)[:, None]
    return LanguageModel(languages, code, np.log(mean(ones) / mean(zeros)).T.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: Column | str = "text") -> Column:
    """A struct of lang, score and ambiguous for each text of ``docs``.

    A text that is NULL or has no letter is ``und`` with score 0.  The model's
    size is fixed by its buckets and codewords, so it is sent to all workers.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(_PREDICTED)
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sent.value.predict(t) for t in texts], columns=["lang", "score", "ambiguous"])

    return predicted(F.col(text) if isinstance(text, str) else text)
