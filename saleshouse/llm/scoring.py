"""Log probabilities of texts under a word model learnt from the corpus.

Each word's probability depends on the word before it; the end counts as a word,
and the first word follows an end.  It mixes how often the word followed that one
with the word's own frequency, so the probabilities of all next words add up to
one, and so do those of all texts.

Pairs of neighbours have their counts in a log-frequency Bloom filter: a pair seen
``2 ** (q - 1)`` times or more is entered at the levels 1 to q, and at one more for
each further binary digit of its count that is set.  The count is read back by
probing level after level until one is missing.  The filter can overrate a pair,
once in about two million, and never loses one.  It grows with the corpus, so it
is built in segments and stays in them: texts send the pairs they want to know to
the segments.  Only the most frequent pairs, of which there can't be many, are
sent to all workers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleshouse.llm.storage import Scratch
from saleshouse.llm.words import SEED, part_of, slices, words

#: Added to every word's count.
SMOOTHING = 0.1
#: Words and pairs with at least these shares of all tokens are sent to every worker, so at
#: most 1,000,000 words and 500,000 pairs.  Other words are joined, other pairs sent to the filter.
COMMON, COMMON_PAIR = 1e-6, 2e-6
#: The words' own probabilities count like so many more words seen after each word.
PRIOR = 10
#: Words whose counts lie within a factor of ``2 ** (1 / CLASSES)`` have the same probability of their own.
CLASSES = 7
#: Bits of the filter for each entry, and how many of them an entry sets.
ENTRY_BITS, PROBES = 30, 20
#: The filter's level for the last binary digit of a count; those for the digits before it follow.
DIGITS = 32
#: Bytes of text whose pairs share a segment of the filter.
SEGMENT_OF = 1 << 24
#: Bytes of text that a task counts before it hands the counts on, and that it scores together.
AT_ONCE, SCORED_AT_ONCE = 1 << 23, 1 << 21
#: Each text counts like so many more bytes, so that the texts of a run can be numbered in 16 bits.
TEXT_BYTES = 64


class _Hashes(dict):
    """Hashes of words, remembered while there is room."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word, SEED) - (1 << 63)
        if len(self) < 500_000 and len(word) < 64:
            self[word] = value
        return value


_hashes = _Hashes()
#: The token after the last word.  No word has a line feed.
END = _hashes[b"\n"]


def token_hashes(text: bytes | None) -> np.ndarray:
    """The text's words and the end, as hashes."""
    found = words(text or b"")
    return np.append(np.fromiter(map(_hashes.__getitem__, found), np.int64, len(found)), END)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def pairs_of(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each token, and the token.

    All texts close with the end, so the end also stands before each text's first token.
    """
    return np.roll(tokens, 1), tokens


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _mixed(_mixed(first) + second.astype(np.uint64))


def _first_place(pairs: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each pair's probes of a level begin, and the steps between them."""
    at = _mixed(pairs.astype(np.uint64) * np.uint64(64) + np.uint64(level))
    return at, _mixed(at) | np.uint64(1)


def _bit_at(at: np.ndarray, bits: int) -> np.ndarray:
    """The bits, of fewer than ``2 ** 32``, that some 64-bit places fall on."""
    return ((at >> np.uint64(32)) * np.uint64(bits) >> np.uint64(32)).view(np.int64)


class PairFilter:
    """A segment of the log-frequency Bloom filter; pairs are 32-bit hashes."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of(cls, pairs: np.ndarray, counts: np.ndarray) -> PairFilter:
        levels, counts = levels_of(counts), counts.astype(np.int64)
        highest = int(levels.max(initial=0))
        entries = {level: levels >= level for level in range(1, highest + 1)}
        entries |= {DIGITS + digit: (levels > digit + 1) & (counts >> digit & 1 > 0) for digit in range(highest - 1)}
        on = np.zeros(8 + sum(int(e.sum()) for e in entries.values()) * ENTRY_BITS // 8 * 8, bool)
        for level, entered in entries.items():
            at, step = _first_place(pairs[entered], level)
            for _ in range(PROBES):
                on[_bit_at(at, len(on))] = True
                at += step
        return cls(np.packbits(on, bitorder="little"))

    def levels(self, pairs: np.ndarray) -> np.ndarray:
        """The level of every pair, 0 if it was never entered."""
        levels, left, level = np.zeros(len(pairs), np.int64), np.arange(len(pairs)), 0
        while len(left) and level < DIGITS - 1:
            level += 1
            left = left[self._entered(pairs[left], level)]
            levels[left] = level
        return levels

    def _entered(self, pairs: np.ndarray, level: int) -> np.ndarray:
        """The places in ``pairs`` of those that were entered at a level."""
        left = np.arange(len(pairs))
        at, step = _first_place(pairs, level)
        for _ in range(PROBES):
            bit = _bit_at(at, 8 * len(self.bits))
            on = self.bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0
            if not on.all():
                left, at, step = left[on], at[on], step[on]
            at += step
        return left

    def counts(self, pairs: np.ndarray) -> np.ndarray:
        """The count of every pair, 0 if it was never entered."""
        levels = self.levels(pairs)
        counts = np.where(levels > 0, 1 << np.maximum(levels - 1, 0), 0)
        for digit in range(int(levels.max(initial=0)) - 1):
            longer = np.flatnonzero(levels > digit + 1)
            counts[longer[self._entered(pairs[longer], DIGITS + digit)]] += 1 << digit
        return counts


def levels_of(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log2(counts)).astype(np.int64)


def classes_of(counts: np.ndarray) -> np.ndarray:
    """Numbers of the classes of words with like counts; 0 for words that are not common."""
    return np.where(counts > 0, 1 + np.floor(CLASSES * np.log2(np.maximum(counts, 1))), 0).astype(np.uint8)


@dataclass(frozen=True)
class WordModel:
    """What every worker knows: common words and common pairs by ascending hash, and a few totals."""

    total: int
    distinct: int
    hashes: np.ndarray
    counts: np.ndarray
    segments: int
    pairs: np.ndarray
    pair_counts: np.ndarray

    @property
    def denominator(self) -> float:
        return self.total + SMOOTHING * (self.distinct + 1)

    def common_counts(self, tokens: np.ndarray) -> np.ndarray:
        """Each token's count (0: not common)."""
        return _looked_up(self.hashes, self.counts, tokens)

    @cached_property
    def shares(self) -> np.ndarray:
        """The probability of one word of each class.  The words of a class share equally.

        Class 0 has the rarer words and one for all unseen ones; it gets what the common ones leave.
        """
        classes = classes_of(self.counts)
        number = np.bincount(classes, minlength=256)
        total = np.bincount(classes, self.counts + SMOOTHING, minlength=256) / self.denominator
        number[0], total[0] = self.distinct - len(self.counts) + 1, 1 - total.sum()
        return total / np.maximum(number, 1)

    def log_counts(self, counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Log10 of how often words of some classes followed the ones before them, their own probabilities added.

        Less the log10 of the earlier word's count and ``PRIOR``, this is the word's log10 probability.
        """
        return np.log10(counts + PRIOR * self.shares[classes])


def _looked_up(keys: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The values of ascending keys, 0 where there is none."""
    if not len(keys):
        return np.zeros(len(asked), np.int64)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, values[at], 0)


def _token_slices(batches: Iterator[pd.DataFrame], most: int = AT_ONCE) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Runs of documents with all their tokens and where each document starts."""
    for batch in batches:
        for part in slices(batch, batch["text"].map(lambda t: TEXT_BYTES + len(t or b"")), most):
            found = [token_hashes(t) for t in part["text"]]
            lengths = np.array([len(f) for f in found])
            yield part, np.concatenate(found), np.cumsum(lengths) - lengths


def _by_segment(hashes: np.ndarray, segments: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each segment that some hashes belong to, and which ones these are."""
    segment = part_of(hashes, segments).astype(np.min_scalar_type(segments))  # short numbers are sorted faster
    order = np.argsort(segment, kind="stable")
    first = np.flatnonzero(np.diff(segment[order].astype(np.int64), prepend=-1))
    for a, b in zip(first, [*first[1:], len(order)]):
        yield int(segment[order[a]]), order[a:b]


def train(docs: DataFrame, scratch: Scratch) -> tuple[WordModel, DataFrame, DataFrame]:
    """Learn from every text; returns the model, all words' counts (token, n) and the filter (segment, bits)."""
    texts = docs.select(F.col("text").cast("binary").alias("text"))

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, tokens, _ in _token_slices(batches):
            token, n = np.unique(tokens, return_counts=True)
            yield pd.DataFrame({"token": token, "n": n})

    counted = texts.mapInPandas(count_words, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counted = scratch.save(counted, "words")
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counted.where(F.col("n") >= COMMON * total).toPandas().sort_values("token")
    segments = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SEGMENT_OF

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, tokens, _ in _token_slices(batches):
            hashes, n = np.unique(pair_hashes(*pairs_of(tokens)), return_counts=True)
            rows = [(s, hashes[i].astype("<u4").tobytes(), n[i].astype("<u4").tobytes()) for s, i in _by_segment(hashes, segments)]
            yield pd.DataFrame(rows, columns=["segment", "hashes", "counts"])

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, number = np.unique(np.frombuffer(b"".join(rows["hashes"]), "<u4"), return_inverse=True)
        counts = np.bincount(number, weights=np.frombuffer(b"".join(rows["counts"]), "<u4"))
        often = counts >= COMMON_PAIR * total
        keys = (int(rows["segment"].iloc[0]) << 32) + hashes[often].astype(np.int64)
        found = (rows["segment"].iloc[0], PairFilter.of(hashes[~often], counts[~often]).bits.tobytes(), keys, counts[often].astype(np.int64))
        return pd.DataFrame([found], columns=["segment", "bits", "pairs", "counts"])

    packed = texts.mapInPandas(count_pairs, "segment long, hashes binary, counts binary").groupBy("segment")
    built = packed.applyInPandas(build, "segment long, bits binary, pairs array<long>, counts array<long>")
    built = scratch.save(built, "filter")
    often = built.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p")).select("p.*").toPandas().sort_values("pairs")
    model = WordModel(
        total,
        distinct,
        common["token"].to_numpy(np.int64),
        common["n"].to_numpy(np.int64),
        segments,
        often["pairs"].to_numpy(np.int64),
        often["counts"].to_numpy(np.int64),
    )
    return model, counted, built.select("segment", "bits")


_TEXT = "row long, doc_id long, n_tokens long, n_common long, shares double, score double, rare array<long>, texts binary"
_SCORED, _LOOKED_UP = f"segment long, {_TEXT}, hashes binary, classes binary", f"{_TEXT}, scores binary"


def score_documents(docs: DataFrame, learn: Column | None = None) -> DataFrame:
    """Score every text by a model of the documents for which ``learn`` holds (by default all).

    Returns doc_id, n_tokens (words and the end), n_known (tokens seen in
    learning), train_tokens, base_score and score.  ``base_score`` is the log10
    probability by smoothed word counts alone, ``score`` that of the model.  A NULL
    text is empty and has the end only.  Every row gives one row, also if its
    doc_id is NULL or repeated.
    """
    scratch = Scratch(docs.sparkSession, "scores")
    model, counted, segments = train(docs if learn is None else docs.where(learn), scratch)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each text, and one for each segment with the pairs that it has to look up.

        Both go through the segments, so that nothing has to be stored before.
        """
        known = sent.value
        for part, tokens, starts in _token_slices(batches, SCORED_AT_ONCE):
            counts = known.common_counts(tokens)
            ends, rare = np.append(starts[1:], len(tokens)), counts == 0
            base = np.where(rare, 0, np.log10((counts + SMOOTHING) / known.denominator))
            text, classes = np.repeat(np.arange(len(part)), ends - starts), classes_of(counts)
            hashes = pair_hashes(*pairs_of(tokens))
            keys = (part_of(hashes, known.segments).astype(np.int64) << 32) + hashes.astype("<u4")
            often = _looked_up(known.pairs, known.pair_counts, keys)
            here = np.where(often > 0, known.log_counts(often, classes), 0) - np.where(rare, 0, np.log10(counts + PRIOR))
            yield complete(
                {
                    "segment": part["row"].to_numpy() % known.segments,
                    "row": part["row"].to_numpy(),
                    "doc_id": part["doc_id"].to_numpy(),
                    "n_tokens": ends - starts,
                    "n_common": np.add.reduceat(~rare, starts, dtype=np.int64),
                    "shares": np.add.reduceat(base, starts),
                    "score": np.add.reduceat(here, starts),
                    "rare": [tokens[a:b][rare[a:b]] for a, b in zip(starts, ends)],
                }
            )
            away, asked = np.flatnonzero(often == 0), []
            for segment, i in _by_segment(hashes[away], known.segments):
                packed = text[away[i]].astype("<u2"), hashes[away[i]].astype("<u4"), classes[away[i]]
                asked.append((segment, *(values.tobytes() for values in packed)))
            # Rows of a batch are numbered without gaps, so a text is found by the first one's number.
            yield complete({"row": part["row"].iloc[0], **pd.DataFrame(asked, columns=["segment", "texts", "hashes", "classes"])})

    def complete(values: dict) -> pd.DataFrame:
        return pd.DataFrame({**dict.fromkeys(field.split()[0] for field in _SCORED.split(", ")), **values})

    def look_up(segment: pa.Table, rows: pa.Table) -> pa.Table:
        """For each run of texts, every text's :meth:`WordModel.log_counts` in one segment, added up; texts stay as they are."""
        found, asked = rows.filter(rows["hashes"].is_null()), rows.filter(rows["hashes"].is_valid())
        joined = lambda name, kind: np.frombuffer(b"".join(asked[name].to_pylist()), kind)
        pairs, number = np.unique(joined("hashes", "<u4"), return_inverse=True)
        bits = segment["bits"][0].as_buffer() if len(segment) else b"\0"
        scores = sent.value.log_counts(PairFilter(np.frombuffer(bits, np.uint8)).counts(pairs)[number], joined("classes", np.uint8))
        ends = np.cumsum([len(c) for c in asked["classes"].to_pylist()], dtype=np.int64)
        texts, sums = [], []
        for a, b, run in zip([0, *ends], ends, asked["texts"].to_pylist()):
            text = np.frombuffer(run, "<u2")
            first = np.flatnonzero(np.diff(text.astype(np.int64), prepend=-1))
            texts.append(text[first].tobytes())
            sums.append(np.add.reduceat(scores[a:b], first).tobytes())
        away = pa.table({"row": asked["row"], "texts": pa.array(texts, pa.binary()), "scores": pa.array(sums, pa.binary())})
        return pa.concat_tables([found.drop_columns(["segment", "hashes", "classes"]), away], promote_options="default")

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        """The scores of a run of texts over all segments, one row per text."""
        text, number = np.unique(np.frombuffer(b"".join(rows["texts"]), "<u2"), return_inverse=True)
        scores = np.bincount(number, weights=np.frombuffer(b"".join(rows["scores"]), "<f8"))
        return pd.DataFrame({"row": rows["row"].iloc[0] + text.astype(np.int64), "score_away": scores})

    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary").alias("text"))
    asked = texts.mapInPandas(scored, _SCORED).groupBy("segment")
    stored = scratch.save(segments.groupBy("segment").cogroup(asked).applyInArrow(look_up, _LOOKED_UP), "looked_up")
    scratch.drop("filter")
    found, away = stored.where("scores IS NULL"), stored.where("scores IS NOT NULL").select("row", "texts", "scores")
    away = away.groupBy("row").applyInPandas(add_up, "row long, score_away double")
    rarer = counted.where(F.col("n") < COMMON * model.total)
    seen = F.coalesce("n", F.lit(0))
    rare = found.select("row", F.explode("rare").alias("token")).join(rarer, "token", "left").groupBy("row")
    rare = rare.agg(
        F.count("n").alias("n_rare"),
        F.sum(F.log10((seen + SMOOTHING) / model.denominator)).alias("rare_shares"),
        F.sum(F.log10(seen + PRIOR)).alias("rare_before"),
    )
    return found.join(rare, "row", "left").join(away, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("shares") + F.coalesce("rare_shares", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("score_away", F.lit(0.0)) - F.coalesce("rare_before", F.lit(0.0))).alias("score"),
    )
