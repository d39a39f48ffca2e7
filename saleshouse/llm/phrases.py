"""Phrases of two to four words that belong together, by language.

Texts are indexed in shards that fit into one task.  A shard's index is a
Burrows-Wheeler transform of its words: the word before every place of the text,
in the order of what follows at the place.  All places of a phrase lie side by
side in this order, so a phrase is an interval, and the words before its places
cut it into the intervals of the phrases that are one word longer.

A phrase counts if all shards together hold it often enough, and then its word
pairs are at least as frequent.  So the shards first announce their pairs by hash.
They hear back which pairs are frequent over all shards and extend only these;
the counts of the phrases found are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleshouse.llm.storage import Scratch
from saleshouse.llm.words import SEED, part_of, slices

LONGEST = 4
#: Bytes of text that are indexed together, if one text has no more.
SHARD = 1 << 23
#: Bytes of text whose word pairs are added up in one task.
PAIRS_OF = 1 << 25

#: Stands between pieces of text; no UTF-8 text holds this byte.
END = b"\xff"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + 10 * END)


def numbered_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words of several texts as numbers, and the word behind each number; 0 stands between pieces."""
    joined = END.join([b"", *texts, b""]).translate(_PLAIN).replace(END, b" " + END + b" ")
    numbers, words = pd.factorize(np.array(joined.split(), dtype=object))
    return numbers.astype("<i4"), words


def words_before(text: np.ndarray) -> np.ndarray:
    """The word before every place of a text, in the order of the :data:`LONGEST` words from the place on."""
    order = np.arange(len(text))
    for ahead in reversed(range(LONGEST)):
        order = order[np.argsort(np.roll(text, -ahead)[order], kind="stable")]
    return text[order - 1]


class PhraseIndex:
    """Intervals of a shard's phrases, worked out from :func:`words_before` alone.

    Places are counted in sorted order.  ``phrase`` numbers the phrase that
    begins at each place, -1 if none does; at first these are the single words.
    """

    def __init__(self, before: np.ndarray):
        self.next_place = np.argsort(before, kind="stable")
        self.word = before[self.next_place]
        self.phrase = np.where(self.word > 0, self.word, -1)
        self.length = 1
        self._number()

    def _number(self) -> None:
        """Find the first place of every interval and how many it has."""
        begins = (np.diff(self.phrase, prepend=-2) != 0) & (self.phrase >= 0)
        self.phrase = np.where(self.phrase >= 0, np.cumsum(begins) - 1, -1)
        self.place = np.flatnonzero(begins)
        self.count = np.bincount(self.phrase[self.phrase >= 0], minlength=len(self.place))

    def keep(self, wanted: np.ndarray) -> None:
        """Forget the phrases that aren't wanted."""
        self.phrase = np.where((self.phrase >= 0) & np.append(wanted, False)[self.phrase], self.phrase, -1)

    def extend(self) -> None:
        """Put the word before each phrase in front of it, where that gives a phrase with two known parts."""
        rest = self.phrase[self.next_place]
        changes = (np.diff(self.word, prepend=-1) != 0) | (np.diff(rest, prepend=-2) != 0)
        self.phrase = np.where((self.phrase >= 0) & (rest >= 0), np.cumsum(changes), -1)
        self.length += 1
        self._number()

    def words(self) -> list[np.ndarray]:
        """The numbers of the first, second... word of every phrase."""
        found, at = [], self.place
        for _ in range(self.length):
            found.append(self.word[at])
            at = self.next_place[at]
        return found


def pair_hashes(language: str, words: np.ndarray, pairs: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of every word pair in its language."""
    seed = xxhash.xxh64_intdigest(language, SEED)
    of = np.array([xxhash.xxh64_intdigest(word, seed) for word in words], np.uint64)
    mixed = (of[pairs[0]] * np.uint64(0x9E3779B97F4A7C15)) ^ of[pairs[1]]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _index(docs: DataFrame, parts: int, enough: int) -> DataFrame:
    """One row per shard with its index, and further rows with its word pairs for each part."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number = TaskContext.get().partitionId(), 0
        for rows in (part for whole in batches for part in slices(whole, whole["text"].map(len), SHARD)):
            for language, texts in rows.groupby("lang")["text"]:
                text, words = numbered_words(list(texts))
                before = words_before(text)
                index = PhraseIndex(before)
                index.extend()
                hashes = pair_hashes(language, words, index.words())
                order = np.argsort(hashes)
                part = part_of(hashes[order], parts)
                first = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1))
                low = hashes[order].astype("<u4")
                # A shard that holds enough of a pair need not say how much more.
                count = np.minimum(index.count[order], enough).astype("<u4" if enough > 255 else "u1")
                shard = (task << 32) + number
                number += 1
                out = [(language, shard, b"\n".join(words), before.tobytes(), None, None, None)]
                for a, b in zip(first, [*first[1:], len(order)]):
                    out.append((None, shard, None, None, int(part[a]), low[a:b].tobytes(), count[a:b].tobytes()))
                yield pd.DataFrame(out, columns=["lang", "shard", "words", "before", "part", "hashes", "counts"])

    schema = "lang string, shard long, words binary, before binary, part long, hashes binary, counts binary"
    return docs.mapInPandas(build, schema)


def _frequent_pairs(announced: DataFrame, enough: int) -> DataFrame:
    """For every shard and part, the hashes of its pairs that all shards together hold often enough."""

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = np.frombuffer(b"".join(rows["hashes"]), "<u4")
        counts = np.frombuffer(b"".join(rows["counts"]), "<u4" if enough > 255 else "u1")
        order = np.argsort(hashes, kind="stable")
        first = np.flatnonzero(np.diff(hashes[order].astype(np.int64), prepend=-1))
        total = np.add.reduceat(counts[order].astype(np.int64), first)
        frequent = np.zeros(len(hashes), bool)
        frequent[order] = np.repeat(total >= enough, np.diff(np.append(first, len(order))))
        ends = np.cumsum(rows["hashes"].map(len).to_numpy() // 4)
        kept = [hashes[a:b][frequent[a:b]].tobytes() for a, b in zip([0, *ends[:-1]], ends)]
        return pd.DataFrame({"shard": rows["shard"], "part": rows["part"], "hashes": kept})

    return announced.groupBy("part").applyInPandas(add_up, "shard long, part long, hashes binary")


def _shard_phrases(indexed: DataFrame, frequent: DataFrame, parts: int) -> DataFrame:
    """Every shard's words, and its longer phrases whose pairs are all frequent, with their counts.

    The phrase of no words counts all words.
    """

    def enumerate_phrases(shard: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        (row,) = shard.itertuples()
        words = row.words.split(b"\n")
        index = PhraseIndex(np.frombuffer(row.before, "<i4"))
        named = np.array([w.decode() for w in words[1:]], dtype=object)
        found = [(0, [""], [int(index.count.sum())])]
        while True:
            texts = [named[numbers - 1] for numbers in index.words()]
            phrase = texts[0]
            for text in texts[1:]:
                phrase = phrase + " " + text
            found.append((index.length, phrase, index.count))
            if index.length == LONGEST or not len(index.place):
                break
            index.extend()
            if index.length == 2:
                hashes = pair_hashes(row.lang, words, index.words())
                part, wanted = part_of(hashes, parts), np.zeros(len(hashes), bool)
                order = np.argsort(part, kind="stable")
                for p, some in zip(known["part"], known["hashes"]):
                    a, b = np.searchsorted(part[order], [p, p + 1])
                    wanted[order[a:b]] = np.isin(hashes[order[a:b]].astype("<u4"), np.frombuffer(some, "<u4"))
                index.keep(wanted)
                index._number()
        return pd.concat(
            [pd.DataFrame({"lang": row.lang, "size": size, "phrase": p, "n": n}) for size, p, n in found], ignore_index=True
        )

    by_shard = indexed.groupBy("shard").cogroup(frequent.groupBy("shard"))
    return by_shard.applyInPandas(enumerate_phrases, "lang string, size int, phrase string, n long")


def frequent_phrases(docs: DataFrame, scratch: Scratch, enough: int = 30) -> DataFrame:
    """Columns lang, size, phrase, n: every phrase of up to four words that stands ``enough`` times in a language.

    ``n`` counts all its places, overlapping ones too, and is exact.  Phrases end
    at ``.,;:!?`` and line ends; A-Z is read as a-z.  The phrase of size 0 counts all
    words.  A NULL text is empty and a NULL language is ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PAIRS_OF
    shards = scratch.save(_index(texts, parts, enough), "shards")
    announced = shards.where(F.col("part").isNotNull()).select("part", "shard", "hashes", "counts")
    indexed = shards.where(F.col("part").isNull()).select("shard", "lang", "words", "before")
    counts = _shard_phrases(indexed, _frequent_pairs(announced, enough), parts)
    return counts.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= enough)


def collocations(docs: DataFrame, scratch: Scratch, enough: int = 30, absorbed: int = 80, most: int = 2000) -> DataFrame:
    """Columns lang, rank, phrase, a, l, r, n, score: each language's ``most`` closest phrases of two to four words.

    A phrase with ``a`` places is cut in two parts with ``l`` and ``r`` places, where
    that gives the lowest score, 2,000,000 a / (l + r), rounded down; of equal
    cuts the first counts.  A phrase goes if a longer one around it has at least
    ``absorbed`` percent of its places.  ``n`` is the number of words in the language.
    Equal scores rank by places, then by the phrase's bytes.
    """
    phrases = scratch.save(frequent_phrases(docs, scratch, enough), "phrases")
    longer = phrases.where("size > 1").withColumnRenamed("n", "a")
    known = phrases.select("lang", "phrase", "n")
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("right", F.expr("substring_index(phrase, ' ', k - size)"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("(CAST(a AS DECIMAL(19, 0)) * 2000000) div (l + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # All shorter phrases inside a phrase, by their first word's place and their number of words.
    inside = "transform(sequence(1, size - 1), i -> transform(sequence(2, least(size - 1, size - i + 1)), n -> struct(i, n)))"
    inner = longer.where("size > 2").withColumn("span", F.explode(F.flatten(F.expr(inside))))
    inner = inner.select("lang", "a", F.expr("array_join(slice(split(phrase, ' '), span.i, span.n), ' ')").alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    own = weakest.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * absorbed)
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    total = phrases.where("size = 0").select("lang", "n")
    return ranked.join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
