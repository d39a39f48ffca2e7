"""Stretches in which a text repeats itself: menus, looping generators, stuck scrapers.

A run is a longest possible stretch of words with a smallest period q, so that
words q apart are the same.  It counts from three periods on, so each of its
words occurs in it at least three times.  A word that is rarer than that in its
segment of the text can't be part of a run and splits the segment; the same
holds again for the shorter segments, until none has a rare word.  Most of a
text is gone by then, and only what is left is searched for periods.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from saleshouse.llm.words import slices

SHORTEST = 24
PERIODS = 3
#: Bytes of text that a task looks at together, if one text has no more.
AT_ONCE = 1 << 21

_PARTS = ("start", "length", "period")
_FOUND = StructType(
    [*[StructField(part, ArrayType(LongType())) for part in _PARTS], StructField("collapsed", BinaryType())]
)


def frequent_segments(words: np.ndarray, segment: np.ndarray, shortest: int, periods: int) -> np.ndarray:
    """Split segments at their rare words until none has any; returns the segment of every word, -1 if it is in none.

    ``words`` are numbers, ``segment`` rises and says which words stand together.
    A word is rare if its segment holds it fewer than ``periods`` times; segments
    shorter than ``shortest`` go.
    """
    settled = np.full(len(words), -1)
    at, group, kinds = np.arange(len(words)), segment, int(words.max(initial=0)) + 1
    while len(at):
        _, number, count = np.unique(group * kinds + words[at], return_inverse=True, return_counts=True)
        frequent = count[number] >= periods
        first = np.flatnonzero(np.diff(group, prepend=-1))
        stable = np.repeat(np.logical_and.reduceat(frequent, first), np.diff(np.append(first, len(at))))
        settled[at[stable]] = at[first].repeat(np.diff(np.append(first, len(at))))[stable]
        left = frequent & ~stable
        at, group = at[left], group[left]
        new = (np.diff(at, prepend=-2) > 1) | (np.diff(group, prepend=-1) != 0)
        sizes = np.diff(np.append(np.flatnonzero(new), len(at)))
        long_enough = np.repeat(sizes >= shortest, sizes)
        group = (np.cumsum(new) - 1)[long_enough]
        at = at[long_enough]
    return settled


def periodic_runs(words: np.ndarray, segment: np.ndarray, shortest: int, periods: int) -> np.ndarray:
    """Start, length and period of every run that lies in one segment, as rows.

    A lag can only be a period where a passage comes back after it.  Passages of
    1, 2, 4, 8... words are numbered from those half as long.  In a run with
    period q, a passage of q to 2q - 1 words comes back after exactly q words and
    no sooner, so a stretch of places with that same distance is the run.
    """
    inside = np.flatnonzero(segment >= 0)
    begins = np.flatnonzero(np.diff(segment[inside], prepend=-1))
    sizes = np.diff(np.append(begins, len(inside)))
    # A number of its own behind each segment keeps passages from reaching into the next.
    place = np.arange(len(inside)) + np.repeat(np.arange(len(sizes)), sizes)
    number = -1 - np.arange(len(inside) + len(sizes))
    number[place] = words[inside]
    word = np.zeros(len(number), np.int64)
    word[place] = inside
    size = np.repeat(sizes, sizes + 1)
    width, found = 1, [np.zeros((0, 3), np.int64)]
    while True:
        room = size >= max(shortest, periods * (width // 2 + 1))
        number, word, size = number[room], word[room], size[room]
        if not len(number):
            return np.concatenate(found)
        order = np.argsort(number, kind="stable")
        again = np.diff(number[order]) == 0
        lag = np.zeros(len(number), np.int64)
        lag[order[:-1]] = np.where(again, np.diff(order), 0)
        lag[(lag <= width // 2) | (lag > width)] = 0
        first = np.flatnonzero(np.diff(lag, prepend=-1))
        period = lag[first]
        length = np.diff(np.append(first, len(lag))) - 1 + width + period
        run = (period > 0) & (length >= np.maximum(shortest, periods * period))
        found.append(np.stack([word[first[run]], length[run], period[run]], axis=1))
        renumbered = np.empty(len(number), np.int64)
        renumbered[order] = np.concatenate(([0], np.cumsum(~again)))
        following = np.append(renumbered[width:], np.zeros(min(width, len(number)), np.int64))
        number, width = renumbered * len(number) + following, 2 * width


def _search(texts: pd.Series, shortest: int, periods: int) -> pd.DataFrame:
    """The runs and the collapsed text of several texts together."""
    split = [(text or b"").split() for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    everything = np.empty(int(offsets[-1]), object)
    everything[:] = [word for words in split for word in words]
    words = pd.factorize(everything)[0].astype(np.int64)
    segment = frequent_segments(words, np.repeat(np.arange(len(split)), sizes), shortest, periods)
    runs = periodic_runs(words, segment, shortest, periods)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    bounds = np.searchsorted(runs[:, 0], offsets)
    rows = []
    for words, offset, a, b in zip(split, offsets.tolist(), bounds, bounds[1:]):
        own = runs[a:b] - np.array([offset, 0, 0])
        if len(own):
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            words = [word for word, repeats in zip(words, np.cumsum(change).tolist()) if not repeats]
        rows.append((own[:, 0], own[:, 1], own[:, 2], b" ".join(words)))
    return pd.DataFrame(rows, columns=[*_PARTS, "collapsed"])


def find_repetition(text: Column | str, shortest: int = SHORTEST, periods: int = PERIODS) -> Column:
    """A struct of ``runs``, an array of (start, length, period) in words, and ``collapsed``, the text without repeats.

    Words are separated by spaces, tabs and line ends and count from 0.  Runs
    have at least ``shortest`` words and ``periods`` periods (three or more), are
    as long as the period lasts, may overlap and come by start, then period.
    The collapsed text keeps each run's first period, and single spaces between
    words.  NULL is a text without words.  The work grows with n log n for a text
    of n words, however often it repeats.
    """
    if periods < 3:
        raise ValueError("a run has at least three periods")

    @F.pandas_udf(_FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        parts = slices(texts.to_frame("text"), texts.map(lambda t: len(t or b"")), AT_ONCE)
        return pd.concat([_search(part["text"], shortest, periods) for part in parts], ignore_index=True)

    found = search((F.col(text) if isinstance(text, str) else text).cast("binary"))
    runs = F.arrays_zip(*[found[part].alias(part) for part in _PARTS])
    return F.struct(runs.alias("runs"), found["collapsed"].cast("string").alias("collapsed"))


def strongest_run(runs: Column) -> Column:
    """The run with most periods, compared exactly; the first such by start, then period.  NULL without runs."""
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))
