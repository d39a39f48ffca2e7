"""Words and word shingles of a text, as every job of this package sees them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SEED = 42


def word_count(text: Column | str) -> Column:
    """Number of words; 0 for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text with A-Z in lower case (``bytes`` methods know ASCII only)."""
    return text.lower().split()


def shingle_hashes(text: bytes | None, length: int) -> np.ndarray:
    """XXH64 of every run of ``length`` words, repeats included.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    found = words(text or b"")
    if not found:
        return np.zeros(0, np.uint64)
    joined = b" ".join(found)
    if len(found) <= length:
        return np.array([xxhash.xxh64_intdigest(joined, SEED)], np.uint64)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = np.concatenate(([0], ends[:-length])).tolist()
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[length - 1 :].tolist())], np.uint64)


def slices(rows: pd.DataFrame, sizes: pd.Series, most: int) -> Iterator[pd.DataFrame]:
    """Cut a batch into runs of rows whose sizes add up to about ``most``; a larger row stands with its run."""
    run = (np.cumsum(sizes.to_numpy(dtype=np.int64)) // most).tolist()
    cuts = [0, *(i for i in range(1, len(run)) if run[i] != run[i - 1]), len(run)]
    return (rows.iloc[a:b] for a, b in zip(cuts, cuts[1:]) if b > a)


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` tasks deals with a 64-bit hash; there its lower half tells it from others."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
