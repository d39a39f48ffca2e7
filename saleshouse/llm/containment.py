"""Document fingerprints that scale with the document.

A fingerprint keeps every shingle hash below a fixed fraction of the hash
range, so its size follows the text and two fingerprints can be compared
however unequal the documents are.  The fingerprint of several documents
together is the union of theirs (:func:`merged`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from saleshouse.llm.words import SEED, shingle_hashes

SHINGLE = 5
FRACTION = 1 / 4

_FINGERPRINT = StructType([StructField("code", StringType()), StructField("hashes", ArrayType(LongType()))])


def retained(text: bytes | None, shingle: int, fraction: float) -> np.ndarray:
    """The distinct shingle hashes below the threshold, ascending."""
    hashes = np.unique(shingle_hashes(text, shingle))
    return hashes[: np.searchsorted(hashes, np.uint64(int(fraction * 2**64)))].astype(np.int64)


def fingerprint(text: Column | str, shingle: int = SHINGLE, fraction: float = FRACTION) -> Column:
    """A struct of ``hashes``, the retained shingle hashes, and ``code``.

    ``code`` is a text form: the hash of the whole text and the leading 32 bits
    of each retained hash, in hexadecimal.  Equal texts have equal fingerprints
    and NULL counts as the empty text.  A short text may retain no hash; its
    code still tells it from others.  ``fraction`` is at most one half.
    """

    @F.arrow_udf(_FINGERPRINT)
    def of(texts: pa.Array) -> pa.Array:
        # Texts are taken out of the batch one at a time, and results are packed as they come.
        codes, ends, packed = [], [0], bytearray()
        for value in texts:
            text = value.as_py() or b""
            hashes = retained(text, shingle, fraction)
            packed += hashes.tobytes()
            ends.append(len(packed) // 8)
            codes.append(xxhash.xxh64_hexdigest(text, SEED) + (hashes >> 32).astype(">u4").tobytes().hex())
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(packed, np.int64)))
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), lists], ["code", "hashes"])

    return of((F.col(text) if isinstance(text, str) else text).cast("binary"))


def merged(fingerprints: Column | str) -> Column:
    """An aggregate: the fingerprint of all of a group's texts together.

    It is the union of their hashes, so it can be compared and merged like any
    other, and a text of the group is contained in it.  Groups with equal shingles
    have equal fingerprints.  NULL adds nothing.
    """
    both = F.col(fingerprints) if isinstance(fingerprints, str) else fingerprints
    hashes = F.array_sort(F.array_distinct(F.flatten(F.collect_list(both["hashes"]))))
    digits = lambda number, n: F.lower(F.lpad(F.hex(number), n, "0"))
    leading = F.transform(hashes, lambda h: digits(F.shiftrightunsigned(h, 32), 8))
    code = F.concat(digits(F.xxhash64(hashes), 16), F.array_join(leading, ""))
    return F.struct(code.alias("code"), hashes.alias("hashes"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the two texts' shingles that both have: 1 for equal texts, 0 if nothing retained is shared."""
    both, either = F.array_intersect(a["hashes"], b["hashes"]), F.array_union(a["hashes"], b["hashes"])
    return (
        F.when(a["code"] == b["code"], 1.0).when(F.size(either) == 0, 0.0).otherwise(F.size(both) / F.size(either))
    )


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has too, whatever their lengths."""
    both = F.array_intersect(a["hashes"], b["hashes"])
    return F.when(a["code"] == b["code"], 1.0).when(F.size(a["hashes"]) == 0, 0.0).otherwise(F.size(both) / F.size(a["hashes"]))
