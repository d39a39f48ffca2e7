"""SentencePiece models as weighted transducers.

The model's pieces and the bytes behind every character are compiled into one
transducer from normalised text to piece ids.  Texts go through the library's
normaliser first.  Composed with a text the transducer
gives a lattice, whose path of least cost (the shortest in the tropical
semiring, where costs add up along a path and the least path counts) is the
encoding.  Run backwards, the transducer decodes.

The cost of a piece is its negative log probability.  Bytes cost more than any
piece and are taken only where no piece fits.

Models built by merges store no probabilities but the order of the merges.  Their
path through the lattice is the one that the merges lead to, not the shortest.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from saleshouse.llm.words import slices

SPACE = "▁"
#: Characters that a task encodes before it hands the ids on, if one text has no more.
AT_ONCE = 1 << 20

_ENCODED = StructType([StructField("pieces", ArrayType(IntegerType())), StructField("restored", BooleanType())])


class Transducer(dict):
    """Encodes and decodes with a SentencePiece model; remembers the paths of short runs of text."""

    REMEMBERED = 300_000
    LONGEST = 64

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size, of = self.processor.get_piece_size(), self.processor
        names = {i: of.id_to_piece(i) for i in range(size)}
        usual = [i for i in names if not (of.is_byte(i) or of.is_control(i) or of.is_unknown(i) or of.is_unused(i))]
        scores = {i: of.get_score(i) for i in usual}
        self.by_merges = all(s <= 0 and s == int(s) for s in scores.values())
        self.arcs = {names[i]: (i, -scores[i]) for i in usual}
        self.bytes = {int(names[i][1:-1], 16): i for i in names if of.is_byte(i)}
        self.byte_cost = 10 + max((cost for _, cost in self.arcs.values()), default=0)
        self.unknown = of.unk_id()
        self.longest = max(map(len, self.arcs), default=1)
        self.output = [b"" if of.is_control(i) else name.replace(SPACE, " ").encode() for i, name in names.items()]
        for value, i in self.bytes.items():
            self.output[i] = bytes([value])
        self.leading_space = of.normalize("a") == f"{SPACE}a"
        self.runs = re.compile(self._cuts())

    def _cuts(self) -> str:
        """A pattern for runs of text that no piece reaches across, so that each has its own path.

        In most models spaces only lead a piece and no piece joins Latin letters
        with ASCII digits or signs.  Runs end at such places; what else stands
        between two spaces stays together.
        """
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.arcs):
            return r"(?s).+"
        letter, sign = r"[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02af]", r"[\x00-@\[-`{-\x7f]"
        rest = f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        if any(re.search(f"{letter}{sign}|{sign}{letter}", piece) for piece in self.arcs):
            return rest
        return rf"{SPACE}*{letter}+(?={sign}|{SPACE}|\Z)|{SPACE}*{sign}+(?={letter}|{SPACE}|\Z)|{rest}"

    def shortest_path(self, text: str) -> tuple[float, list[int]]:
        """Cost and piece ids of the cheapest path through the lattice of a normalised text.

        Of equal paths the one whose last piece is longest wins, and so on backwards.
        """
        arcs, longest, costs, back = self.arcs, self.longest, [0.0], [(0, [])]
        for end in range(1, len(text) + 1):
            least, came = math.inf, None
            for start in range(end - 1, max(-1, end - 1 - longest), -1):
                arc = arcs.get(text[start:end])
                if arc is not None and costs[start] + arc[1] <= least:
                    least, came = costs[start] + arc[1], (start, (arc[0],))
            if text[end - 1] not in arcs:  # a character's own piece always costs less than its bytes
                raw = self.spelled(text[end - 1])
                if costs[-1] + self.byte_cost * len(raw) < least:
                    least, came = costs[-1] + self.byte_cost * len(raw), (end - 1, raw)
            costs.append(least)
            back.append(came)
        ids, at = [], len(text)
        while at:
            at, piece = back[at]
            ids.extend(reversed(piece))
        return costs[-1], ids[::-1]

    def spelled(self, character: str) -> list[int]:
        """The ids of a character's bytes."""
        return [self.bytes.get(b, self.unknown) for b in character.encode("utf-8", "replace")]

    def merged_path(self, text: str) -> list[int]:
        """Piece ids of a normalised text by merges.

        Of all neighbours that form a piece together, those of the least rank
        join first, the leftmost of equal ones.
        """
        arcs, parts, size = self.arcs, list(text), len(text)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        pairs = ((text[i : i + 2], i) for i in range(size - 1))
        queue = [(arcs[pair][1], i, pair) for pair, i in pairs if pair in arcs]
        heapify(queue)
        while queue:
            _, left, piece = heappop(queue)
            right = after[left]
            if not parts[left] or right == size or parts[left] + parts[right] != piece:
                continue  # one of the two has joined another
            parts[left], parts[right], after[left] = piece, "", after[right]
            if after[left] < size:
                before[after[left]] = left
            for a, b in ((before[left], left), (left, after[left])):
                if a >= 0 and b < size and (arc := arcs.get(longer := parts[a] + parts[b])):
                    heappush(queue, (arc[1], a, longer))
        ids = []
        for part in filter(None, parts):
            ids.extend((arcs[part][0],) if part in arcs else self.spelled(part))
        return ids

    def __missing__(self, run: str) -> bytes:
        ids = array("i", self.merged_path(run) if self.by_merges else self.shortest_path(run)[1]).tobytes()
        if len(self) < self.REMEMBERED and len(run) <= self.LONGEST:
            self[run] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Piece ids of a text as 32-bit integers; none for NULL and the empty text."""
        return b"".join(map(self.__getitem__, self.runs.findall(self.processor.normalize(text or ""))))

    def decode(self, ids: list[int]) -> bytes:
        """The normalised text as UTF-8, without the space that the normaliser puts in front."""
        text = b"".join(map(self.output.__getitem__, ids))
        return text[1:] if self.leading_space and text.startswith(b" ") else text


_transducers: dict[bytes, Transducer] = {}


def transducer(model: bytes) -> Transducer:
    """This Python worker's transducer for a model."""
    if model not in _transducers:
        _transducers.clear()
        _transducers[model] = Transducer(model)
    return _transducers[model]


class PieceCodec:
    """Column functions for one model file, which is read here and sent to the workers."""

    def __init__(self, docs: DataFrame, model_file: str):
        with open(model_file, "rb") as file:
            self.model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(self, text: Column | str) -> Column:
        """A struct of ``pieces``, the text's piece ids, and ``restored``: whether they decode to the text again.

        A NULL text has no pieces, like an empty one.  Models whose normaliser
        changes texts restore only normal ones.
        """
        model = self.model

        @F.pandas_udf(_ENCODED)
        def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            coder = transducer(model.value)
            for batch in batches:
                texts = pd.DataFrame({"text": batch})
                # Results leave in small parts, so that a batch of long texts is never held encoded.
                for part in slices(texts, batch.map(lambda t: len(t or "")), AT_ONCE):
                    ids = [np.frombuffer(coder.encode(t), np.int32) for t in part["text"]]
                    same = [coder.decode(i.tolist()) == (t or "").encode() for i, t in zip(ids, part["text"])]
                    yield pd.DataFrame({"pieces": ids, "restored": same})

        return encoded(text)

    def decode(self, ids: Column | str) -> Column:
        """The text of each array of piece ids; bytes that are not UTF-8 become replacement characters."""
        model = self.model

        @F.pandas_udf(StringType())
        def decoded(rows: pd.Series) -> pd.Series:
            coder = transducer(model.value)
            return pd.Series([None if r is None else coder.decode(r.tolist()).decode("utf-8", "replace") for r in rows])

        return decoded(ids)
