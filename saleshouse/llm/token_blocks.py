"""Token ids of documents in packed blocks.

Every stored row holds the ids of one document.  They are cut into blocks of
:data:`BLOCK` ids.  A block stores its smallest id once and the differences to
it in as many bits as :data:`COVERED` of them need; the few larger ones are
exceptions, listed with their places.  ``block_start`` points to each block's
first packed word, so any block can be read without the ones before it.

===================== ==========================================================
doc_id, n_tokens      the document and its number of ids
part, part_start      range of doc_ids that the row was written with; ids before
                      the document in that range
block_min             smallest id of each block (uint32)
block_width           bits per packed difference (uint8)
block_start           first word of each block in ``packed`` (uint32)
packed                the differences, 32-bit words (see :func:`pack`)
exception_block       block of each exception (uint32)
exception_place       its place in the block (uint8)
exception_value       its difference (uint32)
===================== ==========================================================

All arrays are little-endian bytes.  Files and rows ascend by doc_id.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from saleshouse.llm.words import slices

BLOCK = 128
COVERED = 0.9
#: Characters or ids that a task works on at once, if one document has no more.
AT_ONCE = 1 << 20
#: Lanes of a block; each holds every fourth id and starts on a word of its own.
LANES = 4

STREAMS = (
    ("block_min", "<u4"),
    ("block_width", "u1"),
    ("block_start", "<u4"),
    ("packed", "<u4"),
    ("exception_block", "<u4"),
    ("exception_place", "u1"),
    ("exception_value", "<u4"),
)
PACKED_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, " + ", ".join(f"{n} binary" for n, _ in STREAMS)


def _shifts(width: int) -> Iterator[tuple[int, int, int]]:
    """For each of a lane's ids: its number, first word and first bit there."""
    for i in range(BLOCK // LANES):
        yield i, i * width // 32, i * width % 32


def pack(ids: np.ndarray, lengths: np.ndarray) -> list[dict[str, bytes]]:
    """Pack the ids of several documents, laid end to end; one dict of streams per document."""
    blocks = -(-lengths // BLOCK)
    first = np.concatenate(([0], np.cumsum(blocks)))
    n = int(first[-1])
    begins = np.concatenate(([0], np.cumsum(lengths)))[:-1]
    place = np.arange(len(ids)) + np.repeat(first[:-1] * BLOCK - begins, lengths)
    used = np.zeros(n * BLOCK, bool)
    used[place] = True
    table = np.zeros(n * BLOCK, np.uint32)
    table[place] = ids
    table, used = table.reshape(n, BLOCK), used.reshape(n, BLOCK)
    low = np.where(used, table, np.uint32(0xFFFFFFFF)).min(axis=1) if n else np.zeros(0, np.uint32)
    rest = np.where(used, table - low[:, None], np.uint32(0))
    covered = np.partition(rest, int(BLOCK * COVERED), axis=1)[:, int(BLOCK * COVERED)]
    width = np.ceil(np.log2(covered.astype(np.float64) + 1)).astype(np.int64)
    odd = rest >> np.minimum(width, 31).astype(np.uint32)[:, None] > np.where(width < 32, 0, 1)[:, None]
    odd_block, odd_place = np.nonzero(odd)
    odd_value = rest[odd]
    rest[odd] = 0
    words = width * LANES
    start = np.concatenate(([0], np.cumsum(words)))
    packed = np.zeros(int(start[-1]), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        lanes = rest[rows].reshape(len(rows), BLOCK // LANES, LANES)
        out = np.zeros((len(rows), w, LANES), np.uint32)
        for i, word, bit in _shifts(w):
            out[:, word] |= lanes[:, i] << np.uint32(bit)
            if bit + w > 32:
                out[:, word + 1] |= lanes[:, i] >> np.uint32(32 - bit)
        packed[start[rows][:, None] + np.arange(w * LANES)] = out.reshape(len(rows), -1)
    odd_first = np.searchsorted(odd_block, first)
    found = []
    for d in range(len(lengths)):
        a, b, x, y = first[d], first[d + 1], odd_first[d], odd_first[d + 1]
        parts = (
            low[a:b], width[a:b], start[a:b] - start[a], packed[start[a] : start[b]],
            odd_block[x:y] - a, odd_place[x:y], odd_value[x:y],
        )
        found.append({name: part.astype(kind).tobytes() for (name, kind), part in zip(STREAMS, parts)})
    return found


def unpack(rows: pd.DataFrame) -> list[np.ndarray]:
    """The ids of stored documents, given their n_tokens and streams."""
    s = {name: np.frombuffer(b"".join(rows[name]), kind) for name, kind in STREAMS}
    sizes = {name: np.array([len(x) for x in rows[name]], np.int64) for name in ("block_width", "packed", "exception_place")}
    blocks = sizes["block_width"]
    first = np.cumsum(blocks) - blocks
    words = sizes["packed"] // 4
    start = s["block_start"] + np.repeat(np.cumsum(words) - words, blocks)
    out = np.zeros((int(blocks.sum()), BLOCK), np.uint32)
    for w in np.unique(s["block_width"][s["block_width"] > 0]).tolist():
        at = np.flatnonzero(s["block_width"] == w)
        packed = s["packed"][start[at][:, None] + np.arange(w * LANES)].reshape(len(at), w, LANES)
        lanes = np.zeros((len(at), BLOCK // LANES, LANES), np.uint32)
        for i, word, bit in _shifts(w):
            lanes[:, i] = packed[:, word] >> np.uint32(bit)
            if bit + w > 32:
                lanes[:, i] |= packed[:, word + 1] << np.uint32(32 - bit)
        out[at] = (lanes & np.uint32((1 << w) - 1)).reshape(len(at), BLOCK)
    odd = s["exception_block"] + np.repeat(first, sizes["exception_place"])
    out[odd, s["exception_place"]] = s["exception_value"]
    ids = (out + s["block_min"][:, None]).reshape(-1)
    return [ids[a : a + n] for a, n in zip((first * BLOCK).tolist(), rows["n_tokens"].tolist())]


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level tokenizers write for each byte: itself if printable, else one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Encoder(dict):
    """Encodes texts with a tokenizer, remembering the ids of words it has met.

    A byte-level tokenizer starts a new token between white space and other
    characters (one space may lead a word) and between letters and other
    characters, so such pieces can be encoded one by one; a piece of letters
    only goes straight to the merges.  Other tokenizers get each text whole.
    The first :data:`REMEMBERED` pieces stay; frequent words come early.
    """

    PIECE = re.compile(r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017e]+(?=[\s.,;:!?]|$)| ?\S+|\s+(?!\S)|\s+")
    LETTERS = re.compile(r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017e]+")
    #: Characters that Python takes for white space and the tokenizers do not.
    DISPUTED = re.compile("[\x1c-\x1f]")
    REMEMBERED = 600_000
    LONGEST = 64

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.merges, self.letters = self.tokenizer.model, _byte_letters()
        spec = json.loads(definition)
        pre = spec.get("pre_tokenizer") or {}
        self.by_piece = (
            pre.get("type") == "ByteLevel"
            and not pre.get("add_prefix_space")
            and pre.get("use_regex", True)
            and not spec.get("normalizer")
        )

    def __missing__(self, piece: str) -> bytes:
        if self.LETTERS.fullmatch(piece):
            tokens = self.merges.tokenize(piece.encode().decode("latin-1").translate(self.letters))
            ids = array("I", [t.id for t in tokens]).tobytes()
        else:
            ids = self.whole(piece)
        if len(self) < self.REMEMBERED and len(piece) <= self.LONGEST:
            self[piece] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as uint32."""
        if not self.by_piece or self.DISPUTED.search(text):
            return self.whole(text)
        return b"".join(map(self.__getitem__, self.PIECE.findall(text)))


_encoders: dict[str, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """This Python worker's encoder for a tokenizer definition."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = Encoder(definition)
    return _encoders[definition]


def write_token_blocks(docs: DataFrame, tokenizer_file: str, path: str, end_id: int | None = None) -> None:
    """Encode every text and store the ids at ``path`` in ascending order of doc_id.

    ``end_id`` is appended to each document if given.  A NULL text counts as
    empty.  Rows with the same doc_id follow each other by text, and a NULL
    doc_id comes first.  An empty table gives no rows.  The tokenizer file is
    read here and its definition sent to the workers.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, part, before = encoder(definition.value), TaskContext.get().partitionId(), 0
        for batch in (part for whole in batches for part in slices(whole, whole["text"].map(len), AT_ONCE)):
            found = [coder.encode(text) + end for text in batch["text"]]
            lengths = np.array([len(ids) // 4 for ids in found], np.int64)
            rows = pd.DataFrame(pack(np.frombuffer(b"".join(found), "<u4"), lengths), columns=[n for n, _ in STREAMS])
            rows.insert(0, "doc_id", batch["doc_id"].to_numpy())
            rows.insert(1, "part", part)
            rows.insert(2, "part_start", before + np.cumsum(lengths) - lengths)
            rows.insert(3, "n_tokens", lengths)
            before += int(lengths.sum())
            yield rows

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(packed, PACKED_SCHEMA).write.parquet(path)


def with_starts(stored: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids stored before each document.

    The table of offsets has one row for each range of doc_ids that was written.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    starts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_offset"))
    placed = stored.join(F.broadcast(starts), "part")
    return placed.withColumn("start", F.col("part_offset") + F.col("part_start")).drop("part_offset")


@F.pandas_udf(LongType())
def ids_crc32(rows: pd.DataFrame) -> pd.Series:
    """CRC-32 of each stored document's ids as little-endian uint32; takes n_tokens and the streams."""
    parts = slices(rows, rows["n_tokens"], AT_ONCE)
    return pd.Series([zlib.crc32(ids.astype("<u4")) for part in parts for ids in unpack(part)], dtype="int64")
