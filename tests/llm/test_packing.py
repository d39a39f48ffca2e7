"""Packed sequences: every token has one place, none is left out, and few sequences are needed."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from saleshouse.llm.packing import pack_pieces, packing_plan, token_pieces
from saleshouse.llm.storage import Scratch


def places(counts):
    """Every planned (sequence, offset, length), after a check that each document of a length is named once."""
    found, named = [], [[] for _ in counts]
    for b in packing_plan(counts):
        found += [(b.sequence + i // b.each, b.offset + i % b.each * b.length, b.length) for i in range(b.count)]
        named[b.length] += range(b.first, b.first + b.count)
    assert [sorted(n) for n in named] == [list(range(n)) for n in counts]
    return sorted(found)


def assert_gapless(found, capacity):
    last, end = -1, 0
    for sequence, offset, length in found:
        if sequence != last:
            last, end = sequence, 0
        assert offset == end
        end += length
        assert end <= capacity


def plain_best_fit(counts):
    """Number of sequences that best fit from long to short needs."""
    rooms = []
    for length in range(len(counts) - 1, 0, -1):
        for _ in range(counts[length]):
            fitting = [i for i, room in enumerate(rooms) if room >= length]
            if fitting:
                rooms[min(fitting, key=rooms.__getitem__)] -= length
            else:
                rooms.append(len(counts) - 1 - length)
    return len(rooms)


def test_plans_are_whole_and_tight():
    rng = np.random.default_rng(5)
    for capacity, low, high, n in ((1, 1, 1, 5), (7, 1, 7, 40), (40, 1, 40, 300), (100, 15, 55, 400), (64, 20, 30, 500), (9, 9, 9, 4)):
        for _ in range(5):
            counts = np.bincount(rng.integers(low, high + 1, n), minlength=capacity + 1)
            found = places(counts)
            assert_gapless(found, capacity)
            assert len({s for s, _, _ in found}) <= plain_best_fit(counts) * 1.02 + 1
    assert packing_plan(np.zeros(11, np.int64)) == []


def test_combinations_beat_best_fit_without_short_documents():
    counts = np.bincount(np.random.default_rng(6).integers(400, 701, 3000), minlength=2049)
    assert len({s for s, _, _ in places(counts)}) < 0.96 * plain_best_fit(counts)


def test_documents_keep_all_their_ids(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["one", "zwei", "três", "四", "5"], k=rng.choice([1, 5, 30, 400]))) for _ in range(200)]
    texts += [None, "", "same", "same", "x" * 5000, " \n\t " * 300]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(7, texts[7], "again"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")
    file, capacity = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 64
    packed = pack_pieces(token_pieces(docs, file, capacity, end_id=0), capacity, Scratch(spark, "packing")).collect()
    assert_gapless(sorted((r["sequence_id"], r["offset"], r["length"]) for r in packed), capacity)
    tokenizer, expected = Tokenizer.from_file(file), []
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % capacity or capacity
        starts = [0, *range(first, len(ids), capacity)]
        for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            expected.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
    order = lambda r: tuple((x is None, x) for x in r)
    found = [(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in packed]
    assert sorted(found, key=order) == sorted(expected, key=order)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert pack_pieces(token_pieces(docs, file, 8), 8, Scratch(spark, "packing")).collect() == []
