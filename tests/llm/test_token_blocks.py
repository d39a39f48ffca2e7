"""Packed token ids: exact round trips and the order of documents."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from saleshouse.llm import token_blocks as blocks

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pack_round_trip():
    random = np.random.default_rng(1)
    docs = [
        np.zeros(0, np.uint32),
        np.array([2**32 - 1, 0], np.uint32),
        np.full(300, 7, np.uint32),
        random.integers(0, 50_000, 1000).astype(np.uint32),
        np.where(random.random(513) < 0.05, 2**31, random.integers(0, 30, 513)).astype(np.uint32),
        random.integers(0, 2**32, 128, dtype=np.uint64).astype(np.uint32),
    ]
    rows = blocks.pack(np.concatenate(docs), np.array([len(d) for d in docs]))
    stored = pd.DataFrame(rows).assign(n_tokens=[len(d) for d in docs])
    for found, doc in zip(blocks.unpack(stored), docs, strict=True):
        assert found.tolist() == doc.tolist()
    assert blocks.unpack(stored[:0]) == []
    assert len(rows[2]["packed"]) == 0  # equal ids need no bits


def test_encoder_equals_library():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    texts = ["", " ", "a  b", "\n\n x\ty ", "it's 12,5 €  <|endoftext|> ok", "naïve 日本語 🙂" * 3, "Ünï.cödé x.y z:ж aж, éа. don't"]
    texts += [f"a{s}b{s}{s}c {s}d{s} e" for s in spaces]
    coder = blocks.Encoder(open(TOKENIZER, encoding="utf-8").read())
    for text in texts + texts:
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == want


@pytest.mark.parametrize("rows", [[], [(5, "b a"), (2, None), (None, "x"), (2, "two words"), (9, "w " * 5000), (5, "b a")]])
def test_files(spark, tmp_path, rows):
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, part int")
    blocks.write_token_blocks(docs, TOKENIZER, str(tmp_path / "ids"), end_id=0)
    stored = blocks.with_starts(spark.read.schema(blocks.PACKED_SCHEMA).parquet(str(tmp_path / "ids")))
    ids = F.struct("n_tokens", *[n for n, _ in blocks.STREAMS])
    found = stored.select("doc_id", "start", "n_tokens", blocks.ids_crc32(ids).alias("crc")).orderBy("start").collect()
    tokenizer, start, want = Tokenizer.from_file(TOKENIZER), 0, []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        own = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want.append((i, start, len(own), zlib.crc32(own.tobytes())))
        start += len(own)
    assert [tuple(r) for r in found] == want
