"""Merges against the library's, shortest paths against all paths, and exact round trips."""

from __future__ import annotations

import io
import os
import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from saleshouse.llm.pieces import PieceCodec, Transducer

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def coder():
    return Transducer(open(MODEL, "rb").read())


@pytest.fixture(scope="module")
def likely():
    """A model with probabilities."""
    rng, model = random.Random(3), io.BytesIO()
    words = "the then there her earth near hater tar rant neat ten 1 11 .".split()
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter([" ".join(rng.choices(words, k=12)) for _ in range(500)]),
        model_writer=model, model_type="unigram", vocab_size=300, hard_vocab_limit=False, byte_fallback=True,
        normalization_rule_name="identity", remove_extra_whitespaces=False, minloglevel=2,
    )
    return Transducer(model.getvalue())


def all_paths(coder: Transducer, text: str) -> float:
    """Least cost over every way to cut the text."""
    if not text:
        return 0.0
    first = len(text[0].encode()) * coder.byte_cost + all_paths(coder, text[1:])
    cuts = [coder.arcs[text[:n]][1] + all_paths(coder, text[n:]) for n in range(1, len(text) + 1) if text[:n] in coder.arcs]
    return min([first, *cuts])


@settings(max_examples=80, deadline=None)
@given(st.text(alphabet="theran \n1é🙂.”»,", max_size=9))
def test_path_is_shortest(likely, text):
    coder = likely
    assert not coder.by_merges
    normal = coder.processor.normalize(text)
    cost, ids = coder.shortest_path(normal)
    assert cost == pytest.approx(all_paths(coder, normal))
    own = {i: cost for i, cost in coder.arcs.values()} | {i: coder.byte_cost for i in coder.bytes.values()}
    by_run = memoryview(coder.encode(text)).cast("i").tolist()
    assert sum(own[i] for i in by_run) == pytest.approx(cost)


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="theranoius \n1é🙂.”»,▁", max_size=60) | st.text(st.characters(exclude_categories=["Cs"]), max_size=40))
def test_ids_are_the_library_s(coder, text):
    assert memoryview(coder.encode(text)).cast("i").tolist() == coder.processor.encode(text)


def test_ids_of_documents(coder, spark, small_dir):
    texts = [r["text"] or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    assert [t for t in texts if memoryview(coder.encode(t)).cast("i").tolist() != coder.processor.encode(t)] == []


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.characters(exclude_categories=["Cs"], exclude_characters="▁"), max_size=40))
def test_round_trip(coder, text):
    ids = memoryview(coder.encode(text)).cast("i").tolist()
    assert coder.decode(ids).decode() == text
    assert coder.processor.decode(ids) == text


def test_columns(spark):
    texts = [None, "", " ", "  two  spaces ", "naïve\n日本語\t🙂 12,5", "long " * 20_000, "x" * 3000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pieces int")
    codec = PieceCodec(docs, MODEL)
    rows = docs.select("doc_id", codec.encode("text").alias("found"))
    found = rows.select("doc_id", "found.restored", codec.decode("found.pieces").alias("t")).orderBy("doc_id").collect()
    assert [r["t"] for r in found] == [t or "" for t in texts] and all(r["restored"] for r in found)
    assert docs.limit(0).select(codec.encode("text")).count() == 0
