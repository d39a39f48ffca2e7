"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from saleshouse.llm.mixing import mix_documents, mix_sources
from saleshouse.llm.simhash import near_duplicates, without_near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"
#: Columns of the documents that are named like helpers of the stages.
CLASHING = "kept_id kept_hash digest_ spans clean_text whole cut cut_source copy found_language others own row".split()
WORDS = {"en": "the and that thing with other from which would".split(), "de": "und der nicht werden eine über schön zwischen".split()}


def corpus(spark):
    rng, rows = random.Random(6), []
    for i in range(120):
        lang = ("en", "de")[i % 2]
        text = " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "s", "er"]) for _ in range(rng.randint(30, 90)))
        rows.append((i, text, lang, ("a", "b", None)[i % 3]))
    rows += [(200 + i, rows[4][1], "en", "a") for i in range(30)]  # copies
    rows += [(300, None, None, None), (301, "", "en", "b"), (302, "12 34 - 56", None, "b"), (4, rows[4][1], "en", "a")]
    rows += [(None, rows[5][1] + " mehr", None, "b"), (303, "write to made.up@example.org about the other thing", "en", "a")]
    docs = spark.createDataFrame([(i, t, g, s, len(t or ""), "x") for i, t, g, s in rows], SCHEMA)
    return docs.select("*", *[F.lit(c).alias(c) for c in CLASHING])


def test_stages(spark, tmp_path):
    docs, found = corpus(spark), {}
    for name, stage in pipeline.STAGES:
        (result := stage(spark, docs, "")).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        found[name] = docs.collect()
        if name != "pieces":
            assert docs.columns == corpus(spark).columns == result.columns
            assert all(r[c] == c for r in found[name] for c in CLASHING)
    ids = {name: [r["doc_id"] for r in rows] for name, rows in found.items()}
    assert set(range(120)) <= set(ids["language"]) and not {300, 301, 302} & set(ids["language"])
    assert ids["near_duplicates"].count(4) == 1 and not set(range(200, 230)) & set(ids["near_duplicates"])
    assert sorted(ids["personal_data"], key=str) == sorted(ids["near_duplicates"], key=str)
    clean = {r["doc_id"]: r for r in found["personal_data"]}
    assert clean[303]["text"] == "write to [EMAIL] about the other thing"
    assert clean[303]["n_chars"] == len(clean[303]["text"])
    assert sorted(ids["pieces"], key=str) == sorted(ids["mix"], key=str)
    assert all(r["n_pieces"] == len(r["pieces"]) > 0 for r in found["pieces"])


def test_one_row_of_each_group_stays(spark):
    docs = corpus(spark)
    groups = {r["component_id"] for r in near_duplicates(docs).collect()}
    kept = without_near_duplicates(docs)
    assert {r["doc_id"] for r in kept.collect()} == groups and kept.count() == len(groups)


def test_mixed_documents_follow_the_mix(spark):
    docs = corpus(spark).dropDuplicates(["doc_id", "text"])
    taken = {r["doc_id"]: (r["taken"], r["size"]) for r in mix_sources(docs).collect()}
    rows = [r["doc_id"] for r in mix_documents(docs).collect()]
    for i, (words, size) in taken.items():
        assert rows.count(i) == (-(-words // size) if size else 0)


def test_empty_table(spark):
    docs = corpus(spark).limit(0)
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0


def test_unlabelled_documents_stay(spark):
    docs = corpus(spark).withColumn("lang", F.lit(None).cast("string"))
    kept = pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert kept.count() == docs.count() - 3  # those without letters


def test_run_leaves_the_session_as_it_was(spark, tmp_path):
    corpus(spark).write.parquet(str(tmp_path / "documents.parquet"))
    before = spark.conf.get(pipeline.BATCH_SETTING)
    assert pipeline.run(spark, str(tmp_path)).count() > 0
    assert spark.conf.get(pipeline.BATCH_SETTING) == before
