"""Corpus preparation: from raw documents to a mixed, encoded corpus.

Each stage is a function of the session, its predecessor's documents and the
folder of tables.  ``run`` stores every stage's result in the shared work folder
and reads it back, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleshouse.llm import language
from saleshouse.llm.mixing import mix_documents
from saleshouse.llm.pieces import PieceCodec
from saleshouse.llm.privacy import find_personal_data
from saleshouse.llm.queries import documents, tokenizer_file
from saleshouse.llm.simhash import without_near_duplicates
from saleshouse.llm.storage import Scratch


#: Rows that a Python worker gets at a time.  Texts are long and a batch is held whole.
BATCH_ROWS = 500
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _in_short_batches(spark: SparkSession) -> None:
    """Lower the session's batch size for Python functions; it counts when the stage's result is written."""
    spark.conf.set(BATCH_SETTING, BATCH_ROWS)


#: Columns that the stages work with.
USED = ("doc_id", "text", "lang", "source")


def _apart(docs: DataFrame) -> DataFrame:
    """The documents with all columns that no stage works with in one, so that no stage's own columns clash with them."""
    return docs.select(*USED, F.struct(F.lit(0), *[c for c in docs.columns if c not in USED]).alias("others"))


def _together(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents of :func:`_apart` with their columns as before."""
    return docs.select(*[F.col(c) if c in USED else F.col("others")[c].alias(c) for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told, with that language; texts without letters and toss-ups go.

    Where no document has a language to learn from, all with letters stay as they are.
    """
    _in_short_batches(spark)
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = _apart(docs).withColumn("found_language", language.identify(docs, model))
    kept = found.where((F.col("found_language.lang") != language.UNKNOWN) & ~F.col("found_language.ambiguous"))
    return _together(kept.withColumn("lang", F.col("found_language.lang")), docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    _in_short_batches(spark)
    return _together(without_near_duplicates(_apart(docs), shingle=4, bits=4), docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and the terms that reveal it replaced by their kind."""
    clean = find_personal_data(_apart(docs)).withColumn("text", F.col("clean_text"))
    return _together(clean, docs.columns).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources mixed by weight; documents repeat or go as their source's target asks."""
    return _together(mix_documents(_apart(docs)), docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document."""
    _in_short_batches(spark)
    codec = PieceCodec(docs, tokenizer_file("piece_bpe_32k.model"))
    found = docs.select("doc_id", "lang", "source", codec.encode("text").alias("found"))
    return found.select("doc_id", "lang", "source", F.size("found.pieces").alias("n_pieces"), "found.pieces")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("personal_data", without_personal_data),
    ("mix", mixed_sources),
    ("pieces", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the encoded corpus.

    The session's batch size is afterwards what it was before.
    """
    scratch, docs, before = Scratch(spark, "corpus"), documents(spark, folder), spark.conf.get(BATCH_SETTING)
    try:
        for name, stage in STAGES:
            docs = scratch.save(stage(spark, docs, folder), name)
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return docs
