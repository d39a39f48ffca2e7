"""Corpus jobs over a folder of tables, each returning one lazy DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleshouse.llm import language
from saleshouse.llm import token_blocks as blocks
from saleshouse.llm.mixing import mix_sources
from saleshouse.llm.neighbours import top_products, whole_numbers
from saleshouse.llm.packing import pack_pieces, token_pieces
from saleshouse.llm.phrases import collocations
from saleshouse.llm.pieces import PieceCodec
from saleshouse.llm.privacy import EMAIL, IP, CARD, PHONE, TERM, find_personal_data, listed
from saleshouse.llm.scoring import score_documents
from saleshouse.llm.sharding import shard_documents
from saleshouse.llm.simhash import near_duplicates
from saleshouse.llm.storage import Scratch


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file of public tokenizers, by default in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from each document."""
    return mix_sources(documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken", "source")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token ids, each ended by id 0, and list what the files hold."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    path = f"{Scratch(spark, 'tokens').root}/ids"
    blocks.write_token_blocks(documents(spark, folder), tokenizer, path, end_id=0)
    stored = blocks.with_starts(spark.read.schema(blocks.PACKED_SCHEMA).parquet(path))
    ids = F.struct("n_tokens", *[name for name, _ in blocks.STREAMS])
    return stored.select("doc_id", "start", "n_tokens", blocks.ids_crc32(ids).alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    groups = near_duplicates(documents(spark, folder), shingle=4, bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones."""
    docs = documents(spark, folder).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = language.train(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.identify(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document and the terms that reveal it."""
    found = find_personal_data(documents(spark, folder))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != TERM)
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in (EMAIL, IP, CARD, PHONE)],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = shard_documents(documents(spark, folder), shards=16)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = vectors.select(F.col("vec_id").alias("id"), whole_numbers("embedding", 256).alias("vector"))
    return top_products(vectors.where(F.col("id") % 50 == 0), vectors, k=5)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = score_documents(documents(spark, folder), learn=~held_out)
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scores.select("doc_id", held_out.alias("held_out"), *columns)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    docs = documents(spark, folder)
    codec = PieceCodec(docs, tokenizer_file("piece_bpe_32k.model"))
    found = docs.select("doc_id", codec.encode("text").alias("found"))
    return found.select("doc_id", F.size("found.pieces").alias("n_pieces"), "found.pieces", "found.restored")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids, each ended by id 0, packed into sequences of at most 2048."""
    pieces = token_pieces(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), capacity=2048, end_id=0)
    return pack_pieces(pieces, 2048, Scratch(spark, "packing"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 closest phrases of two to four words in each language."""
    return collocations(documents(spark, folder), Scratch(spark, "phrases"))
