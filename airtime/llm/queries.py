"""The text operators applied to the text tables of a folder."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm import (clustering, exact_dedup, filter_audit, mixing, packing, simhash, site_quality, token_counts,
                         token_store, topk, unigram, warc_archive)
from airtime.session import checkpoint_root, materialize

STORE_END_ID = 2
STORE_VOCABULARY = 49_408
TOKEN_LIMIT = 512
PACKED_END_ID = 0
SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer_file(name: str) -> Path:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def new_folder(spark: SparkSession, kind: str) -> str:
    return f"{checkpoint_root(spark)}/{kind}-{uuid.uuid4().hex}"


def token_store_contents(spark: SparkSession, base: str) -> DataFrame:
    """Write the token ids of all documents to a token store and read it
    back: position, token count and checksum of each document."""
    kind = token_store.id_type(STORE_VOCABULARY)
    encoded = materialize(token_store.encode_documents(
        table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json").read_text(), STORE_END_ID, kind))
    path = new_folder(spark, "token-store")
    token_store.write_token_store(encoded, path, kind)
    return token_store.read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all web pages to an archive and read its records back."""
    path = new_folder(spark, "warc-archive")
    warc_archive.write_archive(table(spark, base, "pages"), path)
    return warc_archive.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_by_site(spark: SparkSession, base: str) -> DataFrame:
    """Quality of all documents by their text and their site: the source is
    the host, its language section the path."""
    return site_quality.site_quality(table(spark, base, "documents"), table(spark, base, "labels"), "source", "lang")


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which documents repeat the text of another, and which copy stays."""
    return exact_dedup.find_copies(table(spark, base, "documents"))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of all documents, and which exceed the limit."""
    counts = token_counts.count_tokens(table(spark, base, "documents"),
                                       tokenizer_file("byte_bpe_50k.json").read_text())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose fingerprints over 3-word shingles differ in
    at most 2 bits, directly or over others."""
    return simhash.near_duplicates(table(spark, base, "documents"), shingle_words=3, distance=2)


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document a mix of all sources takes."""
    return mixing.mix_sources(table(spark, base, "documents"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 5 best matches of every fiftieth vector among all others."""
    vectors = topk.quantise(table(spark, base, "embeddings"))
    return topk.top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def encoded_pieces(spark: SparkSession, base: str) -> DataFrame:
    """SentencePiece ids of all documents, and whether decoding them gives
    the text back."""
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    encoded = unigram.encode_texts(table(spark, base, "documents").select("doc_id", "text"), model)
    return unigram.decode_texts(encoded, model).select(
        "doc_id", (F.octet_length("piece_ids") / 4).cast("bigint").alias("n_pieces"), "piece_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return filter_audit.audit_filters(table(spark, base, "documents"), table(spark, base, "labels"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The place of every document, or of its pieces, in training sequences."""
    packed = packing.pack_documents(table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json").read_text(),
                                    PACKED_END_ID, SEQUENCE_TOKENS)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def clustered_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 8 clusters of all vectors after 10 rounds."""
    vectors = clustering.quantise(table(spark, base, "embeddings"), width=64, scale=1024)
    return clustering.cluster_vectors(vectors, clusters=8, rounds=10, seed=3)
