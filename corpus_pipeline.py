"""Prepares the documents table for training a language model.

``STAGES`` are applied in order.  Each takes (spark, docs, folder of tables)
and returns documents; every result is stored and read again by the next."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm import exact_dedup, mixing, simhash, site_quality, unigram
from airtime.llm.queries import table, tokenizer_file
from airtime.session import checkpoint_root, materialize


#: Numbers the rows from the first stage to the mix, as ids can be missing or
#: repeat.
ROW_KEY = "corpus_row_key"
#: Where the mix uses a row, until it is in order.
PLACE = "corpus_place"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``ROW_KEY``, stored so that it stays the same."""
    if ROW_KEY in docs.columns:
        return docs
    return materialize(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()))


def named_by_key(docs: DataFrame) -> DataFrame:
    """``docs`` with the row key as id, for operators that decide by id."""
    return docs.withColumn("doc_id", F.col(ROW_KEY))


def only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is in ``keys``.  The join is the same at
    every size, and the only step of a stage that moves the texts."""
    return docs.join(materialize(keys.select(ROW_KEY)).hint("merge"), ROW_KEY, "left_semi")


def one_of_each(docs: DataFrame, decisions: DataFrame, group: str, best: Column) -> DataFrame:
    """One row of each ``group`` of ``decisions``: that with the key ``best``,
    an aggregate of ``own_id`` and the row key."""
    ids = docs.select(ROW_KEY, F.col("doc_id").cast("bigint").alias("own_id"))
    members = decisions.select(F.col("doc_id").alias(ROW_KEY), F.col(group).alias("group")).join(ids, ROW_KEY)
    return only(docs, members.groupBy("group").agg(best.alias(ROW_KEY)))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    docs = keyed(docs)
    labels = docs.select(ROW_KEY, F.col("doc_id").cast("bigint")).join(table(spark, sf_dir, "labels"), "doc_id").select(
        F.col(ROW_KEY).alias("doc_id"), "quality")
    decisions = site_quality.site_quality(named_by_key(docs), labels, "source", "lang")
    return only(docs, decisions.filter("kept").withColumnRenamed("doc_id", ROW_KEY))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, that with the largest id."""
    docs = keyed(docs)
    return one_of_each(docs, exact_dedup.find_copies(named_by_key(docs)), "keep_id",
                       F.max(F.struct("own_id", ROW_KEY))[ROW_KEY])


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    docs = keyed(docs)
    return one_of_each(docs, simhash.near_duplicates(named_by_key(docs), shingle_words=3, distance=2), "component_id",
                       F.min(F.struct(F.col("own_id").isNull().alias("no_id"), "own_id", ROW_KEY))[ROW_KEY])


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix uses them, up to 3 times each, stored in
    the order of the mix, without the row key, which then would repeat."""
    docs = keyed(docs)
    uses = mixing.mix_sources(docs, key=ROW_KEY).select(ROW_KEY, F.explode("places").alias(PLACE))
    return (docs.join(materialize(uses).hint("merge"), ROW_KEY).repartitionByRange(PLACE)
            .sortWithinPartitions(PLACE, ROW_KEY).drop(PLACE, ROW_KEY))


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the ids of their SentencePiece pieces."""
    return unigram.encode_texts(docs, tokenizer_file("piece_bpe_32k.model").read_bytes())


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", dissimilar_documents),
    ("mixing", mixed_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
