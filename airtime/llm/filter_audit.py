"""How text filters overlap, and what each removes in every order.

The words of all documents get numbers from one dictionary, and shards of
documents become sparse matrices with a row per document and a column per
word.  A row's sum is the number of its words and its entries are the distinct
ones, which two of the filters need.  The other filters look at characters or
at equal texts.

Which filters a document fails is one of 32 combinations.  Their counts are
all that the report needs, whatever the number of documents and orders."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations
from string import ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.llm.batches import byte_planes, from_byte_planes, slices, utf8
from airtime.session import materialize

#: Too few words, repeated words, capitals, symbols, repeated text.
FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SYMBOLS = re.compile(rb"[#$%&*|]")
#: Bytes of text after which a shard of whole documents is closed.
SHARD_BYTES = 8_000_000

DOCUMENT_ARRAYS = "doc_ids array<bigint>, parts array<string>, digests array<binary>, marks array<int>"
LOCAL_SCHEMA = f"shard bigint, {DOCUMENT_ARRAYS}, entries binary, columns binary, counts binary, words array<binary>"
MATRIX_SCHEMA = f"{DOCUMENT_ARRAYS}, row_starts array<bigint>, columns binary, counts binary"


def character_marks(text: bytes) -> int:
    """The bits of the filters on characters that a text fails."""
    capitals = len(text) - len(text.translate(None, ascii_uppercase.encode()))
    return ((100 * capitals > MOST_CAPITALS_PERCENT * len(text.decode())) << FILTERS.index("C")
            | (SYMBOLS.search(text) is not None) << FILTERS.index("D"))


def local_shards(docs: DataFrame, part: str) -> DataFrame:
    """Shards whose words are numbered in the order of ``words``, each shard
    with a list of its own."""
    def close(shard: int, docs: list[tuple], codes: dict[bytes, int]) -> dict:
        sizes = [len(doc[4]) for doc in docs]
        pairs, counts = np.unique(np.repeat(np.arange(len(docs)), sizes) << 32 | np.concatenate(
            [doc[4] for doc in docs]), return_counts=True)
        return {"shard": shard, "doc_ids": [doc[0] for doc in docs], "parts": [doc[1] for doc in docs],
                "digests": [doc[2] for doc in docs], "marks": [doc[3] for doc in docs],
                "entries": byte_planes(np.bincount(pairs >> 32, minlength=len(docs))),
                "columns": byte_planes(pairs & 0xFFFFFFFF), "counts": byte_planes(counts), "words": list(codes)}

    schema = pa.schema([("shard", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("parts", pa.list_(pa.string())),
                        ("digests", pa.list_(pa.binary())), ("marks", pa.list_(pa.int32())), ("entries", pa.binary()),
                        ("columns", pa.binary()), ("counts", pa.binary()), ("words", pa.list_(pa.binary()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, docs, codes, size = TaskContext.get().partitionId() << 32, [], {}, 0
        for batch in (part for whole in batches for part in slices(whole, 2)):
            for doc_id, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                            utf8(batch.column(2)), strict=True):
                own = text.split()
                for word in set(own).difference(codes):
                    codes[word] = len(codes)
                docs.append((doc_id, source, sha256(text).digest(), character_marks(text),
                             np.fromiter(map(codes.__getitem__, own), "i4", len(own))))
                size += len(text)
                if size >= SHARD_BYTES:
                    yield pa.RecordBatch.from_pylist([close(shard, docs, codes)], schema)
                    shard, docs, codes, size = shard + 1, [], {}, 0
        if docs:
            yield pa.RecordBatch.from_pylist([close(shard, docs, codes)], schema)

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       "text").mapInArrow(run, LOCAL_SCHEMA)


def document_term_matrix(docs: DataFrame, part: str = "source") -> tuple[DataFrame, DataFrame]:
    """The matrix in compressed rows, one row per shard of documents, and the
    dictionary of its columns (``word`` in UTF-8, ``column``).

    The entries of document i start at ``row_starts[i]`` in ``columns`` (packed
    64-bit numbers) and ``counts`` (packed unsigned 32-bit)."""
    shards = materialize(local_shards(docs, part))
    words = shards.select("shard", F.posexplode("words").alias("code", "word"))
    dictionary = materialize(words.select("word").distinct().withColumn("column", F.monotonically_increasing_id()))
    numbers = words.join(dictionary.hint("merge"), "word").select(F.col("shard").alias("of_shard"), "code", "column")

    def build(own: pd.DataFrame, numbers: pd.DataFrame) -> pd.DataFrame:
        column_of = np.zeros(len(numbers), "i8")
        column_of[numbers["code"]] = numbers["column"]
        rows = own[["doc_ids", "parts", "digests", "marks"]].copy()
        rows["row_starts"] = [np.cumsum([0, *from_byte_planes(x)]) for x in own["entries"]]
        rows["columns"] = [column_of[from_byte_planes(x)].astype("<i8").tobytes() for x in own["columns"]]
        rows["counts"] = [from_byte_planes(x).tobytes() for x in own["counts"]]
        return rows

    return shards.drop("words").groupBy("shard").cogroup(numbers.groupBy("of_shard")).applyInPandas(
        build, MATRIX_SCHEMA), dictionary


def failed_filters(matrix: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``digest`` and ``failed`` of every document: the
    bits of the filters that it fails, all but that on repeated texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].values for name in (
                    "doc_ids", "parts", "digests", "marks", "row_starts")}
                counts, starts = np.frombuffer(batch.column("counts")[at].as_py(), "<u4"), row["row_starts"].to_numpy()
                distinct = np.diff(starts)
                words = np.diff(np.append(0, np.cumsum(counts, dtype="i8"))[starts])
                few = words < LEAST_WORDS
                repeated = 100 * distinct < LEAST_DISTINCT_PERCENT * words
                failed = row["marks"].to_numpy() | few << FILTERS.index("A") | repeated << FILTERS.index("B")
                yield pa.RecordBatch.from_arrays([row["doc_ids"], row["parts"], row["digests"],
                                                  pa.array(failed.astype("i4"))], ["doc_id", "part", "digest", "failed"])

    return matrix.drop("columns").mapInArrow(run, "doc_id bigint, part string, digest binary, failed int")


def with_repeated_texts(rows: DataFrame) -> DataFrame:
    """``rows`` with the filter on repeated texts: one fails if the same text
    has a smaller id.  Rows without an id come after all others."""
    last = F.lit(2**63 - 1)
    order = F.coalesce("doc_id", last)
    first = rows.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("n")).filter("n > 1")
    repeated = F.coalesce(F.col("first") < order, F.lit(False)).cast("int") * (1 << FILTERS.index("E"))
    return rows.join(first.select("digest", "first"), "digest", "left").select(
        "doc_id", "part", F.col("failed").bitwiseOR(repeated).alias("failed"))


def removal_report(rows: DataFrame) -> DataFrame:
    """What the filters remove, from rows of ``part``, ``failed``, ``good`` and
    ``toxic``; see :func:`audit_filters`."""
    cells = rows.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = (cells.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
             .select("part", "cells", F.explode(F.lit(orders)).alias("filter_order"))
             .select("*", F.transform(F.sequence(F.lit(1), F.lit(len(FILTERS))), lambda at: F.pow(
                 F.lit(2), F.ascii(F.substr("filter_order", at, F.lit(1))) - ord(FILTERS[0])).cast("int")).alias("bits"))
             .select("*", F.posexplode("bits").alias("before", "own"))
             .withColumn("earlier", F.aggregate(F.slice("bits", 1, F.col("before")), F.lit(0), lambda a, b: a + b)))

    fails = lambda cell, bits: cell["failed"].bitwiseAND(F.col(bits)) != 0

    def total(which, value="n") -> Column:
        counted = value if callable(value) else lambda cell: cell[value]
        return F.aggregate(F.filter("cells", which), F.lit(0).cast("bigint"), lambda sum_, cell: sum_ + counted(cell))

    removed = lambda cell: fails(cell, "own") & ~fails(cell, "earlier")
    share = lambda cell: (cell["n"] * len(orders) / F.bit_count(cell["failed"])).cast("bigint")
    return steps.select(
        "part", "filter_order", (F.col("before") + 1).alias("step"),
        total(lambda cell: ~fails(cell, "own") & ~fails(cell, "earlier")).alias("kept"),
        total(removed).alias("removed"), total(lambda cell: fails(cell, "own") & fails(cell, "earlier")).alias("redundant"),
        total(lambda cell: cell["failed"] == F.col("own")).alias("unique_fails"),
        total(removed, "good").alias("good_lost"), total(removed, "toxic").alias("toxic_lost"),
        # In every order, the first of the filters that a document fails removes it.
        total(lambda cell: fails(cell, "own"), share).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """For each value of ``part``, each order of the five filters and each
    step of that order: documents ``kept`` after it, ``removed`` by it, failing
    its filter but ``redundant`` as removed before, and failing only its filter
    (``unique_fails``); of the removed, those labelled good (``good_lost``) and
    toxic (``toxic_lost``); and ``shapley``, what its filter removes summed over
    all orders.

    A null text counts as empty, a null part as an empty one.  Rows that repeat
    an id are counted one by one; of labels that repeat one, the highest count.
    Of ``docs``, only ``doc_id``, ``text`` and ``part`` are read."""
    matrix, _ = document_term_matrix(docs, part)
    rows = with_repeated_texts(materialize(failed_filters(matrix)))
    known = labels.filter("doc_id is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    return removal_report(rows.join(known, "doc_id", "left"))
