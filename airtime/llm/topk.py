"""Exact top-k search over vectors by an impact-ordered index.

Components become integers, and each one that isn't zero is a posting: its
dimension, its vector and its impact.  The postings of a block of vectors
are kept in segments of falling impact.  A search adds up scores segment by
segment.  After each one, what is still missing from a score is at most the
product of the query's length and the length of the vector's unread part.
Reading stops only when this proves that few vectors can still be among the
best; those are scored again from the whole vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.session import materialize

#: Vectors in a block of the index, and queries that search it together.
BLOCK_VECTORS = 16384
QUERY_BATCH = 256
#: Queries that are sent to a block together; more go to further tasks.
SENT_QUERIES = 16384
#: A segment holds impacts down to this share of those in the one before.
SEGMENT_STEP = 0.6
#: Share of query-vector pairs that are worth scoring one by one.
RESCORED_SHARE = 0.02


def quantise(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``impacts`` (floor of ``scale`` times each component).
    Rows without an id, and vectors that are null or hold a component that is
    null or not finite, are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector"))
            .filter(F.col("vec_id").isNotNull() & F.forall("vector", finite))
            .select("vec_id", F.transform("vector", lambda x: F.floor(x * scale)).alias("impacts")))


def matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    out = np.zeros((len(rows), width))
    for target, row in zip(out, rows, strict=True):
        target[:len(row)] = row
    return out


def whole_scores(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner products of rows in whole numbers.  One beyond 64 bits becomes the
    nearest number that fits."""
    vectors, queries = vectors.astype("i8"), queries.astype("i8")
    largest = np.abs(vectors.astype("f8")).max(initial=0) * np.abs(queries.astype("f8")).max(initial=0)
    if largest * vectors.shape[1] < 2**62:
        return np.einsum("ij,ij->i", vectors, queries)
    scores = (vectors.astype(object) * queries.astype(object)).sum(axis=1)
    return np.array([max(-2**63, min(2**63 - 1, score)) for score in scores], "i8")


def segments(vectors: np.ndarray) -> Iterator[tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray]]:
    """The postings by falling absolute impact: in each segment, the vectors
    and impacts of each dimension, and the length of every vector's part that
    later segments hold."""
    size = np.abs(vectors)
    upper = size.max(initial=0) + 1
    while upper > 1:
        lower = max(1.0, upper * SEGMENT_STEP)
        inside = (size >= lower) & (size < upper)
        postings = [(dim, at, vectors[at, dim]) for dim in range(vectors.shape[1])
                    if len(at := np.flatnonzero(inside[:, dim]))]
        yield postings, np.sqrt((np.where(size < lower, vectors, 0) ** 2).sum(axis=1))
        upper = lower


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 index: list, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best vectors of a block for each query, itself excluded."""
    size = np.sqrt((vectors ** 2).sum(axis=1))
    for start in range(0, len(queries), QUERY_BATCH):
        batch, own = queries[start:start + QUERY_BATCH], query_ids[start:start + QUERY_BATCH]
        allowed = ids[:, None] != own
        scores, length = np.zeros(allowed.shape), np.sqrt((batch ** 2).sum(axis=1))
        possible = allowed
        for postings, unread in index:
            for dim, at, impacts in postings:
                scores[at] += impacts[:, None] * batch[:, dim]
            if len(ids) <= k:
                continue
            slack = (unread[:, None] * (1 + 1e-9) + size[:, None] * 1e-12) * length + 1e-6
            sure = np.where(allowed, scores - slack, -np.inf)
            proven = np.partition(sure, len(ids) - k, axis=0)[len(ids) - k]
            possible = allowed & (scores + slack >= proven)
            if possible.mean() <= RESCORED_SHARE:
                break
        vector, query = np.nonzero(possible)
        exact = whole_scores(vectors[vector], batch[query])
        order = np.lexsort((ids[vector], -exact, query))
        query, vector, exact = query[order], vector[order], exact[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < k
        yield pd.DataFrame({"query_id": own[query[best]], "vec_id": ids[vector[best]], "score": exact[best]})


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each row of ``queries`` the ``k`` highest inner products among
    ``vectors`` (both as :func:`quantise` returns them): ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``.

    Vectors with the query's id are left out; ties go to the smaller
    ``vec_id``; with fewer than ``k`` others, all are returned.  Rows that
    repeat an id each count.  Every query meets every block of vectors, in
    which it keeps ``k`` rows.  A task holds one block and one batch of
    queries, both of bounded size."""
    vectors, queries = materialize(vectors), materialize(queries)
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("impacts")).alias("width")).first()
    width, blocks = size.width or 0, -(-size.n // BLOCK_VECTORS) or 1
    batches = -(-queries.count() // SENT_QUERIES) or 1
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    placed = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
        "batch", each(batches))
    sent = queries.withColumn("batch", F.pmod(F.monotonically_increasing_id(), F.lit(batches)).cast("int")).withColumn(
        "block", each(blocks))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if block.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="i8")
        own = matrix(block["impacts"], width)
        found = search_block(matrix(asked["impacts"], width), asked["vec_id"].to_numpy(), own,
                             block["vec_id"].to_numpy(), list(segments(own)), k)
        return pd.concat(found)

    found = placed.groupBy("block", "batch").cogroup(sent.groupBy("block", "batch")).applyInPandas(
        search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
