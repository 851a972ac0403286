"""Packing of documents into sequences of equal length, with few left short.

Only the number of documents of each token length matters for a good packing,
and that histogram has as many entries as a sequence has tokens, whatever the
size of the corpus.  Patterns are sets of a few lengths that fill a sequence
exactly.  How often each is repeated comes from a non-negative least squares
fit to the histogram.  The counts are rounded, and what they leave is packed
by best fit.  Documents then take the places of their length in turn.

Documents longer than a sequence are cut; their first piece takes what the
full ones leave."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.llm.batches import slices
from airtime.llm.token_store import id_type
from airtime.session import materialize

#: How byte-level tokenizers of this family cut texts before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Most documents in a pattern, and patterns of each number of documents.
PATTERN_DOCUMENTS = 6
PATTERNS = 4000
FIT_ROUNDS = 400


class ByteEncoder:
    """Token ids by a byte-level BPE tokenizer, a few times faster than its
    own library.  That encodes the texts whose white space is too long for the
    faster one."""

    def __init__(self, tokenizer_json: str) -> None:
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        # Vocabularies write bytes that can't be printed as characters from 256 on.
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in printed]
        byte_of = dict(zip(map(chr, [*printed, *range(256, 256 + len(others))]), printed + others, strict=True))
        special = {token["content"]: token["id"] for token in json.loads(tokenizer_json)["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): number
                 for token, number in self.library.get_vocab().items() if token not in special}
        self.fast = Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            return self.library.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def byte_encoder(tokenizer_json: str) -> ByteEncoder:
    """One encoder for all tasks of a worker."""
    return ByteEncoder(tokenizer_json)


def cut_documents(docs: DataFrame, tokenizer_json: str, end_id: int, size: int, kind: str) -> DataFrame:
    """The pieces of all documents, each followed by ``end_id``, with at most
    ``size`` ids, packed as numbers of type ``kind``.  ``task`` and ``turn``
    number the pieces of each length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = byte_encoder(tokenizer_json).ids, TaskContext.get().partitionId()
        seen = [0] * (size + 1)
        for batch in (part for whole in batches for part in slices(whole, 1)):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.array([*encode(text or ""), end_id], kind)
                edges = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
                    rows.append((doc_id, piece, start, end - start, seen[end - start], ids[start:end].tobytes()))
                    seen[end - start] += 1
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array([task] * len(rows), pa.int32())] + [pa.array(column, kind) for column, kind in zip(
                    columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                ["task", "doc_id", "piece", "start", "length", "turn", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "task int, doc_id bigint, piece int, start bigint, length bigint, turn bigint, ids binary")


def full_patterns(counts: np.ndarray) -> np.ndarray:
    """Sets of lengths that fill a sequence, one per row and padded with 0:
    all pairs, and larger sets drawn by how frequent their lengths are."""
    size, have = len(counts) - 1, counts > 0
    low = np.arange(1, size // 2 + 1)
    low = low[have[low] & have[size - low]]
    found = [np.column_stack([size - low, low])]
    present, draw = np.flatnonzero(have), np.random.default_rng(0)
    for documents in range(3, PATTERN_DOCUMENTS + 1):
        some = draw.choice(present, (4 * PATTERNS, documents - 1), p=counts[present] / counts.sum())
        last = size - some.sum(axis=1)
        fits = (last > 0) & have[np.maximum(last, 0)]
        found.append(np.unique(np.sort(np.column_stack([some, last])[fits]), axis=0)[:PATTERNS])
    return np.concatenate([np.pad(x, ((0, 0), (0, PATTERN_DOCUMENTS - x.shape[1]))) for x in found])


def fitted_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each pattern occurs, so that their lengths add up to
    ``counts`` as nearly as can be: non-negative least squares by projected
    gradients with momentum."""
    used = patterns > 0
    lengths_of = lambda x: np.bincount(patterns.ravel(), (x[:, None] * used).ravel(), minlength=len(counts))
    gradient = lambda rest: np.where(used, rest[patterns], 0).sum(axis=1)
    norm, x = 1.0, np.ones(len(patterns))
    for _ in range(20):
        x = gradient(lengths_of(x))
        norm = np.linalg.norm(x) or 1.0
        x /= norm
    repeats, ahead, pace = np.zeros(len(patterns)), np.zeros(len(patterns)), 1.0
    for _ in range(FIT_ROUNDS):
        following = np.maximum(0, ahead - gradient(lengths_of(ahead) - counts) / (1.05 * norm))
        pace, before = (1 + (1 + 4 * pace * pace) ** 0.5) / 2, pace
        repeats, ahead = following, following + (before - 1) / pace * (following - repeats)
    return repeats


def best_fit(left: np.ndarray) -> list[int]:
    """Lengths for one more sequence: the longest left, then one that fills
    the gap, or leaves a gap that another fills, or the longest that fits."""
    left, gap, own = left.copy(), len(left) - 1, []
    while gap:
        fits = np.flatnonzero(left[:gap + 1])
        if not len(fits):
            break
        pairs = fits[left[gap - fits] > (gap - fits == fits)] if own and not left[gap] else fits[:0]
        own.append(int((pairs if len(pairs) else fits)[-1]))
        left[own[-1]] -= 1
        gap -= own[-1]
    return own


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Sets of lengths and how many sequences hold each, for ``counts[n]``
    pieces of length n.  Every step of the best fit uses up a length, so the
    plan is no longer than the patterns and the lengths together."""
    left, plan = counts.copy(), []

    def use(own: list[int], most: int | None = None) -> None:
        lengths, times = np.unique(own, return_counts=True)
        repeats = int((left[lengths] // times).min())
        repeats = repeats if most is None else min(repeats, most)
        if repeats:
            left[lengths] -= repeats * times
            plan.append((own, repeats))

    patterns = full_patterns(left) if left.any() else np.zeros((0, PATTERN_DOCUMENTS), "i8")
    if len(patterns):
        # Rounding the running sum keeps the number of sequences.
        repeats = np.diff(np.floor(np.cumsum(fitted_repeats(patterns, left)) + 0.5), prepend=0).astype("i8")
        for i in np.flatnonzero(repeats).tolist():
            use(patterns[i][patterns[i] > 0].tolist(), int(repeats[i]))
    while left.any():
        use(best_fit(left))
    return plan


def places(plan: list[tuple[list[int], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The plan by length: from which turn of which length on pieces go to
    which sequences, and at which offset."""
    rows, taken, sequence = [], {}, 0
    for own, repeats in plan:
        offset = 0
        for length in own:
            rows.append((length, taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + repeats
            offset += length
        sequence += repeats
    return tuple(np.array(sorted(rows), "i8").reshape(-1, 4).T)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, size: int) -> DataFrame:
    """Every piece of every row of ``docs`` and its place in a sequence of at
    most ``size`` ids: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``sequence_id``, ``offset`` and ``ids``
    (packed unsigned 32-bit, little-endian).

    A null text counts as empty and holds only ``end_id``.  Rows that repeat an
    id are packed one by one.  Other columns are not read."""
    kind = id_type(max(end_id + 1, byte_encoder(tokenizer_json).fast.n_vocab))
    pieces = materialize(cut_documents(docs, tokenizer_json, end_id, size, kind))
    counts = materialize(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    histogram = np.zeros(size + 1, "i8")
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row.length] = row.n
    length, first, sequence, offset = places(plan_sequences(histogram))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.searchsorted(length, np.arange(size + 2))
        for batch in batches:
            own, turn = (batch.column(name).to_numpy() for name in ("length", "turn"))
            place = np.empty(len(own), "i8")
            for one in np.unique(own).tolist():
                low, high, here = edges[one], edges[one + 1], own == one
                place[here] = low + np.searchsorted(first[low:high], turn[here], side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("doc_id", "piece", "start", "length")),
                 pa.array(sequence[place] + turn - first[place]), pa.array(offset[place]),
                 pa.array([np.frombuffer(ids, kind).astype("<u4").tobytes() for ids in batch.column("ids").to_pylist()],
                          pa.binary())],
                ["doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # The same join at every size, so that what it moves grows with the corpus.
    return (pieces.join(before.hint("merge"), ["length", "task"]).withColumn("turn", F.col("turn") + F.col("before"))
            .mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, sequence_id bigint, "
                             "offset bigint, ids binary"))
