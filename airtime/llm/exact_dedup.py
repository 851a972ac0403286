"""Exact duplicates by an exchange of compressed fingerprints.

Texts are equal when they are identical after lower-casing A-Z.  Tasks hash
their documents and send each owner of a fingerprint range the sorted
fingerprints in it, Golomb-coded.  Owners answer with a bitmap of those that
others hold too.  Only the texts of such suspects are shuffled, and grouping
them by their full text decides which are copies.

A text that fills a third of the table is one fingerprint per sender in the
exchange and one row per task in the grouping."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.batches import utf8
from airtime.session import materialize

#: Documents whose fingerprints a task sends together.
CHUNK_ROWS = 1 << 17
FINGERPRINT_BITS = 48
#: Documents for which there is one owner at least, so that the fingerprints an
#: owner receives stay bounded.
OWNER_ROWS = 1 << 22

SLICE_SCHEMA = ("chunk string, owner int, n int, remainder_bits int, quotients binary, remainders binary, "
                "doc_ids array<bigint>, digests binary, slots binary")


def golomb(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Sorted distinct numbers as Golomb-coded gaps, with a power of two as
    the divisor: its bits, the unary quotients and the binary remainders."""
    gaps = np.diff(values, prepend=0)
    bits = max(0, int(gaps.mean()).bit_length() - 1)
    stops = np.cumsum((gaps >> bits) + 1) - 1
    unary = np.zeros(stops[-1] + 1, "u1")
    unary[stops] = 1
    binary = (gaps[:, None] >> np.arange(bits) & 1).astype("u1")
    return bits, np.packbits(unary).tobytes(), np.packbits(binary).tobytes()


def from_golomb(bits: int, quotients: bytes, remainders: bytes, count: int) -> np.ndarray:
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, "u1")))[:count]
    binary = np.unpackbits(np.frombuffer(remainders, "u1"), count=count * bits).reshape(count, bits)
    return np.cumsum((np.diff(stops, prepend=-1) - 1 << bits) + binary @ (1 << np.arange(bits, dtype="i8")))


def fingerprint_slices(docs: DataFrame, owners: int) -> DataFrame:
    """Per chunk of documents and owner: the fingerprints sent to that owner,
    and the documents they belong to (``slots``: which fingerprint)."""
    schema = pa.schema([("chunk", pa.string()), ("owner", pa.int32()), ("n", pa.int32()),
                        ("remainder_bits", pa.int32()), ("quotients", pa.binary()), ("remainders", pa.binary()),
                        ("doc_ids", pa.list_(pa.int64())), ("digests", pa.binary()), ("slots", pa.binary())])

    def slices(ids: list, digests: list[bytes]) -> pa.RecordBatch:
        chunk, cells = uuid.uuid4().hex, np.frombuffer(b"".join(digests), "u1").reshape(-1, 32)
        prints = cells[:, :8].copy().view(">u8").ravel().astype("u8") >> np.uint64(64 - FINGERPRINT_BITS)
        order = np.argsort(prints, kind="stable")
        prints, cells = prints[order].astype("i8"), cells[order]
        bounds = [(owner << FINGERPRINT_BITS) // owners for owner in range(owners + 1)]
        edges = np.searchsorted(prints, bounds).tolist()
        rows = []
        for owner, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
            if end > start:
                distinct, slots = np.unique(prints[start:end], return_inverse=True)
                bits, quotients, remainders = golomb(distinct - bounds[owner])
                rows.append({"chunk": chunk, "owner": owner, "n": len(distinct), "remainder_bits": bits,
                             "quotients": quotients, "remainders": remainders,
                             "doc_ids": [ids[i] for i in order[start:end].tolist()],
                             "digests": cells[start:end].tobytes(), "slots": slots.astype("<u4").tobytes()})
        return pa.RecordBatch.from_pylist(rows, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests = [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            digests += [sha256(text.lower()).digest() for text in utf8(batch.column(1))]
            if len(ids) >= CHUNK_ROWS:
                yield slices(ids, digests)
                ids, digests = [], []
        if ids:
            yield slices(ids, digests)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, SLICE_SCHEMA)


def shared_bitmaps(slices: pd.DataFrame) -> pd.DataFrame:
    """An owner's answers: for each chunk, which of its fingerprints another
    chunk has too."""
    sent = [from_golomb(*row) for row in slices[["remainder_bits", "quotients", "remainders", "n"]]
            .itertuples(index=False)]
    _, which, counts = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    shared = np.split(counts[which] > 1, np.cumsum(slices["n"])[:-1])
    return slices[["chunk", "owner"]].assign(shared=[np.packbits(x).tobytes() for x in shared])


def unpack_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document: id, digest, and whether its fingerprint occurs
    again, in its own chunk or in another."""
    for batch in batches:
        for row in batch.to_pylist():
            slots = np.frombuffer(row["slots"], "<u4")
            shared = np.unpackbits(np.frombuffer(row["shared"], "u1"), count=row["n"]).astype(bool)
            again = (np.bincount(slots) > 1) | shared
            digests = pa.Array.from_buffers(pa.binary(32), len(slots), [None, pa.py_buffer(row["digests"])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), digests.cast(pa.binary()), pa.array(again[slots])],
                ["doc_id", "digest", "suspect"])


def find_copies(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` the copy that stays: ``doc_id``, ``keep_id``
    (largest id among equal texts), ``group_size``, ``kept`` and
    ``text_sha256`` (hex digest of the lower-cased text).

    A null text counts as empty.  Rows that repeat both id and text are
    counted, and share one decision.  A row without an id stays only if no
    equal text has one.  Only ``doc_id`` and ``text`` are read."""
    owners = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-docs.count() // OWNER_ROWS))
    slices = materialize(fingerprint_slices(docs, owners))
    answers = (slices.select("chunk", "owner", "n", "remainder_bits", "quotients", "remainders")
               .groupBy("owner").applyInPandas(shared_bitmaps, "chunk string, owner int, shared binary"))
    rows = materialize(slices.select("chunk", "owner", "n", "doc_ids", "digests", "slots")
                       .join(answers, ["chunk", "owner"])
                       .mapInArrow(unpack_slices, "doc_id bigint, digest binary, suspect boolean"))

    suspects = materialize(rows.filter("suspect").select(F.col("doc_id").alias("suspect_id")).distinct())
    text = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    groups = (docs.select(F.col("doc_id").cast("bigint"), text.alias("text"))
              .join(suspects, F.col("doc_id").eqNullSafe(F.col("suspect_id")), "left_semi")
              .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size"))

    alone = rows.filter("not suspect").select("doc_id", "digest", F.col("doc_id").alias("keep_id"),
                                              F.lit(1).cast("bigint").alias("group_size"))
    return alone.unionByName(rows.filter("suspect").select("doc_id", "digest").join(groups, "digest")).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
