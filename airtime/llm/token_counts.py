"""Token counts of documents without their token ids.

Texts are cut where no token can cross: before white space that follows
other characters.  Every distinct piece is counted once for the whole
corpus, and a document's count is the sum over its piece frequencies.

A task packs its documents in chunks.  A chunk keeps the piece frequencies
of its documents and sends only its distinct pieces to their owners, so a
piece that occurs in every document travels once per chunk."""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.batches import WordCache, byte_planes, from_byte_planes, slices, utf8
from airtime.session import materialize

#: Bytes of text after which a chunk of whole documents is closed.
CHUNK_BYTES = 32_000_000
#: Pieces after which a task starts to forget those it hasn't met for long.
REMEMBERED_PIECES = 500_000
#: Unicode white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: A byte that UTF-8 never uses separates the pieces of a message.
BETWEEN = b"\xff"

CHUNK_SCHEMA = ("chunk string, bucket int, pieces binary, doc_ids array<bigint>, n_bytes array<bigint>, "
                "doc_pieces binary, codes binary, counts binary")


@lru_cache(maxsize=1)
def tokenizer(tokenizer_json: str):
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_str(tokenizer_json)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def pack_chunk(docs: list[tuple], codes: dict[str, int], buckets: int) -> Iterator[dict]:
    """The rows of a chunk: one with the piece frequencies of its documents,
    and one per owner with the distinct pieces sent to it.  Pieces are
    numbered in the order of those messages."""
    chunk = uuid.uuid4().hex
    pieces = [piece.encode() for piece in codes]
    owner = np.fromiter((zlib.crc32(piece) % buckets for piece in pieces), "i8", len(pieces))
    order = np.argsort(owner, kind="stable")
    number = np.empty(len(order), "i8")
    number[order] = np.arange(len(order))
    per_doc = [np.unique(number[own], return_counts=True) for _, _, own in docs]
    joined = [np.concatenate(x) if x else np.zeros(0, "i8") for x in zip(*per_doc, strict=True)]
    yield {"chunk": chunk, "bucket": None, "doc_ids": [x[0] for x in docs], "n_bytes": [x[1] for x in docs],
           "doc_pieces": byte_planes(np.array([len(x[0]) for x in per_doc])),
           "codes": byte_planes(joined[0]), "counts": byte_planes(joined[1])}
    ends = np.cumsum(np.bincount(owner, minlength=buckets)).tolist()
    ordered = [pieces[i] for i in order.tolist()]
    for bucket, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
        if end > start:
            yield {"chunk": chunk, "bucket": bucket, "pieces": BETWEEN.join(ordered[start:end])}


def piece_frequencies(docs: DataFrame, buckets: int) -> DataFrame:
    """The chunks of ``docs``, see :func:`pack_chunk`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, codes, size = [], {}, 0
        schema = pa.schema([("chunk", pa.string()), ("bucket", pa.int32()), ("pieces", pa.binary()),
                            ("doc_ids", pa.list_(pa.int64())), ("n_bytes", pa.list_(pa.int64())),
                            ("doc_pieces", pa.binary()), ("codes", pa.binary()), ("counts", pa.binary())])
        for part in (part for batch in batches for part in slices(batch, 1)):
            for doc_id, text in zip(part.column(0).to_pylist(), utf8(part.column(1)), strict=True):
                own = PIECE.findall(text.decode())
                for piece in set(own).difference(codes):
                    codes[piece] = len(codes)
                docs.append((doc_id, len(text), np.fromiter(map(codes.__getitem__, own), "i4", len(own))))
                size += len(text)
                if size >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(list(pack_chunk(docs, codes, buckets)), schema)
                    docs, codes, size = [], {}, 0
        if docs:
            yield pa.RecordBatch.from_pylist(list(pack_chunk(docs, codes, buckets)), schema)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, CHUNK_SCHEMA)


def count_pieces(messages: DataFrame, tokenizer_json: str) -> DataFrame:
    """Answer each message with the token counts of its pieces.  All messages
    of an owner meet in one task, which counts every distinct piece once.  Its
    memory is bounded: where an owner has more distinct pieces than a task
    remembers, a rare one can be counted again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_json).encode_batch_fast
        counts = WordCache(lambda pieces: list(map(len, encode([piece.decode() for piece in pieces],
                                                               add_special_tokens=False))), REMEMBERED_PIECES)
        for batch in batches:
            for part in slices(batch, 2):
                answers = []
                for data in part.column(2).to_pylist():
                    pieces = data.split(BETWEEN)
                    known = counts.covering(set(pieces))
                    answers.append(byte_planes(np.fromiter(map(known.__getitem__, pieces), "u4", len(pieces))))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(answers, pa.binary())],
                                                 ["chunk", "bucket", "tokens"])

    return (messages.select("chunk", "bucket", "pieces").repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(run, "chunk string, bucket int, tokens binary"))


def sum_tokens(chunks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """Token counts of a chunk's documents from the answers to its messages."""
    rows = []
    answers = answers.sort_values("bucket")
    tokens = np.concatenate([np.zeros(0, "u4"), *map(from_byte_planes, answers["tokens"])]).astype("f8")
    for row in chunks.itertuples():
        doc = np.repeat(np.arange(len(row.doc_ids)), from_byte_planes(row.doc_pieces))
        total = np.bincount(doc, from_byte_planes(row.counts) * tokens[from_byte_planes(row.codes)],
                            minlength=len(row.doc_ids))
        rows.append(pd.DataFrame({"doc_id": pd.array(row.doc_ids, "Int64"), "n_bytes": row.n_bytes,
                                  "n_tokens": total.astype("i8")}))
    return pd.concat(rows) if rows else pd.DataFrame({"doc_id": [], "n_bytes": [], "n_tokens": []}, dtype="i8")


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of
    ``docs``, as a byte-level BPE tokenizer counts the whole text, without
    added tokens.  A null text counts as empty; rows that share an id are
    counted one by one; other columns are not read."""
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = materialize(piece_frequencies(docs, buckets))
    answers = count_pieces(chunks.filter("bucket is not null"), tokenizer_json)
    frequencies = chunks.filter("bucket is null").select("chunk", "doc_ids", "n_bytes", "doc_pieces", "codes",
                                                         "counts")
    return frequencies.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(
        sum_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint")
