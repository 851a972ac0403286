"""Token ids in a compact binary store.

Ids are replaced by their frequency rank, so that most fit one byte, and
written in a byte-aligned variable-length code: one control byte holds the
byte lengths of four ids, the id bytes follow in a stream of their own.
Both streams are decoded by table lookup, without a loop over ids.

A store is a folder with three Parquet tables: ``blocks`` (documents in
ascending id order, packed), ``ranks`` (token id of each rank) and
``shards`` (tokens before each part of the blocks)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtime.llm.batches import WordCache, groups, utf8

#: Tokens after which a block of whole documents is closed.
BLOCK_TOKENS = 1 << 17
#: Words whose ids a worker remembers in each of two generations.
CACHED_WORDS = 500_000
#: Bytes of text that are looked up in the word cache at a time.
GROUP_BYTES = 1_000_000

#: Byte lengths of the four ids that each control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype("u1") + 1
COLUMNS = np.arange(4)
#: Latin-1 letters in UTF-8, then ASCII symbols without the apostrophe of
#: contractions.
LETTERS = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([!-&(-/:-@\[-`{-~]*)")


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    extra = (values > 0xFF).astype("u1") + (values > 0xFFFF) + (values > 0xFFFFFF)
    quads = np.pad(extra, (0, -len(extra) % 4)).reshape(-1, 4)
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    cells = values.astype("<u4").view("u1").reshape(-1, 4)
    return control.astype("u1").tobytes(), cells[extra[:, None] >= COLUMNS].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that :func:`pack` wrote."""
    lengths = LENGTHS[np.frombuffer(control, "u1")].ravel()[:count]
    cells = np.zeros((count, 4), "u1")
    cells[lengths[:, None] > COLUMNS] = np.frombuffer(data, "u1")
    return cells.view("<u4").ravel()


def id_type(vocabulary: int) -> str:
    """The smallest number type that holds all ids below ``vocabulary``."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def letter_encoding(tokenizer, suffix: str):
    """A faster encoder for words of the letters a-z.  It finds the tokens of
    ``tokenizer`` by their rank; a capital stands for a letter that ends a
    word, as the tokenizer marks with ``suffix``."""
    from tiktoken import Encoding

    ranks = {}
    for token, number in tokenizer.get_vocab(with_added_tokens=False).items():
        letters = token.removesuffix(suffix)
        if re.fullmatch("[a-z]+", letters):
            ranks[(letters if letters == token else letters[:-1] + letters[-1].upper()).encode()] = number
    return Encoding("letters", pat_str="[a-z]*[A-Z]", mergeable_ranks=ranks, special_tokens={})


class TextEncoder:
    """Token ids of whole texts, packed as numbers of type ``kind``.

    Tokenizers that drop white space encode each word on its own, so the ids
    of a text are those of its words in a row, and words seen before come
    from a cache.  Where letters are lower-cased and kept apart from symbols,
    new words made of both are encoded part by part.  Other tokenizers encode
    every text as a whole."""

    MARK = "\x01"

    def __init__(self, tokenizer_json: str, kind: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Sequence

        self.tokenizer, self.kind = Tokenizer.from_str(tokenizer_json), kind
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        mark = self.ids([self.MARK])[0]
        self.by_word = (len(mark) == 1 and self.ids([" \n\t"]) == [[]]
                        and self.ids(["a\tb 'S"])[0] == sum(self.ids(["a", "b", "'S"]), []))
        self.mark = mark[0] if mark else None
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = Sequence([CharDelimiterSplit(" "),
                                             ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.by_part = bool(self.by_word and suffix and self.ids(["Token,Éstores!?"])[0] == sum(
            (self.plain.encode(part, add_special_tokens=False).ids for part in ("token", ",", "éstores", "!?")), []))
        if self.by_part:
            self.letter_tokens = letter_encoding(self.tokenizer, suffix)
        size = self.tokenizer.get_vocab_size()
        self.ends = np.array([(self.tokenizer.id_to_token(i) or "").endswith(suffix or " ") for i in range(size)])
        self.cache = WordCache(self.encode_words, CACHED_WORDS)

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        parts = [(word.lower(), b"") if self.by_part and word.isalpha() else self.letters_and_symbols(word)
                 for word in words]
        letters = {part[0] for part in parts if part}
        symbols = list({part[1] for part in parts if part and part[1]})
        known = self.cache.remembered(letters)
        new = list(letters.difference(known))
        known |= zip(new, self.encode_letters(new), strict=True)
        ends = {b"": b""} | dict(zip(symbols, self.encode_marked(symbols), strict=True))
        others = iter(self.encode_marked([word for word, part in zip(words, parts, strict=True) if not part]))
        return [known[part[0]] + ends[part[1]] if part else next(others) for part in parts]

    def letters_and_symbols(self, word: bytes) -> tuple[bytes, bytes] | None:
        """The two parts of a word that can be encoded by part, the letters
        with A-Z lower-cased."""
        match = LETTERS.fullmatch(word) if self.by_part else None
        return (match[1].lower(), match[2]) if match else None

    def encode_letters(self, words: list[bytes]) -> list[bytes]:
        """Words of letters, many at a time; the last token of each ends it."""
        out: list[bytes] = [b""] * len(words)
        plain = [i for i, word in enumerate(words) if word.isascii()]
        others = [i for i, word in enumerate(words) if not word.isascii()]
        for places, count, encode in ((plain, 2000, self.ascii_ids), (others, 500, self.plain_ids)):
            for at in range(0, len(places), count):
                part = places[at:at + count]
                ids = np.array(encode([words[i] for i in part]), self.kind)
                for i, own in zip(part, self.cut(ids, np.flatnonzero(self.ends[ids]) + 1, 0), strict=True):
                    out[i] = own
        return out

    def ascii_ids(self, words: list[bytes]) -> list[int]:
        return self.letter_tokens.encode_ordinary(b"".join(
            [word[:-1] + word[-1:].upper() for word in words]).decode())

    def plain_ids(self, words: list[bytes]) -> list[int]:
        return self.plain.encode(b" ".join(words).decode().lower(), add_special_tokens=False).ids

    def encode_marked(self, words: list[bytes]) -> list[bytes]:
        """Any words, many at a time, with a mark between them whose token
        shows where each word ends."""
        mark = self.MARK.encode()
        plain = [i for i, word in enumerate(words) if mark not in word]
        out: list[bytes] = [b""] * len(words)
        for at in range(0, len(plain), 200):
            part = plain[at:at + 200]
            ids = np.array(self.ids([f" {self.MARK} ".join(words[i].decode() for i in part)])[0], self.kind)
            ends = np.append(np.flatnonzero(ids == self.mark), len(ids))
            for i, own in zip(part, self.cut(ids, ends, 1), strict=True):
                out[i] = own
        marked = [i for i, word in enumerate(words) if mark in word]
        for i, ids in zip(marked, self.ids([words[i].decode() for i in marked]), strict=True):
            out[i] = np.array(ids, self.kind).tobytes()
        return out

    @staticmethod
    def cut(ids: np.ndarray, ends: np.ndarray, skipped: int) -> list[bytes]:
        """``ids`` cut at ``ends``, without the ``skipped`` ids after each."""
        data, size = ids.tobytes(), ids.itemsize
        starts = [0, *(size * (ends[:-1] + skipped)).tolist()]
        return [data[start:end] for start, end in zip(starts, (size * ends).tolist(), strict=True)]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if not self.by_word:
            return [np.array(x, self.kind).tobytes() for x in self.ids([t.decode() for t in texts])]
        out = []
        for part in groups(map(len, texts), GROUP_BYTES):
            words = [text.split() for text in texts[part]]
            known = self.cache.covering(set().union(*words))
            out += [b"".join(map(known.__getitem__, own)) for own in words]
        return out


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str, kind: str) -> TextEncoder:
    """One encoder for all tasks of a worker."""
    return TextEncoder(tokenizer_json, kind)


def encode_documents(docs: DataFrame, tokenizer_json: str, end_id: int, kind: str = "<u4") -> DataFrame:
    """``doc_id`` and ``ids`` (packed numbers of type ``kind``) of every row
    of ``docs``, each followed by ``end_id``.  Only ``doc_id`` and ``text``
    are read; a null text counts as empty."""
    end = np.array([end_id], kind).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_json, kind)
        for batch in batches:
            ids = [x + end for x in encoder.encode(utf8(batch.column(1)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, ids binary")


def token_frequencies(encoded: DataFrame, kind: str) -> DataFrame:
    """How often each token id occurs: ``id``, ``n``.  Tasks count their own
    ids first, so at most one row per id and task is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, "i8")
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                counts = np.bincount(np.frombuffer(ids, kind))
                if len(counts) > len(total):
                    total = np.pad(total, (0, len(counts) - len(total)))
                total[:len(counts)] += counts
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["id", "n"])

    return encoded.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_store(encoded: DataFrame, path: str, kind: str = "<u4") -> None:
    """Write the documents of ``encoded`` (see :func:`encode_documents`; it is
    read twice, so it should be stored) as a token store in the new folder
    ``path``, in ascending ``doc_id`` order.  Rows without an id come first;
    rows that share an id follow each other.

    The rank table has one row per token of the vocabulary, which bounds what
    passes through the driver."""
    spark = encoded.sparkSession
    counts = sorted(token_frequencies(encoded, kind).collect(), key=lambda row: (-row.n, row.id))
    ids = np.array([row.id for row in counts], "i8")
    ranks = np.zeros(ids.max(initial=-1) + 1, "u4")
    ranks[ids] = np.arange(len(ids))
    spark.createDataFrame([(rank, row.id, row.n) for rank, row in enumerate(counts)],
                          "rank bigint, id bigint, n bigint").coalesce(1).write.parquet(f"{path}/ranks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before, held, size, width = TaskContext.get().partitionId(), 0, [], 0, np.dtype(kind).itemsize

        def block() -> pa.RecordBatch:
            lengths = [len(ids) // width for _, ids in held]
            control, data = pack(ranks[np.frombuffer(b"".join(ids for _, ids in held), kind)])
            return pa.RecordBatch.from_arrays(
                [pa.array([shard]), pa.array([before]), pa.array([[doc for doc, _ in held]], pa.list_(pa.int64())),
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([control]), pa.array([data])],
                ["shard", "before", "doc_ids", "lengths", "control", "data"])

        for batch in batches:
            for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held.append(row)
                size += len(row[1]) // width
                if size >= BLOCK_TOKENS:
                    yield block()
                    before, held, size = before + size, [], 0
        if held:
            yield block()

    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
     .mapInArrow(run, "shard bigint, before bigint, doc_ids array<bigint>, lengths array<bigint>, "
                      "control binary, data binary").write.parquet(f"{path}/blocks"))
    tokens = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda total, n: total + n)
    shards = spark.read.parquet(f"{path}/blocks").groupBy("shard").agg(F.sum(tokens).alias("tokens"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards.select("shard", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("shard_start")) \
        .write.parquet(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token store: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (packed unsigned 32-bit,
    little-endian)."""
    ranks = spark.read.parquet(f"{path}/ranks").collect()
    id_of = np.zeros(len(ranks), "<u4")
    for row in ranks:
        id_of[row.rank] = row.id

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["lengths"])
                data = id_of[unpack(row["control"], row["data"], int(ends[-1]))].tobytes()
                starts = (ends - row["lengths"]).tolist()
                ids = [data[4 * a:4 * b] for a, b in zip(starts, ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(ids)), pa.array(row["doc_ids"], pa.int64()),
                     pa.array([row["before"] + x for x in starts]), pa.array(row["lengths"], pa.int64()),
                     pa.array(ids, pa.binary())], ["shard", "doc_id", "start", "n_tokens", "ids"])

    documents = spark.read.parquet(f"{path}/blocks").mapInArrow(
        run, "shard bigint, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    return documents.join(spark.read.parquet(f"{path}/shards"), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("start")).alias("start"), "n_tokens", "ids")
