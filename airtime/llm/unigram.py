"""SentencePiece encoding and decoding with a unigram model.

A text is the sequence of pieces with the highest sum of log scores (Viterbi
search).  Pieces are found in a double-array trie over UTF-8 bytes, for all
positions of many words at once.  Characters without a piece become byte
pieces.  Spaces are written as the marker U+2581, and a text starts with
one.  No piece holds a marker after another character, so each word is
encoded on its own, and those seen before come from a cache."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.batches import WordCache, groups, slices, utf8

MARKER = "▁".encode()
#: A word with the spaces before it, or spaces alone.
WORD = re.compile(b" *[^ ]+| +")
#: What an unknown character scores below the lowest piece.
UNKNOWN_PENALTY = 10.0
#: Words whose ids a worker remembers in each of two generations.
CACHED_WORDS = 150_000
#: Bytes of text looked up in the cache, and of new words searched, at a time.
GROUP_BYTES = 1_000_000
SEARCHED_BYTES = 100_000


@dataclass(frozen=True)
class PieceTable:
    """The pieces of a model: their texts, log scores, and the id of each of
    the 256 byte pieces."""

    pieces: tuple[bytes | None, ...]
    scores: tuple[float, ...]
    bytes_ids: tuple[int, ...]


def read_pieces(model: bytes) -> PieceTable:
    """The piece table of a SentencePiece model with byte fallback.  Control
    and unknown pieces can't occur in a text."""
    from sentencepiece import SentencePieceProcessor

    loaded = SentencePieceProcessor(model_proto=model)
    size = loaded.vocab_size()
    special = [loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_byte(i) for i in range(size)]
    return PieceTable(tuple(None if special[i] else loaded.id_to_piece(i).encode() for i in range(size)),
                      tuple(loaded.get_score(i) for i in range(size)),
                      tuple(loaded.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)))


def double_array(pieces: tuple[bytes | None, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The trie of all pieces.  From ``state``, byte b leads to ``base[state]
    + b`` if ``check`` there is ``state``; ``piece`` is the id that ends in a
    state, or -1."""
    children: list[dict[int, int]] = [{}]  # nodes with many go first, the others fill the gaps
    ends = {}
    for number, text in enumerate(pieces):
        node = 0
        for byte in text or b"":
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
            node = children[node][byte]
        if text:
            ends[node] = number
    size = 2 * len(children) + 1024
    base, check, piece = np.zeros(size, "i8"), np.full(size, -1, "i8"), np.full(size, -1, "i8")
    taken, place, free, branched = np.zeros(size, bool), np.zeros(len(children), "i8"), 256, 1
    for node in sorted(range(len(children)), key=lambda x: -len(children[x])):
        if not children[node]:
            break
        labels = np.fromiter(children[node], "i8")
        if len(labels) > 1:
            while taken[branched + labels].any():
                branched += 1
            start = branched
        else:
            while taken[free]:
                free += 1
            start = free - int(labels[0])
        taken[start + labels] = True
        place[list(children[node].values())] = start + labels
        base[node] = start
    at_node = base[:len(children)].copy()
    base[:] = 0
    base[place] = at_node
    for node, following in enumerate(children):
        check[place[list(following.values())]] = place[node]
    piece[place[list(ends)]] = list(ends.values())
    return base, check, piece


class Unigram:
    """Encoder and decoder for one piece table."""

    def __init__(self, table: PieceTable) -> None:
        self.table = table
        self.scores = np.array(table.scores)
        real = [score for text, score in zip(table.pieces, table.scores, strict=True) if text]
        self.unknown = min(real) - UNKNOWN_PENALTY
        self.byte_ids = np.array(table.bytes_ids)
        self.texts = [text or b"" for text in table.pieces]
        for byte, number in enumerate(table.bytes_ids):
            self.texts[number] = bytes([byte])
        self.cache = WordCache(self.encode_words, CACHED_WORDS)

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Built for the first text encoded; decoding does without."""
        return double_array(self.table.pieces)

    def matches(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Positions where pieces start, with their ids, by piece length."""
        base, check, piece = self.trie
        start, state, length = np.arange(len(data)), np.zeros(len(data), "i8"), 0
        while len(start):
            after = base[state] + data[start + length]
            good = check[after] == state
            start, state, length = start[good], after[good], length + 1
            ends = piece[state]
            yield start[ends >= 0], ends[ends >= 0], length
            inside = start + length < len(data)
            start, state = start[inside], state[inside]

    def unknown_characters(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple:
        """Start and length of every character that is no piece by itself."""
        width = 1 + (data >= 0xC0) + (data >= 0xE0) + (data >= 0xF0)
        lone = (data & 0xC0 != 0x80) & (data != 0xFF)
        lone[starts[lengths == width[starts]]] = False
        at = np.flatnonzero(lone)
        return at, width[at]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Words are searched some at a time, as all their matching pieces
        are in memory together."""
        return [ids for part in groups(map(len, words), SEARCHED_BYTES) for ids in self.best_pieces(words[part])]

    def best_pieces(self, words: list[bytes]) -> list[bytes]:
        """The best pieces of each word, as packed unsigned 32-bit ids.  Of
        equal scores, the path whose last piece is longest wins.

        No piece crosses some of the places between characters, so the parts
        between those are searched apart.  All parts advance together, each by
        the pieces that end at the same distance from its start."""
        data = np.frombuffer(b"\xff".join(word.replace(b" ", MARKER) for word in words) + b"\xff", "u1").astype("i8")
        none = np.zeros(0, "i8")
        found = [(at, ids, np.full(len(at), length)) for at, ids, length in self.matches(data)]
        starts, pieces, lengths = (np.concatenate([none, *column]) for column in zip(*found, strict=True))
        at, width = self.unknown_characters(data, starts, lengths)
        scores = np.concatenate([self.scores[pieces], np.full(len(at), self.unknown)])
        starts, lengths = np.concatenate([starts, at]), np.concatenate([lengths, width])
        pieces = np.concatenate([pieces, np.full(len(at), -1)])

        size, places = len(data) + 2, np.arange(len(data) + 2)
        crossed = np.cumsum(np.bincount(starts + 1, minlength=size) - np.bincount(starts + lengths, minlength=size)) > 0
        distance = starts + lengths - np.maximum.accumulate(np.where(crossed, 0, places))[starts]
        order = np.argsort((distance * size + starts + lengths) * 4096 - lengths)
        starts, lengths, pieces, scores = starts[order], lengths[order], pieces[order], scores[order]
        ends, best, back = starts + lengths, np.zeros(size), np.zeros(size, "i8")
        levels = np.flatnonzero(np.diff(distance[order], prepend=0, append=size + 1)).tolist()
        for low, high in zip(levels, levels[1:], strict=False):
            end, total = ends[low:high], best[starts[low:high]] + scores[low:high]
            first = np.flatnonzero(np.diff(end, prepend=-1))
            most = np.maximum.reduceat(total, first)
            reached = np.flatnonzero(total == np.repeat(most, np.diff(first, append=len(end))))
            reached = reached[np.diff(end[reached], prepend=-1) > 0]
            back[end[reached]] = reached + low
            best[end[first]] = np.where(crossed[end[first]], most, 0.0)

        ended = np.zeros(size, bool)
        ended[ends] = True
        here, path = np.flatnonzero(ended & ~crossed), [none]
        while len(here):
            path.append(back[here])
            here = starts[path[-1]]
            here = here[crossed[here]]
        path = np.concatenate(path)
        path = path[np.argsort(starts[path])]
        count = np.where(pieces[path] < 0, lengths[path], 1)
        inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at, ids = np.repeat(starts[path], count) + inside, np.repeat(pieces[path], count)
        packed = np.where(ids < 0, self.byte_ids[data[at] & 0xFF], ids).astype("<u4").tobytes()
        edges = (4 * np.searchsorted(at, np.flatnonzero(data == 0xFF))).tolist()
        return [packed[low:high] for low, high in zip([0, *edges], edges, strict=False)]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        out = []
        for part in groups(map(len, texts), GROUP_BYTES):
            words = [WORD.findall(b" " + text.replace(MARKER, b" ")) if text else [] for text in texts[part]]
            known = self.cache.covering(set().union(*words))
            out += [b"".join(map(known.__getitem__, own)) for own in words]
        return out

    def decode(self, ids: bytes) -> bytes:
        """The text of packed ids; markers become spaces, and the one that
        encoding puts in front goes."""
        text = b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.replace(MARKER, b" ")[1:]


@lru_cache(maxsize=1)
def unigram(table: PieceTable) -> Unigram:
    """One encoder for all tasks of a worker."""
    return Unigram(table)


def encode_texts(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with the column ``piece_ids`` (packed unsigned 32-bit,
    little-endian), replacing any column of that name.

    A null or empty text has no pieces.  U+2581 in a text is read as a space.
    All other columns are kept as they are."""
    return map_column(docs, text, "piece_ids", "binary", read_pieces(model), lambda coder, column: pa.array(
        coder.encode(utf8(column)), pa.binary()))


def decode_texts(docs: DataFrame, model: bytes, ids: str = "piece_ids") -> DataFrame:
    """``docs`` with the column ``decoded``, the texts of the packed ids in
    column ``ids``; null ids give an empty text."""
    return map_column(docs, ids, "decoded", "string", read_pieces(model), lambda coder, column: pa.array(
        [coder.decode(x or b"") for x in column.to_pylist()], pa.binary()).cast(pa.string()))


def map_column(docs: DataFrame, source: str, target: str, kind: str, table: PieceTable, change) -> DataFrame:
    docs = docs.drop(target)
    at = docs.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = unigram(table)
        for whole in batches:
            for batch in slices(whole, at, GROUP_BYTES):
                yield pa.RecordBatch.from_arrays([*batch.columns, change(coder, batch.column(at))],
                                                 [*batch.schema.names, target])

    return docs.mapInArrow(run, docs.withColumn(target, F.lit(None).cast(kind)).schema)
