"""Helpers for functions that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [value or b"" for value in column.cast(kind).to_pylist()]


def groups(sizes: Iterable[int], limit: int) -> Iterator[slice]:
    """Consecutive runs of items whose sizes add up to about ``limit``; an
    item over the limit ends its run."""
    start = total = end = 0
    for end, size in enumerate(sizes, 1):
        total += size
        if total >= limit:
            yield slice(start, end)
            start, total = end, 0
    if end > start:
        yield slice(start, end)


def slices(batch: pa.RecordBatch, column: int, limit: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """A batch in parts whose texts or bytes in ``column`` add up to about
    ``limit`` bytes, so that few of them are Python objects at a time."""
    for part in groups(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist(), limit):
        yield batch.slice(part.start, part.stop - part.start)


def byte_planes(values: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers stored as all lowest bytes, then all second
    bytes and so on: the planes of zeros compress to almost nothing."""
    return values.astype("<u4").view("u1").reshape(-1, 4).T.tobytes()


def from_byte_planes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, "u1").reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


#: Longer words, such as whole texts without spaces, are not remembered.
LONGEST_WORD = 64


class WordCache:
    """Values computed once per word and remembered in two generations.

    When the young generation is full it becomes the old one; words that are
    still in use move back to the young one.  Long words leave with the next
    call, so memory stays bounded, and frequent words are never computed
    again."""

    def __init__(self, compute: Callable[[list[bytes]], list], capacity: int) -> None:
        self.compute, self.capacity = compute, capacity
        self.young: dict = {}
        self.old: dict = {}
        self.long: list[bytes] = []

    def covering(self, words: set[bytes]) -> dict:
        """A mapping that holds the value of each of ``words``."""
        for word in self.long:
            del self.young[word]
        if len(self.young) > self.capacity:
            self.old, self.young = self.young, {}
        missing = words.difference(self.young)
        known = self.old.keys() & missing
        for word in known:
            self.young[word] = self.old[word]
        new = list(missing - known)
        self.long = [word for word in new if len(word) > LONGEST_WORD]
        if new:
            self.young.update(zip(new, self.compute(new), strict=True))
        return self.young

    def remembered(self, words: set[bytes]) -> dict:
        """The values of those of ``words`` that were computed before."""
        return {word: values[word] for values in (self.old, self.young) for word in values.keys() & words}
