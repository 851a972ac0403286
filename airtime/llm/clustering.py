"""K-means clusters of integer vectors, exact in every round.

Each vector remembers its nearest and second-nearest centroid, the distance to
the one (at most) and to all others (at least).  When centroids move, the two
bounds often prove that nothing changes.  Otherwise the search starts from the
closer of the two and goes through the centroids by their distance from that
one, until none can beat the second best found so far.  That distance shrinks
during the search.  Distances that decide are computed in whole numbers.

The vectors stay in the partitions they were read in.  A round moves only sums
per cluster, and a lost executor costs the rounds of its own partitions."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.session import materialize

#: What rounding can add to or take from a bound.
SLACK = 1e-9
STATE_SCHEMA = ("ids array<bigint>, vectors binary, wide boolean, nearest binary, second binary, upper binary, "
                "lower binary, sizes array<bigint>, sums array<decimal(38,0)>, inertias array<decimal(38,0)>")


def quantise(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """``vec_id`` and ``components`` (floor of ``scale`` times each) of the
    vectors with exactly ``width`` components, none null or not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector"))
            .filter((F.size("vector") == width) & F.forall("vector", finite))
            .select("vec_id", F.transform("vector", lambda x: F.floor(x * scale)).alias("components")))


def is_wide(largest: int, width: int) -> bool:
    """Whether squared distances between vectors of ``width`` components up to
    ``largest`` could leave 64-bit integers; Python's own are used then."""
    return 4 * largest * largest * width >= 1 << 62


def squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances between rows, in whole numbers."""
    return ((vectors - centroids) ** 2).sum(axis=1)


def root(distances: np.ndarray) -> np.ndarray:
    return np.sqrt(distances.astype("f8"))


class Centroids:
    """The centroids of a round: how far each moved since the last one, and
    its neighbours by distance."""

    def __init__(self, rows: list[list[int]], before: list[list[int]] | None) -> None:
        wide = is_wide(max(abs(x) for row in rows for x in row), len(rows[0]))
        self.rows = np.array(rows, object if wide else "i8")
        count = len(rows)
        between = np.array([root(squared(self.rows, row)) for row in self.rows])
        self.neighbours = np.argsort(between, axis=1, kind="stable")
        self.neighbours = np.array([[own, *row[row != own]] for own, row in enumerate(self.neighbours)])
        self.gaps = np.take_along_axis(between, self.neighbours, axis=1)
        self.half = self.gaps[:, 1] / 2 if count > 1 else np.full(1, np.inf)
        self.moved = np.zeros(count) if before is None else root(squared(self.rows, np.array(before, self.rows.dtype)))
        order = np.argsort(-self.moved)
        others = np.full(count, order[0])
        others[order[0]] = order[min(1, count - 1)]
        self.others_moved = self.moved[others]

    def assign(self, vectors: np.ndarray, nearest: np.ndarray, second: np.ndarray, upper: np.ndarray,
               lower: np.ndarray) -> None:
        """Bring the nearest and second-nearest centroids and the bounds of
        all vectors up to date.  Of equally near centroids, the first wins."""
        upper += self.moved[nearest]
        lower -= self.others_moved[nearest]
        proven = lambda at: upper[at] * (1 + SLACK) + SLACK < np.maximum(self.half[nearest[at]], lower[at])
        open_ = np.flatnonzero(~proven(slice(None)))
        exact = squared(vectors[open_], self.rows[nearest[open_]])
        upper[open_] = root(exact)
        still = ~proven(open_)
        open_, exact = open_[still], exact[still]
        if not len(open_):
            return
        own = vectors[open_]
        best, other, worse = nearest[open_], second[open_], squared(own, self.rows[second[open_]])
        swap = (worse < exact) | (worse == exact) & (other < best)
        best, other = np.where(swap, other, best), np.where(swap, best, other)
        exact, worse = np.where(swap, worse, exact), np.where(swap, exact, worse)
        start, from_start, seen = best.copy(), root(exact), other.copy()
        for rank in range(1, len(self.rows)):
            near = np.flatnonzero(self.gaps[start, rank] <= (from_start + root(worse)) * (1 + SLACK) + SLACK)
            if not len(near):
                break
            near = near[self.neighbours[start[near], rank] != seen[near]]
            found = self.neighbours[start[near], rank]
            distance = squared(own[near], self.rows[found])
            wins = (distance < exact[near]) | (distance == exact[near]) & (found < best[near])
            after = ~wins & (distance < worse[near])
            at = near[wins]
            other[at], worse[at], best[at], exact[at] = best[at], exact[at], found[wins], distance[wins]
            other[near[after]], worse[near[after]] = found[after], distance[after]
        nearest[open_], second[open_], upper[open_] = best, other, root(exact)
        lower[open_] = root(worse) if len(self.rows) > 1 else np.inf


def unpacked(row: dict) -> np.ndarray:
    """The vectors of a block."""
    count = len(row["ids"])
    if row["wide"]:
        return np.array([int(x) for x in row["vectors"].split()], object).reshape(count, -1)
    return np.frombuffer(row["vectors"], "<i4").reshape(count, -1).astype("i8")


def block_rows(vectors: np.ndarray, state: dict, centroids: np.ndarray) -> dict:
    """What a block adds to the clusters: sizes, sums and squared distances."""
    nearest, count = state["nearest"], len(centroids)
    distance = squared(vectors, centroids[nearest])
    sums = [vectors[nearest == own].sum(axis=0) for own in range(count)]
    return {"sizes": np.bincount(nearest, minlength=count).tolist(), "sums": [int(x) for own in sums for x in own],
            "inertias": [int(distance[nearest == own].sum()) for own in range(count)]}


def blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of vectors, in which nothing is known about any centroid."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, values = batch.num_rows, batch.column(1).flatten().to_numpy()
            wide = bool(count) and is_wide(max(int(values.max()), -int(values.min())), len(values) // count)
            data = " ".join(map(str, values.tolist())).encode() if wide else values.astype("<i4").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())),
                                              pa.array([data]), pa.array([wide])], ["ids", "vectors", "wide"])

    return vectors.select("vec_id", "components").mapInArrow(run, "ids array<bigint>, vectors binary, wide boolean")


def assigned(state: DataFrame, rows: list[list[int]], before: list[list[int]] | None) -> DataFrame:
    """The blocks after a round with the centroids ``rows``."""
    schema = pa.schema([("ids", pa.list_(pa.int64())), ("vectors", pa.binary()), ("wide", pa.bool_()),
                        *[(name, pa.binary()) for name in ("nearest", "second", "upper", "lower")],
                        ("sizes", pa.list_(pa.int64())), ("sums", pa.list_(pa.decimal128(38))),
                        ("inertias", pa.list_(pa.decimal128(38)))])
    kinds = {"nearest": "<i4", "second": "<i4", "upper": "<f8", "lower": "<f8"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from decimal import Decimal

        centroids = Centroids(rows, before)
        for batch in batches:
            for row in batch.to_pylist():
                vectors = unpacked(row)
                if before is None:
                    count = len(vectors)
                    known = {"nearest": np.zeros(count, "<i4"), "second": np.full(count, min(1, len(rows) - 1), "<i4"),
                             "upper": np.full(count, np.inf), "lower": np.zeros(count)}
                else:
                    known = {name: np.frombuffer(row[name], kind).copy() for name, kind in kinds.items()}
                centroids.assign(vectors, **known)
                added = block_rows(vectors, known, centroids.rows)
                yield pa.RecordBatch.from_pylist([
                    {name: row[name] for name in ("ids", "vectors", "wide")}
                    | {name: values.tobytes() for name, values in known.items()} | {"sizes": added["sizes"]}
                    | {name: [Decimal(x) for x in added[name]] for name in ("sums", "inertias")}], schema)

    return state.mapInArrow(run, STATE_SCHEMA)


def totals(state: DataFrame, column: str) -> list[int]:
    """The sums of an array column, element by element."""
    rows = state.select(F.posexplode(column).alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).collect()
    return [int(row.x) for row in sorted(rows)]


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: int) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` and ``centroid_sha256`` of every row of ``vectors`` (as
    :func:`quantise` returns them) after ``rounds`` rounds.

    The first centroids are the vectors whose id has the smallest hash with the
    ``seed``; with fewer vectors than ``clusters``, each starts one.  A centroid
    becomes the floor of its vectors' mean, and one without vectors stays.  Rows
    without an id join clusters but start none; rows that repeat an id each
    count.  Distances and sums that no 64-bit integer holds are null."""
    vectors = materialize(vectors)
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.filter("vec_id is not null").orderBy(hashed, "components").limit(clusters).collect()
    rows, before = [list(row.components) for row in first], None
    if not rows:
        return vectors.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("cluster", "int"), ("distance", "bigint"), ("cluster_inertia", "bigint"), ("inertia", "bigint"),
            ("centroid_sha256", "string"))])

    state = blocks(vectors)
    for number in range(rounds + 1):
        earlier, state = state, assigned(state, rows, before).persist(StorageLevel.MEMORY_AND_DISK)
        if number < rounds:
            sizes, sums, width = totals(state, "sizes"), totals(state, "sums"), len(rows[0])
            before, rows = rows, [[x // size for x in sums[own * width:(own + 1) * width]] if size else rows[own]
                                  for own, size in enumerate(sizes)]
        else:
            inertias = totals(state, "inertias")
        earlier.unpersist()

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(rows, None).rows
        for batch in batches:
            for row in batch.to_pylist():
                nearest = np.frombuffer(row["nearest"], "<i4")
                distance = squared(unpacked(row), centroids[nearest])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(nearest),
                     pa.array(distance.tolist(), pa.int64()) if distance.dtype != object else pa.array(
                         [int(x) if x < 1 << 63 else None for x in distance], pa.int64())],
                    ["vec_id", "cluster", "distance"])

    long = lambda x: x if x < 1 << 63 else None
    facts = vectors.sparkSession.createDataFrame(
        [(own, long(inertia), long(sum(inertias)), sha256(",".join(map(str, row)).encode()).hexdigest())
         for own, (row, inertia) in enumerate(zip(rows, inertias, strict=True))],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    found = materialize(state.select("ids", "vectors", "wide", "nearest").mapInArrow(
        members, "vec_id bigint, cluster int, distance bigint"))
    state.unpersist()
    # One row per cluster, so the side that is copied to all tasks is small.
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
