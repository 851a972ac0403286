"""Near-duplicates by SimHash fingerprints.

A fingerprint has one bit for each of 64 votes over a text's word shingles.
Documents are linked when their fingerprints differ in few bits.

Links are found with the generalised pigeonhole principle.  The 64 bits are
dealt into parts, bits that go together into the same part, and each part i
gets a threshold t(i) with sum(t(i) + 1) = distance + 1.  Fingerprints within
the distance then differ in at most t(i) bits of some part i.  Dynamic
programming picks the thresholds with the fewest expected candidates, and
every candidate pair is verified."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airtime.llm.batches import utf8
from airtime.llm.components import connected_components
from airtime.session import materialize

BITS = 64
#: Rows of a part value up to which its pairs are compared one by one.
COMPARED_ROWS = 512
#: Shingles whose votes are counted at a time.
COUNTED = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of the words of ``text``, A-Z lower-cased.  A text with
    fewer words than a shingle is one shingle; one without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = [words[i:] for i in range(min(shingle_words, len(words)))]
    joined = map(b" ".join, zip(*shingles, strict=False))
    hashes = np.fromiter((xxh64_intdigest(x, 42) for x in joined), "<u8")
    votes = sum(bits_of(hashes[at:at + COUNTED]).sum(axis=0, dtype="i8") for at in range(0, len(hashes), COUNTED))
    return int.from_bytes(np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a bigint) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text, shingle_words) for text in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def bits_of(prints: np.ndarray) -> np.ndarray:
    """A row of 64 zeros and ones for each number, lowest bit first."""
    return np.unpackbits(prints.view("u1").reshape(-1, 8), axis=1, bitorder="little")


def correlated_order(prints: DataFrame) -> list[int]:
    """The 64 bit positions, those that go together next to each other.  The
    64 x 64 table of joint counts is summed over all fingerprints."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = bits_of(batch.column(0).to_numpy(zero_copy_only=False)).astype("f8")
            bits = np.hstack([bits, np.ones((len(bits), 1))])
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(run, "cell bigint, n double").groupBy("cell").agg(F.sum("n"))
    joint = np.zeros((BITS + 1) ** 2)
    for cell, n in cells.collect():
        joint[cell] = n
    joint = joint.reshape(BITS + 1, BITS + 1)
    share = joint[:BITS, BITS] / max(joint[BITS, BITS], 1)
    covariance = joint[:BITS, :BITS] / max(joint[BITS, BITS], 1) - np.outer(share, share)
    spread = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    related = np.abs(covariance) / np.outer(spread, spread)
    order = [0]
    while len(order) < BITS:
        related[:, order[-1]] = -1
        order.append(int(related[order[-1]].argmax()))
    return order


def part_keys(prints: np.ndarray, part: list[int], threshold: int) -> Iterator[np.ndarray]:
    """The part's own value of each fingerprint, then those that differ from
    it in one to ``threshold`` bits."""
    own = bits_of(prints)[:, part].astype("u8") @ (np.uint64(1) << np.arange(len(part), dtype="u8"))

    def flips(first: int, left: int) -> Iterator[int]:
        yield 0
        for bit in range(first, len(part) if left else 0):
            yield from (1 << bit | rest for rest in flips(bit + 1, left - 1))

    for flip in flips(0, threshold):
        yield (own ^ np.uint64(flip)).view("i8")


def probes(prints: DataFrame, parts: list[tuple[list[int], int]]) -> DataFrame:
    """``part``, ``value``, ``fingerprint`` and ``own`` (false for a value
    reached by flipping bits) for each part and its threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            for number, (part, threshold) in enumerate(parts):
                for flip, keys in enumerate(part_keys(column.to_numpy(zero_copy_only=False), part, threshold)):
                    same = lambda value, kind: pa.array(np.full(len(keys), value), kind)
                    yield pa.RecordBatch.from_arrays([same(number, pa.int32()), pa.array(keys), column,
                                                      same(flip == 0, pa.bool_())],
                                                     ["part", "value", "fingerprint", "own"])

    return prints.select("fingerprint").mapInArrow(run, "part int, value bigint, fingerprint bigint, own boolean")


def cheapest_thresholds(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds, one per part, that add up to the pigeonhole sum at the
    least cost.  ``costs[i][t]`` is that of threshold t for part i; a part
    with threshold -1 isn't probed."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        options: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, thresholds) in best.items():
            for threshold in range(-1, distance + 1 - used):
                option = (cost + (part[threshold] if threshold >= 0 else 0.0), [*thresholds, threshold])
                total = used + threshold + 1
                options[total] = min(option, options.get(total, option))
        best = options
    return best[distance + 1]


def choose_parts(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the fingerprint and their thresholds.  Candidates of a part
    are estimated from how often its values occur among all fingerprints."""
    order = correlated_order(prints)
    layouts = [[x.tolist() for x in np.array_split(order, count)]
               for count in range(2 if distance else 1, distance + 2)]
    parts = [part for layout in layouts for part in layout]
    sizes = probes(prints, [(part, 0) for part in parts]).groupBy("part", "value").count()
    stats = {row.part: row for row in sizes.groupBy("part").agg(
        F.sum("count").alias("n"), F.sum(F.col("count") * (F.col("count") - 1.0) / 2).alias("pairs")).collect()}
    options, at = [], 0
    for layout in layouts:
        costs = []
        for part in layout:
            row, variants, cost = stats.get(at), 1.0, []
            for threshold in range(distance + 1):
                cost.append(variants * (8 * row.n + row.pairs) if row else 0.0)
                variants += np.prod([(len(part) - i) / (i + 1) for i in range(threshold + 1)])
            costs.append(cost)
            at += 1
        cost, thresholds = cheapest_thresholds(costs, distance)
        options.append((cost, [(part, t) for part, t in zip(layout, thresholds, strict=True) if t >= 0]))
    return min(options, key=lambda option: option[0])[1]


def verified_links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Pairs within the distance among rows sorted by part and value.  The
    rows of the last value wait for the next batch, which may have more."""
    rest = [np.zeros(0, "i8")] * 4

    def links(part, value, prints, own):
        step, first = 1, np.arange(len(prints) - 1)
        while len(first):
            second = first + step
            first = first[(part[first] == part[second]) & (value[first] == value[second])]
            second = first + step
            close = np.bitwise_count((prints[first] ^ prints[second]).view("u8")) <= distance
            close &= (own[first] | own[second]).astype(bool) & (prints[first] != prints[second])
            yield pa.RecordBatch.from_arrays([pa.array(prints[first[close]]), pa.array(prints[second[close]])],
                                             ["a", "b"])
            step += 1
            first = first[first + step < len(prints)]

    for batch in batches:
        rows = [np.concatenate([old, new.to_numpy(zero_copy_only=False).astype("i8")])
                for old, new in zip(rest, batch.columns, strict=True)]
        if not len(rows[0]):
            continue
        last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
        cut = last[-1] + 1 if len(last) else 0
        rest = [column[cut:] for column in rows]
        yield from links(*(column[:cut] for column in rows))
    yield from links(*rest)


def links_by_neighbour(prints: DataFrame, distance: int) -> DataFrame:
    """Links among fingerprints whose part values are too common to compare
    all pairs.  Two fingerprints within the distance d have a common
    neighbour within d/2 (rounded up) bits of both, so each names its
    neighbours and those who name the same one are compared.  At most as many
    fingerprints as a neighbour has neighbours can meet there."""
    parts = [(list(range(BITS)), (distance + 1) // 2)]
    met = (probes(prints, parts).groupBy("value").agg(F.collect_set("fingerprint").alias("near"))
           .filter("size(near) > 1"))
    first, other = F.array_min("near"), F.explode("near")
    if distance % 2:
        pairs = met.select(other.alias("a"), "near").select("a", F.explode("near").alias("b")).filter("a < b")
        return pairs.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return met.select(first.alias("a"), other.alias("b")).filter("a <> b")


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints of ``prints`` (stored,
    distinct) which are within ``distance`` bits of each other."""
    rows = materialize(probes(prints, choose_parts(prints, distance)))
    sizes = materialize(rows.groupBy("part", "value").count().filter("count > 1"))
    crowded = sizes.filter(F.col("count") > COMPARED_ROWS).select("part", "value")
    pairs = (rows.join(sizes.filter(F.col("count") <= COMPARED_ROWS), ["part", "value"], "left_semi")
             .select("part", "value", "fingerprint", "own")
             .repartition("part", "value").sortWithinPartitions("part", "value")
             .mapInArrow(lambda batches: verified_links(batches, distance), "a bigint, b bigint"))
    common = rows.join(crowded, ["part", "value"], "left_semi").select("fingerprint").distinct()
    return pairs.union(links_by_neighbour(common, distance))


def near_duplicates(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``
    (smallest id reachable over links) of every row of ``docs``.

    A null text counts as empty; texts without words have fingerprint zero
    and are linked like others.  Rows without an id get a component, but
    never name one unless none of its rows has an id.  Only ``doc_id`` and
    ``text`` are read."""
    rows = materialize(fingerprints(docs, shingle_words))
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    members = materialize(distinct.join(roots, "fingerprint", "left")
                          .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    names = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = members.join(names, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
