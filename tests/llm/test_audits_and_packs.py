import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airtime.llm import clustering, filter_audit, packing

#: Prose and junk made up for the tests.
SAMPLE = [(" ".join(f"w{i * j % 97}" for j in range(i % 90)) + ("$" if i % 5 == 0 else "") + "ABC" * (i % 4)) for i in range(120)]


def failed(text, repeated):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return ("A" if len(words) < 50 else "") + ("B" if 100 * len(set(words)) < 65 * len(words) else "") + (
        "C" if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text) else "") + (
        "D" if re.search(r"[#$%&*|]", text) else "") + ("E" if repeated else "")


def audited(rows, labels):
    """The report counted document by document."""
    first, found = {}, {}
    for doc_id, text, _ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        first.setdefault(text or "", doc_id)
    docs = [(source or "", labels.get(doc_id, (None, None)), set(failed(text or "", doc_id is None and first[text or ""] is not None
                                                                        or first[text or ""] != doc_id)))
            for doc_id, text, source in rows]
    removed_by = Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {doc[0] for doc in docs}:
            for step, name in enumerate(order, 1):
                own = [doc for doc in docs if doc[0] == part]
                removed = [doc for doc in own if name in doc[2] and not doc[2] & set(order[:step - 1])]
                removed_by[part, name] += len(removed)
                found[part, order, step] = (
                    sum(not doc[2] & set(order[:step]) for doc in own), len(removed),
                    sum(name in doc[2] for doc in own) - len(removed), sum(doc[2] == {name} for doc in own),
                    sum(doc[1][0] == 1 for doc in removed), sum(doc[1][1] == 1 for doc in removed))
    return {key: (*value, removed_by[key[0], key[1][key[2] - 1]]) for key, value in found.items()}


def test_filters_match_a_count_by_document(spark, docs, nothing, monkeypatch):
    rows = [(i, SAMPLE[i % 97], ("a", "b", None)[i % 3]) for i in range(120)] + [(None, SAMPLE[5], "a"), (500, None, ""),
                                                                               (501, "", "b"), (None, "alone $", "b")]
    labels = {i: (i % 2, int(i % 7 == 0)) for i in range(0, 120, 3)}
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumns(
        {"failed": F.lit("x"), "part": F.lit(1), "shard": F.lit(2)}).repartition(4)
    known = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id bigint, quality int, toxic int")
    for size in (filter_audit.SHARD_BYTES, 500):
        monkeypatch.setattr(filter_audit, "SHARD_BYTES", size)
        found = {tuple(row)[:3]: tuple(row)[3:] for row in filter_audit.audit_filters(table, known).collect()}
        assert found == audited(rows, labels)
    assert filter_audit.audit_filters(nothing, known).count() == 0
    assert filter_audit.audit_filters(docs, known.limit(0), "size").count() == 600


def test_matrix_holds_all_words(spark, docs, texts):
    matrix, dictionary = filter_audit.document_term_matrix(docs)
    word_of = {row.column: bytes(row.word).decode() for row in dictionary.collect()}
    found = {}
    for row in matrix.collect():
        columns, counts = np.frombuffer(row.columns, "<i8").tolist(), np.frombuffer(row.counts, "<u4").tolist()
        for doc_id, start, end in zip(row.doc_ids, row.row_starts, row.row_starts[1:], strict=False):
            found[doc_id] = dict(zip([word_of[x] for x in columns[start:end]], counts[start:end], strict=True))
    assert found == {i: Counter(re.findall(r"[^\x20\x09-\x0D]+", text)) for i, text in texts.items()}


def test_sequences_hold_every_document_once(docs, nothing, texts, tokenizer_dir):
    file = tokenizer_dir / "byte_bpe_50k.json"
    library = Tokenizer.from_file(str(file))
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs, file.read_text(), 0, 64).collect():
        assert len(row.ids) == 4 * row.length
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append((row.piece, row.start, row.length, np.frombuffer(row.ids, "<u4").tolist()))
    for doc_id, text in texts.items():
        ids, own = [*library.encode(text, add_special_tokens=False).ids, 0], sorted(pieces[doc_id])
        assert sum((piece[3] for piece in own), []) == ids and [piece[0] for piece in own] == list(range(len(own)))
        assert [piece[1] for piece in own] == np.cumsum([0, *(piece[2] for piece in own)])[:-1].tolist()
        assert all(piece[2] == 64 for piece in own[1:])
    for own in sequences.values():
        offsets, lengths = zip(*sorted(own), strict=True)
        assert list(offsets) == np.cumsum([0, *lengths])[:-1].tolist() and sum(lengths) <= 64
    assert packing.pack_documents(nothing, file.read_text(), 0, 64).count() == 0


@pytest.mark.parametrize("shape", ["short", "long", "one", "mixed"])
def test_few_sequences_are_left_short(shape):
    random = np.random.default_rng(2)
    lengths = {"short": random.integers(1, 60, 9000), "long": random.integers(600, 2049, 3000), "one": np.full(1000, 700),
               "mixed": np.minimum(2048, random.lognormal(6, 1, 20000).astype(int) + 1)}[shape]
    plan = packing.plan_sequences(np.bincount(lengths, minlength=2049))
    packed = Counter()
    for own, repeats in plan:
        assert sum(own) <= 2048 and repeats > 0
        packed.update({length: repeats * times for length, times in Counter(own).items()})
    assert packed == Counter(lengths.tolist())
    # No two of the documents over half a sequence fit together, and each needs a sequence of its own.
    least = max(-(-lengths.sum() // 2048), (lengths > 1024).sum(), 500 if shape == "one" else 0)
    assert sum(repeats for _, repeats in plan) <= least * 1.02 + 1


def test_long_runs_of_white_space_are_encoded(tokenizer_dir):
    encoder = packing.ByteEncoder((tokenizer_dir / "byte_bpe_50k.json").read_text())
    for text in (" " * 1_500_000 + "x", "a<|endoftext|> b \r\n\n c", "Ça va? 日本 😀\x00\x7f\xa0 's 12"):
        assert encoder.ids(text) == encoder.library.encode(text, add_special_tokens=False).ids


def clustered(vectors, clusters, rounds, seed):
    """K-means that compares every vector with every centroid."""
    first = sorted((sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in vectors if i is not None)
    centroids = [v for _, v in first[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in vectors:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(members[n]) for x in zip(*members[n], strict=True)] if members[n] else c
                     for n, c in enumerate(centroids)]
    return [(i, *nearest(v)[::-1]) for i, v in vectors], centroids


@pytest.mark.parametrize("largest", [3, 40, 10**9])
def test_clusters_match_a_full_search(spark, largest):
    random = np.random.default_rng(largest)
    centres = random.integers(-largest, largest + 1, (6, 4))
    rows = [(i, (centres[i % 6] + random.integers(-3, 4, 4)).tolist()) for i in range(400)] + [(None, [0] * 4), (7, [1] * 4)]
    table = spark.createDataFrame(rows, "vec_id bigint, components array<bigint>").repartition(3)
    found = clustering.cluster_vectors(table, 5, 6, 3).collect()
    expected, centroids = clustered(rows, 5, 6, 3)
    assert Counter((r.vec_id, r.cluster, r.distance) for r in found) == Counter(expected)
    total = lambda distances: sum(distances) if sum(distances) < 2**63 else None
    for row in found:
        assert row.inertia == total([r[2] for r in expected])
        assert row.cluster_inertia == total([r[2] for r in expected if r[1] == row.cluster])
        assert row.centroid_sha256 == sha256(",".join(map(str, centroids[row.cluster])).encode()).hexdigest()


def test_only_whole_vectors_are_clustered(spark):
    rows = [(1, [0.5, -0.1]), (2, None), (3, [1.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    vectors = clustering.quantise(table, 2, 1024)
    assert [tuple(row) for row in vectors.collect()] == [(1, [512, -103])]
    assert [(r.vec_id, r.cluster, r.distance, r.inertia) for r in clustering.cluster_vectors(vectors, 8, 3, 3).collect()] == [(1, 0, 0, 0)]
    assert clustering.cluster_vectors(vectors.limit(0), 8, 3, 3).count() == 0
