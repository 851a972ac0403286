from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airtime.llm import exact_dedup, simhash
from airtime.llm.components import connected_components


@given(st.sets(st.integers(0, 2**40), min_size=1))
def test_golomb_codes_come_back(values):
    numbers = np.array(sorted(values), "i8")
    assert exact_dedup.from_golomb(*exact_dedup.golomb(numbers), len(numbers)).tolist() == sorted(values)


@pytest.mark.parametrize("owner_rows", [exact_dedup.OWNER_ROWS, 1])
def test_equal_texts_share_the_largest_id(docs, nothing, texts, monkeypatch, owner_rows):
    """Also with more owners than tasks."""
    monkeypatch.setattr(exact_dedup, "OWNER_ROWS", owner_rows)
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text.encode().lower()].append(doc_id)
    expected = sorted((i, max(own), len(own), i == max(own), sha256(text).hexdigest())
                      for text, own in groups.items() for i in own)
    assert sorted(map(tuple, exact_dedup.find_copies(docs).collect())) == expected
    assert exact_dedup.find_copies(nothing).count() == 0


def linked(prints: list[int], distance: int) -> list[int]:
    """Smallest fingerprint reachable from each, by comparing all pairs."""
    roots = list(prints)
    for _ in prints:
        roots = [min(r for p, r in zip(prints, roots, strict=True) if (p ^ own).bit_count() <= distance)
                 for own in prints]
    return roots


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
@pytest.mark.parametrize("compared", [512, 3])
def test_all_close_fingerprints_are_linked(spark, monkeypatch, distance, compared):
    """Also with so low a limit that most links come from neighbours."""
    monkeypatch.setattr(simhash, "COMPARED_ROWS", compared)
    random = np.random.default_rng(distance)
    centres = random.integers(0, 2**62, 6).tolist()
    prints = sorted({centre ^ int(np.bitwise_or.reduce(1 << random.integers(0, 62, flips)))
                     for centre in centres for flips in (1, 1, 2, 3, 4, 5)})
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    found = dict(map(tuple, connected_components(simhash.fingerprint_links(table, distance)).collect()))
    assert [found.get(p, p) for p in prints] == linked(prints, distance)


@pytest.mark.parametrize("thresholds", [(2, -1), (1, 0), (0, 1)])
def test_any_thresholds_find_the_links(spark, monkeypatch, thresholds):
    halves = [list(range(32)), list(range(32, 64))]
    monkeypatch.setattr(simhash, "choose_parts",
                        lambda *_: [(part, t) for part, t in zip(halves, thresholds, strict=True) if t >= 0])
    prints = [0, 3, 1 << 40, 5 << 40, 7 << 50]
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    found = dict(map(tuple, connected_components(simhash.fingerprint_links(table, 2)).collect()))
    assert [found.get(p, p) for p in prints] == linked(prints, 2) == [0, 0, 0, 0, 7 << 50]


def test_near_copies_match_brute_force(docs, nothing, texts):
    prints = {i: simhash.simhash(text.encode(), 3) % 2**64 for i, text in texts.items()}
    names = {}
    for i, root in zip(prints, linked(list(prints.values()), 2), strict=True):
        names.setdefault(root, []).append(i)
    expected = sorted((i, f"{prints[i]:016x}", min(own)) for own in names.values() for i in own)
    assert sorted(map(tuple, simhash.near_duplicates(docs, 3, 2).collect())) == expected
    assert simhash.near_duplicates(nothing, 3, 2).count() == 0


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {row.root for row in connected_components(edges).collect()} == {0}
