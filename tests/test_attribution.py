"""Response factors of stations, creatives and dayparts.  The spots are made up
for the tests."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from airtime.operators import attribution

SPOTS = "client_id string, station string, creative string, daypart string, responses decimal(18,4)"


def factors(spark, rows, **options):
    spots = spark.createDataFrame([(*row[:4], Decimal(row[4])) for row in rows], SPOTS)
    return {(r.client_id, r.dimension, r.value): r for r in attribution.response_drivers(spots, **options).collect()}


def test_a_creative_is_not_praised_for_its_stations(spark):
    # Station A brings 10 responses a spot and B 2, whatever the creative;
    # "lucky" runs mostly on A.
    rows = [("acme", "A", "lucky", "Prime", 10)] * 9 + [("acme", "B", "lucky", "Prime", 2)]
    rows += [("acme", "A", "plain", "Prime", 10)] + [("acme", "B", "plain", "Prime", 2)] * 9
    rows += [("acme", "A", "plain", None, 500), ("acme", "Unknown", "plain", "Prime", 500), ("acme", "A", "", "Prime", 500)]
    found = factors(spark, rows)
    assert {key[1:]: (r.spots, r.responses) for key, r in found.items()} == {
        ("station", "A"): (10, 100.0), ("station", "B"): (10, 20.0), ("creative", "lucky"): (10, 92.0),
        ("creative", "plain"): (10, 28.0), ("daypart", "Prime"): (20, 120.0)}
    expected = {"A": 10, "B": 2, "lucky": 1, "plain": 1, "Prime": 1}
    assert {key[2]: r.factor for key, r in found.items()} == pytest.approx(expected, rel=0.03)


def test_expected_responses_meet_the_actual_ones(spark):
    draw = random.Random(5)
    rows = [(f"c{i % 2}", f"s{draw.randrange(12)}", f"k{draw.randrange(6)}", f"d{draw.randrange(4)}",
             draw.choice([0, 0, 1, 3, 40, -7])) for i in range(400)]
    rows += rows[:30] + [("none", "s", "k", "d", 0), ("none", "s", "K", "d", -3), ("c0", "quiet", "k1", "d1", 0)]
    found = factors(spark, rows)
    actual, expected, spots = defaultdict(float), defaultdict(float), defaultdict(int)
    for client, *values, responses in rows:
        keys = [(client, dim, value) for dim, value in zip(attribution.DIMENSIONS, values, strict=True)]
        product = found[keys[0]].factor * found[keys[1]].factor * found[keys[2]].factor
        for key in keys:
            actual[key] += max(responses, 0)
            expected[key] += product
            spots[key] += 1
    assert {key: (r.spots, r.responses) for key, r in found.items()} == {key: (spots[key], actual[key]) for key in spots}
    for key, total in actual.items():
        assert abs(expected[key] - total) <= max(0.01 * total, 0.01) + 1e-9
        assert found[key].factor > 0 if total else found[key].factor == 0
    for client in ("c0", "c1"):
        for dim in ("creative", "daypart"):
            own = [r for r in found.values() if (r.client_id, r.dimension) == (client, dim)]
            assert sum(r.factor * r.spots for r in own) / sum(r.spots for r in own) == pytest.approx(1, rel=1e-9)


def test_no_spots_have_no_factors(spark):
    assert factors(spark, []) == {}


def test_small_tenants_need_no_rounds_of_jobs(spark, monkeypatch):
    draw = random.Random(7)
    rows = [("busy" if i % 5 else "quiet", f"s{draw.randrange(9)}", f"k{draw.randrange(7)}", f"d{draw.randrange(4)}",
             draw.choice([0, 1, 2, 30])) for i in range(500)]
    together, spread = attribution.fitted_together, []
    monkeypatch.setattr(attribution, "fitted_together", lambda cells: spread.append(
        {row.client_id for row in cells.select("client_id").collect()}) or together(cells))
    alone = factors(spark, rows)
    assert spread == []
    mixed = factors(spark, rows, task_cells=99)
    assert spread == [{"busy"}]
    assert {key: (r.spots, r.responses) for key, r in alone.items()} == {key: (r.spots, r.responses) for key, r in mixed.items()}
    assert {key: r.factor for key, r in alone.items()} == pytest.approx({key: r.factor for key, r in mixed.items()}, rel=1e-6)
