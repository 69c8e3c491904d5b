"""Nearest days against a comparison of all pairs. Powers are made up for the tests."""

import datetime as dt
import os

import numpy as np
import pytest

from meterframe.operators import similar

DAY = dt.date(2024, 5, 1)


def distance(a, b):
    """Time warping of two curves, hour by hour."""
    best = {(-1, -1): 0.0}
    for i in range(24):
        for j in range(max(0, i - 2), min(24, i + 3)):
            before = [best[p] for p in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if p in best]
            best[i, j] = abs(a[i] - b[j]) + min(before)
    return round(best[23, 23], 6)


def test_distances_and_bounds():
    rng = np.random.default_rng(1)
    a, b = rng.gamma(1, 2, (30, 24)), rng.gamma(1, 2, (30, 24))
    b[:5] = np.roll(a[:5], 1, axis=1)
    expected = np.array([[distance(x, y) for y in b] for x in a])
    assert similar.warped_distance(a, b) == pytest.approx(np.diag(expected))
    assert np.all(similar.lower_bounds(a, b) <= expected + 1e-6)


@pytest.mark.parametrize("block_days", [7, 256])
def test_neighbours_equal_a_full_comparison(spark, monkeypatch, block_days):
    monkeypatch.setattr(similar, "BLOCK_DAYS", block_days)
    monkeypatch.setattr(similar, "PILOT_METERS", 3)
    rng = np.random.default_rng(5)
    shapes = rng.gamma(1, 2, (4, 24)) * np.array([[0.2], [1], [1], [3]])
    days = {}
    # Meter 0 has most of the days; some days are equal.
    for i in range(90):
        meter = 0 if i % 3 else i % 7
        days[meter, DAY + dt.timedelta(days=i)] = shapes[i % 4] + (rng.random(24) if i % 5 else 0)
    rows = [(m, d, c.tolist()) for (m, d), c in days.items()]
    curves = spark.createDataFrame(rows, "meter_id long, date date, curve array<double>")
    packed = similar.blocks(curves, 3).cache()
    pairs = similar.block_pairs(packed).cache()
    got = {}
    for r in similar.similar_days(packed, pairs, 3).collect():
        got.setdefault((r.meter_id, r.date), {})[r["rank"]] = (r.distance, r.other_meter_id, r.other_date)
    for day, curve in days.items():
        nearest = sorted((distance(curve, c), m, d) for (m, d), c in days.items() if m != day[0])[:3]
        assert got[day] == {k + 1: n for k, n in enumerate(nearest)}
    share = similar.searched_share(packed, pairs).first()
    assert share.n_pairs == 90 * 90 and share.n_searched <= share.n_pairs
    assert block_days == 256 or share.n_searched < share.n_pairs


def test_share_of_pairs_of_a_large_fleet(spark):
    packed = spark.createDataFrame([(0, 60_000), (1, 40_000)], "block long, n long")
    pairs = spark.createDataFrame([(0, 1, 2_400_000_000)], "a long, b long, n_pairs long")
    assert tuple(similar.searched_share(packed, pairs).first()) == (10_000_000_000, 2_400_000_000)
