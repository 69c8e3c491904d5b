"""Patterns in household use against plain searches. All readings are made up for the tests."""

import datetime as dt
import itertools
import os
import random

import numpy as np
import pandas as pd
import pytest

from meterframe.operators import levels, main_meter, sequences

READINGS = "meter_id long, datetime timestamp_ntz, global_active_power double, sub_metering_1 double, sub_metering_2 double, sub_metering_3 double"
START = dt.datetime(2024, 5, 1)


def least_cost(values, min_days):
    """Number of periods and cost of the best cut, by trying all cuts."""
    n = len(values)
    penalty = np.log(n) * np.sum(np.diff(values) ** 2) / (n - 1)
    best = None
    for k in range(n // min_days):
        for inner in itertools.combinations(range(min_days, n), k):
            edges = (0, *inner, n)
            if min(np.diff(edges)) >= min_days:
                cost = sum(np.sum((values[a:b] - values[a:b].mean()) ** 2) + penalty for a, b in zip(edges, edges[1:]))
                if best is None or cost < best[1] - 1e-9:
                    best = (k + 1, cost)
    return best[1]


def test_cuts_cost_the_least():
    rng = np.random.default_rng(2)
    cuts = set()
    for n in range(4, 15):
        for jump in (0, 3, 8):
            values = rng.normal(10, 1, n) + jump * (np.arange(n) > n // 2)
            starts = levels.cut_periods(values, 2)
            edges = [*starts, n]
            penalty = np.log(n) * np.sum(np.diff(values) ** 2) / (n - 1)
            cost = sum(np.sum((values[a:b] - values[a:b].mean()) ** 2) + penalty for a, b in zip(edges, edges[1:]))
            assert min(np.diff(edges)) >= 2 and cost == pytest.approx(least_cost(values, 2))
            cuts.add(len(starts))
    assert len(cuts) > 1
    assert levels.cut_periods(np.full(40, 7.3), 7).tolist() == [0]


def test_periods_hold_every_known_day_once(spark):
    rows = [(m, START.date() + dt.timedelta(days=2 * i), 10.0 * (1 + (i >= 20)) + (i + m) % 3) for m in (1, 2) for i in range(40)]
    rows.append((3, START.date(), 5.0))
    found = levels.change_points(spark.createDataFrame(rows, "meter_id long, date date, kwh double")).orderBy("meter_id", "first_date").collect()
    assert [(r.meter_id, r.n_days) for r in found] == [(1, 20), (1, 20), (2, 20), (2, 20), (3, 1)]
    assert found[1].first_date == START.date() + dt.timedelta(days=40) and found[4].mean_kwh == 5.0


def test_ranks_and_medians_of_large_groups(spark):
    rng = random.Random(4)
    rows = [(g, float(rng.choice([1, 2, 2, 3, rng.random()]))) for g in (1, 2, 3) for _ in range(1000 + g)] + [(4, 5.0)]
    df = spark.createDataFrame(rows, "g int, v double").repartition(7)
    got = levels.ranked(df, ["g"], "v").toPandas()
    expected = pd.DataFrame(rows, columns=["g", "v"])
    for g, own in got.groupby("g"):
        values = expected[expected.g == g].v
        assert sorted(own.place) == list(range(1, len(values) + 1)) and set(own.n) == {len(values)}
        assert sorted(zip(own.v, own["rank"])) == sorted(zip(values, values.rank(method="min").astype(int)))
    middle = {r.g: r.m for r in levels.medians(df, ["g"], "v", "m").collect()}
    assert middle == expected.groupby("g").v.median().to_dict()


def test_steps_pair_like_a_plain_search():
    rng = random.Random(6)
    for tolerance in (0.0, 0.1, 0.4):
        steps = [round(rng.choice([-1, 1]) * rng.choice([0.5, 0.55, 1, 1.05, 1.1, 2, 2.2, 7]), 3) for _ in range(400)]
        stretches = [i // 90 for i in range(400)]
        free, expected = [], []
        for i, step in enumerate(steps):
            if step > 0:
                free.append(i)
                continue
            fits = [r for r in free if stretches[r] == stretches[i] and round(abs(steps[r] + step), 6) <= round(tolerance * steps[r], 6)]
            if fits:
                expected.append((fits[-1], i))
                free.remove(fits[-1])
        assert main_meter.pair_steps(steps, stretches, tolerance) == expected and expected


def test_sequences_count_each_day_once(spark):
    rng = random.Random(8)
    zones = ["kitchen", "laundry", "heater_ac"]
    rows = {(m, rng.choice(zones), START + dt.timedelta(days=rng.randrange(5), minutes=rng.randrange(8))) for m in range(12) for _ in range(20)}
    days = {}
    for meter, zone, at in rows:
        days.setdefault((meter, at.date()), []).append((at, zone))

    def holds(runs, pattern):
        last = dt.datetime.min
        for zone in pattern:
            later = [at for at, z in runs if z == zone and at > last]
            if not later:
                return False
            last = min(later)
        return True

    patterns = [p for k in (1, 2, 3) for p in itertools.product(zones, repeat=k)]
    counts = {">".join(p): sum(holds(runs, p) for runs in days.values()) for p in patterns}
    got = sequences.appliance_sequences(spark.createDataFrame(list(rows), "meter_id long, zone string, started_at timestamp_ntz"), 3, 0.3)
    assert {r.pattern: r.n_days for r in got.collect()} == {p: n for p, n in counts.items() if n >= 0.3 * len(days)}
    none = spark.createDataFrame([], "meter_id long, zone string, started_at timestamp_ntz")
    assert sequences.appliance_sequences(none).count() == 0
