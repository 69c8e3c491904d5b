"""Cost, completed days, appliance runs, excess power and load shapes on small rows made up for the tests."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterframe.operators import profiles, usage
from meterframe.operators.cleaning import clean_readings
from meterframe.plans import ingest
from meterframe.plans.usage import load_profile_job
from meterframe.schema import MEASURES
from meterframe.sources.clean_table import scan_readings
from tests.fixtures import raw_frame, raw_row

CLEAN = f"meter_id long, date date, datetime timestamp_ntz, {', '.join(f'{m} double' for m in MEASURES)}"


def reading(at, power=None, reactive=0.0, subs=(None, None, None), meter_id=1, date=None):
    return (meter_id, date or at.date(), at, power, reactive, None, None, *subs)


def test_cost_takes_the_latest_fitting_price(spark):
    day = dt.datetime(2024, 5, 1)
    rows = [reading(day, 60.0), reading(day.replace(hour=6), 60.0), reading(day.replace(hour=7), None), reading(None, 6.0, date=day.date())]
    rows += [reading(day, 60.0, meter_id=2), reading(day, 60.0, meter_id=3)]
    prices = [
        (1, "a", 0, 6, dt.date(2024, 1, 1), None, 0.5), (2, "a", 0, 6, dt.date(2024, 5, 1), dt.date(2024, 5, 1), -0.1),
        (3, "a", 0, 6, dt.date(2024, 5, 1), dt.date(2024, 5, 1), 0.2), (4, "a", 0, 6, dt.date(2024, 5, 2), None, 9.0),
        (5, "a", 6, 6, dt.date(2024, 1, 1), None, 9.0), (6, "a", 7, 8, dt.date(2025, 1, 1), None, 9.0),
    ]
    price_list = spark.createDataFrame(prices, "price_id long, tariff string, from_hour int, to_hour int, valid_from date, valid_to date, price_per_kwh double")
    meters = spark.createDataFrame([(1, "a"), (2, None)], "meter_id long, tariff string")
    hourly = usage.hourly_energy(spark.createDataFrame(rows, CLEAN))
    got = {r.meter_id: r for r in usage.tariff_cost(hourly, meters, price_list).collect()}
    assert set(got) == {1, 2}
    assert (got[1].yr, got[1].mo, got[1].tariff) == (2024, 5, "a")
    assert [got[1].kwh, got[1].cost, got[1].unpriced_kwh] == pytest.approx([2.1, 0.2, 1.1])
    assert (got[2].kwh, got[2].cost, got[2].unpriced_kwh) == (1.0, None, 1.0)
    assert usage.tariff_cost(hourly.limit(0), meters, price_list).count() == 0


def test_missing_minutes_take_the_usual_power(spark):
    start = dt.datetime(2024, 5, 1)
    every = [reading(start + dt.timedelta(minutes=m), 3.0) for m in range(1440)]
    # A copy doesn't add up, the next day is silent, and the third has one minute of another power.
    rows = [*every, every[0], reading(start + dt.timedelta(days=2), 9.0), reading(start, None, meter_id=2)]
    daily = usage.complete_daily_energy(usage.hourly_minutes(spark.createDataFrame(rows, CLEAN)))
    got = {(r.meter_id, r.date.day): r for r in daily.collect()}
    usual = (60 * 3 + 9) / 61
    assert sorted(got) == [(1, 1), (1, 2), (1, 3), (2, 1)]
    assert (got[1, 1].measured_kwh, got[1, 1].n_missing, got[1, 1].estimated_kwh) == (72.0, 0, 0.0)
    assert (got[1, 2].measured_kwh, got[1, 2].n_missing) == (0.0, 1440)
    assert got[1, 2].total_kwh == pytest.approx(usual + 69)
    assert got[1, 3].total_kwh == pytest.approx(9 / 60 + 59 / 60 * usual + 69)
    assert (got[2, 1].measured_kwh, got[2, 1].estimated_kwh, got[2, 1].total_kwh) == (0.0, None, None)


def test_runs_end_with_the_circuit_off_or_a_gap(spark):
    start = dt.datetime(2024, 5, 1, 23, 58)
    kitchen = {0: 1.0, 1: 2.0, 2: 3.0, 3: 0.0, 4: 5.0, 5: None, 6: 1.0, 8: 1.0}
    rows = [reading(start + dt.timedelta(minutes=m), subs=(wh, None, 4.0)) for m, wh in kitchen.items()]
    got = usage.appliance_runs(spark.createDataFrame(rows, CLEAN)).collect()

    def runs(zone):
        found = [r for r in got if r.zone == zone]
        return sorted(((r.started_at - start).seconds // 60, (r.ended_at - start).seconds // 60, r.n_readings, r.energy_wh, r.peak_wh) for r in found)

    assert runs("kitchen") == [(0, 2, 3, 6.0, 3.0), (4, 4, 1, 5.0, 5.0), (6, 6, 1, 1.0, 1.0), (8, 8, 1, 1.0, 1.0)]
    assert runs("heater_ac") == [(0, 6, 7, 28.0, 4.0), (8, 8, 1, 4.0, 4.0)]
    assert runs("laundry") == []


def test_excess_counts_each_minute_once(spark):
    at = [dt.datetime(2024, 5, 1, h) for h in range(4)]
    rows = [reading(at[0], 3.0, 4.0), reading(at[1], 6.0, 8.0), reading(at[1], 6.0, 8.0), reading(at[2], 6.0, 8.0), reading(at[3], 9.0, None)]
    meters = spark.createDataFrame([(1, 5.0)], "meter_id long, contracted_kva double")
    got = usage.contracted_power_excess(spark.createDataFrame([*rows, reading(at[0], 99.0, meter_id=2)], CLEAN), meters).collect()
    assert [tuple(r) for r in got] == [(1, 2024, 5, 5.0, 2, 10.0, at[1])]


def test_load_shapes_form_stable_clusters(spark, workdir):
    day = dt.datetime(2024, 5, 1)
    rng = np.random.default_rng(3)
    shapes = {m: rng.random(24) + 3 * (np.arange(24) // 8 == m % 3) for m in range(40)}
    shapes[40] = 2 * shapes[0] + 1
    shapes[41] = np.ones(24)
    shapes[42] = np.ones(5)
    rows = [reading(day.replace(hour=h), float(kw), meter_id=m) for m, shape in shapes.items() for h, kw in enumerate(shape)]
    clean = spark.createDataFrame(rows, CLEAN)
    path = os.path.join(workdir, "clusters")
    members = {r.meter_id: r for r in load_profile_job(clean, path).collect()}
    centres = {r.cluster: np.array(r.centre) for r in spark.read.parquet(path).collect()}
    assert len(members) == 43 and sorted(centres) == [0, 1, 2, 3]
    assert [(members[m].cluster, members[m].distance) for m in (41, 42)] == [(None, None)] * 2
    assert members[0].cluster == members[40].cluster
    for m in range(41):
        scaled = (shapes[m] - shapes[m].min()) / np.ptp(shapes[m])
        distances = {c: float(np.linalg.norm(scaled - centre)) for c, centre in centres.items()}
        assert math.isclose(members[m].distance, distances[members[m].cluster], abs_tol=1e-9)
        assert members[m].distance <= 1.01 * min(distances.values())


@pytest.mark.parametrize("n", [0, 1, 2])
def test_fewer_shapes_than_clusters(spark, n):
    shapes = [(m, [float(h == m % max(n, 1)) for h in range(24)] if n else None) for m in range(4)]
    members, _ = profiles.cluster_profiles(spark.createDataFrame(shapes, "meter_id long, profile array<double>"))
    assert len({r.cluster for r in members.collect()} - {None}) == n


def test_household_files_become_a_clean_table(spark, workdir):
    header = "Date;Time;Global_active_power;Global_reactive_power;Voltage;Global_intensity;Sub_metering_1;Sub_metering_2;Sub_metering_3\n"
    lines = ["16/12/2006;17:24:00;4.216;0.418;234.840;18.400;0.000;1.000;17.000", "17/12/2006;?;?;?;?;?;?;?;", "?;17:25:00;1;1;1;1;1;1;1"]
    folder = os.path.join(workdir, "household files+1")
    os.makedirs(folder)
    for name in ("a b.txt", "c.txt", "other.txt"):
        with open(os.path.join(folder, name), "w") as f:
            f.write(header + "\n".join(lines) + "\n")
    files = spark.createDataFrame([(os.path.join(folder, "a b.txt"), 5), (f"file://{folder}/c.txt", 6)], "path string, meter_id long")
    out = os.path.join(workdir, "clean")
    assert ingest.clean_household_job(spark, folder, files, out) == {"rows_written": 4, "rows_undated": 2}
    got = scan_readings(spark, out)
    cells = [c.split(";") for c in lines]
    expected = clean_readings(raw_frame(spark, [raw_row(*[None if x in ("?", "") else x for x in c], meter_id=m) for c in cells for m in (5, 6)]))
    shared = ["meter_id", "date", "time_text", "datetime", *MEASURES]
    assert sorted(map(str, got.select(*shared).collect())) == sorted(map(str, expected.select(*shared).collect()))
    assert got.where(F.col("gateway_id").isNotNull()).count() == 0
