"""Relations that must hold between reports on the shared tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from meterframe.operators import cleaning, rollups, summary, trend
from meterframe.sources.raw import read_raw_table
from tests.conftest import sf_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(spark, request):
    raw = read_raw_table(spark, os.path.join(sf_dir(request.param), "raw_readings.parquet")).cache()
    return raw, cleaning.clean_readings(raw).cache()


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_kept_plus_undated_is_raw(data):
    raw, clean = data
    assert cleaning.count_readings(clean).first()[0] + cleaning.count_undated(raw).first()[0] == raw.count()
    assert cleaning.quarantine_undated(raw).count() == cleaning.count_undated(raw).first()[0]


def test_energy_totals_agree(data):
    _, clean = data
    daily = total(rollups.daily_energy(clean), "kwh")
    assert math.isclose(total(rollups.monthly_energy(clean), "kwh_month"), daily, rel_tol=1e-9)
    assert math.isclose(total(rollups.weekday_profile(clean), "active_kwh"), daily, rel_tol=1e-9)
    assert math.isclose(total(rollups.daily_energy(clean, ("meter_id",)), "kwh"), daily, rel_tol=1e-9)
    matrix = rollups.calendar_matrix(clean)
    cells = sum(total(matrix, f"m{i:02d}") or 0.0 for i in range(1, 13))
    assert math.isclose(cells, daily, rel_tol=1e-9)
    assert math.isclose(summary.zone_totals(clean).first().total_kwh, daily, rel_tol=1e-9)
    timed_daily = total(rollups.daily_metrics(clean), "active_kwh")
    assert math.isclose(total(rollups.hourly_profile(clean), "active_kwh"), timed_daily, rel_tol=1e-9)


def test_shares_sum_to_100(data):
    _, clean = data
    assert math.isclose(total(summary.zone_shares(clean), "pct"), 100.0, rel_tol=1e-9)
    per_meter = summary.zone_shares(clean, ("meter_id",)).groupBy("meter_id").agg(
        F.sum("pct").alias("s"), F.count("pct").alias("n")
    )
    assert per_meter.where("n = 4 AND abs(s - 100) > 1e-6").count() == 0


def test_scaled_values_in_unit_interval(data):
    _, clean = data
    scaled = summary.normalize_profile(rollups.hourly_profile(clean, ("meter_id",)), ("meter_id",))
    assert scaled.where("scaled < 0 OR scaled > 1").count() == 0
    assert scaled.where("scaled = 0").select("meter_id", "metric").distinct().count() == scaled.where(
        "scaled = 1"
    ).select("meter_id", "metric").distinct().count()


def test_split_disjoint_and_complete(data):
    _, clean = data
    feats = trend.split_days(trend.daily_features(rollups.daily_energy(clean)))
    n = feats.count()
    assert feats.where("is_train").count() + feats.where("NOT is_train").count() == n
    assert feats.select("date").distinct().count() == n
