"""Hand-checked results on a ten-line dirty input, plus small semantic cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from meterframe.operators import cleaning, rollups, summary, trend
from meterframe.schema import CLEAN_COLUMNS
from tests.fixtures import golden_raw, raw_frame, raw_row

D = dt.date


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_readings(golden_raw(spark)).cache()


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def approx_eq(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_counts(spark, clean):
    raw = golden_raw(spark)
    assert cleaning.count_readings(clean).first()["n_rows"] == 8
    assert cleaning.count_undated(raw).first()["n_undated"] == 2
    assert clean.where(F.col("datetime").isNull()).count() == 1
    assert tuple(clean.columns) == CLEAN_COLUMNS


def test_daily_energy(clean):
    got = as_map(rollups.daily_energy(clean), "date", "kwh")
    want = {D(2006, 12, 31): 0.15, D(2007, 1, 1): 0.15, D(2007, 1, 2): None, D(2007, 1, 4): 0.05, D(2007, 2, 1): 0.05}
    assert set(got) == set(want)
    assert all(approx_eq(got[k], v) for k, v in want.items())


def test_daily_metrics_uses_timestamp_day(clean):
    daily = rollups.daily_metrics(clean)
    energy = as_map(daily, "date", "active_kwh")
    assert D(2007, 1, 4) not in energy
    volts = as_map(daily, "date", "avg_voltage")
    assert volts == {D(2006, 12, 31): 239.0, D(2007, 1, 1): 239.0, D(2007, 1, 2): None, D(2007, 2, 1): None}


def test_monthly_and_calendar(clean):
    monthly = {(r.yr, r.mo): r.kwh_month for r in rollups.monthly_energy(clean).collect()}
    assert approx_eq(monthly[(2006, 12)], 0.15) and approx_eq(monthly[(2007, 1)], 0.20)
    assert approx_eq(monthly[(2007, 2)], 0.05)
    rows = {r.yr: r for r in rollups.calendar_matrix(clean).collect()}
    assert approx_eq(rows[2006].m12, 0.15) and rows[2006].m01 is None
    assert approx_eq(rows[2007].m01, 0.20) and approx_eq(rows[2007].m02, 0.05) and rows[2007].m03 is None


def test_hourly_profile_and_scaling(clean):
    hourly = rollups.hourly_profile(clean)
    energy = as_map(hourly, "hour", "active_kwh")
    assert approx_eq(energy[0], 0.025) and energy[12] is None
    assert approx_eq(energy[18], 0.175) and approx_eq(energy[23], 0.15)
    scaled = summary.normalize_profile(hourly).where("metric = 'active_kwh'")
    s = as_map(scaled, "hour", "scaled")
    assert s[0] == 0.0 and s[12] is None and s[18] == 1.0 and approx_eq(s[23], 0.125 / 0.15)


def test_weekday_profile(clean):
    got = as_map(rollups.weekday_profile(clean), "weekday", "active_kwh")
    assert approx_eq(got[0], 0.15) and got[1] is None and approx_eq(got[3], 0.10) and approx_eq(got[6], 0.15)


def test_variability(clean):
    row = summary.metric_variability(clean).where("metric = 'global_active_power'").first()
    assert approx_eq(row.mean, 4.0) and approx_eq(row.variance, 5.1)
    assert math.isclose(row.cv, 0.564579, abs_tol=1e-6)


def test_zones(clean):
    t = summary.zone_totals(clean).first()
    assert approx_eq(t.total_kwh, 0.40) and approx_eq(t.sub1_kwh, 0.06)
    assert approx_eq(t.sub2_kwh, 0.04) and approx_eq(t.sub3_kwh, 0.08) and approx_eq(t.other_kwh, 0.22)
    pct = as_map(summary.zone_shares(clean), "zone", "pct")
    assert all(approx_eq(pct[z], v) for z, v in {"kitchen": 15, "laundry": 10, "heater_ac": 20, "other": 55}.items())


def test_daily_mean_and_peak(clean):
    daily = rollups.daily_metrics(clean)
    mean = as_map(summary.daily_mean(daily), "metric", "mean")
    assert math.isclose(mean["active_kwh"], 0.35 / 3)
    peak = summary.peak_day(daily).where("metric = 'active_kwh'").first()
    assert peak.peak_date == D(2006, 12, 31) and approx_eq(peak.peak_value, 0.15)
    overview = summary.daily_overview(daily).where("metric = 'active_kwh'")
    assert overview.where("is_peak").count() == 1
    assert overview.where("date = DATE'2007-01-02'").first().is_peak is False


def test_day_index_skips_absent_days_only(clean):
    feats = trend.daily_features(rollups.daily_energy(clean))
    assert sorted(r.t_idx for r in feats.collect()) == [0, 1, 3, 4]


def test_wall_clock_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        clean = cleaning.clean_readings(raw_frame(spark, [raw_row("25/3/2007", "2:30:00", "1.0")]))
        assert rollups.hourly_profile(clean).first().hour == 2
        assert clean.first().datetime == dt.datetime(2007, 3, 25, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_undefined_ratios_are_null(spark):
    rows = [raw_row("1/1/2020", f"{h}:00:00", "1.0", "0", "230", "0", "0", "0", "0") for h in range(3)]
    clean = cleaning.clean_readings(raw_frame(spark, rows))
    scaled = summary.normalize_profile(rollups.hourly_profile(clean)).where("metric = 'active_kwh'")
    assert all(r.scaled is None for r in scaled.collect())
    cv = as_map(summary.metric_variability(clean), "metric", "cv")
    assert cv["global_reactive_power"] is None
    single = cleaning.clean_readings(raw_frame(spark, [raw_row("1/1/2020", "1:00:00", "1.0")]))
    assert summary.metric_variability(single).where("metric = 'global_active_power'").first().variance is None


def test_negative_remainder_is_kept(spark):
    clean = cleaning.clean_readings(raw_frame(spark, [raw_row("1/1/2020", "1:00:00", "0.06", "0", "230", "1", "5", "0", "0")]))
    assert summary.zone_totals(clean).first().other_kwh < 0
