"""Trend model: exact recovery on synthetic days, agreement of the two fitting paths, guards."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterframe.operators import trend


def synthetic_daily(spark, days=730, start=dt.date(2020, 1, 1), noise=None):
    """Made-up daily energy: 20 + 0.01 t + 3 sin + 5 cos + weekday level (Sunday 0)."""
    rows = []
    for t in range(days):
        d = start + dt.timedelta(days=t)
        doy = d.timetuple().tm_yday
        dow = (d.isoweekday()) % 7
        y = 20 + 0.01 * t + 3 * math.sin(2 * math.pi * doy / 365) + 5 * math.cos(2 * math.pi * doy / 365) + dow
        if noise:
            y += noise(t)
        rows.append((d, y))
    return spark.createDataFrame(rows, "date date, kwh double")


def test_recovers_known_coefficients(spark):
    run = trend.run_trend(synthetic_daily(spark))
    coef = {r.term: r.coefficient for r in trend.coefficient_table(spark, run.model).collect()}
    assert math.isclose(coef["intercept"], 20, abs_tol=1e-6)
    assert math.isclose(coef["t_idx"], 0.01, abs_tol=1e-9)
    assert math.isclose(coef["sin_doy"], 3, abs_tol=1e-6) and math.isclose(coef["cos_doy"], 5, abs_tol=1e-6)
    assert all(math.isclose(coef[f"dow_{i}"], i, abs_tol=1e-6) for i in range(1, 7))
    s = run.scores().first()
    assert s.rmse < 1e-6 and s.n_train + s.n_test == 730


def test_split_is_hash_rule_and_partition_free(spark):
    feats = trend.split_days(trend.daily_features(synthetic_daily(spark)))
    a = {(r.date, r.is_train) for r in feats.collect()}
    b = {(r.date, r.is_train) for r in trend.split_days(trend.daily_features(synthetic_daily(spark).repartition(7))).collect()}
    assert a == b
    for d, flag in list(a)[:50]:
        e = (d - dt.date(1970, 1, 1)).days
        assert flag == (((e + 42) * 2654435761) % 2**32 < 3435973837)
    share = sum(f for _, f in a) / len(a)
    assert 0.75 < share < 0.85


def test_grouped_fit_matches_mllib(spark):
    def noise(t):
        return ((t * 7919) % 13 - 6) / 3.0

    daily = synthetic_daily(spark, noise=noise)
    run = trend.run_trend(daily)
    keyed = trend.split_days(trend.daily_features(daily.withColumn("g", F.lit(1)), ("g",)))
    fitted = trend.fit_trend_by_key(keyed, ("g",))
    preds = trend.predictions_by_key(fitted, ("g",))
    a = {r.day_idx: r.kwh_pred for r in run.predictions.collect()}
    b = {r.day_idx: r.kwh_pred for r in preds.collect()}
    assert a.keys() == b.keys()
    assert all(math.isclose(a[k], b[k], rel_tol=1e-9, abs_tol=1e-9) for k in a)
    s1 = run.scores().first()
    s2 = trend.scores_by_key(fitted, ("g",)).first()
    assert math.isclose(s1.rmse, s2.rmse, rel_tol=1e-9) and math.isclose(s1.r2, s2.r2, rel_tol=1e-9)


def test_guards(spark):
    with pytest.raises(ValueError, match="training days"):
        trend.run_trend(synthetic_daily(spark, days=8))
    only_weekdays = synthetic_daily(spark, days=120).where("dayofweek(date) <> 1")
    with pytest.raises(ValueError, match="weekday"):
        trend.run_trend(only_weekdays)
    keyed = trend.split_days(trend.daily_features(only_weekdays.withColumn("g", F.lit(1)), ("g",)))
    assert trend.fit_trend_by_key(keyed, ("g",)).count() == 0


def test_latest_predictions_is_ordered_top_k(spark):
    run = trend.run_trend(synthetic_daily(spark))
    last = [r.day_idx for r in trend.latest_predictions(run.predictions, 60).collect()]
    all_idx = sorted(r.day_idx for r in run.predictions.collect())
    assert last == all_idx[-60:]


def test_separate_scorers_match_report(spark):
    run = trend.run_trend(synthetic_daily(spark, noise=lambda t: (t % 5) - 2.0))
    s = run.scores().first()
    assert math.isclose(trend.score_rmse(run.predictions).first().rmse, s.rmse)
    assert math.isclose(trend.score_r2(run.predictions).first().r2, s.r2)


def test_seeded_random_split_predicts_held_out_days(spark):
    daily = synthetic_daily(spark)
    preds = trend.seeded_split_predictions(daily, seed=42)
    rows = preds.collect()
    assert 0.1 < len(rows) / 730 < 0.3
    assert all(abs(r.kwh_real - r.kwh_pred) < 1e-6 for r in rows)
    again = {r.day_idx for r in trend.seeded_split_predictions(daily, seed=42).collect()}
    assert again == {r.day_idx for r in rows}


def test_backtest_equals_plain_fits(spark):
    rng = np.random.default_rng(3)
    dates = [dt.date(2021, 3, 5) + dt.timedelta(days=i) for i in range(500) if i % 11]
    kwh = [10 + 3 * np.sin(2 * np.pi * d.timetuple().tm_yday / 365) + d.weekday() + rng.random() for d in dates]
    features = trend.daily_features(spark.createDataFrame(list(zip(dates, map(float, kwh))), "date date, kwh double"))
    got = {(r.yr, r.mo): r for r in trend.backtest(features).collect()}
    rows = features.orderBy("date").toPandas()
    x = np.column_stack([np.ones(len(rows)), rows[list(trend.FIT_FEATURES)].astype(float)])
    y = rows.kwh.to_numpy()
    # The first month with a year of days before its first one is April 2022.
    assert sorted(got) == [(2022, 4), (2022, 5), (2022, 6), (2022, 7)]
    for (yr, mo), r in got.items():
        train = np.array([d < dt.date(yr, mo, 1) for d in rows.date])
        test = np.array([(d.year, d.month) == (yr, mo) for d in rows.date])
        fit = np.linalg.lstsq(x[train], y[train], rcond=None)[0]
        errors = y[test] - x[test] @ fit, y[test] - y[train].mean()
        assert (r.n_train, r.n_test) == (train.sum(), test.sum())
        assert [r.rmse, r.rmse_mean] == pytest.approx([np.sqrt(np.mean(e**2)) for e in errors])
