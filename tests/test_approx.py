"""Approximate statistics stay within their stated error against exact answers."""

import math
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterframe.operators import approx, rollups, summary
from meterframe.operators.cleaning import clean_readings
from meterframe.sources.raw import read_raw_table
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def raw(spark):
    return read_raw_table(spark, os.path.join(sf_dir("sf0.01"), "raw_readings.parquet")).cache()


def _rank_ok(values_by_group, estimates, quantiles):
    for key, est in estimates.items():
        vals = sorted(values_by_group[key])
        n = len(vals)
        for q, v in zip(quantiles, est):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (key, v)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9, (key, q)


def test_daily_energy_quantiles(spark, raw):
    meter_daily = rollups.daily_energy(clean_readings(raw), ("meter_id",))
    est = approx.approx_daily_energy_quantiles(meter_daily).collect()
    vals = {}
    for r in meter_daily.where("kwh IS NOT NULL").select(F.year("date").alias("y"), F.month("date").alias("m"), "kwh").collect():
        vals.setdefault((r.y, r.m), []).append(r.kwh)
    assert {(r.yr, r.mo): r.n_meter_days for r in est} == {k: len(v) for k, v in vals.items()}
    _rank_ok(vals, {(r.yr, r.mo): (r.p50, r.p90, r.p99) for r in est}, (0.5, 0.9, 0.99))


def test_hourly_power_quantiles(spark, raw):
    clean = clean_readings(raw).where("datetime IS NOT NULL AND global_active_power IS NOT NULL")
    est = approx.approx_hourly_power_quantiles(clean_readings(raw)).collect()
    vals = {}
    for r in clean.select(F.hour("datetime").alias("h"), "global_active_power").collect():
        vals.setdefault(r.h, []).append(r.global_active_power)
    assert {r.hour: r.n for r in est} == {k: len(v) for k, v in vals.items()}
    _rank_ok(vals, {r.hour: (r.p50, r.p95) for r in est}, (0.5, 0.95))


def test_meter_count_per_day(spark, raw):
    clean = clean_readings(raw)
    exact = {r.date: (r.n, r.rows) for r in clean.groupBy("date").agg(F.count_distinct("meter_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    for r in approx.approx_meter_count_per_day(clean).collect():
        n, rows = exact[r.date]
        assert r.n_rows == rows
        assert r.n_meters_est == n if n <= 20 else abs(r.n_meters_est - n) <= 0.05 * n


def test_top_meters(spark, raw):
    n = raw.count()
    exact = {r.meter_id: r["count"] for r in raw.groupBy("meter_id").count().collect()}
    got = {r.meter_id: r.n_rows_est for r in approx.approx_top_meters(raw).collect()}
    for m, c in exact.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.005 * n:
            assert m not in got
    assert all(abs(got[m] - exact[m]) <= 0.005 * n for m in got)


def test_sampled_variability_is_reproducible_and_close(spark, raw, workdir):
    raw.coalesce(1).write.parquet(f"{workdir}/raw")

    def sample():
        return approx.sample_rows(spark.read.parquet(f"{workdir}/raw"), 0.2, seed=7)

    a = approx.sampled_variability(clean_readings(sample())).orderBy("metric").collect()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    rows = sorted(map(str, sample().collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert sorted(map(str, sample().collect())) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    clean = clean_readings(raw)
    full = {r.metric: r for r in summary.metric_variability(clean).collect()}
    for r in a:
        if r.n_sampled >= 1000:
            assert abs(r.mean - full[r.metric].mean) <= 4 * math.sqrt(r.variance / r.n_sampled)


def test_window_free_ranking(spark, raw):
    """Top meters by energy agree with a full ranking."""
    from meterframe.plans.fleet import top_meters

    clean = clean_readings(raw)
    per = clean.groupBy("meter_id").agg(rollups.energy_kwh("kwh")).where("kwh IS NOT NULL")
    ranked = per.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("kwh"), "meter_id"))).where("rank <= 10")
    assert [(r.rank, r.meter_id) for r in top_meters(clean).orderBy("rank").collect()] == [
        (r.rank, r.meter_id) for r in ranked.orderBy("rank").collect()
    ]


def test_collector_delivery_delay(spark, raw):
    from meterframe.operators.quality import delay_minutes

    clean = clean_readings(raw)
    vals = {}
    for r in clean.where("datetime IS NOT NULL").select("gateway_id", delay_minutes().alias("d")).collect():
        vals.setdefault(r.gateway_id, []).append(r.d)
    est = approx.collector_delivery_delay(clean).collect()
    assert {r.gateway_id: (r.n_rows, r.max_delay_minutes) for r in est} == {k: (len(v), max(v)) for k, v in vals.items()}
    _rank_ok(vals, {r.gateway_id: (r.p50_delay_minutes, r.p95_delay_minutes) for r in est}, (0.5, 0.95))
