"""Streaming jobs stopped part way and restarted end with the batch results."""

import glob
import os
import shutil
from functools import partial

import pytest
from pyspark.sql import functions as F

from meterframe.operators import cleaning, quality, rollups, summary
from meterframe.schema import CLEAN_COLUMNS, METRIC_NAMES
from meterframe.sources.raw import read_raw_table
from meterframe.streaming import jobs
from meterframe.streaming.sinks import raw_stream, read_upserted, replaced_folders, upsert_writer
from tests.conftest import assert_frames_match, sf_dir

ONCE = {"availableNow": True}


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """Raw rows split into six files, delivered in two halves."""
    base = tmp_path_factory.mktemp("landing")
    src, dst = str(base / "all"), str(base / "in")
    raw = read_raw_table(spark, os.path.join(sf_dir("odd"), "raw_readings.parquet"))
    raw.repartition(6, "batch_id").write.parquet(src)
    files = sorted(glob.glob(os.path.join(src, "*.parquet")))
    os.makedirs(dst)
    return raw, files, dst


def _run_in_two_halves(spark, landing, start):
    raw, files, dst = landing
    for f in files:
        target = os.path.join(dst, os.path.basename(f))
        if os.path.exists(target):
            os.remove(target)
    for f in files[:3]:
        shutil.copy(f, dst)
    start(raw_stream(spark, dst, max_files_per_trigger=1)).awaitTermination()
    for f in files[3:]:
        shutil.copy(f, dst)
    q = start(raw_stream(spark, dst, max_files_per_trigger=1))
    q.awaitTermination()
    assert q.exception() is None
    return raw


def _pdf(df, cols):
    return df.select(*cols).toPandas()


def test_clean_stream_survives_restart(spark, landing, workdir):
    out, ckpt = os.path.join(workdir, "t"), os.path.join(workdir, "c")
    queries = []

    def start(s):
        queries.append(jobs.start_clean_readings(s, out, ckpt, ONCE))
        return queries[-1]

    raw = _run_in_two_halves(spark, landing, start)
    got = spark.read.parquet(out)
    assert_frames_match(_pdf(got, CLEAN_COLUMNS), _pdf(cleaning.clean_readings(raw), CLEAN_COLUMNS))
    counts = [c for q in queries for c in jobs.batch_counts(q)]
    assert sum(c["n_rows"] for c in counts) == raw.count()
    assert sum(c["n_undated"] for c in counts) == cleaning.count_undated(raw).first()[0]


def test_upsert_snapshots_replace_older_folders(spark, landing, workdir, monkeypatch):
    monkeypatch.setattr(jobs, "upsert_writer", partial(upsert_writer, snapshot_every=2))
    out, ckpt = os.path.join(workdir, "t"), os.path.join(workdir, "c")
    raw = _run_in_two_halves(spark, landing, lambda s: jobs.start_daily_energy(s, out, ckpt, (), ONCE))
    want = _pdf(rollups.daily_energy(cleaning.clean_readings(raw)), ["date", "kwh"])
    assert_frames_match(_pdf(read_upserted(spark, out, ["date"], ["kwh"]), ["date", "kwh"]), want)
    # The second run deleted only what it had made itself; the first run's folders may go by hand.
    left = replaced_folders(spark, out)
    assert os.path.join(out, "epoch=0") in left
    for folder in left:
        shutil.rmtree(folder)
    assert replaced_folders(spark, out) == []
    assert_frames_match(_pdf(read_upserted(spark, out, ["date"], ["kwh"]), ["date", "kwh"]), want)


def test_upsert_snapshot_is_repeatable_and_later_batches_win(spark, workdir):
    out = os.path.join(workdir, "t")
    write = upsert_writer(out, ["k"], snapshot_every=2)
    batches = [[(1, "a"), (None, "n")], [(1, "b"), (2, "c")], [(2, None)], [(3, "d")], [(1, "e")]]
    for epoch, rows in enumerate(batches):
        for _ in range(2 if epoch in (1, 3) else 1):  # as if the stream had stopped before noting the batch
            write(spark.createDataFrame(rows, "k int, v string"), epoch)
    got = {(r.k, r.v) for r in read_upserted(spark, out, ["k"], ["v"]).collect()}
    assert got == {(None, "n"), (1, "e"), (2, None), (3, "d")}
    assert not os.path.exists(os.path.join(out, "epoch=0"))


def test_daily_energy_stream(spark, landing, workdir):
    out, ckpt = os.path.join(workdir, "t"), os.path.join(workdir, "c")
    raw = _run_in_two_halves(spark, landing, lambda s: jobs.start_daily_energy(s, out, ckpt, ("meter_id",), ONCE))
    want = rollups.daily_energy(cleaning.clean_readings(raw), ("meter_id",))
    got = read_upserted(spark, out, ["meter_id", "date"], ["kwh"])
    assert_frames_match(_pdf(got, ["meter_id", "date", "kwh"]), _pdf(want, ["meter_id", "date", "kwh"]))


def test_hourly_and_zone_streams(spark, landing, workdir):
    out, ckpt = os.path.join(workdir, "h"), os.path.join(workdir, "hc")
    raw = _run_in_two_halves(spark, landing, lambda s: jobs.start_hourly_profile(s, out, ckpt, ONCE))
    cols = ["hour", *METRIC_NAMES]
    want = rollups.hourly_profile(cleaning.clean_readings(raw))
    assert_frames_match(_pdf(read_upserted(spark, out, ["hour"], list(METRIC_NAMES)), cols), _pdf(want, cols))
    out, ckpt = os.path.join(workdir, "z"), os.path.join(workdir, "zc")
    _run_in_two_halves(spark, landing, lambda s: jobs.start_zone_totals(s, out, ckpt, ONCE))
    zcols = ["total_kwh", "sub1_kwh", "sub2_kwh", "sub3_kwh", "other_kwh"]
    want = summary.zone_totals(cleaning.clean_readings(raw))
    assert_frames_match(_pdf(read_upserted(spark, out, [], zcols), zcols), _pdf(want, zcols))


def test_dedupe_stream_keeps_earliest_copy(spark, landing, workdir):
    out, ckpt = os.path.join(workdir, "t"), os.path.join(workdir, "c")
    raw = _run_in_two_halves(spark, landing, lambda s: jobs.start_dedupe_readings(s, out, ckpt, ONCE))
    rest = [c for c in CLEAN_COLUMNS if c not in jobs.DEDUPE_KEYS]
    got = read_upserted(spark, out, list(jobs.DEDUPE_KEYS), rest)
    want = quality.dedupe_readings(cleaning.clean_readings(raw))
    assert_frames_match(_pdf(got, CLEAN_COLUMNS), _pdf(want, CLEAN_COLUMNS))


def test_dedupe_stream_keeps_no_reading_in_a_state_store(spark, landing, workdir, monkeypatch):
    monkeypatch.setattr(jobs, "upsert_writer", partial(upsert_writer, snapshot_every=2))
    out, ckpt = os.path.join(workdir, "t"), os.path.join(workdir, "c")
    queries = []

    def start(s):
        queries.append(jobs.start_dedupe_readings(s, out, ckpt, ONCE))
        return queries[-1]

    raw = _run_in_two_halves(spark, landing, start)
    assert not any(p.stateOperators for q in queries for p in q.recentProgress)
    got = read_upserted(spark, out, list(jobs.DEDUPE_KEYS), ["received_at", "batch_id", "gateway_id"])
    want = quality.dedupe_readings(cleaning.clean_readings(raw))
    assert_frames_match(_pdf(got, CLEAN_COLUMNS), _pdf(want, CLEAN_COLUMNS))


def test_late_and_gateway_streams(spark, landing, workdir):
    out, ckpt = os.path.join(workdir, "l"), os.path.join(workdir, "lc")
    raw = _run_in_two_halves(spark, landing, lambda s: jobs.start_late_readings(s, out, ckpt, trigger=ONCE))
    cols = ["meter_id", "gateway_id", "datetime", "received_at", "batch_id", "delay_minutes"]
    assert_frames_match(_pdf(spark.read.parquet(out), cols), _pdf(quality.late_readings(cleaning.clean_readings(raw)), cols))
    out, ckpt = os.path.join(workdir, "g"), os.path.join(workdir, "gc")
    _run_in_two_halves(spark, landing, lambda s: jobs.start_gateway_counts(s, out, ckpt, ONCE))
    got = read_upserted(spark, out, ["gateway_id", "window_start"], ["n_rows", "n_undated"])
    hour = F.date_trunc("hour", "received_at").alias("window_start")
    undated = F.count_if(cleaning.parse_date("date_text").isNull()).alias("n_undated")
    want = raw.groupBy("gateway_id", hour).agg(F.count("*").alias("n_rows"), undated)
    cols = ["gateway_id", "window_start", "n_rows", "n_undated"]
    assert_frames_match(_pdf(got, cols), _pdf(want, cols))


def test_watermarked_stream_drops_rows_past_the_limit(spark, workdir):
    raw = read_raw_table(spark, os.path.join(sf_dir("sf0.01"), "raw_readings.parquet"))
    dated = raw.withColumn("_d", cleaning.parse_date("date_text")).where("_d IS NOT NULL")
    cut = dated.selectExpr("percentile_approx(_d, 0.5) AS m").first().m
    on_time = dated.where(dated._d >= cut).drop("_d")
    late = dated.where(dated._d < F.date_sub(F.lit(cut), 10)).drop("_d")
    landing = os.path.join(workdir, "in")
    on_time.write.parquet(os.path.join(workdir, "a"))
    late.write.parquet(os.path.join(workdir, "b"))
    out, ckpt = os.path.join(workdir, "t"), os.path.join(workdir, "c")
    for part in ("a", "b"):
        os.makedirs(landing, exist_ok=True)
        for f in glob.glob(os.path.join(workdir, part, "*.parquet")):
            shutil.copy(f, os.path.join(landing, f"{part}-{os.path.basename(f)}"))
        q = jobs.start_daily_energy_watermarked(raw_stream(spark, landing), out, ckpt, "2 days", ONCE)
        q.awaitTermination()
    got = {r.date: r.kwh for r in spark.read.parquet(out).collect()}
    want = {r.date: r.kwh for r in rollups.daily_energy(cleaning.clean_readings(on_time)).collect()}
    assert got and all(d >= cut for d in got)
    assert all(got[d] == want[d] or abs(got[d] - want[d]) < 1e-9 for d in got)


def test_meter_hourly_stream(spark, landing, workdir):
    out, ckpt = os.path.join(workdir, "mh"), os.path.join(workdir, "mhc")
    raw = _run_in_two_halves(spark, landing, lambda s: jobs.start_hourly_profile(s, out, ckpt, ONCE, ("meter_id",)))
    cols = ["meter_id", "hour", *METRIC_NAMES]
    want = rollups.hourly_profile(cleaning.clean_readings(raw), ("meter_id",))
    got = read_upserted(spark, out, ["meter_id", "hour"], list(METRIC_NAMES))
    assert_frames_match(_pdf(got, cols), _pdf(want, cols))
