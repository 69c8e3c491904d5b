"""Round trips of the clean-table writers through fresh folders."""

import glob
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from meterframe.operators.cleaning import clean_readings
from meterframe.schema import CLEAN_COLUMNS
from meterframe.sources import clean_table
from meterframe.sources.raw import read_raw_table
from tests.conftest import sf_dir


def _raw(spark, scale="sf0.001"):
    return read_raw_table(spark, os.path.join(sf_dir(scale), "raw_readings.parquet"))


def _multiset(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.select(*CLEAN_COLUMNS).collect())


def _files(path, suffix=".parquet"):
    return sorted(p for p in glob.glob(os.path.join(path, "**", "*" + suffix), recursive=True))


def _digest(paths):
    return {p: hashlib.md5(open(p, "rb").read()).hexdigest() for p in paths}


def test_write_and_scan(spark, workdir):
    clean = clean_readings(_raw(spark))
    path = os.path.join(workdir, "clean")
    clean_table.write_readings(clean, path)
    clean_table.write_readings(clean, path)
    assert _multiset(clean_table.scan_readings(spark, path)) == _multiset(clean)


def test_write_counted_observes_rows(spark, workdir):
    clean = clean_readings(_raw(spark))
    assert clean_table.write_counted(clean, os.path.join(workdir, "c")) == clean.count()


def test_compaction_writes_exact_file_count(spark, workdir):
    clean = clean_readings(_raw(spark))
    for files in (1, 3):
        path = os.path.join(workdir, f"compact{files}")
        clean_table.write_compacted(clean, path, files)
        assert len(_files(path)) == files
        assert _multiset(clean_table.scan_readings(spark, path)) == _multiset(clean)


def test_partitioned_layout_and_pruning(spark, workdir):
    clean = clean_readings(_raw(spark))
    path = os.path.join(workdir, "parts")
    clean_table.write_partitioned(clean, path)
    clean_table.write_partitioned(clean, path)
    folders = {os.path.relpath(os.path.dirname(p), path) for p in _files(path)}
    months = {(r.yr, r.mo) for r in clean.select(F.year("date").alias("yr"), F.month("date").alias("mo")).distinct().collect()}
    assert folders == {f"yr={y}/mo={m}" for y, m in months}
    back = clean_table.scan_partitioned(spark, path)
    assert _multiset(back) == _multiset(clean)
    assert back.where("yr * 12 + mo <> year(date) * 12 + month(date)").count() == 0
    y, m = sorted(months)[0]
    one = back.where(f"yr = {y} AND mo = {m}")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and one.count() == clean.where(f"year(date) = {y} AND month(date) = {m}").count()


def test_backfill_replaces_only_touched_months(spark, workdir):
    raw = _raw(spark)
    clean = clean_readings(raw)
    path = os.path.join(workdir, "backfill")
    clean_table.write_partitioned(clean, path)
    batch = clean.groupBy("batch_id").count().orderBy("batch_id").first().batch_id
    touched = {(r.yr, r.mo) for r in clean.where(F.col("batch_id") == batch).select(F.year("date").alias("yr"), F.month("date").alias("mo")).distinct().collect()}
    untouched_before = _digest([p for p in _files(path) if not any(f"yr={y}/mo={m}/" in p for y, m in touched)])
    # Drop one touched month entirely, then backfill it twice.
    y, m = sorted(touched)[0]
    for p in _files(os.path.join(path, f"yr={y}", f"mo={m}")):
        os.remove(p)
    clean_table.backfill_partitions(raw, path, [batch])
    clean_table.backfill_partitions(raw, path, [batch])
    after = _files(path)
    assert _digest([p for p in after if p in untouched_before]) == untouched_before
    assert _multiset(clean_table.scan_partitioned(spark, path)) == _multiset(clean)


def test_incremental_runs_never_duplicate(spark, workdir):
    raw = _raw(spark)
    path = os.path.join(workdir, "incremental")
    first_half = raw.where(F.xxhash64("batch_id") % 2 == 0)
    first = clean_table.incremental_clean(spark, first_half, path)
    assert first == clean_readings(first_half).count()
    assert clean_table.incremental_clean(spark, first_half, path) == 0
    assert clean_table.incremental_clean(spark, raw, path) == clean_readings(raw).count() - first
    assert clean_table.incremental_clean(spark, raw, path) == 0
    assert _multiset(clean_table.scan_incremental(spark, path)) == _multiset(clean_readings(raw))


def test_batch_without_dates_is_recorded(spark, workdir):
    path = os.path.join(workdir, "undated")
    undated = _raw(spark).limit(5).withColumns({"date_text": F.lit("?"), "batch_id": F.lit("undated")})
    assert clean_table.incremental_clean(spark, undated, path) == 0
    # Were the batch read again, its now valid rows would be added.
    assert clean_table.incremental_clean(spark, undated.withColumn("date_text", F.lit("1/1/2021")), path) == 0
    assert clean_table.scan_incremental(spark, path).isEmpty()


def test_upsert_is_order_free_and_idempotent(spark, workdir):
    clean = clean_readings(_raw(spark, "odd"))
    a = clean.where(F.xxhash64("batch_id", "received_at") % 3 == 0)
    b = clean.where(F.xxhash64("batch_id", "received_at") % 3 != 0)
    one, two = os.path.join(workdir, "u1"), os.path.join(workdir, "u2")
    clean_table.upsert_readings(spark, a, one)
    clean_table.upsert_readings(spark, b, one)
    clean_table.upsert_readings(spark, b, two)
    clean_table.upsert_readings(spark, a, two)
    clean_table.upsert_readings(spark, a, two)
    r1 = clean_table.scan_partitioned(spark, one)
    r2 = clean_table.scan_partitioned(spark, two)
    assert _multiset(r1) == _multiset(r2)
    assert r1.groupBy("meter_id", "datetime").count().where("count > 1").count() == 0
    assert r1.count() == clean.where("datetime IS NOT NULL").select("meter_id", "datetime").distinct().count()


def test_upsert_finishes_an_interrupted_swap(spark, workdir, monkeypatch):
    clean = clean_readings(_raw(spark))
    table, swap = os.path.join(workdir, "stopped"), clean_table.swap_months
    first = clean.where("meter_id % 2 = 0")
    clean_table.upsert_readings(spark, first, table)
    n_first = clean_table.scan_partitioned(spark, table).count()

    def stop_midway(session, staging, path):
        if session.read.parquet(staging).isEmpty():
            return
        # As if the run had ended after a month was deleted and before the new one was in place.
        month = next(d for d, _, files in os.walk(path) if any(f.endswith(".parquet") for f in files))
        os.rename(month, os.path.join(workdir, "_lost"))
        raise RuntimeError("stopped")

    monkeypatch.setattr(clean_table, "swap_months", stop_midway)
    with pytest.raises(RuntimeError):
        clean_table.upsert_readings(spark, first, table)
    monkeypatch.setattr(clean_table, "swap_months", swap)
    clean_table.upsert_readings(spark, first.limit(0), table)
    assert clean_table.scan_partitioned(spark, table).count() == n_first


def test_a_new_table_is_written_once(spark, workdir, monkeypatch):
    clean = clean_readings(_raw(spark))
    table, swap = os.path.join(workdir, "new"), clean_table.swap_months

    def stop(session, staging, path):
        raise RuntimeError("stopped")

    monkeypatch.setattr(clean_table, "swap_months", stop)
    with pytest.raises(RuntimeError):
        clean_table.upsert_readings(spark, clean, table)
    written = [os.path.relpath(p, f"{table}.staging") for p in _files(f"{table}.staging")]
    monkeypatch.setattr(clean_table, "swap_months", swap)
    # The next run puts the finished months in place without writing them again.
    clean_table.upsert_readings(spark, clean.limit(0), table)
    assert [os.path.relpath(p, table) for p in _files(table)] == written
    assert clean_table.scan_partitioned(spark, table).count() == clean.where("datetime IS NOT NULL").select("meter_id", "datetime").distinct().count()


def test_an_empty_merge_makes_an_empty_table(spark, workdir):
    clean = clean_readings(_raw(spark))
    table = os.path.join(workdir, "none")
    for _ in range(2):
        clean_table.upsert_readings(spark, clean.limit(0), table)
        assert clean_table.scan_partitioned(spark, table).isEmpty()
    clean_table.upsert_readings(spark, clean.where("meter_id % 2 = 0"), table)
    clean_table.upsert_readings(spark, clean, table)
    assert clean_table.scan_partitioned(spark, table).count() == clean.where("datetime IS NOT NULL").select("meter_id", "datetime").distinct().count()


def test_file_count_follows_data_not_tasks(spark, workdir):
    clean = clean_readings(_raw(spark))
    clean_table.write_partitioned(clean.repartition(8), os.path.join(workdir, "months"))
    files = [d for d, _, names in os.walk(os.path.join(workdir, "months")) for n in names if n.endswith(".parquet")]
    assert len(files) == len(set(files))
