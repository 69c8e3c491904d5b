"""Erasing households from the stored table. Readings are made up for the tests."""

import glob
import os

import pytest

from meterframe.operators.cleaning import clean_readings
from meterframe.plans import ingest
from meterframe.sources import clean_table
from tests.conftest import assert_matches_sql, sf_dir
from tests.fixtures import raw_frame, raw_row


def rows(spark, path):
    return sorted((r.meter_id, str(r.date)) for r in clean_table.scan_partitioned(spark, path).collect())


def files(path, month):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/{month}/*.parquet")}


@pytest.fixture
def table(spark, workdir):
    path = os.path.join(workdir, "table")
    dates = {1: ["1/1/2024", "1/1/2024", "1/2/2024"], 2: ["1/1/2024", "1/3/2024"], 3: ["2/2/2024", "1/4/2024"], 9: ["1/4/2024"]}
    raw = raw_frame(spark, [raw_row(d, "1:00:00", "1.0", meter_id=m) for m, own in dates.items() for d in own])
    clean_table.write_partitioned(clean_readings(raw), path)
    return path


def test_households_leave_no_reading(spark, workdir, table):
    meters = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c")], "meter_id long, household_code string")
    asked = spark.createDataFrame([("a",), ("a",), ("c",), ("A",), ("unknown",)], "household_code string")
    april, report = files(table, "yr=2024/mo=4"), os.path.join(workdir, "report")
    for _ in range(2):
        ingest.erase_households_job(spark, table, meters, asked, report)
        assert rows(spark, table) == [(3, "2024-02-02"), (3, "2024-04-01"), (9, "2024-04-01")]
    assert files(table, "yr=2024/mo=4") == april
    assert {r.meter_id for r in spark.read.parquet(*glob.glob(f"{table}*/**/*.parquet", recursive=True)).collect()} == {3, 9}
    assert [tuple(r) for r in spark.read.parquet(report).collect()] == [("a", 5)]


def test_a_stopped_run_is_finished_by_the_next(spark, table, monkeypatch):
    before = rows(spark, table)
    gone = spark.createDataFrame([(1,)], "meter_id long")

    def stop(*_):
        # The swap has removed January and then stops.
        os.rename(f"{table}/yr=2024/mo=1", f"{table}.lost")
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(clean_table, "swap_months", stop)
        with pytest.raises(RuntimeError):
            clean_table.erase_meters(spark, table, gone)
    clean_table.erase_meters(spark, table, gone)
    assert rows(spark, table) == [r for r in before if r[0] != 1]


def test_default_households_match_sql(spark):
    assert_matches_sql(ingest.erase_households(spark, sf_dir("sf0.001")), sf_dir("sf0.001"), ingest.ERASE_HOUSEHOLDS_SQL)
