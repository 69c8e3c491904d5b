"""Fleet-wide rollups and reports agree with the reference SQL on the shared tables."""

import os

import pytest

from meterframe.plans import reports, trend
from meterframe.plans.common import load_clean
from meterframe.sources.clean_table import write_readings
from meterframe.sources.paths import checkpoint_root
from tests.conftest import assert_matches_sql, sf_dir

CASES = [
    (reports.daily_energy, reports.DAILY_ENERGY_SQL),
    (reports.daily_metrics, reports.DAILY_METRICS_SQL),
    (reports.monthly_energy, reports.MONTHLY_ENERGY_SQL),
    (reports.hourly_profile, reports.HOURLY_PROFILE_SQL),
    (reports.peak_day, reports.PEAK_DAY_SQL),
    (reports.zone_totals, reports.ZONE_TOTALS_SQL),
    (reports.daily_overview_report, reports.DAILY_OVERVIEW_REPORT_SQL),
    (reports.hourly_profile_report, reports.HOURLY_PROFILE_REPORT_SQL),
    (reports.calendar_heat_map, reports.CALENDAR_HEAT_MAP_SQL),
    (reports.variability_report, reports.VARIABILITY_REPORT_SQL),
    (reports.zone_share_report, reports.ZONE_SHARE_REPORT_SQL),
    (reports.weekday_report, reports.WEEKDAY_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, scale, query, sql):
    tables = sf_dir(scale)
    assert_matches_sql(query(spark, tables), tables, sql)


def test_jobs_leave_no_staged_copy(spark):
    def staged():
        root = os.path.join(checkpoint_root(spark).removeprefix("file:"), "meterframe")
        return {f for f in os.listdir(root) if f.startswith("clean-")} if os.path.isdir(root) else set()

    before = staged()
    assert reports.weekday_report(spark, sf_dir("sf0.001")).count() == 7
    assert trend.daily_trend_regression(spark, sf_dir("sf0.001")).count() > 0
    assert staged() == before


def test_trend_job_stores_ordered_csv_and_latest_rows(spark, workdir):
    clean, csv = os.path.join(workdir, "clean"), os.path.join(workdir, "csv")
    write_readings(load_clean(spark, sf_dir("sf0.01")), clean)
    predictions, _, latest = trend.daily_trend_job(spark, clean, csv)
    [name] = [f for f in os.listdir(csv) if f.endswith(".csv")]
    with open(os.path.join(csv, name), encoding="utf-8") as lines:
        header, *rows = lines.read().splitlines()
    days = [int(row.split(",")[0]) for row in rows]
    assert header == "day_idx,kwh_real,kwh_pred"
    assert days == sorted(days) and len(days) == predictions.count()
    assert [r.day_idx for r in latest.collect()] == days[-60:]
