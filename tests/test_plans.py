"""Physical plans: pruning, one scan per report, no Python in the hot path, stable results."""

import os

import pytest

from meterframe.functions.parsing import parse_measure
from meterframe.operators import cleaning, quality, rollups, summary, usage
from meterframe.plans import fleet, reports
from meterframe.sources.clean_table import latest_by_meter
from tests.conftest import assert_frames_match, sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def direct_clean(spark, scale="sf0.001"):
    raw = spark.read.parquet(os.path.join(sf_dir(scale), "raw_readings.parquet"))
    return cleaning.clean_readings(raw)


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(rollups.daily_energy(direct_clean(spark)))
    assert "struct<date_text:string,global_active_power:string>" in plan


@pytest.mark.parametrize(
    "build",
    [
        lambda c: rollups.hourly_profile(c),
        lambda c: summary.zone_totals(c),
        lambda c: summary.metric_variability(c),
        lambda c: rollups.calendar_matrix(c),
        lambda c: summary.peak_day(rollups.daily_metrics(c)),
    ],
)
def test_one_scan_and_partial_aggregation(spark, build):
    plan = plan_of(build(direct_clean(spark)))
    assert plan.count("FileScan parquet") == 1
    assert "partial_" in plan


def test_no_python_in_registered_batch_reports(spark):
    tables = sf_dir("sf0.001")
    for q in (
        reports.daily_energy,
        reports.daily_metrics,
        reports.hourly_profile,
        reports.peak_day,
        fleet.meter_normalized_hourly_profile,
        fleet.city_daily_energy,
        fleet.region_monthly_energy,
    ):
        plan = plan_of(q(spark, tables))
        assert not any(node in plan for node in PYTHON_NODES), q.__name__
    plan = plan_of(quality.invalid_measure_counts(spark.read.parquet(os.path.join(tables, "raw_readings.parquet"))))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "settings",
    [
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
        {"spark.sql.shuffle.partitions": "17", "spark.sql.adaptive.enabled": "true"},
        {"spark.sql.ansi.enabled": "false"},
        {"spark.sql.session.timeZone": "America/New_York"},
    ],
)
def test_results_do_not_depend_on_settings(spark, settings):
    tables = sf_dir("odd")
    queries = (reports.daily_metrics, reports.peak_day, fleet.meter_peak_day, fleet.top_meters_by_energy)
    baseline = [q(spark, tables).toPandas() for q in queries]
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for q, want in zip(queries, baseline):
            assert_frames_match(q(spark, tables).toPandas(), want)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_registered_report_reads_two_columns_and_shuffles_once(spark):
    plan = plan_of(reports.daily_energy(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<date_text:string,global_active_power:string>" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_trend_features_read_the_input_once(spark):
    from meterframe.plans import trend

    assert plan_of(trend.daily_features(spark, sf_dir("sf0.001"))).count("FileScan parquet") == 1


def test_a_number_is_cast_once(spark):
    cells = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "raw_readings.parquet"))
    assert plan_of(cells.select(parse_measure("voltage"))).count("try_cast") == 1


def test_minutes_and_hours_follow_one_shuffle(spark):
    assert plan_of(usage.hourly_minutes(direct_clean(spark))).count("Exchange hashpartitioning") == 1


def test_runs_follow_one_shuffle_by_meter(spark):
    plan = plan_of(usage.appliance_runs(latest_by_meter(direct_clean(spark))))
    assert plan.count("Exchange hashpartitioning") == 1


def test_copies_are_sorted_only_after_the_shuffle(spark):
    once = quality.dedupe_readings(direct_clean(spark))
    assert plan_of(once).count("Sort [") == 1
    assert plan_of(usage.hourly_energy(once)).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("gather", [usage.hourly_minutes, quality.dedupe_readings, latest_by_meter])
def test_readings_stay_spread_over_all_partitions(spark, gather):
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert gather(direct_clean(spark)).rdd.getNumPartitions() == n > 1


def test_cleaning_compiles_to_a_method_that_the_jvm_optimises(spark):
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(direct_clean(spark)._jdf.queryExecution().executedPlan())
    # HotSpot only interprets methods of more than 8000 bytes.
    assert all(stages.apply(i)._3().maxMethodCodeSize() < 8000 for i in range(stages.size()))


def test_classifying_cells_compiles_to_a_method_that_the_jvm_optimises(spark):
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    raw = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "raw_readings.parquet"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # Adaptive execution shows no code before it runs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        stages = debug.codegenStringSeq(quality.invalid_measure_counts(raw)._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and max(sizes) < 8000
