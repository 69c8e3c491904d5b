"""Per-meter, registry, quality, ingest and trend jobs agree with their reference SQL."""

import pytest

from meterframe.plans import fleet, ingest, quality, trend, usage
from tests.conftest import assert_matches_sql, sf_dir

CASES = [
    (fleet.meter_daily_energy, fleet.METER_DAILY_ENERGY_SQL),
    (fleet.meter_daily_metrics, fleet.METER_DAILY_METRICS_SQL),
    (fleet.meter_monthly_energy, fleet.METER_MONTHLY_ENERGY_SQL),
    (fleet.meter_calendar_matrix, fleet.METER_CALENDAR_MATRIX_SQL),
    (fleet.meter_weekly_energy, fleet.METER_WEEKLY_ENERGY_SQL),
    (fleet.meter_hourly_profile, fleet.METER_HOURLY_PROFILE_SQL),
    (fleet.meter_normalized_hourly_profile, fleet.METER_NORMALIZED_HOURLY_PROFILE_SQL),
    (fleet.meter_weekday_profile, fleet.METER_WEEKDAY_PROFILE_SQL),
    (fleet.meter_variability, fleet.METER_VARIABILITY_SQL),
    (fleet.meter_zone_shares, fleet.METER_ZONE_SHARES_SQL),
    (fleet.meter_peak_day, fleet.METER_PEAK_DAY_SQL),
    (fleet.top_meters_by_energy, fleet.TOP_METERS_BY_ENERGY_SQL),
    (fleet.meter_load_factor, fleet.METER_LOAD_FACTOR_SQL),
    (fleet.city_daily_energy, fleet.CITY_DAILY_ENERGY_SQL),
    (fleet.household_daily_energy, fleet.HOUSEHOLD_DAILY_ENERGY_SQL),
    (fleet.tariff_zone_shares, fleet.TARIFF_ZONE_SHARES_SQL),
    (fleet.region_monthly_energy, fleet.REGION_MONTHLY_ENERGY_SQL),
    (quality.gateway_ingest_quality, quality.GATEWAY_INGEST_QUALITY_SQL),
    (quality.orphan_readings, quality.ORPHAN_READINGS_SQL),
    (quality.duplicate_readings, quality.DUPLICATE_READINGS_SQL),
    (quality.dedupe_readings, quality.DEDUPE_READINGS_SQL),
    (quality.daily_coverage, quality.DAILY_COVERAGE_SQL),
    (quality.late_readings, quality.LATE_READINGS_SQL),
    (quality.invalid_measure_counts, quality.INVALID_MEASURE_COUNTS_SQL),
    (usage.meter_tariff_cost, usage.METER_TARIFF_COST_SQL),
    (usage.complete_daily_energy, usage.COMPLETE_DAILY_ENERGY_SQL),
    (usage.appliance_runs, usage.APPLIANCE_RUNS_SQL),
    (usage.contracted_power_excess, usage.CONTRACTED_POWER_EXCESS_SQL),
    (ingest.count_readings, ingest.COUNT_READINGS_SQL),
    (ingest.count_undated, ingest.COUNT_UNDATED_SQL),
    (ingest.clean_and_count, ingest.CLEAN_AND_COUNT_SQL),
    (ingest.clean_readings, ingest.CLEAN_READINGS_SQL),
    (ingest.quarantine_undated_rows, ingest.QUARANTINE_UNDATED_ROWS_SQL),
    (ingest.write_clean_partitioned, ingest.WRITE_CLEAN_PARTITIONED_SQL),
    (ingest.compact_clean_files, ingest.CLEAN_READINGS_SQL),
    (ingest.backfill_clean_partitions, ingest.WRITE_CLEAN_PARTITIONED_SQL),
    (ingest.incremental_clean_by_batch, ingest.CLEAN_READINGS_SQL),
    (ingest.upsert_clean_readings, ingest.UPSERT_CLEAN_READINGS_SQL),
    (trend.daily_features, trend.DAILY_FEATURES_SQL),
    (trend.train_test_split, trend.TRAIN_TEST_SPLIT_SQL),
    (trend.meter_trend_regression, trend.METER_TREND_REGRESSION_SQL),
    (trend.meter_trend_scores, trend.METER_TREND_SCORES_SQL),
]

MODEL_CASES = [
    (trend.daily_trend_regression, trend.DAILY_TREND_REGRESSION_SQL),
    (trend.export_predictions_csv, trend.EXPORT_PREDICTIONS_CSV_SQL),
    (trend.latest_predictions, trend.LATEST_PREDICTIONS_SQL),
    (trend.forecast_daily_energy, trend.FORECAST_DAILY_ENERGY_SQL),
    (trend.trend_scores, trend.TREND_SCORES_SQL),
    (trend.trend_coefficients, trend.TREND_COEFFICIENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, scale, query, sql):
    tables = sf_dir(scale)
    assert_matches_sql(query(spark, tables), tables, sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", MODEL_CASES, ids=[q.__name__ for q, _ in MODEL_CASES])
def test_model_matches_closed_form(spark, scale, query, sql):
    """The MLlib fit agrees with the closed-form least-squares solution written in SQL."""
    tables = sf_dir(scale)
    assert_matches_sql(query(spark, tables), tables, sql, rel=1e-7)
