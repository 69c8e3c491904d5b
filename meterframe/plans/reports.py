"""Fleet-wide reports: daily, monthly, hourly and weekday rollups, peaks, variability and zones.

The ``*_report`` jobs follow the stored-table flow: they read the clean table from a given path,
compute the report and replace the report table at an output path, returning what was written.
The other functions compute straight from the raw table in one scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterframe.operators import rollups, summary
from meterframe.plans.common import load_clean, staged_clean_table, with_clean
from meterframe.schema import MEASURES
from meterframe.sources.clean_table import scan_readings, write_readings
from meterframe.sources.paths import scratch_path


def daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active energy in kWh per calendar date over all meters."""
    return rollups.daily_energy(load_clean(spark, tables_dir))


def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven daily rollups per day of the reading timestamp."""
    return rollups.daily_metrics(load_clean(spark, tables_dir))


def monthly_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active energy in kWh per calendar month."""
    return rollups.monthly_energy(load_clean(spark, tables_dir))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven rollups per hour of day, totals over all days and meters."""
    return rollups.hourly_profile(load_clean(spark, tables_dir))


def peak_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each daily metric, its highest day (earliest on ties) and value."""
    return summary.peak_day(rollups.daily_metrics(load_clean(spark, tables_dir)))


def zone_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-period kWh of the main meter, each sub-meter and the unmetered remainder."""
    return summary.zone_totals(load_clean(spark, tables_dir))


def run_report(
    spark: SparkSession, clean_path: str, out_path: str, build: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Reads the clean table, builds a report, replaces the report table and returns it read back."""
    write_readings(build(scan_readings(spark, clean_path)), out_path)
    return spark.read.parquet(out_path)


def daily_overview_job(spark: SparkSession, clean_path: str, out_path: str) -> DataFrame:
    """Daily series of the seven metrics with each metric's mean and peak day marked."""
    return run_report(spark, clean_path, out_path, lambda c: summary.daily_overview(rollups.daily_metrics(c)))


def hourly_profile_job(spark: SparkSession, clean_path: str, out_path: str) -> DataFrame:
    """Hour-of-day profile, raw and min-max scaled per metric, as long rows."""
    return run_report(spark, clean_path, out_path, lambda c: summary.normalize_profile(rollups.hourly_profile(c)))


def calendar_heat_map_job(spark: SparkSession, clean_path: str, out_path: str) -> DataFrame:
    """Year-by-month matrix of active energy (twelve month columns)."""
    return run_report(spark, clean_path, out_path, rollups.calendar_matrix)


def variability_job(spark: SparkSession, clean_path: str, out_path: str) -> DataFrame:
    """Mean, sample variance and coefficient of variation of each measure."""
    return run_report(spark, clean_path, out_path, summary.metric_variability)


def zone_share_job(spark: SparkSession, clean_path: str, out_path: str) -> DataFrame:
    """Energy per zone and its percent of total active energy."""
    return run_report(spark, clean_path, out_path, summary.zone_shares)


def weekday_job(spark: SparkSession, clean_path: str, out_path: str) -> DataFrame:
    """Energy totals and mean voltage and current per weekday, Monday first."""
    return run_report(spark, clean_path, out_path, rollups.weekday_profile)


def _staged(job: Callable[[SparkSession, str, str], DataFrame], name: str):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        with staged_clean_table(spark, tables_dir) as clean_path:
            return job(spark, clean_path, scratch_path(spark, name))

    run.__name__ = name
    summary_line = (job.__doc__ or "").strip().split("\n")[0]
    run.__doc__ = f"{summary_line} Stores the clean table first, then runs the report job on it."
    return run


daily_overview_report = _staged(daily_overview_job, "daily_overview_report")
hourly_profile_report = _staged(hourly_profile_job, "hourly_profile_report")
calendar_heat_map = _staged(calendar_heat_map_job, "calendar_heat_map")
variability_report = _staged(variability_job, "variability_report")
zone_share_report = _staged(zone_share_job, "zone_share_report")
weekday_report = _staged(weekday_job, "weekday_report")


_DAILY_METRICS_BODY = """
SELECT CAST(datetime AS DATE) AS date,
       sum(global_active_power) / 60 AS active_kwh, sum(global_reactive_power) / 60 AS reactive_kvarh,
       sum(sub_metering_1) AS sub1_wh, sum(sub_metering_2) AS sub2_wh, sum(sub_metering_3) AS sub3_wh,
       avg(voltage) AS avg_voltage, avg(global_intensity) AS avg_current
FROM clean WHERE datetime IS NOT NULL GROUP BY 1
"""
_METRIC_UNITS = """(VALUES ('active_kwh', 'kWh'), ('reactive_kvarh', 'kVARh'), ('sub1_wh', 'Wh'),
  ('sub2_wh', 'Wh'), ('sub3_wh', 'Wh'), ('avg_voltage', 'V'), ('avg_current', 'A')) AS u(metric, unit)"""
_UNPIVOT_DAILY = """(UNPIVOT daily ON active_kwh, reactive_kvarh, sub1_wh, sub2_wh, sub3_wh, avg_voltage, avg_current
  INTO NAME metric VALUE value)"""

DAILY_ENERGY_SQL = with_clean("SELECT date, sum(global_active_power) / 60 AS kwh FROM clean GROUP BY date")
DAILY_METRICS_SQL = with_clean(_DAILY_METRICS_BODY)
MONTHLY_ENERGY_SQL = with_clean(
    "SELECT CAST(year(date) AS INT) AS yr, CAST(month(date) AS INT) AS mo, "
    "sum(global_active_power) / 60 AS kwh_month FROM clean GROUP BY 1, 2"
)
_HOURLY_BODY = """
SELECT CAST(hour(datetime) AS INT) AS hour,
       sum(global_active_power) / 60 AS active_kwh, sum(global_reactive_power) / 60 AS reactive_kvarh,
       sum(sub_metering_1) AS sub1_wh, sum(sub_metering_2) AS sub2_wh, sum(sub_metering_3) AS sub3_wh,
       avg(voltage) AS avg_voltage, avg(global_intensity) AS avg_current
FROM clean WHERE datetime IS NOT NULL GROUP BY 1
"""
HOURLY_PROFILE_SQL = with_clean(_HOURLY_BODY)
WEEKDAY_REPORT_SQL = with_clean(
    """
SELECT CAST(isodow(date) - 1 AS INT) AS weekday,
       sum(global_active_power) / 60 AS active_kwh, sum(global_reactive_power) / 60 AS reactive_kvarh,
       sum(sub_metering_1) AS sub1_wh, sum(sub_metering_2) AS sub2_wh, sum(sub_metering_3) AS sub3_wh,
       avg(voltage) AS avg_voltage, avg(global_intensity) AS avg_current
FROM clean GROUP BY 1
"""
)
PEAK_DAY_SQL = with_clean(
    f""", daily AS ({_DAILY_METRICS_BODY}), long AS (SELECT * FROM {_UNPIVOT_DAILY} WHERE value IS NOT NULL)
SELECT metric, date AS peak_date, value AS peak_value FROM (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC, date) AS rn FROM long) WHERE rn = 1
"""
)
ZONE_TOTALS_SQL = with_clean(
    """
SELECT total_kwh, sub1_kwh, sub2_kwh, sub3_kwh, total_kwh - sub1_kwh - sub2_kwh - sub3_kwh AS other_kwh FROM (
  SELECT sum(global_active_power) / 60 AS total_kwh, sum(sub_metering_1) / 1000 AS sub1_kwh,
         sum(sub_metering_2) / 1000 AS sub2_kwh, sum(sub_metering_3) / 1000 AS sub3_kwh FROM clean)
"""
)
ZONE_SHARE_REPORT_SQL = with_clean(
    """
, t AS (
  SELECT sum(global_active_power) / 60 AS total_kwh, sum(sub_metering_1) / 1000 AS s1,
         sum(sub_metering_2) / 1000 AS s2, sum(sub_metering_3) / 1000 AS s3 FROM clean
), z AS (
  SELECT 'kitchen' AS zone, s1 AS kwh, total_kwh FROM t UNION ALL
  SELECT 'laundry', s2, total_kwh FROM t UNION ALL
  SELECT 'heater_ac', s3, total_kwh FROM t UNION ALL
  SELECT 'other', total_kwh - s1 - s2 - s3, total_kwh FROM t
)
SELECT zone, kwh, 100 * kwh / NULLIF(total_kwh, 0) AS pct FROM z
"""
)
CALENDAR_HEAT_MAP_SQL = with_clean(
    "SELECT CAST(year(date) AS INT) AS yr, "
    + ", ".join(
        f"sum(CASE WHEN month(date) = {i} THEN global_active_power END) / 60 AS m{i:02d}" for i in range(1, 13)
    )
    + " FROM clean GROUP BY 1"
)
VARIABILITY_REPORT_SQL = with_clean(
    "SELECT metric, mean, variance, sqrt(variance) / NULLIF(mean, 0) AS cv FROM ("
    + " UNION ALL ".join(
        f"SELECT '{m}' AS metric, avg({m}) AS mean, var_samp({m}) AS variance FROM clean"
        for m in MEASURES
    )
    + ")"
)
DAILY_OVERVIEW_REPORT_SQL = with_clean(
    f""", daily AS ({_DAILY_METRICS_BODY}),
long AS (SELECT * FROM daily UNPIVOT INCLUDE NULLS (value FOR metric IN (active_kwh, reactive_kvarh, sub1_wh,
  sub2_wh, sub3_wh, avg_voltage, avg_current))),
stats AS (SELECT metric, avg(value) AS mean FROM long GROUP BY metric),
peaks AS (SELECT metric, date AS peak_date FROM (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC, date) AS rn
  FROM long WHERE value IS NOT NULL) WHERE rn = 1)
SELECT l.metric, l.date, u.unit, l.value, s.mean,
       coalesce(l.date = p.peak_date AND l.value IS NOT NULL, false) AS is_peak
FROM long l JOIN {_METRIC_UNITS} USING (metric) JOIN stats s USING (metric) LEFT JOIN peaks p USING (metric)
"""
)
HOURLY_PROFILE_REPORT_SQL = with_clean(
    f""", hourly AS ({_HOURLY_BODY}),
long AS (SELECT * FROM hourly UNPIVOT INCLUDE NULLS (value FOR metric IN (active_kwh, reactive_kvarh, sub1_wh,
  sub2_wh, sub3_wh, avg_voltage, avg_current)))
SELECT metric, hour, value,
       (value - min(value) OVER w) / NULLIF(max(value) OVER w - min(value) OVER w, 0) AS scaled
FROM long WINDOW w AS (PARTITION BY metric)
"""
)
