"""Per-meter reports and reports joined to the meter registry and collector list.

Per-meter reports reuse the fleet operators with ``keys=("meter_id",)``: meters are grouped as
read from the readings, so unregistered meters are included and no join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterframe.operators import enrich, rollups, summary
from meterframe.plans.common import load_clean, load_gateways, load_meters, with_clean
from meterframe.schema import MEASURES

METER = ("meter_id",)


def meter_daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kWh per meter and calendar date."""
    return rollups.daily_energy(load_clean(spark, tables_dir), METER)


def meter_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven daily rollups per meter and day of the reading timestamp."""
    return rollups.daily_metrics(load_clean(spark, tables_dir), METER)


def meter_monthly_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kWh per meter and calendar month."""
    return rollups.monthly_energy(load_clean(spark, tables_dir), METER)


def meter_weekly_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kWh per meter and ISO week (Monday start) with the number of days reporting."""
    return rollups.weekly_energy(load_clean(spark, tables_dir), METER)


def meter_calendar_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter, a year-by-month matrix of kWh with twelve month columns."""
    return rollups.calendar_matrix(load_clean(spark, tables_dir), METER)


def meter_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter, the seven rollups per hour of day over all its days."""
    return rollups.hourly_profile(load_clean(spark, tables_dir), METER)


def meter_normalized_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter, each hourly metric min-max scaled across that meter's hours."""
    return summary.normalize_profile(rollups.hourly_profile(load_clean(spark, tables_dir), METER), METER)


def meter_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter, energy totals and mean voltage and current per weekday, Monday first."""
    return rollups.weekday_profile(load_clean(spark, tables_dir), METER)


def meter_variability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter, mean, sample variance and CV of each measure."""
    return summary.metric_variability(load_clean(spark, tables_dir), keys=METER)


def meter_zone_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter, energy per zone and its percent of the meter's total."""
    return summary.zone_shares(load_clean(spark, tables_dir), METER)


def meter_peak_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and daily metric, the highest day (earliest on ties)."""
    return summary.peak_day(rollups.daily_metrics(load_clean(spark, tables_dir), METER), METER)


def meter_load_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and day: mean and peak minute power and the load factor (mean over peak)."""
    return rollups.load_factor(load_clean(spark, tables_dir))


def top_meters(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` meters with the highest whole-period kWh, ties by meter id; ``rank`` 1..k.

    A top-k (each partition keeps its best ``k``), not a global sort of all meters.
    """
    per_meter = clean.groupBy("meter_id").agg(rollups.energy_kwh("kwh")).where(F.col("kwh").isNotNull())
    best = per_meter.orderBy(F.desc("kwh"), F.asc("meter_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("kwh"), F.asc("meter_id")))
    return best.select(rank.alias("rank"), "meter_id", "kwh")


def top_meters_by_energy(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` meters with the highest whole-period active energy."""
    return top_meters(load_clean(spark, tables_dir), k)


def city_daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kWh and contributing meters per town and date."""
    return enrich.city_daily_energy(load_clean(spark, tables_dir), load_meters(spark, tables_dir))


def household_daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kWh per household and date over all of the household's meters."""
    return enrich.household_daily_energy(load_clean(spark, tables_dir), load_meters(spark, tables_dir))


def tariff_zone_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone energy and shares per tariff group."""
    return enrich.tariff_zone_shares(load_clean(spark, tables_dir), load_meters(spark, tables_dir))


def region_monthly_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kWh per region of the meter's home collector and month."""
    return enrich.region_monthly_energy(
        load_clean(spark, tables_dir), load_meters(spark, tables_dir), load_gateways(spark, tables_dir)
    )


_METRICS_SELECT = """sum(global_active_power) / 60 AS active_kwh, sum(global_reactive_power) / 60 AS reactive_kvarh,
       sum(sub_metering_1) AS sub1_wh, sum(sub_metering_2) AS sub2_wh, sum(sub_metering_3) AS sub3_wh,
       avg(voltage) AS avg_voltage, avg(global_intensity) AS avg_current"""
_METRIC_LIST = "active_kwh, reactive_kvarh, sub1_wh, sub2_wh, sub3_wh, avg_voltage, avg_current"
_ZONE_ROWS = """
  SELECT {k} 'kitchen' AS zone, s1 AS kwh, total_kwh FROM t UNION ALL
  SELECT {k} 'laundry', s2, total_kwh FROM t UNION ALL
  SELECT {k} 'heater_ac', s3, total_kwh FROM t UNION ALL
  SELECT {k} 'other', total_kwh - s1 - s2 - s3, total_kwh FROM t"""

METER_DAILY_ENERGY_SQL = with_clean(
    "SELECT meter_id, date, sum(global_active_power) / 60 AS kwh FROM clean GROUP BY 1, 2"
)
METER_DAILY_METRICS_SQL = with_clean(
    f"SELECT meter_id, CAST(datetime AS DATE) AS date, {_METRICS_SELECT} FROM clean "
    "WHERE datetime IS NOT NULL GROUP BY 1, 2"
)
METER_MONTHLY_ENERGY_SQL = with_clean(
    "SELECT meter_id, CAST(year(date) AS INT) AS yr, CAST(month(date) AS INT) AS mo, "
    "sum(global_active_power) / 60 AS kwh_month FROM clean GROUP BY 1, 2, 3"
)
METER_CALENDAR_MATRIX_SQL = with_clean(
    "SELECT meter_id, CAST(year(date) AS INT) AS yr, "
    + ", ".join(f"sum(CASE WHEN month(date) = {i} THEN global_active_power END) / 60 AS m{i:02d}" for i in range(1, 13))
    + " FROM clean GROUP BY 1, 2"
)
_METER_HOURLY_BODY = (
    f"SELECT meter_id, CAST(hour(datetime) AS INT) AS hour, {_METRICS_SELECT} FROM clean "
    "WHERE datetime IS NOT NULL GROUP BY 1, 2"
)
METER_HOURLY_PROFILE_SQL = with_clean(_METER_HOURLY_BODY)
METER_NORMALIZED_HOURLY_PROFILE_SQL = with_clean(
    f""", hourly AS ({_METER_HOURLY_BODY}),
long AS (SELECT * FROM hourly UNPIVOT INCLUDE NULLS (value FOR metric IN ({_METRIC_LIST})))
SELECT meter_id, metric, hour, value,
       (value - min(value) OVER w) / NULLIF(max(value) OVER w - min(value) OVER w, 0) AS scaled
FROM long WINDOW w AS (PARTITION BY meter_id, metric)
"""
)
METER_WEEKDAY_PROFILE_SQL = with_clean(
    f"SELECT meter_id, CAST(isodow(date) - 1 AS INT) AS weekday, {_METRICS_SELECT} FROM clean GROUP BY 1, 2"
)
METER_VARIABILITY_SQL = with_clean(
    "SELECT meter_id, metric, mean, variance, sqrt(variance) / NULLIF(mean, 0) AS cv FROM ("
    + " UNION ALL ".join(
        f"SELECT meter_id, '{m}' AS metric, avg({m}) AS mean, var_samp({m}) AS variance FROM clean GROUP BY 1"
        for m in MEASURES
    )
    + ")"
)
METER_ZONE_SHARES_SQL = with_clean(
    """, t AS (
  SELECT meter_id, sum(global_active_power) / 60 AS total_kwh, sum(sub_metering_1) / 1000 AS s1,
         sum(sub_metering_2) / 1000 AS s2, sum(sub_metering_3) / 1000 AS s3 FROM clean GROUP BY 1
), z AS ("""
    + _ZONE_ROWS.format(k="meter_id,")
    + """)
SELECT meter_id, zone, kwh, 100 * kwh / NULLIF(total_kwh, 0) AS pct FROM z
"""
)
METER_PEAK_DAY_SQL = with_clean(
    f""", daily AS (SELECT meter_id, CAST(datetime AS DATE) AS date, {_METRICS_SELECT} FROM clean
  WHERE datetime IS NOT NULL GROUP BY 1, 2),
long AS (SELECT * FROM daily UNPIVOT (value FOR metric IN ({_METRIC_LIST})) WHERE value IS NOT NULL)
SELECT meter_id, metric, date AS peak_date, value AS peak_value FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, metric ORDER BY value DESC, date) AS rn FROM long)
WHERE rn = 1
"""
)
TOP_METERS_BY_ENERGY_SQL = with_clean(
    """
SELECT CAST(row_number() OVER (ORDER BY kwh DESC, meter_id) AS INT) AS rank, meter_id, kwh FROM (
  SELECT meter_id, sum(global_active_power) / 60 AS kwh FROM clean GROUP BY 1) WHERE kwh IS NOT NULL
ORDER BY kwh DESC, meter_id LIMIT 10
"""
)
CITY_DAILY_ENERGY_SQL = with_clean(
    """
SELECT lower(trim(m.city)) AS city, c.date, sum(c.global_active_power) / 60 AS kwh,
       count(DISTINCT c.meter_id) AS n_meters
FROM clean c LEFT JOIN meters m USING (meter_id) GROUP BY 1, 2
"""
)
HOUSEHOLD_DAILY_ENERGY_SQL = with_clean(
    """
SELECT m.household_code, c.date, sum(c.global_active_power) / 60 AS kwh
FROM clean c JOIN meters m USING (meter_id) GROUP BY 1, 2
"""
)
TARIFF_ZONE_SHARES_SQL = with_clean(
    """, t AS (
  SELECT m.tariff, sum(global_active_power) / 60 AS total_kwh, sum(sub_metering_1) / 1000 AS s1,
         sum(sub_metering_2) / 1000 AS s2, sum(sub_metering_3) / 1000 AS s3
  FROM clean c LEFT JOIN meters m USING (meter_id) GROUP BY 1
), z AS ("""
    + _ZONE_ROWS.format(k="tariff,")
    + """)
SELECT tariff, zone, kwh, 100 * kwh / NULLIF(total_kwh, 0) AS pct FROM z
"""
)
REGION_MONTHLY_ENERGY_SQL = with_clean(
    """
SELECT g.region, CAST(year(c.date) AS INT) AS yr, CAST(month(c.date) AS INT) AS mo,
       sum(c.global_active_power) / 60 AS kwh_month
FROM clean c LEFT JOIN meters m USING (meter_id) LEFT JOIN gateways g ON g.gateway_id = m.home_gateway_id
GROUP BY 1, 2, 3
"""
)
METER_LOAD_FACTOR_SQL = with_clean(
    """
SELECT meter_id, CAST(datetime AS DATE) AS date, avg(global_active_power) AS mean_kw,
       max(global_active_power) AS peak_kw, avg(global_active_power) / NULLIF(max(global_active_power), 0) AS load_factor
FROM clean WHERE datetime IS NOT NULL GROUP BY 1, 2
"""
)
METER_WEEKLY_ENERGY_SQL = with_clean(
    """
SELECT meter_id, CAST(date_trunc('week', date) AS DATE) AS week_start, sum(global_active_power) / 60 AS kwh,
       count(DISTINCT date) AS n_days
FROM clean GROUP BY 1, 2
"""
)
