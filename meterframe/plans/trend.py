"""Trend-and-season regression jobs over daily active energy, fleet-wide and per meter."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meterframe.operators import rollups, trend
from meterframe.plans.common import load_clean, staged_clean_table, stored, with_clean
from meterframe.sources.clean_table import scan_readings
from meterframe.sources.paths import scratch_path

log = logging.getLogger(__name__)

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("day_idx", T.IntegerType()),
        T.StructField("kwh_real", T.DoubleType()),
        T.StructField("kwh_pred", T.DoubleType()),
    ]
)


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.daily_energy(load_clean(spark, tables_dir))


def daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's training table: daily kWh with index, harmonics and weekday flags."""
    return trend.daily_features(_daily(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled day with its training or test assignment."""
    return trend.split_days(trend.daily_features(_daily(spark, tables_dir))).select("date", "t_idx", "is_train")


def trend_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept (Sunday level), trend, season and weekday coefficients of the fleet model."""
    run = trend.run_trend(_daily(spark, tables_dir))
    return trend.coefficient_table(spark, run.model)


def trend_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and test day counts, hold-out RMSE and R-squared of the fleet model."""
    return trend.run_trend(_daily(spark, tables_dir)).scores()


def write_predictions_csv(predictions: DataFrame, path: str) -> None:
    """Writes ``day_idx,kwh_real,kwh_pred`` with a header, ordered by day, replacing earlier output.

    The table holds one row per test day, so it is written as a single ordered file.
    """
    (
        predictions.select("day_idx", "kwh_real", "kwh_pred")
        .orderBy("day_idx")
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", "true")
        .csv(path)
    )


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads an exported predictions file back with its declared schema."""
    return spark.read.schema(PREDICTION_SCHEMA).option("header", "true").csv(path)


def daily_trend_job(spark: SparkSession, clean_path: str, csv_path: str) -> tuple[DataFrame, dict, DataFrame]:
    """Fits the fleet model on the clean table at ``clean_path``.

    Logs RMSE and R-squared, writes the test rows as CSV to ``csv_path`` and the last 60 of them, for the
    chart, to ``<csv_path>_latest``. Returns ``(predictions, scores, last60)``, both tables as stored.
    """
    latest_path = f"{csv_path.rstrip('/')}_latest"
    run = trend.run_trend(rollups.daily_energy(scan_readings(spark, clean_path)))
    scores = run.scores().first().asDict()
    log.info("trend model: RMSE %s kWh, R2 %s over %s test days", scores["rmse"], scores["r2"], scores["n_test"])
    write_predictions_csv(run.predictions, csv_path)
    write_predictions_csv(trend.latest_predictions(run.predictions), latest_path)
    run.features.unpersist()
    return read_predictions_csv(spark, csv_path), scores, read_predictions_csv(spark, latest_path)


def daily_trend_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the clean table, fits the fleet model on it and returns the test-day predictions."""
    with staged_clean_table(spark, tables_dir) as clean_path:
        return daily_trend_job(spark, clean_path, scratch_path(spark, "trend_csv"))[0]


def latest_predictions(spark: SparkSession, tables_dir: str, n: int = 60) -> DataFrame:
    """The last ``n`` test rows of the fleet model, for the actual-versus-predicted chart."""
    return trend.latest_predictions(trend.run_trend(_daily(spark, tables_dir)).predictions, n)


def forecast_daily_energy(spark: SparkSession, tables_dir: str, horizon: int = 60) -> DataFrame:
    """Daily energy predicted for the days after the last reading by the fleet model."""
    return trend.forecast(_daily(spark, tables_dir), horizon)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the fleet model's forecast of each past month from the days before it."""
    return trend.backtest(stored(daily_features(spark, tables_dir), "daily_features"))


def export_predictions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the fleet model's test rows as CSV and returns them read back."""
    path = scratch_path(spark, "predictions_csv")
    write_predictions_csv(trend.run_trend(_daily(spark, tables_dir)).predictions, path)
    return read_predictions_csv(spark, path)


def _meter_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = rollups.daily_energy(load_clean(spark, tables_dir), ("meter_id",))
    feats = trend.split_days(trend.daily_features(daily, ("meter_id",)))
    return trend.fit_trend_by_key(feats, ("meter_id",))


def meter_trend_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter, test-day predictions of its own trend model (meters that cannot be fitted skip)."""
    return trend.predictions_by_key(_meter_fits(spark, tables_dir), ("meter_id",))


def meter_trend_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fitted meter, training and test day counts, hold-out RMSE and R-squared."""
    return trend.scores_by_key(_meter_fits(spark, tables_dir), ("meter_id",))


def trend_regression_seeded_random_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The fleet model with MLlib's seeded random 80/20 split of days instead of the hash rule."""
    return trend.seeded_split_predictions(_daily(spark, tables_dir), seed)


def _features_sql(keys: str) -> str:
    part = f"PARTITION BY {keys.rstrip(', ')}" if keys else ""
    return f""", daily AS (SELECT {keys} date, sum(global_active_power) / 60 AS kwh FROM clean GROUP BY ALL),
indexed AS (SELECT *, row_number() OVER ({part} ORDER BY date) - 1 AS t_idx FROM daily),
feats AS (
  SELECT {keys} date, kwh, t_idx, CAST(dayofyear(date) AS DOUBLE) AS doy, CAST(dayofweek(date) AS INT) AS dow,
         sin(2 * pi() * dayofyear(date) / 365) AS sin_doy, cos(2 * pi() * dayofyear(date) / 365) AS cos_doy,
         ((date - DATE '1970-01-01' + 42) * 2654435761) % 4294967296 < 3435973837 AS is_train
  FROM indexed WHERE kwh IS NOT NULL AND NOT isnan(kwh)
)"""


def _model_sql(keys: str) -> str:
    k = keys.rstrip(", ")
    join_keys = f"USING ({k}, dow)" if k else "USING (dow)"
    group = f"GROUP BY {k}" if k else ""
    return (
        _features_sql(keys)
        + f""",
means AS (
  SELECT {keys} dow, avg(t_idx) AS mt, avg(sin_doy) AS ms, avg(cos_doy) AS mc, avg(kwh) AS my
  FROM feats WHERE is_train GROUP BY ALL
), centred AS (
  SELECT f.*, my, mt, ms, mc, t_idx - mt AS x1, sin_doy - ms AS x2, cos_doy - mc AS x3, kwh - my AS z
  FROM feats f JOIN means {join_keys}
), sums AS (
  SELECT {keys} sum(x1*x1) AS a, sum(x1*x2) AS b, sum(x1*x3) AS c, sum(x2*x2) AS d, sum(x2*x3) AS e,
         sum(x3*x3) AS f, sum(x1*z) AS p, sum(x2*z) AS q, sum(x3*z) AS r,
         count(*) AS n_train, count(DISTINCT dow) AS n_dows
  FROM centred WHERE is_train {group}
), cof AS (
  SELECT *, d*f - e*e AS i11, c*e - b*f AS i12, b*e - c*d AS i13, a*f - c*c AS i22, b*c - a*e AS i23,
         a*d - b*b AS i33 FROM sums
), beta AS (
  SELECT {keys} n_train, (i11*p + i12*q + i13*r) / (a*i11 + b*i12 + c*i13) AS b1,
         (i12*p + i22*q + i23*r) / (a*i11 + b*i12 + c*i13) AS b2,
         (i13*p + i23*q + i33*r) / (a*i11 + b*i12 + c*i13) AS b3
  FROM cof WHERE n_train >= 10 AND n_dows = 7
), preds AS (
  SELECT {"c." + k + "," if k else ""} CAST(t_idx AS INT) AS day_idx, kwh AS kwh_real,
         my + b1*x1 + b2*x2 + b3*x3 AS kwh_pred
  FROM centred c {"JOIN beta USING (" + k + ")" if k else ", beta"} WHERE NOT is_train
)"""
    )


DAILY_FEATURES_SQL = with_clean(
    _features_sql("")
    + "\nSELECT date, kwh, t_idx, doy, dow, sin_doy, cos_doy, "
    + ", ".join(f"CAST(dow = {i} AS DOUBLE) AS dow_{i}" for i in range(7))
    + " FROM feats"
)
TRAIN_TEST_SPLIT_SQL = with_clean(_features_sql("") + "\nSELECT date, t_idx, is_train FROM feats")
DAILY_TREND_REGRESSION_SQL = with_clean(_model_sql("") + "\nSELECT day_idx, kwh_real, kwh_pred FROM preds")
EXPORT_PREDICTIONS_CSV_SQL = DAILY_TREND_REGRESSION_SQL
LATEST_PREDICTIONS_SQL = with_clean(
    _model_sql("") + "\nSELECT * FROM (SELECT day_idx, kwh_real, kwh_pred FROM preds ORDER BY day_idx DESC LIMIT 60)"
)
TREND_SCORES_SQL = with_clean(
    _model_sql("")
    + """
SELECT (SELECT n_train FROM beta) AS n_train, count(*) AS n_test, sqrt(avg((kwh_real - kwh_pred) ^ 2)) AS rmse,
       1 - sum((kwh_real - kwh_pred) ^ 2) / NULLIF(sum((kwh_real - (SELECT avg(kwh_real) FROM preds)) ^ 2), 0) AS r2
FROM preds
"""
)
TREND_COEFFICIENTS_SQL = with_clean(
    _model_sql("")
    + """, levels AS (SELECT dow, my - b1*mt - b2*ms - b3*mc AS lvl FROM means, beta)
SELECT 'intercept' AS term, lvl AS coefficient FROM levels WHERE dow = 0
UNION ALL SELECT 't_idx', b1 FROM beta UNION ALL SELECT 'sin_doy', b2 FROM beta UNION ALL SELECT 'cos_doy', b3 FROM beta
UNION ALL SELECT 'dow_' || l.dow, l.lvl - s.lvl FROM levels l, levels s WHERE s.dow = 0 AND l.dow > 0
"""
)
# The same model fitted on all labelled days.
FORECAST_DAILY_ENERGY_SQL = with_clean(
    _model_sql("").replace("< 3435973837 AS is_train", ">= 0 AS is_train")
    + """, ahead AS (
  SELECT max(date) + i::INT AS date, max(t_idx) + i AS t_idx FROM indexed, range(1, 61) r(i) GROUP BY i
)
SELECT CAST(date AS DATE) AS date, CAST(t_idx AS BIGINT) AS t_idx,
       my + b1 * (t_idx - mt) + b2 * (sin(2 * pi() * dayofyear(date) / 365) - ms)
          + b3 * (cos(2 * pi() * dayofyear(date) / 365) - mc) AS kwh_pred
FROM ahead JOIN means ON dow = dayofweek(date), beta
"""
)
METER_TREND_REGRESSION_SQL = with_clean(
    _model_sql("meter_id, ") + "\nSELECT meter_id, day_idx, kwh_real, kwh_pred FROM preds"
)
METER_TREND_SCORES_SQL = with_clean(
    _model_sql("meter_id, ")
    + """, tm AS (SELECT meter_id, avg(kwh_real) AS ym FROM preds GROUP BY 1),
err AS (
  SELECT meter_id, count(*) AS n_test, sqrt(avg((kwh_real - kwh_pred) ^ 2)) AS rmse,
         1 - sum((kwh_real - kwh_pred) ^ 2) / NULLIF(sum((kwh_real - ym) ^ 2), 0) AS r2
  FROM preds JOIN tm USING (meter_id) GROUP BY 1
), tests AS (SELECT meter_id, count(*) FILTER (WHERE NOT is_train) AS n_test FROM feats GROUP BY 1)
SELECT b.meter_id, b.n_train, t.n_test, e.rmse, e.r2
FROM beta b JOIN tests t USING (meter_id) LEFT JOIN err e USING (meter_id)
"""
)
