"""Trend, annual season and weekday regression of daily active energy.

The model is ordinary least squares of daily kWh on an intercept, a day index ``t_idx``, the sine
and cosine of the day of year and weekday indicators. Seven indicators plus an intercept are
collinear, so the fit leaves out Sunday's indicator: predictions are unchanged and coefficients
become unique.

Two fitting paths share the same features and split:

* ``fit_trend`` fits one fleet-wide model with MLlib's normal-equation solver.
* ``fit_trend_by_key`` fits one model per group (for example per meter) entirely with DataFrame
  windows: removing the per-weekday training means (Frisch-Waugh-Lovell) leaves a 3 x 3 system
  per group, solved in closed form by cofactors. Millions of meters fit in parallel with no Python
  and no per-group driver work.

The day split is a hash rule on the date, independent of partitioning: a day trains when
``((days since 1970-01-01 + seed) * 2654435761) mod 2^32 < ceil(train * 2^32)``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterframe.functions.calendar import (
    annual_harmonics,
    day_of_week_sunday0,
    day_of_year,
    epoch_day,
    weekday_flags,
)
from meterframe.operators.cleaning import drop_unlabelled

FEATURES = ("t_idx", "sin_doy", "cos_doy", *[f"dow_{i}" for i in range(7)])
# Sunday (dow_0) is the weekday baseline absorbed by the intercept.
FIT_FEATURES = ("t_idx", "sin_doy", "cos_doy", *[f"dow_{i}" for i in range(1, 7)])
TERMS = ("intercept", *FIT_FEATURES)
# Multiplicative hash of the day split (Knuth's constant) and its modulus.
SPLIT_MULTIPLIER = 2654435761
SPLIT_MODULUS = 2**32
MIN_TRAIN_DAYS = 10


def day_index(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Adds ``t_idx``: zero-based position of ``date`` among the group's dates, ascending.

    One window per group over one row per date, so a series of any meter or of the whole fleet has at
    most a few thousand rows, and the input is read once.
    """
    order = Window.partitionBy(*keys).orderBy("date")
    return daily.withColumn("t_idx", (F.row_number().over(order) - 1).cast("long"))


def calendar_features(df: DataFrame) -> DataFrame:
    """Adds ``doy`` (double), ``dow`` (0 = Sunday), ``sin_doy``, ``cos_doy`` and ``dow_0..dow_6``."""
    df = df.withColumns({"doy": day_of_year("date"), "dow": day_of_week_sunday0("date")})
    sin_doy, cos_doy = annual_harmonics("doy")
    return df.withColumns({"sin_doy": sin_doy, "cos_doy": cos_doy}).withColumns(weekday_flags("dow"))


def daily_features(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The training table: daily kWh with ``t_idx``, harmonics and weekday flags.

    ``t_idx`` is assigned before days with NULL kWh are dropped, so such days use up an index.
    """
    labelled = drop_unlabelled(day_index(daily, keys))
    cols = [*keys, "date", "kwh", "t_idx", "doy", "dow", "sin_doy", "cos_doy", *[f"dow_{i}" for i in range(7)]]
    return calendar_features(labelled).select(*cols)


def train_flag(date: str = "date", seed: int = 42, train: float = 0.8):
    """True for training days under the hash rule; exact 64-bit integer arithmetic."""
    threshold = math.ceil(train * SPLIT_MODULUS)
    h = F.pmod((epoch_day(date) + F.lit(seed)) * F.lit(SPLIT_MULTIPLIER), F.lit(SPLIT_MODULUS))
    return h < F.lit(threshold)


def split_days(features: DataFrame, seed: int = 42, train: float = 0.8) -> DataFrame:
    """Adds ``is_train``; every labelled day is in exactly one of the two sets."""
    return features.withColumn("is_train", train_flag("date", seed, train))


def assemble_features(features: DataFrame, cols: Sequence[str] = FIT_FEATURES) -> DataFrame:
    """Adds the MLlib ``features`` vector of the model columns."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(cols), outputCol="features").transform(features)


def check_trainable(train: DataFrame) -> None:
    """Raises unless training has at least ten days and every weekday (seven small counts)."""
    counts = {r["dow"]: r["n"] for r in train.groupBy("dow").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    if n < MIN_TRAIN_DAYS:
        raise ValueError(f"trend model needs at least {MIN_TRAIN_DAYS} training days, got {n}")
    missing = sorted(set(range(7)) - set(counts))
    if missing:
        raise ValueError(f"trend model needs every weekday in training; missing dow {missing}")


def fit_trend(train: DataFrame, max_iter: int = 50):
    """Unpenalised least squares with intercept (MLlib normal equations) on the training days."""
    from pyspark.ml.regression import LinearRegression

    check_trainable(train)
    lr = LinearRegression(
        featuresCol="features",
        labelCol="kwh",
        predictionCol="prediction",
        maxIter=max_iter,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
        solver="normal",
    )
    return lr.fit(assemble_features(train))


def predict_energy(model, features: DataFrame) -> DataFrame:
    """Adds ``prediction`` for the given days."""
    return model.transform(assemble_features(features))


def prediction_table(pred: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(day_idx, kwh_real, kwh_pred)`` with the day index narrowed to int."""
    return pred.select(
        *keys,
        F.col("t_idx").cast("int").alias("day_idx"),
        F.col("kwh").alias("kwh_real"),
        F.col("prediction").alias("kwh_pred"),
    )


def coefficient_table(spark, model) -> DataFrame:
    """``(term, coefficient)``: the intercept (Sunday's level) and one row per model column."""
    values = [float(model.intercept), *[float(v) for v in model.coefficients.toArray()]]
    return spark.createDataFrame(list(zip(TERMS, values)), "term string, coefficient double")


def error_aggregates():
    """``n_test``, ``rmse`` and ``r2`` of ``kwh_real`` against ``kwh_pred``; NULL without test days."""
    sq = (F.col("kwh_real") - F.col("kwh_pred")) ** 2
    return [
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(sq)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.avg(sq), F.var_pop("kwh_real"))).alias("r2"),
    ]


def score_rmse(predictions: DataFrame) -> DataFrame:
    """One row ``rmse``: root mean squared error of the test rows; NULL without rows."""
    return predictions.agg(error_aggregates()[1])


def score_r2(predictions: DataFrame) -> DataFrame:
    """One row ``r2``: 1 - SSE/SST about the test mean; can be negative, NULL for constant labels."""
    return predictions.agg(error_aggregates()[2])


def score_predictions(predictions: DataFrame, n_train: int) -> DataFrame:
    """One row ``(n_train, n_test, rmse, r2)``; r2 is NULL when the test labels are constant."""
    return predictions.agg(*error_aggregates()).select(
        F.lit(n_train).cast("long").alias("n_train"), "n_test", "rmse", "r2"
    )


def latest_predictions(table: DataFrame, n: int = 60) -> DataFrame:
    """The ``n`` test rows with the largest ``day_idx``, in ascending order (a top-k, not a sort)."""
    return table.orderBy(F.desc("day_idx")).limit(n).orderBy("day_idx")


@dataclass
class TrendRun:
    """Everything one fleet-wide fit produces."""

    features: DataFrame
    model: object
    predictions: DataFrame
    n_train: int

    def scores(self) -> DataFrame:
        return score_predictions(self.predictions, self.n_train)


def run_trend(daily: DataFrame, seed: int = 42, train: float = 0.8) -> TrendRun:
    """Features, split, fit and test predictions of the fleet-wide model.

    The feature table holds one row per date, so it is cached once and reused by the fit, the
    count and the predictions instead of recomputing the daily rollup for each action.
    """
    feats = split_days(daily_features(daily), seed, train).cache()
    train_rows = feats.where("is_train")
    model = fit_trend(train_rows)
    n_train = train_rows.count()
    preds = prediction_table(predict_energy(model, feats.where(~F.col("is_train"))))
    return TrendRun(feats, model, preds, n_train)


def forecast(daily: DataFrame, horizon: int = 60) -> DataFrame:
    """``(date, t_idx, kwh_pred)`` for the ``horizon`` dates after the last one of the daily series.

    All days with a value train the model. The series has one row per date, so it is cached for the
    fit and for the last date.
    """
    indexed = day_index(daily).cache()
    model = fit_trend(calendar_features(drop_unlabelled(indexed)))
    last = indexed.agg(F.max("date").alias("last"), F.max("t_idx").alias("t")).first()
    indexed.unpersist()
    ahead = daily.sparkSession.range(1, horizon + 1).select(
        F.date_add(F.lit(last["last"]), F.col("id").cast("int")).alias("date"), (F.col("id") + last["t"]).alias("t_idx")
    )
    return predict_energy(model, calendar_features(ahead)).select("date", "t_idx", F.col("prediction").alias("kwh_pred"))


def seeded_split_predictions(daily: DataFrame, seed: int = 42, train: float = 0.8) -> DataFrame:
    """Test-day predictions of the fleet model under MLlib's seeded ``randomSplit`` of days.

    ``randomSplit`` samples each partition with the seed, so the split depends on the partitioning
    of the feature table; ``split_days`` is the partition-free alternative.
    """
    feats = daily_features(daily)
    train_rows, test_rows = feats.randomSplit([train, 1.0 - train], seed=seed)
    model = fit_trend(train_rows)
    return prediction_table(predict_energy(model, test_rows))


def fit_trend_by_key(features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds each group's own fit of the same model, in closed form, to its days.

    ``features`` is a split feature table (``is_train``) with the group ``keys``. Groups with fewer than
    ten training days, or without one for every weekday, cannot be fitted and are left out. The others
    gain ``n_train``, ``n_test``, the slopes ``b_t``, ``b_sin`` and ``b_cos``, and ``kwh_pred`` for every
    day. All sums are windows over a group's days, so the features are read and shuffled once.
    """
    tr = F.col("is_train")
    by_dow, group = Window.partitionBy(*keys, "dow"), Window.partitionBy(*keys)
    means = {f"_m_{c}": F.avg(F.when(tr, F.col(c))).over(by_dow) for c in ("t_idx", "sin_doy", "cos_doy", "kwh")}
    cen = features.withColumns(means).withColumns(
        {
            "_x1": F.col("t_idx") - F.col("_m_t_idx"),
            "_x2": F.col("sin_doy") - F.col("_m_sin_doy"),
            "_x3": F.col("cos_doy") - F.col("_m_cos_doy"),
            "_z": F.col("kwh") - F.col("_m_kwh"),
        }
    )

    def train_sum(x: str, y: str):
        return F.sum(F.when(tr, F.col(x) * F.col(y))).over(group)

    sums = cen.withColumns(
        {
            "_a": train_sum("_x1", "_x1"),
            "_b": train_sum("_x1", "_x2"),
            "_c": train_sum("_x1", "_x3"),
            "_d": train_sum("_x2", "_x2"),
            "_e": train_sum("_x2", "_x3"),
            "_f": train_sum("_x3", "_x3"),
            "_p": train_sum("_x1", "_z"),
            "_q": train_sum("_x2", "_z"),
            "_r": train_sum("_x3", "_z"),
            "n_train": F.count_if(tr).over(group),
            "n_test": F.count_if(~tr).over(group),
            "_dows": F.bit_or(F.when(tr, F.expr("shiftleft(1, dow)"))).over(group),
        }
    )
    a, b, c, d, e, f, p, q, r = (F.col(f"_{x}") for x in "abcdefpqr")
    i11, i12, i13 = d * f - e * e, c * e - b * f, b * e - c * d
    i22, i23, i33 = a * f - c * c, b * c - a * e, a * d - b * b
    det = a * i11 + b * i12 + c * i13
    slopes = {
        "b_t": F.try_divide(i11 * p + i12 * q + i13 * r, det),
        "b_sin": F.try_divide(i12 * p + i22 * q + i23 * r, det),
        "b_cos": F.try_divide(i13 * p + i23 * q + i33 * r, det),
    }
    pred = F.col("_m_kwh") + F.col("b_t") * F.col("_x1") + F.col("b_sin") * F.col("_x2") + F.col("b_cos") * F.col("_x3")
    fitted = sums.where((F.col("n_train") >= MIN_TRAIN_DAYS) & (F.bit_count(F.coalesce("_dows", F.lit(0))) == 7))
    return fitted.withColumns(slopes).select(*features.columns, "n_train", "n_test", *slopes, pred.alias("kwh_pred"))


def backtest(features: DataFrame) -> DataFrame:
    """How well the model would have forecast each month from the days before it.

    ``features`` is the fleet's feature table: one row per date, so laying it out once for every month
    with a year of history stays small. Months that cannot be fitted have no row. ``rmse_mean`` is the
    error of always forecasting the mean of the days before.
    """
    month = F.trunc("date", "month")
    first = features.agg(F.min("date").alias("first"))
    months = features.select(month.alias("month")).distinct().join(F.broadcast(first)).where(F.date_diff("month", "first") >= 365)
    laid_out = features.join(F.broadcast(months.select("month")), month <= F.col("month"))
    fitted = fit_trend_by_key(laid_out.withColumn("is_train", F.col("date") < F.col("month")), ["month"])
    usual = F.avg(F.when(F.col("is_train"), F.col("kwh"))).over(Window.partitionBy("month"))
    tested = fitted.withColumn("usual", usual).where(~F.col("is_train"))

    def error(prediction: str):
        return F.sqrt(F.avg((F.col("kwh") - F.col(prediction)) ** 2))

    return tested.groupBy(F.year("month").alias("yr"), F.month("month").alias("mo"), "n_train", "n_test").agg(
        error("kwh_pred").alias("rmse"), error("usual").alias("rmse_mean")
    )


def predictions_by_key(fitted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys, day_idx, kwh_real, kwh_pred)`` of the test days of all fitted groups."""
    tests = fitted.where(~F.col("is_train"))
    return tests.select(*keys, F.col("t_idx").cast("int").alias("day_idx"), F.col("kwh").alias("kwh_real"), "kwh_pred")


def scores_by_key(fitted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per fitted group: ``n_train``, ``n_test``, ``rmse`` and ``r2`` (NULL without test days)."""
    test = ~F.col("is_train")
    tested = fitted.select(
        *keys, "n_train", "n_test", F.when(test, F.col("kwh")).alias("kwh_real"), F.when(test, F.col("kwh_pred")).alias("kwh_pred")
    )
    return tested.groupBy(*keys, "n_train", "n_test").agg(*error_aggregates()[1:])
