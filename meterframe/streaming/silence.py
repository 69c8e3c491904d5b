"""Alarms for meters that fall silent, kept up to date as readings arrive in any order.

Per meter, the stored state is its stretches: periods in which readings follow each other closely enough.
The gaps between stretches are the silences. A late reading can lengthen a stretch or join two, which
shortens or removes a silence that was reported before. Whether a meter is silent now depends on the
latest reading of all meters, so each micro-batch compares all silences before and after it and writes
the differences to the alert table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterframe.functions.calendar import day_bucket
from meterframe.operators.rollups import timed
from meterframe.sources.paths import delete_folder, path_exists

STRETCHES = "meter_id long, first timestamp_ntz, last timestamp_ntz"
SILENCES = "meter_id long, silent_from timestamp_ntz, silent_until timestamp_ntz"
ALARM, ALL_CLEAR, WITHDRAWN = "alarm", "all_clear", "withdrawn"


def stretches(readings: DataFrame, stored: DataFrame, limit_minutes: int) -> DataFrame:
    """Stored stretches brought up to date with new readings.

    Readings of a meter in one slot of ``limit_minutes`` of a day always belong together, so they are
    reduced to their first and last one before they are shuffled.
    """
    slot = F.floor((F.hour("datetime") * 60 + F.minute("datetime")) / limit_minutes)
    slots = readings.groupBy("meter_id", day_bucket("datetime").alias("day"), slot.alias("slot"))
    new = slots.agg(F.min("datetime").alias("first"), F.max("datetime").alias("last"))
    in_order = Window.partitionBy("meter_id").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = reached.isNull() | (F.col("first") - reached > F.make_dt_interval(mins=F.lit(limit_minutes)))
    pieces = stored.select("meter_id", "first", "last").union(new.select("meter_id", "first", "last"))
    numbered = pieces.withColumn("begins", begins.cast("int")).withColumn("n", F.sum("begins").over(in_order))
    return numbered.groupBy("meter_id", "n").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("n")


def silences(stretched: DataFrame, limit_minutes: int) -> DataFrame:
    """The gaps between a meter's stretches, and the one after its last, if long enough, without an end."""
    latest = F.lit(stretched.agg(F.max("last")).first()[0]).cast("timestamp_ntz")
    returned = F.lead("first").over(Window.partitionBy("meter_id").orderBy("first"))
    gaps = stretched.select("meter_id", F.col("last").alias("silent_from"), returned.alias("silent_until"))
    still = latest - F.col("silent_from") > F.make_dt_interval(mins=F.lit(limit_minutes))
    return gaps.where(F.col("silent_until").isNotNull() | still)


def alerts(before: DataFrame, after: DataFrame) -> DataFrame:
    """What changed between two tables of silences, with the kind of news in ``alert``.

    A new silence is an alarm, or an all-clear if its end is known already; a new end is an all-clear;
    a silence that late readings disproved is withdrawn.
    """
    old = before.withColumnRenamed("silent_until", "old_until").withColumn("was", F.lit(True))
    both = old.join(after.withColumn("now", F.lit(True)), ["meter_id", "silent_from"], "full")
    same = F.col("was").isNotNull() & F.col("now").isNotNull() & F.col("old_until").eqNullSafe(F.col("silent_until"))
    kind = F.when(F.col("now").isNull(), WITHDRAWN).when(F.col("silent_until").isNull(), ALARM).otherwise(ALL_CLEAR)
    return both.where(~same).select("meter_id", "silent_from", "silent_until", kind.alias("alert"))


def silence_writer(alert_path: str, state_path: str, limit_minutes: int):
    """``foreachBatch`` function that updates the stretches and writes the alerts of one micro-batch.

    Both go to a folder of the batch's number. A batch that is repeated after a stop starts from the
    stretches of the batch before it and replaces its own folders, so no alert is lost or doubled.
    """
    written: list[str] = []

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        own, previous = (f"{state_path}/batch-{n}" for n in (epoch_id, epoch_id - 1))
        stored = spark.createDataFrame([], STRETCHES)
        if path_exists(spark, previous):
            stored = spark.read.schema(STRETCHES).parquet(previous)
        stretches(batch, stored, limit_minutes).write.mode("overwrite").parquet(own)
        current = spark.read.schema(STRETCHES).parquet(own)
        news = alerts(silences(stored, limit_minutes), silences(current, limit_minutes))
        news.write.mode("overwrite").parquet(f"{alert_path}/epoch={int(epoch_id)}")
        # A stopped run repeats at most its last batch, so older stretches are no longer needed.
        written.append(own)
        if len(written) > 2:
            delete_folder(spark, written.pop(0))

    return write


def start_silence_alarms(
    clean: DataFrame, alert_path: str, checkpoint: str, limit_minutes: int = 1440, trigger: dict | None = None
) -> StreamingQuery:
    """Watches a stream of clean readings for meters silent for more than ``limit_minutes``.

    Progress and stretches are kept in ``checkpoint``; alerts are appended to ``alert_path``.
    """
    if limit_minutes < 1:
        raise ValueError("limit_minutes must be a positive integer")
    write = silence_writer(alert_path, f"{checkpoint.rstrip('/')}/stretches", limit_minutes)
    rows = timed(clean).select("meter_id", "datetime")
    options = trigger or {"processingTime": "1 minute"}
    return rows.writeStream.option("checkpointLocation", checkpoint).trigger(**options).foreachBatch(write).start()


def current_silences(spark: SparkSession, alert_path: str) -> DataFrame:
    """All silences that the alert table reports and has not withdrawn."""
    news = spark.read.schema(f"{SILENCES}, alert string, epoch int").parquet(alert_path)
    latest = F.max_by(F.struct("silent_until", "alert"), "epoch").alias("news")
    known = news.groupBy("meter_id", "silent_from").agg(latest).where(F.col("news.alert") != WITHDRAWN)
    return known.select("meter_id", "silent_from", "news.silent_until")
