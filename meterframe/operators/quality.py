"""Data-quality reports over raw deliveries and clean readings.

Every report is one aggregation (or a filter) over the readings; grouping keys are collectors,
meters or meter-minutes, and partial aggregation collapses repeated keys before the shuffle, so a
collector forwarding a third of all rows only adds one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterframe.functions.parsing import measure_class, trimmed_length
from meterframe.operators.cleaning import gathered, with_parsed_fields
from meterframe.operators.rollups import POWER, timed
from meterframe.schema import CLEAN_COLUMNS, MEASURES

MINUTES_PER_DAY = 1440


def gateway_ingest_quality(raw: DataFrame) -> DataFrame:
    """Per forwarding collector: all rows, undated, untimed, empty rows and distinct meters."""
    p = with_parsed_fields(raw)
    dated = F.col("date").isNotNull()
    all_null = F.lit(True)
    for m in MEASURES:
        all_null = all_null & F.col(m).isNull()
    return p.groupBy("gateway_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~dated).alias("n_undated"),
        F.count_if(dated & F.col("datetime").isNull()).alias("n_untimed"),
        F.count_if(dated & all_null).alias("n_empty"),
        F.count_distinct("meter_id").alias("n_meters"),
    )


def orphan_readings(raw: DataFrame, meters: DataFrame) -> DataFrame:
    """Meters sending readings but missing from the registry, with row counts and arrival span.

    Readings are aggregated to one row per meter before the anti join, so the join sees meters,
    not readings.
    """
    per_meter = raw.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per_meter.join(meters.select("meter_id"), "meter_id", "left_anti")


def duplicate_readings(clean: DataFrame) -> DataFrame:
    """Meter-minutes delivered more than once: copies, distinct measure versions and batches."""
    versions = F.struct(*MEASURES)
    # Most minutes have one row; dropping them first keeps the distinct counts to the few others.
    copies = F.count(F.lit(1)).over(Window.partitionBy("meter_id", "datetime"))
    return (
        timed(clean)
        .select("meter_id", "datetime", *MEASURES, "batch_id", copies.alias("copies"))
        .where(F.col("copies") >= 2)
        .groupBy("meter_id", "datetime")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(versions).alias("n_versions"),
            F.count_distinct("batch_id").alias("n_batches"),
        )
    )


def dedupe_readings(clean: DataFrame) -> DataFrame:
    """Keeps one copy of each reading: the earliest received, then smallest batch and collector.

    Copies are rows equal in meter, date, clock text and all seven measures (NULL equal to NULL);
    readings that differ in any measure are all kept. The readings of a day are gathered before they are
    sorted, so a task sorts no more than its share of days; applying it again changes nothing.
    """
    keys = ["meter_id", "date", "time_text", "datetime", *MEASURES]
    order = Window.partitionBy(*keys).orderBy("received_at", "batch_id", "gateway_id")
    return gathered(clean, "meter_id", "date").withColumn("copy", F.row_number().over(order)).where(F.col("copy") == 1).select(*CLEAN_COLUMNS)


def daily_coverage(clean: DataFrame) -> DataFrame:
    """Per meter and day of the timestamp: rows, distinct minutes, coverage of 1440, missing power."""
    return (
        timed(clean)
        .groupBy("meter_id", F.to_date("datetime").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("datetime").alias("n_minutes"),
            F.count_if(F.col(POWER).isNull()).alias("n_missing_power"),
        )
        .select(
            "meter_id",
            "date",
            "n_rows",
            "n_minutes",
            (F.col("n_minutes") / F.lit(float(MINUTES_PER_DAY))).alias("coverage"),
            "n_missing_power",
        )
    )


def delay_minutes():
    """Whole minutes from reading time to arrival, both wall-clock values without zone."""
    delay = F.col("received_at") - F.col("datetime")
    days, hours, minutes = (F.extract(F.lit(part), delay).cast("long") for part in ("DAY", "HOUR", "MINUTE"))
    return days * MINUTES_PER_DAY + hours * 60 + minutes


def late_readings(clean: DataFrame, max_delay_minutes: int = MINUTES_PER_DAY) -> DataFrame:
    """Clean readings received more than ``max_delay_minutes`` after they were taken."""
    return (
        timed(clean)
        .select("meter_id", "gateway_id", "datetime", "received_at", "batch_id", delay_minutes().alias("delay_minutes"))
        .where(F.col("delay_minutes") > max_delay_minutes)
    )


def invalid_measure_counts(raw: DataFrame) -> DataFrame:
    """Per measure column: valid numbers, missing markers, NaN and junk, and the longest junk text.

    Each cell is classified once in a projection; one aggregation then counts all seven columns'
    classes and measures only junk, and its single result row is unpacked into one row per measure.
    """
    classes = raw.select(*MEASURES, *[measure_class(m).alias(f"{m}__c") for m in MEASURES])
    aggs = []
    for m in MEASURES:
        cls = F.col(f"{m}__c")
        aggs += [
            F.count_if(cls == "valid").alias(f"{m}__valid"),
            F.count_if(cls == "missing").alias(f"{m}__missing"),
            F.count_if(cls == "nan").alias(f"{m}__nan"),
            F.count_if(cls == "junk").alias(f"{m}__junk"),
            F.max(F.when(cls == "junk", trimmed_length(m))).alias(f"{m}__maxlen"),
        ]
    wide = classes.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"{m}__valid").alias("n_valid"),
                F.col(f"{m}__missing").alias("n_missing"),
                F.col(f"{m}__nan").alias("n_nan"),
                F.col(f"{m}__junk").alias("n_junk"),
                F.col(f"{m}__maxlen").cast("int").alias("max_junk_length"),
            )
            for m in MEASURES
        ]
    )
    return wide.select(F.inline(rows))
