"""Column names, table schemas and the metric catalogue shared by every operator."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The seven minute-level measures of a reading, in table order.
MEASURES = (
    "global_active_power",
    "global_reactive_power",
    "voltage",
    "global_intensity",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
)

# Raw delivered lines: ids and arrival time are typed, everything else is text as sent.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField("gateway_id", T.LongType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("time_text", T.StringType()),
        *[T.StructField(m, T.StringType()) for m in MEASURES],
        T.StructField("batch_id", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)

# Columns of the single-household file layout: no ids and no arrival time.
HOUSEHOLD_COLUMNS = ("date_text", "time_text", *MEASURES)

# Clean readings: parsed date and wall-clock timestamp, measures as doubles.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField("gateway_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("time_text", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("batch_id", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SCHEMA.fields)


@dataclass(frozen=True)
class Metric:
    """One rollup of a measure: ``agg`` is ``sum`` or ``avg``; sums are divided by ``divisor``."""

    name: str
    column: str
    agg: str
    divisor: float
    unit: str


# The seven rollups reported per day, hour and weekday. Power is a minute mean in kW (kVAR), so a
# sum over one-minute readings divided by 60 is energy in kWh (kVARh); sub-meters are already Wh.
METRICS = (
    Metric("active_kwh", "global_active_power", "sum", 60.0, "kWh"),
    Metric("reactive_kvarh", "global_reactive_power", "sum", 60.0, "kVARh"),
    Metric("sub1_wh", "sub_metering_1", "sum", 1.0, "Wh"),
    Metric("sub2_wh", "sub_metering_2", "sum", 1.0, "Wh"),
    Metric("sub3_wh", "sub_metering_3", "sum", 1.0, "Wh"),
    Metric("avg_voltage", "voltage", "avg", 1.0, "V"),
    Metric("avg_current", "global_intensity", "avg", 1.0, "A"),
)
METRIC_NAMES = tuple(m.name for m in METRICS)

# Energy zones: the three sub-metered circuits and the unmetered remainder of the main meter.
ZONES = (
    ("kitchen", "sub_metering_1"),
    ("laundry", "sub_metering_2"),
    ("heater_ac", "sub_metering_3"),
)
OTHER_ZONE = "other"
