"""What households use: cost by tariff, complete daily energy, appliance runs and excess power.

Cost and daily energy start from hourly sums, which are a small fraction of the readings. Their
functions read that table more than once, so callers store it first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterframe.functions.calendar import day_bucket, hour_of_day, year_month
from meterframe.operators.cleaning import gathered
from meterframe.operators.rollups import POWER, energy_kwh, timed
from meterframe.schema import ZONES

MINUTES_PER_HOUR = 60
# Successive readings of one run are at most this far apart.
RUN_GAP_SECONDS = 60


def _steps(start: Column, end: Column, step: Column) -> Column:
    """All values from start to end; none, instead of an error, if the end comes first."""
    return F.when(start <= end, F.sequence(start, end, step))


def hourly_energy(readings: DataFrame) -> DataFrame:
    """kWh per meter, date and hour of day; readings without a clock time form the hour NULL."""
    return readings.groupBy("meter_id", "date", hour_of_day("datetime").alias("hour")).agg(energy_kwh())


def hourly_prices(slots: DataFrame, prices: DataFrame, last: Column) -> DataFrame:
    """The price of each (tariff, date, hour): of the latest valid_from, then of the greatest id.

    Price rows are laid out by month and hour, so that only rows near a slot are compared with it;
    ``last`` is the date up to which rows without an end are needed.
    """
    until = F.coalesce(F.least("valid_to", last), last)
    months = _steps(F.trunc("valid_from", "month"), F.trunc(until, "month"), F.make_ym_interval(F.lit(0), F.lit(1)))
    hours = _steps(F.col("from_hour"), F.col("to_hour") - 1, F.lit(1))
    laid_out = prices.withColumn("month", F.explode(months)).withColumn("hour", F.explode(hours))
    fits = (F.col("valid_from") <= F.col("date")) & (F.col("valid_to").isNull() | (F.col("date") <= F.col("valid_to")))
    return (
        slots.withColumn("month", F.trunc("date", "month"))
        .join(laid_out, ["tariff", "month", "hour"])
        .where(fits)
        .groupBy("tariff", "date", "hour")
        .agg(F.max_by("price_per_kwh", F.struct("valid_from", "price_id")).alias("price"), F.lit(True).alias("priced"))
    )


def tariff_cost(hourly: DataFrame, meters: DataFrame, prices: DataFrame) -> DataFrame:
    """Energy, cost and energy without a price per registered meter and month.

    ``hourly`` comes from ``hourly_energy``. Hours without a tariff, a clock time or a fitting price
    row count as unpriced.
    """
    last = F.lit(hourly.agg(F.max("date")).first()[0]).cast("date")
    charged = hourly.join(meters.select("meter_id", "tariff"), "meter_id")
    slots = charged.select("tariff", "date", "hour").distinct()
    priced = charged.join(hourly_prices(slots, prices, last), ["tariff", "date", "hour"], "left")
    months = year_month("date")
    return priced.groupBy("meter_id", months["yr"].alias("yr"), months["mo"].alias("mo"), "tariff").agg(
        F.sum("kwh").alias("kwh"),
        F.sum(F.col("kwh") * F.col("price")).alias("cost"),
        F.coalesce(F.sum(F.when(F.col("priced").isNull(), F.col("kwh"))), F.lit(0.0)).alias("unpriced_kwh"),
    )


def hourly_minutes(clean: DataFrame) -> DataFrame:
    """Per meter, date and hour: the summed power of its minutes and how many have one.

    Copies of a reading and others in the same clock minute are averaged, so they don't add up. The
    readings of a day are gathered first: few of them share a minute, so both groupings follow one shuffle.
    """
    clock = {"date": day_bucket("datetime"), "hour": hour_of_day("datetime"), "minute": F.minute("datetime")}
    placed = timed(clean).select("meter_id", *[c.alias(name) for name, c in clock.items()], POWER)
    minutes = gathered(placed, "meter_id", "date").groupBy("meter_id", *clock)
    known = minutes.agg(F.avg(POWER).alias("kw")).groupBy("meter_id", "date", "hour")
    return known.agg(F.sum("kw").alias("kw"), F.count("kw").alias("n"))


def complete_daily_energy(hourly: DataFrame) -> DataFrame:
    """Measured, estimated and total kWh of every day from a meter's first reading to its last.

    ``hourly`` comes from ``hourly_minutes``. A missing minute is taken to draw the meter's mean power
    at that hour of day. Where an hour never has a value, the estimate and the total are NULL.
    """
    typical = hourly.groupBy("meter_id", "hour").agg((F.sum("kw") / F.sum("n")).alias("typical"))
    span = hourly.groupBy("meter_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = span.select("meter_id", F.explode(F.sequence("first", "last")).alias("date"))
    slots = days.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    missing = MINUTES_PER_HOUR - F.coalesce("n", F.lit(0))
    filled = (
        slots.join(hourly, ["meter_id", "date", "hour"], "left")
        .join(typical, ["meter_id", "hour"], "left")
        .select("meter_id", "date", "kw", missing.alias("missing"), F.when(missing > 0, missing * F.col("typical")).otherwise(0.0).alias("filled"))
    )
    estimated = F.when(F.count("filled") == F.count(F.lit(1)), F.sum("filled") / 60.0)
    daily = filled.groupBy("meter_id", "date").agg(
        (F.coalesce(F.sum("kw"), F.lit(0.0)) / 60.0).alias("measured_kwh"),
        F.sum("missing").cast("int").alias("n_missing"),
        estimated.alias("estimated_kwh"),
    )
    return daily.withColumn("total_kwh", F.col("measured_kwh") + F.col("estimated_kwh"))


def appliance_runs(readings: DataFrame, min_wh: float = 0.0) -> DataFrame:
    """Uninterrupted periods in which a circuit drew more than ``min_wh`` at every reading.

    ``readings`` has one row per meter and time. One ordered pass per meter numbers the runs of all
    three circuits; only readings with a circuit on go further.
    """
    in_order = Window.partitionBy("meter_id").orderBy("datetime")
    near = F.col("datetime") - F.lag("datetime").over(in_order) <= F.make_dt_interval(secs=F.lit(RUN_GAP_SECONDS))
    rows = readings.select("meter_id", "datetime", *[c for _, c in ZONES], near.alias("near"))
    on = {zone: F.coalesce(F.col(c) > min_wh, F.lit(False)) for zone, c in ZONES}
    begins = {zone: on[zone] & ~F.coalesce(F.col("near") & F.lag(on[zone]).over(in_order), F.lit(False)) for zone, _ in ZONES}
    rows = rows.withColumns({f"{zone}_begins": begins[zone].cast("int") for zone, _ in ZONES})
    rows = rows.withColumns({f"{zone}_run": F.sum(f"{zone}_begins").over(in_order) for zone, _ in ZONES})
    circuits = [F.struct(F.lit(z).alias("zone"), F.col(f"{z}_run").alias("run"), F.col(c).alias("wh")) for z, c in ZONES]
    return (
        rows.select("meter_id", "datetime", F.inline(F.array(*circuits)))
        .where(F.col("wh") > min_wh)
        .groupBy("meter_id", "zone", "run")
        .agg(
            F.min("datetime").alias("started_at"),
            F.max("datetime").alias("ended_at"),
            F.count(F.lit(1)).alias("n_readings"),
            F.sum("wh").alias("energy_wh"),
            F.max("wh").alias("peak_wh"),
        )
        .drop("run")
    )


def contracted_power_excess(clean: DataFrame, meters: DataFrame) -> DataFrame:
    """Months in which a registered meter drew more apparent power than contracted.

    Counts the distinct times in excess and names the highest value and when it first occurred.
    """
    kva = F.round(F.sqrt(F.col(POWER) ** 2 + F.col("global_reactive_power") ** 2), 6)
    drawn = timed(clean).select("meter_id", "date", "datetime", kva.alias("kva")).where("kva IS NOT NULL")
    excess = drawn.join(meters.select("meter_id", "contracted_kva"), "meter_id").where("kva > contracted_kva")
    # Copies of one reading collapse here, before they cross the shuffle.
    times = excess.groupBy("meter_id", "date", "datetime", "contracted_kva").agg(F.max("kva").alias("kva"))
    months = year_month("date")
    first_peak = F.min(F.struct((-F.col("kva")).alias("minus"), "datetime"))
    return (
        times.groupBy("meter_id", months["yr"].alias("yr"), months["mo"].alias("mo"), "contracted_kva")
        .agg(F.count(F.lit(1)).alias("n_minutes"), F.max("kva").alias("max_kva"), first_peak.alias("peak"))
        .select("meter_id", "yr", "mo", "contracted_kva", "n_minutes", "max_kva", F.col("peak.datetime").alias("peak_at"))
    )
