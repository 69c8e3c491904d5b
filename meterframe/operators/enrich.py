"""Reports that join readings to the meter registry and the collector list.

Readings are first aggregated to one row per meter and bucket (meter-day, meter-month or meter),
which shrinks the fact side by orders of magnitude and removes any hot meter before the join. The
joins are then left to the optimizer: with adaptive execution, a registry side whose measured size
is under the broadcast threshold is broadcast, and a larger one is shuffle-joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterframe.operators.rollups import POWER
from meterframe.schema import OTHER_ZONE, ZONES

# White space removed around town names, including the no-break space.
_WHITESPACE = " \t\n\r\f\u000b\u00a0"


def normalized_city(col: str = "city"):
    """Town name with surrounding white space removed and lower-cased."""
    return F.lower(F.btrim(F.col(col), F.lit(_WHITESPACE)))


def home_regions(meters: DataFrame, gateways: DataFrame) -> DataFrame:
    """(meter_id, region): the region of each meter's home collector."""
    home = meters.select("meter_id", F.col("home_gateway_id").alias("gateway_id"))
    return home.join(gateways.select("gateway_id", "region"), "gateway_id", "left").select("meter_id", "region")


def _meter_energy(clean: DataFrame, *buckets) -> DataFrame:
    return clean.groupBy("meter_id", *buckets).agg(F.sum(POWER).alias("power_sum"))


def city_daily_energy(clean: DataFrame, meters: DataFrame) -> DataFrame:
    """kWh and contributing meters per normalised town and date; unknown towns form the NULL city."""
    per_meter_day = _meter_energy(clean, "date")
    registry = meters.select("meter_id", normalized_city().alias("city"))
    return (
        per_meter_day.join(registry, "meter_id", "left")
        .groupBy("city", "date")
        .agg((F.sum("power_sum") / F.lit(60.0)).alias("kwh"), F.count(F.lit(1)).alias("n_meters"))
    )


def household_daily_energy(clean: DataFrame, meters: DataFrame) -> DataFrame:
    """kWh per household and date over every meter the household has had; unregistered meters drop."""
    per_meter_day = _meter_energy(clean, "date")
    return (
        per_meter_day.join(meters.select("meter_id", "household_code"), "meter_id", "inner")
        .groupBy("household_code", "date")
        .agg((F.sum("power_sum") / F.lit(60.0)).alias("kwh"))
    )


def shares_from_sums(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Zone rows ``(zone, kwh, pct)`` from per-group sums of power and the three sub-meters."""
    totals = sums.groupBy(*keys).agg(
        (F.sum("power_sum") / F.lit(60.0)).alias("total_kwh"),
        *[(F.sum(f"{col}_sum") / F.lit(1000.0)).alias(zone) for zone, col in ZONES],
    )
    other = F.col("total_kwh")
    for zone, _ in ZONES:
        other = other - F.col(zone)
    rows = F.array(
        *[F.struct(F.lit(z).alias("zone"), F.col(z).alias("kwh")) for z, _ in ZONES],
        F.struct(F.lit(OTHER_ZONE).alias("zone"), other.alias("kwh")),
    )
    return totals.select(*keys, "total_kwh", F.inline(rows)).select(
        *keys, "zone", "kwh", F.try_divide(F.col("kwh") * F.lit(100.0), F.col("total_kwh")).alias("pct")
    )


def tariff_zone_shares(clean: DataFrame, meters: DataFrame) -> DataFrame:
    """Zone energy and shares per tariff group; unregistered meters and NULL tariffs form NULL."""
    per_meter = clean.groupBy("meter_id").agg(
        F.sum(POWER).alias("power_sum"), *[F.sum(col).alias(f"{col}_sum") for _, col in ZONES]
    )
    joined = per_meter.join(meters.select("meter_id", "tariff"), "meter_id", "left")
    return shares_from_sums(joined, ["tariff"])


def region_monthly_energy(clean: DataFrame, meters: DataFrame, gateways: DataFrame) -> DataFrame:
    """kWh per region of each meter's home collector and calendar month; unregistered meters form NULL."""
    per_meter_month = _meter_energy(clean, F.year("date").alias("yr"), F.month("date").alias("mo"))
    return (
        per_meter_month.join(home_regions(meters, gateways), "meter_id", "left")
        .groupBy("region", "yr", "mo")
        .agg((F.sum("power_sum") / F.lit(60.0)).alias("kwh_month"))
    )


def energy_subtotals(clean: DataFrame, meters: DataFrame, gateways: DataFrame) -> DataFrame:
    """Energy and meters by region, town, tariff and month, with all subtotals and the grand total.

    A flag for each dimension tells rows that sum over it from those of an unknown region, town or
    tariff. The readings are reduced to meter-months before the sixteen groupings multiply them.
    """
    per_meter_month = _meter_energy(clean, F.struct(F.year("date").alias("yr"), F.month("date").alias("mo")).alias("month"))
    registry = meters.select("meter_id", normalized_city().alias("city"), "tariff").join(home_regions(meters, gateways), "meter_id")
    totals = per_meter_month.join(registry, "meter_id", "left").cube("region", "city", "tariff", "month")
    flags = {"region": "all_regions", "city": "all_cities", "tariff": "all_tariffs", "month": "all_months"}
    found = totals.agg(
        *[(F.grouping(dimension) == 1).alias(flag) for dimension, flag in flags.items()],
        (F.sum("power_sum") / F.lit(60.0)).alias("kwh"),
        F.count_distinct("meter_id").alias("n_meters"),
    )
    return found.select("region", "city", "tariff", "month.yr", "month.mo", *flags.values(), "kwh", "n_meters")
