"""The most similar days of other meters, by load curves that may be shifted by an hour or two.

Two curves are compared by time warping: hours are matched in order, each with one at most two hours
away, so that the differences add up to as little as possible. Load curves of a fleet are so alike that
bounds rule out few pairs of days, so most are compared, but cheaply:

1. Days are sorted into blocks of similar curves.
2. Comparing a day with its own block and with a few days of other meters tells how far away its nearest
   days can be at most.
3. Blocks are compared by their highest and lowest values at each hour. Only pairs of blocks that may hold
   closer days are searched, each pair once for the days of both.
4. Distances in single precision leave the few pairs of days whose exact distance counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from meterframe.operators.levels import ranked

HOURS = 24
# Hours that two matched hours may be apart.
REACH = 2
BLOCK_DAYS = 2048
# Days compared at a time: their distances fit into a processor's cache.
TILE = (64, 256)
# Most tasks that compare blocks.
MAX_TASKS = 10_000
# Meters whose days give every other day a first idea of how near its neighbours are.
PILOT_METERS = 128
PEAK_STEP_KW = 0.5
ROUNDING = 2e-6
# What single precision may add to or take from a distance, as a share of it and of the day's peak.
SINGLE = 4e-5

DAY = "meter_id long, date date"
NEIGHBOURS = f"{DAY}, other_meter_id long, other_date date, distance double"


def day_curves(hourly: DataFrame) -> DataFrame:
    """(meter_id, date, curve) of days with a reading: mean power of each hour of the day, in order.

    ``hourly`` comes from ``usage.hourly_minutes``. An hour without readings takes the meter's usual power
    at that hour; days with an hour that never has any are left out.
    """
    known = hourly.where("n > 0")
    typical = known.groupBy("meter_id", "hour").agg((F.sum("kw") / F.sum("n")).alias("kw"))
    usual = typical.groupBy("meter_id").agg(F.map_from_entries(F.collect_list(F.struct("hour", "kw"))).alias("usual"))
    own = F.map_from_entries(F.collect_list(F.struct("hour", (F.col("kw") / F.col("n")).alias("kw")))).alias("own")
    days = known.groupBy("meter_id", "date").agg(own).join(usual.where(F.size("usual") == HOURS), "meter_id")
    hours = F.sequence(F.lit(0), F.lit(HOURS - 1))
    curve = F.transform(hours, lambda h: F.coalesce(F.element_at("own", h), F.element_at("usual", h)))
    return days.select("meter_id", "date", curve.alias("curve"))


def _warped(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Time-warping distances of curves; hours come first, all other axes are broadcast."""
    above: dict[int, np.ndarray] = {}
    for i in range(HOURS):
        row: dict[int, np.ndarray] = {}
        for j in range(max(0, i - REACH), min(HOURS, i + REACH + 1)):
            row[j] = np.abs(a[i] - b[j])
            before = [x for x in (above.get(j - 1), above.get(j), row.get(j - 1)) if x is not None]
            if before:
                row[j] += reduce(np.minimum, before)
        above = row
    return above[HOURS - 1]


def warped_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Time-warping distance of each row of ``a`` to the same row of ``b``."""
    return np.round(_warped(a.T, b.T), 6)


def lower_bounds(a: np.ndarray, low: np.ndarray, high: np.ndarray | None = None) -> np.ndarray:
    """What the distance of each row of ``a`` to any curve between a row of ``low`` and one of ``high`` is at least.

    Without ``high``, to the curves ``low`` themselves: how far ``a`` leaves their reach.
    """
    sides = (np.pad(x, ((0, 0), (REACH, REACH)), mode="edge") for x in (low, low if high is None else high))
    low, high = (np.lib.stride_tricks.sliding_window_view(x, 2 * REACH + 1, axis=1) for x in sides)
    low, high = low.min(axis=2), high.max(axis=2)
    total = np.zeros((len(a), len(low)))
    for h in range(HOURS):
        own = a[:, h, None]
        total += np.maximum(np.maximum(own - high[None, :, h], low[None, :, h] - own), 0.0)
    return total


def quick_distances(a: np.ndarray, b: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Distances of all rows of ``a`` and ``b`` in single precision.

    Rows of ``a`` that are surely farther than their limit from all rows of a part of ``b`` get infinity there.
    """
    found = np.full((len(a), len(b)), np.inf, np.float32)
    some, others = TILE
    for start in range(0, len(b), others):
        part = b[start : start + others]
        near = np.flatnonzero(lower_bounds(a, part.min(axis=0)[None], part.max(axis=0)[None])[:, 0] <= limits)
        right = np.ascontiguousarray(part.T, np.float32)[:, None, :]
        for rows in (near[i : i + some] for i in range(0, len(near), some)):
            found[rows, start : start + others] = _warped(np.ascontiguousarray(a[rows].T, np.float32)[:, :, None], right)
    return found


@dataclass
class Days:
    """Days as arrays: meter, date (days since 1970) and curve."""

    meters: np.ndarray
    dates: np.ndarray
    curves: np.ndarray

    @classmethod
    def of(cls, meters: pa.Array, dates: pa.Array, curves: pa.Array) -> Days:
        values = (np.asarray(x) for x in (meters.cast(pa.int64()), dates.cast(pa.int32()), curves.flatten()))
        meter, date, flat = values
        return cls(meter, date, flat.reshape(-1, HOURS))


def close_pairs(days: Days, others: Days, limits: np.ndarray, other_limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of days of different meters that are within the limit of one of them: positions of both, and distances."""
    quick = quick_distances(days.curves, others.curves, np.maximum(limits, other_limits.max()))
    far = (quick > limits.astype(np.float32)[:, None]) & (quick > other_limits.astype(np.float32))
    day, other = np.nonzero(~far & (days.meters[:, None] != others.meters))
    distance, size = np.empty(len(day)), TILE[0] * TILE[1]
    for part in (slice(i, i + size) for i in range(0, len(day), size)):
        distance[part] = warped_distance(days.curves[day[part]], others.curves[other[part]])
    return day, other, distance


def nearest(day: np.ndarray, other: np.ndarray, distance: np.ndarray, others: Days, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of pairs of days, the ``k`` with the smallest distance for each ``day``."""
    order = np.lexsort((others.dates[other], others.meters[other], distance, day))
    day, other, distance = day[order], other[order], distance[order]
    first = np.arange(len(day)) - np.searchsorted(day, day) < k
    return day[first], other[first], distance[first]


def _limits(days: Days, pilot: Days, k: int) -> np.ndarray:
    """How far the ``k``-th nearest day can be at most, even in single precision; infinite if there may be fewer."""
    limits = np.full(len(days.meters), np.inf)
    peaks = np.abs(days.curves).max(axis=1)
    for others in (pilot, days):
        if len(others.meters) >= k:
            quick = quick_distances(days.curves, others.curves, limits)
            quick[days.meters[:, None] == others.meters] = np.inf
            last = np.partition(quick, k - 1, axis=1)[:, k - 1].astype(float)
            limits = np.minimum(limits, last + SINGLE * (last + peaks) + ROUNDING)
    return limits


def _blocks(curves: DataFrame) -> DataFrame:
    """Adds the number of the block of similar curves that each day belongs to.

    Days are ordered by the power of four parts of the day, taken digit by digit in turn.
    """
    parts = [F.aggregate(F.slice("curve", 1 + 6 * p, 6), F.lit(0.0), lambda a, x: a + x) / 6 for p in range(4)]
    # Eight binary digits of each part's power on a scale up to 16 kW, square roots to tell low powers apart.
    levels = [F.least(F.floor(F.sqrt(F.greatest(part, F.lit(0.0))) * 64), F.lit(255)).cast("int") for part in parts]
    place = F.lit(0).cast("long")
    for bit in range(7, -1, -1):
        for level in levels:
            place = place * 2 + F.shiftright(level, bit).bitwiseAND(1)
    # A small share of the hash tells days of equal digits apart, so that blocks stay small.
    order = place + F.pmod(F.xxhash64("meter_id", "date"), F.lit(1 << 20)) / (1 << 20)
    placed = ranked(curves.select("*", F.lit(0).alias("all"), order.alias("order")), ["all"], "order")
    return placed.select("meter_id", "date", "curve", "place", F.floor((F.col("place") - 1) / BLOCK_DAYS).alias("block"))


def _pilot(curves: DataFrame, k: int) -> Days:
    """``k`` days each of a fixed number of meters."""
    first = Window.partitionBy("meter_id").orderBy("date")
    some = curves.select("meter_id").distinct().orderBy(F.xxhash64("meter_id")).limit(PILOT_METERS)
    chosen = curves.join(F.broadcast(some), "meter_id").withColumn("n", F.row_number().over(first)).where(F.col("n") <= k)
    found = chosen.select("meter_id", "date", "curve").toArrow().combine_chunks()
    return Days.of(*(found[c].combine_chunks() for c in ("meter_id", "date", "curve")))


def blocks(curves: DataFrame, k: int) -> DataFrame:
    """One row per block: its days end to end, the limit of each day's search and bounds by hour.

    ``curves`` comes from ``day_curves`` and is read several times, so callers store it.
    """
    pilot = _pilot(curves, k)
    one = pa.schema([("block", pa.int64()), ("n", pa.int64()), ("meters", pa.list_(pa.int64())), ("dates", pa.list_(pa.date32()))])
    for name in ("curves", "limits", "low", "high"):
        one = one.append(pa.field(name, pa.list_(pa.float64())))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("place").combine_chunks()
        days = Days.of(*(table[c].combine_chunks() for c in ("meter_id", "date", "curve")))
        limits = _limits(days, pilot, k)
        row = {"block": table["block"][0].as_py(), "n": len(limits), "meters": days.meters, "dates": table["date"].to_pylist()}
        row |= {"curves": days.curves.ravel(), "limits": limits, "low": days.curves.min(axis=0), "high": days.curves.max(axis=0)}
        return pa.Table.from_pylist([row], one)

    shape = "block long, n long, meters array<long>, dates array<date>, curves array<double>, limits array<double>, low array<double>, high array<double>"
    # Few bytes take long to compare: each block has its own task, however small.
    n_blocks = -(-curves.count() // BLOCK_DAYS)
    return _blocks(curves).repartition(max(n_blocks, 1), "block").groupBy("block").applyInArrow(pack, shape)


def _around(values: Column, best) -> Column:
    """At each hour, the best value within reach."""
    hours = F.sequence(F.lit(0), F.lit(HOURS - 1))
    return F.transform(hours, lambda h: best(F.slice(values, F.greatest(h - REACH + 1, F.lit(1)), F.least(h, F.lit(REACH)) + REACH + 1)))


def block_pairs(packed: DataFrame) -> DataFrame:
    """Pairs of blocks (a, b) of which b may hold a day nearer to one of a than those known.

    The peaks of two days differ by no more than their distance, so blocks meet by steps of peak power.
    Then the bounds of all hours decide.
    """
    summary = packed.select("block", "n", "low", "high", F.array_max("limits").alias("limit"))
    # The peak of a block's days lies between the highest of its lowest values and its highest value.
    least, most = F.array_max("low"), F.array_max("high")
    top = F.lit(packed.agg(F.max(most)).first()[0] or 0.0)

    def steps(low: Column, high: Column) -> Column:
        return F.explode(F.sequence(*(F.floor(F.greatest(F.least(x, top), F.lit(0.0)) / PEAK_STEP_KW).cast("int") for x in (low, high))))

    a = summary.select(*[F.col(c).alias(f"a_{c}") for c in summary.columns], steps(least - F.col("limit"), most + F.col("limit")).alias("step"))
    b = summary.select(
        F.col("block").alias("b_block"),
        F.col("n").alias("b_n"),
        _around(F.col("low"), F.array_min).alias("b_low"),
        _around(F.col("high"), F.array_max).alias("b_high"),
        steps(least, most).alias("step"),
    )
    apart = F.zip_with("a_low", "b_high", lambda x, y: F.greatest(x - y, F.lit(0.0)))
    below = F.zip_with("b_low", "a_high", lambda x, y: F.greatest(x - y, F.lit(0.0)))
    bound = F.aggregate(F.zip_with(apart, below, lambda x, y: x + y), F.lit(0.0), lambda s, x: s + x)
    met = a.join(b, "step").where(bound <= F.col("a_limit") + ROUNDING)
    return met.select(F.col("a_block").alias("a"), F.col("b_block").alias("b"), F.col("a_n") * F.col("b_n")).toDF("a", "b", "n_pairs").distinct()


def similar_days(packed: DataFrame, pairs: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` nearest days of other meters for every day, with distance and rank.

    ``packed`` comes from ``blocks``, ``pairs`` from ``block_pairs``; both are stored by the caller. Equal
    distances are ordered by meter, then date. A task compares two blocks at a time, for the days of both.
    """
    either = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    n_tasks = max(1, min(pairs.count(), MAX_TASKS))
    columns = ("meters", "dates", "curves", "limits")

    def side(name: str) -> GroupedData:
        joined = either.join(packed.select(F.col("block").alias(name), *columns), name)
        # Aliases keep the columns of both sides apart.
        own = joined.select(*[F.col(c).alias(c) for c in ("a", "b", *columns)])
        return own.repartition(n_tasks, "a", "b").groupBy("a", "b")

    def unpacked(table: pa.Table) -> tuple[Days, np.ndarray]:
        meters, dates, curves, limits = (table[c].combine_chunks() for c in columns)
        return Days.of(meters.flatten(), dates.flatten(), curves), np.asarray(limits.flatten())

    def rows(days: Days, others: Days, day: np.ndarray, other: np.ndarray, distance: np.ndarray) -> pa.Table:
        day, other, distance = nearest(day, other, distance, others, k)
        dates = [pa.array(x.astype(np.int32)).cast(pa.date32()) for x in (days.dates[day], others.dates[other])]
        return pa.table(
            [pa.array(days.meters[day]), dates[0], pa.array(others.meters[other]), dates[1], pa.array(distance)],
            names=["meter_id", "date", "other_meter_id", "other_date", "distance"],
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        same = left["a"][0] == left["b"][0]
        (days, limits), (others, other_limits) = unpacked(left), unpacked(right)
        day, other, distance = close_pairs(days, others, limits, other_limits)
        found = rows(days, others, day, other, distance)
        return found if same else pa.concat_tables([found, rows(others, days, other, day, distance)])

    found = side("a").cogroup(side("b")).applyInArrow(search, NEIGHBOURS)
    order = Window.partitionBy("meter_id", "date").orderBy("distance", "other_meter_id", "other_date")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("meter_id", "date", "rank", "other_meter_id", "other_date", "distance")


def searched_share(packed: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row: pairs of days in all, and in the pairs of blocks that had to be searched."""
    total = F.lit(packed.agg(F.sum("n")).first()[0] or 0).cast("long")
    return pairs.agg((total * total).alias("n_pairs"), F.coalesce(F.sum("n_pairs"), F.lit(0)).alias("n_searched"))
