"""Runs of large appliances found in the power of the main meter alone.

An appliance that starts raises the power by its own and lowers it by as much when it stops. Rises and
falls of similar size are paired. Where a household has sub-metered circuits, these show how many pairs
are real.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterframe.operators.rollups import POWER
from meterframe.operators.usage import RUN_GAP_SECONDS
from meterframe.schema import ZONES

RUNS = "meter_id long, started_at timestamp_ntz, ended_at timestamp_ntz, power_kw double, zone string"
# A circuit confirms a run if it takes up and gives back at least this share of the run's power.
CONFIRMED_SHARE = 0.5


def power_steps(readings: DataFrame, min_kw: float) -> DataFrame:
    """Changes of at least ``min_kw`` between readings at most a minute apart, with the stretch they are in.

    ``readings`` has one row per meter and time. Each step also has the time of the reading before it and
    how much each sub-metered circuit changed, in kW.
    """
    in_order = Window.partitionBy("meter_id").orderBy("datetime")
    gap = F.col("datetime") - F.lag("datetime").over(in_order)
    near = F.coalesce(gap <= F.make_dt_interval(secs=F.lit(RUN_GAP_SECONDS)), F.lit(False))
    circuits = [((F.col(c) - F.lag(c).over(in_order)) * 0.06).alias(zone) for zone, c in ZONES]
    rows = readings.where(F.col(POWER).isNotNull()).select(
        "meter_id",
        "datetime",
        F.lag("datetime").over(in_order).alias("before"),
        F.when(near, F.round(F.col(POWER) - F.lag(POWER).over(in_order), 6)).alias("step"),
        (~near).cast("int").alias("begins"),
        *circuits,
    )
    return rows.withColumn("stretch", F.sum("begins").over(in_order)).where(F.abs("step") >= min_kw).drop("begins")


def pair_steps(steps: list[float], stretches: list[int], tolerance: float) -> list[tuple[int, int]]:
    """Positions of a rise and its fall: each fall takes the latest free rise of about its size in its stretch.

    Free rises are kept by order of magnitude, so a fall is compared with few of them.
    """
    free: dict[int, list[int]] = defaultdict(list)
    pairs = []

    def size_class(kw: float) -> int:
        return math.floor(math.log(kw) / max(tolerance, 0.01))

    for at, step in enumerate(steps):
        if at and stretches[at] != stretches[at - 1]:
            free.clear()
        if step > 0:
            free[size_class(step)].append(at)
            continue
        found = None
        # The bounds are a little wider than the tolerance; the exact rule decides.
        for k in range(size_class(-step / (1 + tolerance) * 0.999), size_class(-step / (1 - tolerance) * 1.001) + 1):
            for place in range(len(free[k]) - 1, -1, -1):
                rise = free[k][place]
                if found and rise < found[0]:
                    break
                if round(abs(steps[rise] + step), 6) <= round(tolerance * steps[rise], 6):
                    found = (rise, k, place)
                    break
        if found:
            pairs.append((found[0], at))
            del free[found[1]][found[2]]
    return pairs


def main_meter_runs(readings: DataFrame, min_kw: float = 0.5, tolerance: float = 0.1) -> DataFrame:
    """One row per pair of steps, with the circuit that confirms it (NULL if none does).

    A task pairs the steps of one meter, which are far fewer than its readings.
    """
    if not (min_kw > 0 and 0 <= tolerance < 1):
        raise ValueError("min_kw must be positive and tolerance from 0 up to 1")
    zones = [zone for zone, _ in ZONES]

    def pair(steps: pd.DataFrame) -> pd.DataFrame:
        steps = steps.sort_values("datetime")
        pairs = pair_steps(steps["step"].tolist(), steps["stretch"].tolist(), tolerance)
        rises, falls = (steps.iloc[[p[k] for p in pairs]].reset_index(drop=True) for k in (0, 1))
        # What the circuit took up at the rise and gave back at the fall, whichever is less.
        shared = rises[zones].combine(-falls[zones], lambda a, b: a.where(a < b, b)).fillna(0.0).astype(float)
        found = pd.DataFrame({"meter_id": rises["meter_id"], "started_at": rises["datetime"], "ended_at": falls["before"], "power_kw": rises["step"]})
        best = shared.idxmax(axis=1) if len(shared) else pd.Series(dtype=object)
        found["zone"] = best.where(shared.max(axis=1) >= CONFIRMED_SHARE * found["power_kw"], None)
        return found

    return power_steps(readings, min_kw).groupBy("meter_id").applyInPandas(pair, RUNS)


def confirmation(runs: DataFrame) -> DataFrame:
    """How many runs each circuit confirms, and their share of all; zone NULL counts those without one."""
    counts = runs.groupBy("zone").agg(F.count(F.lit(1)).alias("n_runs"), F.avg("power_kw").alias("mean_kw"))
    return counts.withColumn("share", F.col("n_runs") / F.sum("n_runs").over(Window.partitionBy()))
