"""Groups of households with a similar shape of the day, by k-means over scaled hourly profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterframe.functions.calendar import hour_of_day
from meterframe.operators.rollups import POWER, timed

MOST_ITERATIONS = 300
MOST_STARTS = 20


def load_profiles(clean: DataFrame) -> DataFrame:
    """Each meter's 24 mean powers by hour of day, scaled to 0-1.

    ``profile`` is NULL if an hour has no value or all hours are equal. One aggregation with a mean for
    every hour, so a busy meter is reduced before the shuffle.
    """
    hour = hour_of_day("datetime")
    means = F.array(*[F.avg(F.when(hour == h, F.col(POWER))) for h in range(24)])
    kw = timed(clean).groupBy("meter_id").agg(means.alias("kw"))
    low, high = F.array_min("kw"), F.array_max("kw")
    full = F.forall("kw", lambda x: x.isNotNull()) & (high > low)
    return kw.select("meter_id", F.when(full, F.transform("kw", lambda x: (x - low) / (high - low))).alias("profile"))


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """``(members, clusters)`` of stored profiles.

    ``members`` has meter_id, cluster and the distance to its centre, both NULL without a profile.
    ``clusters`` has each cluster's number of meters and its centre, the members' mean profile. With
    fewer than ``k`` different profiles, each is a cluster.
    """
    # Equal profiles count as one weighted point, so k random starting points are k different ones.
    points = profiles.where("profile IS NOT NULL").groupBy("profile").agg(F.count(F.lit(1)).cast("double").alias("n"))
    points = points.withColumn("point", array_to_vector("profile")).cache()
    wanted = min(k, points.count())
    placed = points.select("profile", F.lit(None).cast("int").alias("cluster"))
    if wanted == 1:
        placed = points.select("profile", F.lit(0).alias("cluster"))
    elif wanted > 1:
        # A cluster can lose all members on the way; another start then gives all k.
        for start in range(seed, seed + MOST_STARTS):
            means = KMeans(k=wanted, seed=start, initMode="random", maxIter=MOST_ITERATIONS, tol=0.0, featuresCol="point", weightCol="n", predictionCol="cluster")
            model = means.fit(points)
            if sum(size > 0 for size in model.summary.clusterSizes) == wanted:
                break
        else:
            raise RuntimeError(f"no start of {MOST_STARTS} gave {wanted} clusters with members")
        placed = model.transform(points).select("profile", "cluster")
    grouped = profiles.join(placed, "profile", "left")
    centre = F.array(*[F.avg(F.col("profile")[h]) for h in range(24)])
    clusters = grouped.where("cluster IS NOT NULL").groupBy("cluster").agg(F.count(F.lit(1)).alias("n_meters"), centre.alias("centre"))
    squares = F.zip_with("profile", "centre", lambda x, y: (x - y) * (x - y))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    members = grouped.join(clusters, "cluster", "left").select("meter_id", "cluster", distance.alias("distance"))
    return members, clusters
