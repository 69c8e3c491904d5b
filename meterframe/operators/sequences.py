"""In which order households use their appliances during a day."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def appliance_sequences(runs: DataFrame, max_length: int = 4, min_share: float = 0.1) -> DataFrame:
    """Orders of circuits that at least ``min_share`` of all meter-days contain.

    ``runs`` comes from ``usage.appliance_runs``. Runs that start at the same time have no order, so they
    form one element of a day's sequence. Other runs may lie between those of a pattern.
    """
    starts = runs.groupBy("meter_id", F.to_date("started_at").alias("date"), "started_at").agg(F.collect_set("zone").alias("zones"))
    in_time = F.array_sort(F.collect_list(F.struct("started_at", "zones")))
    days = starts.groupBy("meter_id", "date").agg(in_time["zones"].alias("sequence")).select("sequence").cache()
    total = days.count()
    # Half a day below the limit, so that rounding doesn't decide; the exact limit follows.
    support = max(min_share * total - 0.5, 0.0) / max(total, 1)
    span = PrefixSpan(minSupport=support, maxPatternLength=max_length, sequenceCol="sequence")
    found = span.findFrequentSequentialPatterns(days)
    days.unpersist()
    one_by_one = F.forall("sequence", lambda zones: F.size(zones) == 1)
    share = F.col("freq") / F.lit(total)
    return found.where(one_by_one & (share >= min_share)).select(
        F.array_join(F.flatten("sequence"), ">").alias("pattern"), F.col("freq").alias("n_days"), share.alias("share")
    )
