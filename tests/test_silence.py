"""Alarms for silent meters, with readings arriving late and out of order. Readings are made up for the tests."""

import datetime as dt
import os
import random

from meterframe.plans.streams import run
from meterframe.streaming import silence

CLEAN = "meter_id long, datetime timestamp_ntz"
START = dt.datetime(2024, 5, 1)


def gaps(rows, limit):
    latest = max(at for _, at in rows)
    found = set()
    for meter in {m for m, _ in rows}:
        times = sorted({at for m, at in rows if m == meter})
        found |= {(meter, a, b) for a, b in zip(times, times[1:]) if b - a > dt.timedelta(minutes=limit)}
        if latest - times[-1] > dt.timedelta(minutes=limit):
            found.add((meter, times[-1], None))
    return found


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, CLEAN).coalesce(1).write.mode("append").parquet(folder)


def watch(spark, workdir, limit):
    clean = spark.readStream.schema(CLEAN).option("maxFilesPerTrigger", "1").parquet(os.path.join(workdir, "in"))
    paths = os.path.join(workdir, "alerts"), os.path.join(workdir, "checkpoint")
    run(silence.start_silence_alarms(clean, *paths, limit, {"availableNow": True}))
    return {tuple(r) for r in silence.current_silences(spark, paths[0]).collect()}


def test_silences_equal_a_batch_search_after_every_restart(spark, workdir):
    rng = random.Random(2)
    rows = [(m, START + dt.timedelta(minutes=rng.choice([rng.randrange(600), rng.randrange(4000)]), seconds=m)) for m in range(4) for _ in range(40)]
    rng.shuffle(rows)
    arrived = []
    for part in range(4):
        for piece in (rows[part * 40 : part * 40 + 25], rows[part * 40 + 25 : part * 40 + 40] + rows[:3]):
            deliver(spark, os.path.join(workdir, "in"), piece)
            arrived += piece
        assert watch(spark, workdir, 90) == gaps(arrived, 90)


def test_news_of_one_silence(spark, workdir):
    def at(hour):
        return START + dt.timedelta(hours=hour)

    folder = os.path.join(workdir, "in")
    for rows in ([(1, at(0)), (2, at(0)), (2, at(5))], [(1, at(9))], [(1, at(4))], [(1, at(h)) for h in (1, 2, 3, 5, 6, 7, 8)], [(1, at(0))]):
        deliver(spark, folder, rows)
        watch(spark, workdir, 60)
    news = spark.read.parquet(os.path.join(workdir, "alerts")).where("meter_id = 1").orderBy("epoch", "silent_from").collect()
    hour = {at(h): h for h in range(10)}
    assert [(r.epoch, hour[r.silent_from], hour.get(r.silent_until), r.alert) for r in news] == [
        (0, 0, None, "alarm"),
        (1, 0, 9, "all_clear"),
        (2, 0, 4, "all_clear"),
        (2, 4, 9, "all_clear"),
        (3, 0, None, "withdrawn"),
        (3, 4, None, "withdrawn"),
    ]
