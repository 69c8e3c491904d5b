"""Delays are differences of wall-clock times, whatever the session's time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterframe.functions.parsing import parse_date, parse_datetime
from meterframe.operators import quality


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_delay_is_zone_free(spark, zone):
    taken = dt.datetime(2021, 3, 14, 2, 30)
    arrivals = [taken + dt.timedelta(minutes=m) for m in (1440, 1441, 2879)]
    rows = spark.createDataFrame([(1, taken, a) for a in arrivals], "gateway_id long, datetime timestamp_ntz, received_at timestamp_ntz")
    rows = rows.withColumns({"meter_id": F.lit(1), "batch_id": F.lit("b")})
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        late = quality.late_readings(rows).select("delay_minutes").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(r[0] for r in late) == [1441, 2879]


def test_line_break_after_a_time_is_junk(spark):
    rows = spark.createDataFrame([("1/2/2021", "7:15:00"), ("1/2/2021", "7:15:00\n"), ("1/2/2021\n", "7:15:00")], "d string, t string")
    got = rows.select(parse_datetime(parse_date("d"), "t")).collect()
    assert [r[0] is None for r in got] == [False, True, True]
