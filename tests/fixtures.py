"""Small raw inputs built by the tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from meterframe.schema import RAW_SCHEMA

RECEIVED = dt.datetime(2007, 3, 1, 12, 0, 0)

# Ten dirty lines: a year boundary, padded and unpadded dates, both missing markers, NaN, a junk
# number, an all-missing day (2 January), an absent day (3 January), a bad time, two bad dates
# and a tied peak.
GOLDEN_LINES = """31/12/2006;23:58:00;3.0;0.6;240;12;10;0;20
31/12/2006;23:59:00;6.0;0.0;238;24;20;10;20
1/1/2007;0:00:00;1.5;0.3;242;6;0;0;10
01/01/2007;00:01:00;?;?;?;?;?;?;
1/1/2007;18:00:00;7.5;0.9;236;30;30;20;10
2/1/2007;12:00:00;NaN;?;?;?;?;?;?
4/1/2007;25:00:00;3.0;0.0;240;12;0;0;0
1/2/2007;18:00:00;3.0;0.6;abc;12;0;10;20
31/2/2007;10:00:00;9;9;9;9;9;9;9
?;10:00:00;9;9;9;9;9;9;9"""


def raw_row(date_text, time_text, *measures, meter_id=1, gateway_id=7, batch_id="b1", received_at=RECEIVED):
    vals = list(measures) + [None] * (7 - len(measures))
    return (meter_id, gateway_id, date_text, time_text, *vals, batch_id, received_at)


def golden_raw(spark):
    rows = []
    for line in GOLDEN_LINES.splitlines():
        cells = line.split(";")
        rows.append(raw_row(*cells))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
