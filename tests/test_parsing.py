"""Parsing rules of delivered text, cell by cell. All values are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterframe.functions.parsing import measure_class, parse_date, parse_datetime, parse_measure, undated_reason
from meterframe.operators.quality import invalid_measure_counts
from tests.fixtures import raw_frame, raw_row

DATES = [
    ("5/4/2023", dt.date(2023, 4, 5)),
    ("05/04/2023", dt.date(2023, 4, 5)),
    ("29/2/2024", dt.date(2024, 2, 29)),
    ("31/2/2023", None),
    ("29/2/2023", None),
    ("0/1/2022", None),
    ("1/13/2022", None),
    ("2023-04-05", None),
    ("1/1/23", None),
    ("1/1/12345", None),
    (" 5/4/2023", None),
    ("?", None),
    ("", None),
    (None, None),
]

TIMES = [
    ("7:15:00", dt.datetime(2023, 4, 5, 7, 15)),
    ("07:15:00", dt.datetime(2023, 4, 5, 7, 15)),
    ("0:00:00", dt.datetime(2023, 4, 5, 0, 0)),
    ("23:59:59", dt.datetime(2023, 4, 5, 23, 59, 59)),
    ("25:00:00", None),
    ("24:00:00", None),
    ("12:60:00", None),
    ("7:15:60", None),
    ("7:5:00", None),
    ("noon", None),
    ("?", None),
    ("", None),
    (None, None),
]

MEASURES = [
    ("1.250", 1.25, "valid"),
    (" 1.250 ", 1.25, "valid"),
    ("-1.000", -1.0, "valid"),
    ("+.5", 0.5, "valid"),
    ("5.", 5.0, "valid"),
    ("1e3", 1000.0, "valid"),
    ("2.5E-1", 0.25, "valid"),
    ("1,250", None, "junk"),
    ("1.2.3", None, "junk"),
    ("ERR", None, "junk"),
    ("#N/A", None, "junk"),
    ("--", None, "junk"),
    ("n/a", None, "junk"),
    ("inf?", None, "junk"),
    ("Infinity", None, "junk"),
    ("1e999", None, "junk"),
    ("1.5d", None, "junk"),
    ("0x1p3", None, "junk"),
    ("\x011.5", None, "junk"),
    ("1.5\n", 1.5, "valid"),
    ("1.5\u2028", None, "junk"),
    ("NaN", None, "nan"),
    (" nan ", None, "nan"),
    ("NAN", None, "nan"),
    ("?", None, "missing"),
    (" ? ", None, "missing"),
    ("", None, "missing"),
    (None, None, "missing"),
]


def test_parse_date(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = [r.d for r in df.select(parse_date("t").alias("d")).collect()]
    assert got == [d for _, d in DATES]


def test_parse_datetime(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
    got = df.select(parse_datetime(F.lit(dt.date(2023, 4, 5)), F.col("t")).alias("ts")).collect()
    assert [r.ts for r in got] == [v for _, v in TIMES]
    assert dict(df.select(parse_datetime(F.lit(None).cast("date"), F.col("t")).alias("ts")).dtypes)["ts"] == "timestamp_ntz"


@pytest.mark.parametrize("text,value,cls", MEASURES)
def test_measure(spark, text, value, cls):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(parse_measure("t").alias("v"), measure_class("t").alias("c")).first()
    assert row.v == value and row.c == cls


def test_counts_of_odd_cells(spark):
    cells = ["1.5", "1.5", None, "", " ? ", " NaN\t", "1,5", "  1,5 kW ", "1e999", "\u00a0"]
    raw = raw_frame(spark, [raw_row("?", None, cell, "x" if cell is None else "2") for cell in cells])
    counts = {r.metric: tuple(r)[1:] for r in invalid_measure_counts(raw).collect()}
    # Valid, missing, NaN, junk, longest junk.
    assert counts["global_active_power"] == (2, 3, 1, 4, 6)
    assert counts["global_reactive_power"] == (9, 0, 0, 1, 1)
    assert counts["voltage"] == (0, 10, 0, 0, None)
    assert {tuple(r)[1:] for r in invalid_measure_counts(raw.limit(0)).collect()} == {(0, 0, 0, 0, None)}


def test_undated_reason(spark):
    df = spark.createDataFrame([("?",), (" ",), (None,), ("31/2/2023",), ("2023-04-05",), ("1/1/2020",)], "t string")
    assert [r.r for r in df.select(undated_reason("t").alias("r")).collect()] == [
        "missing",
        "missing",
        "missing",
        "invalid",
        "invalid",
        None,
    ]
