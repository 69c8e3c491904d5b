"""Delivered text files: declared-schema reading and layout validation. Files are made up here."""

import contextlib
import datetime as dt
import io
import os

from meterframe.schema import RAW_COLUMNS
from meterframe.sources.raw import read_household_text, read_raw_text

HEADER = ";".join(RAW_COLUMNS)


def line(meter, date_text, time_text, power, batch, received="2021-01-02 03:04:05.123456"):
    return f"{meter};9;{date_text};{time_text};{power};0.1;230;1;0;0;0;{batch};{received}"


def write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_read_keeps_text_and_quotes(spark, workdir):
    write(
        workdir,
        "a.csv",
        [
            HEADER,
            line(1, "1/1/2021", "0:00:00", " 1.5 ", '"b;1"'),
            line(1, "1/1/2021", "0:01:00", "", "b1"),
            '1;9;1/1/2021;0:02:00;"a;b";0.1;230;1;0;0;0;"multi\nline";2021-01-02 03:04:05.000001',
        ],
    )
    write(workdir, "b.csv", [HEADER, line(2, "?", "noon", "ERR", "b2")])
    rows = read_raw_text(spark, workdir).orderBy("meter_id", "time_text").collect()
    assert len(rows) == 4
    assert rows[0].global_active_power == " 1.5 " and rows[0].batch_id == "b;1"
    assert rows[1].global_active_power is None
    assert rows[2].global_active_power == "a;b" and rows[2].batch_id == "multi\nline"
    assert rows[2].received_at == dt.datetime(2021, 1, 2, 3, 4, 5, 1)
    assert rows[3].date_text == "?"


def plan_of_large_inputs(spark, build):
    """The physical plan when Spark takes no table for small enough to be sent to every task by itself."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        printed = io.StringIO()
        with contextlib.redirect_stdout(printed):
            build().explain()
        return printed.getvalue()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_household_readings_stay_where_they_are_read(spark, workdir):
    write(workdir, "a.csv", ["Date;Time;a;b;c;d;e;f;g", "1/1/2021;0:00:00;1;1;1;1;1;1;1"])
    files = spark.createDataFrame([(os.path.join(workdir, "a.csv"), 7)], "path string, meter_id long")
    assert "Exchange hashpartitioning" not in plan_of_large_inputs(spark, lambda: read_household_text(spark, workdir, files))
    assert [r.meter_id for r in read_household_text(spark, workdir, files).collect()] == [7]


def test_household_files_with_odd_names(spark, workdir):
    names = ["plain.csv", "a b.csv", "a+b.csv", "100%.csv", "a%20b.csv", "año=1/ä ö.csv"]
    for k, name in enumerate([*names, "unnamed.csv"]):
        path = os.path.join(workdir, "in", name)
        write(os.path.dirname(path), os.path.basename(path), ["Date;Time;a;b;c;d;e;f;g", f"1/1/2021;0:00:00;{k};?;;1;1;1;1"])
    given = [(os.path.join(workdir, "in", name), k) for k, name in enumerate(names)]
    # The last file has two meters; a NULL path and an unknown one name no file.
    files = spark.createDataFrame([*given, (given[-1][0], 9), (None, 10), ("", 11)], "path string, meter_id long")
    rows = read_household_text(spark, os.path.join(workdir, "in"), files).collect()
    assert sorted((r.meter_id, r.global_active_power) for r in rows) == [(0, "0"), (1, "1"), (2, "2"), (3, "3"), (4, "4"), (5, "5"), (9, "5")]
    assert {(r.global_reactive_power, r.voltage) for r in rows} == {(None, None)}


def test_a_line_has_its_address_worked_out_once(spark, workdir):
    write(workdir, "a.csv", ["Date;Time;a;b;c;d;e;f;g", "1/1/2021;0:00:00;1;1;1;1;1;1;1"])
    files = spark.createDataFrame([(os.path.join(workdir, "a.csv"), 7)], "path string, meter_id long")
    assert plan_of_large_inputs(spark, lambda: read_household_text(spark, workdir, files)).count("UrlCodec.decode") == 1
