"""The command line runs the stored-table jobs end to end."""

import json
import os

from meterframe.__main__ import main
from tests.conftest import sf_dir


def test_clean_report_and_trend(spark, workdir, capsys):
    raw = os.path.join(sf_dir("sf0.001"), "raw_readings.parquet")
    clean = os.path.join(workdir, "clean")
    main(["clean", raw, clean])
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert counts["rows_written"] == spark.read.parquet(clean).count() and counts["rows_undated"] > 0
    main(["report", "weekday", clean, os.path.join(workdir, "weekday")])
    assert spark.read.parquet(os.path.join(workdir, "weekday")).count() == 7
    main(["trend", clean, os.path.join(workdir, "csv")])
    scores = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert scores["n_test"] == spark.read.option("header", "true").csv(os.path.join(workdir, "csv")).count()
