"""Periodic runs against a search of all periods, on short texts over few words."""

import random

import pytest
from pyspark.sql import functions as F

from meterframe.llm.periodic_runs import with_runs


def all_runs(words):
    """Every maximal stretch of at least six words and four periods, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period - start), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts(n):
    rng = random.Random(5)
    for _ in range(n):
        size, letters = rng.choice([1, 5, 6, 7, 20, 60, 150]), rng.choice(["a", "ab", "abc", "abcdefgh"])
        words = [rng.choice(letters) for _ in range(size)]
        if size > 10 and rng.random() < 0.6:
            at = rng.randrange(size)
            period = rng.randrange(1, 2 + (size - at) // 3)
            words = words[:at] + [words[at + (i - at) % period] for i in range(at, size)]
            words += words[: rng.randrange(size)] if rng.random() < 0.3 else []
        yield words


def test_runs_equal_a_search_of_all_periods(spark):
    texts = list(made_up_texts(1500))
    docs = spark.createDataFrame([(i, "\t".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in with_runs(docs).select("doc_id", "periodic.*").collect():
        words = texts[row.doc_id]
        runs = all_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        assert (row.n_words, row.collapsed) == (len(words), collapsed(words, runs))


def test_long_and_odd_texts(spark):
    long = " ".join(str(i % 30_000) for i in range(150_000))
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n ", "x"), (4, long, "x"), (4, long, "x"), (5, "ü " * 6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, periodic string")
    found = with_runs(docs).select("doc_id", "periodic.*").orderBy("doc_id").collect()
    assert [(r.n_words, r.runs, r.collapsed) for r in found[:3]] == [(0, [], "")] * 3
    assert [[tuple(x) for x in r.runs] for r in found[3:]] == [[(0, 150_000, 30_000)]] * 2 + [[(0, 6, 1)]]
    assert found[5].collapsed == "ü"
    assert with_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("parts", [1, 5])
def test_grouping_of_texts_does_not_matter(spark, parts):
    docs = spark.createDataFrame([(i, "a b a b a b a b c " * (1 + i % 3)) for i in range(40)], "doc_id long, text string")
    got = with_runs(docs.repartition(parts)).select("doc_id", F.size("periodic.runs").alias("n"), F.col("periodic.runs")[0]["length"].alias("l"))
    assert {(r.doc_id % 3, r.n, r.l) for r in got.collect()} == {(0, 1, 8), (1, 2, 8), (2, 3, 8)}
