"""Quality, toxicity, vector search and URL filters. Insults, labels and addresses are made up for the tests."""

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterframe.llm import quality_model, quality_rules, queries, toxicity
from meterframe.llm.tables import load
from meterframe.llm.url_filters import filter_captures
from meterframe.llm.vector_search import top_k
from meterframe.llm.words import pieces


def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def held_out(spark, scored, label):
    labels = load(spark, tables(), "labels").where(F.col(label).isNotNull())
    return scored.where("held_out").join(labels, "doc_id").select("score", "predicted", F.col(label).alias("label")).toPandas()


def test_quality_model_on_held_out_documents(spark):
    rows = held_out(spark, queries.score_quality(spark, tables()), "quality")
    order = rows.score.rank()
    good = rows.label == 1
    auc = (order[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert auc > 0.98
    assert (rows.predicted == rows.label).mean() > 0.97


def test_toxicity_on_held_out_documents(spark):
    rows = held_out(spark, queries.score_toxicity(spark, tables()), "toxic")
    assert rows.predicted[rows.label == 1].mean() > 0.8
    assert rows.predicted[rows.label == 0].mean() < 0.01


def test_models_without_examples():
    model = quality_model.fit(pa.array([], pa.string()), np.zeros(0))
    assert all(0 <= s <= 1 for s in model.score(pa.array([None, "", "some text"])))
    assert len(toxicity.learn(pa.array([], pa.string()), np.zeros(0)).hashes) > 50


def test_clauses_weigh_targets_denial_and_reports(spark):
    lexicon = toxicity.learn(pa.array([], pa.string()), np.zeros(0))
    texts = ["You are an idiot.", "What an idiot.", "You are not an idiot.", "She said: fine. He said idiot.", "I will kill you", "They kill time.", "", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    s = [r.s for r in docs.select("doc_id", toxicity.score(F.col("text"), lexicon).alias("s")).orderBy("doc_id").collect()]
    assert s[0] > s[1] >= 0.5 > s[2]
    assert s[3] < 0.5 < s[4]
    assert s[5:] == [0, 0, 0]


@pytest.mark.parametrize(
    "text, toxic",
    [
        ("You should beat the eggs for two minutes.", False),
        ("We will hang the picture in the hall.", False),
        ("They will kill the process.", False),
        ("He said that you are an idiot.", False),
        ("he said hi and then you are an idiot you worthless scum you moron", True),
        ("You should die.", True),
        ("I am going to hurt all of them.", True),
    ],
)
def test_threats_need_an_object_and_reports_end(text, toxic):
    lexicon = toxicity.learn(pa.array([], pa.string()), np.zeros(0))
    ((_, _, words),) = pieces(pa.array([text]))
    assert (1 - np.exp(-toxicity.evidence(words, lexicon)[0]) >= 0.5) == toxic


def test_quality_of_a_text_depends_on_it_alone():
    texts = ["the river free", "a", "", None, "Ä b", "click here to win now", "the river was calm and the boats came home"]
    model = quality_model.fit(pa.array(texts), np.array([1, 0, 1, 0, 1, 0, 1]))
    alone = [model.score(pa.array([t], pa.string()))[0] for t in texts]
    assert model.score(pa.array(texts)).tolist() == alone
    assert model.score(pa.array(texts[::-1])).tolist() == alone[::-1]


def test_long_texts_are_judged_by_their_worst_passage(spark):
    # 100 made-up clean documents teach that "kill" and "stupid" are common in clean texts.
    lexicon = toxicity.learn(pa.array(["they will kill the stupid process"] * 100), np.zeros(100))
    plain = "The river was calm and the boats came home before dark. " * 10
    abuse = "You are an idiot, you worthless scum. You are vermin, you moron. " * 4
    texts = [
        plain + "The runtime frees memory by garbage collection. " + plain,
        "The runtime frees memory by garbage collection.",
        plain + "It was an ugly house. " + plain,
        (plain + "He felt stupid. ") * 60,
        (plain * 3 + "He called out: you idiot. ") * 30,
        plain * 30 + abuse + plain * 30,
        abuse,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = [r.s for r in docs.select("doc_id", toxicity.score(F.col("text"), lexicon).alias("s")).orderBy("doc_id").collect()]
    assert [s >= 0.5 for s in scores] == [False] * 5 + [True] * 2


def expected_counts(text):
    words = (text or "").encode().split()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    chars = sum(len(w.decode()) for w in words)
    return [len(words), chars, sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)]


def test_quality_counts_match_a_plain_count(spark):
    line = "the cat sat on the mat with a hat"
    texts = [f"{line}\n{line}\n\n \n{line} ", "a b c " * 12, "# $5 é x |", "", None, "\n\n", "x\r\nx\r\nx", line * 40]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, kept string")
    for r in quality_rules.judge(docs).collect():
        counts = [r.verdict[c] for c in quality_rules.COUNTS]
        assert counts == expected_counts(r.text), r.text
        assert r.verdict.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
    assert quality_rules.judge(docs.limit(0)).count() == 0


def prose(words, n):
    """A made-up text of sentences over some words."""
    rng = np.random.default_rng(n)
    return " ".join(" ".join(rng.choice(words.split(), 9)).capitalize() + "." for _ in range(n))


def test_texts_of_other_scripts_are_kept_and_leave_english_alone(spark):
    english = "the of and to a in house water people small river found letter morning street window garden paper simple answer"
    russian = "и в не на что он как дом вода люди река письмо утро улица окно сад бумага ответ простой город"
    texts = [prose(english, 20 + i) for i in range(20)] + [prose(russian, 20 + i) for i in range(10)] + [prose(russian, 3000)]
    junk = [" ".join(w + "###" for w in prose(words, 30).split()) for words in (english, russian)]
    docs = spark.createDataFrame(list(enumerate(texts + junk)), "doc_id long, text string")
    rows = [r.verdict for r in quality_rules.judge(docs).orderBy("doc_id").collect()]
    assert [r.language for r in rows] == ["en"] * 20 + ["unknown"] * 13
    assert [r.kept for r in rows] == [True] * 31 + [False] * 2
    alone = quality_rules.judge(docs.where("doc_id >= 20")).orderBy("doc_id").collect()
    assert [r.verdict.kept for r in alone] == [True] * 11 + [False] * 2


def test_junk_does_not_become_the_norm(spark):
    english = "the of and to a in house water people small river found letter morning street window garden paper simple answer"
    good = [prose(english, 30 + i) for i in range(20)]
    # Made-up junk: English words, but always the same line of figures and marks.
    junk = [f"the {i} of 12,50 - 99,00 (a) to 17:30; in 2024! " * 40 for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(good + junk)), "doc_id long, text string")
    kept = [r.verdict.kept for r in quality_rules.judge(docs).orderBy("doc_id").collect()]
    assert kept == [True] * 20 + [False] * 80


def test_distances_equal_a_plain_calculation():
    rng = np.random.default_rng(6)
    own, reference = rng.integers(0, 9, (20, 5)), rng.integers(0, 9, (20, 5))
    own[0] = 0
    for p, q, d in zip(own, reference, quality_rules.distance(own, reference)):
        if p.sum() == 0:
            assert d == 0
            continue
        p, q = p / p.sum(), q / q.sum()
        terms = [x * np.log2(x / ((x + y) / 2)) for a, b in ((p, q), (q, p)) for x, y in zip(a, b) if x > 0]
        assert d == pytest.approx(np.sqrt(sum(terms) / 2))


def test_top_k_matches_a_full_scan(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(0, 0.2, (300, 8)), 1)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(300, None, 0), (301, [1.0, None], 0), (302, [float("nan")] * 8, 0), (303, [float("inf")] * 8, 0), (None, [1.0] * 8, 0), rows[5]]
    found = top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int"), F.col("vec_id") % 20 == 0, k=7)
    whole = np.floor(64 * vectors.astype(np.float32).astype(float))
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}
    assert len(got) == 15 * 7
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:7]
        assert [got[q, k + 1] for k in range(7)] == [(i, int(scores[i])) for i in best]


def test_rules_cover_paths_of_any_depth(spark):
    since = dt.datetime(2024, 1, 1)
    rules = ["deep.example/a/b/c/d", "deep.example/a/b/c/d/e/f/g", "flat.example"]
    asked = [
        ("http://deep.example/a/b/c", None),
        ("http://deep.example/a/b/c/d?x=/e", rules[0]),
        ("http://deep.example//a/b/c/d/x.html", rules[0]),
        ("http://deep.example/a/b/c/d/e/f/g/h/i", rules[1]),
        ("http://deep.example/a/b/c/dd", None),
        ("http://flat.example/a/b/c/d/e/f/g/h/i/j", rules[2]),
    ]
    captures = spark.createDataFrame([(i, u, since) for i, (u, _) in enumerate(asked)], "id int, url string, fetched_at timestamp")
    listed = spark.createDataFrame([(r, "spam", since, True) for r in rules], "rule string, category string, dated timestamp, listed boolean")
    assert [r.rule for r in filter_captures(captures, listed).orderBy("id").collect()] == [rule for _, rule in asked]
    assert not filter_captures(captures, listed.limit(0)).where("blocked").count()


def test_urls_are_judged_by_the_list_of_their_day(spark):
    def day(n):
        return dt.datetime(2024, 1, n)

    entries = [("Bad.example", "spam", day(5), True), ("bad.example", "spam", day(10), False), ("ok.example/ads", "ads", day(1), True), (None, "x", day(1), True)]
    asked = [
        ("http://www.bad.example/x?y=1", day(4), None), ("http://www.BAD.example:80/x", day(5), "bad.example"),
        ("https://bad.example", day(9), "bad.example"), ("https://bad.example/", day(10), None),
        ("http://notbad.example/", day(6), None), ("http://ok.example/ads/1.html", day(6), "ok.example/ads"),
        ("http://ok.example/adsense", day(6), None), (None, day(6), None), ("http://bad.example", None, None), ("", day(6), None),
    ]
    captures = spark.createDataFrame([(i, u, t, "old") for i, (u, t, _) in enumerate(asked)], "id int, url string, fetched_at timestamp, rule string")
    listed = spark.createDataFrame(entries, "rule string, category string, dated timestamp, listed boolean")
    found = filter_captures(captures, listed).orderBy("id").collect()
    assert [r.rule for r in found] == [rule for _, _, rule in asked]
    assert all(r.blocked == (r.rule is not None) for r in found)
