"""Fixed phrases against a plain count of all word sequences. Texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from meterframe.llm import collocations
from meterframe.llm.collocations import FrequentPhrases, PhraseTrie, best_of_each_language, count_phrases, find_collocations

SHAPE = "doc_id long, text string, lang string, n int"


def expected(rows, least, percent=80):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\v\f\r]", text or ""):
            words = [w for w in re.sub("[A-Z]", lambda m: m[0].lower(), piece).replace("\t", " ").split(" ") if w]
            totals[lang] += len(words)
            counts[lang].update(" ".join(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = set()
    for lang, count in counts.items():
        frequent = {tuple(p.split(" ")): n for p, n in count.items() if n >= least and " " in p}
        for phrase, a in frequent.items():
            around = [n for p, n in frequent.items() if len(p) > len(phrase) and f" {' '.join(phrase)} " in f" {' '.join(p)} "]
            if any(100 * n >= percent * a for n in around):
                continue
            parts = [(count[" ".join(phrase[:k])], count[" ".join(phrase[k:])]) for k in range(1, len(phrase))]
            left, right = min(parts, key=lambda x: 2_000_000 * a // (x[0] + x[1]))
            out.add((lang, " ".join(phrase), a, left, right, totals[lang], 2_000_000 * a // (left + right)))
    return out


def made_up_rows():
    rng = random.Random(3)
    words = ["New", "york", "CITY", "of", "the", "Ämter", "a", "river"]
    rows = []
    for i in range(60):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", " new york city "]) for _ in range(40))
        rows.append((i, text, rng.choice(["en", "de", None, "und"]), i))
    return [*rows, rows[0], (99, None, "en", 1), (100, "", None, 1), (101, " . ", "fr", None)]


def test_phrases_equal_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SHAPE).repartition(5)
    got = find_collocations(docs, least=8).collect()
    assert {tuple(r) for r in got} == expected(rows, 8)
    assert len(got) == len(expected(rows, 8)) > 20
    assert find_collocations(docs.limit(0)).count() == 0


def test_spilled_runs_and_a_full_filter_change_nothing(spark):
    docs = spark.createDataFrame(made_up_rows(), SHAPE).coalesce(1).selectExpr("coalesce(lang, 'und') AS lang", "text")
    counts = {tuple(r) for r in count_phrases(docs, range(1, 3)).collect()}
    assert {tuple(r) for r in count_phrases(docs, range(1, 3), most_held=5).collect()} == counts
    words = spark.createDataFrame([c for c in counts if " " not in c[1]], "lang string, phrase string, n long")
    full = FrequentPhrases(words, size=1 << 15)
    full._bytes[:] = 255
    for known in (full, FrequentPhrases(words)):
        assert {tuple(r) for r in count_phrases(docs, range(2, 3), known, 1).collect()} == {c for c in counts if " " in c[1]}
    none = FrequentPhrases(words.limit(0))
    assert count_phrases(docs, range(2, 3), none, 1).count() == 0


def test_trie_holds_every_count_once(monkeypatch):
    monkeypatch.setattr(collocations, "BURST", 20)
    rng = random.Random(1)
    phrases = [" ".join(rng.choice("abcdefghij") for _ in range(rng.choice([2, 3, 4]))) for _ in range(5000)]
    trie, left = PhraseTrie(), Counter()
    for i in range(0, 5000, 500):
        trie.add(phrases[i : i + 500], [1] * 500)
        if i % 1000 == 0:
            for run in trie.spill(100):
                assert [p for p, _ in run] == sorted({p for p, _ in run})
                left.update(dict(run))
            assert len(trie) <= 100
    assert trie.own
    for run in trie.spill(0):
        left.update(dict(run))
    assert len(trie) == 0 and left == Counter(phrases)


def test_ranks_break_ties_by_count_then_phrase(spark):
    rows = [("en", "b c", 5, 9), ("en", "a c", 5, 9), ("en", "z", 6, 9), ("en", "y", 1, 10), ("de", "x", 1, 1)]
    best = best_of_each_language(spark.createDataFrame(rows, "lang string, phrase string, a long, score long"), 3)
    assert sorted((r.lang, r["rank"], r.phrase) for r in best.collect()) == [("de", 1, "x"), ("en", 1, "y"), ("en", 2, "z"), ("en", 3, "a c")]
