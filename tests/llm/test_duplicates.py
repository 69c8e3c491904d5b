"""Near duplicates and repeated passages against brute force. All texts are made up for the tests."""

import random

from meterframe.llm import near_duplicates
from meterframe.llm.components import roots
from meterframe.llm.near_duplicates import find_groups, keep_one
from meterframe.llm.passages import remove_repeats

SCHEMA = "doc_id long, text string, group string, row string"


def family(seed, copies, length=90, edits=8):
    """A text with copies that each have a few words replaced."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(5000)}" for _ in range(length)]
    out = [base]
    for _ in range(copies):
        words = list(base)
        for _ in range(rng.randrange(edits)):
            words[rng.randrange(length)] = f"x{rng.randrange(40)}"
        out.append(words[rng.randrange(3) :])
    return [" ".join(w) for w in out]


def corpus():
    texts = [*family(1, 60), *family(2, 12), *family(3, 5, length=12, edits=2)]
    shared = " ".join(f"s{i}" for i in range(70))
    texts += [f"{family(k, 0, 40)[0]}\n{shared} {family(k + 50, 0, 30)[0]}" for k in range(10, 22)]
    texts += [texts[0], texts[0].upper(), "", None, "one two", "ONE  two", "one two three", " \n ", "é" * 3, "a " * 200]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    random.Random(5).shuffle(rows)
    return [*rows, rows[0], (None, texts[0], None, None), (None, "lonely text without an id", None, None)]


def shingles(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected_groups(rows):
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, r in zip(group, rows):
        if r[0] is not None:
            least[g] = min(least.get(g, r[0]), r[0])
    return sorted(((r[0], len(s), least.get(g) if s else r[0]) for r, s, g in zip(rows, sets, group)), key=str)


def test_groups_match_brute_force(spark):
    rows = corpus()
    found = find_groups(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "n_shingles", "component_id")
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected_groups(rows)


def test_borderline_copies_leave_few_pairs(spark, monkeypatch):
    # Most copies are just too far from their source, and since replacements recur, no n-gram is rare.
    rows = [(i, t, None, None) for i, t in enumerate(family(4, 300, length=200, edits=20))]
    compared = []

    def count(pairs, *others):
        compared.append(pairs.count())
        return compare(pairs, *others)

    compare = near_duplicates._compare
    monkeypatch.setattr(near_duplicates, "_compare", count)
    found = find_groups(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "n_shingles", "component_id")
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected_groups(rows)
    assert sum(compared) < 300 * 300 / 2 / 10


def test_one_of_each_group_stays(spark):
    rows = corpus()
    kept = keep_one(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "group", "row"]
    groups = {r[2] for r in expected_groups(rows) if r[1] and r[2] is not None}
    named = [r.doc_id for r in kept.collect() if r.doc_id is not None and shingles(r.text)]
    assert sorted(named) == sorted(groups)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert find_groups(none).count() == 0
    assert remove_repeats(none).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (2, 1)]
    found = {r.node: r.root for r in roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, **{k: 100 for k in range(101, 130)}}


def expected_cut(rows, length):
    def order(doc_id):
        return 1 << 63 if doc_id is None else doc_id

    words = [(r[0], (r[1] or "").encode().split()) for r in rows]
    first = {}
    for doc_id, w in words:
        for i in range(len(w) - length + 1):
            key = tuple(w[i : i + length])
            first[key] = min(first.get(key, 1 << 64), order(doc_id))
    out = []
    for doc_id, w in words:
        gone = set()
        for i in range(len(w) - length + 1):
            if first[tuple(w[i : i + length])] < order(doc_id):
                gone.update(range(i, i + length))
        out.append((doc_id, len(w), len(gone), [x.decode() for i, x in enumerate(w) if i not in gone]))
    return sorted(out, key=str)


def test_repeated_passages_match_brute_force(spark):
    rows = corpus()
    for length in (50, 12):
        cut = remove_repeats(spark.createDataFrame(rows, SCHEMA), length=length).select("doc_id", "cut.*").collect()
        found = sorted(((r.doc_id, r.n_words, r.n_removed, [w.decode() for w in r.text.encode().split()]) for r in cut), key=str)
        assert found == expected_cut(rows, length)


def test_white_space_between_kept_words_stays(spark):
    shared = " ".join(f"s{i}" for i in range(12))
    rows = [(1, shared), (2, f"a\t b\n{shared}  c\n\nd ")]
    cut = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=10).where("doc_id = 2")
    assert cut.first()["cut"]["text"] == "a\t b\nc\n\nd "
