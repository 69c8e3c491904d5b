"""Token operators against the libraries' own results. All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterframe.llm import byte_bpe, packing, token_files
from meterframe.llm.encoding import read_definition
from meterframe.llm.token_files import EliasFano

SCHEMA = "doc_id long, text string, ids string"


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts():
    rng = random.Random(3)
    parts = ["a", "The", "'s", "é", " ", "  ", "\n", "\t", " ", "　", "\x1c", "12", ".", "!!", "日本", "́", "Σ", "<|endoftext|>", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(300)]
    return [*texts, None, "", "word " * 3000, "x" * 5000, "Σas ΣΑΣ"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_byte_bpe_equals_tiktoken_and_round_trips(docs):
    text = byte_bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.parse_ranks(text), special_tokens={})
    encoded = docs.withColumn("t", byte_bpe.encode(F.col("text"), text))
    for r in encoded.withColumn("back", byte_bpe.decode(F.col("t.ids"), text)).collect():
        ids = own.encode_ordinary(r.text or "")
        assert np.frombuffer(r.t.ids, "<u4").tolist() == ids
        assert bytes(r.back) == (r.text or "").encode()
        data = b"".join(own.decode_single_token_bytes(i) for i in ids)
        ends = np.cumsum([len(own.decode_single_token_bytes(i)) for i in ids]).astype(int)
        begun = [sum((b & 0xC0) != 0x80 for b in data[:e]) for e in ends[:50]]
        assert np.frombuffer(r.t.ends, "<u4")[:50].tolist() == begun


def test_byte_bpe_round_trip_gives_character_ends(docs):
    text = byte_bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    for r in byte_bpe.round_trip(docs, text).collect():
        ends = np.frombuffer(r.ends, "<u4")
        assert len(ends) == len(r.ids) // 4
        assert (np.diff(ends.astype(int)) >= 0).all()
        assert ends[-1:].tolist() == ([len(bytes(r.decoded).decode())] if r.ids else [])


def test_packing_keeps_every_id_once_without_padding(docs):
    path = tokenizer_path("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    rows = packing.pack(docs, read_definition(path), end_id=1, size=64).toPandas()
    for i, text in enumerate(odd_texts()):
        pieces = rows[rows.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(pieces.ids), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert set(pieces.doc_tokens) == {len(ids)}
        assert pieces.start.tolist() == (pieces.length.cumsum() - pieces.length).tolist()
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    lengths = rows.groupby("sequence_id").length.sum()
    assert all(n <= 64 and n & (n - 1) == 0 for n in lengths)


def test_each_remainder_goes_where_squared_counts_stay_smallest():
    rng = random.Random(4)
    packer = packing.WindowPacker(16)
    for _ in range(500):
        length, counts = rng.randrange(1, 16), packer._levels.copy()

        def squares(level):
            after = counts.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 16
            return int((after[1:16] ** 2).sum())

        allowed = [0, *(h for h in range(1, 17 - length) if counts[h])]
        assert squares(packer.best_level(length)) == min(map(squares, allowed))
        packer.add(1, np.zeros(length, dtype="<u4"))


def test_a_task_with_many_open_windows_joins_the_fullest(monkeypatch):
    monkeypatch.setattr(packing, "MOST_OPEN", 20)
    packer = packing.WindowPacker(64)
    for doc in range(300):
        packer.add(doc, np.full(33 + doc % 7, doc, dtype="<u4"))
        assert packer._n_open == packer._levels.sum() <= 20
    packer.close()
    lengths = [sum(len(ids) for _, _, ids, _ in window) for window in packer.done]
    assert sum(lengths) == sum(33 + doc % 7 for doc in range(300)) and lengths.count(64) >= len(lengths) - 6
    pieces = sorted((doc, start, len(ids)) for window in packer.done for doc, start, ids, _ in window)
    assert all(start == (before[1] + before[2] if before[0] == doc else 0) for before, (doc, start, _) in zip([(-1, 0, 0), *pieces], pieces))


def test_token_table_round_trip(spark, docs, workdir):
    path = tokenizer_path("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    token_files.write_tokens(docs, f"{workdir}/tokens", read_definition(path), end_id=2)
    start = 0
    rows = sorted(token_files.read_tokens(spark, f"{workdir}/tokens").collect(), key=lambda r: r.doc_id)
    for row, text in zip(rows, odd_texts(), strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_requested_documents_equal_those_of_the_whole_table(spark, workdir):
    rows = [(None, "no id"), (-3, "below"), *((i * 7, f"text {i} " * (i % 5)) for i in range(600)), (70, "the same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    token_files.write_tokens(docs, f"{workdir}/some", read_definition(tokenizer_path("byte_bpe_50k.json")), end_id=2)
    wanted = [-3, 0, 70, 71, 4193, 9999]
    found = token_files.read_documents(spark, f"{workdir}/some", wanted).collect()
    whole = token_files.read_tokens(spark, f"{workdir}/some").where(F.col("doc_id").isin(wanted)).collect()
    assert len(found) == 5
    assert token_files.read_documents(spark, f"{workdir}/some", []).count() == 0
    plan = token_files.read_documents(spark, f"{workdir}/some", [70])._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(last_doc,70)" in plan
    assert sorted(map(tuple, found)) == sorted(map(tuple, whole))


def test_elias_fano_finds_every_value():
    rng = np.random.default_rng(1)
    for values in ([], [5], [-7, -7, 0, 3], np.sort(rng.integers(-(2**40), 2**62, 700)), np.arange(3000), np.cumsum(rng.integers(0, 9000, 2000))):
        values = np.array(values, dtype=np.int64)
        coded = EliasFano.of(values)
        assert coded.values().tolist() == values.tolist()
        assert [coded.select(i) for i in range(len(values))] == values.tolist()
    assert len(coded.lows) + len(coded.highs) < 2000 * 16 / 8


def test_empty_table(spark, workdir):
    none = spark.createDataFrame([], SCHEMA)
    definition = read_definition(tokenizer_path("byte_bpe_50k.json"))
    assert packing.pack(none, definition, end_id=1).count() == 0
    token_files.write_tokens(none, f"{workdir}/none", definition, end_id=2)
    assert token_files.read_tokens(spark, f"{workdir}/none").count() == 0
