"""All stages of corpus preparation on a small table with odd rows. Texts and insults are made up for the tests."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from meterframe.llm.queries import tokenizer_file

WORDS = "the of and to a in is that it for was on house water people small river letter morning street window garden paper simple answer".split()


def prose(seed, n=120):
    rng = np.random.default_rng(seed)
    return " ".join(" ".join(rng.choice(WORDS, 10)).capitalize() + "." for _ in range(n // 10))


def test_decisions_of_all_stages_take_effect(spark, workdir):
    shared = prose(999, 80)
    clean = {i: prose(i) for i in range(20)}
    texts = dict(clean)
    texts |= {100 + i: clean[0] for i in range(60)}
    texts |= {200: clean[1] + " End.", 201: f"{prose(50)} {shared}", 202: f"{prose(51)} {shared} {prose(52)}"}
    texts |= {300: None, 301: "", 302: "too short", 303: "You are an idiot, you worthless scum. " * 4 + prose(60, 40), 304: "same words again and again " * 40}
    rows = [(i, t, "en", len(t or ""), None, i, "x") for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, lang string, n_chars long, key long, key__ long, cut string")
    docs.repartition(4).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    packed = corpus_pipeline.run(spark, workdir).toPandas()
    assert set(packed.doc_id) == {*clean, 201, 202}
    plain = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    own = packed[packed.doc_id == 202].sort_values("start")
    kept = f"{prose(51)} {prose(52)}"
    assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*plain.encode(kept, add_special_tokens=False).ids, 1]


def test_stages_keep_the_columns_of_documents(spark, workdir):
    docs = spark.createDataFrame([(1, prose(1), 5, "x")], "doc_id long, text string, key__ long, given string")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert sorted(stage(spark, docs, workdir).columns) == sorted(docs.columns), name
        assert stage(spark, docs.limit(0), workdir).count() == 0, name
