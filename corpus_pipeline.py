"""From raw documents to training sequences: the stages of corpus preparation in order.

Each stage takes (spark, docs, tables_dir) and returns a table. Between stages the table is written to
the cluster's shared folder and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterframe.llm import near_duplicates, packing, passages, quality_rules, toxicity
from meterframe.llm.encoding import read_definition
from meterframe.llm.queries import tokenizer_file, toxicity_lexicon
from meterframe.llm.tables import keep, load

VERDICT = "verdict__"


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    lexicon = toxicity_lexicon(docs, load(spark, tables_dir, "labels"))
    scored = docs.withColumn(VERDICT, toxicity.score(F.col("text"), lexicon))
    return scored.where(F.col(VERDICT) < 0.5).drop(VERDICT)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.judge(docs, into=VERDICT).where(F.col(VERDICT)["kept"]).drop(VERDICT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one(docs, size=5, percent=75)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, less the passages of 50 words or more that an earlier one holds."""
    cut = passages.remove_repeats(docs, length=50, into=VERDICT)
    new = {"text": F.col(VERDICT)["text"], "n_chars": F.length(F.col(VERDICT)["text"]).cast("long")}
    return cut.withColumns({name: column for name, column in new.items() if name in docs.columns}).drop(VERDICT)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in training sequences of 2048."""
    return packing.pack(docs, read_definition(tokenizer_file("word_bpe_49k.json")), end_id=1, size=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table documents; returns the packed pieces."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name)
    return docs
