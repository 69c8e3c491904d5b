"""Corpus operators applied to whole tables, with their results as ids, counts and digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterframe.llm import (
    byte_bpe,
    collocations,
    main_text,
    near_duplicates,
    packing,
    passages,
    quality_model,
    quality_rules,
    token_files,
    toxicity,
    vector_search,
)
from meterframe.llm.encoding import read_definition
from meterframe.llm.labels import labelled_texts, remainder
from meterframe.llm.tables import id_and_text, load
from meterframe.sources.paths import scratch_path


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def one_spaced(text: Column) -> Column:
    """The words of a text joined by one space."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes from every document the passages of 50 words or more that an earlier one holds."""
    cut = passages.remove_repeats(id_and_text(load(spark, tables_dir, "documents")), length=50)
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2(one_spaced(F.col("cut.text")), 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups documents whose sets of five-word sequences are similar by 75 % or more."""
    groups = near_duplicates.find_groups(load(spark, tables_dir, "documents"), size=5, percent=75)
    return groups.select("doc_id", "n_shingles", "component_id")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document with a classifier fitted on three quarters of the labelled ones."""
    docs, labels = load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels")
    held_out = remainder("doc_id", 4) == 2
    sample = labelled_texts(docs, labels, "quality", ~held_out, quality_model.MOST_TRAINING_DOCS)
    model = quality_model.fit(sample["text"], sample["label"].to_numpy())
    scored = id_and_text(docs).withColumn("score", quality_model.score(F.col("text"), model))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the repetition limits and the distances to each language's make-up to every document."""
    judged = quality_rules.judge(id_and_text(load(spark, tables_dir, "documents")))
    return judged.select("doc_id", *[f"verdict.{c}" for c in (*quality_rules.COUNTS, "base_failed", "kept")])


def toxicity_lexicon(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """The grammar's words, learned from four fifths of the labelled documents."""
    sample = labelled_texts(docs, labels, "toxic", remainder("doc_id", 5) != 0, toxicity.MOST_TRAINING_DOCS)
    return toxicity.learn(sample["text"], sample["label"].to_numpy())


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document by the insults and threats of its clauses."""
    docs = load(spark, tables_dir, "documents")
    lexicon = toxicity_lexicon(docs, load(spark, tables_dir, "labels"))
    scored = id_and_text(docs).withColumn("score", toxicity.score(F.col("text"), lexicon))
    held_out = remainder("doc_id", 5) == 0
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one by exact inner product."""
    return vector_search.top_k(load(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20, factor=64)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes every document with a byte-level vocabulary, with character offsets, and decodes its ids again."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.round_trip(load(spark, tables_dir, "documents"), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.sha2("ends", 256).alias("ends_sha256"),
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs every document into training sequences of 2048 ids."""
    tokenizer = read_definition(tokenizer_file("word_bpe_49k.json"))
    pieces = packing.pack(load(spark, tables_dir, "documents"), tokenizer, end_id=1, size=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def write_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every document's ids to a token table and describes the documents read back from it."""
    path = scratch_path(spark, "tokens")
    tokenizer = read_definition(tokenizer_file("byte_bpe_50k.json"))
    token_files.write_tokens(load(spark, tables_dir, "documents"), path, tokenizer, end_id=2)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def fixed_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest fixed phrases of two to four words of each language."""
    found = collocations.find_collocations(load(spark, tables_dir, "documents"))
    best = collocations.best_of_each_language(found, most=2000)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.with_main_text(load(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
