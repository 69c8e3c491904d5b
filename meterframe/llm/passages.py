"""Repeated passages: removes words that stand in a long enough passage of an earlier document.

Seed and extend. Short word n-grams (seeds) are winnowed: the smallest seed hash of every passage-long
window is its anchor, so equal windows always share their anchor. Consecutive windows with one anchor
form a segment, about one for every twenty words. Segments meet on their anchors. If all segments of
an anchor are equal, the match extends over all of it. Where they differ, the windows inside are
compared one by one by hash; together the repeated ones cover the words of every maximal repeat. All of
this is grouping and joining on hashes: the work grows with the text, not with the number of matching
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterframe.llm.tables import keep
from meterframe.llm.words import RangeHash, Words, covered, owners, per_text, pieces

SEED_WORDS = 10
SEGMENTS_TYPE = "row long, doc long, anchor long, segment long, first int, last int"
WINDOWS_TYPE = "row long, doc long, window long, at int"
CUT_TYPE = "struct<text: string, n_words: long, n_removed: long>"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values, by doubling."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def segments(words: Words, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, anchor, hash of all their words, first and last window."""
    codes = RangeHash(words.hashes())
    text = owners(words.bounds)
    n = max(len(text) - length + 1, 0)
    windows = np.flatnonzero(text[:n] == text[length - 1 :]) if n else np.zeros(0, dtype=np.int64)
    if len(windows) == 0:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    anchors = sliding_min(codes.windows(seed), length - seed + 1)[windows]
    new = np.ones(len(windows), dtype=bool)
    new[1:] = (windows[1:] != windows[:-1] + 1) | (anchors[1:] != anchors[:-1]) | (text[windows[1:]] != text[windows[:-1]])
    starts = np.flatnonzero(new)
    first, last = windows[starts], windows[np.append(starts[1:], len(windows)) - 1]
    own = text[first]
    begin = words.bounds[own]
    return own, anchors[starts].view(np.int64), codes.between(first, last + length).view(np.int64), first - begin, last - begin


def _flat_ranges(ranges: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last of every range end to end, and the row each belongs to; null holds none."""
    lengths = np.asarray(ranges.value_lengths().fill_null(0), dtype=np.int64)
    flat = ranges.flatten()
    first, last = (np.asarray(flat.field(k), dtype=np.int64) for k in (0, 1))
    return first, last, np.repeat(np.arange(len(ranges)), lengths)


def _spread(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All whole numbers of every range ``first..last``, end to end."""
    lengths = last - first + 1
    return np.repeat(first - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))


def cut(texts: pa.Array, ranges: pa.Array, length: int) -> pa.Array:
    """Texts without the words of the given windows and the white space after each removed word."""
    first, last, row = _flat_ranges(ranges)
    parts = []
    for lo, hi, words in pieces(texts):
        inside = (row >= lo) & (row < hi)
        shift = words.bounds[row[inside] - lo]
        n = len(words.starts)
        gone = covered(_spread(first[inside] + shift, last[inside] + shift), length, n)
        # A removed word takes along everything up to the next word or the end of its text.
        ends = np.minimum(np.append(words.starts[1:], len(words.data)), words.offsets[owners(words.bounds) + 1])
        steps = np.zeros(len(words.data) + 1, dtype=np.int64)
        np.add.at(steps, words.starts[gone], 1)
        np.add.at(steps, ends[gone], -1)
        stays = np.cumsum(steps[:-1]) == 0
        offsets = np.concatenate([[0], np.cumsum(per_text(stays.astype(np.int64), words.offsets))])
        kept = pa.LargeStringArray.from_buffers(
            hi - lo, pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int64)), pa.py_buffer(words.data[stays])
        )
        removed = per_text(gone.astype(np.int64), words.bounds)
        parts.append(
            pa.StructArray.from_arrays(
                [kept.cast(pa.string()), pa.array(words.counts().astype(np.int64)), pa.array(removed)],
                names=["text", "n_words", "n_removed"],
            )
        )
    return pa.concat_arrays(parts)


def _find_segments(rows: DataFrame, length: int, seed: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, doc = (batch.column(k).to_numpy() for k in (0, 1))
            for lo, _, words in pieces(batch.column(2)):
                text, anchor, segment, first, last = segments(words, length, seed)
                columns = [row[lo + text], doc[lo + text], anchor, segment, first.astype(np.int32), last.astype(np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], names=["row", "doc", "anchor", "segment", "first", "last"]
                )

    return rows.select("row", "doc", "text").mapInArrow(run, SEGMENTS_TYPE)


def _find_windows(rows: DataFrame, length: int) -> DataFrame:
    """The hash of every window in the ranges of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, doc = (batch.column(k).to_numpy() for k in (0, 1))
            first, last, owner = _flat_ranges(batch.column(3))
            for lo, hi, words in pieces(batch.column(2)):
                inside = (owner >= lo) & (owner < hi)
                at = _spread(first[inside], last[inside])
                text = np.repeat(owner[inside], last[inside] - first[inside] + 1)
                start = at + words.bounds[text - lo]
                window = RangeHash(words.hashes()).between(start, start + length).view(np.int64)
                columns = [row[text], doc[text], window, at.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "doc", "window", "at"])

    return rows.select("row", "doc", "text", "ranges").mapInArrow(run, WINDOWS_TYPE)


def _by_row(ranges: DataFrame) -> DataFrame:
    """The ranges of each row in one array, which is never longer than its text."""
    return ranges.groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))


def repeated_ranges(rows: DataFrame, length: int, seed: int) -> DataFrame:
    """Ranges of windows (row, first, last) that an earlier document also holds.

    ``rows`` has row (a key), doc (its place in the order) and text.
    """
    found = keep(_find_segments(rows, length, seed), "segments")
    shared = found.groupBy("anchor").agg(
        F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"), (F.min("segment") == F.max("segment")).alias("same")
    )
    shared = keep(shared.where("first_doc < last_doc").drop("last_doc"), "anchors")
    met = keep(found.join(shared, "anchor").drop("anchor"), "met")
    whole = met.where("same AND doc > first_doc")

    differing = met.where("NOT same").drop("first_doc", "same")
    leaders = keep(differing.groupBy("segment").agg(F.min("doc").alias("first_doc")), "leaders")
    led = differing.join(leaders, "segment")
    again = led.where("doc > first_doc")

    # Only the first document with a segment needs a closer look: is a part of it still older?
    doubtful = _by_row(led.where("doc = first_doc"))
    windows = keep(_find_windows(rows.join(doubtful, "row"), length), "windows")
    oldest = windows.groupBy("window").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
    oldest = keep(oldest.where("first_doc < last_doc").drop("last_doc"), "oldest")
    late = windows.join(oldest, "window").where("doc > first_doc")

    names = ("row", "first", "last")
    return whole.select(*names).union(again.select(*names)).union(late.select("row", "at", "at").toDF(*names))


def remove_repeats(docs: DataFrame, length: int = 50, seed: int = SEED_WORDS, into: str = "cut") -> DataFrame:
    """Adds a struct column with each text less its repeated passages.

    A word goes if a window of ``length`` words around it also stands in a document with a smaller
    doc_id. The struct holds the remaining ``text`` (white space between kept words stays as it was),
    ``n_words`` before and ``n_removed``. Rows without doc_id come last in the order; rows that share
    a doc_id don't count as earlier than each other. A null text counts as empty. A column of the
    input named ``into`` is replaced; all others stay as they are.
    """
    text = F.col("text").cast("string")
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    row = F.xxhash64(doc, text)
    rows = docs.select(row.alias("row"), doc.alias("doc"), text.alias("text"))
    ranges = _by_row(repeated_ranges(rows, length, min(seed, length))).toDF("key", "ranges")

    def run(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return cut(texts, ranges, length)

    # The given columns travel as one, so that none can clash with those added here.
    joined = docs.select(F.struct("*").alias("given"), row.alias("key")).join(ranges, "key", "left")
    result: Column = F.arrow_udf(run, CUT_TYPE).asNondeterministic()(F.col("given.text").cast("string"), F.col("ranges"))
    others = [F.col("given")[c].alias(c) for c in docs.columns if c.lower() != into.lower()]
    return joined.select("given", result.alias("cut")).select(*others, F.col("cut").alias(into))
