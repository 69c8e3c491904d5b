"""Quality rules: repetition limits, and how far a text's make-up is from that of its language.

A first pass counts characters by class and the most common words of a few languages in every text
and sums their shares up by language, so a huge text weighs no more than any other. Texts that fail the
repetition limits don't count, so junk doesn't become the norm. A second pass
rejects texts whose own histogram lies too far from that reference by Jensen-Shannon distance. Short
texts have ragged histograms, so a histogram is judged only from a minimum length on.

A text with few of the listed words is in none of these languages, or not prose at all. It adds to no
language's reference, and only what scripts have in common is judged: how much of it is letters,
digits, punctuation and symbols, compared with the texts in known languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterframe.llm.words import SPACE, RangeHash, Words, covered, distinct, find_words, mix, owners, per_text, pieces, range_hashes

# The most common words of each language.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on are as with be by this from at or an".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como".split(),
}
UNKNOWN = len(COMMON_WORDS)
LANGUAGES = (*COMMON_WORDS, "unknown")
# A text is in a language if this share of its words is on the language's list. Prose has 20 to 40 %;
# related languages share some of the words.
LEAST_LISTED_PERCENT = 15
SYMBOLS = "#*$%&|<>"
CLASSES = ("lower", "upper", "digit", "mark", "symbol", "other", "wide")
LETTERS = ("lower", "upper", "wide")

LEAST_WORDS = 20
REPEAT_WINDOW = 8
MOST_REPEATED_PERCENT = 30
# Lengths from which a histogram is judged, and the largest distance it may have (0 to 1).
LEAST_CHARS = 200
LEAST_WORDS_JUDGED = 80
MOST_CLASS_DISTANCE = 0.26
MOST_WORD_DISTANCE = 0.32
MOST_PLAIN_DISTANCE = 0.2
# Shares are summed as whole numbers of this unit, so that the order of the texts doesn't matter.
SHARE_UNITS = 1 << 24

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_TYPE = (
    f"struct<{', '.join(f'{c}: long' for c in COUNTS)}, base_failed: boolean, language: string,"
    " class_distance: double, word_distance: double, kept: boolean>"
)

_CLASS_OF = np.full(256, CLASSES.index("other"), dtype=np.int64)
_CLASS_OF[97:123] = CLASSES.index("lower")
_CLASS_OF[65:91] = CLASSES.index("upper")
_CLASS_OF[48:58] = CLASSES.index("digit")
_CLASS_OF[list(b".,;:!?'\"()-")] = CLASSES.index("mark")
_CLASS_OF[list(SYMBOLS.encode())] = CLASSES.index("symbol")
_CLASS_OF[192:] = CLASSES.index("wide")
# Only the first byte of a character counts; white space does not.
_CLASS_OF[128:192] = len(CLASSES)
_CLASS_OF[SPACE] = len(CLASSES)


def _known_words() -> tuple[list[str], np.ndarray]:
    known = sorted({w for words in COMMON_WORDS.values() for w in words})
    data = np.frombuffer(" ".join(known).encode(), dtype=np.uint8)
    return known, find_words(data, np.array([0, len(data)])).hashes()


_KNOWN, _KNOWN_HASHES = _known_words()
_ORDER = np.argsort(_KNOWN_HASHES)
_MEMBERS = np.array([[w in words for w in _KNOWN] for words in COMMON_WORDS.values()]).astype(np.int64)
# Adds up the classes of letters, which differ by script, and keeps the others.
_PLAIN = np.array([[k == (0 if c in LETTERS else i + 1) for k in range(len(CLASSES) + 1)] for i, c in enumerate(CLASSES)]).astype(np.int64)


def _repeated_lines(words: Words) -> np.ndarray:
    """Lines holding a word that equal an earlier line of their text, by text."""
    breaks = np.flatnonzero(words.data == 10)
    starts = distinct(np.concatenate([words.offsets[:-1], breaks + 1]))
    ends = np.append(starts[1:], len(words.data))
    ends -= np.isin(ends - 1, breaks) & (ends > starts)
    text = np.searchsorted(words.offsets, starts, side="right") - 1
    solid = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    text, starts, ends = text[solid], starts[solid], ends[solid]
    lines = mix(range_hashes(words.data, starts, ends) ^ mix(text.astype(np.uint64)))
    n = len(words.offsets) - 1
    _, first = np.unique(lines, return_index=True)
    return np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n)


def _repeated_words(words: Words, hashes: np.ndarray, size: int) -> np.ndarray:
    """Words inside a ``size``-word window that occurs at least twice in its text, by text."""
    n = len(hashes)
    windows = RangeHash(hashes).windows(size)
    text = owners(words.bounds)
    first = np.flatnonzero(text[: len(windows)] == text[size - 1 : size - 1 + len(windows)]) if len(windows) else np.zeros(0, int)
    keys = mix(windows[first] ^ mix(text[first].astype(np.uint64)))
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    return per_text(covered(first[times[which] > 1], size, n).astype(np.int64), words.bounds)


@dataclass
class Measures:
    """Counts by name, the language by common words, and both histograms of some texts."""

    counts: dict[str, np.ndarray]
    language: np.ndarray
    classes: np.ndarray
    words: np.ndarray

    def failed(self) -> np.ndarray:
        """Texts that are too short or repeat too much."""
        n_words = self.counts["n_words"]
        return (n_words < LEAST_WORDS) | (100 * self.counts["n_repeat_words"] > MOST_REPEATED_PERCENT * n_words)


def measure(words: Words) -> Measures:
    n, n_classes, n_known = len(words.offsets) - 1, len(CLASSES), len(_KNOWN)
    begins = ~SPACE[words.data] & ((words.data & 0xC0) != 0x80)
    kinds = owners(words.offsets) * (n_classes + 1) + _CLASS_OF[words.data]
    classes = np.bincount(kinds, minlength=n * (n_classes + 1)).reshape(n, -1)[:, :-1]
    lowered = words.hashes(lower=True)
    at = np.minimum(np.searchsorted(_KNOWN_HASHES[_ORDER], lowered), n_known - 1)
    # Words outside the lists share the last place.
    place = np.where(_KNOWN_HASHES[_ORDER][at] == lowered, _ORDER[at], n_known)
    known = np.bincount(owners(words.bounds) * (n_known + 1) + place, minlength=n * (n_known + 1)).reshape(n, -1)
    counts = {
        "n_words": words.counts(),
        "word_chars": per_text(begins.astype(np.int64), words.offsets),
        "n_symbols": classes[:, CLASSES.index("symbol")],
        "n_dup_lines": _repeated_lines(words),
        "n_repeat_words": _repeated_words(words, words.hashes(), REPEAT_WINDOW),
    }
    listed = known[:, :-1] @ _MEMBERS.T
    enough = (listed.max(axis=1) > 0) & (100 * listed.max(axis=1) >= LEAST_LISTED_PERCENT * counts["n_words"])
    return Measures(counts, np.where(enough, np.argmax(listed, axis=1), UNKNOWN), classes, known)


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts * SHARE_UNITS // np.maximum(counts.sum(axis=1, keepdims=True), 1)


def references(text: Column, docs: DataFrame) -> np.ndarray:
    """For each language and for unknown ones, both histograms end to end, as summed shares of its texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(LANGUAGES), len(CLASSES) + len(_KNOWN) + 1), dtype=np.int64)
        for batch in batches:
            for _, _, words in pieces(batch.column(0)):
                m = measure(words)
                sound = ~m.failed()
                np.add.at(sums, m.language[sound], np.hstack([_shares(m.classes), _shares(m.words)])[sound])
        language, place = np.indices(sums.shape)
        columns = [pa.array(x.ravel().astype(np.int64)) for x in (language, place, sums)]
        yield pa.RecordBatch.from_arrays(columns, names=["language", "place", "n"])

    counted = docs.select(text).mapInArrow(run, "language long, place long, n long")
    # One row per language and histogram place, whatever the number of texts.
    found = counted.groupBy("language", "place").agg(F.sum("n").alias("n")).collect()
    out = np.zeros((len(LANGUAGES), len(CLASSES) + len(_KNOWN) + 1))
    for row in found:
        out[row["language"], row["place"]] = row["n"]
    return out


def distance(own: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of histograms, row by row; 0 if either is empty."""
    sums = own.sum(axis=1, keepdims=True), reference.sum(axis=1, keepdims=True)
    p, q = own / np.maximum(sums[0], 1), reference / np.maximum(sums[1], 1)
    middle = np.where(p + q > 0, (p + q) / 2, 1)
    lean = [np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / middle), 0).sum(axis=1) for x in (p, q)]
    both = (sums[0][:, 0] > 0) & (sums[1][:, 0] > 0)
    return np.where(both, np.sqrt(np.maximum(sum(lean) / 2, 0)), 0.0)


def verdict(text: Column, reference: np.ndarray) -> Column:
    """The verdict on each whole text, given the histograms of all languages."""
    known = reference[:UNKNOWN] if reference[:UNKNOWN].any() else reference
    plain = known[:, : len(CLASSES)].sum(axis=0, keepdims=True) @ _PLAIN

    def run(texts: pa.Array) -> pa.Array:
        parts = []
        for _, _, words in pieces(texts):
            m = measure(words)
            own = reference[m.language]
            unknown = m.language == UNKNOWN
            class_distance = np.where(unknown, distance(m.classes @ _PLAIN, plain), distance(m.classes, own[:, : len(CLASSES)]))
            word_distance = np.where(unknown, 0.0, distance(m.words, own[:, len(CLASSES) :]))
            n_words, failed = m.counts["n_words"], m.failed()
            far = (m.counts["word_chars"] >= LEAST_CHARS) & (class_distance > np.where(unknown, MOST_PLAIN_DISTANCE, MOST_CLASS_DISTANCE))
            far |= (n_words >= LEAST_WORDS_JUDGED) & (word_distance > MOST_WORD_DISTANCE)
            columns = {name: pa.array(values.astype(np.int64)) for name, values in m.counts.items()}
            columns["base_failed"] = pa.array(failed)
            columns["language"] = pa.array([LANGUAGES[k] for k in m.language], pa.string())
            columns["class_distance"] = pa.array(class_distance)
            columns["word_distance"] = pa.array(word_distance)
            columns["kept"] = pa.array(~failed & ~far)
            parts.append(pa.StructArray.from_arrays(list(columns.values()), names=list(columns)))
        return pa.concat_arrays(parts)

    return F.arrow_udf(run, VERDICT_TYPE).asNondeterministic()(text)


def judge(docs: DataFrame, into: str = "verdict") -> DataFrame:
    """Adds a struct column with the verdict on every row's text.

    It holds five counts, ``base_failed`` (fewer than 20 words, or over 30 % of them in repeated
    8-word windows), the language by common words or "unknown", both distances, and ``kept``: not
    base_failed and near its language. The word distance of a text in an unknown language is 0. A null or empty text fails. Repeated rows are judged alike. A column of the
    input named ``into`` is replaced; all others stay as they are. An empty table stays empty.
    """
    text = F.col("text").cast("string")
    return docs.withColumn(into, verdict(text, references(text, docs)))
