"""Fixed phrases of a corpus: word sequences more frequent than the frequency of their parts explains.

Phrases are counted in three passes, of single words, of pairs and of longer phrases. A phrase can only
be frequent if all its parts are, so a pass looks only at phrases whose parts the pass before found. It
asks a bit table of fixed size for that; a full table lets more phrases through, and counts stay exact.

Each task counts in a trie of words with hash tables below it (a HAT-trie). When the trie grows too
large, its largest subtrees leave as sorted runs. Phrases seen only once in a few megabytes of text are
not worth a place in it and leave as runs of their own. Rows of all runs meet by their whole phrase, so
phrases that begin with one very frequent word are merged by many tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterframe.llm.tables import keep
from meterframe.llm.words import RangeHash, Words, byte_codes, find_words, owners, pieces, text_bytes

LEAST_COUNT = 30
MOST_WORDS = 4
# A phrase goes if a longer one around it has at least this share of its occurrences.
COVERED_PERCENT = 80
NO_LANGUAGE = "und"

# Marks and line breaks that end a piece of text, which no phrase reaches over.
PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[list(b".,;:!?\n\v\f\r")] = True
GAPS = PIECE_ENDS.copy()
GAPS[list(b" \t")] = True

# Phrases in a hash table before its frequent first words get tables of their own, and in a whole trie.
BURST = 1 << 14
MOST_HELD = 200_000
FILTER_BITS = 1 << 26

RUN_TYPE = "lang string, phrase string, n long"


class PhraseTrie:
    """Counts of phrases: tables of the frequent first words, and one table for all the others."""

    def __init__(self) -> None:
        self.own: dict[str, PhraseTrie] = {}
        self.table: dict[str, int] = {}
        self._burst_at = BURST

    def add(self, phrases: list[str], counts: list[int]) -> None:
        for phrase, n in zip(phrases, counts):
            node, rest = self, phrase
            while node.own:
                word, _, after = rest.partition(" ")
                below = node.own.get(word)
                if below is None:
                    break
                node, rest = below, after
            table = node.table
            table[rest] = table.get(rest, 0) + n
            if len(table) > node._burst_at:
                node._burst()

    def _burst(self) -> None:
        """Moves the phrases of each first word that fills much of the table to a table below."""
        first = Counter(phrase.partition(" ")[0] for phrase in self.table if " " in phrase)
        for word, n in first.items():
            if 16 * n >= len(self.table):
                self.own[word] = PhraseTrie()
        rest = {}
        for phrase, n in self.table.items():
            word, _, after = phrase.partition(" ")
            if word in self.own:
                self.own[word].table[after] = n
            else:
                rest[phrase] = n
        self.table = rest
        self._burst_at = max(BURST, 2 * len(rest))

    def __len__(self) -> int:
        return len(self.table) + sum(len(below) for below in self.own.values())

    def _all(self, before: str) -> Iterator[tuple[str, int]]:
        for rest, n in self.table.items():
            yield (f"{before} {rest}".strip(" ") if before else rest), n
        for word, below in self.own.items():
            yield from below._all(f"{before} {word}" if before else word)

    def spill(self, most: int) -> Iterator[list[tuple[str, int]]]:
        """Empties the largest subtrees until at most ``most`` phrases are left; each is one sorted run."""
        subtrees = sorted([(len(below), word) for word, below in self.own.items()] + [(len(self.table), "")], reverse=True)
        held = sum(n for n, _ in subtrees)
        for n, word in subtrees:
            if held <= most or n == 0:
                return
            if word:
                yield sorted(self.own[word]._all(word))
                self.own[word] = PhraseTrie()
            else:
                yield sorted(self.table.items())
                self.table = {}
            held -= n


def phrase_codes(phrases: pa.Array, languages: pa.Array) -> np.ndarray:
    """A 64-bit hash of each phrase of a language."""
    data, offsets = text_bytes(phrases)
    words = find_words(data, offsets, GAPS)
    whole = RangeHash(words.hashes()).between(words.bounds[:-1], words.bounds[1:])
    return whole ^ language_codes(languages)


def language_codes(languages: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(languages)
    return RangeHash(byte_codes(data)).between(offsets[:-1], offsets[1:])


class FrequentPhrases:
    """A bit table that knows all phrases given to it, and takes few others for one of them."""

    def __init__(self, counted: DataFrame, size: int = FILTER_BITS) -> None:
        def place(phrases: pa.Array, languages: pa.Array) -> pa.Array:
            return pa.array((phrase_codes(phrases, languages) % np.uint64(size)).astype(np.int64) + 1)

        bit = F.arrow_udf(place, "long").asNondeterministic()("phrase", "lang")
        parts = counted.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
        self._bytes = np.zeros(size // 8, dtype=np.uint8)
        # At most ``size`` bits in all, whatever the number of phrases.
        for part, bits in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit"))).collect():
            found = np.frombuffer(bits, dtype=np.uint8)
            self._bytes[(part - 1) * len(found) : part * len(found)] = found

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        place = codes % np.uint64(8 * len(self._bytes))
        return (self._bytes[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _phrases(words: Words, size: int, known: np.ndarray | None, known_size: int) -> tuple[pa.Array, np.ndarray]:
    """Different phrases of ``size`` words and how often each occurs; every part of ``known_size`` words must be known."""
    ids, names = words.numbered(lower=True)
    n = len(ids) - size + 1
    if n <= 0:
        return names.slice(0, 0), np.zeros(0, dtype=np.int64)
    piece = np.concatenate([[0], np.cumsum(PIECE_ENDS[words.data])])[words.starts] + owners(words.bounds)
    whole = piece[:n] == piece[size - 1 :]
    if known is not None:
        for k in range(size - known_size + 1):
            whole &= known[k : k + n]
    first = np.flatnonzero(whole)
    # A phrase's key is the number of its beginning and that of its last word.
    beginning, at = (ids[first], None) if size > 1 else (np.zeros_like(first), None)
    for k in range(1, size - 1):
        _, at, beginning = np.unique(beginning * len(names) + ids[first + k], return_index=True, return_inverse=True)
    keys, times = np.unique(beginning * len(names) + ids[first + size - 1], return_counts=True)
    beginning, last = keys // len(names), keys % len(names)
    before = [beginning] if size == 2 else [ids[first[at[beginning]] + k] for k in range(size - 1)]
    parts = [names.take(pa.array(x)) for x in (*before, last)]
    return pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())), times


def count_phrases(
    docs: DataFrame, sizes: range, known: FrequentPhrases | None = None, known_size: int = 0, most_held: int = MOST_HELD
) -> DataFrame:
    """Occurrences of all phrases of the given numbers of words, by language, for docs (lang, text).

    With ``known``, only phrases whose parts of ``known_size`` words it knows are counted. A task holds
    about ``most_held`` phrases.
    """

    def rows(lang: str, phrases: pa.Array, counts: pa.Array) -> pa.RecordBatch:
        columns = [pa.repeat(pa.scalar(lang, pa.string()), len(phrases)), phrases.cast(pa.string()), counts]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                trie = tries.setdefault(lang, PhraseTrie())
                own = language_codes(pa.array([lang]))
                for _, _, words in pieces(batch.column(1).filter(pc.equal(batch.column(0), lang)), gaps=GAPS):
                    parts = None
                    if known is not None:
                        parts = known(RangeHash(words.hashes(lower=True)).windows(known_size) ^ own)
                    for size in sizes:
                        phrases, counts = _phrases(words, size, parts, known_size)
                        trie.add(phrases.filter(pa.array(counts > 1)).to_pylist(), counts[counts > 1].tolist())
                        yield rows(lang, phrases.filter(pa.array(counts == 1)), pa.array(counts[counts == 1]))
                    if sum(map(len, tries.values())) > most_held:
                        for name, full in tries.items():
                            for run in full.spill(most_held // (2 * len(tries))):
                                yield rows(name, *map(pa.array, zip(*run)))
        for name, last in tries.items():
            for run in last.spill(0):
                yield rows(name, *map(pa.array, zip(*run)))

    # Tasks have merged what they could, so rows move before they are added up.
    runs = docs.select("lang", "text").mapInArrow(count, RUN_TYPE).repartition("lang", "phrase")
    return runs.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _cut_scores(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds l, r and score of each phrase's weakest cut in two; the first of equal ones counts."""
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    first, rest = F.slice(words, 1, F.col("k")), F.slice(words, F.col("k") + 1, F.size(words))
    cuts = cuts.select("*", F.array_join(first, " ").alias("first"), F.array_join(rest, " ").alias("rest"))
    cuts = cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    score = F.expr("CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0)) DIV (CAST(l AS DECIMAL(19, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _uncovered(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases without a longer one around them that has ``percent`` % or more of their occurrences."""
    words = F.split("phrase", " ")
    inner = F.explode(F.sequence(F.lit(2), F.size(words) - 1)).alias("size")
    sized = phrases.where(F.size(words) > 2).select("lang", "phrase", "a", inner)
    placed = sized.select("*", F.explode(F.sequence(F.lit(1), F.size(words) - F.col("size") + 1)).alias("at"))
    inside = placed.select("lang", F.array_join(F.slice(words, F.col("at"), F.col("size")), " ").alias("phrase"), "a")
    around = inside.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    covered = F.lit(100).cast("decimal(3,0)") * F.col("around") >= F.lit(percent).cast("decimal(3,0)") * F.col("a")
    return phrases.join(around, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False))).drop("around")


def find_collocations(docs: DataFrame, least: int = LEAST_COUNT, most_words: int = MOST_WORDS, percent: int = COVERED_PERCENT) -> DataFrame:
    """Phrases of two to ``most_words`` words that occur at least ``least`` times in a language.

    Texts are read with A-Z in lower case. Returns lang ("und" for null), phrase (words joined by one
    space), a (its occurrences, overlapping ones too), l and r (those of its two parts at the weakest
    cut), n (all words of the language) and score: 1,000,000 times a over the mean of l and r, rounded
    down. A phrase inside a longer one with ``percent`` % of its occurrences is left out. Null and empty
    texts add nothing, repeated rows count each time, and an empty table gives no rows.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE))
    texts = docs.select(lang.alias("lang"), F.col("text").cast("string").alias("text")).where("text != ''")
    words = keep(count_phrases(texts, range(1, 2)), "words")
    frequent = F.col("n") >= least
    counts = words.where(frequent)
    pairs = keep(count_phrases(texts, range(2, 3), FrequentPhrases(counts), 1).where(frequent), "pairs")
    phrases = pairs
    if most_words > 2:
        longer = count_phrases(texts, range(3, most_words + 1), FrequentPhrases(pairs), 2)
        phrases = pairs.union(keep(longer.where(frequent), "phrases"))
    scored = _cut_scores(_uncovered(phrases.withColumnRenamed("n", "a"), percent), counts.union(phrases))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return scored.join(totals, "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def best_of_each_language(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` phrases of each language with the highest scores, with their rank from 1."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
