"""Stretches of text that repeat a few words over and over, found on a grammar of the text.

Re-Pair replaces frequent pairs of neighbouring symbols by new ones until hardly any pair repeats; what is
left is paired up evenly, so that every text becomes one symbol. Each symbol stands for a stretch of
words, and equal stretches share it. A periodic run lies across the middle of exactly one smallest
symbol, so the runs across each symbol's middle are looked for once, at its first occurrence, and then
carried to all places where it occurs. Runs cut off at a symbol's edge lie within a longer one that a
larger symbol finds; these are merged last.

The texts of a few megabytes share one grammar. Words are told apart exactly; stretches are compared
by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterframe.llm.words import RangeHash, Words, mix, owners, pieces

LEAST_WORDS = 6
LEAST_PERIODS = 4
# Pairs are replaced as long as a round shortens the symbols by one in so many.
LEAST_SAVING = 32
# Periods tried at once, which bounds the memory for very long symbols.
MOST_TRIED = 1 << 21

RUNS_TYPE = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def _best_pairs(symbols: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places of the pairs to replace now, and a number for each that is equal for equal pairs.

    A pair is replaced where it is more frequent than the pairs it overlaps. In a row of equal symbols
    every other pair is taken.
    """
    keys = symbols[:-1] * (symbols.max() + 1) + symbols[1:]
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    rank = np.empty(len(times), dtype=np.int64)
    rank[np.lexsort((mix(np.arange(len(times), dtype=np.uint64)), times))] = np.arange(len(times))
    standing = np.where(joined & (times[which] > 1), rank[which], -1)
    first = np.flatnonzero(np.append(True, standing[1:] != standing[:-1]))
    level = standing[first]
    around = np.concatenate([[-1], level, [-1]])
    best = (level >= 0) & (level > around[:-2]) & (level > around[2:])
    length = np.diff(np.append(first, len(standing)))
    row = np.repeat(np.arange(len(first)), length)
    chosen = np.flatnonzero(best[row] & ((np.arange(len(standing)) - first[row]) % 2 == 0))
    return chosen, which[chosen]


class Runs:
    """Periodic runs (start, end, period) of a sequence of word numbers."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray) -> None:
        self._ids = ids
        self._hash = RangeHash(mix(ids.astype(np.uint64) + np.uint64(1)))
        self._found: list[np.ndarray] = []
        self._derive(bounds)
        self.start, self.end, self.period = self._merged()

    def _derive(self, bounds: np.ndarray) -> None:
        symbols, start, text = self._ids, np.arange(len(self._ids)), owners(bounds)
        ends = bounds[1:]
        repeats = True
        while len(symbols) > 1:
            joined = text[1:] == text[:-1]
            if not joined.any():
                return
            if repeats:
                chosen, pair = _best_pairs(symbols, joined)
                repeats = len(chosen) * LEAST_SAVING > len(symbols)
            if not repeats:
                place = np.arange(len(text)) - np.searchsorted(text, text)
                chosen = np.flatnonzero(joined & (place[:-1] % 2 == 0))
                pair = np.arange(len(chosen))
            stop = np.append(start[1:], 0)
            last = np.append(text[1:] != text[:-1], True)
            stop[last] = ends[text[last]]
            self._cross(start[chosen], start[chosen + 1], stop[chosen + 1], pair)
            symbols = symbols.copy()
            symbols[chosen] = symbols.max() + 1 + np.unique(pair, return_inverse=True)[1]
            stay = np.ones(len(symbols), dtype=bool)
            stay[chosen + 1] = False
            symbols, start, text = symbols[stay], start[stay], text[stay]

    def _cross(self, low: np.ndarray, middle: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> None:
        """Finds the runs across the middle of each new symbol and copies them to all its places."""
        long = np.flatnonzero(high - low >= LEAST_WORDS)
        if not len(long):
            return
        _, first, which = np.unique(symbol[long], return_index=True, return_inverse=True)
        node = long[first]
        tries = np.maximum((high[node] - low[node]) // LEAST_PERIODS, 1)
        group = np.cumsum(tries) // MOST_TRIED
        runs = [self._search(*(x[node[group == g]] for x in (low, middle, high))) for g in np.unique(group).tolist()]
        numbers = [np.flatnonzero(group == g) for g in np.unique(group).tolist()]
        found = np.concatenate([np.vstack([numbers[k][r[0]], r[1:]]) for k, r in enumerate(runs)], axis=1)
        if not found.shape[1]:
            return
        # All places of the symbols that hold a run, next to each other by symbol.
        order = np.argsort(which, kind="stable")
        begin = np.searchsorted(which[order], found[0])
        times = np.searchsorted(which[order], found[0], side="right") - begin
        run = np.repeat(np.arange(found.shape[1]), times)
        place = long[order[begin[run] + np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times)]]
        shift = low[place] - low[node[found[0][run]]]
        self._found.append(np.vstack([found[1][run] + shift, found[2][run] + shift, found[3][run]]))

    def _search(self, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Runs inside low:high that reach over the middle, as rows node, start, end and period.

        A run of four periods has two of them on one side of the middle, next to it.
        """
        ids, most = self._ids, np.maximum((high - low) // LEAST_PERIODS, 1)
        node = np.repeat(np.arange(len(low)), most)
        period = np.arange(len(node)) - np.repeat(np.cumsum(most) - most, most) + 1
        right = middle[node] + 2 * period <= high[node]
        right[right] = ids[middle[node[right]]] == ids[middle[node[right]] + period[right]]
        left = middle[node] - 2 * period >= low[node]
        left[left] = ids[middle[node[left]] - 1] == ids[middle[node[left]] - 1 - period[left]]
        # Two equal blocks of one period each, the first from x on.
        x = np.concatenate([middle[node[right]], middle[node[left]] - 2 * period[left]])
        node, period = np.concatenate([node[right], node[left]]), np.concatenate([period[right], period[left]])
        same = self._hash.between(x, x + period) == self._hash.between(x + period, x + 2 * period)
        x, node, period = x[same], node[same], period[same]
        ahead = self._common(x, period, high[node] - x - period, 1)
        behind = self._common(x, period, x - low[node], -1)
        start, end = x - behind, x + period + ahead
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        return _shortest_periods(np.vstack([node, start, end, period])[:, long])

    def _common(self, x: np.ndarray, period: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
        """How many words from x on (or before x) equal those one period later, by binary search."""
        low, high = np.zeros_like(x), most.copy()
        while np.any(low < high):
            half = (low + high + 1) // 2
            a, b = (x, x + half) if way > 0 else (x - half, x)
            same = self._hash.between(a, b) == self._hash.between(a + period, b + period)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low

    def _merged(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = np.concatenate([np.zeros((3, 0), dtype=np.int64), *self._found], axis=1)
        start, end, period = _shortest_periods(np.vstack([np.zeros_like(found[:1]), found]))[1:]
        # Of runs with one period, those inside a longer one go. Ends are made to rise from period to period.
        order = np.lexsort((-end, start, period))
        start, end, period = start[order], end[order], period[order]
        reach = np.maximum.accumulate(end + period * (len(self._ids) + 1)) if len(end) else end
        new = np.append(True, reach[1:] > reach[:-1])[: len(end)]
        start, end, period = start[new], end[new], period[new]
        order = np.lexsort((period, start))
        return start[order], end[order], period[order]


def _shortest_periods(runs: np.ndarray) -> np.ndarray:
    """Of runs over the same words, only the one with the shortest period."""
    runs = runs[:, np.lexsort((runs[3], runs[2], runs[1], runs[0]))]
    new = np.ones(runs.shape[1], dtype=bool)
    new[1:] = np.any(runs[:3, 1:] != runs[:3, :-1], axis=0)
    return runs[:, new]


def _describe(words: Words) -> pa.Array:
    ids, names = words.numbered()
    runs = Runs(ids, words.bounds)
    text = np.searchsorted(words.bounds, runs.start, side="right") - 1
    steps = np.zeros(len(ids) + 1, dtype=np.int64)
    np.add.at(steps, runs.start + runs.period, 1)
    np.add.at(steps, runs.end, -1)
    kept = np.cumsum(steps[:-1]) == 0
    held = np.concatenate([[0], np.cumsum(kept)])[words.bounds]
    lists = pa.ListArray.from_arrays(pa.array(held.astype(np.int32)), names.take(pa.array(ids[kept])))
    columns = [pa.array(x) for x in (runs.start - words.bounds[text], runs.end - runs.start, runs.period)]
    found = pa.StructArray.from_arrays(columns, names=["start", "length", "period"])
    edges = np.searchsorted(text, np.arange(len(words.bounds))).astype(np.int32)
    one_space = pa.scalar(" ", pa.large_string())
    fields = [pa.array(words.counts()), pa.ListArray.from_arrays(pa.array(edges), found), pc.binary_join(lists, one_space).cast(pa.string())]
    return pa.StructArray.from_arrays(fields, names=["n_words", "runs", "collapsed"])


def find_runs(text: Column) -> Column:
    """Periodic runs of each whole text, and the text with every run cut down to its first period.

    A run is a stretch of words in which words one period apart are equal, with the smallest such
    period, at least six words and four periods long, and not extendable. The struct holds ``n_words``,
    ``runs`` (first word, length and period, by first word, then period) and ``collapsed``, the kept words
    joined by one space. Null, empty and blank texts have no words and an empty collapsed text.
    """

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_describe(words) for _, _, words in pieces(texts)])

    return F.arrow_udf(run, RUNS_TYPE).asNondeterministic()(text.cast("string"))


def with_runs(docs: DataFrame, into: str = "periodic") -> DataFrame:
    """Adds the runs of every row's text, replacing a column named ``into``; all else stays as it is.

    Repeated rows are treated alike, an empty table stays empty.
    """
    return docs.withColumn(into, find_runs(F.col("text")))
