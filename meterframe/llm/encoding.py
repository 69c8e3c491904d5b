"""Fast encoding of whole texts with byte-pair tokenizers whose tokens never reach over a word end.

With the usual split pattern, each run of white space plus the word after it is encoded on its own.
A corpus repeats such runs, so each distinct one goes through the tokenizers library once per Python
worker; its ids are then found by the run's 64-bit hash. The ids equal those of encoding each text
in one call.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from meterframe.llm.words import LOWER, SPACE, find_words, range_hashes, text_bytes

# Distinct runs that one worker remembers; with about five ids each, some 55 MB.
MOST_RUNS = 1_500_000
PIECE_BYTES = 2 << 20


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``flat[starts[i] : starts[i] + lengths[i]]`` for every i, end to end."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return flat[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]


def binary_column(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary values ``flat[bounds[i] : bounds[i + 1]]`` without copying."""
    offsets = pa.py_buffer(np.ascontiguousarray(bounds * flat.itemsize, dtype=np.int64))
    values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(flat)])
    return values.cast(pa.binary())


def run_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where runs start, each text's start included, then the end of the data.

    A run may hold several words where white space outside ASCII stands between them, since the
    split pattern looks at neighbouring white space as a whole.
    """
    words = find_words(data, offsets)
    ends = words.ends
    last = data[ends - 1]
    second = np.where(ends >= 2, data[ends - 2], 0)
    third = np.where(ends >= 3, data[ends - 3], 0)
    wide = (second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3) & np.isin(second, (0x80, 0x81, 0x9A, 0xA0)))
    control = (last >= 0x1C) & (last <= 0x1F)
    marks = np.zeros(len(data) + 1, dtype=bool)
    marks[ends[~(wide | control)]] = True
    marks[offsets] = True
    return np.flatnonzero(marks)


class RunEncoder:
    """Encodes texts run by run with one tokenizer.

    ``folds``: the tokenizer itself lower-cases text and drops white space, so runs that differ only
    in these need to be encoded once.
    """

    def __init__(self, tokenizer: Tokenizer, folds: bool = False) -> None:
        self._folds = folds
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.encode_special_tokens = True
        self._tokenizer = tokenizer
        self._forget()

    def top_id(self) -> int:
        """The greatest id that the tokenizer can return."""
        return max(self._tokenizer.get_vocab().values(), default=0)

    def _forget(self) -> None:
        self._hashes = np.zeros(0, dtype=np.uint64)
        self._starts = np.zeros(0, dtype=np.int32)
        self._lengths = np.zeros(0, dtype=np.int32)
        self._flat = np.zeros(0, dtype="<u4")

    def _learn(self, hashes: np.ndarray, runs: list[str]) -> None:
        """Adds new runs; ``hashes`` are sorted and not yet known."""
        if len(self._hashes) + len(runs) > MOST_RUNS:
            self._forget()
        found = [e.ids for e in self._tokenizer.encode_batch_fast(runs, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        ids = np.fromiter((i for x in found for i in x), dtype="<u4", count=int(lengths.sum()))
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._starts = np.insert(self._starts, at, len(self._flat) + np.cumsum(lengths) - lengths)
        self._lengths = np.insert(self._lengths, at, lengths)
        self._flat = np.concatenate([self._flat, ids])

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self._hashes, hashes)
        at[at == len(self._hashes)] = 0
        return self._hashes[at] == hashes if len(self._hashes) else np.zeros(len(hashes), dtype=bool)

    def encode_bytes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts laid end to end, and where each text's ids start."""
        if len(data) == 0:
            return np.zeros(0, dtype="<u4"), np.zeros(len(offsets), dtype=np.int64)
        runs = run_bounds(data, offsets)
        starts, ends = runs[:-1], runs[1:]
        if self._folds:
            data = LOWER[data]
            solid = np.flatnonzero(~SPACE[data])
            first = np.searchsorted(solid, starts)
            starts = np.minimum(np.append(solid, len(data))[first], ends)
        hashes, first, which = np.unique(range_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = ~self._known(hashes)
        if new.any() and len(self._hashes) + int(new.sum()) > MOST_RUNS:
            self._forget()
            new[:] = True
        if new.any():
            raw = data.tobytes()
            at = first[new]
            self._learn(hashes[new], [raw[s:e].decode() for s, e in zip(starts[at].tolist(), ends[at].tolist())])
        at = np.searchsorted(self._hashes, hashes)[which]
        lengths = self._lengths[at].astype(np.int64)
        ids = gather(self._flat, self._starts[at], lengths)
        sums = np.concatenate([[0], np.cumsum(lengths)])
        return ids, sums[np.searchsorted(runs, offsets)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a string column end to end, and where each row's ids start; null is empty."""
        data, offsets = text_bytes(texts)
        ids, bounds, lo, n, total = [], [np.zeros(1, dtype=np.int64)], 0, len(offsets) - 1, 0
        while lo < n:
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + PIECE_BYTES, side="right")) - 1)
            part, where = self.encode_bytes(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
            ids.append(part)
            bounds.append(where[1:] + total)
            total += len(part)
            lo = hi
        return (np.concatenate(ids) if ids else np.zeros(0, dtype="<u4")), np.concatenate(bounds)


@lru_cache(maxsize=4)
def encoder(definition: str) -> RunEncoder:
    """This worker's encoder for a tokenizer given as the text of its JSON file."""
    tokenizer = Tokenizer.from_str(definition)
    probe = [tokenizer.encode(t, add_special_tokens=False).ids for t in ("ab Cd", "\n AB \t cD\n")]
    return RunEncoder(tokenizer, folds=probe[0] == probe[1])


def read_definition(path: str) -> str:
    """The text of a tokenizer file, read once by the driver and sent along with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()
