"""Packing token ids into fixed-length training windows by the sum-of-squares rule.

Each task packs the documents of its own input split, so packing needs no shuffle. A level array
counts the partly filled windows by fill. A document's remainder goes to the fill level that keeps
the sum of squared counts smallest, which keeps windows of all fills at hand and lets later documents
close them exactly. What is still open at the end is cut and joined into full windows; the last few
ids form windows whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from meterframe.llm.encoding import binary_column, encoder
from meterframe.llm.tables import id_and_text

PIECES_TYPE = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)
# Partly filled windows that a task keeps, which bounds its memory. Beyond it, the fullest are cut and joined
# until half are left; the others stay where they are.
MOST_OPEN = 4096
# Sequence ids of one task; with them 2**23 tasks can number theirs apart.
TASK_SEQUENCES = 1 << 40

Piece = tuple[int | None, int, np.ndarray, int]


class WindowPacker:
    """Places pieces of documents into windows of ``size`` ids; finished windows gather in ``done``."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.done: list[list[Piece]] = []
        self._levels = np.zeros(size + 1, dtype=np.int64)
        self._open: list[list[list[Piece]]] = [[] for _ in range(size)]
        self._n_open = 0

    def best_level(self, length: int) -> int:
        """The fill level whose window should take ``length`` ids; 0 starts a new window."""
        n = self._levels
        last = self.size - length
        # Change of the sum of squares when one window moves from fill h to h + length.
        change = 2 * (n[length:] - n[: last + 1]) + 2
        change[last] = 1 - 2 * n[last]
        change[0] = 2 * n[length] + 1 if length < self.size else 0
        change[1:][n[1 : last + 1] == 0] = np.iinfo(np.int64).max
        return int(np.argmin(change))

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Packs one document: whole windows first, then its remainder."""
        total = len(ids)
        whole = total - total % self.size
        for at in range(0, whole, self.size):
            self.done.append([(doc_id, at, ids[at : at + self.size], total)])
        if whole == total:
            return
        rest = total - whole
        level = self.best_level(rest)
        window: list[Piece] = []
        if level:
            window = self._open[level].pop()
            self._levels[level] -= 1
            self._n_open -= 1
        window.append((doc_id, whole, ids[whole:].copy(), total))
        if level + rest == self.size:
            self.done.append(window)
            return
        self._open[level + rest].append(window)
        self._levels[level + rest] += 1
        self._n_open += 1
        if self._n_open > MOST_OPEN:
            self._join_fullest(MOST_OPEN // 2)

    def _take_fullest(self, most: int) -> list[Piece]:
        """Removes the fullest windows until at most ``most`` are open, and returns their pieces."""
        taken: list[Piece] = []
        for level in range(self.size - 1, 0, -1):
            while self._open[level] and self._n_open > most:
                taken += self._open[level].pop()
                self._levels[level] -= 1
                self._n_open -= 1
        return taken

    def _join_fullest(self, most: int) -> None:
        window = self._join(self._take_fullest(most), lambda _: self.size)
        if window:
            level = sum(len(piece[2]) for piece in window)
            self._open[level].append(window)
            self._levels[level] += 1
            self._n_open += 1

    def close(self) -> None:
        """Cuts and joins everything still open into full windows and powers of two."""
        self._join(self._take_fullest(0), self._next_length)

    def _join(self, left: list[Piece], length: Callable[[int], int]) -> list[Piece]:
        """Fills windows with pieces, cut where one is full; returns the last one if it isn't.

        ``length`` gives the length of the next window from the number of ids left.
        """
        remaining = sum(len(piece[2]) for piece in left)
        window: list[Piece] = []
        room = target = length(remaining)
        for doc_id, start, ids, total in left:
            while len(ids):
                part = ids[:room]
                window.append((doc_id, start, part, total))
                start, ids, room = start + len(part), ids[len(part) :], room - len(part)
                if room == 0:
                    self.done.append(window)
                    remaining -= target
                    window, room = [], length(remaining)
                    target = room
        return window

    def _next_length(self, remaining: int) -> int:
        return self.size if remaining >= self.size else 1 << max(remaining.bit_length() - 1, 0)


def _batch(windows: list[list[Piece]], first: int) -> pa.RecordBatch:
    rows = [(d, s, ids, n, first + k) for k, w in enumerate(windows) for d, s, ids, n in w]
    lengths = np.array([len(r[2]) for r in rows], dtype=np.int64)
    sums = np.concatenate([[0], np.cumsum(lengths)])
    sequence = np.array([r[4] for r in rows], dtype=np.int64)
    opens = np.concatenate([[True], sequence[1:] != sequence[:-1]])
    offset = sums[:-1] - np.maximum.accumulate(np.where(opens, sums[:-1], 0))
    flat = np.concatenate([r[2] for r in rows]).astype("<u4", copy=False)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([r[0] for r in rows], pa.int64()),
            pa.array([r[1] for r in rows], pa.int64()),
            pa.array(lengths),
            binary_column(flat, sums),
            pa.array([r[3] for r in rows], pa.int64()),
            pa.array(sequence),
            pa.array(offset),
        ],
        names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
    )


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048) -> DataFrame:
    """Token ids of whole texts, each closed by ``end_id``, packed into windows of ``size`` ids.

    ``tokenizer`` is the text of a tokenizers JSON file. Returns one row per piece of a document:
    where it starts in the document, its ids (little-endian unsigned 32-bit), the document's ids in
    all, its sequence and the offset there. Sequences hold ``size`` ids or a smaller power of two.
    A null or empty text is its end id alone; repeated rows are packed each on their own; a row
    without doc_id keeps a null one. Other columns are not read. An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = WindowPacker(size)
        context = TaskContext.get()
        next_id = (context.partitionId() if context else 0) * TASK_SEQUENCES
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                part = batch.slice(lo, 1000)
                ids, bounds = encoder(tokenizer).encode(part.column(1))
                closed = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                for k, doc_id in enumerate(part.column(0).to_pylist()):
                    packer.add(doc_id, closed[bounds[k] : bounds[k + 1]])
                if packer.done:
                    yield _batch(packer.done, next_id)
                    next_id += len(packer.done)
                    packer.done = []
        packer.close()
        if packer.done:
            yield _batch(packer.done, next_id)

    return id_and_text(docs).mapInArrow(run, PIECES_TYPE)
