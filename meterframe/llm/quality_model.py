"""Supervised subword embeddings that tell good documents from bad ones.

A document is the mean of learned vectors of its words, word pairs and character n-grams, each hashed
to a row of one table, followed by a linear layer with softmax. Training is stochastic gradient
descent in NumPy over a bounded labelled sample. Scoring needs one number per table row: since all
after the lookup is linear, the vectors are multiplied with the output layer beforehand.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from meterframe.llm.words import LOWER, Words, mix, per_text, pieces

TABLE_BITS = 18
CHARACTER_SIZES = (3, 5)
# Documents of the labelled sample that a model is fitted on.
MOST_TRAINING_DOCS = 4000
WEIGHT_UNITS = 1 << 32


def _rows(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def _word_rows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all words, and of all pairs with the word before; a repeated word has its own."""
    hashes = words.hashes(lower=True)
    before = np.roll(hashes, 1)
    starts = words.bounds[:-1][np.diff(words.bounds) > 0]
    before[starts] = 0
    pairs = np.where(hashes == before, np.uint64(1), hashes + before * np.uint64(3))
    return _rows(hashes), _rows(mix(pairs))


def _character_rows(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of the byte n-grams of all texts, and the bounds of each text in them."""
    codes = LOWER[data].astype(np.uint32)
    n = max(len(data) - size + 1, 0)
    grams = np.full(n, size, dtype=np.uint32)
    for k in range(size):
        grams *= np.uint32(0x01000193)
        grams ^= codes[k : k + n]
    grams *= np.uint32(0x9E3779B1)
    rows = (grams >> np.uint32(32 - TABLE_BITS)).astype(np.int32)
    whole = np.ones(n, dtype=bool)
    for k in range(1, size):
        # These would reach over the end of their text.
        last = offsets[1:-1] - k
        whole[last[(last >= 0) & (last < n)]] = False
    return rows[whole], np.concatenate([[0], np.cumsum(np.maximum(np.diff(offsets) - size + 1, 0))])


def features(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Groups of table rows with the bounds of each text in them."""
    single, pairs = _word_rows(words)
    found = [(single, words.bounds), (pairs, words.bounds)]
    for size in CHARACTER_SIZES:
        found.append(_character_rows(words.data, words.offsets, size))
    return found


@dataclass
class QualityModel:
    """What scoring needs: one weight for each table row, and a bias.

    Weights are whole numbers of a small unit, so that sums don't depend on the texts around.
    """

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; a text without words gets that of the bias alone."""
        out = np.zeros(len(texts))
        for lo, hi, words in pieces(texts):
            total = np.zeros(hi - lo)
            groups = features(words)
            for rows, bounds in groups:
                total += per_text(self.weights[rows], bounds) / np.maximum(np.diff(bounds), 1)
            out[lo:hi] = total / len(groups)
        return 1 / (1 + np.exp(-np.clip(out / WEIGHT_UNITS + self.bias, -50, 50)))


def fit(texts: pa.Array, labels: np.ndarray, size: int = 8, epochs: int = 6, rate: float = 40.0, seed: int = 7) -> QualityModel:
    """Learns vectors and output layer; without examples of both labels, only their share."""
    labels = np.asarray(labels, dtype=np.int64)
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))
    random = np.random.default_rng(seed)
    table = random.uniform(-1 / size, 1 / size, (1 << TABLE_BITS, size)).astype(np.float32)
    layer = random.normal(0, 1 / np.sqrt(size), (size, 2)).astype(np.float32)
    output_bias = np.array([0.0, bias], dtype=np.float32)
    docs = []
    for lo, hi, words in pieces(texts):
        groups = features(words)
        for k in range(hi - lo):
            parts = [rows[bounds[k] : bounds[k + 1]] for rows, bounds in groups]
            rows, where = np.unique(np.concatenate(parts), return_inverse=True)
            each = np.concatenate([np.full(len(p), 1 / (max(len(p), 1) * len(parts))) for p in parts])
            docs.append((rows, np.bincount(where, each, len(rows)).astype(np.float32)))
    if 0 < labels.sum() < len(labels):
        steps, done = epochs * len(docs), 0
        for _ in range(epochs):
            for k in random.permutation(len(docs)):
                rows, share_of = docs[k]
                step = rate * (1 - done / steps)
                done += 1
                mean = share_of @ table[rows]
                z = mean @ layer + output_bias
                error = np.exp(z - z.max())
                error /= error.sum()
                error[labels[k]] -= 1
                table[rows] -= np.outer(step * share_of, layer @ error)
                layer -= 0.01 * step * np.outer(mean, error) / size
                output_bias -= 0.001 * step * error
    weights = np.rint((table @ (layer[:, 1] - layer[:, 0])).astype(np.float64) * WEIGHT_UNITS).astype(np.int64)
    return QualityModel(weights, float(output_bias[1] - output_bias[0]))


def score(text: Column, model: QualityModel) -> Column:
    """The model's probability of label 1 for each whole text; null counts as empty."""
    return F.arrow_udf(lambda texts: pa.array(model.score(texts)), "double").asNondeterministic()(text)
