"""Byte-level BPE: whole texts to token ids with character offsets, and ids back to bytes.

Byte-level vocabularies spell each of the 256 bytes as one printable character, so merges work on
characters while tokens stand for bytes. A token may hold only part of a character; decoding joins
the bytes of all tokens first, which puts split characters together again.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from meterframe.llm.encoding import RunEncoder, binary_column, gather
from meterframe.llm.tables import id_and_text
from meterframe.llm.words import text_bytes

# How texts are split before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Rows handled in one go, to bound memory.
ROWS_AT_ONCE = 500

TOKENS_TYPE = "struct<ids: binary, ends: binary>"


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def tokenizer_from_ranks(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """A tokenizer that merges the pair forming the lowest-ranked token first.

    Every way to form a token from two others is a merge of that token's rank.
    """
    letters = byte_characters()
    spelled = {token: "".join(letters[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.__getitem__):
        splits = [(token[:i], token[i:]) for i in range(1, len(token))]
        known = [(a, b) for a, b in splits if a in ranks and b in ranks]
        merges += [(spelled[a], spelled[b]) for a, b in sorted(known, key=lambda p: (ranks[p[0]], ranks[p[1]]))]
    vocab = {spelled[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocab=vocab, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), behavior="isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


def read_ranks(path: str) -> str:
    """The text of a rank file (a base64 token and its rank in each line)."""
    with open(path, encoding="ascii") as f:
        return f.read()


def parse_ranks(ranks: str) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, ranks.splitlines()))}


@lru_cache(maxsize=2)
def _encoder(ranks: str, pattern: str) -> RunEncoder:
    return RunEncoder(tokenizer_from_ranks(parse_ranks(ranks), pattern))


@lru_cache(maxsize=2)
def _token_bytes(ranks: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens end to end, then the start and length of each id's."""
    by_id = {rank: token for token, rank in parse_ranks(ranks).items()}
    tokens = [by_id.get(i, b"") for i in range(max(by_id, default=-1) + 1)]
    lengths = np.array([len(t) for t in tokens], dtype=np.int64)
    return np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths


def character_ends(texts: pa.Array, ids: np.ndarray, bounds: np.ndarray, token_lengths: np.ndarray) -> np.ndarray:
    """For each token, how many characters of its text have begun where the token ends."""
    data, offsets = text_bytes(texts)
    begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    return (begun[np.cumsum(token_lengths[ids])] - begun[offsets[:-1]][rows]).astype("<u4")


def encode_texts(texts: pa.Array, ranks: str, pattern: str = SPLIT_PATTERN, offsets: bool = True) -> pa.Array:
    """Structs of token ids and their ends for a column of texts; see ``encode``."""
    ids, bounds = _encoder(ranks, pattern).encode(texts)
    ends = pa.nulls(len(texts), pa.binary())
    if offsets:
        ends = binary_column(character_ends(texts, ids, bounds, _token_bytes(ranks)[2]), bounds)
    return pa.StructArray.from_arrays([binary_column(ids, bounds), ends], names=["ids", "ends"])


def decode_ids(values: pa.Array, ranks: str) -> pa.Array:
    """The bytes of a column of token ids; see ``decode``."""
    flat, starts, lengths = _token_bytes(ranks)
    # An id outside the vocabulary has no bytes.
    starts, lengths = np.append(starts, 0), np.append(lengths, 0)
    parts = []
    for lo in range(0, len(values), ROWS_AT_ONCE):
        data, where = binary_bytes(values.slice(lo, ROWS_AT_ONCE))
        tokens = np.minimum(data.view("<u4"), len(starts) - 1)
        sizes = lengths[tokens]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        parts.append(binary_column(gather(flat, starts[tokens], sizes), sums[where // 4]))
    found = pa.concat_arrays(parts) if parts else pa.array([], pa.binary())
    return pc.if_else(values.is_valid(), found, pa.scalar(None, pa.binary())) if values.null_count else found


def encode(text: Column, ranks: str, pattern: str = SPLIT_PATTERN, offsets: bool = True) -> Column:
    """Token ids of each whole text, without special tokens, and where tokens end in it.

    ``ids`` holds little-endian unsigned 32-bit integers; ``ends`` holds as many, counting the
    characters begun up to each token's end, and is null unless ``offsets``. A null or empty text
    has no tokens.
    """

    def run(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, ranks, pattern, offsets)

    return F.arrow_udf(run, TOKENS_TYPE).asNondeterministic()(text)


def decode(ids: Column, ranks: str) -> Column:
    """The bytes that token ids stand for; null ids give null, unknown ids nothing."""

    def run(values: pa.Array) -> pa.Array:
        return decode_ids(values, ranks)

    return F.arrow_udf(run, "binary").asNondeterministic()(ids)


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """doc_id, ids and character ends of every text's tokens, and the decoded bytes, in one bounded pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(lo, ROWS_AT_ONCE)
                ids, ends = encode_texts(part.column(1), ranks).flatten()
                columns = [part.column(0), ids, ends, decode_ids(ids, ranks)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "ends", "decoded"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids binary, ends binary, decoded binary")


def binary_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column end to end, and where each value starts; null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    where = np.frombuffer(offsets, dtype=np.int64)[values.offset : values.offset + len(values) + 1]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return flat[where[0] : where[-1]], where - where[0]
