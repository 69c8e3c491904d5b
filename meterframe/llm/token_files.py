"""Token files: a concatenated id array with Elias-Fano coded document boundaries.

A token table is a folder of Parquet files whose rows are shards. A shard holds the ids of some
consecutive documents as one binary array, two or four bytes an id, and the sorted document ends and
document ids in Elias-Fano code: for n values up to u, about 2 + log2(u / n) bits each. Spark's own
writer commits the files, so a lost executor leaves no half-written shard behind.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterframe.llm.encoding import binary_column, encoder
from meterframe.llm.tables import id_and_text

# Ids after which a shard is closed; a longer document is a shard of its own.
SHARD_IDS = 1 << 21
SAMPLE = 256

# Fields of an Elias-Fano sequence.
_SEQUENCE = "struct<n: long, base: long, low_bits: int, lows: binary, highs: binary, samples: binary>"
SHARDS_TYPE = (
    "part int, shard int, before long, n_ids long, id_bytes int, unnamed long, first_doc long, last_doc long,"
    f" doc_ids {_SEQUENCE}, ends {_SEQUENCE}, ids binary"
)


class EliasFano:
    """A sorted sequence of integers in near-minimal space, with access to any position.

    Each value less ``base`` is split: its ``low_bits`` low bits are stored as they are, the rest in
    unary as a bit vector in which the i-th one stands at (high part + i). ``samples`` holds the
    position of every 256th one, from which ``select`` scans ahead.
    """

    def __init__(self, n: int, base: int, low_bits: int, lows: bytes, highs: bytes, samples: bytes) -> None:
        self.n, self.base, self.low_bits = n, base, low_bits
        self.lows, self.highs, self.samples = lows, highs, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        if n == 0:
            return cls(0, 0, 0, b"", b"", b"")
        base = int(values[0])
        rest = values.astype(np.uint64) - np.uint64(base % (1 << 64))
        low_bits = max(0, (int(rest[-1]) // n).bit_length() - 1)
        bits = (rest[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        ones = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        highs = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
        highs[ones] = 1
        packed = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(
            n, base, low_bits, packed, np.packbits(highs, bitorder="little").tobytes(), ones[::SAMPLE].astype("<u4").tobytes()
        )

    def _low(self, i: int) -> int:
        first, last = i * self.low_bits, (i + 1) * self.low_bits
        word = int.from_bytes(self.lows[first // 8 : (last + 7) // 8], "little")
        return (word >> (first % 8)) & ((1 << self.low_bits) - 1)

    def select(self, i: int) -> int:
        """The i-th value, found without decoding the others."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at = int(np.frombuffer(self.samples, dtype="<u4")[i // SAMPLE])
        missing, byte = i % SAMPLE, at // 8
        word = self.highs[byte] >> (at % 8) << (at % 8)
        while missing >= word.bit_count():
            missing -= word.bit_count()
            byte += 1
            word = self.highs[byte]
        for _ in range(missing):
            word &= word - 1
        one = byte * 8 + (word & -word).bit_length() - 1
        return self.base + ((one - i) << self.low_bits) + self._low(i)

    def values(self) -> np.ndarray:
        """All values."""
        if self.n == 0:
            return np.zeros(0, dtype=np.int64)
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.highs, dtype=np.uint8), bitorder="little"))[: self.n]
        high = (ones - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low_bits)
        bits = np.unpackbits(np.frombuffer(self.lows, dtype=np.uint8), count=self.n * self.low_bits, bitorder="little")
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        low = (bits.reshape(self.n, self.low_bits) * weights).sum(axis=1, dtype=np.uint64)
        return (high + low + np.uint64(self.base % (1 << 64))).view(np.int64)

    def row(self) -> dict:
        return vars(self)


def _shard(part: int, shard: int, before: int, doc_ids: list[int | None], ids: list[np.ndarray], wide: bool) -> dict:
    named = np.array([d for d in doc_ids if d is not None], dtype=np.int64)
    ends = np.cumsum([len(x) for x in ids])
    return {
        "part": part, "shard": shard, "before": before, "n_ids": int(ends[-1]), "id_bytes": 4 if wide else 2, "unnamed": len(doc_ids) - len(named),
        "first_doc": int(named[0]) if len(named) else None, "last_doc": int(named[-1]) if len(named) else None,
        "doc_ids": EliasFano.of(named).row(), "ends": EliasFano.of(ends).row(),
        "ids": np.concatenate(ids).astype("<u4" if wide else "<u2").tobytes(),
    }


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encodes whole texts and writes them to ``path`` in ascending order of doc_id.

    ``tokenizer`` is the text of a tokenizers JSON file; each document's ids end with ``end_id``. A
    null or empty text is its end id alone. Rows without doc_id come first; rows that share one
    follow each other. Other columns are not read.
    """
    wide = max(end_id, encoder(tokenizer).top_id()) >= 1 << 16
    schema = docs.sparkSession.createDataFrame([], SHARDS_TYPE).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        shape = to_arrow_schema(schema)
        part, shard, before, held = TaskContext.get().partitionId(), 0, 0, 0
        doc_ids: list[int | None] = []
        ids: list[np.ndarray] = []
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                some = batch.slice(lo, 1000)
                flat, bounds = encoder(tokenizer).encode(some.column(1))
                closed = np.insert(flat, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                for k, doc_id in enumerate(some.column(0).to_pylist()):
                    doc_ids.append(doc_id)
                    ids.append(closed[bounds[k] : bounds[k + 1]])
                    held += len(ids[-1])
                    if held >= SHARD_IDS:
                        yield pa.RecordBatch.from_pylist([_shard(part, shard, before, doc_ids, ids, wide)], shape)
                        shard, before, held, doc_ids, ids = shard + 1, before + held, 0, [], []
        if ids:
            yield pa.RecordBatch.from_pylist([_shard(part, shard, before, doc_ids, ids, wide)], shape)

    order = ["doc_id", F.xxhash64("text")]
    ranged = id_and_text(docs).repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.mapInArrow(run, schema).write.option("compression", "zstd").parquet(path)


def _placed_shards(spark: SparkSession, path: str, chosen: Column) -> DataFrame:
    """The chosen shards of a token table with ``part_start``, the ids of all parts before theirs."""
    shards = spark.read.schema(SHARDS_TYPE).parquet(path)
    # One row per task that wrote, so this stays as small as Spark's own list of partitions.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("part_start"))
    return shards.where(chosen).join(F.broadcast(starts), "part")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token table: doc_id, start (ids of all documents before it) and ids.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = {name: batch.column(name)[row] for name in batch.schema.names}
                bounds = np.concatenate([[0], EliasFano(**x["ends"].as_py()).values()])
                ids = np.frombuffer(x["ids"].as_buffer(), dtype="<u2" if x["id_bytes"].as_py() == 2 else "<u4")
                doc_ids = [None] * x["unnamed"].as_py() + EliasFano(**x["doc_ids"].as_py()).values().tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, pa.int64()),
                        pa.array(bounds[:-1] + x["part_start"].as_py() + x["before"].as_py()),
                        binary_column(ids.astype("<u4"), bounds),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    return _placed_shards(spark, path, F.lit(True)).mapInArrow(run, "doc_id long, start long, ids binary")


def read_documents(spark: SparkSession, path: str, doc_ids: Sequence[int]) -> DataFrame:
    """The requested documents of a token table, with the columns of ``read_tokens``.

    Shards store their first and last doc_id, so only those around a requested one are read. Documents
    and their boundaries are looked up by ``select``, so no others are decoded. All
    documents that share a requested id are returned; ids that the table lacks are left out.
    """
    wanted = sorted(set(doc_ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = {name: batch.column(name)[row] for name in batch.schema.names}
                named, ends = EliasFano(**x["doc_ids"].as_py()), EliasFano(**x["ends"].as_py())
                ids = np.frombuffer(x["ids"].as_buffer(), dtype="<u2" if x["id_bytes"].as_py() == 2 else "<u4")
                shard_start, found = x["part_start"].as_py() + x["before"].as_py(), []
                for doc_id in wanted:
                    i = bisect_left(range(named.n), doc_id, key=named.select)
                    while i < named.n and named.select(i) == doc_id:
                        # Documents without id stand first.
                        k = x["unnamed"].as_py() + i
                        start, end = ends.select(k - 1) if k else 0, ends.select(k)
                        found.append({"doc_id": doc_id, "start": shard_start + start, "ids": ids[start:end].astype("<u4").tobytes()})
                        i += 1
                if found:
                    shape = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
                    yield pa.RecordBatch.from_pylist(found, shape)

    held = F.exists(F.lit(wanted).cast("array<long>"), lambda d: d.between(F.col("first_doc"), F.col("last_doc")))
    # The outermost ids are compared first, since such a filter reaches the files.
    around = (F.col("last_doc") >= min(wanted, default=0)) & (F.col("first_doc") <= max(wanted, default=0))
    return _placed_shards(spark, path, around & held).mapInArrow(run, "doc_id long, start long, ids binary")
