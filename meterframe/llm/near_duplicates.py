"""Exact similarity join of documents by the Jaccard distance of their word n-gram sets.

Jaccard distance is a metric, so a pivot whose distances to others are known saves comparisons among
these: two sets within a radius of the pivot are in one group at once, and two whose distances to it
differ by more than the radius cannot match. But most texts share nothing and lie at distance 1 from
every pivot, so pivots must be near the documents they serve. Regions are therefore laid around rare
shared n-grams:

1. Every n-gram gets a rarity class from the number of sets that hold it. The sets of one block of
   documents travel as sorted 32-bit numbers, and classes come back in the same order, so a frequent
   n-gram costs no more than a rare one.
2. A set can match another only if enough of its n-grams occur elsewhere. Those few sets enter one
   region for each of their rarest shared n-grams, as many as ensure that matching sets meet.
3. Each region's most typical set is its pivot. All members are compared with it exactly.
4. Members outside the pivot's radius are compared with the others of their region, but only within
   the windows that sizes, the triangle inequality and the parts of the pivot that each lacks leave
   open.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterframe.llm.components import roots
from meterframe.llm.tables import keep
from meterframe.llm.words import RangeHash, distinct, find_words, mix, text_bytes

# Text in one block of documents, and how many blocks' n-grams share one counting task.
BLOCK_BYTES = 4 << 20
BLOCKS_PER_RANGE = 8

COUNTS_TYPE = "part int, block int, n int, grams binary, sets binary"
CLASSES_TYPE = "part int, block int, classes binary"
SIGNATURES_TYPE = (
    "row long, doc_id long, n_shingles long, set_key long, n_shared long, common double, rarest array<long>, "
    "shingles array<long>"
)


class Shingles:
    """The n-gram sets of some texts: each set's hashes in ascending order, all end to end."""

    def __init__(self, texts: pa.Array, size: int) -> None:
        data, offsets = text_bytes(texts)
        words = find_words(data, offsets)
        codes = RangeHash(words.hashes(lower=True))
        windows = codes.windows(size)
        sets = []
        for lo, hi in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if hi - lo >= size:
                sets.append(distinct(windows[lo : hi - size + 1]))
            else:
                sets.append(codes.between(np.array([lo]), np.array([hi])) if hi > lo else windows[:0])
        self.bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
        self.flat = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(self.flat))])
        sizes = np.diff(self.bounds).astype(np.uint64)
        self.keys = mix(sums[self.bounds[1:]] - sums[self.bounds[:-1]] + sizes)

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct hashes in ascending order, and how many different sets hold each."""
        first = np.zeros(len(self.keys), dtype=bool)
        first[np.unique(self.keys, return_index=True)[1]] = True
        once = np.repeat(first, np.diff(self.bounds))
        return np.unique(self.flat[once], return_counts=True)


def _parts(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of the hash range that each hash lies in, and 32 bits that place it there in order."""
    scaled = (hashes >> np.uint64(24)) * np.uint64(parts)
    return (scaled >> np.uint64(40)).astype(np.int64), ((scaled >> np.uint64(8)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _pack(places: np.ndarray) -> bytes:
    """Steps between sorted numbers, high bytes together, which compresses well in a shuffle."""
    steps = np.diff(places, prepend=np.uint32(0)).astype("<u4")
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, dtype=np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.uint32)


def _count_block(table: pa.Table, size: int, parts: int) -> pa.Table:
    hashes, sets = Shingles(table["text"], size).counted()
    part, places = _parts(hashes, parts)
    edges = np.searchsorted(part, np.arange(parts + 1))
    block = table["block"][0].as_py()
    sets = np.minimum(sets, 255).astype(np.uint8)
    rows = [
        {"part": p, "block": block, "n": int(hi - lo), "grams": _pack(places[lo:hi]), "sets": sets[lo:hi].tobytes()}
        for p, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]))
        if hi > lo
    ]
    shape = pa.schema(
        [("part", pa.int32()), ("block", pa.int32()), ("n", pa.int32()), ("grams", pa.binary()), ("sets", pa.binary())]
    )
    return pa.Table.from_pylist(rows, shape)


def _classify_part(table: pa.Table) -> pa.Table:
    """Each n-gram's class: the number of binary digits of how many sets hold it (1: only one)."""
    places = np.concatenate([_unpack(x) for x in table["grams"].to_pylist()])
    sets = np.concatenate([np.frombuffer(x, dtype=np.uint8) for x in table["sets"].to_pylist()])
    order = np.argsort(places, kind="stable")
    ordered = places[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    totals = np.add.reduceat(sets[order].astype(np.int64), starts)
    classes = np.empty(len(places), dtype=np.uint8)
    classes[order] = np.repeat(np.frexp(totals)[1], np.diff(np.append(starts, len(places)))).astype(np.uint8)
    edges = np.concatenate([[0], np.cumsum(table["n"].to_numpy())])
    found = [classes[lo:hi].tobytes() for lo, hi in zip(edges[:-1], edges[1:])]
    return pa.table({"part": table["part"], "block": table["block"], "classes": pa.array(found, pa.binary())})


def _sign_block(table: pa.Table, classes: pa.Table, size: int, percent: int) -> pa.Table:
    """One row per document; only sets that can match another carry their n-grams."""
    shingles = Shingles(table["text"], size)
    known = np.zeros(0, dtype=np.uint8)
    if classes.num_rows:
        known = np.frombuffer(b"".join(classes.sort_by("part")["classes"].to_pylist()), dtype=np.uint8)
    class_of = known[np.searchsorted(distinct(shingles.flat), shingles.flat)]
    n_shared, common, rarest, sets = [], [], [], []
    for lo, hi in zip(shingles.bounds[:-1].tolist(), shingles.bounds[1:].tolist()):
        own, n = class_of[lo:hi], hi - lo
        least = -(-percent * n // 100)
        shared = int(np.count_nonzero(own > 1))
        n_shared.append(shared)
        common.append(float(own.mean()) if n else 0.0)
        if n == 0 or shared < least:
            rarest.append(None)
            sets.append(None)
            continue
        # The rarest n - least + 1 n-grams of two matching sets have one in common.
        order = np.lexsort((shingles.flat[lo:hi], own))[: n - least + 1]
        rarest.append(shingles.flat[lo:hi][order[own[order] > 1]].view(np.int64))
        sets.append(shingles.flat[lo:hi].view(np.int64))
    return pa.table(
        {
            "row": table["row"],
            "doc_id": table["doc_id"],
            "n_shingles": pa.array(np.diff(shingles.bounds)),
            "set_key": pa.array(shingles.keys.view(np.int64)),
            "n_shared": pa.array(n_shared, pa.int64()),
            "common": pa.array(common, pa.float64()),
            "rarest": pa.array(rarest, pa.list_(pa.int64())),
            "shingles": pa.array(sets, pa.list_(pa.int64())),
        }
    )


def signatures(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Set size, set key and, where a match is possible, the n-grams of every row (row, doc_id, text)."""
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    parts = blocks // BLOCKS_PER_RANGE + 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"))
    counts = dealt.groupBy("block").applyInArrow(lambda t: _count_block(t, size, parts), COUNTS_TYPE)
    classes = counts.groupBy("part").applyInArrow(_classify_part, CLASSES_TYPE)
    signed = dealt.groupBy("block").cogroup(classes.groupBy("block"))
    return signed.applyInArrow(
        lambda t, c: _sign_block(t, c, size, percent) if t.num_rows else _sign_block(t, c.slice(0, 0), size, percent),
        SIGNATURES_TYPE,
    )


def _open(a: str, b: str, percent: int) -> Column:
    """Whether sizes and shared n-grams let two sets reach the similarity."""
    n, m = F.col(f"{a}n"), F.col(f"{b}n")
    # Overlap i of sizes n and m: 100 i >= percent (n + m - i).
    needed = percent * (n + m)
    sizes = 100 * F.least(n, m) >= percent * F.greatest(n, m)
    return sizes & ((100 + percent) * F.least(f"{a}shared", f"{b}shared") >= needed)


def _bits(shingles: Column, name: str) -> list[Column]:
    """Four 64-bit maps with a bit set for each n-gram; n-grams may share one."""

    def mark(k: int) -> Column:
        own = F.filter(shingles, lambda h: F.shiftright(h, 6).bitwiseAND(3) == k)
        one = F.lit(1).cast("long")
        return F.aggregate(
            own, F.lit(0).cast("long"), lambda a, h: a.bitwiseOR(F.call_function("shiftleft", one, h.bitwiseAND(63).cast("int")))
        )

    return [mark(k).alias(f"{name}{k}") for k in range(4)]


def _compare(pairs: DataFrame, sets: DataFrame, *more: Column) -> DataFrame:
    """Sizes of intersection (i) and union (u) for pairs (a, b) of set keys."""
    first = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("of_b"))
    overlap = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    both = pairs.join(first, "a").join(second, "b")
    return both.select("a", "b", overlap.alias("i"), (F.size("of_a") + F.size("of_b") - overlap).alias("u"), *more)


def _pairs_left(placed: DataFrame, measured: DataFrame, percent: int) -> DataFrame:
    """Pairs within a region that its pivot doesn't settle."""
    radius = 1 - percent / 100
    linked = F.col("i") * 100 >= F.col("u") * percent
    # A member's n-grams that the pivot lacks, and how many of these occur in other sets.
    beyond = [(F.col("a_n") - F.col("i")).alias("beyond"), (F.col("a_shared") - F.col("i")).alias("outside")]
    lacks, adds = [f"lacks{k}" for k in range(4)], [f"adds{k}" for k in range(4)]
    known = placed.join(measured, ["a", "b"]).select(
        "region", "a", "a_n", "a_shared", "b_n", (1 - F.col("i") / F.col("u")).alias("away"), linked.alias("linked"), *beyond, *lacks, *adds
    )
    known = keep(known, "known")
    x = known.where("NOT linked").select("region", *[F.col(c).alias(f"x_{c}") for c in known.columns if c not in ("region", "b_n")])
    # Of the pivot's n-grams, both can hold at most those that neither lacks.
    lacking = sum((F.bit_count(F.col(c).bitwiseOR(F.col(f"x_{c}"))) for c in lacks), F.lit(0))
    inside = F.col("b_n") - lacking
    # Of those it lacks, at most the ones that aren't marked for one member alone.
    alone = sum((F.bit_count(F.col(c).bitwiseAND(F.bitwise_not(f"x_{c}"))) for c in adds), F.lit(0))
    x_alone = sum((F.bit_count(F.col(f"x_{c}").bitwiseAND(F.bitwise_not(c))) for c in adds), F.lit(0))
    most = inside + F.least("outside", "x_outside", F.col("beyond") - alone, F.col("x_beyond") - x_alone)
    once = F.col("linked") | (F.col("x_a") < F.col("a"))
    window = F.abs(F.col("x_away") - F.col("away")) <= radius + 1e-9
    reachable = (100 + percent) * most >= percent * (F.col("a_n") + F.col("x_a_n"))
    left = x.join(known, "region").where(once & (F.col("x_a") != F.col("a")) & window & _open("x_a_", "a_", percent) & reachable)
    return left.select(F.least("x_a", "a").alias("a"), F.greatest("x_a", "a").alias("b")).distinct()


def links(signed: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between set keys that connect all sets reachable over similar ones."""
    candidates = signed.where("shingles IS NOT NULL").dropDuplicates(["set_key"])
    sets = keep(candidates.select("set_key", "n_shingles", "n_shared", "common", "rarest", "shingles"), "sets")
    members = sets.select(F.explode("rarest").alias("region"), "set_key", "n_shingles", "n_shared", "common")
    members = members.toDF("region", "a", "a_n", "a_shared", "common")
    # In a large family even changed n-grams recur, so what counts is how frequent a set's n-grams are.
    typical = F.struct("common", "a_n", "a")
    pivots = members.groupBy("region").agg(F.max(typical).alias("p"), F.count("*").alias("members")).where("members > 1")
    pivots = keep(pivots.select("region", F.col("p.a").alias("b"), F.col("p.a_n").alias("b_n")), "pivots")
    placed = keep(members.drop("common").join(pivots, "region"), "placed")

    asked = keep(placed.where("a != b").select("a", "b").distinct(), "pairs")
    marks = [*_bits(F.array_except("of_b", "of_a"), "lacks"), *_bits(F.array_except("of_a", "of_b"), "adds")]
    measured = keep(_compare(asked, sets, *marks), "measured")
    rest = keep(_pairs_left(placed.where("a != b"), measured, percent), "pairs")
    similar = F.col("i") * 100 >= F.col("u") * percent
    return measured.select("a", "b", "i", "u").union(_compare(rest, sets)).where(similar).select("a", "b")


def find_groups(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """The group of near duplicates that each row of (doc_id, text) belongs to.

    Texts are compared as sets of ``size``-word sequences with A-Z in lower case; a shorter text is one
    sequence. Two rows are linked when their sets' intersection is at least ``percent`` % of the union.
    Returns row (a hash of id and text), doc_id, n_shingles, group (a key; null without words) and
    component_id: the smallest doc_id reachable over links. A text without words is linked with
    nothing and keeps its own id. Rows without doc_id join groups but don't name them. Repeated rows
    give repeated results. Other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc_id = F.col("doc_id").cast("long")
    rows = docs.select(F.xxhash64(doc_id, text).alias("row"), doc_id.alias("doc_id"), text.alias("text"))
    signed = keep(signatures(rows, size, percent), "signatures")
    found = roots(links(signed, percent))
    plain = signed.select("row", "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
    grouped = plain.join(found, plain["set_key"] == found["node"], "left")
    grouped = keep(grouped.select("row", "doc_id", "n_shingles", F.coalesce("root", "set_key").alias("group")), "grouped")
    named = keep(grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least")), "named")
    return grouped.join(named, "group", "left").select(
        "row", "doc_id", "n_shingles", "group", F.coalesce("least", "doc_id").alias("component_id")
    )


def keep_one(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """The given rows, but only one of each group of near duplicates: the one with the smallest doc_id.

    Texts without words are no duplicates of anything and all stay. Columns stay as they are.
    """
    groups = find_groups(docs, size, percent).where("group IS NOT NULL")
    first = groups.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    chosen = first.select(F.col("first.row").alias("key"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    blank = text.rlike(r"^[\x20\x09-\x0D]*$")
    # The given columns travel as one, so that none can clash with those added here.
    keyed = docs.select(F.struct("*").alias("given"), F.xxhash64(F.col("doc_id").cast("long"), text).alias("key"), blank.alias("blank"))
    kept = keyed.where("NOT blank").join(chosen, "key", "left_semi").dropDuplicates(["key"])
    return kept.select("given.*").union(keyed.where("blank").select("given.*"))
