"""Exact top-k inner products by the threshold algorithm, block by block.

Candidates and queries are dealt into blocks of bounded size, and every task searches one block of
candidates for one block of queries. It keeps a sorted list of the candidates for each dimension and
reads all lists from their best end at once. Each candidate that turns up is scored in full. No
candidate still unread can score more than the values at the current depth together allow, so reading
stops once that bound lies below the k-th score found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 16384
QUERIES_PER_BLOCK = 1024
FIRST_DEPTH = 32

FOUND_TYPE = "query_id long, vec_id long, score long"


class SortedLists:
    """Candidates of one block with a sorted list for every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self._order = np.argsort(self.vectors, axis=0, kind="stable")
        self._values = np.take_along_axis(self.vectors, self._order, axis=0)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates other than ``query_id``; ties to smaller ids."""
        n = len(self.ids)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        unseen = self.ids != query_id
        best, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=query.dtype)
        read, depth = 0, FIRST_DEPTH
        while unseen.any():
            to = min(depth, n)
            before = unseen.copy()
            unseen[self._order[n - to : n - read, up].ravel()] = False
            unseen[self._order[read:to, down].ravel()] = False
            if to == n:
                unseen[:] = False
            new = np.flatnonzero(before & ~unseen)
            best = np.concatenate([best, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            # Positions follow ids, so they settle ties.
            top = np.lexsort((best, -scores))[:k] if len(best) <= 4 * k else self._top(best, scores, k)
            best, scores = best[top], scores[top]
            if to == n:
                break
            bound = self._values[n - to - 1, up] @ query[up] + self._values[to, down] @ query[down]
            if len(best) == k and bound < scores[-1]:
                break
            read, depth = to, to * 2
        return self.ids[best], scores

    @staticmethod
    def _top(best: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        good = np.flatnonzero(scores >= least)
        return good[np.lexsort((best[good], -scores[good]))[:k]]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    lengths = np.asarray(lists.value_lengths(), dtype=np.int64)
    flat = np.asarray(lists.flatten(), dtype=np.float64)
    out = np.zeros((len(lengths), width))
    rows = np.repeat(np.arange(len(lengths)), lengths)
    out[rows, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return out


def exact_type(largest: float, width: int) -> type:
    """The smallest number type in which no inner product of such vectors is rounded."""
    most = largest * largest * max(width, 1)
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else object


def search_block(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k best candidates of one block for each query of another."""
    found = []
    if candidates.num_rows and queries.num_rows:
        width = max(int(np.max(np.asarray(t["vector"].combine_chunks().value_lengths()))) for t in (candidates, queries))
        both = [_matrix(t["vector"], width) for t in (candidates, queries)]
        kind = exact_type(max(np.abs(m).max(initial=0) for m in both), width)
        if kind is object:
            both = [np.array([[int(x) for x in row] for row in m], dtype=object).reshape(m.shape) for m in both]
        lists = SortedLists(candidates["vec_id"].to_numpy(), both[0].astype(kind))
        for query_id, query in zip(queries["vec_id"].to_pylist(), both[1].astype(kind)):
            ids, scores = lists.search(query_id, query, k)
            found.append((np.full(len(ids), query_id), ids, scores.astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * 3
    return pa.table([pa.array(c.astype(np.int64)) for c in columns], names=["query_id", "vec_id", "score"])


def scaled(vector: Column, factor: int) -> Column:
    """floor(factor * x) of every component, as double."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(factor)) * x.cast("double")).cast("double"))


def top_k(vectors: DataFrame, is_query: Column, k: int, factor: int = 64) -> DataFrame:
    """For each query row, the k other rows with the greatest inner product of scaled components.

    ``vectors`` has vec_id and embedding. Returns query_id, rank from 1, vec_id and score; ties go to
    the smaller vec_id. Rows without vec_id and vectors that are null or hold a null, NaN or infinite
    component take no part; missing last components count as 0. Repeated rows count once, and rows
    that share a query's id are not its candidates. Other columns are not read.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = usable.select(
        F.col("vec_id").cast("long"), scaled(F.col("embedding"), factor).alias("vector"), is_query.alias("is_query")
    ).distinct()
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, groups = n // CANDIDATES_PER_BLOCK + 1, n_queries // QUERIES_PER_BLOCK + 1
    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    group = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int")
    each_group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    each_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    candidates = rows.select("vec_id", "vector", own.alias("block"), each_group.alias("group"))
    queries = rows.where("is_query").select("vec_id", "vector", each_block.alias("block"), group.alias("group"))
    found = (
        candidates.groupBy("block", "group")
        .cogroup(queries.groupBy("block", "group"))
        .applyInArrow(lambda left, right: search_block(left, right, k), FOUND_TYPE)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
