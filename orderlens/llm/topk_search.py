"""Exact nearest vectors by inner product, with most vectors ruled out early.

A vector is summarised at several resolutions: the mean and the deviation of
each of a few long segments, then of more, shorter ones. Two vectors' segment
means and deviations bound their inner product from above (equivalently, their
distance from below). A candidate whose bound is under a query's k-th best
score so far is dropped for that query, coarse summaries first. Exact scores are
computed for the survivors alone, from the highest bound down, so that the
first few already rule out most of the others.

Queries are taken in blocks of bounded size, each held by every task while it
reads its share of the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.store import slices, stored

SEGMENTS = (2, 8, 32)
#: Queries searched in one pass over the candidates.
QUERY_BLOCK = 100_000
#: Queries whose bounds are held at the same time.
QUERIES_AT_ONCE = 1000
LOWEST = -(1 << 62)


def summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per resolution, the scaled means and deviations of each segment: the sums
    of the products of two vectors' entries bound their inner product."""
    out = []
    for n in SEGMENTS:
        parts = np.array_split(vectors, min(n, vectors.shape[1]), axis=1)
        means = np.stack([p.sum(1) / np.sqrt(p.shape[1]) for p in parts], 1)
        squares = np.stack([(p * p).sum(1) for p in parts], 1)
        out.append((means, np.sqrt(np.maximum(squares - means**2, 0))))
    return out


class Search:
    """The best ``k`` of the candidates shown so far, for each query."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.summaries = summaries(vectors)
        self.scores = np.full((len(ids), k), LOWEST)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        #: Exact scores computed so far.
        self.exact = 0

    def show(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        shown = summaries(vectors)
        for start in range(0, len(self.ids), QUERIES_AT_ONCE):
            queries, candidates = np.arange(start, min(start + QUERIES_AT_ONCE, len(self.ids))), np.arange(len(ids))
            for (qm, qd), (cm, cd) in zip(self.summaries, shown):
                bound = (qm[queries] @ cm[candidates].T + qd[queries] @ cd[candidates].T) * (1 + 1e-9) + 1
                possible = bound >= self.scores[queries, -1, None]
                some, any_query = possible.any(1), possible.any(0)
                queries, candidates, bound = queries[some], candidates[any_query], bound[some][:, any_query]
            for query, bounds in zip(queries, bound):
                self.compare(query, ids[candidates], vectors, candidates, bounds)

    def compare(self, query: int, ids: np.ndarray, vectors: np.ndarray, rows: np.ndarray, bounds: np.ndarray) -> None:
        """Exact scores of one query: first of the candidates with the highest
        bounds, then of those that can still beat what these brought."""
        order = np.argsort(-bounds, kind="stable")
        order = order[ids[order] != self.ids[query]]
        step = 4 * self.k
        while True:
            order = order[: np.searchsorted(-bounds[order], -self.scores[query, -1], side="right")]
            if not len(order):
                return
            near, order = order[:step], order[step:]
            self.exact += len(near)
            scores = np.append(self.scores[query], np.rint(vectors[rows[near]] @ self.vectors[query]).astype(np.int64))
            found = np.append(self.found[query], ids[near])
            best = np.lexsort((found, -scores))[: self.k]
            self.scores[query], self.found[query] = scores[best], found[best]
            step *= 2


def usable(vector: str) -> Column:
    """A vector with at least one component, all of them finite."""
    return (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                    query_block: int = QUERY_BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the highest inner
    product for each row that ``is_query`` picks. Components are turned into
    ``floor(scale * x)`` first. Equal scores go to the smaller ``vec_id``.

    Rows without a key, and vectors that are null, empty or have a component
    that is null or not finite, take no part; vectors of another length than a
    query's are no candidates for it. Rows with the query's key are its own."""
    spark = vectors.sparkSession
    whole = vectors.where(F.col("vec_id").isNotNull() & usable("embedding")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"),
        F.size("embedding").alias("length"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = stored(whole, "search_vectors")
    queries = rows.where("asks").select("vec_id", "v", "length").distinct()
    count = queries.count()
    blocks = max(1, -(-count // query_block))
    queries = stored(queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), "search_queries")
    schema = "query_id long, vec_id long, score long"

    def search(block: int) -> DataFrame:
        asked = queries.where(F.col("block") == block).toPandas()
        by_length = {int(n): (g["vec_id"].to_numpy(np.int64), np.stack(g["v"].to_list()))
                     for n, g in asked.groupby("length")}
        shared = spark.sparkContext.broadcast(by_length)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searches = {n: Search(*q, k) for n, q in shared.value.items()}
            for batch in slices(batches, 2000):
                lengths, ids = batch["length"].to_numpy(), batch["vec_id"].to_numpy()
                for n in set(lengths.tolist()) & set(searches):
                    mine = pa.array(lengths == n)
                    flat = batch["v"].filter(mine).flatten().to_numpy(zero_copy_only=False)
                    searches[n].show(ids[lengths == n], flat.reshape(-1, n))
            for s in searches.values():
                real = s.scores > LOWEST
                asking = np.broadcast_to(s.ids[:, None], real.shape)
                yield pa.RecordBatch.from_arrays([pa.array(a[real]) for a in (asking, s.found, s.scores)],
                                                 names=["query_id", "vec_id", "score"])

        found = rows.select("vec_id", "v", "length").mapInArrow(scan, schema)
        return found if blocks == 1 else stored(found, "search_block")

    ranked = reduce(DataFrame.unionByName, [search(b) for b in range(blocks)])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
