"""Hard negatives for training embeddings: rows of another label that score
nearly as high with an anchor as its own positives.

Every vector is stored with its angles to a few orthogonal reference directions
and its angle to the space they span. The triangle inequality for angles, taken
over all references at once, gives an interval for the cosine between two
vectors; times both norms, and widened by more than the rounding of 32-bit
arithmetic, it bounds their score from both sides. Only where that interval
meets a window that still lacks better rows is the integer score computed.

Anchors are taken in blocks of bounded size, each held by every task while it
reads its share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.store import slices, stored
from orderlens.llm.topk_search import usable

#: Vectors that the reference directions are chosen from. They steer speed alone.
REFERENCE_SAMPLE = 10_000
#: Share of the squared lengths that the references leave to the last angle.
LEFT_OVER = 0.1
#: Components of all anchors searched for in one pass over the rows.
BLOCK_COMPONENTS = 4_000_000
LOWEST = np.iinfo(np.int64).min + 1
HIGHEST = np.iinfo(np.int64).max


def reference_directions(vectors: np.ndarray, left_over: float = LEFT_OVER) -> np.ndarray:
    """Orthogonal directions, one per column, that hold all but ``left_over`` of
    the vectors' squared lengths."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit = vectors / np.where(lengths > 0, lengths, 1)
    held, directions = np.linalg.eigh(unit.T @ unit)
    share = np.cumsum(held[::-1]) / max(held.sum(), 1e-300)
    return directions[:, ::-1][:, : int(np.searchsorted(share, 1 - left_over)) + 1]


def angles_to(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms, and angles to each reference and (last column) to their span."""
    norms = np.linalg.norm(vectors, axis=1)
    cosines = np.clip(vectors @ references / np.where(norms > 0, norms, 1)[:, None], -1, 1)
    within = np.sqrt(np.clip((cosines**2).sum(1), 0, 1))
    return norms, np.arccos(np.column_stack([cosines, within])).astype(np.float32)


@dataclass
class Rows:
    """Vectors with what is stored about them."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    def __post_init__(self):
        scaled = self.norms.astype(np.float32)
        self.along = np.cos(self.angles[:, :-1]) * scaled[:, None]
        # An angle rounded to 32 bits may hide a little of what lies outside the references' span.
        self.beside = (np.sin(self.angles[:, -1]) + np.float32(1e-6)) * scaled

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Rows:
        flat = lambda name: batch[name].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        plain = lambda name: batch[name].to_numpy(zero_copy_only=False)
        return cls(plain("vec_id"), plain("label"), flat("v"), plain("norm"), flat("angles"))


class WindowSearch:
    """The best ``k`` rows shown so far per anchor and score window, of the
    anchor's label or of others. ``low`` and ``high`` have one row per anchor
    and one column per window; a window with ``low`` above ``high`` takes none."""

    def __init__(self, anchors: Rows, low: np.ndarray, high: np.ndarray, k: int, same_label: bool, tile: int = 1024):
        self.anchors, self.low, self.high, self.k, self.same_label, self.tile = anchors, low, high, k, same_label, tile
        self.scores = np.full((low.size, k), LOWEST)
        self.found = np.full((low.size, k), HIGHEST)
        self.scored = 0

    def show(self, rows: Rows) -> None:
        for start in range(0, len(self.anchors.ids), self.tile):
            self._show(rows, slice(start, start + self.tile))

    def _show(self, rows: Rows, part: slice) -> None:
        a, windows = self.anchors, self.low.shape[1]
        low, high = self.low[part], self.high[part]
        worst = self.scores[:, -1].reshape(self.low.shape)[part]
        wanted = np.where(low <= high, np.maximum(low, worst), HIGHEST)

        middle = a.along[part] @ rows.along.T
        slack = np.float32(1e-6 * middle.dtype.type(a.along.shape[1] + 8))
        reach = np.outer(a.beside[part], rows.beside) + slack * np.outer(a.norms[part], rows.norms).astype(np.float32) + 1
        related = (a.labels[part][:, None] == rows.labels) == self.same_label
        # The widest window of an anchor first, then each of its windows for the pairs left.
        least, most = wanted.min(1)[:, None].astype(np.float32), high.max(1)[:, None].astype(np.float32)
        i, j = np.nonzero(related & (middle + reach >= least) & (middle - reach <= most))
        top, bottom = (middle + reach)[i, j], (middle - reach)[i, j]
        open_windows = (top[:, None] >= wanted[i].astype(np.float32)) & (bottom[:, None] <= high[i].astype(np.float32))
        possible = open_windows.any(1) & (a.ids[part][i] != rows.ids[j])
        i, j = i[possible], j[possible]
        if not len(i):
            return
        exact = np.concatenate([np.einsum("nd,nd->n", a.vectors[part][i[s : s + 50_000]], rows.vectors[j[s : s + 50_000]])
                                for s in range(0, len(i), 50_000)])
        self.scored += len(i)
        exact = np.rint(exact).astype(np.int64)
        pair, window = np.nonzero((exact[:, None] >= wanted[i]) & (exact[:, None] <= high[i]))
        self._keep((i[pair] + part.start) * windows + window, exact[pair], rows.ids[j[pair]])

    def _keep(self, keys: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        order = np.lexsort((ids, -scores, keys))
        keys, scores, ids = keys[order], scores[order], ids[order]
        touched, first, group = np.unique(keys, return_index=True, return_inverse=True)
        place = np.arange(len(keys)) - first[group]
        few = place < self.k
        new_scores, new_ids = np.full((len(touched), self.k), LOWEST), np.full((len(touched), self.k), HIGHEST)
        new_scores[group[few], place[few]], new_ids[group[few], place[few]] = scores[few], ids[few]
        both, found = np.hstack([self.scores[touched], new_scores]), np.hstack([self.found[touched], new_ids])
        best = np.lexsort((found, -both), axis=1)[:, : self.k]
        self.scores[touched] = np.take_along_axis(both, best, 1)
        self.found[touched] = np.take_along_axis(found, best, 1)

    def results(self) -> pa.RecordBatch:
        """``anchor_id, upper, vec_id, score`` of what was found; ``upper`` is the window's upper end."""
        real = self.scores > LOWEST
        spread = lambda values: np.broadcast_to(values[:, None], real.shape)[real]
        columns = (spread(np.repeat(self.anchors.ids, self.low.shape[1])), spread(self.high.ravel()),
                   self.found[real], self.scores[real])
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "upper", "vec_id", "score"])


def _search(rows: DataFrame, anchors: DataFrame, block_rows: int, k: int, same_label: bool, least_percent: int = 0) -> DataFrame:
    """``anchor_id, upper, rank, vec_id, score``: the best ``k`` rows per anchor
    and window. ``anchors`` have an array ``uppers`` of their windows' upper ends."""
    spark = rows.sparkSession
    blocks = max(1, -(-anchors.count() // block_rows))
    anchors = stored(anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), "anchors")

    def search(block: int) -> DataFrame:
        asked: pd.DataFrame = anchors.where(F.col("block") == block).drop("block").toPandas()
        width = max([1, *asked["uppers"].map(len)])
        high = np.full((len(asked), width), -1, np.int64)
        for i, uppers in enumerate(asked.pop("uppers")):
            high[i, : len(uppers)] = uppers
        low = np.full_like(high, LOWEST) if same_label else -(-least_percent * high // 100)
        low[high < 0] = 0
        shared = spark.sparkContext.broadcast((pa.RecordBatch.from_pandas(asked, preserve_index=False), low, high))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found, low, high = shared.value
            if found.num_rows:
                searching = WindowSearch(Rows.of(found), low, high, k, same_label)
                for batch in slices(batches, 256):
                    searching.show(Rows.of(batch))
                yield searching.results()

        found = rows.mapInArrow(scan, "anchor_id long, upper long, vec_id long, score long")
        return found if blocks == 1 else stored(found, "hard_negative_block")

    order = Window.partitionBy("anchor_id", "upper").orderBy(F.desc("score"), "vec_id")
    every = reduce(DataFrame.unionByName, [search(b) for b in range(blocks)])
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, scale: int = 256, block_components: int = BLOCK_COMPONENTS) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. An anchor's positives are the ``positives`` rows of its
    label that score highest with it. Each gets the ``negatives`` highest rows of
    other labels that score at most as high as it and at least ``least_percent``
    percent of that. A score is the inner product of ``floor(scale * x)``; equal
    ones go to the smaller ``vec_id``. Positives that score below 0 get none.

    Rows take no part whose ``vec_id``, ``label`` or ``embedding`` is null, or
    whose vector is empty or has a component that is null or not finite. Shorter
    vectors count as filled up with zeros. Rows with the anchor's ``vec_id`` are
    its own; other repeated rows each count. Extra columns are ignored."""
    whole = stored(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding")).select(
            F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce(is_anchor, F.lit(False)).alias("asks"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v")), "labelled_vectors")
    size = whole.agg(F.max(F.size("v"))).first()[0] or 1
    whole = whole.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("v"))))
    sample = whole.select("v").orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCE_SAMPLE).toPandas()["v"]
    references = reference_directions(np.stack(sample.to_list()) if len(sample) else np.ones((1, size)))

    def add_angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                norms, angles = angles_to(batch["v"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size), references)
                lists = pa.ListArray.from_arrays(np.arange(0, angles.size + 1, angles.shape[1], dtype=np.int32), angles.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norms), lists],
                                                 names=[*batch.schema.names, "norm", "angles"])

    rows = stored(whole.mapInArrow(
        add_angles, "vec_id long, label long, asks boolean, v array<double>, norm double, angles array<float>"), "vector_angles")
    parts = ["vec_id", "label", "v", "norm", "angles"]
    anchors = (rows.where("asks").groupBy("vec_id").agg(F.min(F.struct("label", "v", "norm", "angles")).alias("row"))
               .select("vec_id", "row.*"))
    rows, block_rows = rows.select(parts), max(1, block_components // size)

    own = stored(_search(rows, anchors.withColumn("uppers", F.array(F.lit(HIGHEST))), block_rows, positives, True)
                 .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    windows = own.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_set("positive_score").alias("uppers"))
    found = _search(rows, anchors.join(windows, "vec_id"), block_rows, negatives, False, least_percent).select(
        "anchor_id", F.col("upper").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("score").alias("negative_score"))
    return own.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
