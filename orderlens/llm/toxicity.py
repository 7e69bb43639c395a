"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Only some toxic documents are known; the rest of the corpus is a mixture of
clean and toxic text. Non-negative positive-unlabelled learning estimates the
risk on clean text as the risk on the mixture minus, weighted by the share of
toxic documents (the class prior), the risk on confirmed toxic ones. Where that
estimate falls below zero the classifier has begun to memorise its sample, and
the step is reversed.

Features are the lower-case words of a text and the runs of four and five
letters in them, hashed. The classifiers are trained with numpy on a bounded
sample and score every text as a whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.store import slices, worker_memory

FEATURES = 1 << 20
#: Bounds of the training sample.
POSITIVES, UNLABELLED = 3000, 6000
#: Features kept for the classifiers.
SELECTED = 2000
CLASSIFIERS = 3
REMEMBERED_WORDS = 300_000


def word_features(word: str) -> list[int]:
    data = word.strip(".,;:!?\"'()").encode("utf-8", "replace")
    grams = {data[i : i + n] for n in (4, 5) for i in range(len(data) - n + 1)}
    return [zlib.crc32(g, len(g)) % FEATURES for g in grams] + [zlib.crc32(data) % FEATURES]


def text_features(text: str | None) -> np.ndarray:
    words = set((text or "").lower().split())
    return np.unique(np.fromiter((f for w in words for f in word_features(w)), np.int32))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_nnpu(positive: np.ndarray, unlabelled: np.ndarray, prior: float, start: np.ndarray, steps: int = 200,
             rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights (bias last) of a linear classifier that minimises the non-negative
    positive-unlabelled risk. A text's loss is the sigmoid of its score on the
    wrong side, which is bounded, so no single text outweighs the others. That
    risk has flat stretches; ``start`` should separate most examples already."""
    p = np.hstack([positive, np.ones((len(positive), 1), np.float32)])
    u = np.hstack([unlabelled, np.ones((len(unlabelled), 1), np.float32)])
    w = start.astype(np.float32)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        sp, su = sigmoid(p @ w), sigmoid(u @ w)
        on_toxic = prior * ((sp * (1 - sp)) @ p) / len(p)
        clean_gradient = (su * (1 - su)) @ u / len(u) - on_toxic
        memorised = su.mean() < prior * sp.mean()
        gradient = -clean_gradient if memorised else clean_gradient - on_toxic
        gradient = gradient + decay * w
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w = w - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


@dataclass
class ToxicityModel:
    """Hashed features with one row of weights per classifier."""

    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scorer(self):
        """A function from texts to scores that remembers each word's features."""
        place = {int(f): k for k, f in enumerate(self.features)}
        known: dict[str, tuple[int, ...]] = worker_memory(dict)
        known.clear()  # another model's features

        def score(texts: list[str | None]) -> np.ndarray:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            out = np.empty(len(texts))
            for i, text in enumerate(texts):
                words = set((text or "").lower().split())
                for word in words.difference(known):
                    known[word] = tuple(place[f] for f in word_features(word) if f in place)
                found = list(set().union(*map(known.__getitem__, words)))
                out[i] = sigmoid(self.weights[:, found].sum(1) + self.bias).mean()
            return out

        return score


def train_toxicity(docs: DataFrame, labels: DataFrame, positives: int = POSITIVES, unlabelled: int = UNLABELLED,
                   classifiers: int = CLASSIFIERS) -> ToxicityModel:
    """Learn from at most ``positives`` documents that ``labels.toxic`` marks
    with 1 and ``unlabelled`` other texts of ``docs``, both chosen by a hash of
    ``doc_id``. The class prior is the share of toxic rows in ``labels``. With no
    toxic example, every score is low."""
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    chosen = (
        known.where("toxic = 1").select("doc_id", F.lit(1).alias("kind"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(positives)
        .unionByName(docs.select("doc_id", F.lit(0).alias("kind"))
                     .orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(unlabelled))
        .distinct()
    )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [text_features(t).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["kind"], pa.array(found, pa.binary())], names=["kind", "found"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("kind", "text")
    rows = sample.mapInArrow(gather, "kind int, found binary").collect()
    sets = {k: [np.frombuffer(r["found"], np.int32) for r in rows if r["kind"] == k] for k in (0, 1)}
    if not sets[0] or not sets[1]:
        return ToxicityModel(np.zeros(0, np.int32), np.zeros((1, 0)), np.array([-4.0]))
    seen = {k: np.bincount(np.concatenate(v), minlength=FEATURES) for k, v in sets.items()}
    share = {k: (seen[k] + 0.5) / (len(v) + 1) for k, v in sets.items()}
    lift = np.where(seen[1] >= max(3, len(sets[1]) // 200), share[1] * np.log(share[1] / share[0]), 0)
    lift[share[1] < 3 * share[0]] = 0
    features = np.sort(np.argsort(-lift, kind="stable")[: min(SELECTED, int((lift > 0).sum()))]).astype(np.int32)
    place = np.full(FEATURES, -1)
    place[features] = np.arange(len(features))

    def matrix(found: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(found), len(features)), np.float32)
        for i, f in enumerate(found):
            k = place[f]
            out[i, k[k >= 0]] = 1
        return out

    positive, mixture = matrix(sets[1]), matrix(sets[0])
    start = np.append(np.log(share[1] / share[0])[features] / 2, -3)
    fitted = [fit_nnpu(positive, mixture[k::classifiers], prior, start) for k in range(min(classifiers, len(mixture)))]
    weights = np.array(fitted)
    return ToxicityModel(features, weights[:, :-1], weights[:, -1])


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Callable[[str], Column]:
    """A function of a text column: near 1 for toxic text, near 0 for clean,
    null and empty text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = shared.value.scorer()
        for texts in batches:
            yield pd.Series(scorer(texts.tolist()))

    return score


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, that score below ``threshold``."""
    return docs.where(toxicity_score(docs.sparkSession, model)("text") < threshold)
