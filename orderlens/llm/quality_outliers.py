"""Documents whose statistics are unlike those of their language and source.

Two fixed rules reject very short and very repetitive texts. Of the others, a few
statistics are turned into a vector per document: word length, length, and the
shares of symbols, repeated lines and repeated word runs. Per language and source
the minimum covariance determinant finds the centre and scatter of the half of
the documents that lie closest together, so that junk, even much of it, doesn't
move them. Documents far from the centre by Mahalanobis distance are rejected.

The estimates take in every document. Vectors are rounded and counted first, so
that a source of any size comes down to a bounded number of distinct vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.store import slices, stored
from orderlens.llm.words import runs, worker_hashes

BLANKS = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
#: Spread of each trait that is taken as ordinary in any source; also the step that traits are rounded to.
TOLERANCE = np.array([0.05, 0.5, 0.25, 0.5, 0.5])
#: Least and greatest value of each trait once rounded.
RANGE = np.array([[0, 4], [0, 16], [0, 4], [0, 4], [0, 4]])
#: Share of the documents that a centre and scatter are first taken from.
CORE = 0.5
#: How many documents of the language's own estimate count towards that of a source.
LANGUAGE_WEIGHT = 100
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_statistics(text: str) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines with a word in them, and
    words in a run of three that occurs twice or more."""
    words = text.encode("utf-8", "replace").split()
    chars = len(text) - sum(map(text.count, BLANKS))
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip(BLANKS):
            seen.add(line)
    triples = runs(worker_hashes().of(words), 3)
    _, which, times = np.unique(triples, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[starts + k] = True
    return len(words), chars, sum(map(text.count, SYMBOLS)), repeated_lines, int(covered.sum())


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the statistics of every row's whole text; null texts count as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            if batch.num_rows:
                found = zip(*(text_statistics(t or "") for t in batch["text"].to_pylist()))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], batch["source"], *map(pa.array, found)],
                                                 names=["doc_id", "lang", "source", *STATISTICS])

    columns = [F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), "text"]
    return docs.select(*columns).mapInArrow(
        measure, "doc_id long, lang string, source string, " + ", ".join(f"{s} long" for s in STATISTICS))


def traits() -> Column:
    """A document's vector: logarithms, so that ratios count and no long text stands out by size alone."""
    share = lambda part, whole: F.log1p(50 * F.col(part) / F.nullif(whole, F.lit(0)))
    return F.array(F.log(F.col("word_chars") / F.nullif("n_words", F.lit(0))), F.log("n_words"), share("n_symbols", "word_chars"),
                   share("n_dup_lines", "n_words"), share("n_repeat_words", "n_words"))


def chi_square(share: float, size: int) -> float:
    """The quantile of the chi-square distribution (Wilson and Hilferty's approximation)."""
    return size * (1 - 2 / (9 * size) + NormalDist().inv_cdf(share) * (2 / (9 * size)) ** 0.5) ** 3


def distances(points: np.ndarray, centre: np.ndarray, scatter: np.ndarray) -> np.ndarray:
    """Squared Mahalanobis distances."""
    off = points - centre
    return np.einsum("ni,ij,nj->n", off, np.linalg.inv(scatter), off)


def moments(points: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    centre = weights @ points / weights.sum()
    off = points - centre
    return centre, (off * weights[:, None]).T @ off / weights.sum()


def closest(distance: np.ndarray, counts: np.ndarray, wanted: float) -> np.ndarray:
    """How many of each point belong to the ``wanted`` nearest ones."""
    order = np.argsort(distance, kind="stable")
    before = np.cumsum(counts[order]) - counts[order]
    taken = np.zeros(len(counts))
    taken[order] = np.clip(wanted - before, 0, counts[order])
    return taken


def minimum_covariance(points: np.ndarray, counts: np.ndarray, core: float = CORE) -> tuple[np.ndarray, np.ndarray]:
    """Centre and scatter of points that occur ``counts`` times, by the minimum
    covariance determinant. Several starts, one around the median and one per
    trait, each take the ``core`` nearest points again and again until nothing
    changes. The one with the least determinant is scaled to the whole and
    estimated once more from all points that are no outliers to it. The result
    doesn't depend on the order of points."""
    order = np.lexsort(points.T)
    points, counts = points[order], counts[order].astype(float)
    total, size, least = counts.sum(), points.shape[1], np.diag(TOLERANCE**2)
    sorted_by = [np.argsort(column, kind="stable") for column in points.T]
    median = np.array([points[o[np.searchsorted(np.cumsum(counts[o]), total / 2)], j] for j, o in enumerate(sorted_by)])
    scaled = ((points - median) / TOLERANCE) ** 2

    def settle(start: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        found = (np.inf, start, start)
        while True:
            centre, scatter = moments(points, closest(start, counts, core * total))
            volume = float(np.linalg.det(scatter + least))
            if volume >= found[0] * (1 - 1e-9):
                return found
            found = volume, centre, scatter
            start = distances(points, centre, scatter + least)

    _, centre, scatter = min(map(settle, [scaled.sum(1), *scaled.T]), key=lambda found: found[0])
    distance = distances(points, centre, scatter + least)
    ordered = np.argsort(distance, kind="stable")
    middle = distance[ordered[np.searchsorted(np.cumsum(counts[ordered]), total / 2)]]
    scatter = scatter * max(1, middle / chi_square(0.5, size)) + least
    return moments(points, counts * (distances(points, centre, scatter) <= chi_square(0.975, size)))


def estimates(vectors: DataFrame, keys: list[str]) -> DataFrame:
    """``documents, centre, scatter`` per group of ``vectors`` (``cell`` and ``documents``)."""
    cells = vectors.groupBy(*keys, "cell").agg(F.sum("documents").alias("documents"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        points, counts = np.stack(group["cell"].to_list()) * TOLERANCE, group["documents"].to_numpy(float)
        centre, scatter = minimum_covariance(points, counts)
        row = {k: group[k].iloc[0] for k in keys}
        return pd.DataFrame([row | {"documents": counts.sum(), "centre": centre, "scatter": scatter.ravel()}])

    return cells.groupBy(*keys).applyInPandas(
        fit, ", ".join(f"{k} string" for k in keys) + ", documents double, centre array<double>, scatter array<double>")


def judge_quality(docs: DataFrame, confidence: float = 0.9999, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """``doc_id``, the statistics, ``base_failed``, ``distance`` and ``kept`` per
    row of ``docs``. ``base_failed``: fewer than ``least_words`` words or more than
    ``most_repeated`` percent of them in repeated runs. ``distance`` is the squared
    distance from the source's centre, null where the base rules decide; texts
    beyond the ``confidence`` quantile of the chi-square distribution aren't kept.

    A source's estimate is averaged with that of its language, which counts as
    100 documents; so small sources follow their language. Null languages and
    sources are groups of their own, and repeated rows each count."""
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = stored(with_statistics(docs).withColumn("base_failed", failed), "text_statistics")
    judged = measured.where("not base_failed").withColumn("traits", traits())
    rounded = F.array(*(F.round(F.greatest(F.lit(float(low)), F.least(F.lit(float(high)), F.col("traits")[i])) / step).cast("int")
                        for i, ((low, high), step) in enumerate(zip(RANGE, TOLERANCE))))
    vectors = stored(judged.withColumn("cell", rounded).groupBy("lang", "source", "cell").agg(F.count("*").alias("documents")),
                     "rounded_traits")

    language = estimates(vectors, ["lang"]).select(
        F.col("lang").alias("_lang"), F.col("centre").alias("_centre"), F.col("scatter").alias("_scatter"))
    weight = F.col("documents") / (F.col("documents") + LANGUAGE_WEIGHT)
    mixed = lambda own, other: F.zip_with(own, other, lambda a, b: a * weight + b * (1 - weight))
    known = stored(
        estimates(vectors, ["lang", "source"]).join(language, F.col("lang").eqNullSafe(F.col("_lang")))
        .select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), mixed("centre", "_centre").alias("centre"),
                mixed("scatter", "_scatter").alias("scatter")), "source_estimates")

    @F.pandas_udf("double")
    def distance(traits: pd.Series, centre: pd.Series, scatter: pd.Series) -> pd.Series:
        out = np.full(len(traits), np.nan)
        there = traits.notna().to_numpy()
        if there.any():
            size = len(TOLERANCE)
            off = np.stack(traits[there].to_list()) - np.stack(centre[there].to_list())
            spread = np.stack(scatter[there].to_list()).reshape(-1, size, size) + np.diag(TOLERANCE**2)
            out[there] = (off * np.linalg.solve(spread, off[:, :, None])[:, :, 0]).sum(1)
        return pd.Series(out)

    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    far = F.when(~F.col("base_failed"), distance(F.when(~F.col("base_failed"), traits()), "centre", "scatter"))
    return (measured.join(known, same, "left").withColumn("distance", far)
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= chi_square(confidence, len(TOLERANCE))))
            .select("doc_id", *STATISTICS, "base_failed", F.coalesce("kept", F.lit(False)).alias("kept"), "distance"))
