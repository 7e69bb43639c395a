"""Secrets in texts: fixed patterns, and a small network for what they miss.

The patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings. A convolutional network over characters then judges every
unbroken string of eight or more characters together with the text around it,
long ones in overlapping views, of which the highest score counts. It learns from
every string of all documents but those kept apart: the patterns' findings are its
secrets. On all strings of the documents kept apart, its scores are calibrated to
probabilities and the threshold is set as high as the wanted recall allows. Strings
above it that no pattern found are added.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.store import slices, stored

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
SHORTEST = 8
KINDS = ("assign", "access", "hex", "model")
#: Characters the network sees at once: before a place in a string, and from there on.
BEFORE, FROM = 24, 56
#: From one view of a long string to the next.
STEP = 32
IN_STRING = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"))
#: Most strings of either kind that every task starts with.
STARTING_STRINGS = 6_000
#: Strings in one step of learning, and how many of them are of the rarer kind at least.
STEP_STRINGS, RARE_STRINGS = 256, 32
#: Fewest strings of each kind on either side for documents to be kept apart.
FEWEST_APART = 5
#: Scores are counted in steps of one part in so many.
SCORE_PARTS = 1000
RECALL = 0.98


def pattern_findings(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of what the patterns find, in code points."""
    lower, found = text.lower(), []
    if any(k in lower for k in KEYWORDS):
        found += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


@dataclass
class Views:
    """Overlapping views of all unbroken strings of some texts, in their order."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    at: np.ndarray
    codes: np.ndarray


def all_views(texts: list[str | None]) -> Views:
    """What the network sees of every string: one byte a character from ``BEFORE``
    characters before a place to ``FROM`` after it, those around the string with
    the high bit set."""
    gap = b"\0" * (BEFORE + FROM)
    parts = [(t or "").encode("ascii", "replace") for t in texts]
    joined = np.frombuffer(gap + b"".join(p + gap for p in parts), np.uint8)
    begin = len(gap) + np.cumsum([0, *(len(p) + len(gap) for p in parts)])
    edges = np.flatnonzero(np.diff(IN_STRING[joined].view(np.int8)))
    start, end = edges[::2] + 1, edges[1::2] + 1
    long = end - start >= SHORTEST
    start, end = start[long], end[long]
    count = np.maximum(1, -((start - end + FROM - BEFORE - STEP) // STEP))
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start, end = np.repeat(start, count), np.repeat(end, count)
    at = start + STEP * number
    codes = np.lib.stride_tricks.sliding_window_view(joined, BEFORE + FROM)[at - BEFORE]
    place = np.arange(-BEFORE, FROM, dtype=np.int32)
    inside = (place >= (start - at)[:, None]) & (place < (end - at)[:, None])
    text = np.searchsorted(begin, start, "right") - 1
    return Views(text, start - begin[text], end - begin[text], at - begin[text], np.where(inside, codes, codes | 128))


def views(text: str, start: int, end: int) -> list[tuple[int, bytes]]:
    """The views of one string of a text, with their places."""
    seen = all_views([text])
    return [(int(seen.at[i]), seen.codes[i].tobytes()) for i in np.flatnonzero((seen.start == start) & (seen.end == end))]


def characters(text: str, at: int) -> bytes:
    """What the network sees at one place of a text."""
    seen = all_views([text])
    return seen.codes[np.flatnonzero(seen.at == at)[0]].tobytes()


def in_findings(seen: Views, found: list[list[tuple[str, int, int]]]) -> tuple[np.ndarray, np.ndarray]:
    """Per view, whether its string meets a pattern's finding, and whether the view shows it."""
    meets, shows = np.zeros((2, len(seen.at)), bool)
    for i in (i for i, f in enumerate(found) if f):
        rows = slice(*np.searchsorted(seen.text, [i, i + 1]))
        for _, a, b in found[i]:
            inside = (a < seen.end[rows]) & (seen.start[rows] < b)
            meets[rows] |= inside
            shows[rows] |= inside & (a < seen.at[rows] + FROM) & (seen.at[rows] - BEFORE < b)
    return meets, shows


def examples(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each view of each string, and whether it shows a pattern's finding. Other
    views of a string with a finding are left out."""
    seen = all_views(texts)
    meets, shows = in_findings(seen, [pattern_findings(t or "") for t in texts])
    taken = shows | ~meets
    return seen.codes[taken], shows[taken]


@dataclass
class CharacterNetwork:
    """Embedding, convolution, maximum over places, one output."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 1.0
    width: int = 5

    def _tables(self) -> np.ndarray:
        """What each character adds at each place in a filter."""
        filters = self.filters.reshape(self.width, -1, len(self.bias))
        return np.einsum("cd,wdf->wcf", self.embedding, filters, optimize=True).astype(np.float32)

    def _active(self, tables: np.ndarray, codes: np.ndarray) -> np.ndarray:
        places, codes = codes.shape[1] - self.width + 1, codes.astype(np.intp)
        active = tables[0].take(codes[:, :places], axis=0)
        for k in range(1, self.width):
            active += tables[k].take(codes[:, k : k + places], axis=0)
        return active

    def scores(self, codes: np.ndarray) -> np.ndarray:
        tables = self._tables()
        parts = [np.maximum(self._active(tables, codes[i : i + 500]).max(1) + self.bias, 0) @ self.out[:-1] + self.out[-1]
                 for i in range(0, len(codes), 500)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def _probability(self, scores: np.ndarray) -> np.ndarray:
        a, b = self.scale
        return 1 / (1 + np.exp(-np.clip(a * scores + b, -30, 30)))

    def probability(self, codes: np.ndarray) -> np.ndarray:
        return self._probability(self.scores(codes))

    def learn(self, steps: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], rate: float, moments: dict) -> None:
        """Follow the gradient of each step's codes, labels and weights (Adam).
        ``moments`` carries what the method remembers from call to call."""
        for codes, labels, weight in steps:
            tables = self._tables()
            active = self._active(tables, codes)
            top = active.argmax(1)
            pooled = np.maximum(np.take_along_axis(active, top[:, None], 1)[:, 0] + self.bias, 0)
            score = pooled @ self.out[:-1] + self.out[-1]
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) * weight / len(codes)
            to_filter = error[:, None] * self.out[:-1] * (pooled > 0)
            size, filters = len(self.embedding), np.arange(len(self.bias))
            to_tables = np.stack([
                np.bincount((np.take_along_axis(codes, top + k, 1).astype(np.int64) * len(filters) + filters).ravel(),
                            to_filter.ravel(), size * len(filters)).reshape(size, -1) for k in range(self.width)])
            by_place = self.filters.reshape(self.width, -1, len(filters))
            gradients = {"embedding": np.einsum("wcf,wdf->cd", to_tables, by_place, optimize=True),
                         "filters": np.einsum("cd,wcf->wdf", self.embedding, to_tables, optimize=True).reshape(self.filters.shape),
                         "bias": to_filter.sum(0), "out": np.append(error @ pooled, error.sum())}
            t = moments["steps"] = moments.get("steps", 0) + 1
            for n, gradient in gradients.items():
                m, v = moments.get(n, (0.0, 0.0))
                m, v = moments[n] = m + 0.1 * (gradient - m), v + 0.001 * (gradient**2 - v)
                setattr(self, n, getattr(self, n) - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8))

    @classmethod
    def fit(cls, codes: np.ndarray, labels: np.ndarray, filters: int = 16, dims: int = 8, epochs: int = 12,
            seed: int = 3) -> CharacterNetwork:
        rng = np.random.default_rng(seed)
        net = cls(rng.normal(0, 0.5, (256, dims)), rng.normal(0, 0.2, (cls.width * dims, filters)),
                  np.zeros(filters), rng.normal(0, 0.2, filters + 1))
        weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-3), 0.5 / max(1 - labels.mean(), 1e-3))
        moments = {}
        for _ in range(epochs):
            orders = np.array_split(rng.permutation(len(codes)), max(1, len(codes) // 64))
            net.learn(((codes[rows], labels[rows], weight[rows]) for rows in orders), 0.01, moments)
        return net

    def parameters(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in (self.embedding, self.filters, self.bias, self.out)])

    def with_parameters(self, values: np.ndarray) -> CharacterNetwork:
        shapes = [x.shape for x in (self.embedding, self.filters, self.bias, self.out)]
        parts = np.split(values, np.cumsum([np.prod(x) for x in shapes])[:-1])
        return CharacterNetwork(*(p.reshape(x) for p, x in zip(parts, shapes)))

    def calibrate(self, codes: np.ndarray, labels: np.ndarray, recall: float) -> None:
        """Fit the scores to probabilities and set the threshold by ``recall``."""
        self.calibrate_scores(self.scores(codes), labels, np.ones(len(codes)), recall)

    def calibrate_scores(self, score: np.ndarray, labels: np.ndarray, count: np.ndarray, recall: float) -> None:
        """The same from scores that occur ``count`` times each. Both kinds weigh the same."""
        secrets, plain = count[labels == 1].sum(), count[labels != 1].sum()
        weight = count * np.where(labels == 1, 0.5 / max(secrets, 1), 0.5 / max(plain, 1))
        a, b = 1.0, 0.0
        target = np.where(labels == 1, 1 - 1 / (secrets + 2), 1 / (plain + 2))
        for _ in range(500):
            off = (1 / (1 + np.exp(-np.clip(a * score + b, -30, 30))) - target) * weight
            a, b = max(1e-3, a - 0.05 * (off * score).sum()), b - 0.05 * off.sum()
        self.scale = (a, b)
        order = np.argsort(score[labels == 1], kind="stable")
        missed = np.cumsum(count[labels == 1][order]) <= (1 - recall) * (secrets - 1)
        self.threshold = float(self._probability(score[labels == 1][order][missed.sum()]))


def train_network(docs: DataFrame, recall: float = RECALL, starting_strings: int = STARTING_STRINGS) -> CharacterNetwork | None:
    """Learn from the strings of all documents: those in a pattern's finding are
    examples of secrets, the others of plain text.

    At most ``starting_strings`` different ones of each kind give a first network.
    From it every task learns on with all strings it reads, and the mean of the
    tasks' networks is taken. A quarter of the documents, chosen by a checksum of
    the text, is kept apart; the scores of all their strings calibrate it. With
    too few strings of either kind for that, all documents serve for both. Null if
    one kind is missing; then the patterns decide alone."""
    texts = docs.select("text", (F.crc32(F.col("text").cast("binary")) % 4 == 0).alias("apart")).where("text is not null")
    start = starting_examples(texts, starting_strings)
    if start["secret"].nunique() < 2:
        return None
    sides = start.groupby(["secret", "apart"]).size()
    separate = len(sides) == 4 and sides.min() >= FEWEST_APART
    if separate:
        start = start[~start["apart"]]
    codes = np.frombuffer(b"".join(map(bytes, start["seen"])), np.uint8).reshape(len(start), -1)
    labels = start["secret"].to_numpy(float)
    network = learn_from_all(texts.where("not apart") if separate else texts, CharacterNetwork.fit(codes, labels), codes, labels)
    scores = count_scores(texts.where("apart") if separate else texts, network)
    network.calibrate_scores(scores["score"].to_numpy() / SCORE_PARTS, scores["secret"].to_numpy(), scores["strings"].to_numpy(float), recall)
    return network


def checksums(codes: np.ndarray) -> np.ndarray:
    factors = np.random.default_rng(5).integers(1, 1 << 62, (BEFORE + FROM) // 8) * 2 + 1
    return (np.ascontiguousarray(codes).view(np.int64) * factors).sum(1) >> 8


def starting_examples(texts: DataFrame, most: int) -> pd.DataFrame:
    """``rank, seen, secret, apart`` of at most ``most`` different strings of each
    kind, chosen by a checksum."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, bounds = [], [np.iinfo(np.int64).max] * 2

        def least_of_all() -> pd.DataFrame:
            return pd.concat(kept).drop_duplicates().sort_values(["rank", "seen", "apart"]).groupby("secret").head(most)

        for batch in slices(batches):
            apart = batch["apart"].to_numpy(zero_copy_only=False)
            for side in (False, True):
                codes, secret = examples(batch["text"].filter(pa.array(apart == side)).to_pylist())
                rank = checksums(codes)
                for kind in (0, 1):
                    of_kind = np.flatnonzero((secret == kind) & (rank <= bounds[kind]))
                    least = of_kind[np.unique(rank[of_kind], return_index=True)[1][:most]]
                    if len(least):
                        kept.append(pd.DataFrame({"rank": rank[least], "seen": [codes[i].tobytes() for i in least], "secret": kind, "apart": side}))
            if sum(map(len, kept)) > 4 * most:
                kept[:] = [least_of_all()]
                for kind, ranks in kept[0].groupby("secret")["rank"]:
                    if len(ranks) == most:
                        bounds[kind] = ranks.max()
        if kept:
            yield pa.RecordBatch.from_pandas(least_of_all(), preserve_index=False)

    strings = stored(texts.mapInArrow(gather, "rank long, seen binary, secret long, apart boolean"), "secret_examples").distinct()
    least = lambda kind: strings.where(F.col("secret") == kind).orderBy("rank", "seen", "apart").limit(most)
    return least(1).unionByName(least(0)).toPandas()


def learn_from_all(texts: DataFrame, network: CharacterNetwork, codes: np.ndarray, labels: np.ndarray) -> CharacterNetwork:
    """The mean of what the tasks make of ``network`` with all their strings, each
    weighted by their number. The rarer kind is repeated, first with the given
    examples and then with the latest ones, so that each step sees both."""
    shared = texts.sparkSession.sparkContext.broadcast((network, codes, labels))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, codes, labels = shared.value
        net, recent = first.with_parameters(first.parameters()), [codes[labels == k] for k in (0, 1)]
        rng, moments, strings = np.random.default_rng(7), {}, 0
        for batch in slices(batches):
            new, secret = examples(batch["text"].to_pylist())
            if len(new):
                strings += len(new)
                net.learn(balanced_steps([new[~secret], new[secret]], recent, rng), 0.001, moments)
        if strings:
            values = net.parameters()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values), pa.array([strings] * len(values))],
                                             names=["place", "value", "strings"])

    learnt = stored(texts.select("text").mapInArrow(learn, "place long, value double, strings long"), "secret_networks")
    # Decimals add up to the same sum in any order.
    total = F.sum((F.col("value") * F.col("strings")).cast("decimal(38,9)")).cast("double")
    mean = learnt.groupBy("place").agg((total / F.sum("strings")).alias("value")).toPandas().sort_values("place")
    return network.with_parameters(mean["value"].to_numpy())


def balanced_steps(new: list[np.ndarray], recent: list[np.ndarray],
                   rng: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Codes, labels and weights of steps that hold every new string of both kinds
    (plain, secret), and enough ``recent`` ones where a kind is rare. ``recent`` is
    brought up to date."""
    steps = -(-sum(map(len, new)) // STEP_STRINGS)
    parts = []
    for kind in (0, 1):
        pool = np.concatenate([rng.permutation(new[kind]), rng.permutation(recent[kind])])
        rows = np.resize(np.arange(len(pool)), max(len(new[kind]), RARE_STRINGS * steps))
        parts.append([pool[r] for r in np.array_split(rng.permutation(rows), steps)])
        recent[kind] = pool[:STARTING_STRINGS]
    for plain, secret in zip(*parts):
        labels = np.repeat([0.0, 1.0], [len(plain), len(secret)])
        yield np.concatenate([plain, secret]), labels, 0.5 * len(labels) / np.where(labels == 1, len(secret), len(plain))


def count_scores(texts: DataFrame, network: CharacterNetwork) -> pd.DataFrame:
    """``score, secret, strings``: how many strings of each kind have a score, in
    steps of one part in ``SCORE_PARTS``, rounded down. Copies of a secret count once,
    so that one in many copies does not set the threshold."""
    shared = texts.sparkSession.sparkContext.broadcast(network)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, secret = examples(batch["text"].to_pylist())
            score = np.floor(np.clip(shared.value.scores(codes), -100, 100) * SCORE_PARTS).astype(np.int64)
            plain, strings = np.unique(score[~secret], return_counts=True)
            n = secret.sum()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(plain, score[secret])), pa.array(np.append(np.zeros(len(plain), np.int64), checksums(codes[secret]))),
                 pa.array(np.repeat([0, 1], [len(plain), n])), pa.array(np.append(strings, np.ones(n, np.int64)))],
                names=["score", "checksum", "secret", "strings"])

    counted = texts.select("text").mapInArrow(count, "score long, checksum long, secret long, strings long")
    different = counted.groupBy("score", "secret", "checksum").agg(F.sum("strings").alias("strings"))
    strings = F.sum(F.when(F.col("secret") == 1, 1).otherwise(F.col("strings"))).alias("strings")
    return different.groupBy("score", "secret").agg(strings).orderBy("score", "secret").toPandas()


def all_findings(texts: list[str | None], network: CharacterNetwork | None) -> list[list[tuple[str, int, int]]]:
    """Findings of patterns and network per text, by start and then kind."""
    found = [pattern_findings(t or "") for t in texts]
    if network is not None:
        seen = all_views(texts)
        unfound = np.flatnonzero(~in_findings(seen, found)[0])
        above = unfound[network.probability(seen.codes[unfound]) >= network.threshold] if len(unfound) else unfound
        for i, a, b in dict.fromkeys(zip(seen.text[above].tolist(), seen.start[above].tolist(), seen.end[above].tolist())):
            found[i].append(("model", a, b))
    return [sorted(f, key=lambda s: (s[1], KINDS.index(s[0]))) for f in found]


def scan_secrets(docs: DataFrame, network: CharacterNetwork | None) -> DataFrame:
    """``doc_id, findings`` for every row: an array of ``kind, start, end``,
    ordered by start and kind, in code points, the end exclusive. Null and empty
    texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [[dict(zip(("kind", "start", "end"), s)) for s in f]
                     for f in all_findings(batch["text"].to_pylist(), shared.value)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(span))], names=["doc_id", "findings"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, findings array<struct<kind: string, start: int, end: int>>")


def mask_secrets(docs: DataFrame, network: CharacterNetwork | None, mask: str = "[secret]") -> DataFrame:
    """The same rows and columns with every finding in ``text`` replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, all_findings(texts.tolist(), shared.value)):
            parts, end = [], 0
            for _, a, b in found:
                if a >= end:
                    parts += [text[end:a], mask]
                end = max(end, b)
            out.append("".join(parts) + text[end:] if found else text)
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", masked("text"))
