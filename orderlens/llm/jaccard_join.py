"""Documents whose sets of word runs are alike, by a chosen-path join.

A document is the set of its runs of five words. In each run of the join, sets
are split into buckets by a token sampled from each set such that two sets
sample the same one as often as they are alike; buckets that stay large are
split again by the next sampled token. Buckets that are small, or as deep as
splitting goes, are compared by brute force. So many runs are made that a pair
at the threshold is missed with a probability below ``1 - recall``, even where
every bucket is split to the end.

Documents with equal sets are one class, compared once. A pair that meets in
several runs is counted in the first of them. Buckets of many alike sets are
compared in blocks, in separate tasks. Links are counted and merged where they
are found; pairs are never listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.store import slices, stored
from orderlens.llm.words import worker_hashes, runs
from orderlens.operators.components import components_of_edges

SHINGLE_WORDS = 5
DEPTH = 2
SMALL_BUCKET = 64
#: Most sets of a bucket that one task compares with as many others, by their samples and in full.
SAMPLED_BLOCK, BLOCK = 4096, 1024
#: Share of sampled tokens that two sets must have in common to be compared in
#: full. Of pairs at a similarity of 0.8 about one in two thousand has less.
LIKELY = 0.4
FILTER_BITS = 1 << 25


def shingle_set(words: np.ndarray) -> np.ndarray:
    """The sorted 32-bit tokens of a text's word runs; a shorter text has one."""
    hashes = runs(words, min(SHINGLE_WORDS, len(words))) if len(words) else words
    return np.unique((hashes >> np.uint64(32)).astype(np.uint32))


def shingle_sets(docs: DataFrame, samples: int) -> DataFrame:
    """``row, doc_id, text_key, set_key, size, tokens, picks`` per document."""
    factors = (np.random.default_rng(11).integers(0, 1 << 31, (samples, 2), np.uint32) * 2 + 1).astype(np.uint32)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = worker_hashes()
        for batch in slices(batches):
            rows = []
            for text in batch["text"].to_pylist():
                tokens = shingle_set(known.of((text or "").lower().encode().split()))
                picks = [int((tokens * a + b).min()) for a, b in factors] if len(tokens) else None
                data = tokens.tobytes()
                rows.append((xxhash.xxh3_64_intdigest(data) - (1 << 63), len(tokens), data, picks))
            types = [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64())]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], *columns], names=names)

    names = ["doc_id", "text_key", "set_key", "size", "tokens", "picks"]
    sets = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        build, "doc_id long, text_key long, set_key long, size int, tokens binary, picks array<long>")
    return stored(sets.withColumn("row", F.monotonically_increasing_id()), "jaccard_sets")


def split_buckets(classes: DataFrame, rounds: int, depth: int) -> DataFrame:
    """``run, path, row`` of every class in a bucket with others."""
    # A row carries only the picks that are still to come in its run.
    own = F.transform(F.sequence(F.lit(0), F.lit(rounds - 1)), lambda run: F.struct(
        run.alias("run"), F.slice("picks", run * depth + 1, F.lit(depth)).alias("rest")))
    follow = lambda *path: (F.xxhash64(*path, F.element_at("rest", 1)).alias("path"), F.slice("rest", 2, depth).alias("rest"))
    rows = classes.select("row", F.explode(own).alias("own")).select("row", "own.*").select("row", "run", *follow("run"))
    done = None
    for level in range(1, depth + 1):
        sizes = stored(rows.groupBy("path").agg(F.count("*").alias("n")).where("n > 1"), "jaccard_buckets")
        rows = rows.join(sizes, "path")
        last = F.lit(level == depth) | (F.col("n") <= SMALL_BUCKET)
        ended = rows.where(last).select("run", "path", "row", "n")
        done = ended if done is None else done.unionByName(ended)
        if level < depth:
            rows = rows.where(~last).select("row", "run", *follow("path"))
    return stored(done, "jaccard_members")


def dealt(members: DataFrame, block: int) -> DataFrame:
    """``run, path, row, mine, low, high``: the parts of a bucket of ``n`` members,
    and each pair of parts that a member must be in to meet all others."""
    blocks = F.ceil(F.col("n") / block).cast("int")
    mine = F.pmod(F.xxhash64("row"), blocks).cast("int")
    pairs = F.explode(F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.least("mine", other).alias("low"), F.greatest("mine", other).alias("high"))))
    return members.withColumn("mine", mine).select("run", "path", "row", "mine", pairs.alias("pair")).select(
        "run", "path", "row", "mine", "pair.*")


def partners(i: int, sizes: np.ndarray, picks: np.ndarray, met: np.ndarray, run: int, side: np.ndarray | None,
             threshold: float) -> np.ndarray:
    """The later sets that set ``i`` must be compared with in full: near enough in
    size and sampled tokens, and not met before ``run``. With ``side`` only those
    of the other side."""
    rest = np.arange(i + 1, len(sizes))
    able = np.minimum(sizes[i], sizes[rest]) >= threshold * np.maximum(sizes[i], sizes[rest]) - 1e-9
    able &= (picks[i] == picks[rest]).mean(1) >= LIKELY
    if run:
        able &= ~((met[i, :run] == met[rest, :run]) & (met[i, :run] != 0)).any(1)
    if side is not None:
        able &= side[rest] != side[i]
    return rest[able]


def compare(tokens: list[np.ndarray], picks: np.ndarray, met: np.ndarray, copies: np.ndarray, run: int,
            side: np.ndarray | None, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links per set (in documents) and the first set each one is connected
    with, among pairs that haven't met before ``run``. With ``side`` only pairs
    of different sides are compared."""
    m = len(tokens)
    sizes = np.array([len(t) for t in tokens])
    links, label = np.zeros(m, np.int64), np.arange(m)
    words, flat = np.unique(np.concatenate(tokens), return_inverse=True)
    ends = np.cumsum(sizes)
    own = [flat.ravel()[e - n : e] for e, n in zip(ends, sizes)]
    mark = np.zeros(len(words), np.uint8)
    for i in range(m - 1):
        rest = partners(i, sizes, picks, met, run, side, threshold)
        if not len(rest):
            continue
        mark[own[i]] = 1
        shared = np.array([mark[own[j]].sum(dtype=np.int64) for j in rest])
        mark[own[i]] = 0
        alike = rest[shared >= threshold * (sizes[i] + sizes[rest] - shared) - 1e-9]
        if len(alike):
            links[i] += copies[alike].sum()
            links[alike] += copies[i]
            joined = np.unique(label[np.append(alike, i)])
            label[np.isin(label, joined)] = joined[0]
    return links, label


def bucket_groups(batches: Iterator[pa.RecordBatch], rounds: int, size: int) -> Iterator[tuple]:
    """The rows of each part of a bucket, which come one after the other, with
    their picks, where they met before, and their sides."""
    group, rows = None, []

    def arrays() -> tuple:
        met = np.zeros((len(rows), rounds), np.int64)
        for i, r in enumerate(rows):
            for m in r["met"]:
                met[i, m["run"]] = m["path"]
        side = None if group[1] == group[2] else np.array([r["mine"] for r in rows])
        return rows, np.array([r["size"] for r in rows]), np.array([r["picks"] for r in rows]), met, side

    for batch in slices(batches, size):
        for r in batch.to_pylist():
            if (key := (r["path"], r["low"], r["high"])) != group:
                if len(rows) > 1:
                    yield arrays()
                group, rows = key, []
            rows.append(r)
    if len(rows) > 1:
        yield arrays()


def holding(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``row`` isn't in ``wanted``, so that
    few are shuffled for a join. The filter sent to all tasks has at most
    ``FILTER_BITS`` bits."""
    place = F.pmod(F.xxhash64("row"), F.lit(FILTER_BITS))
    word, bit = F.floor(place / 64), (place % 64).cast("int")
    bits = stored(wanted.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")),
                  "jaccard_filter")
    return rows.withColumn("word", word).join(F.broadcast(bits), "word").where(F.getbit("bits", bit) == 1).drop("word", "bits")


def similar_documents(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``doc_id, class_id, links, is_first, text_key`` for every row of ``docs``:
    the least ``doc_id`` that links lead to, how many other documents have a
    Jaccard similarity of word runs of at least ``threshold`` with it (equal ones
    included), whether it stands for its class, and the hash of its text. Letters'
    case and white space don't count.

    A text without words, or null, has no links and is a class of its own. A
    null key is a document like others, but names a class only if no other does."""
    rounds = math.ceil(math.log(1 - recall) / math.log(1 - threshold**DEPTH))
    sets = shingle_sets(docs, rounds * DEPTH)
    classes = stored(sets.where("size > 0").groupBy("set_key").agg(
        F.min("row").alias("row"), F.count("*").alias("copies"), F.any_value("picks").alias("picks"),
        F.any_value("size").alias("size")), "jaccard_classes")
    members = split_buckets(classes, rounds, DEPTH)

    # A bucket with the same members as one of an earlier run has nothing new to compare.
    same = members.groupBy("path").agg(F.min("run").alias("run"), F.count("*").alias("n"),
                                       F.sum(F.xxhash64("row").cast("decimal(38,0)")).alias("who"))
    new = stored(same.groupBy("n", "who").agg(F.min(F.struct("run", "path")).alias("b")).select("b.path"), "jaccard_new")
    met = members.groupBy("row").agg(F.collect_list(F.struct("run", "path")).alias("met"))
    involved = stored(met.join(classes.select("row", "set_key", "copies", "picks", "size"), "row"), "jaccard_involved")

    # Most sets share a bucket with others by a common passage alone. Their samples tell, so their tokens stay where they are.
    key = ["path", "low", "high"]
    light = dealt(members.join(new, "path"), SAMPLED_BLOCK).join(involved, "row").repartition(*key).sortWithinPartitions(*key, "row")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sizes, picks, seen, side in bucket_groups(batches, rounds, 1000):
            likely = np.zeros(len(rows), bool)
            for i in range(len(rows) - 1):
                found = partners(i, sizes, picks, seen, rows[0]["run"], side, threshold)
                likely[found] = True
                likely[i] |= len(found) > 0
            if likely.any():
                yield pa.RecordBatch.from_pylist([rows[i] for i in np.flatnonzero(likely)], chosen)

    chosen = pa.schema([("run", pa.int32()), ("path", pa.int64()), ("row", pa.int64())])
    close = stored(light.mapInArrow(select, "run int, path long, row long").distinct(), "jaccard_close")
    sizes = close.groupBy("path").agg(F.count("*").alias("n"))
    loaded = dealt(close.join(sizes, "path"), BLOCK).join(involved, "row").join(holding(sets.select("row", "tokens"), close), "row")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, picks, seen, side in bucket_groups(batches, rounds, 200):
            links, label = compare([np.frombuffer(r["tokens"], np.uint32) for r in rows], picks, seen,
                                   np.array([r["copies"] for r in rows]), rows[0]["run"], side, threshold)
            out = [(rows[i]["set_key"], int(links[i]), rows[label[i]]["set_key"]) for i in np.flatnonzero(links)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=names)

    names = ["set_key", "links", "with_key"]
    found = stored(loaded.repartition(*key).sortWithinPartitions(*key, "row").mapInArrow(
        meet, "set_key long, links long, with_key long"), "jaccard_links")
    links = found.groupBy("set_key").agg(F.sum("links").alias("links"))
    groups = components_of_edges(found, "set_key", "with_key").withColumnRenamed("node", "set_key")
    linked = stored(links.join(groups, "set_key", "left"), "jaccard_groups")
    own = F.when(F.col("size") > 0, F.coalesce("component", "set_key"))
    placed = stored(
        sets.select("row", "doc_id", "text_key", "set_key", "size").join(linked, "set_key", "left")
        .join(classes.select("set_key", (F.col("copies") - 1).alias("equal")), "set_key", "left")
        .select("doc_id", "text_key", F.coalesce(own, F.xxhash64("row", F.lit("empty"))).alias("group"),
                (F.coalesce("links", F.lit(0)) + F.coalesce("equal", F.lit(0))).alias("links"), "size"), "jaccard_placed")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    firsts = stored(placed.groupBy("group").agg(F.min("doc_id").alias("class_id"), F.min(place).alias("first")), "jaccard_firsts")
    return placed.join(firsts, "group").select(
        "doc_id", "class_id", F.when(F.col("size") > 0, F.col("links")).otherwise(0).alias("links"),
        place.eqNullSafe(F.col("first")).alias("is_first"), "text_key")


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, with one document of each class of near duplicates:
    that of the least ``doc_id``. Repeated rows stay once."""
    firsts = similar_documents(docs).where("is_first").select("doc_id", "text_key").alias("firsts")
    docs = docs.alias("docs")
    same = F.col("docs.doc_id").eqNullSafe(F.col("firsts.doc_id")) & (F.xxhash64("docs.text") == F.col("firsts.text_key"))
    return docs.join(firsts, same, "left_semi").dropDuplicates(["doc_id", "text"])
