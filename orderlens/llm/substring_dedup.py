"""Passages that occurred before, removed from every later place.

A window is twenty neighbouring words. A first pass adds up, per task, how often
each run of ten words occurs in a count-min sketch; the merged sketches can only
overestimate. A window's estimate is the least of its eleven runs', so almost
every window that is unique is told apart, and none that repeats is lost. A
second pass hands only the windows estimated as repeated to an exact grouping;
those that a task has already seen earlier need none and go on as whole ranges.
The words of windows that start earlier elsewhere are then taken out.

The sketch has about one cell for eight characters of text, up to ``MAX_BITS``;
a corpus beyond that size sends more windows to the exact grouping, with the
same result.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.store import slices
from orderlens.llm.words import worker_hashes, mix, runs

WINDOW, HALF = 20, 10
#: The sketch has 2**MIN_BITS to 2**MAX_BITS cells, of which one bit each is broadcast.
MIN_BITS, MAX_BITS = 20, 31
#: The sketch is merged in this many parts, or in more of PART_BITS each.
PARTS, PART_BITS = 64, 20
#: Runs or windows gathered by a task before they are sorted.
GATHERED = 2_000_000


def split_words(text: str | None) -> list[bytes]:
    """Words between blanks, tabs and line ends, unchanged."""
    return (text or "").encode().split()


def repeated_cells(docs: DataFrame, bits: int) -> bytes:
    """One bit per cell of the merged sketch: set if its count is over one. A
    part's sketches are added up as they arrive, so a task holds its cells alone."""
    parts = max(PARTS, 1 << max(0, bits - PART_BITS))
    per_part = (1 << bits) // parts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, gathered, size = worker_hashes(), [], 0

        def flush() -> pa.RecordBatch:
            cells, counts = np.unique(np.concatenate(gathered), return_counts=True)
            cuts = np.searchsorted(cells, np.arange(parts + 1, dtype=np.uint64) * per_part)
            rows = []
            for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                own = cells[a:b] - np.uint32(part * per_part)
                packed = [zlib.compress(np.diff(x, prepend=np.uint32(0)).tobytes(), 1) for x in (own, own[counts[a:b] > 1])]
                rows.append((part, *packed))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["part", "once", "more"])

        for batch in slices(batches):
            for text in batch["text"].to_pylist():
                cells = (runs(known.of(split_words(text)), HALF) >> np.uint64(64 - bits)).astype(np.uint32)
                gathered.append(cells)
                size += len(cells)
            if size >= GATHERED:
                yield flush()
                gathered, size = [], 0
        if size:
            yield flush()

    def merge(sketches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(per_part, np.uint8)
        for rows in sketches:
            for packed in itertools.chain(rows["once"], rows["more"]):
                cells = np.cumsum(np.frombuffer(zlib.decompress(packed), np.uint32), dtype=np.int64)
                counts[cells] = np.minimum(counts[cells] + 1, 2)
        yield pd.DataFrame({"part": [rows["part"].iloc[0]], "bits": [np.packbits(counts > 1).tobytes()]})

    sketches = docs.select("text").mapInArrow(count, "part long, once binary, more binary")
    merged = {r["part"]: r["bits"] for r in sketches.groupBy("part").applyInPandas(merge, "part long, bits binary").collect()}
    return b"".join(merged.get(part, bytes(per_part // 8)) for part in range(parts))


def neighbours(doc: np.ndarray, key: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ranges of neighbouring places in one text: ``doc``, ``key``, first place and number."""
    order = np.lexsort((at, key, doc))
    doc, key, at = doc[order], key[order], at[order]
    apart = (doc[1:] != doc[:-1]) | (key[1:] != key[:-1]) | (at[1:] > at[:-1] + 1)
    first = np.flatnonzero(np.append(True, apart)[: len(at)])
    last = np.flatnonzero(np.append(apart, True)[: len(at)])
    return doc[first], key[first], at[first], at[last] - at[first] + 1


def repeated_windows(docs: DataFrame, bits: int) -> DataFrame:
    """``doc_id, text_key, at, count``: ranges of neighbouring starts of windows
    that also start earlier."""
    shared = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, bits))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sketch, gathered, size = worker_hashes(), np.frombuffer(shared.value, np.uint8), [], 0

        def flush() -> pa.RecordBatch:
            one, two, doc, at, key = (np.concatenate(c) for c in zip(*gathered))
            order = np.lexsort((key, at, doc, two, one))
            one, two, doc, at, key = one[order], two[order], doc[order], at[order], key[order]
            new = np.append(True, (one[1:] != one[:-1]) | (two[1:] != two[:-1]))
            first = np.flatnonzero(new)[np.cumsum(new) - 1]
            again = (doc != doc[first]) | (at != at[first]) | (key != key[first])
            ranges = neighbours(doc[again], key[again], at[again])
            # A range needs no grouping: without a second hash it stands alone, wherever its first one sends it.
            alone = mix(ranges[0].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + ranges[2].astype(np.uint64))
            columns = [np.append(one[new], alone).view(np.int64),
                       pa.array(np.append(two[new], alone).view(np.int64), mask=np.arange(new.sum() + len(alone)) >= new.sum())]
            columns += [np.append(a[new], b) for a, b in zip((doc, key, at, np.ones(len(at), np.int64)), ranges)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

        for batch in slices(batches):
            for doc, key, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "text_key", "text"))):
                halves = runs(known.of(split_words(text)), HALF)
                if len(halves) <= HALF:
                    continue
                cells = halves >> np.uint64(64 - bits)
                often = sketch[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8) & 1
                total = np.append(0, np.cumsum(often))
                at = np.flatnonzero(total[HALF + 1 :] - total[: -HALF - 1] == HALF + 1)
                if len(at):
                    a, b = halves[at], halves[at + HALF]
                    gathered.append((mix(a * np.uint64(3) + b), mix(a + b * np.uint64(5)), np.full(len(at), doc), at, np.full(len(at), key)))
                    size += len(at)
            if size >= GATHERED:
                yield flush()
                gathered, size = [], 0
        if size:
            yield flush()

    names = ["one", "two", "doc_id", "text_key", "at", "count"]
    windows = docs.mapInArrow(find, "one long, two long, doc_id long, text_key long, at long, count long")
    place = Window.partitionBy("one", "two").orderBy("doc_id", "at", "text_key")
    later = windows.withColumn("rank", F.rank().over(place)).where("rank > 1 OR two IS NULL")
    return later.select("doc_id", "text_key", "at", "count")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row, ``kept`` being the
    words left, with single blanks between them.

    A word goes if a window over it has the words of one that starts earlier:
    in a document of smaller ``doc_id``, or before it in the same document. All
    windows are judged on the texts as given. Null keys count as the last ones.
    Rows equal in key and text are one document and get the same result; rows of
    one key with other texts are ordered by the windows' starts. A null or empty
    text has no words."""
    rows = docs.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), F.xxhash64("text").alias("text_key"),
                       "text", F.col("doc_id").isNull().alias("no_key"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = min(MAX_BITS, max(MIN_BITS, math.ceil(math.log2(max(1, chars / 8)))))
    later = repeated_windows(rows.select("doc_id", "text_key", "text"), bits)
    ranges = F.struct(F.col("at").cast("int"), F.col("count").cast("int"))
    places = later.groupBy("doc_id", "text_key").agg(F.collect_list(ranges).alias("places"))
    joined = rows.join(places, ["doc_id", "text_key"], "left").select("doc_id", "no_key", "text", "places")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for k, (doc, no_key, text) in enumerate(zip(*(batch[c].to_pylist() for c in ("doc_id", "no_key", "text")))):
                words, kept = split_words(text), None
                if batch["places"][k].is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    starts, counts = (c.to_numpy() for c in batch["places"][k].values.flatten())
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + counts - 1 + WINDOW, -1)
                    kept = [w for w, over in zip(words, np.cumsum(change[:-1]).tolist()) if not over]
                left = words if kept is None else kept
                out.append((None if no_key else doc, len(words), len(words) - len(left), b" ".join(left).decode()))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=fields)

    fields = ["doc_id", "n_words", "n_removed", "kept"]
    return joined.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")
