"""Packing of tokenized documents into sequences of a fixed length.

Every document gives as many full sequences as it has; what is left of it is an
item shorter than a sequence. Which items share a sequence is a cutting-stock
problem over the histogram of item lengths, which is as small as a sequence is
long, however many documents there are. Its linear program is solved by column
generation: the program's prices value each length, a knapsack over those
values finds the pattern of lengths worth adding, and the program ends when no
pattern is worth more than a sequence.

Patterns are used a whole number of times, and the program is solved again for
the items that this leaves over, until no pattern fits them without waste.
Items are ranked within their length, and rank intervals map them to the
sequences of the patterns. The items left at the end are laid end to end and cut
where a sequence is full. So every sequence but the last is nearly full.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.encoding import text_slices, worker_encoder
from orderlens.llm.store import slices, stored

#: Lengths count in multiples of this many tokens when items are matched.
GRAIN = 4
#: Multiples that a pattern may leave empty.
MAX_PADDING = 1
#: A pattern must be worth this much more than a sequence to enter the program.
GAP = 0.002
#: Patterns tried with the values of one knapsack.
PATTERNS_PER_KNAPSACK = 64
#: Broadcast the ranks' offsets up to this many rows; join by shuffle beyond.
BROADCAST_ROWS = 1_000_000


def best_patterns(lengths: np.ndarray, values: np.ndarray, room: int) -> Iterator[np.ndarray]:
    """For each length, the multiset of lengths that fits, contains it and has
    the highest total value; most valuable first. One knapsack serves them all."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(room + 1), side="right")
    for c in range(1, room + 1):
        best[c] = best[c - 1]
        if fitting[c]:
            worth = best[c - lengths[: fitting[c]]] + values[: fitting[c]]
            k = int(worth.argmax())
            if worth[k] > best[c] + 1e-12:
                best[c], last[c] = worth[k], k
    for k in np.argsort(-(values + best[room - lengths]), kind="stable"):
        pattern, c = np.zeros(len(lengths)), room - lengths[k]
        pattern[k] = 1
        while c > 0:
            if last[c] < 0:
                c -= 1
            else:
                pattern[last[c]] += 1
                c -= lengths[last[c]]
        yield pattern


def cutting_patterns(lengths: np.ndarray, counts: np.ndarray, room: int,
                     gap: float = GAP) -> list[tuple[np.ndarray, int]]:
    """Patterns of ``lengths`` (ascending) that waste little, and how often to use
    each, such that no length is used more often than it occurs."""
    m = len(lengths)
    if not m:
        return []
    columns = np.diag((room // lengths).astype(float))
    inverse = np.diag(1 / np.diag(columns))
    amounts, prices = inverse @ counts, inverse.sum(0)
    for _ in range(m):
        entered = 0
        for pattern in islice(best_patterns(lengths, prices, room), PATTERNS_PER_KNAPSACK):
            value = prices @ pattern
            if value <= 1 + gap:
                continue
            direction = inverse @ pattern
            ratios = np.full(m, np.inf)
            np.divide(amounts, direction, out=ratios, where=direction > 1e-9)
            leaving = int(ratios.argmin())
            amounts = np.maximum(amounts - ratios[leaving] * direction, 0)
            amounts[leaving] = ratios[leaving]
            columns[:, leaving] = pattern
            row = inverse[leaving] / direction[leaving]
            direction[leaving] -= 1
            inverse -= np.outer(direction, row)
            prices = prices - (value - 1) * row
            entered += 1
        if not entered:
            break
    left, used = counts.astype(np.int64).copy(), []
    for k in np.argsort(-amounts, kind="stable"):
        pattern = columns[:, k].astype(np.int64)
        if room - int(pattern @ lengths) > MAX_PADDING:
            continue
        has = pattern > 0
        times = min(int(np.ceil(amounts[k] - 1e-6)), int((left[has] // pattern[has]).min()))
        if times > 0:
            used.append((pattern, times))
            left -= times * pattern
    return used


def whole_patterns(lengths: np.ndarray, counts: np.ndarray, room: int) -> Iterator[tuple[np.ndarray, int]]:
    """Patterns for all items, then for those that rounding left over, and so on
    until a program places none."""
    left = counts.astype(np.int64)
    while True:
        rest = np.flatnonzero(left)
        used = cutting_patterns(lengths[rest], left[rest], room)
        if not used:
            return
        for part, times in used:
            pattern = np.zeros(len(lengths), np.int64)
            pattern[rest] = part
            left = left - times * pattern
            yield pattern, times


class Plan:
    """Where the items of each length go, given how many there are of each.
    Lengths are rounded up to multiples of ``GRAIN`` for the program, and the
    items of one multiple are ranked from the shortest length up."""

    def __init__(self, histogram: dict[int, int], room: int, grain: int = GRAIN):
        self.room, self.grain = room, grain
        counts: Counter[int] = Counter()
        self.earlier: dict[int, int] = {}
        for n in sorted(histogram):
            self.earlier[n] = counts[-(-n // grain)]
            counts[-(-n // grain)] += histogram[n]
        sizes = np.array(sorted(counts), np.int64)
        self.rules: dict[int, list[tuple[int, int, int]]] = {int(k): [] for k in sizes}
        self.taken: Counter[int] = Counter()
        self.sequences = 0
        for pattern, times in whole_patterns(sizes, np.array([counts[k] for k in sizes.tolist()]), room // grain):
            place = 0
            for k in np.flatnonzero(pattern):
                size = int(sizes[k])
                for _ in range(pattern[k]):
                    self.rules[size].append((self.taken[size], self.sequences, place))
                    self.taken[size] += times
                    place += 1
            self.sequences += times
        self.starts = {size: [r[0] for r in rules] for size, rules in self.rules.items()}
        self.laid, position = {}, 0
        for n in sorted(histogram):
            self.laid[n] = position
            position += n * max(0, histogram[n] - max(0, self.taken[-(-n // grain)] - self.earlier[n]))
        self.first_full = self.sequences + -(-position // room)

    def pieces(self, length: int, rank: int) -> list[tuple[int, int, int]]:
        """``(length, sequence, place)`` of the pieces of an item, whose
        ``rank`` counts from 0 within its length. Places order a sequence."""
        size = -(-length // self.grain)
        taken, among = self.taken[size], self.earlier[length] + rank
        if among < taken:
            first, sequence, place = self.rules[size][bisect_right(self.starts[size], among) - 1]
            return [(length, sequence + among - first, place)]
        at, out = self.laid[length] + length * (among - max(taken, self.earlier[length])), []
        while length:
            sequence, place = divmod(at, self.room)
            part = min(length, self.room - place)
            out.append((part, self.sequences + sequence, place))
            at, length = at + part, length - part
        return out


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, room: int = 1024) -> DataFrame:
    """Pieces of all documents in sequences of at most ``room`` tokens:
    ``doc_id, start`` (ids of its document before it), ``length, ids_crc32,
    doc_tokens, sequence_id, offset``. Each document's ids end with ``end_id``;
    a null or empty text has that id alone. Rows with null or repeated keys are
    documents of their own. ``tokenizer`` is the tokenizer's JSON definition."""
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = worker_encoder(definition.value), TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        full = 0
        for batch in text_slices(batches):
            rows = []
            for key, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                ids = np.append(ids, np.uint32(end_id))
                rest = len(ids) % room
                small = ids.astype("<u2") if int(ids.max()) < 1 << 16 else ids.astype("<u4")
                rows.append((key, len(ids), small.tobytes(), part, rest, seen[rest], full))
                seen[rest] += 1
                full += len(ids) // room
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = ["doc_id", "doc_tokens", "ids", "part", "rest", "rank", "full"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    encoded = stored(docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, doc_tokens long, ids binary, part long, rest long, rank long, full long"), "packing_ids")

    counts = encoded.groupBy("part", "rest").agg(
        F.count("*").alias("n"), F.sum(F.floor(F.col("doc_tokens") / room)).alias("filled"))
    counts = stored(counts, "packing_counts")
    histogram = {r["rest"]: r["n"] for r in counts.groupBy("rest").agg(F.sum("n").alias("n")).collect() if r["rest"]}
    plan = spark.sparkContext.broadcast(Plan(histogram, room))

    # Ranks and full sequences were counted within each writing task; these are the counts of the tasks before it.
    earlier = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = counts.groupBy("part").agg(F.sum("filled").alias("filled"))
    full_before = per_part.select(
        "part", F.coalesce(F.sum("filled").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("full_before"))
    offsets = counts.select("part", "rest", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rank_before")).join(
        full_before, "part")
    if counts.count() <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where = plan.value
        for batch in slices(batches):
            out = []
            for key, n, data, rest, rank, full in zip(*(batch[c].to_pylist() for c in columns)):
                ids = np.frombuffer(data, "<u2" if len(data) == 2 * n else "<u4").astype("<u4")
                placed = [(room, where.first_full + full + k, 0) for k in range(n // room)]
                start = 0
                for length, sequence, place in placed + (where.pieces(rest, rank) if rest else []):
                    crc = zlib.crc32(ids[start : start + length])
                    out.append((key, start, length, crc, n, sequence, place))
                    start += length
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=fields)

    columns = ["doc_id", "doc_tokens", "ids", "rest", "rank", "full"]
    fields = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "place"]
    ranked = encoded.join(offsets, ["part", "rest"]).select(
        "doc_id", "doc_tokens", "ids", "rest", (F.col("rank") + F.col("rank_before")).alias("rank"),
        (F.col("full") + F.col("full_before")).alias("full"))
    pieces = ranked.mapInArrow(cut, ", ".join(f"{c} long" for c in fields))
    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")
    return pieces.select(*fields[:-1], offset)
