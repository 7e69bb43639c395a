"""Token ids in wavelet matrices: one compressed file per shard of documents.

A shard's ids are mapped to codes of as few bits as its distinct ids need. The
file keeps one bit-plane per code bit, highest first; after each plane the
codes are split stably into those with a 0 and those with a 1. With running
counts of ones, the planes answer which id stands at a position, how often an
id occurs before a position, and where its k-th occurrence is, without
unpacking the file. A whole shard is decoded by undoing the splits.

``write_token_shards`` writes the files of a corpus in ascending ``doc_id``
order and ``read_token_shards`` reads them back.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.encoding import text_slices, worker_encoder
from orderlens.llm.store import FileWriter, make_folder, slices, stored

MAGIC = b"WVMX0001"
BLOCK = 512
#: A shard is closed at the end of the document that reaches this many ids.
SHARD_TOKENS = 1 << 21


class WaveletMatrix:
    def __init__(self, length: int, alphabet: np.ndarray, planes: list[np.ndarray], zeros: list[int]):
        self.length, self.alphabet, self.planes, self.zeros = length, alphabet, planes, zeros
        self._ones: dict[int, np.ndarray] = {}

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        counts = np.bincount(ids) if len(ids) else np.zeros(0, int)
        alphabet = np.flatnonzero(counts).astype("<u4")
        code_of = np.zeros(len(counts), np.uint32)
        code_of[alphabet] = np.arange(len(alphabet))
        codes = code_of[ids]
        if len(alphabet) <= 1 << 16:
            codes = codes.astype(np.uint16)
        planes, zeros = [], []
        for shift in reversed(range(max(1, int(len(alphabet) - 1).bit_length()))):
            ones = (codes >> shift & 1).astype(bool)
            planes.append(np.packbits(ones))
            left = np.compress(~ones, codes)
            zeros.append(len(left))
            codes = np.concatenate([left, np.compress(ones, codes)])
        return cls(len(ids), alphabet, planes, zeros)

    def decode(self) -> np.ndarray:
        """All ids in order."""
        codes = np.zeros(self.length, np.uint16 if len(self.alphabet) <= 1 << 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level], count=self.length).view(bool)
            z, above = self.zeros[level], np.empty_like(codes)
            above[np.flatnonzero(~ones)] = codes[:z]
            above[np.flatnonzero(ones)] = codes[z:] | codes.dtype.type(1 << (len(self.planes) - 1 - level))
            codes = above
        return self.alphabet[codes] if self.length else np.zeros(0, "<u4")

    def _bit(self, level: int, i: int) -> int:
        return int(self.planes[level][i >> 3]) >> (7 - (i & 7)) & 1

    def _rank1(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        plane = self.planes[level]
        if level not in self._ones:
            padded = np.concatenate([plane, np.zeros(-len(plane) % (BLOCK // 8), np.uint8)])
            per_block = np.bitwise_count(padded).reshape(-1, BLOCK // 8).sum(1, dtype=np.int64)
            self._ones[level] = np.concatenate([[0], np.cumsum(per_block)])
        block = i // BLOCK
        whole = plane[block * BLOCK // 8 : i >> 3]
        rest = int(plane[i >> 3]) >> (8 - (i & 7)) if i & 7 else 0
        return int(self._ones[level][block]) + int(np.bitwise_count(whole).sum()) + rest.bit_count()

    def _select(self, level: int, bit: int, k: int) -> int:
        """Position of the ``k``-th (from 0) bit of this value in a plane."""
        low, high = 0, self.length
        while low < high:
            middle = (low + high) // 2
            ones = self._rank1(level, middle + 1)
            if (ones if bit else middle + 1 - ones) > k:
                high = middle
            else:
                low = middle + 1
        return low

    def access(self, i: int) -> int:
        if not 0 <= i < self.length:
            raise IndexError(i)
        code = 0
        for level, z in enumerate(self.zeros):
            bit, ones = self._bit(level, i), self._rank1(level, i)
            code, i = code << 1 | bit, z + ones if bit else i - ones
        return int(self.alphabet[code])

    def _range(self, token: int, end: int) -> tuple[int, int, int]:
        """The token's code and where its first ``end`` ids lie after the last split."""
        code = int(np.searchsorted(self.alphabet, token))
        if code == len(self.alphabet) or self.alphabet[code] != token:
            return 0, 0, 0
        low, high = 0, end
        for level, z in enumerate(self.zeros):
            a, b = self._rank1(level, low), self._rank1(level, high)
            low, high = (z + a, z + b) if code >> (len(self.zeros) - 1 - level) & 1 else (low - a, high - b)
        return code, low, high

    def rank(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` among the first ``end`` ids (all, if not given)."""
        _, low, high = self._range(token, self.length if end is None else end)
        return high - low

    def select(self, token: int, k: int) -> int:
        """Position of the ``k``-th (from 0) occurrence of ``token``."""
        code, low, high = self._range(token, self.length)
        if not 0 <= k < high - low:
            raise IndexError(k)
        i = low + k
        for level in reversed(range(len(self.planes))):
            bit = code >> (len(self.planes) - 1 - level) & 1
            i = self._select(level, bit, i - self.zeros[level] if bit else i)
        return i


def shard_bytes(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """A shard's file: magic, header length, JSON header, the documents' keys
    and lengths, the distinct ids, then the bit-planes."""
    matrix = WaveletMatrix.build(ids)
    docs = zlib.compress(json.dumps([doc_ids, lengths]).encode())
    header = json.dumps({"tokens": matrix.length, "docs": len(docs), "alphabet": len(matrix.alphabet),
                         "zeros": matrix.zeros}).encode()
    parts = [MAGIC, len(header).to_bytes(4, "little"), header, docs, matrix.alphabet.tobytes()]
    return b"".join(parts + [p.tobytes() for p in matrix.planes])


def open_shard(data: bytes) -> tuple[list[int | None], list[int], WaveletMatrix]:
    if data[:8] != MAGIC:
        raise ValueError("not a wavelet matrix file")
    at = 12 + int.from_bytes(data[8:12], "little")
    header = json.loads(data[12:at])
    doc_ids, lengths = json.loads(zlib.decompress(data[at : at + header["docs"]]))
    at += header["docs"]
    alphabet = np.frombuffer(data, "<u4", header["alphabet"], at)
    at += alphabet.nbytes
    size = (header["tokens"] + 7) // 8
    planes = [np.frombuffer(data, np.uint8, size, at + k * size) for k in range(len(header["zeros"]))]
    return doc_ids, lengths, WaveletMatrix(header["tokens"], alphabet, planes, header["zeros"])


def write_token_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                       shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode every text, append ``end_id`` to each document and write the ids
    in ascending ``doc_id`` order (null keys first, repeated keys by text) to
    ``folder``. A null text is an empty one. Returns one row per file: its
    name, the task that wrote it, and its numbers of documents and ids.

    ``tokenizer`` is the tokenizer's JSON definition."""
    make_folder(folder)
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = worker_encoder(definition.value), TaskContext.get().partitionId()
        keys, arrays, tokens, number = [], [], 0, 0

        def close() -> pa.RecordBatch:
            name = f"{part:07d}-{number:05d}.wvm"
            out = FileWriter(folder, name)
            out.write(shard_bytes(keys, [len(a) for a in arrays], np.concatenate(arrays)))
            out.close()
            return pa.RecordBatch.from_pylist(
                [{"file": name, "part": part, "number": number, "docs": len(keys), "tokens": tokens}])

        end = np.array([end_id], "<u4")
        for batch in text_slices(batches):
            for key, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                keys.append(key)
                arrays.append(np.concatenate([ids, end]))
                tokens += len(ids) + 1
                if tokens >= shard_tokens:
                    yield close()
                    keys, arrays, tokens, number = [], [], 0, number + 1
        if keys:
            yield close()

    # Spark samples the range's keys on the driver, so whole texts stay out of them; a text's start orders as it does.
    dealt = docs.select("doc_id", "text").repartitionByRange("doc_id", F.substring("text", 1, 32))
    ordered = dealt.sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, "file string, part long, number long, docs long, tokens long"),
                  "token_shards")


def read_token_shards(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Per document of the written files: ``doc_id, start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            doc_ids, lengths, matrix = open_shard(batch["content"][0].as_py())
            ids, ends = matrix.decode(), np.cumsum(lengths)
            starts = ends - lengths
            yield pa.RecordBatch.from_pydict({
                "file": pa.array([batch["path"][0].as_py().rpartition("/")[2]] * len(doc_ids)),
                "doc_id": pa.array(doc_ids, pa.int64()), "within": pa.array(starts, pa.int64()),
                "n_tokens": pa.array(lengths, pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
            })

    # One total per writing task reaches the driver, as when Spark numbers rows.
    totals = {r["part"]: r["t"] for r in files.groupBy("part").agg(F.sum("tokens").alias("t")).collect()}
    before, rows = 0, []
    for part in sorted(totals):
        rows.append((part, before))
        before += totals[part]
    earlier = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        files.join(F.broadcast(spark.createDataFrame(rows, "part long, before long")), "part")
        .select("file", (F.col("before") + F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).alias("first"))
    )
    content = spark.read.format("binaryFile").option("pathGlobFilter", "*.wvm").load(folder).select("path", "content")
    found = content.mapInArrow(read, "file string, doc_id long, within long, n_tokens long, ids_crc32 long")
    return found.join(starts, "file").select("doc_id", (F.col("first") + F.col("within")).alias("start"),
                                             "n_tokens", "ids_crc32")
