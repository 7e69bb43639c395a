"""Web archives with an index that is written first and read through.

Tasks write pages as WARC records, one gzip member each, and return an index
row per record: file, offset, length, URL and payload digest. Records are read
back from selected index rows: sorted by place, near neighbours are fetched in
one read. A page whose payload another page has too is a revisit record that
names the page with the largest ``page_id`` and holds no payload itself.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.store import FileWriter, make_folder, slices, stored

FILE_BYTES = 256 << 20
#: Ranges this close are read together, up to READ_BYTES.
GAP_BYTES, READ_BYTES = 64 << 10, 4 << 20
#: Neighbouring records of a stretch go to one task, which reads at most about TASK_BYTES.
STRETCH_BYTES, TASK_BYTES = 4 << 20, 128 << 20
INDEX = "file string, offset long, length long, page_id long, url string, payload_digest string, record_type string"
PAGE_URI = "urn:x-page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """A response record, or a revisit of page ``first`` if that is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
             f"WARC-Record-ID: <{PAGE_URI}{'none' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if url is not None:
        lines.insert(3, "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if first is not None:
        lines += [f"WARC-Refers-To: <{PAGE_URI}{first}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """A record's page, URL, type and digest, its payload (null for revisits),
    the payload's full size and the page it refers to."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])

    def page(field: str) -> int | None:
        found = fields.get(field, "")[len(PAGE_URI) + 1 : -1]
        return None if found in ("", "none") else int(found)

    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload_bytes": size,
            "refers_to": page("WARC-Refers-To"), "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``) to WARC
    files in ``folder`` and return the index. A null html is an empty payload,
    a null URL leaves the field out. Payloads under ``least_bytes`` are never
    revisits; nor are rows without a key, or that repeat a response's key."""
    make_folder(folder)
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size"))
    firsts = (
        keyed.where((F.col("size") >= least_bytes) & F.col("page_id").isNotNull()).groupBy("digest")
        .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    )
    refers = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    rows = keyed.join(firsts, "digest", "left").select("page_id", "url", "html", refers.alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, out, index = TaskContext.get().partitionId(), 0, None, []
        for batch in slices(batches, 200):
            for page_id, url, text, first in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "first"))):
                if out is None:
                    out = FileWriter(folder, f"{part:07d}-{number:05d}.warc.gz")
                payload = (text or "").encode()
                digest = payload_digest(payload)
                member = gzip.compress(record(page_id, url, payload, digest, first, date), 1, mtime=0)
                index.append((out.name, out.size, len(member), page_id, url, digest, "response" if first is None else "revisit"))
                out.write(member)
                if out.size >= file_bytes:
                    out.close()
                    yield table(index)
                    out, index, number = None, [], number + 1
        if out is not None:
            out.close()
            yield table(index)

    def table(index: list[tuple]) -> pa.RecordBatch:
        names = ["file", "offset", "length", "page_id", "url", "payload_digest", "record_type"]
        types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), types)], names=names)

    return stored(rows.mapInArrow(write, INDEX), "warc_index")


def joined_ranges(places: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, list[tuple[int, int]]]]:
    """Reads that cover sorted ``(file, offset, length)``: file, first byte and the ranges in it."""
    file, start, ranges = "", 0, []
    for name, offset, length in places:
        end = ranges[-1][0] + ranges[-1][1] if ranges else 0
        if ranges and (name != file or offset > end + GAP_BYTES or offset + length - start > READ_BYTES):
            yield file, start, ranges
            ranges = []
        if not ranges:
            file, start = name, offset
        ranges.append((offset, length))
    if ranges:
        yield file, start, ranges


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the given index rows, read from the archives in ``folder``.

    Archives are dealt to the tasks in stretches of STRETCH_BYTES, and there are
    as many tasks as the selected records' bytes need."""
    types = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
             "record_type": pa.string(), "refers_to": pa.int64()} | ({"payload": pa.binary()} if payloads else {})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        for batch in slices(batches, 1000):
            for name, start, ranges in joined_ranges(list(zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))))):
                with files.open_input_file(f"{path}/{name}") as f:
                    data = f.read_at(ranges[-1][0] + ranges[-1][1] - start, start)
                found = [parse_record(zlib.decompress(data[o - start : o - start + n], 31)) for o, n in ranges]
                yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in found], t) for c, t in types.items()], names=list(types))

    selected = index.agg(F.sum("length")).first()[0] or 0
    cores = index.sparkSession.sparkContext.defaultParallelism
    tasks = -(-selected // min(TASK_BYTES, max(STRETCH_BYTES, selected // cores))) or 1
    places = index.select("file", "offset", "length").repartition(
        tasks, "file", F.floor(F.col("offset") / STRETCH_BYTES)).sortWithinPartitions("file", "offset")
    names = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    return places.mapInArrow(read, ", ".join(f"{c} {names[t]}" for c, t in types.items()))
