"""Intermediate tables and written files of the text operators.

Everything goes below the session's shared checkpoint folder. Tables are
written by Spark. Files in a format of their own are written by the tasks
through ``pyarrow.fs``, under a temporary name first, so that a task that runs
twice leaves one whole file.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import TypeVar

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from orderlens.storage import fresh_workspace


Kept = TypeVar("Kept")


@lru_cache(maxsize=1)
def worker_memory(make: Callable[..., Kept], *arguments) -> Kept:
    """What this worker process remembers from task to task. It keeps one thing
    only: when another operator asks for its own, the former one's is freed."""
    return make(*arguments)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table and return that table, so that
    later passes read only the columns they need and a lost executor repeats
    nothing upstream."""
    path = fresh_workspace(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds what a worker holds."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def make_folder(folder: str) -> None:
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)


class FileWriter:
    """Writes one file of a shared folder; it appears there when closed."""

    def __init__(self, folder: str, name: str):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.name = name
        self.unfinished = f"{self.folder}/_{name}.{uuid.uuid4().hex}"
        self.stream = self.files.open_output_stream(self.unfinished, compression=None)
        self.size = 0

    def write(self, data: bytes) -> None:
        self.stream.write(data)
        self.size += len(data)

    def close(self) -> None:
        self.stream.close()
        self.files.move(self.unfinished, f"{self.folder}/{self.name}")
