"""Token ids of whole texts, computed inside Spark's Python workers.

A byte-level BPE tokenizer first cuts a text before the last white space that
precedes a word, and between a letter and a punctuation mark. What stands
between such places can be encoded on its own. Most of these pieces have been
seen before in a corpus: a worker remembers their ids, and the ``tokenizers``
library encodes only new ones. The result equals encoding the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlens.llm.store import worker_memory

#: Bytes of memory that the pieces remembered by one worker may take, and about what each takes besides its letters.
REMEMBERED, PER_PIECE = 96 << 20, 150
#: Bytes of text encoded together; more share more pieces and take more memory.
TOGETHER = 4 << 20
#: New pieces that the tokenizer gets as one string.
IN_A_ROW = 500

CHARACTERS = [chr(i) for i in range(128)] + [""] * 128
WHITE = np.array([c in tuple(" \t\n\v\f\r") for c in CHARACTERS])
LETTER = np.array([c.isalpha() for c in CHARACTERS])
#: Bytes that are a letter, digit or mark on their own, and those of them that are marks.
SOLID = np.array(["!" <= c <= "~" for c in CHARACTERS])
MARK = SOLID & ~np.array([c.isalnum() for c in CHARACTERS])


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition, read once where the job is planned and sent
    to the workers, which then need no file of their own. ``path`` defaults to
    the byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def text_slices(batches: Iterator[pa.RecordBatch], size: int = TOGETHER) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``text``."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)


def piece_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the pieces of some texts begin, which follow each other in ``data``
    and begin at ``starts``."""
    solid = SOLID[data]
    solid[starts] = False  # white space at a text's end precedes no word
    begins = np.zeros(len(data), bool)
    begins[:-1] = WHITE[data[:-1]] & solid[1:]
    begins[1:] |= (LETTER[data[:-1]] & MARK[data[1:]]) | ((data[:-1] == ord("\n")) & solid[1:])
    begins[starts] = True
    return np.flatnonzero(begins)


class WordEncoder:
    """Encodes texts to arrays of ids with a byte-level BPE tokenizer, special
    tokens that stand in a text included."""

    def __init__(self, definition: str, remembered: int = REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        special = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content.encode() for t in special.values()]
        #: How many bytes of text each id stands for. The vocabulary writes every byte as one character.
        widths = {i: len(t) for t, i in self.tokenizer.get_vocab().items()} | {i: len(t.content.encode()) for i, t in special.items()}
        self.widths = np.zeros(max(widths) + 1, np.int64)
        self.widths[list(widths)] = list(widths.values())
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        #: The number of each piece; by number, where its ids begin in ``ids`` and how many there are.
        self.numbers: dict[bytes, int] = {}
        self.first, self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, "<u4")
        self.size = 0

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4") for e in found]

    def _learn(self, pieces: list[bytes]) -> None:
        """Remember the ids of new pieces. Most are encoded in a row, which is faster
        than one by one, and told apart by the bytes that ids stand for. A piece
        that doesn't begin with white space follows a line end there. Pieces with
        white space that would join its neighbours are encoded alone."""
        texts = [p.decode() for p in pieces]
        alone = [k for k, t in enumerate(texts) if t[-1].isspace() or t.removeprefix(" ")[:1].isspace()]
        row = np.delete(np.arange(len(pieces)), alone)
        parts = [t if t[0] == " " else "\n" + t for t in map(texts.__getitem__, row)]
        ids = np.concatenate([np.zeros(0, "<u4"), *self._ids(["".join(parts[i : i + IN_A_ROW]) for i in range(0, len(parts), IN_A_ROW)])])
        sizes = np.array([len(pieces[k]) for k in row], np.int64)
        ends = np.cumsum(sizes + [p[0] == "\n" for p in parts])
        at = np.append(0, np.cumsum(self.widths[ids]))
        first, until = np.searchsorted(at, ends - sizes), np.searchsorted(at, ends)
        others = self._ids([texts[k] for k in alone])
        lengths = np.array([len(i) for i in others], np.int64)

        begin = len(self.numbers)
        self.numbers.update((pieces[k], n) for n, k in enumerate([*row.tolist(), *alone], begin))
        self.first = np.concatenate([self.first, len(self.ids) + first, len(self.ids) + len(ids) + np.cumsum(lengths) - lengths])
        self.count = np.concatenate([self.count, until - first, lengths])
        self.ids = np.concatenate([self.ids, ids, *others])
        self.size += sum(map(len, pieces)) + PER_PIECE * len(pieces)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """One ``uint32`` array per text; null and empty texts have no ids."""
        parts = [(t or "").encode() for t in texts]
        data = np.frombuffer(b"".join(parts), np.uint8)
        if not len(data):
            return [np.zeros(0, "<u4") for _ in texts]
        if self.size > self.remembered:
            self._forget()
        ends = np.cumsum([len(p) for p in parts])
        starts = ends - [len(p) for p in parts]
        begins = piece_starts(data, starts[starts < ends])
        for i in [i for i, p in enumerate(parts) if any(s in p for s in self.special)]:
            begins = begins[(begins <= starts[i]) | (begins >= ends[i])]  # such a text is one piece

        offsets = pa.py_buffer(np.append(begins, len(data)).astype(np.int64))
        found = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, offsets, pa.py_buffer(data)]).dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = np.fromiter(map(self.numbers.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(numbers < 0)
        if len(new):
            pieces = [distinct[k] for k in new]
            self._learn(pieces)
            numbers[new] = [self.numbers[p] for p in pieces]

        numbers = numbers[found.indices.to_numpy()]
        lengths = self.count[numbers]
        until = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.first[numbers] - until + lengths, lengths) + np.arange(until[-1])]
        return np.split(ids, np.append(0, until)[np.searchsorted(begins, ends[:-1])])


def worker_encoder(definition: str) -> WordEncoder:
    """The encoder of this worker process, which keeps its pieces from task to task."""
    return worker_memory(WordEncoder, definition)
