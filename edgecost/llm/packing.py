"""Sequences of fixed length from documents' tokens, by sum-of-squares packing."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgecost.llm.tokens import encoder

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
TEXTS_AT_ONCE = 256


class Windows:
    """Windows of `size` tokens, filled online.

    levels[h] counts the open windows that hold h tokens. A document enters the
    level for which the sum of the squared counts grows least, which keeps any
    one level from piling up; an empty window is level 0.
    """

    def __init__(self, size: int) -> None:
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(size + 1)]

    def place(self, piece: tuple, length: int) -> list | None:
        """Put a piece into a window; the window's pieces are returned once it is full."""
        levels, size = self.levels, self.size
        from_levels = np.flatnonzero(levels[: size - length + 1])
        # moving one window from level h to h + length changes the sum by 2 * (levels[h + length] - levels[h] + 1);
        # a new window lacks the part of the level it leaves, and a full one that of the level it enters
        to_count = levels[from_levels + length]
        growth = 2 * (to_count - levels[from_levels] + 1)
        growth[from_levels + length == size] -= 1
        best, least = 0, 2 * levels[length] + 1 if length < size else 0
        if len(growth):
            at = int(np.argmin(growth))
            if growth[at] <= least:
                best = int(from_levels[at])
        window = self.open[best].pop() if best else []
        levels[best] -= best > 0
        window.append(piece)
        if best + length == size:
            return window
        self.open[best + length].append(window)
        levels[best + length] += 1
        return None

    def rest(self) -> Iterator[tuple]:
        """The pieces of the windows still open."""
        for windows in self.open:
            for window in windows:
                yield from window


def packed(documents: Iterator[tuple[int, np.ndarray]], size: int) -> Iterator[list[tuple]]:
    """Sequences as lists of (doc_id, ids, start, end), each full or a power of two long.

    Whole windows are cut from a document first; what remains is placed by
    `Windows`. In the end the pieces of open windows are run together and cut
    into full windows, and the last remainder into powers of two.
    """
    windows = Windows(size)
    for doc_id, ids in documents:
        whole = len(ids) // size * size
        for start in range(0, whole, size):
            yield [(doc_id, ids, start, start + size)]
        if whole < len(ids):
            full = windows.place((doc_id, ids, whole, len(ids)), len(ids) - whole)
            if full:
                yield full
    rest = list(windows.rest())
    left = sum(end - start for _, _, start, end in rest)
    room, sequence = 0, []
    for doc_id, ids, start, end in rest:
        while start < end:
            if not room:
                room = size if left >= size else 1 << (left.bit_length() - 1)
                left -= room
            took = min(room, end - start)
            sequence.append((doc_id, ids, start, start + took))
            start, room = start + took, room - took
            if not room:
                yield sequence
                sequence = []


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096) -> DataFrame:
    """One row per piece of a document in a sequence: where it begins in both, its length and checksum.

    A document's tokens are those of its text and `end_id`. Each task packs the
    documents of its partition; no text is shuffled. Every sequence holds `size`
    tokens or, at most once for each power of two and task, a power of two, so
    none needs padding. A null or empty text is the end token alone. A repeated
    row is packed again. An empty table gives an empty result. Other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_with, first_id = encoder(tokenizer), TaskContext.get().partitionId() << 40

        def documents() -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    part = batch.slice(first, TEXTS_AT_ONCE)
                    for doc_id, ids in zip(part["doc_id"].to_pylist(), encode_with.encode(part["text"].to_pylist()), strict=True):
                        yield doc_id, np.append(ids, np.uint32(end_id)).astype("<u4")

        rows = []
        for sequence_id, sequence in enumerate(packed(documents(), size), first_id):
            offset = 0
            for doc_id, ids, start, end in sequence:
                rows.append((doc_id, start, end - start, zlib.crc32(ids[start:end]), len(ids), sequence_id, offset))
                offset += end - start
            if len(rows) > 10_000:
                yield _batch(rows)
                rows = []
        yield _batch(rows)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(pack, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in PIECES.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
