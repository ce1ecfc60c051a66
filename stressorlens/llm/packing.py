"""Online packing of token sequences by the sum-of-squares rule.

A task reads documents as they come and places each at once: into the window
that leaves the least sum of squared counts of partially filled windows, where
an array counts the open windows at each fill level.  This keeps windows of all
levels at hand, so that later documents find a place that they fill exactly.
A document longer than a window first fills whole windows of its own.

When a task ends, or too many windows are open at once, the emptiest windows'
pieces are cut to fill the gaps of the others.  The rest, less than a window, goes
to sequences whose lengths are powers of two, so that none needs padding.  No shuffle is needed, memory is bounded by the number of
open windows, and a task that runs again gives the same windows.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import encoded_documents

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")


class SquaresPacker:
    """Places pieces (any tuple, its first item an array of ids) into windows of ``width`` ids."""

    def __init__(self, width: int, most_open: int = 1024):
        self.width, self.most_open = width, most_open
        self.levels = np.zeros(width + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(width + 1)]

    def best_level(self, length: int) -> int:
        """The fill level to put ``length`` ids on; 0 means a new window."""
        before, after = self.levels[1:self.width - length + 1], self.levels[length + 1:self.width + 1]
        # Moving a window up by ``length`` changes the sum of squares by 2 * (after - before + 1); a full one leaves it.
        change = np.where(before > 0, 2 * (after - before + 1), np.iinfo(np.int64).max)
        if len(change):
            if before[-1] > 0:
                change[-1] = 1 - 2 * before[-1]
            best = int(np.argmin(change))
            if change[best] <= 2 * self.levels[length] + 1:
                return best + 1
        return 0

    def add(self, piece: tuple) -> Iterator[list]:
        """Places one piece of 1 to ``width`` ids; yields the windows that are done."""
        length = len(piece[0])
        if length == self.width:
            yield [piece]
            return
        level = self.best_level(length)
        window = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        window.append(piece)
        if level + length == self.width:
            yield window
            return
        self.open[level + length].append(window)
        self.levels[level + length] += 1
        if self.levels.sum() > self.most_open:
            yield from self.close()

    def close(self) -> Iterator[list]:
        """Yields all open windows, filled by cutting up the emptiest ones; what is left over, in lengths that are powers of two."""
        windows = deque(w for own in self.open for w in own)
        left = sum(len(piece[0]) for w in windows for piece in w)
        spare: list[tuple] = []

        def taken(room: int) -> Iterator[tuple]:
            while room:
                if not spare:
                    spare.extend(windows.popleft())
                ids, doc_id, start, total = spare.pop()
                if len(ids) > room:
                    spare.append((ids[room:], doc_id, start + room, total))
                yield ids[:room], doc_id, start, total
                room -= min(room, len(ids))

        while left >= self.width:
            fullest = windows.pop() if windows else []
            yield [*fullest, *taken(self.width - sum(len(piece[0]) for piece in fullest))]
            left -= self.width
        while left:
            size = 1 << left.bit_length() - 1
            yield [*taken(size)]
            left -= size
        self.levels[:] = 0
        self.open = [[] for _ in range(self.width + 1)]


def packed_windows(documents: Iterator, width: int) -> Iterator[list]:
    """Windows of pieces (ids, doc_id, start, doc_tokens) for an iterator of (doc_id, ids)."""
    packer = SquaresPacker(width)
    for doc_id, ids in documents:
        for start in range(0, len(ids), width):
            yield from packer.add((ids[start:start + width], doc_id, start, len(ids)))
    yield from packer.close()


def pack_documents(docs: DataFrame, tokenizer_path: str, width: int = 4096, end_id: int | None = 2,
                   id_column: str = "doc_id", text_column: str = "text", with_ids: bool = True) -> DataFrame:
    """Packs the tokens of all ``docs`` into sequences of at most ``width`` ids, one row per piece of a document.

    A row says that ``length`` ids of the document from ``start`` on lie in
    sequence ``sequence_id`` at ``offset``; ``ids`` holds them as little-endian
    unsigned 32-bit numbers (null without ``with_ids``) and ``ids_crc32`` their
    checksum.  A null or empty text still has its ``end_id``; without an
    ``end_id`` it has no piece.  Rows that repeat an id are packed each; a null id
    stays null.  Reads ``tokenizer_path`` on each executor.
    """
    import pyarrow as pa

    def pack(batches: Iterator) -> Iterator:
        from pyspark import TaskContext

        sequence = TaskContext.get().partitionId() << 40
        columns: list[list] = [[] for _ in range(8)]
        size = 0

        def batch():
            kinds = [pa.int64()] * 7 + [pa.binary()]
            names = [part.split()[0] for part in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for window in packed_windows(encoded_documents(batches, tokenizer_path, end_id), width):
            offset = 0
            for ids, doc_id, start, total in window:
                raw = ids.astype("<u4").tobytes()
                row = (doc_id, start, len(ids), zlib.crc32(raw), total, sequence, offset, raw if with_ids else None)
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
                offset += len(ids)
            sequence += 1
            size += 1
            if size == 128:
                yield batch()
                columns, size = [[] for _ in range(8)], 0
        yield batch()

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(pack, PIECES)
