"""Packed token-id matrices for training, by best-fit-decreasing bin packing.

A task collects tokenised documents up to a bounded number of ids, sorts their
pieces by falling length and puts each into the fullest window that still has
room.  A segment tree over the free capacities finds that window in
logarithmic time.  Documents longer than a window are split without loss: whole
windows first, the rest as a piece of its own.

Each window becomes one row of fixed width.  ``cu_seqlens`` (cumulative segment
lengths, from 0) delimits its segments for variable-length attention, and
``position_ids`` restart at 0 with each segment.  Rows are stored as Parquet, so
a failed task leaves no partial file and readers can split the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import encoded_documents

WINDOWS = ("sequence_id long, doc_ids array<long>, starts array<long>, cu_seqlens array<int>, n_tokens int, "
           "input_ids binary, position_ids binary")


class CapacityTree:
    """Counts open windows by free capacity (0 to ``width``) in a segment tree."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def add(self, capacity: int, n: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += n
            node >>= 1

    def smallest_from(self, capacity: int) -> int | None:
        """The smallest capacity of an open window that is at least ``capacity``."""
        node = capacity + self.leaves
        counts = self.counts
        if not counts[node]:
            while node > 1 and (node & 1 or not counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if counts[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(lengths: list[int], width: int) -> list[list[int]]:
    """Windows as lists of positions in ``lengths``, each of at most ``width`` in all."""
    tree, windows = CapacityTree(width), []
    by_capacity: list[list[int]] = [[] for _ in range(width + 1)]
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        capacity = tree.smallest_from(lengths[i])
        if capacity is None:
            capacity, window = width, len(windows)
            windows.append([i])
        else:
            tree.add(capacity, -1)
            window = by_capacity[capacity].pop()
            windows[window].append(i)
        if capacity > lengths[i]:
            tree.add(capacity - lengths[i], 1)
            by_capacity[capacity - lengths[i]].append(window)
    return windows


def token_matrices(docs: DataFrame, tokenizer_path: str, width: int = 2048, end_id: int | None = 2, pad_id: int = 0,
                   buffer_ids: int = 1 << 22, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per packed window of ``width`` ids.

    ``doc_ids`` and ``starts`` say where each segment comes from (its document and
    the number of that document's ids before it); ``n_tokens`` ids are real, the
    rest is ``pad_id``.  ``input_ids`` and ``position_ids`` are little-endian
    signed 32-bit numbers: ``numpy.frombuffer(row, "<i4")``.  ``buffer_ids`` bounds
    the ids that a task holds while it packs them.  A null or empty text gives its
    ``end_id`` alone, or nothing without one.  Rows that repeat an id are packed
    each, and an empty table gives no row.
    """
    import pyarrow as pa

    def rows(pieces: list[tuple], first: int) -> pa.RecordBatch:
        found: list[tuple] = []
        for n, window in enumerate(best_fit_decreasing([len(p[0]) for p in pieces], width)):
            parts = [pieces[i] for i in window]
            bounds = np.cumsum([0, *(len(p[0]) for p in parts)])
            ids, positions = np.full(width, pad_id, "<i4"), np.zeros(width, "<i4")
            ids[:bounds[-1]] = np.concatenate([p[0] for p in parts])
            positions[:bounds[-1]] = np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))
            found.append((first + n, [p[1] for p in parts], [p[2] for p in parts], bounds.tolist(), int(bounds[-1]),
                          ids.tobytes(), positions.tobytes()))
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), pa.binary(),
                 pa.binary()]
        names = [part.split()[0] for part in WINDOWS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], k) for i, k in enumerate(kinds)], names)

    def pack(batches: Iterator) -> Iterator:
        from pyspark import TaskContext

        sequence, held, pieces = TaskContext.get().partitionId() << 40, 0, []
        for doc_id, ids in encoded_documents(batches, tokenizer_path, end_id):
            for start in range(0, len(ids), width):
                pieces.append((ids[start:start + width], doc_id, start))
                held += len(pieces[-1][0])
                if held >= buffer_ids:
                    yield (batch := rows(pieces, sequence))
                    sequence, held, pieces = sequence + batch.num_rows, 0, []
        yield rows(pieces, sequence)

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    return texts.mapInArrow(pack, WINDOWS)


def write_token_matrices(matrices: DataFrame, path: str) -> None:
    """Stores the windows as Parquet files in a new folder ``path``."""
    matrices.write.parquet(path)
