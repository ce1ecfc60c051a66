"""Exact top-k search by inner product, with block-at-a-time pruning.

Vectors are scaled to whole numbers and laid out in blocks of neighbouring ids.
A block keeps its rows as one matrix (its forward index) and, for each
dimension, the largest and smallest value.  From these maxima follows an upper
bound of any score in the block.  A query visits the blocks by falling bound and
stops once the bound lies below its k-th best score, so the result is exact.

Queries and vectors meet in tiles of bounded size: every tile of queries is
paired with every group of blocks, and each pair sends on at most k rows a
query.  No task holds all queries or all vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORES = "query_id long, vec_id long, score long"
TILE_SIZE = 16_384
LOW = np.iinfo(np.int64).min


def whole_numbers(vectors: DataFrame, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """(vec_id, values): each component x as floor(scale * x); rows with a null or non-finite component go."""
    values = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(F.col(vector_column), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & finite)
            .select(F.col(id_column).cast("long").alias("vec_id"), values.alias("values")))


def _matrix(column) -> np.ndarray:
    """A column of lists of equal length, one row each."""
    flat = np.asarray(column.combine_chunks().flatten())
    return flat.reshape(len(column), -1)


class Blocks:
    """Blocks of vectors of one length, in order of their ids."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, block_size: int):
        order = np.argsort(ids, kind="stable")
        self.ids, self.values = ids[order], values[order]
        self.starts = np.arange(0, len(ids), block_size)
        self.ends = np.minimum(self.starts + block_size, len(ids))
        self.highest = np.maximum.reduceat(self.values, self.starts)
        self.lowest = np.minimum.reduceat(self.values, self.starts)

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Each query's k best as keys ``score * n - position``, falling; LOW where there are fewer."""
        n, rows = len(self.ids), np.arange(len(queries))
        bounds = np.maximum(queries, 0) @ self.highest.T + np.minimum(queries, 0) @ self.lowest.T
        order = np.argsort(-bounds, axis=1, kind="stable")
        keys = np.full((len(queries), k), LOW, np.int64)
        for turn in range(len(self.starts)):
            # The last key is the k-th best; a block whose bound equals its score may still hold a smaller id.
            block = order[rows, turn]
            rows = rows[bounds[rows, block].astype(np.int64) * n >= keys[rows, -1]]
            block = order[rows, turn]
            for b in np.unique(block):
                own, (start, end) = rows[block == b], (self.starts[b], self.ends[b])
                found = (queries[own] @ self.values[start:end].T).astype(np.int64) * n - np.arange(start, end)
                found[self.ids[start:end] == query_ids[own, None]] = LOW
                both = np.concatenate([keys[own], found], axis=1)
                keys[own] = -np.sort(-np.partition(both, both.shape[1] - k, axis=1)[:, -k:], axis=1)
        return keys


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, block_size: int = 512,
          id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each query's k best other vectors: (query_id, rank, vec_id, score).

    Queries are the rows for which ``is_query`` holds; candidates are all rows but
    those with the query's own id.  Scores are inner products of the vectors' whole
    numbers; ties go to the smaller id.  Vectors that are null or hold a null or
    non-finite component take no part, and vectors of different lengths don't meet.
    Rows that repeat an id are candidates each, but one query (of different vectors, the least).  Scores must stay below 2**48.
    """
    import pyarrow as pa

    rows = whole_numbers(vectors, scale, id_column, vector_column)
    queries = (whole_numbers(vectors.where(is_query), scale, id_column, vector_column)
               .groupBy("vec_id").agg(F.min("values").alias("values")))
    counts = vectors.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1))).first()
    groups, tiles = (int(c) // TILE_SIZE + 1 for c in counts)

    def side(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        """Deals ``df`` to its tiles and repeats each for the tiles of the other side."""
        number = F.pmod(F.xxhash64("vec_id"), F.lit(own_count)) if own == "tile" else F.pmod(
            F.floor(F.col("vec_id") / block_size), F.lit(own_count))
        return df.select("vec_id", "values", F.size("values").alias("width"), number.cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)] * 3
        if left.num_rows and right.num_rows:
            wanted = np.asarray(left.column("vec_id").combine_chunks())
            blocks = Blocks(np.asarray(right.column("vec_id").combine_chunks()),
                            _matrix(right.column("values")).astype(np.float64), block_size)
            values = _matrix(left.column("values")).astype(np.float64)
            for start in range(0, len(wanted), 1024):
                part = slice(start, start + 1024)
                keys = blocks.best(wanted[part], values[part], k)
                row, place = np.nonzero(keys != LOW)
                position = -keys[row, place] % len(blocks.ids)
                score = (keys[row, place] + position) // len(blocks.ids)
                out = [np.concatenate(x) for x in zip(out, (wanted[part][row], blocks.ids[position], score), strict=True)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), out, strict=True)))

    met = (side(queries, "tile", tiles, "part", groups).groupBy("width", "tile", "part")
           .cogroup(side(rows, "part", groups, "tile", tiles).groupBy("width", "tile", "part"))
           .applyInArrow(search, SCORES))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
