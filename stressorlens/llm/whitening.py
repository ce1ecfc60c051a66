"""Embedding whitening on principal components found by a Jacobi-Davidson method.

The covariance matrix is never formed.  Spark multiplies it with a few columns at
a time: each task centres its vectors, multiplies twice, and sends on one small
matrix.  The driver holds the search space only, a few columns as long as a
vector.  In each round it takes the best eigenpairs from that space
(Rayleigh-Ritz), locks those whose residuals are at rounding level, and extends
the space by solving each other pair's correction equation by some steps of MINRES.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

BLOCK_ROWS = 4096
MERGERS = 16
ROUNDING = float(np.finfo(float).eps)


def scaled_vectors(vectors: DataFrame, scale: int, vector_column: str) -> DataFrame:
    """``vectors`` with the column ``\\0x``: floor(scale * component) for each component.

    Rows go whose vector is null, empty, or holds a null, non-finite or, after scaling, larger component than a long.
    """
    usable = F.forall(vector_column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < 2.0 ** 63 / scale))
    return (vectors.where(F.coalesce(usable & (F.size(vector_column) > 0), F.lit(False)))
            .withColumn("\0x", F.transform(vector_column, lambda c: F.floor(c.cast("double") * scale))))


def as_blocks(rows: DataFrame, column: str) -> DataFrame:
    """The vectors of ``column`` (arrays of long, equally long) as matrices of at most BLOCK_ROWS rows, one a row."""
    import pyarrow as pa

    def pack(batches: Iterator) -> Iterator:
        for batch in batches:
            values = np.asarray(batch.column(0).flatten(), "<i8").reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([values[i:i + BLOCK_ROWS].tobytes() for i in range(0, len(values), BLOCK_ROWS)], pa.binary())],
                ["block"])

    return rows.select(column).mapInArrow(pack, "block binary")


def total(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(matrix)`` over all blocks; the driver receives MERGERS matrices at most."""
    import pyarrow as pa

    def packed(found: np.ndarray | None) -> Iterator:
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary()), pa.array([found.dtype.str]),
                                              pa.array([list(found.shape)], pa.list_(pa.int32()))], ["sum", "kind", "shape"])

    def own(batches: Iterator) -> Iterator:
        found = None
        for batch in batches:
            for block in batch.column(0):
                new = part(np.frombuffer(block.as_buffer(), "<i8").reshape(-1, width))
                found = new if found is None else found + new
        yield from packed(found)

    def merged(batches: Iterator) -> Iterator:
        found = None
        for batch in batches:
            for row in batch.to_pylist():
                new = np.frombuffer(row["sum"], row["kind"]).reshape(row["shape"])
                found = new if found is None else found + new
        yield from packed(found)

    kinds = "sum binary, kind string, shape array<int>"
    rows = blocks.mapInArrow(own, kinds).repartition(MERGERS).mapInArrow(merged, kinds).collect()
    return sum(np.frombuffer(r["sum"], r["kind"]).reshape(r["shape"]) for r in rows)


def minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Solves one symmetric system per column of ``right`` by ``steps`` minimal-residual steps, all in one product each."""
    def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->j", a, b)

    def share(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        square = dot(b, b)
        return np.divide(dot(a, b), square, out=np.zeros(len(square)), where=square > 0)

    solution, rest = np.zeros_like(right), right.copy()
    directions, images = [right], [apply(right)]
    for step in range(steps):
        size = share(rest, images[-1])
        solution += size * directions[-1]
        rest -= size * images[-1]
        if step + 1 < steps:
            direction = images[-1]
            image = apply(direction)
            for old, old_image in zip(directions[:-3:-1], images[:-3:-1], strict=True):
                turn = share(image, old_image)
                direction, image = direction - turn * old, image - turn * old_image
            directions, images = [*directions[-1:], direction], [*images[-1:], image]
    return solution


def orthonormal(columns: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the orthonormal ``others``."""
    lengths = np.linalg.norm(columns, axis=0)
    columns = columns[:, lengths > 0] / lengths[lengths > 0]
    for _ in range(3):
        for other in others:
            columns = columns - other @ (other.T @ columns)
        left, sizes, _ = np.linalg.svd(columns, full_matrices=False)
        columns = left[:, sizes > 1e-10]
    return columns


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, steps: int = 3,
                       most_columns: int = 96) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors of a symmetric positive semidefinite matrix.

    ``product`` multiplies the matrix with columns.  Twice as many pairs as wanted are followed, so that none
    of close eigenvalues is passed over.  Eigenvalues that are zero up to rounding are left out.
    """
    followed = min(width, 2 * wanted)
    most_columns = max(most_columns, 4 * followed)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    space = orthonormal(np.random.default_rng(0).normal(size=(width, followed)))
    images = product(space)
    lowest, waited = np.inf, 0
    while True:
        small = space.T @ images
        found, turn = np.linalg.eigh((small + small.T) / 2)
        found, turn = found[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        largest = max([*values[:1], found[0]])
        rest = images - space * found
        sizes = np.linalg.norm(rest, axis=0)
        worst = sizes[:wanted - len(values)].max()
        # Close to rounding level, residuals that no longer fall are as small as they can be.
        lowest, waited = (worst, 0) if worst < lowest / 2 else (lowest, waited + 1)
        whole = locked.shape[1] + space.shape[1] == width or (waited > 3 and worst < 1e-12 * largest)
        good = (sizes <= 4 * ROUNDING * width ** 0.5 * largest) | whole
        ready = min(len(good) if good.all() else int(np.argmin(good)), wanted - len(values))
        if ready:
            locked, values = np.hstack([locked, space[:, :ready]]), np.append(values, found[:ready])
            space, images, found, rest = space[:, ready:], images[:, ready:], found[ready:], rest[:, ready:]
            lowest, waited = np.inf, 0
        if len(values) == min(wanted, width) or (values <= width * ROUNDING * largest).any():
            order = np.argsort(-values, kind="stable")
            order = order[values[order] > width * ROUNDING * largest]
            return values[order], locked[:, order]
        if space.shape[1] > most_columns:
            space, images = space[:, :2 * followed], images[:, :2 * followed]
        near, shifts = np.hstack([locked, space[:, :followed]]), found[:followed]

        def corrected(columns: np.ndarray, near=near, shifts=shifts) -> np.ndarray:
            columns = columns - near @ (near.T @ columns)
            columns = product(columns) - shifts * columns
            return columns - near @ (near.T @ columns)

        right = rest[:, :followed]
        new = orthonormal(minres(corrected, near @ (near.T @ right) - right, steps), locked, space)
        if not new.shape[1]:
            new = orthonormal(np.random.default_rng(space.shape[1]).normal(size=(width, 1)), locked, space)
        space, images = np.hstack([space, new]), np.hstack([images, product(new)])


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """Each vector on the ``components`` leading principal components, scaled to unit variance.

    Components of a vector become whole numbers, x = floor(scale * c).  Means and
    covariance are those of the distinct vectors x, n in all, with sums S per
    dimension.  Returns per row and component (numbered from 1 by falling variance):

    * ``deviation``: n^2 times the vector's squared distance from the mean, exact; null if it is no long;
    * ``whitened``: the projection of x - S / n, divided by the component's standard deviation;
    * ``explained``: the component's share of all variance;
    * ``identity_error``: how far the covariance of all whitened vectors is from the identity.

    Vectors that are null, empty, or hold a null or non-finite component (or one too
    large for a long after scaling) have no rows, nor have vectors of another
    length than most.  Repeated rows and null ids have rows of their own.
    Components without variance are left out, so a table of one distinct vector, or of none, gives no rows.
    """
    import pyarrow as pa

    rows = scaled_vectors(vectors, scale, vector_column)
    usual = rows.groupBy(F.size("\0x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = usual["width"] if usual else 1
    rows = rows.where(F.size("\0x") == width)
    blocks = stored(as_blocks(rows.select("\0x").distinct(), "\0x"), "distinct-vectors")

    # Sums of the upper and lower halves of each number stay within a long.
    counts = total(blocks, width, lambda x: np.vstack([(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0), np.full(width, len(x))]))
    high, low, n = ([int(v) for v in row] for row in counts) if usual else ([0], [0], [0])
    n, sums = n[0], [(h << 32) + v for h, v in zip(high, low, strict=True)]
    mean = np.array([s / max(n, 1) for s in sums])

    def product(columns: np.ndarray) -> np.ndarray:
        def own(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ columns)
        return total(blocks, width, own) / n

    variance = float(total(blocks, width, lambda x: ((x - mean) ** 2).sum(axis=0)).sum()) / n if n else 0.0
    values, axes = leading_eigenpairs(product, width, min(components, width)) if variance else (np.zeros(0), np.zeros((width, 0)))
    axes = axes / np.sqrt(values)
    k = len(values)

    def moments(x: np.ndarray) -> np.ndarray:
        found = (x - mean) @ axes
        return np.vstack([found.T @ found, found.sum(axis=0)])

    error = 0.0
    if k:
        sums_of = total(blocks, width, moments) / n
        error = float(np.abs(sums_of[:k] - np.outer(sums_of[k], sums_of[k]) - np.eye(k)).max())
    wrapped = np.array([s % 2 ** 64 for s in sums], np.uint64)

    def project(batches: Iterator) -> Iterator:
        for batch in batches:
            x = np.asarray(batch.column(1).flatten(), np.int64).reshape(-1, width)
            # Products modulo 2^64 are exact wherever the whole sum is a long.
            distance = x.astype(np.uint64) * np.uint64(n % 2 ** 64) - wrapped
            deviation = (distance * distance).sum(axis=1).astype(np.int64)
            fits = ((n * (x - mean)) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            own = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(own)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(own), n)), pa.array(deviation[own], mask=~fits[own]),
                 pa.array(((x - mean) @ axes).ravel()), pa.array(np.tile(values / (variance or 1.0), len(x))),
                 pa.array(np.full(len(own), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    id_type = vectors.schema[id_column].dataType.simpleString()
    return rows.select(F.col(id_column), F.col("\0x")).mapInArrow(
        project, f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double")
