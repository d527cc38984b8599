"""Whiten embeddings along their leading principal components.

The components are eigenvectors of the covariance matrix, found by the
Jacobi-Davidson method without ever forming that matrix.  All it needs is the
product of the matrix with a few vectors, and one Spark job over the centred
rows computes that.  Between the products only matrices of (dimensions x
components) numbers are handled on the driver.

Each round takes the best approximations in the search space (Rayleigh-Ritz),
locks those whose residual is down to rounding errors, and widens the space by
solving a projected correction equation for the others with MINRES.

Entries are put on an integer grid first, so that counts, sums and deviations
are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
GRID, OFFSET = 64, 1_000_000
#: Entries from here on don't fit the grid and count as non-finite.
LARGEST = 1e15
#: Residuals count as rounding errors below this share of the largest eigenvalue, per dimension.
ROUNDING = 8 * np.finfo(float).eps
INNER_STEPS, MAX_ROUNDS = 8, 200
#: Results of so many tasks are added up on the driver; of more, in groups by further tasks first.
DIRECT_SUMS = 512

WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


# --- eigenvectors from products --------------------------------------------

def minres(apply: Callable[[np.ndarray], np.ndarray], b: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system per column of ``b``, all advanced together."""
    def over(top: np.ndarray, below: np.ndarray) -> np.ndarray:
        return np.divide(top, below, out=np.zeros_like(top), where=below > 0)

    x, r = np.zeros_like(b), b.copy()
    direction, image = b.copy(), apply(b)
    last = last_image = np.zeros_like(b)
    for step in range(steps):
        size = (image * image).sum(0)
        length = over((r * image).sum(0), size)
        x += length * direction
        r -= length * image
        if step == steps - 1:
            break
        following, its_image = image, apply(image)
        for d, i in ((direction, image), (last, last_image)):
            share = over((its_image * i).sum(0), (i * i).sum(0))
            following, its_image = following - share * d, its_image - share * i
        last, last_image, direction, image = direction, image, following, its_image
    return x


def _new_directions(candidates: np.ndarray, known: np.ndarray, room: int) -> np.ndarray:
    """An orthonormal basis of what the candidates add to the known directions, at most ``room`` of it."""
    for _ in range(2):
        candidates = candidates - known @ (known.T @ candidates)
        lengths = np.linalg.norm(candidates, axis=0)
        candidates = candidates[:, lengths > 0] / lengths[lengths > 0]
        left, sizes, _ = np.linalg.svd(candidates, full_matrices=False)
        candidates = left[:, sizes > 1e-8][:, :room]
    return candidates


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dims: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues and their vectors of a symmetric positive matrix given by its products."""
    random = np.random.default_rng(0)
    basis = np.linalg.qr(random.standard_normal((dims, k)))[0]
    image = product(basis)
    locked = np.zeros((dims, 0))
    largest = 0.0
    for _ in range(MAX_ROUNDS):
        values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        order = np.argsort(-values)
        values, basis, image = values[order], basis @ turn[:, order], image @ turn[:, order]
        largest = max(largest, values[0])
        open_pairs = min(k - locked.shape[1], len(values))
        residual = image[:, :open_pairs] - basis[:, :open_pairs] * values[:open_pairs]
        residual -= locked @ (locked.T @ residual)
        complete = locked.shape[1] + basis.shape[1] == dims
        good = (np.linalg.norm(residual, axis=0) <= ROUNDING * dims * largest) | complete
        done = open_pairs if good.all() else int(np.argmin(good))
        locked = np.hstack([locked, basis[:, :done]])
        if locked.shape[1] == k:
            return _settled(product, locked)
        basis, image = basis[:, done:], image[:, done:]
        wanted = open_pairs - done
        fixed = np.hstack([locked, basis[:, :wanted]])
        shift = values[done:open_pairs]

        def deflate(v: np.ndarray) -> np.ndarray:
            return v - fixed @ (fixed.T @ v)

        correction = minres(lambda v: deflate(product(v) - v * shift), -deflate(residual[:, done:]), INNER_STEPS)
        if basis.shape[1] > 4 * k:
            basis, image = basis[:, :2 * k], image[:, :2 * k]
        known = np.hstack([locked, basis])
        added = _new_directions(np.hstack([correction, random.standard_normal((dims, 1))]), known,
                                dims - known.shape[1])
        basis, image = np.hstack([basis, added]), np.hstack([image, product(added)])
    raise RuntimeError(f"{k - locked.shape[1]} of {k} components did not settle in {MAX_ROUNDS} rounds")


def _settled(product: Callable[[np.ndarray], np.ndarray], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and vectors, after one more turn within the space they span."""
    vectors = np.linalg.qr(vectors)[0]
    inner = vectors.T @ product(vectors)
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    order = np.argsort(-values)
    return values[order], vectors @ turn[:, order]


# --- rows ------------------------------------------------------------------

def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and grid values ``x`` of rows whose vector has no NULL and no non-finite entry."""
    def grid(c: Column) -> Column:
        c = c.cast("double")
        return F.when(F.abs(c) < LARGEST, F.floor(c * GRID) + F.lit(OFFSET).cast("long"))

    return embeddings.select("vec_id", F.transform("embedding", grid).alias("x")).filter(
        (F.size("x") > 0) & F.forall("x", lambda c: c.isNotNull()))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class _Centre:
    """Exact mean of the grid values: a whole part and the rest as a share of ``n``."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.whole = np.array([s // n for s in sums], dtype=np.int64)
        self.rest = np.array([s % n for s in sums], dtype=np.int64)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviations(self, x: np.ndarray) -> list[int]:
        """Per row the sum of (n x - S)^2, in 64 bits where they suffice."""
        apart = x - self.whole
        if len(x) and (float(np.abs(apart).max()) + 1) ** 2 * self.n ** 2 * x.shape[1] < 2 ** 63:
            return ((apart * self.n - self.rest) ** 2).sum(1).tolist()
        return [sum((a * self.n - r) ** 2 for a, r in zip(row, self.rest.tolist())) for row in apart.tolist()]


def _summed(df: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``part`` over all blocks of rows."""
    def one(total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for block in batch["block"]:
                rows = np.frombuffer(block.as_buffer())
                total += part(rows)
        yield one(total)

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for row in batch["total"]:
                total += np.frombuffer(row.as_buffer()).reshape(shape)
        yield one(total)

    totals = df.mapInArrow(per_task, "total binary")
    tasks = df.rdd.getNumPartitions()
    if tasks > DIRECT_SUMS:
        totals = totals.repartition(int(tasks ** 0.5)).mapInArrow(together, "total binary")
    return sum((np.frombuffer(r["total"]).reshape(shape) for r in totals.collect()), np.zeros(shape))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each usable row's coordinate on each leading component, scaled to unit variance.

    Rows whose vector is NULL, empty or holds a NULL or non-finite entry are
    left out, and so are those whose length is not the commonest one (of ties
    the longest).  Repeated rows and ids count each time.  Components without
    variance cannot be scaled and give no rows; neither does an empty table.
    ``deviation`` is NULL where it exceeds a long.
    """
    spark = embeddings.sparkSession
    rows = usable(embeddings)
    lengths = rows.groupBy(F.size("x").alias("dims")).agg(F.count(F.lit(1)).alias("n"))
    top = lengths.orderBy(F.desc("n"), F.desc("dims")).first()
    if top is None:
        return spark.createDataFrame([], WHITENED)
    dims, n = top["dims"], top["n"]
    rows = rows.filter(F.size("x") == dims)
    sums = rows.agg(F.array(*[F.sum(F.get("x", F.lit(j)).cast("decimal(38,0)")) for j in range(dims)]).alias("s"))
    centre = _Centre(n, [int(s) for s in sums.first()["s"]])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = centre.centred(_matrix(batch["x"])).tobytes() if batch.num_rows else b""
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], names=["block"])

    centred = rows.select("x").mapInArrow(blocks, "block binary").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def product(v: np.ndarray) -> np.ndarray:
            def part(block: np.ndarray) -> np.ndarray:
                c = block.reshape(-1, dims)
                return c.T @ (c @ v)
            return _summed(centred, part, v.shape) / n

        variance = float(_summed(centred, lambda block: np.array([block @ block]), (1,))[0]) / n
        values, vectors = leading_eigenpairs(product, dims, min(components, dims))
        usable_values = values > 10 * dims * ROUNDING * max(values[0], 0)
        values, vectors = values[usable_values], vectors[:, usable_values]
        k = len(values)
        if k == 0:
            return spark.createDataFrame([], WHITENED)
        scaled = vectors / np.sqrt(values)

        def moments(block: np.ndarray) -> np.ndarray:
            w = block.reshape(-1, dims) @ scaled
            return np.vstack([w.T @ w, w.sum(0)])

        found = _summed(centred, moments, (k + 1, k)) / n
    finally:
        centred.unpersist()
    error = float(np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max())
    explained = values / variance

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                x = _matrix(part["x"])
                deviations = [d if d < 2 ** 63 else None for d in centre.deviations(x)]
                row = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays([
                    part["vec_id"].cast(pa.int64()).take(pa.array(row)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(row), n)),
                    pa.array(deviations, pa.int64()).take(pa.array(row)),
                    pa.array((centre.centred(x) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(row), error)),
                ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(coordinates, WHITENED)
