"""Whiten embeddings with the leading eigenvectors of their covariance.

The covariance is never formed.  Each product of it with a few vectors is one
pass over the stored embeddings: a task centres its rows, multiplies and adds
up, and Spark sums what the tasks return, which is as large as the vectors and
doesn't grow with the table.

The eigenvectors come from a Jacobi-Davidson iteration on the driver, whose
matrices have one row per dimension of the embeddings:

1. Rayleigh-Ritz in the current subspace gives the best approximations.
2. Those whose residual has reached the rounding error are locked.
3. For each of the others, a few steps of MINRES solve the correction equation
   in the space orthogonal to all approximations.  The columns go in step, so
   a step is one pass for all of them together.
4. The corrections extend the subspace; a full one is cut back to its best part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.session import materialize
from jobsift.sources.tables import read_table

COMPONENTS = 8
# Vectors stored together; one product handles a block at a time.
BLOCK = 4096
# Passes that MINRES may take for one set of corrections.
INNER_STEPS = 4
# The subspace is cut back beyond this many vectors per component.
SUBSPACE = 6
# Residuals, relative to the largest eigenvalue, that count as rounding error.
TOLERANCE = 1e-14
MAX_ROUNDS = 100

OUTPUT = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def on_grid(vector: Column, steps: int = 1024, offset: int = 100_000) -> Column:
    """Entries as whole numbers, ``floor(steps * entry) + offset``; sums of them are
    exact.  Entries beyond 2**40 steps count as that many."""
    at = lambda c: F.floor(F.greatest(F.least(c.cast("double") * steps, F.lit(2.0**40)), F.lit(-(2.0**40))))
    return F.transform(vector, lambda c: (at(c) + F.lit(offset)).cast("bigint"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, width)


class Covariance:
    """Products with the covariance (divisor n) of whole-number vectors."""

    def __init__(self, vectors: DataFrame, width: int):
        """``vectors`` has one column of arrays with ``width`` entries each."""

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), BLOCK):
                    x = _matrix(batch.column(0).slice(at, BLOCK), width)
                    sums = pa.array([x.sum(axis=0)], pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([pa.array([len(x)], pa.int64()), sums, pa.array([x.tobytes()])], ["n", "sums", "x"])

        self.width = width
        self.blocks = materialize(vectors.mapInArrow(pack, "n bigint, sums array<bigint>, x binary"), "embedding-blocks")
        self.n = self.blocks.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        sums = self.blocks.select(F.posexplode("sums").alias("i", "s")).groupBy("i").agg(F.sum("s").alias("s"))
        self.sums = np.array([r["s"] for r in sums.orderBy("i").collect()], np.int64)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x * self.n - self.sums) / self.n

    def product(self, vectors: np.ndarray) -> np.ndarray:
        """The covariance times each column of ``vectors``: one pass over the data."""
        return self._summed(lambda x: x.T @ (x @ vectors), vectors.shape)

    def trace(self) -> float:
        return float(self._summed(lambda x: (x * x).sum(), ()))

    def _summed(self, of_block: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
        centred, width = _centre(self.n, self.sums), self.width

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                for block in batch.column(0):
                    total = total + of_block(centred(np.frombuffer(block.as_py(), np.int64).reshape(-1, width)))
            flat = np.ravel(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["i", "v"])

        rows = self.blocks.select("x").mapInArrow(add, "i bigint, v double").groupBy("i").agg(F.sum("v").alias("v")).collect()
        out = np.zeros(int(np.prod(shape)))
        for row in rows:
            out[row["i"]] = row["v"]
        return out.reshape(shape) / self.n


def _centre(n: int, sums: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    return lambda x: (x * n - sums) / n


def _minres(apply: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, steps: int) -> np.ndarray:
    """Columns ``x`` that make ``apply(x) - rhs`` small; one ``apply`` a step."""
    size = np.linalg.norm(rhs, axis=0)
    tiny = np.finfo(float).tiny
    v, before = rhs / np.maximum(size, tiny), np.zeros_like(rhs)
    x, d, d_before = np.zeros_like(rhs), np.zeros_like(rhs), np.zeros_like(rhs)
    cos, sin, beta = -np.ones_like(size), np.zeros_like(size), np.zeros_like(size)
    delta_bar, epsilon, left = np.zeros_like(size), np.zeros_like(size), size
    for _ in range(steps):
        p = apply(v) - beta * before
        alpha = (v * p).sum(axis=0)
        p -= alpha * v
        beta = np.linalg.norm(p, axis=0)
        delta, gamma_bar = cos * delta_bar + sin * alpha, sin * delta_bar - cos * alpha
        epsilon_next, delta_bar = sin * beta, -cos * beta
        gamma = np.maximum(np.hypot(gamma_bar, beta), tiny)
        cos, sin = gamma_bar / gamma, beta / gamma
        d, d_before = (v - delta * d - epsilon * d_before) / gamma, d
        x += cos * left * d
        left, epsilon = sin * left, epsilon_next
        v, before = p / np.maximum(beta, tiny), v
    return x


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``basis``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(3):
        new = new - basis @ (basis.T @ new)
        left, size, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, size > 1e-10]
    return new[:, : max(0, len(basis) - basis.shape[1])]


def leading_eigenpairs(
    product: Callable[[np.ndarray], np.ndarray], width: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors (columns) of
    a symmetric matrix that is only known by its products with columns."""
    count = min(count, width)
    start = np.random.default_rng(11).standard_normal((width, min(width, 2 * count)))
    basis = np.linalg.qr(start)[0]
    images, best, stalled = product(basis), np.inf, 0
    for _ in range(MAX_ROUNDS):
        small = basis.T @ images
        values, mix = np.linalg.eigh((small + small.T) / 2)
        values, mix = values[::-1], mix[:, ::-1]
        ritz, theta = basis @ mix[:, :count], values[:count]
        residual = images @ mix[:, :count] - ritz * theta
        sizes = np.linalg.norm(residual, axis=0)
        open_ = sizes > TOLERANCE * max(abs(theta[0]), np.finfo(float).tiny)
        # Sums over many rows round too: stop once the residuals no longer shrink.
        stalled = 0 if sizes.max() < best / 2 else stalled + 1
        best = min(best, sizes.max())
        if not open_.any() or (stalled > 2 and best < 1e-11 * abs(theta[0])):
            break
        if basis.shape[1] + count > min(width, SUBSPACE * count) and basis.shape[1] < width:
            keep = mix[:, : 2 * count]
            basis, images = basis @ keep, images @ keep
        project = lambda v, ritz=ritz: v - ritz @ (ritz.T @ v)
        shifted = lambda v, shift=theta[open_], project=project: project(product(project(v)) - shift * project(v))
        new = _orthonormal(_minres(shifted, -project(residual[:, open_]), INNER_STEPS), basis)
        if not new.shape[1]:
            # A full subspace leaves only rounding errors of earlier products.
            basis = np.linalg.qr(basis)[0]
            images = product(basis)
            continue
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
    return theta, ritz


def whiten(vectors: DataFrame, id_column: str, vector_column: str, components: int = COMPONENTS) -> DataFrame:
    """Every vector on the leading components, scaled to variance 1.

    ``vector_column`` holds whole numbers (see :func:`on_grid`).  Returns one
    row per vector and component with the id column, ``component`` from 1,
    ``n`` (vectors), ``deviation`` (sum over the dimensions of
    ``(n * x - sum)**2``, exact; NULL if it doesn't fit), ``whitened``,
    ``explained`` (share of all variance) and ``identity_error`` (largest entry
    of the whitened values' covariance minus the identity).

    NULL vectors and those with another length than most are left out.  Where
    a component has no variance, ``whitened`` is NULL; repeated rows and ids
    count each time.  There are at most as many components as dimensions.
    """
    vectors = vectors.select(F.col(id_column), F.col(vector_column).alias("__x"))
    lengths = vectors.filter("size(__x) > 0").groupBy(F.size("__x").alias("width")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    kind = vectors.schema[0].dataType.simpleString()
    schema = f"`{id_column.replace('`', '``')}` {kind}, {OUTPUT}"
    if most is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width = most["width"]
    vectors = vectors.filter(F.size("__x") == width)
    covariance = Covariance(vectors.select("__x"), width)
    values, axes = leading_eigenpairs(covariance.product, width, components)
    trace = covariance.trace()
    filled = values > 1e-12 * max(trace, np.finfo(float).tiny)
    scaled = axes[:, filled] / np.sqrt(values[filled])
    error = np.abs(scaled.T @ covariance.product(scaled) - np.eye(scaled.shape[1])).max(initial=0.0)
    explained = values / trace if trace > 0 else np.zeros(len(values))
    n, sums, count, centre = covariance.n, covariance.sums, len(values), _centre(covariance.n, covariance.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                x = _matrix(part.column(1), width)
                whitened = np.full((len(x), count), np.nan)
                whitened[:, filled] = centre(x) @ scaled
                away = x * n - sums
                fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                deviation = pa.array((away * away).sum(axis=1), mask=~fits)
                row = pa.array(np.repeat(np.arange(len(x)), count))
                total = len(x) * count
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(row),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(total, n, np.int64)),
                        deviation.take(row),
                        pa.array(whitened.ravel(), from_pandas=True),
                        pa.array(np.tile(explained, len(x))),
                        pa.array(np.full(total, error)),
                    ],
                    [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return vectors.mapInArrow(project, schema)


def run_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable embeddings on the eight leading components."""
    vectors = read_table(spark, data_dir, "embeddings").filter(usable(F.col("embedding")))
    return whiten(vectors.select("vec_id", on_grid(F.col("embedding")).alias("x")), "vec_id", "x")
