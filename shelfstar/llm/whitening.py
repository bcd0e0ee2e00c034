"""Whitening of embeddings with the leading eigenvectors of their covariance (Jacobi-Davidson).

The covariance matrix is never built. It is only multiplied with a few vectors at a time: every task
centres its rows, multiplies them with the vectors and the result with its rows again, and the parts
are added. Vectors hold whole numbers, so rows are centred exactly before anything is multiplied,
however far they lie from the origin.

The eigenvectors are sought in a growing subspace. In each round the best approximations inside it are
found (Rayleigh-Ritz); those whose residuals are as small as double precision allows are locked. For
the others, a few steps of MINRES solve the projected correction equation, for all of them at once,
and the corrections widen the subspace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.tables import store
from shelfstar.llm.whole_vectors import rows_of, total, usual_vectors

#: Steps of MINRES for one correction; each multiplies all corrections with the covariance once.
INNER_STEPS = 3
#: Corrections are sought in at most so many times the wanted directions; then the best start anew.
WIDTH = 6
ROUNDS = 300
EPS = np.finfo(float).eps

Product = Callable[[np.ndarray], np.ndarray]


def corrections(product: Product, known: np.ndarray, values: np.ndarray,
                residuals: np.ndarray) -> np.ndarray:
    """Approximate solutions ``t``, orthogonal to ``known``, of ``P (V - value) P t = -residual``.

    Each column is a problem of its own, and all are solved side by side by MINRES.
    """

    def outside(x: np.ndarray) -> np.ndarray:
        return x - known @ (known.T @ x)

    v = outside(-residuals)
    beta = np.linalg.norm(v, axis=0)
    v = v / np.where(beta > 0, beta, 1)
    left, solution = beta.copy(), np.zeros_like(v)
    old_v, w, old_w = (np.zeros_like(v) for _ in range(3))
    beta = np.zeros_like(beta)
    cos, old_cos, sin, old_sin = (np.full_like(beta, x) for x in (1, 1, 0, 0))
    for _ in range(INNER_STEPS):
        new = outside(product(v) - values * v) - beta * old_v
        alpha = (v * new).sum(axis=0)
        new -= alpha * v
        new_beta = np.linalg.norm(new, axis=0)
        diagonal = cos * alpha - old_cos * sin * beta
        pivot = np.hypot(diagonal, new_beta)
        pivot = np.where(pivot > 0, pivot, np.inf)
        direction = (v - old_sin * beta * old_w - (sin * alpha + old_cos * cos * beta) * w) / pivot
        old_cos, cos, old_sin, sin = cos, diagonal / pivot, sin, new_beta / pivot
        solution += cos * left * direction
        left = -sin * left
        old_w, w = w, direction
        old_v, v, beta = v, new / np.where(new_beta > 0, new_beta, 1), new_beta
    return outside(solution)


def added_directions(known: np.ndarray, new: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the columns of ``new`` add to those of ``known``."""
    kept = known
    for column in new.T:
        length = np.linalg.norm(column)
        for _ in range(3):  # again after cancellation
            column = column - kept @ (kept.T @ column)
        rest = np.linalg.norm(column)
        if rest > 1e-12 * length:
            column = column / rest
            column = column - kept @ (kept.T @ column)
            kept = np.column_stack([kept, column / np.linalg.norm(column)])
    return kept[:, known.shape[1]:]


def leading_eigenvectors(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix without
    negative eigenvalues, of which only the ``product`` with a block of vectors is known."""
    count = min(count, size)
    random = np.random.default_rng(11)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = added_directions(locked, random.normal(size=(size, min(size, count + 4))))
    image = product(basis)
    for _ in range(ROUNDS):
        inner = basis.T @ image
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residuals = image - basis * ritz
        norms = np.linalg.norm(residuals, axis=0)
        scale = max([*values[:1], ritz[0]])
        complete = locked.shape[1] + basis.shape[1] == size  # nothing is left to look for
        good = norms <= 16 * EPS * np.sqrt(size) * scale
        done = len(ritz) if complete or good.all() else int(np.argmin(good))
        done = min(done, count - len(values))
        locked, values = np.column_stack([locked, basis[:, :done]]), np.append(values, ritz[:done])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        basis, image = basis[:, done:], image[:, done:]
        ritz, residuals = ritz[done:], residuals[:, done:]
        if basis.shape[1] > WIDTH * count:
            basis, image = basis[:, :2 * count], image[:, :2 * count]
        sought = slice(0, count - len(values))
        near = np.column_stack([locked, basis[:, sought]])
        new = corrections(product, near, ritz[sought], residuals[:, sought])
        new = added_directions(np.column_stack([locked, basis]), new)
        if not new.shape[1]:  # the subspace holds all that corrections can reach: look elsewhere
            new = added_directions(np.column_stack([locked, basis]),
                                   random.normal(size=(size, count)))
        basis, image = np.column_stack([basis, new]), np.column_stack([image, product(new)])
    raise ArithmeticError(f"{count - len(values)} eigenvectors were not found in {ROUNDS} rounds")


def exact_squares(centred: np.ndarray) -> pa.Array:
    """The squared length of every row of whole numbers, exactly."""
    if float(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] < 2 ** 62:
        return pa.array((centred ** 2).sum(axis=1)).cast(pa.decimal128(38))
    return pa.array((centred.astype(object) ** 2).sum(axis=1).tolist(), pa.decimal128(38))


def whitened(vectors: DataFrame, components: int = 16, id_col: str = "vec_id",
             vector_col: str = "vector") -> DataFrame:
    """The position of every vector along each of the leading components, in standard deviations.

    Components are the unit eigenvectors of the covariance of all distinct vectors, by falling
    variance. Gives ``vec_id``, ``component`` (from 1), ``n`` (distinct vectors), ``deviation`` (squared
    distance from the mean times ``n`` squared, exact), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error`` (how far the covariance of the whitened distinct
    vectors is from the identity, at most).

    Vectors hold whole numbers. Null ids and vectors, vectors with a null component and those of
    another length than most are left out. Repeated rows stay; they count once for the components.
    Directions in which all vectors agree have no component, so a table with one distinct vector, like
    an empty one, gives no rows.
    """
    spark = vectors.sparkSession
    columns = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
               "explained double, identity_error double")
    rows, size, found = usual_vectors(vectors, id_col, vector_col)
    if not found:
        return spark.createDataFrame([], columns)
    fitted = store(rows.select("vector").distinct(), "distinct-vectors")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum((rows_of(b).sum(axis=0) for b in batches), np.zeros(size, dtype=np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([sums])], ["sums"])

    n, sums = fitted.count(), total(fitted.mapInArrow(add, "sums array<long>"))

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return n * rows_of(batch) - sums

    def averaged(of_rows: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
        """The mean over all distinct vectors of what ``of_rows`` adds up for a block of them."""

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            added = sum((of_rows(centred(b) / n) for b in batches), np.zeros(shape))
            yield pa.RecordBatch.from_arrays([pa.array([added.ravel()])], ["added"])

        return total(fitted.mapInArrow(measure, "added array<double>")).reshape(shape) / n

    variance = averaged(lambda x: np.array([[(x ** 2).sum()]]), (1, 1))[0, 0]
    if variance == 0:
        return spark.createDataFrame([], columns)
    values, axes = leading_eigenvectors(
        lambda block: averaged(lambda x: x.T @ (x @ block), block.shape), size, components)
    real = values > 1e-12 * values[0]
    values, axes = values[real], axes[:, real]
    scaled = axes / np.sqrt(values)

    def products(x: np.ndarray) -> np.ndarray:
        white = x @ scaled
        return np.vstack([white.T @ white, white.sum(axis=0)])

    k = len(values)
    moments = averaged(products, (k + 1, k))
    error = float(np.abs(moments[:k] - np.outer(moments[k], moments[k]) - np.eye(k)).max())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = centred(batch)
                each = np.repeat(np.arange(len(away)), k)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(each)),
                     pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(away))),
                     exact_squares(away).take(pa.array(each)), pa.array((away / n @ scaled).ravel()),
                     pa.array(np.tile(values / variance, len(away)))],
                    ["vec_id", "component", "deviation", "whitened", "explained"])

    placed = rows.mapInArrow(place, "vec_id long, component int, deviation decimal(38,0), "
                                    "whitened double, explained double")
    return placed.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation",
                         "whitened", "explained", F.lit(error).alias("identity_error"))
