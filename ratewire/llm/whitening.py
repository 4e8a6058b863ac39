"""Whitening of embeddings with components from spectral divide and conquer.

The covariance is shifted so that some of its eigenvalues are negative. Its orthogonal polar factor
then has only the eigenvalues 1 and -1 and gives the projector onto one side, which splits the
space into two parts that the covariance leaves apart. Both are split on in the same way until every part is a
single component. The polar factor comes from the dynamically weighted Halley iteration (QDWH),
which only needs QR decompositions. All that is as large as one covariance runs on the driver;
whatever grows with the vectors runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewire.llm.storage import stored
from ratewire.llm.vectors import finite, fixed_point, matrix

EPS = float(np.finfo(float).eps)


# -- components ----------------------------------------------------------------------------


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of the polar decomposition of a square matrix."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = EPS  # no singular value that matters is below
    for _ in range(30):
        gamma = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + gamma)
        weight = root + np.sqrt(8 - 4 * gamma + 8 * (2 - low**2) / (low**2 * root)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        new = b / c * x + (weight - b / c) / np.sqrt(c) * (q[:n] @ q[n:].T)
        moved = np.linalg.norm(new - x)
        x, low = new, min(1.0, low * (weight + b * low**2) / (1 + c * low**2))
        if moved < n * 10 * EPS:
            break
    return x


def shifts(a: np.ndarray) -> Iterator[float]:
    """Where to split the eigenvalues: first amid the widest gap on the diagonal, then near it."""
    diagonal = np.sort(np.diag(a))
    widest = int(np.diff(diagonal).argmax())
    middle = diagonal[widest : widest + 2].mean()
    yield middle
    spread = np.linalg.norm(a - middle * np.eye(len(a)))
    for part in (0.01, -0.01, 0.03, -0.03, 0.1, -0.1, 0.3, -0.3):
        yield middle + part * spread


def principal_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and their unit eigenvectors as rows."""
    scale = np.linalg.norm(a)
    leaves: list[np.ndarray] = []
    open_parts = [np.eye(len(a))] if len(a) else []
    while open_parts:
        basis = open_parts.pop()
        part = basis.T @ a @ basis
        part = (part + part.T) / 2
        n = len(part)
        if n == 1 or np.linalg.norm(part - np.trace(part) / n * np.eye(n)) <= 4 * EPS * scale:
            leaves.append(basis)  # any directions within it are components
            continue
        best = None
        for shift in shifts(part):
            projector = (polar_factor(part - shift * np.eye(n)) + np.eye(n)) / 2
            size = int(round(np.trace(projector)))
            if not 0 < size < n:
                continue
            # The projector's range, and all that is orthogonal to it.
            start = projector @ np.random.default_rng(n).normal(size=(n, size))
            start, _ = np.linalg.qr(start)
            split, _ = np.linalg.qr(projector @ start, mode="complete")
            left = np.linalg.norm(split[:, :size].T @ part @ split[:, size:])
            if best is None or left < best[0]:
                best = left, split, size
            if left <= 10 * n * EPS * np.linalg.norm(part):
                break
        if best is None:  # equal but for rounding
            leaves.append(basis)
            continue
        _, split, size = best
        open_parts += [basis @ split[:, :size], basis @ split[:, size:]]
    vectors = np.hstack(leaves).T if leaves else np.zeros((0, 0))
    values = np.einsum("ij,jk,ik->i", vectors, a, vectors) if leaves else np.zeros(0)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[order]


# -- statistics of all vectors -------------------------------------------------------------


def summed(vectors: DataFrame, width: int, add: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``add`` over the vectors of each batch, summed over all of them."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = add(matrix(batch.column(0), width))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["sums"])

    partial = vectors.select("vector").mapInArrow(add_up, f"sums array<{kind}>")
    # As many rows as one covariance has numbers.
    rows = partial.select(F.posexplode("sums").alias("n", "x")).groupBy("n").agg(F.sum("x").alias("x")).orderBy("n")
    return np.array([row.x for row in rows.collect()])


@dataclass
class Whitening:
    """The model: how many distinct vectors it was fit on, their sums, and its components."""

    scale: int
    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """The whitened vectors, a column per component; not a number where nothing varies."""
        with np.errstate(invalid="ignore", divide="ignore"):
            usable = np.where(self.values > 0, np.sqrt(np.maximum(self.values, 0)), np.nan)
            return (vectors - self.sums / self.n) @ self.components.T / usable

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """The sum over dimensions of (n x - sum)^2, exactly."""
        return ((self.n * vectors.astype(object) - self.sums.astype(object)) ** 2).sum(axis=1).tolist()


def fit_whitening(
    table: DataFrame, components: int = 4, scale: int = 256, vector_col: str = "embedding"
) -> Whitening | None:
    """Fit on every distinct vector of ``table`` once, in fixed point (see ``fixed_point``).

    Keeps the ``components`` with the largest variance. ``identity_error`` says how far the
    covariance of the whitened vectors is from the identity. Vectors that are null or hold null or
    non-finite components are left out; shorter ones count as if they ended in zeros. Without any
    vector there is no model.
    """
    vector = F.col(vector_col)
    fit = stored(
        table.where(finite(vector)).select(fixed_point(vector, scale).alias("vector")).distinct(), "distinct-vectors"
    )
    n, width = fit.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n:
        return None
    sums = summed(fit, width, lambda x: x.sum(0), "long").astype(np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - sums / n
        return centred.T @ centred

    covariance = summed(fit, width, products, "double").reshape(width, width) / n
    values, vectors = principal_components((covariance + covariance.T) / 2)
    # What is only rounding is no variance.
    values = np.where(values > len(values) * EPS * values.max(initial=0), values, 0.0)
    total = np.trace(covariance)
    model = Whitening(
        scale, n, sums, values[:components], vectors[:components],
        values[:components] / total if total else np.full(min(components, width), np.nan),
    )
    white = whiten(fit, model, None, "vector").select("whitened")
    used = [i for i, value in enumerate(model.values) if value > 0]
    pairs = [(i, j) for i in used for j in used if i <= j]
    if pairs:
        found = white.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
        model.identity_error = max(abs(x - (i == j)) for x, (i, j) in zip(found, pairs, strict=True))
    return model


def whiten(
    table: DataFrame, model: Whitening, scale: int | None = 256, vector_col: str = "embedding"
) -> DataFrame:
    """``table`` with whitened (a number for each component, null where nothing varies) and
    deviation (the sum over dimensions of (n x - sum)^2, exactly).

    With ``scale`` None the vectors are in fixed point already. Rows without a finite vector are
    dropped; all others and their columns stay, and columns with the names of the new ones are replaced.
    """
    width = len(model.sums)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(batch.num_columns - 1), width)
            white = [[None if np.isnan(x) else x for x in row] for row in model.apply(vectors).tolist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(white, pa.list_(pa.float64())),
                 pa.array(model.deviations(vectors), pa.decimal128(38, 0))], [*names, *added],
            )

    added = ["whitened", "deviation"]
    rest = table.where(finite(F.col(vector_col)))
    vector = F.col(vector_col) if scale is None else fixed_point(F.col(vector_col), scale)
    names = [c for c in rest.columns if c.lower() not in added]
    kept = rest.select(*[F.col(f"`{c}`") for c in names])
    schema = kept.withColumns({
        "whitened": F.lit(None).cast("array<double>"), "deviation": F.lit(None).cast("decimal(38,0)")
    }).schema
    return rest.select(*kept.columns, vector).mapInArrow(apply, schema)
