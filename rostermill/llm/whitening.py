"""Whitening of embeddings: uncorrelated components of unit variance, from the largest variance down.

The covariance matrix V is never formed. Every pass over the rows multiplies
it with a thin block of directions, as sums of Xᵀ(XQ) over centred rows.
A Chebyshev polynomial of V, built up pass by pass, damps the directions of
small variance. The block is then made orthonormal (QR) and turned to the
directions of V within it (Rayleigh-Ritz). This repeats until the residuals
certify the wanted components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.session import materialize

LARGEST_ENTRY = 2.0 ** 50
CERTIFIED = 1e-13
ROUNDING_FLOOR = 1e-11
OUTGROWTH = 1e8


def fixed_point(vector: Column, scale: int = 1024, offset: int = 100_000) -> Column:
    """``floor(scale * c) + offset`` of every entry c; NULL for a vector that is NULL or has an unusable entry.

    Unusable are NULL, NaN, infinity and sizes of 2**50 or more.
    """
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST_ENTRY))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset))


def _rows(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


@dataclass(frozen=True)
class Centre:
    """Mean of integer vectors as whole numbers ``near`` and a rest, so that centring loses no digits."""

    rows: int
    near: np.ndarray
    rest: np.ndarray  # sums of (vector - near): whole numbers

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.near) - self.rest / self.rows

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Exact sum of (rows * entry - sum of entries)**2 for each vector; None where it needs over 64 bits."""
        near = vectors - self.near
        largest = max(int(np.abs(near).max(initial=0)), int(np.abs(self.rest).max(initial=0)))
        if largest ** 2 * max(1, near.shape[1]) >= 2 ** 62:
            near = near.astype(object)
        squares, products = (near * near).sum(axis=1).tolist(), (near * self.rest).sum(axis=1).tolist()
        fixed = sum(int(r) ** 2 for r in self.rest)
        exact = (self.rows ** 2 * s - 2 * self.rows * p + fixed for s, p in zip(squares, products))
        return [v if v < 2 ** 63 else None for v in exact]


def _centre(vectors: DataFrame, width: int) -> Centre:
    """Row count and exact sums; each task adds up the upper and lower halves of the entries apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(width), pa.int32()), pa.array((x >> 32).sum(axis=0)),
                 pa.array((x & 0xFFFFFFFF).sum(axis=0)), pa.array(np.full(width, len(x)))], ["entry", "high", "low", "n"])

    exact = [F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("high", "low", "n")]
    found = sorted(vectors.mapInArrow(run, "entry int, high long, low long, n long").groupBy("entry").agg(*exact).collect())
    rows = int(found[0]["n"])
    sums = [(int(r["high"]) << 32) + int(r["low"]) for r in found]
    near = [round(s / rows) for s in sums]
    return Centre(rows, np.array(near, np.int64), np.array([s - rows * m for s, m in zip(sums, near)], np.int64))


def _multiply(vectors: DataFrame, centre: Centre) -> Callable[[np.ndarray], np.ndarray]:
    """A function from a block Q to VQ: one pass over the rows, whose tasks each send one matrix as large as Q."""
    def product(block: np.ndarray) -> np.ndarray:
        width, columns = block.shape
        names = [f"c{i}" for i in range(columns)]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((width, columns))
            for batch in batches:
                x = centre.centred(_rows(batch.column(0)))
                total += x.T @ (x @ block)
            yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), *map(pa.array, total.T.copy())],
                                             ["entry", *names])

        sums = (vectors.mapInArrow(run, "entry int, " + ", ".join(f"{n} double" for n in names))
                .groupBy("entry").agg(*[F.sum(n).alias(n) for n in names]).collect())
        return np.array([r[1:] for r in sorted(sums, key=lambda r: r["entry"])]) / centre.rows
    return product


def _smallest_variance(times: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int) -> float:
    """A careful estimate of V's smallest eigenvalue, by a few Lanczos steps."""
    basis, diagonal, beside = [start / np.linalg.norm(start)], [], []
    for _ in range(min(steps, len(start))):
        after = times(basis[-1][:, None])[:, 0]
        diagonal.append(after @ basis[-1])
        for _ in range(2):
            after = after - sum((after @ q) * q for q in basis)
        beside.append(np.linalg.norm(after))
        if beside[-1] <= 1e-12 * max(diagonal):
            break
        basis.append(after / beside[-1])
    values, turns = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, values[0] - beside[-1] * abs(turns[-1, 0]))


def _filtered(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, low: float, high: float, top: float,
              degree: int) -> np.ndarray:
    """The Chebyshev polynomial of V, at most 1 between ``low`` and ``high`` and scaled by its value at ``top``."""
    half, middle = (high - low) / 2, (high + low) / 2
    first = scale = half / (top - middle)
    before, now = block, (times(block) - middle * block) * (scale / half)
    for _ in range(degree - 1):
        after = 1 / (2 / first - scale)
        before, now = now, (times(now) - middle * now) * (2 * after / half) - (scale * after) * before
        scale = after
    return now


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``directions`` holds one unit vector a column, ``variances`` fall."""

    centre: Centre
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _principal(times: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, seed: int,
               degree: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``wanted`` eigenvectors of V, their eigenvalues, and V times the eigenvectors."""
    size = min(width, max(2 * wanted, wanted + 24))
    random = np.random.default_rng(seed).standard_normal((width, size + 1))
    low = _smallest_variance(times, random[:, -1], 8) if size < width else 0.0
    block, last = np.linalg.qr(times(random[:, :-1]))[0] if size < width else np.eye(width), np.inf
    for _ in range(rounds):
        moved = times(block)
        within = block.T @ moved
        values, turns = np.linalg.eigh((within + within.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        block, moved = block @ turns, moved @ turns
        top = max(values[0], 0.0)
        residual = np.linalg.norm(moved - block * values, axis=0)[:wanted].max()
        if residual <= CERTIFIED * top or last / 2 <= residual <= ROUNDING_FLOOR * top:
            return block[:, :wanted], values[:wanted], moved[:, :wanted]
        if residual > last / 2:
            low = 0.0  # an eigenvalue below the estimate is in the way
        last = residual
        high = max(values[-1], 1e-9 * top)
        low = min(low, 0.99 * high)
        # Beyond this growth of the largest component the others would drown in its rounding errors.
        growth = np.arccosh(max(1.0 + 1e-9, (2 * top - high - low) / (high - low)))
        steps = int(np.clip(np.log(OUTGROWTH) / growth, 1, degree))
        block = np.linalg.qr(_filtered(times, block, low, high, top, steps))[0]
    raise RuntimeError(f"components not certified after {rounds} rounds: residual {last:.3g}")


def fit_whitening(vectors: DataFrame, width: int, components: int = 8, seed: int = 0, degree: int = 12,
                  rounds: int = 200) -> Whitening:
    """Fit on all rows of ``vectors``, whose only column holds arrays of ``width`` whole numbers.

    Components without variance are left out, so there can be fewer than
    asked for. A task sends a matrix of ``width`` rows and a few dozen
    columns; nothing else leaves the executors.
    """
    centre = _centre(vectors, width)
    times = _multiply(vectors, centre)
    directions, variances, moved = _principal(times, width, min(components, width), seed, degree, rounds)
    real = variances > 1e-12 * max(variances[0], 1e-300)
    directions, variances, moved = directions[:, real], variances[real], moved[:, real]
    covariance = directions.T @ moved / np.sqrt(np.outer(variances, variances))
    error = float(np.abs(covariance - np.eye(len(variances))).max(initial=0))
    return Whitening(centre, directions, variances, variances / _total_variance(vectors, centre), error)


def _total_variance(vectors: DataFrame, centre: Centre) -> float:
    squares = F.arrow_udf(lambda x: pa.array((centre.centred(_rows(x)) ** 2).sum(axis=1)), "double")
    return vectors.agg(F.sum(squares(vectors.columns[0]))).first()[0] / centre.rows or 1.0


def whiten(df: DataFrame, vector: str = "vector", components: int = 8) -> tuple[DataFrame, Whitening | None]:
    """Replace ``vector`` (whole numbers, see ``fixed_point``) by ``whitened`` and ``deviation``, and return the fit.

    ``whitened`` holds the row's components in units of their standard
    deviation; ``deviation`` is the exact sum over all entries of
    (rows * entry - sum of that entry)**2, NULL where it needs over 64 bits.
    Rows whose vector is NULL or empty are dropped, and so are those of
    another length than most (the longer on a tie). Repeated rows count each
    time. Without rows the result is empty and the fit None. Input columns
    named like a result column are replaced.
    """
    others = [c for c in df.columns if c != vector and c.lower() not in ("whitened", "deviation")]
    stored = materialize(df.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row"),
                                   F.col(f"`{vector}`").alias("vector"), F.size(f"`{vector}`").alias("width"))
                         .where("width > 0"))
    width = stored.groupBy("width").count().agg(F.max(F.struct("count", "width"))["width"].alias("width")).first()["width"]
    kept = stored.where(F.col("width") == F.lit(width))
    kind = "struct<whitened:array<double>,deviation:bigint>"
    if width is None:
        fit, apply = None, F.lit(None).cast(kind)
    else:
        fit = fit_whitening(kept.select("vector"), width, components)
        turned = fit.directions / np.sqrt(fit.variances)

        def project(vectors: pa.Array) -> pa.Array:
            x = _rows(vectors)
            whitened = fit.centre.centred(x) @ turned
            ends = pa.array(np.arange(len(x) + 1) * turned.shape[1], pa.int32())
            return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, pa.array(whitened.ravel())),
                                               pa.array(fit.centre.deviations(x), pa.int64())], ["whitened", "deviation"])
        apply = F.arrow_udf(project, kind)("vector")
    return kept.select("row", apply.alias("made")).select(*[F.col("row")[c].alias(c) for c in others], "made.*"), fit
