"""Whitening of embeddings along their main directions.

The directions come from Golub-Kahan-Lanczos bidiagonalisation of the centred
vectors X.  Each step is one distributed pass that multiplies X and then its
transpose by a vector.  The left vectors have an entry for every row, so they are
never gathered: each is X times a short vector, and with that and its product
with the transpose all inner products between them are known to the driver,
which keeps both sides orthogonal to all earlier vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import read_table

STEPS_PER_UNIT = 1024
ORIGIN = 100_000
CONVERGED = 1e-14
"""Share of the largest singular value under which what is left counts as nothing."""


def _whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finite vectors in whole steps, as bytes."""
    for batch in batches:
        vectors = batch["vector"]
        values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        finite = np.isfinite(values).all(axis=1)
        steps = np.floor(STEPS_PER_UNIT * values[finite]).astype(np.int64) + ORIGIN
        yield pa.RecordBatch.from_arrays([batch["key"].filter(pa.array(finite)), pa.array([r.tobytes() for r in steps], pa.binary())], names=["key", "x"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["x"].to_pylist()), np.int64).reshape(len(batch), -1)


def _summed(rows: DataFrame, of_batch: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of what ``of_batch`` returns for some of them, added up in tasks first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [of_batch(_matrix(batch)) for batch in batches if len(batch)]
        if parts:
            total = np.sum(parts, axis=0)
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    sums = rows.select("x").mapInArrow(add, f"place long, value {kind}").groupBy("place").sum("value").collect()
    return np.array([value for _, value in sorted(sums)])


def main_directions(multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest singular values of a matrix X with ``size`` columns, falling, and their right vectors as columns.

    ``multiply`` returns the transpose of X times X times a vector.  Directions without any extent are left out.
    """
    rng = np.random.default_rng(0)
    right, short, back = [], [], []  # v; p with u = X p; X'u
    alphas, betas = [], []

    def without(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
        for _ in range(2):
            for other in others:
                vector = vector - (other @ vector) * other
        return vector

    following = rng.standard_normal(size)
    following /= np.linalg.norm(following)
    largest = 0.0
    while len(right) < size:
        v, beta = following, betas[-1] if betas else 0.0
        product = multiply(v)
        p = v - beta * short[-1] if short else v
        product = product - beta * back[-1] if back else product
        for _ in range(2):  # X p stays orthogonal to all earlier u
            for q, g in zip(short, back):
                share = g @ p
                p, product = p - share * q, product - share * g
        alpha = np.sqrt(max(p @ product, 0.0))
        largest = max(largest, alpha)
        right.append(v)
        alphas.append(alpha)
        if alpha > CONVERGED * largest:
            short.append(p / alpha)
            back.append(product / alpha)
            rest = without(back[-1], right)
        else:  # v has no extent
            alphas[-1] = 0.0
            short.append(np.zeros(size))
            back.append(np.zeros(size))
            rest = np.zeros(size)
        beta = np.linalg.norm(rest)
        bidiagonal = np.diag(alphas) + np.diag(betas, 1)
        left, values, _ = np.linalg.svd(bidiagonal)
        largest = max(largest, values[0])
        if beta <= CONVERGED * largest:  # nothing left in reach of these vectors: go on from a new one
            beta, rest = 0.0, without(rng.standard_normal(size), right)
            norm = np.linalg.norm(rest)
        else:
            norm = beta
            if len(right) >= count and (beta * np.abs(left[-1, :count]) <= CONVERGED * largest).all():
                break
        if len(right) < size:
            betas.append(beta)
            following = without(rest / norm, right)
            following /= np.linalg.norm(following)
    _, values, turned = np.linalg.svd(np.diag(alphas) + np.diag(betas[: len(alphas) - 1], 1))
    kept = [i for i in range(min(count, len(values))) if values[i] > 1e-9 * largest]
    return values[kept], np.array(right).T @ turned[kept].T


def whiten(embeddings: DataFrame, *, key: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """One row for each usable vector and main direction, with the vector's whitened coordinate there.

    Entries are rounded down to steps of 1/1024.  Columns: key; component (from 1, by falling variance); n, the number
    of vectors; deviation, n squared times the squared distance from the mean, exact, or null if it exceeds a long;
    whitened; explained, the direction's share of the variance; identity_error, the largest deviation of the whitened
    columns' covariance from the identity.

    Vectors that are null or hold a null or non-finite entry are left out, and so are those of another length than most.
    There are fewer components if the vectors extend in fewer directions.  Repeated rows count each time.
    """
    given = embeddings.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where("vector is not null and size(vector) > 0")
    kind = given.schema["key"].dataType.simpleString()
    usual = given.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    columns = f"key {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    size = usual["size"] if usual else 0
    rows = given.where(F.size("vector") == size).select("key", F.col("vector").cast("array<double>").alias("vector"))
    rows = rows.mapInArrow(_whole_numbers, f"key {kind}, x binary").checkpoint()
    n = rows.count()
    if not n:
        return embeddings.sparkSession.createDataFrame([], columns).withColumnRenamed("key", key)
    sums = _summed(rows, lambda x: x.sum(axis=0), "long")
    mean = sums / n

    def product(v: np.ndarray) -> np.ndarray:
        def both(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ v)

        return _summed(rows, both, "double")

    values, directions = main_directions(product, size, components)
    variances = values**2 / n
    total = _summed(rows, lambda x: ((x - mean) ** 2).sum(axis=0), "double").sum() / n
    scaled = directions / np.sqrt(variances)

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    count = len(values)
    error = 0.0
    if count:
        first, second = np.split(_summed(rows, moments, "double") / n, [count])
        error = float(np.abs(second.reshape(count, count) - np.outer(first, first) - np.eye(count)).max())

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not count:
                continue
            x = _matrix(batch)
            apart = n * x - sums
            deviation = (apart * apart).sum(axis=1)
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"].take(pa.array(np.repeat(np.arange(len(x)), count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * count, n)),
                    pa.array(np.repeat(deviation, count), mask=np.repeat(~fits, count)),
                    pa.array(((x - mean) @ scaled).ravel()),
                    pa.array(np.tile(variances / total, len(x))),
                    pa.array(np.full(len(x) * count, error)),
                ],
                names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(coordinates, columns).withColumnRenamed("key", key)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's coordinates along the eight main directions, with unit variance and no correlation."""
    return whiten(read_table(spark, folder, "embeddings"))
