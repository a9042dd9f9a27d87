"""Whitening of embeddings: uncorrelated components of equal variance.

Entries become whole numbers, so sums and deviations from the mean are exact.
The scatter of the centred vectors is summed in Spark; it has one row and column
for each dimension, however many vectors there are. A Cholesky factorisation
with pivots gives a triangular factor of it, and one-sided Jacobi rotations make
the columns of that factor orthogonal. Their squared lengths are then the
eigenvalues and their directions the components, found without ever squaring the
factor again.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.storage import stored

SCALE = 1024
OFFSET = 100_000
LARGEST = 1 << 40     # entries beyond that times 1 / SCALE have no exact sums
COMPONENTS = 8
SWEEPS = 40


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor L with ``scatter`` = L L', triangular but for the order of its rows; as many columns as the rank."""
    rest = scatter.astype(np.float64)
    columns = []
    least = len(rest) * np.finfo(np.float64).eps * np.max(np.diag(rest), initial=0)
    for _ in range(len(rest)):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest = rest - np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0
        columns.append(column)
    return np.column_stack(columns) if columns else np.zeros((len(rest), 0))


def rotated(factor: np.ndarray) -> np.ndarray:
    """``factor`` after rotations of pairs of its columns, until all are orthogonal.

    The pairs of a step have no column in common, so they turn together. As in a
    tournament, every column has met every other after one sweep.
    """
    columns = factor.copy()
    count = columns.shape[1] + columns.shape[1] % 2
    columns = np.pad(columns, ((0, 0), (0, count - columns.shape[1])))
    seats = np.arange(count)
    for _ in range(SWEEPS):
        largest = 0.0
        for _ in range(count - 1):
            a, b = seats[:count // 2], seats[:count // 2 - 1:-1]
            x, y = columns[:, a], columns[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            turn = np.abs(xy) > np.finfo(np.float64).eps * np.sqrt(xx * yy)
            largest = max(largest, np.max(np.abs(xy[turn]) / np.sqrt(xx * yy)[turn], initial=0))
            ratio = (yy - xx)[turn] / (2 * xy[turn])
            tangent = np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio))
            cosine = 1 / np.hypot(1, tangent)
            x, y = x[:, turn], y[:, turn]
            columns[:, a[turn]], columns[:, b[turn]] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if largest < 1e-15 * count:
            break
    return columns


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a scatter matrix in falling order and its unit eigenvectors as columns, without those of value 0."""
    columns = rotated(pivoted_cholesky(scatter))
    lengths = np.sqrt((columns * columns).sum(0))
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    return lengths[order] ** 2, columns[:, order] / lengths[order]


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Usable rows as id and ``x``, the scaled entries as whole numbers; all of the most common length."""
    usable = F.forall(vector_col, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST / SCALE))
    rows = vectors.filter(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0)).filter(usable)
    lengths = rows.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    scaled = F.transform(vector_col, lambda c: F.floor(SCALE * c.cast("double")) + OFFSET)
    return rows.filter(F.size(vector_col) == (lengths["length"] if lengths else 0)).select(
        F.col(id_col).alias("id"), scaled.alias("x"))


def _matrix(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def entry_sums(rows: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and the exact sum of each dimension."""
    sums = (rows.select(F.posexplode("x")).groupBy("pos")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("sum")).orderBy("pos").collect())
    return (sums[0]["n"] if sums else 0), [int(row["sum"]) for row in sums]


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Exactly n times the deviation of each entry from its mean."""
    exact = np.int64 if n * 2 * (LARGEST + OFFSET) < 1 << 63 else object
    return x.astype(exact) * n - np.array(sums, exact)


def centred_scatter(rows: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """Sum of the outer products of all centred vectors, divided by their number."""
    size = len(sums)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                deviation = (centred(_matrix(batch.column(0)), n, sums) / n).astype(np.float64)
                total += deviation.T @ deviation
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    cells = rows.select("x").mapInArrow(scatter, "cell long, value double").groupBy("cell").agg(
        F.sum("value").alias("value")).toArrow().sort_by("cell")
    return cells["value"].to_numpy().reshape(size, size) / n if len(cells) else np.zeros((size, size))


def projected(rows: DataFrame, n: int, sums: list[int], directions: np.ndarray, kind: str) -> DataFrame:
    """Per vector: id, exact deviation from the mean, and its whitened components."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                deviation = centred(_matrix(batch.column("x")), n, sums)
                if deviation.dtype == object or float(np.abs(deviation).max()) ** 2 * len(sums) >= 2 ** 62:
                    squares = pa.array([Decimal(int(v)) for v in (deviation.astype(object) ** 2).sum(1)], pa.decimal128(38, 0))
                else:
                    squares = pa.array((deviation ** 2).sum(1)).cast(pa.decimal128(38, 0))
                scores = (deviation / n).astype(np.float64) @ directions
                lists = pa.FixedSizeListArray.from_arrays(pa.array(scores.ravel()), scores.shape[1])
                yield pa.RecordBatch.from_arrays([batch.column("id"), squares, lists.cast(pa.list_(pa.float64()))],
                                                 ["id", "deviation", "whitened"])

    return rows.mapInArrow(project, f"id {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(scores: DataFrame, count: int) -> float:
    """Largest difference between the covariance of the whitened components and the identity."""
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    covariance = scores.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(covariance, pairs, strict=True))


def whitened(vectors: DataFrame, components: int = COMPONENTS,
             id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per usable row and component: id, ``component`` from 1, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    ``n`` is the number of usable vectors, ``deviation`` the squared distance from their
    mean times the square of n, ``explained`` the share of the variance on the
    component. ``identity_error`` tells how far the whitened components are from
    uncorrelated with variance 1.

    A vector that is null or empty, or has a null, non-finite or enormous entry (beyond
    2^30), is left out, and so is one of another length than most. Rows with equal ids
    count as often as they occur. Components without variance are left out, so vectors
    that are all equal give no rows, nor does an empty table.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = stored(whole_numbers(vectors, id_col, vector_col), "whole-numbers")
    n, sums = entry_sums(rows)
    covariance = centred_scatter(rows, n, sums) if n else np.zeros((0, 0))
    values, directions = principal_components(covariance)
    values, directions = values[:components], directions[:, :components]
    explained = [float(v) for v in values / np.trace(covariance)] if len(values) else []
    if len(values):
        scores = stored(projected(rows, n, sums, directions / np.sqrt(values), kind), "whitened")
        error = identity_error(scores, len(values))
    else:
        scores = rows.limit(0).select("id", F.lit(0).cast("decimal(38,0)").alias("deviation"),
                                      F.array(F.lit(0.0)).alias("whitened"))
        error = 0.0
    shares = F.array(*map(F.lit, explained or [0.0]))
    return (scores.select("id", "deviation", F.posexplode("whitened").alias("place", "score"))
            .select(F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", F.col("score").alias("whitened"), shares[F.col("place")].alias("explained"),
                    F.lit(error).alias("identity_error")))
