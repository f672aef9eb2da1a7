"""Whitening of embeddings: the leading principal directions, scaled to unit variance.

Vectors are rounded down to a grid, so that sums over them are exact, and every
distinct vector counts once.  Each task reduces its centred vectors to a
triangular factor by blockwise QR, and factors are merged in a tree, so the
covariance is never formed and small variances keep their digits.  The last
factor, one row and column per dimension, gives the directions through a
bidiagonal solver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcast.llm.bidiagonal import leading_directions
from jobcast.llm.groups import sorted_groups
from jobcast.workspace import Workspace

#: Triangular factors that one task merges, and vectors that it takes in one step.
FAN_IN, STEP = 16, 4096
FACTOR = "part long, factor array<double>"


def grid_rows(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """A column of long lists of one length as matrices of up to ``STEP`` rows."""
    for at in range(0, len(column), STEP):
        part = column.slice(at, STEP)
        yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), size)


def _totals(size: int) -> Callable:
    """Number of vectors and sum of each dimension, per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(size, np.int64), 0
        for batch in batches:
            for x in grid_rows(batch.column("x"), size):
                total, n = total + x.sum(axis=0), n + len(x)
        yield pa.RecordBatch.from_pydict({"dimension": np.arange(-1, size), "total": np.append(n, total)})

    return run


def _factor(mean: np.ndarray) -> Callable:
    """The triangular factor of a task's centred vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, len(mean)))
        for batch in batches:
            for x in grid_rows(batch.column("x"), len(mean)):
                r = np.linalg.qr(np.vstack([r, x - mean]), "r")
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "factor": [r.ravel()]})

    return run


def _merge(size: int) -> Callable:
    """One triangular factor for each group of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 1):
            r = np.zeros((0, size))
            for factor in group.column("factor"):
                r = np.linalg.qr(np.vstack([r, factor.values.to_numpy().reshape(-1, size)]), "r")
            yield pa.RecordBatch.from_pydict({"part": [group.column("part")[0].as_py()], "factor": [r.ravel()]})

    return run


def triangular_factor(fit: DataFrame, mean: np.ndarray, space: Workspace) -> np.ndarray:
    """R of the QR factorisation of all centred rows of ``fit`` (x)."""
    factors = space.write(fit.mapInArrow(_factor(mean), FACTOR), "factors")
    last = factors.agg(F.max("part")).first()[0] or 0
    while last:
        last //= FAN_IN
        grouped = factors.select(F.floor(F.col("part") / FAN_IN).alias("part"), "factor")
        factors = grouped.repartition("part").sortWithinPartitions("part").mapInArrow(_merge(len(mean)), FACTOR)
    rows = [np.array(r["factor"]).reshape(-1, len(mean)) for r in factors.collect()]
    return np.linalg.qr(np.vstack([np.zeros((len(mean), len(mean))), *rows]), "r")


def _second_moments(mean: np.ndarray, scaled: np.ndarray) -> Callable:
    """Sums of products of the whitened components, per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((scaled.shape[1], scaled.shape[1]))
        for batch in batches:
            for x in grid_rows(batch.column("x"), len(mean)):
                white = (x - mean) @ scaled
                total += white.T @ white
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "total": total.ravel()})

    return run


def _project(n: int, sums: np.ndarray, scaled: np.ndarray) -> Callable:
    """Whitened components of each vector, and its exact squared distance from the mean in units of 1 / n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch.column("vec_id"), 0
            for x in grid_rows(batch.column("x"), len(sums)):
                apart = n * x.astype(object) - sums if np.abs(x).max(initial=0) * float(n) > 1e18 else n * x - sums
                if (np.abs(apart).astype(float) ** 2).sum(axis=1).max(initial=0) < 9e18:
                    deviation = (apart**2).sum(axis=1).tolist()
                else:
                    exact = [sum(int(v) ** 2 for v in row) for row in apart]
                    deviation = [d if d < 1 << 63 else None for d in exact]
                white = (x - sums / n) @ scaled
                offsets = np.arange(0, white.size + 1, white.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, len(x)), pa.array(deviation, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel()))],
                    names=["vec_id", "deviation", "whitened"])
                at += len(x)

    return run


def whiten_vectors(vectors: DataFrame, components: int = 16, grid: int = 64, id_col: str = "vec_id",
                   vector_col: str = "embedding", space: Workspace | None = None) -> DataFrame:
    """Principal components of vectors, scaled to unit variance.

    Entries are multiplied by ``grid`` and rounded down.  The mean and the
    directions come from every distinct vector once.  Returns a row for each
    vector and each of its first ``components`` components: vec_id, component
    (from 1, by falling variance), n (distinct vectors), deviation (squared
    distance from the mean times n squared, exact; null past 64 bits),
    whitened, explained (share of the total variance) and identity_error
    (largest difference between the covariance of the whitened distinct
    vectors and the identity).

    Vectors that are null or empty or hold null or non-finite entries are left
    out, and so are those of another length than most distinct vectors have.
    Directions in which the vectors don't differ are no components, so equal
    vectors alone give an empty result, as does an empty table.  Repeated rows
    and null ids are kept; other columns are ignored.
    """
    space = space or Workspace(vectors.sparkSession)
    spark = vectors.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("embedding"))
    rows = rows.filter(usable & (F.size("embedding") > 0))
    rows = rows.select("vec_id", F.transform("embedding", lambda v: F.floor(v * grid)).alias("x"))
    fit = space.write(rows.select("x").distinct(), "distinct")
    empty = spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, "
                                      "identity_error double")
    length = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if length is None:
        return empty
    size = length["size"]
    rows, fit = rows.filter(F.size("x") == size), fit.filter(F.size("x") == size)

    sums = fit.mapInArrow(_totals(size), "dimension long, total long").groupBy("dimension").agg(F.sum("total"))
    sums = np.array([total for _, total in sorted(sums.collect())])
    n, sums = int(sums[0]), sums[1:]
    r = triangular_factor(fit, sums / n, space)
    values, directions = leading_directions(r, components)
    if not len(values):
        return empty
    scaled = directions / values * np.sqrt(n)

    moments = fit.mapInArrow(_second_moments(sums / n, scaled), "cell long, total double").groupBy("cell").agg(F.sum("total"))
    moments = np.array([total for _, total in sorted(moments.collect())]).reshape(len(values), len(values)) / n
    error = float(np.abs(moments - np.eye(len(values))).max())
    explained = F.array(*[F.lit(float(share)) for share in values**2 / (r**2).sum()])
    projected = rows.mapInArrow(_project(n, sums, scaled), "vec_id long, deviation long, whitened array<double>")
    exploded = projected.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return exploded.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                           F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whiten_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
