"""Near-duplicate vectors by a pivot-permutation index.

Reference points (pivots) are vectors of a bounded sample that lie well apart, so
that a large group of near copies supplies one and not many that its members
would order at random.  Each vector is described by its nearest pivots in order, and is posted to the inverted lists
of every pair of them and of the nearest one, so two vectors meet in a list
exactly when they share two pivots or more, or the nearest one.  Vectors that meet are verified by their cosine in double
precision.  A pair that shares several lists counts in the smallest one only.

Equal vectors are one entry of the index that counts with its number of
copies; long lists are verified in blocks.  Inside a task pairs are counted
and merged into components, never written out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcast.llm.components import connected_components
from jobcast.llm.groups import by_blocks, sorted_groups
from jobcast.workspace import Workspace

#: Rows of a list that a task takes at once, and rows compared with all of them in one step.
LIST_ROWS, STEP = 20_000, 500
#: Vectors looked at for each pivot.
DRAWN = 16


def matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors of a list column whose lists all have one length."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spread(sample: list[list[float]], pivots: int, cosine: float) -> list[list[float]]:
    """Up to ``pivots`` vectors of each length that lie apart: the cosine of any two is
    below the middle between ``cosine`` and that of usual pairs which aren't linked."""
    chosen = []
    for size in sorted({len(v) for v in sample}):
        own = [v for v in sample if len(v) == size]
        x = matrix(pa.array(own, pa.list_(pa.float64())))
        usual = x[:500] @ x[-500:].T
        usual = usual[usual < cosine]
        apart = (cosine + max(0.0, float(np.median(usual)) if len(usual) else 0.0)) / 2
        nearest, left = np.full(len(x), -1.0), pivots
        for i in range(len(x)):
            if left and nearest[i] < apart:
                chosen.append(own[i])
                nearest, left = np.maximum(nearest, x @ x[i]), left - 1
    return chosen


def pivots_of(sample: list[list[float]], size: int, pivots: int) -> np.ndarray:
    """Pivots for vectors of one length: those of the sample, filled up with random directions."""
    own = [v for v in sample if len(v) == size]
    drawn = np.random.default_rng(size).standard_normal((pivots - len(own), size))
    points = np.vstack([np.array(own, np.float64).reshape(-1, size), drawn])
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _describe(sample: list[list[float]], pivots: int, nearest: int) -> Callable:
    """Add each vector's nearest pivots (ascending) and the keys of its lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == size))
                if size not in points:
                    points[size] = pivots_of(sample, size, pivots)
                near = matrix(part.column("embedding")) @ points[size].T
                top = np.sort(np.argpartition(-near, nearest, axis=1)[:, :nearest], axis=1)
                keys = [(size * pivots + top[:, i]) * pivots + top[:, j] for i, j in combinations(range(nearest), 2)]
                first = near.argmax(axis=1)
                keys.append((size * pivots + first) * pivots + first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("class"), part.column("copies"), part.column("embedding"),
                     pa.array(top.tolist(), pa.list_(pa.int64())),
                     pa.array(np.stack(keys, axis=1).tolist(), pa.list_(pa.int64()))],
                    names=["class", "copies", "embedding", "pivots", "keys"])

    return run


def first_shared(a: np.ndarray, b: np.ndarray, pivots: int) -> np.ndarray:
    """For rows of ascending pivots: the smallest two in common as one number, or the only one twice."""
    shared = np.where((a[:, :, None] == b[:, None, :]).any(axis=2), a, pivots)
    shared.sort(axis=1)
    return shared[:, 0] * pivots + np.where(shared[:, 1] < pivots, shared[:, 1], shared[:, 0])


def _verify(cosine: float, pivots: int) -> Callable:
    """For each list: every linked vector, the copies it is linked with, and its component there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 2):
            group = group.combine_chunks().to_batches()[0]
            key = group.column("key")[0].as_py() % (pivots * pivots)
            x = matrix(group.column("embedding"))
            top = np.array(group.column("pivots").to_pylist())
            copies, block, node = (group.column(c).to_numpy() for c in ("copies", "block", "class"))
            home = group.column("home").to_numpy(zero_copy_only=False)
            n_links, component = np.zeros(len(x), np.int64), np.arange(len(x))
            for at in range(0, len(x), STEP):
                i, j = np.nonzero(x[at : at + STEP] @ x[at:].T >= cosine)
                i, j = i[j > i] + at, j[j > i] + at
                for cut in range(0, len(i), 1_000_000):
                    p, q = i[cut : cut + 1_000_000], j[cut : cut + 1_000_000]
                    mine = ((block[p] != block[q]) | home[p]) & (first_shared(top[p], top[q], pivots) == key)
                    p, q = p[mine], q[mine]
                    n_links += np.bincount(p, copies[q], len(x)).astype(np.int64)
                    n_links += np.bincount(q, copies[p], len(x)).astype(np.int64)
                    while len(p):
                        low, high = np.minimum(component[p], component[q]), np.maximum(component[p], component[q])
                        np.minimum.at(component, high, low)
                        component = component[component]
                        apart = component[p] != component[q]
                        p, q = p[apart], q[apart]
            while (component != component[component]).any():
                component = component[component]
            linked = n_links > 0
            if linked.any():
                yield pa.RecordBatch.from_pydict(
                    {"a": node[linked], "b": node[component[linked]], "n_links": n_links[linked]})

    return run


def vector_links(vectors: DataFrame, cosine: float = 0.9, pivots: int = 256, nearest: int = 6, id_col: str = "vec_id",
                 vector_col: str = "embedding", space: Workspace | None = None) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group them.

    Returns one row per input row: vec_id, n_links (other rows linked
    directly), component_id (smallest vec_id reachable by links, its own
    included) and kept (whether it is that smallest one).

    Every vector is indexed; ``pivots`` bounds only the sample that serves as
    reference points.  Pairs that share neither two of their ``nearest``
    pivots nor the nearest one are not found.  Vectors that are null, empty or zero, or hold null
    or non-finite components, link with nothing, and neither do vectors of
    different lengths.  Repeated rows are linked with each other.  Other
    columns are ignored; an empty table gives an empty result.
    """
    space = space or Workspace(vectors.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    odd = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = ~odd & F.exists("embedding", lambda v: v != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("embedding"))
    rows = rows.withColumn("class", F.when(usable, F.xxhash64("embedding")))
    distinct = rows.filter("class is not null").groupBy("class").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.first("embedding").alias("embedding"))
    distinct = space.write(distinct, "distinct")

    sample = [r[0] for r in distinct.orderBy(F.xxhash64("class"), "class").select("embedding").limit(DRAWN * pivots).collect()]
    sample = spread(sample, pivots, cosine)
    described = space.write(distinct.mapInArrow(
        _describe(sample, pivots, nearest),
        "class long, copies long, embedding array<double>, pivots array<long>, keys array<long>"), "described")
    lists = by_blocks(described.select("class", F.explode("keys").alias("key")), "key", "class", LIST_ROWS)
    lists = lists.join(described.drop("keys"), "class").select(
        "key", "part", "block", "home", "class", "copies", "embedding", "pivots")
    found = lists.repartition("key", "part").sortWithinPartitions("key", "part").mapInArrow(
        _verify(cosine, pivots), "a long, b long, n_links long")
    found = space.write(found, "found")

    grouped = connected_components(found.select("a", "b"), space)
    direct = found.groupBy(F.col("a").alias("class")).agg(F.sum("n_links").alias("n_links"))
    named = distinct.select("class", "copies", "first_id").join(direct, "class", "left")
    named = named.join(grouped.withColumnRenamed("node", "class"), "class", "left")
    named = named.withColumn("component", F.coalesce("component", "class"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    named = space.write(named.join(smallest, "component").select("class", "component_id", links.alias("n_links")), "named")
    out = rows.select("vec_id", "class").join(named, "class", "left")
    component = F.when(F.col("class").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                      F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every vector at a cosine of 0.9 or more."""
    return vector_links(spark.read.parquet(f"{root}/embeddings.parquet"))
