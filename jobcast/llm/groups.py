"""Work on groups of rows inside Spark tasks without one call per group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Cut batches sorted by their first ``keys`` columns into one table per key.

    Groups may span batches; only the group at hand is held in memory.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        change = np.zeros(batch.num_rows - 1, bool)
        for values in columns:
            change |= values[1:] != values[:-1]
        edges = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(edges, edges[1:]):
            key = tuple(values[lo] for values in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(lo, hi - lo))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def by_blocks(rows: DataFrame, key: str, member: str, most: int) -> DataFrame:
    """Lay out groups for pairwise work: adds ``part``, so that any two rows of
    one ``key`` meet in at least one (key, part), and leaves out single rows.

    A group of up to ``most`` rows is a single part.  A larger one is dealt
    into blocks by ``member``, and each part holds two blocks, so no task ever
    holds more than about ``2 * most`` rows of a group.  Rows of different
    ``block`` meet in exactly one part; for rows of one block, that part has
    ``home`` set.
    """
    sizes = rows.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n")).filter("_n > 1")
    blocks = F.ceil(F.col("_n") / most).cast("int")
    block = F.pmod(F.xxhash64(member), blocks).cast("int")
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda j: j != F.col("_block"))
    parts = F.when(F.col("_blocks") == 1, F.array(F.lit(0))).otherwise(
        F.transform(others, lambda j: F.least(j, "_block") * F.col("_blocks") + F.greatest(j, "_block"))
    )
    joined = rows.join(sizes, rows[key] == sizes["_key"])
    placed = joined.withColumn("_blocks", blocks).withColumn("_block", block).withColumn("part", F.explode(parts))
    home = F.col("part") == F.when(F.col("_blocks") == 1, 0).when(F.col("_block") == 0, 1).otherwise(F.col("_block"))
    return placed.withColumn("home", home).withColumnRenamed("_block", "block").drop("_key", "_n", "_blocks")
