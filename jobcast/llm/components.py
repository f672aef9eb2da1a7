"""Connected components of a link table, by alternating star contractions.

Each round points every node at the smallest node it knows of (first its
larger neighbours, then its smaller ones), until the links form stars around
the smallest member of each component.  Minima are pre-aggregated, so a node
with a very large number of links costs no single task more than others, and
every round is written to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobcast.workspace import Workspace


def connected_components(links: DataFrame, space: Workspace, name: str = "links") -> DataFrame:
    """``links`` (a, b) as (node, component): every linked node but the smallest
    of each component, with that smallest node.  Loops and repeats are fine."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    links = space.write(links, f"{name}-0")
    state, turn = _summary(links), 0
    while state[0]:
        turn += 1
        links = space.write(_small_star(_large_star(links)), f"{name}-{turn}")
        before, state = state, _summary(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _summary(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()
