"""How far the rows to be forecast differ from those that models were trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobcast.functions.copies import COPIES, copies_of
from jobcast.workspace import Workspace

GROUP = ("segment", "feature")


def _value_counts(frame: DataFrame, columns: tuple[str, ...], kind: str) -> DataFrame:
    """How many train and test rows hold each value of each column, per segment and in all of them."""
    ids = ["segment", "split", COPIES]
    values = frame.withColumn(COPIES, copies_of(frame)).select(*ids, *[F.col(c).cast(kind) for c in columns]).unpivot(ids, list(columns), "feature", "value")
    own = values.groupBy(*GROUP, "value").agg(*[F.sum(F.when(F.col("split") == s, F.col(COPIES)).otherwise(0)).alias(s) for s in ("train", "test")])
    each = own.withColumn("segment", F.explode(F.array(F.lit("all"), F.col("segment"))))
    return each.groupBy(*GROUP, "value").agg(F.sum("train").alias("train"), F.sum("test").alias("test"))


def text_drift(frame: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Half the summed difference of the values' shares, and the share of test rows whose value is new."""
    counts = _value_counts(frame, columns, "string")
    totals = counts.groupBy(*GROUP).agg(F.sum("train").alias("all_train"), F.sum("test").alias("all_test")).where("all_train > 0 and all_test > 0")
    # one row per segment and feature
    shares = counts.join(F.broadcast(totals), list(GROUP))
    gap = F.abs(F.col("train") / F.col("all_train") - F.col("test") / F.col("all_test"))
    unseen = F.sum(F.when(F.col("train") == 0, F.col("test")).otherwise(0)) / F.first("all_test")
    return shares.groupBy(*GROUP).agg((F.sum(gap) / 2).alias("distance"), unseen.alias("unseen_share"))


def numeric_drift(frame: DataFrame, columns: tuple[str, ...], space: Workspace) -> DataFrame:
    """The greatest difference between the train and test shares of values up to any point.

    Values are written in ranges, and each range adds up from what the ranges
    before it hold, so no task orders all values of a feature.
    """
    counts = _value_counts(frame, columns, "double").where("value is not null")
    ranges = space.write(counts.repartitionByRange(*GROUP, "value").withColumn("_range", F.spark_partition_id()), "numeric_values")
    whole = Window.partitionBy(*GROUP)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy(*GROUP, "_range").agg(F.sum("train").alias("n_train"), F.sum("test").alias("n_test"))
    sizes = sizes.select(*GROUP, "_range", *[f(F.sum(f"n_{c}")).alias(f"{name}_{c}") for c in ("train", "test") for name, f in (
        ("before", lambda s: F.coalesce(s.over(before), F.lit(0))), ("all", lambda s: s.over(whole)))])
    so_far = Window.partitionBy(*GROUP, "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = {c: (F.col(f"before_{c}") + F.sum(c).over(so_far)) / F.col(f"all_{c}") for c in ("train", "test")}
    known = ranges.join(sizes, [*GROUP, "_range"]).where("all_train > 0 and all_test > 0")
    gaps = known.select(*GROUP, F.abs(share["train"] - share["test"]).alias("gap"))
    return gaps.groupBy(*GROUP).agg(F.max("gap").alias("distance"))


def feature_drift(frame: DataFrame, segments: tuple[str, ...], text: tuple[str, ...], numeric: tuple[str, ...], space: Workspace) -> DataFrame:
    """One row per segment and feature of ``frame`` (with columns split and segment).

    ``distance`` is 0 where train and test rows are alike and 1 where they share
    nothing; it is NULL where either has no value to compare.
    """
    found = text_drift(frame, text).unionByName(numeric_drift(frame, numeric, space), allowMissingColumns=True)
    grid = frame.sparkSession.createDataFrame([(s, f) for s in segments for f in (*text, *numeric)], "segment string, feature string")
    return grid.join(found, list(GROUP), "left").select(*GROUP, "distance", "unseen_share")
