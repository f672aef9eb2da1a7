"""Exact order statistics per group without gathering a group on one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_median(df: DataFrame, group: str, value: str, name: str, accuracy: int = 10_000) -> DataFrame:
    """Exact lower median of ``value`` per ``group`` (NULL values ignored).

    The lower median is the smallest value with at least half of the values
    at or below it, i.e. the value of rank ceil(n/2).  A mergeable quantile
    sketch first brackets that rank between two values whose ranks are off
    by at most n/accuracy; only the values inside the bracket are then
    counted exactly, as (value, count) pairs, so the final ordered scan per
    group touches about 4n/accuracy distinct values instead of n rows.

    Returns columns ``_group`` (the group value, NULL a value) and ``name``.
    """
    vals = df.select(F.col(group).alias("_group"), F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull()
    )
    margin = 2.0 / accuracy
    bounds = vals.groupBy("_group").agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_b"),
    ).select("_group", "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    located = vals.join(bounds, vals["_group"].eqNullSafe(bounds["_group"])).drop(bounds["_group"])
    below = located.groupBy("_group").agg(F.count(F.when(F.col("_v") < F.col("_lo"), 1)).alias("_below"))
    inside = (
        located.where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
        .groupBy("_group", "_v")
        .agg(F.count(F.lit(1)).alias("_c"), F.first("_n").alias("_n"))
    )
    ordered = Window.partitionBy("_group").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.join(below, inside["_group"].eqNullSafe(below["_group"])).drop(below["_group"])
    ranked = ranked.withColumn("_at_or_below", F.col("_below") + F.sum("_c").over(ordered))
    target = F.ceil(F.col("_n") / 2)
    return ranked.where(F.col("_at_or_below") >= target).groupBy("_group").agg(F.min("_v").alias(name))
