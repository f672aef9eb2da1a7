"""Equal rows held once, with their number in the column ``copies``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES = "copies"
#: Copies that are written out by the same task, so that no task gets all copies of a row.
COPIES_AT_ONCE = 1000


def copies_of(rows: DataFrame) -> Column:
    """How many equal rows each of ``rows`` stands for: one, unless it has the column ``copies``."""
    return F.col(COPIES) if COPIES in rows.columns else F.lit(1)


def task_count(rows: DataFrame) -> int:
    """Tasks for a step whose output is much larger than its input, by which Spark would size it."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repeat_rows(rows: DataFrame) -> DataFrame:
    """Each row as often as its column ``copies`` says, without that column."""
    columns = [c for c in rows.columns if c != COPIES]
    blocks = F.sequence(F.lit(0).cast("long"), F.floor((F.col(COPIES) - 1) / COPIES_AT_ONCE))
    dealt = rows.withColumn("_block", F.explode(blocks)).repartition(task_count(rows))
    size = F.least(F.col(COPIES) - F.col("_block") * COPIES_AT_ONCE, F.lit(COPIES_AT_ONCE)).cast("int")
    return dealt.select(*columns, F.explode(F.array_repeat(F.lit(True), size)).alias("_copy")).select(*columns)
