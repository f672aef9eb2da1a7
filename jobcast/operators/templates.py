"""Command templates: the words that many commands share, with what varies masked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MASK = "<*>"


def command_templates(runs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """``runs`` with a command, and its ``template``: uncommon words in a row become one mask.

    A word is common if at least ``min_share`` of the runs have it, so there
    are at most 1 / ``min_share`` times as many as a command has words on
    average, however large the log is.
    """
    words = F.array_remove(F.split("job_cmd", "[ \t\n\r]+"), "")
    split = runs.where("job_cmd is not null").withColumn("_words", words)
    total = split.agg(F.count(F.lit(1)).alias("_total"))
    counts = split.select(F.explode(F.array_distinct("_words")).alias("_word")).groupBy("_word").agg(F.count(F.lit(1)).alias("_n"))
    common = counts.join(F.broadcast(total), F.col("_n") >= min_share * F.col("_total")).agg(F.collect_list("_word").alias("_common"))
    # the command's own common words, bound to a name so that they are found once per command and not once per word
    masked = split.join(F.broadcast(common)).withColumn("_masked", F.transform(
        F.array(F.array_intersect("_words", "_common")),
        lambda known: F.transform("_words", lambda w: F.when(F.array_contains(known, w), w)))[0])
    shown = F.filter("_masked", lambda w, i: w.isNotNull() | (i == 0) | F.get("_masked", i - 1).isNotNull())
    return masked.select(*runs.columns, F.array_join(shown, " ", MASK).alias("template"))
