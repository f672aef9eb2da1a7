"""Find texts that are spelled almost alike, without comparing all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobcast.functions.text import first_segment


def shortened(text: Column, most: int) -> Column:
    """``text`` and all that is left of it when up to ``most`` characters are deleted."""

    def one_less(t: Column) -> Column:
        places = F.when(F.length(t) > 0, F.sequence(F.lit(1), F.length(t))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

    last = F.array(text)
    every = [last]
    for _ in range(most):
        last = F.array_distinct(F.flatten(F.transform(last, one_less)))
        every.append(last)
    return F.array_distinct(F.concat(*every))


def alias_suggestions(unresolved: DataFrame, catalog: DataFrame, max_distance: int = 2) -> DataFrame:
    """Aliases within ``max_distance`` edits of each unresolved project string.

    Two texts that close share what is left of them after as many deletions,
    so they meet in an equality join on that, and only then is their distance
    measured.  Texts too long for any alias are left out first.
    """
    aliases = catalog.groupBy("alias").agg(F.array_sort(F.collect_set("project_id")).alias("project_ids"))
    longest = aliases.agg(F.max(F.length("alias")).alias("_longest"))
    strings = unresolved.where("project_name is not null").select("project_name", "runs", F.lower(first_segment(F.col("project_name"))).alias("_start"))
    fitting = strings.select("_start").distinct().join(F.broadcast(longest), F.length("_start") <= F.col("_longest") + max_distance)
    left = fitting.select("_start", F.explode(shortened(F.col("_start"), max_distance)).alias("_rest"))
    right = aliases.select("alias", F.explode(shortened(F.col("alias"), max_distance)).alias("_rest"))
    pairs = left.join(right, "_rest").select("_start", "alias").distinct().withColumn("distance", F.levenshtein("_start", "alias"))
    near = pairs.where(F.col("distance") <= max_distance)
    return strings.join(near, "_start").join(aliases, "alias").select("project_name", "alias", "distance", "project_ids", "runs")
