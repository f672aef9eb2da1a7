"""Quality rules: fixed limits, then robust outliers among the texts of a language and source.

Each text gets a vector of statistics.  For every language and source, the
minimum covariance determinant finds the larger half of the texts that lie
closest together, and thus the usual mean and covariance, however odd the rest
is.  Texts at a large Mahalanobis distance from that are rejected.

Statistics are rounded to a grid and counted by cell, so the search reads the
cells and not the texts again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcast.llm.text_statistics import with_text_statistics
from jobcast.workspace import Workspace

GROUP = ["lang", "source"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Each statistic with its grid and the spread that it has at least.
STATISTICS = {"word_length": (0.01, 0.05), "symbols": (0.005, 0.015), "variety": (0.004, 0.01), "repeats": (0.02, 0.08)}
#: Share of the texts that an estimate rests on, and how much larger the variance of all normal vectors of this size is.
SHARE, WIDEN = 0.55, 1.957
#: Squared distance that one in a thousand normal vectors exceeds.
CUT = 18.467
#: Words at which a text's own statistics count half, and the middle of its group the other half.
DOUBT = 50
PAIRS = [(a, b) for i, a in enumerate(STATISTICS) for b in list(STATISTICS)[: i + 1]]


def _statistics() -> dict[str, Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {"word_length": F.log(chars / words), "symbols": F.col("n_symbols") / chars,
            "variety": F.log(F.greatest("n_distinct_words", F.lit(1))) / F.log(F.greatest("n_words", F.lit(2))),
            "repeats": F.col("n_repeat_words") / words}


def statistic_vectors(counted: DataFrame) -> DataFrame:
    """Add each text's statistics, drawn towards its group's median the shorter it is, and rounded."""
    raw = counted.withColumns(_statistics())
    middle = raw.filter("not base_failed").groupBy(*GROUP).agg(*[F.percentile_approx(s, 0.5).alias(f"mid_{s}") for s in STATISTICS])
    weight = F.col("n_words") / (F.col("n_words") + DOUBT)
    drawn = {s: F.round((F.col(f"mid_{s}") + (F.col(s) - F.col(f"mid_{s}")) * weight) / grid) * grid for s, (grid, _) in STATISTICS.items()}
    return raw.join(middle, GROUP, "left").withColumns(drawn).drop(*[f"mid_{s}" for s in STATISTICS])


def _factored(estimates: DataFrame) -> DataFrame:
    """Add the Cholesky factor (root_*) of each group's covariance (cov_*), every variance widened by its least spread."""
    names = list(STATISTICS)
    for a, b in PAIRS:
        earlier = names[: names.index(b)]
        rest = reduce(lambda total, k: total - F.col(f"root_{a}_{k}") * F.col(f"root_{b}_{k}"), earlier, F.col(f"cov_{a}_{b}"))
        root = F.sqrt(F.greatest(rest, F.lit(0.0)) + STATISTICS[a][1] ** 2) if a == b else rest / F.col(f"root_{b}_{b}")
        estimates = estimates.withColumn(f"root_{a}_{b}", root)
    return estimates


def with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance of each vector from its group (null without one)."""
    joined = rows.join(estimates, GROUP, "left")
    names = list(STATISTICS)
    for i, a in enumerate(names):
        rest = reduce(lambda total, b: total - F.col(f"root_{a}_{b}") * F.col(f"part_{b}"), names[:i], F.col(a) - F.col(f"mean_{a}"))
        joined = joined.withColumn(f"part_{a}", rest / F.col(f"root_{a}_{a}"))
    distance = reduce(lambda total, a: total + F.col(f"part_{a}") ** 2, names, F.lit(0.0))
    return joined.withColumn("distance", distance).drop(*[f"part_{a}" for a in names])


def _start(cells: DataFrame) -> DataFrame:
    """First estimates: medians, and variances from the quartiles."""
    quartiles = [F.percentile(s, [0.25, 0.5, 0.75], F.col("n")).alias(s) for s in STATISTICS]
    spread = {s: ((F.col(s)[2] - F.col(s)[0]) / 1.349) ** 2 for s in STATISTICS}
    return cells.groupBy(*GROUP).agg(*quartiles).select(
        *GROUP, *[F.col(s)[1].alias(f"mean_{s}") for s in STATISTICS],
        *[(spread[a] if a == b else F.lit(0.0)).alias(f"cov_{a}_{b}") for a, b in PAIRS])


def _concentrate(cells: DataFrame, estimates: DataFrame) -> DataFrame:
    """Mean and covariance of the vectors nearest to the last estimates, and how far the means ``moved``."""
    near = with_distance(cells, estimates)
    limits = near.groupBy(*GROUP).agg(F.percentile("distance", SHARE, F.col("n")).alias("limit"))
    chosen = near.join(limits, GROUP).filter(F.col("distance") <= F.col("limit"))
    off = {s: F.col(s) - F.col(f"mean_{s}") for s in STATISTICS}
    sums = chosen.groupBy(*GROUP).agg(
        F.sum("n").alias("n"), *[F.first(f"mean_{s}").alias(f"mean_{s}") for s in STATISTICS],
        *[F.sum(F.col("n") * off[s]).alias(f"off_{s}") for s in STATISTICS],
        *[F.sum(F.col("n") * off[a] * off[b]).alias(f"both_{a}_{b}") for a, b in PAIRS])
    step = {s: F.col(f"off_{s}") / F.col("n") for s in STATISTICS}
    return sums.select(
        *GROUP, *[(F.col(f"mean_{s}") + step[s]).alias(f"mean_{s}") for s in STATISTICS],
        *[(WIDEN * (F.col(f"both_{a}_{b}") / F.col("n") - step[a] * step[b])).alias(f"cov_{a}_{b}") for a, b in PAIRS],
        F.greatest(*[F.abs(step[s]) / STATISTICS[s][1] for s in STATISTICS]).alias("moved"))


def usual_texts(vectors: DataFrame, space: Workspace, most_steps: int = 20) -> DataFrame:
    """The minimum covariance determinant estimates of each group of ``vectors``.

    Each step takes the nearest vectors anew, which never widens the
    covariance; the steps end when no mean moves, or after ``most_steps``.
    """
    cells = space.write(vectors.groupBy(*GROUP, *STATISTICS).agg(F.count("*").alias("n")), "cells")
    estimates = space.write(_factored(_start(cells)), "estimates-0")
    for turn in range(1, most_steps + 1):
        estimates = space.write(_factored(_concentrate(cells, estimates)), f"estimates-{turn}")
        if (estimates.agg(F.max("moved")).first()[0] or 0.0) < 1e-6:
            break
        estimates = estimates.drop("moved")
    return estimates.drop("moved")


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                space: Workspace | None = None) -> DataFrame:
    """Judge the quality of whole texts.

    Returns one row per input row: doc_id, the counts of ``COUNTS``,
    base_failed (fewer than ten words, or over 20 % of them in repeated
    passages), distance (squared, from the usual texts of the same language and
    source) and kept (neither base_failed nor an outlier).

    Null and empty texts have no words and fail.  A null language or source
    counts as an empty one.  A group of a few texts has at least the spread of
    ``STATISTICS``, so a text alone in its group is kept.  Repeated rows are
    judged alike; other columns are ignored; an empty table gives an empty
    result.
    """
    space = space or Workspace(docs.sparkSession)
    group = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"))]
    counted = with_text_statistics(docs.select(F.col(id_col).cast("long").alias("doc_id"), *group, F.col(text_col).alias("text")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = space.write(counted.withColumn("base_failed", failed), "statistics")
    vectors = statistic_vectors(counted)
    judged = with_distance(vectors, usual_texts(vectors.filter("not base_failed"), space))
    kept = ~F.col("base_failed") & (F.col("distance") <= CUT)
    return judged.select("doc_id", *COUNTS, "base_failed", "distance", kept.alias("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether its quality is good enough to keep it."""
    return judge_texts(spark.read.parquet(f"{root}/documents.parquet")).drop("distance")
