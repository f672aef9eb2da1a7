"""Mixing sources to target sizes, by weighted sampling without replacement.

Every document draws a key -ln(u)/w from a uniform u (a hash of its id and
text) and its quality weight w, and the smallest keys of a source go first.
This is the order of Efraimidis and Spirakis, whose u^(1/w) would round many
small weights to one key.  A source whose target exceeds its size is taken
whole as often as it fits (complete epochs), and the rest of the target goes
to the documents with the smallest keys, up to the one where the running size
reaches it.

No source is ever sorted as a whole.  Sizes are summed by key range first, the
range in which the budget ends is found among these sums, and only the
documents of that range are ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobcast.workspace import Workspace

BLANK = " \\x09-\\x0D"
#: Key ranges per source.
RANGES = 65536


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than ASCII blanks (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANK}]+")), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Share of letters and blanks in a text, from 0.01 to 1: junk is drawn later."""
    letters = F.length(F.regexp_replace(text, "[^\\p{L}\\s]+", ""))
    return F.greatest(F.coalesce(letters / F.greatest(F.length(text), F.lit(1)), F.lit(0.0)), F.lit(0.01))


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Targets of ``sources`` (source, source_size), one row per source.

    Sources take ``weights`` in turn, in code-point order with null last, and
    divide ``share`` of the total size.  A target stops at ``most`` times its
    source's size, and what is over goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = sources.withColumn("w", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int") + 1))
    # capped sources are those that fill up first as all targets rise together
    rising = Window.orderBy(F.col("source_size") / F.col("w"), F.col("source").isNull(), "source")
    before, everything = rising.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    cap = most * F.col("source_size")
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weight_left = F.sum("w").over(everything) - F.coalesce(F.sum("w").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / weight_left).withColumn("capped", cap <= F.col("w") * F.col("level"))
    level = F.min_by(F.when(~F.col("capped"), F.col("level")), F.when(~F.col("capped"), F.col("source_size") / F.col("w")))
    target = F.when(F.col("capped"), cap).otherwise(F.col("w") * level.over(everything))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...], share: float = 1.0, most: float = 2.0,
                size: Column | None = None, quality: Column | None = None, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", space: Workspace | None = None) -> DataFrame:
    """How much of each document a mix of sources takes.

    Returns one row per input row: ``row`` (all columns of ``docs``, whatever
    their names), size (by default its words), source_size, target (its
    source's, see ``source_targets``) and taken: the size the mix takes,
    repeats counted.  The document at which a source's budget ends gives only
    its first part, so the taken sizes of a source add up to its target, less
    a fraction.  Repeated rows share the same key and, at that point, the rest
    in equal parts.

    Null sources are a source of their own, after the others.  Null and empty
    texts have size 0 and are never taken.  Sources are few (a recipe names
    them); documents are not.  Reruns give the same mix.
    """
    space = space or Workspace(docs.sparkSession)
    text = F.col(text_col)
    draw = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), text), 11) + 0.5) / float(1 << 53)
    weight = quality_weight(text) if quality is None else quality
    key = -F.log(draw) / weight
    measured = docs.select(
        F.struct("*").alias("row"), F.col(source_col).alias("source"),
        (word_count(text) if size is None else size).alias("size"), F.struct(key.alias("x"), F.xxhash64(text, F.col(id_col)).alias("tie")).alias("key"))
    ranked = measured.withColumn("range", F.least(F.floor(F.col("key.x") / (1 + F.col("key.x")) * RANGES), F.lit(RANGES - 1)))
    compact = space.write(ranked.select("source", "size", "key", "range"), "sizes")

    ranges = space.write(compact.groupBy("source", "range").agg(F.sum("size").alias("size")), "ranges")
    sources = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, share, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs)
    targets = space.write(targets.withColumn("budget", F.floor(F.col("target") - F.col("epochs") * F.col("source_size"))), "targets")

    edge = _edge(ranges, targets, ["range"]).select("source", "range", F.col("left").alias("budget"))
    same = F.col("source").eqNullSafe(F.col("s"))
    inside = compact.join(edge.withColumnsRenamed({"source": "s", "range": "r"}), same & (F.col("range") == F.col("r")))
    alike = inside.groupBy("source", "key", "budget").agg(F.sum("size").alias("size"), F.count("*").alias("copies"))
    last = _edge(alike.drop("budget"), edge, ["key"]).select(
        F.col("source").alias("s"), F.col("key").alias("last_key"), F.floor(F.col("left") / F.col("copies")).alias("part"))
    recipe = targets.join(last, same, "left").drop("s", "budget").withColumnRenamed("source", "s")
    recipe = space.write(recipe, "recipe")

    part = F.when(F.col("key") < F.col("last_key"), F.col("size")).when(F.col("key") == F.col("last_key"), F.col("part"))
    taken = F.col("epochs") * F.col("size") + F.coalesce(part, F.lit(0))
    return measured.join(recipe, same, "left").select("row", "size", "source_size", "target", taken.cast("long").alias("taken"))


def _edge(sizes: DataFrame, budgets: DataFrame, order: list[str]) -> DataFrame:
    """For each source the row at which its running size passes the budget, with what is ``left`` there."""
    running = Window.partitionBy("source").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = sizes.withColumn("upto", F.sum("size").over(running))
    budgets = budgets.select(F.col("source").alias("s"), "budget")
    summed = summed.join(budgets, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    left = F.col("budget") - (F.col("upto") - F.col("size"))
    return summed.withColumn("left", left).filter("upto > budget and left >= 0")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    word = f"[{BLANK}]*+[^{BLANK}]++"
    return F.regexp_substr(text, F.concat(F.lit(f"(?:{word}){{"), n.cast("string"), F.lit("}+")))


def write_out(mix: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents of ``mix_sources`` as the mix takes them: each as often as it is
    taken whole, and the one at the end of a budget cut to its first words."""
    whole = F.floor(F.col("taken") / F.greatest("size", F.lit(1)))
    rest = F.col("taken") - whole * F.col("size")
    parts = F.concat(F.array_repeat("size", whole.cast("int")), F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<long>")))
    rows = mix.select("row", "size", F.explode(parts).alias("part"))
    text = F.col("row")[text_col]
    cut = F.when(F.col("part") < F.col("size"), first_words(text, F.col("part"))).otherwise(text)
    return rows.select(F.col("row").withField(text_col, cut).alias("row")).select("row.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all sources takes from each document: weights 3, 1, 2
    in turn, one and a half times the corpus in all, no source more than twice."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    mix = mix_sources(docs, weights=(3, 1, 2), share=1.5, most=2.0)
    return mix.select("row.doc_id", "size", "source_size", "target", "taken")
