"""Document fingerprints from closed syncmers.

A text is cut into pieces: words, longer ones in runs of ``PIECE`` letters, and
single characters in scripts that put no blanks between words.  Of
all runs of ``k`` pieces, those are chosen whose smallest piece (by hash) lies
at either edge.  The choice depends on the run alone, so a passage keeps its
anchors wherever it stands, and neighbouring anchors are never more than k
pieces apart.  Fingerprints list the anchors in text order and are compared by
the share that they have in common.

Everything is built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PIECE = 6
#: Scripts without blanks between words.
UNSPACED = "\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}\\p{IsThai}\\p{IsLao}\\p{IsKhmer}\\p{IsMyanmar}"


def closed_syncmers(text: Column, k: int = 5) -> Column:
    """Distinct anchor hashes of a text, in order of first occurrence.

    With fewer than ``k`` pieces every piece is an anchor; null, empty and
    blank texts have none.
    """
    pieces = F.regexp_extract_all(F.coalesce(F.lower(text), F.lit("")), F.lit(f"[{UNSPACED}]|[^\\s{UNSPACED}]{{1,{PIECE}}}"), F.lit(0))

    def anchors(h: Column) -> Column:
        edge = lambda i: F.least(F.element_at(h, i), F.element_at(h, i + (k - 1)))
        starts = F.filter(F.sequence(F.lit(1), F.size(h) - (k - 1)), lambda i: F.array_min(F.slice(h, i, k)) == edge(i))
        return F.when(F.size(h) < k, h).otherwise(F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, k))))

    # the one-element array makes Spark hash the pieces once, not once per run
    hashed = F.array(F.transform(pieces, lambda p: F.xxhash64(p)))
    return F.array_distinct(F.element_at(F.transform(hashed, anchors), 1))


def likeness(a: Column, b: Column) -> Column:
    """Share of common anchors, from 0 to 1; two texts without anchors are alike."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def fingerprint_text(anchors: Column) -> Column:
    """Anchors as text, eight hexadecimal digits each."""
    digits = F.transform(anchors, lambda a: F.lpad(F.lower(F.hex(a.bitwiseAND(0xFFFFFFFF))), 8, "0"))
    return F.array_join(digits, "")


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = 2000) -> DataFrame:
    """Each document with the text that follows it in descending order of ids.

    Returns doc_id, text, anchors, next_text and next_anchors, one row per
    input row; the last document is followed by the first.  Rows of one id are
    ordered by a hash of their text, null ids come last, null texts count as
    empty.  Ids are cut into ranges of about ``rows`` rows, each of which also
    gets the first row of the next one, so no task orders the whole table.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    low, high, n = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    low, width = low or 0, max(1, ((high or 0) - (low or 0) + 1) * rows // max(n, 1))
    part = F.when(F.col("doc_id").isNull(), -1).otherwise(F.floor((F.col("doc_id") - low) / width))
    placed = docs.withColumns({"part": part, "tie": F.xxhash64("text"), "borrowed": F.lit(False)})

    first = placed.groupBy("part").agg(F.max("doc_id").alias("doc_id"), F.min_by("tie", F.struct(-F.col("doc_id"), "tie")).alias("tie"))
    along = Window.orderBy(F.desc("part"))
    before = F.coalesce(F.lag("part").over(along), F.min("part").over(Window.partitionBy()))
    first = first.withColumn("to", before).select(F.col("doc_id").alias("id"), F.col("tie").alias("t"), "to")
    heads = placed.join(first, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("tie") == F.col("t")))
    heads = heads.select("doc_id", "text", F.col("to").alias("part"), "tie", F.lit(True).alias("borrowed"))

    dealt = placed.union(heads).repartition("part").withColumn("anchors", closed_syncmers(F.col("text")))
    following = Window.partitionBy("part").orderBy("borrowed", F.desc_nulls_last("doc_id"), "tie")
    led = dealt.withColumns({"next_text": F.lead("text").over(following), "next_anchors": F.lead("anchors").over(following)})
    return led.filter("not borrowed").select("doc_id", "text", "anchors", "next_text", "next_anchors")


def fingerprinted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and how it holds when the last third of the
    text is replaced with the start of the next document."""
    rows = with_next(spark.read.parquet(f"{root}/documents.parquet"))
    n = F.length("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    rows = rows.withColumns({"n_chars": n.cast("long"), "edited": edited})
    rows = rows.withColumn("edited_anchors", closed_syncmers(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text(F.col("anchors")).alias("fingerprint"), fingerprint_text(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"))
