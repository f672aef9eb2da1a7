"""Statistics of whole texts as column expressions: words, symbols, repeated lines and passages.

The steps are separate projections, because a lambda may only refer cheaply to
columns that are there already.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words in a passage that counts as repeated.
WINDOW = 5


def _covered(positions: Column) -> Column:
    """Words covered by windows that start at these ascending positions."""
    steps = F.transform(positions, lambda p, i: F.least(F.coalesce(F.get(positions, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def with_text_statistics(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace a text column by n_words, word_chars (code points in words), n_symbols
    (of ``SYMBOLS``), n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in passages of five words found more than once) and
    n_distinct_words.

    Words are separated by the six ASCII blanks.  Null texts count as empty.
    """
    kept = [F.col(c) for c in rows.columns if c != text_col]
    names = [c for c in rows.columns if c != text_col]
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "")
    read = rows.select(
        *kept, text.alias("_text")).select(
        *names, F.array_remove(F.split("_text", "[ \t-\r]+"), "").alias("_words"), lines.alias("_lines"),
        F.regexp_count("_text", F.lit(f"[{SYMBOLS}]")).alias("n_symbols"))
    hashed = read.select(
        *names, F.size("_words").alias("n_words"), F.length(F.array_join("_words", "")).alias("word_chars"), "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    counts = [*names, "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    starts = F.slice("_hashes", 1, F.greatest(F.col("n_words") - (WINDOW - 1), F.lit(0)))
    window = F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get("_hashes", i + k) for k in range(1, WINDOW)]))
    windows = hashed.select(*counts, F.size(F.array_distinct("_hashes")).alias("n_distinct_words"), window.alias("_windows"))
    counts.append("n_distinct_words")
    # only texts with a repeated window are sorted
    places = F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("at"))))
    ordered = windows.select(*counts, F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), places).alias("_places"))
    again = F.filter("_places", lambda p, i: (p["w"] == F.get("_places", i - 1)["w"]).eqNullSafe(True)
                     | (p["w"] == F.get("_places", i + 1)["w"]).eqNullSafe(True))
    repeated = ordered.select(*counts, F.sort_array(F.transform(again, lambda p: p["at"])).alias("_again"))
    covered = F.coalesce(_covered(F.col("_again")), F.lit(0)).alias("n_repeat_words")
    return repeated.select(*names, *[F.col(c).cast("long").alias(c) for c in counts[len(names):]], covered.cast("long").alias("n_repeat_words"))
