"""Text expressions: project-path segments, command tokens and tool labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A command word is a run of Unicode letters, letter numbers or other numbers
# (such as superscripts); decimal digits, '_', marks and punctuation split
# words.  Runs shorter than two characters are not words.
WORD_CHARACTER = r"[\p{L}\p{Nl}\p{No}]"
WORD_PATTERN = WORD_CHARACTER + "{2,}"


def first_segment(path: Column) -> Column:
    """Text before the first '.', or the whole string when there is none."""
    return F.split_part(path, F.lit("."), F.lit(1))


def second_segment(path: Column) -> Column:
    """Text between the first and second '.', or '' when there is none."""
    return F.split_part(path, F.lit("."), F.lit(2))


def tokenize(command: Column) -> Column:
    """Words of a command line in order of appearance, case and repeats kept."""
    return F.regexp_extract_all(command, F.lit(WORD_PATTERN), 0)


def tool_label(tools: Column) -> Column:
    """Canonical label of a tool set: spaces removed, distinct, sorted, '@'-joined."""
    cleaned = F.transform(tools, lambda t: F.replace(t, F.lit(" "), F.lit("")))
    return F.array_join(F.array_sort(F.array_distinct(cleaned)), "@")


def array_text(values: Column, missing: str) -> Column:
    """Render an array as '[a, b]' (NULL elements as 'null'); NULL as ``missing``."""
    return F.coalesce(
        F.concat(F.lit("["), F.array_join(values, ", ", "null"), F.lit("]")),
        F.lit(missing),
    )


def sorted_set(values: Column) -> Column:
    """Aggregate: ascending distinct non-NULL values (possibly empty)."""
    return F.array_sort(F.collect_set(values))


def sorted_set_keep_null(values: Column) -> Column:
    """Aggregate: ascending distinct values with NULL kept as one element, last."""
    boxed = F.collect_set(F.struct(values.alias("v")))
    return F.array_sort(F.transform(boxed, lambda s: s["v"]))
