"""Text spans as column expressions: finding, context and tree-ensemble scores."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start: int, end: int, found: string>>"


def matches(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches: start and end (exclusive) in code points, and the text found."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + F.length(step["gap"])
        end = start + F.length(step["found"])
        one = F.array(F.struct(start.alias("start"), end.alias("end"), step["found"].alias("found")))
        return F.struct(end.alias("at"), F.concat(done["spans"], one).alias("spans"))

    # the text between matches gives their positions
    steps = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, f: F.struct(g.alias("gap"), f.alias("found")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    spans = F.aggregate(steps, start, add, lambda done: done["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(SPANS))


def before(text: Column, start: Column, width: int) -> Column:
    """Up to ``width`` characters before a position, in lower case."""
    at = F.greatest(start - width, F.lit(0))
    return F.lower(F.substring(text, at + 1, start - at))


def after(text: Column, end: Column, width: int) -> Column:
    """Up to ``width`` characters from a position on, in lower case."""
    return F.lower(F.substring(text, end + 1, F.lit(width)))


def count_of(text: Column, characters: str) -> Column:
    """How many characters of a class a short text holds."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def ensemble(model) -> Callable[[list[Column]], Column]:
    """The weighted sum of a fitted tree ensemble's trees as a column expression
    of its features, so that it can score the elements of an array in place."""
    trees = [(tree._call_java("rootNode"), float(w)) for tree, w in zip(model.trees, model.treeWeights)]

    def walk(node, features: list[Column]) -> Column:
        if node.getClass().getSimpleName() == "LeafNode":
            return F.lit(float(node.prediction()))
        split = node.split()
        low = features[split.featureIndex()] <= float(split.threshold())
        return F.when(low, walk(node.leftChild(), features)).otherwise(walk(node.rightChild(), features))

    def score(features: list[Column]) -> Column:
        total = F.lit(0.0)
        for root, weight in trees:
            total = total + walk(root, features) * weight
        return total

    return score


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
