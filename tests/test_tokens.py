"""Column expressions against brute-force definitions: command tokens and office hours."""

from __future__ import annotations

import datetime as dt
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobcast.functions.text import tokenize

WORD_CATEGORIES = {"Lu", "Ll", "Lt", "Lm", "Lo", "Nl", "No"}

# letters of several scripts, decimal digits, '_', blanks and punctuation,
# combining marks, superscripts, roman numerals and CJK ideographs
ALPHABET = list("abcXYZ019_ -./=éÄßøΩλжЯ") + ["́", "̈", "²", "³", "½", "Ⅻ", "ⅷ", "中", "文", "٣", " "]


def brute_force_tokens(text: str) -> list[str]:
    tokens, run = [], ""
    for ch in text + " ":
        if unicodedata.category(ch) in WORD_CATEGORIES:
            run += ch
        else:
            if len(run) >= 2:
                tokens.append(run)
            run = ""
    return tokens


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=25))
def test_tokens_match_unicode_categories(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, c string")
    got = {r.i: r.t for r in df.select("i", tokenize(F.col("c")).alias("t")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == brute_force_tokens(t), repr(t)


def brute_force_period(ts):
    wd, h = ts.weekday(), ts.hour
    if wd <= 4 and h in (9, 10):
        return "Early_Morning"
    if wd <= 4 and h in (11, 12):
        return "Late_Morning"
    if wd <= 4 and 13 <= h <= 15:
        return "Early_Afternoon"
    if wd <= 3 and 16 <= h <= 18:
        return "Late_Afternoon"
    if wd == 4 and 16 <= h <= 21:
        return "Just_before_weekend"
    return "Out_of_Office_Hour"


ZONES = ["Europe/Amsterdam", "Europe/Dublin", "Asia/Kolkata", "America/New_York", "Australia/Adelaide", "UTC"]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.text(alphabet=list("ab Zé中𝔸_-"), max_size=6), min_size=1, max_size=6), min_size=1, max_size=30))
def test_tool_label_and_array_text(spark, arrays):
    from jobcast.functions.text import array_text, tool_label

    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "i int, a array<string>")
    got = {r.i: (r.label, r.text) for r in df.select(
        "i", tool_label(F.col("a")).alias("label"), array_text(F.col("a"), "-").alias("text")).collect()}
    for i, a in enumerate(arrays):
        label = "@".join(sorted({x.replace(" ", "") for x in a}))
        assert got[i] == (label, "[" + ", ".join(a) + "]"), a
