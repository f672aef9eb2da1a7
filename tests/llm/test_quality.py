"""Text statistics against plain counting, and outliers against plain concentration steps."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from jobcast.llm import quality
from jobcast.llm.text_statistics import with_text_statistics
from jobcast.workspace import Workspace

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, distance int"


def counts(text):
    text = text or ""
    words, windows, seen, lines = WORD.findall(text), {}, set(), 0
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i : i + 5]), []).append(i)
    covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
    for line in text.split("\n"):
        if WORD.search(line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(covered), len(set(words))


def test_statistics_match_plain_counting(spark):
    rng = random.Random(6)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "x y \x0b z\x0cw\rv", "é漢😀 #*$%&|<>\n\n \n é漢😀", "b\nb\nb \nb"]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "|", "ü\t", "dd "]) for _ in range(rng.randrange(1, 200))) for _ in range(80)]
    rows = with_text_statistics(spark.createDataFrame(list(enumerate(texts)), "i long, text string")).collect()
    got = {r.i: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.n_distinct_words) for r in rows}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def concentrate(x):
    """Mean and covariance of the larger half of the rows, which lie closest together."""
    least = np.diag([spread**2 for _, spread in quality.STATISTICS.values()])
    low, mean, high = np.quantile(x, [0.25, 0.5, 0.75], axis=0)
    cov = np.diag(((high - low) / 1.349) ** 2)
    for _ in range(20):
        distance = np.einsum("ij,jk,ik->i", x - mean, np.linalg.inv(cov + least), x - mean)
        near = x[distance <= np.quantile(distance, quality.SHARE)]
        last, mean, cov = mean, near.mean(axis=0), quality.WIDEN * np.cov(near.T, bias=True)
        if np.abs(last - mean).max() < 1e-9:
            break
    return mean, cov


def test_estimates_match_plain_steps(spark):
    rng = np.random.default_rng(7)
    turn = rng.standard_normal((4, 4)) * 0.05
    x = np.vstack([rng.standard_normal((700, 4)) @ turn + 1, rng.standard_normal((300, 4)) * 0.02 + 3]).round(3)
    rows = [("en", "a", *v) for v in x.tolist()] + [("de", "a", 1.0, 2.0, 3.0, 4.0)]
    df = spark.createDataFrame(rows, "lang string, source string, " + ", ".join(f"{s} double" for s in quality.STATISTICS))
    got = {r.lang: r for r in quality.usual_texts(df, Workspace(spark)).collect()}
    mean, cov = concentrate(x)
    names = list(quality.STATISTICS)
    assert [got["en"][f"mean_{s}"] for s in names] == pytest.approx(mean, abs=1e-9)
    assert [got["en"][f"cov_{a}_{b}"] for a, b in quality.PAIRS] == pytest.approx([cov[names.index(a), names.index(b)] for a, b in quality.PAIRS], abs=1e-9)
    assert got["de"].mean_variety == 3.0
    judged = quality.with_distance(df, quality.usual_texts(df, Workspace(spark))).filter("lang = 'en'").collect()
    least = np.diag([spread**2 for _, spread in quality.STATISTICS.values()])
    expected = np.einsum("ij,jk,ik->i", x - mean, np.linalg.inv(cov + least), x - mean)
    assert sorted(r.distance for r in judged) == pytest.approx(sorted(expected), rel=1e-6)


def test_odd_texts_are_rejected_and_plain_ones_kept(spark):
    rng = random.Random(8)
    stock = ["".join(rng.choice("aeioubdfgklmnprst") for _ in range(rng.randrange(2, 9))) for _ in range(600)]
    # made-up prose, and junk of symbols that makes up two fifths of one source
    plain = [" ".join(rng.choice(stock) for _ in range(rng.randrange(12, 300))) for _ in range(240)]
    junk = [" ".join(rng.choice(stock) + "###" for _ in range(rng.randrange(60, 300))) for _ in range(80)]
    rows = [(i, t, "en", "ab"[i % 2], None, 0) for i, t in enumerate(plain)] + [(1000 + i, t, "en", "a", None, 0) for i, t in enumerate(junk)]
    rows += [(2000, plain[0], None, None, None, 0), (2001, None, "en", "a", None, 0), (2002, "", None, "a", None, 0),
             (2003, "one two three four five " * 9, "en", "a", None, 0), (None, plain[1], "en", "b", None, 0), rows[0]]
    judged = quality.judge_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(judged) == len(rows) and all(r.kept in (True, False) for r in judged)
    assert not [r.doc_id for r in judged if (r.doc_id or 0) < 1000 and not r.kept]
    assert not [r.doc_id for r in judged if 1000 <= (r.doc_id or 0) < 2000 and r.kept]
    assert {r.doc_id: (r.base_failed, r.kept) for r in judged if (r.doc_id or 0) >= 2000} == {
        2000: (False, True), 2001: (True, False), 2002: (True, False), 2003: (True, False)}
    assert quality.judge_texts(spark.createDataFrame([], SCHEMA)).collect() == []
