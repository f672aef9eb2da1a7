"""Mined phrases against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from jobcast.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def strongest(rows, least, longest, inside, top):
    out = []
    for lang in {r[2] or "und" for r in rows}:
        count = Counter()
        for r in rows:
            text = re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "") if (r[2] or "und") == lang else ""
            for piece in re.split("[.,;:!?\n-\r]", text):
                words = re.findall("[^ \t]+", piece)
                for k in range(1, longest + 1):
                    count.update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
        n = sum(c for p, c in count.items() if len(p) == 1)
        found = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        rows_of = []
        for p, a in found.items():
            holders = [f for q, f in found.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if not any(100 * f >= inside * a for f in holders):
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                rows_of.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows_of)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize("block", [200, 1 << 20])
def test_phrases_match_plain_counting(spark, block):
    rng = random.Random(4)
    stock = ["new york city", "as well as", "a a a a a", "Über den", "x\ty", "it is; so", "one, two", "end.\nof the", "漢字 か"]
    rows = []
    for i in range(300):
        words = [rng.choice(stock) if rng.random() < 0.4 else rng.choice("abcdeFGhij") for _ in range(rng.randrange(1, 25))]
        rows.append((i, " ".join(words), rng.choice(["en", "de", None, "und"]), "p", i))
    rows += [rows[0], rows[0], (None, None, "en", None, None), (1, "", "fr", None, None), (2, " .. \t", None, None, None)]
    got = phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(5), least=6, top=40, block=block).collect()
    expected = strongest(rows, 6, 4, 80, 40)
    assert len(expected) > 60
    assert sorted(tuple(r) for r in got) == expected


def test_scores_past_64_bits(spark):
    n = 6 * 10**12
    rows = [("en", "a", 1, n), ("en", "b", 1, n + 1), ("en", "a b", 2, n - 1)]
    got = phrases.with_weakest_cut(spark.createDataFrame(rows, "lang string, phrase string, words int, n long")).collect()
    assert [(r.phrase, r.score) for r in got] == [("a b", 2_000_000 * (n - 1) // (2 * n + 1))]


def test_no_phrases(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert phrases.mine_phrases(empty).collect() == []
    assert phrases.mine_phrases(spark.createDataFrame([(1, None, None, None, None), (2, "a", "en", None, None)], SCHEMA)).collect() == []


def test_a_full_bitmap_loses_and_adds_nothing(spark, monkeypatch):
    rows = [(i, "red green blue, " * (i % 3 + 1) + f"w{i}", "en", None, None) for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = phrases.mine_phrases(docs, least=10).collect()
    monkeypatch.setattr(phrases, "key_filter", lambda frequent: np.full(4096, 255, np.uint8))
    assert expected and phrases.mine_phrases(docs, least=10).collect() == expected
