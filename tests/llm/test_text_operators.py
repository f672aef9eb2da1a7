"""Corpus text operators against plain Python versions, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobcast.llm import fingerprints, mixing, personal_data, secret_scan, shingle_join
from jobcast.llm.spans import spans_text
from jobcast.workspace import Workspace

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, row string, size int"


def words(n, seed, size=300):
    rng = random.Random(seed)
    return [f"{rng.choice('abcdefghij')}{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: near copies, exact copies, repeated rows, nulls, and columns named like the operators' own."""
    base = [words(60 + 20 * i, i) for i in range(8)]
    texts = [" ".join(w) for w in base]
    texts += [" ".join(w[:-2] + ["x", "y"]) for w in base[:4]]  # near copies
    texts += [texts[5], texts[5].upper(), None, "", " \t ", "one two", "one two", "long" * 3000]
    rows = [(i, t, [None, "a", "b", "ü"][i % 4], "r", i) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[14], (None, texts[2], "a", None, None)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def components(rows, size, percent):
    sets = []
    for r in rows:
        w = WORD.findall((r[1] or "").lower())
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    label = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] > label[j]:
                    label[i], changed = label[j], True
    names = [min((rows[j][0] for j in range(len(rows)) if label[j] == label[i] and rows[j][0] is not None), default=None)
             for i in range(len(rows))]
    return sets, [n if s else r[0] for n, s, r in zip(names, sets, rows)]


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_shingle_components_match_all_pairs(spark, docs, size, percent):
    sets, names = components(docs, size, percent)
    got = shingle_join.shingle_components(frame(spark, docs), size, percent).collect()
    expected = sorted(((r[0], len(s), n) for r, s, n in zip(docs, sets, names)), key=str)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == expected


def test_one_row_stays_of_each_group(spark, docs):
    df = frame(spark, docs)
    kept = shingle_join.without_near_duplicates(df)
    assert kept.columns == df.columns
    sets, names = components(docs, 5, 80)
    filled = {n for n, s in zip(names, sets) if s}
    rows = kept.collect()
    assert sorted(r.doc_id for r in rows if (r.text or "").strip()) == sorted(filled)
    assert len([r for r in rows if not (r.text or "").strip()]) == len([s for s in sets if not s])


def test_different_texts_stay_under_null_and_repeated_ids(spark):
    texts = [" ".join(words(80, 40 + i)) for i in range(6)]
    rows = [(None if i < 3 else 7, t, None, None, i) for i, t in enumerate(texts)]
    rows += [(None, texts[0] + " more", None, None, 6), (7, texts[4], None, None, 7)]
    kept = shingle_join.without_near_duplicates(frame(spark, rows)).collect()
    assert sorted(r.text.removesuffix(" more") for r in kept) == sorted(texts)


def test_signature_tree_in_a_large_group_of_near_copies():
    rng = random.Random(2)
    sets = [frozenset(rng.sample(range(1000), 80)) for _ in range(10)]
    sets += [frozenset(list(sets[0])[2:] + [2000 + i]) for i in range(200)]
    leaves = [shingle_join.leaf(len(s), sum(1 << b for b in {x % 256 for x in s}), 256, i) for i, s in enumerate(sets)]
    calls = []

    def similar(i, j):
        calls.append((i, j))
        return 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])

    found = shingle_join.tree_components(leaves, 85, similar)
    assert len({found.find(i) for i in range(10, 210)} | {found.find(0)}) == 1
    assert len({found.find(i) for i in range(210)}) == 10
    assert len(calls) < 10 * len(sets)


def test_mix_reaches_its_targets(spark, docs):
    mix = mixing.mix_sources(frame(spark, docs), (3, 1, 2), share=1.5)
    rows = mix.select("row.doc_id", "row.source", "row.text", "size", "source_size", "target", "taken").collect()
    assert all(r["size"] == len(WORD.findall(r["text"] or "")) for r in rows)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    sizes = {s: sum(r["size"] for r in rows if r["source"] == s) for s in ("a", "b", "ü", None)}
    weights, capped = {"a": 3, "b": 1, "ü": 2, None: 3}, set()
    while True:  # hand out what is over until no source is above its cap
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        open_weight = sum(w for s, w in weights.items() if s not in capped)
        targets = {s: 2 * sizes[s] if s in capped else left * w / open_weight for s, w in weights.items()}
        over = {s for s in sizes if s not in capped and targets[s] > 2 * sizes[s]}
        if not over:
            break
        capped |= over
    for s, target in targets.items():
        own = [r for r in rows if r["source"] == s]
        assert own[0]["target"] == pytest.approx(target)
        assert target - 3 < sum(r["taken"] for r in own) <= target + 1e-6
    again = mixing.mix_sources(frame(spark, docs[::-1]), (3, 1, 2), share=1.5).select("row.doc_id", "taken").collect()
    assert sorted(map(str, again)) == sorted(str(r) for r in mix.select("row.doc_id", "taken").collect())
    written = mixing.write_out(mix)
    assert written.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
    assert sum(len(WORD.findall(r.text)) for r in written.collect()) == sum(r["taken"] for r in rows)


def test_texts_without_letters_are_taken_up_to_the_budget(spark):
    rows = [(i, str(10**15 + i), "a", None, None) for i in range(400)]
    mix = mixing.mix_sources(frame(spark, rows), (1,), share=0.5).select("taken").collect()
    assert sum(r.taken for r in mix) == 200 and max(r.taken for r in mix) == 1


def test_next_document_and_fingerprints(spark, docs):
    rows = [r for r in docs if r[0] is not None and r[0] not in (3, 14)]
    got = fingerprints.with_next(frame(spark, rows), rows=3)
    order = sorted(rows, key=lambda r: -r[0])
    following = {r[0]: (n[1] or "") for r, n in zip(order, order[1:] + order[:1])}
    got = got.withColumn("near", fingerprints.likeness(F.col("anchors"), F.col("anchors"))).collect()
    assert {r.doc_id: r.next_text for r in got} == following
    assert len(got) == len(rows) and all(r.near == 1 for r in got)
    prints = {r.doc_id: r.anchors for r in got}
    assert prints[5] == prints[12] == prints[13]  # a copy and an upper-case copy
    assert len(set(prints[0]) & set(prints[8])) > 0.8 * len(prints[0])  # a near copy
    assert not set(prints[0]) & set(prints[1])


def test_rules_match_plain_patterns(spark):
    def luhn(digits):
        twice = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return sum(v - 9 if v > 9 else v for v in twice) % 10 == 0

    def plain(t):
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        found = [(m.start(), 0, "email", m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
        found += [(m.start(), 1, "ip", m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", t) if all(int(p) <= 255 for p in m[0].split("."))]
        found += [(m.start(), 2, "card", m.end()) for m in re.finditer("[0-9]([ -]?[0-9])+", t) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
        found += [(m.start(), 3, "phone", m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", t) if 10 <= len(digits(m)) <= 15]
        return ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found))

    # made-up fragments that form valid, broken and overlapping data when joined
    parts = ["a", "@", ".", "1", "23", "4567890", " ", "-", "+", "_", "b.c", "x@y.z", "10.0.0.1", "(", "é", "4111111111111111", "+1 (509) 555-1234", "\n", "255"]
    rng = random.Random(4)
    texts = ["", *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(800))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = df.select("doc_id", spans_text(personal_data.rule_spans(F.col("text"))).alias("s")).collect()
    assert {r.doc_id: r.s for r in got} == {i: plain(t) for i, t in enumerate(texts)}


def test_model_adds_spans_and_redaction_replaces_them(spark):
    # made-up contacts; some phone numbers run into digits that break its rule
    rows = [(i, f"word{i} +1 (509) 555-{1000 + i} {'190.1.1.1' if i % 40 == 0 else 'and more'} version 1.{i}.3.999 end", None, None, None) for i in range(900)]
    rows += [(-1, None, None, None, None)]
    found = personal_data.documents_with_spans(frame(spark, rows))
    got = {r["id"]: r for r in found.select(
        F.col("row.doc_id").alias("id"), F.size("rules").alias("n"), "spans", personal_data.redact(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert got[-1]["n"] == 0 and got[-1]["t"] == ""
    assert got[1]["t"] == "word1 [PHONE] and more version 1.1.3.999 end"
    assert {s["kind"] for s in got[40]["spans"]} == {"telephone", "ip"}


def test_secrets_are_told_from_other_tokens(spark):
    def token(i):
        return hashlib.sha1(str(i).encode()).hexdigest()

    # made-up credentials and checksums
    rows = [(i, f'some words token = "{token(i)}" here', "src", None, None) for i in range(150)]
    rows += [(i, f"commit {token(i)} of internationalizationally", "src", None, None) for i in range(150, 300)]
    rows += [(300, None, None, None, None), (301, f"secret: '{token(301)}'", None, None, None)]
    got = {r.doc_id: r for r in secret_scan.scan_secrets(frame(spark, rows)).collect()}
    assert all(len(got[i].secrets) == 1 for i in range(150))
    assert not any(got[i].secrets for i in range(150, 301))
    assert (got[0].secrets[0].start, got[0].secrets[0].end) == (20, 60)


def test_rare_and_unquoted_credentials_are_learned(spark):
    def token(i):
        return hashlib.sha1(str(i).encode()).hexdigest()

    # made-up credentials and checksums
    rows = [(i, f"commit {token(i)} of some words", "src", None, None) for i in range(300)]
    assert not any(r.secrets for r in secret_scan.scan_secrets(frame(spark, rows)).collect())
    rows += [(i, f"export API_KEY={token(i)} here" if i % 2 else f'{{"api_key": "{token(i)}"}}', "src", None, None) for i in range(300, 340)]
    docs = frame(spark, rows)
    found = secret_scan.assigned_findings(docs.select("text", F.col("source").alias("path")), [], most_texts=40)
    labels = [r.label for r in found.collect()]
    assert sum(labels) == 40 and len(labels) < 140
    got = {r.doc_id: len(r.secrets) for r in secret_scan.scan_secrets(docs).collect()}
    assert got == {i: int(i >= 300) for i in range(340)}


def test_numbers_without_a_country_code_are_found(spark):
    # made-up phone numbers; a third has the country code that confirms it
    rows = [(i, f"word{i} {'+1 ' if i % 3 == 0 else ''}(509) 555-{1000 + i} and version 1.{i}.3.999 end", None, None, None) for i in range(900)]
    found = personal_data.documents_with_spans(frame(spark, rows))
    got = found.select(F.col("row.doc_id").alias("id"), personal_data.redact(F.col("text"), F.col("spans")).alias("t")).collect()
    assert {r.t for r in got if r.id in (1, 2)} == {"word1 [TELEPHONE] and version 1.1.3.999 end", "word2 [TELEPHONE] and version 1.2.3.999 end"}
    assert all("[TELEPHONE]" in r.t or "[PHONE]" in r.t for r in got)


def test_an_inserted_character_keeps_the_anchors_of_unspaced_text(spark):
    rng = random.Random(8)
    text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(600))
    df = spark.createDataFrame([(text, "漢" + text[:300] + "x" + text[300:])], "a string, b string")
    near = df.select(fingerprints.likeness(fingerprints.closed_syncmers(F.col("a")), fingerprints.closed_syncmers(F.col("b")))).first()[0]
    assert near > 0.95


def test_personal_data_model_reads_every_text(spark):
    space = Workspace(spark)
    # made-up addresses, more than fit in a small sample
    texts = spark.range(25_000).selectExpr("concat('write to a', id, '@example.org') AS text")
    personal_data.fit_personal_data(texts, space=space)
    assert spark.read.parquet(space.table_path("candidates")).select("t").distinct().count() == 25_000
