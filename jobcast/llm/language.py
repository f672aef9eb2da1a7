"""Language identification that labels spans of mixed-language text.

Each word gets a score per language from its letter groups (naive Bayes on
letter pairs and triples, word ends included).  The script of a word first
narrows the languages to those written in it.  A Viterbi pass then chooses the
language of every word, charging a penalty for each switch, so a span changes
language only where its words outweigh the penalty.

Words are scored once per batch and distinct form, and all texts of a batch
take each Viterbi step together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcast.llm.words import encode_words, mix, split_words, text_slices

UNKNOWN = "und"
#: First code point of each script range, and the script that starts there.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "other"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD800, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"), (0xFB50, "arabic"),
    (0xFF00, "latin"), (0xFF66, "kana"), (0x10000, "other"), (0x20000, "han"),
]
NAMES = sorted({name for _, name in SCRIPTS})
#: Letter groups are hashed to this many slots; the slots after them count scripts.
SLOTS = 1 << 16


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For each code point its script's number from 1, or 0 if it is no letter."""
    starts = np.array([s for s, _ in SCRIPTS])
    script = np.array([NAMES.index(name) + 1 for _, name in SCRIPTS], np.int8)
    table = script[np.searchsorted(starts, np.arange(0x110000), side="right") - 1]
    table[[not chr(c).isalpha() for c in range(0x110000)]] = 0
    return table


def letter_groups(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' letter-group slots, the word of each slot, and the words' scripts (0: no letter)."""
    if not len(words):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    text = "\n" + "\n".join(words).lower() + "\n"
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    script = letter_table()[codes]
    ends = codes == 10
    word = np.cumsum(ends) - 1
    plain = np.where(script > 0, codes, 0).astype(np.uint64)
    letters = np.flatnonzero(script)
    before, here, after = plain[letters - 1], plain[letters], plain[letters + 1]
    pairs = (here << np.uint64(21)) | after
    triples = pairs | (before << np.uint64(42)) | np.uint64(1 << 63)
    slots = (mix(np.concatenate([pairs, triples])) & np.uint64(SLOTS - 1)).astype(np.int64)
    scripts = np.maximum.reduceat(script, np.flatnonzero(ends)[:-1]).astype(np.int64)
    return slots, np.tile(word[letters], 2), scripts


@dataclass
class LanguageModel:
    """Letter-group scores and known scripts of each language."""

    languages: list[str]
    groups: np.ndarray  # slot x language: log share, less the mean over languages
    written: np.ndarray  # script x language: 0 where the language uses the script, else a large negative
    prior: np.ndarray

    def score(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word x language scores, and which words have letters."""
        slots, word, scripts = letter_groups(words)
        scores = np.stack([np.bincount(word, column[slots], len(words)) for column in self.groups.T], axis=1)
        return scores + self.written[scripts], scripts > 0


def viterbi(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Best label of each row for texts laid end to end, ``counts`` rows each."""
    order = np.argsort(-counts, kind="stable")
    starts = (np.cumsum(counts) - counts)[order]
    longest = counts[order]
    active = np.searchsorted(-longest, -np.arange(longest[0] if len(longest) else 0), side="left")
    came = np.zeros(scores.shape, np.int16)
    labels = np.arange(scores.shape[1], dtype=np.int16)
    best = np.zeros((len(counts), scores.shape[1]))
    for t, n in enumerate(active.tolist()):
        at, v = starts[:n] + t, best[:n]
        top = v.argmax(axis=1)
        switch = v[np.arange(n), top][:, None] - penalty
        came[at] = np.where(v >= switch, labels, top[:, None])
        best[:n] = np.maximum(v, switch) + scores[at]
    out = np.zeros(len(scores), np.int16)
    now = best.argmax(axis=1).astype(np.int16)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        out[at] = now[:n]
        now[:n] = came[at, now[:n]]
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter groups and scripts of the training words, by language."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs.tolist()):
            for texts in text_slices(batch.column("text").filter(pa.array(langs == lang))):
                words, _ = split_words(texts)
                if not len(words):
                    continue
                distinct, index = encode_words(words)
                times = np.bincount(index, minlength=len(distinct))
                slots, word, scripts = letter_groups(distinct)
                seen = np.bincount(np.concatenate([slots, SLOTS + scripts]), np.concatenate([times[word], times]),
                                   SLOTS + len(NAMES) + 1)
                totals[lang] = totals.get(lang, 0) + seen
    for lang, seen in totals.items():
        slot = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array([lang] * len(slot)), "slot": slot, "n": seen[slot].astype(np.int64)})


def fit_languages(labelled: DataFrame, per_language: int = 2000, smoothing: float = 0.5,
                  least_script: float = 0.01) -> LanguageModel:
    """Learn from rows (key, lang, text), on about ``per_language`` rows of each language.

    The rows are those with the smallest hashes of ``key``; rows without a
    language are left out.  A language counts as written in a script if
    ``least_script`` of its words are.
    """
    known = labelled.filter("lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([UNKNOWN], np.zeros((SLOTS, 1)), np.zeros((len(NAMES) + 1, 1)), np.ones(1))
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("key"), F.lit(1_000_003)) / 1_000_003
    counted = known.filter(draw < shares[F.col("lang")]).select("lang", "text").mapInArrow(
        _count, "lang string, slot long, n long")
    seen = counted.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sizes)
    table = np.zeros((SLOTS + len(NAMES) + 1, len(languages)))
    np.add.at(table, (seen["slot"].to_numpy(np.int64), seen["lang"].map(languages.index).to_numpy(np.int64)),
              seen["n"].to_numpy(np.float64))
    groups, scripts = table[:SLOTS] + smoothing, table[SLOTS:]
    logs = np.log(groups / groups.sum(axis=0))
    written = np.where(scripts >= least_script * np.maximum(scripts[1:].sum(axis=0), 1), 0.0, -50.0)
    written[~(written == 0).any(axis=1) | (np.arange(len(written)) == 0)] = 0.0
    sums = np.array([sizes[lang] for lang in languages], float)
    return LanguageModel(languages, logs - logs.mean(axis=1, keepdims=True), written, sums / sums.sum())


def label_texts(texts: pa.Array, m: LanguageModel, penalty: float) -> pa.StructArray:
    """Language, share of the words and spans of each text."""
    words, counts = split_words(texts, lower=False)
    n, size = len(counts), len(m.languages)
    distinct, index = encode_words(words)
    scores, lettered = m.score(distinct)
    label = viterbi(scores[index], counts, penalty).astype(np.int64)
    row = np.repeat(np.arange(n), counts)
    lettered = lettered[index]
    votes = np.bincount(row[lettered] * size + label[lettered], minlength=n * size).reshape(n, size)
    total = votes.sum(axis=1)
    best = (votes + m.prior / 2).argmax(axis=1)
    share = votes[np.arange(n), best] / np.maximum(total, 1)
    names = np.append(np.array(m.languages, object), UNKNOWN)
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (label[1:] != label[:-1]))[: len(row)])
    begin = np.cumsum(counts) - counts
    last = np.append(first[1:], len(row))
    spans = pa.StructArray.from_arrays(
        [pa.array(first - begin[row[first]]), pa.array(last - begin[row[first]]), pa.array(names[label[first]], pa.string())],
        names=["start", "end", "lang"])
    offsets = np.searchsorted(row[first], np.arange(n + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(names[np.where(total > 0, best, size)], pa.string()), pa.array(share),
         pa.ListArray.from_arrays(pa.array(offsets), spans)], names=["lang_pred", "score", "spans"])


def identify_languages(docs: DataFrame, model: LanguageModel, keep: dict[str, Column] | None = None,
                       text_col: str = "text", penalty: float = 12.0) -> DataFrame:
    """Label the language of whole texts and of the spans within them.

    Returns one row per input row: the columns of ``keep`` (by default
    doc_id), lang_pred (the language of most of its words), score (that share
    of the words) and spans (start and end word, and language).  Texts that
    are null or hold no letter get ``und`` and a score of 0.  Words in a
    script of no learned language are decided by their neighbours, else by the
    most frequent language.  Other columns are ignored; an empty table gives
    an empty result.
    """
    keep = {"doc_id": F.col("doc_id").cast("long")} if keep is None else keep
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([label_texts(part, shared.value, penalty) for part in text_slices(texts)])

    kind = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"
    # marked as not deterministic so that a later filter on the labels doesn't compute them twice
    found = F.arrow_udf(label, kind).asNondeterministic()(F.col(text_col))
    rows = docs.select(*[c.alias(name) for name, c in keep.items()], found.alias("_label"))
    return rows.select(*keep, "_label.*")


def remainder(id_col: str, parts: int) -> Column:
    """The fold of a document: its id's checksum modulo ``parts`` (a null id counts as 0)."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % parts


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; one fold in four is held out of training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = remainder("doc_id", 4) == 2
    model = fit_languages(docs.filter(~held_out).select(F.col("doc_id").alias("key"), "lang", "text"))
    labelled = identify_languages(docs, model, {"doc_id": F.col("doc_id"), "held_out": held_out})
    return labelled.select("doc_id", "held_out", "lang_pred", "score")
