"""Collocations mined by set-oriented joins over sorted occurrence relations.

An occurrence relation holds, in text order, which frequent phrase of one
length starts at each word.  It is stored in blocks of text: the block's own
phrases, and one number per word position.  Joining neighbouring positions
gives the phrases one word longer; they are counted over the whole corpus, and
only occurrences of frequent ones stay for the next length.

Blocks send a key for each phrase once, with its count, so a very common phrase
costs a row per block and not per occurrence.  The keys of frequent phrases go
back to the blocks as a bitmap, and the blocks themselves are never shuffled.
Two phrases may share a key or bit, which can only keep one too many; those that
stay are counted by text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobcast.llm.words import MULTIPLIER, hash_words, mix, text_slices
from jobcast.workspace import Workspace

#: Bytes of text that a task makes into blocks at once.
BLOCK_BYTES = 3 << 20
#: Ends pieces of text in the word stream; no word can hold it.
END = "."
#: ``held`` packs the phrases of a block and where each starts; ``size`` is the number of starts.
RELATION = "lang string, size long, held binary"
#: Bits of the keys that stand for phrases.
KEY_BITS = np.uint64(48)
#: Largest bitmap of frequent keys (128 MB).
MOST_BITS = 1 << 30


def one_list(values: pa.Array) -> pa.ListArray:
    """A column of a single row that holds all the values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def relation(lang: pa.Scalar, phrases: pa.Array, starts: np.ndarray) -> pa.RecordBatch:
    """One block of an occurrence relation."""
    lists = pa.RecordBatch.from_arrays([one_list(phrases), one_list(pa.array(starts.astype(np.min_scalar_type(len(phrases)))))], names=["phrases", "starts"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, lists.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(lists)
    held = pa.array([sink.getvalue().to_pybytes()], pa.binary())
    return pa.RecordBatch.from_arrays([pa.repeat(lang, 1), pa.array([np.count_nonzero(starts)]), held], names=["lang", "size", "held"])


def unpacked(held: pa.Scalar) -> tuple[pa.Array, np.ndarray]:
    """The phrases and starts of a block."""
    lists = pa.ipc.open_stream(held.as_buffer()).read_next_batch()
    return lists.column("phrases").values, lists.column("starts").values.to_numpy().astype(np.int32)


def word_stream(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of some texts, and the number (from 1) of each word in text order;
    0 stands between pieces."""
    texts = pc.replace_substring_regex(pc.ascii_lower(texts), "[.,;:!?\n-\r]+", f" {END} ")
    words = pc.ascii_split_whitespace(pc.binary_join_element_wise(texts, END, " ")).flatten()
    encoded = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()
    plain = pc.not_equal(encoded.dictionary, END)
    number = np.cumsum(plain.to_numpy(zero_copy_only=False)) * plain.to_numpy(zero_copy_only=False)
    return encoded.dictionary.filter(plain), number[encoded.indices.to_numpy()].astype(np.int32)


def _words(size: int) -> Callable:
    """Blocks of words, one for each language in about ``size`` bytes of text."""

    def blocks(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held)
        for lang in pc.unique(rows["lang"]):
            words, starts = word_stream(rows["text"].filter(pc.equal(rows["lang"], lang)).combine_chunks())
            yield relation(lang, words, starts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column("text"), size):
                held.append(batch.slice(at, len(texts)))
                at += len(texts)
                waiting += texts.nbytes
                if waiting >= size:
                    yield from blocks(held)
                    held, waiting = [], 0
        if held:
            yield from blocks(held)

    return run


def joined(size: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join neighbouring positions into phrases one word longer: the two of the ``size`` phrases
    (from 0) that each consists of, and where it starts (numbers from 1).

    Two phrases that start at neighbouring words lie in one piece of text, since
    positions between pieces hold no phrase.
    """
    size = max(size, 1)
    at = np.flatnonzero((starts[:-1] > 0) & (starts[1:] > 0))
    pairs, number = np.unique((starts[at].astype(np.int64) - 1) * size + starts[at + 1] - 1, return_inverse=True)
    longer = np.zeros(len(starts), np.int32)
    longer[at] = number + 1
    return *np.divmod(pairs, size), longer


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


class Step:
    """The phrases of a block, or with ``extend`` those one word longer, by their keys."""

    def __init__(self, row: dict, extend: bool):
        self.phrases, self.starts = unpacked(row["held"])
        keys, self.parts = hash_words(self.phrases), None
        if extend:
            first, second, self.starts = joined(len(self.phrases), self.starts)
            keys, self.parts = keys[first] * MULTIPLIER + keys[second], (first, second)
        self.keys = mix(keys + hash_words(pa.array([row["lang"].as_py()]))) >> (np.uint64(64) - KEY_BITS)

    def texts(self, kept: np.ndarray) -> pa.Array:
        if self.parts is None:
            return self.phrases.take(pa.array(kept))
        first, second = (self.phrases.take(pa.array(part[kept])) for part in self.parts)
        return pc.binary_join_element_wise(first, pc.replace_substring_regex(second, "^.* ", ""), " ")


def _groups(extend: bool) -> Callable:
    """The keys of each block's phrases with their counts there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            step = Step(row, extend)
            n = np.bincount(step.starts, minlength=len(step.keys) + 1)[1:]
            yield pa.RecordBatch.from_arrays([pa.array(step.keys.astype(np.int64)), pa.array(n)], names=["key", "n"])

    return run


def key_filter(frequent: DataFrame) -> np.ndarray:
    """A bitmap with a bit for each key in ``frequent``; others share one of these bits now and then.

    It has 32 bits a key or more, up to ``MOST_BITS`` in all, so its size is
    bounded.  Beyond that more keys share bits, which costs work, not phrases.
    """
    bits = 1 << min(max(20, (32 * frequent.count()).bit_length()), MOST_BITS.bit_length() - 1)
    at = F.col("key") % bits + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    held = np.zeros(bits // 8, np.uint8)
    for row in parts.toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)
        held[(row["part"] - 1) * len(part) : row["part"] * len(part)] = part
    return held


def _keep(extend: bool, frequent) -> Callable:
    """Each block with the occurrences of phrases in the broadcast ``key_filter`` only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = frequent.value
        for row in _rows(batches):
            step = Step(row, extend)
            at = (step.keys % np.uint64(8 * len(held))).astype(np.int64)
            kept = np.flatnonzero(held[at >> 3] >> (at & 7).astype(np.uint8) & 1)
            number = np.zeros(len(step.keys) + 1, np.int32)
            number[kept + 1] = np.arange(1, len(kept) + 1)
            yield relation(row["lang"], step.texts(kept), number[step.starts])

    return run


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each phrase starts in each block."""
    for row in _rows(batches):
        phrases, starts = unpacked(row["held"])
        n = pa.array(np.bincount(starts, minlength=len(phrases) + 1)[1:])
        yield pa.RecordBatch.from_arrays([pa.repeat(row["lang"], len(phrases)), phrases, n], names=["lang", "phrase", "n"])


def frequent_phrases(docs: DataFrame, least: int, longest: int, block: int, space: Workspace) -> tuple[DataFrame, DataFrame]:
    """All phrases (lang, phrase, words, n) of up to ``longest`` words with ``least`` occurrences
    or more, and the number of words of each language (lang, n)."""
    blocks = space.write(docs.select("lang", "text").mapInArrow(_words(block), RELATION), "words")
    sizes = blocks.groupBy("lang").agg(F.sum("size").alias("n"))
    found = []
    for words in range(1, longest + 1):
        extend = words > 1
        groups = blocks.mapInArrow(_groups(extend), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        frequent = key_filter(space.write(groups.filter(F.col("n") >= least).select("key"), f"keys-{words}"))
        shared = docs.sparkSession.sparkContext.broadcast(frequent)
        blocks = space.write(blocks.mapInArrow(_keep(extend, shared), RELATION), f"occurrences-{words}")
        counts = blocks.select("lang", "held").mapInArrow(_counts, "lang string, phrase string, n long")
        counts = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
        found.append(space.write(counts, f"frequent-{words}").select("lang", "phrase", F.lit(words).alias("words"), "n"))
    every = found[0]
    for frequent in found[1:]:
        every = every.union(frequent)
    return every, sizes


def _part(start: int | F.Column, length: F.Column) -> F.Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def with_weakest_cut(frequent: DataFrame) -> DataFrame:
    """Phrases of several words with the counts of their two parts (l, r) where they are cut
    so that floor(2000000 * a / (l + r)) is least; ties to the shortest first part."""
    cuts = frequent.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("*", _part(1, F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    parts = frequent.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    cuts = cuts.join(parts, ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
    # decimals, as the product may pass 64 bits
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000BD) div (cast(l as decimal(20, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "words", "a").agg(weakest).select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def without_fragments(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop phrases that mostly (``percent`` % of the time or more) occur inside one longer candidate."""
    inner = candidates.filter("words > 2").select("lang", "phrase", "words", "a", F.explode(F.expr("sequence(2, words - 1)")).alias("length"))
    inner = inner.select("*", F.explode(F.expr("sequence(1, words - length + 1)")).alias("start"))
    inner = inner.select("lang", _part(F.col("start"), F.col("length")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    mostly = F.expr(f"cast(within as decimal(20, 0)) * 100 >= cast(a as decimal(20, 0)) * {percent}")
    return candidates.join(inner, ["lang", "phrase"], "left").filter(~F.coalesce(mostly, F.lit(False))).drop("within")


def mine_phrases(docs: DataFrame, least: int = 30, longest: int = 4, inside: int = 80, top: int = 2000, block: int = BLOCK_BYTES,
                 lang_col: str = "lang", text_col: str = "text", space: Workspace | None = None) -> DataFrame:
    """The strongest phrases of two to ``longest`` words of each language.

    A-Z is lower-cased.  Sentence marks and line ends cut texts into pieces;
    words are what blanks and tabs separate in them.  Phrases with ``least`` or
    more occurrences, overlapping ones included, are candidates.  Those that lie
    inside a longer candidate ``inside`` % of the time are left out.

    Returns each language's first ``top`` by score, then count, then phrase:
    lang, rank, phrase, a (its count), l and r (counts of its two parts at the
    weakest cut), n (words of the language) and score.  A null language is
    ``und``; null and empty texts have no words; repeated rows count as often
    as they occur.  Other columns are ignored; an empty table gives an empty
    result.  ``block`` is about how many bytes of text a task works on at once.
    """
    space = space or Workspace(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    frequent, sizes = frequent_phrases(rows.filter("text is not null"), least, longest, block, space)
    candidates = space.write(with_weakest_cut(frequent), "candidates")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = without_fragments(candidates, inside).withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents."""
    return mine_phrases(spark.read.parquet(f"{root}/documents.parquet"))
