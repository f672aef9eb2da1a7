"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over the words and word stems that labelled examples tie to one of
the labels (chi-square over a bounded sample of them; document frequencies are
counted over the whole corpus).  The examples form an inverted index in blocks
of similar examples, with each word's largest weight per block.  A query adds
up these maxima to bound every block, visits blocks from the highest bound
down, and stops once no block left can hold a nearer example, so its nearest
neighbours are exact.

Neighbours vote by squared cosine, against the share of toxic examples among
those that hold no such word.  The votes make the score; the neighbours are its
evidence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcast.llm.language import remainder
from jobcast.llm.words import shingle_sets, split_words, text_slices
from jobcast.workspace import Workspace

EDGES = ".,;:!?\"'()[]{}<>*_|#$%&~/-"
#: Letters of word stems: inflected forms of a word share them.
STEMS = (3, 4, 5, 6, 7)
#: Examples in a block of the index.
BLOCK = 64


def terms(texts: pa.Array) -> tuple[list[pa.Array], np.ndarray, np.ndarray]:
    """The words of some texts: their distinct forms, each as the terms it stands
    for (the plain word and its stems), and row and form of every word."""
    words, counts = split_words(texts)
    encoded = words.dictionary_encode()
    plain = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), characters=EDGES)
    stems = [pc.binary_join_element_wise(pc.utf8_slice_codeunits(plain, 0, n), "", "-") for n in STEMS]
    form = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    return [plain, *stems], np.repeat(np.arange(len(counts)), counts), form


@dataclass
class Vocabulary:
    words: pa.Array
    idf: np.ndarray

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, word, times) for words of the vocabulary, by row."""
        kinds, row, form = terms(texts)
        pairs = []
        for kind in kinds:
            known = pc.fill_null(pc.index_in(kind, value_set=self.words), -1).to_numpy(zero_copy_only=False)
            hit = np.flatnonzero((known >= 0)[form]) if len(form) else form
            pairs.append(row[hit] * len(self.words) + known[form[hit]] if len(hit) else hit)
        pairs, times = np.unique(np.concatenate(pairs), return_counts=True)
        size = max(len(self.words), 1)
        return pairs // size, pairs % size, times

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unit TF-IDF vectors as (row, word, weight), by row."""
        row, word, times = self.counts(texts)
        weight = (1 + np.log(times)) * self.idf[word]
        length = np.sqrt(np.bincount(row, weight**2, len(texts)))
        return row, word, weight / length[row]


class BlockMaxIndex:
    """Labelled example vectors, searched by cosine."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], labels: list[int], ids: list[int | None], words: int):
        filled = [i for i, (w, _) in enumerate(vectors) if len(w)]
        rest = [labels[i] for i, (w, _) in enumerate(vectors) if not len(w)]
        self.prior = (sum(rest) + 0.5) / (len(rest) + 1) if labels else 0.5
        # neighbours in this order share their weightiest words, which keeps block maxima tight
        filled.sort(key=lambda i: (vectors[i][0][np.argsort(-vectors[i][1], kind="stable")].tolist(), ids[i] or 0))
        self.labels = np.array([labels[i] for i in filled], np.int64)
        self.ids = [ids[i] for i in filled]
        blocks = -(-len(filled) // BLOCK)
        at = np.repeat(np.arange(len(filled)), [len(vectors[i][0]) for i in filled])
        word = np.concatenate([vectors[i][0] for i in filled]) if filled else np.empty(0, np.int64)
        weight = np.concatenate([vectors[i][1] for i in filled]) if filled else np.empty(0)
        order = np.lexsort((at, word))
        self.examples, self.weights = at[order], weight[order]
        cell = word[order] * blocks + self.examples // BLOCK
        self.starts = np.searchsorted(cell, np.arange(words * blocks + 1))
        self.most = np.zeros(words * blocks)
        np.maximum.at(self.most, cell, self.weights)
        self.most, self.blocks = self.most.reshape(words, blocks), blocks

    def nearest(self, word: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest examples with a positive cosine, and their cosines."""
        bounds = weight @ self.most[word] if self.blocks else np.empty(0)
        order = np.argsort(-bounds, kind="stable")
        found, cosines = np.empty(0, np.int64), np.empty(0)
        for block in order.tolist():
            if bounds[block] <= 0 or len(found) == k and bounds[block] < cosines[-1] - 1e-12:
                break
            scores = np.zeros(BLOCK)
            for w, q in zip(word.tolist(), weight.tolist()):
                lo, hi = self.starts[w * self.blocks + block], self.starts[w * self.blocks + block + 1]
                scores[self.examples[lo:hi] - block * BLOCK] += q * self.weights[lo:hi]
            hit = np.flatnonzero(scores)
            found, cosines = np.append(found, hit + block * BLOCK), np.append(cosines, scores[hit])
            best = np.lexsort((found, -np.round(cosines, 12)))[:k]
            found, cosines = found[best], cosines[best]
        return found, cosines


def _copy_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the smallest hash of a text's five-word shingles, which near copies mostly share."""
    for batch in batches:
        keys = [int(s[0] >> np.uint64(1)) if len(s) else 0 for s in shingle_sets(batch.column("text"), 5)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())], names=[*batch.schema.names, "copy"])


def _label_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each term occurs."""
    for batch in batches:
        kinds, row, form = terms(batch.column("text"))
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False) > 0
        for kind in kinds:
            distinct = kind.dictionary_encode()
            size = max(len(distinct.dictionary), 1)
            term = distinct.indices.to_numpy(zero_copy_only=False)[form] if len(form) else form
            pairs = np.unique(row * size + term)
            bad, good = (np.bincount((pairs % size)[x[pairs // size]], minlength=len(distinct.dictionary)) for x in (toxic, ~toxic))
            yield pa.RecordBatch.from_arrays([distinct.dictionary, pa.array(bad), pa.array(good)], names=["word", "bad", "good"])


def _document_counts(words: pa.Array) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """In how many texts each word of the vocabulary occurs."""
    vocabulary = Vocabulary(words, np.ones(len(words)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                _, word, _ = vocabulary.counts(texts)
                total += np.bincount(word, minlength=len(words))
        yield pa.RecordBatch.from_pydict({"word": words, "n": total})

    return run


def _vectors(vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, word, weight = vocabulary.vectors(batch.column("text"))
            offsets = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.ListArray.from_arrays(offsets, pa.array(word.astype(np.int64))),
                 pa.ListArray.from_arrays(offsets, pa.array(weight))], names=["doc_id", "toxic", "words", "weights"])

    return run


def without_relatives(words: list[str]) -> list[str]:
    """Keep the first of the terms that are stems of each other, so that no word counts twice."""
    kept: dict[str, str] = {}
    stems: set[str] = set()
    for word in words:
        plain = word.removesuffix("-")
        own = {plain[:n] for n in range(1, len(plain) + 1)}
        if plain not in stems and not own & kept.keys():
            kept[plain] = word
            stems |= own
    return list(kept.values())


def fit_toxicity(corpus: DataFrame, labels: DataFrame, per_label: int = 4000, most_words: int = 2000,
                 least_chi2: float = 50.0, least_lift: float = 5.0, least_texts: int = 5,
                 space: Workspace | None = None) -> tuple[Vocabulary, BlockMaxIndex]:
    """Build the vocabulary and the index of examples.

    ``labels`` has doc_id and toxic (0 or 1; rows with null are left out).
    About ``per_label`` ids of each label, those with the smallest hashes, are
    drawn before any text is read; their texts in ``corpus`` (doc_id, text)
    become examples, one of each group of near copies.  The whole ``corpus``
    gives the document frequencies of the words, of which at most ``most_words`` are kept: those in at least
    ``least_texts`` examples and ``least_lift`` times as frequent under one
    label, with the largest chi-square from ``least_chi2``.
    """
    space = space or Workspace(corpus.sparkSession)
    known = labels.filter("toxic is not null")
    sizes = {int(r["toxic"]): r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, per_label / max(sizes.get(1, 0), 1))).otherwise(
        min(1.0, per_label / max(sizes.get(0, 0), 1)))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < share)
    drawn = drawn.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    # about 2 * per_label ids at any size of the corpus, so no text has to be shuffled to meet them
    drawn = corpus.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "toxic", "text")
    drawn = drawn.mapInArrow(_copy_key, "doc_id long, toxic int, text string, copy long")
    examples = space.write(drawn.dropDuplicates(["copy", "toxic"]).drop("copy"), "examples")

    totals = examples.groupBy().agg(F.sum("toxic").alias("all_bad"), F.sum(1 - F.col("toxic")).alias("all_good"))
    counts = examples.select("toxic", "text").mapInArrow(_label_counts, "word string, bad long, good long")
    counts = counts.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    counts = counts.filter(f"bad + good >= {least_texts} and word not in ('', '-')").crossJoin(F.broadcast(totals))
    chi2 = F.expr("(all_bad + all_good) * pow(bad * (all_good - good) - good * (all_bad - bad), 2D)"
                  " / (all_bad * all_good * (bad + good) * greatest(all_bad + all_good - bad - good, 1D))")
    lift = F.expr("((bad + 0.5D) * all_good) / ((good + 0.5D) * all_bad)")
    chosen = counts.withColumn("chi2", chi2).filter((F.col("chi2") >= least_chi2) & (F.greatest(lift, 1 / lift) >= least_lift))
    best = [r[0] for r in chosen.orderBy(F.desc("chi2"), F.length("word"), "word").select("word").limit(most_words).collect()]
    words = pa.array(without_relatives(best), pa.string())

    found = corpus.select("text").mapInArrow(_document_counts(words), "word string, n long").groupBy("word").agg(F.sum("n"))
    frequency = dict(found.collect())
    rows = corpus.count()
    idf = np.array([np.log((1 + rows) / (1 + frequency.get(w, 0))) + 1 for w in words.to_pylist()])
    vocabulary = Vocabulary(words, idf)
    vectors = examples.mapInArrow(_vectors(vocabulary), "doc_id long, toxic int, words array<long>, weights array<double>").collect()
    index = BlockMaxIndex([(np.array(r["words"], np.int64), np.array(r["weights"])) for r in vectors],
                          [r["toxic"] for r in vectors], [r["doc_id"] for r in vectors], len(words))
    return vocabulary, index


def _score(model, neighbours: int, doubt: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, index = model.value
        for whole in batches:
            at = 0
            for texts in text_slices(whole.column("text")):
                batch = whole.slice(at, len(texts))
                at += len(texts)
                row, word, weight = vocabulary.vectors(texts)
                edges = np.searchsorted(row, np.arange(batch.num_rows + 1)).tolist()
                scores, evidence = np.full(batch.num_rows, index.prior), [[]] * batch.num_rows
                for i in np.unique(row).tolist():
                    near, cosine = index.nearest(word[edges[i] : edges[i + 1]], weight[edges[i] : edges[i + 1]], neighbours)
                    votes = cosine**2
                    scores[i] = (votes @ index.labels[near] + doubt * index.prior) / (votes.sum() + doubt)
                    evidence[i] = [{"doc_id": index.ids[j], "cosine": c, "toxic": int(index.labels[j])}
                                   for j, c in zip(near[:3].tolist(), cosine.tolist())]
                kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.clip(scores, 0, 1)), pa.array(evidence, kind)],
                    names=["doc_id", "score", "evidence"])

    return run


def score_toxicity(docs: DataFrame, model: tuple[Vocabulary, BlockMaxIndex], neighbours: int = 15, doubt: float = 0.5,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts against the examples of ``fit_toxicity``.

    Returns one row per input row: doc_id, score (0 to 1, higher: likelier
    toxic) and evidence (the three nearest examples with cosine and label).
    ``doubt`` is the weight of the prior beside the neighbours' votes.  Texts
    that are null or empty, or hold no word of the vocabulary, get the prior.
    Other columns are ignored; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    evidence = "array<struct<doc_id: long, cosine: double, toxic: int>>"
    return rows.mapInArrow(_score(shared, neighbours, doubt), f"doc_id long, score double, evidence {evidence}")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; one fold in five is held out of training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(remainder("doc_id", 5) != 0)
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = fit_toxicity(docs, labels)
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
