"""Similarity join of documents on the Jaccard overlap of their word shingles.

Documents with equal shingle sets form one class and are compared once.
Min-hash keys (three minima each) bring similar classes together: two sets at
the threshold share none of the 20 keys with a probability below one in a
million, and far below that as they get closer.  Wherever classes meet, a
signature tree joins them: leaves hold a document's shingle bitmap, inner
nodes the OR of their children's bitmaps and the range of their set sizes, and
the tree is traversed against itself, leaving out every pair of nodes whose
largest possible overlap is too small.  What passes is compared exactly on the
whole shingle sets.

Links are followed on the way: once two nodes lie wholly in one component,
their pairs are skipped.  A group of n near copies thus takes about n
comparisons, and no pair list is ever written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobcast.llm.components import connected_components
from jobcast.llm.groups import by_blocks, sorted_groups
from jobcast.llm.words import mix, shingle_sets
from jobcast.workspace import Workspace

KEYS, MINIMA = 20, 3
FANOUT = 4
#: Rows of one group that a task takes at once: bitmaps are small, whole texts are not.
BITMAP_ROWS, TEXT_ROWS = 30_000, 6_000


class Node:
    """Bitmap and size range of some documents; a leaf holds one document."""

    __slots__ = ("low", "high", "bits", "width", "spare", "children", "item", "whole")

    def __init__(self, low, high, bits, width, spare, children=(), item=-1):
        self.low, self.high, self.bits, self.width, self.spare = low, high, bits, width, spare
        self.children, self.item, self.whole = children, item, not children


def fold(bits: int, width: int, to: int) -> int:
    """Narrow a bitmap to ``to`` bits; both widths are powers of two."""
    while width > to:
        width //= 2
        bits = (bits >> width) | (bits & ((1 << width) - 1))
    return bits


def leaf(size: int, bits: int, width: int, item: int) -> Node:
    return Node(size, size, bits, width, size - bits.bit_count(), item=item)


def parent(children: list[Node]) -> Node:
    width = min(c.width for c in children)
    folded = [fold(c.bits, c.width, width) for c in children]
    bits = 0
    for b in folded:
        bits |= b
    # a node's spare is how many shingles one document may have beyond its set bits
    spare = max(c.spare if c.width == width else c.high for c in children)
    return Node(min(c.low for c in children), max(c.high for c in children), bits, width, spare, tuple(children))


def may_overlap(a: Node, b: Node, percent: int) -> bool:
    """Whether any document of ``a`` can be similar enough to any of ``b``."""
    if 100 * a.high < percent * b.low or 100 * b.high < percent * a.low:
        return False
    width = min(a.width, b.width)
    spare = min(n.spare for n in (a, b) if n.width == width)
    shared = (fold(a.bits, a.width, width) & fold(b.bits, b.width, width)).bit_count() + spare
    return (100 + percent) * min(shared, a.high, b.high) >= percent * (a.low + b.low)


class Sets:
    """Union-find over the documents of one task."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def find(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.up[max(i, j)] = min(i, j)


def one_component(node: Node, sets: Sets) -> int | None:
    """The component that holds all of ``node``, if one does."""
    if not node.whole:
        roots = {one_component(c, sets) for c in node.children}
        if len(roots) > 1 or None in roots:
            return None
        node.whole, node.item = True, roots.pop()
    return sets.find(node.item)


def tree_components(leaves: list[Node], percent: int, similar: Callable[[int, int], bool]) -> Sets:
    """Join the documents with each other: items are linked where ``similar`` holds."""
    sets = Sets(len(leaves))
    level = sorted(leaves, key=lambda n: (n.low, n.bits))
    while len(level) > 1:
        level = [parent(level[i : i + FANOUT]) for i in range(0, len(level), FANOUT)]
    todo = [(level[0], level[0])]
    while todo:
        a, b = todo.pop()
        root = one_component(a, sets)
        if root is not None and root == one_component(b, sets):
            continue
        if a is b:
            todo += [(x, y) for i, x in enumerate(a.children) for y in a.children[:i]]
            todo += [(x, x) for x in a.children if x.children]
        elif may_overlap(a, b, percent):
            if not a.children and not b.children:
                if similar(a.item, b.item):
                    sets.join(a.item, b.item)
            elif b.children and (not a.children or b.high - b.low >= a.high - a.low):
                todo += [(a, y) for y in b.children]
            else:
                todo += [(x, b) for x in a.children]
    return sets


def bitmap(shingles: np.ndarray) -> tuple[bytes, int]:
    """Bitmap of a shingle set, at least twice as wide as the set is large."""
    width = max(64, 1 << int(2 * len(shingles) - 1).bit_length())
    flags = np.zeros(width, bool)
    flags[(shingles >> np.uint64(20)) & np.uint64(width - 1)] = True
    return np.packbits(flags, bitorder="little").tobytes(), width


def _signatures(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    seeds = mix(np.arange(1, KEYS * MINIMA + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = shingle_sets(batch.column("text"), size)
                counts = np.array([len(s) for s in sets], np.int64)
                filled = np.flatnonzero(counts)
                keys = np.zeros((len(sets), KEYS), np.int64)
                classes = np.zeros(len(sets), np.int64)
                if len(filled):
                    flat = np.concatenate(sets)
                    starts = (np.cumsum(counts) - counts)[filled]
                    for k in range(KEYS):
                        key = np.full(len(filled), k, np.uint64)
                        for seed in seeds[k * MINIMA : (k + 1) * MINIMA]:
                            hashed = (flat ^ (flat >> np.uint64(29))) * seed
                            key = mix(key * np.uint64(31) + np.minimum.reduceat(hashed, starts))
                        keys[filled, k] = key.view(np.int64)
                    total = np.add.reduceat(mix(flat), starts) + counts[filled].astype(np.uint64)
                    classes[filled] = mix(total).view(np.int64)
                bits = [bitmap(s)[0] if len(s) else None for s in sets]
                offsets = np.arange(0, keys.size + 1, KEYS, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text_hash"), pa.array(counts), pa.array(classes),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel())), pa.array(bits, pa.binary())],
                    names=["doc_id", "text_hash", "n_shingles", "class", "keys", "bits"],
                )

    return run


def _links(nodes: list[int], sets: Sets) -> tuple[list[int], list[int]]:
    pairs = [(n, nodes[r]) for i, n in enumerate(nodes) if (r := sets.find(i)) != i]
    return [p[0] for p in pairs], [p[1] for p in pairs]


def _candidate_links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between classes whose bitmaps allow the overlap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for group in sorted_groups(batches, 2):
            nodes, sizes, bits = (group.column(c).to_pylist() for c in ("class", "n_shingles", "bits"))
            leaves = [leaf(n, int.from_bytes(x, "little"), 8 * len(x), i) for i, (n, x) in enumerate(zip(sizes, bits))]
            left, right = _links(nodes, tree_components(leaves, percent, lambda i, j: True))
            a += left
            b += right
            if len(a) > 10_000:
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})
                a, b = [], []
        yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _exact_links(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between classes whose whole shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 2):
            nodes = group.column("class").to_pylist()
            shingles = [s for chunk in group.column("text").chunks for s in shingle_sets(chunk, size)]
            leaves = []
            for i, s in enumerate(shingles):
                bits, width = bitmap(s)
                leaves.append(leaf(len(s), int.from_bytes(bits, "little"), width, i))

            def similar(i: int, j: int) -> bool:
                x, y = shingles[i], shingles[j]
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                both = int(np.count_nonzero(x[at] == y))
                return 100 * both >= percent * (len(x) + len(y) - both)

            a, b = _links(nodes, tree_components(leaves, percent, similar))
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _grouped(rows: DataFrame, key: str) -> DataFrame:
    return rows.repartition(key, "part").sortWithinPartitions(key, "part")


def shingle_components(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text", space: Workspace | None = None) -> DataFrame:
    """Group documents by links of at least ``percent`` % Jaccard similarity.

    Returns one row per input row: doc_id, text_hash, n_shingles (size of its
    set of distinct ``size``-word shingles, A-Z lower-cased), component_id
    (smallest doc_id reachable by links, its own included) and component, which
    tells groups apart whatever their ids (null for texts without words).

    A text with fewer than ``size`` words has one shingle, its whole word
    sequence.  Null, empty and blank texts have none, link with nothing and
    are their own component.  Rows that repeat, also under one doc_id, count as
    linked copies; null doc_ids take part but never name a component that has
    another id.  Other columns of ``docs`` are ignored; an empty table gives an
    empty result.
    """
    space = space or Workspace(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("text_hash"))
    signed = space.write(
        texts.mapInArrow(_signatures(size), "doc_id long, text_hash long, n_shingles long, class long, "
                                            "keys array<long>, bits binary"), "signatures")
    filled = signed.filter("n_shingles > 0")
    classes = filled.groupBy("class").agg(F.min("doc_id").alias("first_id"), F.min("text_hash").alias("text_hash"))
    classes = space.write(classes, "classes")

    # one row per class and key, where several classes share the key
    signature = filled.dropDuplicates(["class"]).select("class", "n_shingles", "bits", "keys")
    meeting = signature.select("class", F.explode("keys").alias("key"))
    meeting = by_blocks(meeting, "key", "class", BITMAP_ROWS)
    # several keys often bring the same classes together: one of them is enough
    member = F.xxhash64("class").cast("decimal(38,0)")
    once = meeting.groupBy("key", "part").agg(F.sum(member).alias("members"), F.count("*").alias("n"))
    once = once.groupBy("members", "n").agg(F.min(F.struct("key", "part")).alias("k")).select("k.key", "k.part")
    met = meeting.join(once, ["key", "part"], "left_semi")
    met = met.join(signature.select("class", "n_shingles", "bits"), "class").select("key", "part", "class", "n_shingles", "bits")
    candidates = connected_components(
        _grouped(met, "key").mapInArrow(_candidate_links(percent), "a long, b long"), space, "candidates")

    # whole texts only for classes that have a candidate
    grouped = candidates.union(candidates.select("component", "component")).distinct().toDF("class", "component")
    wanted = space.write(grouped.join(classes, "class").select("text_hash", "class", "component"), "wanted")
    whole = texts.join(wanted.select("text_hash"), "text_hash", "left_semi")
    whole = whole.groupBy("text_hash").agg(F.first("text").alias("text")).join(wanted, "text_hash")
    whole = by_blocks(whole.select("component", "class", "text"), "component", "class", TEXT_ROWS)
    exact = _grouped(whole.select("component", "part", "class", "text"), "component")
    linked = connected_components(exact.mapInArrow(_exact_links(size, percent), "a long, b long"), space, "exact")

    named = classes.join(linked.withColumnRenamed("node", "class"), "class", "left")
    named = named.select("class", "first_id", F.coalesce("component", "class").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = space.write(named.join(smallest, "component").select("class", "component", "component_id"), "named")
    out = signed.join(named, "class", "left")
    smallest_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "text_hash", "n_shingles", smallest_id.alias("component_id"), "component")


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                            text_col: str = "text", space: Workspace | None = None) -> DataFrame:
    """Keep one row of every group that ``shingle_components`` finds: the one with
    the smallest id (then hash of its text, then hash of the row).

    Rows without words are in no group and all stay.  Different texts under one
    id, or without an id, are different documents.  Columns are those of
    ``docs``, whatever their names.
    """
    groups = shingle_components(docs, size, percent, id_col, text_col, space)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    kept = groups.filter("n_shingles > 0").groupBy("component").agg(F.min(order).alias("k"))
    blank = groups.filter("n_shingles = 0").select("doc_id", "text_hash", F.lit(True).alias("blank")).distinct()
    kept = kept.select("k.doc_id", "k.text_hash", F.lit(False).alias("blank")).union(blank)
    kept = kept.withColumnsRenamed({"doc_id": "kept_id", "text_hash": "kept_hash"})
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("hash"))
    rows = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("hash") == F.col("kept_hash")))
    turn = F.row_number().over(Window.partitionBy("id", "hash").orderBy(F.xxhash64("row")))
    return rows.withColumn("turn", turn).filter("blank or turn = 1").select("row.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shingle-set size and near-duplicate group of every document (4 words, 85 %)."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return shingle_components(docs, size=4, percent=85).select("doc_id", "n_shingles", "component_id")
