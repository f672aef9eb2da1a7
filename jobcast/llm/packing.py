"""Packing of tokenized documents into training sequences of a fixed window.

Each document is tokenized whole and closed with an end token.  Full windows
are cut off first; the remainders are packed by minimum bin slack: every
sequence starts with the longest remainder at hand, and a subset-sum over the
remaining lengths (one bit per reachable sum) picks the multiset that fills
the window closest to its capacity.  Only while a task empties its last
remainders is one cut to close a gap, so at most one sequence of a task is
left short.

A task packs the documents it reads and needs no shuffle.  It holds a bounded
pool of remainders, never its whole input.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Remainders a task holds before it packs, and those it keeps to choose from.
POOL, KEEP = 3000, 1500
PIECE = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def fill(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, each at most as often as it is there, whose sum is closest to ``room`` from below."""
    steps, reach = [], 1
    mask = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        steps.append((length, reach))
        for _ in range(min(counts[length], room // length)):
            reach |= (reach << length) & mask
        if reach >> room:
            break
    left, picked = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        while not before >> left & 1:
            picked.append(length)
            left -= length
    return picked


class Packer:
    """Remainders waiting in one task, by length, and the pieces placed so far."""

    def __init__(self, window: int, first: int):
        self.window, self.next = window, first
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.size = 0
        self.placed: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            self._place([(doc_id, start, len(ids), ids[start : start + self.window])])
        if whole < len(ids):
            self._wait((doc_id, whole, len(ids), ids[whole:].copy()))

    def pack(self, keep: int) -> None:
        """Fill sequences until ``keep`` remainders are left."""
        while self.size > keep:
            pieces = [self._take(max(self.waiting))]
            room = self.window - len(pieces[0][3])
            for length in fill({n: len(p) for n, p in self.waiting.items()}, room):
                pieces.append(self._take(length))
                room -= length
            if room and self.size and not keep:
                doc_id, start, total, ids = self._take(min(n for n in self.waiting if n > room))
                pieces.append((doc_id, start, total, ids[:room]))
                self._wait((doc_id, start + room, total, ids[room:]))
            self._place(pieces)

    def _wait(self, piece: tuple) -> None:
        self.waiting[len(piece[3])].append(piece)
        self.size += 1

    def _take(self, length: int) -> tuple:
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length]
        self.size -= 1
        return piece

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, total, ids in pieces:
            self.placed.append((doc_id, start, total, self.next, offset, ids.tobytes()))
            offset += len(ids)
        self.next += 1

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.placed)) or [()] * 6
        self.placed = []
        kinds = [pa.int64()] * 5 + [pa.binary()]
        names = ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _pack(ranks: bytes, window: int, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(ranks)
        packer = Packer(window, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoding.encode_to_numpy(text.as_py() or "", disallowed_special=())
                packer.add(doc_id, np.append(ids, end).astype("<u4"))
                if packer.size >= POOL:
                    packer.pack(KEEP)
                if len(packer.placed) >= 2000:
                    yield packer.batch()
        packer.pack(0)
        yield packer.batch()

    return run


def pack_documents(docs: DataFrame, window: int = 1024, end: int = 0, vocabulary: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack documents into sequences of up to ``window`` tokens.

    Returns one row per piece of a document: doc_id, start (tokens of the
    document before the piece), doc_tokens (all of its tokens, the end token
    included), sequence_id, offset (of the piece in its sequence) and ids (its
    token ids, little-endian unsigned 32-bit).  Every token lies in one piece.

    ``vocabulary`` is a file of byte-pair ranks, by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names; text that
    looks like a special token is ordinary text.  Null and empty texts are a
    lone end token.  Repeated rows and null doc_ids are packed like any other;
    other columns are ignored; an empty table gives an empty result.  A rerun
    packs alike if it reads the same rows in the same order, as from files.
    """
    ranks = Path(vocabulary or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken").read_bytes()
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_pack(ranks, window, end), PIECE)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
