"""Words and word shingles of Arrow text columns, hashed in bulk.

A word is a maximal run of characters other than the six ASCII blanks
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """All words of a text column in order, and each text's number of words (null: none)."""
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(texts)), lengths)
    counts = np.bincount(row[filled.to_numpy(zero_copy_only=False)], minlength=len(texts))
    return words.filter(filled), counts


def text_slices(texts: pa.Array, size: int = 1 << 20) -> Iterator[pa.Array]:
    """The column in consecutive slices of about ``size`` bytes of text (a longer text is
    a slice of its own), so that work on words needs memory by bytes and not by rows."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    edges = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    for lo, hi in zip(edges, edges[1:]):
        if hi > lo:
            yield texts.slice(lo, hi - lo)


def encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words (Python strings) and each word's index among them."""
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return distinct, encoded.indices.to_numpy(zero_copy_only=False)


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word; only distinct words are hashed one by one."""
    if not len(words):
        return np.empty(0, np.uint64)
    distinct, index = encode_words(words)
    return hash_array(distinct, categorize=False)[index]


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out = out * MULTIPLIER + hashes[j : j + n]
    return mix(out)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer than ``size`` words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    words, counts = split_words(texts)
    hashes = hash_words(words)
    runs = rolling(hashes, size)
    sets, start = [], 0
    for n in counts.tolist():
        if n >= size:
            sets.append(np.unique(runs[start : start + n - size + 1]))
        elif n:
            sets.append(rolling(np.append(hashes[start : start + n], np.uint64(n)), n + 1))
        else:
            sets.append(np.empty(0, np.uint64))
        start += n
    return sets
