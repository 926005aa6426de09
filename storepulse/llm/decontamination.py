"""Finding benchmark items inside documents with SimHash windows.

A document is read through windows of as many words as an item has; a document
with fewer words is one window. Windows get a 64-bit SimHash fingerprint of their word shingles. The items' fingerprints
are indexed by blocks of bits: two fingerprints that differ in at most
``RADIUS`` bits differ in at most ``RADIUS // BLOCKS`` bits in one block at
least, so looking up each block's near values misses none of them. Candidates
are confirmed by the exact weighted similarity of their shingles (the sum of
the smaller counts over the sum of the larger ones).

A window can only be similar enough if enough of its shingles occur in some
item; others are passed over before they are fingerprinted, which loses no
match and leaves little to do in clean texts.

Items are read to the driver in parts of at most ``ITEMS_AT_ONCE``; every part
takes one pass over the documents, whose matches are saved before the next is read.

Edge cases: an item without an id is found like any other, with a null id; items and documents without words match nothing; an item of fewer
than five words is one shingle and must occur as it is; capital and small letters are the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.rows import row_texts, without_rows
from storepulse.llm.words import Words, run_hashes, slices, split_words
from storepulse.session import materialize
from storepulse.sources import tables

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 19
BLOCKS = 5
ITEMS_AT_ONCE = 5000
_HASH_BITS = 20


def fingerprints(shingles: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingle hashes: each bit is the majority of the row's bits there."""
    ones = np.zeros((len(shingles), 64), np.int32)
    for column in shingles.T:
        ones += np.unpackbits(np.ascontiguousarray(column)[:, None].view(np.uint8), axis=1)
    return np.packbits(2 * ones > shingles.shape[1], axis=1).view(np.uint64)[:, 0]


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of smaller over sum of larger counts of the hashes in two arrays."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = np.bincount(at[:len(a)], minlength=len(values)), np.bincount(at[len(a):], minlength=len(values))
    return np.minimum(one, two).sum() / np.maximum(one, two).sum()


class HammingIndex:
    """Fingerprints by blocks of bits; ``near`` finds all within ``radius`` of a query."""

    def __init__(self, prints: np.ndarray, radius: int = RADIUS, blocks: int = BLOCKS):
        self.prints, self.radius = prints, radius
        edges = np.linspace(0, 64, blocks + 1).astype(int)
        self.blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(edges, edges[1:])]
        self.tables = []
        for shift, mask in self.blocks:
            values = np.arange(int(mask) + 1, dtype=np.uint64)
            apart = np.bitwise_count(values[:, None] ^ ((prints >> shift) & mask)[None])
            self.tables.append(np.packbits(apart <= radius // blocks, axis=1))

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, fingerprint) of positions that differ in at most ``radius`` bits."""
        some = reduce(np.bitwise_or, (t[((queries >> shift) & mask).astype(int)]
                                      for t, (shift, mask) in zip(self.tables, self.blocks)))
        query, item = np.nonzero(np.unpackbits(some, axis=1, count=len(self.prints)))
        close = np.bitwise_count(queries[query] ^ self.prints[item]) <= self.radius
        return query[close], item[close]


class ItemIndex:
    """Items of equal shingle length: their shingles, sizes, and fingerprints by size."""

    def __init__(self, ids: list[int], items: list[np.ndarray], shingle: int):
        self.shingle = shingle
        self.by_size = {}
        hashes = [run_hashes(words, shingle) for words in items]
        for size in sorted({len(h) for h in hashes}):
            same = [i for i, h in enumerate(hashes) if len(h) == size]
            shingles = np.stack([hashes[i] for i in same])
            self.by_size[size] = ([ids[i] for i in same], shingles, HammingIndex(fingerprints(shingles)))
        self.known = np.unique(np.concatenate(hashes))
        self.maybe = np.zeros(1 << _HASH_BITS, bool)
        self.maybe[self.known >> np.uint64(64 - _HASH_BITS)] = True

    def find(self, words: Words, similarity: float) -> Iterator[tuple[int, int, int, int, float]]:
        """``(text, item, first word, words, similarity)`` of the windows that match an item."""
        shingles = run_hashes(words.hashes, self.shingle)
        hits = np.flatnonzero(self.maybe[shingles >> np.uint64(64 - _HASH_BITS)])
        hits = hits[np.isin(shingles[hits], self.known)]
        if not len(hits):
            return
        owner = words.owner()
        texts = np.unique(owner[hits])
        first, length = words.first[texts], words.counts()[texts] - self.shingle + 1
        known = np.searchsorted(hits, first + length) - np.searchsorted(hits, first)
        for size, (ids, items, index) in self.by_size.items():
            # Windows start up to ``size`` shingles before a hit; count the hits in each.
            starts = np.unique((hits[:, None] - np.arange(size)).reshape(-1))
            starts = starts[(starts >= 0) & (starts + size + self.shingle - 1 <= len(owner))]
            enough = np.searchsorted(hits, starts + size) - np.searchsorted(hits, starts) >= similarity * size - 1e-9
            starts = starts[enough & (owner[starts] == owner[starts + size + self.shingle - 2])]
            short = (length < size) & (known >= similarity * size - 1e-9)
            for count, begin in [(size, starts), *((n, first[short & (length == n)]) for n in np.unique(length[short]).tolist())]:
                for at in range(0, len(begin), 10_000):
                    part = begin[at:at + 10_000]
                    windows = shingles[part[:, None] + np.arange(count)]
                    for window, item in zip(*index.near(fingerprints(windows))):
                        alike = weighted_similarity(windows[window], items[item])
                        if alike >= similarity - 1e-9:
                            yield int(owner[part[window]]), ids[item], int(part[window]), count + self.shingle - 1, alike


def find_items(documents: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Matches ``(doc_id, item_id, first_word, n_words, similarity)`` of ``items`` in whole documents.

    For each document and item the most similar window is returned, the first of several.
    """
    kind = dict(documents.dtypes)["doc_id"]
    schema = f"doc_id {kind}, item_id long, first_word long, n_words long, similarity double"
    rows = items.select("item_id", "text").toLocalIterator()
    passes = [documents.sparkSession.createDataFrame([], schema)]
    while part := list(islice(rows, ITEMS_AT_ONCE)):
        words = split_words(pc.utf8_lower(pa.array([text for _, text in part], pa.string())))
        found = [(i, words.hashes[a:b]) for (i, _), a, b in zip(part, words.first, words.first[1:]) if b > a]
        groups = {min(SHINGLE, len(w)) for _, w in found}
        indexes = [ItemIndex(*map(list, zip(*((i, w) for i, w in found if min(SHINGLE, len(w)) == k))), k) for k in sorted(groups)]
        passes.append(materialize(documents.select("doc_id", "text").mapInArrow(_finder(indexes, similarity), schema), "item-matches"))
    return reduce(DataFrame.unionByName, passes)


def _finder(indexes: list[ItemIndex], similarity: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(pc.utf8_lower(part.column("text")))
                best = {}
                for index in indexes:
                    for text, item, start, size, alike in index.find(words, similarity):
                        if alike > best.get((text, item), (0,))[0]:
                            best[text, item] = (alike, start - int(words.first[text]), size)
                if best:
                    texts, items = map(list, zip(*best))
                    alike, start, size = map(list, zip(*best.values()))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(texts)), pa.array(items, pa.int64()), pa.array(start, pa.int64()),
                         pa.array(size, pa.int64()), pa.array(alike, pa.float64())],
                        ["doc_id", "item_id", "first_word", "n_words", "similarity"])

    return find


def decontaminate(documents: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    return without_rows(documents, find_items(row_texts(documents), items, similarity))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each of ``documents`` whether it holds items of ``benchmark``, which ones, and the highest similarity."""
    documents = tables.load(spark, tables_dir, "documents")
    found = (find_items(documents, tables.load(spark, tables_dir, "benchmark")).groupBy("doc_id")
             .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("similarity").alias("similarity")))
    return (documents.select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", F.col("item_ids").isNotNull().alias("contaminated"),
                    F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
                    F.coalesce("similarity", F.lit(0.0)).alias("similarity")))
