"""Ranked lexical search: the documents that match each item's terms best, as blocked matrix products.

Terms are runs of ASCII letters and digits and of any characters beyond ASCII, A-Z
in lower case. A term counts more the fewer documents hold it, and the more often
it occurs in a document, measured against the document's length. All of it is in
whole numbers:

* ``weight = floor(1000 ln((2N + 2) / (2 df + 1)))``, of ``N`` documents with terms, ``df`` of which hold the term;
* ``length = 10 + 90 n N div L``, for ``n`` terms in the document and ``L`` in all;
* ``impact = 10^9 tf div (1000 tf + 8 length)``, for ``tf`` occurrences in the document.

A document's score for an item is the sum of ``weight * impact`` over the item's terms.

1. One pass over the texts finds the items' terms in every document and saves, for
   each document, its length and the numbers and counts of these terms. ``N``, ``L``
   and ``df`` are summed up from that.
2. Documents are taken in tiles. A tile's impacts form a dense matrix, one row for
   each term of a block of items, and the items' weights another; their product
   holds all scores. An impact is below 10^6 and a weight below 10^5, so sums over
   ``TERM_TILE`` terms stay below 2^53 and are exact in floating point.
3. Each task keeps the best documents of every item so far. A tile passes on what
   reaches the last of them, ties included, so equal scores are settled by id.

Items are read to the driver in parts of at most ``PART_TERMS`` terms (or one item),
each of which takes one pass. A part of a million terms holds tens of thousands of items.

Edge cases: items and documents without terms, or null, match nothing; rows without
an id count in the statistics but aren't found; an item or a document that occurs
twice is searched for, or found, twice; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.words import slices, text_bytes
from storepulse.session import materialize
from storepulse.sources import tables

TOP = 10
PART_TERMS = 1_000_000
ITEM_BLOCK = 256
TERM_TILE = 4096
DOCUMENT_TILE = 1024

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IN_TERM = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of all texts in order, and where each text's terms begin."""
    data, at = text_bytes(texts)
    data = _LOWER[data]
    inside = _IN_TERM[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = at[1:-1][at[1:-1] < len(data)]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    kept = np.append(0, np.cumsum(inside))
    offsets = np.append(kept[start], kept[-1])
    terms = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return terms, np.searchsorted(start, at)


@dataclass
class Items:
    """A part of the items: their ids, the distinct terms of all, and which item (row) has which term (column)."""

    ids: pa.Array
    vocabulary: pa.Array
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> Items:
        terms, first = split_terms(texts)
        coded = terms.dictionary_encode()
        size = max(1, len(coded.dictionary))
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        cells = np.unique(owner * size + coded.indices.to_numpy())
        return cls(ids, coded.dictionary, cells // size, cells % size)


def item_parts(items: DataFrame, most_terms: int = PART_TERMS) -> Iterator[Items]:
    """The items in parts whose texts together have at most ``most_terms`` terms."""
    kind = pa.int64() if dict(items.dtypes)["item_id"] in ("bigint", "int") else pa.string()
    part, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        found = len(split_terms(pa.array([row.text], pa.string()))[0])
        if part and size + found > most_terms:
            yield Items.of(pa.array([r.item_id for r in part], kind), pa.array([r.text for r in part], pa.string()))
            part, size = [], 0
        if found:
            part, size = [*part, row], size + found
    if part:
        yield Items.of(pa.array([r.item_id for r in part], kind), pa.array([r.text for r in part], pa.string()))


def _find_terms(vocabulary: pa.Array):
    """For each document its number of terms, and which terms of ``vocabulary`` it has how often."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                terms, first = split_terms(part.column("text"))
                number = pc.fill_null(pc.index_in(terms, value_set=vocabulary), -1).to_numpy()
                owner = np.repeat(np.arange(part.num_rows), np.diff(first))
                cells, counts = np.unique((owner * len(vocabulary) + number)[number >= 0], return_counts=True)
                edges = pa.array(np.searchsorted(cells, np.arange(part.num_rows + 1) * len(vocabulary)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(edges, pa.array(cells % len(vocabulary), pa.int32())),
                     pa.ListArray.from_arrays(edges, pa.array(counts, pa.int64()))], ["doc_id", "length", "terms", "counts"])

    return find


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """Impact of each term that occurs ``counts`` times in a document of ``lengths`` terms."""
    # In Python's integers, since the product may pass 64 bits.
    sizes = np.array([10 + 90 * n * documents // all_terms for n in lengths.tolist()], np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 8 * sizes)


def best_of(items: np.ndarray, ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """The ``top`` highest scores of each item, equal ones by smaller id, in that order."""
    order = np.lexsort((ids, -scores, items))
    items, ids, scores = items[order], ids[order], scores[order]
    place = np.arange(len(items)) - np.searchsorted(items, items)
    return items[place < top], ids[place < top], scores[place < top]


def tile_scores(wanted: Items, weights: np.ndarray, first: int, last: int, owner: np.ndarray, terms: np.ndarray,
                impact: np.ndarray, documents: int) -> np.ndarray:
    """Scores of the items ``first`` to ``last`` (rows) for a tile of documents (columns)."""
    a, b = np.searchsorted(wanted.rows, [first, last])
    rows, columns = wanted.rows[a:b] - first, wanted.columns[a:b]
    vocabulary = np.unique(columns)
    scores = np.zeros((last - first, documents), np.int64)
    for at in range(0, len(vocabulary), TERM_TILE):
        part = vocabulary[at:at + TERM_TILE]
        place = np.full(len(weights), -1)
        place[part] = np.arange(len(part))
        of_items, of_documents = np.zeros((last - first, len(part))), np.zeros((len(part), documents))
        used = place[columns] >= 0
        of_items[rows[used], place[columns[used]]] = weights[columns[used]]
        used = place[terms] >= 0
        of_documents[place[terms[used]], owner[used]] = impact[used]
        scores += (of_items @ of_documents).astype(np.int64)
    return scores


def _rank(wanted: Items, weights: np.ndarray, documents: int, all_terms: int, top: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        least = np.ones(len(wanted.ids), np.int64)  # what a document must reach to be among an item's best
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENT_TILE):
                tile = batch.slice(at, DOCUMENT_TILE)
                ids, size = tile.column("doc_id").to_numpy(), tile.num_rows
                lists = tile.column("terms")
                owner = np.repeat(np.arange(size), np.diff(lists.offsets.to_numpy()))
                terms, counts = lists.flatten().to_numpy(), tile.column("counts").flatten().to_numpy()
                impact = impacts(counts, tile.column("length").to_numpy()[owner], documents, all_terms)
                found = [best]
                for first in range(0, len(wanted.ids), ITEM_BLOCK):
                    last = min(first + ITEM_BLOCK, len(wanted.ids))
                    scores = tile_scores(wanted, weights, first, last, owner, terms, impact, size)
                    enough = least[first:last]
                    if size > top:
                        enough = np.maximum(enough, np.partition(scores, size - top, axis=1)[:, size - top])
                    item, document = np.nonzero(scores >= enough[:, None])
                    found.append((item + first, ids[document], scores[item, document]))
                best = best_of(*map(np.concatenate, zip(*found)), top)
                full = np.flatnonzero(np.arange(len(best[0])) - np.searchsorted(best[0], best[0]) == top - 1)
                least[best[0][full]] = best[2][full]
        yield pa.RecordBatch.from_arrays([pa.array(best[0]), wanted.ids.take(pa.array(best[0])), pa.array(best[1]), pa.array(best[2])],
                                         ["item", "item_id", "doc_id", "score"])

    return rank


def search(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``top`` documents with the highest positive scores for each item."""
    kind = "long" if dict(items.dtypes)["item_id"] in ("bigint", "int") else "string"
    schema = f"item long, item_id {kind}, doc_id long, score long"
    passes = [documents.sparkSession.createDataFrame([], schema).withColumn("part", F.lit(0))]
    for number, wanted in enumerate(item_parts(items)):
        found = materialize(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _find_terms(wanted.vocabulary), "doc_id long, length long, terms array<int>, counts array<long>").where("length > 0"), "item-terms")
        size, all_terms = found.agg(F.count(F.lit(1)), F.sum("length")).first()
        held = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).toArrow()
        weights = np.zeros(len(wanted.vocabulary))
        weights[held.column("term").to_numpy()] = [math.floor(1000 * math.log((2 * size + 2) / (2 * n + 1))) for n in held.column("n").to_pylist()]
        ranked = found.where("doc_id is not null and size(terms) > 0").mapInArrow(_rank(wanted, weights, size, all_terms, top), schema)
        passes.append(ranked.withColumn("part", F.lit(number)))
    best = Window.partitionBy("part", "item").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.union, passes).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 documents of all ``documents`` that match each item of ``benchmark`` best."""
    return search(tables.load(spark, tables_dir, "documents"), tables.load(spark, tables_dir, "benchmark"))
