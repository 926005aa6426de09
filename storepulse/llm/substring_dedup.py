"""Removing passages that occur more than once in a corpus, word by word exact.

A window is ``WINDOW`` consecutive words; every word in a window whose words
also start anywhere else, in the same text or another, is removed.

1. Each window is named by the smallest hash among its runs of ``ANCHOR``
   words. Equal windows have equal names, and neighbouring windows mostly share
   theirs, so a text falls into a few snippets: maximal stretches of windows of
   one name.
2. Windows can only be equal within a name. Names with one snippet are dropped;
   of equal snippets one is kept, with their number.
3. The snippets that remain are the reference, dealt to shards by name. A
   shard's suffix automaton counts how often each stretch of words occurs in it,
   and its snippets are streamed through it to find the repeated windows.
4. The repeated stretches go back to every text with such a snippet.

A shard holds about ``SHARD_WORDS`` words. Where the different snippets of one
name alone have more than ``CROWD_WORDS`` (variants of a text that is copied
everywhere), their windows are counted by their hashes instead, which no single
task holds.

Rows are told apart by 128 bits, and so are snippets, by name and content.

Edge cases: a null text has no words; texts shorter than a window stay as they
are; texts that are nothing but repeats become empty, and their rows stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from storepulse.llm.rows import row_name
from storepulse.llm.suffix_automaton import SuffixAutomaton
from storepulse.llm.words import Words, run_hashes, slices, span_hashes, split_words
from storepulse.session import materialize
from storepulse.sources import tables

WINDOW = 35
ANCHOR = 8
SHARD_WORDS = 100_000
CROWD_WORDS = 250_000
SLICE_BYTES = 512 << 10
ROW = "struct<a: long, b: long>"


def _least(one, two, apart: int):
    """Smallest hash, and how often it occurs, over two neighbouring stretches of positions."""
    size = len(two[0]) - apart
    (a, n), (b, m) = (x[:size] for x in one), (x[apart:apart + size] for x in two)
    least = np.minimum(a, b)
    return least, n * (a == least) + m * (b == least)


def window_names(hashes: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """For each window its smallest anchor hash, and how often that occurs in the window."""
    anchor = min(ANCHOR, window)
    runs = run_hashes(hashes, anchor)
    power, reach, total, covered = (runs, np.ones(len(runs), np.int16)), 1, None, 0
    want = window - anchor + 1
    while want:
        if want & 1:
            total = power if total is None else _least(total, power, covered)
            covered += reach
        want >>= 1
        if want:
            power, reach = _least(power, power, reach), 2 * reach
    return total


def snippets(words: Words, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Start, number of windows, name and content hash of each snippet, and whether it may repeat within itself."""
    hashes, owner = words.hashes, words.owner()
    n = len(hashes) - window + 1
    if n <= 0:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64, bool))
    names, often = window_names(hashes, window)
    whole = owner[:n] == owner[window - 1:]
    new = np.append(True, (names[1:] != names[:-1]) | (owner[1:n] != owner[:n - 1]))
    start = np.flatnonzero(new & whole)
    breaks = np.append(np.flatnonzero(new | ~whole), n)
    end = breaks[np.searchsorted(breaks, start, "right")]
    repeats = np.append(0, np.cumsum(often > 1))
    # One anchor lies in at most ``window - anchor + 1`` windows, so a longer snippet holds its anchor twice.
    inner = (repeats[end] > repeats[start]) | (end - start > window - min(ANCHOR, window) + 1)
    return start, end - start, names[start], span_hashes(hashes, start, end + window - 1), inner


def _find_snippets(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                words = split_words(part.column("text"))
                start, count, name, content, inner = snippets(words, window)
                text = np.searchsorted(words.first, start, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(text)), pa.array((start - words.first[text]).astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(name.view(np.int64)), pa.array(content.view(np.int64)),
                     pa.array(inner)], ["key", "start", "windows", "name", "content", "inner"])

    return find


def _read_snippets(window: int):
    """Word hashes of the snippets listed for each text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                words, rows = split_words(part.column("text")), []
                for first, listed in zip(words.first.tolist(), part.column("listed").to_pylist()):
                    for s in listed:
                        at = first + s["start"]
                        rows.append((s["name"], s["content"], s["copies"], s["crowded"],
                                     words.hashes[at:at + s["windows"] + window - 1].tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)],
                                                     ["name", "content", "copies", "crowded", "words"])

    return read


def _stretches(repeated: np.ndarray, window: int) -> Iterator[tuple[int, int]]:
    """First and last + 1 word of each maximal run of repeated windows."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated, [0]]).astype(np.int8)))
    for a, b in edges.reshape(-1, 2).tolist():
        yield a, b + window - 1


def _match_shard(window: int):
    def match(shard: pa.Table) -> pa.Table:
        sequences = [np.frombuffer(w.as_buffer(), np.uint64).tolist() for w in shard.column("words")]
        automaton = SuffixAutomaton(sequences, shard.column("copies").to_pylist())
        rows = [(at, a, b) for at, sequence in enumerate(sequences)
                for a, b in _stretches(np.array(automaton.repeated_windows(sequence, window)), window)]
        at, begin, end = np.array(rows, np.int32).reshape(-1, 3).T
        return shard.select(["name", "content"]).take(pa.array(at)).append_column("from", pa.array(begin)).append_column("to", pa.array(end))

    return match


def _list_windows(window: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in enumerate(batch.column("words")):
                hashes = run_hashes(np.frombuffer(words.as_buffer(), np.uint64), window).view(np.int64)
                snippet = batch.select(["name", "content", "copies"]).take(pa.array(np.full(len(hashes), row)))
                yield pa.RecordBatch.from_arrays([*snippet.columns, pa.array(np.arange(len(hashes), dtype=np.int32)), pa.array(hashes)],
                                                 ["name", "content", "copies", "from", "hash"])

    return windows


def repeated_stretches(texts: DataFrame, window: int = WINDOW, shard_words: int = SHARD_WORDS,
                        crowd_words: int = CROWD_WORDS) -> DataFrame:
    """``key`` and ``cut``, the word ranges to remove, of every text with repeats; ``texts`` has ``key`` (of type ``ROW``) and ``text``."""
    found = texts.mapInArrow(_find_snippets(window), f"key {ROW}, start int, windows int, name long, content long, inner boolean")
    names = (found.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.max("inner").alias("inner"))
             .where("n > 1 or inner").select("name"))
    shared = materialize(found.join(names, "name", "left_semi").drop("inner"), "shared-snippets")
    different = materialize(shared.groupBy("name", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "start", "windows")).alias("at")), "reference-snippets")
    crowded = (different.groupBy("name").agg(F.sum(F.col("at.windows") + window - 1).alias("n")).where(F.col("n") > crowd_words)
               .select("name", F.lit(True).alias("crowded")))
    listed = (different.join(crowded, "name", "left").groupBy(F.col("at.key").alias("key"))
              .agg(F.collect_list(F.struct("at.start", "at.windows", "name", "content", "copies",
                                           F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("listed")))
    reference = materialize(texts.join(listed, "key").dropDuplicates(["key"]).select("text", "listed").mapInArrow(
        _read_snippets(window), "name long, content long, copies long, crowded boolean, words binary"), "reference-words")

    size = reference.agg(F.sum(F.length("words")) / 8).first()[0] or 0
    shard = F.pmod(F.xxhash64("name"), F.lit(int(size // shard_words) + 1)).alias("shard")
    matched = (reference.where("not crowded").groupBy(shard)
               .applyInArrow(_match_shard(window), "name long, content long, from int, to int"))
    each = reference.where("crowded").mapInArrow(_list_windows(window), "name long, content long, copies long, from int, hash long")
    often = each.groupBy("name", "hash").agg(F.sum("copies").alias("n")).where("n > 1").select("name", "hash")
    counted = each.join(often, ["name", "hash"], "left_semi").select("name", "content", "from", (F.col("from") + window).alias("to"))
    return (shared.join(matched.union(counted), ["name", "content"])
            .groupBy("key").agg(F.collect_set(F.struct((F.col("start") + F.col("from")).alias("from"),
                                                       (F.col("start") + F.col("to")).alias("to"))).alias("cut")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their ``__cut`` ranges; the last two columns get the words in all and removed."""
    for batch in batches:
        for part in slices(batch, limit=SLICE_BYTES):
            texts, counts, removed = [], [], []
            for text, cut in zip(part.column("text"), part.column("__cut").to_pylist()):
                text = text.as_py()
                words = (text or "").encode().split()
                gone = 0
                if cut:
                    edges = np.zeros(len(words) + 1, int)
                    for span in cut:
                        edges[span["from"]] += 1
                        edges[span["to"]] -= 1
                    keep = np.cumsum(edges[:-1]) == 0
                    gone = len(words) - int(keep.sum())
                    text = b" ".join([words[i] for i in np.flatnonzero(keep)]).decode()
                texts.append(text)
                counts.append(len(words))
                removed.append(gone)
            names = [n for n in part.schema.names if n != "__cut"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if n == "text" else part.column(n) for n in names]
                + [pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], [*names, "__n_words", "__n_removed"])


def _remove(documents: DataFrame, **options) -> DataFrame:
    cut = repeated_stretches(documents.select(row_name().alias("key"), "text"), **options).toDF("__key", "__cut")
    schema = StructType([*documents.schema.fields, StructField("__n_words", LongType()), StructField("__n_removed", LongType())])
    return documents.withColumn("__key", row_name()).join(cut, "__key", "left").drop("__key").mapInArrow(_cut, schema)


def remove_repeats(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with repeated passages removed from ``text``, and ``n_words`` and ``n_removed`` (set anew if present).

    A text that loses words becomes its other words joined by single spaces.
    """
    return (_remove(documents.drop("n_words", "n_removed"), **options)
            .withColumnsRenamed({"__n_words": "n_words", "__n_removed": "n_removed"}))


def cut_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` without repeated passages; all rows and columns stay."""
    return _remove(documents).select(*documents.columns)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each of ``documents``, how many are repeats, and a digest of the others."""
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    documents = tables.load(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
