"""Scoring texts with an interpolated modified Kneser-Ney bigram model.

Spark counts words and word pairs. The model is a set of sorted arrays in the
shared checkpoint folder: word hashes with their counts and probabilities, and
word pairs with their counts, each cut into shards by hash. Scoring tasks map
the arrays into memory and look up sorted batches, so a worker's own memory
does not grow with the model.

A text is the sequence of its words, A-Z in lower case, and one end token. With
``c`` the count of a pair, ``c(h)`` that of its first word and ``D`` the three
discounts for counts of 1, 2 and more, the probability of ``w`` after ``h`` is
``(c - D(c)) / c(h) + g(h) * p(w)``, where ``g(h)`` hands on what the discounts
took and ``p(w)`` is made the same way from the number of different words before
``w``, on top of equal shares for all known words and one unknown word.

Edge cases: a null or empty text is its end token alone; without any text to
learn from, every token is unknown and has probability 1.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.shared_arrays import SharedArrays
from storepulse.llm.training import fold
from storepulse.llm.words import mix, slices, split_words
from storepulse.session import checkpoint_dir, materialize
from storepulse.sources import tables

END = np.uint64(0xE11D0F7E87)
START_ID = (1 << 62) - 2
UNKNOWN_ID = (1 << 62) - 1
LARGE = (1 << 32) - 1  # larger pair counts are kept in a list of their own
SHARD_WORDS = 400_000
SHARD_TOKENS = 2_000_000
SLICE_BYTES = 4 << 20
AFTER, BEFORE, SIZES = 0, 1, 2  # what a row of statistics is about


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end token after each, and where each text's tokens start."""
    words = split_words(texts, lower=True)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """The discounts for counts of 1, 2 and more, from how many things were seen 1, 2, 3 and 4 times."""
    n = np.maximum(np.asarray(counts_of_counts, float), 1e-9)
    some = n[0] / (n[0] + 2 * n[1])
    k = np.arange(1, 4)
    return np.clip(k - (k + 1) * some * n[1:] / n[:3], 0.1 * k, 0.9 * k)


@dataclass
class BigramModel:
    """What a scoring task needs to know besides the shared arrays."""

    arrays: SharedArrays
    word_bits: int
    pair_bits: int
    first_ids: np.ndarray
    train_tokens: int
    pair_discounts: np.ndarray
    start: tuple[float, float]

    @property
    def vocabulary(self) -> int:
        return int(self.first_ids[-1])

    def pair_keys(self, before: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shard and key of each pair; no two pairs agree in both.

        The shard takes up some bits of the first word, mixed with the second so that a
        frequent word is spread over all shards. The key has the rest, and room for both
        words as long as the shards grow with the vocabulary.
        """
        low, bits = np.uint64(self.pair_bits), np.uint64(self.vocabulary.bit_length())
        before = np.where(before == START_ID, np.uint64(self.vocabulary), before)
        shards = (before + mix(ids)) & np.uint64((1 << self.pair_bits) - 1)
        return shards.astype(np.int64), ((before >> low) << bits) | ids

    def pair_words(self, shard: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both words of the pairs with these keys in a shard."""
        low, bits = np.uint64(self.pair_bits), np.uint64(self.vocabulary.bit_length())
        ids = keys & np.uint64((1 << int(bits)) - 1)
        before = ((keys >> bits) << low) | ((np.uint64(shard) - mix(ids)) & np.uint64((1 << self.pair_bits) - 1))
        return np.where(before == self.vocabulary, np.uint64(START_ID), before), ids

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each known word in the vocabulary, or ``UNKNOWN_ID``."""
        unique, back = np.unique(hashes, return_inverse=True)
        ids = np.full(len(unique), UNKNOWN_ID, np.uint64)
        for shard, part in _by_shard(_first_bits(unique, self.word_bits)):
            if self.first_ids[shard + 1] > self.first_ids[shard]:
                known = self.arrays.get(f"words-{shard}")
                at = np.minimum(np.searchsorted(known, unique[part]), len(known) - 1)
                ids[part] = np.where(known[at] == unique[part], at + self.first_ids[shard], UNKNOWN_ID)
        return ids[back]

    def of_words(self, name: str, ids: np.ndarray, unknown: float) -> np.ndarray:
        """Values of one of the words' arrays."""
        unique, back = np.unique(ids, return_inverse=True)
        values, edges = np.full(len(unique), float(unknown)), np.searchsorted(unique, self.first_ids)
        for shard in np.flatnonzero(np.diff(edges)).tolist():
            a, b = edges[shard:shard + 2]
            values[a:b] = self.arrays.get(f"{name}-{shard}")[(unique[a:b] - np.uint64(self.first_ids[shard])).astype(np.int64)]
        return values[back]

    def pair_counts(self, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """How often each word of ``ids`` came after the one of ``before``."""
        counts = np.zeros(len(ids))
        known_words = np.flatnonzero((ids != UNKNOWN_ID) & (before != UNKNOWN_ID))
        shards, keys = self.pair_keys(before[known_words], ids[known_words])
        for shard, part in _by_shard(shards, keys):
            known = self.arrays.get(f"pairs-{shard}")
            if len(known):
                at = np.minimum(np.searchsorted(known, keys[part]), len(known) - 1)
                found = np.where(known[at] == keys[part], self.arrays.get(f"pair_counts-{shard}")[at], 0)
                if (found == LARGE).any():
                    large = self.arrays.get(f"large_pairs-{shard}")
                    found = np.where(found == LARGE, large[1][np.minimum(np.searchsorted(large[0], keys[part]), large.shape[1] - 1)], found)
                counts[known_words[part]] = found
        return counts

    def score(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """For each text: tokens, known tokens, log10 probability by add-one word counts and by the model."""
        hashes, first = tokens(texts)
        if self.train_tokens:
            ids = self.word_ids(hashes)
            before = previous(ids, first)
            counts = self.of_words("counts", ids, 0.0)
            plain = np.log10((counts + 1) / (self.train_tokens + self.vocabulary + 1))
            alone = self.of_words("alone", ids, self.start[1])
            seen = np.where(before == START_ID, self.start[0], self.of_words("followed", before, 0.0))
            hand_on = np.where(before == START_ID, self.arrays.get("start")[0], self.of_words("hand_on", before, 1.0))
            pairs = self.pair_counts(before, ids)
            less = np.where(pairs > 0, pairs - self.pair_discounts[np.clip(pairs, 1, 3).astype(int) - 1], 0.0)
            model = np.log10(less / np.maximum(seen, 1) + hand_on * alone)
        else:
            counts = plain = model = np.zeros(len(hashes))
        total = lambda x: np.add.reduceat(x, first[:-1])
        return np.diff(first), total((counts > 0).astype(np.int64)), total(plain), total(model)


def previous(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The token before each token, ``START_ID`` at the start of a text."""
    before = np.append(np.uint64(START_ID), ids[:-1])
    before[first[:-1]] = START_ID
    return before


def _first_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


def _by_shard(shards: np.ndarray, keys: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the positions of its members, sorted by ``keys`` if there are any."""
    order = np.argsort(shards, kind="stable") if keys is None else np.lexsort((keys, shards))
    first = np.flatnonzero(np.append(True, np.diff(shards[order]) != 0)) if len(order) else order
    for a, b in zip(first.tolist(), [*first[1:].tolist(), len(order)]):
        yield int(shards[order[a]]), order[a:b]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, limit=SLICE_BYTES):
            words, counts = np.unique(tokens(part.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _save_words(arrays: SharedArrays):
    def save(group: pa.Table) -> pa.Table:
        shard = group.column("shard")[0].as_py()
        words = group.column("word").to_numpy().view(np.uint64)
        order = np.argsort(words)
        arrays.put(f"words-{shard}", words[order])
        arrays.put(f"counts-{shard}", group.column("n").to_numpy()[order])
        return pa.table({"shard": [shard], "words": [len(words)], "tokens": [int(group.column("n").to_numpy().sum())]})

    return save


def _count_pairs(model: BigramModel):
    """Pairs of each batch with their counts, packed into one row for each shard."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in slices(batch, limit=SLICE_BYTES):
                hashes, first = tokens(part.column("text"))
                ids = model.word_ids(hashes)
                found.append(model.pair_keys(previous(ids, first), ids))
            if found:
                shards, keys = map(np.concatenate, zip(*found))
                rows = [(shard, *_summed(keys[at])) for shard, at in _by_shard(shards, keys)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["shard", "pairs", "counts"])

    return count


def _summed(keys: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted keys once each, and how often each occurs; one batch never holds 2^32 words."""
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first].tobytes(), np.diff(first, append=len(keys)).astype(np.uint32).tobytes()


def _sums(kind: int, ids: np.ndarray, counts: np.ndarray) -> pa.Table:
    """For each id how many of its counts are 1, 2 and more, and their sum."""
    order = np.argsort(ids, kind="stable")
    ids, counts = ids[order], counts[order]
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    columns = [np.add.reduceat(x.astype(np.int64), first) for x in (counts == 1, counts == 2, counts > 2, counts)]
    return pa.table([pa.array(np.full(len(first), kind, np.int32)), pa.array(ids[first].astype(np.int64)), *map(pa.array, columns)],
                    ["kind", "id", "ones", "twos", "more", "total"])


def _save_pairs(model: BigramModel):
    arrays = model.arrays

    def save(group: pa.Table) -> pa.Table:
        pairs = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("pairs")])
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in group.column("counts")])
        order = np.argsort(pairs, kind="stable")
        pairs, counts = pairs[order], counts[order]
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        pairs, counts = pairs[first], np.add.reduceat(counts.astype(np.int64), first)
        shard = group.column("shard")[0].as_py()
        arrays.put(f"pairs-{shard}", pairs)
        arrays.put(f"pair_counts-{shard}", np.minimum(counts, LARGE).astype(np.uint32))
        if (counts >= LARGE).any():
            arrays.put(f"large_pairs-{shard}", np.stack([pairs[counts >= LARGE], counts[counts >= LARGE].astype(np.uint64)]))
        few = counts[counts <= 4]
        before, ids = model.pair_words(shard, pairs)
        return pa.concat_tables([_sums(AFTER, before, counts),
                                 _sums(BEFORE, ids, np.ones(len(pairs), np.int64)),
                                 _sums(SIZES, few.astype(np.uint64), np.ones(len(few), np.int64)) if len(few) else
                                 _sums(SIZES, np.ones(1, np.uint64), np.zeros(1, np.int64))])

    return save


def _add_shard(first_ids: np.ndarray):
    """Add the ``shard`` of each word ``id``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = np.searchsorted(first_ids, batch.column("id").to_numpy(), "right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shards)], [*batch.schema.names, "shard"])

    return add


def _save_probabilities(model: BigramModel, alone_discounts: np.ndarray, pairs: int):
    """Write the probabilities of a shard's words; ``pairs`` is the number of different pairs."""

    def save(group: pa.Table) -> pa.Table:
        shard = group.column("shard")[0].as_py()
        size = int(model.first_ids[shard + 1] - model.first_ids[shard])
        kind = group.column("kind").to_numpy()
        at = group.column("id").to_numpy() - int(model.first_ids[shard])
        value = lambda name, k: np.bincount(at[kind == k], group.column(name).to_numpy()[kind == k], size)
        before, followed = value("total", BEFORE), value("total", AFTER)
        taken = sum(value(name, AFTER) * d for name, d in zip(("ones", "twos", "more"), model.pair_discounts))
        less = before - alone_discounts[np.clip(before, 1, 3).astype(int) - 1]
        arrays = model.arrays
        arrays.put(f"alone-{shard}", less / pairs + model.start[1])
        arrays.put(f"followed-{shard}", followed)
        arrays.put(f"hand_on-{shard}", np.where(followed > 0, taken / np.maximum(followed, 1), 1.0))
        return pa.table({"shard": [shard]})

    return save


def fit_bigrams(documents: DataFrame) -> BigramModel:
    """Count the words and word pairs of all ``documents`` and write the model to the shared folder."""
    arrays = SharedArrays(f"{checkpoint_dir(documents.sparkSession)}/bigrams-{uuid.uuid4().hex}")
    texts = documents.select("text")
    words = materialize(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    known, total = words.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    word_bits, pair_bits = (int(np.ceil(np.log2(max(1, n / most)))) for n, most in ((known, SHARD_WORDS), (total, SHARD_TOKENS)))
    first_ids = np.zeros((1 << word_bits) + 1, np.int64)
    model = BigramModel(arrays, word_bits, pair_bits, first_ids, total, np.zeros(3), (0.0, 1.0))
    if not total:
        return model
    shard = F.shiftrightunsigned("word", 64 - word_bits) if word_bits else F.lit(0).cast("long")
    for row in (words.withColumn("shard", shard).groupBy("shard")
                .applyInArrow(_save_words(arrays), "shard long, words long, tokens long").collect()):
        first_ids[row.shard + 1] = row.words
    np.cumsum(first_ids, out=first_ids)

    pairs = texts.mapInArrow(_count_pairs(model), "shard long, pairs binary, counts binary")
    sums = [F.sum(c).alias(c) for c in ("ones", "twos", "more", "total")]
    about = materialize(pairs.groupBy("shard").applyInArrow(
        _save_pairs(model), "kind int, id long, ones long, twos long, more long, total long").groupBy("kind", "id").agg(*sums), "pair-sums")
    sizes = {r.id: r.total for r in about.where(F.col("kind") == SIZES).collect()}
    model.pair_discounts = discounts([sizes.get(i, 0) for i in range(1, 5)])
    begin = about.where((F.col("kind") == AFTER) & (F.col("id") == START_ID)).first()
    befores = {min(r.total, 5): r.n for r in about.where(F.col("kind") == BEFORE).groupBy(F.least("total", F.lit(5)).alias("total"))
               .agg(F.count(F.lit(1)).alias("n")).collect()}
    alone = discounts([befores.get(i, 0) for i in range(1, 5)])
    kinds = np.array([befores.get(1, 0), befores.get(2, 0), sum(befores.get(i, 0) for i in (3, 4, 5))])
    different = about.where(F.col("kind") == BEFORE).agg(F.sum("total")).first()[0]
    model.start = (float(begin.total), float(kinds @ alone / different / (model.vocabulary + 1)))
    arrays.put("start", np.array([np.array([begin.ones, begin.twos, begin.more]) @ model.pair_discounts / begin.total]))
    of_words = about.where((F.col("kind") != SIZES) & (F.col("id") < START_ID)).mapInArrow(
        _add_shard(first_ids), "kind int, id long, ones long, twos long, more long, total long, shard long")
    of_words.groupBy("shard").applyInArrow(_save_probabilities(model, alone, different), "shard long").collect()
    return model


def score_texts(documents: DataFrame, model: BigramModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` and ``perplexity`` for every whole text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                count, known, plain, likely = model.score(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(count), pa.array(known), pa.array(np.full(len(count), model.train_tokens)),
                     pa.array(plain), pa.array(likely), pa.array(10 ** np.minimum(-likely / count, 300))],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of all ``documents`` under a model of all folds of seven but the third, which is held out."""
    documents = tables.load(spark, tables_dir, "documents")
    model = fit_bigrams(documents.where(fold("doc_id", 7) != 2))
    return score_texts(documents, model).withColumn("held_out", fold("doc_id", 7) == 2)
