"""Scoring text quality with a byte-level convolutional network in numpy.

The network looks at overlapping chunks of ``WIDTH`` bytes, one every
``STRIDE`` bytes, that together cover the whole text. Each byte is embedded,
each learned filter gives every chunk a value, the largest value of each
filter over the text is kept, and a logistic layer combines them into the
probability of good quality. Filters cannot compare bytes with each other, so
bytes of a word that repeats the word before it have embeddings of their own.

Training runs on the driver over a sample whose size is a parameter; scoring
runs in Spark's tasks over whole texts.

Edge cases: a null or empty text is one empty chunk and gets a score like any
other; without labels of both kinds every score is the share of good labels,
or 0.5 without any label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.training import Adam, fold, sample_by_class, sigmoid, stretch
from storepulse.llm.words import slices, split_words, text_bytes
from storepulse.sources import tables

WIDTH, STRIDE = 16, 8
EMBEDDING, FILTERS = 4, 16
PAD = 256
REPEATED = 257  # added to the bytes of a repeated word
SAMPLE_PER_CLASS = 1000
SAMPLE_CHARS = 8000
EPOCHS = 12
SLICE_BYTES = 1 << 18


def _repeats(texts: pa.Array, size: int) -> np.ndarray:
    """1 for each byte of a word equal to the word before it in the same text, else 0."""
    words = split_words(texts)
    same = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (np.diff(words.owner()) == 0)) + 1
    edges = np.zeros(size + 1, np.int16)
    edges[words.start[same]] += 1
    edges[words.end[same]] -= 1
    return np.cumsum(edges[:-1], dtype=np.int16)


def chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of each chunk (rows) of all texts, and the first chunk of each text."""
    data, at = text_bytes(texts)
    length = np.diff(at)
    count = np.maximum(1, -(-(length - WIDTH) // STRIDE) + 1)
    first = np.concatenate([[0], np.cumsum(count)])
    within = (np.arange(first[-1]) - np.repeat(first[:-1], count)) * STRIDE
    offset = np.arange(WIDTH)
    where = (np.repeat(at[:-1], count) + within)[:, None] + offset
    padded = np.concatenate([data + REPEATED * _repeats(texts, len(data)), [PAD]])
    seen = padded[np.minimum(where, len(data))]
    seen[(within[:, None] + offset) >= np.repeat(length, count)[:, None]] = PAD
    return seen, first[:-1]


def pooled(weights: dict[str, np.ndarray], seen: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every filter's value for each chunk, and the largest for each text."""
    values = weights["embedding"][seen].reshape(len(seen), -1) @ weights["filters"]
    return values, np.maximum.reduceat(values, first, axis=0)


def probability(weights: dict[str, np.ndarray], best: np.ndarray) -> np.ndarray:
    return sigmoid(np.tanh(best + weights["shift"]) @ weights["combine"] + weights["bias"])


def train(texts: pa.Array, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 5) -> dict[str, np.ndarray]:
    """Weights fitted to ``labels`` (0 or 1) by logistic loss; max pooling passes gradients to one chunk per filter."""
    rng = np.random.default_rng(seed)
    weights = {"embedding": rng.normal(0, 0.5, (PAD + REPEATED, EMBEDDING)), "filters": rng.normal(0, 0.2, (WIDTH * EMBEDDING, FILTERS)),
               "shift": np.zeros(FILTERS) - 1, "combine": rng.normal(0, 0.3, FILTERS), "bias": np.zeros(1)}
    weights = {k: v.astype(np.float32) for k, v in weights.items()}
    share = labels.mean() if len(labels) else 0.5
    if share in (0, 1) or not len(labels):
        weights["combine"][:] = 0
        weights["bias"][:] = np.log((share + 1e-3) / (1 - share + 1e-3))
        return weights
    adam, size = Adam(weights, 0.01), 32
    steps, done = epochs * -(-len(labels) // size), 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for part in np.array_split(order, -(-len(order) // size)):
            seen, first = chunks(texts.take(pa.array(part)))
            values, best = pooled(weights, seen, first)
            hidden = np.tanh(best + weights["shift"])
            error = (probability(weights, best) - labels[part]) / len(part)
            back = np.outer(error, weights["combine"]) * (1 - hidden ** 2)
            # The chunk that gave each maximum, for every text and filter.
            last = np.append(first[1:], len(seen))
            top = np.stack([a + values[a:b].argmax(0) for a, b in zip(first, last)])
            embedded = weights["embedding"][seen[top]].reshape(*top.shape, -1)
            to_bytes = (back[:, :, None] * weights["filters"].T[None]).reshape(-1, EMBEDDING)
            embedding = np.zeros_like(weights["embedding"])
            np.add.at(embedding, seen[top].reshape(-1), to_bytes)
            adam.update({"filters": np.einsum("df,dfw->wf", back, embedded), "embedding": embedding, "shift": back.sum(0),
                         "combine": hidden.T @ error + 1e-4 * weights["combine"], "bias": np.array([error.sum()])},
                        scale=1 - done / steps)
            done += 1
    return weights


def fit_quality(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS,
                max_chars: int = SAMPLE_CHARS) -> dict[str, np.ndarray]:
    """Train on at most ``per_class`` texts of each label, a stretch of ``max_chars`` characters of longer ones."""
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    # The sample is drawn from the labels and broadcast, so that no text is shuffled.
    chosen = F.broadcast(sample_by_class(known, "quality", per_class))
    sample = (documents.where("text is not null").select("doc_id", stretch(max_chars).alias("text")).join(chosen, "doc_id")
              .orderBy("doc_id").select("text", "quality").toArrow())
    return train(sample.column("text").combine_chunks(), sample.column("quality").to_numpy().astype(np.float32))


def score_quality(documents: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, for every whole text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                _, best = pooled(weights, *chunks(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(probability(weights, best).astype(float))], ["doc_id", "score"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all ``documents``, learned from labels outside every fifth fold, which is held out."""
    documents = tables.load(spark, tables_dir, "documents")
    labels = tables.load(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    return score_quality(documents, fit_quality(documents, labels)).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
