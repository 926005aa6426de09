"""Grading the toxicity of texts by cumulative-link ordinal regression.

Labels say whether a text is toxic; how severe it is follows from how many
marked words it has. Marked words are those found far more often in toxic than
in other labelled texts. Grade 0 is not toxic; toxic texts get grades 1 to 3 by
their number of marked words. Features are words and their beginnings, so
inflected and compound forms count too. Only words that tell the labels apart beyond
chance are features, so rare words of clean texts carry no weight.

The regression has one weight for each word and ordered thresholds between the
grades: ``P(grade > k) = sigmoid(weights . features - threshold[k])``. A text's
severity is its expected grade. Words are runs of letters in lower case, so
punctuation and capitals hide nothing, and every word of a text counts.

Edge cases: a null or empty text has no features and gets the grade
probabilities of the thresholds alone; without toxic labels severity is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.training import Adam, fold, sample_by_class, sigmoid, stretch
from storepulse.llm.words import slices, split_words
from storepulse.sources import tables

GRADES = 3
SAMPLE_PER_CLASS = 2000
SAMPLE_CHARS = 20_000
BEGINNINGS = (4, 5, 6, 7)  # bytes of a word's beginning that are features of their own
LEAST_TEXTS = 5
LEAST_SURPRISE = 4.5  # standard deviations between a word's toxic texts and chance
MARKED_SHARE = 0.8
STEPS = 400


@dataclass
class ToxicityModel:
    """Sorted hashes of the words in use with their weights, and the thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, texts: pa.Array) -> np.ndarray:
        """For each text the probabilities that its grade is above 0, 1 and 2."""
        return sigmoid(features(texts, self.words) @ self.weights[:, None] - self.thresholds) if len(self.words) \
            else np.tile(sigmoid(-self.thresholds), (len(texts), 1))


class _Counts:
    """Sparse features: how often each known word occurs in each text, on a log scale."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, size: int):
        self.rows, self.columns, self.values, self.size = rows, columns, values, size

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns, 0], self.size)[:, None]

    def back(self, errors: np.ndarray, words: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], words)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the text each is in."""
    words = split_words(texts, lower=True, letters=True)
    found = [(words.hashes, np.arange(len(words.hashes))), *(words.beginnings(size) for size in BEGINNINGS)]
    return np.concatenate([h for h, _ in found]), words.owner()[np.concatenate([w for _, w in found])]


def features(texts: pa.Array, known: np.ndarray) -> _Counts:
    terms, owner = _terms(texts)
    at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    hit = known[at] == terms
    cells, counts = np.unique(owner[hit] * len(known) + at[hit], return_counts=True)
    return _Counts(cells // len(known), cells % len(known), np.log1p(counts), len(texts))


def _text_shares(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms, and the number of other and of toxic texts that each occurs in."""
    terms, owner = _terms(texts)
    order = np.lexsort((owner, terms))
    terms, owner = terms[order], owner[order]
    new = np.append(True, (np.diff(terms) != 0) | (np.diff(owner) != 0)) if len(terms) else np.zeros(0, bool)
    known, at = np.unique(terms[new], return_inverse=True)
    is_toxic = toxic[owner[new]]
    return known, np.bincount(at, ~is_toxic, len(known)), np.bincount(at, is_toxic, len(known))


def train(texts: pa.Array, toxic: np.ndarray, steps: int = STEPS) -> ToxicityModel:
    """Fit the model to texts labelled toxic or not."""
    toxic = toxic.astype(bool)
    if not toxic.any():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(GRADES, 50.0))
    known, clean_texts, toxic_texts = _text_shares(texts, toxic)
    seen_in = clean_texts + toxic_texts
    share = toxic.mean()
    surprise = (toxic_texts - seen_in * share) / np.sqrt(seen_in * share * (1 - share) + 1e-9)
    used = np.flatnonzero((seen_in >= LEAST_TEXTS) & (np.abs(surprise) >= LEAST_SURPRISE))
    words, marked = known[used], toxic_texts[used] >= MARKED_SHARE * seen_in[used]
    if not len(words):
        return ToxicityModel(words, np.zeros(0), np.log((1 - share + 1e-3) / (share + 1e-3)) + np.arange(GRADES))
    x = features(texts, words)
    marks = np.bincount(x.rows, np.expm1(x.values) * marked[x.columns], len(texts)).round()
    grade = np.where(toxic, np.clip(marks, 1, GRADES), 0)
    above = grade[:, None] > np.arange(GRADES)
    # Thresholds stay in order: each is the one before it plus a positive step.
    fit = {"weights": np.zeros(len(words)), "first": np.zeros(1), "steps": np.zeros(GRADES - 1)}
    adam = Adam(fit, 0.1)
    for step in range(steps):
        gaps = np.exp(fit["steps"])
        thresholds = fit["first"] + np.concatenate([[0], np.cumsum(gaps)])
        error = (sigmoid(x @ fit["weights"][:, None] - thresholds) - above) / len(texts)
        later = -error.sum(0)[::-1].cumsum()[::-1]
        adam.update({"weights": x.back(error.sum(1), len(words)) + 1e-4 * fit["weights"], "first": later[:1],
                     "steps": later[1:] * gaps}, scale=1 - step / steps)
    return ToxicityModel(words, fit["weights"], fit["first"] + np.concatenate([[0], np.cumsum(np.exp(fit["steps"]))]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS,
                 max_chars: int = SAMPLE_CHARS) -> ToxicityModel:
    """Train on at most ``per_class`` toxic and other texts each, a stretch of ``max_chars`` characters of longer ones."""
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    # The sample is drawn from the labels and broadcast, so that no text is shuffled.
    chosen = F.broadcast(sample_by_class(known, "toxic", per_class))
    sample = (documents.where("text is not null").select("doc_id", stretch(max_chars).alias("text")).join(chosen, "doc_id")
              .orderBy("doc_id").select("text", "toxic").toArrow())
    return train(sample.column("text").combine_chunks(), sample.column("toxic").to_numpy())


def grade_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``severity`` (expected grade, 0 to 3), ``score`` (probability of any toxicity) and ``toxic`` (0 or 1)."""

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                above = model.exceeds(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(above.sum(1)), pa.array(above[:, 0]),
                     pa.array((above[:, 0] >= 0.5).astype(np.int32))], ["doc_id", "severity", "score", "toxic"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(grade, f"doc_id {kind}, severity double, score double, toxic int")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from labels outside every fifth fold, which is held out."""
    documents = tables.load(spark, tables_dir, "documents")
    labels = tables.load(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    return grade_toxicity(documents, fit_toxicity(documents, labels)).withColumn("held_out", fold("doc_id", 5) == 0)
