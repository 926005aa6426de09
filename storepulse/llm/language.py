"""Identifying languages with a bidirectional gated recurrent network over bytes.

A text is read in runs of ``RUN`` bytes, all runs side by side. One network
reads each run forwards, one backwards; from both states every byte gets
probabilities over the languages, and their mean over the text is the text's.
Both networks are trained in numpy by backpropagation through time on runs cut
from a bounded sample of labelled texts, with an error at every byte.

Edge cases: a null text or one without a letter is ``und`` with score 0, and
so is every text if there is nothing to learn from; rows without a language
are never learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from storepulse.llm.training import Adam, fold, sample_by_class
from storepulse.llm.words import slices, text_bytes
from storepulse.sources import tables

UNKNOWN = "und"
RUN = 64
STATE = 8
PAD = 256
SAMPLE_PER_LANGUAGE = 1000
SAMPLE_CHARS = 2000
STEPS = 500
BATCH = 256
SLICE_BYTES = 1 << 18

Weights = dict[str, np.ndarray]


def runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all runs (one column each), the bytes in each run, and the text of each run."""
    data, at = text_bytes(texts)
    length = np.diff(at)
    count = -(-length // RUN)
    owner = np.repeat(np.arange(len(texts)), count)
    within = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * RUN
    used = np.minimum(length[owner] - within, RUN)
    where = (at[:-1][owner] + within) + np.arange(RUN)[:, None]
    padded = np.append(data.astype(np.int16), np.int16(PAD))
    seen = padded[np.minimum(where, len(data))]
    seen[np.arange(RUN)[:, None] >= used] = PAD
    return seen, used, owner


def read_runs(weights: Weights, way: str, seen: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States (rows) after each byte of every run (columns); ``keep`` collects what backpropagation needs."""
    gates_in, new_in = (np.ascontiguousarray(weights[way + n].T) for n in ("gates_in", "new_in"))
    gates_state, new_state = weights[way + "gates_state"], weights[way + "new_state"]
    state = np.zeros((STATE, seen.shape[1]), np.float32)
    states = np.empty((len(seen), *state.shape), np.float32)
    for t, byte in enumerate(seen):
        gates = gates_state @ state
        gates += gates_in.take(byte, axis=0, mode="clip").T
        gates *= np.float32(0.5)  # the logistic function by way of tanh
        np.tanh(gates, out=gates)
        gates *= np.float32(0.5)
        gates += np.float32(0.5)
        update, reset = gates[:STATE], gates[STATE:]
        recalled = new_state @ state
        fresh = reset * recalled
        fresh += new_in.take(byte, axis=0, mode="clip").T
        np.tanh(fresh, out=fresh)
        if keep is not None:
            keep.append((state, update, reset, recalled, fresh))
        state = np.subtract(state, fresh, out=states[t])
        state *= update
        state += fresh
    return states


def _by_byte(seen: np.ndarray, errors: list[np.ndarray]) -> np.ndarray:
    """Sums of each row of ``errors`` (one array for each time) over the bytes they came from."""
    rows, bytes_ = np.concatenate(errors, axis=1), seen.reshape(-1)
    return np.stack([np.bincount(bytes_, row, PAD + 1) for row in rows])


def _learn_back(weights: Weights, way: str, seen: np.ndarray, kept: list, errors: np.ndarray, gradients: Weights) -> None:
    """Backpropagation through time: add the gradients of one direction for errors at its states."""
    gates_state, new_state = weights[way + "gates_state"], weights[way + "new_state"]
    gates_sum, new_sum = np.zeros_like(gates_state), np.zeros_like(new_state)
    at_gates, at_fresh = [], []
    carried = np.zeros_like(errors[0])
    for (before, update, reset, recalled, fresh), error in zip(reversed(kept), errors[::-1]):
        carried = carried + error
        to_fresh = carried * (1 - update) * (1 - fresh ** 2)
        to_gates = np.concatenate([carried * (before - fresh) * update * (1 - update),
                                   to_fresh * recalled * reset * (1 - reset)])
        at_gates.append(to_gates)
        at_fresh.append(to_fresh)
        gates_sum += to_gates @ before.T
        new_sum += (to_fresh * reset) @ before.T
        carried = carried * update + gates_state.T @ to_gates + new_state.T @ (to_fresh * reset)
    gradients |= {way + "gates_state": gates_sum, way + "new_state": new_sum,
                  way + "gates_in": _by_byte(seen[::-1], at_gates), way + "new_in": _by_byte(seen[::-1], at_fresh)}


def label_bytes(weights: Weights, seen: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each language at every byte of every run, and the states they come from."""
    forward = read_runs(weights, "forward_", seen, keep and keep[0])
    backward = read_runs(weights, "backward_", seen[::-1], keep and keep[1])[::-1]
    odds = weights["out"][:, :STATE] @ forward
    odds += weights["out"][:, STATE:] @ backward
    odds += weights["bias"][:, None]
    np.exp(odds, out=odds)
    odds /= odds.sum(1, keepdims=True)
    return odds, (forward, backward)


def train(texts: pa.Array, labels: np.ndarray, languages: int, steps: int = STEPS, seed: int = 3) -> Weights:
    """Weights fitted to the language (a number) of each text."""
    rng = np.random.default_rng(seed)
    shapes = {"gates_in": (2 * STATE, PAD + 1), "new_in": (STATE, PAD + 1), "gates_state": (2 * STATE, STATE), "new_state": (STATE, STATE)}
    weights = {way + n: rng.normal(0, 0.3, s) for way in ("forward_", "backward_") for n, s in shapes.items()}
    weights |= {"out": rng.normal(0, 0.3, (languages, 2 * STATE)), "bias": np.zeros(languages)}
    weights = {k: v.astype(np.float32) for k, v in weights.items()}
    seen, used, owner = runs(texts)
    adam = Adam(weights, 0.02)
    for step in range(steps if len(owner) else 0):
        part = rng.integers(0, len(owner), BATCH)
        kept: tuple[list, list] = ([], [])
        read = seen[:, part]
        error, (forward, backward) = label_bytes(weights, read, kept)
        there = np.arange(RUN)[:, None] < used[part]
        error[:, labels[owner[part]], np.arange(BATCH)] -= 1
        error *= (there / there.sum()).astype(np.float32)[:, None]
        gradients = {"out": np.concatenate([np.einsum("tlb,tsb->ls", error, x) for x in (forward, backward)], 1),
                     "bias": error.sum((0, 2))}
        back = weights["out"].T @ error
        _learn_back(weights, "forward_", read, kept[0], back[:, :STATE], gradients)
        _learn_back(weights, "backward_", read[::-1], kept[1], back[::-1, STATE:], gradients)
        adam.update(gradients, scale=1 - step / steps)
    return weights


def text_probabilities(weights: Weights, texts: pa.Array) -> np.ndarray:
    """For each text the mean of its bytes' probabilities; all 0 for a text without bytes."""
    seen, used, owner = runs(texts)
    total = np.zeros((len(texts), len(weights["bias"])))
    if len(owner):
        chances, _ = label_bytes(weights, seen)
        chances *= (np.arange(RUN)[:, None] < used)[:, None]
        np.add.at(total, owner, chances.sum(0).T)
    return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def fit_languages(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE,
                  max_chars: int = SAMPLE_CHARS) -> tuple[list[str], Weights]:
    """Languages and weights learned from at most ``per_language`` texts of each.

    From a longer text, ``max_chars`` characters are taken at a place that a hash of its id picks.
    """
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - max_chars, F.lit(0)) + 1) + 1
    rows = documents.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sample = (sample_by_class(rows, "lang", per_language).orderBy("doc_id")
              .select("lang", F.substr("text", start.cast("int"), F.lit(max_chars)).alias("text")).toArrow())
    names = sorted(set(sample.column("lang").to_pylist()))
    labels = np.array([names.index(x) for x in sample.column("lang").to_pylist()], int)
    return names, train(sample.column("text").combine_chunks(), labels, len(names)) if names else {}


def _add_languages(documents: DataFrame, languages: list[str], weights: Weights) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` behind their own columns, for every whole text."""

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                texts = part.column("text")
                best, score = np.full(len(texts), len(languages)), np.zeros(len(texts))
                if languages:
                    chances = text_probabilities(weights, texts)
                    letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
                    best = np.where(letters, chances.argmax(1), best)
                    score = np.where(letters, chances.max(1), 0.0)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names[best], pa.string()), pa.array(score)],
                                                 [*part.schema.names, "lang_pred", "score"])

    return documents.mapInArrow(identify, StructType([*documents.schema.fields, StructField("lang_pred", StringType()),
                                                      StructField("score", DoubleType())]))


def identify_languages(documents: DataFrame, languages: list[str], weights: Weights) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the language's probability) for every whole text."""
    return _add_languages(documents.select("doc_id", "text"), languages, weights).select("doc_id", "lang_pred", "score")


def keep_known_languages(documents: DataFrame) -> DataFrame:
    """``documents`` with the identified language where ``lang`` is missing, without those in no language.

    In no language are null texts and texts without a letter. With nothing to learn
    languages from, every text with a letter stays as it is.
    """
    languages, weights = fit_languages(documents)
    if not languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    # Numbered names, so that no column of the documents can clash with the two new ones.
    numbered = documents.toDF(*(name if name == "text" else f"__{i}" for i, name in enumerate(documents.columns)))
    found = _add_languages(numbered, languages, weights).where(F.col("lang_pred") != UNKNOWN)
    return found.select(*(F.coalesce(column, "lang_pred").alias(name) if name == "lang" else F.col(column).alias(name)
                          for column, name in zip(numbered.columns, documents.columns)))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all ``documents``, learned from all folds of four but the third, which is held out."""
    documents = tables.load(spark, tables_dir, "documents")
    known = fit_languages(documents.where(fold("doc_id", 4) != 2))
    return identify_languages(documents, *known).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
