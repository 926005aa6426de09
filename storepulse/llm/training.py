"""Choosing training rows and stepping weights for the small models trained here."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id, folds: int) -> Column:
    """Stable fold of a document, from 0: the CRC-32 of its id as text modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def sample_by_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` rows of each label, chosen by a hash of ``doc_id``.

    A first cut by hash leaves about three times as many, whatever the size of
    the table, so that no task sorts more than that. Class sizes are broadcast: one
    row for each label a model tells apart.
    """
    sizes = rows.groupBy(F.col(label).alias("__label")).agg(F.count(F.lit(1)).alias("__size"))
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    return (rows.join(F.broadcast(sizes), F.col(label) == F.col("__label"))
            .where(place * F.col("__size") <= 3 * per_class + 100)
            .withColumn("__n", F.row_number().over(order)).where(F.col("__n") <= per_class)
            .drop("__n", "__label", "__size"))


def stretch(max_chars: int) -> Column:
    """``text``, or ``max_chars`` characters of a longer one from a place that a hash of ``doc_id`` picks."""
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - max_chars, F.lit(0)) + 1) + 1
    return F.substr("text", start.cast("int"), F.lit(max_chars))


class Adam:
    """Adam steps over a dict of arrays, changed in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def update(self, gradients: dict[str, np.ndarray], scale: float = 1.0) -> None:
        self.step += 1
        rate = scale * self.rate * np.sqrt(1 - 0.999 ** self.step) / (1 - 0.9 ** self.step)
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.weights[k] -= (rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype(self.weights[k].dtype)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5
