"""Exact quantiles over range-partitioned distinct values, checked against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.operators.quantiles import exact_quantiles

PROBS = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)


def _frame(spark, values, partitions=4):
    return spark.createDataFrame([(v,) for v in values], "x double").repartition(partitions)


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_quantiles_match_numpy_on_random_columns(spark, seed):
    rng = np.random.default_rng(seed)
    values = [float(v) for v in np.round(rng.normal(50, 20, 500), 1)]
    got = exact_quantiles(_frame(spark, values), "x", PROBS, partitions=7)
    want = np.quantile(np.array(values), PROBS)
    assert got == pytest.approx(list(want), rel=1e-12, abs=1e-12)


def test_nulls_and_nan_are_left_out_and_a_hot_value_splits_ranks(spark):
    # One value holds most rows; nulls and NaN are missing values.
    values = [5.0] * 300 + [1.0, 2.0, 9.0, 7.5] + [None] * 20 + [math.nan] * 3
    kept = [v for v in values if v is not None and not math.isnan(v)]
    df = _frame(spark, values)
    finite = F.when(~F.isnan("x"), F.col("x"))
    got = exact_quantiles(df, finite, PROBS, partitions=3)
    assert got == pytest.approx(list(np.quantile(np.array(kept), PROBS)))


def test_single_value_and_empty_input(spark):
    assert exact_quantiles(_frame(spark, [3.25]), "x", (0.25, 0.75)) == [3.25, 3.25]
    assert exact_quantiles(_frame(spark, [None, None]), "x", (0.5,)) == [None]


def test_more_partitions_than_distinct_values(spark):
    values = [1.0, 1.0, 2.0, 2.0, 2.0, 10.0]
    got = exact_quantiles(_frame(spark, values), "x", PROBS, partitions=16)
    assert got == pytest.approx(list(np.quantile(np.array(values), PROBS)))
