"""Approximate statistics for fast sizing and monitoring at scale.

Quantiles use Spark's Greenwald-Khanna summaries and distinct counts use
HyperLogLog++; both merge fixed-size sketches, so memory does not grow
with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.ordering import sort_by
from storepulse.schemas import MEASURES

# Rank error of the quantile sketches is 1 / QUANTILE_ACCURACY of the count.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def indicator_quartiles(df: DataFrame, measures: Sequence[str] = MEASURES,
                        accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of each measure, one row per measure."""
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    sketches = df.agg(*[F.percentile_approx(F.col(m).cast("double"), probs, accuracy).alias(m)
                        for m in measures])
    rows = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(m).alias("measure"),
                              F.col(m)[0].alias("p25"), F.col(m)[1].alias("p50"),
                              F.col(m)[2].alias("p75"))
                     for i, m in enumerate(measures)])
    return sketches.select(F.inline(rows)).orderBy("_i").drop("_i")


def approx_stores_per_week(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct stores per sales week (null date included)."""
    out = df.groupBy("date").agg(F.approx_count_distinct("store", rsd).alias("store_count"))
    return sort_by(out, "date")
