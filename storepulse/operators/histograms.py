"""Equal-width histograms of a measure, the data behind distribution charts.

The first pass is one global aggregate (count, min, max) and, for
automatic sizing, the exact quartiles; together they set the bin edges. The second computes each value's bin with native expressions
and counts per bin; empty bins come from a left join of all bin numbers.

Bins follow the usual plotting convention: ``bins`` equal-width bins over
``[min, max]``, closed on the left, the last closed on both sides. A
constant column is widened to ``[value - 0.5, value + 0.5]``. Automatic
sizing picks the width ``min(max(fd, sq / 2), st)`` from the
Freedman-Diaconis (``2 * IQR / cbrt(n)``), square-root (``range / sqrt(n)``)
and Sturges (``range / (log2(n) + 1)``) rules, and ``ceil(range / width)``
bins. Quartiles are exact (linear interpolation) by default, computed over
range-partitioned distinct values (``operators.quantiles``) so no task holds
the whole column; ``exact_quartiles=False`` switches to a fixed-size sketch.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.ordering import sort_by
from storepulse.operators.quantiles import exact_quantiles

OUTPUT_SCHEMA = "bin int, lower double, upper double, n bigint"


def auto_bin_count(n: int, lo: float, hi: float, q25: float, q75: float) -> int:
    """Number of equal-width bins chosen by the combined FD / square-root / Sturges rule."""
    data_range = hi - lo
    if n == 0 or data_range == 0:
        return 1
    fd = 2.0 * (q75 - q25) / float(np.cbrt(n))
    sq = data_range / float(np.sqrt(n))
    st = data_range / (float(np.log2(n)) + 1.0)
    width = min(max(fd, sq / 2.0), st)
    return max(1, int(math.ceil(data_range / width))) if width > 0 else 1


def _finite(column: str):
    """The column as double, with NaN treated as missing."""
    c = F.col(column).cast("double")
    return F.when(~F.isnan(c), c)


def _stats(df: DataFrame, column: str, auto: bool, exact_quartiles: bool) -> dict:
    c = _finite(column)
    aggs = [F.count(c).alias("n"), F.min(c).alias("lo"), F.max(c).alias("hi")]
    if auto and not exact_quartiles:
        aggs.append(F.percentile_approx(c, F.array(F.lit(0.25), F.lit(0.75)), 10_000).alias("q"))
    stats = df.agg(*aggs).first().asDict()
    if auto and exact_quartiles and stats["n"]:
        stats["q"] = exact_quantiles(df, c, (0.25, 0.75), count=stats["n"])
    return stats


def histogram(df: DataFrame, column: str, bins: int | str = "auto",
              exact_quartiles: bool = True) -> DataFrame:
    """Histogram of ``column`` as ``(bin, lower, upper, n)``; no rows when all values are null."""
    spark: SparkSession = df.sparkSession
    auto = bins == "auto"
    stats = _stats(df, column, auto, exact_quartiles)
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if not n:
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    nbins = auto_bin_count(n, lo, hi, stats["q"][0], stats["q"][1]) if auto else int(bins)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / nbins
    x = _finite(column)
    guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(nbins - 1))
    # Values on an edge may land one bin off through rounding; compare with the edges.

    def lower_of(i):
        return F.lit(lo) + i * F.lit(width)

    fixed = (F.when(x < lower_of(guess), guess - 1)
             .when((x >= lower_of(guess + 1)) & (guess < nbins - 1), guess + 1)
             .otherwise(guess))
    counts = (df.where(x.isNotNull())
              .select(fixed.cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    all_bins = spark.range(nbins).select(F.col("id").cast("int").alias("bin"))
    out = (all_bins.join(counts, "bin", "left")
           .select("bin",
                   (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                   (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                   F.coalesce(F.col("n"), F.lit(0)).alias("n")))
    return sort_by(out, "bin")
