"""Distinct stores in any span of dates, from one small summary for each date.

A summary is a HyperLogLog sketch of the stores that reported on a date. Summaries
merge without counting a store twice, so the panel is read once, and a new date
only adds its own summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2^14 registers: a standard error of 0.8%.
SKETCH_BITS = 14


def date_summaries(df: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``date, stores``: a sketch of the stores with a row on each date."""
    return df.where("date is not null").groupBy("date").agg(F.hll_sketch_agg("store", bits).alias("stores"))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """One summary for each date out of several, as when a date's rows come in more than one delivery."""
    return summaries.groupBy("date").agg(F.hll_union_agg("stores").alias("stores"))


def stores_in_spans(summaries: DataFrame) -> DataFrame:
    """Estimated number of distinct stores for every pair of dates, ``from_date`` no later than ``to_date``.

    Each span is the one that ends a date earlier, merged with one more summary.
    """
    dates = summaries.agg(F.sort_array(F.collect_set("date"))).first()[0]
    begins = F.filter(F.lit(dates), lambda d: d <= F.col("date")) if dates else F.array(F.col("date"))
    onward = Window.partitionBy("from_date").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (summaries.select(F.explode(begins).alias("from_date"), "date", "stores")
            .select("from_date", F.col("date").alias("to_date"),
                    F.hll_sketch_estimate(F.hll_union_agg("stores").over(onward)).alias("store_count")))
