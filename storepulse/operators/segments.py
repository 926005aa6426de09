"""Grouping stores by the course of their sales over the year."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import calendar as cal
from storepulse.functions import exact
from storepulse.operators.seasonal import finite_sales
from storepulse.session import materialize

SEGMENTS = 4
STARTS = 4


def yearly_profiles(df: DataFrame) -> DataFrame:
    """``store, profile``: mean sales of each calendar month over their mean; null if a month is missing or that mean isn't above 0."""
    months = [f"m{m}" for m in range(1, 13)]
    # Rows that don't count keep their store.
    counted = F.when(F.col("date").isNotNull() & (F.abs("weekly_sales") < float("inf")), F.col("weekly_sales"))
    means = df.groupBy("store").agg(*(exact.exact_mean(F.when(cal.month_of("date") == m, counted)).alias(name) for m, name in enumerate(months, 1)))
    mean = sum((F.col(name) for name in months), F.lit(0.0)) / 12
    return means.select("store", F.when(mean > 0, F.array(*(F.col(name) / mean for name in months))).alias("profile"))


def store_segments(df: DataFrame, segments: int = SEGMENTS, starts: int = STARTS) -> tuple[DataFrame, DataFrame]:
    """``(store, segment)`` and ``(segment, store_count, centre)``; ``segment`` counts from 1 and is null without a profile.

    K-means moves the centres until none moves any more. It depends on where they start,
    so of several starts the one with the smallest squared distances counts, after
    those that leave no segment empty.
    """
    profiles = materialize(yearly_profiles(df), "store-profiles")
    points = profiles.where("profile is not null").withColumn("features", array_to_vector("profile")).cache()
    best = None
    try:
        for seed in range(starts if not points.isEmpty() else 0):
            model = KMeans(k=segments, seed=seed, tol=1e-4, maxIter=200).fit(points)
            rank = (-sum(size > 0 for size in model.summary.clusterSizes), model.summary.trainingCost)
            if best is None or rank < best[0]:
                best = (rank, model)
    finally:
        points.unpersist()
    placed = profiles.withColumn("segment", F.lit(None).cast("int"))
    if best:
        grouped = best[1].transform(points).select("store", (F.col("prediction") + 1).alias("segment"), "profile")
        placed = grouped.union(profiles.where("profile is null").select("store", F.lit(None).cast("int"), "profile"))
    centres = placed.where("segment is not null").groupBy("segment").agg(
        F.count(F.lit(1)).alias("store_count"), F.array(*(F.avg(F.col("profile")[m]) for m in range(12))).alias("centre"))
    return placed.select("store", "segment"), centres
