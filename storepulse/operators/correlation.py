"""Covariance and correlation of the panel's measures.

All are single global aggregates: each task folds its rows into a few
moments and one final task merges them, so skew does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import stats


def covariance(df: DataFrame, x: str = "cpi", y: str = "weekly_sales",
               name: str = "covariance") -> DataFrame:
    """Population covariance of two measures, in one row."""
    return df.agg(stats.population_covariance(x, y).alias(name))


def correlation_from_moments(df: DataFrame, x: str = "cpi", y: str = "weekly_sales",
                             name: str = "correlation_coefficient") -> DataFrame:
    """Covariance over the product of standard deviations, in one row."""
    return df.agg(stats.correlation_from_moments(x, y).alias(name))


def correlation(df: DataFrame, x: str, y: str, name: str = "correlation",
                holiday_flag: int | None = None) -> DataFrame:
    """Pearson correlation of two measures, optionally within one holiday flag."""
    if holiday_flag is not None:
        df = df.where(F.col("holiday_flag") == holiday_flag)
    return df.agg(stats.safe_corr(x, y).alias(name))


def correlations_with(df: DataFrame, target: str, factors: Sequence[str],
                      names: Sequence[str] | None = None) -> DataFrame:
    """Correlations of several factors with one target, in one row and one pass."""
    names = names or [f"{f}_{target}" for f in factors]
    return df.agg(*[stats.safe_corr(f, target).alias(n) for f, n in zip(factors, names)])
