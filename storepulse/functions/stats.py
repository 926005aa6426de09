"""Covariance and correlation that never raise.

Spark's ``corr`` divides by zero on a constant column and raises under ANSI
mode. Pearson correlation is built from the regression sums instead, and a
zero or missing denominator gives null. Merging the moments of several tasks can
leave a constant column a tiny variance, so whether a column varies is decided by
its smallest and largest value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _varies(value: Column) -> Column:
    return F.min(value) < F.max(value)


def safe_corr(x, y) -> Column:
    """Pearson correlation over rows where both are non-null; null if undefined."""
    x, y = _col(x), _col(y)
    defined = _varies(F.when(y.isNotNull(), x)) & _varies(F.when(x.isNotNull(), y))
    return F.when(defined, F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))))


def population_covariance(x, y) -> Column:
    """Covariance dividing by n, over rows where both are non-null."""
    return F.covar_pop(_col(x), _col(y))


def correlation_from_moments(x, y) -> Column:
    """Population covariance over the product of the two population standard deviations.

    Unlike ``safe_corr`` each standard deviation runs over all non-null values
    of its own column, so the two differ when one side has gaps.
    """
    x, y = _col(x), _col(y)
    return F.when(_varies(x) & _varies(y), F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))
