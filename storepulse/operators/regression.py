"""Joint linear effects of several measures on a target.

The panel is read once, into the means, spreads and covariances of the measures;
the least-squares fits are then solved from that handful of numbers.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EFFECTS_SCHEMA = "target string, factor string, coefficient double, standardized_coefficient double, r_squared double"

# Factors whose correlation matrix has a smaller eigenvalue than this determine each other.
_DEPENDENT = 1e-10


def _solve(correlations: np.ndarray, with_target: np.ndarray) -> tuple[np.ndarray, float] | None:
    """Standardized coefficients and explained share, or None if the fit is not unique."""
    if not np.isfinite(correlations).all() or np.linalg.eigvalsh(correlations)[0] < _DEPENDENT:
        return None
    effects = np.linalg.solve(correlations, with_target)
    return effects, min(1.0, float(effects @ with_target))


def factor_effects(df: DataFrame, targets: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Least-squares effects on each target of all other ``measures``, fitted together with an intercept.

    One row per target and factor: change of the target per unit of the factor, the same in
    standard deviations, and the share of the target's variance that the fit explains. Only
    rows with every measure present count. All three are null for a constant target and where
    the fit is not unique.
    """
    present = df.select(*measures)
    for name in measures:
        present = present.where(F.col(name).isNotNull() & ~F.isnan(name))
    pairs = list(combinations_with_replacement(range(len(measures)), 2))
    found = present.agg(F.count(F.lit(1)).alias("n"),
                        *[F.covar_pop(measures[i], measures[j]).alias(f"c_{i}_{j}") for i, j in pairs],
                        *[(F.min(m) < F.max(m)).alias(f"varies_{i}") for i, m in enumerate(measures)]).first()
    rows = []
    for target in targets:
        t = measures.index(target)
        factors = [i for i in range(len(measures)) if i != t]
        fit = None
        if found.n > len(factors) and all(found[f"varies_{i}"] for i in range(len(measures))):
            covariance = np.array([[found[f"c_{min(i, j)}_{max(i, j)}"] for j in range(len(measures))] for i in range(len(measures))])
            spread = np.sqrt(np.diag(covariance))
            correlations = covariance / np.outer(spread, spread)
            fit = _solve(correlations[np.ix_(factors, factors)], correlations[factors, t])
        for at, i in enumerate(factors):
            values = (None,) * 3 if fit is None else (float(fit[0][at] * spread[t] / spread[i]), float(fit[0][at]), fit[1])
            rows.append((target, measures[i], *values))
    return df.sparkSession.createDataFrame(rows, EFFECTS_SCHEMA)
