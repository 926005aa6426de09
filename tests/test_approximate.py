"""Approximate profiles meet their stated error bounds against exact answers."""

from __future__ import annotations

import math

import pytest

from storepulse.plans import profiles
from tests.conftest import duckdb_rows

MEASURES = ["weekly_sales", "temperature", "fuel_price", "cpi", "unemployment"]


@pytest.mark.parametrize("folder_name", ["odd_dir", "medium_dir"])
def test_store_counts_per_week_within_five_percent(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = {r["date"]: r["store_count"] for r in profiles.approx_stores_per_week(spark, folder).collect()}
    exact = dict(duckdb_rows(folder, "SELECT date, COUNT(DISTINCT store) FROM store_sales GROUP BY date"))
    assert set(got) == set(exact)
    for date, n in exact.items():
        assert abs(got[date] - n) <= 0.05 * n, (date, got[date], n)


def _rank_ok(folder: str, measure: str, value, p: float) -> bool:
    (n, below, at_most), = duckdb_rows(folder, f"""
        SELECT COUNT({measure}) FILTER (WHERE NOT isnan({measure})),
               COUNT(*) FILTER (WHERE {measure} < {value!r}),
               COUNT(*) FILTER (WHERE {measure} <= {value!r})
        FROM store_sales""")
    target = p * n
    # Some rank the value takes (between its first and last copy) is within 1% of n.
    return below - 0.01 * n <= target <= at_most + 0.01 * n


@pytest.mark.parametrize("folder_name", ["odd_dir", "medium_dir"])
def test_quartile_ranks_within_one_percent(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    rows = {r["measure"]: r for r in profiles.indicator_quartiles_approx(spark, folder).collect()}
    assert sorted(rows) == sorted(MEASURES)
    for measure in MEASURES:
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            value = rows[measure][name]
            assert value is not None and not math.isnan(value)
            assert _rank_ok(folder, measure, value, p), (measure, name, value)
