"""Gaps, subtotals, unusual weeks, level shifts, segments and spans on small panels and the dirty tables."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest

from storepulse.operators import cube, gaps, quantiles, seasonal, segments, spans
from storepulse.sources import tables
from storepulse.sources.catalog import table_replace
from tests.helpers import d, panel


def test_week_runs_join_weeks_and_cover_the_span(spark):
    days = {1: ["2011-12-30", "2011-12-30", "2012-01-01", "2012-01-02", "2012-01-20"], 2: ["2012-01-27"], 3: [None], 4: [None, "2012-01-12"]}
    rows = panel(spark, [{"store": s, "date": day and d(day)} for s, dates in days.items() for day in dates])
    found = {(r.store, r.first_week.isoformat(), r.week_count, r.present, r.longest) for r in gaps.week_runs(rows).collect()}
    assert found == {(1, "2011-12-30", 2, True, True), (1, "2012-01-13", 1, False, True), (1, "2012-01-20", 1, True, False),
                     (1, "2012-01-27", 1, False, True), (2, "2011-12-30", 4, False, True), (2, "2012-01-27", 1, True, True),
                     (3, "2011-12-30", 5, False, True), (4, "2011-12-30", 2, False, True), (4, "2012-01-13", 1, True, True),
                     (4, "2012-01-20", 2, False, True)}
    assert gaps.week_runs(panel(spark, [{"store": 1}])).collect() == []
    assert gaps.week_runs(rows.limit(0)).collect() == []


def test_cube_tells_missing_values_from_subtotals(spark):
    rows = panel(spark, [{"store": 1, "date": d("2011-01-07"), "weekly_sales": 1.5, "temperature": float("nan"), "holiday_flag": 0},
                         {"store": 1, "date": None, "weekly_sales": float("nan"), "temperature": 90.0, "holiday_flag": None},
                         {"store": 1, "date": None, "weekly_sales": None, "temperature": 90.0, "holiday_flag": None}])
    found = {tuple(r)[:5]: tuple(r)[5:] for r in cube.sales_cube(rows).collect()}
    assert found[15, None, None, None, None] == (3, 1.5)
    assert found[0, 1, None, "hot", None] == (2, None) and found[0, 1, 2011, None, 0] == (1, 1.5)
    assert found[13, None, None, None, None] == (1, 1.5) and found[13, None, None, "hot", None] == (2, None)
    assert all(sum(n for (level, *_), (n, _) in found.items() if level == at) == 3 for at in range(16))


@pytest.mark.parametrize("block_rows", [1000, 3])
def test_medians_of_many_groups(spark, block_rows):
    rng = np.random.default_rng(2)
    values = {g: rng.integers(0, 6, size).astype(float).tolist() for g, size in enumerate([1, 2, 3, 4, 5, 8, 9, 30])}
    values[None] = [1.0, 2.0, 2.0, 9.0, 9.0]
    frame = spark.createDataFrame([(g, v) for g, vs in values.items() for v in [*vs, None]], "g long, v double").repartition(5)
    found = {r.g: r.m for r in quantiles.group_medians(frame, "g", "v", "m", block_rows).collect()}
    assert found == {g: float(np.median(v)) for g, v in values.items()}


def _cheapest_split(values, least):
    """The best of all splits, tried one by one."""
    n = len(values)
    price = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    tried = []
    for cuts in (c for k in range(n) for c in combinations(range(1, n), k)):
        parts = np.split(values, cuts)
        if min(map(len, parts)) >= least:
            tried.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + price * len(cuts), [0, *cuts]))
    low = min(cost for cost, _ in tried)
    return min((split for cost, split in tried if cost <= low + 1e-9), key=lambda s: (len(s), s))


def test_level_splits_are_the_cheapest():
    rng = np.random.default_rng(6)
    series = [np.repeat(rng.normal(size=3), 4) + rng.normal(size=12) * noise for noise in (0, 0.01, 0.1, 0.3, 1) for _ in range(4)]
    for values in [*series, np.ones(10), np.array([1.0, 1, 1, 5, 5, 5, 1, 1, 1])]:
        assert seasonal.split_levels(values, 2) == _cheapest_split(values, 2)
    assert seasonal.split_levels(np.arange(5.0), 3) == [0]


def test_a_lasting_shift_is_found(spark):
    fridays = [d("2011-01-07") + dt.timedelta(weeks=w) for w in range(60)]
    level = {1: lambda w: 100, 2: lambda w: 100 if w < 20 else 160, 3: lambda w: 200}
    wave = [1 + 0.5 * math.sin(w / 8) for w in range(60)]
    rows = [{"store": s, "date": day, "weekly_sales": (of(w) + (w * s) % 3) * wave[w]} for s, of in level.items() for w, day in enumerate(fridays)]
    found = seasonal.sales_level_shifts(panel(spark, [*rows, rows[0], {"store": 9, "date": fridays[0]}])).collect()
    assert [(r.from_date, r.to_date, r.date_count) for r in sorted(found) if r.store == 2] == \
        [(fridays[0], fridays[19], 20), (fridays[20], fridays[59], 40)]
    assert {r.store for r in found} == {1, 2, 3}


def _weeks(store, first, count, rate=7.0, others=()):
    """Weekly rows of a store; on the weeks in ``others`` its unemployment differs from the region's."""
    return [{"store": store, "date": d("2010-02-05") + dt.timedelta(weeks=week), "fuel_price": 2.5,
             "unemployment": rate + 10 * store if week in others else rate} for week in range(first, first + count)]
