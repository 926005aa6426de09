"""Filling gaps against interpolation store by store."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from storepulse.operators import completion
from storepulse.plans import preparation
from storepulse.schemas import MEASURES
from storepulse.sources import tables
from tests.helpers import d, panel


def _missing(value):
    return value is None or math.isnan(value)


def _filled(rows, holidays):
    """Every row filled by itself, from its store's known values."""
    result = []
    everything = {m: [r[m] for r in rows if not _missing(r[m])] for m in MEASURES}
    known = {}
    for r in rows:
        for m in MEASURES:
            if not _missing(r[m]):
                known.setdefault((r.store, m), {}).setdefault(r.date.toordinal(), []).append(r[m])
    for r in rows:
        cells = {"holiday_flag": int(r.date in holidays) if r.holiday_flag is None else r.holiday_flag}
        for m in MEASURES:
            days = sorted(known.get((r.store, m), {}))
            if not _missing(r[m]):
                cells[m] = r[m]
            elif days:
                cells[m] = float(np.interp(r.date.toordinal(), days, [np.mean(known[r.store, m][day]) for day in days]))
            else:
                cells[m] = float(np.mean(everything[m])) if everything[m] else None
        count = (r.holiday_flag is None) + sum(_missing(r[m]) and cells[m] is not None for m in MEASURES)
        result.append((r.store, r.date, cells["holiday_flag"], count, *(cells[m] for m in MEASURES)))
    return result


def _rounded(rows):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows)


def test_gaps_are_filled_from_the_store_itself(spark, odd_dir):
    source = tables.store_sales(spark, odd_dir)
    holidays = {r.week_date for r in tables.holiday_weeks(spark, odd_dir).collect()}
    found = preparation.fill_missing_data(spark, odd_dir, "odd_complete").select("store", "date", "holiday_flag", "filled_count", *MEASURES).collect()
    expected = _filled(source.where("date is not null").collect(), holidays)
    for a, b in zip(sorted(map(tuple, found), key=repr), sorted(expected, key=repr)):
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:], rel=1e-6)
    assert len(found) == len(expected) and any(r.filled_count for r in found)
    assert spark.table("odd_complete_undated").count() == source.where("date is null").count()


def test_borders_copies_and_measures_that_are_never_known(spark):
    week = [d("2012-01-06"), d("2012-01-13"), d("2012-01-20"), d("2012-02-03")]
    rows = panel(spark, [{"store": 1, "date": week[0], "weekly_sales": None, "cpi": 1.0}, {"store": 1, "date": week[1], "weekly_sales": 10.0},
                         {"store": 1, "date": week[2], "weekly_sales": float("nan"), "holiday_flag": 1}, {"store": 1, "date": week[3], "weekly_sales": 40.0},
                         {"store": 1, "date": week[3], "weekly_sales": 20.0}, {"store": 1, "date": week[3]}, {"store": 2, "date": week[0]}])
    calendar = spark.createDataFrame([(week[0], "made up"), (week[0], "again")], "week_date date, holiday_name string")
    found = completion.fill_missing(rows, calendar).collect()
    assert _rounded((r.store, r.date, r.weekly_sales, r.holiday_flag, r.cpi, r.fuel_price, r.filled_count) for r in found) == _rounded([
        (1, week[0], 10.0, 1, 1.0, None, 2), (1, week[1], 10.0, 0, 1.0, None, 2), (1, week[2], 10 + 20 / 3, 1, 1.0, None, 2),
        (1, week[3], 40.0, 0, 1.0, None, 2), (1, week[3], 20.0, 0, 1.0, None, 2), (1, week[3], 30.0, 0, 1.0, None, 3),
        (2, week[0], 70 / 3, 1, 1.0, None, 3)])
    assert completion.fill_missing(rows.limit(0), calendar).collect() == []
