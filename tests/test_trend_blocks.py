"""The trend report's bounded windows give the same figures as whole-store windows.

The panel rows are made up for the test: one store holds most rows (many
versions of the same weeks), another has a null date, and one has a single
week, so blocks of a few groups cut through stores, years and weeks.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from storepulse.operators import trends
from tests.helpers import panel

COLUMNS = ["store", "year", "month", "week", "avg_fuel_price", "sum_weekly_sales",
           "yearly_avg_fuel_price", "yearly_cumulative_sales", "rolling_avg_fuel_price"]


def _rows():
    rows = []
    start = dt.date(2010, 12, 3)
    for i in range(12):
        day = start + dt.timedelta(weeks=i)
        for version in range(3):
            fuel = round(2.0 + 0.013 * i + 0.001 * version, 3)
            rows.append({"store": 1, "date": day, "fuel_price": fuel, "weekly_sales": 100.0 + i + version})
        rows.append({"store": 1, "date": day, "fuel_price": fuel, "weekly_sales": 100.0 + i + 2})
    rows += [{"store": 2, "date": start + dt.timedelta(weeks=i), "fuel_price": 3.0 + 0.1 * i,
              "weekly_sales": None if i == 2 else 50.5} for i in range(5)]
    rows += [{"store": 2, "date": None, "fuel_price": 3.3, "weekly_sales": 7.25},
             {"store": 3, "date": start, "fuel_price": None, "weekly_sales": 1.0}]
    return rows


def _round(x, places):
    if x is None:
        return None
    return float(Decimal(x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _brute_force(rows, moving_rows=4):
    groups = {}
    for r in rows:
        key = (r["store"], r["date"], r.get("fuel_price"), r.get("weekly_sales"))
        groups[key] = groups.get(key, 0) + 1

    def order(key):
        return tuple((v is None, v if v is not None else 0) for v in key)

    keys = sorted(groups, key=order)
    out = []
    for idx, key in enumerate(keys):
        store, date, fuel, sales = key
        year = date.year if date else None
        week = date.isocalendar()[1] if date else None
        same_year = [k for k in keys if k[0] == store and (k[1].year if k[1] else None) == year
                     and (week is None or (k[1] is not None and k[1].isocalendar()[1] <= week))]
        fuels = [Decimal(str(k[2])) for k in same_year if k[2] is not None]
        sales_ = [Decimal(str(k[3])) for k in same_year if k[3] is not None]
        window = [k for k in keys[max(0, idx - moving_rows + 1):idx + 1] if k[0] == store]
        moving = [Decimal(str(k[2])) for k in window if k[2] is not None]
        out.append((store, year, date.month if date else None, week,
                    _round(Decimal(str(fuel)), 3) if fuel is not None else None,
                    _round(Decimal(str(sales)) * groups[key], 2) if sales is not None else None,
                    _round(sum(fuels) / len(fuels), 3) if fuels else None,
                    _round(sum(sales_), 2) if sales_ else None,
                    _round(sum(moving) / len(moving), 3) if moving else None))
    return out


@pytest.mark.parametrize("block_rows", [3, 5, 8, 1_000_000])
def test_blocks_match_a_whole_store_computation(spark, block_rows):
    rows = _rows()
    got = trends.store_sales_trends(panel(spark, rows), block_rows=block_rows)
    assert got.columns == COLUMNS
    key = lambda r: tuple((v is None, v if v is not None else 0) for v in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(_brute_force(rows), key=key)


def test_block_must_hold_the_lookback(spark):
    with pytest.raises(ValueError):
        trends.store_sales_trends(panel(spark, _rows()), moving_rows=4, block_rows=2)


@pytest.mark.parametrize("block_rows", [4, 1_000_000])
def test_week_numbering_matches_a_brute_force_count(spark, block_rows):
    # Store 1 is large for small blocks, store 2 small, a null store and tied rows included.
    start = dt.date(2011, 1, 7)
    rows = ([{"store": 1, "date": start + dt.timedelta(weeks=i % 6), "unemployment": 7.0 + (i % 3)}
             for i in range(20)]
            + [{"store": 2, "date": start, "unemployment": 5.5}, {"store": 2, "date": None, "unemployment": 1.0},
               {"store": None, "date": start, "unemployment": None}] * 2)
    got = trends.store_week_sequence(panel(spark, rows), block_rows=block_rows).collect()
    assert len(got) == len(rows)

    def order(v):
        return (v is None, v if v is not None else 0)

    want = []
    for store in {r["store"] for r in rows}:
        mine = sorted((r for r in rows if r["store"] == store),
                      key=lambda r: (order(r["date"]), order(r["unemployment"])))
        want += [(store, r["date"], r["unemployment"], i + 1) for i, r in enumerate(mine)]
    key = lambda t: tuple(order(v) for v in t)
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
