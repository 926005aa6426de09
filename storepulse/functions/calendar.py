"""Calendar parts of the sales week and the temperature band.

Year filters are written as date ranges, never as ``year(date) = y``: a
range reaches the Parquet reader as a pushed filter, a date-part test does not.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Temperature bands in degrees Fahrenheit: below 59 is cold, 59 to 80
# inclusive is warm, above 80 is hot.
COLD_BELOW = 59
HOT_ABOVE = 80


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(c="date") -> Column:
    return F.year(_col(c))


def month_of(c="date") -> Column:
    return F.month(_col(c))


def quarter_of(c="date") -> Column:
    return F.quarter(_col(c))


def iso_week_of(c="date") -> Column:
    """ISO-8601 week number; it is paired with the calendar year, not the ISO year."""
    return F.weekofyear(_col(c))


def temp_band(c="temperature", cold_below: float = COLD_BELOW, hot_above: float = HOT_ABOVE) -> Column:
    """'cold', 'warm' or 'hot'; a null temperature gives a null band."""
    t = _col(c)
    return (F.when(t < cold_below, "cold")
            .when(t <= hot_above, "warm")
            .when(t > hot_above, "hot"))


def in_year(c, year: int) -> Column:
    """``c`` falls in calendar ``year``, written as a pushable date range."""
    return in_years(c, [year])


def in_years(c, years: Iterable[int]) -> Column:
    """``c`` falls in one of ``years``; consecutive years merge into one range."""
    years = sorted(set(int(y) for y in years))
    if not years:
        return F.lit(False)
    ranges, start, prev = [], years[0], years[0]
    for y in years[1:]:
        if y != prev + 1:
            ranges.append((start, prev))
            start = y
        prev = y
    ranges.append((start, prev))
    d = _col(c)
    cond = None
    for lo, hi in ranges:
        part = (d >= F.lit(_dt.date(lo, 1, 1))) & (d < F.lit(_dt.date(hi + 1, 1, 1)))
        cond = part if cond is None else cond | part
    return cond


def before_year(c, year: int) -> Column:
    """``c`` is earlier than January 1st of ``year``."""
    return _col(c) < F.lit(_dt.date(year, 1, 1))


def outside_year(c, year: int) -> Column:
    """``c`` is non-null and not in ``year``."""
    d = _col(c)
    return (d < F.lit(_dt.date(year, 1, 1))) | (d >= F.lit(_dt.date(year + 1, 1, 1)))
