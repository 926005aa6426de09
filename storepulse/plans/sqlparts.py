"""DuckDB expressions shared by the jobs' DuckDB statements.

They restate the library's exact arithmetic: values scaled to millionths
and summed as integers, half-away-from-zero rounding in integer arithmetic,
and correlations that are null instead of NaN for a constant column.
"""

from __future__ import annotations

SCALE = 6


def scaled(x: str) -> str:
    return f"CAST(round_even(({x}) * 1000000.0, 0) AS HUGEINT)"


def exact_sum(x: str) -> str:
    return f"(CAST(CAST(SUM({scaled(x)}) AS BIGINT) AS DOUBLE) / 1000000.0)"


def exact_mean(x: str) -> str:
    return (f"(CAST(CAST(SUM({scaled(x)}) AS BIGINT) AS DOUBLE) "
            f"/ NULLIF(CAST(COUNT({x}) AS DOUBLE) * 1000000.0, 0))")


def half_up_ratio(num: str, den: str, places: int) -> str:
    return (f"(CASE WHEN ({den}) > 0 THEN CAST(sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))) "
            f"AS DOUBLE) / {float(10 ** places)} + 0.0 END)")


def rounded_mean(x: str, places: int) -> str:
    return half_up_ratio(f"SUM({scaled(x)})", f"COUNT({x}) * {10 ** (SCALE - places)}", places)


def rounded_sum(x: str, places: int) -> str:
    return half_up_ratio(f"SUM({scaled(x)})",
                         f"CASE WHEN COUNT({x}) > 0 THEN {10 ** (SCALE - places)} END", places)


def corr(x: str, y: str) -> str:
    both = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return (f"(CASE WHEN min({x}) {both} < max({x}) {both} AND min({y}) {both} < max({y}) {both} THEN "
            f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END)")


def temp_band(t: str = "temperature") -> str:
    return (f"(CASE WHEN {t} < 59 THEN 'cold' WHEN {t} <= 80 THEN 'warm' "
            f"WHEN {t} > 80 THEN 'hot' END)")


def year(d: str = "date") -> str:
    return f"CAST(year({d}) AS INTEGER)"


def month(d: str = "date") -> str:
    return f"CAST(month({d}) AS INTEGER)"


def quarter(d: str = "date") -> str:
    return f"CAST(quarter({d}) AS INTEGER)"


def iso_week(d: str = "date") -> str:
    return f"CAST(week({d}) AS INTEGER)"
