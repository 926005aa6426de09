"""Exact, order-independent sums and means, and the two rounding rules.

Double sums depend on the order rows are added in, so the same query can
return different last bits on different partitionings. Every measure in
the panel is written with a few decimal places, so each value is scaled to
an integer number of millionths, summed as a decimal (Spark keeps such
sums on a fast 64-bit path until they pass 10^18 and never overflows), and
only the final result is turned back into a double. The result does not
depend on partitioning, retries or the number of executors.

Two rounding rules coexist:

* half away from zero on the exact decimal value, for query results
  (``round_half_up_ratio``), done in integer arithmetic;
* half to even at the binary value's scale, for cleaning
  (``round_half_even``), i.e. ``rint(x * 10^n) / 10^n``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values are summed as integer multiples of 10^-SCALE.
SCALE = 6
_UNSCALED = "decimal(38,0)"
# Below this bound, 2 * |a| + b of two such integers fits in a 64-bit long.
_LONG_SAFE = 10 ** 18
# Larger values are not summed exactly; a hundred million of this size still fit in 38 digits.
_LARGEST_UNITS = 1e30


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scaled(c, places: int = SCALE) -> Column:
    """``c`` as an exact integer count of ``10^-places`` units.

    Null, NaN and values of ``10^30`` units and more give null; ``oversized_sum`` adds those up.
    """
    units = F.rint(_col(c).cast("double") * float(10 ** places))
    return (F.when(F.abs(units) < float(_LONG_SAFE), units.try_cast("long").cast(_UNSCALED))
            .when(F.abs(units) < _LARGEST_UNITS, units.try_cast(_UNSCALED)))


def unscaled_sum(c, places: int = SCALE) -> Column:
    """Exact sum of ``c`` in ``10^-places`` units, as decimal(38,0); null if all null."""
    return F.sum(scaled(c, places))


def oversized_sum(c, places: int = SCALE) -> Column:
    """Plain sum of the values that ``scaled`` has no room for, infinities among them; null if there are none."""
    value = _col(c).cast("double")
    return F.sum(F.when(~F.isnan(value) & (F.abs(value) * float(10 ** places) >= _LARGEST_UNITS), value))


def total(units: Column, oversized: Column, places: int = SCALE) -> Column:
    """The sum that ``unscaled_sum`` and ``oversized_sum`` (or sums of them) make up together, as a double."""
    exact = units.cast("double") / float(10 ** places)
    return F.when(oversized.isNull(), exact).otherwise(oversized + F.coalesce(exact, F.lit(0.0)))


def exact_sum(c, places: int = SCALE) -> Column:
    """Sum of ``c``, exact unless it holds values too large for that, then converted to double."""
    return total(unscaled_sum(c, places), oversized_sum(c, places), places)


def exact_mean(c, places: int = SCALE) -> Column:
    """Mean of the values of ``c`` that are neither null nor NaN, exact up to the final division."""
    value = _col(c)
    oversized = oversized_sum(value, places)
    number = F.count(F.when(~F.isnan(value.cast("double")), value)).cast("double")
    return (F.when(oversized.isNull(), F.try_divide(unscaled_sum(value, places).cast("double"), number * float(10 ** places)))
            .otherwise(exact_sum(value, places) / number))


def round_half_up_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places`` places.

    Both inputs are exact integers (decimal(38,0) or long). The rounding is
    done in integer arithmetic, so ties are detected exactly. Null when either
    input is null or the denominator is zero.
    """
    # Values below 10^18 stay on 64-bit integers; decimals are touched only
    # when an input does not fit (the fast branch then yields to the slow one).
    num_l, den_l = numerator.try_cast("long"), denominator.try_cast("long")
    limit = F.lit(_LONG_SAFE)
    fits = (num_l < limit) & (num_l > -limit) & (den_l < limit)
    fast = F.signum(num_l) * F.call_function("div", F.abs(num_l) * 2 + den_l, den_l * 2).cast("double")
    num, den = numerator.cast(_UNSCALED), denominator.cast(_UNSCALED)
    q = (F.abs(num) * 2 + den).cast(_UNSCALED)
    slow = F.signum(num) * _floor_div(q, (den * 2).cast(_UNSCALED)).cast("double")
    value = F.when(fits, F.when(den_l > 0, fast)).when(den > 0, slow)
    return value / float(10 ** places) + F.lit(0.0)


def _floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for decimal integers ``a >= 0`` and ``b > 0``."""
    return ((a - F.pmod(a, b)) / b).cast(_UNSCALED)


def rounded_mean(c, places: int, scale: int = SCALE) -> Column:
    """Mean of ``c`` rounded half away from zero to ``places`` places, exactly."""
    return round_half_up_ratio(unscaled_sum(c, scale),
                               F.count(scaled(c, scale)) * F.lit(10 ** (scale - places)), places)


def rounded_sum(c, places: int, scale: int = SCALE) -> Column:
    """Sum of ``c`` rounded half away from zero to ``places`` places, exactly."""
    return round_half_up_ratio(unscaled_sum(c, scale),
                               F.when(F.count(_col(c)) > 0, F.lit(10 ** (scale - places))),
                               places)


def whole_sum_half_even(c, scale: int = SCALE) -> Column:
    """Sum of ``c`` rounded to a whole number, a tie going to the even one, exactly."""
    away = rounded_sum(c, 0, scale)
    tie = F.pmod(unscaled_sum(c, scale), F.lit(10 ** scale)) * 2 == 10 ** scale
    return F.when(tie & (F.pmod(away, F.lit(2.0)) == 1), away - F.signum(away)).otherwise(away)


def round_half_up(c, places: int, scale: int = SCALE) -> Column:
    """A single value rounded half away from zero to ``places`` places."""
    return round_half_up_ratio(scaled(c, scale),
                               F.when(_col(c).isNotNull(), F.lit(10 ** (scale - places))),
                               places)


def round_half_even(c, places: int) -> Column:
    """Half-to-even rounding at the binary value's scale; NaN becomes null, -0.0 becomes 0.0."""
    col = _col(c)
    factor = float(10 ** places)
    value = F.rint(col * factor) / factor if places else F.rint(col)
    return F.when(~F.isnan(col), value + F.lit(0.0))
