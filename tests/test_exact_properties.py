"""Exact sums, means and roundings against Python's decimal arithmetic."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storepulse.functions import exact

# Values with at most three decimal places, including negatives, zero and ties.
values = st.lists(st.one_of(st.none(), st.integers(-10**9, 10**9).map(lambda n: n / 1000)),
                  min_size=0, max_size=40)


def _decimal(v: float) -> Decimal:
    return Decimal(repr(v))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=values)
def test_exact_aggregates_match_decimal(spark, data):
    df = spark.createDataFrame([(v,) for v in data] or [(None,)], "x double")
    row = df.agg(exact.exact_sum("x").alias("s"), exact.exact_mean("x").alias("m"),
                 exact.rounded_mean("x", 2).alias("rm"), exact.rounded_sum("x", 1).alias("rs")).first()
    present = [_decimal(v) for v in data if v is not None]
    if not present:
        assert (row.s, row.m, row.rm, row.rs) == (None, None, None, None)
        return
    total = sum(present)
    mean = total / len(present)
    assert row.s == float(total)
    assert row.m == float(total) / len(present) or abs(row.m - float(mean)) <= abs(float(mean)) * 1e-15
    assert row.rm == float(mean.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    assert row.rs == float(total.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def test_ratio_rounding_beyond_64_bits_matches_decimal_arithmetic(spark):
    rng = random.Random(7)
    pairs = [(0, 3), (5, 10), (-5, 10), (10 ** 18, 2), (-(10 ** 18) - 1, 2), (10 ** 18 - 1, 10 ** 18 + 7)]
    for _ in range(200):
        num = rng.randrange(-(10 ** 30), 10 ** 30) if rng.random() < 0.5 else rng.randrange(-(10 ** 17), 10 ** 17)
        den = rng.randrange(1, 10 ** 20) if rng.random() < 0.3 else rng.randrange(1, 10 ** 6)
        pairs.append((num, den))
    pairs.append((17, 0))
    df = spark.createDataFrame([(Decimal(n), Decimal(d)) for n, d in pairs], "n decimal(38,0), d decimal(38,0)")
    got = [r[0] for r in df.select(exact.round_half_up_ratio(F.col("n"), F.col("d"), 2)).collect()]
    for (n, d), value in zip(pairs, got):
        if d == 0:
            assert value is None
            continue
        with localcontext() as ctx:
            ctx.prec = 80
            want = (Decimal(n) / Decimal(d)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        assert value == float(want) / 100.0 + 0.0, (n, d, value)
