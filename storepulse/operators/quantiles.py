"""Exact quantiles without gathering a column into one task.

Spark's exact ``percentile`` merges every distinct value of the column into
one buffer in one task, which does not hold for a large column. Here the
column is first reduced to ``(value, count)`` rows by a partially aggregated
group-by, so a value repeated a billion times is one row. Those rows are
range partitioned on the value, each task keeps a running count over its
own sorted values, and one total per task gives each task its offset.
Every distinct value then knows the ranks it covers, and only the rows at
the wanted ranks (two per quantile) reach the driver.

Interpolation is linear between the two order statistics around
``p * (n - 1)``, the same rule as Spark's ``percentile`` and NumPy's default.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from storepulse.operators.ordering import BROADCAST_ROW_LIMIT, number_within
from storepulse.session import materialize, temporary_copies

_VALUE = "__q_value"
_COUNT = "__q_count"
_PART = "__q_part"
_END = "__q_end"
_START = "__q_start"


def _rank_bounds(probs: Sequence[float], n: int) -> list[tuple[float, int, int]]:
    out = []
    for p in probs:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"quantile probability {p} is outside [0, 1]")
        position = p * (n - 1)
        out.append((position, math.floor(position), math.ceil(position)))
    return out


def _rows_at(counts: DataFrame, wanted: Sequence[int], partitions: int | None) -> list[Row]:
    """The ``(value, count)`` rows that cover the wanted 0-based ranks, with the ranks they cover."""
    n_parts = partitions or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (counts.repartitionByRange(n_parts, F.col(_VALUE).asc())
              .withColumn(_PART, F.spark_partition_id()))
    in_task = Window.partitionBy(_PART).orderBy(_VALUE).rowsBetween(Window.unboundedPreceding, 0)
    # Saved once: a second evaluation could sample other range bounds, and the offsets would not fit.
    local = materialize(ranged.withColumn(_END, F.sum(_COUNT).over(in_task)), "value-ranks")
    # One row per range partition, so the offsets are bounded by the partition count.
    offsets = (local.groupBy(_PART).agg(F.max(_END).alias("__q_total"))
               .withColumn(_START, F.coalesce(
                   F.sum("__q_total").over(Window.orderBy(_PART)
                                           .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .select(_PART, _START))
    ranked = (local.join(F.broadcast(offsets), _PART)
              .select(_VALUE, (F.col(_START) + F.col(_END) - F.col(_COUNT)).alias("first_rank"),
                      (F.col(_START) + F.col(_END)).alias("end_rank")))
    hit = None
    for r in wanted:
        cond = (F.col("first_rank") <= r) & (F.col("end_rank") > r)
        hit = cond if hit is None else hit | cond
    return ranked.where(hit).collect()


def exact_quantiles(df: DataFrame, value: Column | str, probs: Sequence[float],
                    count: int | None = None, partitions: int | None = None) -> list[float | None]:
    """Exact quantiles of the non-null values of ``value``; ``None`` each when there are none.

    ``count`` may pass the number of non-null values when the caller already
    has it, saving one aggregate.
    """
    v = F.col(value) if isinstance(value, str) else value
    values = df.select(v.cast("double").alias(_VALUE)).where(F.col(_VALUE).isNotNull())
    counts = values.groupBy(_VALUE).agg(F.count(F.lit(1)).alias(_COUNT))
    if count is None:
        count = values.count()
    if not count:
        return [None for _ in probs]
    bounds = _rank_bounds(probs, count)
    wanted = sorted({r for _, lo, hi in bounds for r in (lo, hi)})

    with temporary_copies(df.sparkSession):
        rows = _rows_at(counts, wanted, partitions)

    def at(rank: int) -> float:
        for row in rows:
            if row["first_rank"] <= rank < row["end_rank"]:
                return row[_VALUE]
        raise RuntimeError(f"no value covers rank {rank}")

    out = []
    for position, lo, hi in bounds:
        low, high = at(lo), at(hi)
        out.append(low if lo == hi else (hi - position) * low + (position - lo) * high)
    return out


def group_medians(df: DataFrame, group: str, value: str, name: str, block_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``group, name``: the exact median of ``value`` in each group, the mean of the two middle values if there are two.

    Spark's ``percentile`` gathers a group's values, which is fine for groups of at most
    ``block_rows`` rows. Larger ones are ranked across tasks, and only their middle rows are read.
    """
    rows = df.select(group, value).where(F.col(value).isNotNull())
    sizes = rows.groupBy(F.col(group).alias("__large")).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > block_rows)
    median = F.percentile(value, F.lit(0.5)).alias(name)
    if sizes.isEmpty():
        return rows.groupBy(group).agg(median)
    is_large = F.col(group).eqNullSafe(F.col("__large"))
    ranked = number_within(rows.join(sizes, is_large, "left_semi"), [group], [value], "__rank").join(sizes, is_large)
    middle = (F.col("__rank") * 2 >= F.col("__n")) & (F.col("__rank") * 2 <= F.col("__n") + 2)
    return (rows.join(sizes, is_large, "left_anti").groupBy(group).agg(median)
            .union(ranked.where(middle).groupBy(group).agg(
                F.when(F.max("__n") % 2 == 0, (F.min(value) + F.max(value)) / 2)
                .otherwise(F.max(F.when(F.col("__rank") * 2 == F.col("__n") + 1, F.col(value)))).alias(name))))
