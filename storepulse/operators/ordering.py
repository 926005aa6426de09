"""Sorting and numbering rows without a single-task bottleneck.

Sorts follow one null rule: nulls are the largest value, so they come last
in ascending order and first in descending order. Ties are broken by the
group keys so that results are repeatable.

``number_rows`` gives 1-based positions in a total order. A window without
``partitionBy`` would pull every row into one task; instead rows are range
partitioned on the order plus a unique tie-breaker (so one hot key, or many
copies of one row, still spread over many tasks), each task numbers its
rows, and one count per task gives each task its offset. The numbered rows
are written once to the shared checkpoint folder, so the numbering survives
lost executors and is computed once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.session import materialize

_TIE = "__row_tie"
_PART = "__row_part"
_LOCAL = "__row_local"
_START = "__row_start"

# Largest side, in rows, that is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 1_000_000


def asc(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def desc(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).desc_nulls_first()


def sort_by(df: DataFrame, *keys) -> DataFrame:
    """Sort with nulls largest; plain names sort ascending."""
    return df.orderBy(*[asc(k) if isinstance(k, str) else k for k in keys])


def sort_rows(df: DataFrame, *keys) -> DataFrame:
    """Sort a row-level result; a unique tie-breaker lets hot keys split across tasks."""
    keyed = df.withColumn(_TIE, F.monotonically_increasing_id())
    ordered = [asc(k) if isinstance(k, str) else k for k in keys]
    return keyed.orderBy(*ordered, F.col(_TIE)).drop(_TIE)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``limit`` rows."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the input arrives in fewer partitions than cores.

    Meant for CPU-heavy per-row work on inputs with few splits (one large
    Parquet row group, one small streaming batch). Inputs that already have at
    least one partition per core, as large tables do, are left as they are,
    so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def tasks_for_scan(scan: DataFrame) -> int:
    """Tasks to sort a plain table scan with: the session's number, or one for every eight input splits if more."""
    return max(int(scan.sparkSession.conf.get("spark.sql.shuffle.partitions")), scan.rdd.getNumPartitions() // 8)


def number_rows(df: DataFrame, order: Sequence, name: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order``.

    ``order`` holds column names (ascending, nulls last) or sort Columns. Rows
    equal in every key get consecutive positions in an unspecified order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [asc(k) if isinstance(k, str) else k for k in order] + [F.col(_TIE).asc()]
    ranged = (df.withColumn(_TIE, F.monotonically_increasing_id())
              .repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys))
    local = (ranged.withColumn(_PART, F.spark_partition_id())
             .withColumn(_LOCAL, F.monotonically_increasing_id()
                         - F.col(_PART).cast("long") * F.lit(1 << 33)))
    local = materialize(local, "numbered")
    # One row per task: a size bounded by the partition count, safe to broadcast.
    offsets = (local.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
               .withColumn(_START, F.coalesce(
                   F.sum("__n").over(Window.orderBy(_PART)
                                     .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .select(_PART, _START))
    return (local.join(F.broadcast(offsets), _PART)
            .withColumn(name, F.col(_START) + F.col(_LOCAL) + 1)
            .drop(_TIE, _PART, _LOCAL, _START))


def with_next(df: DataFrame, groups: Sequence[str], order: str, name: str,
              block_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add ``name``, the value of ``order`` in the next row of the same group; null in a group's last row.

    Groups of at most ``block_rows`` rows are windows. If there are larger ones,
    their rows are numbered across tasks, and each is joined with its successor.
    """
    in_group = F.lead(order).over(Window.partitionBy(*groups).orderBy(F.col(order).asc_nulls_first()))
    keys = {g: f"__large_{i}" for i, g in enumerate(groups)}
    large = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > block_rows).drop("__n").withColumnsRenamed(keys)
    if large.isEmpty():
        return df.withColumn(name, in_group)
    of_large = reduce(and_, (F.col(g).eqNullSafe(F.col(k)) for g, k in keys.items()))
    numbered = number_rows(df.join(large, of_large, "left_semi"), [*groups, F.col(order).asc_nulls_first()], "__at")
    later = numbered.select((F.col("__at") - 1).alias("__before"), F.col(order).alias(name), *(F.col(g).alias(k) for g, k in keys.items()))
    followed = numbered.join(later, (F.col("__at") == F.col("__before")) & of_large, "left").select(*df.columns, name)
    return df.join(large, of_large, "left_anti").withColumn(name, in_group).unionByName(followed)


def number_within(df: DataFrame, groups: Sequence[str], order: Sequence,
                  name: str = "rank") -> DataFrame:
    """Add ``name``, the 1-based position of each row within its group in ``order``.

    Positions come from one global numbering by (groups, order); each group's
    first position is subtracted. Null group keys form their own group.
    """
    pos = "__pos"
    numbered = number_rows(df, [*groups, *order], name=pos)
    keys = {g: f"__group_{i}" for i, g in enumerate(groups)}
    starts = (numbered.groupBy(*groups).agg(F.min(pos).alias("__first"))
              .withColumnsRenamed(keys))
    starts = broadcast_if_small(starts)
    cond = [F.col(g).eqNullSafe(F.col(k)) for g, k in keys.items()]
    joined = numbered.join(starts, cond, "inner")
    return joined.select(*[c for c in df.columns],
                         (F.col(pos) - F.col("__first") + 1).alias(name))
