"""Sales relative to what all stores sell on the same date, and what stands out in them.

Dividing by the date's mean cancels the season, so a store's remaining values can be
compared over the year: single weeks far from its usual level, and dates at which the
level itself changes.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import exact
from storepulse.operators.ordering import BROADCAST_ROW_LIMIT
from storepulse.operators.quantiles import group_medians

LEVELS_SCHEMA = "store long, from_date date, to_date date, date_count long, level double"


def finite_sales(df: DataFrame) -> DataFrame:
    """Rows with a date and weekly sales that are neither null, NaN nor infinite."""
    return df.where(F.col("date").isNotNull() & (F.abs("weekly_sales") < float("inf")))


def date_means(rows: DataFrame) -> DataFrame:
    """Mean sales of all stores for each date (``usual_date``), where it is above zero."""
    return (rows.groupBy(F.col("date").alias("usual_date")).agg(exact.exact_mean("weekly_sales").alias("date_mean"))
            .where("date_mean > 0"))


def unusual_weeks(df: DataFrame, limit: float = 5.0, block_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows whose sales are further from the store's usual ones than ``limit`` times its usual distance.

    ``relative_sales`` are sales over the date's mean; ``usual_sales`` is the store's median
    of these and ``usual_distance`` the median of their distances to it. Both medians are
    exact. Distances below 1e-9 count as zero.
    """
    rows = finite_sales(df).select("store", "date", "weekly_sales")
    relative = (rows.join(date_means(rows), F.col("date") == F.col("usual_date"))
                .select("store", "date", "weekly_sales", (F.col("weekly_sales") / F.col("date_mean")).alias("relative_sales")))
    with_usual = relative.join(group_medians(relative, "store", "relative_sales", "usual_sales", block_rows), "store")
    apart = F.abs(F.col("relative_sales") - F.col("usual_sales"))
    distant = with_usual.withColumn("distance", F.when(apart < 1e-9, 0.0).otherwise(apart))
    return (distant.join(group_medians(distant, "store", "distance", "usual_distance", block_rows), "store")
            .where(F.col("distance") > limit * F.col("usual_distance"))
            .select("store", "date", "weekly_sales", "relative_sales", "usual_sales", "usual_distance"))


def split_levels(values: np.ndarray, least: int) -> list[int]:
    """Where the levels of a series begin, for the split of lowest cost.

    The cost is the sum of squared distances to each level's mean and, for each level
    after the first, ``3 ln(n)`` times half the mean squared step between neighbours.
    Costs within 1e-9 are ties: fewer levels win, then earlier beginnings. The best split
    up to each date is built from the best splits up to earlier ones.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    price = 3 * math.log(n) * float(np.mean(np.diff(values) ** 2)) / 2
    centred = values - values.mean()
    sums, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred ** 2))
    cost, begins = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = -price  # the first level is free
    for end in range(least, n + 1):
        start = np.arange(0, end - least + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + np.maximum(spread, 0) + price
        tied = np.flatnonzero(total <= total.min() + 1e-9)
        begins[end] = min(((*begins[i], int(i)) for i in tied), key=lambda split: (len(split), split))
        cost[end] = total[begins[end][-1]]
    return list(begins[n])


def sales_level_shifts(df: DataFrame, least_dates: int = 13) -> DataFrame:
    """Stretches of at least ``least_dates`` dates in which a store's relative sales keep one level.

    Each store's series has one value for each date: the mean of its rows over that of all
    stores. It is as long as the calendar, so a store's whole series fits in one task.
    """
    rows = finite_sales(df)
    series = (rows.groupBy("store", "date").agg(exact.exact_mean("weekly_sales").alias("store_mean"))
              .join(date_means(rows), F.col("date") == F.col("usual_date"))
              .select("store", "date", (F.col("store_mean") / F.col("date_mean")).alias("value")))

    def levels(store: pd.DataFrame) -> pd.DataFrame:
        store = store.sort_values("date", ignore_index=True)
        begins = split_levels(store["value"].to_numpy(), least_dates)
        parts = [store.iloc[a:b] for a, b in zip(begins, [*begins[1:], len(store)])]
        return pd.DataFrame([(p["store"].iloc[0], p["date"].iloc[0], p["date"].iloc[-1], len(p), p["value"].mean()) for p in parts],
                            columns=["store", "from_date", "to_date", "date_count", "level"])

    # A number of tasks of its own: the series are small, but splitting them is not.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return series.repartition(tasks, "store").groupBy("store").applyInPandas(levels, LEVELS_SCHEMA)
