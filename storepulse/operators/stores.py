"""Per-store rankings, comparisons and factor profiles.

Everything here is one ``groupBy("store")``: partial aggregation on each
task folds a hot store into one small buffer before the shuffle, so a store
holding a third of all rows costs no more than any other. Means are exact
(see ``functions.exact``) and therefore independent of partitioning.

Reports that set two per-store measures side by side are one aggregate,
not a join of two aggregates of the same table; the join's only visible
effect, that a null store never matches, is kept by nulling the second
measure for the null store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import calendar as cal
from storepulse.functions import exact
from storepulse.operators.ordering import asc, desc, sort_by


def _joined_side(value: Column) -> Column:
    """A measure that came from the right side of a join on store: null for the null store."""
    return F.when(F.col("store").isNotNull(), value)


def store_avg_unemployment_rounded(df: DataFrame, places: int = 3) -> DataFrame:
    """Mean unemployment per store rounded half away from zero, highest first."""
    out = df.groupBy("store").agg(exact.rounded_mean("unemployment", places).alias("avg_unemployment"))
    return out.orderBy(desc("avg_unemployment"), asc("store"))


def store_avg_temp_vs_unemployment(df: DataFrame) -> DataFrame:
    """Mean temperature beside mean unemployment per store."""
    out = df.groupBy("store").agg(
        exact.exact_mean("temperature").alias("avg_temp"),
        _joined_side(exact.exact_mean("unemployment")).alias("avg_unemploy"))
    return out.orderBy(desc("avg_temp"), desc("avg_unemploy"), asc("store"))


def store_fuel_vs_unemployment(df: DataFrame, stat: str = "max") -> DataFrame:
    """Highest (``stat="max"``) or lowest (``"min"``) fuel price beside unemployment per store.

    Both variants sort by the fuel price, highest first.
    """
    agg = F.max if stat == "max" else F.min
    fuel = f"{stat}_fuel_price"
    unemp = f"{stat}_unemploy_rate"
    out = df.groupBy("store").agg(agg("fuel_price").alias(fuel),
                                  _joined_side(agg("unemployment")).alias(unemp))
    return out.orderBy(desc(fuel), asc("store"))


def store_unemployment_extreme(df: DataFrame, stat: str = "max") -> DataFrame:
    """Highest unemployment per store, descending; or lowest, ascending."""
    name = f"{stat}_unemployment"
    if stat == "max":
        return df.groupBy("store").agg(F.max("unemployment").alias(name)).orderBy(desc(name), asc("store"))
    return df.groupBy("store").agg(F.min("unemployment").alias(name)).orderBy(asc(name), asc("store"))


def store_avg_unemployment(df: DataFrame) -> DataFrame:
    """Unrounded mean unemployment per store, highest first."""
    out = df.groupBy("store").agg(exact.exact_mean("unemployment").alias("avg_unemployment"))
    return out.orderBy(desc("avg_unemployment"), asc("store"))


def store_measure_profile(df: DataFrame, measure: str) -> DataFrame:
    """Range and mean of one measure beside mean unemployment, by mean unemployment descending."""
    out = df.groupBy("store").agg(
        F.max(measure).alias(f"max_{measure}"),
        F.min(measure).alias(f"min_{measure}"),
        exact.exact_mean(measure).alias(f"avg_{measure}"),
        exact.exact_mean("unemployment").alias("avg_unemployment"))
    return out.orderBy(desc("avg_unemployment"), asc("store"))


def store_factor_report(df: DataFrame, measures: Sequence[str] = ("weekly_sales", "temperature",
                                                                   "fuel_price", "cpi", "unemployment")) -> DataFrame:
    """Range and mean of every measure per store, with the row count, in one pass."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for m in measures:
        aggs += [F.max(m).alias(f"max_{m}"), F.min(m).alias(f"min_{m}"),
                 exact.exact_mean(m).alias(f"avg_{m}")]
    return sort_by(df.groupBy("store").agg(*aggs), "store")


def store_temp_category_counts(df: DataFrame, count_name: str = "temp_cat_count",
                               by_band: bool = True) -> DataFrame:
    """Rows per store and temperature band (null band included).

    ``by_band=False`` sorts by store only, as the mix report does.
    """
    out = (df.groupBy("store", cal.temp_band("temperature").alias("temp_category"))
           .agg(F.count(F.lit(1)).alias(count_name)))
    return sort_by(out, "store", "temp_category") if by_band else out.orderBy(asc("store"), asc("temp_category"))


def store_quarter_totals(df: DataFrame, measure: str = "quarter") -> DataFrame:
    """Per store and quarter, the sum of ``measure``.

    By default the report sums the quarter number itself (so each group holds
    quarter times its row count); pass ``measure="weekly_sales"`` for sales,
    or use ``store_quarter_sales`` for sales per year and quarter.
    """
    q = cal.quarter_of("date").alias("quarter")
    keyed = df.select("store", q, *([] if measure == "quarter" else [measure]))
    total = F.sum(measure) if measure == "quarter" else exact.exact_sum(measure)
    out = keyed.groupBy("store", "quarter").agg(total.alias("sum_quarter"))
    return sort_by(out, "store", "quarter")


def store_quarter_sales(df: DataFrame) -> DataFrame:
    """Total sales and weeks per store, year and calendar quarter.

    The year is kept so that partial quarters at either end of the history
    can be told apart from full ones.
    """
    out = (df.groupBy("store", cal.year_of("date").alias("year"), cal.quarter_of("date").alias("quarter"))
           .agg(exact.exact_sum("weekly_sales").alias("total_sales"),
                F.count(F.lit(1)).alias("weeks")))
    return sort_by(out, "store", "year", "quarter")


def store_sales_volatility(df: DataFrame) -> DataFrame:
    """Per store: weeks with sales, mean and sample standard deviation of weekly sales, and their ratio.

    The coefficient of variation (standard deviation over mean) ranks stores
    by how unsteady their sales are, most unsteady first; it is null when a
    store has fewer than two sales weeks or a zero mean. One partially
    aggregated pass grouped by store. The standard deviation is a double sum
    whose last bits depend on the order rows are added in, so it is reported
    in cents and the ratio to six places.
    """
    sales = F.col("weekly_sales")
    out = (df.groupBy("store")
           .agg(F.count(sales).alias("sales_weeks"),
                exact.exact_mean(sales).alias("avg_weekly_sales"),
                F.stddev_samp(sales).alias("_sd")))
    cv = F.round(F.try_divide(F.col("_sd"), F.col("avg_weekly_sales")), 6)
    out = out.select("store", "sales_weeks", "avg_weekly_sales",
                     F.round("_sd", 2).alias("stddev_weekly_sales"),
                     cv.alias("coefficient_of_variation"))
    return out.orderBy(F.col("coefficient_of_variation").desc_nulls_last(), asc("store"))
