"""Profiles of a panel and the data behind its charts.

Column profiles are computed in one aggregate over all columns and then
unpivoted, so a table is scanned once however many columns it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions import calendar as cal
from storepulse.functions import exact
from storepulse.operators.ordering import asc, desc, sort_by


def _missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN in a floating-point column."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values (null, or NaN in a double column) per column, in column order."""
    names = df.columns
    counts = df.agg(*[F.count_if(_missing(df, n)).alias(f"c{i}") for i, n in enumerate(names)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("column_name"),
                              F.col(f"c{i}").alias("null_count"))
                     for i, n in enumerate(names)])
    return (counts.select(F.inline(rows)).orderBy("position")
            .select("column_name", "null_count"))


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, name, type, non-missing count and the row total of every column."""
    names = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("row_count"),
                    *[F.count_if(~_missing(df, n)).alias(f"c{i}") for i, n in enumerate(names)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("column_name"),
                              F.lit(df.schema[n].dataType.simpleString().lower()).alias("data_type"),
                              F.col(f"c{i}").alias("non_null"),
                              F.col("row_count").alias("row_count"))
                     for i, n in enumerate(names)])
    return counts.select(F.inline(rows)).orderBy("position")


def preview_rows(df: DataFrame, n: int = 5, order=("store", "date")) -> DataFrame:
    """The first ``n`` rows in ``order`` (nulls last); each task keeps only its own top ``n``."""
    return df.orderBy(*[asc(c) for c in order]).limit(n)


def value_counts(df: DataFrame, column, name: str | None = None) -> DataFrame:
    """Rows per distinct non-null value, most frequent first."""
    c = F.col(column) if isinstance(column, str) else column
    name = name or (column if isinstance(column, str) else "value")
    out = df.select(c.alias(name)).where(F.col(name).isNotNull()).groupBy(name).agg(
        F.count(F.lit(1)).alias("n"))
    return out.orderBy(desc("n"), asc(name))


def store_value_counts(df: DataFrame) -> DataFrame:
    return value_counts(df, "store")


def holiday_value_counts(df: DataFrame) -> DataFrame:
    return value_counts(df, "holiday_flag")


def temp_category_counts(df: DataFrame) -> DataFrame:
    return value_counts(df, cal.temp_band("temperature"), "temp_category")


def distinct_months(df: DataFrame) -> DataFrame:
    """Calendar months in order of first appearance in (store, date) order.

    Each month's first appearance is the smallest (store, date) pair among its
    rows, a partial aggregate; only the twelve month rows are ranked.
    """
    firsts = (df.where(F.col("date").isNotNull())
              .groupBy(cal.month_of("date").alias("month"))
              .agg(F.min(F.struct("store", "date")).alias("_first")))
    ranked = firsts.withColumn("first_seen",
                               F.row_number().over(Window.orderBy("_first", "month")).cast("int"))
    return sort_by(ranked.select("month", "first_seen"), "first_seen")


def temp_category_sales(df: DataFrame) -> DataFrame:
    """Rows, total and mean weekly sales per temperature band, cold to hot.

    One partially aggregated pass grouped by band; rows without a temperature
    form the last, null band.
    """
    band = cal.temp_band("temperature")
    out = (df.groupBy(band.alias("temp_category"))
           .agg(F.count(F.lit(1)).alias("row_count"),
                exact.exact_sum("weekly_sales").alias("total_sales"),
                exact.exact_mean("weekly_sales").alias("avg_weekly_sales")))
    order = (F.when(F.col("temp_category") == "cold", 0).when(F.col("temp_category") == "warm", 1)
             .when(F.col("temp_category") == "hot", 2))
    return out.orderBy(asc(order)).select("temp_category", "row_count", "total_sales", "avg_weekly_sales")
