"""Row counts, calendars and plain projections of the panel.

Each function takes the cleaned panel (``store, date, weekly_sales,
holiday_flag, temperature, fuel_price, cpi, unemployment``) and returns a
lazily evaluated result. Filters on store and date reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import calendar as cal
from storepulse.operators.ordering import sort_by, sort_rows


def store_row_count(df: DataFrame, store: int = 1) -> DataFrame:
    """Rows held by one store; no row when the store is absent."""
    return (df.where(F.col("store") == store)
            .groupBy("store")
            .agg(F.count(F.lit(1)).alias("unique_store_data_count")))


def holiday_row_counts(df: DataFrame, year: int | None = None) -> DataFrame:
    """Rows with a date, per holiday flag (null flag included), optionally in one year."""
    if year is not None:
        df = df.where(cal.in_year("date", year))
    return sort_by(df.groupBy("holiday_flag").agg(F.count("date").alias("date_count")),
                   "holiday_flag")


def distinct_years(df: DataFrame) -> DataFrame:
    """Calendar years present, ascending; a null date gives a null year."""
    return sort_by(df.select(cal.year_of("date").alias("year")).distinct(), "year")


def holiday_store_dates(df: DataFrame) -> DataFrame:
    """Distinct store-weeks flagged as holidays."""
    return sort_by(df.where(F.col("holiday_flag") == 1)
                   .select("store", "date", "holiday_flag").distinct(),
                   "store", "date")


def cpi_unemployment_series(df: DataFrame, ordered: bool = True) -> DataFrame:
    """CPI and unemployment of every row, by store, then date."""
    out = df.select("store", "date", "cpi", "unemployment")
    return sort_rows(out, "store", "date") if ordered else out


def cpi_sales_pairs(df: DataFrame) -> DataFrame:
    """Store, CPI and sales of every row, the data of a scatter plot."""
    return df.select("store", "cpi", "weekly_sales")


def holiday_dates(df: DataFrame) -> DataFrame:
    """The date of every holiday row, repeats kept."""
    return df.where(F.col("holiday_flag") == 1).select("date", "holiday_flag")


def store_month_coverage(df: DataFrame, store: int = 1) -> DataFrame:
    """Distinct sales weeks of one store per year and month."""
    out = (df.where(F.col("store") == store)
           .groupBy(cal.year_of("date").alias("year"), cal.month_of("date").alias("month"))
           .agg(F.count_distinct("date").alias("unique_days")))
    return sort_by(out, "year", "month")


def december_calendar(df: DataFrame, month: int = 12) -> DataFrame:
    """Distinct December sales weeks with their holiday flags, by date."""
    return sort_by(df.where(cal.month_of("date") == month)
                   .select("date", "holiday_flag").distinct(),
                   "date", "holiday_flag")
