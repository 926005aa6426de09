"""Calendar and weather features of the cleaned panel."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storepulse.functions import calendar as cal


def add_month(df: DataFrame, date_col: str = "date", name: str = "month") -> DataFrame:
    return df.withColumn(name, cal.month_of(date_col))


def add_quarter(df: DataFrame, date_col: str = "date", name: str = "quarter") -> DataFrame:
    return df.withColumn(name, cal.quarter_of(date_col))


def add_temp_category(df: DataFrame, temp_col: str = "temperature", name: str = "temp_category",
                      cold_below: float = cal.COLD_BELOW, hot_above: float = cal.HOT_ABOVE) -> DataFrame:
    """Band the (already rounded) temperature: cold, warm or hot; null stays null."""
    return df.withColumn(name, cal.temp_band(temp_col, cold_below, hot_above))


def sales_features(cleaned: DataFrame, date_col: str = "date", temp_col: str = "temperature") -> DataFrame:
    """The feature stage: cleaned rows plus month, quarter and temperature band, in one projection."""
    return cleaned.withColumns({
        "month": cal.month_of(date_col),
        "quarter": cal.quarter_of(date_col),
        "temp_category": cal.temp_band(temp_col),
    })
