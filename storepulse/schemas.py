"""Schemas of the panel's stages and of the export feed.

The declared types are binding: every stage is built with an explicit
``StructType`` rather than inferred, so a CSV with an odd header cannot
silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight measures of a panel row, in their cleaned (lower-case) names.
PANEL_COLUMNS = ["store", "date", "weekly_sales", "holiday_flag",
                 "temperature", "fuel_price", "cpi", "unemployment"]

# The same columns as written in export headers and the raw table.
RAW_COLUMNS = ["Store", "Date", "Weekly_Sales", "Holiday_Flag",
               "Temperature", "Fuel_Price", "CPI", "Unemployment"]

MEASURES = ["weekly_sales", "temperature", "fuel_price", "cpi", "unemployment"]

# Decimal places kept by cleaning (half-to-even rounding).
CLEANING_PLACES = {"weekly_sales": 2, "temperature": 0, "fuel_price": 2,
                   "cpi": 3, "unemployment": 3}

RAW = T.StructType([
    T.StructField("Store", T.LongType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Weekly_Sales", T.DoubleType()),
    T.StructField("Holiday_Flag", T.LongType()),
    T.StructField("Temperature", T.DoubleType()),
    T.StructField("Fuel_Price", T.DoubleType()),
    T.StructField("CPI", T.DoubleType()),
    T.StructField("Unemployment", T.DoubleType()),
])

CLEANED = T.StructType([
    T.StructField("store", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("weekly_sales", T.DoubleType()),
    T.StructField("holiday_flag", T.IntegerType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("fuel_price", T.DoubleType()),
    T.StructField("cpi", T.DoubleType()),
    T.StructField("unemployment", T.DoubleType()),
])

FEATURES = T.StructType(CLEANED.fields + [
    T.StructField("month", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("temp_category", T.StringType()),
])

# One typed row per well-formed data line of an export file.
FEED_ROW = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("store", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("weekly_sales", T.DoubleType()),
    T.StructField("holiday_flag", T.IntegerType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("fuel_price", T.DoubleType()),
    T.StructField("cpi", T.DoubleType()),
    T.StructField("unemployment", T.DoubleType()),
])

# Lines set aside by ingestion, with the reason.
QUARANTINE = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# Export text as delivered: one row per line of a file.
FEED_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

FEED_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("byte_count", T.LongType()),
    T.StructField("line_count", T.LongType()),
])
