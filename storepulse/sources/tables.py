"""Loading the panel's Parquet tables from a folder.

Each table lives at ``<folder>/<name>.parquet``. Loading is lazy: column
pruning and filters reach the Parquet reader through Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

STORE_SALES = "store_sales"
STORE_SALES_RAW = "store_sales_raw"
FEED_LINES = "sales_feed_lines"
FEED_FILES = "feed_files"
HOLIDAY_WEEKS = "holiday_weeks"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(table_path(folder, name))


def store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned weekly panel."""
    return load(spark, folder, STORE_SALES)


def store_sales_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The raw panel as first loaded."""
    return load(spark, folder, STORE_SALES_RAW)


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export files as text lines."""
    return load(spark, folder, FEED_LINES)


def feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of exported files."""
    return load(spark, folder, FEED_FILES)


def holiday_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """The holiday calendar."""
    return load(spark, folder, HOLIDAY_WEEKS)
