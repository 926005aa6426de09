"""Data-quality checks of the panel: holiday flags and repeated store-weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.ordering import broadcast_if_small, sort_by
from storepulse.schemas import PANEL_COLUMNS


def holiday_calendar_check(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows with a date whose holiday flag is null or differs from the calendar.

    The calendar (one row per holiday week) is broadcast after a size check;
    a larger calendar falls back to a shuffled join.
    """
    weeks = broadcast_if_small(calendar.select(F.col("week_date").alias("_week")).distinct())
    flagged = (df.where(F.col("date").isNotNull())
               .join(weeks, F.col("date") == F.col("_week"), "left")
               .withColumn("expected_flag", F.when(F.col("_week").isNotNull(), 1).otherwise(0)))
    return (flagged.where(F.col("holiday_flag").isNull()
                          | (F.col("holiday_flag") != F.col("expected_flag")))
            .select("store", "date", "holiday_flag", "expected_flag"))


def duplicate_store_weeks(df: DataFrame) -> DataFrame:
    """Store-weeks with two or more rows, telling exact repeats from conflicting versions.

    Copies collapse in a first aggregate over all eight columns (map-side, so
    many copies of one row never meet in one task); a second aggregate counts
    rows and versions per store-week.
    """
    versions = df.groupBy(*PANEL_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    out = (versions.groupBy("store", "date")
           .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("version_count"))
           .where(F.col("row_count") >= 2)
           .withColumn("conflicting", F.col("version_count") > 1))
    return sort_by(out, "store", "date")
