"""A seasonal sales model: each store's usual level times the season of the ISO week.

The season of a week is its sales over what the stores open then sell on average;
a store's level is its sales over the seasons of its weeks, so that a store seen
only around Christmas is not taken for a large one. Both come from sums per store
and week. Sums are exact, so a rerun gives the same model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import calendar, exact


def _store_weeks(history: DataFrame) -> DataFrame:
    """Sales and number of rows with sales per store and ISO week."""
    return (history.where(F.col("date").isNotNull() & exact.scaled("weekly_sales").isNotNull())
            .groupBy("store", calendar.iso_week_of("date").alias("week"))
            .agg(exact.exact_sum("weekly_sales").alias("sales"), F.count(F.lit(1)).alias("n")))


def week_seasons(history: DataFrame) -> DataFrame:
    """``week, season`` for every ISO week seen; 1 is an average week, and so is one without a positive season."""
    weeks = _store_weeks(history)
    means = weeks.groupBy("store").agg((exact.exact_sum("sales") / F.sum("n")).alias("mean"))
    season = F.try_divide(exact.exact_sum("sales"), exact.exact_sum(F.col("mean") * F.col("n")))
    return (weeks.join(means, "store").groupBy("week").agg(season.alias("season"))
            .withColumn("season", F.when(F.col("season") > 0, F.col("season")).otherwise(1.0)))


def store_levels(history: DataFrame, seasons: DataFrame) -> DataFrame:
    """``store, level`` for every store with sales, and one row without a store for all together."""
    weeks = _store_weeks(history).join(F.broadcast(seasons), "week")  # at most 53 seasons
    return (weeks.groupBy("store").agg(exact.exact_sum("sales").alias("sales"),
                                       exact.exact_sum(F.col("season") * F.col("n")).alias("weight"))
            .where("store is not null").rollup("store")
            .agg(F.try_divide(exact.exact_sum("sales"), exact.exact_sum("weight")).alias("level")))


def predict_sales(panel: DataFrame, seasons: DataFrame, levels: DataFrame) -> DataFrame:
    """``store, date, actual_sales, predicted_sales`` for every store and date of ``panel``.

    A store without a level gets the level of all stores together, or 0 if the model saw no sales.
    """
    overall = levels.where("store is null").first()
    usual = F.lit(float(overall.level) if overall and overall.level is not None else 0.0)
    return (panel.where("date is not null").groupBy("store", "date").agg(exact.exact_mean("weekly_sales").alias("actual_sales"))
            .withColumn("week", calendar.iso_week_of("date"))
            .join(F.broadcast(seasons), "week", "left")
            .join(levels.where("store is not null"), "store", "left")
            .select("store", "date", "actual_sales",
                    (F.coalesce("level", usual) * F.coalesce("season", F.lit(1.0))).alias("predicted_sales")))
