"""Models of the weekly panel: what drives sales and unemployment, and what stores will sell."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import forecast, regression
from storepulse.sources import catalog, tables

TARGETS = ["weekly_sales", "unemployment"]
MEASURES = ["weekly_sales", "temperature", "fuel_price", "cpi", "unemployment"]


def factor_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint linear effects of the other measures on weekly sales and on unemployment."""
    return regression.factor_effects(tables.store_sales(spark, tables_dir), TARGETS, MEASURES)


def predict_weekly_sales(spark: SparkSession, tables_dir: str, split: dt.date = dt.date(2012, 1, 1),
                         table: str = "sales_model") -> DataFrame:
    """Learn store levels and week seasons from the rows before ``split`` and predict every store-week from then on.

    The model is kept in the tables ``<table>_seasons`` and ``<table>_levels``.
    """
    panel = tables.store_sales(spark, tables_dir).select("store", "date", "weekly_sales")
    history = panel.where(F.col("date") < F.lit(split))
    catalog.table_replace(forecast.week_seasons(history), f"{table}_seasons")
    seasons = spark.table(f"{table}_seasons")
    catalog.table_replace(forecast.store_levels(history, seasons), f"{table}_levels")
    return forecast.predict_sales(panel.where(F.col("date") >= F.lit(split)), seasons, spark.table(f"{table}_levels"))
