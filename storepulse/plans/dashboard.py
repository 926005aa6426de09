"""The published sales dashboard, refreshed from the feature stage.

The dashboard shows, per store and month, sales with their holiday share,
the weather mix and the regional indicators. The job derives the features
from the cleaned panel, aggregates them per (store, year, month) in one
pass, replaces the ``sales_dashboard`` table and its CSV export (the file a
BI tool picks up), and returns the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions import calendar as cal
from storepulse.functions import exact
from storepulse.operators.features import sales_features
from storepulse.operators.ordering import sort_by
from storepulse.session import export_dir
from storepulse.sources import catalog, csv_io, tables

DASHBOARD_TABLE = "sales_dashboard"


def dashboard_rows(features: DataFrame) -> DataFrame:
    """Per (store, year, month): weeks, sales totals, holiday share, band mix and indicator means."""
    holiday = F.col("holiday_flag") == 1
    band = F.col("temp_category")
    out = (features.groupBy("store", cal.year_of("date").alias("year"), "month")
           .agg(F.count(F.lit(1)).alias("weeks"),
                exact.exact_sum("weekly_sales").alias("total_sales"),
                exact.exact_sum(F.when(holiday, F.col("weekly_sales"))).alias("holiday_sales"),
                exact.exact_mean("weekly_sales").alias("avg_weekly_sales"),
                F.count_if(band == "cold").alias("cold_weeks"),
                F.count_if(band == "warm").alias("warm_weeks"),
                F.count_if(band == "hot").alias("hot_weeks"),
                exact.exact_mean("temperature").alias("avg_temperature"),
                exact.exact_mean("fuel_price").alias("avg_fuel_price"),
                exact.exact_mean("cpi").alias("avg_cpi"),
                exact.exact_mean("unemployment").alias("avg_unemployment")))
    return sort_by(out.withColumn("holiday_share",
                                  F.try_divide(F.col("holiday_sales"), F.col("total_sales"))),
                   "store", "year", "month")


def sales_dashboard_refresh(spark: SparkSession, tables_dir: str, table: str = DASHBOARD_TABLE) -> DataFrame:
    """Rebuild the dashboard table and its CSV export from the cleaned panel."""
    catalog.table_replace(dashboard_rows(sales_features(tables.store_sales(spark, tables_dir))), table)
    result = spark.table(table)
    csv_io.csv_sink(result, export_dir(spark, table))
    return result


def _mean(x: str) -> str:
    return (f"(CAST(CAST(SUM(CAST(round_even(({x}) * 1000000.0, 0) AS HUGEINT)) AS BIGINT) AS DOUBLE) "
            f"/ NULLIF(CAST(COUNT({x}) AS DOUBLE) * 1000000.0, 0))")


def _sum(x: str) -> str:
    return f"(CAST(CAST(SUM(CAST(round_even(({x}) * 1000000.0, 0) AS HUGEINT)) AS BIGINT) AS DOUBLE) / 1000000.0)"


SALES_DASHBOARD_REFRESH_SQL = f"""
WITH f AS (
  SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    CASE WHEN temperature < 59 THEN 'cold' WHEN temperature <= 80 THEN 'warm'
         WHEN temperature > 80 THEN 'hot' END AS temp_category
  FROM store_sales
), g AS (
  SELECT store, year, month, COUNT(*) AS weeks,
    {_sum('weekly_sales')} AS total_sales,
    {_sum('CASE WHEN holiday_flag = 1 THEN weekly_sales END')} AS holiday_sales,
    {_mean('weekly_sales')} AS avg_weekly_sales,
    COUNT(*) FILTER (WHERE temp_category = 'cold') AS cold_weeks,
    COUNT(*) FILTER (WHERE temp_category = 'warm') AS warm_weeks,
    COUNT(*) FILTER (WHERE temp_category = 'hot') AS hot_weeks,
    {_mean('temperature')} AS avg_temperature, {_mean('fuel_price')} AS avg_fuel_price,
    {_mean('cpi')} AS avg_cpi, {_mean('unemployment')} AS avg_unemployment
  FROM f GROUP BY store, year, month
)
SELECT *, holiday_sales / NULLIF(total_sales, 0) AS holiday_share FROM g
"""
