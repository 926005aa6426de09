"""Total sales over every combination of dimensions, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import calendar as cal
from storepulse.functions import exact

DIMENSIONS = ["store", "year", "temp_category", "holiday_flag"]


def sales_cube(df: DataFrame) -> DataFrame:
    """Row count and exact total sales for all 16 subsets of store, year, temperature band and holiday flag.

    ``level`` adds up 8, 4, 2 and 1 for the dimensions that are totalled over, in this
    order; it tells a subtotal from a group whose value is missing. Rows are folded to
    the finest level first, so only that is spread over the subsets, not the panel.
    """
    finest = (df.withColumns({"year": cal.year_of("date"), "temp_category": cal.temp_band(F.nullif("temperature", F.lit(float("nan"))))})
              .groupBy(*DIMENSIONS).agg(F.count(F.lit(1)).alias("n"), exact.unscaled_sum("weekly_sales").alias("units"),
                                        exact.oversized_sum("weekly_sales").alias("oversized")))
    return (finest.cube(*DIMENSIONS)
            .agg(F.grouping_id().cast("int").alias("level"), F.sum("n").alias("row_count"),
                 exact.total(F.sum("units"), F.sum("oversized")).alias("total_sales"))
            .select("level", *DIMENSIONS, "row_count", "total_sales"))
