"""Profiles, chart data, histograms, quality checks and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import approx, histograms, profiling, quality, trends
from storepulse.plans import sqlparts as q
from storepulse.schemas import PANEL_COLUMNS
from storepulse.sources import tables


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the raw panel (null, or NaN in a double column)."""
    return profiling.null_counts(tables.store_sales_raw(spark, tables_dir))


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c not in ("Store", "Date", "Holiday_Flag") else "")
    + ") AS null_count FROM store_sales_raw"
    for c in ["Store", "Date", "Weekly_Sales", "Holiday_Flag", "Temperature", "Fuel_Price", "CPI",
              "Unemployment"])


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type, non-missing count and row total of each raw column."""
    return profiling.schema_profile(tables.store_sales_raw(spark, tables_dir))


SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"COUNT(*) FILTER (WHERE {c} IS NOT NULL"
    + (f" AND NOT isnan({c})" if t == "double" else "")
    + ") AS non_null, COUNT(*) AS row_count FROM store_sales_raw"
    for i, (c, t) in enumerate([("Store", "bigint"), ("Date", "string"), ("Weekly_Sales", "double"),
                                ("Holiday_Flag", "bigint"), ("Temperature", "double"),
                                ("Fuel_Price", "double"), ("CPI", "double"), ("Unemployment", "double")]))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first five cleaned rows in store, date order (then by the other columns)."""
    return profiling.preview_rows(tables.store_sales(spark, tables_dir), n, PANEL_COLUMNS)


PREVIEW_ROWS_SQL = """
SELECT * FROM store_sales
ORDER BY store NULLS LAST, date NULLS LAST, weekly_sales NULLS LAST, holiday_flag NULLS LAST,
         temperature NULLS LAST, fuel_price NULLS LAST, cpi NULLS LAST, unemployment NULLS LAST
LIMIT 5
"""


def store_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per non-null store."""
    return profiling.store_value_counts(tables.store_sales(spark, tables_dir))


STORE_VALUE_COUNTS_SQL = """
SELECT store, COUNT(*) AS n FROM store_sales WHERE store IS NOT NULL GROUP BY store
"""


def holiday_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per non-null holiday flag, the data of the holiday count chart."""
    return profiling.holiday_value_counts(tables.store_sales(spark, tables_dir))


HOLIDAY_VALUE_COUNTS_SQL = """
SELECT holiday_flag, COUNT(*) AS n FROM store_sales WHERE holiday_flag IS NOT NULL GROUP BY 1
"""


def temp_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per temperature band, the data of the band chart."""
    return profiling.temp_category_counts(tables.store_sales(spark, tables_dir))


TEMP_CATEGORY_COUNTS_SQL = f"""
SELECT {q.temp_band()} AS temp_category, COUNT(*) AS n FROM store_sales
WHERE temperature IS NOT NULL GROUP BY 1
"""


def temp_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, total and mean weekly sales per temperature band."""
    return profiling.temp_category_sales(tables.store_sales(spark, tables_dir))


TEMP_CATEGORY_SALES_SQL = f"""
SELECT {q.temp_band()} AS temp_category, COUNT(*) AS row_count,
       {q.exact_sum('weekly_sales')} AS total_sales, {q.exact_mean('weekly_sales')} AS avg_weekly_sales
FROM store_sales GROUP BY 1
ORDER BY CASE {q.temp_band()} WHEN 'cold' THEN 0 WHEN 'warm' THEN 1 WHEN 'hot' THEN 2 END NULLS LAST
"""


def monthly_sales_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per calendar month, pooling years, for the monthly line chart."""
    return trends.monthly_sales_series(tables.store_sales(spark, tables_dir))


MONTHLY_SALES_SERIES_SQL = f"""
SELECT {q.month()} AS month, {q.exact_sum('weekly_sales')} AS total_sales
FROM store_sales WHERE date IS NOT NULL GROUP BY 1
"""


def distinct_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar months in order of first appearance in store, date order."""
    return profiling.distinct_months(tables.store_sales(spark, tables_dir))


DISTINCT_MONTHS_SQL = f"""
WITH f AS (SELECT {q.month()} AS month, MIN(store) AS s FROM store_sales WHERE date IS NOT NULL GROUP BY 1),
g AS (SELECT f.month, f.s, MIN(t.date) AS d FROM f JOIN store_sales t
      ON t.store = f.s AND {q.month('t.date')} = f.month GROUP BY 1, 2)
SELECT month, CAST(row_number() OVER (ORDER BY s, d, month) AS INTEGER) AS first_seen FROM g
"""


def _histogram_sql(column: str, bins: int | None = None) -> str:
    """DuckDB statement of ``histograms.histogram``; ``bins=None`` sizes the bins automatically."""
    auto = ("CASE WHEN hi0 = lo0 THEN 1 ELSE CAST(ceil((hi0 - lo0) / least(greatest("
            "2.0 * (q3 - q1) / cbrt(n), (hi0 - lo0) / sqrt(n) / 2.0), (hi0 - lo0) / (log2(n) + 1.0))) "
            "AS BIGINT) END")
    nbins = str(bins) if bins else auto
    return f"""
WITH v AS (SELECT CAST({column} AS DOUBLE) AS x FROM store_sales
           WHERE {column} IS NOT NULL AND NOT isnan({column})),
s AS (SELECT COUNT(*) AS n, MIN(x) AS lo0, MAX(x) AS hi0,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
p AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi, {nbins} AS nb
      FROM s WHERE n > 0),
b AS (SELECT lo, nb, (hi - lo) / nb AS width FROM p),
g AS (SELECT x, (SELECT lo FROM b) AS lo, (SELECT width FROM b) AS width, (SELECT nb FROM b) AS nb FROM v),
g2 AS (SELECT *, CAST(least(greatest(floor((x - lo) / width), 0), nb - 1) AS BIGINT) AS guess FROM g),
c AS (SELECT CASE WHEN x < lo + guess * width THEN guess - 1
                  WHEN x >= lo + (guess + 1) * width AND guess < nb - 1 THEN guess + 1
                  ELSE guess END AS bin, COUNT(*) AS n
      FROM g2 GROUP BY 1),
allbins AS (SELECT unnest(range(nb)) AS bin, lo, width FROM b)
SELECT CAST(a.bin AS INTEGER) AS bin, a.lo + a.bin * a.width AS lower,
       a.lo + (a.bin + 1) * a.width AS upper, COALESCE(c.n, 0) AS n
FROM allbins a LEFT JOIN c ON a.bin = c.bin
"""


def cpi_histogram(spark: SparkSession, tables_dir: str, bins: int = 40) -> DataFrame:
    """CPI in 40 equal-width bins."""
    return histograms.histogram(tables.store_sales(spark, tables_dir), "cpi", bins)


CPI_HISTOGRAM_SQL = _histogram_sql("cpi", 40)


def fuel_price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuel price in automatically sized equal-width bins."""
    return histograms.histogram(tables.store_sales(spark, tables_dir), "fuel_price")


FUEL_PRICE_HISTOGRAM_SQL = _histogram_sql("fuel_price")


def temperature_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature in automatically sized equal-width bins."""
    return histograms.histogram(tables.store_sales(spark, tables_dir), "temperature")


TEMPERATURE_HISTOGRAM_SQL = _histogram_sql("temperature")


def unemployment_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unemployment in automatically sized equal-width bins."""
    return histograms.histogram(tables.store_sales(spark, tables_dir), "unemployment")


UNEMPLOYMENT_HISTOGRAM_SQL = _histogram_sql("unemployment")


def holiday_calendar_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose holiday flag disagrees with the holiday calendar."""
    return quality.holiday_calendar_check(tables.store_sales(spark, tables_dir),
                                          tables.holiday_weeks(spark, tables_dir))


HOLIDAY_CALENDAR_CHECK_SQL = """
SELECT s.store, s.date, s.holiday_flag,
       CASE WHEN h.week_date IS NOT NULL THEN 1 ELSE 0 END AS expected_flag
FROM store_sales s LEFT JOIN holiday_weeks h ON s.date = h.week_date
WHERE s.date IS NOT NULL
  AND (s.holiday_flag IS NULL OR s.holiday_flag <> CASE WHEN h.week_date IS NOT NULL THEN 1 ELSE 0 END)
"""


def duplicate_store_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-weeks occurring more than once, exact repeats told from conflicting versions."""
    return quality.duplicate_store_weeks(tables.store_sales(spark, tables_dir))


DUPLICATE_STORE_WEEKS_SQL = """
WITH v AS (SELECT store, date, weekly_sales, holiday_flag, temperature, fuel_price, cpi, unemployment,
                  COUNT(*) AS c FROM store_sales GROUP BY ALL)
SELECT store, date, CAST(SUM(c) AS BIGINT) AS row_count, COUNT(*) AS version_count,
       COUNT(*) > 1 AS conflicting
FROM v GROUP BY store, date HAVING SUM(c) >= 2
"""


def indicator_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and median of each cleaned measure."""
    return approx.indicator_quartiles(tables.store_sales(spark, tables_dir))


def approx_stores_per_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct stores reporting each sales week."""
    return approx.approx_stores_per_week(tables.store_sales(spark, tables_dir))
