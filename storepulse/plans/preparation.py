"""Preparation jobs: raw panel to cleaned and feature tables, exports and ordering.

Each job that publishes a table writes it once and returns the table read
back, so the result a caller sees is what was stored, and its lineage
starts at the stored files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import cleaning, completion, features
from storepulse.operators.ordering import number_rows, sort_rows, tasks_for_scan
from storepulse.schemas import CLEANED, PANEL_COLUMNS
from storepulse.session import export_dir
from storepulse.sources import catalog, csv_io, tables

CLEANED_TABLE = "sales_cleaned"
FEATURES_TABLE = "sales_features"
PREPARED_CLEANED_TABLE = "prepared_sales_cleaned"
PREPARED_FEATURES_TABLE = "prepared_sales_features"


def clean_sales(spark: SparkSession, tables_dir: str, table: str = CLEANED_TABLE) -> DataFrame:
    """Clean the raw panel into ``table`` (replacing it) and return the stored rows.

    The number of dates that failed to parse is recorded in
    ``<table>_date_report`` beside it.
    """
    raw = tables.store_sales_raw(spark, tables_dir)
    catalog.table_replace(cleaning.clean_sales(raw), table)
    catalog.table_replace(cleaning.date_parse_failures(raw), f"{table}_date_report")
    return spark.table(table)


CLEAN_SALES_SQL = """
SELECT Store AS store,
  CASE WHEN regexp_full_match(trim(Date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
       THEN try_strptime(trim(Date), '%d-%m-%Y')::DATE END AS date,
  round_even(CASE WHEN NOT isnan(Weekly_Sales) THEN Weekly_Sales END * 100, 0) / 100 + 0.0 AS weekly_sales,
  CAST(Holiday_Flag AS INTEGER) AS holiday_flag,
  round_even(CASE WHEN NOT isnan(Temperature) THEN Temperature END, 0) + 0.0 AS temperature,
  round_even(CASE WHEN NOT isnan(Fuel_Price) THEN Fuel_Price END * 100, 0) / 100 + 0.0 AS fuel_price,
  round_even(CASE WHEN NOT isnan(CPI) THEN CPI END * 1000, 0) / 1000 + 0.0 AS cpi,
  round_even(CASE WHEN NOT isnan(Unemployment) THEN Unemployment END * 1000, 0) / 1000 + 0.0 AS unemployment
FROM store_sales_raw
"""


def build_features(spark: SparkSession, tables_dir: str, table: str = FEATURES_TABLE) -> DataFrame:
    """Add month, quarter and temperature band to the cleaned panel, store it in ``table``."""
    catalog.table_replace(features.sales_features(tables.store_sales(spark, tables_dir)), table)
    return spark.table(table)


BUILD_FEATURES_SQL = """
SELECT *, CAST(month(date) AS INTEGER) AS month, CAST(quarter(date) AS INTEGER) AS quarter,
  CASE WHEN temperature < 59 THEN 'cold' WHEN temperature <= 80 THEN 'warm'
       WHEN temperature > 80 THEN 'hot' END AS temp_category
FROM store_sales
"""


def prepare_sales_tables(spark: SparkSession, tables_dir: str,
                         cleaned_table: str = PREPARED_CLEANED_TABLE,
                         features_table: str = PREPARED_FEATURES_TABLE) -> DataFrame:
    """The whole preparation run: raw panel to cleaned table to feature table.

    Both stages are published as tables and as CSV folders with a header
    row; every write replaces the previous one. Returns the feature rows.
    """
    raw = tables.store_sales_raw(spark, tables_dir)
    catalog.table_replace(cleaning.clean_sales(raw), cleaned_table)
    cleaned = spark.table(cleaned_table)
    csv_io.csv_sink(cleaned, export_dir(spark, cleaned_table))
    catalog.table_replace(features.sales_features(cleaned), features_table)
    result = spark.table(features_table)
    csv_io.csv_sink(result, export_dir(spark, features_table))
    return result


PREPARE_SALES_TABLES_SQL = f"""
WITH cleaned AS ({CLEAN_SALES_SQL})
SELECT *, CAST(month(date) AS INTEGER) AS month, CAST(quarter(date) AS INTEGER) AS quarter,
  CASE WHEN temperature < 59 THEN 'cold' WHEN temperature <= 80 THEN 'warm'
       WHEN temperature > 80 THEN 'hot' END AS temp_category
FROM cleaned
"""


def export_cleaned_csv(spark: SparkSession, tables_dir: str, name: str = "cleaned_sales_csv") -> DataFrame:
    """Publish the cleaned panel as a CSV folder ordered by store, then date.

    The folder has a header with the eight lower-case names, ISO dates and
    empty fields for nulls, and replaces any earlier export. Returns the rows
    read back from the written files.
    """
    path = export_dir(spark, name)
    csv_io.csv_sink(sort_rows(tables.store_sales(spark, tables_dir), "store", "date"), path)
    return csv_io.csv_scan(spark, path, CLEANED, strict=True)


EXPORT_CLEANED_CSV_SQL = """
SELECT store, date, weekly_sales, holiday_flag, temperature, fuel_price, cpi, unemployment FROM store_sales
"""


def fill_missing_data(spark: SparkSession, tables_dir: str, table: str = "sales_complete") -> DataFrame:
    """Fill every gap of the cleaned panel, store it in ``table`` and return it with the number of cells filled.

    Rows without a date have no place in the store's series; ``<table>_undated`` keeps them.
    """
    panel = tables.store_sales(spark, tables_dir)
    catalog.table_replace(completion.fill_missing(panel.where("date is not null"), tables.holiday_weeks(spark, tables_dir)), table)
    catalog.table_replace(panel.where("date is null"), f"{table}_undated")
    return spark.table(table)


def sort_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned panel in store, then date order, with each row's 1-based position.

    Rows equal in store and date are further ordered by their other columns,
    so only exact copies share an interchangeable position.
    """
    panel = tables.store_sales(spark, tables_dir)
    numbered = number_rows(panel, PANEL_COLUMNS, partitions=tasks_for_scan(panel))
    return numbered.select("position", *PANEL_COLUMNS)


SORT_PANEL_SQL = """
SELECT row_number() OVER (ORDER BY store NULLS LAST, date NULLS LAST, weekly_sales NULLS LAST,
         holiday_flag NULLS LAST, temperature NULLS LAST, fuel_price NULLS LAST, cpi NULLS LAST,
         unemployment NULLS LAST) AS position, *
FROM store_sales
"""


def csv_to_table(spark: SparkSession, tables_dir: str, table: str = "sales_from_csv", path: str | None = None) -> DataFrame:
    """Save the cleaned panel as CSV, load that into ``table`` (replacing it) and return the stored rows."""
    path = path or export_dir(spark, table)
    csv_io.csv_sink(tables.store_sales(spark, tables_dir), path)
    return catalog.csv_to_table(spark, table, path, CLEANED)


CSV_TO_TABLE_SQL = "SELECT * FROM store_sales"


def table_recreate(spark: SparkSession, tables_dir: str, table: str = "raw_sales_typed") -> DataFrame:
    """Create ``table`` anew with the panel's declared types, fill it with the raw panel and return it."""
    raw = cleaning.parse_dates(cleaning.normalize_column_names(tables.store_sales_raw(spark, tables_dir)))
    measures = [f.name for f in CLEANED.fields if f.dataType.typeName() == "double"]
    typed = cleaning.narrow_column_types(raw.withColumns({m: F.when(~F.isnan(m), F.col(m)) for m in measures}))
    catalog.table_recreate(spark, table, CLEANED)
    catalog.table_append(typed, table)
    return spark.table(table)


TABLE_RECREATE_SQL = """
SELECT Store, CASE WHEN regexp_full_match(trim(Date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                   THEN try_strptime(trim(Date), '%d-%m-%Y')::DATE END,
  CASE WHEN NOT isnan(Weekly_Sales) THEN Weekly_Sales END, Holiday_Flag, CASE WHEN NOT isnan(Temperature) THEN Temperature END,
  CASE WHEN NOT isnan(Fuel_Price) THEN Fuel_Price END, CASE WHEN NOT isnan(CPI) THEN CPI END,
  CASE WHEN NOT isnan(Unemployment) THEN Unemployment END
FROM store_sales_raw
"""
