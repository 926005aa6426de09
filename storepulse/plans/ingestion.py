"""Ingestion of CSV exports delivered as text lines, with a manifest of files.

``ingest_sales_feed`` loads every listed file into its target raw table and
sets malformed lines aside; ``feed_load_audit`` reconciles what was found
with the manifest; ``feed_to_feature_tables`` carries the raw rows on
through cleaning and features; ``merge_sales_feed`` keeps the latest version
of each store-week.

The classified lines are written once to the cluster's shared checkpoint
folder, then every table is written from that copy: the text is parsed once
however many tables are written, and a lost executor does not force a
re-parse. The copy is removed once the tables are written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.functions import exact, text
from storepulse.operators import feed, features, upsert, versions
from storepulse.schemas import CLEANING_PLACES, FEATURES, FEED_ROW, PANEL_COLUMNS
from storepulse.session import materialize, temporary_copies
from storepulse.sources import catalog, tables

QUARANTINE_TABLE = "feed_quarantine"
RAW_TARGET = "weekly_sales_raw"


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified lines, written once to the shared checkpoint folder.

    Only rejected lines keep their text, the one place it is read again, so
    the copy holds typed values rather than a second copy of the input text.
    """
    lines = tables.feed_lines(spark, tables_dir)
    files = tables.feed_files(spark, tables_dir)
    classified = feed.classify_lines(lines, files)
    kept = classified.withColumn("line", F.when(F.col("outcome") == "rejected", F.col("line")))
    return materialize(kept, "classified-feed")


def ingest_sales_feed(spark: SparkSession, tables_dir: str,
                      quarantine_table: str = QUARANTINE_TABLE) -> DataFrame:
    """Load every listed export into its target table; malformed lines go to quarantine.

    Each target table named in the manifest is replaced with its rows.
    Returns the loaded rows of all targets, read back from the tables.
    """
    targets = sorted(r[0] for r in tables.feed_files(spark, tables_dir)
                     .select("target_table").where("target_table is not null").distinct().collect())
    with temporary_copies(spark):
        classified = _classified(spark, tables_dir)
        loaded = feed.loaded_rows(classified)
        for target in targets:
            catalog.table_replace(loaded.where(F.col("target_table") == target), target)
        catalog.table_replace(feed.rejected_lines(classified), quarantine_table)
    return reduce(DataFrame.unionByName, [spark.table(t) for t in targets] or [spark.createDataFrame([], FEED_ROW)])


def feed_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed export: lines found against the manifest, rows loaded, rejected and blank."""
    return feed.load_audit(tables.feed_lines(spark, tables_dir), tables.feed_files(spark, tables_dir))


def clean_feed_rows(rows: DataFrame) -> DataFrame:
    """Clean typed feed rows: parse the day-first date and round the measures half to even."""
    projections = {"date": text.parse_day_first_date("date"),
                   **{c: exact.round_half_even(c, n) for c, n in CLEANING_PLACES.items()}}
    return rows.withColumns(projections)


def feed_to_feature_tables(spark: SparkSession, tables_dir: str, prefix: str = "feed") -> DataFrame:
    """End to end: listed raw exports to raw, cleaned and feature tables.

    Rows are those loaded for the ``weekly_sales_raw`` target. Tables
    ``<prefix>_raw``, ``<prefix>_cleaned`` and ``<prefix>_features`` and the
    quarantine ``<prefix>_quarantine`` are replaced. Returns the feature rows
    keyed by file and line.
    """
    with temporary_copies(spark):
        classified = _classified(spark, tables_dir).where(F.col("target_table") == RAW_TARGET)
        catalog.table_replace(feed.loaded_rows(classified).drop("target_table"), f"{prefix}_raw")
        catalog.table_replace(feed.rejected_lines(classified), f"{prefix}_quarantine")
    raw = spark.table(f"{prefix}_raw")
    catalog.table_replace(clean_feed_rows(raw).select("file_path", "line_no", *PANEL_COLUMNS),
                          f"{prefix}_cleaned")
    catalog.table_replace(features.sales_features(spark.table(f"{prefix}_cleaned")), f"{prefix}_features")
    return spark.table(f"{prefix}_features")


def _dated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded for the raw table with their date parsed, and as written in ``date_text``, and their file's arrival time.

    They are written once to the shared checkpoint folder: dates are parsed and arrival times found once,
    however often the rows are read.
    """
    arrival = F.max("arrived_at").over(Window.partitionBy("file_path"))
    files = tables.feed_files(spark, tables_dir).withColumn("arrived_at", arrival)
    classified = feed.classify_lines(tables.feed_lines(spark, tables_dir), files, carry=["arrived_at"]).where(F.col("target_table") == RAW_TARGET)
    dated = classified.select("outcome", "file_path", "line_no", "store", F.col("date").alias("date_text"), *PANEL_COLUMNS[2:],
                              text.parse_day_first_date("date").alias("date"), "arrived_at")
    return materialize(dated, "dated-feed").where(F.col("outcome") == "loaded").drop("outcome")


def _delivered(dated: DataFrame) -> DataFrame:
    """The dated rows that have a store and a date."""
    return dated.where("store is not null and date is not null").drop("date_text")


def delivered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every store-week that the listed exports deliver, with its arrival time."""
    return _delivered(_dated_rows(spark, tables_dir))


def sales_as_known(spark: SparkSession, tables_dir: str, table: str = "sales_versions") -> DataFrame:
    """Keep every version of each store's week in ``table`` with the time it was valid, and return them.

    ``panel_as_known`` reads the panel as of any moment from that table.
    """
    with temporary_copies(spark):
        catalog.table_replace(versions.known_versions(delivered_rows(spark, tables_dir)), table)
    return spark.table(table).select("store", "date", "known_from", "known_until", *PANEL_COLUMNS[2:], "file_path", "line_no")


def panel_as_known(spark: SparkSession, moments: Sequence[dt.datetime], table: str = "sales_versions") -> DataFrame:
    """The panel as it was known at each of ``moments``, so that a report of that time can be repeated."""
    return versions.as_known_at(spark.table(table), moments).select("as_of", *PANEL_COLUMNS)


def feature_upsert(spark: SparkSession, tables_dir: str, table: str = "live_features", batches: int = 4) -> DataFrame:
    """Build the feature table from all listed exports, applied in ``batches`` in order of arrival.

    The table keeps the newest version of each store-week. Each batch rewrites only the
    months it changes, as ``<table>_log`` tells; later exports are applied the same way
    with ``operators.upsert.apply_exports``.
    """
    upsert.create_feature_table(spark, table)
    with temporary_copies(spark):
        delivered = delivered_rows(spark, tables_dir).withColumn("arrived_at", F.col("arrived_at").cast("timestamp"))
        ends = delivered.agg(F.percentile_approx(F.unix_micros("arrived_at"), [i / batches for i in range(1, batches + 1)])).first()[0] or []
        start = None
        for number, end in enumerate(sorted(set(ends)), 1):
            arrival = F.unix_micros("arrived_at")
            part = delivered.where(arrival <= end if start is None else (arrival > start) & (arrival <= end))
            upsert.apply_exports(part, table, str(number))
            start = end
    return spark.table(table).select(*FEATURES.fieldNames())


def merge_sales_feed(spark: SparkSession, tables_dir: str, table: str = "current_sales") -> DataFrame:
    """Keep one current row per store and week of all listed exports: the latest arrival wins.

    ``table`` holds the current rows, ``<table>_history`` the versions they replaced and
    ``<table>_set_aside`` rows without a usable store or date, with the date as written.
    All three are replaced, so merging the same files again changes nothing.
    """
    with temporary_copies(spark):
        dated = _dated_rows(spark, tables_dir)
        usable = F.col("store").isNotNull() & F.col("date").isNotNull()
        catalog.table_replace(dated.where(~usable).drop("date", "arrived_at").withColumnRenamed("date_text", "date"), f"{table}_set_aside")
        delivered = _delivered(dated)
        catalog.table_replace(versions.current_versions(delivered), table)
        catalog.table_replace(versions.replaced_versions(delivered, spark.table(table)), f"{table}_history")
    return spark.table(table).select(*PANEL_COLUMNS, "file_path", "line_no", "version_count")


# --- DuckDB statements of the same results ------------------------------------

_NAMES = ["store", "date", "weekly_sales", "holiday_flag", "temperature", "fuel_price", "cpi",
          "unemployment"]
_SORTED_NAMES = "[" + ", ".join(f"'{n}'" for n in sorted(_NAMES)) + "]"
_MISSING = "('', 'na', 'n/a', 'nan', 'null')"
_DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INTEGER_RE = r"[+-]?[0-9]+"


def _bound(name: str) -> str:
    pos = f"COALESCE(list_position(header, '{name}'), 0)"
    raw = f"CASE WHEN {pos} > 0 THEN fields[{pos}] END"
    return f"CASE WHEN lower({raw}) IN {_MISSING} THEN NULL ELSE {raw} END AS t_{name}"


def _bad(name: str) -> str:
    if name in ("store", "holiday_flag"):
        cast = "BIGINT" if name == "store" else "INTEGER"
        return (f"(t_{name} IS NOT NULL AND (NOT regexp_full_match(t_{name}, '{_INTEGER_RE}') "
                f"OR TRY_CAST(t_{name} AS {cast}) IS NULL))")
    return f"(t_{name} IS NOT NULL AND NOT regexp_full_match(t_{name}, '{_DECIMAL_RE}'))"


FEED_CLASSIFICATION_SQL = f"""
WITH hdr AS (
  SELECT file_path, list_transform(string_split(rtrim(line, chr(13)), ','), lambda x: lower(trim(x))) AS header,
         rtrim(line, chr(13)) AS header_line
  FROM sales_feed_lines WHERE line_no = 1
), f AS (
  SELECT l.file_path, l.line_no, l.line, m.target_table, h.header, h.header_line,
         list_transform(string_split(rtrim(l.line, chr(13)), ','), lambda x: trim(x)) AS fields
  FROM sales_feed_lines l JOIN feed_files m ON l.file_path = m.file_path
  LEFT JOIN hdr h ON l.file_path = h.file_path
), b AS (
  SELECT *, {", ".join(_bound(n) for n in _NAMES)} FROM f
), c AS (
  SELECT *, CASE
      WHEN line_no = 1 OR rtrim(line, chr(13)) = header_line THEN 'header'
      WHEN trim(rtrim(line, chr(13))) = '' THEN 'blank'
      WHEN header IS NULL OR len(fields) <> len(header)
           OR {" OR ".join(_bad(n) for n in _NAMES if n != "date")} THEN 'rejected'
      ELSE 'loaded' END AS outcome
  FROM b
), classified AS (
  SELECT file_path, line_no, target_table, outcome,
    TRY_CAST(t_store AS BIGINT) AS store, t_date AS date,
    TRY_CAST(t_weekly_sales AS DOUBLE) AS weekly_sales, TRY_CAST(t_holiday_flag AS INTEGER) AS holiday_flag,
    TRY_CAST(t_temperature AS DOUBLE) AS temperature, TRY_CAST(t_fuel_price AS DOUBLE) AS fuel_price,
    TRY_CAST(t_cpi AS DOUBLE) AS cpi, TRY_CAST(t_unemployment AS DOUBLE) AS unemployment,
    trim(rtrim(line, chr(13))) = '' AS is_blank
  FROM c
)"""

INGEST_SALES_FEED_SQL = FEED_CLASSIFICATION_SQL + """
SELECT file_path, line_no, target_table, store, date, weekly_sales, holiday_flag, temperature,
       fuel_price, cpi, unemployment
FROM classified WHERE outcome = 'loaded'
"""

FEED_LOAD_AUDIT_SQL = FEED_CLASSIFICATION_SQL + f""", per_file AS (
  SELECT file_path, COUNT(*) AS lines_found,
         COUNT(*) FILTER (WHERE outcome = 'loaded') AS data_rows,
         COUNT(*) FILTER (WHERE outcome = 'rejected') AS rejected_rows,
         COUNT(*) FILTER (WHERE outcome = 'blank') AS blank_lines
  FROM classified GROUP BY file_path
)
SELECT m.file_path, m.target_table, m.line_count,
       COALESCE(p.lines_found, 0) AS lines_found, COALESCE(p.data_rows, 0) AS data_rows,
       COALESCE(p.rejected_rows, 0) AS rejected_rows, COALESCE(p.blank_lines, 0) AS blank_lines,
       COALESCE(len(h.header) = 8 AND list_sort(h.header) = {_SORTED_NAMES}, false) AS header_ok,
       m.line_count = COALESCE(p.lines_found, 0) AS count_matches
FROM feed_files m LEFT JOIN per_file p ON m.file_path = p.file_path
LEFT JOIN hdr h ON m.file_path = h.file_path
"""

FEED_TO_FEATURE_TABLES_SQL = FEED_CLASSIFICATION_SQL + """, cleaned AS (
  SELECT file_path, line_no, store,
    CASE WHEN regexp_full_match(trim(date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
         THEN try_strptime(trim(date), '%d-%m-%Y')::DATE END AS date,
    round_even(weekly_sales * 100, 0) / 100 + 0.0 AS weekly_sales, holiday_flag,
    round_even(temperature, 0) + 0.0 AS temperature,
    round_even(fuel_price * 100, 0) / 100 + 0.0 AS fuel_price,
    round_even(cpi * 1000, 0) / 1000 + 0.0 AS cpi,
    round_even(unemployment * 1000, 0) / 1000 + 0.0 AS unemployment
  FROM classified WHERE outcome = 'loaded' AND target_table = 'weekly_sales_raw'
)
SELECT *, CAST(month(date) AS INTEGER) AS month, CAST(quarter(date) AS INTEGER) AS quarter,
  CASE WHEN temperature < 59 THEN 'cold' WHEN temperature <= 80 THEN 'warm'
       WHEN temperature > 80 THEN 'hot' END AS temp_category
FROM cleaned
"""

FEED_VERSIONS_SQL = FEED_CLASSIFICATION_SQL + """, versions AS (
  SELECT c.* REPLACE (CASE WHEN regexp_full_match(trim(date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                           THEN try_strptime(trim(date), '%d-%m-%Y')::DATE END AS date), a.arrived_at
  FROM classified c JOIN (SELECT file_path, max(arrived_at) AS arrived_at FROM feed_files GROUP BY file_path) a
    ON c.file_path = a.file_path
  WHERE outcome = 'loaded' AND target_table = 'weekly_sales_raw'
)"""

MERGE_SALES_FEED_SQL = FEED_VERSIONS_SQL + """
SELECT store, date, weekly_sales, holiday_flag, temperature, fuel_price, cpi, unemployment, file_path, line_no,
  COUNT(*) OVER (PARTITION BY store, date) AS version_count
FROM versions WHERE store IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store, date
  ORDER BY arrived_at DESC NULLS LAST, file_path DESC, line_no DESC) = 1
"""

SALES_AS_KNOWN_SQL = FEED_VERSIONS_SQL + """, arrivals AS (
  FROM versions WHERE store IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store, date, arrived_at ORDER BY file_path DESC, line_no DESC) = 1
)
SELECT store, date, arrived_at AS known_from, lead(arrived_at) OVER (PARTITION BY store, date ORDER BY arrived_at) AS known_until,
  weekly_sales, holiday_flag, temperature, fuel_price, cpi, unemployment, file_path, line_no
FROM arrivals
"""

FEATURE_UPSERT_SQL = FEED_VERSIONS_SQL + """, newest AS (
  FROM versions WHERE store IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store, date ORDER BY arrived_at DESC, file_path DESC, line_no DESC) = 1
), cleaned AS (
  SELECT store, date, round_even(weekly_sales * 100, 0) / 100 + 0.0 AS weekly_sales, holiday_flag,
    round_even(temperature, 0) + 0.0 AS temperature, round_even(fuel_price * 100, 0) / 100 + 0.0 AS fuel_price,
    round_even(cpi * 1000, 0) / 1000 + 0.0 AS cpi, round_even(unemployment * 1000, 0) / 1000 + 0.0 AS unemployment
  FROM newest
)
SELECT *, CAST(month(date) AS INTEGER) AS month, CAST(quarter(date) AS INTEGER) AS quarter,
  CASE WHEN temperature < 59 THEN 'cold' WHEN temperature <= 80 THEN 'warm' WHEN temperature > 80 THEN 'hot' END AS temp_category
FROM cleaned
"""
