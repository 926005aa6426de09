"""Cleaning: raw panel to cleaned panel, one narrow projection, no row dropped.

Steps, each also usable on its own:

* column names to lower case (``normalize_column_names``);
* day-first date text to a real date (``parse_dates``); impossible dates and
  other layouts become null and are counted by ``date_parse_failures``;
* measures rounded half to even at their binary value's scale
  (``round_measures``): sales and fuel price to 2 places, temperature to 0,
  CPI and unemployment to 3; NaN becomes null and -0.0 becomes 0.0;
* store and holiday flag narrowed to their declared types.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import exact, text
from storepulse.schemas import CLEANED, CLEANING_PLACES, PANEL_COLUMNS


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name; two names that would collide raise an error."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"column names collide when lower-cased: {df.columns}")
    return df.withColumnsRenamed({c: c.lower() for c in df.columns if c != c.lower()})


def normalize_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Rewrite day-first date text as ISO ``yyyy-MM-dd`` text."""
    return df.withColumn(column, text.day_first_to_iso(column))


def parse_dates(df: DataFrame, column: str = "date", lenient: bool = True) -> DataFrame:
    """Turn day-first date text into a date; unparseable text gives null (or raises if strict)."""
    return df.withColumn(column, text.parse_day_first_date(column, lenient))


def parse_iso_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Turn ISO date text into a date."""
    return df.withColumn(column, text.parse_iso_date(column))


def round_measures(df: DataFrame, places: Mapping[str, int] = CLEANING_PLACES) -> DataFrame:
    """Round each measure half to even to its number of places; NaN becomes null."""
    return df.withColumns({c: exact.round_half_even(c, n) for c, n in places.items()})


def narrow_column_types(df: DataFrame, types: Mapping[str, str] | None = None) -> DataFrame:
    """Cast columns to their declared cleaned types."""
    types = types or {f.name: f.dataType.simpleString() for f in CLEANED.fields if f.name != "date"}
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items() if c in df.columns})


def clean_sales(raw: DataFrame, lenient_dates: bool = True) -> DataFrame:
    """The whole cleaning stage in one projection; one output row per input row."""
    renamed = normalize_column_names(raw)
    projections = {
        "store": F.col("store").cast("long"),
        "date": text.parse_day_first_date("date", lenient_dates),
        "holiday_flag": F.col("holiday_flag").cast("int"),
    }
    for column, places in CLEANING_PLACES.items():
        projections[column] = exact.round_half_even(F.col(column).cast("double"), places)
    return renamed.select(*[projections[c].alias(c) for c in PANEL_COLUMNS])


def date_parse_failures(raw: DataFrame, column: str = "Date") -> DataFrame:
    """Rows whose date text is present but does not parse, in one row."""
    value = F.col(column)
    failed = value.isNotNull() & text.parse_day_first_date(value).isNull()
    return raw.agg(F.count_if(failed).alias("unparsed_dates"),
                   F.count_if(value.isNull()).alias("missing_dates"))
