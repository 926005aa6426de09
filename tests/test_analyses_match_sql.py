"""Every job that has a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from storepulse.plans import profiles
from tests.conftest import assert_same_rows, duckdb_rows
PROFILES = [
    "null_counts", "schema_profile", "store_value_counts", "holiday_value_counts",
    "temp_category_counts", "temp_category_sales", "monthly_sales_series", "distinct_months",
    "holiday_calendar_check", "duplicate_store_weeks", "preview_rows", "cpi_histogram",
    "fuel_price_histogram", "temperature_histogram", "unemployment_histogram",
]


def _check(spark, folder, module, name, rel=0.0):
    job = getattr(module, name)
    sql = getattr(module, f"{name.upper()}_SQL")
    actual = [tuple(r) for r in job(spark, folder).collect()]
    assert_same_rows(actual, duckdb_rows(folder, sql), rel=rel)


@pytest.mark.parametrize("name", PROFILES)
def test_profiles(spark, odd_dir, name):
    _check(spark, odd_dir, profiles, name)


@pytest.mark.parametrize("name", PROFILES)
def test_profiles_on_medium_tables(spark, medium_dir, name):
    _check(spark, medium_dir, profiles, name)
