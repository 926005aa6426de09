"""Cleaning, features, exports and feed ingestion against DuckDB statements and round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from storepulse.plans import ingestion, preparation
from storepulse.session import export_dir
from tests.conftest import assert_same_rows, duckdb_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("name", ["clean_sales", "build_features", "prepare_sales_tables",
                                  "export_cleaned_csv", "sort_panel", "csv_to_table", "table_recreate"])
def test_preparation_matches_sql(spark, odd_dir, name):
    job = getattr(preparation, name)
    sql = getattr(preparation, f"{name.upper()}_SQL")
    assert_same_rows(_rows(job(spark, odd_dir)), duckdb_rows(odd_dir, sql))


@pytest.mark.parametrize("name", ["ingest_sales_feed", "feed_load_audit", "feed_to_feature_tables", "merge_sales_feed"])
def test_feed_jobs_match_sql(spark, odd_dir, name):
    job = getattr(ingestion, name)
    sql = getattr(ingestion, f"{name.upper()}_SQL")
    assert_same_rows(_rows(job(spark, odd_dir)), duckdb_rows(odd_dir, sql))


def test_export_is_ordered_with_header(spark, small_dir):
    preparation.export_cleaned_csv(spark, small_dir)
    folder = export_dir(spark, "cleaned_sales_csv")
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    lines = []
    for part in parts:
        with open(os.path.join(folder, part)) as handle:
            body = handle.read().splitlines()
        assert body[0] == "store,date,weekly_sales,holiday_flag,temperature,fuel_price,cpi,unemployment"
        lines.extend(body[1:])
    keys = []
    for line in lines:
        store, date = line.split(",")[:2]
        keys.append((int(store), date == "", date))
    assert keys == sorted(keys)


def test_sort_panel_positions(spark, odd_dir):
    result = preparation.sort_panel(spark, odd_dir)
    rows = result.orderBy("position").select("position", "store", "date").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.store, r.date is None, r.date) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], k[2] or 0))
    assert len(rows) == spark.read.parquet(os.path.join(odd_dir, "store_sales.parquet")).count()


def test_ingest_writes_targets_and_quarantine(spark, odd_dir):
    loaded = ingestion.ingest_sales_feed(spark, odd_dir)
    targets = {r[0] for r in loaded.select("target_table").distinct().collect()}
    assert targets <= {"weekly_sales_raw", "weekly_sales_archive"}
    quarantine = spark.table(ingestion.QUARANTINE_TABLE)
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    audit = ingestion.feed_load_audit(spark, odd_dir)
    totals = audit.agg(F.sum("data_rows"), F.sum("rejected_rows")).first()
    assert totals[0] == loaded.count()
    assert totals[1] == quarantine.count()


def test_dashboard_matches_sql(spark, odd_dir):
    from storepulse.plans import dashboard
    actual = _rows(dashboard.sales_dashboard_refresh(spark, odd_dir))
    assert_same_rows(actual, duckdb_rows(odd_dir, dashboard.SALES_DASHBOARD_REFRESH_SQL))
