"""Versions known at any moment and the feature table refreshed in parts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storepulse.operators import upsert, versions
from storepulse.plans import ingestion
from storepulse.schemas import FEATURES, PANEL_COLUMNS
from storepulse.session import materialize
from storepulse.sources.catalog import table_location
from tests.conftest import assert_same_rows, duckdb_rows
from tests.helpers import d

DELIVERED = ("store long, date date, weekly_sales double, holiday_flag int, temperature double, fuel_price double, cpi double, "
             "unemployment double, arrived_at timestamp, file_path string, line_no long")


def at(day: int) -> dt.datetime:
    return dt.datetime(2012, 1, day)


def delivered(spark, *rows):
    """Versions ``(store, date, sales, arrived_at, file_path, line_no)``; the other measures are the same in all."""
    return spark.createDataFrame([(s, d(day), sales, 0, 40.0, 2.5, 200.0, 8.0, *age) for s, day, sales, *age in rows], DELIVERED)


@pytest.mark.parametrize("block_rows", [1000, 1])
def test_versions_are_valid_until_the_next_arrival(spark, block_rows):
    rows = delivered(spark, (1, "2011-12-30", 5.0, at(3), "b", 2), (1, "2011-12-30", 6.0, at(1), "c", 1), (1, "2011-12-30", 7.0, at(3), "b", 10),
                     (1, "2011-12-30", 9.0, at(3), "a", 99), (1, "2011-12-30", 7.0, at(5), "d", 1), (2, "2011-12-30", None, at(5), "d", 2),
                     (1, "2011-12-23", 1.0, at(2), "x", 1), (1, "2011-12-23", 2.0, None, "w", 1))
    known = versions.known_versions(rows, block_rows)
    found = {(r.store, r.date.day, r.weekly_sales, r.known_from, r.known_until, r.line_no) for r in known.collect()}
    assert found == {(1, 30, 6.0, at(1), at(3), 1), (1, 30, 7.0, at(3), at(5), 10), (1, 30, 7.0, at(5), None, 1),
                     (2, 30, None, at(5), None, 2), (1, 23, 2.0, None, at(2), 1), (1, 23, 1.0, at(2), None, 1)}
    moments = [dt.datetime(2011, 1, 1), at(1), at(3) - dt.timedelta(microseconds=1), at(3), at(9)]
    seen = {(r.as_of, r.store, r.date.day, r.weekly_sales) for r in versions.as_known_at(known, moments).collect()}
    assert seen == {(moments[0], 1, 23, 2.0), (at(1), 1, 23, 2.0), (at(1), 1, 30, 6.0), (moments[2], 1, 23, 1.0), (moments[2], 1, 30, 6.0),
                    (at(3), 1, 23, 1.0), (at(3), 1, 30, 7.0), (at(9), 1, 23, 1.0), (at(9), 1, 30, 7.0), (at(9), 2, 30, None)}


def test_known_versions_of_the_feed(spark, odd_dir):
    found = ingestion.sales_as_known(spark, odd_dir)
    assert_same_rows([tuple(r) for r in found.collect()], duckdb_rows(odd_dir, ingestion.SALES_AS_KNOWN_SQL))
    merged = ingestion.merge_sales_feed(spark, odd_dir).drop("version_count")
    latest = found.where("known_until is null").select(merged.columns)
    assert latest.exceptAll(merged).isEmpty() and merged.exceptAll(latest).isEmpty()
    now = ingestion.panel_as_known(spark, [dt.datetime(2100, 1, 1)])
    assert now.drop("as_of").exceptAll(merged.select(*PANEL_COLUMNS)).isEmpty() and now.count() == merged.count()


def _files(spark, table):
    """Data files of each part of a table."""
    found = {}
    for folder, _, names in os.walk(table_location(spark, table)):
        if "month=" in folder:
            found[folder[folder.index("year="):]] = {n for n in names if n.endswith(".parquet")}
    return found


def test_only_changed_parts_are_rewritten(spark):
    table = "features_in_parts"
    upsert.create_feature_table(spark, table)

    def apply(name, *rows):
        before = _files(spark, table)
        upsert.apply_exports(delivered(spark, *rows), table, name)
        after = _files(spark, table)
        log = {(r.year, r.month): (r.new_rows, r.changed_rows) for r in spark.table(f"{table}_log").where(F.col("batch") == name).collect()}
        assert {f"year={y}/month={m}" for y, m in log} == {part for part in after if after[part] != before.get(part)}
        return log

    def sales():
        return {(r.store, str(r.date)): r.weekly_sales for r in spark.table(table).collect()}

    first = [(1, "2011-11-25", 5.0, at(1), "a", 1), (2, "2011-11-25", 6.0, at(1), "a", 2), (1, "2011-12-30", 7.0, at(1), "a", 3)]
    assert apply("first", *first) == {(2011, 11): (2, 0), (2011, 12): (1, 0)}
    assert apply("again", *first) == {}
    # The same after rounding, and the same with a later arrival.
    assert apply("repeats", (1, "2011-11-25", 5.001, at(2), "b", 1), (2, "2011-11-25", 6.0, at(2), "b", 2)) == {}
    assert apply("change", (1, "2011-11-25", None, at(3), "c", 1), (3, "2012-01-06", 1.0, at(3), "c", 2)) == {(2011, 11): (0, 1), (2012, 1): (1, 0)}
    assert apply("late", (1, "2011-11-25", 5.0, at(1), "a", 1), (1, "2011-12-30", 9.0, at(1), "a", 0)) == {}
    assert sales() == {(1, "2011-11-25"): None, (2, "2011-11-25"): 6.0, (1, "2011-12-30"): 7.0, (3, "2012-01-06"): 1.0}


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_a_batch_saves_only_the_rows_it_changes(spark, monkeypatch, broadcast_rows):
    table, saved = f"features_saved_once_{broadcast_rows}", []

    def counted(rows, label):
        copy = materialize(rows, label)
        saved.append(copy.count())
        return copy

    upsert.create_feature_table(spark, table)
    stores = [(store, "2011-11-25", 5.0, at(1), "a", store) for store in range(50)]
    upsert.apply_exports(delivered(spark, *stores), table, "first")
    monkeypatch.setattr(upsert, "materialize", counted)
    monkeypatch.setattr(upsert, "BROADCAST_ROW_LIMIT", broadcast_rows)
    upsert.apply_exports(delivered(spark, (7, "2011-11-25", 6.0, at(2), "b", 1), (8, "2011-11-25", 5.0, at(2), "b", 2),
                                   (50, "2011-11-25", 9.0, at(2), "b", 3)), table, "second")
    assert sum(saved) == 2
    assert {r.store: r.weekly_sales for r in spark.table(table).collect()} == {**dict.fromkeys(range(50), 5.0), 7: 6.0, 50: 9.0}
    assert spark.table(table).count() == 51


@pytest.mark.parametrize("batches", [1, 5])
def test_feature_table_equals_a_full_rebuild(spark, odd_dir, batches):
    found = ingestion.feature_upsert(spark, odd_dir, "odd_features", batches)
    assert found.columns == FEATURES.fieldNames()
    assert_same_rows([tuple(r) for r in found.collect()], duckdb_rows(odd_dir, ingestion.FEATURE_UPSERT_SQL))
