"""Joint factor effects, sales predictions and merged versions on small frames and the dirty tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.operators import forecast, regression, versions
from storepulse.plans import ingestion, models
from storepulse.sources import tables
from tests.helpers import d, panel


def test_effects_match_least_squares(spark, odd_dir):
    found = {(r.target, r.factor): tuple(r)[2:] for r in models.factor_effects(spark, odd_dir).collect()}
    rows = tables.store_sales(spark, odd_dir).select(*models.MEASURES).toPandas().dropna().to_numpy()
    assert len(found) == 8
    for target in models.TARGETS:
        t = models.MEASURES.index(target)
        factors, y = np.delete(rows, t, axis=1), rows[:, t]
        fit, *_ = np.linalg.lstsq(np.column_stack([factors - factors.mean(0), np.ones(len(y))]), y, rcond=None)
        left = y - factors @ fit[:-1]
        names = [m for m in models.MEASURES if m != target]
        for name, effect, spread in zip(names, fit, factors.std(0)):
            assert found[target, name] == pytest.approx((effect, effect * spread / y.std(), 1 - left.var() / y.var()), rel=1e-6)


@pytest.mark.parametrize("change", ["constant", "dependent", "few", "none"])
def test_effects_are_null_without_a_unique_fit(spark, change):
    pick = np.random.default_rng(5)
    rows = [dict(zip(models.MEASURES, map(float, pick.normal(size=5)))) for _ in range({"few": 4, "none": 0}.get(change, 40))]
    for row in rows:
        if change == "constant":
            row["cpi"] = 0.1
        if change == "dependent":
            row["cpi"] = 3 * row["temperature"] - row["fuel_price"]
    found = regression.factor_effects(panel(spark, rows), ["weekly_sales"], models.MEASURES).collect()
    assert [tuple(r)[2:] for r in found] == [(None, None, None)] * 4


def test_predictions_beat_store_means(spark, medium_dir):
    found = models.predict_weekly_sales(spark, medium_dir).toPandas()
    history = tables.store_sales(spark, medium_dir).where("date < '2012-01-01'").groupBy("store").agg(F.avg("weekly_sales").alias("usual"))
    known = found.merge(history.toPandas(), on="store").dropna()
    assert not found.duplicated(["store", "date"]).any() and np.isfinite(found.predicted_sales).all()
    assert (known.predicted_sales - known.actual_sales).abs().sum() <= 0.9 * (known.usual - known.actual_sales).abs().sum()


def test_predictions_for_new_stores_and_empty_history(spark):
    past = panel(spark, [{"store": 1, "date": d("2011-03-04"), "weekly_sales": 100.0}, {"store": 2, "date": d("2011-03-04"), "weekly_sales": 300.0},
                         {"store": 2, "date": d("2011-03-11"), "weekly_sales": None}, {"store": 2, "date": None, "weekly_sales": 9.0}])
    asked = panel(spark, [{"store": s, "date": d("2012-03-02"), "weekly_sales": v} for s, v in ((1, 90.0), (1, 110.0), (3, None))]
                  + [{"store": 1, "date": None}])
    for history, expected in ((past, {1: (100.0, 100.0), 3: (None, 200.0)}), (past.limit(0), {1: (100.0, 0.0), 3: (None, 0.0)})):
        seasons = forecast.week_seasons(history)
        found = forecast.predict_sales(asked, seasons, forecast.store_levels(history, seasons)).collect()
        assert {r.store: (r.actual_sales, r.predicted_sales) for r in found} == expected


def test_latest_arrival_wins_whole(spark):
    early, late = dt.datetime(2012, 1, 1), dt.datetime(2012, 2, 1)
    rows = [(1, d("2011-12-30"), 5.0, late, "a", 9), (1, d("2011-12-30"), 6.0, early, "b", 1), (1, d("2011-12-30"), None, late, "a", 10),
            (1, d("2011-12-30"), 7.0, None, "z", 1), (2, d("2011-12-30"), 8.0, early, "b", 2)]
    frame = spark.createDataFrame(rows, "store long, date date, weekly_sales double, arrived_at timestamp, file_path string, line_no long")
    current = versions.current_versions(frame)
    assert {(r.store, r.weekly_sales, r.file_path, r.line_no, r.version_count) for r in current.collect()} == {(1, None, "a", 10, 4), (2, 8.0, "b", 2, 1)}
    assert {r.weekly_sales for r in versions.replaced_versions(frame, current).collect()} == {5.0, 6.0, 7.0}


def test_merged_feed_keeps_every_row(spark, medium_dir):
    first = sorted(map(tuple, ingestion.merge_sales_feed(spark, medium_dir).collect()), key=repr)
    again = ingestion.merge_sales_feed(spark, medium_dir)
    assert sorted(map(tuple, again.collect()), key=repr) == first
    loaded = ingestion.ingest_sales_feed(spark, medium_dir).where(F.col("target_table") == ingestion.RAW_TARGET).count()
    assert again.agg(F.sum("version_count")).first()[0] + spark.table("current_sales_set_aside").count() == loaded
    assert again.count() + spark.table("current_sales_history").count() + spark.table("current_sales_set_aside").count() == loaded
