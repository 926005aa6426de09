"""Edge cases of the rounding, correlation, ordering, window and holiday rules."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.functions import calendar as cal
from storepulse.functions import exact
from storepulse.operators import (cleaning, correlation, histograms, holidays, stores, trends)
from tests.helpers import d, panel


def test_cleaning_rounds_half_even_on_the_binary_value(spark):
    values = [2.675, 2.665, 1.015, 0.545, 211.0965, 8.1065, -0.004, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(exact.round_half_even("x", 2).alias("r2"), exact.round_half_even("x", 3).alias("r3")).collect()
    assert [r.r2 for r in got[:4]] == [2.68, 2.66, 1.01, 0.55]
    assert [r.r3 for r in got[4:6]] == [211.096, 8.107]
    for v, r in zip(values[:7], got[:7]):
        assert r.r2 == float(np.round(v, 2)) + 0.0
    assert str(got[6].r2) == "0.0"
    assert got[7].r2 is None and got[8].r2 is None


def test_temperature_bands_follow_the_rounded_value(spark):
    raw = spark.createDataFrame([(t,) for t in [58.5, 58.51, 80.5, 80.51, None]], "t double")
    bands = raw.select(cal.temp_band(exact.round_half_even("t", 0)).alias("b")).collect()
    assert [r.b for r in bands] == ["cold", "warm", "warm", "hot", None]


def test_whole_number_totals_round_ties_to_even(spark):
    df = panel(spark, [{"date": d("2010-01-08"), "weekly_sales": 2.5},
                       {"date": d("2010-02-05"), "weekly_sales": 2.7},
                       {"date": d("2010-03-05"), "weekly_sales": 3.5},
                       {"date": d("2010-04-02"), "weekly_sales": 3e9},
                       {"date": d("2010-05-07"), "weekly_sales": -2.5},
                       {"date": d("2010-06-04"), "weekly_sales": None}])
    got = {r.month: r.sum_weekly_sales for r in trends.month_sales_ranking(df).collect()}
    assert got == {1: 2, 2: 3, 3: 4, 4: 3000000000, 5: -2, 6: None}


def test_rounded_means_break_ties_away_from_zero(spark):
    df = panel(spark, [{"store": 1, "unemployment": 1.0}, {"store": 1, "unemployment": 1.001},
                       {"store": 2, "unemployment": -1.0005},
                       {"store": 3, "unemployment": None}])
    got = {r.store: r.avg_unemployment for r in stores.store_avg_unemployment_rounded(df).collect()}
    assert got == {1: 1.001, 2: -1.001, 3: None}


def test_correlations_with_gaps_and_degenerate_input(spark):
    df = panel(spark, [{"cpi": 1.0, "weekly_sales": 2.0}, {"cpi": 2.0, "weekly_sales": 3.0},
                       {"cpi": 4.0, "weekly_sales": 9.0}, {"cpi": 50.0, "weekly_sales": None}])
    corr = correlation.correlation(df, "cpi", "weekly_sales").first()[0]
    moments = correlation.correlation_from_moments(df).first()[0]
    assert corr == pytest.approx(0.979864, abs=1e-6)
    assert moments == pytest.approx(0.059129, abs=1e-6)
    constant = panel(spark, [{"cpi": 1.0, "weekly_sales": 2.0}, {"cpi": 1.0, "weekly_sales": 3.0}])
    one = panel(spark, [{"cpi": 1.0, "weekly_sales": 2.0}])
    empty = panel(spark, [])
    for frame in (constant, one, empty):
        assert correlation.correlation(frame, "cpi", "weekly_sales").collect()[0][0] is None
        assert correlation.correlation_from_moments(frame).collect()[0][0] is None
    assert correlation.covariance(empty).collect()[0][0] is None


def test_growth_compares_with_the_previous_calendar_year_only(spark):
    rows = [{"date": d("2010-03-05"), "weekly_sales": 100.0}, {"date": d("2011-03-04"), "weekly_sales": 150.0},
            {"date": d("2013-03-01"), "weekly_sales": 0.0}, {"date": d("2014-03-07"), "weekly_sales": 10.0}]
    got = {r.year: r.year_growth_percentage for r in trends.yearly_sales_growth(panel(spark, rows)).collect()}
    assert got == {2010: None, 2011: 50.0, 2013: None, 2014: None}


def test_nulls_sort_as_the_largest_value(spark):
    df = panel(spark, [{"store": 1, "unemployment": 5.0}, {"store": 2, "unemployment": None},
                       {"store": 3, "unemployment": 7.0}])
    assert stores.store_unemployment_extreme(df, "max").first().store == 2
    assert [r.store for r in stores.store_unemployment_extreme(df, "min").collect()][-1] == 2


def test_iso_week_is_paired_with_the_calendar_year(spark):
    df = spark.createDataFrame([(d("2010-12-31"),), (d("2011-01-01"),), (d("2012-12-31"),)], "date date")
    assert [r[0] for r in df.select(cal.iso_week_of("date")).collect()] == [52, 52, 1]


def test_trends_collapse_identical_rows_and_reset_yearly(spark):
    rows = [{"store": 1, "date": d("2010-12-10"), "weekly_sales": 10.0, "fuel_price": 2.00},
            {"store": 1, "date": d("2010-12-17"), "weekly_sales": 20.0, "fuel_price": 2.10},
            {"store": 1, "date": d("2010-12-24"), "weekly_sales": 30.0, "fuel_price": 2.20},
            {"store": 1, "date": d("2010-12-31"), "weekly_sales": 40.0, "fuel_price": 2.31},
            {"store": 1, "date": d("2011-01-07"), "weekly_sales": 50.0, "fuel_price": 2.40}]
    got = trends.store_sales_trends(panel(spark, rows)).collect()
    assert [(r.yearly_avg_fuel_price, r.yearly_cumulative_sales, r.rolling_avg_fuel_price) for r in got] == [
        (2.0, 10.0, 2.0), (2.05, 30.0, 2.05), (2.1, 60.0, 2.1), (2.153, 100.0, 2.153), (2.4, 50.0, 2.253)]
    twice = [{"store": 1, "date": d("2010-12-10"), "weekly_sales": 10.0, "fuel_price": 2.0}] * 2
    (row,) = trends.store_sales_trends(panel(spark, twice)).collect()
    assert (row.sum_weekly_sales, row.yearly_cumulative_sales) == (20.0, 10.0)


def test_quarter_totals_sum_the_quarter_number(spark):
    rows = [{"store": 1, "date": d("2010-04-02")}, {"store": 1, "date": d("2010-05-07")},
            {"store": 1, "date": d("2010-06-04")}, {"store": 1, "date": None}]
    got = {r.quarter: r.sum_quarter for r in stores.store_quarter_totals(panel(spark, rows)).collect()}
    assert got == {2: 6, None: None}


def test_null_store_keeps_its_group_without_the_joined_measure(spark):
    rows = [{"store": None, "temperature": 50.0, "fuel_price": 3.0, "unemployment": 6.0},
            {"store": 1, "temperature": 60.0, "fuel_price": 2.5, "unemployment": 7.0}]
    df = panel(spark, rows)
    temp = {r.store: (r.avg_temp, r.avg_unemploy) for r in stores.store_avg_temp_vs_unemployment(df).collect()}
    assert temp == {None: (50.0, None), 1: (60.0, 7.0)}
    for stat in ("max", "min"):
        got = {r[0]: (r[1], r[2]) for r in stores.store_fuel_vs_unemployment(df, stat).collect()}
        assert got == {None: (3.0, None), 1: (2.5, 7.0)}


def test_november_segments_exist_without_november_rows(spark):
    rows = [{"date": d("2010-02-12"), "holiday_flag": 1, "weekly_sales": 10.0},
            {"date": d("2010-02-19"), "holiday_flag": 0, "weekly_sales": 20.0},
            {"date": d("2010-02-26"), "holiday_flag": None, "weekly_sales": 30.0},
            {"date": d("2012-02-10"), "holiday_flag": 1, "weekly_sales": 99.0}]
    got = [tuple(r) for r in holidays.holiday_period_summary(panel(spark, rows)).collect()]
    assert got == [("Non-Holiday", 20.0, 20.0, 20.0), ("Holiday", 10.0, 10.0, 10.0),
                   ("Non-Holiday", 30.0, 30.0, 30.0), ("November Holiday", None, None, None),
                   ("November Non-Holiday", None, None, None)]


def test_holiday_uplift(spark):
    rows = [{"date": d("2010-02-12"), "holiday_flag": 1, "weekly_sales": 150.0},
            {"date": d("2010-02-19"), "holiday_flag": 0, "weekly_sales": 90.0},
            {"date": d("2010-02-26"), "holiday_flag": 0, "weekly_sales": 110.0},
            {"date": d("2010-09-17"), "holiday_flag": 0, "weekly_sales": 100.0},
            {"date": d("2012-02-10"), "holiday_flag": 1, "weekly_sales": 1000.0}]
    got = [tuple(r) for r in holidays.holiday_uplift_by_month(panel(spark, rows)).collect()]
    assert got == [(2, 150.0, 100.0, 50.0), (9, None, 100.0, None)]


def test_day_first_dates(spark):
    raw = spark.createDataFrame([("05-02-2010",), ("5-2-2010",), ("31-02-2010",), (" 5-2-2010 ",),
                                 ("2010-02-05",), ("05/02/2010",), ("05-02-10",)], "Date string")
    lenient = [r.date for r in cleaning.parse_dates(raw.withColumnRenamed("Date", "date")).collect()]
    assert lenient == [d("2010-02-05"), d("2010-02-05"), None, d("2010-02-05"), None, None, None]
    strict = cleaning.parse_dates(raw.withColumnRenamed("Date", "date").limit(3), lenient=False)
    with pytest.raises(Exception):
        strict.collect()
    failures = cleaning.date_parse_failures(raw).first()
    assert failures.unparsed_dates == 4


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 5, 6, 7, 8, 10]], "x double")
    rows = histograms.histogram(df, "x", 5).collect()
    assert [(r.lower, r.upper, r.n) for r in rows] == [(0.0, 2.0, 2), (2.0, 4.0, 2), (4.0, 6.0, 2),
                                                       (6.0, 8.0, 2), (8.0, 10.0, 2)]
    counts, edges = np.histogram([0, 1, 2, 3, 4, 5, 6, 7, 8, 10], bins="auto")
    auto = histograms.histogram(df, "x").collect()
    assert [r.n for r in auto] == list(counts)
    assert [r.lower for r in auto] == pytest.approx(list(edges[:-1]))
    const = spark.createDataFrame([(3.0,), (3.0,), (3.0,), (None,)], "x double")
    (row,) = histograms.histogram(const, "x").collect()
    assert (row.bin, row.lower, row.upper, row.n) == (0, 2.5, 3.5, 3)
    assert histograms.histogram(spark.createDataFrame([(None,)], "x double"), "x").count() == 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_auto_histogram_matches_numpy(spark, seed):
    values = np.round(np.random.default_rng(seed).normal(70, 15, 500))
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    counts, edges = np.histogram(values, bins="auto")
    rows = histograms.histogram(df, "x").collect()
    assert [r.n for r in rows] == list(counts)
    assert sum(r.n for r in rows) == len(values)


def test_results_survive_repartitioning(spark, odd_dir):
    base = spark.read.parquet(f"{odd_dir}/store_sales.parquet")
    for job in (stores.store_factor_report, trends.store_yearly_cpi_unemployment,
                lambda df: trends.store_period_fuel_sales(df, with_week=True)):
        a = sorted(map(tuple, job(base).collect()), key=repr)
        b = sorted(map(tuple, job(base.repartition(13, "date")).collect()), key=repr)
        assert a == b


def test_cleaning_keeps_every_row(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/store_sales_raw.parquet")
    cleaned = cleaning.clean_sales(raw)
    assert cleaned.count() == raw.count()
    assert cleaned.schema.simpleString() == (
        "struct<store:bigint,date:date,weekly_sales:double,holiday_flag:int,temperature:double,"
        "fuel_price:double,cpi:double,unemployment:double>")
    assert cleaned.where(F.isnan("weekly_sales")).count() == 0
