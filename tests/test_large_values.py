"""Sums of very large values, parameters of the holiday reports, CSV folders and quantiles."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import exact
from storepulse.operators import correlation, trends
from storepulse.operators.quantiles import exact_quantiles
from storepulse.schemas import CLEANED
from storepulse.sources.csv_io import csv_scan
from tests.helpers import d, panel


@pytest.mark.parametrize("values, total", [([1e13, 0.5], 1e13 + 0.5), ([1e30, 1e30], 2e30), ([float("nan"), 2.0], 2.0),
                                           ([1.0, 1e33, 2.0], 1e33), ([1.0, 1e33, float("inf")], float("inf")), ([None], None)])
def test_sums_take_any_double(spark, values, total):
    frame = spark.createDataFrame([(v,) for v in values], "x double")
    assert frame.agg(exact.exact_sum("x")).first()[0] == total
    counted = sum(v is not None and v == v for v in values)
    assert frame.agg(exact.exact_mean("x")).first()[0] == (total / counted if counted else None)


@pytest.mark.parametrize("sales, whole", [([2.5], 2), ([3.5], 4), ([-2.5], -2), ([-3.5], -4), ([0.5], 0), ([1.25, 1.25], 2), ([2.500001], 3), ([None], None)])
def test_month_totals_halfway_go_to_the_even_number(spark, sales, whole):
    rows = panel(spark, [{"date": d("2011-03-04"), "weekly_sales": s, "holiday_flag": 1} for s in sales])
    assert [r.sum_weekly_sales for r in trends.month_sales_ranking(rows).collect()] == [whole]
    if sales == [2.5]:
        assert trends.month_sales_ranking(rows, holiday_flag=1).first().sum_weekly_sales == 3


@pytest.mark.parametrize("constant, other", [("cpi", "weekly_sales"), ("weekly_sales", "cpi")])
def test_correlation_with_a_constant_column_is_null(spark, constant, other):
    # Parts of unequal size, whose merged moments leave the constant a tiny variance.
    parts = [panel(spark, [{constant: 0.1, other: float((7 * i) % 11)} for i in range(n)]).coalesce(1) for n in (11, 7, 19)]
    rows = reduce(DataFrame.union, parts)
    assert correlation.correlation(rows, constant, other).first()[0] is None
    assert correlation.correlation_from_moments(rows, constant, other).first()[0] is None
    assert correlation.correlations_with(rows, constant, [other]).first()[0] is None
    # Constant only where the other value is known.
    gap = panel(spark, [{constant: 5.0}])
    assert correlation.correlation(rows.union(gap), constant, other).first()[0] is None


def test_quantiles_do_not_need_a_reused_exchange(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        frame = spark.range(10_001).select((F.col("id") * 1.0).alias("x"))
        assert exact_quantiles(frame, "x", [0.25, 0.5, 1.0]) == [2500.0, 5000.0, 10000.0]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_csv_folder_with_differing_headers_needs_a_schema(spark, tmp_path):
    # Two made-up exports that order their columns differently.
    names = CLEANED.fieldNames()
    for part, order in (("a", names), ("b", names[::-1])):
        (tmp_path / f"{part}.csv").write_text(",".join(order) + "\n" + ",".join("1" for _ in order) + "\n")
    with pytest.raises(Exception, match="header"):
        csv_scan(spark, str(tmp_path)).collect()
    rows = csv_scan(spark, str(tmp_path), CLEANED).collect()
    assert [(r.store, r.weekly_sales, r.unemployment) for r in rows] == [(1, 1.0, 1.0)] * 2


def test_csv_headers_take_the_same_jobs_for_any_number_of_files(spark, tmp_path):
    names = CLEANED.fieldNames()

    def jobs(files: int) -> int:
        folder = tmp_path / f"{files} files"
        folder.mkdir()
        for i in range(files):
            order = names[i % 3:] + names[:i % 3]
            (folder / f"a b%{i}.csv").write_text("\n" + ",".join(order).title() + "\r\n" + ",".join(str(names.index(n) + 10) for n in order) + "\n")
        spark.sparkContext.setJobGroup(f"csv-{files}", "")
        rows = csv_scan(spark, str(folder), CLEANED)
        started = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"csv-{files}"))
        assert {(r.store, r.weekly_sales, r.unemployment) for r in rows.collect()} == {(10, 12.0, 17.0)}
        assert rows.count() == files
        return started

    assert jobs(3) == jobs(40)
