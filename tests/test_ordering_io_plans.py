"""Distributed numbering, CSV and catalog round trips, feed parsing against a plain parser, and plans."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from storepulse.operators.ordering import number_rows, number_within
from storepulse.plans import ingestion, preparation, profiles
from storepulse.schemas import CLEANED
from storepulse.session import checkpoint_dir
from storepulse.sources import catalog, csv_io


def test_number_rows_spreads_a_hot_key_and_counts_every_row(spark):
    # A third of the rows are copies of one row; the rest are distinct.
    hot = [(7, 1)] * 300
    rest = [(i % 50, i) for i in range(600)]
    df = spark.createDataFrame(hot + rest, "k int, v int").repartition(5)
    rows = number_rows(df, ["k", "v"], partitions=6).collect()
    assert sorted(r.position for r in rows) == list(range(1, 901))
    ordered = [(r.k, r.v) for r in sorted(rows, key=lambda r: r.position)]
    assert ordered == sorted(hot + rest)


def test_number_within_matches_a_brute_force_count(spark):
    data = [(None if i % 17 == 0 else i % 5, i % 11, i) for i in range(400)]
    df = spark.createDataFrame(data, "g int, o int, v int")
    got = number_within(df, ["g"], ["o", "v"], name="rank").collect()
    expected = {}
    for g in {row[0] for row in data}:
        members = sorted((o, v) for gg, o, v in data if gg == g)
        for i, (o, v) in enumerate(members, start=1):
            expected[(g, o, v)] = i
    assert {(r.g, r.o, r.v): r.rank for r in got} == expected


def test_csv_round_trip_replaces_and_binds_by_header(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="storepulse-csv-")
    path = os.path.join(folder, "panel")
    df = spark.read.parquet(os.path.join(odd_dir, "store_sales.parquet"))
    csv_io.csv_sink(df.limit(50), path)
    csv_io.csv_sink(df, path)
    back = csv_io.csv_scan(spark, path, CLEANED, strict=True)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    # A file whose header swaps two columns and spells missing values in several ways.
    swapped = os.path.join(folder, "swapped.csv")
    with open(swapped, "w") as handle:
        handle.write("Store,Date,Holiday_Flag,Weekly_Sales,Temperature,Fuel_Price,CPI,Unemployment\n")
        handle.write("1,2010-02-05,0,1.5,NA,NaN,,3.1\n2,2010-02-05,1,2.5,40,2.1,200.5,N/A\n")
    rows = csv_io.csv_scan(spark, swapped, CLEANED).orderBy("store").collect()
    assert [(r.weekly_sales, r.holiday_flag) for r in rows] == [(1.5, 0), (2.5, 1)]
    assert (rows[0].temperature, rows[0].fuel_price, rows[0].cpi) == (None, None, None)
    assert rows[1].unemployment is None


def test_csv_folder_binds_each_file_by_its_own_header(spark, tmp_path):
    # Made-up rows; the second file swaps sales and holiday flag, the third is empty.
    (tmp_path / "a.csv").write_text("store,date,weekly_sales,holiday_flag,temperature,fuel_price,cpi,unemployment\n"
                                    "1,2010-02-05,1500,0,40,2.5,200,8\n")
    (tmp_path / "b.csv").write_text("Store,Date,Holiday_Flag,Weekly_Sales,Temperature,Fuel_Price,CPI,Unemployment\n"
                                    "2,2010-02-12,1,2500,40,2.5,200,8\n")
    (tmp_path / "c.csv").write_text("")
    rows = csv_io.csv_scan(spark, str(tmp_path), CLEANED, strict=True).orderBy("store").collect()
    assert [(r.store, r.weekly_sales, r.holiday_flag) for r in rows] == [(1, 1500.0, 0), (2, 2500.0, 1)]


def test_jobs_remove_their_saved_copies(spark, small_dir):
    folder = checkpoint_dir(spark).replace("file:", "")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    ingestion.ingest_sales_feed(spark, small_dir)
    profiles.cpi_histogram(spark, small_dir).collect()
    assert set(os.listdir(folder)) == before


def test_catalog_tables_replace_and_recreate(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, s string")
    catalog.table_replace(df, "storepulse_io_check")
    catalog.table_replace(df.where("id = 1"), "storepulse_io_check")
    assert catalog.table_scan(spark, "storepulse_io_check").count() == 1
    catalog.table_recreate(spark, "storepulse_io_empty", CLEANED)
    assert catalog.table_scan(spark, "storepulse_io_empty").count() == 0
    catalog.table_append(spark.createDataFrame([], CLEANED), "storepulse_io_empty")
    assert spark.table("storepulse_io_empty").schema == CLEANED


def _plain_parse(lines, files):
    """A line-by-line reading of the export rules, for comparison."""
    listed = {f[0]: f[1] for f in files}
    headers = {p: [x.strip() for x in line.rstrip("\r").lower().split(",")]
               for p, n, line in lines if n == 1}
    header_lines = {p: line.rstrip("\r") for p, n, line in lines if n == 1}
    out = {}
    for path, no, line in lines:
        if path not in listed or no == 1:
            continue
        fields = line.rstrip("\r").split(",")
        if line.rstrip("\r").strip() == "":
            continue
        header = headers.get(path)
        if line.rstrip("\r") == header_lines.get(path):
            continue
        ok = header is not None and len(fields) == len(header)
        values = {}
        if ok:
            for name in ["store", "date", "weekly_sales", "holiday_flag", "temperature", "fuel_price",
                         "cpi", "unemployment"]:
                raw = fields[header.index(name)].strip() if name in header else None
                if raw is not None and raw.lower() in ("", "na", "n/a", "nan", "null"):
                    raw = None
                if raw is None or name == "date":
                    values[name] = raw
                    continue
                try:
                    if name in ("store", "holiday_flag"):
                        if not raw.lstrip("+-").isdigit():
                            raise ValueError(raw)
                        values[name] = int(raw)
                    else:
                        if raw.lower() in ("inf", "infinity", "-inf", "+inf", "-infinity", "+infinity"):
                            raise ValueError(raw)
                        values[name] = float(raw)
                except ValueError:
                    ok = False
        out[(path, no)] = ("loaded", values) if ok else ("rejected", None)
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
                                 profiles.cpi_histogram,
                                 ingestion.feed_load_audit, preparation.clean_sales])
def test_no_python_evaluation_in_plans(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_manifest_load_reads_each_csv_into_its_table(spark):
    from storepulse.schemas import RAW
    folder = tempfile.mkdtemp(prefix="storepulse-manifest-")
    first, second = os.path.join(folder, "a.csv"), os.path.join(folder, "b.csv")
    with open(first, "w") as handle:
        handle.write("Store,Date,Weekly_Sales,Holiday_Flag,Temperature,Fuel_Price,CPI,Unemployment\n"
                     "1,05-02-2010,1643690.9,0,42.31,2.572,211.0963582,8.106\n")
    with open(second, "w") as handle:
        handle.write("store,date,holiday_flag,weekly_sales,temperature,fuel_price,cpi,unemployment\n"
                     "2,12-02-2010,1,100.5,NA,2.5,210.1,\n3,19-02-2010,0,99.5,40,2.5,210.1,7.1\n")
    loaded = catalog.csv_manifest_load(spark, {"manifest_a": first, "manifest_b": second},
                                       schemas={"manifest_a": RAW, "manifest_b": RAW})
    assert loaded["manifest_a"].count() == 1
    rows = spark.table("manifest_b").orderBy("Store").collect()
    assert [(r.Store, r.Date, r.Weekly_Sales, r.Holiday_Flag, r.Temperature, r.Unemployment) for r in rows] == [
        (2, "12-02-2010", 100.5, 1, None, None), (3, "19-02-2010", 99.5, 0, 40.0, 7.1)]
    inferred = catalog.csv_to_table(spark, "manifest_inferred", first)
    assert inferred.columns[:2] == ["Store", "Date"] and inferred.count() == 1


def test_column_names_and_date_text(spark):
    from storepulse.operators import cleaning
    df = spark.createDataFrame([(1, "5-2-2010")], "Store int, Date string")
    out = cleaning.normalize_dates(cleaning.normalize_column_names(df))
    assert out.columns == ["store", "date"] and out.first().date == "2010-02-05"
    assert cleaning.parse_iso_dates(out).first().date.isoformat() == "2010-02-05"
    with pytest.raises(ValueError):
        cleaning.normalize_column_names(spark.createDataFrame([(1, 2)], "A int, a_ int").toDF("A", "a"))


def test_hot_key_rows_spread_over_tasks(spark):
    # One key holds half of all rows, as copies of a single row.
    hot = spark.range(4000).select(F.lit(1).alias("k"), F.lit(0).alias("v"))
    rest = spark.range(4000).select((F.col("id") % 97).alias("k"), F.col("id").alias("v"))
    numbered = number_rows(hot.unionByName(rest), ["k", "v"], partitions=8)
    sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert sum(sizes) == 8000
    assert max(sizes) <= 8000 // 4
