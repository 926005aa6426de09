"""Period totals, running and moving windows, growth and week numbering.

No window holds more than one block (``WINDOW_BLOCK_ROWS``) of a store's
rows. A pass over the store column finds the stores larger than that. In
``store_sales_trends`` identical store-weeks first collapse into one group;
large stores then run their year-to-date totals over per-week partial sums
and their moving frame over bounded blocks of consecutive groups. Row
numbering within a store is a window for stores of at most one block;
larger stores use the distributed numbering of ``operators.ordering``,
which spreads even a single hot store over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import calendar as cal
from storepulse.functions import exact
from storepulse.operators.ordering import (BROADCAST_ROW_LIMIT, asc, desc, number_rows, number_within,
                                           sort_by, sort_rows)

# Most rows (or groups) of one store that one window task holds.
WINDOW_BLOCK_ROWS = 1_000_000


def large_stores(df: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Stores with more than ``block_rows`` rows, as ``_large``, and how many there are.

    A pass over the store column alone; there are at most
    ``rows / block_rows`` such stores.
    """
    large = (df.groupBy("store").agg(F.count(F.lit(1)).alias("_rows"))
             .where(F.col("_rows") > block_rows).select(F.col("store").alias("_large")))
    n_large = large.count()
    if n_large:
        # Broadcast only below the row limit; a larger list is shuffled.
        large = F.broadcast(large) if n_large <= BROADCAST_ROW_LIMIT else large
    return large, n_large


def store_week_sequence(df: DataFrame, block_rows: int = WINDOW_BLOCK_ROWS) -> DataFrame:
    """Number each store's rows by date (1-based); same-date rows take consecutive numbers.

    Stores with at most ``block_rows`` rows are numbered by a window over the
    store; larger ones by the distributed numbering, which spreads a single
    store over many tasks.
    """
    rows = df.select("store", "date", "unemployment")
    in_store = Window.partitionBy("store").orderBy(asc("date"), asc("unemployment"))

    def by_window(part: DataFrame) -> DataFrame:
        return part.withColumn("rank", F.row_number().over(in_store).cast("long"))

    large, n_large = large_stores(rows, block_rows)
    if n_large == 0:
        return by_window(rows)
    is_large = F.col("store").eqNullSafe(F.col("_large"))
    small_part = by_window(rows.join(large, is_large, "left_anti"))
    large_part = number_within(rows.join(large, is_large, "left_semi"), ["store"],
                               ["date", "unemployment"], name="rank")
    return small_part.unionByName(large_part)


def store_yearly_cpi_unemployment(df: DataFrame) -> DataFrame:
    """Mean CPI and unemployment per store and calendar year."""
    out = (df.groupBy("store", cal.year_of("date").alias("year"))
           .agg(exact.exact_mean("cpi").alias("avg_cpi"),
                exact.exact_mean("unemployment").alias("avg_unemploy")))
    return sort_by(out, "store", "year")


def store_period_fuel_sales(df: DataFrame, with_week: bool = False) -> DataFrame:
    """Mean fuel price (3 places) and total sales (2 places) per store, year, month[, ISO week]."""
    keys = [F.col("store"), cal.year_of("date").alias("year"), cal.month_of("date").alias("month")]
    if with_week:
        keys.append(cal.iso_week_of("date").alias("week"))
    out = df.groupBy(*keys).agg(
        exact.rounded_mean("fuel_price", 3).alias("avg_fuel_price"),
        exact.rounded_sum("weekly_sales", 2).alias("sum_weekly_sales"))
    return sort_by(out, "store", "year", "month", *(["week"] if with_week else []))


def _trend_groups(df: DataFrame) -> DataFrame:
    """Distinct (store, date, fuel_price, weekly_sales) groups with their row count and calendar parts."""
    return (df.groupBy("store", "date", "fuel_price", "weekly_sales")
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumns({"year": cal.year_of("date"), "month": cal.month_of("date"),
                          "week": cal.iso_week_of("date"),
                          "_fuel": exact.scaled("fuel_price"),
                          "_sales": exact.scaled("weekly_sales")}))


def _year_to_date_window(order: str) -> Window:
    return (Window.partitionBy("store", "year").orderBy(asc(order))
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))


def _whole_store_windows(groups: DataFrame, moving_rows: int, order: str) -> DataFrame:
    """Moving and year-to-date figures with windows over each store's groups."""
    moving = (Window.partitionBy("store")
              .orderBy(asc("date"), asc("fuel_price"), asc("weekly_sales"))
              .rowsBetween(-(moving_rows - 1), Window.currentRow))
    to_date = _year_to_date_window(order)
    return (groups.withColumns({"_mv_sum": F.sum("_fuel").over(moving),
                                "_mv_n": F.count("_fuel").over(moving)})
            .withColumns({"_ytd_fuel": F.sum("_fuel").over(to_date),
                          "_ytd_fuel_n": F.count("_fuel").over(to_date),
                          "_ytd_sales": F.sum("_sales").over(to_date),
                          "_ytd_sales_n": F.count("_sales").over(to_date)}))


def _block_windows(groups: DataFrame, moving_rows: int, block_rows: int, order: str) -> DataFrame:
    """Moving and year-to-date figures without a window over a whole store.

    Year-to-date figures are running totals over per-(store, year, week)
    or (store, date) partial sums, at most 366 rows per store and year, joined back to the
    groups. The moving frame runs over blocks of at most ``block_rows``
    consecutive groups of one store, numbered by the distributed numbering;
    each block also receives copies of the last ``moving_rows - 1`` groups of
    the block before it, so frames that start in the previous block are
    complete.
    """
    numbered = number_rows(groups, ["store", "date", "fuel_price", "weekly_sales"], name="_pos")
    to_date = _year_to_date_window(order)
    ytd = (numbered.groupBy("store", "year", order)
           .agg(F.sum("_fuel").alias("_wf"), F.count("_fuel").alias("_wfn"),
                F.sum("_sales").alias("_ws"), F.count("_sales").alias("_wsn"))
           .select(F.col("store").alias("_ys"), F.col("year").alias("_yy"),
                   F.col(order).alias("_yw"),
                   F.sum("_wf").over(to_date).alias("_ytd_fuel"),
                   F.sum("_wfn").over(to_date).alias("_ytd_fuel_n"),
                   F.sum("_ws").over(to_date).alias("_ytd_sales"),
                   F.sum("_wsn").over(to_date).alias("_ytd_sales_n")))
    offset = F.col("_pos") - 1
    lookback = moving_rows - 1
    own = numbered.withColumns({"_block": F.floor(offset / block_rows), "_copy": F.lit(False)})
    copies = (numbered.where(F.pmod(offset, F.lit(block_rows)) >= block_rows - lookback)
              .withColumns({"_block": F.floor(offset / block_rows) + 1, "_copy": F.lit(True)}))
    moving = (Window.partitionBy("store", "_block").orderBy("_pos")
              .rowsBetween(-lookback, Window.currentRow))
    with_moving = (own.unionByName(copies)
                   .withColumns({"_mv_sum": F.sum("_fuel").over(moving),
                                 "_mv_n": F.count("_fuel").over(moving)})
                   .where(~F.col("_copy")))
    same_week = (F.col("store").eqNullSafe(F.col("_ys")) & F.col("year").eqNullSafe(F.col("_yy"))
                 & F.col(order).eqNullSafe(F.col("_yw")))
    return (with_moving.join(ytd, same_week, "inner")
            .drop("_pos", "_block", "_copy", "_ys", "_yy", "_yw"))


def store_sales_trends(df: DataFrame, moving_rows: int = 4,
                       block_rows: int = WINDOW_BLOCK_ROWS, order: str = "week") -> DataFrame:
    """Weekly fuel price and sales per store with year-to-date and moving figures.

    ``order`` says what year-to-date figures follow: the ISO ``week``, which puts
    early January in week 52 at the end of its year, or the ``date``.

    Rows equal in (store, date, fuel_price, weekly_sales) form one group.
    Per group: the fuel price (3 places) and the sales times the group's row
    count (2 places). Year-to-date over the store's groups of the same year
    with an ISO week up to this one (equal weeks share values): mean fuel
    price and the sum of sales, one value per group. Moving: mean fuel price
    of this group and the ``moving_rows - 1`` groups before it in the store's
    (date, fuel_price, weekly_sales) order, crossing years.

    No window holds more than ``block_rows`` groups of one store. A pass
    over the store column alone finds the stores with more rows than that;
    every other store has at most ``block_rows`` groups and gets plain
    windows over its groups. Only the large stores, when there are any, go
    through the numbered blocks of ``_block_windows``.
    """
    if block_rows < moving_rows - 1:
        raise ValueError("block_rows must be at least moving_rows - 1")
    groups = _trend_groups(df)
    large, n_large = large_stores(df, block_rows)
    if n_large == 0:
        figures = _whole_store_windows(groups, moving_rows, order)
    else:
        is_large = F.col("store").eqNullSafe(F.col("_large"))
        small_part = _whole_store_windows(groups.join(large, is_large, "left_anti"), moving_rows, order)
        large_part = _block_windows(groups.join(large, is_large, "left_semi"), moving_rows, block_rows, order)
        figures = small_part.unionByName(large_part)

    thousandth = F.lit(10 ** (exact.SCALE - 3))
    hundredth = F.lit(10 ** (exact.SCALE - 2))
    out = figures.select(
        "store", "year", "month", "week",
        exact.round_half_up("fuel_price", 3).alias("avg_fuel_price"),
        exact.round_half_up_ratio(F.col("_sales") * F.col("n"),
                                  F.when(F.col("_sales").isNotNull(), hundredth), 2)
        .alias("sum_weekly_sales"),
        exact.round_half_up_ratio(F.col("_ytd_fuel"), F.col("_ytd_fuel_n") * thousandth, 3)
        .alias("yearly_avg_fuel_price"),
        exact.round_half_up_ratio(F.col("_ytd_sales"),
                                  F.when(F.col("_ytd_sales_n") > 0, hundredth), 2)
        .alias("yearly_cumulative_sales"),
        exact.round_half_up_ratio(F.col("_mv_sum"), F.col("_mv_n") * thousandth, 3)
        .alias("rolling_avg_fuel_price"),
    )
    return sort_rows(out, "store", "year", "month", "week")


def month_sales_ranking(df: DataFrame, holiday_flag: int | None = None) -> DataFrame:
    """Total sales per calendar month, pooling years, rounded to a whole number, highest first.

    A total halfway between two whole numbers goes to the even one; in the ranking of
    one holiday flag it goes away from zero.
    """
    total = exact.whole_sum_half_even("weekly_sales")
    if holiday_flag is not None:
        df, total = df.where(F.col("holiday_flag") == holiday_flag), exact.rounded_sum("weekly_sales", 0)
    out = df.groupBy(cal.month_of("date").alias("month")).agg(total.cast("long").alias("sum_weekly_sales"))
    return out.orderBy(desc("sum_weekly_sales"), asc("month"))


def yearly_totals(df: DataFrame) -> DataFrame:
    """Exact total sales per calendar year (null year included)."""
    return (df.groupBy(cal.year_of("date").alias("year"))
            .agg(exact.exact_sum("weekly_sales").alias("total_sales")))


def yearly_sales_growth(df: DataFrame) -> DataFrame:
    """Yearly sales and growth against the previous calendar year.

    The yearly totals (one row per year) are read in year order; the prior
    row counts as the previous year only when it is exactly ``year - 1``, so
    a missing year gives a null rather than a comparison with an older one.
    The window runs over the few yearly rows, after the one aggregate.
    """
    years = yearly_totals(df)
    in_order = Window.orderBy(asc("year"))
    prev = F.when(F.lag("year").over(in_order) == F.col("year") - 1, F.lag("total_sales").over(in_order))
    out = years.select("year", "total_sales", prev.alias("previous_year_sales"))
    growth = F.try_divide(F.col("total_sales") - F.col("previous_year_sales"), F.col("previous_year_sales")) * 100
    return sort_by(out.withColumn("year_growth_percentage", growth), "year")


def monthly_sales_series(df: DataFrame) -> DataFrame:
    """Total sales per calendar month of a non-null date, pooling years; each month keeps its own total."""
    out = (df.where(F.col("date").isNotNull())
           .groupBy(cal.month_of("date").alias("month"))
           .agg(exact.exact_sum("weekly_sales").alias("total_sales")))
    return sort_by(out, "month")


def december_weekly_sales(df: DataFrame, month: int = 12) -> DataFrame:
    """Mean sales across stores per December date and flag, with the ISO week."""
    out = (df.where(cal.month_of("date") == month)
           .groupBy("date", cal.iso_week_of("date").alias("week_number"), "holiday_flag")
           .agg(exact.exact_mean("weekly_sales").alias("avg_weekly_sales")))
    return sort_by(out.select("date", "week_number", "holiday_flag", "avg_weekly_sales"),
                   "date", "holiday_flag")


def month_sales_by_year(df: DataFrame) -> DataFrame:
    """Total sales per year and month (whole number) and each month's rank within its year.

    The ranking window holds at most twelve rows per year, after the aggregate.
    """
    out = (df.where(F.col("date").isNotNull())
           .groupBy(cal.year_of("date").alias("year"), cal.month_of("date").alias("month"))
           .agg(exact.rounded_sum("weekly_sales", 0).cast("long").alias("sum_weekly_sales")))
    in_year = Window.partitionBy("year").orderBy(desc("sum_weekly_sales"), asc("month"))
    return sort_by(out.withColumn("rank_in_year", F.row_number().over(in_year).cast("int")),
                   "year", "rank_in_year")


def store_sales_growth(df: DataFrame) -> DataFrame:
    """Per store, yearly sales and growth against the store's previous calendar year.

    Each store's window holds one row per year, after the aggregate, however
    many rows the store has.
    """
    years = (df.groupBy("store", cal.year_of("date").alias("year"))
             .agg(exact.exact_sum("weekly_sales").alias("total_sales")))
    in_order = Window.partitionBy("store").orderBy(asc("year"))
    prev = F.when(F.lag("year").over(in_order) == F.col("year") - 1, F.lag("total_sales").over(in_order))
    out = years.withColumn("previous_year_sales", prev)
    growth = F.try_divide(F.col("total_sales") - F.col("previous_year_sales"), F.col("previous_year_sales")) * 100
    return sort_by(out.withColumn("year_growth_percentage", growth), "store", "year")
