"""Holiday totals, period summaries and holiday uplift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import calendar as cal
from storepulse.functions import exact
from storepulse.operators.ordering import asc, broadcast_if_small, desc, sort_by

HOLIDAY_MONTHS = (2, 9, 11, 12)


def holiday_sales_by_store_date(df: DataFrame) -> DataFrame:
    """Total holiday-week sales per store and date."""
    out = (df.where(F.col("holiday_flag") == 1)
           .groupBy("store", "date")
           .agg(exact.exact_sum("weekly_sales").alias("total_sales")))
    return sort_by(out, "store", "date", "total_sales")


def holiday_month_sales_in_years(df: DataFrame, years: Sequence[int] = (2010, 2011)) -> DataFrame:
    """Unrounded holiday-week sales per month over the given years, highest first."""
    out = (df.where((F.col("holiday_flag") == 1) & cal.in_years("date", years))
           .groupBy(cal.month_of("date").alias("month"))
           .agg(exact.exact_sum("weekly_sales").alias("weekly_sales_sum")))
    return out.orderBy(desc("weekly_sales_sum"), asc("month"))


def holiday_period_summary(df: DataFrame, excluded_year: int = 2012, month: int = 11,
                           month_name: str = "November") -> DataFrame:
    """Mean, highest and lowest sales for holiday, non-holiday and November segments.

    One aggregate by holiday flag carries both the whole-period and the
    in-month figures, so the table is scanned and shuffled once; the
    segments are read off that small result. Segments per flag value come
    first (a null flag gives a second 'Non-Holiday' row); the two November
    segments always return one row each, holding nulls when no row matches.
    """
    sales = F.col("weekly_sales")
    in_month = cal.month_of("date") == month
    month_sales = F.when(in_month, sales)
    base = (df.where(cal.outside_year("date", excluded_year))
            .groupBy("holiday_flag")
            .agg(exact.unscaled_sum(sales).alias("_s"), F.count(sales).alias("_n"),
                 F.max(sales).alias("_max"), F.min(sales).alias("_min"),
                 exact.unscaled_sum(month_sales).alias("_ms"), F.count(month_sales).alias("_mn"),
                 F.max(month_sales).alias("_mmax"), F.min(month_sales).alias("_mmin")))

    def mean(total: Column, count: Column) -> Column:
        return F.try_divide(total.cast("double"), count.cast("double") * float(10 ** exact.SCALE))

    cols = ["period", "avg_weekly_sales", "max_weekly_sales", "min_weekly_sales"]
    per_flag = F.struct(
        F.when(F.col("holiday_flag") == 1, "Holiday").otherwise("Non-Holiday").alias("period"),
        mean(F.col("_s"), F.col("_n")).alias("avg_weekly_sales"),
        F.col("_max").alias("max_weekly_sales"), F.col("_min").alias("min_weekly_sales"),
        F.lit(0).alias("_part"), F.col("holiday_flag").alias("_flag"))

    def segment(flag: int, label: str, part: int) -> Column:
        pick = F.col("holiday_flag") == flag
        return F.struct(
            F.lit(f"{month_name} {label}").alias("period"),
            mean(F.sum(F.when(pick, F.col("_ms"))), F.sum(F.when(pick, F.col("_mn")))).alias("avg_weekly_sales"),
            F.max(F.when(pick, F.col("_mmax"))).alias("max_weekly_sales"),
            F.min(F.when(pick, F.col("_mmin"))).alias("min_weekly_sales"),
            F.lit(part).alias("_part"), F.lit(None).cast("int").alias("_flag"))

    # The grouped result has one row per flag value, so gathering it into one row is bounded.
    rows = base.agg(F.concat(F.collect_list(per_flag),
                             F.array(segment(1, "Holiday", 1), segment(0, "Non-Holiday", 2))).alias("_rows"))
    return rows.select(F.inline("_rows")).orderBy("_part", asc("_flag")).select(*cols)


def holiday_uplift_by_month(df: DataFrame, months: Sequence[int] = HOLIDAY_MONTHS,
                            before_year: int = 2012) -> DataFrame:
    """Mean holiday versus non-holiday sales per holiday month, and the percent uplift."""
    flag = F.col("holiday_flag")
    out = (df.where(cal.before_year("date", before_year) & cal.month_of("date").isin(*months))
           .groupBy(cal.month_of("date").alias("month"))
           .agg(exact.exact_mean(F.when(flag == 1, F.col("weekly_sales"))).alias("avg_holiday_sales"),
                exact.exact_mean(F.when(flag == 0, F.col("weekly_sales"))).alias("avg_non_holiday_sales")))
    h, n = F.col("avg_holiday_sales"), F.col("avg_non_holiday_sales")
    return sort_by(out.withColumn("percent_increase", F.try_divide(h - n, n) * 100), "month")


def holiday_uplift_by_holiday(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per named holiday week: mean sales that week against the other weeks of its month.

    Holiday weeks come from the calendar (broadcast after a size check), not
    from the rows' flags. The comparison base is the mean sales of the same
    year and month outside calendar holiday weeks; both sides are small
    aggregates joined on (year, month).
    """
    weeks = broadcast_if_small(calendar.select(F.col("week_date"), F.col("holiday_name")))
    tagged = (df.where(F.col("date").isNotNull())
              .join(weeks, F.col("date") == F.col("week_date"), "left"))
    sales = F.col("weekly_sales")
    holiday_weeks = (tagged.where(F.col("holiday_name").isNotNull())
                     .groupBy("holiday_name", "week_date")
                     .agg(exact.exact_mean(sales).alias("avg_holiday_week_sales"))
                     .withColumns({"year": cal.year_of("week_date"), "month": cal.month_of("week_date")}))
    others = (tagged.where(F.col("holiday_name").isNull())
              .groupBy(cal.year_of("date").alias("year"), cal.month_of("date").alias("month"))
              .agg(exact.exact_mean(sales).alias("avg_other_weeks_sales")))
    h, n = F.col("avg_holiday_week_sales"), F.col("avg_other_weeks_sales")
    out = (holiday_weeks.join(others, ["year", "month"], "left")
           .select("holiday_name", "week_date", "avg_holiday_week_sales", "avg_other_weeks_sales",
                   (F.try_divide(h - n, n) * 100).alias("percent_increase")))
    return sort_by(out, "week_date")


def store_holiday_uplift(df: DataFrame) -> DataFrame:
    """Per store: mean holiday-week sales, mean other-week sales and the percent uplift.

    One partially aggregated pass grouped by store, however many rows a
    store holds; highest uplift first, stores without a comparison last.
    """
    flag = F.col("holiday_flag")
    out = (df.groupBy("store")
           .agg(exact.exact_mean(F.when(flag == 1, F.col("weekly_sales"))).alias("avg_holiday_sales"),
                exact.exact_mean(F.when(flag == 0, F.col("weekly_sales"))).alias("avg_non_holiday_sales"),
                F.count_if(flag == 1).alias("holiday_weeks"),
                F.count_if(flag == 0).alias("non_holiday_weeks")))
    h, n = F.col("avg_holiday_sales"), F.col("avg_non_holiday_sales")
    out = out.select("store", "holiday_weeks", "non_holiday_weeks", "avg_holiday_sales",
                     "avg_non_holiday_sales", (F.try_divide(h - n, n) * 100).alias("percent_increase"))
    return out.orderBy(F.col("percent_increase").desc_nulls_last(), asc("store"))
