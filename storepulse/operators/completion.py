"""Filling every gap of the cleaned panel from what the same store reported around it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import exact
from storepulse.schemas import MEASURES, PANEL_COLUMNS


def _known(measure: str) -> Column:
    return F.when(~F.isnan(measure), F.col(measure))


def measure_estimates(dated: DataFrame) -> DataFrame:
    """``of_store, of_date`` and an estimate of every measure (``e_<measure>``) for each store and date.

    The estimate is the mean of the values known on that date, else the value on the
    straight line between the nearest known dates, else that of the nearest one, else
    null. Repeated dates are folded first, so a store's window is no longer than the calendar.
    """
    series = dated.groupBy("store", "date").agg(*(exact.exact_mean(_known(m)).alias(m) for m in MEASURES))
    in_order = Window.partitionBy("store").orderBy("date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    from_here = in_order.rowsBetween(0, Window.unboundedFollowing)
    at = {m: F.when(F.col(m).isNotNull(), F.struct("date", F.col(m).alias("value"))) for m in MEASURES}
    around = series.withColumns({f"{side}_{m}": pick(at[m], ignorenulls=True).over(frame) for m in MEASURES
                                 for side, pick, frame in (("before", F.last, so_far), ("after", F.first, from_here))})

    def between(m: str) -> Column:
        before, after = F.col(f"before_{m}"), F.col(f"after_{m}")
        share = F.datediff("date", before["date"]) / F.datediff(after["date"], before["date"])
        return (F.when(before["date"] < after["date"], before["value"] + (after["value"] - before["value"]) * share)
                .otherwise(F.coalesce(before["value"], after["value"])))

    return around.select(F.col("store").alias("of_store"), F.col("date").alias("of_date"), *(between(m).alias(f"e_{m}") for m in MEASURES))


def fill_missing(dated: DataFrame, holiday_weeks: DataFrame) -> DataFrame:
    """All rows with their gaps filled, and ``filled_count``, the number of cells filled in each.

    A missing holiday flag follows the calendar. A measure that the store never has
    becomes the mean of all known values; if there are none at all, it stays null.
    """
    overall = dated.agg(*(exact.exact_mean(_known(m)).alias(m) for m in MEASURES)).first()
    holidays = holiday_weeks.select(F.col("week_date").alias("of_week")).distinct()
    rows = (dated.join(measure_estimates(dated), F.col("store").eqNullSafe(F.col("of_store")) & (F.col("date") == F.col("of_date")))
            .join(holidays, F.col("date") == F.col("of_week"), "left"))
    filled = {m: F.coalesce(_known(m), f"e_{m}", F.lit(overall[m]).cast("double")) for m in MEASURES}
    filled["holiday_flag"] = F.coalesce("holiday_flag", F.col("of_week").isNotNull().cast("int"))
    count = sum((((_known(m) if m in MEASURES else F.col(m)).isNull() & value.isNotNull()).cast("int") for m, value in filled.items()), F.lit(0))
    return rows.select(*(filled.get(c, F.col(c)).alias(c) for c in PANEL_COLUMNS), count.alias("filled_count"))
