"""Unbroken runs of weeks in which a store has data or has none.

Weeks are ISO weeks, counted from the first one of 1970 and named by their Friday.
Once repeated weeks are folded, a store has at most one row for each week of the
calendar, so its windows stay small however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.operators.ordering import sort_by


def week_number(date) -> Column:
    """Number of the ISO week (Monday to Sunday) that a date is in; 0 is the week of 1970-01-01."""
    return F.floor((F.unix_date(date) + 3) / 7)


def friday_of(week) -> Column:
    """The Friday of a numbered week."""
    return F.date_from_unix_date((F.col(week) * 7 + 1).cast("int"))


def week_runs(df: DataFrame) -> DataFrame:
    """Each store's runs of present and absent weeks between the first and last week of the whole panel.

    Returns ``store, first_week, last_week, present, week_count`` and ``longest``, true if the
    store has no longer run of the same kind. Without any date there is no span and no row.
    """
    weeks = df.groupBy("store", week_number("date").alias("week")).agg(F.count(F.lit(1)).alias("rows"))
    begin, end = weeks.agg(F.min("week"), F.max("week")).first()
    in_order = Window.partitionBy("store").orderBy("week")
    # Weeks of one run have the same distance to their position.
    present = (weeks.where("week is not null").withColumn("run", F.col("week") - F.row_number().over(in_order))
               .groupBy("store", "run").agg(F.min("week").alias("first"), F.max("week").alias("last")).drop("run"))
    # A run after the span's end, so that the weeks missing at the end stand before a run too.
    closing = weeks.select("store").distinct().select("store", F.lit(end).cast("long") + 1, F.lit(None).cast("long"))
    before = F.coalesce(F.lag("last").over(Window.partitionBy("store").orderBy("first")) + 1, F.lit(begin).cast("long"))
    runs = present.union(closing).withColumn("gap", before).select("store", F.explode(F.array(
        F.struct(F.col("gap").alias("first"), (F.col("first") - 1).alias("last"), F.lit(False).alias("present")),
        F.struct("first", "last", F.lit(True).alias("present")))).alias("run")).select("store", "run.*").where("last >= first")
    length = F.col("last") - F.col("first") + 1
    longest = F.max(length).over(Window.partitionBy("store", "present")) == length
    return sort_by(runs.select("store", friday_of("first").alias("first_week"), friday_of("last").alias("last_week"), "present",
                               length.alias("week_count"), longest.alias("longest")), "store", "first_week")
