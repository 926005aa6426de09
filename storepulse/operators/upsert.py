"""Keeping a feature table current by rewriting only the parts that new exports change.

The table is stored in parts, one for each calendar year and month of ``date``. Each
row keeps the age of its values (arrival, file and line), so a batch that is applied
twice, or whose rows lose to a later arrival, changes nothing. A row that arrives
again with the values it has leaves its part untouched too.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions import calendar as cal
from storepulse.functions import exact
from storepulse.operators import features, versions
from storepulse.operators.ordering import BROADCAST_ROW_LIMIT
from storepulse.schemas import CLEANING_PLACES, FEATURES
from storepulse.session import materialize, temporary_copies
from storepulse.sources import catalog

PARTS = ("year", "month")
LOG_SCHEMA = "batch string, year int, month int, new_rows long, changed_rows long"


def create_feature_table(spark: SparkSession, table: str) -> None:
    """Create ``table`` and its refresh log ``<table>_log``, empty, in place of earlier ones."""
    kinds = {f.name: f.dataType.simpleString() for f in FEATURES.fields if f.name != "month"}
    columns = {**kinds, "arrived_at": "timestamp", "file_path": "string", "line_no": "long", "year": "int", "month": "int"}
    empty = spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in columns.items()))
    catalog.table_replace(empty, table, partition_by=list(PARTS))
    catalog.table_replace(spark.createDataFrame([], LOG_SCHEMA), f"{table}_log")


def feature_candidates(delivered: DataFrame) -> DataFrame:
    """The newest version of each store and date in a batch, cleaned and with features and ``year``."""
    newest = versions.current_versions(delivered).drop("version_count")
    cleaned = newest.withColumns({c: exact.round_half_even(c, places) for c, places in CLEANING_PLACES.items()})
    return features.sales_features(cleaned).withColumn("year", cal.year_of("date")).withColumn("arrived_at", F.col("arrived_at").cast("timestamp"))


def changed_rows(candidates: DataFrame, current: DataFrame) -> DataFrame:
    """The ``candidates`` that are new or newer with another value than in ``current``; ``is_new`` tells which."""
    values = [f.name for f in FEATURES.fields if f.name not in versions.KEY]
    before = current.select(*versions.KEY, F.struct(*versions.AGE).alias("_age"), F.struct(*values).alias("_values"))
    differs = reduce(or_, (~F.col(name).eqNullSafe(F.col(f"_values.{name}")) for name in values))
    return (candidates.join(before, list(versions.KEY), "left").withColumn("is_new", F.col("_age").isNull())
            .where(F.col("is_new") | ((F.struct(*versions.AGE) > F.col("_age")) & differs)).drop("_age", "_values"))


def _in_parts(rows: DataFrame, parts: list) -> DataFrame:
    """Rows of some parts; the condition only reads the names of the parts' folders."""
    return rows.where((F.col("year") * 12 + F.col("month")).isin([p.year * 12 + p.month for p in parts]))


def apply_exports(delivered: DataFrame, table: str, batch: str) -> None:
    """Bring ``table`` up to date with a batch of delivered versions and log the parts it rewrites.

    Only the parts that the batch has rows for are read. The list of parts has one
    entry for each month, whatever the number of rows. ``delivered`` is read twice:
    for that list and for its rows.
    """
    spark = delivered.sparkSession
    with temporary_copies(spark):
        touched = delivered.select(cal.year_of("date").alias("year"), cal.month_of("date").alias("month")).distinct().collect()
        current = _in_parts(spark.table(table), touched)
        changes = materialize(changed_rows(feature_candidates(delivered), current), "feature-changes")
        counts = changes.groupBy(*PARTS).agg(F.count_if("is_new").alias("new_rows"), F.count_if(~F.col("is_new")).alias("changed_rows"))
        log = counts.collect()
        if not log:
            return
        # New rows replace none, so only the changed ones are looked up among the stored rows.
        replaced = changes.where(~F.col("is_new")).select(*versions.KEY)
        if sum(part.changed_rows for part in log) <= BROADCAST_ROW_LIMIT:
            replaced = F.broadcast(replaced)
        kept = _in_parts(current, log).join(replaced, list(versions.KEY), "left_anti")
        catalog.replace_parts(kept.unionByName(changes.drop("is_new")), table, PARTS)
        catalog.table_append(spark.createDataFrame([(batch, *row) for row in log], LOG_SCHEMA), f"{table}_log")
