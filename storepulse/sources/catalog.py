"""Catalog tables and JDBC databases as sources and sinks.

Tables are Parquet folders under the session's warehouse, registered in
the catalog by name. Replacing a table replaces both its rows and its
schema. The JDBC variants take a connection URL and properties; reads
split on the store number so executors fetch ranges in parallel.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.session import warehouse_dir
from storepulse.sources.csv_io import csv_scan


def table_location(spark: SparkSession, table: str) -> str:
    return os.path.join(warehouse_dir(spark), "tables", table)


def table_replace(df: DataFrame, table: str, jdbc_url: str | None = None,
                  jdbc_properties: Mapping[str, str] | None = None,
                  partition_by: list[str] | None = None) -> None:
    """Store ``df`` as ``table``, replacing its rows and schema."""
    if jdbc_url:
        df.write.jdbc(jdbc_url, table, mode="overwrite", properties=dict(jdbc_properties or {}))
        return
    writer = df.write.mode("overwrite").format("parquet").option(
        "path", table_location(df.sparkSession, table))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def table_recreate(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Drop ``table`` if present and create it empty with ``schema``."""
    spark.sql(f"DROP TABLE IF EXISTS `{table}`")
    path = table_location(spark, table)
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    return spark.catalog.createTable(table, path=path, source="parquet", schema=schema)


def table_append(df: DataFrame, table: str) -> None:
    """Add the rows of ``df`` to an existing table, matching columns by name."""
    df.select(*df.sparkSession.table(table).columns).write.insertInto(table)


def replace_parts(df: DataFrame, table: str, parts: Sequence[str]) -> None:
    """Replace those parts of a partitioned table that ``df`` has rows for; the others' files stay as they are.

    Large parts are written by several tasks.
    """
    spark = df.sparkSession
    (df.select(*spark.table(table).columns).hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(table_location(spark, table)))
    spark.sql(f"MSCK REPAIR TABLE `{table}`")
    spark.catalog.refreshTable(table)


def write_part(df: DataFrame, table: str, part: str, name: str) -> None:
    """Add ``df`` to a partitioned table as the part ``name``, in place of what an earlier attempt wrote there.

    ``table`` is created if there is none.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        table_replace(df.limit(0).withColumn(part, F.lit(name)), table, partition_by=[part])
    df.write.mode("overwrite").parquet(os.path.join(table_location(spark, table), f"{part}={name}"))
    spark.sql(f"ALTER TABLE `{table}` ADD IF NOT EXISTS PARTITION ({part} = '{name}')")
    spark.catalog.refreshTable(table)


def table_scan(spark: SparkSession, table: str, jdbc_url: str | None = None,
               jdbc_properties: Mapping[str, str] | None = None,
               partition_column: str = "store", bounds: tuple[int, int] | None = None,
               partitions: int = 8) -> DataFrame:
    """Read a whole table; over JDBC, split on ``partition_column`` when ``bounds`` are given."""
    if not jdbc_url:
        return spark.table(table)
    props = dict(jdbc_properties or {})
    if bounds:
        return spark.read.jdbc(jdbc_url, table, column=partition_column, lowerBound=bounds[0],
                               upperBound=bounds[1], numPartitions=partitions, properties=props)
    return spark.read.jdbc(jdbc_url, table, properties=props)


def csv_to_table(spark: SparkSession, table: str, path: str, schema: T.StructType | None = None,
                 jdbc_url: str | None = None, jdbc_properties: Mapping[str, str] | None = None) -> DataFrame:
    """Load one CSV into one table and return the table."""
    table_replace(csv_scan(spark, path, schema), table, jdbc_url, jdbc_properties)
    return table_scan(spark, table, jdbc_url, jdbc_properties)


def csv_manifest_load(spark: SparkSession, manifest: Mapping[str, str],
                      schemas: Mapping[str, T.StructType] | None = None,
                      jdbc_url: str | None = None,
                      jdbc_properties: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Load every ``{table: csv_path}`` entry; each entry is its own distributed job."""
    schemas = schemas or {}
    return {table: csv_to_table(spark, table, path, schemas.get(table), jdbc_url, jdbc_properties)
            for table, path in manifest.items()}
