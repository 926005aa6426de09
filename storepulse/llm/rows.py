"""Removing rows from a table of documents by id and text.

Ids alone do not tell rows apart where they are null or used twice, so rows are
named by two hashes of id and text, 128 bits together; rows equal in both id and text
go or stay together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def short_name() -> Column:
    """64 bits that name a row; among very many rows, some different ones share it."""
    return F.xxhash64("doc_id", "text")


def row_name() -> Column:
    """A row's name, from two hashes of its id and text."""
    return F.struct(short_name().alias("a"), F.xxhash64(F.lit(1), "text", "doc_id").alias("b"))


def row_texts(documents: DataFrame) -> DataFrame:
    """The texts of ``documents`` with each row's name as ``doc_id``."""
    return documents.select(row_name().alias("doc_id"), "text")


def without_rows(documents: DataFrame, names: DataFrame, name: Column | None = None) -> DataFrame:
    """``documents`` without the rows whose ``name`` (by default ``row_name``) is in the ``doc_id`` of ``names``."""
    gone = names.select(F.col("doc_id").alias("__row")).distinct()
    named = documents.withColumn("__row", row_name() if name is None else name)
    return named.join(gone, "__row", "left_anti").select(*documents.columns)
