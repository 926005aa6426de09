"""CSV sources and sinks.

``csv_scan`` reads every field as text, binds columns by header name (case
ignored, so a reordered or lower-cased header still lands in the right
column), maps the usual missing-value spellings to null and then casts to
the requested schema. Without a schema, Spark infers types.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions import text

def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """Files at ``path`` by their header, the first line that isn't blank, found for all files in one job."""
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start",
                                             F.monotonically_increasing_id().alias("place"))
    first = F.min_by(F.rtrim("value", F.lit("\r")), "place")
    headers = (lines.where((F.col("file_block_start") == 0) & (F.trim("value") != ""))
               .groupBy("file_path").agg(first.alias("header")).groupBy("header").agg(F.collect_list("file_path").alias("files")))
    return {tuple(next(csv.reader([row.header]))): [unquote(file) for file in row.files] for row in headers.collect()}


def _bind(texts: DataFrame, header: tuple[str, ...], schema: T.StructType, strict: bool) -> DataFrame:
    """Text columns matched with ``schema`` by their names in ``header``, cleaned and cast."""
    by_lower = {name.strip().lower(): column for name, column in zip(header, texts.columns)}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}; found {list(header)}")
    cols = []
    for f in schema.fields:
        value = text.clean_field(F.col(f"`{by_lower[f.name.lower()]}`"))
        if isinstance(f.dataType, T.DateType):
            converted = text.parse_iso_date(value)
        elif isinstance(f.dataType, T.StringType):
            converted = value
        else:
            converted = value.cast(f.dataType) if strict else value.try_cast(f.dataType)
        cols.append(converted.alias(f.name))
    return texts.select(*cols)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             strict: bool = False) -> DataFrame:
    """Read a CSV file or folder with header rows.

    With ``schema``, each field is bound by the header of its own file, cleaned
    and cast; a value that does not convert becomes null, or raises with
    ``strict``. A header lacking one of the schema's columns raises. Without
    ``schema``, reading a folder raises if a file's header differs from the others'.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).option("enforceSchema", False).csv(path)
    # Spark names columns by one file and reads the others by position, so files are read by header.
    parts = []
    for header, files in _files_by_header(spark, path).items():
        places = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(header))])
        parts.append(_bind(reader.schema(places).csv(files), header, schema, strict))
    if not parts:
        raise ValueError(f"no CSV header found at {path}")
    return reduce(DataFrame.union, parts)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header, ISO dates and empty nulls, replacing it."""
    (df.write.mode("overwrite")
     .option("header", True)
     .option("dateFormat", "yyyy-MM-dd")
     .option("nullValue", "")
     .option("emptyValue", "")
     .csv(path))
