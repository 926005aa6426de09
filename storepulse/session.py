"""Session construction and the shared folders jobs write to.

Jobs never invent machine-local scratch space. Lineage cuts go to the
cluster's ``spark.checkpoint.dir``; published tables go to the catalog's
warehouse (``spark.sql.warehouse.dir``); CSV exports go to
``spark.storepulse.export.dir`` when set, else to ``<warehouse>/exports``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

EXPORT_DIR_CONF = "spark.storepulse.export.dir"

# Folders written by ``materialize`` in the innermost ``temporary_copies`` block.
_copies: ContextVar[list[str] | None] = ContextVar("copies", default=None)


def build_session(master: str = "local[*]", app_name: str = "storepulse",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session tuned for this workload: AQE on, UI off, UTC, ANSI as default."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Uses the session's ``spark.checkpoint.dir``. Only when it is unset a folder
    under the warehouse is registered; on a cluster that raises unless the
    warehouse is on shared storage, since each machine would write to its own disk.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = os.path.join(warehouse_dir(spark), "_checkpoints")
        if "://" not in configured and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def materialize(df: DataFrame, label: str, keep: bool = False) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage like a checkpoint, but computes the data in a
    single job (an eager RDD checkpoint computes it once to count and again
    to write). Each call writes a fresh folder, which stays unless the call is
    made inside ``temporary_copies`` without ``keep``.
    """
    path = os.path.join(checkpoint_dir(df.sparkSession), f"{label}-{uuid.uuid4().hex}")
    made = _copies.get()
    if made is not None and not keep:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """Remove the folders that ``materialize`` writes inside this block when it ends.

    For work whose result is stored or collected within the block; nothing that
    still reads from those folders may leave it.
    """
    made: list[str] = []
    token = _copies.set(made)
    try:
        yield
    finally:
        _copies.reset(token)
        for name in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def warehouse_dir(spark: SparkSession) -> str:
    path = spark.conf.get("spark.sql.warehouse.dir")
    return path[len("file:"):] if path.startswith("file:") else path


def export_dir(spark: SparkSession, name: str) -> str:
    """Folder for a named CSV export, under the configured export root."""
    root = spark.conf.get(EXPORT_DIR_CONF, None) or os.path.join(warehouse_dir(spark), "exports")
    return os.path.join(root, name)
