"""Versions of each store's week, as exports deliver them: the current one, and what was known at any moment.

A version is newer if its file arrived later; files that arrived together are
ordered by path, and lines of one file by number. The outcome depends only on
the set of versions, not on the order in which files are read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.ordering import BROADCAST_ROW_LIMIT, with_next

KEY = ("store", "date")
AGE = ("arrived_at", "file_path", "line_no")


def current_versions(versions: DataFrame) -> DataFrame:
    """The newest row of each store and date, whole, with ``version_count``, the number of its versions.

    Versions are folded before they are shuffled, so a store-week with very many stays cheap.
    """
    others = [c for c in versions.columns if c not in (*KEY, *AGE)]
    newest = F.max(F.struct(*AGE, *others)).alias("newest")
    return (versions.groupBy(*KEY).agg(newest, F.count(F.lit(1)).alias("version_count"))
            .select(*KEY, *[f"newest.{c}" for c in (*others, *AGE)], "version_count"))


def replaced_versions(versions: DataFrame, current: DataFrame) -> DataFrame:
    """The versions that are not current, found by file and line."""
    return versions.join(current.select("file_path", "line_no"), ["file_path", "line_no"], "left_anti")


def known_versions(versions: DataFrame, block_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Every version of each store and date with the time it was valid: from its arrival to the next one's.

    Adds ``known_from`` (included) and ``known_until`` (excluded, null for the current
    version) in place of ``arrived_at``. Of versions that arrive together the last by path
    and line counts. A version without an arrival time was known before all others.
    """
    others = [c for c in versions.columns if c not in (*KEY, *AGE)]
    last = F.max(F.struct("file_path", "line_no", *others)).alias("last")
    arrivals = (versions.groupBy(*KEY, F.col("arrived_at").alias("known_from")).agg(last)
                .select(*KEY, "known_from", *(f"last.{c}" for c in (*others, "file_path", "line_no"))))
    return with_next(arrivals, KEY, "known_from", "known_until", block_rows)


def as_known_at(versions: DataFrame, moments: Sequence[dt.datetime]) -> DataFrame:
    """The rows of ``known_versions`` that were valid at each of ``moments``, with that moment as ``as_of``.

    Every version is compared with the few moments where it lies, so nothing is shuffled.
    """
    kind = dict(versions.dtypes)["known_from"]
    asked = F.array(*(F.lit(m.isoformat(sep=" ")).cast(kind) for m in moments))
    valid = F.filter(asked, lambda m: (F.col("known_from").isNull() | (F.col("known_from") <= m))
                     & (F.col("known_until").isNull() | (m < F.col("known_until"))))
    return versions.select(F.explode(valid).alias("as_of"), *versions.columns)
