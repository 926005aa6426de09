"""Small frames of the cleaned panel for edge-case tests."""

from __future__ import annotations

import datetime as dt

from storepulse.schemas import CLEANED


def panel(spark, rows):
    """Rows as dicts with any subset of the panel's columns; missing ones are null."""
    names = CLEANED.fieldNames()
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, CLEANED)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
