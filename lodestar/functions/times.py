"""Dates that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp column."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))
