"""Date and timestamp expressions, independent of the session and system time zones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    hour,
    lit,
    localtimestamp,
    month,
    to_date,
    unix_date,
    year,
)

from tallyhouse.schema import TIMESTAMP


def timestamp_ntz_or_now(timestamp: datetime | None = None) -> Column:
    """Return `timestamp` as a TIMESTAMP_NTZ literal, defaulting to the query start time."""
    return (
        localtimestamp()
        if timestamp is None
        else lit(timestamp.isoformat()).cast(TIMESTAMP)
    )


def completed_years(start: Column, end: Column) -> Column:
    """Return the number of whole years from `start` to `end`, negative if `end` is earlier.

    A year is complete on the same month and day, so a year starting on 29 February is not complete on 28 February.
    """

    def to_yyyymmdd(date_col: Column) -> Column:
        return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)

    return ((to_yyyymmdd(end) - to_yyyymmdd(start)) / 10_000).cast("int")


def epoch_hours(timestamp: Column) -> Column:
    """Return the number of whole hours since the Unix epoch for a TIMESTAMP_NTZ column."""
    return unix_date(to_date(timestamp)).cast("long") * 24 + hour(timestamp)
