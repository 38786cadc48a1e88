"""Calendar expressions on epoch-second timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_day(epoch_seconds: Column) -> Column:
    """The UTC calendar date of an epoch-seconds value (NULL stays NULL)."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def utc_month(epoch_seconds: Column) -> Column:
    """The first day of the UTC calendar month of an epoch-seconds value."""
    return F.trunc(utc_day(epoch_seconds), "month")
