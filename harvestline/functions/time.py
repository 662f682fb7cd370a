"""Calendar arithmetic in UTC that does not depend on the session time zone.

``date_trunc`` and casts follow ``spark.sql.session.timeZone``; these helpers
work on epoch values instead, so a job gives the same months and day counts
whatever zone the session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month_start(ts: Column) -> Column:
    """The first instant (00:00 UTC on the 1st) of the timestamp's UTC month."""
    month_date = F.trunc(utc_date(ts), "month")
    return F.timestamp_seconds(F.unix_date(month_date).cast("long") * F.lit(86_400))


def whole_days_between(earlier: Column, later: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_DAY)).cast("int")
