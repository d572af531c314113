"""Arithmetic on ``timestamp_ntz`` values interpreted as UTC.

Spark's ``timestampdiff``, ``date_trunc`` and ``unix_micros`` convert through the session time
zone and shift values around daylight-saving transitions. These expressions do not.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

SECOND_MICROS = 1_000_000
MINUTE_MICROS = 60 * SECOND_MICROS
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS


def timestamp_literal(value: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def clock(fixed_time: datetime | None) -> Column:
    """Return ``fixed_time`` if given, otherwise the UTC start time of the query or micro-batch."""
    return (
        timestamp_literal(fixed_time)
        if fixed_time
        else F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds, given as ``decimal(18,6)``, to a timestamp."""
    return timestamp_literal(EPOCH) + F.make_dt_interval(secs=seconds)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the epoch."""
    return micros_between(timestamp_literal(EPOCH), timestamp)


def month_start(timestamp: Column) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(timestamp.cast("date"), "month")


def month_label(timestamp: Column) -> Column:
    """Format a timestamp or date as ``YYYY-MM``."""
    return F.date_format(timestamp.cast("date"), "yyyy-MM")
