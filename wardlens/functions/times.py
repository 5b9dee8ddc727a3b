"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

``timestampdiff`` and the ``unix_*`` functions use the session time zone and are off by an hour
around daylight-saving transitions. Subtraction is unaffected, so these helpers use it instead.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.expressions import ColumnLike, as_column

MICROS_PER_HOUR = 3_600_000_000


def _seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return integer microseconds from ``start`` to ``end``. Unlike fractional hours, these sum exactly."""
    return (_seconds_between(start, end) * 1_000_000).cast("bigint")


def hours_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return _seconds_between(start, end).cast("double") / 3_600


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return fractional 24-hour days from ``start`` to ``end``."""
    return _seconds_between(start, end).cast("double") / 86_400


def shift_time(timestamp: ColumnLike, hours: float) -> Column:
    """Add ``hours`` to a timestamp. Negative values shift it earlier."""
    micros = timedelta(hours=hours) // timedelta(microseconds=1)
    interval = f"INTERVAL {micros} MICROSECONDS"
    return (
        F.expr(f"({timestamp}) + {interval}")
        if isinstance(timestamp, str)
        else timestamp + F.expr(interval)
    )


def parse_time(text: ColumnLike) -> Column:
    """Parse an ISO string as TIMESTAMP_NTZ, returning null if it is invalid."""
    return as_column(text).try_cast("timestamp_ntz")
