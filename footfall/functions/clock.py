"""Arithmetic on timezone-naive timestamps.

``date_trunc`` and ``timestampdiff`` convert a ``timestamp_ntz`` through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    sequence,
    trunc,
    unix_timestamp,
    when,
)

HOUR = 3600
DAY = 86400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def epoch_seconds(time: Column | str) -> Column:
    """Return whole seconds since the Unix epoch, without time zone conversion."""
    return unix_timestamp(time)


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add an integer number of seconds to a timestamp."""
    return as_column(time) + lit(seconds).cast("bigint").cast("interval second")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`epoch_seconds`."""
    return add_seconds(expr(_EPOCH), as_column(seconds))


def whole_seconds(time: Column | str) -> Column:
    """Truncate a timestamp to second precision."""
    time = as_column(time)
    # unix_timestamp truncates towards the epoch, so pre-1970 timestamps are measured from 0001-01-01 instead.
    pre_epoch_seconds = (time - expr(_YEAR_ONE)).cast("bigint") + epoch_seconds(
        expr(_YEAR_ONE)
    )
    return from_epoch_seconds(
        when(time >= expr(_EPOCH), epoch_seconds(time)).otherwise(pre_epoch_seconds)
    )


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Return the seconds from ``earlier`` to ``later``, both second-precision timestamps."""
    return epoch_seconds(later) - epoch_seconds(earlier)


def time_bucket(time: Column | str, width: Column | int, offset: int = 0) -> Column:
    """Return the index of the ``width``-second bucket containing the timestamp plus ``offset`` seconds."""
    return floor((epoch_seconds(time) + offset) / width)


def truncate_to_day(time: Column | str) -> Column:
    """Return the date of a timestamp."""
    return as_column(time).cast("date")


def truncate_to_week(time: Column | str) -> Column:
    """Return the Monday on or before a timestamp."""
    return trunc(truncate_to_day(time), "week")


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per date from ``start`` to ``end``, inclusive."""
    return explode(sequence(truncate_to_day(start), truncate_to_day(end)))
