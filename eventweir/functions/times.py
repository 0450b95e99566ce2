"""Strict timestamp and date parsing, and calendar arithmetic in UTC.

Results do not depend on the session time zone or ANSI mode, and malformed strings never raise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Spark's casts accept many formats, so validate the exact format before casting.
_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_DATE_AND_TIME = _DATE + r"T\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_END = r"\z"


def parse_instant(name: str) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss[.fraction][Z|+HH:mm|-HH:mm]`` column as a timestamp.

    The time zone defaults to UTC. Invalid values become null.
    """
    text = F.col(name)
    return (
        F.when(text.rlike(_DATE_AND_TIME + _ZONE + _END), text)
        .when(text.rlike(_DATE_AND_TIME + _END), F.concat(text, F.lit("Z")))
        .try_cast("timestamp_ltz")
    )


def parse_date(name: str) -> Column:
    """Parse a ``yyyy-MM-dd`` column as a date. Invalid values become null."""
    text = F.col(name)
    return F.when(text.rlike(_DATE + _END), text).try_cast("date")


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Floor `timestamp` to the start of its period, with periods aligned to the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, F.lit(period_micros)))


def utc_date(timestamp: Column | str) -> Column:
    midnight = F.unix_seconds(period_start(timestamp, MICROS_PER_DAY))
    return F.date_from_unix_date(
        (midnight / (MICROS_PER_DAY // MICROS_PER_SECOND)).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * MICROS_PER_DAY)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return F.date_sub(day, F.weekday(day))


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, negative if `end` is before `start`."""
    return micros_between(start, end) / MICROS_PER_SECOND
