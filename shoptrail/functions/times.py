"""UTC time arithmetic on numeric epoch values.

Timestamps are epoch seconds or milliseconds, and dates are days since 1970-01-01. Numbers group
and sort faster than strings, and results are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, floor, lit, pmod, substring, when

from shoptrail.functions.text import as_column

MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400

SECOND_MS = 1_000
MINUTE_MS = MINUTE_S * SECOND_MS
HOUR_MS = HOUR_S * SECOND_MS
DAY_MS = DAY_S * SECOND_MS

_TIMESTAMP_FORMAT = b"yyyy-MM-dd HH:mm:ss"
_SEPARATORS = b"- :"


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def epoch_seconds(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp to epoch seconds, or null if invalid."""
    text = as_column(text)
    since_epoch = text.try_cast("timestamp_ntz") - _epoch()
    return when(_matches_timestamp_format(text), since_epoch.cast("bigint"))


def _matches_timestamp_format(text: Column) -> Column:
    """Reject variants that the cast accepts: short fields, 'T', whitespace, time zones and year 0.

    The cast itself validates the digits and the calendar date. This check runs on nearly every
    action, and comparing a few bytes is much faster than matching a regular expression.
    """
    raw = text.cast("binary")
    length = len(_TIMESTAMP_FORMAT)
    valid = (
        (F.length(raw) == length)
        & raw.substr(length, 1).between(b"0", b"9")
        & (text >= "0001")
    )
    for position, format_byte in enumerate(_TIMESTAMP_FORMAT, start=1):
        if format_byte in _SEPARATORS:
            valid &= raw.substr(position, 1) == bytes([format_byte])
    return valid


def time_text(seconds: Column | str) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return (_epoch() + as_column(seconds).cast("interval second")).cast("string")


def extract_date_hour(timestamp: Column | str) -> Column:
    """Extract the ``yyyy-MM-dd HH`` prefix of a timestamp string."""
    return substring(timestamp, 1, 13)


def format_epoch_day(epoch_day: Column | str) -> Column:
    """Format an epoch day as ``yyyy-MM-dd``."""
    return date_from_unix_date(as_column(epoch_day).try_cast("int")).cast("string")


def day_number(iso_date: str) -> int:
    """Convert a ``yyyy-MM-dd`` string to an epoch day."""
    return (date.fromisoformat(iso_date) - date(1970, 1, 1)).days


def period_index(timestamp: Column | str, length: int) -> Column:
    """Return the timestamp's period index, e.g. its epoch day when ``length`` is one day."""
    return floor(as_column(timestamp) / length)


def period_start(timestamp: Column | str, length: int) -> Column:
    """Round the timestamp down to a multiple of ``length``."""
    return as_column(timestamp) - pmod(timestamp, lit(length))


def week_start(epoch_day: Column | str) -> Column:
    """Return the epoch day of the Monday on or before the given day. Day 0 was a Thursday."""
    epoch_day = as_column(epoch_day)
    return epoch_day - pmod(epoch_day + 3, lit(7))
