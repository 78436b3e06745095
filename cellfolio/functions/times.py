"""Strict parsing of source timestamps and dates.

Source timestamps have no time zone and are interpreted as UTC. Nothing here depends on the session
time zone. Strings that do not match the exact format, or are not valid calendar values, return null.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellfolio.functions.columns import as_column

HOURS_OF_DAY = tuple(f"{hour:02d}" for hour in range(24))
UNDATED_PARTITION = "undated"

_YEAR_PATTERN = r"\A(?!0000)\d{4}"
_TIMESTAMP_PATTERN = _YEAR_PATTERN + r"-\d\d-\d\d \d\d:\d\d:\d\d"


def _parse_utc_timestamp(text: Column | str, pattern: str) -> Column:
    return F.when(
        F.rlike(text, F.lit(pattern)), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def event_time(text: Column | str) -> Column:
    """Parse a probe timestamp in ``yyyy-MM-dd HH:mm:ss.SSS`` format."""
    return _parse_utc_timestamp(text, _TIMESTAMP_PATTERN + r"\.\d{3}\z")


def parse_period_time(text: Column | str) -> Column:
    """Parse a counter export timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return _parse_utc_timestamp(text, _TIMESTAMP_PATTERN + r"\z")


def compact_day(text: Column | str, followed_by: str = r"\z") -> Column:
    """Parse a ``yyyyMMdd`` date; ``followed_by`` is a regex that must match right after it."""
    parts = (F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    matches = F.rlike(text, F.lit(_YEAR_PATTERN + r"\d{4}" + followed_by))
    return F.when(matches, F.concat_ws("-", *parts).try_cast("date"))


def parse_dashed_date(text: Column | str, followed_by: str) -> Column:
    """Parse a ``yyyy-M-d`` date, zero-padded or not; see :func:`compact_day` for ``followed_by``."""
    pattern = _YEAR_PATTERN + rf"-\d\d?-\d\d?(?={followed_by})"
    return F.regexp_substr(text, F.lit(pattern)).try_cast("date")


def compact_month(text: Column | str) -> Column:
    """Parse ``yyyyMM`` as the first day of that month."""
    return compact_day(F.concat(text, F.lit("01")))


def day_partition_value(text: Column | str) -> Column:
    """Return the collection day as a partition value, or ``UNDATED_PARTITION`` if it is invalid."""
    return F.when(F.isnotnull(compact_day(text)), as_column(text)).otherwise(
        UNDATED_PARTITION
    )


def to_millis(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration."""
    return F.timestamp_millis(F.unix_millis(timestamp) + to_millis(offset))


def time_bucket_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the epoch."""
    return F.floor(F.unix_millis(timestamp) / to_millis(width))


def to_epoch_hour(timestamp: Column | str) -> Column:
    """Return whole hours since the epoch, so that consecutive clock hours differ by one."""
    return time_bucket_index(timestamp, timedelta(hours=1))


def from_epoch_hour(epoch_hour: Column | str) -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.timestamp_seconds(as_column(epoch_hour) * 3600)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(timestamp, timedelta(days=1)))
