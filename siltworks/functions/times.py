"""Strict date and timestamp parsers for years 1 to 9999. All are independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    floor,
    octet_length,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
    year,
)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_SECONDS = r":[0-5]\d(?:\.\d+)?"
_UTC_OFFSET = rf"(?:Z|[+-]{_HOUR_MINUTE})"
_DATE_WITH_OPTIONAL_TIME = (
    rf"\A{_DATE}(?:[ T]{_HOUR_MINUTE}(?:{_SECONDS})?{_UTC_OFFSET}?)?\z"
)
_ISO_TIMESTAMP = rf"\A{_DATE}T{_HOUR_MINUTE}{_SECONDS}{_UTC_OFFSET}\z"

# Inclusive bounds of years 1 to 9999, in epoch milliseconds.
_FIRST_MILLISECOND = -62_135_596_800_000
_LAST_MILLISECOND = 253_402_300_799_999


def parse_day(text: Column) -> Column:
    """Parse `YYYY-MM-DD`, with an optional time and UTC offset, into a UTC date. Return null if invalid.

    The time is a space or `T` followed by `HH:MM[:SS[.fraction]]`. Lenient formats that a plain cast
    would accept, such as `2024-1-5`, are rejected.
    """

    def parse_minutes_at(position: int) -> Column:
        return text.substr(position, 2).cast("int") * 60 + text.substr(
            position + 3, 2
        ).cast("int")

    offset_sign = text.substr(-6, 1)
    has_offset = (
        octet_length(text) >= len("YYYY-MM-DD HH:MM+HH:MM")
    ) & offset_sign.isin("+", "-")
    utc_minutes = parse_minutes_at(12) - parse_minutes_at(-5) * when(
        offset_sign == "+", 1
    ).otherwise(-1)
    local_date = text.substr(1, 10).try_cast("date")
    shifted_date = date_add(local_date, floor(utc_minutes / (24 * 60)).cast("int"))
    utc_date = when(~has_offset, local_date).when(
        year(shifted_date).between(date.min.year, date.max.year), shifted_date
    )
    return when(text.rlike(_DATE_WITH_OPTIONAL_TIME), utc_date)


def parse_instant(text: Column) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SS[.fraction]` with `Z` or a UTC offset into a timestamp. Return null if invalid."""
    timestamp = text.try_cast("timestamp_ltz")
    # An offset can only push a timestamp out of range in years 1 and 9999.
    in_range = text.between("0002", "9999") | unix_millis(timestamp).between(
        _FIRST_MILLISECOND, _LAST_MILLISECOND
    )
    return when(text.rlike(_ISO_TIMESTAMP) & in_range, timestamp)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp. Return null outside years 1 to 9999."""
    return when(
        millis.between(_FIRST_MILLISECOND, _LAST_MILLISECOND), timestamp_millis(millis)
    )


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket containing `timestamp`. `width` must be at least one second."""
    return floor(unix_seconds(timestamp) / int(width.total_seconds()))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate `timestamp` to the start of its UTC hour."""
    return timestamp_seconds(time_bucket(timestamp, timedelta(hours=1)) * 3600)


def is_within_interval(start: Column, end: Column, max_gap: timedelta) -> Column:
    """Return whether `end` is at most `max_gap` after `start`, with microsecond precision."""
    return unix_micros(end) - unix_micros(start) <= max_gap // timedelta(microseconds=1)
