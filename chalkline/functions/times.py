"""Parse the exports' timestamp formats independently of the session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    regexp_replace,
    rpad,
    substring_index,
    timestamp_millis,
    trunc,
    try_multiply,
    unix_millis,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Epochs above the first limit are treated as milliseconds; the second limit is the end of year 9999.
_MAX_EPOCH_SECONDS = 100_000_000_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999

_EPOCH = r"^[0-9]+(?:\.[0-9]+)?\z"
_YEAR = r"(?!0000)[0-9]{4}"
_ISO_DATE = rf"^{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
_ISO_TIME = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
_ISO_OFFSET = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"
_DAY_MONTH_YEAR = rf"^([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR})\z"


def _split_epoch(text: Column) -> tuple[Column, Column]:
    integer_part = substring_index(text, ".", 1).try_cast("long")
    return integer_part, when(
        text.contains("."), substring_index(text, ".", -1)
    ).otherwise("000")


def _exceeds_max_epoch_seconds(integer_part: Column, fraction: Column) -> Column:
    at_limit = integer_part == _MAX_EPOCH_SECONDS
    return (integer_part > _MAX_EPOCH_SECONDS) | (at_limit & fraction.rlike("[1-9]"))


def is_epoch_millis(text: Column) -> Column:
    """Return whether a valid epoch string is in milliseconds rather than seconds."""
    return _exceeds_max_epoch_seconds(*_split_epoch(text))


def parse_epoch(text: Column) -> Column:
    """Parse an epoch string in seconds or milliseconds, truncating to millisecond precision.

    Return null for invalid input and timestamps after year 9999. Uses integer arithmetic because
    floating-point rounding would shift some timestamps by a millisecond.
    """
    integer_part, fraction = _split_epoch(text)
    from_millis = when(integer_part <= _MAX_EPOCH_MILLIS, integer_part)
    from_seconds = try_multiply(integer_part, lit(1000)) + rpad(
        fraction, 3, "0"
    ).try_cast("long")
    millis = when(
        _exceeds_max_epoch_seconds(integer_part, fraction), from_millis
    ).otherwise(from_seconds)
    return when(text.rlike(_EPOCH), timestamp_millis(millis))


def any_time(text: Column) -> Column:
    """Parse an ISO 8601, ``d/M/yyyy`` or epoch string, truncating to millisecond precision.

    Values without an offset are treated as UTC. Return null for other formats and invalid dates.
    """
    with_offset = (
        when(text.rlike(rf"{_ISO_DATE}{_ISO_TIME}{_ISO_OFFSET}\z"), text)
        .when(text.rlike(rf"{_ISO_DATE}{_ISO_TIME}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"{_ISO_DATE}\z"), concat(text, lit("T00:00:00Z")))
        .when(
            text.rlike(_DAY_MONTH_YEAR),
            regexp_replace(text, _DAY_MONTH_YEAR, "$3-$2-$1T00:00:00Z"),
        )
    )
    millis = unix_millis(with_offset.try_cast("timestamp_ltz"))
    return coalesce(timestamp_millis(millis), parse_epoch(text))


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def _to_local_time(timestamp: Column | str, time_zone: str) -> Column | str:
    return timestamp if time_zone == "UTC" else from_utc_timestamp(timestamp, time_zone)


def local_date(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Return the date of a timestamp in the given time zone."""
    epoch_days = time_bucket(_to_local_time(timestamp, time_zone), SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def local_month_start(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Return the first day of a timestamp's month in the given time zone."""
    return trunc(local_date(timestamp, time_zone), "month")


def local_hour(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Return the hour (0-23) of a timestamp in the given time zone."""
    return pmod(
        time_bucket(_to_local_time(timestamp, time_zone), SECONDS_PER_HOUR), lit(24)
    )
