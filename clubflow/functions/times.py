"""Date and timestamp parsing, arithmetic and formatting, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    expr,
    lit,
    regexp_extract,
    struct,
    substring,
    timestamp_add,
    timestamp_micros,
    to_csv,
    try_to_timestamp,
    unix_date,
    unix_micros,
    when,
    year,
)

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
ISO_MICROS_ZONED = ISO_MICROS + "Z"
US_DATETIME_FORMAT = "MM/dd/yyyy, hh:mm a"
TIME_12H_FORMAT = "h:mm a"

_SECONDS_PER_DAY = 86_400
_DATE_PREFIX_PATTERN = r"\A\s*(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_NAIVE_TIMESTAMP_PATTERN = _DATE_PREFIX_PATTERN + r"([T ][0-9:.]*)?\s*\z"


def wall_time(text: Column) -> Column:
    """Parse a date with an optional time as `timestamp_ntz`. Unlike a plain cast, this rejects a bare year."""
    return when(text.rlike(_DATE_PREFIX_PATTERN), text.try_cast("timestamp_ntz"))


def calendar_date(text: Column) -> Column:
    return when(text.rlike(_DATE_PREFIX_PATTERN), text.try_cast("date"))


def instant(text: Column) -> Column:
    """Parse an ISO timestamp, applying its offset. Values without an offset are treated as UTC."""
    return when(
        text.rlike(_NAIVE_TIMESTAMP_PATTERN),
        timestamp_micros(ntz_to_epoch_micros(wall_time(text))),
    ).when(text.rlike(_DATE_PREFIX_PATTERN), text.try_cast("timestamp"))


def truncate_iso_to_seconds(text: Column) -> Column:
    """Drop the fractional seconds and offset from an ISO timestamp string, without applying the offset."""
    return substring(text, 1, 19)


def truncated_time(text: Column) -> Column:
    return wall_time(truncate_iso_to_seconds(text))


def birth_date(text: Column, earliest_year: int = 1900) -> Column:
    """Parse a year-month-day birth date, returning null if it is invalid or before `earliest_year`."""
    parsed_date = when(
        text.rlike(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), text.try_cast("date")
    )
    return when(year(parsed_date) >= earliest_year, parsed_date)


def _epoch_ntz() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def ntz_to_epoch_micros(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to microseconds since the Unix epoch."""
    return ((timestamp - _epoch_ntz()).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def to_utc_ntz(timestamp: Column) -> Column:
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch_ntz())


def parse_http_date(header: Column, time_zone: str) -> Column:
    """An HTTP Date header, such as 'Mon, 01 Jul 2024 12:00:00 GMT', as wall time in `zone`."""
    # Spark can format weekday names but cannot parse them.
    text = regexp_extract(header, r"\A[A-Za-z]{3}, (.* GMT)\z", 1)
    timestamp = try_to_timestamp(text, lit("d MMM yyyy HH:mm:ss O"))
    return convert_timezone(lit("UTC"), lit(time_zone), to_utc_ntz(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def add_minutes(timestamp: Column, minutes: int) -> Column:
    return timestamp + expr(f"INTERVAL {minutes:d} MINUTES")


def format_time(value: Column, pattern: str, time_zone: str = "UTC") -> Column:
    """Format a `date`, `timestamp_ntz` or `timestamp` as a string. A `timestamp` is shown in `time_zone`.

    `date_format` would convert a `timestamp_ntz` through the session time zone, shifting values that
    fall in a daylight saving gap by an hour.
    """
    options = {
        "dateFormat": pattern,
        "timestampFormat": pattern,
        "timestampNTZFormat": pattern,
        "timeZone": time_zone,
        "sep": "\x1f",
    }
    return when(value.isNotNull(), to_csv(struct(value), options))


def utc_day_bounds(day: Column) -> dict[str, Column]:
    """Return the first and last second of a UTC day in each format that external services require."""
    start_epoch = unix_date(day).cast("bigint") * _SECONDS_PER_DAY
    return {
        "start_iso": concat(day.cast("string"), lit("T00:00:00.000000Z")),
        "end_iso": concat(day.cast("string"), lit("T23:59:59.000000Z")),
        "compact_date": format_time(day, "yyyyMMdd"),
        "us_date": format_time(day, "MM/dd/yy"),
        "start_epoch": start_epoch,
        "end_epoch": start_epoch + (_SECONDS_PER_DAY - 1),
    }
