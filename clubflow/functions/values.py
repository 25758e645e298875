"""Helpers for parsing strings into typed values and formatting values for downstream systems."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_replace,
    sha2,
    struct,
    to_csv,
    translate,
    trim,
    when,
)

from clubflow.functions.times import calendar_date, instant, wall_time

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

_TEMPORAL_PARSERS = {
    "timestamp_ntz": wall_time,
    "timestamp": instant,
    "date": calendar_date,
}
# Matches any character that XML 1.0 does not allow.
_INVALID_XML_CHAR_PATTERN = (
    r"[^\x09\x0A\x0D\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
)


def try_parse_as(text: Column, type_name: str) -> Column:
    """Parse a string as the given type, returning null on failure."""
    if type_name in _TEMPORAL_PARSERS:
        return _TEMPORAL_PARSERS[type_name](text)
    if type_name in ("int", "bigint"):
        # Spreadsheets and some services write integers as decimals, such as 12.0.
        number = text.try_cast("decimal(38,15)")
        return coalesce(
            text.try_cast(type_name), when(number % 1 == 0, number.try_cast(type_name))
        )
    return text if type_name == "string" else text.try_cast(type_name)


def money(text: Column) -> Column:
    """Parse a currency amount such as '-$1,234.50'. Other formats, such as '($5.00)', return null."""
    return translate(text, "$,", "").try_cast(MONEY)


def sum_money(amount: Column | str) -> Column:
    """Sum currency amounts, returning 0 instead of null when there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def empty_as_null(text: Column) -> Column:
    return when(text != "", text)


def blank_as_null(text: Column) -> Column:
    """Return null if the string is empty or contains only spaces, tabs and line breaks."""
    return when(text.rlike(r"[^ \t\r\n]"), text)


def digits_or(text: Column, placeholder: str = "999") -> Column:
    """Return the string if it is all ASCII digits. Replace anything else, including null, with `placeholder`."""
    return when(text.rlike(r"\A[0-9]+\z"), text).otherwise(placeholder)


def normalize_email(text: Column) -> Column:
    """Trim and lowercase an email address for matching. Return null if it has no '@'."""
    return when(text.contains("@"), lower(trim(text)))


def hashed(value: Column, normalize: bool = False) -> Column:
    """Return the SHA-256 hex digest of the value as a string, optionally trimmed and lowercased first."""
    text = value.cast("string")
    return sha2(lower(trim(text)) if normalize else text, 256)


def strip_invalid_xml_chars(text: Column) -> Column:
    return regexp_replace(text, _INVALID_XML_CHAR_PATTERN, "")


def to_csv_line(*fields: Column | str) -> Column:
    """Format a standard CSV record with no line terminator, doubling quotes and preserving whitespace."""
    options = {
        "escape": '"',
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return to_csv(struct(*fields), options)
