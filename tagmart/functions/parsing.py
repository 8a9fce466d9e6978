"""Lenient, session-independent parsing of the text fields that postings carry.

Bad values never fail a run: they parse to null. Results do not depend on the session time zone or on ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601: a date, or a date-time with optional fraction and optional Z or +-hh:mm offset.
ISO_INSTANT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:T(\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?\z"
)

# A decimal number with optional sign, fraction and exponent, surrounded by optional white space.
DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ISO 8601 text to a timestamp; a missing offset means UTC; anything else, or an impossible date, is null."""
    date = F.regexp_extract(text, ISO_INSTANT_PATTERN, 1)
    clock = F.regexp_extract(text, ISO_INSTANT_PATTERN, 2)
    fraction = F.regexp_extract(text, ISO_INSTANT_PATTERN, 3)
    offset = F.regexp_extract(text, ISO_INSTANT_PATTERN, 4)
    normalised = F.concat(
        date,
        F.lit("T"),
        F.when(clock == "", F.lit("00:00:00")).otherwise(clock),
        F.lit("."),
        F.rpad(F.substring(fraction, 1, 6), 6, "0"),
        F.when(offset == "", F.lit("Z")).otherwise(offset),
    )
    parsed = F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), parsed)


def parse_decimal(text: Column) -> Column:
    """Parse number text to a double, ignoring surrounding white space; anything else is null."""
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(text.rlike(DECIMAL_PATTERN), stripped.try_cast("double"))


def is_finite(x: Column) -> Column:
    """True for a non-null double that is neither infinite nor NaN."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.next_day(F.date_sub(day, 7), "Mon")


def pct(n: Column, d: Column) -> Column:
    """``(n / d) * 100`` as a double, rounded half up to 2 decimals; null when ``d`` is 0 or null.

    The operation order matters: 23 of 160 gives 14.37 because the double product is rounded.
    """
    return F.round(F.try_divide(n.cast("double"), d.cast("double")) * F.lit(100.0), 2)


def first_element(arr: Column) -> Column:
    """First element of an array; null for a null or empty array."""
    return F.get(arr, 0)


def first_field(arr: Column, field: str) -> Column:
    """A field of the first struct of an array, null when the array is null or empty or that field is null."""
    return F.get(arr, 0).getField(field)
