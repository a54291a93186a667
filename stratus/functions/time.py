"""Time conversions between provider clocks, UTC instants and text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Bangkok"

# Local provider time as written by the first provider: year-month-day and
# hour:minute, day, month and hour without padding, no seconds.
LOCAL_MINUTE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}$"
LOCAL_MINUTE_PATTERN = "yyyy-M-d H:mm"

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

# ISO local time with an optional fraction of up to six digits.
ISO_LOCAL_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

# Date and time with optional seconds, fraction and offset: year, month, day, hour, minute,
# second, fraction, offset, its sign, hours and minutes.
DATED_TEXT = (
    r"^\s*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{1,2}):([0-9]{2})"
    r"(?::([0-5][0-9])(\.[0-9]{1,6})?)?(Z|([+-])([0-9]{2}):([0-5][0-9]))?\s*$"
)
NUMBER_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\s*$"

QUARTER_HOUR_SECONDS = 900


def local_text_to_utc(text: Column, zone: Column | str = DEFAULT_ZONE) -> Column:
    """Minute-precision local text in a named zone to a UTC instant.

    Unpadded fields such as ``2025-03-22 1:05`` are accepted; trailing
    seconds, offsets, impossible dates and other text give null. In a
    daylight-saving gap or overlap the offset in force before the change
    applies.
    """
    zone_col = F.lit(zone) if isinstance(zone, str) else zone
    parsed = F.try_to_timestamp(text, F.lit(LOCAL_MINUTE_PATTERN))
    return F.when(text.rlike(LOCAL_MINUTE_TEXT), F.to_utc_timestamp(parsed, zone_col))


def epoch_seconds_to_utc(seconds: Column) -> Column:
    """Epoch seconds to an instant; null outside years 1 to 9999."""
    in_range = seconds.between(F.lit(MIN_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS))
    return F.when(in_range, F.timestamp_seconds(seconds))


def epoch_to_utc(seconds: Column) -> Column:
    """Decimal epoch seconds to an instant, the fraction kept to the microsecond; null outside years 1 to 9999."""
    in_range = (seconds >= F.lit(MIN_EPOCH_SECONDS)) & (seconds < F.lit(MAX_EPOCH_SECONDS + 1))
    return F.when(in_range, F.timestamp_micros((seconds * 1_000_000).cast("bigint")))


def dated_text_to_utc(text: Column, zone: Column) -> Column:
    """Text in any of the notations that providers use, as a UTC instant; null for other text.

    ``yyyy-M-d``, a blank or ``T``, ``H:mm``, then optionally ``:ss``, a fraction of up to
    six digits, and ``Z`` or an offset such as ``+07:00``. Without an offset the
    time is local in ``zone``. White space around it is ignored.
    """
    part = lambda i: F.regexp_extract(text, DATED_TEXT, i)
    number = lambda i: F.when(part(i) != "", part(i).cast("int")).otherwise(0)
    second = F.concat(F.when(part(6) != "", part(6)).otherwise("0"), part(7)).cast("decimal(8,6)")
    clock = F.try_make_timestamp(number(1), number(2), number(3), number(4), number(5), second)
    sign = F.when(part(9) == "-", -1).otherwise(1)
    away = F.when(number(10) * 60 + number(11) <= 18 * 60, sign * (number(10) * 60 + number(11)).cast("bigint") * 60_000_000)
    instant = F.when(part(8) == "", F.to_utc_timestamp(clock, zone)).otherwise(F.timestamp_micros(F.unix_micros(clock) - away))
    in_range = F.unix_micros(instant).between(F.lit(MIN_EPOCH_SECONDS * 1_000_000), F.lit((MAX_EPOCH_SECONDS + 1) * 1_000_000 - 1))
    return F.when(text.rlike(DATED_TEXT) & (number(1) > 0) & in_range, instant)


def number_to_utc(number: Column) -> Column:
    """A decimal as epoch seconds or, where that is after year 9999, as epoch milliseconds."""
    return epoch_to_utc(F.when(number >= F.lit(MAX_EPOCH_SECONDS + 1), number / 1000).otherwise(number).cast("decimal(26,6)"))


def iso_local_to_utc(text: Column, zone: Column | str = DEFAULT_ZONE) -> Column:
    """ISO ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` local text in a zone to UTC; null if it does not parse."""
    zone_col = F.lit(zone) if isinstance(zone, str) else zone
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"))
    return F.when(text.rlike(ISO_LOCAL_TEXT), F.to_utc_timestamp(parsed, zone_col))


def iso_text(ts: Column) -> Column:
    """An instant as ISO text in the session zone, the fraction omitted when zero.

    ``2025-03-05T04:35:10.546144`` or ``2025-03-05T04:35:10``: six fraction
    digits when there is a fraction, none otherwise.
    """
    fraction = F.date_format(ts, "SSSSSS")
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(fraction == F.lit("000000"), base).otherwise(F.concat(base, F.lit("."), fraction))


def to_naive_utc(ts: Column) -> Column:
    """An instant as a naive UTC timestamp (TIMESTAMP_NTZ); the session zone must be UTC."""
    return ts.cast("timestamp_ntz")


def from_naive_utc(ts: Column) -> Column:
    """A naive UTC timestamp as an instant; the session zone must be UTC."""
    return ts.cast("timestamp")


def partition_day(ts: Column) -> Column:
    """UTC day of an instant as ``yyyy-MM-dd`` text."""
    return F.date_format(ts, "yyyy-MM-dd")


def partition_hour(ts: Column) -> Column:
    """UTC hour of an instant as two-digit text ``00``..``23``."""
    return F.date_format(ts, "HH")


def floor_seconds(ts: Column, seconds: int) -> Column:
    """An instant floored to a multiple of ``seconds`` since the epoch."""
    micros = F.unix_micros(ts)
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def quarter_hour(ts: Column) -> Column:
    """An instant floored to its quarter hour."""
    return floor_seconds(ts, QUARTER_HOUR_SECONDS)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double, microseconds kept."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(diff / F.lit(1_000_000)).cast("bigint")


def local_day(ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Calendar date of an instant in a named zone."""
    return F.to_date(F.from_utc_timestamp(ts, F.lit(zone)))
