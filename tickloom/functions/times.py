"""Epoch-based timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    substring,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    translate,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from tickloom.functions.columns import ColumnOrName

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_ISO_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"


def period_index(ts: ColumnOrName, seconds: int) -> Column:
    """Return the index, counted from the epoch, of the `seconds`-long period containing `ts`."""
    return floor(unix_seconds(ts) / seconds)


def period_start(ts: ColumnOrName, seconds: int | Column) -> Column:
    """Truncate `ts` to the start of its UTC-aligned period of length `seconds`."""
    unix_time = unix_seconds(ts)
    return timestamp_seconds(unix_time - pmod(unix_time, lit(seconds)))


def plus_seconds(ts: ColumnOrName, seconds: int | Column) -> Column:
    offset_micros = lit(seconds).cast("bigint") * MICROS_PER_SECOND
    return timestamp_micros(unix_micros(ts) + offset_micros)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Return fractional seconds since the Unix epoch."""
    return unix_micros(ts) / MICROS_PER_SECOND


def utc_date(ts: ColumnOrName) -> Column:
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def format_utc_timestamp(ts: ColumnOrName) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss` in UTC, with fractional seconds if nonzero."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(ts), epoch).cast("string")


def format_iso_timestamp(ts: ColumnOrName) -> Column:
    """Format as ISO 8601 in UTC, with a Z suffix so consumers do not read it as local time."""
    return concat(translate(format_utc_timestamp(ts), " ", "T"), lit("Z"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null if invalid."""
    with_offset = when(text.rlike(rf"{_ISO_TIME}(Z|[-+]\d\d(:?\d\d)?)\z"), text)
    with_offset = with_offset.when(
        text.rlike(rf"{_ISO_TIME}\z"), concat(text, lit("Z"))
    )
    return with_offset.try_cast("timestamp")


def local_date(ts: ColumnOrName, tz: str | Column) -> Column:
    """Return the calendar date in time zone `tz`, using the UTC offset in effect at `ts`."""
    return utc_date(from_utc_timestamp(ts, tz))


def local_midnight(date: ColumnOrName, tz: str | Column) -> Column:
    """Return the timestamp at which `date` begins in time zone `tz`."""
    return to_utc_timestamp(timestamp_seconds(unix_date(date).cast("bigint") * DAY), tz)


def format_local_time(ts: ColumnOrName, tz: str | Column) -> Column:
    """Format as 24-hour `HH:mm:ss` in time zone `tz`."""
    return substring(
        substring_index(format_utc_timestamp(from_utc_timestamp(ts, tz)), " ", -1), 1, 8
    )
