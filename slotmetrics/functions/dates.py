"""Date and time helpers. Timestamps are timezone-naive and treated as UTC, regardless of the session time zone."""

from datetime import date, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    current_timestamp,
    hour,
    lit,
    make_dt_interval,
    minute,
    replace,
    second,
    substring,
    substring_index,
    timestamp_add,
    trunc,
    unix_date,
    unix_micros,
    when,
)

from slotmetrics import defaults

SECONDS_PER_DAY = 86_400


def parse_day(ds: Column) -> Column:
    """Parse a ``yyyyMMdd`` string. Return null unless it is exactly eight ASCII digits that form a valid date."""
    iso_date = concat_ws(
        "-", substring(ds, 1, 4), substring(ds, 5, 2), substring(ds, 7, 2)
    )
    return when(ds.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def format_ds(day: date) -> str:
    """Format a date as its ``yyyyMMdd`` storage key."""
    return day.isoformat().replace("-", "")


def format_date(day: Column) -> Column:
    """Format a date as ``yyyy/MM/dd``."""
    return replace(day.cast("string"), lit("-"), lit("/"))


def format_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(day.cast("string"), 1, 7)


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def quarter_start(day: date) -> date:
    """Truncate a date to the first day of its quarter."""
    return date(day.year, day.month - (day.month - 1) % 3, 1)


def to_interval(length: timedelta) -> Column:
    """Convert a ``timedelta`` to a day-time interval that can be added to a timestamp."""
    return make_dt_interval(secs=lit(length.total_seconds()))


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def second_of_day(timestamp: Column) -> Column:
    """Return the whole seconds since midnight for a timestamp."""
    return hour(timestamp) * 3600 + minute(timestamp) * 60 + second(timestamp)


def time_to_seconds(time_of_day: time) -> int:
    """Convert a time of day to whole seconds since midnight."""
    return time_of_day.hour * 3600 + time_of_day.minute * 60 + time_of_day.second


def midnight_epoch_seconds(day: Column) -> Column:
    """Return the epoch seconds at the start of a date."""
    return unix_date(day).cast("bigint") * SECONDS_PER_DAY


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to epoch seconds, rounding down."""
    return midnight_epoch_seconds(timestamp.cast("date")) + second_of_day(timestamp)


def utc_now() -> Column:
    """Return the start time of the current query, in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(current_timestamp()), epoch)


def lookback_date(as_of: date, days_back: int = defaults.DAYS_BACK) -> date:
    """Return the date that a run on ``as_of`` fetches. Raise ``ValueError`` if upstream cannot serve the lookback."""
    if not isinstance(days_back, int) or not 1 <= days_back <= defaults.MAX_DAYS_BACK:
        raise ValueError(
            f"the look-back must be 1 to {defaults.MAX_DAYS_BACK} days, not {days_back!r}"
        )
    return as_of - timedelta(days_back)
