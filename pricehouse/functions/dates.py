"""Date and time expressions. Timestamps are naive UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)
_FIRST_MONDAY_EPOCH_DAY = 4  # 1970-01-05, in days since the epoch


def utc_now() -> datetime:
    """Return the current time as naive UTC. Call once per job so all rows share a timestamp."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, cast from a string to bypass the system time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_micros(moment: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the epoch."""
    # timestamp_diff would use the session time zone, which may have daylight saving gaps.
    seconds = (moment - time_literal(_EPOCH)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the epoch to a ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", micros, time_literal(_EPOCH))


def date_text(day: Column | str) -> Column:
    """Format a date as YYYY-MM-DD."""
    return F.date_format(day, "yyyy-MM-dd")


def month_key(day: Column | str) -> Column:
    """Convert a date to an integer YYYYMM key."""
    return F.year(day) * 100 + F.month(day)


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer YYYYMMDD key."""
    return month_key(day) * 100 + F.dayofmonth(day)


def date_from_key(key: Column) -> Column:
    """Convert an integer YYYYMMDD key to a date, or null if the date is invalid."""
    year = (key / 10000).cast("int")
    month = (key / 100).cast("int") % 100
    day = key % 100
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return F.when(year.between(1, 9999), midnight.cast("date"))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def day_numbers(start_date: Column | str, end_date: Column | str) -> Column:
    """Return an inclusive date range as an array of days since the epoch.

    Integer sequences are much cheaper than date sequences, which need time zone conversion.
    """
    start = F.unix_date(start_date)
    end = F.unix_date(end_date)
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array())


def trailing_days(end_date: Column, days: int) -> Column:
    """Return the ``days`` dates ending on ``end_date``, newest first; empty if ``days <= 0``."""
    if days <= 0:
        return F.array().cast("array<date>")
    return F.transform(
        F.sequence(F.lit(0), F.lit(days - 1)),
        lambda offset: F.date_sub(end_date, offset),
    )


def weekdays_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the weekdays (Monday to Friday) from ``start_date`` to ``end_date``, inclusive."""

    def count_weekdays_before(epoch_day: Column) -> Column:
        since_monday = epoch_day - _FIRST_MONDAY_EPOCH_DAY
        return F.floor(since_monday / 7) * 5 + F.least(
            F.pmod(since_monday, F.lit(7)), F.lit(5)
        )

    count = count_weekdays_before(F.unix_date(end_date) + 1) - count_weekdays_before(
        F.unix_date(start_date)
    )
    return count.cast("int")
