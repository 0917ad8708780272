"""Time parsing and formatting.

Quote messages carry event times in three encodings: epoch seconds as digits
(live polls), ISO date-time text, and a bare ``date`` (daily bars). All parsed
times are ``TIMESTAMP_NTZ`` holding UTC, computed without the session time
zone so results do not depend on where a job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as an ISO date-time: date, 'T' or space, time, optional fraction.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DIGITS = r"^[0-9]+\z"
# The last second that a timestamp (64-bit microseconds) can hold.
MAX_SECONDS = 9_223_372_036_854


def epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def iso_time(text: Column) -> Column:
    """ISO date-time text as a timestamp; null for anything else or an impossible date."""
    return F.when(text.rlike(ISO_DATETIME), text.try_cast("timestamp_ntz"))


def epoch_seconds_time(text: Column) -> Column:
    """Digits-only text as that many seconds after 1970-01-01 00:00:00 UTC.

    Null for more seconds than a timestamp can hold, such as a time in microseconds.
    """
    seconds = F.when(text.rlike(DIGITS), text.try_cast("bigint"))
    return F.timestamp_add("SECOND", F.when(seconds <= MAX_SECONDS - 1, seconds), epoch())


def date_midnight(text: Column) -> Column:
    """A ``YYYY-MM-DD`` text as midnight of that day."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date").cast("timestamp_ntz"))


def quote_time(timestamp: Column) -> Column:
    """Event time from the ``timestamp`` field alone: epoch digits, else ISO text."""
    return F.when(timestamp.rlike(DIGITS), epoch_seconds_time(timestamp)).otherwise(iso_time(timestamp))


def event_time(timestamp: Column, date: Column) -> Column:
    """Event time of a quote: epoch digits, else ISO text, else midnight of ``date``."""
    return F.when(timestamp.rlike(DIGITS), epoch_seconds_time(timestamp)).otherwise(
        F.coalesce(iso_time(timestamp), date_midnight(date)))


def epoch_millis(ts_ntz: Column) -> Column:
    """Milliseconds since the epoch of a UTC ``TIMESTAMP_NTZ``."""
    return F.timestamp_diff("MILLISECOND", epoch(), ts_ntz)


def utc_date_of_millis(millis: Column) -> Column:
    """The UTC calendar date of an epoch-milliseconds value."""
    return F.date_from_unix_date(F.floor(millis / F.lit(86_400_000)).cast("int"))


def iso_text(ts_ntz: Column) -> Column:
    """ISO text of a time: microseconds when non-zero, no fraction otherwise."""
    fraction = F.date_format(ts_ntz, "SSSSSS")
    return F.concat(F.date_format(ts_ntz, "yyyy-MM-dd'T'HH:mm:ss"),
                    F.when(fraction != "000000", F.concat(F.lit("."), fraction)).otherwise(F.lit("")))


def arrival_date(year: Column, month: Column, day: Column) -> Column:
    return F.make_date(year, month, day)
