"""Date, calendar label and timestamp helpers, all independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxtally.schemas import TIMESTAMP

DateLike = dt.date | str
TimestampLike = dt.datetime | str

_SECONDS_IN_2000_YEARS = 730_485 * 86_400


def as_date(day: DateLike) -> dt.date:
    """Validate a date or ISO string and return it as a date."""
    if isinstance(day, dt.date):
        return dt.date(day.year, day.month, day.day)
    try:
        return dt.date.fromisoformat(day)
    except (TypeError, ValueError):
        raise ValueError(f"{day!r} is not a date; write it as yyyy-MM-dd") from None


def time_literal(timestamp: TimestampLike) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal from a datetime or ISO string, converting timezone-aware values to UTC."""
    parsed = dt.datetime.fromisoformat(str(timestamp))
    if parsed.tzinfo:
        parsed = parsed.astimezone(dt.UTC).replace(tzinfo=None)
    return F.lit(parsed.isoformat()).cast(TIMESTAMP)


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return a month index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day)


def month_label(day: Column | str) -> Column:
    return F.date_format(day, "yyyy-MM")


def quarter_label(day: Column | str) -> Column:
    return F.date_format(day, "yyyy-'Q'Q")


def year_label(day: Column | str) -> Column:
    return F.date_format(day, "yyyy")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the exact seconds since the Unix epoch for a date or ``TIMESTAMP_NTZ``."""
    return (timestamp.cast(TIMESTAMP) - time_literal("1970-01-01")).cast(
        "decimal(18,6)"
    )


def event_time(timestamp: Column) -> Column:
    """Convert a date or ``TIMESTAMP_NTZ`` to an event-time timestamp for watermarking.

    A stream's watermark starts at the Unix epoch and drops older records, including those with
    a zero timestamp. To avoid this, ``timestamp`` is shifted forward by exactly 2,000 years.
    """
    return F.timestamp_seconds(epoch_seconds(timestamp) + _SECONDS_IN_2000_YEARS)
