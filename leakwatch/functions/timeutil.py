"""Time helpers that do not depend on the session time zone.

Dates and hours are computed from epoch microseconds, so a report means
UTC days whatever zone the calling session is set to.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def as_datetime(value: str | datetime | date) -> datetime:
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day, tzinfo=timezone.utc)
    text = value.strip().replace("T", " ").replace("Z", "+00:00")
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def epoch_micros(value: str | datetime | date) -> int:
    moment = as_datetime(value)
    delta = moment - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_ts(value: str | datetime | date) -> Column:
    """A timestamp literal; text without an offset is read as UTC."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def utc_date_literal(value: str | datetime | date) -> Column:
    moment = as_datetime(value)
    return F.lit(moment.date())


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def utc_day_start(ts: Column) -> Column:
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)) * F.lit(_MICROS_PER_DAY))


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours, fractions kept (double)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_MICROS_PER_HOUR))


def seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def parse_instant(text: Column) -> Column:
    """ISO 8601 text to an instant, NULL when it does not parse.

    The offset (``Z`` or ``+02:00``) is honoured; text without one is read
    as UTC rather than in the session zone.
    """
    trimmed = F.trim(text)
    has_zone = trimmed.rlike(r"[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|z|[+-]\d{2}(:?\d{2})?)$")
    date_only = trimmed.rlike(r"^\d{4}-\d{2}-\d{2}$")
    zoned = (F.when(has_zone, trimmed)
             .when(date_only, F.concat(trimmed, F.lit("T00:00:00Z")))
             .otherwise(F.concat(trimmed, F.lit("Z"))))
    return F.when(zoned.rlike(r"^\d{4}-\d{2}-\d{2}"), zoned.try_cast("timestamp"))
