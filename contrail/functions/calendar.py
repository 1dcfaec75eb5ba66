"""Dates typed in by users and the calendar fields the model uses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_flight_date(text: Column) -> Column:
    """Read a typed flight date.

    Readable forms are ``yyyy-MM-dd``, ``yyyyMMdd`` and ``yyyy-MM-dd`` followed
    by ``T`` and a time (only the date part counts). Any other text, including
    dates that do not exist such as ``2025-02-30``, gives null.
    """
    iso = text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    compact = text.rlike("^[0-9]{8}$")
    with_time = text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}T")
    return (F.when(iso, F.try_to_date(text, "yyyy-MM-dd"))
            .when(compact, F.try_to_date(text, "yyyyMMdd"))
            .when(with_time, F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")))


def parse_iso_date(text: Column) -> Column:
    """Strict ``yyyy-MM-dd`` text to a date, null otherwise."""
    return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))


def iso_weekday(day: Column) -> Column:
    """ISO day of week, Monday 1 to Sunday 7."""
    return (F.weekday(day) + 1).cast("int")


def calendar_fields(day: Column) -> dict[str, Column]:
    """DayOfMonth, DayOfWeek (ISO) and DayOfYear of a date, all null for null."""
    return {"DayOfMonth": F.dayofmonth(day).cast("int"),
            "DayOfWeek": iso_weekday(day),
            "DayOfYear": F.dayofyear(day).cast("int")}


def parse_request_time(text: Column) -> Column:
    """ISO date-time text without zone (optional fraction up to 6 digits) as an instant.

    The text is read in the session time zone, which the readers pin to UTC.
    """
    shape = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")
    return F.when(shape, F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")))


def day_start(day: Column) -> Column:
    """Midnight UTC that starts a date, as an instant."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400)


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))
