"""Truncate timestamps to UTC dates and hours, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, timestamp_micros, unix_micros

from corpusfreq.functions.numbers import floor_div

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), DAY_MICROS).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(
        floor_div(unix_micros(timestamp), HOUR_MICROS) * HOUR_MICROS
    )
