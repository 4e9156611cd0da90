"""When a rating was given, and on which day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def given_at(rated_at: Column, loaded_at: Column) -> Column:
    """The rating's own time, or that of its load if the former is missing or later than the load."""
    return F.when(rated_at <= loaded_at, rated_at).otherwise(loaded_at)


def utc_date(at: Column) -> Column:
    """The date of ``at`` in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / 86_400_000_000).cast("int"))
