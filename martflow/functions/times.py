"""Purchase timestamp parsing and calendar labels. All values are in UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    datediff,
    expr,
    month,
    timestamp_add,
    timestamp_diff,
    trunc,
    unix_micros,
    when,
    year,
)

# Matches a time of day followed by "Z", a time zone name or a UTC offset.
_ZONED_TIME = r"-\d+[ T]\d+:\d+:\d+(?:\.\d*)?\s*[A-Za-z+-]"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch())


def utc_time(text: Column) -> Column:
    """Parse an ISO 8601 string as a UTC TIMESTAMP_NTZ, or null if invalid. Assume UTC if it has no offset."""
    return when(
        text.rlike(_ZONED_TIME), to_utc_timestamp_ntz(text.try_cast("timestamp"))
    ).otherwise(text.try_cast("timestamp_ntz"))


def utc_date(text: Column) -> Column:
    """Parse an ISO 8601 string as a UTC date, or null if invalid."""
    return utc_time(text).cast("date")


def epoch_micros(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return timestamp_diff("MICROSECOND", _epoch(), timestamp_ntz)


def month_start(date_col: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_label(date_col: Column) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date_col, "yyyy-MM")


def month_number(date_col: Column) -> Column:
    """Return a sequential month index that increases by one per calendar month, across years."""
    return year(date_col) * 12 + month(date_col)


def calendar_parts(purchase_date: Column) -> list[Column]:
    """Derive the `order_month` and `order_year` columns from a purchase date."""
    return [
        month_label(purchase_date).alias("order_month"),
        year(purchase_date).alias("order_year"),
    ]


def lifespan_days(first_date: Column, last_date: Column) -> Column:
    """Return the number of calendar days from `first_date` to `last_date`; 0 if they are the same day."""
    return datediff(last_date, first_date)
