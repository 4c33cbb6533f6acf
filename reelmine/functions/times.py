"""Extract UTC date parts from timestamps, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    substring_index,
    unix_seconds,
    year,
)

_SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month as a yyyy-MM string, e.g. 2022-03."""
    return substring_index(utc_day(timestamp).cast("string"), "-", 2)


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year as an integer."""
    return year(utc_day(timestamp))
