"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(int({_floor_micros_sql(column, DAY)} div {DAY * MICROS_PER_SECOND}))"
    )


def period_start(column: str, seconds: int) -> Column:
    """Floor a timestamp column to the start of its epoch-aligned window of length ``seconds``."""
    return F.expr(f"timestamp_micros({_floor_micros_sql(column, seconds)})")


def midnight_micros(day: date) -> int:
    """Return the start of a UTC day in epoch microseconds."""
    return (day - date(1970, 1, 1)).days * DAY * MICROS_PER_SECOND


def _floor_micros_sql(column: str, seconds: int) -> str:
    return f"(unix_micros({column}) - pmod(unix_micros({column}), {seconds * MICROS_PER_SECOND}))"
