"""UTC calendar arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def period_number(timestamp_col: str, period: timedelta) -> Column:
    """Return the number of periods from the Unix epoch to the timestamp, rounded down."""
    epoch_micros = F.unix_micros(timestamp_col)
    period_micros = F.lit(to_microseconds(period))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(
        period_number(timestamp_col, timedelta(days=1)).cast("int")
    )


def utc_week_start(timestamp_col: str) -> Column:
    """Return the Monday that starts the timestamp's week in UTC."""
    return F.trunc(utc_date(timestamp_col), "week")
