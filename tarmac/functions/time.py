"""Time expressions. Jobs pin the session zone to UTC, so these are UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of the first-seen and last-seen strings of the raw flight tables.
FLIGHT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def one_hour() -> Column:
    return F.expr("INTERVAL 1 HOUR")


def epoch_to_string(seconds: Column) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.from_unixtime(seconds, FLIGHT_TIME_FORMAT)


def date_parts(ts: Column) -> dict[str, Column]:
    """``year``, ``month`` and ``day`` of a timestamp, as 32-bit integers."""
    return {"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts)}


def interval_end(start: Column) -> Column:
    """End of the one-hour interval starting at ``start``."""
    return start + one_hour()


def utc_date(seconds: Column) -> Column:
    """Calendar date of epoch seconds."""
    return F.to_date(F.timestamp_seconds(seconds))


def previous_day_window(run_date: Column) -> tuple[Column, Column]:
    """Epoch seconds of 00:00:00 and 23:59:59 of the day before ``run_date``."""
    begin = F.unix_timestamp(F.to_timestamp(F.date_sub(run_date, 1)))
    return begin, begin + F.lit(86399)
