"""Date arithmetic on timezone-naive timestamps. Days are always 24 hours, regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstrata.functions.columns import ColumnOrName, as_column

MICROSECONDS_PER_DAY = 86_400_000_000


def wall_clock(moment: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. A plain ``lit`` would interpret the value in the local time zone."""
    return F.lit(moment and moment.isoformat()).cast("timestamp_ntz")


def days(count: int) -> Column:
    """Return an interval of ``count`` 24-hour days."""
    return F.expr(f"INTERVAL '{count:d}' DAY")


def day_of(moment: ColumnOrName) -> Column:
    return F.to_date(moment)


def month_of(moment: ColumnOrName) -> Column:
    """Truncate to the first day of the calendar month."""
    return F.trunc(F.to_date(moment), "month")


def month_label(date: ColumnOrName) -> Column:
    return F.date_format(date, "yyyy-MM")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed 24-hour days, rounded down: 1 for 25 hours and -2 for -25 hours."""
    elapsed = as_column(end) - as_column(start)
    truncated_days = F.extract(F.lit("DAY"), elapsed)
    return truncated_days - (elapsed < F.make_dt_interval(truncated_days)).cast("int")


def elapsed_microseconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact elapsed time as an integer number of microseconds."""
    return ((as_column(end) - as_column(start)).cast("decimal(18,6)") * 1_000_000).cast(
        "bigint"
    )


def ceil_to_day(moment: ColumnOrName) -> Column:
    """Return the date of the first midnight at or after ``moment``, for counting full days to a later midnight."""
    date = F.to_date(moment)
    return F.date_add(
        date, (as_column(moment) > date.cast("timestamp_ntz")).cast("int")
    )
