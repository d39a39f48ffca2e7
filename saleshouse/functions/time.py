"""Time helpers that keep wall-clock (``timestamp_ntz``) values zone-free."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_second(col: Column) -> Column:
    """Drop the fraction of a second, keeping the ``timestamp_ntz`` type.

    ``date_trunc`` would return a zoned timestamp, so the value is rebuilt from
    its fields instead.
    """
    return F.make_timestamp_ntz(
        F.year(col), F.month(col), F.day(col), F.hour(col), F.minute(col), F.second(col)
    )


def month_start(col: Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(col.cast("date"), "month")
