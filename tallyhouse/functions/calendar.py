"""Month arithmetic and calendar fields derived from ``step``, the feed's 1-based hour counter."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
DAYS_PER_MONTH = 30

# Payment volume drops sharply after this day of the feed.
LAST_HIGH_VOLUME_DAY = 18


def _period(hours: int) -> Column:
    return F.expr(f"int((bigint(step) - 1) div {hours} + 1)")


def sim_day() -> Column:
    """Return the 1-based day of the feed."""
    return _period(HOURS_PER_DAY)


def sim_week() -> Column:
    """Return the 1-based week of the feed."""
    return _period(HOURS_PER_WEEK)


def hour_of_day() -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.expr(f"int((bigint(step) - 1) % {HOURS_PER_DAY})")


def sim_month() -> Column:
    """Return the 1-based month of ``sim_day``, using 30-day months."""
    return F.expr(f"int(floor((sim_day - 1) / {DAYS_PER_MONTH}) + 1)")


def up_to_day(day: int) -> Column:
    """Check whether a payment falls on or before the 1-based ``day``. Uses ``step`` for Parquet predicate pushdown."""
    return F.col("step") <= day * HOURS_PER_DAY


def month_index(date: Column | str) -> Column:
    """Return a calendar month index in which consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date)
