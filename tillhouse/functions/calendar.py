"""Helpers for booking months, partition periods, and UTC dates independent of session time zone."""

from datetime import date

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

# Columns that identify a row's booking month. Either may be null or invalid.
MONTH = ("year", "month_num")
IS_VALID_MONTH = "year IS NOT NULL AND month_num BETWEEN 1 AND 12"

# Tables are partitioned by period: yyyymm within this year range, FALLBACK_PERIOD otherwise.
# Even with dirty data, this caps a table at 1,561 partitions (32 times that if partitioned by day).
FIRST_PERIOD_YEAR, LAST_PERIOD_YEAR = 1970, 2099
FALLBACK_PERIOD = 0

# Holds for every row partitioned by booking period. Adding this predicate lets Spark prune
# partitions for a filter such as `year = 2024`.
PERIOD_MATCHES_MONTH = (
    f"(period = {FALLBACK_PERIOD} OR int(period div 100) = year)"
    f" AND (period = {FALLBACK_PERIOD} OR period = year * 100L + month_num)"
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def _months_since_year_zero(year: Column, month_num: Column) -> Column:
    return year.cast("bigint") * 12 + month_num - 1


def month_index() -> Column:
    """Return the booking month as an index that increases by one per calendar month."""
    return _months_since_year_zero(col("year"), col("month_num"))


def date_to_month_index(date_col: Column) -> Column:
    """Convert a date to its month index."""
    return _months_since_year_zero(F.year(date_col), month(date_col))


def month_columns(index: Column, prefix: str = "") -> list[Column]:
    """Split a month index into year and month_num columns."""
    return [
        floor(index / 12).cast("int").alias(f"{prefix}year"),
        (pmod(index, lit(12)) + 1).cast("int").alias(f"{prefix}month_num"),
    ]


def value_at_month_offset(
    value: Column, month_offset: int, *partition_cols: str
) -> Column:
    """Return the group's value `month_offset` calendar months later, or null if no row exists."""
    window = Window.partitionBy(*partition_cols).orderBy(month_index())
    return F.max(value).over(window.rangeBetween(month_offset, month_offset))


def period(year: Column, month_num: Column) -> Column:
    """Return the yyyymm partition period, or FALLBACK_PERIOD for null or out-of-range input."""
    is_in_range = year.between(FIRST_PERIOD_YEAR, LAST_PERIOD_YEAR) & month_num.between(
        1, 12
    )
    return when(is_in_range, year * 100 + month_num).otherwise(FALLBACK_PERIOD)


def date_to_period(date_col: Column) -> Column:
    """Convert a date to its partition period."""
    return period(F.year(date_col), month(date_col))


def day_number(period_col: Column, date_col: Column) -> Column:
    """Append the two-digit day of the month to a partition period, using 00 for a null date."""
    return period_col * 100 + zeroifnull(dayofmonth(date_col))


def period_of_day_number(number: int) -> int:
    return number // 100


def day_number_to_date(number: int) -> date | None:
    """Decode a day number built from a date's own period; None for a null or out-of-range date."""
    year_month, day = divmod(number, 100)
    return (
        None
        if year_month == FALLBACK_PERIOD
        else date(year_month // 100, year_month % 100, day)
    )


def period_day_numbers(year_month: int) -> range:
    """Return all possible day numbers in a partition period."""
    return range(year_month * 100, year_month * 100 + 32)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))


def first_full_day(timestamp: Column) -> Column:
    """Return the first UTC date that starts at or after a timestamp."""
    previous_microsecond = timestamp_micros(unix_micros(timestamp) - 1)
    return date_add(utc_day(previous_microsecond), 1)
