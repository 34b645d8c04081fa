"""Column expressions for wall-clock timestamps, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    make_date,
    make_dt_interval,
    pmod,
    timestamp_add,
    trunc,
    year,
)


def day_of(timestamp: str) -> Column:
    """Return the date part of the timestamp."""
    return col(timestamp).cast("date")


def week_of(timestamp: str) -> Column:
    """Return the start date (Monday) of the timestamp's week."""
    return trunc(day_of(timestamp), "week")


def truncate_to_second(timestamp: str) -> Column:
    """Truncate the timestamp to whole seconds.

    Avoids `date_trunc`, which converts through the session time zone and shifts timestamps that
    fall in a daylight saving gap.
    """
    return timestamp_add(
        "SECOND", second_of_day(timestamp), day_of(timestamp).cast("timestamp_ntz")
    )


def timestamp_from_parts(day: str, hour: str, minute: str, second: str) -> Column:
    """Build a `timestamp_ntz` from date, hour, minute and second columns."""
    midnight = col(day).cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour, minute, second)


def second_of_day(timestamp: str) -> Column:
    """Return the number of seconds since midnight (0 to 86399)."""
    return F.hour(timestamp) * 3600 + F.minute(timestamp) * 60 + F.second(timestamp)


def is_before(timestamp: str, cutoff_date: date) -> Column:
    """Check whether the timestamp is before the start of `cutoff_date`.

    The column is compared directly so the predicate can be pushed down to the Parquet scan.
    """
    return col(timestamp) < lit(cutoff_date.isoformat()).cast("timestamp_ntz")


def is_in_years(timestamp: str, years: range) -> Column:
    """Check whether the timestamp falls within a range of consecutive years.

    Like `is_before`, this supports Parquet predicate pushdown.
    """
    start = date(years.start, 1, 1)
    end = date(years.stop, 1, 1)
    return ~is_before(timestamp, start) & is_before(timestamp, end)


def month_number(timestamp: str) -> Column:
    """Return the months since January of year 0, for computing calendar month differences."""
    return year(timestamp) * 12 + F.month(timestamp) - 1


def month_start(month_column: str) -> Column:
    """Convert a `month_number` value to the first day of that month."""
    month = col(month_column)
    return make_date(floor(month / 12).cast("int"), pmod(month, lit(12)) + 1, lit(1))


def age_in_year(birth_date: str, as_of: date) -> Column:
    """Return the age reached in the year of `as_of`, ignoring month and day."""
    return lit(as_of.year) - year(birth_date)
