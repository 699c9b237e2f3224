"""Arithmetic on timestamps without a time zone. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_dt_interval, regexp_replace

from cohortloom.functions.columns import ColumnLike, as_column

SECONDS_PER_DAY = 86_400
DAYS_PER_MONTH = 30.4375

_MONTH_DAY_YEAR = r"([0-9]{1,2})\.([0-9]{1,2})\.(?!0000)([0-9]{4})"


def elapsed_days(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the signed, fractional number of days from `start` to `end`."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")
    return seconds / SECONDS_PER_DAY


def elapsed_months(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the signed, fractional number of months from `start` to `end`, at 365.25 / 12 days per month."""
    return elapsed_days(start, end) / DAYS_PER_MONTH


def add_days(timestamp: ColumnLike, days: int) -> Column:
    """Add `days` to a timestamp, preserving the time of day."""
    return as_column(timestamp) + make_dt_interval(lit(days))


def calendar_date(timestamp: ColumnLike) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def parse_month_day_year(text: ColumnLike, before: str = "", after: str = "") -> Column:
    """Parse a month-first date such as 3.7.2019 or 03.07.2019. Return null for other text and invalid dates.

    `before` and `after` are regexes, without capture groups, for the surrounding text. Spark's built-in date
    formats would raise on some invalid dates, depending on the session's parser policy.
    """
    pattern = rf"(?s)^(?:{before}{_MONTH_DAY_YEAR}{after}|.*)\z"
    return regexp_replace(text, pattern, "$3-$1-$2").try_cast("date")
