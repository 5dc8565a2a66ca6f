"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_day(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null instead of raising on invalid input."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def month_index(year_col: str = "year", month_col: str = "month") -> Column:
    """Combine year and month columns into a sequential index in which consecutive months differ by 1."""
    return F.col(year_col) * 12 + F.col(month_col) - 1


def year_of(index: Column) -> Column:
    """Return the year of a `month_index`."""
    return F.floor(index / 12).cast("int")


def month_of(index: Column) -> Column:
    """Return the calendar month (1 to 12) of a `month_index`."""
    return (index % 12 + 1).cast("int")


def first_day_of(index: Column) -> Column:
    """Return the first date of the month for a `month_index`."""
    return F.make_date(year_of(index), month_of(index), F.lit(1))


def year_month(timestamp: Column) -> Column:
    """Convert a date or timestamp to a yyyyMM integer, which makes a readable partition folder name."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def week_start(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return F.date_sub(date, F.weekday(date))
