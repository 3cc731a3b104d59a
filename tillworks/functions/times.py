"""Parsing, formatting and calendar bucketing of order timestamps.

Timestamps are local and have no time zone. ``date_format`` and ``date_trunc`` are avoided because they
convert through the session time zone, which shifts values that fall in a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_sub,
    floor,
    format_string,
    get,
    lit,
    lpad,
    make_dt_interval,
    make_ym_interval,
    month,
    replace,
    weekday,
    when,
    year,
)

# English weekday and month names, in calendar order.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with up to six fractional digits. Return null for invalid input.

    The regex rejects the other formats that Spark's cast accepts, and the cast rejects impossible
    values such as 30 February.
    """
    return when(
        text.rlike(rf"^{_DATE_PATTERN}T{_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date. Return null for invalid input."""
    return when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 without trailing fractional zeros.

    The result sorts before zero-padded forms of the same timestamp and before all later timestamps.
    """
    return replace(timestamp.cast("string"), lit(" "), lit("T"))


def months_before(timestamp: Column, months: int) -> Column:
    """Subtract calendar months, keeping the time of day and clamping the day to the month's end."""
    return timestamp - make_ym_interval(months=lit(months))


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week."""
    return date_sub(timestamp.cast("date"), weekday(timestamp))


def month_name(timestamp: Column) -> Column:
    """Return the English month name, 'January' to 'December'."""
    return get(lit(list(MONTHS)), month(timestamp) - 1)


def month_number(timestamp: Column) -> Column:
    """Return a month index that is continuous across years, so consecutive months differ by one."""
    return year(timestamp) * 12 + month(timestamp) - 1


def month_label(month_index: Column) -> Column:
    """Format a :func:`month_number` index as ``yyyy-MM``."""
    return format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)


def hour_label(hour: Column) -> Column:
    """Format an hour of day as '00' to '23'."""
    return lpad(hour.cast("string"), 2, "0")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour(timestamp)
    )
