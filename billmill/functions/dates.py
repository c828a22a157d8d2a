"""Day-first dates, billing periods and month keys. All results are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    date_format,
    floor,
    lit,
    substring,
    substring_index,
    when,
)

from billmill.functions.columns import ColumnOrName, as_column, matches

DATE_PATTERN = "[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"

# Excel serial dates count days since this epoch.
EXCEL_EPOCH = date(1899, 12, 30)


def _parse_date_at(text: ColumnOrName, start: int) -> Column:
    day, month, year = (
        substring(text, start + offset, length)
        for offset, length in ((0, 2), (3, 2), (6, 4))
    )
    return concat_ws("-", year, month, day).try_cast("date")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict ``dd/MM/yyyy`` date, returning null for malformed or invalid dates."""
    return when(matches(text, DATE_PATTERN), _parse_date_at(text, 1))


def is_period(text: ColumnOrName) -> Column:
    """Check whether the string is exactly ``dd/MM/yyyy a dd/MM/yyyy``, with valid dates and start <= end."""
    start, end = period_bounds(text)
    return matches(text, f"{DATE_PATTERN} a {DATE_PATTERN}") & (start <= end)


def period_bounds(text: ColumnOrName) -> tuple[Column, Column]:
    """Return the start and end dates of a string that satisfies :func:`is_period`."""
    return _parse_date_at(text, 1), _parse_date_at(text, 14)


def sheet_date(day_count: ColumnOrName) -> Column:
    """Convert an Excel serial number to a date, returning null outside the years 1 to 9999."""
    days = as_column(day_count).try_cast("double")
    in_range = (days >= (date.min - EXCEL_EPOCH).days) & (
        days < (date.max - EXCEL_EPOCH).days + 1
    )
    return when(
        in_range, date_add(lit(EXCEL_EPOCH.isoformat()), floor(days).cast("int"))
    )


def format_date(date_col: ColumnOrName) -> Column:
    """Format a date or timestamp as ``dd/MM/yyyy``."""
    return date_format(as_column(date_col).cast("date"), "dd/MM/yyyy")


def month_key(date_col: ColumnOrName) -> Column:
    """Return the ``MM-yyyy`` month folder name for a date or timestamp."""
    return date_format(as_column(date_col).cast("date"), "MM-yyyy")


def format_timestamp(timestamp_col: ColumnOrName) -> Column:
    """Format a timestamp without time zone as ``dd/MM/yyyy HH:mm:ss``.

    The time is extracted from the value's string representation because ``date_format`` would shift
    timestamps that fall in a daylight saving gap of the session time zone.
    """
    time_part = substring(
        substring_index(as_column(timestamp_col).cast("string"), " ", -1), 1, 8
    )
    return concat(format_date(timestamp_col), lit(" "), time_part)
