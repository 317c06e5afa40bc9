"""Date and time expressions for ``TIMESTAMP_NTZ`` columns.

``date_trunc``, ``date_format`` and ``lit`` use the session time zone and shift timestamps that fall into
a daylight-saving gap. These helpers only use dates and plain casts, so they are independent of the time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column


def timestamp_lit(time: date | datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal for a datetime, or for a date at midnight."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def day_of(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def month_of(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(time, "month")


def year_of(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its year."""
    return F.trunc(time, "year")


def months_apart(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def completed_years(start: str, as_of: datetime) -> Column:
    """Return the whole years from the date of ``start`` to ``as_of``, or null if ``start`` is null or later."""
    before_anniversary = (
        F.month(start) * 100 + F.day(start) > as_of.month * 100 + as_of.day
    )
    return F.when(
        F.col(start) <= timestamp_lit(as_of),
        as_of.year - F.year(start) - before_anniversary.cast("int"),
    )


def time_text(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``, truncating to milliseconds."""
    text = as_column(time).cast("string")
    padded = F.concat(text, F.when(text.contains("."), "00").otherwise(".000"))
    return F.substring(padded, 1, F.instr(padded, ".") + 3)


def midnight_text(time: ColumnOrName) -> Column:
    """Truncate a timestamp to midnight and format it like ``time_text``."""
    return F.concat(day_of(time).cast("string"), F.lit(" 00:00:00.000"))
