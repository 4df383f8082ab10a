"""Date parsing and calendar attributes as native Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only text of exactly this shape, after trimming spaces, can be a date.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

_MICROS_PER_DAY = 86_400_000_000


def parse_date_text(text: Column) -> Column:
    """Typed date of `yyyy-MM-dd` text, trimmed; NULL for empty, malformed or impossible text.

    The pattern check rejects shapes a date cast would otherwise accept, such
    as 2024-2-5 or 2024-03; the lenient cast then rejects impossible days such
    as 2024-02-30.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DATE_TEXT_PATTERN), trimmed.try_cast("date"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def days_between(end: Column, start: Column) -> Column:
    """Whole calendar days from start to end; NULL if either is NULL."""
    return F.datediff(end, start).cast("int")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def calendar_attributes(d: Column) -> dict[str, Column]:
    """The calendar dimension's attributes of a date.

    The year is the calendar year and the week the ISO week, side by side, so
    2024-12-30 is year 2024, week 1. Names are English and unabbreviated.
    """
    return {
        "year": F.year(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "month": F.month(d).cast("int"),
        "month_name": F.date_format(d, "MMMM"),
        "iso_week": F.weekofyear(d).cast("int"),
        "day_name": F.date_format(d, "EEEE"),
    }
