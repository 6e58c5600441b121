"""Time parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealstar.functions.text import UNICODE_SPACES, trim_unicode

# The accepted shapes of a time cell: YYYY-MM-DD, optionally followed by a
# space or 'T' and HH:MM:SS, with any white space around it.
_TIME_SHAPE = (
    rf"^[{UNICODE_SPACES}]*([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?)[{UNICODE_SPACES}]*\z"
)

# A well-named workbook: deals_YYYY-MM-DD.xlsx after the last '/'. The name has 21
# characters, so the last 22 of a path tell.
_WORKBOOK_NAME = r"^/?deals_([0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx\z"
_NAME_LENGTH = 22

# First day of the calendar dimension and the day before it, whose distance
# gives the calendar's surrogate key (2020-01-01 is key 1).
CALENDAR_START = "2020-01-01"
CALENDAR_EPOCH = "2019-12-31"


def parse_extract_time(c: Column | str) -> Column:
    """Time cell text -> zone-less timestamp, or NULL for anything else.

    The trimmed text must be ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS`` or
    ``YYYY-MM-DDTHH:MM:SS`` naming a real date and time ('2025-02-30' and
    '24:00:00' give NULL). A bare date is midnight.
    """
    # other text extracts as '', which casts to NULL; cast without a zone on the
    # way: an hour that the session's zone skips stays as typed
    return F.regexp_extract(c, _TIME_SHAPE, 1).try_cast("timestamp_ntz")


def valid_extract_time(c: Column | str) -> Column:
    """True when a time cell is NULL/blank or parses; False for junk text."""
    col = F.col(c) if isinstance(c, str) else c
    blank = col.isNull() | (trim_unicode(col) == "")
    return blank | parse_extract_time(col).isNotNull()


def batch_date_of(source_file: Column | str) -> Column:
    """Ingestion date named by a well-formed workbook path, else NULL."""
    col = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(F.right(col, F.lit(_NAME_LENGTH)), _WORKBOOK_NAME, 1).try_cast("date")


def calendar_key(d: Column) -> Column:
    """Calendar surrogate key of a date: days since 2019-12-31."""
    return F.datediff(d, F.lit(CALENDAR_EPOCH).cast("date")).cast("long")


def sunday_week(d: Column) -> Column:
    """Week of the year with weeks starting on Sunday; days before the first
    Sunday of the year are week 0 (0-53). ``weekofyear`` would give ISO weeks."""
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("long")


def weekday_monday0(d: Column) -> Column:
    """Day of week with Monday 0 ... Sunday 6."""
    return F.weekday(d).cast("long")


def day_name(d: Column) -> Column:
    """Full English day name ('Wednesday')."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Full English month name ('February')."""
    return F.date_format(d, "MMMM")
