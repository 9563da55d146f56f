"""Review posting dates.

Scraped review dates are display strings in several formats.  They are
parsed with Spark's own date parser (month names in any case, one- or
two-digit days, the whole string must match, nothing is trimmed).  Dates
shown without a year belong to ``DEFAULT_YEAR``.  Impossible dates, other
text and NULL give NULL.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted display formats, in the order they are tried.
DATE_PATTERNS = (
    "MMMM d, yyyy",
    "MMMM d yyyy",
    "yyyy MM dd",
    "d MM yyyy",
    "yyyy-MM-dd",
    "d MMMM, yyyy",
)
# Formats shown without a year; the default year is appended before parsing.
YEARLESS_PATTERNS = ("d MMMM", "MMMM d")
DEFAULT_YEAR = 2024

ALL_PATTERNS = DATE_PATTERNS + YEARLESS_PATTERNS

# The shape of text each format can read.  A string is only handed to the
# date parser of a format whose shape it has, which spares the parser's
# failure path on the other formats; the parser still checks month names
# and impossible days.
PATTERN_SHAPES = {
    "MMMM d, yyyy": r"^[A-Za-z]+ \d{1,2}, \d{4}$",
    "MMMM d yyyy": r"^[A-Za-z]+ \d{1,2} \d{4}$",
    "yyyy MM dd": r"^\d{4} \d{2} \d{2}$",
    "d MM yyyy": r"^\d{1,2} \d{2} \d{4}$",
    "yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}$",
    "d MMMM, yyyy": r"^\d{1,2} [A-Za-z]+, \d{4}$",
    "d MMMM": r"^\d{1,2} [A-Za-z]+$",
    "MMMM d": r"^[A-Za-z]+ \d{1,2}$",
}


def _parse_with(col: Column, pattern: str, default_year: int) -> Column:
    if pattern in YEARLESS_PATTERNS:
        parsed = F.try_to_date(F.concat(col, F.lit(f" {default_year}")), f"{pattern} yyyy")
    else:
        parsed = F.try_to_date(col, pattern)
    return F.when(col.rlike(PATTERN_SHAPES[pattern]), parsed)


def parse_review_date(col: Column | str, default_year: int = DEFAULT_YEAR) -> Column:
    """The posting date of a display string, by the first format that reads it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[_parse_with(c, p, default_year) for p in ALL_PATTERNS])


def matched_pattern(col: Column | str, default_year: int = DEFAULT_YEAR) -> Column:
    """The first format that reads the string; ``unparsed`` or ``null`` otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.when(c.isNull(), F.lit("null"))
    for p in ALL_PATTERNS:
        expr = expr.when(_parse_with(c, p, default_year).isNotNull(), F.lit(p))
    return expr.otherwise(F.lit("unparsed"))


_ISO_DAY = re.compile(r"\d{4}-\d{2}-\d{2}")


def parse_iso_day(value: str | dt.date | None) -> dt.date | None:
    """Parse a ``yyyy-MM-dd`` parameter (two-digit month and day); None if invalid."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or not _ISO_DAY.fullmatch(value):
        return None
    try:
        return dt.date.fromisoformat(value)
    except ValueError:
        return None


def date_range(start: str | dt.date, end: str | dt.date) -> tuple[dt.date, dt.date]:
    """Validate an inclusive date range given as dates or ``yyyy-MM-dd`` text."""
    s, e = parse_iso_day(start), parse_iso_day(end)
    if s is None or e is None:
        raise ValueError(f"invalid date range bounds {start!r}, {end!r}; expected yyyy-MM-dd")
    if s > e:
        raise ValueError(f"date range starts after it ends: {s} > {e}")
    return s, e


def iso_day_column(col: Column | str) -> Column:
    """A request date written exactly ``yyyy-MM-dd`` as a date, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
