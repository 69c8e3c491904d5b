"""Parsing of delivered reading text into typed values.

Collectors send dates as ``d/M/yyyy`` (some pad to ``dd/MM/yyyy``), clock times as ``H:mm:ss`` and
measures as decimal text, with ``?``, empty text, ``NaN`` or NULL for missing values and assorted
junk. Each parser returns NULL for anything it does not accept instead of raising, so one bad cell
never fails a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day and month of one or two digits, a four-digit year.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Hour 0-23 with one or two digits, minute and second 00-59 with two digits.
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"
# The characters of decimal numbers with optional sign, exponent and surrounding white space. A cast to double also
# accepts type suffixes, hexadecimal numbers, NaN, Infinity and control characters as white space.
DECIMAL_CHARACTERS = r"^[-+.0-9eE \t\n\x0B\f\r]*+\z"
# Cells that mean "no value".
MISSING_TOKENS = ("", "?")
# Characters removed around a cell before it is classified.
_WHITESPACE = " \t\n\r\f\u000b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(date_text: str | Column) -> Column:
    """Calendar date of ``d/M/yyyy`` text; NULL for other layouts and impossible dates."""
    c = _col(date_text)
    day, month, year = F.substring_index(c, "/", 1), F.substring_index(F.substring_index(c, "/", 2), "/", -1), F.right(c, F.lit(4))
    # A cast of year-month-day text takes a fraction of the time of a date format.
    return F.when(c.rlike(DATE_PATTERN), F.concat_ws("-", year, month, day).try_cast("date"))


def parse_datetime(date: str | Column, time_text: str | Column) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` of a parsed date and ``H:mm:ss`` text; NULL when either is bad.

    No time zone is applied, so the repeated hour when summer time ends stays two distinct rows and
    results do not depend on the session zone. The pattern check bounds hour, minute and second.
    """
    d, t = _col(date), _col(time_text)
    return F.when(t.rlike(TIME_PATTERN), F.concat(d.cast("string"), F.lit(" "), t).try_cast("timestamp_ntz"))


def parse_measure(text: str | Column) -> Column:
    """Double of a decimal text cell; NULL for missing markers, NaN, infinities and junk."""
    c = _col(text)
    value = F.when(c.rlike(DECIMAL_CHARACTERS), c).try_cast("double")
    infinite = F.lit(float("inf"))
    return F.nullif(F.nullif(value, infinite), -infinite)


def measure_class(text: str | Column) -> Column:
    """Classifies a raw measure cell as ``missing``, ``nan``, ``valid`` or ``junk``.

    A cell fits one class only. Most are numbers, so these are told first and need no trimming.
    """
    c = _col(text)
    trimmed = F.btrim(c, F.lit(_WHITESPACE))
    return (
        F.when(parse_measure(c).isNotNull(), F.lit("valid"))
        .when(c.isNull() | trimmed.isin(*MISSING_TOKENS), F.lit("missing"))
        .when(F.lower(trimmed) == "nan", F.lit("nan"))
        .otherwise(F.lit("junk"))
    )


def trimmed_length(text: str | Column) -> Column:
    """Length in characters of a cell after removing surrounding white space."""
    return F.char_length(F.btrim(_col(text), F.lit(_WHITESPACE)))


def undated_reason(date_text: str | Column) -> Column:
    """Why a row has no usable date: ``missing`` marker or ``invalid`` text; NULL when dated."""
    c = _col(date_text)
    trimmed = F.btrim(c, F.lit(_WHITESPACE))
    return (
        F.when(parse_date(c).isNotNull(), F.lit(None).cast("string"))
        .when(c.isNull() | trimmed.isin(*MISSING_TOKENS), F.lit("missing"))
        .otherwise(F.lit("invalid"))
    )
