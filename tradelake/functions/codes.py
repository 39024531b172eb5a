"""Column expressions over product codes, file names and timestamps."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An eight-digit product code: exactly eight ASCII digits, nothing else.
EIGHT_DIGIT_CODE = r"\A[0-9]{8}\z"
# A yearly file is named IMP_<four-digit year>.csv.
FILE_YEAR_PATTERN = r"IMP_([0-9]{4})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_eight_digit(code: str | Column) -> Column:
    """True when the code is exactly eight ASCII digits; NULL stays NULL."""
    return _col(code).rlike(EIGHT_DIGIT_CODE)


def file_year(file_name: str | Column) -> Column:
    """The four digits after ``IMP_`` in a landed file name, as an int.

    NULL when the name carries no such year.
    """
    digits = F.regexp_extract(_col(file_name), FILE_YEAR_PATTERN, 1)
    return F.when(digits != "", digits.cast("int"))


def year_in_name(file_name: str) -> int | None:
    """``file_year`` for a name at hand."""
    found = re.search(FILE_YEAR_PATTERN, file_name)
    return int(found[1]) if found else None


def file_name_for_year(year: int) -> str:
    """Name of the landed file that holds one calendar year."""
    return f"IMP_{int(year)}.csv"


def utc_wall_clock(ts: str | Column) -> Column:
    """Shift a timestamp so that date functions see its UTC wall clock.

    ``year``, ``to_date`` and friends use the session time zone; this makes
    them answer in UTC whatever that zone is.
    """
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def utc_year(ts: str | Column) -> Column:
    """Calendar year of a timestamp in UTC."""
    return F.year(utc_wall_clock(ts))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.to_date(utc_wall_clock(ts))


def is_2xx(status: str | Column) -> Column:
    """True for an HTTP status in the success range."""
    s = _col(status)
    return (s >= 200) & (s <= 299)
