"""Column expressions shared by the operators."""

from tradelake.functions.codes import (
    file_name_for_year,
    file_year,
    is_2xx,
    is_eight_digit,
    utc_date,
    utc_year,
)

__all__ = [
    "file_name_for_year",
    "file_year",
    "is_2xx",
    "is_eight_digit",
    "utc_date",
    "utc_year",
]
