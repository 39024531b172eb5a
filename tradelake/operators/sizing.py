"""Size-checked broadcast for the small side of a join.

A side is broadcast only after counting it against a row bound; the count
reads at most ``max_rows + 1`` rows, so the check stays cheap even when the
side turns out to be large. Beyond the bound the plain DataFrame is returned
and Spark picks a shuffle join (with AQE's skew handling) instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Landing log, per-file and per-state lookups: one row per file, year or state.
SMALL_LOOKUP_ROWS = 100_000
# Product nomenclature: one row per product code (about ten thousand today).
DIMENSION_ROWS = 500_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when df has at most ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int, small: bool | None = None) -> DataFrame:
    """``F.broadcast(df)`` when df has at most ``max_rows`` rows, else df.

    ``small`` is a decision already taken on a table that bounds df (for
    example the row count of the landing log bounds every set of landings
    derived from it); when it is None, df itself is counted.
    """
    if small is None:
        small = has_at_most(df, max_rows)
    return F.broadcast(df) if small else df
