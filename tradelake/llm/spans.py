"""Matches of regular expressions with their positions, as column expressions.

Positions count code points from 0 and ends are exclusive. Patterns must not
match an empty string. Each function passes over a text a fixed number of
times, whatever the number of matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NEARBY = 40


def pieces(text: Column, pattern: str) -> Column:
    """The text cut at its matches: structs (gap, found), in order.

    `gap` is the text since the last match. The last piece holds the rest of
    the text and has a null `found`.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"))


def with_surroundings(cut: Column, wanted: Callable[[Column], Column]) -> Column:
    """Pieces with `before` and `after`: up to NEARBY characters of the text on each side of the match.

    They reach across neighbouring matches. Both are null where `wanted` does
    not hold for the match.
    """
    whole = lambda p: F.concat(p["gap"], F.coalesce(p["found"], F.lit("")))
    # every piece but the last has a character, so NEARBY pieces on each side are enough
    before = lambda ends, p, i: F.concat(
        F.array_join(F.slice(ends, F.greatest(i - NEARBY, F.lit(0)) + 1, F.least(i, F.lit(NEARBY))), ""), p["gap"]
    )
    after = lambda starts, i: F.array_join(F.slice(starts, i + 2, NEARBY), "")
    # an array of one struct, so that its fields are computed once and not for every piece
    once = F.array(
        F.struct(
            cut.alias("cut"),
            F.transform(cut, lambda p: F.right(whole(p), F.lit(NEARBY))).alias("ends"),
            F.transform(cut, lambda p: F.left(whole(p), F.lit(NEARBY))).alias("starts"),
        )
    )
    return F.flatten(
        F.transform(
            once,
            lambda o: F.transform(
                o["cut"],
                lambda p, i: F.struct(
                    p["gap"].alias("gap"),
                    p["found"].alias("found"),
                    F.when(wanted(p["found"]), F.right(before(o["ends"], p, i), F.lit(NEARBY))).alias("before"),
                    F.when(wanted(p["found"]), F.left(after(o["starts"], i), F.lit(NEARBY))).alias("after"),
                ),
            ),
        )
    )


def spans(cut: Column, accept: Callable[[Column], Column], kind: str, order: int) -> Column:
    """Accepted matches of a text cut by pieces(), as structs (start, order, end, kind)."""
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,ok:boolean>>")

    def add(done: Column, p: Column) -> Column:
        start = F.coalesce(F.get(done, F.size(done) - 1)["end"], F.lit(0)) + F.char_length(p["gap"])
        return F.concat(
            done,
            F.array(
                F.struct(
                    start.alias("start"), F.lit(order).alias("order"),
                    (start + F.char_length(p["found"])).alias("end"), F.lit(kind).alias("kind"),
                    accept(p).alias("ok"),
                )
            ),
        )

    found = F.aggregate(F.filter(cut, lambda p: p["found"].isNotNull()), none, add)
    return F.transform(
        F.filter(found, lambda s: s["ok"]), lambda s: F.struct(s["start"], s["order"], s["end"], s["kind"])
    )


def masked(cut: Column, accept: Callable[[Column], Column], mask: str) -> Column:
    """The text again, with a mask in place of every accepted match."""
    kept = lambda p: F.when(p["found"].isNull(), "").when(accept(p), mask).otherwise(p["found"])
    return F.array_join(F.transform(cut, lambda p: F.concat(p["gap"], kept(p))), "")


def described(found: Column) -> Column:
    """Spans as kind:start:end, joined by commas in their order."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")
