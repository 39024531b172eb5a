"""Personal data in texts: found by pattern, confirmed by checksum, weighed by context.

A pattern proposes a span; a validator (number range, Luhn, mod-97) confirms
it; words nearby raise its score. A span counts from a score of 0.5 on.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm import spans

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_LOCAL = "[A-Za-z0-9._%+-]"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _has_digits(least: int, most: int) -> Callable[[Column], Column]:
    return lambda found: F.length(_digits(found)).between(least, most)


def luhn(found: Column) -> Column:
    """Whether the digits pass the Luhn check: from the right, every second one counts double."""
    values = F.transform(
        F.regexp_extract_all(F.reverse(_digits(found)), F.lit("[0-9]"), F.lit(0)),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
        ),
    )
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def mod_97(found: Column) -> Column:
    """Whether an account number (IBAN) leaves 1 when divided by 97, letters counting from 10."""
    plain = F.regexp_replace(found, " ", "")
    signs = F.regexp_extract_all(F.concat(F.substring(plain, 5, 99), F.left(plain, F.lit(4))), F.lit("."), F.lit(0))

    def add(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(signs, F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. `score` holds without context, `context` words add 0.4."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float = 1.0
    context: str = ""

    def pieces(self, text: Column) -> Column:
        """The text cut at the matches, with what the score of each depends on."""
        cut = spans.pieces(text, self.pattern)
        return cut if self.score >= 0.5 else spans.with_surroundings(cut, self.valid)

    def accept(self, piece: Column) -> Column:
        if self.score >= 0.5:
            return self.valid(piece["found"])
        near = F.concat_ws(" ", piece["before"], piece["after"]).rlike(f"(?i)(?<![a-z])(?:{self.context})(?![a-z])")
        return self.valid(piece["found"]) & (F.lit(self.score) + F.when(near, 0.4).otherwise(0.0) >= 0.5)


# Runs that may repeat are possessive, and a run is entered only at its start
# or where the last match ended, so matching takes linear time.
KINDS = (
    Kind(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: F.lit(True),
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda found: found.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", lambda found: _has_digits(16, 19)(found) & luhn(found)),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _has_digits(8, 15)),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?+[A-Z0-9]){11,30}+(?![A-Za-z0-9])", mod_97),
    Kind(
        "short_card", r"(?<![0-9])[0-9](?:[\x20-]?+[0-9])++", lambda found: _has_digits(13, 15)(found) & luhn(found),
        score=0.3, context="card|visa|amex|credit|karte|carte|tarjeta",
    ),
    Kind(
        "national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda found: ~found.rlike("^(?:000|666|9)|-00-|-0000$"),
        score=0.3, context="ssn|social security|tax id|taxpayer",
    ),
)


def find_personal_data(text: Column) -> Column:
    """All spans in a text, by kind in the order of KINDS and then by start.

    Each is a struct (start, order, end, kind). A null text counts as empty.
    Spans of different kinds may overlap.
    """
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    return F.concat(
        *[
            F.when(
                text.rlike(kind.pattern),
                spans.spans(kind.pieces(text), kind.accept, kind.name, i),
            ).otherwise(none)
            for i, kind in enumerate(KINDS)
        ]
    )


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with each found span replaced by its kind, such as <EMAIL>.

    Kinds are masked one after the other, so a span that overlaps one of an
    earlier kind is looked for in what is left. Null texts stay null; all
    other columns are unchanged.
    """
    for kind in KINDS:
        value = F.col(text)
        docs = docs.withColumn(
            text,
            F.when(
                value.rlike(kind.pattern),
                spans.masked(kind.pieces(value), kind.accept, f"<{kind.name.upper()}>"),
            ).otherwise(value),
        )
    return docs
