"""Fingerprints of running text from its spot signatures.

Common words such as "the" are spread evenly over prose but rare in headings,
menus and tables. Each common word (and the start of the text) anchors a
chain: the next two words that are not common. The set of hashed chains is the
text's fingerprint. Two fingerprints are compared by their Jaccard similarity,
and only if their sizes allow one worth knowing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.llm.text_statistics import COMMON_WORDS

LEAST_LIKENESS = 0.05
_ANCHORS = "|".join(sorted(set(COMMON_WORDS)))


def signatures(text: Column) -> Column:
    """Sorted distinct hashes of a text's chains.

    Case, digits and punctuation do not matter. A text without any letter has
    one signature, of its characters; null counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.concat(F.lit(" ^"), F.ltrim(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " ")), F.lit(" "))
    # an anchor becomes a mark on the word after it
    marked = F.regexp_replace(words, rf"(?<=[ ^])(?:{_ANCHORS}) ", "^")
    chains = F.regexp_extract_all(marked, F.lit(r"\^(?=([^ ^]+(?: \^*+[^ ^]+)?))"), F.lit(1))
    hashed = F.array_distinct(F.transform(chains, lambda c: F.xxhash64(F.translate(c, "^", ""))))
    return F.when(F.size(hashed) > 0, F.array_sort(hashed)).otherwise(F.array(F.xxhash64(text)))


def fingerprint(found: Column) -> Column:
    """Signatures as text: 16 hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda s: F.lpad(F.hex(s), 16, "0")), "")


def size_class(found: Column, likeness: float) -> Column:
    """Number of the length partition of a fingerprint.

    Sets whose Jaccard similarity reaches `likeness` differ in size by at most
    the factor 1 / likeness, so they are in the same or in adjacent partitions.
    """
    return F.floor(F.log(F.size(found)) / F.log(F.lit(1 / likeness)))


def similarity(a: Column, b: Column, least: float = LEAST_LIKENESS) -> Column:
    """Jaccard similarity of two fingerprints, 0 if below `least`.

    Sets in partitions that are not adjacent, or whose sizes rule out `least`,
    are not compared.
    """
    possible = (F.abs(size_class(a, least) - size_class(b, least)) <= 1) & (
        F.least(F.size(a), F.size(b)) >= F.greatest(F.size(a), F.size(b)) * least
    )
    shared = F.size(F.array_intersect(a, b))
    jaccard = shared / (F.size(a) + F.size(b) - shared)
    return F.when(possible & (jaccard >= least), jaccard).otherwise(0.0)
