"""Credentials in texts, found through an index of trigrams.

Each rule's pattern is turned into a Boolean query: the trigrams that every
match must contain. The index notes for each text which of the queried
trigrams occur in it. Only texts that satisfy a rule's query are searched with
its pattern; a rule without mandatory trigrams searches every text. The index
stays with the texts, so that intersecting is a comparison of bits and moves
no data.
"""

from __future__ import annotations

import re._constants as ops
import re._parser as patterns
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm import spans


@dataclass(frozen=True)
class Rule:
    """A match counts if it also satisfies `valid` as a whole."""

    name: str
    pattern: str
    valid: str = ""

    def accept(self, piece: Column) -> Column:
        return piece["found"].rlike(self.valid) if self.valid else F.lit(True)


_KEYWORD = r"(?i:password|passwd|secret|token|api_?key)"
RULES = (
    Rule(
        "assign",
        _KEYWORD + r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        "^" + _KEYWORD + r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$""",
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}+"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}+"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+"),
)

#: Alternatives, each a set of trigrams that must all occur; an empty set always holds.
Query = frozenset[frozenset[str]]
_ALWAYS: Query = frozenset([frozenset()])


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that a text must contain for the pattern to match."""
    return _simplest(_required(list(patterns.parse(pattern))))


def _simplest(query: Query) -> Query:
    """Without alternatives that ask for more than another one does."""
    return frozenset(a for a in query if not any(b < a for b in query))


def _both(a: Query, b: Query) -> Query:
    return _simplest(frozenset(x | y for x, y in product(a, b)))


def _trigrams(texts: set[str]) -> Query:
    return frozenset(frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts)


def _required(nodes: list) -> Query:
    """Literal runs give trigrams; whatever can vary freely ends a run."""
    query, runs = _ALWAYS, {""}
    for op, value in nodes:
        texts = _exact([(op, value)])
        if texts is not None and len(runs) * len(texts) <= 64:
            runs = {a + b for a, b in product(runs, texts)}
            continue
        query, runs = _both(query, _trigrams(runs)), {""}
        if op is ops.SUBPATTERN:
            query = _both(query, _required(list(value[3])))
        elif op is ops.BRANCH:
            query = _both(query, frozenset(x for branch in value[1] for x in _required(list(branch))))
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT) and value[0] > 0:
            query = _both(query, _required(list(value[2])))
    return _both(query, _trigrams(runs))


def _exact(nodes: list) -> set[str] | None:
    """All texts that the nodes match, in lower case, if they are few literals."""
    texts = {""}
    for op, value in nodes:
        if op is ops.LITERAL:
            more = {chr(value).lower()}
        elif op is ops.SUBPATTERN:
            more = _exact(list(value[3]))
        elif op is ops.BRANCH:
            parts = [_exact(list(branch)) for branch in value[1]]
            more = None if None in parts else set().union(*parts)
        elif op is ops.MAX_REPEAT and tuple(value[:2]) == (0, 1):
            once = _exact(list(value[2]))
            more = None if once is None else once | {""}
        else:
            more = None
        if more is None or len(texts) * len(more) > 64:
            return None
        texts = {a + b for a, b in product(texts, more)}
    return texts


def index_trigrams(text: Column, trigrams: list[str]) -> list[Column]:
    """For each 60 trigrams one number whose bits say which of them occur in the text."""
    return [
        sum((F.when(F.contains(text, F.lit(t)), 1 << i).otherwise(0).cast("long") for i, t in enumerate(part)), F.lit(0))
        for part in (trigrams[first : first + 60] for first in range(0, len(trigrams), 60))
    ]


def _satisfies(query: Query, trigrams: list[str], bits: list[Column]) -> Column:
    """Whether a text's postings satisfy the query."""
    result = F.lit(False)
    for needed in query:
        every = F.lit(True)
        for word, own in enumerate(bits):
            mask = sum(1 << (i % 60) for i, t in enumerate(trigrams) if i // 60 == word and t in needed)
            every = every & (own.bitwiseAND(F.lit(mask).cast("long")) == mask) if mask else every
        result = result | every
    return result


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """docs with a column of all spans by start and then by rule, as structs (start, order, end, kind).

    A null text counts as empty and gets an empty array.
    """
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in queries.values() for needed in query for t in needed})
    value = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumn("_lower", F.lower(value))
    index = {f"_bits{i}": bits for i, bits in enumerate(index_trigrams(F.col("_lower"), trigrams))}
    docs = docs.withColumns(index)
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    found = [
        F.when(
            _satisfies(queries[rule], trigrams, [F.col(c) for c in index]) & value.rlike(rule.pattern),
            spans.spans(spans.pieces(value, rule.pattern), rule.accept, rule.name, i),
        ).otherwise(none)
        for i, rule in enumerate(rules)
    ]
    return docs.withColumn(into, F.array_sort(F.concat(*found))).drop("_lower", *index)
