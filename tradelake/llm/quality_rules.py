"""Quality filtering by weak supervision.

Several simple rules vote on a text: good, bad, or no vote. How reliable each
rule is follows from how the rules agree over the whole corpus
(expectation-maximisation, no labels), and a text's votes then give the
probability that it is good. Texts are thus not rejected for failing a single
soft rule; only two hard limits reject alone: fewer than 50 words, or more
than half of the words in repeated three-word runs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.text_statistics import COUNTS, shares, text_counts

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """Votes bad where a share reaches `bad`; votes good, if ever, where it reaches `good`.

    `low` rules look at shares that are bad when low. A text without a defect
    gets no vote from the rule for that defect: it may have another one.
    """

    share: str
    bad: float
    good: float | None = None
    low: bool = False

    def vote(self, value: Column) -> Column:
        """2 for good, 1 for bad, 0 for no vote."""
        vote = F.when(value <= self.bad if self.low else value >= self.bad, 1)
        if self.good is not None:
            vote = vote.when(value >= self.good if self.low else value <= self.good, 2)
        return vote.otherwise(0)


RULES = (
    Rule("repeated", bad=0.30),
    Rule("same_as_last", bad=0.20),
    Rule("distinct", bad=0.15, low=True),
    Rule("common", bad=0.04, good=0.12, low=True),
    Rule("symbols", bad=0.20, good=0.0),
    Rule("exclamations", bad=0.30),
    Rule("duplicate_lines", bad=0.40),
    Rule("capitals", bad=0.40),
    Rule("letters", bad=0.60, low=True),
)


@dataclass(frozen=True)
class RuleModel:
    """Share of good texts, and how often the votes of each rule are right."""

    good_share: float
    accuracies: tuple[float, ...]

    def log_odds(self, votes: Column) -> Column:
        """Log-odds that a text with these votes is good."""
        total = F.lit(_logit(self.good_share))
        for i, accuracy in enumerate(self.accuracies):
            vote, weight = F.substring(votes, i + 1, 1), _logit(accuracy)
            total = total + F.when(vote == "2", weight).when(vote == "1", -weight).otherwise(0.0)
        return total


def _logit(p: float) -> float:
    return float(np.log(p / (1 - p)))


def fit_rules(votes: np.ndarray, counts: np.ndarray, iterations: int = 100) -> RuleModel:
    """Expectation-maximisation over distinct vote patterns and their numbers of texts.

    It starts from rules that are right four times in five and keeps that as
    a prior worth a few texts, so a rule that never votes stays harmless. A
    rule's votes are held to be right at least half of the time.
    """
    signs = (votes == 2).astype(float) - (votes == 1)
    good, accuracies = 0.8, np.full(votes.shape[1], 0.8)
    for _ in range(iterations if len(votes) else 0):
        odds = np.log(good / (1 - good)) + signs @ np.log(accuracies / (1 - accuracies))
        p = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        good = (p @ counts + 8) / (counts.sum() + 10)
        right = (p * counts) @ (signs > 0) + ((1 - p) * counts) @ (signs < 0)
        accuracies = np.clip((right + 8) / (counts @ np.abs(signs) + 10), 0.5, 0.999)
    return RuleModel(float(good), tuple(map(float, accuracies)))


def _votes(counts: str) -> Column:
    """One digit per rule."""
    value = shares(counts)
    return F.concat(*[rule.vote(value[rule.share]).cast("string") for rule in RULES])


def learn_rules(docs: DataFrame, text: str = "text") -> RuleModel:
    """Accuracies of the rules over all texts of docs that have words.

    The driver gets the number of texts of each vote pattern: at most
    3 ** len(RULES) rows, whatever the size of docs.
    """
    counted = docs.select(text_counts(F.col(text)).alias("_counts")).filter("_counts.n_words > 0")
    patterns = counted.groupBy(_votes("_counts").alias("votes")).count().orderBy("votes").collect()
    return fit_rules(
        np.array([[int(v) for v in p["votes"]] for p in patterns]).reshape(-1, len(RULES)),
        np.array([p["count"] for p in patterns], float),
    )


def judge_quality(docs: DataFrame, model: RuleModel, text: str = "text", into: str = "quality") -> DataFrame:
    """docs with a struct column: the counts of text_statistics, base_failed, votes, p_good and kept.

    A null text counts as empty: it has no words and fails. Equal texts get
    equal verdicts; an empty table stays empty.
    """
    c = lambda name: F.col(f"_counts.{name}")
    failed = (c("n_words") < MIN_WORDS) | (100 * c("n_repeat_words") > MAX_REPEATED_PERCENT * c("n_words"))
    judged = (
        docs.withColumn("_counts", text_counts(F.col(text)))
        .withColumn("_votes", _votes("_counts"))
        .withColumn("_p_good", 1 / (1 + F.exp(-model.log_odds(F.col("_votes")))))
    )
    verdict = F.struct(
        *[c(name).alias(name) for name in COUNTS],
        failed.alias("base_failed"), F.col("_votes").alias("votes"), F.col("_p_good").alias("p_good"),
        (~failed & (F.col("_p_good") >= 0.5)).alias("kept"),
    )
    return judged.withColumn(into, verdict).drop("_counts", "_votes", "_p_good")
