"""Weakly supervised quality filter: rules vote on each document, and a label model weighs the votes.

No rule rejects a document alone. Each votes good, bad or abstains. From how the
votes of the whole corpus agree, expectation-maximisation estimates how reliable
each rule is, without labelled documents. A document's posterior probability of
being good then decides.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.text import SPACES, gram_hashes, let, words

GOOD, ABSTAIN, BAD = 1, 0, -1
VOTES = (GOOD, ABSTAIN, BAD)
SYMBOLS = "[^#*$%&|<>]+"
#: Words per window in which a repetition counts.
WINDOW = 5


def _repeated_words(hashes: Column) -> Column:
    """Number of words covered by a window of words that occurs at least twice in the text."""
    def covered(grams: Column) -> Column:
        placed = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        again = let(placed, lambda p: F.filter(p, lambda x, i: (
            (i > 0) & (F.get(p, i - 1)["g"] == x["g"])) | F.coalesce(F.get(p, i + 1)["g"] == x["g"], F.lit(False))))
        starts = F.array_sort(F.transform(again, lambda x: x["i"]))
        steps = let(starts, lambda s: F.transform(
            s, lambda x, i: F.least(F.coalesce(F.get(s, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    return let(gram_hashes(hashes, WINDOW), lambda grams: F.when(
        F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0).cast("long")).otherwise(covered(grams)))


def measures(text: Column) -> Column:
    """A struct of counts over one whole text; null counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (lines with a word), ``n_dup_lines`` (those equal to an earlier line),
    ``n_repeat_words`` (words in windows that occur again), and for the rules
    ``n_alphanumerics``, ``n_upper`` (capital letters), ``n_exclaims`` and
    ``n_stutters`` (words equal to the one before).
    """
    text = F.coalesce(text, F.lit(""))

    def count(w: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, SPACES, "")) > 0)
        return let(lines, lambda rows: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
            F.size(rows).cast("long").alias("n_lines"),
            (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
            _repeated_words(F.transform(w, lambda x: F.xxhash64(x))).alias("n_repeat_words"),
            F.length(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", "")).cast("long").alias("n_alphanumerics"),
            F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_upper"),
            F.length(F.regexp_replace(text, "[^!]+", "")).cast("long").alias("n_exclaims"),
            F.size(F.filter(w, lambda x, i: (i > 0) & (F.get(w, i - 1) == x))).cast("long").alias("n_stutters"),
        ))

    return let(words(text), count)


def base_failed(m: Column) -> Column:
    """The hard floor: fewer than 10 words, or over a fifth of the words in repeated windows."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def _vote(value: Column, good_below: float, bad_above: float) -> Column:
    return F.when(value > bad_above, BAD).when(value <= good_below, GOOD).otherwise(ABSTAIN)


def rule_votes(m: Column) -> dict[str, Column]:
    """The vote of each rule on a document's measures. Shares are per word, per word character or per line."""
    n, chars = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["word_chars"], F.lit(1))
    mean_length = m["word_chars"] / n
    return {
        "capitals": _vote(m["n_upper"] / chars, 0.12, 0.3),
        "other_characters": _vote(1 - m["n_alphanumerics"] / chars, 0.07, 0.12),
        "exclamations": _vote(m["n_exclaims"] / n, 0.02, 0.15),
        "symbols": _vote(m["n_symbols"] / n, 0.02, 0.15),
        "repeated_words": _vote(m["n_repeat_words"] / n, 0.02, 0.1),
        "stutters": _vote(m["n_stutters"] / n, 0.03, 0.2),
        "repeated_lines": _vote(m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)), 0.1, 0.3),
        "word_length": F.when((mean_length < 2) | (mean_length > 14), BAD)
                        .when(mean_length.between(3, 10), GOOD).otherwise(ABSTAIN),
        "length": F.when(m["n_words"] < 10, BAD).when(m["n_words"] >= 30, GOOD).otherwise(ABSTAIN),
    }


@dataclass
class LabelModel:
    """How often each rule casts each vote on good and on bad documents, and the share of good ones."""

    rules: list[str]
    good_share: float = 0.8
    given_good: list[dict[int, float]] = field(default_factory=list)
    given_bad: list[dict[int, float]] = field(default_factory=list)

    def __post_init__(self):
        self.given_good = self.given_good or [{GOOD: 0.8, ABSTAIN: 0.15, BAD: 0.05} for _ in self.rules]
        self.given_bad = self.given_bad or [{GOOD: 0.5, ABSTAIN: 0.15, BAD: 0.35} for _ in self.rules]

    def log_odds(self, votes: tuple[int, ...]) -> float:
        odds = math.log(self.good_share / (1 - self.good_share))
        return odds + sum(math.log(g[v] / b[v]) for g, b, v in zip(self.given_good, self.given_bad, votes))

    def probability(self, votes: dict[str, Column]) -> Column:
        """The posterior probability of a good document, as an expression over the vote columns."""
        odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, g, b in zip(self.rules, self.given_good, self.given_bad):
            weight = {v: F.lit(math.log(g[v] / b[v])) for v in VOTES}
            odds += F.when(votes[rule] == GOOD, weight[GOOD]).when(votes[rule] == BAD, weight[BAD]).otherwise(
                weight[ABSTAIN])
        return 1 / (1 + F.exp(-odds))


def fit_label_model(measured: DataFrame, column: str = "m", rounds: int = 100) -> LabelModel:
    """Estimates the rules' accuracies from the votes of all documents.

    Spark counts how many documents share each combination of votes. There are
    at most three to the power of the number of rules of those, however many
    documents there are; expectation-maximisation runs over these counts. Each
    estimate starts with one document's worth of the initial belief, so an empty
    corpus gives the initial model.
    """
    votes = rule_votes(F.col(column))
    model = LabelModel(list(votes))
    counts = [(tuple(row[:-1]), row[-1]) for row in
              measured.select(*[v.alias(k) for k, v in votes.items()]).groupBy(*votes).count().collect()]
    start = LabelModel(model.rules)
    for _ in range(rounds):
        weights = [(votes, n, 1 / (1 + math.exp(-model.log_odds(votes)))) for votes, n in counts]
        good, total = 1 + sum(n * p for _, n, p in weights), 2 + sum(n for _, n, _ in weights)

        def shares(of: float, belief: list[dict[int, float]], part) -> list[dict[int, float]]:
            return [{v: (belief[r][v] + sum(part(n, p) for votes, n, p in weights if votes[r] == v)) / of
                     for v in VOTES} for r in range(len(model.rules))]

        moved = LabelModel(model.rules, good / total, shares(good, start.given_good, lambda n, p: n * p),
                           shares(total - good, start.given_bad, lambda n, p: n * (1 - p)))
        done = abs(moved.good_share - model.good_share) < 1e-9
        model = moved
        if done:
            break
    return model


def judge(measured: DataFrame, model: LabelModel, column: str = "m", keep_from: float = 0.5) -> DataFrame:
    """Adds ``base_failed``, ``quality`` (posterior probability) and ``kept`` to measured documents.

    A document is kept if it passes the hard floor and its posterior is at least ``keep_from``.
    """
    m = F.col(column)
    scored = measured.withColumn("base_failed", base_failed(m)).withColumn(
        "quality", model.probability(rule_votes(m)))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_from))
