"""Text quality filtering with weak supervision, in pure Spark SQL.

Each rule votes good, votes bad or abstains. Expectation-maximisation estimates each rule's accuracy on good and bad
texts without labelled data (Dawid and Skene, 1979). Texts are then filtered by their posterior probability of being
good, so a single noisy vote does not reject a text as it would in a chain of filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.functions.nested import struct_of
from whistlebook.llm.frames import nested_literal
from whistlebook.llm.quality_rules import RULES, QualityRule, text_counts
from whistlebook.sources.scratch import materialize

_MIN_WORDS = 10
_MAX_REPEATED_PERCENT = 20

# Priors and their weight as a pseudo-count of texts. They prevent label switching, and keep a corpus with no
# low-quality texts from being forced into two classes.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.35
_PRIOR_TEXTS = 20

# EM converges when every parameter changes by less than the tolerance, and fails if it hits the iteration limit.
_TOLERANCE, _MOST_STEPS = 1e-3, 500


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good texts, and each rule's accuracy on good and bad texts."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def probability_good(self, votes: Column | str) -> Column:
        """Return the posterior probability that a text is good, given its votes."""
        accuracies = zip(self.accuracy_on_good, self.accuracy_on_bad)
        # Fold the prior log odds into the lookup table so that the generated code is the same for every model.
        bias = log(self.good_share / (1 - self.good_share)) / len(self.accuracy_on_good)
        weights = [
            [bias + log((1 - good) / bad), bias, bias + log(good / (1 - bad))]
            for good, bad in accuracies
        ]
        log_odds = F.zip_with(
            votes,
            nested_literal(weights, "array<array<double>>"),
            lambda vote, row: F.get(row, vote + 1),
        )
        return 1 / (
            1 + F.exp(-F.aggregate(log_odds, F.lit(0.0), lambda acc, x: acc + x))
        )

    def estimates(self) -> tuple[float, ...]:
        """Return all model parameters as a flat tuple."""
        return (self.good_share, *self.accuracy_on_good, *self.accuracy_on_bad)


@dataclass(frozen=True)
class QualityAssessment:
    """The fitted `model`, and a `verdicts` DataFrame with one row per input row.

    Each row has a `doc` struct of input columns, the counts from `text_counts`, `votes`, `p_good`,
    `base_failed` (fewer than 10 words, or more than 20% of them repeated) and `kept`.
    """

    model: LabelModel
    verdicts: DataFrame

    def kept(self) -> DataFrame:
        """Return the input rows that pass the quality filter."""
        return self.verdicts.filter("kept").select("doc.*")


def assess_quality(
    docs: DataFrame,
    carry: Sequence[str] = ("*",),
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
) -> QualityAssessment:
    """Fit the label model on all texts and score each one, passing through the `carry` columns.

    Metrics are computed once per text, without truncating or shuffling the texts. Null and empty texts have no words
    and fail. `min_probability` is inclusive. Duplicate rows get the same result and each contributes to the fit. For
    empty input the model is the prior. Pass-through columns are nested in a struct to avoid name collisions.
    """
    metrics = docs.select(
        F.struct(*carry).alias("doc"), F.inline(F.array(text_counts("text")))
    )
    votes_df = materialize(
        metrics.withColumn("votes", F.array(*(rule.vote() for rule in rules))), "votes"
    )
    model = fit_label_model(votes_df, len(rules))
    n_words = F.col("n_words")
    base_failed = (n_words < _MIN_WORDS) | (
        100 * F.col("n_repeat_words") > _MAX_REPEATED_PERCENT * n_words
    )
    scored = votes_df.withColumns(
        {"p_good": model.probability_good("votes"), "base_failed": base_failed}
    )
    return QualityAssessment(
        model,
        scored.withColumn(
            "kept", ~F.col("base_failed") & (F.col("p_good") >= min_probability)
        ),
    )


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Run expectation-maximisation on the `votes` column, an array of 1, 0 and -1.

    Texts with identical votes are interchangeable, so EM runs on counts per vote pattern: at most `3 ** n_rules` rows.
    """
    patterns = materialize(
        votes_df.groupBy("votes").count().repartition(1), "vote-patterns"
    )
    model = LabelModel(
        _PRIOR_GOOD_SHARE, (_PRIOR_ON_GOOD,) * n_rules, (_PRIOR_ON_BAD,) * n_rules
    )
    for _ in range(_MOST_STEPS):
        previous, model = model, _run_em_step(model, patterns, n_rules)
        if (
            max(
                abs(new - old)
                for new, old in zip(model.estimates(), previous.estimates())
            )
            < _TOLERANCE
        ):
            return model
    raise RuntimeError(
        f"The accuracies of the quality rules did not settle in {_MOST_STEPS} steps"
    )


def _run_em_step(model: LabelModel, patterns: DataFrame, n_rules: int) -> LabelModel:
    """Compute expected class counts per vote pattern (E-step), then re-estimate the parameters (M-step)."""
    expected_good = F.col("count") * F.col("p_good")
    expected_bad = F.col("count") - expected_good

    def estimate_rate(successes: Column, trials: Column, prior: float) -> Column:
        n_successes, n_trials = (
            F.coalesce(F.sum(counts), F.lit(0.0)) for counts in (successes, trials)
        )
        return (n_successes + prior * _PRIOR_TEXTS) / (n_trials + _PRIOR_TEXTS)

    def estimate_accuracy(counts: Column, correct_vote: int, prior: float) -> Column:
        return estimate_rate(
            F.when(F.col("vote") == correct_vote, counts),
            F.when(F.col("vote") != 0, counts),
            prior,
        )

    posteriors = patterns.coalesce(1).withColumn(
        "p_good", model.probability_good("votes")
    )
    estimates = struct_of(
        share=estimate_rate(expected_good, F.col("count"), _PRIOR_GOOD_SHARE),
        on_good=estimate_accuracy(expected_good, 1, _PRIOR_ON_GOOD),
        on_bad=estimate_accuracy(expected_bad, -1, _PRIOR_ON_BAD),
    )
    by_rule = (
        posteriors.select("*", F.posexplode("votes").alias("rule", "vote"))
        .groupBy("rule")
        .agg(estimates)
    )
    rows = [row for _, row in sorted(by_rule.collect())]
    if len(rows) < n_rules:
        return model
    return LabelModel(
        rows[0].share,
        tuple(row.on_good for row in rows),
        tuple(row.on_bad for row in rows),
    )
