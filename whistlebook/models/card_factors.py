"""Estimate separate referee and team effects on yellow card counts.

A team's yellow cards in a match are modelled as the overall mean times a referee factor and a team factor. With a
prior of `PRIOR_CARDS` cards that shrinks small-sample estimates towards 1, every factor satisfies

    factor = (observed + PRIOR_CARDS) / (mean * S + PRIOR_CARDS),

where S sums the other entity's factor over all appearances. Each iteration solves for referees with teams fixed, then
for teams with referees fixed: two joins and two aggregations over the observed pairs. Plain fixed-point iteration
converges more slowly as match histories grow, so Anderson acceleration is applied (Anderson, "Iterative procedures
for nonlinear integral equations", 1965). Only a few aggregates per iteration are collected to the driver.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.operators.analysis.referees import yellows_by_referee_and_team
from whistlebook.operators.generic.skew import lookup_join
from whistlebook.sources.scratch import materialize_with_metrics

PRIOR_CARDS = 20

_ACCELERATION_HISTORY_SIZE = 6
_MAX_ITERATIONS = 1000

# Treat the acceleration as diverging if the squared step norm exceeds this multiple of the smallest recent one.
_DIVERGENCE_FACTOR = 4


def adjusted_card_factors(payloads: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """Estimate each referee's and team's card factor from all finished matches, within the relative `tolerance`."""
    return fit_factors(yellows_by_referee_and_team(payloads), tolerance)


def fit_factors(pairs: DataFrame, tolerance: float) -> DataFrame:
    """Fit the factors from the `n_appearances` and `observed` cards of each referee-team pair."""
    pairs, metrics = materialize_with_metrics(
        pairs, "pairs", mean=F.sum("observed") / F.sum("n_appearances")
    )
    pairs = pairs.withColumn(
        "usual_cards", F.col("n_appearances") * (metrics["mean"] or 0.0)
    )

    # Per-team state in log space: the next starting `guess`, and the recent `results` and `steps`, latest first.
    empty_history = F.array().cast("array<double>")
    teams = pairs.select("equipo_id").distinct()
    teams = teams.withColumns(
        {"guess": F.lit(0.0), "results": empty_history, "steps": empty_history}
    )
    history_size = 0
    for _ in range(_MAX_ITERATIONS):
        history_size = min(history_size + 1, _ACCELERATION_HISTORY_SIZE)
        teams, error, gram_matrix = _run_iteration(pairs, teams, history_size)
        if error <= tolerance:
            referees = _solve_factors(pairs, "arbitro_id", teams, "equipo_id")
            value_columns = ("n_appearances", "observed", "factor")
            return referees.selectExpr(
                "'referee' AS entity", "arbitro_id AS entity_id", *value_columns
            ).union(teams.selectExpr("'team'", "equipo_id", *value_columns))
        if gram_matrix[0, 0] > _DIVERGENCE_FACTOR * gram_matrix.diagonal().min():
            history_size = 1
        teams = teams.withColumn(
            "guess", _anderson_mix(gram_matrix[:history_size, :history_size])
        )
    raise ArithmeticError(
        f"The card factors did not settle within {_MAX_ITERATIONS} sweeps"
    )


def _run_iteration(
    pairs: DataFrame, teams: DataFrame, history_size: int
) -> tuple[DataFrame, float, np.ndarray]:
    """Return the teams after one iteration, an error bound, and the Gram matrix of the last `history_size` steps."""
    initial_teams = teams.withColumns(
        {"factor": F.exp("guess"), "anchoring": F.lit(0.0)}
    )
    referees = _solve_factors(pairs, "arbitro_id", initial_teams, "equipo_id")
    log_factor = F.log("factor")
    step = F.log("factor") - F.col("guess")
    updated_teams = (
        _solve_factors(pairs, "equipo_id", referees, "arbitro_id")
        .join(teams.select("equipo_id", "guess", "results", "steps"), "equipo_id")
        .withColumn(
            "results", F.slice(F.array_prepend("results", log_factor), 1, history_size)
        )
        .withColumn("steps", F.slice(F.array_prepend("steps", step), 1, history_size))
    )
    index_pairs = list(combinations_with_replacement(range(history_size), 2))
    updated_teams, metrics = materialize_with_metrics(
        updated_teams,
        "factors",
        # An iteration removes at least the fraction `anchoring` of a factor's error, so the step bounds the remainder.
        error=F.max(F.abs(step) / F.col("anchoring")),
        **{
            f"product_{i}_{j}": F.expr(f"sum(steps[{i}] * steps[{j}])")
            for i, j in index_pairs
        },
    )
    gram_matrix = np.zeros((history_size, history_size))
    for i, j in index_pairs:
        gram_matrix[i, j] = gram_matrix[j, i] = metrics[f"product_{i}_{j}"] or 0.0
    return updated_teams, metrics["error"] or 0.0, gram_matrix


def _solve_factors(
    pairs: DataFrame, group_key: str, fixed_factors: DataFrame, join_key: str
) -> DataFrame:
    """Solve for the factor of each `group_key`, holding the other entity's factors fixed.

    `anchoring` is the fraction of a factor determined by the prior, directly or through `fixed_factors`.
    """
    expected = F.col("usual_cards") * F.col("factor")
    weight = F.sum(expected) + PRIOR_CARDS
    return (
        lookup_join(
            pairs, fixed_factors.select(join_key, "factor", "anchoring"), [join_key]
        )
        .groupBy(group_key)
        .agg(
            F.sum("n_appearances").alias("n_appearances"),
            F.sum("observed").alias("observed"),
            ((F.sum("observed") + PRIOR_CARDS) / weight).alias("factor"),
            ((F.sum(expected * F.col("anchoring")) + PRIOR_CARDS) / weight).alias(
                "anchoring"
            ),
        )
    )


def _anderson_mix(gram_matrix: np.ndarray) -> Column:
    """Combine recent results with the weights that minimise the combined step norm, given the steps' Gram matrix."""
    weights = np.linalg.solve(
        gram_matrix + np.diag(1e-9 * gram_matrix.diagonal()), np.ones(len(gram_matrix))
    )
    return sum(
        F.get("results", i) * float(weight)
        for i, weight in enumerate(weights / weights.sum())
    )
