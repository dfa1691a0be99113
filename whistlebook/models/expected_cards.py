"""Predict yellow cards per match, as a baseline for detecting outliers.

A ridge regression on fouls, penalties and added time gives the prediction for an average referee. A per-referee effect
is then added: their mean residual on the training matches, shrunk towards zero when they have few matches.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.codes import PLAYED_STATUS, YELLOW
from whistlebook.models.holdout import is_test, is_train, match_split
from whistlebook.operators.generic.skew import lookup_join
from whistlebook.operators.warehouse import facts, sections
from whistlebook.operators.warehouse.sheets import build_matches_and_teams
from whistlebook.sources.scratch import materialize

_RIDGE_PENALTY = 0.01

# Shrink each referee's effect as if they had this many additional matches with zero residual.
_PRIOR_MATCHES = 15


def expected_cards_model(payloads: DataFrame) -> DataFrame:
    """Fit on the training split and return actual and expected yellow cards for every finished match with fouls.

    Features are log-transformed, so outliers have little effect on the fit and need no clipping.
    """
    parsed_matches, teams = build_matches_and_teams(
        payloads,
        sections.build_cards_group(),
        sections.build_penalties_group(),
        sections.fouls(),
        sections.added_time(),
    )
    features = _features()
    split_and_label = {
        "data_split": match_split(),
        "amarillas": sections.count_cards(YELLOW),
    }
    match_features = (
        facts.with_foul_teams(
            parsed_matches.filter(F.col("status") == PLAYED_STATUS), teams
        )
        .withColumn("n_faltas", facts.match_fouls())
        .withColumns(split_and_label | features)
        .select(
            "partido_id",
            "arbitro_principal_id",
            "n_faltas",
            *split_and_label,
            *features,
        )
    )
    matches = materialize(match_features, "matches").dropna(subset="n_faltas")
    if matches.filter(is_train()).isEmpty():
        return matches.select(
            "partido_id",
            *split_and_label,
            F.lit(None).cast("double").alias("expected_amarillas"),
        )

    scored = matches.withColumn(
        "typical", _fit_regression(matches.filter(is_train()), list(features))
    )
    residual_sum = F.sum(F.col("amarillas") - F.col("typical"))
    referee_effects = (
        scored.filter(is_train() & F.col("arbitro_principal_id").isNotNull())
        .groupBy("arbitro_principal_id")
        .agg((residual_sum / (F.count("*") + _PRIOR_MATCHES)).alias("tendency"))
    )
    expected = F.round(
        F.greatest(F.col("typical") + F.zeroifnull("tendency"), F.lit(0)), 6
    )
    return lookup_join(
        scored, referee_effects, ["arbitro_principal_id"], "left"
    ).select("partido_id", *split_and_label, expected.alias("expected_amarillas"))


def prediction_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the test mean squared error of the model and of a baseline predicting the training mean."""
    train_label = F.when(is_train(), F.col("amarillas"))
    test_label = F.when(is_test(), F.col("amarillas"))
    return predictions.agg(
        F.count(train_label).alias("n_train"),
        F.count(test_label).alias("n_test"),
        F.avg((test_label - F.col("expected_amarillas")) ** 2).alias("squared_error"),
        (F.var_pop(test_label) + (F.avg(test_label) - F.avg(train_label)) ** 2).alias(
            "baseline_squared_error"
        ),
    )


def _features() -> dict[str, Column]:
    counts = {"foul_count": F.col("n_faltas"), "penalty_count": F.size("penalties")}
    counts |= {
        half: F.zeroifnull(added_time)
        for half, added_time in sections.build_added_time_columns().items()
    }
    return {name: F.log1p(count) for name, count in counts.items()}


def _fit_regression(train_df: DataFrame, features: list[str]) -> Column:
    """Fit a ridge regression of `amarillas` on `features` and return its prediction as a column expression."""
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
        train_df
    )
    model = LinearRegression(
        labelCol="amarillas", regParam=_RIDGE_PENALTY, solver="normal"
    ).fit(vectors)
    weighted_features = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients.toArray())
    )
    return sum(weighted_features, F.lit(model.intercept))
