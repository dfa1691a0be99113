"""Bootstrap confidence intervals for referees' yellow card rates, to quantify small-sample uncertainty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whistlebook.codes import YELLOW
from whistlebook.functions.bootstrap import bootstrap_quantiles
from whistlebook.operators.analysis.referees import ranked_matches
from whistlebook.operators.warehouse import sections
from whistlebook.operators.warehouse.marts import RANKING_KEY
from whistlebook.operators.warehouse.sheets import parse_matches


def referee_rate_intervals(
    payloads: DataFrame, low: float = 0.05, high: float = 0.95
) -> DataFrame:
    """Return each ranked referee's yellow cards per match, with the `low` and `high` bootstrap quantiles.

    Each referee's matches are aggregated into a histogram, so the collected list has one entry per distinct card
    count regardless of the number of matches.
    """
    return (
        ranked_matches(parse_matches(payloads, sections.build_cards_group()))
        .withColumn("yellows", sections.count_cards(YELLOW))
        .groupBy(*RANKING_KEY, "yellows")
        .agg(F.count("*").alias("matches"))
        .groupBy(*RANKING_KEY)
        .agg(
            F.sum("matches").alias("partidos_dirigidos"),
            (F.sum(F.col("yellows") * F.col("matches")) / F.sum("matches")).alias(
                "rate"
            ),
            F.collect_list(F.struct("yellows", "matches")).alias("histogram"),
        )
        .withColumn(
            "bounds",
            bootstrap_quantiles("histogram.yellows", "histogram.matches", (low, high)),
        )
        .selectExpr(
            *RANKING_KEY,
            "partidos_dirigidos",
            "rate",
            "bounds[0] AS rate_low",
            "bounds[1] AS rate_high",
        )
    )
