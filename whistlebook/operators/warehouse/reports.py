"""User-facing reports: leaderboards, the referee directory and referee profiles.

The optional `season` argument is a season label, such as 2025-26. If omitted, the report covers all seasons.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.functions.nested import inline_structs, struct_of
from whistlebook.operators.generic.sequences import with_row_number
from whistlebook.operators.generic.skew import lookup_join
from whistlebook.operators.warehouse import marts
from whistlebook.operators.warehouse.marts import RANKING_KEY, RANKING_LABELS
from whistlebook.sources.scratch import materialize


class Metric(NamedTuple):
    """The ranking columns that hold a metric's total, rate and optional league median."""

    total: str
    rate: str
    median: str | None = None


METRICS = {
    "amarillas": Metric(
        "total_amarillas", "tasa_amarillas", "mediana_liga_tasa_amarillas"
    ),
    "segundas_amarillas": Metric("total_segundas_amarillas", "tasa_segundas_amarillas"),
    "rojas_directas": Metric("total_rojas_directas", "tasa_rojas_directas"),
    "penaltis": Metric("total_penaltis", "tasa_penaltis"),
    "faltas": Metric("total_faltas", "tasa_faltas", "mediana_liga_tasa_faltas"),
    "var_con_impacto": Metric("decisiones_var_con_impacto", "tasa_var_con_impacto"),
}
SORT_ORDERS = ("rate", "total")

_TEAM_COUNT_COLUMNS = (
    "amarillas",
    "segundas_amarillas",
    "rojas_directas",
    "penaltis_a_favor",
    "penaltis_en_contra",
    "faltas",
)
_REVIEW_COUNT_COLUMNS = ("modifica", "confirma")
_PAGE_SORT_COLUMNS = (
    "nombre_canonico",
    "temporada_etiqueta",
    "temporada_id",
    "section",
    "item_no",
)


def build_leaderboard(
    ranking: DataFrame,
    metrics: Sequence[str] = tuple(METRICS),
    orders: Sequence[str] = SORT_ORDERS,
) -> DataFrame:
    """Rank all referees within each season, metric and sort order, breaking ties by name."""
    if unknown := (set(metrics) - set(METRICS)) | (set(orders) - set(SORT_ORDERS)):
        raise ValueError(
            f"Cannot rank by {sorted(unknown)}: metrics are {tuple(METRICS)} and orders {SORT_ORDERS}"
        )
    display_columns = [
        "nombre_canonico",
        "partidos_dirigidos",
        "total",
        "tasa",
        "mediana_liga",
    ]
    entries = _unpivot_metrics(ranking, metrics).select(
        "temporada_id",
        "temporada_etiqueta",
        "metric",
        F.explode(F.lit(list(orders))).alias("sort_by"),
        *display_columns,
    )
    score = F.when(F.col("sort_by") == "rate", F.col("tasa")).otherwise(F.col("total"))
    ranked = with_row_number(
        entries,
        ["temporada_id", "metric", "sort_by"],
        [score.desc(), "nombre_canonico"],
        "posicion",
    )
    return ranked.select(
        "temporada_id",
        "temporada_etiqueta",
        "metric",
        "sort_by",
        "posicion",
        *display_columns,
    )


def build_leaderboard_page(
    ranking: DataFrame, metric: str, sort_by: str = "rate", season: str | None = None
) -> DataFrame:
    """Build the leaderboard for one metric and sort order, sorted by season and position."""
    leaderboard = build_leaderboard(
        _filter_by_season(ranking, season), [metric], [sort_by]
    )
    return leaderboard.orderBy("temporada_etiqueta", "temporada_id", "posicion")


def compare_rates_to_median(ranking: DataFrame) -> DataFrame:
    """Compare each referee's rounded rate to the league median, for the metrics that have one."""
    difference = F.round(F.col("tasa") - F.col("mediana_liga"), 2)
    return _unpivot_metrics(
        ranking, [name for name, metric in METRICS.items() if metric.median]
    ).select(
        *RANKING_KEY,
        "metric",
        "nombre_canonico",
        "partidos_dirigidos",
        "tasa",
        "mediana_liga",
        difference.alias("difference"),
        F.when(difference > 0, "above")
        .when(difference < 0, "below")
        .otherwise("equal")
        .alias("standing"),
    )


def build_referee_directory(ranking: DataFrame, season: str | None = None) -> DataFrame:
    """List the ranked referees sorted by name, with one row per referee and season."""
    entries = _filter_by_season(ranking, season).select(
        "nombre_canonico", *RANKING_KEY, "temporada_etiqueta"
    )
    sort_columns = [
        "nombre_canonico",
        F.asc_nulls_last("temporada_etiqueta"),
        "temporada_id",
    ]
    return (
        with_row_number(entries, [], sort_columns, "posicion")
        .select("posicion", *entries.columns)
        .orderBy("posicion")
    )


def find_referee_with_most_matches(ranking: DataFrame) -> str | None:
    """Return the name of the referee with the most matches across all seasons, breaking ties by ascending name."""
    match_counts = ranking.groupBy("nombre_canonico").agg(
        F.sum("partidos_dirigidos").alias("matches")
    )
    top_referee = match_counts.orderBy(F.desc("matches"), "nombre_canonico").first()
    return top_referee.nombre_canonico if top_referee else None


def filter_by_referee(
    df: DataFrame, name: str | None, season: str | None = None
) -> DataFrame:
    """Filter a ranking or ledger by exact referee name, matched literally. A `name` of None keeps all referees."""
    df = _filter_by_season(df, season)
    return df if name is None else df.filter(F.col("nombre_canonico") == F.lit(name))


def build_referee_profile(ledger: DataFrame) -> DataFrame:
    """Return match counts, totals and rates per season. `ledger` usually comes from `filter_by_referee`."""
    metric_columns = [
        column for metric in METRICS.values() for column in (metric.total, metric.rate)
    ]
    ranking = marts.build_ranking(marts.compute_referee_totals(ledger))
    return ranking.select(
        *RANKING_KEY, *RANKING_LABELS, "partidos_dirigidos", *metric_columns
    )


def build_referee_team_profile(ledger: DataFrame, teams: DataFrame) -> DataFrame:
    """Return counts per team, sorted by season and team name. `ledger` usually comes from `filter_by_referee`."""
    return (
        _join_team_names(
            _join_ranking_labels(
                marts.referee_team_breakdown(ledger),
                marts.compute_referee_totals(ledger),
            ),
            teams,
        )
        .select(
            *RANKING_KEY,
            *RANKING_LABELS,
            "equipo_id",
            "equipo",
            *(f"total_{name}" for name in _TEAM_COUNT_COLUMNS),
        )
        .orderBy(
            "temporada_etiqueta",
            "temporada_id",
            F.asc_nulls_last("equipo"),
            "equipo_id",
        )
    )


def build_referee_var_profile(ledger: DataFrame) -> DataFrame:
    """Count overturned and upheld decisions per review type. `ledger` usually comes from `filter_by_referee`."""
    return _join_ranking_labels(
        marts.referee_var_breakdown(ledger), marts.compute_referee_totals(ledger)
    ).select(
        *RANKING_KEY,
        *RANKING_LABELS,
        "tipo_decision_revisada",
        *(f"total_{name}" for name in _REVIEW_COUNT_COLUMNS),
    )


def build_profile_pages(ledger: DataFrame, teams: DataFrame) -> DataFrame:
    """Build a profile page for every referee and season in a ledger, with one row per section, item and metric.

    Rows are sorted in display order, starting with the referee name, so a lookup by name on the written output can
    skip nearly all files.
    """
    ledger = materialize(ledger.drop("partido_id", "slug"), "ledger")
    ranking = marts.referee_ranking(ledger)
    summary_metrics = [
        _build_metric_struct("partidos", "partidos_dirigidos"),
        *(
            _build_metric_struct(name, metric.total, metric.rate)
            for name, metric in METRICS.items()
        ),
    ]
    by_team = _join_team_names(
        marts.referee_team_breakdown(ledger), teams
    ).withColumnRenamed("equipo", "item")
    by_review = marts.referee_var_breakdown(ledger).withColumnRenamed(
        "tipo_decision_revisada", "item"
    )
    sections = (
        ranking.select(
            *RANKING_KEY, *_build_section_columns("summary", summary_metrics)
        ),
        by_team.select(
            *RANKING_KEY,
            "item",
            "equipo_id",
            *_build_section_columns(
                "team", map(_build_metric_struct, _TEAM_COUNT_COLUMNS)
            ),
        ),
        by_review.select(
            *RANKING_KEY,
            "item",
            *_build_section_columns(
                "var", map(_build_metric_struct, _REVIEW_COUNT_COLUMNS)
            ),
        ),
    )
    return _assemble_pages(sections, ranking, "equipo_id")


def build_video_profile_pages(totals: DataFrame, breakdown: DataFrame) -> DataFrame:
    """Build VAR referee pages like `build_profile_pages`, from labelled totals and a breakdown by review type."""
    summary_metrics = [
        _build_metric_struct("partidos", "partidos"),
        _build_metric_struct("revisiones"),
        _build_metric_struct("modifica", rate="tasa_modifica"),
    ]
    by_review = breakdown.withColumnRenamed("tipo_decision_revisada", "item")
    sections = (
        totals.select(
            *RANKING_KEY,
            *_build_section_columns(
                "summary", [*summary_metrics, _build_metric_struct("confirma")]
            ),
        ),
        by_review.select(
            *RANKING_KEY,
            "item",
            *_build_section_columns(
                "var", map(_build_metric_struct, ("revisiones", *_REVIEW_COUNT_COLUMNS))
            ),
        ),
    )
    return _assemble_pages(sections, totals)


def add_leaderboard_positions(pages: DataFrame, ranking: DataFrame) -> DataFrame:
    """Add the leaderboard `posicion` and league median to each summary rate from `build_profile_pages`."""
    join_keys = ["temporada_id", "nombre_canonico", "section", "metric"]
    leaderboard = build_leaderboard(ranking, orders=["rate"]).withColumn(
        "section", F.lit("summary")
    )
    joined = pages.join(
        leaderboard.select(*join_keys, "posicion", "mediana_liga"), join_keys, "left"
    )
    return joined.select(*pages.columns, "posicion", "mediana_liga")


def lookup_profile(pages: DataFrame, name: str, season: str | None = None) -> DataFrame:
    """Look up a referee by exact name in stored `build_profile_pages` output, returning rows in display order."""
    return filter_by_referee(pages, name, season).orderBy(*_PAGE_SORT_COLUMNS, "metric")


def _assemble_pages(
    sections: Iterable[DataFrame], ranking: DataFrame, *tie_breakers: str
) -> DataFrame:
    items = _join_ranking_labels(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sections),
        ranking,
    )
    return (
        with_row_number(
            items,
            [*RANKING_KEY, "section"],
            [F.asc_nulls_last("item"), *tie_breakers],
            "item_no",
        )
        .withColumn("item_no", F.col("item_no").cast("int"))
        .orderBy(*_PAGE_SORT_COLUMNS)
        .select(
            *RANKING_KEY,
            *RANKING_LABELS,
            "section",
            "item_no",
            "item",
            F.inline("figures"),
        )
    )


def _unpivot_metrics(ranking: DataFrame, metrics: Iterable[str]) -> DataFrame:
    """Unpivot each ranking row into one row per `metric`, with its `total`, `tasa` and `mediana_liga`."""
    metric_structs = (
        _build_metric_struct(name, METRICS[name].total, METRICS[name].rate).withField(
            "mediana_liga", _rate_or_null(METRICS[name].median)
        )
        for name in metrics
    )
    return ranking.select("*", inline_structs(metric_structs))


def _build_metric_struct(
    metric: str, total: str | None = None, rate: str | None = None
) -> Column:
    return struct_of(
        metric=F.lit(metric), total=total or f"total_{metric}", tasa=_rate_or_null(rate)
    )


def _rate_or_null(column: str | None) -> Column:
    return F.col(column) if column else F.lit(None).cast("double")


def _build_section_columns(name: str, metric_structs: Iterable[Column]) -> list[Column]:
    return [F.lit(name).alias("section"), F.array(*metric_structs).alias("figures")]


def _filter_by_season(df: DataFrame, season: str | None) -> DataFrame:
    return df if season is None else df.filter(F.col("temporada_etiqueta") == season)


def _join_ranking_labels(df: DataFrame, ranking: DataFrame) -> DataFrame:
    """Join the referee name and season label from `ranking`, dropping unmatched rows."""
    return lookup_join(df, ranking.select(*RANKING_KEY, *RANKING_LABELS), RANKING_KEY)


def _join_team_names(df: DataFrame, teams: DataFrame) -> DataFrame:
    return lookup_join(
        df,
        teams.select("equipo_id", F.col("nombre_canonico").alias("equipo")),
        ["equipo_id"],
    )
