"""The five gold relations, derived from the `ledger` of match facts.

They are written in Spark SQL so that the DataFrame functions and the catalog views share one definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from whistlebook.codes import OVERTURNED, SECOND_YELLOW, STRAIGHT_RED, UPHELD, YELLOW
from whistlebook.functions.sql import rounded_rate, run_sql, with_ctes
from whistlebook.operators.warehouse.ledger import (
    ADDED_TIME,
    CARDS,
    MATCHES,
    PENALTIES,
    REVIEWS,
)
from whistlebook.sources.scratch import materialize

RANKING_KEY = ["arbitro_id", "temporada_id"]
RANKING_LABELS = ["nombre_canonico", "temporada_etiqueta"]

# Per-referee totals. All are additive, so stored totals can be updated incrementally with deltas.
_TOTALS_SELECT_LIST = f"""
    arbitro_id, temporada_id, nombre_canonico, temporada_etiqueta,
    count_if(hecho = '{MATCHES}') AS partidos_dirigidos,
    count_if(tipo = '{YELLOW}') AS total_amarillas,
    count_if(tipo = '{SECOND_YELLOW}') AS total_segundas_amarillas,
    count_if(tipo = '{STRAIGHT_RED}') AS total_rojas_directas,
    count_if(hecho = '{PENALTIES}') AS total_penaltis,
    sum(coalesce(n_faltas, 0)) AS total_faltas,
    count_if(resultado = '{OVERTURNED}') AS decisiones_var_con_impacto,
    count_if(hecho = '{ADDED_TIME}') AS partidos_con_anadido,
    sum(coalesce(minutos_primera, 0L) + coalesce(minutos_segunda, 0L)) AS minutos_anadidos
"""
_IS_RANKED = "arbitro_id IS NOT NULL AND temporada_id IS NOT NULL"
_REFEREE_TOTALS_SQL = (
    f"SELECT {_TOTALS_SELECT_LIST} FROM ledger WHERE {_IS_RANKED} GROUP BY ALL"
)

# The mean excludes matches with no announced added time. For all other matches, a missing half counts as 0.
MEAN_ADDED_TIME_EXPR = (
    "try_divide(minutos_anadidos, partidos_con_anadido) AS promedio_anadido_partido"
)

# Average the two middle rates as exact fractions so that the result is rounded only once.
_MEDIAN_EXPR = rounded_rate(
    "low.total * high.matches + high.total * low.matches",
    "2 * low.matches * high.matches",
)

# Pre-aggregate referees by distinct rate. Rates are ratios of small integers, so window partitions stay small however
# many referees a season has. Medians cover only frequent incidents; one season is too small a sample for rare ones.
_LEAGUE_MEDIANS_SQL = f"""
    WITH rates AS (
        SELECT temporada_id, metric, total / partidos_dirigidos AS rate, count(*) AS referees,
               struct(CAST(min(total) AS decimal(19)) AS total,
                      CAST(min(partidos_dirigidos) AS decimal(14)) AS matches) AS fraction
        FROM totals UNPIVOT (total FOR metric IN (total_amarillas, total_faltas))
        GROUP BY ALL
    ), placed AS (
        SELECT *,
               sum(referees) OVER (PARTITION BY temporada_id, metric ORDER BY rate) AS referees_so_far,
               sum(referees) OVER (PARTITION BY temporada_id, metric) / 2 AS half
        FROM rates
    ), middles AS (
        SELECT temporada_id, metric, min_by(fraction, rate) AS low, max_by(fraction, rate) AS high
        FROM placed
        WHERE half BETWEEN referees_so_far - referees AND referees_so_far
        GROUP BY ALL
    )
    SELECT temporada_id,
           max({_MEDIAN_EXPR}) FILTER (WHERE metric = 'total_amarillas') AS mediana_liga_tasa_amarillas,
           max({_MEDIAN_EXPR}) FILTER (WHERE metric = 'total_faltas') AS mediana_liga_tasa_faltas
    FROM middles
    GROUP BY ALL
"""

# The totals are read twice, and a view cannot materialize them. A single-row generator stops Spark from pruning each
# branch differently, so the two subplans stay identical and are computed only once.
_RANKING_SQL = f"""
    WITH totals AS (SELECT inline(array(struct(*))) FROM referee_totals)
    SELECT arbitro_id, temporada_id, nombre_canonico, temporada_etiqueta, partidos_dirigidos,
           total_amarillas, total_segundas_amarillas, total_rojas_directas, total_penaltis, total_faltas,
           decisiones_var_con_impacto,
           {MEAN_ADDED_TIME_EXPR},
           {rounded_rate("total_amarillas", "partidos_dirigidos")} AS tasa_amarillas,
           {rounded_rate("total_segundas_amarillas", "partidos_dirigidos")} AS tasa_segundas_amarillas,
           {rounded_rate("total_rojas_directas", "partidos_dirigidos")} AS tasa_rojas_directas,
           {rounded_rate("total_penaltis", "partidos_dirigidos")} AS tasa_penaltis,
           {rounded_rate("total_faltas", "partidos_dirigidos")} AS tasa_faltas,
           {rounded_rate("decisiones_var_con_impacto", "partidos_dirigidos")} AS tasa_var_con_impacto,
           mediana_liga_tasa_amarillas, mediana_liga_tasa_faltas
    FROM totals LEFT JOIN ({_LEAGUE_MEDIANS_SQL}) USING (temporada_id)
"""

_MATCH_SUMMARY_SQL = f"""
    SELECT partido_id, temporada_id, slug, jornada, fecha, arbitro_id AS arbitro_principal_id,
           count_if(hecho = '{CARDS}') AS n_tarjetas,
           count_if(hecho = '{PENALTIES}') AS n_penaltis,
           sum(n_faltas) AS n_faltas,
           max(minutos_primera) AS minutos_primera,
           max(minutos_segunda) AS minutos_segunda,
           count_if(hecho = '{REVIEWS}') AS n_eventos_var
    FROM ledger
    GROUP BY ALL
"""

_REFEREE_EVENTS_SQL = f"""
    SELECT arbitro_id, temporada_id, partido_id,
           IF(hecho = '{PENALTIES}', hecho, coalesce(tipo, concat('var_', resultado))) AS tipo_evento,
           minuto,
           coalesce(equipo_id, equipo_a_favor_id) AS equipo_id
    FROM ledger
    WHERE arbitro_id IS NOT NULL AND hecho IN ('{CARDS}', '{PENALTIES}', '{REVIEWS}')
"""

# Each penalty is counted once per team involved. Rows with a null season or team are kept, with zero counts.
_TEAM_BREAKDOWN_SQL = f"""
    WITH involved AS (
        SELECT *, temporada_id IS NOT NULL AND team IS NOT NULL AS counts
        FROM ledger
        LATERAL VIEW explode(
            IF(hecho = '{PENALTIES}',
               map('for', equipo_a_favor_id, 'against', equipo_en_contra_id),
               map('own', equipo_id))
        ) AS stake, team
        WHERE arbitro_id IS NOT NULL AND (hecho = '{PENALTIES}' OR equipo_id IS NOT NULL)
    )
    SELECT arbitro_id, temporada_id, team AS equipo_id,
           count_if(counts AND tipo = '{YELLOW}') AS total_amarillas,
           count_if(counts AND tipo = '{SECOND_YELLOW}') AS total_segundas_amarillas,
           count_if(counts AND tipo = '{STRAIGHT_RED}') AS total_rojas_directas,
           count_if(counts AND stake = 'for') AS total_penaltis_a_favor,
           count_if(counts AND stake = 'against') AS total_penaltis_en_contra,
           sum(IF(counts, coalesce(n_faltas, 0), 0)) AS total_faltas
    FROM involved
    GROUP BY ALL
"""

_VAR_BREAKDOWN_SQL = f"""
    SELECT arbitro_id, temporada_id, tipo_decision_revisada,
           count_if(resultado = '{OVERTURNED}') AS total_modifica,
           count_if(resultado = '{UPHELD}') AS total_confirma
    FROM ledger
    WHERE arbitro_id IS NOT NULL AND hecho = '{REVIEWS}'
    GROUP BY ALL
"""


def build_gold_queries(ledger: str) -> dict[str, str]:
    """Return the SQL for each gold view, keyed by view name, given the `ledger` query."""
    return {
        "v_ranking_arbitro": with_ctes(
            _RANKING_SQL, ledger=ledger, referee_totals=_REFEREE_TOTALS_SQL
        ),
        "v_resumen_partido": with_ctes(_MATCH_SUMMARY_SQL, ledger=ledger),
        "v_evento_arbitro": with_ctes(_REFEREE_EVENTS_SQL, ledger=ledger),
        "v_ficha_arbitro_equipo": with_ctes(_TEAM_BREAKDOWN_SQL, ledger=ledger),
        "v_ficha_arbitro_var": with_ctes(_VAR_BREAKDOWN_SQL, ledger=ledger),
    }


def compute_referee_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate totals by main referee and season, including the referee name and season label."""
    return run_sql(_REFEREE_TOTALS_SQL, ledger=ledger)


def compute_league_medians(totals: DataFrame) -> DataFrame:
    """Compute each season's exact median of unrounded yellow card and foul rates, weighting referees equally."""
    return run_sql(_LEAGUE_MEDIANS_SQL, totals=totals)


def build_ranking(totals: DataFrame) -> DataFrame:
    """Build the ranking from referee totals, adding per-match rates, mean added time and league medians."""
    return run_sql(_RANKING_SQL, referee_totals=totals)


def referee_ranking(ledger: DataFrame) -> DataFrame:
    """Return match counts, totals, rates and league medians per main referee and season, with no match minimum."""
    return build_ranking(materialize(compute_referee_totals(ledger), "totals"))


def match_summary(ledger: DataFrame) -> DataFrame:
    """Aggregate facts to one row per match. Fouls and added time are null, not 0, if absent from the commentary."""
    return run_sql(_MATCH_SUMMARY_SQL, ledger=ledger)


def referee_events(ledger: DataFrame) -> DataFrame:
    """Return each main referee's cards, penalties and VAR reviews, one row per event."""
    return run_sql(_REFEREE_EVENTS_SQL, ledger=ledger)


def referee_team_breakdown(ledger: DataFrame) -> DataFrame:
    """Count cards, penalties and fouls by referee, season and team."""
    return run_sql(_TEAM_BREAKDOWN_SQL, ledger=ledger)


def referee_var_breakdown(ledger: DataFrame) -> DataFrame:
    """Count overturned and upheld decisions by referee, season and review type."""
    return run_sql(_VAR_BREAKDOWN_SQL, ledger=ledger)
