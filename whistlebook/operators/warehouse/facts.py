"""The five fact tables, built from parsed matches (`sheets`) and the team dimension.

Each fact has two builders. The `*_rows` functions retain the match columns for downstream transformations. The
`fact_*` functions select the warehouse table schema plus any extra columns passed as `beside`. Facts reflect the feed
as is: duplicate events, cards shown to staff and cards later rescinded are all retained.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.codes import CARD_TYPES, REVIEW_RESULTS, REVIEW_TYPES, SIDES
from whistlebook.functions.nested import (
    pushdown_barrier,
    count_where,
    array_or_empty,
    struct_of,
)
from whistlebook.functions.text import mention_matches
from whistlebook.functions.values import code_to_label, surrogate_key
from whistlebook.operators.generic.skew import lookup_join
from whistlebook.operators.warehouse.sections import build_added_time_columns
from whistlebook.operators.warehouse.sheets import explode_structs

# Detail columns that an event column group needs to build its fact table.
EVENT_DETAIL_COLUMNS = ("feed_event_id", "jugador_nombre", "minuto", "clock")


def card_rows(sheets: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per card, with `tipo` and `equipo_id`. Cards for unknown teams get a null `equipo_id`."""
    cards = explode_structs(sheets, "cards").withColumn(
        "tipo", code_to_label("kind_id", CARD_TYPES)
    )
    return lookup_join(
        cards, teams.select("equipo_feed_id", "equipo_id"), ["equipo_feed_id"], "left"
    )


def penalty_rows(sheets: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per penalty awarded to a known team. Any not awarded to the home side counts against it."""
    team_lookup = teams.select(
        "equipo_feed_id", F.col("equipo_id").alias("equipo_a_favor_id")
    )
    home_id = F.col("equipo_local_id")
    away_id = F.col("equipo_visitante_id")
    return lookup_join(
        explode_structs(sheets, "penalties"), team_lookup, ["equipo_feed_id"]
    ).withColumn(
        "equipo_en_contra_id",
        F.when(F.col("equipo_a_favor_id") == home_id, away_id).otherwise(home_id),
    )


def review_rows(sheets: DataFrame) -> DataFrame:
    """Return one row per VAR review. Reviews with an unknown kind or decision get a null type or result."""
    return explode_structs(sheets, "reviews").withColumns(
        {
            "tipo_decision_revisada": code_to_label("kind_id", REVIEW_TYPES),
            "resultado": code_to_label("decision", REVIEW_RESULTS),
        }
    )


def with_foul_teams(sheets: DataFrame, teams: DataFrame) -> DataFrame:
    """Resolve each team mention in `fouls` to an `equipo_id`. Matches missing either side get an empty array.

    The commentary uses short team names, which are matched against the canonical names of both sides. If both
    match, the foul is attributed to the home side and flagged with `is_ambiguous`.
    """
    for side in SIDES:
        join_key = f"equipo_{side}_feed_id"
        team_names = teams.select(
            F.col("equipo_feed_id").alias(join_key),
            F.lower("nombre_canonico").alias(f"_name_{side}"),
        )
        sheets = lookup_join(sheets, team_names, [join_key], "left")

    def resolve_team(mention: Column, team_text: Column) -> Column:
        is_home, is_away = (
            mention_matches(team_text, F.col(f"_name_{side}")) for side in SIDES
        )
        team_id = F.when(is_home, F.col("equipo_local_id")).when(
            is_away, F.col("equipo_visitante_id")
        )
        return mention.withField("equipo_id", team_id).withField(
            "is_ambiguous", is_home & is_away
        )

    has_both_sides = (
        F.col("equipo_local_id").isNotNull() & F.col("equipo_visitante_id").isNotNull()
    )
    fouls = F.zip_with(
        "fouls", F.transform("fouls.equipo_texto", F.lower), resolve_team
    )
    resolved = sheets.withColumn(
        "fouls", pushdown_barrier(array_or_empty(F.when(has_both_sides, fouls)))
    )
    return resolved.drop(*(f"_name_{side}" for side in SIDES))


def team_fouls(team_id: Column) -> Column:
    """Count the fouls in a match that `with_foul_teams` attributed to `team_id`."""
    return _foul_count(lambda mention: mention.equipo_id == team_id)


def fouls_by_team() -> Column:
    """Return a match's foul counts as structs of `equipo_id` and `n_faltas`, omitting teams with no attributed fouls."""
    team_ids = F.array_compact(F.array_distinct("fouls.equipo_id"))
    return F.transform(
        team_ids,
        lambda team_id: struct_of(equipo_id=team_id, n_faltas=team_fouls(team_id)),
    )


def match_fouls() -> Column:
    """Count a match's attributed fouls. A count of 0 becomes null because it indicates missing commentary."""
    return F.nullifzero(_foul_count(lambda mention: mention.equipo_id.isNotNull()))


def foul_rows(sheets: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per foul comment with its `comment_pos`, including unattributed fouls."""
    return explode_structs(with_foul_teams(sheets, teams), "fouls").withColumn(
        "comment_pos", F.explode("places")
    )


def team_foul_rows(sheets: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per match and team with at least one foul. Unattributed fouls are dropped."""
    return explode_structs(with_foul_teams(sheets, teams), fouls_by_team())


def added_time_rows(sheets: DataFrame) -> DataFrame:
    """Return one row per match whose commentary announces added time, even if the minutes cannot be parsed."""
    return sheets.withColumns(build_added_time_columns()).filter(
        F.size("added_time") > 0
    )


def fact_cards(sheets: DataFrame, teams: DataFrame, *beside: Column) -> DataFrame:
    """Build the fact table of yellow, second yellow and straight red cards."""
    return card_rows(sheets, teams).select(
        *_event_keys("tarjeta_id"),
        surrogate_key("jugador_nombre").alias("jugador_id"),
        "equipo_id",
        "tipo",
        *_event_time(),
        *beside,
    )


def fact_penalties(sheets: DataFrame, teams: DataFrame, *beside: Column) -> DataFrame:
    """Build the fact table of penalties, scored or not, with the teams that won and conceded each one."""
    return penalty_rows(sheets, teams).select(
        *_event_keys("penalti_id"),
        "equipo_a_favor_id",
        "equipo_en_contra_id",
        *_event_time(),
        *beside,
    )


def fact_var_reviews(sheets: DataFrame, *beside: Column) -> DataFrame:
    """Build the fact table of VAR reviews, each attributed to both the main and the video referee."""
    return review_rows(sheets).select(
        *_event_keys("evento_var_id"),
        "arbitro_principal_id",
        "arbitro_var_id",
        "minuto",
        "tipo_decision_revisada",
        "resultado",
        *beside,
    )


def attribute_fouls(sheets: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per foul comment, with the team mention and its resolved team ID, if any."""
    return foul_rows(sheets, teams).select(
        "partido_id", "comment_pos", "equipo_texto", "equipo_id", "is_ambiguous"
    )


def fact_fouls(sheets: DataFrame, teams: DataFrame, *beside: Column) -> DataFrame:
    """Build the fact table of fouls committed per match and team. Zero counts are omitted."""
    return team_foul_rows(sheets, teams).select(
        "partido_id", "equipo_id", "n_faltas", *beside
    )


def fact_added_time(sheets: DataFrame, *beside: Column) -> DataFrame:
    """Build the fact table of added time announced for both halves of each match."""
    return added_time_rows(sheets).select(
        "partido_id", "minutos_primera", "minutos_segunda", *beside
    )


def summarize_sheets(sheets: DataFrame, teams: DataFrame) -> DataFrame:
    """Summarize each match from its arrays. Only the rare penalties for neither side are exploded and joined."""
    side_ids = F.array_compact(F.array(*(f"equipo_{side}_feed_id" for side in SIDES)))

    def is_for_match_team(penalty: Column) -> Column:
        return F.array_contains(side_ids, penalty.equipo_feed_id)

    other_team_penalties = sheets.withColumn(
        "penalties", F.filter("penalties", lambda penalty: ~is_for_match_team(penalty))
    )
    other_team_counts = (
        penalty_rows(other_team_penalties, teams)
        .groupBy("partido_id")
        .agg(F.count("*").alias("n_strays"))
    )
    return lookup_join(
        with_foul_teams(sheets, teams), other_team_counts, ["partido_id"], "left"
    ).select(
        *(
            "partido_id",
            "temporada_id",
            "slug",
            "jornada",
            "fecha",
            "arbitro_principal_id",
        ),
        F.size("cards").cast("bigint").alias("n_tarjetas"),
        (count_where("penalties", is_for_match_team) + F.zeroifnull("n_strays")).alias(
            "n_penaltis"
        ),
        match_fouls().alias("n_faltas"),
        *(minutes.alias(name) for name, minutes in build_added_time_columns().items()),
        F.size("reviews").cast("bigint").alias("n_eventos_var"),
    )


def _foul_count(predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.flatten(F.filter("fouls", predicate).places)).cast("bigint")


def _event_keys(id_column: str) -> list[Column | str]:
    return [
        surrogate_key("feed_event_id").alias(id_column),
        "feed_event_id",
        "partido_id",
    ]


def _event_time() -> list[Column | str]:
    return ["minuto", F.col("clock").contains("+").alias("es_tiempo_anadido")]
