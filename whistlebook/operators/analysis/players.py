"""Player entity resolution. The feed has no player ids, so the warehouse's name key merges players who share a name.

Identities are inferred from the clubs and dates at which a name appears:

* Consecutive seasons for a name at one club form a spell, which belongs to one person.
* A player cannot be at two clubs at once, so overlapping spells belong to different people.
* Two spells are linked if they are the name's only departure and only arrival in a transfer window. Otherwise, a
  spell is linked to the name's next spell at the same club.

Ambiguous spells are left unlinked, because a false split is easier to fix than a false merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whistlebook.functions.nested import inline_structs, array_or_empty, struct_of
from whistlebook.functions.values import is_in_season, surrogate_key
from whistlebook.operators.generic.components import connected_groups
from whistlebook.operators.generic.skew import top_n_per_key, lookup_join
from whistlebook.operators.pages.match_document import LINEUP_FIELDS, event_fields
from whistlebook.operators.warehouse import sections
from whistlebook.operators.warehouse.sheets import unpivot_sides, parse_matches
from whistlebook.sources.scratch import materialize

# A name has at most one row per club and season, so window partitions on this key stay small even for common names.
_PLAYER_CLUB_KEY = ("jugador_nombre", "equipo_id")


def resolve_player_identities(payloads: DataFrame) -> DataFrame:
    """Return one row per player name, team and season, with the resolved `persona_id`.

    The id is derived from the person's first spell, so it is stable as later seasons are loaded. Fact tables join on
    `jugador_id`, `equipo_id` and their match's `temporada_id`. `n_namesakes` counts the distinct people with the name.
    """
    stints = materialize(_with_spell_ids(_build_stints(payloads)), "stints")
    spells = stints.groupBy(*_PLAYER_CLUB_KEY, "spell").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    memberships = materialize(_link_spells(spells), "continuations").select(
        F.explode(F.array("earlier", "later")).alias("node"),
        F.col("earlier").alias("link"),
    )
    career_window = Window.partitionBy("component").orderBy(
        "year", F.asc_nulls_last("first_day"), "spell"
    )
    resolved = connected_groups(stints, "spell", memberships).withColumn(
        "persona_id", F.first("spell").over(career_window)
    )
    resolved = materialize(resolved, "people")
    namesake_counts = resolved.groupBy("jugador_nombre").agg(
        F.count_distinct("persona_id").alias("n_namesakes")
    )
    return lookup_join(resolved, namesake_counts, ["jugador_nombre"]).select(
        "persona_id",
        surrogate_key("jugador_nombre").alias("jugador_id"),
        *_PLAYER_CLUB_KEY,
        "temporada_id",
        "first_day",
        "last_day",
        "n_matches",
        "n_namesakes",
    )


def _build_stints(payloads: DataFrame) -> DataFrame:
    """Aggregate appearances from line-ups and events by player name, team and season.

    Matches with the same home and away team are excluded, since half of their players are assigned to the wrong
    club. Dates outside the match's season are treated as null.
    """

    def build_squad_columns(side: str) -> dict[str, Column]:
        team_events = F.filter(
            array_or_empty("events"),
            lambda event: event.equipo_feed_id == F.col(f"equipo_{side}_feed_id"),
        )
        event_players = F.array_except(team_events.jugador_nombre, f"staff_{side}")
        return {
            "squad": F.array_distinct(
                F.concat(f"starts_{side}", f"subs_{side}", event_players)
            )
        }

    season = F.col("temporada_opta_id")
    matches = (
        parse_matches(
            payloads,
            sections.carried(
                *event_fields("equipo_feed_id", "jugador_nombre"), *LINEUP_FIELDS
            ),
        )
        .filter(
            season.isNotNull()
            & ~F.col("equipo_local_feed_id").eqNullSafe(
                F.col("equipo_visitante_feed_id")
            )
        )
        .withColumn("year", season.try_cast("smallint").cast("int"))
        .withColumn("day", F.when(is_in_season(F.col("fecha"), season), F.col("fecha")))
    )
    return (
        unpivot_sides(matches, build_squad_columns)
        .withColumn("jugador_nombre", F.explode("squad"))
        .filter(F.col("equipo_id").isNotNull() & (F.col("jugador_nombre") != ""))
        .groupBy(*_PLAYER_CLUB_KEY, "temporada_id", "year")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("n_matches"),
        )
    )


def _with_spell_ids(stints: DataFrame) -> DataFrame:
    """Add `spell`, an id shared by a name's consecutive seasons at one club."""
    season_window = Window.partitionBy(*_PLAYER_CLUB_KEY).orderBy(
        "year", "temporada_id"
    )
    is_consecutive = F.col("year") - F.lag("year").over(season_window) <= 1
    start_season = F.last(
        F.when(is_consecutive, None).otherwise(F.col("temporada_id")), ignorenulls=True
    ).over(season_window)
    return stints.withColumn(
        "spell", F.md5(F.concat("equipo_id", start_season, "jugador_nombre"))
    )


def _link_spells(spells: DataFrame) -> DataFrame:
    """Pair each `earlier` spell with its `later` successor. A spell has at most one predecessor and one successor."""
    club_window = Window.partitionBy(*_PLAYER_CLUB_KEY).orderBy("first_year", "spell")
    spells = spells.withColumns(
        {
            "next_spell": F.lead("spell").over(club_window),
            "back_on": F.lead("first_day").over(club_window),
            "left_on": F.lag("last_day").over(club_window),
        }
    )
    same_club_links = spells.select(
        F.col("spell").alias("earlier"), F.col("next_spell").alias("later")
    ).dropna()
    candidates = _find_transfers(spells).unionByName(
        same_club_links, allowMissingColumns=True
    )
    gap_order = F.asc_nulls_last("days_between")
    return top_n_per_key(
        top_n_per_key(candidates, ["earlier"], [gap_order, "later"]),
        ["later"],
        [gap_order, "earlier"],
    )


def _find_transfers(spells: DataFrame) -> DataFrame:
    """Find unambiguous transfers, with the `days_between` the last match at the old club and the first at the new one.

    Transfer window 2y falls during season y, and 2y + 1 is the following summer. Departures and arrivals are
    aggregated by name and window rather than self-joined, so the cost is linear in a name's number of spells.
    """
    first_window = 2 * F.col("first_year")
    last_window = 2 * F.col("last_year")
    possible_moves = [
        (True, last_window),
        (True, last_window + 1),
        (False, first_window - 1),
        (False, first_window),
    ]
    moves = spells.select(
        "*",
        inline_structs(
            struct_of(leaves=F.lit(is_departure), transfer_window=window)
            for is_departure, window in possible_moves
        ),
    )
    # A single-season spell is both an arrival and a departure in its mid-season window, so use the earliest-ending
    # spell as the departure and the latest-starting one as the arrival. A transfer requires exactly these two spells.
    spell = F.struct("spell", "first_day", "last_day", "back_on", "left_on")
    is_departure = F.col("leaves")
    transfer_windows = moves.groupBy("jugador_nombre", "transfer_window").agg(
        F.min_by(spell, F.when(is_departure, F.col("last_day"))).alias("old"),
        F.max_by(spell, F.when(~is_departure, F.col("first_day"))).alias("new"),
        F.count_distinct("spell").alias("n_spells"),
    )
    old, new = F.col("old"), F.col("new")
    has_overlap = F.coalesce(
        (old.back_on <= new.last_day) | (new.left_on >= old.first_day), F.lit(False)
    )
    return transfer_windows.filter(
        (F.col("n_spells") == 2) & (old.last_day < new.first_day) & ~has_overlap
    ).select(
        old.spell.alias("earlier"),
        new.spell.alias("later"),
        F.datediff(new.first_day, old.last_day).alias("days_between"),
    )
