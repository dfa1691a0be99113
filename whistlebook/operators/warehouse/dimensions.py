"""Dimension tables, each built from parsed matches (`sheets`) in at most one aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.codes import SIDES
from whistlebook.functions.nested import inline_structs, array_or_empty, struct_of
from whistlebook.functions.values import season_label, surrogate_key
from whistlebook.operators.generic.skew import lookup_join

# Maps each name column of the team dimension to its column suffix in the parsed matches.
_TEAM_NAME_COLUMNS = {
    "nombre_canonico": "nombre",
    "apodo": "apodo",
    "boundname": "boundname",
    "shortname": "shortname",
}


def dim_season(sheets: DataFrame) -> DataFrame:
    """Return one row per season code, with its label, first and last match dates and distinct round count."""
    season_code = F.col("temporada_opta_id")
    return (
        sheets.filter(season_code.isNotNull())
        .groupBy("temporada_id", season_label(season_code).alias("etiqueta"))
        .agg(
            F.min("fecha").alias("fecha_inicio"),
            F.max("fecha").alias("fecha_fin"),
            F.count_distinct("jornada").alias("n_jornadas"),
        )
    )


def dim_team(sheets: DataFrame) -> DataFrame:
    """Return one row per team that appears as the home or away side of any match.

    Club names can change. Each name column takes the max value rather than the latest, so the result does not depend
    on the order in which pages were fetched.
    """
    suffix_by_column = {"equipo_feed_id": "feed_id", **_TEAM_NAME_COLUMNS}
    team_structs = (
        struct_of(
            **{
                name: f"equipo_{side}_{suffix}"
                for name, suffix in suffix_by_column.items()
            }
        )
        for side in SIDES
    )
    return (
        sheets.select(inline_structs(team_structs))
        .filter(F.col("equipo_feed_id").isNotNull())
        .groupBy("equipo_feed_id")
        .agg(*(F.max(name).alias(name) for name in _TEAM_NAME_COLUMNS))
        .select(surrogate_key("equipo_feed_id").alias("equipo_id"), *suffix_by_column)
    )


def referee_mentions(sheets: DataFrame) -> DataFrame:
    """Return one `nombre_canonico` row per main or video referee assignment."""
    return _explode_names(
        sheets, F.array("arbitro_principal_nombre", "arbitro_var_nombre")
    )


def dim_referee(sheets: DataFrame) -> DataFrame:
    """Return one row per distinct referee name (exact match), across both roles."""
    return _build_name_dimension(referee_mentions(sheets), "arbitro_id")


def dim_player(sheets: DataFrame) -> DataFrame:
    """Return one row per distinct name in `players`. Players with identical names share a row."""
    return _build_name_dimension(_explode_names(sheets, F.col("players")), "jugador_id")


def mentions(sheets: DataFrame, less: DataFrame | None = None) -> DataFrame:
    """Count occurrences of each distinct season, team, referee and player record, with `n_mentions` as the last column.

    `dimension` and `owner_id` identify the dimension row that a record belongs to. The attributes use the parsed match
    column names, with unrelated columns set to null, so the four dimension builders also accept this output. Mentions
    from the matches in `less` are subtracted from the counts in the same aggregation.
    """
    attribute_groups = [
        ("temporada", ["temporada_opta_id", "temporada_id", "fecha", "jornada"]),
        ("arbitro", ["arbitro_principal_nombre"]),
        ("arbitro", ["arbitro_var_nombre"]),
        *(
            (
                "equipo",
                [
                    f"equipo_{side}_{suffix}"
                    for suffix in ("feed_id", *_TEAM_NAME_COLUMNS.values())
                ],
            )
            for side in SIDES
        ),
    ]

    def build_mention(dimension: str, group_index: int, natural_key: Column) -> Column:
        return struct_of(
            dimension=F.lit(dimension),
            _group=F.lit(group_index),
            _name=natural_key.cast("string"),
        )

    header_mentions = F.array(
        *(
            build_mention(dimension, i, F.col(columns[0]))
            for i, (dimension, columns) in enumerate(attribute_groups)
        )
    )
    player_mentions = F.transform(
        array_or_empty("players"),
        lambda name: build_mention("jugador", len(attribute_groups), name),
    )
    signed_matches = sheets.withColumn("_sign", F.lit(1))
    if less is not None:
        signed_matches = signed_matches.unionByName(less.withColumn("_sign", F.lit(-1)))
    mention_rows = signed_matches.select(
        "*", F.inline_outer(F.concat(header_mentions, player_mentions))
    ).dropna(subset="_name")
    group = F.col("_group")
    attributes = {
        name: F.when(group == i, F.col(name))
        for i, (_, columns) in enumerate(attribute_groups)
        for name in columns
    }
    grouped_mentions = mention_rows.withColumns(attributes).groupBy(
        "dimension", "_group", "_name", *attributes
    )
    return grouped_mentions.agg(F.sum("_sign").alias("n_mentions")).select(
        "dimension",
        surrogate_key("_name").alias("owner_id"),
        *attributes,
        F.when(group == len(attribute_groups), F.array("_name")).alias("players"),
        "n_mentions",
    )


def find_changed_teams(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return added, removed or renamed teams. Facts for their matches can change even if the pages did not."""
    name_counts = (
        before.union(after).groupBy("equipo_feed_id", "nombre_canonico").count()
    )
    return name_counts.filter(F.col("count") == 1).select("equipo_feed_id")


def matches_involving(sheets: DataFrame, teams: DataFrame) -> DataFrame:
    """Return a match's `partido_id` and `slug` once per team in `teams` that plays or has a card or penalty in it."""
    side_ids = F.array("equipo_local_feed_id", "equipo_visitante_feed_id")
    team_ids = F.array_distinct(
        F.concat(side_ids, "cards.equipo_feed_id", "penalties.equipo_feed_id")
    )
    match_teams = sheets.select(
        "partido_id", "slug", F.explode(team_ids).alias("equipo_feed_id")
    )
    return lookup_join(match_teams, teams, ["equipo_feed_id"], "semi").select(
        "partido_id", "slug"
    )


def dim_match(sheets: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return one row per stored match, including unplayed matches."""
    return sheets.select(
        "partido_id",
        "temporada_id",
        "jornada",
        "fecha",
        "equipo_local_id",
        "equipo_visitante_id",
        "arbitro_principal_id",
        "slug",
        *extra_columns,
    )


def _explode_names(sheets: DataFrame, names: Column) -> DataFrame:
    return sheets.select(F.explode_outer(names).alias("nombre_canonico")).dropna()


def _build_name_dimension(names: DataFrame, id_column: str) -> DataFrame:
    return names.distinct().select(
        surrogate_key("nombre_canonico").alias(id_column), "nombre_canonico"
    )
