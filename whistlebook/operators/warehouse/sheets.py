"""Parsed matches: one row per match, with its incidents in nested arrays.

Every incident belongs to one match and arrives inside that match's document. Parsing preserves this nesting and adds
match-level columns for the IDs, teams and referees. Counting cards per match or linking a review to a penalty is then
an array operation on a single row, and exploded facts already carry their match columns, so no join back is needed.

A parsed match includes only the column groups that a job requests, and is much smaller than its source document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.codes import SIDES
from whistlebook.functions.nested import inline_structs, struct_of
from whistlebook.functions.values import surrogate_key, utc_date
from whistlebook.operators.pages.match_document import MATCH_FIELDS
from whistlebook.operators.warehouse.dimensions import dim_team
from whistlebook.operators.warehouse.sections import ColumnGroup
from whistlebook.operators.warehouse.staging import parse_match_documents
from whistlebook.sources.scratch import materialize

# Maps each surrogate key column to the natural key it is derived from.
_ID_TO_NATURAL_KEY = {
    "partido_id": "partido_natural_key",
    "temporada_id": "temporada_opta_id",
    "equipo_local_id": "equipo_local_feed_id",
    "equipo_visitante_id": "equipo_visitante_feed_id",
    "arbitro_principal_id": "arbitro_principal_nombre",
    "arbitro_var_id": "arbitro_var_nombre",
}
_COPIED_FIELDS = [
    name for name in MATCH_FIELDS if name not in ("feed_match_id", "slug", "fecha")
]


def parse_matches(
    payloads: DataFrame, *column_groups: ColumnGroup, **overrides: Column
) -> DataFrame:
    """Parse each payload into one match row, lazily and without a shuffle.

    `slug` is the raw table's natural key and `fecha` is the UTC date. `overrides` replaces document fields before the
    column groups are computed.
    """
    required_fields = (name for group in column_groups for name in group.reads)
    documents = parse_match_documents(
        payloads, "fecha", *_COPIED_FIELDS, *required_fields
    )
    return (documents.withColumns(overrides) if overrides else documents).select(
        *(surrogate_key(key).alias(name) for name, key in _ID_TO_NATURAL_KEY.items()),
        F.col("partido_natural_key").alias("slug"),
        utc_date("fecha").alias("fecha"),
        *_COPIED_FIELDS,
        *(
            column.alias(name)
            for group in column_groups
            for name, column in group.columns.items()
        ),
    )


def recompute_ids(matches: DataFrame, *changed_keys: str) -> DataFrame:
    """Recompute the surrogate keys derived from the natural key columns in `changed_keys`."""
    return matches.withColumns(
        {
            name: surrogate_key(key)
            for name, key in _ID_TO_NATURAL_KEY.items()
            if key in changed_keys
        }
    )


def build_matches_and_teams(
    payloads: DataFrame, *column_groups: ColumnGroup
) -> tuple[DataFrame, DataFrame]:
    """Parse all payloads and return the matches and their team dimension.

    Whether a team is known, and under which name, depends on all matches, so team-level facts need a second pass. The
    matches are materialized so that this pass does not parse the payloads again.
    """
    matches = materialize(parse_matches(payloads, *column_groups), "sheets")
    return matches, materialize(dim_team(matches), "teams")


def explode_structs(matches: DataFrame, array_column: Column | str) -> DataFrame:
    """Explode `array_column` into one row per struct, appending the struct's fields to the match columns."""
    # With a plain `inline`, Spark would first filter out empty arrays, evaluating the array expression twice.
    exploded = matches.select("*", F.explode_outer(array_column).alias("_item")).filter(
        "_item IS NOT NULL"
    )
    return exploded.select("*", "_item.*").drop("_item")


def unpivot_sides(
    matches: DataFrame, get_side_columns: Callable[[str], Mapping[str, Column | str]]
) -> DataFrame:
    """Unpivot each match into home and away rows with `lado`, `equipo_id` and the columns from `get_side_columns`."""
    side_structs = (
        struct_of(
            lado=F.lit(side), equipo_id=f"equipo_{side}_id", **get_side_columns(side)
        )
        for side in SIDES
    )
    return matches.select("*", inline_structs(side_structs))
