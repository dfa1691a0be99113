"""Build a second warehouse with deduplicated matches, events and referees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.codes import PLAYED_STATUS
from whistlebook.functions.nested import bind_once
from whistlebook.operators.analysis.identity import (
    match_identity_groups,
    referee_spellings,
)
from whistlebook.operators.generic.skew import top_n_per_key, lookup_join
from whistlebook.operators.warehouse.sections import ColumnGroup
from whistlebook.operators.warehouse.sheets import parse_matches, recompute_ids
from whistlebook.operators.warehouse.silver import get_silver_column_groups
from whistlebook.operators.warehouse.staging import build_staging_filter
from whistlebook.plans.warehouse import Warehouse
from whistlebook.session import run_concurrently
from whistlebook.sources.scratch import materialize

_REFEREE_NAME_COLUMNS = ("arbitro_principal_nombre", "arbitro_var_nombre")
_PROVENANCE_COLUMNS = ("id", "fetched_at", "feed_match_id")


def publish_reconciled(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish the reconciled matches of `raw` to `warehouse`, and return its ranking with `partidos_before`.

    Matches are deduplicated by preferring finished rows, then rows with a feed id, then the latest fetch. Events are
    deduplicated by id, keeping the first, and referee names are normalized to their most frequent spelling. Dropped
    rows and replaced names are recorded in the findings `rows_set_aside` and `names_replaced`. `partidos_before` is
    the referee name's match count before reconciliation.
    """
    provenance = ColumnGroup(
        ["feed_match_id"], {name: F.col(name) for name in _PROVENANCE_COLUMNS}
    )
    payloads = raw.filter(build_staging_filter(warehouse.source)).select(
        "id", "partido_natural_key", "fetched_at", "payload_json"
    )
    staged = materialize(
        parse_matches(
            payloads,
            *get_silver_column_groups(),
            provenance,
            events=_deduplicate_events(),
        ),
        "sheets",
    )
    groups, spellings = run_concurrently(
        raw.sparkSession,
        [
            lambda: materialize(match_identity_groups(raw), "groups"),
            lambda: referee_spellings(staged),
        ],
    )

    candidates = staged.select("status", *_PROVENANCE_COLUMNS).join(groups, "id")
    is_played = F.col("status").eqNullSafe(PLAYED_STATUS)
    priority_order = [
        is_played.desc(),
        F.isnull("feed_match_id"),
        F.desc("fetched_at"),
        F.desc("id"),
    ]
    canonical_ids = top_n_per_key(candidates, ["group_id"], priority_order).select(
        "group_id", F.col("id").alias("kept_id")
    )
    duplicates = lookup_join(groups, canonical_ids, ["group_id"]).filter(
        "id != kept_id"
    )
    duplicates = warehouse.findings.record(
        "rows_set_aside", duplicates.drop("group_id", "group_size")
    )
    name_mapping = spellings.filter("nombre_canonico != proposed_name").select(
        "nombre_canonico", "proposed_name"
    )
    name_mapping = warehouse.findings.record("names_replaced", name_mapping)

    matches = staged.join(duplicates, "id", "anti").drop(*_PROVENANCE_COLUMNS)
    for name_column in _REFEREE_NAME_COLUMNS:
        matches = lookup_join(
            matches,
            name_mapping.toDF(name_column, "proposed_name"),
            [name_column],
            "left",
        )
        matches = matches.withColumn(
            name_column, F.coalesce("proposed_name", name_column)
        ).drop("proposed_name")
    warehouse.publish_sheets(recompute_ids(matches, *_REFEREE_NAME_COLUMNS))

    ranking_key = [F.col("arbitro_principal_id").alias("arbitro_id"), "temporada_id"]
    counts_before = staged.groupBy(*ranking_key).agg(
        F.count("*").alias("partidos_before")
    )
    ranking = warehouse.relation("v_ranking_arbitro").join(
        counts_before, ["arbitro_id", "temporada_id"], "left"
    )
    return ranking.fillna({"partidos_before": 0})


def _deduplicate_events() -> Column:
    def keep_first_occurrences(event_ids: Column) -> Column:
        def is_first_occurrence(event: Column, index: Column) -> Column:
            return event.feed_event_id.isNull() | (
                F.array_position(event_ids, event.feed_event_id) == index + 1
            )

        return F.filter("events", is_first_occurrence)

    return bind_once(F.col("events.feed_event_id"), keep_first_occurrences)
