"""Dry-run an update in a separate warehouse to preview its changes before publishing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whistlebook.operators.generic.skew import broadcast_and_measure
from whistlebook.operators.warehouse.dimensions import (
    find_changed_teams,
    matches_involving,
    mentions,
)
from whistlebook.operators.warehouse.silver import (
    MATCH_TABLE_BUILDERS,
    TEAMS,
    parse_matches_for_silver,
)
from whistlebook.plans.incremental import SHEETS
from whistlebook.plans.raw_table import get_records_to_upsert
from whistlebook.plans.warehouse import LAYERS, Warehouse, run_data_tests
from whistlebook.session import get_shuffle_partitions
from whistlebook.sources.scratch import materialize

# Approximate maximum number of owners (matches or dimension entities) whose rows one task compares.
_OWNERS_PER_TASK = 50_000


def run_trial_update(
    published: Warehouse, trial: Warehouse, responses: DataFrame
) -> DataFrame:
    """Build and test in `trial` the result of merging `responses` into `published`, without modifying `published`.

    Returns the published, trial, added and removed row counts for each silver relation and `owner_id` with changes.
    The differing rows are recorded as JSON in the trial's `changed_rows` finding. Only new pages are parsed, and only
    rows of the matches and dimension entities they can affect are compared.
    """
    raw = published.relation("raw_partido")
    records = materialize(
        get_records_to_upsert(raw, responses, published.source).drop("raw_html"),
        "records",
    )
    stored = published.silver.read(SHEETS)
    changed_keys = records.selectExpr("partido_natural_key AS slug")
    incoming = materialize(
        parse_matches_for_silver(records, published.source), "sheets"
    )
    trial.publish_sheets(
        incoming.unionByName(stored.join(changed_keys, "slug", "anti"))
    )

    # Every response has a key, so the raw table's data test gives the same result before and after the merge.
    run_data_tests(
        {"raw_partido": raw}
        | {name: trial.relation(name) for name in LAYERS["silver"]},
        trial.findings,
    )

    changed_matches = incoming.unionByName(stored.join(changed_keys, "slug", "semi"))
    changed_team_matches = matches_involving(
        stored, find_changed_teams(published.relation(TEAMS), trial.relation(TEAMS))
    )
    owner_ids = [
        mentions(changed_matches).select("owner_id"),
        changed_matches.select("partido_id"),
        changed_team_matches.select("partido_id"),
    ]
    owner_ids, metrics = broadcast_and_measure(
        reduce(DataFrame.union, owner_ids).distinct(), "owners", n=F.count("*")
    )

    rows = (
        _select_rows_by_owner(warehouse, name, owner_ids, warehouse is trial)
        for name in LAYERS["silver"]
        for warehouse in (published, trial)
    )
    rows = reduce(DataFrame.union, rows)
    key_columns = ["relation_name", "owner_id", "row"]
    if (
        n_partitions := (metrics["n"] or 0) // _OWNERS_PER_TASK
    ) > get_shuffle_partitions(trial.spark):
        rows = rows.repartition(n_partitions, *key_columns)
    row_counts = rows.groupBy(*key_columns)
    row_counts = row_counts.agg(
        F.count_if(~F.col("in_trial")).alias("n_published"),
        F.count_if("in_trial").alias("n_trial"),
    )
    count_delta = F.col("n_trial") - F.col("n_published")
    diff_columns = {
        "n_added": F.greatest(count_delta, F.lit(0)),
        "n_removed": F.greatest(-count_delta, F.lit(0)),
    }
    diff = materialize(row_counts.withColumns(diff_columns), "compared")
    trial.findings.record("changed_rows", diff.filter(count_delta != 0))
    sums = (
        F.sum(name).alias(name) for name in ("n_published", "n_trial", *diff_columns)
    )
    return (
        diff.groupBy("relation_name", "owner_id")
        .agg(*sums)
        .filter("n_added + n_removed > 0")
    )


def _select_rows_by_owner(
    warehouse: Warehouse, name: str, owner_ids: DataFrame, in_trial: bool
) -> DataFrame:
    owner_key = F.col("partido_id" if name in MATCH_TABLE_BUILDERS else f"{name}_id")
    return (
        warehouse.relation(name)
        .join(owner_ids, owner_key == F.col("owner_id"), "semi")
        .select(
            F.lit(name).alias("relation_name"),
            owner_key.alias("owner_id"),
            F.to_json(F.struct("*")).alias("row"),
            F.lit(in_trial).alias("in_trial"),
        )
    )
