"""Data tests, audits and reconciliations. Checks that flag rows also record them as findings, in `folder` if given."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whistlebook.operators.pages.match_document import comment_fields, event_fields
from whistlebook.operators.quality import audits, data_tests, reconciliation
from whistlebook.operators.quality.rules import ALL_RULES
from whistlebook.operators.warehouse.sections import ColumnGroup
from whistlebook.operators.warehouse.sheets import build_matches_and_teams
from whistlebook.operators.warehouse.silver import (
    get_silver_column_groups,
    build_silver_tables,
)
from whistlebook.operators.warehouse.staging import feed_faults
from whistlebook.plans import validation, warehouse
from whistlebook.queries.common import (
    inputs,
    create_findings_store,
    load_payloads,
    table,
)


def run_data_tests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the warehouse's data tests and return the result of each."""
    return warehouse.run_data_tests(
        _build_relations_under_test(spark, data_dir),
        create_findings_store(spark, folder),
    ).results


def validate_and_flag(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each match's validation flags for completeness, ranges, official reports and card reviews."""
    return validation.validate(
        inputs(spark, data_dir), create_findings_store(spark, folder)
    )


def unreadable_payloads(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report stored payloads that cannot be parsed into a match, so that none is silently dropped."""
    unparseable_payloads = audits.unreadable_payloads(
        table(spark, data_dir, "raw_partido")
    )
    return create_findings_store(spark, folder).record(
        "unreadable_payloads", unparseable_payloads
    )


def quarantine_feed_faults(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report values, elements and arrays that staging cannot parse. The `feed_faults` finding also stores the value."""
    parse_errors = feed_faults(load_payloads(spark, data_dir))
    return (
        create_findings_store(spark, folder)
        .record("feed_faults", parse_errors)
        .drop("faulty_value")
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns, along with the affected match or entity."""
    return data_tests.check_not_null(
        _build_relations_under_test(spark, data_dir), ALL_RULES
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, such as those of matches stored twice."""
    return data_tests.check_unique(
        _build_relations_under_test(spark, data_dir), ALL_RULES
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the warehouse and its inputs."""
    relations = _build_relations_under_test(
        spark, data_dir, stg_evento=event_fields("equipo_feed_id")
    )
    relations |= {
        name: table(spark, data_dir, name) for name in ("match_reports", "team_aliases")
    }
    return data_tests.check_relationships(relations, ALL_RULES)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in the warehouse and the feed that are not in the known code lists."""
    event_paths = event_fields("kind_id", "kind_collection", "decision")
    comment_paths = comment_fields("kind_id")
    relations = _build_relations_under_test(
        spark, data_dir, stg_evento=event_paths, stg_comentario=comment_paths
    )
    return data_tests.check_accepted_values(relations, ALL_RULES)


def season_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each season's played matches have been ingested, and how complete they are."""
    return audits.season_completeness(
        load_payloads(spark, data_dir), table(spark, data_dir, "result_pages")
    )


def check_ranges(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Find matches with implausible rounds, dates, teams, minutes, added time or fouls."""
    return create_findings_store(spark, folder).record(
        "out_of_range", audits.check_ranges(load_payloads(spark, data_dir))
    )


def check_var_card_consistency(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return overturned card reviews, flagging those with no nearby card event."""
    reviews = audits.check_var_card_consistency(load_payloads(spark, data_dir))
    return create_findings_store(spark, folder).record(
        "card_reviews", reviews, needs_attention=F.col("is_flagged")
    )


def doubtful_foul_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team names in foul comments that match neither team or both, along with the affected fouls."""
    return audits.doubtful_foul_mentions(load_payloads(spark, data_dir))


def refetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the played matches that need to be refetched."""
    return audits.refetch_worklist(
        table(spark, data_dir, "raw_partido"), table(spark, data_dir, "result_pages")
    )


def refetch_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes that merging the response log would make to the raw table."""
    return audits.refetch_change_audit(
        table(spark, data_dir, "raw_partido"), table(spark, data_dir, "match_responses")
    )


def link_match_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each match to the federation's original report, keeping unmatched rows from both sides."""
    return reconciliation.link_match_reports(
        *_load_reconciliation_inputs(spark, data_dir)
    )


def reconcile_cards_with_reports(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compare each team's card count between the feed and the official report."""
    comparison = reconciliation.reconcile_cards_with_reports(
        *_load_reconciliation_inputs(spark, data_dir)
    )
    return create_findings_store(spark, folder).record(
        "card_counts", comparison, needs_attention=F.col("is_mismatch")
    )


def reconcile_referees_with_reports(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compare each match's main referee between the feed and the official report."""
    comparison = reconciliation.reconcile_referees_with_reports(
        *_load_reconciliation_inputs(spark, data_dir)
    )
    return create_findings_store(spark, folder).record(
        "referee_names", comparison, F.col("verdict") == "different"
    )


def reconcile_fouls_with_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's foul count between the commentary and the statistics panel."""
    return reconciliation.reconcile_fouls_with_panel(load_payloads(spark, data_dir))


def reconcile_events_with_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches where the structured event feed and the commentary disagree."""
    return reconciliation.reconcile_events_with_comments(load_payloads(spark, data_dir))


def _load_reconciliation_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        load_payloads(spark, data_dir),
        table(spark, data_dir, "match_reports"),
        table(spark, data_dir, "team_aliases"),
    )


def _build_relations_under_test(
    spark: SparkSession, data_dir: str, **staged: tuple[str, ...]
) -> dict[str, DataFrame]:
    """Return the raw table, the silver relations and the given fields of `staged` relations, parsing payloads once."""

    def zip_fields(fields: tuple[str, ...]) -> Column:
        return F.arrays_zip(
            *(F.col(field).alias(field.partition(".")[2]) for field in fields)
        )

    staging_groups = (
        ColumnGroup(fields, {name: zip_fields(fields)})
        for name, fields in staged.items()
    )
    parsed_matches, teams = build_matches_and_teams(
        load_payloads(spark, data_dir), *get_silver_column_groups(), *staging_groups
    )
    return {
        "raw_partido": table(spark, data_dir, "raw_partido"),
        **build_silver_tables(parsed_matches, teams),
        **{name: parsed_matches.select(F.inline(name)) for name in staged},
    }
