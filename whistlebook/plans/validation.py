"""Run all data quality checks on every match and collect the violations in a single table of flags."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.codes import DEFAULT_SOURCE, PLAYED_STATUS
from whistlebook.operators.quality import audits, reconciliation
from whistlebook.operators.warehouse import facts, sections
from whistlebook.operators.warehouse.sheets import build_matches_and_teams
from whistlebook.operators.warehouse.staging import scan_raw
from whistlebook.plans.ingest import MatchSelection, discover_matches
from whistlebook.sources.findings import FindingsStore
from whistlebook.sources.inputs import InputTables
from whistlebook.sources.scratch import materialize


def validate(
    inputs: InputTables, findings: FindingsStore, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Check completeness, value ranges, consistency with official reports and card reviews, parsing payloads once.

    Returns the finding `match_flags`, with one row per match, check and violated rule. Also records match counts per
    check and rule as `flag_counts`, and invalid results pages as `discovery_problems`. The input data is not modified.
    """
    column_groups = (
        sections.fouls(),
        sections.added_time(),
        audits.odd_minutes(),
        *audits.card_review_sections(),
    )
    matches = facts.with_foul_teams(
        *build_matches_and_teams(
            scan_raw(inputs.read("raw_partido"), source), *column_groups
        )
    )
    reports = inputs.read("match_reports")
    aliases = inputs.read("team_aliases")
    matches = materialize(
        reconciliation.with_original_reports(matches, reports, aliases), "sheets"
    )
    played = discover_matches(
        inputs.read("result_pages"),
        MatchSelection(whole_seasons=True, only_played=True),
        findings,
    )

    failed_rules = F.array_compact(
        F.array(
            *(
                F.when(~condition, rule)
                for rule, condition in audits.completeness().items()
            )
        )
    )
    expected = (
        played.select("slug")
        .distinct()
        .join(matches.withColumn("lacking", failed_rules), "slug", "left")
    )
    incomplete = expected.withColumn(
        "rule_name", F.explode(F.coalesce("lacking", F.lit(["not_landed"])))
    )
    missing_reports = matches.filter(
        F.col("report_id").isNull() & (F.col("status") == PLAYED_STATUS)
    )
    flags = (
        _build_flags(incomplete, "completeness", F.col("rule_name")),
        _build_flags(
            audits.range_offences(matches), "range", F.col("rule_name"), "n_values"
        ),
        _build_flags(missing_reports, "report", F.lit("no_report")),
        _build_flags(
            reconciliation.compare_card_counts(matches).filter("is_mismatch"),
            "report",
            F.lit("cards"),
        ),
        _build_flags(
            matches.filter(reconciliation.referee_match_status() == "different"),
            "report",
            F.lit("referee"),
        ),
        _build_flags(
            audits.overturned_card_reviews(matches).filter("is_flagged"),
            "review",
            F.lit("no_card"),
        ),
    )
    match_flags = reduce(DataFrame.union, flags).groupBy(
        "slug", "check_name", "rule_name"
    )
    match_flags = match_flags.agg(
        F.sum("n").alias("n_findings"), F.max("in_ranking").alias("in_ranking")
    )
    match_flags = findings.record("match_flags", match_flags)
    findings.record(
        "flag_counts",
        match_flags.groupBy("check_name", "rule_name").agg(
            F.count("*").alias("n_matches")
        ),
    )
    return match_flags


def _build_flags(
    violations: DataFrame, check_name: str, rule_name: Column, count_expr: str = "1L"
) -> DataFrame:
    return violations.select(
        "slug",
        F.lit(check_name).alias("check_name"),
        rule_name.alias("rule_name"),
        F.expr(count_expr).alias("n"),
        (F.isnotnull("arbitro_principal_id") & F.isnotnull("temporada_id")).alias(
            "in_ranking"
        ),
    )
