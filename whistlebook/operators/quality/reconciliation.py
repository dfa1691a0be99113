"""Cross-checks of the feed against the federation's reports and against itself. They flag and never overwrite."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.codes import OPPOSITE_SIDE, EVENT_AND_COMMENT_KINDS_BY_TOPIC, SIDES
from whistlebook.functions.nested import count_where, inline_structs, struct_of
from whistlebook.functions.text import sorted_name_words
from whistlebook.functions.values import surrogate_key
from whistlebook.operators.generic.skew import top_n_per_key, lookup_join
from whistlebook.operators.pages.match_document import (
    PANEL_FIELDS,
    comment_fields,
    event_fields,
)
from whistlebook.operators.warehouse import facts, sections
from whistlebook.operators.warehouse.sheets import (
    unpivot_sides,
    parse_matches,
    build_matches_and_teams,
)
from whistlebook.operators.warehouse.staging import parse_match_documents
from whistlebook.sources.scratch import materialize

# Reports do not contain the site's IDs, so the join key is the match date and the two teams.
_FIXTURE_KEY = ["fecha", "equipo_local_id", "equipo_visitante_id"]


def link_match_reports(
    payloads: DataFrame, reports: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Link each match to its original report, if any, and append the unmatched reports."""
    matches = materialize(
        parse_matches(payloads).select("partido_id", *_FIXTURE_KEY), "fixtures"
    )
    keyed_reports = _reports_with_fixture(reports, aliases)
    status = F.when(F.col("report_id").isNull(), "no_report").otherwise("linked")
    linked_matches = lookup_join(
        matches, _first_report_per_fixture(keyed_reports), _FIXTURE_KEY, "left"
    )
    unmatched_reports = lookup_join(
        keyed_reports,
        matches.select(*_FIXTURE_KEY).dropna().distinct(),
        _FIXTURE_KEY,
        "anti",
    )
    return linked_matches.select(
        "partido_id", "report_id", status.alias("link_status")
    ).unionByName(
        unmatched_reports.select("report_id", F.lit("no_match").alias("link_status")),
        allowMissingColumns=True,
    )


def reconcile_cards_with_reports(
    payloads: DataFrame, reports: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Compare each side's card count between the feed and the original report. Players are not compared."""
    linked_matches = with_original_reports(
        parse_matches(payloads, sections.build_cards_group()), reports, aliases, "inner"
    )
    return compare_card_counts(linked_matches).select(
        "partido_id", "lado", "report_id", "feed_cards", "report_cards", "is_mismatch"
    )


def reconcile_referees_with_reports(
    payloads: DataFrame, reports: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Compare the main referee between the feed and the original report, ignoring case, accents and word order."""
    feed_name = F.col("arbitro_principal_nombre").alias("feed_name")
    linked_matches = with_original_reports(
        parse_matches(payloads), reports, aliases, "inner"
    )
    return linked_matches.select(
        "partido_id",
        "report_id",
        feed_name,
        "report_name",
        referee_match_status().alias("verdict"),
    )


def with_original_reports(
    matches: DataFrame, reports: DataFrame, aliases: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each match to its original report, adding `report_id`, `report_name` (referee) and card counts per side."""

    def report_card_count(side: str) -> Column:
        return (
            F.array_size(F.filter("cards", lambda card: card.lado == side))
            .cast("bigint")
            .alias(f"reported_{side}")
        )

    keyed_reports = _reports_with_fixture(
        reports,
        aliases,
        F.col("referee").alias("report_name"),
        *map(report_card_count, SIDES),
    )
    return lookup_join(
        matches, _first_report_per_fixture(keyed_reports), _FIXTURE_KEY, how
    )


def compare_card_counts(linked_matches: DataFrame) -> DataFrame:
    """Unpivot the output of `with_original_reports` by side, adding `feed_cards`, `report_cards` and `is_mismatch`."""

    def card_count_columns(side: str) -> dict[str, Column | str]:
        return {
            "feed_cards": sections.count_cards(side=side),
            "report_cards": f"reported_{side}",
        }

    return unpivot_sides(linked_matches, card_count_columns).withColumn(
        "is_mismatch", F.col("feed_cards") != F.col("report_cards")
    )


def referee_match_status() -> Column:
    """Compare referee names after `with_original_reports`: same, different, or missing if either name is absent."""
    feed_words = sorted_name_words("arbitro_principal_nombre")
    report_words = sorted_name_words("report_name")
    has_both_names = (F.array_size(feed_words) > 0) & (F.array_size(report_words) > 0)
    return F.when(
        has_both_names,
        F.when(feed_words == report_words, "same").otherwise("different"),
    ).otherwise("missing")


def reconcile_fouls_with_panel(payloads: DataFrame) -> DataFrame:
    """Compare each side's foul count between the commentary and the site's statistics panel."""

    def foul_count_columns(side: str) -> dict[str, Column | str]:
        return {
            "text_fouls": facts.team_fouls(F.col(f"equipo_{side}_id")),
            "panel_fouls": f"panel_fouls_lost_{side}",
            "rival_fouls_won": f"panel_fouls_won_{OPPOSITE_SIDE[side]}",
        }

    matches = facts.with_foul_teams(
        *build_matches_and_teams(
            payloads, sections.fouls(), sections.carried(*PANEL_FIELDS)
        )
    )
    return (
        unpivot_sides(
            matches.dropna(subset=["equipo_local_id", "equipo_visitante_id"]),
            foul_count_columns,
        )
        .select("partido_id", "lado", "text_fouls", "panel_fouls", "rival_fouls_won")
        .withColumn("difference", F.col("text_fouls") - F.col("panel_fouls"))
        .withColumn("is_mirrored", F.col("panel_fouls") == F.col("rival_fouls_won"))
    )


def reconcile_events_with_comments(payloads: DataFrame) -> DataFrame:
    """Return the matches and topics whose incident counts differ between the event feed and the commentary."""

    def count_kinds(array_column: str, kind_ids: Sequence[int]) -> Column:
        return count_where(array_column, lambda item: item.kind_id.isin(*kind_ids))

    topic_counts = (
        struct_of(
            topic=F.lit(topic),
            n_events=count_kinds("events", event_kinds),
            n_comments=count_kinds("comments", comment_kinds),
        )
        for topic, (
            event_kinds,
            comment_kinds,
        ) in EVENT_AND_COMMENT_KINDS_BY_TOPIC.items()
    )
    return (
        parse_match_documents(
            payloads, *event_fields("kind_id"), *comment_fields("kind_id")
        )
        .select(
            surrogate_key("partido_natural_key").alias("partido_id"),
            inline_structs(topic_counts),
        )
        .filter(F.col("n_events") != F.col("n_comments"))
    )


def _reports_with_fixture(
    reports: DataFrame, aliases: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Return distinct reports with the fixture key and `extra_columns`, using the latest alias per federation code."""
    mapped_aliases = aliases.filter(F.col("feed_team_id").isNotNull())
    latest_aliases = top_n_per_key(
        mapped_aliases,
        ["federation_code"],
        [F.desc("captured_at"), F.desc("feed_team_id")],
    )
    team_ids = latest_aliases.select("federation_code", surrogate_key("feed_team_id"))
    keyed_reports = reports.select(
        "report_id",
        "published_at",
        F.col("match_date").alias("fecha"),
        "home_code",
        "away_code",
        *extra_columns,
    ).distinct()
    for side, feed_side in SIDES.items():
        code_column = f"{feed_side}_code"
        keyed_reports = lookup_join(
            keyed_reports,
            team_ids.toDF(code_column, f"equipo_{side}_id"),
            [code_column],
            "left",
        )
    return keyed_reports


def _first_report_per_fixture(keyed_reports: DataFrame) -> DataFrame:
    """Return the earliest report per fixture. Later reports are amendments, not the referee's original record."""
    return top_n_per_key(
        keyed_reports.dropna(subset=_FIXTURE_KEY),
        _FIXTURE_KEY,
        ["published_at", "report_id"],
    )
