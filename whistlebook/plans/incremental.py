"""Full builds and incremental updates of the silver tables and the serving tables derived from them.

An incremental update looks up the changed matches by key, scans only their season partitions, and recounts only the
seasons, teams, referees and players they reference. Tables with no changed rows are not written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.operators.generic.skew import broadcast_and_measure, broadcast_if_small
from whistlebook.operators.generic.tallies import net_counts
from whistlebook.operators.warehouse import marts, methodology
from whistlebook.operators.warehouse.dimensions import (
    find_changed_teams,
    matches_involving,
    mentions,
)
from whistlebook.operators.warehouse.ledger import (
    STORED_SEASON_COLUMN,
    build_stored_context_columns,
    build_unified_facts_from_matches,
    union_stored_facts,
)
from whistlebook.operators.warehouse.marts import RANKING_KEY, RANKING_LABELS
from whistlebook.operators.warehouse.reports import build_profile_pages
from whistlebook.operators.warehouse.silver import (
    MATCH_TABLE_BUILDERS,
    SHARED_TABLE_BUILDERS,
    TEAMS,
)
from whistlebook.session import run_concurrently
from whistlebook.sources.lookups import null_safe_isin, build_pushdown_filter
from whistlebook.sources.scratch import materialize, materialize_with_metrics
from whistlebook.sources.tables import Transaction, RewriteStats

# Stored alongside the silver tables: the parsed matches, so no payload is parsed twice, and the serving tables.
SHEETS = "sheets"
RANKING = "ranking"
PROFILE_PAGES = "profile_pages"
COVERAGE = "coverage"
UNRANKED_MATCHES = "unranked_matches"

# Lookup key of a parsed match: its natural key in the raw table.
MATCH_KEY = "slug"

# Aggregates maintained by applying deltas. Dimensions derive from the mentions, and the ranking from the totals.
_MENTIONS, _TOTALS = "mentions", "totals"
_SEASON_COLUMN = "temporada_id"

# Above this many matches, the delete keys are not rebroadcast for every target table.
_MANY_MATCHES = 50_000


def build(change: Transaction, sheets: DataFrame, with_ranking: bool = False) -> None:
    """Rebuild the silver tables from all parsed matches and refresh the stored serving tables."""
    sheets = change.replace(SHEETS, sheets, [_SEASON_COLUMN])
    teams = change.replace(TEAMS, SHARED_TABLE_BUILDERS[TEAMS](sheets))
    writes = [
        partial(change.replace, name, df, [STORED_SEASON_COLUMN])
        for name, df in _build_match_tables(sheets, teams).items()
    ]
    writes += [
        partial(change.replace, name, builder(sheets))
        for name, builder in SHARED_TABLE_BUILDERS.items()
        if name != TEAMS
    ]
    run_concurrently(sheets.sparkSession, reversed(writes))
    writers = {
        RANKING: store_ranking,
        PROFILE_PAGES: store_profile_pages,
        COVERAGE: store_coverage,
    }
    targets = {*change.tables, *[RANKING] * with_ranking}
    run_concurrently(
        sheets.sparkSession,
        [
            partial(writer, change)
            for name, writer in writers.items()
            if name in targets
        ],
    )


def store_ranking(change: Transaction) -> None:
    """Write the ranking and the aggregates `apply_incremental_update` needs. Later builds and updates refresh them."""
    matches = change.read(SHEETS)

    def write_ranking() -> None:
        totals = change.replace(
            _TOTALS,
            marts.compute_referee_totals(_read_unified_facts(change)),
            [_SEASON_COLUMN],
        )
        change.replace(RANKING, marts.build_ranking(totals), [_SEASON_COLUMN])

    run_concurrently(
        matches.sparkSession,
        [
            write_ranking,
            partial(change.replace, _MENTIONS, mentions(matches), ["dimension"]),
        ],
    )


def store_profile_pages(change: Transaction) -> None:
    """Write the profile pages of all referees. Later builds and updates refresh them."""
    change.replace(
        PROFILE_PAGES,
        build_profile_pages(_read_unified_facts(change), change.read(TEAMS)),
        [_SEASON_COLUMN],
    )


def store_coverage(change: Transaction) -> None:
    """Write the ranking's coverage rates and the unranked matches. Later builds and updates refresh them."""
    matches = change.read(SHEETS)
    change.replace(
        COVERAGE,
        methodology.compute_coverage_rates(
            methodology.compute_coverage_counts(matches, change.read(TEAMS))
        ),
    )
    change.replace(
        UNRANKED_MATCHES, methodology.find_unranked_matches(matches), [_SEASON_COLUMN]
    )


def apply_incremental_update(
    change: Transaction, changed: DataFrame, new_matches: DataFrame
) -> None:
    """Replace the matches whose `MATCH_KEY` is in `changed` with `new_matches`, deleting those absent from it.

    Other matches are reprocessed only if one of their teams was added, removed or renamed. Requires a stored ranking.
    """
    spark = changed.sparkSession
    stored = change.read(SHEETS)
    old_teams = change.read(TEAMS)
    changed, metrics = broadcast_and_measure(changed, "changed", n=F.count("*"))
    if not metrics["n"]:
        return
    merge = change.merge_many if metrics["n"] > _MANY_MATCHES else change.merge
    before, incoming = run_concurrently(
        spark,
        [
            partial(_lookup_matches, stored, changed),
            partial(materialize, new_matches, "new"),
        ],
    )
    mention_changes = _MentionCountChanges.of(change.read(_MENTIONS), before, incoming)
    mention_changes.correct_dimension(change, TEAMS)

    after = incoming
    if TEAMS in mention_changes.shifted:
        changed_teams, metrics = broadcast_and_measure(
            find_changed_teams(*mention_changes.dimension_rows(TEAMS)),
            "teams",
            n=F.count("*"),
        )
        if metrics["n"]:
            affected_keys = changed.union(
                matches_involving(stored, changed_teams).select(MATCH_KEY)
            ).distinct()
            before = _lookup_matches(
                stored, broadcast_if_small(affected_keys, "affected")
            )
            after = materialize(
                before.join(changed, MATCH_KEY, "anti").unionByName(incoming), "sheets"
            )

    affected_matches = _AffectedMatches.of(change, merge, before, after, old_teams)
    steps = [affected_matches.correct_ranking, affected_matches.correct_facts_and_pages]
    steps += [partial(affected_matches.correct_sheets, changed, incoming)]
    steps += [affected_matches.correct_coverage, partial(mention_changes.store, merge)]
    steps += [
        partial(mention_changes.correct_dimension, change, name)
        for name in SHARED_TABLE_BUILDERS
        if name != TEAMS
    ]
    run_concurrently(spark, steps)


@dataclass(frozen=True)
class _MentionCountChanges:
    """All `mentions` of the seasons, teams, referees and players whose counts change, with `n_before` and `n_mentions`.

    `shifted` lists the dimensions in which a mention was added or removed. Only these can have changed rows.
    """

    mentions: DataFrame
    dimensions: list[str]
    shifted: list[str]

    @classmethod
    def of(
        cls, stored: DataFrame, before: DataFrame, after: DataFrame
    ) -> _MentionCountChanges:
        key_columns = stored.columns[:-1]
        deltas = mentions(after, less=before).filter("n_mentions != 0")
        deltas, delta_metrics = broadcast_and_measure(
            deltas, "mentions", dimensions=F.collect_set("dimension")
        )
        if not delta_metrics["dimensions"]:
            return cls(deltas, [], [])
        existing = stored.filter(
            null_safe_isin("dimension", delta_metrics["dimensions"])
        )
        existing = existing.join(deltas, ["dimension", "owner_id"], "semi").withColumn(
            "n_before", F.col("n_mentions")
        )
        counts = net_counts(
            key_columns, existing.unionByName(deltas.withColumn("n_before", F.lit(0)))
        )
        counts, count_metrics = materialize_with_metrics(
            counts,
            "mentions",
            shifted=F.collect_set(_value_if_added_or_removed("dimension")),
        )
        return cls(counts, delta_metrics["dimensions"], count_metrics["shifted"])

    def store(self, merge: Callable[..., RewriteStats]) -> None:
        if self.dimensions:
            rows = self.mentions.filter("n_mentions > 0").drop("n_before")
            entity_keys = self.mentions.select("dimension", "owner_id")
            merge(
                _MENTIONS,
                rows,
                entity_keys,
                among=null_safe_isin("dimension", self.dimensions),
            )

    def dimension_rows(self, name: str) -> tuple[DataFrame, DataFrame]:
        """Return the before and after versions of the dimension rows that may have changed."""
        dim_mentions = self.mentions.filter(F.col("dimension") == name)
        dim_mentions = dim_mentions.join(
            dim_mentions.select(
                _value_if_added_or_removed("owner_id").alias("owner_id")
            ).dropna(),
            "owner_id",
            "semi",
        )
        return SHARED_TABLE_BUILDERS[name](
            dim_mentions.filter("n_before > 0")
        ), SHARED_TABLE_BUILDERS[name](dim_mentions.filter("n_mentions > 0"))

    def correct_dimension(self, change: Transaction, name: str) -> None:
        if name in self.shifted:
            before, after = self.dimension_rows(name)
            change.merge(name, after, withdrawn=before.select(f"{name}_id"))


@dataclass(frozen=True)
class _AffectedMatches:
    """The affected matches `before` and `after` an update, with the ids and seasons of those already stored."""

    change: Transaction
    merge: Callable[..., RewriteStats]
    before: DataFrame
    after: DataFrame
    old_teams: DataFrame
    teams: DataFrame
    stored_ids: DataFrame
    stored_seasons: list[str | None]

    @classmethod
    def of(
        cls,
        change: Transaction,
        merge: Callable[..., RewriteStats],
        before: DataFrame,
        after: DataFrame,
        old_teams: DataFrame,
    ) -> _AffectedMatches:
        seasons = F.collect_set(F.struct(_SEASON_COLUMN))[_SEASON_COLUMN]
        stored, metrics = broadcast_and_measure(
            before.select("partido_id", _SEASON_COLUMN), "ids", seasons=seasons
        )
        teams = change.read(TEAMS)
        return cls(
            change,
            merge,
            before,
            after,
            old_teams,
            teams,
            stored.drop(_SEASON_COLUMN),
            metrics["seasons"] or [],
        )

    def correct_match_table(self, name: str) -> None:
        rows = MATCH_TABLE_BUILDERS[name](
            self.after, self.teams, *build_stored_context_columns()
        )
        self.merge(
            name,
            rows,
            self.stored_ids,
            among=null_safe_isin(STORED_SEASON_COLUMN, self.stored_seasons),
        )

    def correct_ranking(self) -> None:
        """Update the totals and rerank each affected season in full, since every row includes its season's medians."""
        key_columns = [*RANKING_KEY, *RANKING_LABELS]
        deltas = net_counts(
            key_columns,
            _compute_totals(self.after, self.teams),
            _compute_totals(self.before, self.old_teams),
        )
        deltas = deltas.filter(
            " OR ".join(f"{name} != 0" for name in deltas.columns[len(key_columns) :])
        )
        deltas, metrics = broadcast_and_measure(
            deltas, "moves", seasons=F.collect_set(_SEASON_COLUMN)
        )
        if not metrics["seasons"]:
            return
        season_filter = null_safe_isin(_SEASON_COLUMN, metrics["seasons"])
        old_totals = (
            self.change.read(_TOTALS)
            .filter(season_filter)
            .join(deltas, RANKING_KEY, "semi")
        )
        totals = net_counts(key_columns, old_totals.unionByName(deltas)).filter(
            "partidos_dirigidos > 0"
        )
        self.change.merge(
            _TOTALS, totals, deltas.select(*RANKING_KEY), among=season_filter
        )
        ranking = marts.build_ranking(self.change.read(_TOTALS).filter(season_filter))
        self.change.merge(
            RANKING,
            ranking,
            deltas.select(_SEASON_COLUMN).distinct(),
            among=season_filter,
        )

    def correct_sheets(self, changed: DataFrame, incoming: DataFrame) -> None:
        self.merge(
            SHEETS,
            incoming,
            changed,
            among=null_safe_isin(_SEASON_COLUMN, self.stored_seasons),
        )

    def correct_facts_and_pages(self) -> None:
        run_concurrently(
            self.after.sparkSession,
            [partial(self.correct_match_table, name) for name in MATCH_TABLE_BUILDERS],
        )
        if PROFILE_PAGES in self.change.tables:
            key_columns = ["arbitro_principal_id", _SEASON_COLUMN]
            profile_keys = (
                self.before.select(*key_columns)
                .union(self.after.select(*key_columns))
                .dropna()
                .distinct()
                .toDF(*RANKING_KEY)
            )
            profile_keys, metrics = broadcast_and_measure(
                profile_keys, "owners", seasons=F.collect_set(_SEASON_COLUMN)
            )
            season_filter = null_safe_isin(_SEASON_COLUMN, metrics["seasons"] or ())
            referee_facts = (
                _read_unified_facts(self.change)
                .filter(season_filter)
                .join(profile_keys, RANKING_KEY, "semi")
            )
            self.change.merge(
                PROFILE_PAGES,
                build_profile_pages(referee_facts, self.teams),
                profile_keys,
                among=season_filter,
            )

    def correct_coverage(self) -> None:
        if COVERAGE in self.change.tables:
            added = methodology.compute_coverage_counts(self.after, self.teams)
            added = added.union(self.change.read(COVERAGE).select(*added.columns))
            removed = methodology.compute_coverage_counts(self.before, self.old_teams)
            counts = net_counts(methodology.COVERAGE_KEY, added, removed)
            self.change.replace(COVERAGE, methodology.compute_coverage_rates(counts))
            unranked = methodology.find_unranked_matches(self.after)
            self.change.merge(
                UNRANKED_MATCHES,
                unranked,
                self.stored_ids,
                null_safe_isin(_SEASON_COLUMN, self.stored_seasons),
            )


def _lookup_matches(sheets: DataFrame, keys: DataFrame) -> DataFrame:
    """Materialize the matches with these keys, resolving their seasons first to prune the other partitions."""
    sheets = sheets.filter(build_pushdown_filter(keys, MATCH_KEY))
    season_filter = build_pushdown_filter(
        sheets.join(keys, MATCH_KEY, "semi"), _SEASON_COLUMN
    )
    return materialize(
        sheets.filter(season_filter)
        .join(keys, MATCH_KEY, "semi")
        .select(*sheets.columns),
        "sheets",
    )


def _value_if_added_or_removed(column: str) -> Column:
    return F.when((F.col("n_before") == 0) | (F.col("n_mentions") == 0), F.col(column))


def _build_match_tables(sheets: DataFrame, teams: DataFrame) -> dict[str, DataFrame]:
    context_columns = build_stored_context_columns()
    return {
        name: builder(sheets, teams, *context_columns)
        for name, builder in MATCH_TABLE_BUILDERS.items()
    }


def _compute_totals(sheets: DataFrame, teams: DataFrame) -> DataFrame:
    return marts.compute_referee_totals(build_unified_facts_from_matches(sheets, teams))


def _read_unified_facts(change: Transaction) -> DataFrame:
    return union_stored_facts(
        {name: change.read(name) for name in MATCH_TABLE_BUILDERS}
    )
