"""Streaming jobs that derive live match data from responses: incidents, status changes and referee totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.codes import CANCELLED, SECOND_YELLOW, STRAIGHT_RED, YELLOW
from whistlebook.functions.nested import count_where
from whistlebook.operators.generic.skew import (
    top_n_per_key,
    latest_per_key,
    lookup_join,
)
from whistlebook.operators.generic.tallies import apply_count_deltas, net_counts
from whistlebook.operators.pages.extraction import natural_key, with_page_fields
from whistlebook.operators.pages.history import status_changes, status_observations
from whistlebook.operators.pages.match_document import document_fields, event_fields
from whistlebook.operators.warehouse.sections import is_card, is_penalty, is_review
from whistlebook.sources.lookups import build_pushdown_filter
from whistlebook.sources.scratch import materialize
from whistlebook.sources.tables import Transaction
from whistlebook.streaming.base import (
    COHORT,
    KeyedStreamJob,
    TableStreamJob,
    deduplicate_stream,
)

_REFEREE_SEASON_KEY = ("arbitro_principal_nombre", "temporada_opta_id")
_TOTALS_SCHEMA = (
    "arbitro_principal_nombre string, temporada_opta_id string, partidos_dirigidos bigint, total_amarillas bigint, "
    "total_segundas_amarillas bigint, total_rojas_directas bigint, decisiones_var_con_impacto bigint"
)


class NewIncidentsJob(TableStreamJob):
    """Appends each card, penalty and video review when it is first seen, deduplicating across repeated polls."""

    reads = ("match_responses",)
    schemas = {"incidents": "url string, feed_event_id bigint, incident string"}

    def prepare(self, responses: DataFrame) -> DataFrame:
        fields = document_fields(
            *event_fields("feed_event_id", "kind_id", "kind_collection")
        )
        event = F.col("event")
        incident = (
            F.when(is_card(event), "card")
            .when(is_penalty(event), "penalty")
            .when(is_review(event), "review")
        )
        events = with_page_fields(responses, fields).select(
            "url", F.explode_outer("events").alias("event")
        )
        return deduplicate_stream(
            events.select(
                "url", "event.feed_event_id", incident.alias("incident")
            ).dropna()
        )

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        txn.append("incidents", batch_df)


class StatusChangesJob(KeyedStreamJob):
    """Records when each match was first observed in a new status.

    Late responses are applied in event-time order, so they can add or invalidate a status change. Each batch
    therefore recomputes a page's changes, but only from its earliest new observation onwards.
    """

    reads = ("match_responses",)
    schemas = {
        "changes": (
            f"url string, seq bigint, changed_at timestamp_ltz, previous_status string, status string, {COHORT} string"
        ),
        "observations": f"url string, fetched_at timestamp_ltz, seq bigint, status string, {COHORT} string",
    }
    key, lookup_columns = "url", ("url",)

    def observe(self, responses: DataFrame) -> DataFrame:
        return status_observations(responses)

    def revise(
        self, new_df: DataFrame, history_filter: Column, txn: Transaction
    ) -> None:
        pages = new_df.groupBy("url", COHORT).agg(F.min("fetched_at").alias("since"))
        page_filter = history_filter & build_pushdown_filter(new_df, "url")
        existing_df = lookup_join(
            self.stored("observations").filter(page_filter), pages.drop(COHORT), ["url"]
        )
        reprocess_df = existing_df.filter("fetched_at >= since").drop("since")
        baseline_df = latest_per_key(
            existing_df.filter("fetched_at < since"), ["url"]
        ).drop("since")
        changes = status_changes(
            new_df.unionByName(reprocess_df).unionByName(baseline_df).drop(COHORT)
        )
        updates = changes.join(baseline_df, "seq", "anti").select(*changes.columns)
        updates = lookup_join(updates, pages.drop("since"), ["url"])
        txn.merge(
            "changes",
            updates,
            withdrawn=reprocess_df.select("url", "seq"),
            among=page_filter,
        )
        txn.append("observations", new_df)


class RefereeTotalsJob(KeyedStreamJob):
    """Maintains card and overturn totals per referee and season, based on the latest fetch of each match.

    Each match's contribution is also stored, so that it can be retracted when a newer fetch arrives.
    """

    reads = ("match_responses",)
    schemas = {
        "totals": _TOTALS_SCHEMA,
        "contributions": (
            f"partido_natural_key string, recency struct<fetched_at timestamp_ltz, seq bigint>, "
            f"share struct<{_TOTALS_SCHEMA}>, {COHORT} string"
        ),
    }
    key, lookup_columns = "partido_natural_key", ("partido_natural_key",)

    def observe(self, responses: DataFrame) -> DataFrame:
        def count_cards(card_type: str) -> Column:
            return count_where("events", lambda event: is_card(event, card_type))

        overturn_count = count_where(
            "events", lambda event: is_review(event) & (event.decision == CANCELLED)
        )
        contribution = F.struct(
            *_REFEREE_SEASON_KEY,
            F.lit(1).cast("bigint").alias("partidos_dirigidos"),
            count_cards(YELLOW).alias("total_amarillas"),
            count_cards(SECOND_YELLOW).alias("total_segundas_amarillas"),
            count_cards(STRAIGHT_RED).alias("total_rojas_directas"),
            overturn_count.alias("decisiones_var_con_impacto"),
        )
        fields = document_fields(
            *_REFEREE_SEASON_KEY,
            *event_fields("kind_id", "kind_collection", "decision"),
        )
        return with_page_fields(responses, fields).select(
            natural_key().alias("partido_natural_key"),
            F.struct("fetched_at", "seq").alias("recency"),
            contribution.alias("share"),
        )

    def revise(
        self, new_df: DataFrame, history_filter: Column, txn: Transaction
    ) -> None:
        key = self.key
        match_filter = history_filter & build_pushdown_filter(new_df, self.key)
        existing_df = (
            self.stored("contributions")
            .filter(match_filter)
            .drop(COHORT)
            .toDF(key, "old_recency", "old_share")
        )
        candidates = top_n_per_key(new_df, [key], [F.desc("recency")]).join(
            existing_df, key, "left"
        )
        updates = materialize(
            candidates.filter("old_recency IS NULL OR old_recency < recency"), "updates"
        )
        superseded_df = updates.filter(F.col("old_recency").isNotNull())
        txn.merge(
            "contributions",
            updates.select(*new_df.columns),
            superseded_df.select(key),
            among=match_filter,
        )

        deltas = net_counts(
            _REFEREE_SEASON_KEY,
            updates.select("share.*"),
            superseded_df.select("old_share.*"),
        ).dropna()
        totals = apply_count_deltas(self.stored("totals"), _REFEREE_SEASON_KEY, deltas)
        txn.merge(
            "totals",
            totals.filter("partidos_dirigidos > 0"),
            withdrawn=deltas.select(*_REFEREE_SEASON_KEY),
        )
