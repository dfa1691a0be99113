"""Land responses in weekly batches, logging the effect on each key and the rewrite metrics of each batch."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whistlebook.codes import DEFAULT_SOURCE
from whistlebook.functions.values import utc_date
from whistlebook.operators.generic.skew import latest_per_key
from whistlebook.operators.pages.extraction import natural_key
from whistlebook.plans.raw_table import PendingMerge, RawTable, compute_fingerprints
from whistlebook.sources.constants import create_literal_df, create_empty_df
from whistlebook.sources.schemas import RAW_KEY

_KEYS, _BATCHES = "landed_keys", "landed_batches"
_ROW_STATE_COLUMNS = ("fetched_at", "html_md5", "has_payload")
_SCHEMAS = {
    _KEYS: (
        "week_start date, fuente string, partido_natural_key string, seq bigint, effect string, id bigint, "
        "fetched_at timestamp_ltz, html_md5 string, has_payload boolean"
    ),
    _BATCHES: (
        "week_start date, fuente string, version int, files_rewritten bigint, bytes_rewritten bigint, "
        "rows_rewritten bigint"
    ),
}


class Account(NamedTuple):
    """The weekly landing log, stored alongside the raw table and committed atomically with it.

    Attributes:
        keys: Per week and key, the `seq` and `effect` of the latest response, and the row's state after the merge.
        batches: Per merge, the number of files and bytes rewritten, and the number of rows copied from those files.
    """

    keys: DataFrame
    batches: DataFrame


def read_landing_log(raw: RawTable) -> Account:
    """Read a raw table's landing log, which is empty if no weekly batch has been landed."""
    log_dfs = (
        (
            raw.tables.read(name)
            if name in raw.tables
            else create_empty_df(raw.spark, schema)
        )
        for name, schema in _SCHEMAS.items()
    )
    return Account(*log_dfs)


def land_by_week(
    raw: RawTable, responses: DataFrame, source: str = DEFAULT_SOURCE
) -> Account:
    """Merge responses in weekly batches starting Monday 00:00 UTC, oldest first, and return the full landing log.

    Weeks whose latest responses are already logged are skipped, so reruns are idempotent and resume an interrupted run.
    If a week has late-arriving responses, only the log entries for their keys are updated.
    """
    for week in _find_pending_weeks(read_landing_log(raw).keys, responses, source):
        week_start = datetime.combine(week, time(), UTC)
        fetched_at = F.col("fetched_at")
        batch = responses.filter(
            (fetched_at >= week_start) & (fetched_at < week_start + timedelta(weeks=1))
        )
        with raw.landing(batch, source) as merge:
            _log_landed_keys(merge, week_start)
            batch_metrics = (week, source, merge.change.number, *merge.rewritten)
            merge.change.append(
                _BATCHES,
                create_literal_df(
                    raw.spark, [batch_metrics], _SCHEMAS[_BATCHES]
                ).coalesce(1),
            )
    return read_landing_log(raw)


def _find_pending_weeks(
    logged_keys: DataFrame, responses: DataFrame, source: str
) -> list[date]:
    week_col = F.trunc(utc_date("fetched_at"), "week").alias("week_start")
    key_cols = [
        week_col,
        F.lit(source).alias("fuente"),
        natural_key().alias("partido_natural_key"),
    ]
    latest_responses = latest_per_key(
        responses.select(*key_cols, "fetched_at", "seq"), ["week_start", *RAW_KEY]
    )
    pending_responses = latest_responses.join(
        logged_keys, ["week_start", *RAW_KEY, "seq"], "anti"
    )
    return sorted(pending_responses.agg(F.collect_set("week_start")).first()[0])


def _log_landed_keys(merge: PendingMerge, week_start: datetime) -> None:
    """Log the merge effect and resulting row state for each key in the batch.

    After the merge, no row for these keys predates `week_start`, so older pages are not read for fingerprinting.
    """
    txn = merge.change
    week_col = F.lit(week_start.date())
    candidate_rows = merge.nearby_rows.filter(F.col("fetched_at") >= week_start)
    entries = compute_fingerprints(candidate_rows).join(merge.effects, list(RAW_KEY))
    entries = entries.select(
        week_col.alias("week_start"),
        *RAW_KEY,
        "seq",
        "effect",
        "id",
        *_ROW_STATE_COLUMNS,
    )
    existing_entries = (
        txn.read(_KEYS).filter(F.col("week_start") == week_col)
        if _KEYS in txn.tables
        else None
    )
    if existing_entries is None or existing_entries.isEmpty():
        txn.append(_KEYS, entries, partition_by=["week_start"])
    else:
        changed_entries = entries.join(
            existing_entries, [*RAW_KEY, "seq"], "anti"
        ).select(*entries.columns)
        txn.upsert(_KEYS, changed_entries, ["week_start", *RAW_KEY])
