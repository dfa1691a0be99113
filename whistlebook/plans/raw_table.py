"""The raw table: the latest fetch of each match page, keyed by source and natural key, with a stable surrogate id.

A merge rewrites only the files that contain replaced rows, so rows that are refetched together should be colocated.
The weekly run refetches recent matches, whose previous fetch is also recent. The table is therefore partitioned by
fetch month, with a second partition per month for backfilled pages of older matches. Backfills run by competition and
season, whose keys are adjacent, so each partition is sorted by key. Rows that a merge only copies stay in their
partition, which preserves the layout. File size is capped, so the cost of replacing a row does not grow with the
table.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from whistlebook.codes import DEFAULT_SOURCE
from whistlebook.functions.values import utc_date
from whistlebook.operators.generic.bitmaps import join_bitmap, build_bitmap
from whistlebook.operators.generic.sequences import fill_missing_ids
from whistlebook.operators.generic.skew import (
    broadcast_and_measure,
    can_broadcast,
    top_n_per_key,
    latest_per_key,
    prefilter_by_keys,
)
from whistlebook.operators.pages.discovery import DEFAULT_LOOKBACK_DAYS
from whistlebook.operators.pages.extraction import (
    PAGE_DATA_PATH,
    natural_key,
    raw_records,
)
from whistlebook.operators.pages.match_document import MATCH_FIELDS
from whistlebook.sources.constants import create_empty_df
from whistlebook.sources.lookups import null_safe_isin
from whistlebook.sources.schemas import RAW_KEY, RAW_RECORD_SCHEMA
from whistlebook.sources.scratch import materialize_with_metrics, scratch_scope
from whistlebook.sources.tables import Transaction, RewriteStats, TableStore

logger = logging.getLogger(__name__)

_NAME = "raw_partido"
_KEY = "partido_natural_key"
_MONTH = "fetch_month"
_SORT_COLUMNS = (_MONTH, *RAW_KEY)

# Each row stores its response's `seq`, so that ties on fetch time resolve the same way regardless of batch order.
# `written_in` is the version that wrote the row, and is preserved when the row's file is rewritten.
_SCHEMA = f"id bigint, seq bigint, {RAW_RECORD_SCHEMA}, written_in int"

# Partition suffix for pages that were fetched more than this many days after their match.
_BACKFILLED = "-backfilled"
_BACKFILLED_AFTER_DAYS = 2 * DEFAULT_LOOKBACK_DAYS

# Maximum rows per file. A batch of up to `_UNORDERED_ROWS` keys (under half a file) is broadcast and not worth sorting.
_ROWS_PER_FILE = 50_000
_UNORDERED_ROWS = 20_000

# The minimum number of pages that justifies a task, and the approximate maximum that one task should sort.
_LEAST_PAGES_PER_TASK = 500
_MOST_PAGES_PER_TASK = 8_000

# Name of the counter that holds the highest stored id.
_LAST_ID_KEY = "last_raw_id"

# Possible merge outcomes for a key's latest response in a batch.
INSERTED = "inserted"
REPLACED = "replaced"
IGNORED_LATE = "ignored_late"
REPEATED = "repeated"


@dataclass(frozen=True)
class PendingMerge:
    """A batch that has been merged into the raw table within the uncommitted transaction `change`.

    Attributes:
        effects: Each key in the batch with its `id`, and the `seq` and `effect` of its latest response.
        nearby_rows: The merged table's rows in the month partitions that contain those keys.
        rewritten: Statistics on the files that the merge rewrote.
    """

    change: Transaction
    effects: DataFrame
    nearby_rows: DataFrame
    rewritten: RewriteStats


class RawTable:
    """A raw table stored in `folder`, created on first write."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.tables = TableStore(spark, folder, rows_per_file=_ROWS_PER_FILE)

    def version(self) -> int:
        """Return the current table version, which increases with every write."""
        return self.tables.version()

    def loaded_version(self) -> int:
        """Return the version of the last `load`. Consumers that last read an earlier one must reread the whole table."""
        return self.tables.position() or 0

    def read(self, written_after: int = 0) -> DataFrame:
        """Return the current rows, or only those written after version `written_after`, skipping older files."""
        if _NAME not in self.tables:
            return create_empty_df(self.spark, _SCHEMA)
        if not written_after:
            return self.tables.read(_NAME).drop(_MONTH)
        return self.tables.read_matching(
            _NAME, F.col("written_in") > written_after, written_after
        ).drop(_MONTH)

    def load(self, rows: DataFrame) -> None:
        """Overwrite this table with the rows of an existing raw table, one per source and key.

        Existing ids are preserved, and rows without an id are assigned one.
        """
        n_rows, n_with_id = rows.agg(F.count("*"), F.count("id")).first()
        if n_with_id < n_rows:
            rows = rows.dropna(subset="id").union(
                fill_missing_ids(rows.filter(F.isnull("id")), "id", RAW_KEY, taken=rows)
            )
        # Range partitioning evaluates its input twice to sample the boundaries, so parse payloads only afterwards.
        rows = _range_partition_pages(
            rows.to(StructType.fromDDL(_SCHEMA)),
            n_rows,
            _to_utc_month("fetched_at"),
            *RAW_KEY,
        )
        with self.tables.change(position=self.version() + 1) as txn:
            sorted_rows = _to_storage_schema(rows, txn.number).sortWithinPartitions(
                *_SORT_COLUMNS
            )
            observation = Observation()
            txn.replace(
                _NAME,
                sorted_rows.observe(observation, F.max("id").alias("last_id")),
                [_MONTH],
            )
            txn.counters[_LAST_ID_KEY] = observation.get.get("last_id") or 0

    def upsert(
        self, responses: DataFrame, source: str = DEFAULT_SOURCE
    ) -> RewriteStats:
        """Upsert responses from one source, keeping the latest fetch per key, and return the rewrite statistics.

        Rows are replaced in full, so a newer failed fetch overwrites a valid payload. Older or duplicate responses
        are ignored. A row written by `load` has no `seq` and so loses a tie on fetch time. The responses to upsert
        are selected without reading page content, and only those are extracted and written.

        A replaced row keeps its `id`, and a new key gets an id above all stored ids. Ids are committed with their
        rows, so neither a replay nor an interrupted run can change, lose or duplicate one.
        """
        with self.landing(responses, source) as pending_merge:
            return pending_merge.rewritten

    @contextmanager
    def landing(
        self, responses: DataFrame, source: str = DEFAULT_SOURCE
    ) -> Iterator[PendingMerge]:
        """Stage an `upsert` and commit it on exit, together with any writes the block adds to the transaction."""
        with scratch_scope(self.spark), self.tables.change() as txn:
            stored = (
                txn.read(_NAME)
                if _NAME in txn.tables
                else create_empty_df(self.spark, _SCHEMA)
            )
            if (last_id := txn.counters.get(_LAST_ID_KEY)) is None:
                last_id = stored.agg(F.max("id")).first()[0] or 0
            effects, metrics = materialize_with_metrics(
                fill_missing_ids(
                    _plan_merge(stored, responses, source), "id", RAW_KEY, taken=last_id
                ),
                "effects",
                last_id=F.max("id"),
                n_keys=F.count("*"),
                key_bytes=F.ceil(F.avg(F.octet_length(_KEY))),
                n_winners=F.count_if(_is_inserted_or_replaced()),
                months_left=F.collect_set(
                    F.when(F.col("effect") == REPLACED, F.col("month_before"))
                ),
                months=F.collect_set("month_after"),
            )
            txn.counters[_LAST_ID_KEY] = max(last_id, metrics["last_id"] or 0)
            upsert_keys, n_keys = (
                effects.filter(_is_inserted_or_replaced()),
                metrics["n_keys"] or 0,
            )
            is_large = n_keys > _UNORDERED_ROWS or not can_broadcast(
                effects, n_keys, metrics["key_bytes"] or 0
            )
            if is_large:
                records = _extract_records_range_partitioned(
                    upsert_keys, metrics["n_winners"], responses, source
                )
                merge = partial(txn.merge_many, order=_SORT_COLUMNS)
            else:
                upsert_keys = F.broadcast(upsert_keys)
                records, merge = (
                    _extract_records_broadcast(upsert_keys, responses, source),
                    txn.merge,
                )
            records = _to_storage_schema(records, txn.number)
            if metrics["months_left"]:
                rewrite_stats = merge(
                    _NAME,
                    records,
                    upsert_keys.select(*RAW_KEY),
                    _month_partition_filter(metrics["months_left"]),
                )
                logger.info(
                    "Rewrote %d files of %d bytes, from which %d rows were copied",
                    *rewrite_stats,
                )
            else:
                rewrite_stats = RewriteStats()
                txn.append(
                    _NAME,
                    (
                        records.sortWithinPartitions(*_SORT_COLUMNS)
                        if is_large
                        else records
                    ),
                    [_MONTH],
                )
            partition_rows = (
                txn.read(_NAME)
                .filter(_month_partition_filter(metrics["months"] or ()))
                .drop(_MONTH)
            )
            effects = effects.select(*RAW_KEY, "id", "seq", "effect").hint(
                "merge" if is_large else "broadcast"
            )
            yield PendingMerge(txn, effects, partition_rows, rewrite_stats)

    def compact(self) -> None:
        """Compact the whole table, sorting each month partition by key."""
        self.tables.compact({_NAME: _in_order})

    def register(self, catalog_name: str) -> None:
        """Register the table's current snapshot in the catalog."""
        self.tables.register(_NAME, catalog_name, hidden=[_MONTH])


def get_records_to_upsert(
    stored: DataFrame, responses: DataFrame, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Return the raw records that merging `responses` into the `stored` rows would write."""
    stored = stored.to(StructType.fromDDL(_SCHEMA))
    effects = fill_missing_ids(
        _plan_merge(stored, responses, source), "id", RAW_KEY, taken=stored
    )
    upsert_keys, metrics = broadcast_and_measure(
        effects.filter(_is_inserted_or_replaced()), "winners", n=F.count("*")
    )
    if (metrics["n"] or 0) <= _MOST_PAGES_PER_TASK:
        return _extract_records_broadcast(upsert_keys, responses, source)
    return _extract_records_range_partitioned(
        upsert_keys, metrics["n"], responses, source
    )


def _plan_merge(stored: DataFrame, responses: DataFrame, source: str) -> DataFrame:
    """Return each batch key with any stored `id`, its latest response's `seq` and `effect`, and its old and new month.

    Only keys, ids and times are read from the table, and only within the batch's key range. Files are sorted by key,
    so Parquet skips other seasons and competitions. Very few keys from outside the batch are shuffled.
    """
    fetch_order = F.struct("fetched_at", "seq")
    stored_fetch_order = F.col("held")
    latest = latest_per_key(
        responses.select(natural_key().alias(_KEY), "fetched_at", "seq"), [_KEY]
    )
    # Leave a bound open if it is not valid UTF-8, because Spark would push it down to Parquet as a different string.
    least = F.try_validate_utf8(F.min(_KEY))
    greatest = F.try_validate_utf8(F.max(_KEY))
    latest, key_stats = materialize_with_metrics(
        latest, "latest", least=least, greatest=greatest, n=F.count("*")
    )
    stored_in_range = stored.filter(
        (F.col("fuente") == source)
        & _key_between(key_stats["least"], key_stats["greatest"])
    )
    existing = prefilter_by_keys(
        stored_in_range, latest, key_stats["n"] or 0, _KEY
    ).select(_KEY, "id", fetch_order.alias("held"))
    effect = (
        F.when(stored_fetch_order.isNull(), INSERTED)
        .when(stored_fetch_order < fetch_order, REPLACED)
        .when(stored_fetch_order > fetch_order, IGNORED_LATE)
    )
    return latest.join(existing.hint("merge"), _KEY, "left").select(
        F.lit(source).alias("fuente"),
        _KEY,
        "id",
        "seq",
        effect.otherwise(REPEATED).alias("effect"),
        _to_utc_month(stored_fetch_order.fetched_at).alias("month_before"),
        _to_utc_month(F.greatest(stored_fetch_order.fetched_at, "fetched_at")).alias(
            "month_after"
        ),
    )


def _key_between(least: str | None, greatest: str | None) -> Column:
    return (
        F.col(_KEY) >= (least or "")
        if greatest is None
        else F.col(_KEY).between(least or "", greatest)
    )


def _is_inserted_or_replaced() -> Column:
    return F.col("effect").isin(INSERTED, REPLACED)


def _extract_records_broadcast(
    upsert_keys: DataFrame, responses: DataFrame, source: str
) -> DataFrame:
    """Extract records for a key set small enough to broadcast. Only matching pages are shuffled, to deduplicate them."""
    pages = responses.drop("slug").join(
        upsert_keys.selectExpr("seq", f"{_KEY} AS slug", "id"), "seq"
    )
    return raw_records(
        top_n_per_key(pages, ["seq", "slug"], ["fetched_at"]), source, "id"
    )


def _extract_records_range_partitioned(
    upsert_keys: DataFrame, n_winners: int, responses: DataFrame, source: str
) -> DataFrame:
    """Extract records for any number of keys, range-partitioned by month and key.

    Each page is shuffled and extracted only once: keys and pages share one shuffle, after which a window assigns each
    key's id to the first copy of its page. Other responses are filtered out before the shuffle, provided that the
    bitmap of the selected `seq` values can be broadcast.
    """
    pages = responses.withColumns(
        {"slug": natural_key(), "month_after": _to_utc_month("fetched_at")}
    )
    seq_bitmap, metrics = broadcast_and_measure(
        build_bitmap(upsert_keys, "seq"), "numbers"
    )
    if metrics["is_small"]:
        pages = join_bitmap(pages, seq_bitmap, "semi", "seq")
    partition_columns = ["month_after", "slug", "seq"]
    pages_and_keys = pages.unionByName(
        upsert_keys.withColumnRenamed(_KEY, "slug").select(*partition_columns, "id"),
        allowMissingColumns=True,
    )
    # A key that was loaded more than once has several ids, and its page gets the lowest.
    keys_first_window = Window.partitionBy(*partition_columns).orderBy(
        F.desc_nulls_last("id"), "fetched_at"
    )
    assigned_id = F.when(F.isnull("id"), F.lag("id").over(keys_first_window))
    selected_pages = (
        _range_partition_pages(pages_and_keys, n_winners, *partition_columns)
        .withColumn("id", assigned_id)
        .dropna(subset="id")
    )
    return raw_records(selected_pages, source, "id")


def _range_partition_pages(
    pages: DataFrame, n_pages: int, *order: Column | str
) -> DataFrame:
    """Range-partition pages, sizing by page count because they need far more memory than their shuffle size suggests."""
    parallelism = min(
        pages.sparkSession.sparkContext.defaultParallelism,
        n_pages // _LEAST_PAGES_PER_TASK,
    )
    return pages.repartitionByRange(
        max(1, parallelism, ceil(n_pages / _MOST_PAGES_PER_TASK)), *order
    )


def _to_utc_month(timestamp: Column | str) -> Column:
    return F.substring_index(utc_date(timestamp).cast("string"), "-", 2)


def _month_partition_filter(months: Iterable[str]) -> Column:
    return null_safe_isin(
        _MONTH, [month + suffix for month in months for suffix in ("", _BACKFILLED)]
    )


def _to_storage_schema(rows: DataFrame, version: int) -> DataFrame:
    typed_rows = rows.withColumn("written_in", F.lit(version)).to(
        StructType.fromDDL(_SCHEMA)
    )
    kick_off = F.get_json_object(
        "payload_json", f"$.next_data.{PAGE_DATA_PATH}.{MATCH_FIELDS['fecha'].path}"
    )
    is_backfilled = kick_off < F.date_sub(
        utc_date("fetched_at"), _BACKFILLED_AFTER_DAYS
    ).cast("string")
    return typed_rows.withColumn(
        _MONTH,
        F.concat(
            _to_utc_month("fetched_at"),
            F.when(is_backfilled, _BACKFILLED).otherwise(""),
        ),
    )


def _in_order(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(*_SORT_COLUMNS)


def compute_fingerprints(raw: DataFrame) -> DataFrame:
    """Return raw rows with the HTML reduced to an MD5 hash and the payload to a flag, for listing and comparing tables."""
    return raw.select(
        *RAW_KEY,
        "source_url",
        "fetched_at",
        "http_status",
        F.md5("raw_html").alias("html_md5"),
        F.col("payload_json").isNotNull().alias("has_payload"),
        "extraction_method",
        "error",
    )
