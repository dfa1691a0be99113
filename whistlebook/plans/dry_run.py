"""Dry run: export the latest page and payload per file name instead of loading them into the raw table.

Most responses are superseded by a later poll, so the latest ones are selected by file name and timestamp first, and
only their pages are shuffled and extracted. An older page is extracted only if no newer page with the same file name
contains JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.codes import DEFAULT_SOURCE
from whistlebook.functions.text import safe_file_name
from whistlebook.operators.generic.skew import (
    broadcast_and_measure,
    broadcast_if_small,
    top_n_per_key,
    lookup_join,
)
from whistlebook.operators.pages.extraction import (
    HTTP_OK,
    export_files,
    natural_key,
    raw_records,
    export_unique_files,
)
from whistlebook.sources.exports import write_page_export
from whistlebook.sources.scratch import materialize, scratch_scope

# Number of older pages to try per file name in each fallback pass. A final pass tries all remaining pages.
_FALLBACK_DEPTHS = (2, 30, 500)


def dry_run(
    responses: DataFrame, output_dir: str, file_format: str = "parquet"
) -> None:
    """Export the latest page and the latest payload for each sanitized file name to `output_dir`."""
    with scratch_scope(responses.sparkSession):
        pages = responses.dropna(subset=["http_status", "html"]).withColumn(
            "file_name", safe_file_name(natural_key())
        )
        is_http_ok = F.col("http_status") == HTTP_OK
        latest_per_file = pages.groupBy("file_name").agg(
            F.max(_recency_key()).seq.alias("last_page"),
            F.max(F.when(is_http_ok, _recency_key())).seq.alias("last_served"),
        )
        latest_seq = F.explode(
            F.array_distinct(F.array_compact(F.array("last_page", "last_served")))
        ).alias("seq")
        latest_keys = broadcast_if_small(
            latest_per_file.select(latest_seq, "last_page"), "winners"
        )
        records = _extract_records(
            top_n_per_key(pages.join(latest_keys, "seq"), ["seq"], ["fetched_at"]),
            "last_page",
        )

        files = (
            export_unique_files(records, "last_page")
            .filter("kind = 'json' OR seq = last_page")
            .drop("last_page")
        )
        for fallback_records in _get_fallback_records(
            pages.filter(is_http_ok), records.filter(is_http_ok)
        ):
            files = files.unionByName(
                export_files(fallback_records).filter("kind = 'json'")
            )
        write_page_export(files, output_dir, file_format)


def _get_fallback_records(
    candidate_pages: DataFrame, attempted_records: DataFrame
) -> list[DataFrame]:
    """Extract records from progressively older pages for file names with no payload in `attempted_records`."""
    fallback_batches = []
    for depth in (*_FALLBACK_DEPTHS, None):
        extraction_stats = attempted_records.groupBy("file_name").agg(
            F.min(_recency_key()).alias("tried"), F.count("extraction_method")
        )
        missing_payloads = (
            extraction_stats.toDF("file_name", "tried", "n_payloads")
            .filter("n_payloads = 0")
            .drop("n_payloads")
        )
        missing_payloads, metrics = broadcast_and_measure(
            missing_payloads, "lacking", n=F.count("*")
        )
        if not metrics["n"]:
            break
        older_pages = (
            lookup_join(candidate_pages, missing_payloads, ["file_name"])
            .filter(_recency_key() < F.col("tried"))
            .drop("tried")
        )
        # Materialize this small subset on the first pass so that later passes do not rescan the full response log.
        candidate_pages = (
            older_pages if fallback_batches else materialize(older_pages, "older")
        )
        attempted_records = _extract_records(
            top_n_per_key(
                candidate_pages, ["file_name"], [_recency_key().desc()], depth
            )
            if depth
            else candidate_pages
        )
        fallback_batches.append(attempted_records)
    return fallback_batches


def _extract_records(pages: DataFrame, *extra_columns: str) -> DataFrame:
    return materialize(
        raw_records(pages, DEFAULT_SOURCE, "file_name", *extra_columns), "records"
    )


def _recency_key() -> Column:
    return F.struct("fetched_at", "seq")
