"""Extract embedded JSON from fetched pages and build raw records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.codes import DEFAULT_SOURCE
from whistlebook.functions import html
from whistlebook.functions.json_fields import Field, read_fields
from whistlebook.functions.json_text import is_json, json_type, object_keys
from whistlebook.functions.json_values import json_equals
from whistlebook.functions.nested import (
    pushdown_barrier,
    inline_structs,
    array_or_empty,
    struct_of,
)
from whistlebook.functions.text import safe_file_name
from whistlebook.operators.generic.skew import latest_per_key, split_by_key_uniqueness

# JSON path to the page data within the main script.
PAGE_DATA_PATH = "props.pageProps"

HTTP_OK = 200


def natural_key() -> Column:
    """Return a response's natural key: the requested slug, falling back to the URL."""
    return F.coalesce(F.nullif("slug", F.lit("")), "url")


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Remove duplicate deliveries from the response log.

    Duplicates are detected by `seq` alone. When there are few, only the affected rows go through deduplication.
    """
    unique, duplicates = split_by_key_uniqueness(responses, ["seq"])
    return unique.union(latest_per_key(duplicates, ["seq"]))


def with_embedded_json(df: DataFrame, page: Column) -> DataFrame:
    """Add the valid JSON blobs of each row's `page`, verbatim and without a shuffle.

    `next_data` is the first script with the main ID, regardless of type, with no fallback if it is invalid.
    `other_json_scripts` lists all other JSON-typed scripts in page order.
    """
    attributes = html.script_attributes("_pieces")
    scripts = df.withColumn(
        "_pieces", pushdown_barrier(html.extract_script_parts(page))
    ).withColumns(
        {
            "_bodies": html.script_bodies("_pieces"),
            "_has_json_type": F.transform(attributes, html.has_json_type),
            "_main_place": F.array_position(
                F.transform(attributes, html.has_main_id), True
            ).cast("int")
            - 1,
        }
    )

    def is_other_blob(body: Column, index: Column) -> Column:
        return (
            (index != F.col("_main_place"))
            & F.get("_has_json_type", index)
            & is_json(body)
        )

    main_script = F.get("_bodies", "_main_place")
    blobs = struct_of(
        next_data=F.when(is_json(main_script), main_script),
        other_json_scripts=array_or_empty(F.filter("_bodies", is_other_blob)),
    )
    return scripts.select(*df.columns, inline_structs([blobs]))


def with_page_fields(
    df: DataFrame, fields: Mapping[str, Field], page: Column | None = None
) -> DataFrame:
    """Replace the `html` column with `fields` of the page data, parsed directly from the main script.

    By default only successful responses are parsed. The values then match those read from the raw record, but take
    one parse instead of two.
    """
    script = html.extract_main_script(_successful_page() if page is None else page)
    return read_fields(df.withColumn("html", script), "html", PAGE_DATA_PATH, fields)


def extract_embedded_json(responses: DataFrame) -> DataFrame:
    """Return one row per valid JSON blob in each response, regardless of HTTP status."""
    return with_embedded_json(deduplicate_responses(responses), F.col("html")).select(
        "seq", F.inline(_json_blob_array())
    )


def profile_payload_keys(responses: DataFrame) -> DataFrame:
    """Return each blob's JSON type and sorted top-level keys. A response with no blobs gets one row named `none`."""
    blobs = with_embedded_json(responses, F.col("html")).select(
        "seq", "url", F.inline_outer(_json_blob_array())
    )
    return blobs.select(
        "seq",
        "url",
        F.coalesce("blob_name", F.lit("none")).alias("blob_name"),
        F.coalesce("blob_index", F.lit(0)).alias("blob_index"),
        json_type(F.col("body")).alias("json_type"),
        F.array_join(F.sort_array(F.array_distinct(object_keys("body"))), ",").alias(
            "top_keys"
        ),
    ).distinct()


def raw_records(
    responses: DataFrame, source: str = DEFAULT_SOURCE, *extra_cols: str
) -> DataFrame:
    """Map each response to a raw record, passing `extra_cols` through. Supports batch and streaming input.

    Network failures keep their error and have no HTML. All other responses keep their HTML, and successful ones also
    get a payload: a JSON object of the extracted blobs, or null if there are none.
    """
    has_response = F.col("http_status").isNotNull()
    payload, method = _payload_and_method()
    return with_embedded_json(responses, _successful_page()).select(
        *extra_cols,
        "seq",
        F.lit(source).alias("fuente"),
        natural_key().alias("partido_natural_key"),
        F.col("url").alias("source_url"),
        "fetched_at",
        "http_status",
        F.when(has_response, F.col("html")).alias("raw_html"),
        payload.alias("payload_json"),
        method.alias("extraction_method"),
        F.when(~has_response, F.col("error")).alias("error"),
    )


def build_raw_records(responses: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Build one raw record per deduplicated response."""
    return raw_records(deduplicate_responses(responses), source)


def reextract_payloads(raw: DataFrame) -> DataFrame:
    """Recompute each raw record's payload and extraction method from its stored HTML, without a shuffle.

    Adds an `outcome` column. Rows without a successful page are `kept` unchanged. Otherwise the outcome compares the
    old and new payloads as JSON values: `same`, `changed`, `gained`, `lost`, or `no_json` if both are null.
    """
    page = F.when(F.col("http_status") == HTTP_OK, F.col("raw_html"))
    stored_payload, (payload, method) = F.col("payload_json"), _payload_and_method()
    outcome = (
        F.when(page.isNull(), "kept")
        .when(
            stored_payload.isNull(),
            F.when(method.isNull(), "no_json").otherwise("gained"),
        )
        .when(method.isNull(), "lost")
        .when(json_equals(stored_payload, payload), "same")
        .otherwise("changed")
    )
    updates = {"payload_json": payload, "extraction_method": method}
    updates = {
        name: F.when(page.isNull(), F.col(name)).otherwise(value)
        for name, value in updates.items()
    }
    return (
        with_embedded_json(raw, page)
        .withColumns({"outcome": outcome, **updates})
        .select(*raw.columns, "outcome")
    )


def export_files(records: DataFrame) -> DataFrame:
    """Return the files to export from raw records: the latest page and payload per source and sanitized file name."""
    return _latest_files(_with_file_name(records)).drop("fetched_at")


def export_stored_files(records: DataFrame) -> DataFrame:
    """Like `export_files`, for a raw table with few file name collisions. Uniquely named pages are not shuffled."""
    unique, duplicates = split_by_key_uniqueness(
        _with_file_name(records), ["fuente", "file_name"]
    )
    return export_unique_files(unique).union(
        _latest_files(duplicates).drop("fetched_at")
    )


def export_unique_files(named_records: DataFrame, *extra_cols: str) -> DataFrame:
    """Like `export_files`, for records that already have a collision-free `file_name`. Passes `extra_cols` through."""
    return _candidate_files(named_records, *extra_cols).drop("fetched_at")


def _payload_and_method() -> tuple[Column, Column]:
    """Derive the payload and extraction method from the `with_embedded_json` columns; both are null without blobs."""
    has_others = F.size("other_json_scripts") > 0
    method = F.when(F.col("next_data").isNotNull(), "next_data").when(
        has_others, "other_json_scripts"
    )
    main_entry = F.concat(F.lit('"next_data":'), "next_data")
    others_entry = F.concat(
        F.lit('"other_json_scripts":['),
        F.array_join("other_json_scripts", ","),
        F.lit("]"),
    )
    payload = F.concat(
        F.lit("{"),
        F.concat_ws(",", main_entry, F.when(has_others, others_entry)),
        F.lit("}"),
    )
    return F.when(method.isNotNull(), payload), method


def _with_file_name(records: DataFrame) -> DataFrame:
    return records.withColumn("file_name", safe_file_name("partido_natural_key"))


def _candidate_files(named_records: DataFrame, *extra_cols: str) -> DataFrame:
    files = named_records.unpivot(
        [
            "fuente",
            "file_name",
            "seq",
            "fetched_at",
            "partido_natural_key",
            *extra_cols,
        ],
        [F.col("raw_html").alias("html"), F.col("payload_json").alias("json")],
        "kind",
        "content",
    )
    return files.filter(F.col("content").isNotNull())


def _latest_files(named_records: DataFrame) -> DataFrame:
    return latest_per_key(
        _candidate_files(named_records), ["kind", "fuente", "file_name"]
    )


def _successful_page() -> Column:
    """Return the HTML of successful responses only. Error pages can contain JSON too, but never yield a payload."""
    return F.when(F.col("http_status") == HTTP_OK, F.col("html"))


def _json_blob_array() -> Column:
    """Combine the `with_embedded_json` columns into one array of named, indexed blobs."""

    def index_blobs(name: str, bodies: Column) -> Column:
        return F.transform(
            bodies,
            lambda body, index: struct_of(
                blob_name=F.lit(name), blob_index=index, body=body
            ),
        )

    return F.concat(
        index_blobs("next_data", F.array_compact(F.array("next_data"))),
        index_blobs("other_json_scripts", F.col("other_json_scripts")),
    )
