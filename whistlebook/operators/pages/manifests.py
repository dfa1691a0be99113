"""Parse and validate the manually maintained manifests of matches to ingest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whistlebook.functions.json_text import is_json, json_type, get_string_member
from whistlebook.functions.nested import pushdown_barrier, inline_structs, struct_of
from whistlebook.operators.generic.skew import lookup_join


class InvalidManifestError(ValueError):
    """Raised when a manifest entry has no URL."""


def normalize_manifest(
    entries: DataFrame, strict: bool = False, extra_members: Sequence[str] = ()
) -> DataFrame:
    """Normalize each entry, a URL string or a JSON object, to `slug` and `url`. The slug defaults to the URL.

    An entry without a URL has `is_valid` set to false, or raises `InvalidManifestError` in strict mode.
    `extra_members` lists additional JSON string members to return as columns.
    """
    if strict and (
        invalid_entry := find_invalid_entries(entries).orderBy("entry_id").first()
    ):
        raise InvalidManifestError(
            f"Entry {invalid_entry.entry_id} of {invalid_entry.manifest} has no URL: {invalid_entry.entry_json}"
        )
    has_url = F.col("url").isNotNull()
    return _with_entry_fields(entries, "slug", *extra_members).select(
        "entry_id",
        "manifest",
        F.when(has_url, F.coalesce(F.nullif("slug", F.lit("")), "url")).alias("slug"),
        "url",
        has_url.alias("is_valid"),
        *extra_members,
    )


def find_invalid_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that have no URL, with their raw JSON."""
    return (
        _with_entry_fields(entries)
        .filter(F.col("url").isNull())
        .select("manifest", "entry_id", "entry_json")
    )


def filter_valid_manifests(entries: DataFrame, invalid_entries: DataFrame) -> DataFrame:
    """Drop every manifest that appears in `invalid_entries`, since one bad entry makes the rest unreliable."""
    return lookup_join(
        entries, invalid_entries.select("manifest").distinct(), ["manifest"], "anti"
    )


def _with_entry_fields(entries: DataFrame, *member_names: str) -> DataFrame:
    """Add `url` (null if empty) and the string members in `member_names`. A plain string entry is treated as a URL."""
    entry_json = F.col("entry_json")
    entry = F.col("_entry")
    as_object = F.when(json_type(entry_json) == "object", entry_json).when(
        json_type(entry_json) == "string",
        F.concat(F.lit('{"url":'), entry_json, F.lit("}")),
    )
    members = {name: get_string_member(entry, name) for name in member_names}
    return entries.withColumn(
        "_entry", pushdown_barrier(F.when(is_json(entry_json), as_object))
    ).select(
        *entries.columns,
        inline_structs(
            [
                struct_of(
                    url=F.nullif(get_string_member(entry, "url"), F.lit("")), **members
                )
            ]
        ),
    )
