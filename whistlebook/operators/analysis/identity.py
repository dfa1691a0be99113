"""Entity resolution for matches stored under multiple keys and referees with multiple name spellings.

These jobs only report duplicate groups. They do not merge or delete records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.functions.text import normalize_name
from whistlebook.functions.values import surrogate_key
from whistlebook.operators.generic.components import connected_groups
from whistlebook.operators.generic.skew import lookup_join
from whistlebook.operators.warehouse.dimensions import referee_mentions
from whistlebook.operators.warehouse.staging import (
    parse_match_documents,
    pivot_officials,
)
from whistlebook.session import get_shuffle_partitions
from whistlebook.sources.schemas import RAW_KEY
from whistlebook.sources.scratch import materialize

_FIXTURE_KEY = (
    "jornada",
    "equipo_local_feed_id",
    "equipo_visitante_feed_id",
    "temporada_opta_id",
)

# Two raw rows refer to the same match if they are equal on all columns of any one of these keys.
_MATCH_LINK_COLUMNS = {
    "url": ("source_url",),
    "id": ("feed_match_id",),
    "fixture": _FIXTURE_KEY,
}


def match_identity_groups(raw: DataFrame) -> DataFrame:
    """Group raw rows from any source that share a URL, match id or full fixture key. Rows must have a unique `id`."""
    return keyed_identity_groups(raw).drop("group_key")


def keyed_identity_groups(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `match_identity_groups` plus `extra_columns` and each group's minimum natural key as `group_key`."""
    links = F.array_compact(
        F.array(
            *(
                _hash_link_key(F.lit(kind), *columns)
                for kind, columns in _MATCH_LINK_COLUMNS.items()
            )
        )
    )
    documents = parse_match_documents(raw, "feed_match_id", *_FIXTURE_KEY)
    rows = materialize(
        documents.select("id", *RAW_KEY, *extra_columns, links.alias("links")),
        "raw-links",
    )
    memberships = rows.select(
        F.col("id").alias("node"), F.explode("links").alias("link")
    )
    grouped = materialize(
        connected_groups(rows.drop("links"), "id", memberships), "raw-groups"
    )
    group_stats = grouped.groupBy("component").agg(
        F.min("id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.min("partido_natural_key").alias("group_key"),
    )
    return lookup_join(grouped, group_stats, ["component"]).drop("component")


def referee_name_groups(payloads: DataFrame) -> DataFrame:
    """Group spelling variants of referee names and propose the most frequent name in each group."""
    groups = referee_spellings(pivot_officials(payloads))
    return groups.select(surrogate_key("nombre_canonico").alias("arbitro_id"), "*")


def referee_spellings(matches: DataFrame) -> DataFrame:
    """Apply `group_spellings` to the main and video referees in `matches`."""
    return group_spellings(
        referee_mentions(matches)
        .groupBy("nombre_canonico")
        .agg(F.count("*").alias("n_mentions"))
    )


def group_spellings(names: DataFrame) -> DataFrame:
    """Add `proposed_name` and `group_size` to distinct names, given as `nombre_canonico` and `n_mentions`.

    Names are linked if their normalized forms are within edit distance 1, without pairwise comparison. This holds
    exactly when they share the prefix and suffix around a gap of zero or one character at some position. Each
    possible gap therefore yields a link key, about two per character.
    """
    normalized = materialize(
        names.withColumn("node", normalize_name("nombre_canonico")), "names"
    )
    prefix_len, gap_len = F.col("kept"), F.col("gap")
    # Each name explodes into dozens of link keys, so the partition count must not be based on the small input size.
    n_partitions = get_shuffle_partitions(names.sparkSession)
    memberships = (
        normalized.select("node")
        .repartition(n_partitions, "node")
        .distinct()
        .withColumn("kept", F.explode(F.sequence(F.lit(0), F.length("node"))))
        .withColumn("gap", F.explode(F.lit([0, 1])))
        .filter(prefix_len + gap_len <= F.length("node"))
        .select(
            "node",
            _hash_link_key(
                prefix_len,
                F.left("node", prefix_len),
                F.substr("node", prefix_len + gap_len + 1),
            ).alias("link"),
        )
    )
    grouped = materialize(
        connected_groups(normalized, "node", memberships), "name-groups"
    )
    top_name = F.min_by(
        "nombre_canonico", F.struct(F.negative("n_mentions"), "nombre_canonico")
    )
    group_stats = grouped.groupBy("component").agg(
        top_name.alias("proposed_name"), F.count("*").alias("group_size")
    )
    return lookup_join(grouped, group_stats, ["component"]).drop("node", "component")


def _hash_link_key(*parts: Column | str) -> Column:
    """Return a 16-byte MD5 digest of `parts`, or null if any part is null."""
    delimited_parts = (item for part in parts for item in (part, F.lit(" ")))
    return F.unhex(F.md5(F.concat(*delimited_parts)))
