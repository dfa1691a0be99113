"""Connected components of nodes linked directly or transitively by shared values."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.operators.generic.skew import lookup_join
from whistlebook.sources.scratch import materialize_with_metrics


def connected_groups(df: DataFrame, node_col: str, memberships: DataFrame) -> DataFrame:
    """Add a `component` column that labels each connected component with one of its `node_col` values.

    `memberships` has the columns `node` and `link`; nodes that share a link are connected. Node pairs are never
    generated, so the cost of a link is linear in its rows, even if a third of all nodes share it.

    Each iteration ranks the nodes by a newly salted hash, merges every node into the first-ranked node it shares a
    link with, and drops links that no longer connect distinct nodes. The graph shrinks by a constant factor each time,
    so even long chains converge in O(log n) iterations, and all but the first process a small residual graph.
    """
    mappings = []
    for salt in count():
        representatives = (
            memberships.groupBy("link")
            .agg(
                _min_by_salted_hash("node", salt).alias("head"),
                (F.min("node") != F.max("node")).alias("connects"),
            )
            .filter("connects")
            .drop("connects")
        )
        linked, metrics = materialize_with_metrics(
            lookup_join(memberships, representatives, ["link"]), "links", n=F.count("*")
        )
        if not metrics["n"]:
            break
        mapping = linked.groupBy("node").agg(
            _min_by_salted_hash("head", salt).alias("component")
        )
        mappings.append(mapping)
        memberships = (
            lookup_join(linked, mapping, ["node"])
            .select(F.col("component").alias("node"), "link")
            .distinct()
        )

    # Compose the mappings in reverse so every join but the last is only as large as that iteration's graph.
    resolved, *earlier_mappings = reversed(
        [df.withColumn("component", F.col(node_col)), *mappings]
    )
    for earlier_mapping in earlier_mappings:
        resolved = _relabel_components(earlier_mapping, resolved)
    return resolved


def _min_by_salted_hash(node_col: str, salt: int) -> Column:
    return F.min_by(node_col, F.struct(F.xxhash64(node_col, F.lit(salt)), node_col))


def _relabel_components(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel each row's `component` using `mapping`, leaving unmapped components unchanged."""
    joined = lookup_join(df, mapping.toDF("component", "_next"), ["component"], "left")
    return joined.withColumn("component", F.coalesce("_next", "component")).drop(
        "_next"
    )
