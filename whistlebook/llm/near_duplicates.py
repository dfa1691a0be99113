"""Near-duplicate document clustering with ProbMinHash, LSH banding, exact verification and connected components.

1. A single scan computes each document's digest and band hashes. Exact duplicates are reduced to the smallest id.
2. Buckets with the same smallest member are merged into a candidate group (the `circle` column), so documents that
   collide in thirty bands are verified once or a few times rather than thirty.
3. Groups are split into blocks of bounded size. A task verifies a block and emits at most one edge per member.
4. An oversized (multi-block) group may still have undetected edges between blocks. Its members are rebucketed by the
   rarest shingles they share with another class, and only where an exact similarity bound allows an edge. Pages built
   from the same template are pruned here, since their overlap with other classes is too small.
5. Members that still land in an oversized group are compared with every block of their original group, so no edge is
   missed. Only comparisons within the group's largest class are skipped.

The cost for groups of duplicates and templated pages is therefore linear in their size. Only texts made up almost
entirely of common passages reach the last step, which is also distributed over tasks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.llm.batches import mix64, slices_by_weight, iter_sorted_groups
from whistlebook.llm.frames import text_or_empty
from whistlebook.llm.probminhash import Shingles
from whistlebook.llm.rare_shingles import bucket_by_rare_shingles
from whistlebook.operators.generic.components import connected_groups
from whistlebook.operators.generic.skew import (
    broadcast_and_measure,
    broadcast_if_small,
    lookup_join,
)
from whistlebook.session import get_shuffle_partitions
from whistlebook.sources.scratch import materialize, materialize_with_metrics

# Sketch text in chunks small enough for the arrays to stay in the CPU cache.
_BYTES_PER_SKETCH = 1 << 19
_MEMBERS_PER_BLOCK = 500
_LOAD_TYPE = "decimal(7, 6)"


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Matching settings. Documents match if the probability Jaccard similarity of their shingles reaches `threshold`.

    With the default bands, the false negative rate at similarity 0.8 is three in a million. `block_bytes` and
    `links_per_task` bound per-task memory and never cause candidates to be dropped.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    block_bytes: int = 2 << 20
    links_per_task: int = 1_000_000


def near_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest id reachable through near or exact duplicates.

    Null text is treated as empty, and texts without words match only their exact duplicates. Rows that share an id are
    treated as copies of one document. A row with a null id matches nothing and has a null class. Texts are never
    truncated, the threshold is inclusive, no other columns are read, and empty input gives empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    digest = F.unhex(F.substring(F.sha2("text", 256), 1, 32)).alias("digest")
    sketches = materialize(
        texts.select(
            "doc_id", digest, _lsh_band_hashes("text", settings).alias("buckets")
        ),
        "sketches",
    )

    id_ranges = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    duplicates = lookup_join(
        sketches.select("doc_id", "digest"),
        id_ranges.filter("original < last"),
        ["digest"],
    )
    duplicates = (
        duplicates.filter("original < doc_id")
        .groupBy("doc_id")
        .agg(F.min("original").alias("original"))
    )
    duplicates = broadcast_if_small(duplicates, "copies")

    members, has_oversized = _with_block_metadata(
        _lsh_bucket_members(sketches.join(duplicates, "doc_id", "left_anti")),
        texts,
        settings,
    )
    classes = _connected_components(
        _verify(_assign_blocks(members), settings), settings
    )
    if has_oversized:
        classes = _merge_classes_across_blocks(
            members.filter("n_blocks > 1"), classes, settings
        )

    nodes = sketches.join(duplicates, "doc_id", "left").select(
        "doc_id", F.coalesce("original", "doc_id").alias("node")
    )
    labelled = lookup_join(nodes, classes, ["node"], "left")
    return labelled.select("doc_id", F.coalesce("root", "node").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Deduplicate `docs` to one row per class, the one with the smallest id. Rows with a null id are kept.

    Ties on id go to the row whose text sorts first. All input columns are preserved, regardless of their names.
    """
    classes = near_duplicate_classes(docs, settings).dropna().groupBy("doc_id")
    by_id = classes.agg(
        (F.min("class_id") < F.col("doc_id")).alias("goes"),
        F.count("*").alias("n_rows"),
    )
    affected, metrics = materialize_with_metrics(
        by_id.filter("goes OR n_rows > 1"), "affected", all_go=F.bool_and("goes")
    )
    deduplicated = docs.join(
        broadcast_if_small(affected.select("doc_id"), "ids"), "doc_id", "left_anti"
    )
    if metrics["all_go"] is False:
        repeated = docs.join(affected.filter("NOT goes"), "doc_id", "left_semi")
        rows = repeated.select("doc_id", F.struct("*").alias("row"))
        min_row = F.min_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
        deduplicated = deduplicated.union(
            rows.groupBy("doc_id").agg(min_row).select("row.*")
        )
    return deduplicated.select(*(f"`{name}`" for name in docs.columns))


def _lsh_band_hashes(text: str, settings: NearDuplicateConfig) -> Column:
    """Return one hash per band of the text's signature, or null for a text without words."""

    def hash_bands(texts: pa.Array) -> pa.Array:
        shingles = Shingles.of(texts, settings.shingle_words)
        signatures = shingles.signatures(settings.bands * settings.band_size)
        keys = np.tile(np.arange(settings.bands, dtype=np.uint64), len(texts))
        for band_row in signatures.reshape(-1, settings.band_size).T:
            keys = mix64(keys + band_row)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * settings.bands
        return pa.ListArray.from_arrays(
            offsets, keys.view(np.int64), mask=pa.array(np.diff(shingles.offsets) == 0)
        )

    @F.arrow_udf("array<bigint>")
    def band_keys(texts: pa.Array) -> pa.Array:
        chunks = slices_by_weight(
            pc.binary_length(texts).to_numpy() + 1000, _BYTES_PER_SKETCH
        )
        return pa.concat_arrays([hash_bands(texts[chunk]) for chunk in chunks])

    return band_keys(text)


def _lsh_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return each `node` in a multi-member bucket, with the bucket's smallest node as its group id, `circle`."""
    entries = sketches.dropna(subset="doc_id").select(
        F.col("doc_id").alias("node"), F.explode("buckets").alias("key")
    )
    buckets = entries.groupBy("key").agg(
        F.min("node").alias("circle"), F.max("node").alias("last")
    )
    shared_buckets = broadcast_if_small(
        buckets.filter("circle < last").drop("last"), "buckets"
    )
    return broadcast_if_small(
        entries.join(shared_buckets, "key").select("circle", "node").distinct(), "seats"
    )


def _with_block_metadata(
    memberships: DataFrame, texts: DataFrame, settings: NearDuplicateConfig
) -> tuple[DataFrame, bool]:
    """Add `text`, `load` and the group's `n_blocks` and `first_task`; also return whether any group is oversized.

    `load` is the fraction of a block that a member fills. Blocks of oversized groups are assigned to tasks round-robin.
    """
    load = F.least(
        F.greatest(
            F.octet_length("text") / settings.block_bytes, F.lit(1 / _MEMBERS_PER_BLOCK)
        ),
        F.lit(1),
    )
    member_texts = texts.withColumnRenamed("doc_id", "node").join(memberships, "node")
    members, metrics = materialize_with_metrics(
        member_texts.withColumn("load", load.cast(_LOAD_TYPE)),
        "members",
        n=F.count("*"),
    )
    if (metrics["n"] or 0) > memberships.count():
        # Blocks are assigned by id, so duplicate rows would all land in the same block and cause skew.
        members = materialize(members.distinct(), "members")
    oversized = (
        members.groupBy("circle")
        .agg(F.ceil(F.sum("load")).cast("int").alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    task_offsets = oversized.withColumn(
        "block", F.explode(F.sequence(F.lit(1), "n_blocks"))
    )
    task_offsets = (
        task_offsets.withColumn("first_task", F.monotonically_increasing_id())
        .filter("block = 1")
        .drop("block")
    )
    oversized, metrics = materialize_with_metrics(
        task_offsets, "crowded", n=F.count("*")
    )
    enriched = members.join(oversized, "circle", "left").fillna({"n_blocks": 1})
    return enriched.withColumn(
        "first_task", F.coalesce("first_task", F.hash("circle"))
    ), bool(metrics["n"])


def _merge_classes_across_blocks(
    oversized_members: DataFrame, classes: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Merge classes that are connected by edges between the blocks of oversized groups."""
    texts = (
        oversized_members.groupBy("node")
        .agg(F.min("text").alias("text"))
        .join(classes, "node", "left")
    )
    texts = materialize(
        texts.withColumn("root", F.coalesce("root", "node")), "crowded-texts"
    )
    memberships = bucket_by_rare_shingles(
        texts, settings.shingle_words, settings.threshold
    )
    memberships, metrics = broadcast_and_measure(memberships, "seats", n=F.count("*"))
    if not metrics["n"]:
        return classes

    members, has_oversized = _with_block_metadata(
        memberships, texts.select(F.col("node").alias("doc_id"), "text"), settings
    )
    candidates = members.filter("n_blocks = 1 OR is_rival OR node = circle")
    classes = _connected_components(
        classes.union(_verify(_assign_blocks(candidates), settings)), settings
    )
    if not has_oversized:
        return classes
    unresolved = oversized_members.join(
        members.filter("n_blocks > 1").select("node").distinct(), "node", "left_semi"
    )
    return _connected_components(
        classes.union(_verify(_assign_block_pairs(unresolved, classes), settings)),
        settings,
    )


def _hash_block_id(n_blocks: Column | str) -> Column:
    return F.pmod(F.hash("circle", "node"), n_blocks)


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to one block of its group, replicating the smallest member to all blocks to connect them."""
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    blocks = F.when(F.col("node") == F.col("circle"), all_blocks).otherwise(
        F.array(_hash_block_id("n_blocks"))
    )
    return members.select(
        "circle", F.explode(blocks).alias("block"), "first_task", "node", "text"
    )


def _assign_block_pairs(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Assign members to block pairs so that any two in a group are compared, unless both are in its largest class."""
    candidates = members.join(classes, "node", "left")
    candidates = materialize(
        candidates.withColumn("root", F.coalesce("root", "node")), "hopeful"
    )
    class_loads = candidates.groupBy("circle", "root").agg(F.sum("load").alias("load"))
    layout = class_loads.groupBy("circle").agg(
        F.max(F.struct("load", "root")).root.alias("largest"),
        F.ceil(F.sum("load") - F.max("load")).cast("int").alias("n_open"),
        F.ceil(F.max("load")).cast("int").alias("n_settled"),
    )
    outside_largest = F.col("root") != F.col("largest")
    n_open = F.col("n_open")
    n_total = F.col("n_open") + F.col("n_settled")
    own_block = F.when(outside_largest, _hash_block_id(n_open)).otherwise(
        n_open + _hash_block_id("n_settled")
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(outside_largest, n_total).otherwise(n_open) - 1
    )
    replicated = lookup_join(
        candidates, layout.filter(n_open > 0), ["circle"]
    ).withColumn("other", F.explode(other_blocks))
    pair_id = F.least(own_block, "other").cast("bigint") * n_total + F.greatest(
        own_block, "other"
    )
    return replicated.select(
        "circle", pair_id.alias("block"), "first_task", "node", "text"
    )


def _verify(seated: DataFrame, settings: NearDuplicateConfig) -> DataFrame:
    """Verify similarities within each block and return an edge from each matched `node` to its component's `root`."""

    def verify_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_batches in iter_sorted_groups(batches, ["circle", "block"]):
            block = pa.concat_batches(list(block_batches))
            nodes = block["node"].to_numpy()
            roots = nodes[
                Shingles.of(block["text"], settings.shingle_words).connect(
                    settings.threshold
                )
            ]
            if (has_edge := nodes != roots).any():
                yield pa.record_batch(
                    {"node": nodes[has_edge], "root": roots[has_edge]}
                )

    n_partitions = get_shuffle_partitions(seated.sparkSession)
    blocks = seated.repartitionById(
        n_partitions,
        F.pmod(F.col("first_task") + F.col("block"), n_partitions).cast("int"),
    )
    return blocks.sortWithinPartitions("circle", "block", "node").mapInArrow(
        verify_blocks, "node bigint, root bigint"
    )


def _connected_components(edges: DataFrame, settings: NearDuplicateConfig) -> DataFrame:
    """Return one row per `node` in `edges`, with the smallest node of its connected component as `root`.

    Each partition first contracts its edges locally, leaving only cross-partition paths to resolve.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [np.vstack([batch["node"], batch["root"]]) for batch in batches]
        if endpoints:
            nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes[_min_component_labels(node_indices.reshape(2, -1))],
                }
            )

    edges, metrics = materialize_with_metrics(edges, "links", n=F.count("*"))
    coalesced = edges.coalesce(ceil((metrics["n"] or 1) / settings.links_per_task))
    star_edges = materialize(
        coalesced.mapInArrow(contract_edges, edges.schema), "stars"
    )
    components = connected_groups(
        star_edges,
        "root",
        star_edges.select(F.col("root").alias("node"), F.col("node").alias("link")),
    )
    min_roots = components.groupBy("component").agg(F.min("root").alias("root"))
    return materialize(
        lookup_join(components.drop("root"), min_roots, ["component"])
        .drop("component")
        .distinct(),
        "roots",
    )


def _min_component_labels(edges: np.ndarray) -> np.ndarray:
    """Label nodes 0..n-1 with the smallest node in their connected component. `edges` holds one edge per column."""
    parents = np.arange(edges.max() + 1)
    while ((roots := parents[edges])[0] != roots[1]).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return parents
