"""Exact prefix filtering that prunes candidate links between text clusters before any pairwise comparison.

A shingle is flagged `contested` if it occurs in more than one cluster. Each text's cross-cluster shingles are sorted
rarest first, and its suffix weight (`reach`) at a shingle is the fraction of its weight from that shingle onward. Two
texts with suffix weights s and t at their rarest shared shingle have a similarity of at most 1 / (1/s + 1/t - 1).

Texts therefore only need to be compared at shingles where this bound meets the threshold. Frequent shingles, such as
boilerplate, sort last, where the suffix weight is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from whistlebook.llm.probminhash import Shingles
from whistlebook.operators.generic.skew import broadcast_if_small, lookup_join
from whistlebook.sources.scratch import materialize

_ROUNDING_TOLERANCE = 1e-6


def bucket_by_rare_shingles(
    texts: DataFrame, shingle_width: int, threshold: float
) -> DataFrame:
    """Bucket rows of `node`, cluster `root` and `text` so that every potential cross-cluster match shares a bucket.

    A shingle's candidates go in the bucket (`circle`) keyed by the node with the highest suffix weight there, which is
    their most likely match. `is_rival` flags nodes that belong to a different cluster from that node.
    """
    min_similarity = threshold - _ROUNDING_TOLERANCE
    shingles = _normalised_shingle_weights(texts, shingle_width)
    stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), (F.min("root") < F.max("root")).alias("contested")
    )
    shared_shingles = broadcast_if_small(
        stats.filter("contested").drop("contested"), "contested"
    )

    frequency_window = Window.partitionBy("node").orderBy(F.desc("n"), "shingle")
    suffix_weight = F.sum("share").over(
        frequency_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    weighted = shingles.join(shared_shingles, "shingle").select(
        "shingle", "node", "root", suffix_weight.alias("reach")
    )
    prefixes = materialize(
        weighted.filter(F.col("reach") >= min_similarity), "prefixes"
    )

    anchors = prefixes.groupBy("shingle").agg(
        F.max(F.struct("reach", "node", "root")).alias("best")
    )
    with_anchor = lookup_join(prefixes, anchors, ["shingle"]).withColumn(
        "is_rival", F.col("root") != F.col("best.root")
    )
    other_max = (
        with_anchor.filter("is_rival")
        .groupBy("shingle")
        .agg(F.max("reach").alias("rival_reach"))
    )
    match_weight = F.when(F.col("is_rival"), F.col("best.reach")).otherwise(
        F.col("rival_reach")
    )
    candidates = lookup_join(with_anchor, other_max, ["shingle"]).filter(
        1 / F.col("reach") + 1 / match_weight - 1 <= 1 / min_similarity
    )
    return candidates.select(
        F.col("best.node").alias("circle"), "node", "is_rival"
    ).distinct()


def _normalised_shingle_weights(texts: DataFrame, shingle_width: int) -> DataFrame:
    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = Shingles.of(batch["text"], shingle_width)
            text_ids = shingles.owners()
            normalised_weights = (
                shingles.weights / np.bincount(text_ids, shingles.weights)[text_ids]
            )
            id_columns = {name: batch[name].take(text_ids) for name in ("node", "root")}
            yield pa.record_batch(
                id_columns
                | {
                    "shingle": shingles.hashes.view(np.int64),
                    "share": normalised_weights,
                }
            )

    return texts.mapInArrow(
        list_shingles, "node bigint, root bigint, shingle bigint, share double"
    )
