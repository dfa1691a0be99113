"""Skew-resistant top-N selection and joins.

Hot keys are common here: a final is polled thousands of times, all unnamed referees share one placeholder, and
there are only a handful of seasons.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whistlebook.sources.scratch import materialize_with_metrics

# Maximum size of a broadcast table, estimated as the length of its rows as strings plus a per-row memory overhead.
BROADCAST_LIMIT = "spark.whistlebook.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 << 20
_ROW_OVERHEAD_BYTES = 32


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], limit: int = 1
) -> DataFrame:
    """Return the first `limit` rows per key. Spark applies the limit map-side, before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= limit)
        .drop("_place")
    )


def latest_per_key(
    fetches: DataFrame, key: Sequence[str], arrival: str = "seq"
) -> DataFrame:
    """Return the row with the latest `fetched_at` per key, breaking ties by the highest `arrival` value."""
    return top_n_per_key(fetches, key, [F.desc("fetched_at"), F.desc(arrival)])


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup`, which has few rows per key, using null-safe equality.

    Spark broadcasts the lookup if it is small; otherwise adaptive query execution splits the skewed partitions. That
    requires a dedicated shuffle on both sides of the join, which an aggregated lookup would skip because it is already
    partitioned by the join key. A null-safe join partitions differently, so it always gets that shuffle.
    """
    renames = {name: f"_lookup_{name}" for name in key}
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in renames.items()
    ]
    return df.join(lookup.withColumnsRenamed(renames), join_condition, how).drop(
        *renames.values()
    )


def broadcast_if_small(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` and add a broadcast hint if its size is within the `BROADCAST_LIMIT` setting.

    Use this for keys that filter a table of pages or text, which is far more expensive to shuffle than Spark's own
    threshold assumes. Larger tables are returned without the hint and fall back to a shuffle join.
    """
    return broadcast_and_measure(df, label)[0]


def broadcast_and_measure(
    df: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `broadcast_if_small`, but also return `is_small` and the `aggregates`, computed in the same pass."""
    size_bytes = F.sum(
        F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    )
    materialized, metrics = materialize_with_metrics(
        df, label, _size=size_bytes, **aggregates
    )
    is_small = (metrics.pop("_size") or 0) <= _broadcast_limit(df)
    return F.broadcast(materialized) if is_small else materialized, metrics | {
        "is_small": is_small
    }


def can_broadcast(df: DataFrame, n_rows: int, row_bytes: int = 0) -> bool:
    """Return whether `n_rows` rows of roughly `row_bytes` each fit within the `BROADCAST_LIMIT` setting."""
    return n_rows * (row_bytes + _ROW_OVERHEAD_BYTES) <= _broadcast_limit(df)


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, n_keys: int, key_col: str
) -> DataFrame:
    """Prefilter `df` by the hashes of `keys`. False positives are possible, so an exact join is still required.

    Only a four-byte hash per key passes through the driver. If even those exceed the limit, all rows are returned.
    """
    if not can_broadcast(keys, n_keys):
        return df
    return df.join(
        F.broadcast(keys.select(F.hash(key_col).alias("_hash"))),
        F.hash(key_col) == F.col("_hash"),
        "semi",
    )


def split_by_key_uniqueness(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key is known to be unique and potential duplicates, shuffling only the keys.

    Use this before deduplicating wide rows with few duplicates. If the duplicate keys are too large to broadcast, all
    rows are treated as potential duplicates, because the joins to split them would cost more than the deduplication.
    """
    duplicate_keys, metrics = broadcast_and_measure(
        df.groupBy(*key).count().filter("count > 1").select(*key), "repeated"
    )
    if not metrics["is_small"]:
        return df.limit(0), df
    return lookup_join(df, duplicate_keys, key, "anti"), lookup_join(
        df, duplicate_keys, key, "semi"
    )


def _broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_LIMIT, str(_DEFAULT_BROADCAST_LIMIT)))
