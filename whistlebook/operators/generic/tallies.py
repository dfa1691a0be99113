"""Update stored counts incrementally by applying deltas instead of recomputing them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whistlebook.operators.generic.skew import lookup_join


def net_counts(
    key: Sequence[str], added: DataFrame, removed: DataFrame | None = None
) -> DataFrame:
    """Return the sum of `added` minus the sum of `removed` per key. Every non-key column of `added` is a count."""
    count_cols = [name for name in added.columns if name not in key]
    if removed is not None:
        added = added.unionByName(
            removed.select(*key, *(F.negative(name).alias(name) for name in count_cols))
        )
    return added.groupBy(*key).agg(*(F.sum(name).alias(name) for name in count_cols))


def apply_count_deltas(
    stored: DataFrame, key: Sequence[str], deltas: DataFrame
) -> DataFrame:
    """Return updated counts for the keys in `deltas`, which has one row per key, as produced by `net_counts`."""
    count_cols = [name for name in deltas.columns if name not in key]
    previous_counts = stored.select(*key, F.struct(*count_cols).alias("before"))
    return lookup_join(deltas, previous_counts, key, "left").select(
        *key,
        *(
            (F.col(name) + F.coalesce(f"before.{name}", F.lit(0))).alias(name)
            for name in count_cols
        ),
    )
