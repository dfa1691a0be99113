"""Skew-resistant ordered window operations. A plain window would send all rows of a hot key to a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from whistlebook.operators.generic.skew import lookup_join
from whistlebook.session import get_shuffle_partitions
from whistlebook.sources.scratch import materialize

_ROWS_PER_BLOCK = 250
_ID_BUCKETS = 4096


def running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each of the non-null `amounts`.

    Rows are range-partitioned evenly, so a large group spans many partitions. Each computes a local cumulative sum
    and adds the group's total from earlier partitions as an offset. `order` must be unique within a group.
    """
    partitioned = rows.repartitionByRange(*group, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Range boundaries come from a random sample; materialize so both consumers below see the same partitions.
    materialized = materialize(partitioned, "slices")
    partition_key = ["_slice", *group]
    offset_cols = {name: f"_carried_{name}" for name in amounts}

    # This window sees one row per range partition of a group, regardless of the group's size.
    offset_window = (
        Window.partitionBy(*group)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        materialized.groupBy(*partition_key)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *partition_key,
            *(
                F.sum(name).over(offset_window).alias(offset)
                for name, offset in offset_cols.items()
            ),
        )
        .dropna(subset=list(offset_cols.values()))
    )

    local_window = (
        Window.partitionBy(*partition_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    repartitioned = materialized.repartitionById(
        get_shuffle_partitions(rows.sparkSession), "_slice"
    )
    local_totals = repartitioned.withColumns(
        {name: F.sum(amount).over(local_window) for name, amount in amounts.items()}
    )
    # Only a partition's first group can continue from an earlier one, so `offsets` has fewer rows than partitions.
    return (
        lookup_join(local_totals, F.broadcast(offsets), partition_key, "left")
        .withColumns(
            {
                name: F.col(name) + F.coalesce(offset, F.lit(0))
                for name, offset in offset_cols.items()
            }
        )
        .drop("_slice", *offset_cols.values())
    )


def with_row_number(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add `output_col`, a 1-based row number within each group, sorted by `order`."""
    return running_totals(rows, group, order, {output_col: F.lit(1)})


def fill_missing_ids(
    rows: DataFrame, id_col: str, key: Sequence[str], taken: DataFrame | int
) -> DataFrame:
    """Fill nulls in `id_col` with unique surrogate IDs greater than any in that column of `taken`.

    Rows are hashed into buckets by their unique `key`, and each bucket assigns IDs with a stride of the bucket count.
    Tasks therefore need no coordination, gaps stay small, and IDs are deterministic across task retries.
    If the maximum ID is already known, pass it as `taken` to avoid a scan.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(_ID_BUCKETS))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(F.isnotnull(id_col), *key))
        .cast("bigint")
    )
    max_id = (
        F.lit(taken).cast("bigint")
        if isinstance(taken, int)
        else taken.agg(F.max(id_col)).scalar()
    )
    return rows.withColumn(
        id_col,
        F.coalesce(
            id_col, F.zeroifnull(max_id) + 1 + (row_number - 1) * _ID_BUCKETS + bucket
        ),
    )


def with_lookback_columns(
    rows: DataFrame,
    group: Sequence[str],
    row_number_col: str,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    rows_per_block: int = _ROWS_PER_BLOCK,
) -> DataFrame:
    """Add window columns that read at most `lookback` preceding rows of the group, numbered by `row_number_col`.

    Groups are split into blocks, each overlapping the previous block by `lookback` rows.
    """
    block_size = max(rows_per_block, lookback)
    own_block = F.floor(F.col(row_number_col) / block_size)
    last_block = F.floor((F.col(row_number_col) + lookback) / block_size)
    return (
        rows.withColumn("_block", F.explode(F.sequence(own_block, last_block)))
        .withColumns(
            dict(
                build_columns(
                    Window.partitionBy(*group, "_block").orderBy(row_number_col)
                )
            )
        )
        .filter(F.col("_block") == own_block)
        .drop("_block")
    )
