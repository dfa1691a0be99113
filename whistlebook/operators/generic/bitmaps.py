"""Bitmap filters that select wide rows by an integer ID, such as a sequence number, without shuffling them.

Each bitmap row covers 64 consecutive IDs. Dense IDs take a few bits each, so the bitmap can be broadcast even when
the row keys are far too large. Sparse IDs take one row each. The filter is exact in both cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_bitmap(df: DataFrame, id_col: str, group_col: str | None = None) -> DataFrame:
    """Build a bitmap of the values in `id_col`, scoped to `group_col` if given."""
    group_cols = [F.col(group_col).alias("_group")] if group_col else []
    return df.groupBy(*group_cols, _word_index(id_col).alias("_word")).agg(
        F.bit_or(_bit_mask(id_col)).alias("_bits")
    )


def join_bitmap(
    df: DataFrame,
    bitmap: DataFrame,
    how: str,
    id_col: str,
    group_col: str | None = None,
) -> DataFrame:
    """Filter `df` by a bitmap from `build_bitmap`: a "semi" join keeps matching IDs, an "anti" join keeps the rest."""
    same_word = [
        _word_index(id_col) == F.col("_word"),
        *([F.col(group_col) == F.col("_group")] if group_col else []),
    ]
    return df.join(
        bitmap, [*same_word, F.col("_bits").bitwiseAND(_bit_mask(id_col)) != 0], how
    )


def _word_index(id_col: str) -> Column:
    return F.shiftright(id_col, 6)


def _bit_mask(id_col: str) -> Column:
    return F.expr(f"shiftleft(1L, int({id_col} & 63))")
