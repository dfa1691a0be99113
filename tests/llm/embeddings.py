"""Builders for small embedding tables and the edge-case rows that every embedding operator must handle."""

from __future__ import annotations

from collections.abc import Iterable
from math import inf, nan

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whistlebook.sources.constants import create_literal_df

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "x pos col n lot key vector cluster distance count length kind cells deviation component inertia".split()


def make_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "double"
) -> DataFrame:
    """Build a two-partition DataFrame from (id, vector) pairs, with extra columns to test for name collisions."""
    df = create_literal_df(
        spark, list(rows), f"vec_id bigint, embedding array<{element_type}>"
    )
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, F.lit("extra"))).coalesce(
        2
    )


def make_invalid_vector_rows(dimension: int) -> list[tuple]:
    """Build rows whose vectors are null, empty, the wrong length, or contain a null, non-finite or huge value."""
    invalid_vectors = [
        [value, *[0.5] * (dimension - 1)] for value in (None, nan, inf, -inf, 1e30)
    ]
    return list(
        enumerate(
            [
                None,
                [],
                [0.5] * (dimension - 1),
                [0.5] * (dimension + 1),
                *invalid_vectors,
            ],
            9000,
        )
    )
