"""Tests that matrices are stored losslessly in the narrowest dtype that fits their values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.embeddings import make_embeddings_df
from whistlebook.llm.vectors import RowBlocks, VectorSpace


@pytest.mark.parametrize(
    ("vector", "bytes_per_cell"),
    [
        ([999_900.0, 1_000_100.0], 1),
        ([-(2**60) - 100, -(2**60) + 101], 1),
        ([999_000, 1_001_000], 2),
        ([-1e9, 1e9 + 1], 4),
        ([0.5, -0.375], 4),
        ([0.1, 1e6], 8),
        ([1e-300, 2.0], 8),
        ([-1.7e308, 1.7e308], 8),
        ([-(2**62) - 1, 2**62 + 1], 8),
    ],
)
def test_values_round_trip_exactly(spark, vector, bytes_per_cell):
    element_type, dtype = (
        ("double", "float64") if isinstance(vector[0], float) else ("bigint", "int64")
    )
    matrix = RowBlocks.write(
        make_embeddings_df(spark, [(0, vector)], element_type),
        "embedding",
        VectorSpace(2, dtype),
    )
    assert matrix.total(lambda rows: rows.sum(axis=0)).tolist() == vector
    assert (
        matrix.blocks.agg(F.sum(F.octet_length("cells"))).first()[0]
        == 2 * bytes_per_cell
    )


def test_sums_blocks_with_mixed_offsets_and_dtypes_in_multiple_passes(spark):
    df = spark.range(0, 150_000, 1, 2).selectExpr(
        "array(id * (id DIV 50000), id DIV 100) AS vector"
    )
    matrix = RowBlocks.write(df, "vector", VectorSpace(2, "int64"))
    ids = np.arange(150_000)
    rows = np.column_stack([ids * (ids // 50_000), ids // 100])
    assert (
        matrix.total(lambda chunk: chunk.T @ chunk).tolist() == (rows.T @ rows).tolist()
    )
    assert matrix.blocks.select("kind").distinct().count() > 1
