"""Helpers for creating small DataFrames from literal rows."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from `rows`. Using Arrow embeds them in the query plan, so tasks need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame as a placeholder for a table that has not been written yet."""
    return create_literal_df(spark, [], schema)
