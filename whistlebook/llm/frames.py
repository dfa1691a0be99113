"""Spark SQL helpers shared by the corpus operators."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def nested_literal(value: object, data_type: str) -> Column:
    """Encode nested lists and dicts as a single literal. `lit` would build an expression for every element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows, evaluated entirely in the JVM."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def choose_by_hash(options: Column, *seed: Column | str) -> Column:
    """Select one element of a non-empty array by hashing `seed`."""
    return F.get(options, F.pmod(F.hash(*seed), F.size(options)))


def sample_training_docs(docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample about `sample_size` documents by hashing `doc_id`, or take all of them if there are fewer."""
    in_sample = F.pmod(F.xxhash64("doc_id"), F.lit(max(docs.count(), 1))) < sample_size
    return docs.filter(F.col("doc_id").isNotNull() & in_sample).select(
        "doc_id", text_or_empty("text").alias("text")
    )
