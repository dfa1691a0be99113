"""Corpus pipeline: quality filtering, deduplication, decontamination, secret masking and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except the
last preserves its input columns, regardless of their names. Texts are never truncated, and empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whistlebook.llm.corpus import (
    load_tokenizer,
    read_table,
    configure_arrow_batch_size,
)
from whistlebook.llm.decontamination import drop_contaminated
from whistlebook.llm.near_duplicates import drop_near_duplicates
from whistlebook.llm.quality import assess_quality
from whistlebook.llm.secret_scan import (
    generate_labelled_samples,
    mask_secrets,
    train_randomness_model,
)
from whistlebook.sources.scratch import new_scratch_path, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    configure_arrow_batch_size(spark)
    return assess_quality(docs).kept()


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping one row with the smallest id per group.

    Null and empty texts are all treated as duplicates of each other.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain ten consecutive words of a benchmark item, or the whole item if it is shorter.

    Rows with null or empty text never match and are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute `n_chars` if present (null for null text). No rows are dropped."""
    configure_arrow_batch_size(spark)
    masked_df = mask_secrets(
        docs, train_randomness_model(generate_labelled_samples(docs))
    )
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else masked_df
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, sampling a segmentation seeded by its id. Null text yields null ids."""
    return load_tokenizer(configure_arrow_batch_size(spark)).encode_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("secrets", hide_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each stage's output is written to Parquet and read by the next.

    A stage's intermediate tables are released as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
