"""Read corpus tables, configure the session for long texts, and load tokenizers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from whistlebook.llm.byte_pairs import BytePairTokenizer
from whistlebook.llm.pieces import PieceTokenizer
from whistlebook.session import apply_tuning

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_TOKENIZER_MODEL = "piece_bpe_32k.model"
_BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"


def configure_arrow_batch_size(spark: SparkSession) -> SparkSession:
    """Limit the size of Arrow batches sent to Python workers, unless it is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")
    return apply_tuning(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<name>.parquet`, which may be a file or a directory."""
    return configure_arrow_batch_size(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def load_tokenizer(
    spark: SparkSession, model_file: str | None = None
) -> PieceTokenizer:
    """Load a tokenizer from a model file. Defaults to the 32,000-piece model in TOKENIZER_DIR."""
    return PieceTokenizer(
        spark, model_file or _resolve_tokenizer_path(_TOKENIZER_MODEL)
    )


def load_byte_pair_tokenizer(
    spark: SparkSession, ranks_file: str | None = None
) -> BytePairTokenizer:
    """Load a BPE tokenizer from a ranks file. Defaults to the 50,000-token vocabulary in TOKENIZER_DIR."""
    return BytePairTokenizer(
        spark, ranks_file or _resolve_tokenizer_path(_BYTE_PAIR_RANKS)
    )


def _resolve_tokenizer_path(name: str) -> str:
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {name}, or pass that file's path."
        )
    return os.path.join(tokenizer_dir, name)
