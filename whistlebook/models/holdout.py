"""Deterministic train/test split by match."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match ids are hashes, so the first hex digit selects a pseudorandom but stable 25% holdout.
_TEST_DIGITS = ["0", "1", "2", "3"]


def match_split() -> Column:
    """Return the `data_split` of a row's match: train or test."""
    return F.when(F.substring("partido_id", 1, 1).isin(_TEST_DIGITS), "test").otherwise(
        "train"
    )


def is_train() -> Column:
    """Return whether a row is in the training split."""
    return F.col("data_split") == "train"


def is_test() -> Column:
    """Return whether a row is in the test split."""
    return F.col("data_split") == "test"
