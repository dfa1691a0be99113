"""Shared corpus fixtures for the text operator tests."""

import pytest

from whistlebook.llm.corpus import read_table


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(spark, corpus_dir):
    return read_table(spark, corpus_dir, "documents")
