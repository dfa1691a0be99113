"""Helpers for generating synthetic text and small tables of edge cases that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whistlebook.llm.crosscheck import statement
from whistlebook.sources.constants import create_literal_df

_SYLLABLES = "an ber cal den el for gil hon in jo ker lo men nor os pel ra sin tor ul ven é".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc votes kept n_words count digest buckets node root circle key segment term label start end text_hash gram "
    "family id sample found part position content payload response _place"
).split()


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate text from synthetic words, with three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 2, 3))))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def generate_random_texts(
    parts: Iterable[str], count: int, max_parts: int, seed: int = 0
) -> list[str]:
    """Generate `count` strings, each concatenating up to `max_parts` randomly chosen parts."""
    rng, parts = random.Random(seed), list(parts)
    return [
        "".join(rng.choices(parts, k=rng.randint(0, max_parts))) for _ in range(count)
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs, with extra conflicting columns."""
    return with_conflicting_columns(
        create_literal_df(spark, list(rows), "doc_id bigint, text string")
    )


def write_tables(folder, **tables: DataFrame) -> str:
    """Write each input table as Parquet under `folder` and return the folder path."""
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def run_reference_on_tables(name: str, **tables: DataFrame) -> pa.Table:
    """Run the DuckDB reference query `name` against the given tables."""
    with duckdb.connect(config={"threads": 2, "temp_directory": ""}) as connection:
        for table_name, df in tables.items():
            connection.register(table_name, df.toArrow())
        return connection.sql(statement(name)).to_arrow_table()
