"""Point lookups on large Parquet tables without a full scan.

The writer adds a Bloom filter on the key columns to each row group. The reader pushes down a filter on the requested
keys, so Parquet can skip row groups that contain none of them.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.functions.sql import literal

# At the maximum number of keys, a lookup has a false positive rate of about 2% per row group.
_MAX_FILTER_KEYS = 2000
_BLOOM_FILTER_FPP = 1e-5


def get_bloom_filter_options(columns: Iterable[str]) -> dict[str, str]:
    """Return Parquet writer options that enable adaptively sized Bloom filters on `columns`."""
    column_options = {
        "enabled": "true",
        "fpp": str(_BLOOM_FILTER_FPP),
        "candidates.number": "12",
    }
    options = {
        f"{name}#{column}": value
        for column in columns
        for name, value in column_options.items()
    }
    options |= {"adaptive.enabled": "true", "max.bytes": str(4 << 20)}
    return {f"parquet.bloom.filter.{name}": value for name, value in options.items()}


def build_pushdown_filter(
    df: DataFrame, column: str, most_keys: int = _MAX_FILTER_KEYS
) -> Column:
    """Build a pushdown predicate that matches at least the values of the string `column` in `df`.

    Use it to prefilter a join with `df`, not to replace it: above `most_keys` distinct values, it is always true.
    """
    keys = [key for (key,) in df.select(column).distinct().take(most_keys + 1)]
    return F.lit(True) if len(keys) > most_keys else null_safe_isin(column, keys)


def null_safe_isin(column: str, values: Collection[str | None]) -> Column:
    """Build an IN predicate for a string column that also matches nulls if `values` contains None."""
    in_list = ", ".join(literal(value) for value in values if value is not None)
    predicates = [f"{column} IN ({in_list})"] * bool(in_list) + [
        f"{column} IS NULL"
    ] * (None in values)
    return F.expr(" OR ".join(predicates) or "false")
