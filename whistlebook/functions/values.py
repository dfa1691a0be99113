"""Key, label and date expressions shared by all tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def surrogate_key(column: str) -> Column:
    """Return the MD5 hash of a natural key cast to string, so surrogate keys never require a lookup."""
    return F.md5(as_text(column))


def as_text(column: str) -> Column:
    """Cast a column to string, with numbers in decimal."""
    return F.expr(f"CAST(`{column}` AS string)")


def code_to_label(
    code: Column | str, labels: Mapping[str, str] | Mapping[int, str]
) -> Column:
    """Look up `code` in `labels`; null for an unknown code."""
    return F.try_element_at(
        F.create_map(*(F.lit(part) for entry in labels.items() for part in entry)), code
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def is_in_season(date: Column, season_code: Column) -> Column:
    """Check whether a date falls in the season's start year or the following year; null if either input is unknown."""
    return season_code.try_cast("bigint").between(F.year(date) - 1, F.year(date))


def season_label(season_code: Column) -> Column:
    """Format a season code, e.g. 2025 as 2025-26 and 1999 as 1999-00; null if the code is not an integer."""
    next_year = (F.pmod(season_code.try_cast("bigint"), 100) + 1) % 100
    return F.concat(season_code, F.lit("-"), F.lpad(next_year.cast("string"), 2, "0"))
