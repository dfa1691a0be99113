"""Column functions for parsing commentary text and for normalizing and matching names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Commentary patterns for a team mention, "Falta de Ana Gil (Norte)", and added time, "Se añaden 4 minutos".
_TEAM_MENTION = r"\(([^)]++)\)"
_ANNOUNCED_MINUTES = r"(?<![0-9])([0-9]++)\s++minuto"

# Patterns and placeholders for the variable parts of a comment template: teams, numbers and full names.
_WORDING_MASKS = (
    (r"\([^)]*+\)", "()"),
    (r"[0-9]++", "#"),
    (r"\p{Lu}(?<!\p{L}\p{Lu})\p{L}*+(?: \p{Lu}\p{L}*+)++", "@"),
)

# Spanish accented letters and their ASCII equivalents.
_ACCENTED = "áéíóúüñ"
_UNACCENTED = "aeiouun"

# Characters that some file systems reject, and a file name length that all of them accept.
_UNSAFE_IN_FILE_NAME = r"[^A-Za-z0-9_-]+"
_MAX_FILE_NAME_LENGTH = 150


def extract_team_mention(content: Column) -> Column:
    """Extract the first non-empty text in parentheses; null if there is none."""
    return F.get(F.regexp_extract_all(content, F.lit(_TEAM_MENTION), 1), 0)


def extract_announced_minutes(content: Column) -> Column:
    """Extract the first number of minutes announced in a comment; null if there is none."""
    return F.get(
        F.regexp_extract_all(content, F.lit(_ANNOUNCED_MINUTES), 1), 0
    ).try_cast("int")


def mention_matches(mention: Column, name: Column) -> Column:
    """Check whether `name` contains `mention`; false if either is null. Both must already be lowercase.

    In `mention`, `%` matches any sequence of characters and `_` matches a single character.
    """
    has_wildcard = mention.contains("%") | mention.contains("_")
    is_match = F.when(
        has_wildcard, F.rlike(name, _wildcard_to_regex(mention))
    ).otherwise(name.contains(mention))
    return F.coalesce(is_match, F.lit(False))


def mask_entities(content: Column) -> Column:
    """Replace the teams, numbers and full names in a comment with placeholders."""
    for pattern, placeholder in _WORDING_MASKS:
        content = F.regexp_replace(content, pattern, placeholder)
    return content


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, strip Spanish accents, and trim and collapse spaces."""
    return F.trim(
        F.regexp_replace(F.translate(F.lower(name), _ACCENTED, _UNACCENTED), " +", " ")
    )


def sorted_name_words(name: Column | str) -> Column:
    """Return the sorted words of a normalized name, so "GIL SOTO, Ana" and "Ana Gil Soto" compare equal."""
    return F.sort_array(F.array_remove(F.split(normalize_name(name), "[ ,]"), ""))


def safe_file_name(key: Column | str) -> Column:
    """Convert a key, which may be a full URL, to a portable file name."""
    sanitized = F.regexp_replace(key, _UNSAFE_IN_FILE_NAME, "-")
    return F.substring(F.btrim(sanitized, F.lit("-")), 1, _MAX_FILE_NAME_LENGTH)


def _wildcard_to_regex(mention: Column) -> Column:
    """Convert a wildcard mention to a regex whose atomic groups commit to the first match of each segment.

    `LIKE` is prone to catastrophic backtracking, so one malformed comment full of `%` could stall its task.
    """
    quoted = F.translate(F.regexp_replace(mention, "[^%_]+", r"\\Q$0\\E"), "_", ".")
    return F.concat(
        F.lit("(?s)^(?>.*?"),
        F.replace(quoted, F.lit("%"), F.lit(")(?>.*?")),
        F.lit(")"),
    )
