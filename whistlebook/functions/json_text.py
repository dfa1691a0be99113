"""Column functions for validating and inspecting JSON strings with an unknown schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from whistlebook.functions.json_rewrites import (
    MAX_KEY_LENGTH,
    KEY_TRUNCATION_RULE,
    STRING_TOKEN,
    limit_depth,
)
from whistlebook.functions.values import code_to_label

# Disable the non-standard JSON extensions Spark accepts by default, and lift its size and depth limits.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
STRICT_JSON_OPTIONS |= dict.fromkeys(
    ("maxNumLen", "maxNestingDepth", "maxStringLen"), str(2**31 - 1)
)

# Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is wrapped in a
# container ending with this arbitrary number, which stays in position only if the input is exactly one complete value.
SENTINEL = "730948551286394107"

_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_STRING_CONTENT = r'"((?:[^"\\]+|\\.)*+)"'


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one standard JSON value of any type.

    The parser skips the value, which validates it without copying it. Only a single value is valid both as an array
    element and as an object member; for objects, the first check is enough. Long inputs that fail are retried with
    their keys truncated.
    """

    def is_valid_wrapped(value: Column, prefix: str, suffix: str) -> Column:
        wrapped = F.concat(
            F.lit(f'{{"value":{prefix}'), value, F.lit(f'{suffix},"_seal":{SENTINEL}}}')
        )
        return F.from_json(wrapped, "_seal string", STRICT_JSON_OPTIONS)[
            "_seal"
        ].eqNullSafe(SENTINEL)

    array_json = F.concat(F.lit("["), text, F.lit(f',{{"_seal":{SENTINEL}}}]'))
    sentinels = F.from_json(
        array_json, "array<struct<_seal: string>>", STRICT_JSON_OPTIONS
    )["_seal"]
    is_object = F.slice(sentinels, 2, 2).eqNullSafe(F.lit([SENTINEL]))
    is_long = F.coalesce(F.octet_length(text) > MAX_KEY_LENGTH, F.lit(False))
    truncated = F.when(is_long, F.regexp_replace(text, *KEY_TRUNCATION_RULE)).otherwise(
        text
    )
    starts_with_brace = text.startswith("{")
    fast_path = F.when(starts_with_brace & is_object, True).when(
        starts_with_brace & ~is_long, False
    )
    return fast_path.otherwise(
        is_valid_wrapped(truncated, "", "") & is_valid_wrapped(truncated, "[", "]")
    )


def json_type(text: Column) -> Column:
    """Return the type of the valid JSON value in `text`: object, array, string, number, boolean or null."""
    first_char = F.regexp_extract(text, r"\S", 0)
    return F.coalesce(
        code_to_label(first_char, _TYPE_BY_FIRST_CHARACTER),
        F.when(text.isNotNull(), "number"),
    )


def object_keys(column: str) -> Column:
    """Return the decoded top-level keys of a valid JSON column, in order; null unless the value is an object.

    `json_object_keys` fails beyond the parser's default limits, in which case the keys are extracted with a regex.
    """
    top_level = F.when(
        json_type(F.col(column)) == "object", F.expr(limit_depth(column, 1))
    )
    keys = F.regexp_extract_all(
        top_level, F.lit(rf"({STRING_TOKEN})\s*+:\s*+(?:{STRING_TOKEN})?"), 1
    )
    keys_json = F.concat(F.lit("["), F.array_join(keys, ","), F.lit("]"))
    return F.coalesce(
        F.json_object_keys(column),
        F.from_json(keys_json, "array<string>", STRICT_JSON_OPTIONS),
    )


def get_string_member(text: Column, key: str) -> Column:
    """Return the value of `key` in the JSON object `text` if it is a JSON string, otherwise null.

    Spark does not distinguish 7 from "7", so every string is prefixed with `~` before parsing.
    """
    prefixed_json = F.regexp_replace(
        F.regexp_replace(text, *KEY_TRUNCATION_RULE), _STRING_CONTENT, '"~$1"'
    )
    value = F.from_json(prefixed_json, f"`~{key}` string", STRICT_JSON_OPTIONS)[
        f"~{key}"
    ]
    prefixed_value = F.get(F.filter(F.array(value), lambda x: x.startswith("~")), 0)
    return F.substr(prefixed_value, F.lit(2))
