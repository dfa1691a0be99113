"""JSON string rewrites that work around limitations of Spark's parser. All functions take and return SQL expressions.

Parser options lift the limits on number length, string length and depth when reading or skipping. Two limits remain:
the parser rejects keys longer than 50,000 characters, and it cannot return a value as a string if it is nested more
than 1,000 levels deep. It also does not distinguish 7 from "7", or null from a missing key. These rewrites are slow
and intended only for the few documents that need them.
"""

from __future__ import annotations

from whistlebook.functions.sql import bound, literal

STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
MAX_KEY_LENGTH = 50_000

_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'

# Pattern and replacement that truncate keys to 1,000 characters and leave everything else, valid or not, unchanged.
KEY_TRUNCATION_RULE = (
    rf'("{_CHARACTER}{{0,1000}}+){_CHARACTER}*+("\s*+:)|({STRING_TOKEN}?)',
    "$1$2$3",
)

_UP_TO_A_BRACKET = rf'(?:[^"\[\]{{}}]++|{STRING_TOKEN})*+[\[\]{{}}]?'
_UP_TO_A_STRING_OR_NULL = (
    rf'\G((?:[^"n]++|{STRING_TOKEN}\s*+:)*+)(?:{STRING_TOKEN}|null)'
)


def truncate_long_keys(json_expr: str) -> str:
    """Build SQL that applies `KEY_TRUNCATION_RULE` to a string, which need not be valid JSON."""
    return (
        f"regexp_replace({json_expr}, {', '.join(map(literal, KEY_TRUNCATION_RULE))})"
    )


def limit_depth(json_expr: str, depth: int) -> str:
    """Build SQL that empties arrays and objects nested more than `depth` levels deep. Requires valid JSON.

    The string is split after each bracket. The depth at each split is a prefix sum, computed in O(log n) passes.
    """
    delta = "CASE WHEN right(piece, 1) IN ('[', '{') THEN 1 WHEN right(piece, 1) IN (']', '}') THEN -1 ELSE 0 END"
    scan_step = "transform(sums, (total, place) -> total + coalesce(get(sums, place - shiftleft(1, pass)), 0))"
    passes = "sequence(0, int(log2(size(pieces))))"
    depths = f"aggregate({passes}, transform(pieces, piece -> {delta}), (sums, pass) -> {scan_step})"
    retained = f"CASE WHEN reached - {delta} <= {depth} THEN piece WHEN reached <= {depth} THEN right(piece, 1) END"
    pruned = f"IF(size(pieces) > 2 * {depth}, zip_with(pieces, {depths}, (piece, reached) -> {retained}), pieces)"
    return bound(
        f"array_join({pruned}, '')",
        pieces=f"regexp_extract_all({json_expr}, {literal(_UP_TO_A_BRACKET)}, 0)",
    )


def json_shape(json_expr: str) -> str:
    """Build SQL that replaces every string value and null with an empty string. Requires valid JSON.

    Parsing the result alongside the original reveals each value's type: an empty value was a string or a null.
    """
    return (
        f"""regexp_replace({json_expr}, {literal(_UP_TO_A_STRING_OR_NULL)}, '$1""')"""
    )
