"""Extract script elements from HTML pages with regular expressions.

The patterns scan from the start of the page like a browser's tokenizer, skipping comments, other tags with their
quoted attributes, and raw text elements. They never backtrack, so scan time is linear in the page length.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The id of the script that embeds the page data, and the MIME type of the site's other JSON scripts.
MAIN_SCRIPT_ID = "__NEXT_DATA__"
JSON_SCRIPT_TYPE = "application/json"

# Elements whose content is treated as raw text and is not parsed for tags.
_RAW_TEXT_ELEMENTS = ("script", "style", "title", "textarea")

_NAME_END = r"(?=[\s/>])"
_VALUE = r"""(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_ATTRIBUTES = rf"(?:[^>=]+|=\s*+{_VALUE})*+"
_COMMENT = r"<!--(?:-?>|(?:[^-]+|-(?!->))*+)"


def _opening_tag_pattern(tag: str) -> str:
    return rf"<(?i:{tag}){_NAME_END}"


def _content_pattern(tag: str) -> str:
    return rf"(?:[^<]+|<(?!/(?i:{tag}){_NAME_END}))*+"


def _attribute_pattern(name: str, value: str) -> str:
    """Build a regex that matches from the end of a tag name if the tag's first `name` attribute equals `value`."""
    other_attribute = rf"(?!(?i:{name})(?![^\s/=>]))[^\s/=>]++(?:\s*+=\s*+{_VALUE})?+"
    escaped_value = re.escape(value)
    return rf"""(?:[\s/]++|{other_attribute})*+(?i:{name})\s*+=\s*+(?:"{escaped_value}"|'{escaped_value}'|{escaped_value}(?![^\s>]))"""


def _up_to_script_pattern(condition: str = "") -> str:
    """Build a regex that consumes everything up to and including the next script tag name followed by `condition`."""
    script = _opening_tag_pattern("script")
    text_elements = "|".join(
        rf"{_opening_tag_pattern(tag)}{_ATTRIBUTES}>{_content_pattern(tag)}"
        for tag in _RAW_TEXT_ELEMENTS
    )
    markup = rf"{_COMMENT}|{text_elements}|<[A-Za-z]{_ATTRIBUTES}|<"
    return rf"(?:[^<]+|(?!{script}{condition})(?:{markup}))*+{script}"


_MAIN_ID = _attribute_pattern("id", MAIN_SCRIPT_ID)
_JSON_TYPE = _attribute_pattern("type", JSON_SCRIPT_TYPE)
_MAIN_SCRIPT = (
    rf"\A{_up_to_script_pattern(_MAIN_ID)}{_ATTRIBUTES}>({_content_pattern('script')})"
)

# Matches alternate: one captures a script's attributes and stops before `>`; the next consumes `>` and captures the body.
_NEXT_SCRIPT_PART = rf"\G(?>(?!\A)>|{_up_to_script_pattern()})((?<=>){_content_pattern('script')}|{_ATTRIBUTES}(?=>))"


def extract_main_script(html: Column) -> Column:
    """Return the verbatim body of the first script with id `MAIN_SCRIPT_ID`, or an empty string if there is none."""
    return F.regexp_extract(html, _MAIN_SCRIPT, 1)


def extract_script_parts(html: Column) -> Column:
    """Extract all scripts in a single scan, as an array of alternating attribute strings and bodies."""
    return F.regexp_extract_all(html, F.lit(_NEXT_SCRIPT_PART), 1)


def script_attributes(parts: Column | str) -> Column:
    """Return each script's attribute string from the output of `extract_script_parts`."""
    return F.filter(parts, lambda _, index: index % 2 == 0)


def script_bodies(parts: Column | str) -> Column:
    """Return each script's verbatim body from the output of `extract_script_parts`."""
    return F.filter(parts, lambda _, index: index % 2 == 1)


def has_main_id(attributes: Column) -> Column:
    """Check whether a script's id attribute is `MAIN_SCRIPT_ID`."""
    return attributes.rlike(rf"\A{_MAIN_ID}")


def has_json_type(attributes: Column) -> Column:
    """Check whether a script's type attribute is `JSON_SCRIPT_TYPE`."""
    return attributes.rlike(rf"\A{_JSON_TYPE}")
