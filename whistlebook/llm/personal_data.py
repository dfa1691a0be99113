"""Personal data (PII) detection by anchor expansion.

A single Aho-Corasick pass finds the anchors for every kind: at-signs, URL schemes, keywords such as "account no" and
numeric prefixes. A small parser then expands each anchor to the boundaries of its identifier and validates it. No
parser rescans text it has consumed, so the running time is linear in the text length.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product
from string import ascii_lowercase, digits

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.llm.spans import mask_spans

# Kinds detected by format alone. The others also require a keyword, a URL scheme or a country code.
BASE_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = ascii_lowercase + digits + "._%+-"
_OBFUSCATED_AT_SIGNS = ("[at]", "(at)", " [at] ", " (at) ")
_PHONE_KEYWORDS = (
    "tel",
    "phone",
    "telephone",
    "telefon",
    "teléfono",
    "téléphone",
    "mobile",
    "fax",
)
_ACCOUNT_KEYWORDS = (
    "account",
    "acct",
    "konto",
    "kontonummer",
    "cuenta",
    "compte",
    "passport",
)
_KEYWORD_SUFFIX_PATTERN = r"\.?(?: (?:number|no|nr|id)\.?)?(?: is)? ?[:#=]? ?"


@dataclass(frozen=True)
class IdentifierParser:
    """Rules for expanding an anchor into one kind of identifier.

    The candidate extends left over the characters in `before` and must match the `shape` regex from there. The span is
    the capture group, or the whole match if there is none. `valid_length` returns the length of the span's valid
    prefix, or 0 if validation fails.
    """

    kind: str
    anchors: tuple[str, ...]
    before: str
    shape: re.Pattern
    valid_length: Callable[[str], int] = len


def personal_data_spans(text: Column | str) -> Column:
    """Return the spans of personal data in a text, sorted by kind in `PARSERS` order and then by start offset.

    Within a kind, matches are leftmost and non-overlapping, and one that fails validation is discarded entirely. Spans
    of different kinds may overlap. Null and empty texts have no spans.

    Texts are never truncated. Rows are scanned independently, so duplicate rows give identical results, empty input
    gives empty output, and other columns have no effect, regardless of their names.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find_personal_data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton()
        span_type = pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
        )
        for texts in batches:
            lowercased = pc.ascii_lower(texts.fill_null("")).to_pylist()
            yield pa.array(
                [_expand_anchors(doc_text, automaton) for doc_text in lowercased],
                pa.list_(span_type),
            )

    return find_personal_data(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace personal data in the `text` column with its kind in brackets. Nulls are preserved."""
    return docs.withColumn(
        "text", mask_spans(F.col("text"), personal_data_spans("text"))
    )


def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for parser_index, parser in enumerate(PARSERS):
        for anchor in parser.anchors:
            automaton.add_word(anchor, (parser_index, len(anchor)))
    automaton.make_automaton()
    return automaton


def _expand_anchors(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    consumed, spans = [0] * len(PARSERS), []
    for last_index, (parser_index, length) in automaton.iter(text):
        start, parser = last_index + 1 - length, PARSERS[parser_index]
        if start < consumed[parser_index]:
            continue
        while start > consumed[parser_index] and text[start - 1] in parser.before:
            start -= 1
        if candidate := parser.shape.match(text, start):
            consumed[parser_index] = candidate.end()
            start, end = candidate.span(parser.shape.groups)
            if length := parser.valid_length(text[start:end]):
                spans.append((parser_index, start, start + length))
    return [
        (PARSERS[parser_index].kind, start, end)
        for parser_index, start, end in sorted(spans)
    ]


def _length_if_valid(is_valid: Callable[[str], bool]) -> Callable[[str], int]:
    return lambda value: len(value) if is_valid(value) else 0


def _digit_count_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda value: min_digits <= sum(map(str.isdigit, value)) <= max_digits


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    if not _digit_count_validator(13, 19)(value):
        return False
    reversed_digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    ) % 10 == 0


def _ipv6_length(value: str) -> int:
    """Return the length of the IPv6 address without trailing punctuation, or 0 if it is invalid.

    Values with fewer than three groups are rejected, as they are more likely to be names such as `face::add`.
    """
    address = value.rstrip(".:")
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return 0
    return len(address) if len(re.findall("[^:]+", address)) >= 3 else 0


def _iban_length(value: str) -> int:
    """Return the length of the valid IBAN at the start of `value`, or 0 if there is none.

    A short word after the IBAN looks like another group, so trailing groups are dropped until the checksum passes.
    """
    while len(compact := value.replace(" ", "")) >= 15:
        if (
            int(
                "".join(
                    str(int(character, 36)) for character in compact[4:] + compact[:4]
                )
            )
            % 97
            == 1
        ):
            return len(value)
        value = value.rpartition(" ")[0]
    return 0


def _concat_combinations(*choices: str | tuple[str, ...]) -> tuple[str, ...]:
    return tuple(map("".join, product(*choices)))


def _keyword_parser(
    kind: str,
    keywords: tuple[str, ...],
    value: str,
    is_valid: Callable[[str], bool] = bool,
) -> IdentifierParser:
    return IdentifierParser(
        kind,
        keywords,
        "",
        re.compile(rf"\b(?:{'|'.join(keywords)}){_KEYWORD_SUFFIX_PATTERN}({value})\b"),
        _length_if_valid(is_valid),
    )


PARSERS = (
    IdentifierParser(
        "email",
        ("@",),
        _EMAIL_LOCAL_CHARS,
        re.compile(r"[a-z0-9._%+-]+@[a-z0-9-]+(?:\.[a-z0-9-]+)+"),
    ),
    IdentifierParser(
        "ip",
        _concat_combinations(digits, ".", digits),
        digits,
        re.compile(r"[0-9]+(?:\.[0-9]+){3}"),
        _length_if_valid(_is_ipv4),
    ),
    IdentifierParser(
        "card",
        _concat_combinations(digits, ("", " ", "-"), digits),
        "",
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        _length_if_valid(_is_card_number),
    ),
    IdentifierParser(
        "phone",
        _concat_combinations("+", digits),
        "",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _length_if_valid(_digit_count_validator(9, 15)),
    ),
    IdentifierParser(
        "written_email",
        _OBFUSCATED_AT_SIGNS,
        _EMAIL_LOCAL_CHARS,
        re.compile(
            r"[a-z0-9._%+-]+ ?[\[(]at[\])] ?[a-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]+)+"
        ),
    ),
    IdentifierParser(
        "url_login", ("://",), "", re.compile(r"://([^\s/?#@]+)@[a-z0-9]")
    ),
    IdentifierParser(
        "ipv6",
        (":",),
        digits + "abcdef",
        re.compile(r"\b[0-9a-f]{1,4}:[0-9a-f:.]+\w*"),
        _ipv6_length,
    ),
    IdentifierParser(
        "iban",
        _concat_combinations(ascii_lowercase, digits, digits),
        ascii_lowercase,
        re.compile(r"\b[a-z]{2}[0-9]{2}(?: ?[a-z0-9]{4}){2,7}(?: ?[a-z0-9]{1,3})?\b"),
        _iban_length,
    ),
    _keyword_parser(
        "local_phone",
        _PHONE_KEYWORDS,
        r"\(?[0-9][ ()./0-9-]{5,20}[0-9]",
        _digit_count_validator(7, 15),
    ),
    _keyword_parser(
        "account", _ACCOUNT_KEYWORDS, r"[a-z]{0,3}[0-9](?:[ -]?[0-9]){5,23}"
    ),
    _keyword_parser(
        "national_id",
        ("ssn", "social security"),
        r"(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4}",
    ),
)
