"""Tests for PII detection and masking. All addresses and numbers are fictional."""

import re
from hashlib import sha256

from tests.compare import collect_rows, collect_sorted_rows
from tests.llm.texts import (
    documents,
    generate_prose,
    generate_random_texts,
    write_tables,
)
from whistlebook.llm.personal_data import (
    BASE_KINDS,
    mask_personal_data,
    personal_data_spans,
)
from whistlebook.llm.queries import personal_data_report


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(
            doubled[digit] if i % 2 else digit
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_scan(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    counts = (sum(span[0] == kind for span in spans) for kind in PII_PATTERNS)
    return (
        *counts,
        sha256(",".join("%s:%d:%d" % span for span in spans).encode()).hexdigest(),
    )


def test_anchor_based_scan_matches_reference_regex_scan(spark, corpus, tmp_path):
    parts = [
        "a",
        "Z",
        "İ",
        "😀",
        "@",
        "@b.c",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        "1",
        "25",
        "4111 ",
        "007",
        "300",
        "1.2.",
    ]
    texts = [
        None,
        "",
        *generate_random_texts(parts, 4000, 30),
        *(text for (text,) in collect_rows(corpus, "text")),
    ]
    report = personal_data_report(
        spark, write_tables(tmp_path, documents=documents(spark, enumerate(texts)))
    )
    expected = [
        (doc_id, *reference_pii_scan(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            report, "doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256"
        )
        == expected
    )
    assert all(
        sum(row[kind_index] for row in expected) > 20 for kind_index in range(1, 5)
    )


def test_masks_validated_pii_detected_by_context_or_format(spark):
    cases = {
        "mail jane.doe [at] example [dot] org now": "mail [WRITTEN_EMAIL] now",
        "see ftp://jane:hunter2@intranet/x": "see ftp://[URL_LOGIN]@intranet/x",
        "from 2001:DB8::8a2e:370:7334.": "from [IPV6].",
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
        "pay BE68 5390 0754 7034 soon": "pay [IBAN] soon",
        "Tel.: (020) 7946-0018, daily": "Tel.: [LOCAL_PHONE], daily",
        "Account no. 12345678 closed": "Account no. [ACCOUNT] closed",
        "SSN: 123-45-6789": "SSN: [NATIONAL_ID]",
        "é a@b.example, +1 (555) 555-0100 and 10.0.0.1": "é [EMAIL], [PHONE] and [IP]",
        "root@10.0.0.1": "[EMAIL]",
    }
    non_pii = [
        "GB83 WEST 1234 5698 7654 31",
        "at 12:30:45",
        "face::add",
        "hotel 1234567",
        "SSN 000-12-3456",
        generate_prose(1),
    ]
    cases |= {text: text for text in [*non_pii, "", None]}
    masked = mask_personal_data(documents(spark, enumerate(cases)))
    assert collect_sorted_rows(masked, "doc_id", "text") == list(
        enumerate(cases.values())
    )


def test_masks_very_long_texts_completely(spark):
    texts = [
        "a" * 500_000 + " x@y.example",
        "9" * 200_000 + ".1.1.1 10.0.0.1",
        "ñ x@y.example," * 20_000,
    ]
    expected = [
        texts[0][:-11] + "[EMAIL]",
        texts[1][:-8] + "[IP]",
        "ñ [EMAIL]," * 20_000,
    ]
    assert collect_sorted_rows(
        mask_personal_data(documents(spark, enumerate(texts))), "doc_id", "text"
    ) == list(enumerate(expected))


def test_duplicate_rows_null_ids_and_empty_input(spark):
    docs = documents(spark, [(None, "a@b.cd")] * 2)
    assert (
        collect_rows(docs.select(personal_data_spans("text")))
        == [([{"kind": "email", "start": 0, "end": 6}],)] * 2
    )
    assert mask_personal_data(documents(spark, [])).isEmpty()
