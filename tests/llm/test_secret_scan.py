"""Tests for secret detection and masking. All keys and passwords are fake."""

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from math import log
from string import ascii_letters, digits

import pytest
from pyspark.sql import functions as F

from tests.compare import executed_plan, collect_rows, collect_sorted_rows
from tests.llm.texts import documents, generate_random_texts, write_tables
from whistlebook.llm.queries import secret_report
from whistlebook.llm.secret_scan import (
    BASE_KINDS,
    generate_labelled_samples,
    mask_secrets,
    secret_spans,
    train_randomness_model,
)
from whistlebook.sources.constants import create_literal_df

SECRET_PATTERNS = [
    (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("AKIA[A-Z0-9]+", 0, 16),
    ("[0-9a-f]+", 0, 32),
]


@pytest.fixture(scope="module")
def model(corpus):
    return train_randomness_model(generate_labelled_samples(corpus))


def reference_secret_scan(text):
    spans = sorted(
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(
        f"{BASE_KINDS[kind_index]}:{start}:{end}" for start, kind_index, end in spans
    )
    return (
        *(sum(span[1] == kind_index for span in spans) for kind_index in range(3)),
        sha256(serialized.encode()).hexdigest(),
    )


def test_known_patterns_match_reference_regex_scan(spark, corpus, tmp_path):
    parts = [
        "token",
        "SECRET=",
        "ſecret=",
        "Api_Key",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "ABCD1234",
        "0123abcd" * 2,
        "😀",
        "x",
    ]
    texts = [
        None,
        "",
        *generate_random_texts(parts, 2000, 20),
        *(text for (text,) in collect_rows(corpus, "text")),
    ]
    report = secret_report(
        spark, write_tables(tmp_path, documents=documents(spark, enumerate(texts)))
    )
    expected = [
        (doc_id, *reference_secret_scan(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            report, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
        )
        == expected
    )
    assert not re.search("Python|Arrow|Exchange", executed_plan(report))


def flagged_fraction(spark, model, tokens):
    spans = documents(spark, enumerate(tokens)).select(
        secret_spans("text", model).alias("spans")
    )
    return spans.filter(F.array_contains("spans.kind", "random")).count() / len(tokens)


def test_distinguishes_held_out_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(ascii_letters + digits, k=rng.randint(20, 44)))
        for _ in range(400)
    ]
    identifiers = [
        name
        for name in dir(F) + dir(spark._jsc) + dir(pytest) + dir(random)
        if len(name) >= 16
    ]
    identifiers += [
        "4111111111111111",
        "2026-04-20-final-report",
        "com/articles/how-to-grow-tomatoes",
    ]
    assert len(identifiers) > 50
    assert flagged_fraction(spark, model, keys) >= 0.97
    assert flagged_fraction(spark, model, identifiers) <= 0.01


def test_documents_without_known_secrets_are_not_flagged(corpus, model):
    kinds = corpus.select(secret_spans("text", model).kind.alias("kinds"))
    assert (
        kinds.filter(F.size("kinds") > 0).count()
        == corpus.filter(F.col("text").rlike("token = |AKIA")).count()
        > 0
    )


def test_markov_chain_probabilities_match_training_samples(spark):
    rows = [("abab", True), ("aaaa", False), (None, True), ("", False), ("ab", None)]
    model = train_randomness_model(
        create_literal_df(spark, rows, "sample string, is_random boolean"), smoothing=1
    )
    (score,) = (
        spark.range(1).select(F.exp(model.scores(F.array(F.lit("ab")))[0])).first()
    )
    assert score == pytest.approx((3 / 66) / (1 / 67), rel=1e-3)


def test_random_spans_match_reference_markov_chains(spark, corpus, model):
    alphabet = ascii_letters + digits + "+/_-"
    counts = Counter(
        (label, *bigram)
        for sample, label in collect_rows(generate_labelled_samples(corpus))
        for bigram in pairwise(sample)
    )

    def likelihood(label, prev_char, next_char):
        return (counts[label, prev_char, next_char] + 0.5) / sum(
            counts[label, prev_char, char] + 0.5 for char in alphabet
        )

    def find_random_spans(text):
        for token in re.finditer("[A-Za-z0-9+/_-]{16,}", text):
            ratios = (
                likelihood(True, *bigram) / likelihood(False, *bigram)
                for bigram in pairwise(token[0])
            )
            if sum(round(log(ratio), 3) for ratio in ratios) >= 12:
                yield {"kind": "random", "start": token.start(), "end": token.end()}

    texts = generate_random_texts(
        [*"q8ZtX3vK9w+", "handler", "getValue", "_", " ", "é"], 600, 90
    )
    random_spans = F.filter(
        secret_spans("text", model), lambda span: span.kind == "random"
    )
    expected = [
        (doc_id, list(find_random_spans(text))) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            documents(spark, enumerate(texts)).select(
                "doc_id", random_spans.alias("spans")
            )
        )
        == expected
    )
    assert 50 < sum(bool(spans) for _, spans in expected) < 500


def test_masking_handles_overlapping_spans_and_edge_case_rows(spark, model):
    key = "0123456789abcdef" * 2
    rows = [
        (1, f'é token = "{key}" and q8ZtX3vK9wLp2RjY7mNc.'),
        (2, None),
        (3, ""),
        (None, key),
        (None, key),
    ]
    docs = documents(spark, [*rows, (4, f"ñ {key}, " * 10_000)])
    masked = mask_secrets(docs, model)
    assert masked.columns == docs.columns
    assert collect_sorted_rows(masked, "doc_id", "text") == [
        *[(None, "[HEX]")] * 2,
        (1, 'é [ASSIGN]" and [RANDOM].'),
        (2, None),
        (3, ""),
        (4, "ñ [HEX], " * 10_000),
    ]


def test_empty_input(spark, tmp_path):
    assert secret_report(
        spark, write_tables(tmp_path, documents=documents(spark, []))
    ).isEmpty()
