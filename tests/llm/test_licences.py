"""Tests for licence detection. All copyright holders are fictional."""

import re
import threading
from itertools import chain, pairwise
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import (
    executed_plan,
    formatted_plan,
    collect_rows,
    collect_sorted_rows,
)
from tests.llm.texts import documents, generate_prose, generate_random_texts
from whistlebook.llm import licence_model, licence_texts
from whistlebook.llm.licence_model import (
    generate_labelled_paragraphs,
    train_licence_model,
)
from whistlebook.llm.licences import classify_paragraphs, scan_licences
from whistlebook.sources.scratch import materialize_with_metrics

# None of these texts appear in the training data.
HELD_OUT_CASES = {
    "The code in this repository is offered to you under the MIT licence.": "mit",
    "Copyright 2020 Acme. All rights reserved. Published under the Apache License 2.0.": "apache",
    "You may copy it under the terms of the GNU\nGeneral Public License, either version 2 or later.": "gpl",
    "Our bindings fall under the GNU Lesser General Public License v3.": "lgpl",
    "The server is covered by the GNU Affero General Public License, version 3.": "agpl",
    "This module comes with a BSD license.": "bsd",
    "These files are governed by the Mozilla Public License 2.0.": "mpl",
    "Photo by A. Person, shared under CC BY 4.0.": "cc-by",
    "Text may be reused under CC BY-SA 3.0.": "cc-by-sa",
    "The data set is shared under a CC BY-NC 4.0 licence.": "cc-by-nc",
    "Reprints are allowed under CC BY-ND 2.0.": "cc-by-nd",
    "The authors waive their rights through CC0 1.0.": "public-domain",
    "© 2024 Acme Corporation. All Rights Reserved.": "proprietary",
    "He renewed his driving license at the public office.": "unknown",
    "Apache helicopters need permission to land near MIT.": "unknown",
    "Licensed under the Zope Public License.": "unknown",
    "Copyright law differs between countries.": "unknown",
}

# Texts with multiple licences, unusual whitespace, or a licence that is mentioned but not granted.
EDGE_CASES = {
    "The library is released under the MIT License. The bundled tools are licensed under the GNU General Public "
    "License, version 3.": ["gpl", "mit"],
    "Licensed under either the MIT License or the Apache License, Version 2.0, at your option.": [
        "apache",
        "mit",
    ],
    "You can take it under the GNU General Public License or the GNU Lesser General Public License.": [
        "gpl",
        "lgpl",
    ],
    "It is not released under the MIT License. It is offered under the BSD License.": [
        "bsd"
    ],
    "All rights\r\nreserved.": ["proprietary"],
    "All  rights  reserved.": ["proprietary"],
    "Dedicated to the public\r\ndomain.": ["public-domain"],
    "These scripts are not licensed under the GNU General Public License.": [],
    "The fonts are not covered by the\nMIT License.": [],
    "x = not y\nReleased under the MIT License.": ["mit"],
    "Our icons were never offered under CC BY 4.0.": [],
    "Today's lecture was about the MIT License and why firms like it.": [],
    "The professor gave a lecture on the MIT License.": [],
    "He could not remember who had drafted the Apache License.": [],
}

INJECTED_LICENCES = {
    "GNU General Public License": "gpl",
    "MIT License": "mit",
    "Apache License": "apache",
    "CC BY-NC": "cc-by-nc",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def model(corpus):
    return train_licence_model(generate_labelled_paragraphs(corpus))


def test_classifies_held_out_notices(spark, model):
    docs = documents(
        spark,
        [
            (i, f"{generate_prose(i)}\n{notice}\n{generate_prose(-i)}")
            for i, notice in enumerate(HELD_OUT_CASES)
        ],
    )
    actual = [
        family
        for _, family in collect_sorted_rows(
            scan_licences(docs, model), "doc_id", "family"
        )
    ]
    assert dict(zip(HELD_OUT_CASES, actual)) == HELD_OUT_CASES


def test_detects_corpus_notices_without_python_udfs(corpus, model):
    scanned = scan_licences(corpus, model)
    expected = [
        (
            doc_id,
            sorted(
                family for name, family in INJECTED_LICENCES.items() if name in text
            ),
        )
        for doc_id, text in collect_sorted_rows(corpus, "doc_id", "text")
    ]
    assert collect_sorted_rows(scanned, "doc_id", "families") == expected
    assert not re.search("Python|Arrow|UDF", executed_plan(scanned))


def test_prediction_without_template_match_is_unknown(spark, model):
    docs = documents(
        spark, [(1, "This work is under Mozilla's MPL terms, as the license says.")]
    )
    assert collect_rows(classify_paragraphs(docs, model), "predicted", "family") == [
        ("mpl", "unknown")
    ]


def test_reports_all_granted_licences_and_ignores_negations_and_mentions(spark, model):
    actual = collect_sorted_rows(
        scan_licences(documents(spark, enumerate(EDGE_CASES)), model),
        "doc_id",
        "families",
    )
    assert dict(zip(EDGE_CASES, (families for _, families in actual))) == EDGE_CASES


def test_calibration_parameters_are_inside_search_grid(model):
    assert all(
        0.5 < temperature < 4.5 and abs(offset) < 3
        for temperature, offset in model.calibration
    )


def test_scores_match_reference_implementation(spark, model):
    weights = dict(collect_rows(model.weights))
    names = " ".join(chain(*licence_texts.NAMES.values()))

    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))

    def mask_names(words):
        name_words = set(tokenize(names)) - {"license", "by"}
        masked = []
        for previous, word in pairwise(["", *words]):
            is_name = (
                word in name_words
                or re.fullmatch("v?[0-9]+", word)
                or (previous, word) == ("cc", "by")
            )
            if not (masked[-1:] in (["§"], ["¬"]) and (is_name or word == "license")):
                masked.append("§" if is_name else word)
            if masked[-1] == "§" and (
                negations := [
                    i for i, token in enumerate(masked) if token in ("not", "never")
                ]
            ):
                masked[negations[0] :] = "¬"
        return masked

    def score_text(text):
        words = tokenize(text)
        stance_ngrams = {
            *mask_names(words),
            *map(" ".join, pairwise(mask_names(words))),
            *"#" * (len(mask_names(words)) <= 2),
        }
        features = {
            *words,
            *map(" ".join, pairwise(words)),
            *(f"~{ngram}" for ngram in stance_ngrams),
        }
        *odds, grant_odds = np.exp(
            np.sum(
                [model.intercepts, *map(weights.get, features & weights.keys())], axis=0
            )
        )
        family = model.families[np.argmax(odds)]
        templates = [
            *licence_texts.NAMES.get(family, ()),
            *licence_texts.NOTICES.get(family, ()),
        ]
        template_ngrams = [
            set(map(" ".join, pairwise(tokenize(template)))) or set(tokenize(template))
            for template in templates
        ]
        similarity = max(
            (len(ngrams & features) / len(ngrams) for ngrams in template_ngrams),
            default=0,
        )
        return (
            family,
            pytest.approx(max(odds) / sum(odds) * grant_odds / (1 + grant_odds)),
            pytest.approx(similarity),
        )

    texts = [
        text
        for text in HELD_OUT_CASES | EDGE_CASES
        if not re.search(r"\. [A-Z]|\nR| and | or ", text)
    ]
    actual = classify_paragraphs(
        documents(spark, enumerate(texts)), model, min_similarity=0
    )
    expected = [(doc_id, *score_text(text)) for doc_id, text in enumerate(texts)]
    assert (
        collect_sorted_rows(actual, "doc_id", "predicted", "probability", "similarity")
        == expected
    )


def test_cue_prefilter_does_not_change_results(spark, model):
    templates = [
        template.split()
        for template in chain(
            *licence_texts.NAMES.values(), *licence_texts.NOTICES.values()
        )
    ]
    variants = [
        "\r\n".join(words[:i] + words[i + size :])
        for words in templates
        for i in range(9)
        for size in (1, 4)
    ]
    docs = documents(
        spark,
        enumerate(
            [
                *variants,
                *generate_random_texts(
                    (f"Licensed under {text}. " for text in variants), 200, 3
                ),
            ]
        ),
    )
    prefiltered_rows = collect_sorted_rows(scan_licences(docs, model))
    assert sum(bool(notices) for *_, notices in prefiltered_rows) > 500
    with patch("whistlebook.llm.licences._has_cue", return_value=F.lit(True)):
        assert collect_sorted_rows(scan_licences(docs, model)) == prefiltered_rows


def test_notice_offsets_and_edge_case_rows(spark, model):
    prefix = generate_prose(1, 200_000) + "\n"
    notices = "All rights reserved.\n\nReleased under the MIT License."
    docs = documents(
        spark,
        [
            (None, notices),
            (1, None),
            (2, ""),
            (3, prefix + notices),
            (4, notices),
            (4, notices),
        ],
    )
    rows = collect_sorted_rows(
        scan_licences(docs, model), "doc_id", "family", "notices.start", "notices.end"
    )
    expected = ("mit", [0, 22], [20, 53])
    shifted = (
        "mit",
        *([len(prefix) + offset for offset in offsets] for offsets in expected[1:]),
    )
    assert rows == [
        (None, *expected),
        (1, "unknown", [], []),
        (2, "unknown", [], []),
        (3, *shifted),
        (4, *expected),
        (4, *expected),
    ]


def test_empty_input_after_session_has_observed_a_metric(spark):
    materialize_with_metrics(spark.range(1), "observed", n=F.count("*"))
    empty_docs = documents(spark, [])
    assert scan_licences(
        empty_docs, train_licence_model(generate_labelled_paragraphs(empty_docs))
    ).isEmpty()


def test_training_fits_sequentially_and_does_not_inline_rows_in_plan(spark):
    labelled = generate_labelled_paragraphs(
        spark.range(20).selectExpr("id AS doc_id", "concat('Plain text ', id) AS text")
    )
    assert len(formatted_plan(labelled)) < 50_000
    original_fit, threads = licence_model._fit, set()

    def fit_and_record_thread(*args):
        threads.add(threading.current_thread())
        return original_fit(*args)

    with patch.object(licence_model, "_fit", fit_and_record_thread):
        model = train_licence_model(labelled.filter("family IN ('mit', 'unknown')"))
    assert threads == {threading.current_thread()}
    assert model.families == ("unknown", "mit")
