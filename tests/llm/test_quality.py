"""Tests for the quality rules and their label model. The low-quality samples are synthetic."""

import random
import re
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import (
    assert_same_rows,
    executed_plan,
    collect_rows,
    collect_sorted_rows,
)
from tests.llm.texts import (
    documents,
    generate_prose,
    generate_random_texts,
    run_reference_on_tables,
    write_tables,
)
from whistlebook.llm.corpus import read_table
from whistlebook.llm.quality import assess_quality, fit_label_model
from whistlebook.llm.quality_rules import text_counts
from whistlebook.llm.queries import quality_report
from whistlebook.sources.constants import create_literal_df


def test_counts_match_reference_sql(spark, corpus, tmp_path):
    parts = [
        "a ",
        "a ",
        "b ",
        "a b ",
        "é#",
        "\n",
        "\n",
        "\t",
        "\x0b",
        "\r",
        "\xa0",
        "😀|",
    ]
    texts = [
        None,
        "",
        " \n \n",
        "a a a a a",
        "a a a a a a",
        *generate_random_texts(parts, 1500, 60),
        generate_prose(1, 60_000) * 2,
    ]
    docs = documents(
        spark, enumerate([*texts, *(text for (text,) in collect_rows(corpus, "text"))])
    )
    report = quality_report(spark, write_tables(tmp_path, documents=docs))
    assert_same_rows(
        report.drop("kept", "p_good").toArrow(),
        run_reference_on_tables("quality_counts", documents=docs),
    )
    assert report.filter("base_failed AND kept").isEmpty()


def test_computes_text_counts_without_python_udfs_or_shuffle(spark, corpus):
    text = 'Well, "it\'s" so so.\n| 42 ÉTÉ!! ok\n\nEnd?  '
    (counts,) = documents(spark, [(1, text)]).select(text_counts("text")).first()
    assert (
        counts.n_words,
        counts.n_odd_words,
        counts.n_letterless_words,
        counts.n_stutters,
    ) == (9, 3, 2, 0)
    assert (counts.n_letters, counts.n_capitals, counts.n_digits) == (19, 5, 2)
    assert (counts.n_lines, counts.n_finished_lines) == (3, 2)
    assert not re.search(
        "Python|Arrow|Exchange",
        executed_plan(corpus.filter("doc_id < 3").select(text_counts("text"))),
    )


def test_predictions_match_held_out_labels(spark, corpus_dir):
    labelled_report = quality_report(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        collect_rows(
            labelled_report.filter("NOT base_failed")
            .groupBy("quality")
            .agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert keep_rates[1] >= 0.99
    assert keep_rates[0] <= 0.03


def test_label_model_recovers_accuracies_from_unlabelled_votes(spark):
    rng = random.Random(0)
    good_accuracies = [0.99, 0.95, 0.9, 0.7, 0.85]
    bad_accuracies = [0.6, 0.8, 0.9, 0.75, 0.5]

    def simulate_votes(label):
        accuracies = good_accuracies if label > 0 else bad_accuracies
        return [
            0 if rng.random() < 0.2 else label if rng.random() < accuracy else -label
            for accuracy in accuracies
        ]

    rows = [(simulate_votes(1 if rng.random() < 0.7 else -1),) for _ in range(20_000)]
    model = fit_label_model(create_literal_df(spark, rows, "votes array<int>"), 5)
    assert model.estimates() == pytest.approx(
        [0.7, *good_accuracies, *bad_accuracies], abs=0.04
    )


def test_model_and_posteriors_match_reference_expectation_maximisation(corpus):
    assessment = assess_quality(corpus, carry=["doc_id"])
    votes, posteriors = map(
        np.array, zip(*collect_rows(assessment.verdicts, "votes", "p_good"))
    )

    def compute_posterior(prior, good_accuracies, bad_accuracies):
        joint_good = prior * np.select(
            [votes > 0, votes < 0], [good_accuracies, 1 - good_accuracies], 1
        ).prod(axis=1)
        joint_bad = (1 - prior) * np.select(
            [votes < 0, votes > 0], [bad_accuracies, 1 - bad_accuracies], 1
        ).prod(axis=1)
        return joint_good / (joint_good + joint_bad)

    params = (0.8, np.full(votes.shape[1], 0.98), np.full(votes.shape[1], 0.35))
    max_delta = 1
    while max_delta >= 1e-3:
        previous_params = params
        p_good = compute_posterior(*params)
        good_accuracies = (p_good @ (votes > 0) + 20 * 0.98) / (
            p_good @ (votes != 0) + 20
        )
        bad_accuracies = ((1 - p_good) @ (votes < 0) + 20 * 0.35) / (
            (1 - p_good) @ (votes != 0) + 20
        )
        params = (
            (p_good.sum() + 20 * 0.8) / (len(p_good) + 20),
            good_accuracies,
            bad_accuracies,
        )
        max_delta = np.abs(np.hstack(params) - np.hstack(previous_params)).max()
    assert assessment.model.estimates() == pytest.approx(np.hstack(params))
    assert posteriors == pytest.approx(compute_posterior(*params))

    with patch("whistlebook.llm.quality._MOST_STEPS", 1), pytest.raises(
        RuntimeError, match="did not settle"
    ):
        fit_label_model(assessment.verdicts, votes.shape[1])


def test_tolerates_single_negative_vote_and_handles_edge_case_rows(spark):
    clean_rows = [(doc_id, generate_prose(doc_id)) for doc_id in range(60)]
    unterminated_row = (60, generate_prose(60).replace(".\n", "\n").rstrip("."))
    bad_rows = [
        (61, generate_prose(61).replace(" ", " | ")),
        (62, generate_prose(62).upper().replace(" ", "!! ")),
        (63, "x" * 1_000_000),
    ]
    good_rows = [
        (None, generate_prose(70)),
        clean_rows[0],
        *clean_rows,
        unterminated_row,
    ]
    docs = documents(spark, [*good_rows, *bad_rows, (64, None), (65, "")])
    assessment = assess_quality(docs)
    assert assessment.kept().columns == docs.columns
    assert collect_sorted_rows(assessment.kept(), "doc_id", "text") == good_rows
    assert -1 in assessment.verdicts.filter("doc.doc_id = 60").first().votes


@pytest.mark.parametrize("count", [0, 200])
def test_keeps_all_documents_in_clean_corpus(spark, count):
    docs = documents(
        spark,
        [(doc_id, generate_prose(doc_id, 12 + doc_id)) for doc_id in range(count)],
    )
    assert assess_quality(docs).kept().count() == count
