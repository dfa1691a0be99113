"""Tests for SentencePiece tokenization with sampled segmentations."""

import os
from collections import Counter
from math import exp
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.compare import collect_rows, collect_sorted_rows
from tests.llm.texts import documents, generate_prose, generate_random_texts
from whistlebook.llm.pieces import PieceTokenizer, Vocabulary, log_probabilities
from whistlebook.llm.queries import sampled_pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokenizer(spark, model_file):
    return PieceTokenizer(spark, model_file)


def test_encode_decode_round_trip(spark, tokenizer, model_file):
    parts = [
        " ",
        "  ",
        "▁",
        "\n",
        "\r",
        "\0",
        "the",
        "ing",
        "ﬁ",
        "é",
        "é",
        "語",
        "🦩",
        "<s>",
        "<0x41>",
        "12",
    ]
    texts = [
        None,
        "",
        " ",
        "a" * 300_000,
        "л" * 5001,
        " " * 3000,
        generate_prose(1, 400_000),
        *generate_random_texts(parts, 500, 12),
    ]
    encoded = tokenizer.encode_documents(documents(spark, enumerate(texts)))
    rows = collect_sorted_rows(
        encoded.withColumn("text", tokenizer.decode("token_ids")),
        "doc_id",
        "token_ids",
        "text",
        "lossless",
    )
    assert [(text, lossless) for _, _, text, lossless in rows] == [
        (text, True) for text in texts
    ]
    assert [row[1] for row in rows[:2]] == [None, []]
    assert (
        SentencePieceProcessor(model_file=model_file).decode(
            [row[1] for row in rows[2:]]
        )
        == texts[2:]
    )
    assert min(piece_id for row in rows[1:] for piece_id in row[1]) > 2


@pytest.mark.parametrize("text", ["them", "été", "a  to"])
def test_sampled_segmentations_match_expected_distribution(model_file, text):
    model = SentencePieceProcessor(model_file=model_file)
    alpha = 0.1
    n_samples = 40_000
    pieces = {
        model.id_to_piece(piece_id): (piece_id, exp(alpha * log_prob))
        for piece_id, log_prob in log_probabilities(model).items()
    }

    def enumerate_paths(suffix):
        heads = [
            (*pieces[suffix[:size]], size)
            for size in range(1, len(suffix) + 1)
            if suffix[:size] in pieces
        ]
        paths = {
            (head_id, *tail_ids): head_weight * tail_weight
            for head_id, head_weight, size in heads
            for tail_ids, tail_weight in enumerate_paths(suffix[size:]).items()
        }
        return paths if suffix else {(): 1.0}

    weights = enumerate_paths("▁" + text.replace(" ", "▁"))
    seeds = np.random.default_rng(0).integers(2**63, size=n_samples).astype(np.uint64)
    samples = Vocabulary.load(model_file, alpha).encode(
        pa.array([text] * n_samples), seeds
    )
    path_counts = Counter(map(tuple, samples.to_pylist()))
    assert 3 < len(path_counts) and set(path_counts) <= set(weights)
    for path, weight in weights.items():
        assert path_counts[path] / n_samples == pytest.approx(
            weight / sum(weights.values()), abs=0.01
        )


def test_long_and_short_segment_code_paths_produce_same_samples(model_file):
    vocabulary = Vocabulary.load(model_file, 0.5)
    seeds = np.arange(40, dtype=np.uint64)
    texts = pa.array(["the" * 700, "ли" * 600 + " and " + "=" * 1500] * 20)
    with patch("whistlebook.llm.pieces._BYTES_PER_WINDOW", 100):
        windowed_ids = vocabulary.encode(texts, seeds)
    with patch("whistlebook.llm.pieces._LONGEST_IN_STEP", 5000):
        assert windowed_ids == vocabulary.encode(texts, seeds)


def test_sampling_is_deterministic_given_key_and_seed(spark, tokenizer, configure):
    docs = documents(
        spark,
        [(key, generate_prose(0)) for key in (None, None, 1, 1, 2)]
        + [(3, generate_prose(3, 900))],
    )
    baseline = collect_sorted_rows(tokenizer.encode_documents(docs.coalesce(1)))
    assert (
        baseline[0] == baseline[1]
        and baseline[2] == baseline[3]
        and baseline[3][1] != baseline[4][1]
    )
    assert (
        collect_sorted_rows(tokenizer.encode_documents(docs, seed=1))[2] != baseline[2]
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    assert (
        collect_sorted_rows(tokenizer.encode_documents(docs.repartition(2))) == baseline
    )


def test_edge_case_token_ids_null_text_and_empty_input(spark, tokenizer):
    ids = F.array(F.lit(1), F.lit(None), F.lit(272), F.lit(3 + 0xFF), F.lit(2))
    assert collect_rows(spark.range(1).select(tokenizer.decode(ids))) == [("the�",)]
    assert collect_sorted_rows(
        tokenizer.encode_documents(documents(spark, [(1, None)]))
    ) == [(1, None, 0, True)]
    assert tokenizer.encode_documents(documents(spark, [])).isEmpty()


def test_corpus_encoding_is_lossless(spark, corpus, corpus_dir):
    assert collect_rows(
        sampled_pieces(spark, corpus_dir).groupBy("lossless").count()
    ) == [(True, corpus.count())]
