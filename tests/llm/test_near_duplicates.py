"""Tests for ProbMinHash and near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pyarrow as pa
import pytest

from tests.compare import collect_rows, collect_sorted_rows
from tests.llm.texts import documents, generate_prose, generate_random_texts
from whistlebook.llm import near_duplicates
from whistlebook.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from whistlebook.llm.probminhash import Shingles
from whistlebook.llm.queries import near_duplicate_report
from whistlebook.llm.words import WORD_PATTERN
from whistlebook.operators.generic.skew import BROADCAST_LIMIT


def count_shingles(text):
    words = re.findall(WORD_PATTERN, text.encode().lower().decode())
    return Counter(
        " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def similarity(x, y):
    pair_counts = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count_i
        / sum(
            count_j * max(Fraction(x_j, x_i), Fraction(y_j, y_i))
            for (x_j, y_j), count_j in pair_counts.items()
        )
        for (x_i, y_i), count_i in pair_counts.items()
        if x_i and y_i
    )


def brute_force_duplicate_groups(rows):
    shingles_by_doc = {doc_id: count_shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingles_by_doc.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    classes = {doc_id: {doc_id} for doc_id in shingles_by_doc}
    for left, right in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        x, y = shingles_by_doc[left], shingles_by_doc[right]
        shares_half = (
            2 * sum(x[shingle] for shingle in x.keys() & y.keys()) >= x.total()
        )
        if (
            right not in classes[left]
            and shares_half
            and similarity(x, y) >= Fraction(4, 5)
        ):
            classes |= dict.fromkeys(merged := classes[left] | classes[right], merged)
    return sorted((doc_id, min(members)) for doc_id, members in classes.items())


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def test_signatures_approximate_exact_similarity():
    texts = [
        *generate_random_texts(["a ", "a ", "B, "], 10, 80),
        "a b",
        "A b!",
        "a b a b a",
    ]
    shingles = Shingles.of(pa.array(texts), 5)
    signatures = shingles.signatures(4096)
    for left, right in combinations(range(len(texts)), 2):
        exact = float(
            similarity(count_shingles(texts[left]), count_shingles(texts[right]))
        )
        assert shingles.similarity(left, right) == pytest.approx(exact)
        assert (signatures[left] == signatures[right]).mean() == pytest.approx(
            exact, abs=0.035
        )


def test_signature_is_independent_of_batch():
    texts = ["one", generate_prose(1), None, generate_prose(2, 3000)]
    batch_signatures = Shingles.of(pa.array(texts), 5).signatures(160)
    for text, signature in zip(texts, batch_signatures):
        assert (
            Shingles.of(pa.array([text], pa.string()), 5).signatures(160)[0]
            == signature
        ).all()


def test_corpus_classes_match_brute_force(spark, corpus, corpus_dir):
    expected = brute_force_duplicate_groups(collect_rows(corpus, "doc_id", "text"))
    assert (
        collect_sorted_rows(
            near_duplicate_report(spark, corpus_dir), "doc_id", "class_id"
        )
        == expected
    )
    assert (
        len({class_id for _, class_id in expected})
        < corpus.select("text").distinct().count()
    )


def test_splitting_skewed_groups_preserves_all_matches(spark, configure):
    base = generate_prose(0, 150)
    footer = generate_prose(1, 60)
    variants = [apply_random_edits(base, seed % 7, seed) for seed in range(70)]
    derived_variants = [
        apply_random_edits(text, 1, 100 + seed)
        for seed, text in enumerate(variants[5::7])
    ]
    sliding_windows = [
        " ".join(generate_prose(2, 400).split()[start : start + 100])
        for start in range(0, 120, 8)
    ]
    texts = [
        *variants,
        *derived_variants,
        *sliding_windows,
        *(f"{generate_prose(200 + seed, 25)} {footer}" for seed in range(25)),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    configure({BROADCAST_LIMIT: "0", "spark.sql.shuffle.partitions": "3"})
    config = NearDuplicateConfig(block_bytes=6000, links_per_task=60)
    assert collect_sorted_rows(
        near_duplicate_classes(documents(spark, rows), config)
    ) == brute_force_duplicate_groups(rows)


def test_finds_all_matches_among_texts_built_from_shared_passages(spark):
    rng = random.Random(0)
    passages = [generate_prose(seed, 60) for seed in range(12)]
    rows = [
        (doc_id, " ".join(sorted(rng.sample(passages, rng.choice((6, 7))))))
        for doc_id in range(90)
    ]
    expected = brute_force_duplicate_groups(rows)
    assert 20 < len({class_id for _, class_id in expected}) < 80
    assert (
        collect_sorted_rows(
            near_duplicate_classes(
                documents(spark, rows), NearDuplicateConfig(block_bytes=8000)
            )
        )
        == expected
    )


@pytest.mark.parametrize("with_bare_template", [False, True])
def test_verifications_per_templated_page_are_bounded_across_blocks(
    spark, with_bare_template
):
    template = generate_prose(0, 300)
    # Each page consists of the template, a passage shared with a few other pages, and unique text.
    pages = [
        f"{template} {generate_prose(1000 + i % 333, 10)} {generate_prose(5000 + i, 45)}"
        for i in range(1000)
    ]
    texts = [
        *pages,
        *(f"{page} again" for page in pages),
        *[template] * with_bare_template,
    ]
    with patch.object(
        near_duplicates, "_verify", wraps=near_duplicates._verify
    ) as verify_spy:
        classes = near_duplicate_classes(
            documents(spark, enumerate(texts)), NearDuplicateConfig(block_bytes=50_000)
        )
    assert collect_sorted_rows(classes) == [
        (i, 0 if with_bare_template else i % 1000) for i in range(len(texts))
    ]
    assert (
        sum(call.args[0].count() for call in verify_spy.call_args_list[1:])
        <= 2 * len(texts) * with_bare_template
    )


def test_keeps_lexicographically_smallest_text_for_duplicate_id(spark):
    docs = documents(spark, [(1, "b"), (1, "a"), (1, "c"), (2, "d")])
    assert collect_sorted_rows(drop_near_duplicates(docs), "doc_id", "text") == [
        (1, "a"),
        (2, "d"),
    ]


def test_similarity_threshold_and_edge_case_rows(spark):
    words = [f"w{i}" for i in range(54)]
    long_text = generate_prose(3, 100_000)
    expected = [
        (None, generate_prose(1)),
        (None, generate_prose(1)),
        (1, " ".join(words)),
        (3, " ".join(words[11:])),
        (4, None),
        (6, "?!"),
    ]
    expected += [(7, "..."), (9, long_text), (11, generate_prose(2))]
    duplicates = [
        (2, " ".join(words[:44])),
        (5, ""),
        (8, "..."),
        (10, apply_random_edits(long_text, 100, 0)),
        (11, generate_prose(2)),
        (5, ""),
    ]
    docs = documents(spark, expected + duplicates)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == expected


def test_heavily_duplicated_row_is_verified_once(spark):
    text = generate_prose(4, 200)
    docs = documents(
        spark,
        [(1, text)] * 1500
        + [(2, apply_random_edits(text, 1, 0)), (3, generate_prose(5))],
    )
    with patch.object(
        near_duplicates, "_verify", wraps=near_duplicates._verify
    ) as verify_spy:
        classes = near_duplicate_classes(docs)
    assert Counter(collect_rows(classes)) == {(1, 1): 1500, (2, 1): 1, (3, 3): 1}
    assert [
        collect_sorted_rows(call.args[0], "node") for call in verify_spy.call_args_list
    ] == [[(1,), (2,)]]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
