"""Tests for the positional index and index-based benchmark decontamination."""

import re

import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.texts import (
    documents,
    generate_prose,
    generate_random_texts,
    run_reference_on_tables,
    with_conflicting_columns,
    write_tables,
)
from whistlebook.llm.corpus import read_table
from whistlebook.llm.decontamination import drop_contaminated
from whistlebook.llm.phrase_index import PhraseIndex
from whistlebook.llm.queries import contamination_report
from whistlebook.operators.generic.skew import BROADCAST_LIMIT
from whistlebook.sources.constants import create_literal_df


def items(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "item_id bigint, text string")
    )


def assert_matches_reference(spark, data_dir):
    tables = {
        name: read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    }
    report = contamination_report(spark, data_dir).toArrow()
    assert_same_rows(report, run_reference_on_tables("contamination_report", **tables))
    assert set(report["contaminated"].to_pylist()) == {True, False}


def test_corpus_report_matches_reference_sql(spark, corpus_dir):
    assert_matches_reference(spark, corpus_dir)


def test_edge_cases_match_reference_sql_with_broadcast_disabled(
    spark, tmp_path, configure
):
    configure({BROADCAST_LIMIT: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    fragments = ["a ", "A-", "a\0", "a_", "b ", "É ", "é "]
    texts = [
        None,
        "",
        "...",
        *generate_random_texts(fragments, 300, 40),
        "a " * 3000,
        generate_prose(1, 150_000) + " " + generate_prose(2, 12),
    ]
    item_rows = [
        (2, "a " * 12),
        (10, "É b é"),
        (10, "É b é"),
        (None, "b b b"),
        (3, None),
        (4, "?"),
        (5, generate_prose(2, 30)),
    ]
    tables = {
        "documents": documents(spark, enumerate(texts)),
        "benchmark": items(spark, [*item_rows, (6, "a unseen")]),
    }
    assert_matches_reference(spark, write_tables(tmp_path, **tables))


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_over_many_segments(spark, tmp_path, slop):
    texts = generate_random_texts("aabbcd", 150, 25)
    queries = ["abc", "d", "aab", "dcda", "cxc", ""]
    docs = documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    index = PhraseIndex.build(docs, tmp_path / "index", segment_bytes=200)
    phrases = create_literal_df(
        spark,
        [(query, list(query)) for query in queries],
        "label string, words array<string>",
    )

    def contains_subsequence(window, phrase):
        return re.search(".*".join(phrase), window)

    assert collect_sorted_rows(index.search(phrases, slop)) == sorted(
        (doc_id, phrase, start, end)
        for doc_id, text in enumerate(texts)
        for phrase in filter(None, queries)
        for start in range(len(text))
        for end in range(start + 1, min(start + len(phrase) + slop, len(text)) + 1)
        if contains_subsequence(text[start:end], phrase)
        and not contains_subsequence(text[start + 1 : end], phrase)
        and not contains_subsequence(text[start : end - 1], phrase)
    )


def test_drops_only_contaminated_rows(spark):
    item = generate_prose(0, 30)
    contaminated, nine_word_overlap = (
        f"{generate_prose(1)} {' '.join(item.split()[4:end]).replace('a', 'A')}"
        for end in (14, 13)
    )
    clean = [
        (None, generate_prose(2)),
        (1, nine_word_overlap),
        (1, nine_word_overlap),
        (2, None),
        (3, ""),
    ]
    docs = documents(
        spark, [*clean, (None, contaminated), (4, contaminated), (4, contaminated)]
    )
    remaining = drop_contaminated(docs, items(spark, [(0, item)]))
    assert remaining.columns == docs.columns
    assert collect_sorted_rows(remaining, "doc_id", "text") == clean


def test_empty_tables(spark):
    assert drop_contaminated(documents(spark, []), items(spark, [(0, "a")])).isEmpty()
    assert (
        drop_contaminated(documents(spark, [(0, None)]), items(spark, [])).count() == 1
    )
