"""Tests that pages, by far the largest column values, are shuffled as little as possible and never lost."""

import re
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at_hour,
    make_document,
    make_raw_row,
    make_response,
    make_results_page,
)
from tests.compare import collect_sorted_rows
from whistlebook.functions.json_paths import aggregate_path_stats
from whistlebook.operators.generic.bitmaps import join_bitmap, build_bitmap
from whistlebook.operators.generic.skew import BROADCAST_LIMIT
from whistlebook.operators.pages.extraction import (
    deduplicate_responses,
    export_stored_files,
    extract_embedded_json,
)
from whistlebook.plans import raw_table
from whistlebook.plans.ingest import MatchSelection, fetch_latest_responses
from whistlebook.plans.raw_table import RawTable, get_records_to_upsert
from whistlebook.sources.constants import create_literal_df


def find_page_shuffles(df):
    """Return the physical subplan of each shuffle whose output includes a page or payload column."""
    stack = [df._jdf.queryExecution().executedPlan()]
    shuffle_plans = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange" and re.search(
            "html|payload_json|content", node.output().toString()
        ):
            shuffle_plans.append(node.toString())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return shuffle_plans


@pytest.fixture
def inputs(make_inputs, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    return make_inputs(
        raw_partido=[make_raw_row(key, make_document()) for key in "abcde"],
        match_responses=[
            make_response(seq, "a", seq, make_document()) for seq in [1, *range(1, 22)]
        ],
        result_pages=[make_results_page(1, {"a": "FullTime"})],
    )


def test_upserts_keep_reads_shuffle_free_and_compaction_preserves_change_tracking(
    spark, inputs, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    raw = RawTable(spark, tmp_path)
    raw.load(inputs.read("raw_partido"))
    initial_version = raw.version()
    for seq in range(1, 21):
        raw.upsert(inputs.read("match_responses").filter(F.col("seq") == seq))
    assert find_page_shuffles(raw.read()) == []
    raw.compact()
    assert collect_sorted_rows(
        raw.read(written_after=initial_version), "partido_natural_key", "seq"
    ) == [("a", 20)]
    assert collect_sorted_rows(raw.read(), "id") == collect_sorted_rows(
        inputs.read("raw_partido"), "id"
    )


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_ingest_shuffles_pages_once(inputs, findings, configure, limit):
    configure({BROADCAST_LIMIT: limit})
    records_df = get_records_to_upsert(
        inputs.read("raw_partido"),
        fetch_latest_responses(inputs, MatchSelection(rounds=[1]), findings),
    )
    assert len(find_page_shuffles(records_df)) == 1
    assert collect_sorted_rows(records_df, "partido_natural_key", "seq") == [("a", 21)]


@pytest.mark.parametrize("n_keys", [100, 400])
def test_partition_count_scales_with_pages_regardless_of_shuffle_partitions(
    make_inputs, configure, n_keys
):
    configure({"spark.sql.shuffle.partitions": "1"})
    responses = [
        make_response(seq, f"match-{seq % n_keys}", seq, make_document())
        for seq in range(2 * n_keys)
    ]
    inputs = make_inputs(match_responses=responses + responses[-10:])
    with patch.object(raw_table, "_MOST_PAGES_PER_TASK", 20, create=True):
        records_df = get_records_to_upsert(
            inputs.read("raw_partido"), inputs.read("match_responses")
        )
    rows = collect_sorted_rows(records_df.select("seq", "id", F.spark_partition_id()))
    seqs, ids, partition_ids = zip(*rows)
    assert list(seqs) == list(range(n_keys, 2 * n_keys)) and len(set(ids)) == n_keys
    assert max(map(partition_ids.count, set(partition_ids))) <= 40


def test_incremental_read_spreads_new_pages_across_partitions_despite_copied_rows(
    spark, make_inputs, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxRecordsPerFile": "2",
            "spark.sql.files.minPartitionNum": "4",
        }
    )
    inputs = make_inputs(
        raw_partido=[make_raw_row(f"match-{n:02}", make_document()) for n in range(24)],
        match_responses=[
            make_response(n, f"match-{n:02}", 1, make_document())
            for n in range(0, 24, 2)
        ],
    )
    raw = RawTable(spark, tmp_path)
    raw.load(inputs.read("raw_partido"))
    assert raw.upsert(inputs.read("match_responses")).n_rows == 12
    seqs, partition_ids = zip(
        *collect_sorted_rows(
            raw.read(written_after=1).select("seq", F.spark_partition_id())
        )
    )
    assert list(seqs) == list(range(0, 24, 2)) and len(set(partition_ids)) >= 3


def test_bitmap_semi_and_anti_joins_are_exact(spark):
    values = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 127, 2**63 - 1]
    df = create_literal_df(
        spark, [(group, n) for group in "ab" for n in values], "file string, n bigint"
    )
    selected_rows = [("a", n) for n in values[::2]] + [("b", n) for n in values[1::2]]
    bitmap = build_bitmap(
        create_literal_df(spark, selected_rows, "file string, n bigint"), "n", "file"
    )
    assert (
        collect_sorted_rows(join_bitmap(df, bitmap, "semi", "n", "file"))
        == selected_rows
    )
    assert collect_sorted_rows(join_bitmap(df, bitmap, "anti", "n", "file")) == sorted(
        set(collect_sorted_rows(df)) - set(selected_rows)
    )


def test_deduplication_shuffles_only_duplicate_responses(inputs):
    responses_df = deduplicate_responses(inputs.read("match_responses"))
    (shuffle_plan,) = find_page_shuffles(responses_df)
    assert "LeftSemi" in shuffle_plan
    assert collect_sorted_rows(responses_df, "seq") == [(seq,) for seq in range(1, 22)]


def test_duplicate_existing_key_yields_single_upsert_record(make_inputs):
    existing_rows = [make_raw_row("a", id=7), make_raw_row("a", id=3)]
    inputs = make_inputs(
        raw_partido=existing_rows, match_responses=[make_response(1, "a", 1)] * 2
    )
    with patch.object(raw_table, "_MOST_PAGES_PER_TASK", 1):
        records_df = get_records_to_upsert(
            inputs.read("raw_partido"), inputs.read("match_responses")
        )
    assert collect_sorted_rows(records_df, "id", "seq") == [(3, 1)]


def test_deduplication_shuffles_pages_once_when_duplicates_exceed_broadcast_limit(
    inputs, configure
):
    configure({BROADCAST_LIMIT: "0"})
    responses_df = deduplicate_responses(inputs.read("match_responses"))
    assert len(find_page_shuffles(responses_df)) == 1
    assert collect_sorted_rows(responses_df, "seq") == [(seq,) for seq in range(1, 22)]


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_export_shuffles_only_pages_with_colliding_file_names(
    make_inputs, configure, limit
):
    configure({BROADCAST_LIMIT: limit, "spark.sql.adaptive.enabled": "false"})
    rows = [
        make_raw_row("a b", make_document(), raw_html="older"),
        make_raw_row("a/b", raw_html="newer", fetched_at=at_hour(1)),
        make_raw_row("a?b", raw_html="mirrored", fuente="espejo.example"),
        make_raw_row("c", make_document()),
    ]
    files_df = export_stored_files(
        make_inputs(raw_partido=rows).read("raw_partido").withColumnRenamed("id", "seq")
    )
    (shuffle_plan,) = find_page_shuffles(files_df)
    assert ("LeftSemi" in shuffle_plan) == (limit != "0")
    expected = [("a b", "json"), ("a/b", "html"), ("a?b", "html"), ("c", "json")]
    assert collect_sorted_rows(files_df, "partido_natural_key", "kind") == expected


def test_extracts_large_and_deeply_nested_json(make_inputs):
    nested_json = "[" * 1100 + "]" * 1100
    valid = ["7" * 1100, nested_json, f'{{"a": {nested_json}}}']
    invalid = ["1,2", '1,"b":2', '1],"b":[2', "1}", nested_json[:-1]]
    html = "".join(
        f'<script type="application/json">{body}</script>' for body in invalid + valid
    )
    responses_df = make_inputs(
        match_responses=[make_response(1, "a", 1, html=html)]
    ).read("match_responses")
    assert collect_sorted_rows(
        extract_embedded_json(responses_df), "blob_index", "body"
    ) == list(enumerate(valid))


def test_counts_paths_in_deeply_nested_json():
    batch = pa.record_batch({"document": ["[" * 12_000 + "]" * 12_000], "seen_at": [0]})
    assert sum(map(len, aggregate_path_stats(iter([batch])))) == 12_000
