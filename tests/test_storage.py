"""Tests for table storage and scratch space."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tests.compare import executed_plan, collect_sorted_rows, count_scanned_rows
from tests.faults import Stop
from whistlebook.sources.constants import create_literal_df
from whistlebook.sources.lookups import build_pushdown_filter
from whistlebook.sources.scratch import materialize, new_scratch_path, scratch_scope
from whistlebook.sources.tables import TableStore
from whistlebook.sources.versions import ConcurrentWriteError


@pytest.fixture
def tables(spark, tmp_path):
    return TableStore(spark, tmp_path / "a folder")


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(
        spark, rows, "key string, value int"
    ).coalesce(1)


def test_merge_inserts_replaces_and_deletes(tables, pairs):
    initial_snapshot = tables.replace(
        "t",
        pairs(("kept", 1), ("replaced", 1), ("replaced", 2), ("deleted", 1), (None, 1)),
    )
    delete_keys = pairs(("replaced", 0), ("deleted", 0), (None, 0)).select("key")
    with tables.change() as txn:
        txn.merge("t", pairs(("replaced", 3), ("new", 3)), delete_keys)
    with tables.change() as txn:
        txn.append("t", pairs(("deleted", 4)))
    assert collect_sorted_rows(tables.read("t")) == [
        ("deleted", 4),
        ("kept", 1),
        ("new", 3),
        ("replaced", 3),
    ]
    assert initial_snapshot.count() == 5


def test_multi_table_transaction_is_atomic(tables, pairs):
    with tables.change(position=0) as txn:
        txn.append("a", pairs(("x", 1)))
    with pytest.raises(Stop), tables.change(position=1) as txn:
        txn.replace("a", pairs(("x", 2)))
        txn.append("b", pairs(("y", 2)))
        raise Stop
    assert (
        collect_sorted_rows(tables.read("a")),
        "b" in tables,
        tables.position(),
    ) == ([("x", 1)], False, 0)
    with pytest.raises(FileNotFoundError):
        tables.read("b")


def test_append_rejects_schema_mismatch(tables, pairs):
    tables.replace("t", pairs(("x", 1)))
    with pytest.raises(ValueError, match="cannot take"), tables.change() as txn:
        txn.append("t", pairs(("y", 2)).withColumnRenamed("value", "amount"))


def test_merge_rewrites_only_affected_files_and_read_requires_no_join(tables, pairs):
    tables.replace(
        "t", pairs(("a", 1), ("b", 1), ("c", 1)).repartitionByRange(2, "key")
    )
    with tables.change() as txn:
        txn.upsert("t", pairs(("a", 2)), ["key"])
    assert collect_sorted_rows(tables.read("t")) == [("a", 2), ("b", 1), ("c", 1)]
    assert collect_sorted_rows(
        tables.spark.read.parquet(f"{tables.folder}/t/_version=2")
    ) == [("a", 2), ("b", 1)]
    assert "Join" not in executed_plan(tables.read("t"))


def test_bloom_filter_lookup_skips_files_without_matching_keys(spark, tmp_path):
    # Every file's keys span the whole range, so files can only be skipped with a Bloom filter.
    df = spark.range(0, 40_000, 1, 20).selectExpr("md5(string(id)) AS key", "id")
    key_filter = build_pushdown_filter(df.filter("id < 50"), "key")
    baseline_df, bloom_df = (
        TableStore(spark, tmp_path / str(n), ["key"] * n)
        .replace("t", df)
        .filter(key_filter)
        for n in (0, 1)
    )
    assert collect_sorted_rows(bloom_df, "id") == [(row_id,) for row_id in range(50)]
    assert (count_scanned_rows(baseline_df), count_scanned_rows(bloom_df)) == (
        40_000,
        2000,
    )


@pytest.mark.parametrize(
    ("keys", "n_kept"),
    [
        ([], 0),
        (["it's \\ ${x}"], 1),
        (["a", "a", "b"], 2),
        ([None], 1),
        (["a", "b", "c"], 5),
    ],
)
def test_pushdown_filter_retains_all_requested_keys(pairs, keys, n_kept):
    df = pairs(*((key, 0) for key in ("a", "b", "c", None, "it's \\ ${x}")))
    filtered_rows = collect_sorted_rows(
        df.filter(
            build_pushdown_filter(
                pairs(*((key, 0) for key in keys)), "key", most_keys=2
            )
        ),
        "key",
    )
    assert len(filtered_rows) == n_kept
    assert set(keys) <= {key for (key,) in filtered_rows}


def test_compaction_rewrites_table_into_one_directory_without_deleting_files(
    tables, pairs
):
    for value in range(3):
        with tables.change(position=value) as txn:
            txn.upsert("t", pairs(("same", value), (f"own {value}", value)), ["key"])
    tables.compact()
    compacted_df = tables.read("t")
    assert collect_sorted_rows(compacted_df) == [
        ("own 0", 0),
        ("own 1", 1),
        ("own 2", 2),
        ("same", 2),
    ]
    assert len({Path(file).parent for file in compacted_df.inputFiles()}) == 1
    assert tables.position() == 2
    unused_paths = [Path(path) for path in tables.unused_paths()]
    assert (
        sum(path.is_dir() for path in unused_paths),
        sum(path.is_file() for path in unused_paths),
    ) == (3, 6)


def test_merge_and_compaction_preserve_rows_and_partitioning(tables, pairs):
    with tables.change() as txn:
        assert txn.replace("t", pairs(), partition_by=["value"]).isEmpty()
    for df in (pairs(("a", 1), ("b", 2), ("c", None)), pairs(("a", 2))):
        with tables.change() as txn:
            txn.upsert("t", df, ["key"])
    tables.compact()
    assert collect_sorted_rows(tables.read("t")) == [("a", 2), ("b", 2), ("c", None)]
    assert len({Path(file).parent for file in tables.read("t").inputFiles()}) == 2


def test_merge_replaces_files_from_same_task_individually_and_reports_rewrite_stats(
    tables, pairs
):
    with tables.change() as txn:
        txn.replace(
            "t",
            pairs(("a/b %", 1), ("a/b %", 2), ("c", 3), (None, 4)),
            partition_by=["key"],
        )
    (affected_file,) = Path(tables.folder).glob("t/*/key=a*/*.parquet")
    with tables.change() as txn:
        rewrite_stats = txn.merge(
            "t", pairs(("c", 1)), pairs(("", 1)).select("value"), among="key < 'c'"
        )
    assert rewrite_stats == (1, affected_file.stat().st_size, 1)
    assert collect_sorted_rows(tables.read("t")) == [
        (None, 4),
        ("a/b %", 2),
        ("c", 1),
        ("c", 3),
    ]
    assert collect_sorted_rows(tables.read("t", written_after=1)) == [
        ("a/b %", 2),
        ("c", 1),
    ]
    assert collect_sorted_rows(tables.read("t", written_after=2)) == []


def test_stale_transaction_cannot_overwrite_concurrent_commit(tables, pairs):
    with pytest.raises(ConcurrentWriteError), tables.change() as stale_txn:
        tables.replace("t", pairs(("quick", 1)))
        stale_txn.append("t", pairs(("slow", 1)))
    assert collect_sorted_rows(tables.read("t")) == [("quick", 1)]


def test_scratch_scope_uses_shared_storage_and_deletes_only_its_own_files(spark, pairs):
    outer_df = materialize(pairs(("x", 1)), "lasting")
    with scratch_scope(spark):
        (scoped_file,) = materialize(pairs(("y", 1)), "passing").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(urlparse(scoped_file).path).is_relative_to(
        urlparse(checkpoint_dir).path
    )
    assert not Path(urlparse(scoped_file).path).exists()
    assert collect_sorted_rows(outer_df) == [("x", 1)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        new_scratch_path(mock_spark, "anything")
