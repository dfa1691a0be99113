"""Tests that skew-handling operators match standard windows and graph search while spreading work across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.brute_force import connected_components
from tests.compare import executed_plan, collect_sorted_rows
from whistlebook.operators.generic import sequences
from whistlebook.operators.generic.components import connected_groups
from whistlebook.operators.generic.skew import top_n_per_key, lookup_join
from whistlebook.sources.constants import create_literal_df


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with half its rows on one key and a sixth on null. Disables AQE partition coalescing."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    group_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 > 0 THEN id % 41 END"
    return spark.range(0, 6000, 1, 6).selectExpr(
        "id", f"{group_expr} AS g", "xxhash64(id) AS o", "id % 5 AS amount"
    )


def test_sequences_match_standard_window_functions(skewed):
    def build_lookback_columns(window):
        return {
            "before": F.lag("id").over(window),
            "recent": F.sum("amount").over(window.rowsBetween(-4, 0)),
        }

    numbered = sequences.running_totals(
        skewed, ["g"], [F.desc("o")], {"n": F.lit(1), "total": F.col("amount")}
    )
    actual = sequences.with_lookback_columns(
        numbered, ["g"], "n", 4, build_lookback_columns, rows_per_block=7
    )
    reference_window = Window.partitionBy("g").orderBy(F.desc("o"))
    running_columns = {
        "n": F.row_number().over(reference_window),
        "total": F.sum("amount").over(reference_window),
    }
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        skewed.withColumns(running_columns | build_lookback_columns(reference_window))
    )


def test_row_numbering_balances_hot_key_across_tasks(skewed):
    numbered = sequences.with_row_number(skewed, ["g"], ["o"], "n").withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        max(
            Counter(
                task for task, _ in collect_sorted_rows(numbered, "task", "n")
            ).values()
        )
        < 6000 / 5
    )


def test_top_n_per_key_prunes_before_shuffle(skewed):
    plan = executed_plan(top_n_per_key(skewed, ["g"], ["o"]))
    assert "row_number(), 1, Partial" in plan[plan.index("Exchange") :]


def test_lookup_join_splits_skewed_partition_when_lookup_is_aggregated(
    skewed, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined = lookup_join(skewed, skewed.groupBy("g").count(), ["g"])
    assert "skew=true" in executed_plan(joined)
    assert joined.count() == 6000


def test_connected_groups_match_brute_force_components(spark):
    rng = random.Random(5)
    chain = [(node + step, f"chain {node}") for node in range(60) for step in (0, 1)]
    star = [(node, "hot") for node in range(100, 300)]
    random_links = [
        (rng.randrange(300, 500), f"link {rng.randrange(150)}") for _ in range(220)
    ]
    memberships = chain + star + random_links + star[:5]
    grouped = connected_groups(
        spark.range(520),
        "id",
        create_literal_df(spark, memberships, "node long, link string"),
    )
    components = (
        grouped.groupBy("component").agg(F.collect_set("id").alias("nodes")).collect()
    )
    assert {frozenset(row.nodes) for row in components} == connected_components(
        range(520), memberships
    )
