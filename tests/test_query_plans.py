"""Tests for query plan properties that matter at scale: column pruning, one parse per page and no Python UDFs."""

import re

import pytest
from pyspark.sql import functions as F

from whistlebook.operators.pages.extraction import raw_records
from whistlebook.queries import analyses, rankings, relations
from whistlebook.queries.common import table


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        relations.stage_events,
        relations.dim_match,
        relations.fact_var_reviews,
        analyses.effective_cards,
    ],
)
def test_payloads_are_parsed_once_without_reading_pages_or_shuffling(
    spark, golden_dir, plan_of, query
):
    result_df = query(spark, golden_dir)
    plan = plan_of(result_df.dropna())
    assert plan.count('{"body":[') == 1
    assert "EqualTo(fuente,liga.example)" in plan
    assert not re.search("raw_html|Exchange|Python", plan)


def test_unused_json_fields_are_pruned(spark, golden_dir, plan_of):
    plan = plan_of(relations.fact_added_time(spark, golden_dir))
    assert "match_comment_kind" in plan
    assert not re.search("match_event_kind|lineups", plan)


def test_filter_on_raw_records_does_not_repeat_regex_extraction(
    spark, golden_dir, plan_of
):
    records_df = raw_records(table(spark, golden_dir, "match_responses"))
    assert (
        plan_of(records_df.filter(F.col("payload_json").isNotNull())).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_no_broadcast_above_size_threshold(spark, golden_dir, plan_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    plan = plan_of(rankings.match_summary(spark, golden_dir))
    assert not re.search("Broadcast|Cartesian|payload_json|Python", plan)
