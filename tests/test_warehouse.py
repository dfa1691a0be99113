"""Publishing, testing and refreshing a warehouse."""

import re
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pytest

from tests import golden
from tests.builders import (
    make_comment,
    make_document,
    make_event,
    surrogate_key_of,
    make_raw_row,
    make_response,
)
from tests.compare import (
    executed_plan,
    formatted_plan,
    collect_rows,
    collect_sorted_rows,
)
from tests.faults import Stop, stopped_before_commit, unreadable_rows
from whistlebook.operators.warehouse import marts, methodology, reports
from whistlebook.operators.warehouse.ledger import build_unified_facts_from_matches
from whistlebook.operators.warehouse.sheets import build_matches_and_teams
from whistlebook.operators.warehouse.silver import (
    MATCH_TABLE_BUILDERS,
    get_silver_column_groups,
    build_silver_tables,
)
from whistlebook.operators.warehouse.staging import scan_raw
from whistlebook.plans import incremental, raw_table
from whistlebook.plans.warehouse import LAYERS, Warehouse
from whistlebook.sources.inputs import InputTables

MARTS = {
    "v_ranking_arbitro": marts.referee_ranking,
    "v_resumen_partido": marts.match_summary,
    "v_evento_arbitro": marts.referee_events,
    "v_ficha_arbitro_equipo": marts.referee_team_breakdown,
    "v_ficha_arbitro_var": marts.referee_var_breakdown,
}


def make_warehouse(spark, folder):
    return Warehouse(spark, folder, prefix=f"test_{uuid4().hex}_")


def rebuild_from_raw(raw):
    return build_matches_and_teams(scan_raw(raw), *get_silver_column_groups())


@pytest.fixture(scope="module")
def published(spark, golden_dir, tmp_path_factory):
    warehouse = make_warehouse(spark, tmp_path_factory.mktemp("a warehouse"))
    warehouse.publish(InputTables(spark, golden_dir))
    return warehouse


def test_each_layer_has_its_own_namespace(spark, published):
    for layer, kind in (("staging", "VIEW"), ("silver", "EXTERNAL"), ("gold", "VIEW")):
        listed = [
            table
            for table in spark.catalog.listTables(published.prefix + layer)
            if not table.isTemporary
        ]
        assert {table.name: table.tableType for table in listed} == dict.fromkeys(
            LAYERS[layer], kind
        )


def test_a_warehouse_cannot_take_over_another_s_databases(
    spark, published, golden_dir, tmp_path
):
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, tmp_path, published.prefix).publish(
            InputTables(spark, golden_dir)
        )


@pytest.fixture(scope="module")
def direct_ledger(published):
    return build_unified_facts_from_matches(
        *rebuild_from_raw(published.relation("raw_partido"))
    )


@pytest.mark.parametrize("view", MARTS)
def test_gold_views_equal_the_marts_of_the_payloads(published, direct_ledger, view):
    expected = MARTS[view](direct_ledger)
    assert published.relation(view).dtypes == expected.dtypes
    assert collect_sorted_rows(published.relation(view)) == collect_sorted_rows(
        expected
    )


def test_rates_and_medians_share_one_pass_over_the_facts(published, direct_ledger):
    for ranking in (
        published.relation("v_ranking_arbitro"),
        marts.build_ranking(marts.compute_referee_totals(direct_ledger)),
    ):
        assert executed_plan(ranking).count("Union") == 1


def test_a_season_is_read_from_its_own_partitions_without_joining_facts_to_matches(
    published,
):
    by_id = published.relation("v_ficha_arbitro_equipo").filter(
        f"temporada_id = '{surrogate_key_of(2025)}'"
    )
    by_label = published.ledger().filter("temporada_etiqueta = '2025-26'")
    for result, kind, column in (
        (by_id, "Partition", "_temporada_id"),
        (by_label, "Pushed", "_temporada_etiqueta"),
    ):
        assert not result.isEmpty()
        plan = formatted_plan(result)
        filters = re.findall(f"{kind}Filters: .*", plan)
        assert filters and all(column in line for line in filters)
        assert "Join" not in plan


def test_a_profile_is_served_in_reading_order_and_follows_the_cut(published):
    pages = published.profile("Ref A", "2025-26", rounds=(2, 38))
    assert [
        row
        for row in collect_rows(pages, "section", "item", "metric", "total")
        if row[2] == "amarillas"
    ] == [
        ("summary", None, "amarillas", 2),
        ("team", "Atlético Villa Norte", "amarillas", 1),
        ("team", "FC Norte", "amarillas", 1),
    ]


def test_stored_profiles_equal_computed_ones(published):
    published.publish_profiles()
    assert collect_sorted_rows(
        published.stored_profile("Ref A")
    ) == collect_sorted_rows(published.profile("Ref A"))


def test_all_rules_run_and_only_the_undecided_review_fails(published):
    report = published.run_data_tests()
    assert report.results.count() == 61
    assert not report.passed
    assert collect_sorted_rows(report.results.filter("NOT passed")) == [
        ("not_null", "evento_var", "resultado", 1, False)
    ]
    assert collect_sorted_rows(
        published.findings.read("data_test_violations"), "value", "n_rows"
    ) == [(surrogate_key_of("g2"), 1)]


def test_a_stopped_publish_keeps_the_last_build_and_the_next_replaces_it(
    spark, make_inputs, tmp_path
):
    inputs = make_inputs(
        raw_partido=golden.RAW_ROWS,
        match_responses=[make_response(1, "g1", 1), make_response(2, "g2", 1)],
    )
    warehouse = make_warehouse(spark, tmp_path)
    warehouse.publish(inputs)
    warehouse.raw.load(inputs.read("raw_partido"))
    warehouse.raw.upsert(inputs.read("match_responses"))
    with stopped_before_commit(), pytest.raises(Stop):
        warehouse.publish()
    assert warehouse.relation("tarjeta").count() == 7

    warehouse.publish()
    elsewhere = make_warehouse(spark, tmp_path)
    elsewhere.attach()
    for reader in (warehouse, elsewhere):
        assert [
            reader.relation(name).count()
            for name in ("stg_partido", "tarjeta", "v_resumen_partido")
        ] == [3, 2, 3]


def test_incremental_refresh_equals_a_rebuild_and_leaves_other_matches_alone(
    spark, make_inputs, tmp_path
):
    bystander = make_document(
        events=[make_event(2, 7), make_event(2, 8), make_event(10, 8)],
        comments=[make_comment(6, "(Norte)")],
    )
    stored = [
        make_raw_row("bystander", bystander),
        make_raw_row(
            "corrected",
            make_document(
                3,
                4,
                "Ref B",
                events=[make_event(10, 3, "Uno"), make_event(10, 4, "Dos")],
            ),
        ),
        make_raw_row(
            "lost",
            make_document(
                7, 4, "Ref C", season="2019", events=[make_event(12, 7, "Tres")]
            ),
        ),
        make_raw_row(
            "undated",
            make_document(
                20, 21, "Ref D", season=None, events=[make_event(10, 20, "Uno")]
            ),
        ),
        make_raw_row(
            "remote", make_document(20, 21, "Ref D", events=[make_event(10, 20, "Uno")])
        ),
    ]
    # The batch renames the bystander's home team, removes its team 7 and introduces its team 8.
    responses = [
        make_response(
            1,
            "corrected",
            1,
            make_document(3, 4, "Ref A", events=[make_event(10, 3, "Cuatro")]),
        ),
        make_response(2, "lost", 1),
        make_response(
            3,
            "new",
            1,
            make_document(
                (1, "Zarza"),
                8,
                "Ref E",
                week=2,
                events=[make_event(15, decision="cancelled")],
            ),
        ),
    ]
    inputs = make_inputs(raw_partido=stored, match_responses=responses)
    warehouse = make_warehouse(spark, tmp_path)
    batch = inputs.read("match_responses")
    warehouse.raw.load(inputs.read("raw_partido"))
    warehouse.update()
    warehouse.publish_profiles()
    warehouse.publish_methodology()

    warehouse.raw.upsert(batch)
    with stopped_before_commit(), pytest.raises(Stop):
        warehouse.update()
    assert not warehouse.stored_profile("Ref B").isEmpty()

    reworked = []
    derive = MATCH_TABLE_BUILDERS["partido"]

    def noting_the_matches(sheets, *others):
        reworked.append(collect_sorted_rows(sheets, "slug"))
        return derive(sheets, *others)

    with patch.dict(MATCH_TABLE_BUILDERS, partido=noting_the_matches):
        warehouse.update(batch)
        warehouse.update(batch)
    assert reworked == [[("bystander",), ("corrected",), ("new",)]]

    sheets, teams = rebuild_from_raw(warehouse.raw.read())
    ledger = build_unified_facts_from_matches(sheets, teams)
    for name, rows in build_silver_tables(sheets, teams).items():
        assert collect_sorted_rows(warehouse.relation(name)) == collect_sorted_rows(
            rows
        ), name
    ranking = collect_sorted_rows(marts.referee_ranking(ledger))
    assert collect_sorted_rows(warehouse.silver.read(incremental.RANKING)) == ranking
    assert collect_sorted_rows(warehouse.relation("v_ranking_arbitro")) == ranking
    assert collect_sorted_rows(
        warehouse.silver.read(incremental.PROFILE_PAGES)
    ) == collect_sorted_rows(reports.build_profile_pages(ledger, teams))
    coverage = methodology.compute_coverage_rates(
        methodology.compute_coverage_counts(sheets, teams)
    )
    assert collect_sorted_rows(
        warehouse.silver.read(incremental.COVERAGE)
    ) == collect_sorted_rows(coverage)
    assert collect_sorted_rows(
        warehouse.silver.read(incremental.UNRANKED_MATCHES), "slug", "reason"
    ) == [("undated", "no_season")]


def test_an_update_writes_only_the_seasons_and_dimensions_that_change(
    spark, make_inputs, tmp_path
):
    def played(season, *players):
        return make_document(
            season=season, events=[make_event(10, 1, name, 5) for name in players]
        )

    inputs = make_inputs(
        raw_partido=[
            make_raw_row(str(season), played(season, "Uno"))
            for season in ("2023", "2024", "2025", None)
        ],
        match_responses=[
            make_response(1, "2025", 1, played("2025", "Uno", "Dos")),
            make_response(2, "None", 1, played(None)),
        ],
    )
    warehouse = make_warehouse(spark, tmp_path)
    warehouse.raw.load(inputs.read("raw_partido"))
    warehouse.publish()
    warehouse.update(inputs.read("match_responses"))

    written = list(
        Path(warehouse.silver.folder).glob(f"*/_version={warehouse.silver.version()}")
    )
    assert {"temporada", "equipo", "arbitro", "jugador"} & {
        path.parent.name for path in written
    } == {"jugador"}
    partitions = {
        folder.name.partition("=")[2] for path in written for folder in path.glob("*=*")
    }
    assert partitions == {
        surrogate_key_of(2025),
        "__HIVE_DEFAULT_PARTITION__",
        "jugador",
    }
    sheets, teams = rebuild_from_raw(warehouse.raw.read())
    for name, rows in build_silver_tables(sheets, teams).items():
        assert collect_sorted_rows(warehouse.relation(name)) == collect_sorted_rows(
            rows
        ), name
    assert collect_sorted_rows(
        warehouse.silver.read(incremental.RANKING)
    ) == collect_sorted_rows(warehouse.relation("v_ranking_arbitro"))


def test_a_large_batch_corrects_the_warehouse_as_a_small_one_does(
    spark, make_inputs, tmp_path
):
    with patch.object(raw_table, "_UNORDERED_ROWS", 1), patch.object(
        incremental, "_MANY_MATCHES", 1
    ):
        test_incremental_refresh_equals_a_rebuild_and_leaves_other_matches_alone(
            spark, make_inputs, tmp_path
        )


def test_profile_pages_are_made_from_the_stored_facts_and_not_from_the_sheets(
    spark, make_inputs, tmp_path
):
    warehouse = make_warehouse(spark, tmp_path)
    warehouse.publish(
        make_inputs(
            raw_partido=[
                make_raw_row("a", make_document(events=[make_event(10, 1, "Uno")]))
            ]
        )
    )
    (sheets,) = Path(warehouse.silver.folder).glob(
        f"{incremental.SHEETS}/*/*/*.parquet"
    )
    with unreadable_rows(sheets):
        warehouse.publish_profiles()
    cards = warehouse.stored_profile("Ref A").filter("metric = 'amarillas'")
    assert collect_sorted_rows(cards, "section", "total") == [
        ("summary", 1),
        ("team", 1),
    ]
