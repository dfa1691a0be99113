"""CLI command handlers. Each returns an exit code, or None on success."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from whistlebook.operators.quality.rules import WAREHOUSE_RULES
from whistlebook.operators.warehouse import reports
from whistlebook.plans import ingest as landing
from whistlebook.plans import refresh
from whistlebook.plans.dry_run import dry_run
from whistlebook.plans.incremental import COVERAGE, RANKING
from whistlebook.plans.reextraction import rebuild_payloads
from whistlebook.plans.warehouse import DataTestReport, Warehouse
from whistlebook.plans.weekly_landing import land_by_week
from whistlebook.queries.index import discover_queries
from whistlebook.sources.exports import write_manifest
from whistlebook.sources.inputs import InputTables
from whistlebook.streaming.crawl import CaptureDelayJob, FetchHealthJob
from whistlebook.streaming.landing import RawLandingJob
from whistlebook.streaming.matches import (
    NewIncidentsJob,
    RefereeTotalsJob,
    StatusChangesJob,
)

STREAM_JOBS = {
    "raw": RawLandingJob,
    "referee-totals": RefereeTotalsJob,
    "incidents": NewIncidentsJob,
    "status-changes": StatusChangesJob,
    "fetch-health": FetchHealthJob,
    "capture-delay": CaptureDelayJob,
}


def backfill(spark: SparkSession, options: Namespace) -> int:
    """Ingest all played matches, then rebuild and test the warehouse."""
    inputs = InputTables(spark, options.inputs)
    return _report_exit_code(
        refresh.backfill(
            inputs, _open_warehouse(spark, options), options.seasons, options.rounds
        )
    )


def weekly(spark: SparkSession, options: Namespace) -> int:
    """Ingest played matches from recent rounds, then rebuild and test the warehouse."""
    inputs = InputTables(spark, options.inputs)
    return _report_exit_code(
        refresh.weekly_refresh(
            inputs, _open_warehouse(spark, options), options.as_of, options.days_back
        )
    )


def discover(spark: SparkSession, options: Namespace) -> None:
    """List the matches on the results pages."""
    pages = InputTables(spark, options.inputs).read("result_pages")
    matches = landing.discover_matches(
        pages, _build_selection(options), _open_warehouse(spark, options).findings
    )
    if options.write_manifest:
        write_manifest(matches, options.write_manifest)
    _write_or_show(matches, options)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest matches into the raw table. Selection precedence: whole seasons, recent rounds, explicit rounds, manifest."""
    inputs = InputTables(spark, options.inputs)
    warehouse = _open_warehouse(spark, options)
    selection = _build_selection(options, options.manifest)
    if options.dry_run:
        dry_run(
            landing.fetch_latest_responses(inputs, selection, warehouse.findings),
            options.dry_run,
            options.format,
        )
    else:
        landing.ingest(
            inputs, warehouse.raw, warehouse.findings, selection, warehouse.source
        )


def land(spark: SparkSession, options: Namespace) -> None:
    """Ingest the full response log in weekly batches and show what each batch rewrote."""
    warehouse = _open_warehouse(spark, options)
    responses = InputTables(spark, options.inputs).read("match_responses")
    _write_or_show(
        land_by_week(warehouse.raw, responses, warehouse.source).batches.orderBy(
            "version"
        ),
        options,
    )


def load(spark: SparkSession, options: Namespace) -> None:
    """Load the raw_partido input as the warehouse's raw table."""
    _open_warehouse(spark, options).raw.load(
        InputTables(spark, options.inputs).read("raw_partido")
    )


def reextract(spark: SparkSession, options: Namespace) -> None:
    """Re-extract payloads from stored pages into another warehouse's raw table and show counts by outcome."""
    target_warehouse = Warehouse(spark, options.into)
    outcomes = rebuild_payloads(
        _open_warehouse(spark, options).raw.read(),
        target_warehouse.raw,
        target_warehouse.findings,
    )
    _write_or_show(outcomes.groupBy("outcome").count().orderBy("outcome"), options)


def quarantine(spark: SparkSession, options: Namespace) -> None:
    """Record and show the payload values, elements and arrays that staging cannot parse."""
    _write_or_show(
        _open_published_warehouse(spark, options).quarantine_feed_faults(), options
    )


def methodology(spark: SparkSession, options: Namespace) -> None:
    """Show what the ranking includes and excludes. After the first run, every build and update refreshes these metrics."""
    warehouse = _open_published_warehouse(spark, options)
    if COVERAGE not in warehouse.silver:
        warehouse.publish_methodology()
    _write_or_show(
        warehouse.silver.read(COVERAGE).orderBy("temporada_etiqueta", "metric"), options
    )


def publish(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the staging, silver and gold layers from the raw table."""
    warehouse = _open_warehouse(spark, options)
    warehouse.publish()
    if options.profiles:
        warehouse.publish_profiles()


def check(spark: SparkSession, options: Namespace) -> int:
    """Run the data tests on the published warehouse."""
    return _report_exit_code(_open_published_warehouse(spark, options).run_data_tests())


def update(spark: SparkSession, options: Namespace) -> None:
    """Incrementally refresh the serving tables from the raw table, reprocessing only changed data."""
    warehouse = _open_warehouse(spark, options)
    warehouse.update()
    _write_or_show(warehouse.silver.read(RANKING), options)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact each table and print the directories that the warehouse no longer references."""
    for path in _open_warehouse(spark, options).compact():
        print(path)


def leaderboard(spark: SparkSession, options: Namespace) -> None:
    """Rank each season's referees by the selected metric."""
    ranking = _open_published_warehouse(spark, options).ranking(options.between)
    _write_or_show(
        reports.build_leaderboard_page(
            ranking, options.metric, options.by, options.season
        ),
        options,
    )


def referees(spark: SparkSession, options: Namespace) -> None:
    """List the ranked referees by name."""
    ranking = _open_published_warehouse(spark, options).ranking(options.between)
    _write_or_show(reports.build_referee_directory(ranking, options.season), options)


def profile(spark: SparkSession, options: Namespace) -> None:
    """Show one referee's totals and rates, counts by team and video reviews."""
    if options.stored:
        pages = _open_warehouse(spark, options).stored_profile(
            options.name, options.season
        )
    else:
        pages = _open_published_warehouse(spark, options).profile(
            options.name, options.season, options.between
        )
    _write_or_show(pages, options)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run Spark SQL on the published warehouse, such as SELECT * FROM gold.v_ranking_arbitro."""
    _open_published_warehouse(spark, options)
    _write_or_show(spark.sql(options.statement), options)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query directly against the input tables."""
    _write_or_show(discover_queries()[options.name](spark, options.inputs), options)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Start or resume a streaming job."""
    job = STREAM_JOBS[options.job](spark, options.folder)
    job.start(
        *map(InputTables(spark, options.inputs).stream, job.reads),
        interval=options.interval,
    ).awaitTermination()
    _write_or_show(job.result(), options)


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.prefix, options.source)


def _open_published_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    warehouse = _open_warehouse(spark, options)
    warehouse.attach()
    return warehouse


def _build_selection(
    options: Namespace, manifest: str | None = None
) -> landing.MatchSelection:
    return landing.MatchSelection(
        whole_seasons=options.whole_seasons,
        as_of=options.as_of if options.recent else None,
        days_back=options.days_back,
        rounds=options.rounds,
        manifest=manifest,
        seasons=options.seasons,
        only_played=options.only_played,
    )


def _report_exit_code(report: DataTestReport) -> int:
    if report.passed:
        return 0
    failed = report.results.filter("NOT passed").drop("passed")
    failed.orderBy("relation_name", "column_name", "test_name").show(
        len(WAREHOUSE_RULES), truncate=False
    )
    return 1


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=60)
