"""Staging views, silver tables and gold views in the Spark catalog, and their data tests."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whistlebook.codes import DEFAULT_SOURCE
from whistlebook.functions.sql import with_ctes
from whistlebook.operators.quality.data_tests import (
    Relations,
    find_violations,
    summarize_violations,
)
from whistlebook.operators.quality.rules import WAREHOUSE_RULES
from whistlebook.operators.warehouse.ledger import (
    STORED_CONTEXT_COLUMNS,
    build_unified_facts_query,
    filter_by_round_range,
)
from whistlebook.operators.warehouse.marts import build_gold_queries, referee_ranking
from whistlebook.operators.warehouse.reports import (
    filter_by_referee,
    lookup_profile,
    build_profile_pages,
)
from whistlebook.operators.warehouse.silver import (
    MATCH_TABLE_BUILDERS,
    SHARED_TABLE_BUILDERS,
    parse_matches_for_silver,
)
from whistlebook.operators.warehouse.staging import (
    STAGING_QUERIES,
    feed_faults,
    build_staging_filter,
    scan_raw,
)
from whistlebook.plans import incremental
from whistlebook.plans.raw_table import RawTable
from whistlebook.session import run_concurrently
from whistlebook.sources.catalog import create_namespace, register_view
from whistlebook.sources.findings import FindingsStore
from whistlebook.sources.inputs import InputTables
from whistlebook.sources.scratch import scratch_scope
from whistlebook.sources.tables import TableStore

LAYERS = {
    "bronze": ("raw_partido",),
    "staging": tuple(STAGING_QUERIES),
    "silver": (*SHARED_TABLE_BUILDERS, *MATCH_TABLE_BUILDERS),
    "gold": tuple(build_gold_queries(ledger="")),
}
_LAYER_BY_RELATION = {
    relation: layer for layer, relations in LAYERS.items() for relation in relations
}


@dataclass(frozen=True)
class DataTestReport:
    """The result of each data test rule, and the violations of the failed rules."""

    results: DataFrame
    violations: DataFrame

    @property
    def passed(self) -> bool:
        """Whether all rules passed."""
        return self.results.filter(~F.col("passed")).isEmpty()


class Warehouse:
    """A warehouse stored in `folder`.

    Each layer is a catalog database, so `SELECT * FROM gold.v_ranking_arbitro` works in any session that shares the
    catalog. An extra database, `files`, exposes the silver facts as stored: partitioned by season and denormalized with
    each match's referee and round. `prefix` is prepended to the database names to avoid collisions between warehouses.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        prefix: str = "",
        source: str = DEFAULT_SOURCE,
    ) -> None:
        if prefix and not (prefix.isascii() and prefix.isidentifier()):
            raise ValueError(
                f"The prefix {prefix!r} cannot start the name of a database"
            )
        self.spark = spark
        self.folder = str(folder)
        self.prefix = prefix
        self.source = source
        self.raw = RawTable(spark, f"{folder}/bronze")
        self.silver = TableStore(
            spark, f"{folder}/silver", lookup_columns=[incremental.MATCH_KEY]
        )
        self.findings = FindingsStore(spark, f"{folder}/findings")
        self._ledger_view = f"{prefix}files.ledger"
        self._defined_views: dict[str, str] = {}

    def publish(self, inputs: InputTables | None = None) -> None:
        """Rebuild all layers from the warehouse's raw table, or from the one in `inputs` (read in place) if given.

        Each payload is parsed once. All silver tables are rewritten before the catalog is updated, so readers see the
        previous build until the new one is complete.
        """
        self._register_raw(inputs)
        parsed_matches = parse_matches_for_silver(
            self.relation("raw_partido"), self.source
        )
        self.publish_sheets(parsed_matches, self.raw.version() if inputs is None else 0)

    def publish_sheets(self, parsed_matches: DataFrame, raw_version: int = 0) -> None:
        """Rebuild the silver and gold layers from parsed matches.

        `raw_version` is the version of the warehouse's raw table they were parsed from, or 0 for any other origin.
        """
        with scratch_scope(self.spark), self.silver.change(position=raw_version) as txn:
            incremental.build(txn, parsed_matches)
        self._register_layers()

    def update(self, responses: DataFrame | None = None) -> None:
        """Upsert `responses` into the raw table, if given, and process all raw changes since the last build.

        Only the affected matches are reprocessed. The silver tables, stored ranking and stored profile pages are
        committed atomically, so an interrupted update leaves the served data unchanged. Updates are idempotent.
        """
        if responses is not None:
            self.raw.upsert(responses, self.source)
        processed_version = self.silver.position()
        latest_version = self.raw.version()
        if not processed_version or processed_version < self.raw.loaded_version():
            with scratch_scope(self.spark), self.silver.change(
                position=latest_version
            ) as txn:
                incremental.build(
                    txn,
                    parse_matches_for_silver(self.raw.read(), self.source),
                    with_ranking=True,
                )
        else:
            self._store_ranking()
            if processed_version != latest_version:
                changed_rows = self.raw.read(written_after=processed_version).filter(
                    F.col("fuente") == self.source
                )
                changed_keys = changed_rows.select(
                    F.col("partido_natural_key").alias(incremental.MATCH_KEY)
                )
                with scratch_scope(self.spark), self.silver.change(
                    position=latest_version
                ) as txn:
                    incremental.apply_incremental_update(
                        txn,
                        changed_keys,
                        parse_matches_for_silver(changed_rows, self.source),
                    )
        run_concurrently(self.spark, [self._register_raw, self._register_layers])

    def attach(self, inputs: InputTables | None = None) -> None:
        """Register the latest build in a new catalog without recomputing anything."""
        if not self.silver.version():
            raise FileNotFoundError(f"No warehouse has been published in {self.folder}")
        self._defined_views.clear()
        self._register_raw(inputs)
        self._register_layers()

    def relation(self, name: str) -> DataFrame:
        """Return a published table or view from any layer."""
        return self.spark.table(self._qualified(name))

    def ledger(self, rounds: tuple[int, int] | None = None) -> DataFrame:
        """Return the unified facts that marts and profiles are built from, optionally filtered to a round range."""
        facts = self.spark.table(self._ledger_view)
        return filter_by_round_range(facts, *rounds) if rounds else facts

    def ranking(self, rounds: tuple[int, int] | None = None) -> DataFrame:
        """Return the referee ranking for an inclusive round range, or for all matches by default."""
        return referee_ranking(self.ledger(rounds))

    def profile(
        self,
        name: str,
        season: str | None = None,
        rounds: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Return a referee's profile pages in display order, or no rows if `name` has no exact match."""
        return build_profile_pages(
            filter_by_referee(self.ledger(rounds), name, season),
            self.relation("equipo"),
        )

    def publish_profiles(self) -> None:
        """Materialize all referees' profile pages for `stored_profile`. Later builds and updates refresh them."""
        with scratch_scope(self.spark), self.silver.change() as txn:
            incremental.store_profile_pages(txn)

    def stored_profile(self, name: str, season: str | None = None) -> DataFrame:
        """Like `profile`, but read from the materialized pages, scanning only the part that contains `name`."""
        return lookup_profile(self.silver.read(incremental.PROFILE_PAGES), name, season)

    def publish_methodology(self) -> DataFrame:
        """Store and return the ranking's coverage per season, and store the excluded matches.

        Both are stored alongside the ranking and derived from the same parsed matches. Later builds and updates
        refresh all three.
        """
        self._store_ranking()
        with self.silver.change() as txn:
            incremental.store_coverage(txn)
        return self.silver.read(incremental.COVERAGE)

    def quarantine_feed_faults(self) -> DataFrame:
        """Record raw values that staging cannot parse as the `feed_faults` finding, overwriting the previous run's."""
        return self.findings.record(
            "feed_faults",
            feed_faults(scan_raw(self.relation("raw_partido"), self.source)),
        )

    def inventory(self) -> DataFrame:
        """Return the layer, name and row count of each relation derived from the raw table."""
        row_counts = (
            self.relation(name).selectExpr(
                f"'{layer}' AS layer",
                f"'{name}' AS relation_name",
                "count(*) AS n_rows",
            )
            for name, layer in _LAYER_BY_RELATION.items()
            if layer != "bronze"
        )
        return reduce(DataFrame.union, row_counts)

    def run_data_tests(self) -> DataTestReport:
        """Run all `WAREHOUSE_RULES` and record the results as findings. Failed rules do not raise."""
        relations = {
            name: self.relation(name) for name in LAYERS["bronze"] + LAYERS["silver"]
        }
        return run_data_tests(relations, self.findings)

    def compact(self) -> list[str]:
        """Compact each table and return the paths no longer referenced by any table or the catalog.

        No files are deleted.
        """
        self.raw.compact()
        if self.silver.version():
            self.silver.compact()
            self.attach()
        stores = (self.raw.tables, self.silver, self.findings.tables)
        return [path for store in stores for path in store.unused_paths()]

    def _qualified(self, name: str) -> str:
        return f"{self.prefix}{_LAYER_BY_RELATION[name]}.{name}"

    def _store_ranking(self) -> None:
        if incremental.RANKING not in self.silver:
            with self.silver.change() as txn:
                incremental.store_ranking(txn)

    def _define_view(self, name: str, query: str) -> None:
        """Register a view if its query changed. Views resolve tables by name, so new data needs no redefinition."""
        if self._defined_views.get(name) != query:
            register_view(self.spark, name, query)
            self._defined_views[name] = query

    def _register_raw(self, inputs: InputTables | None = None) -> None:
        self._create_namespaces("bronze", "staging")
        name = self._qualified("raw_partido")
        if inputs is None:
            self.raw.register(name)
        else:
            inputs.register("raw_partido", f"{name}_input")
            register_view(self.spark, name, f"SELECT * FROM {name}_input")
        payloads_query = (
            f"SELECT * FROM {name} WHERE {build_staging_filter(self.source)}"
        )
        for relation, query in STAGING_QUERIES.items():
            self._define_view(
                self._qualified(relation), with_ctes(query, payloads=payloads_query)
            )

    def _register_layers(self) -> None:
        self._create_namespaces("silver", "files", "gold")
        silver_tasks = [
            partial(
                self.silver.register,
                name,
                self._qualified(name),
                STORED_CONTEXT_COLUMNS,
            )
            for name in LAYERS["silver"]
        ]
        file_tasks = [
            partial(self.silver.register_files, name, f"{self.prefix}files.{name}")
            for name in MATCH_TABLE_BUILDERS
        ]
        file_relations = dict(
            zip(
                MATCH_TABLE_BUILDERS,
                run_concurrently(self.spark, file_tasks + silver_tasks),
            )
        )
        self._define_view(self._ledger_view, build_unified_facts_query(file_relations))
        for name, query in build_gold_queries(
            f"SELECT * FROM {self._ledger_view}"
        ).items():
            self._define_view(self._qualified(name), query)

    def _create_namespaces(self, *layers: str) -> None:
        for layer in layers:
            create_namespace(
                self.spark, f"{self.prefix}{layer}", f"{self.folder}/{layer}"
            )


def run_data_tests(relations: Relations, findings: FindingsStore) -> DataTestReport:
    """Test the raw and silver `relations`, and record `data_test_violations` and `data_test_results`."""
    violations = findings.record(
        "data_test_violations", find_violations(relations, WAREHOUSE_RULES)
    )
    results = findings.record(
        "data_test_results",
        summarize_violations(violations, WAREHOUSE_RULES),
        ~F.col("passed"),
    )
    return DataTestReport(results, violations)
