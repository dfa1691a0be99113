"""Versioned Parquet tables with atomic multi-table overwrite, append and merge.

Each transaction writes its rows to `<folder>/<table>/_version=<n>/`. Parquet files are immutable, so merges are
copy-on-write: the affected files are rewritten and marked as retired. A read is always a plain scan of the live files.

This is the only module to replace on a cluster that has a table format with `MERGE`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from whistlebook.functions.sql import literal
from whistlebook.operators.generic.bitmaps import join_bitmap, build_bitmap
from whistlebook.operators.generic.skew import (
    broadcast_and_measure,
    broadcast_if_small,
    lookup_join,
)
from whistlebook.sources.catalog import (
    register_parquet,
    register_partitions,
    register_view,
)
from whistlebook.sources.folder import Folder
from whistlebook.sources.lookups import get_bloom_filter_options
from whistlebook.sources.versions import VersionLog


class RewriteStats(NamedTuple):
    """Copy-on-write cost of a merge: the number and size of the rewritten files, and the rows copied from them."""

    n_files: int = 0
    n_bytes: int = 0
    n_rows: int = 0


class TableStore:
    """Manages the tables in one folder. Reads return snapshots that are unaffected by later commits.

    `lookup_columns` get Bloom filters, so a `build_pushdown_filter` predicate on them skips most of a table.
    `rows_per_file` limits the write amplification of a merge; `spark.sql.files.maxRecordsPerFile` overrides it if set.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lookup_columns: Sequence[str] = (),
        rows_per_file: int = 0,
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._lookup_columns = lookup_columns
        self._rows_per_file = rows_per_file
        self._versions = VersionLog(spark, self.folder)

    def __contains__(self, name: str) -> bool:
        return name in self._current()

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there are no commits."""
        return self._versions.current().get("number", 0)

    def position(self) -> int | None:
        """Return the input offset processed as of the latest commit, if one was recorded."""
        return self._versions.current().get("position")

    def read(self, name: str, written_after: int = 0) -> DataFrame:
        """Read a table's current rows, optionally only from files written after version `written_after`."""
        return self._table(name).read(written_after)

    def read_matching(
        self, name: str, condition: Column, written_after: int = 0
    ) -> DataFrame:
        """Like `read`, but filtered by `condition` and intended for expensive per-row processing.

        The scan is first pruned to the files with matching rows. Spark assigns files to tasks by size, so the work
        would otherwise be skewed towards a few tasks.
        """
        table = self._table(name)
        matching_df = table.scan(written_after).filter(condition)
        files = matching_df.agg(F.collect_set(F.expr(table.file_sql()))).first()[0]
        return matching_df.filter(table.is_among(files) if files else "false").select(
            *table.names()
        )

    @contextmanager
    def change(self, position: int | None = None) -> Iterator[Transaction]:
        """Open a multi-table transaction that commits atomically, and only if the block exits without an error."""
        version = self._versions.claim()
        counters = self._versions.current().get("counters", {})
        txn = Transaction(
            self.folder, version, self._current(), self._write_options(), counters
        )
        yield txn
        table_metadata = {
            name: table.description() for name, table in txn.tables.items()
        }
        position = self.position() if position is None else position
        self._versions.commit(
            version, tables=table_metadata, position=position, counters=txn.counters
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a single table and return the written data."""
        with self.change() as txn:
            return txn.replace(name, df)

    def compact(
        self, layouts: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None
    ) -> None:
        """Rewrite every table as a single version to compact the small files left by incremental writes.

        `layouts` optionally maps table names to functions that repartition or sort their rows before writing.
        """
        with self.change() as txn:
            for name, table in list(txn.tables.items()):
                layout_fn = (layouts or {}).get(name)
                txn.replace(
                    name,
                    layout_fn(table.read()) if layout_fn else table.read(),
                    table.partition_by,
                )

    def unused_paths(self) -> list[str]:
        """List the unreferenced paths left by earlier or interrupted runs. Deleting them is up to the caller."""
        current_version = self.version()
        data_paths = [
            path
            for table in self._current().values()
            for path in table.unused_paths(before=current_version)
        ]
        return data_paths + self._versions.outdated_markers()

    def register(
        self, name: str, catalog_name: str, hidden: Sequence[str] = ()
    ) -> None:
        """Register a table's current snapshot in the catalog, excluding the `hidden` columns.

        A table that spans multiple versions is registered as a view.
        """
        table = self._table(name)
        schema = StructType(
            [
                column
                for column in StructType.fromDDL(table.schema)
                if column.name not in hidden
            ]
        )
        if len(table.versions) == 1:
            register_parquet(
                self.spark,
                catalog_name,
                schema.toDDL(),
                table.path(*table.versions),
                flat=True,
            )
        else:
            query = self.register_files(name, f"{catalog_name}_files")
            register_view(
                self.spark,
                catalog_name,
                f"SELECT {', '.join(schema.names)} FROM ({query})",
            )

    def register_files(self, name: str, catalog_name: str) -> str:
        """Register all of a table's files as a partitioned catalog table and return the query for its live rows."""
        table = self._table(name)
        partition_cols = ["_version", *table.partition_by]
        register_partitions(
            self.spark,
            catalog_name,
            f"{table.schema}, _version int",
            table.folder,
            partition_cols,
        )
        return f"SELECT * EXCEPT (_version) FROM {catalog_name} WHERE {table.is_live()}"

    def _write_options(self) -> dict[str, str]:
        rows_per_file = (
            int(self.spark.conf.get("spark.sql.files.maxRecordsPerFile"))
            or self._rows_per_file
        )
        return get_bloom_filter_options(self._lookup_columns) | {
            "maxRecordsPerFile": str(rows_per_file)
        }

    def _table(self, name: str) -> _TableSnapshot:
        try:
            return self._current()[name]
        except KeyError:
            raise FileNotFoundError(
                f"No table {name} has been written to {self.folder}"
            ) from None

    def _current(self) -> dict[str, _TableSnapshot]:
        table_metadata = self._versions.current().get("tables", {})
        return {
            name: _TableSnapshot(self.spark, f"{self.folder}/{name}", **meta)
            for name, meta in table_metadata.items()
        }


@dataclass
class Transaction:
    """An uncommitted version. Each table is written at most once; different tables may be written in parallel.

    Every write creates its table if needed. `counters` are committed with the tables and persist until updated.
    """

    folder: str
    number: int
    tables: dict[str, _TableSnapshot]
    write_options: dict[str, str]
    counters: dict[str, int]

    def read(self, name: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted writes."""
        return self.tables[name].read()

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with `df`, partitioned by `partition_by`, and return the written data."""
        self.tables[name] = _TableSnapshot(
            df.sparkSession,
            f"{self.folder}/{name}",
            _get_schema_ddl(df),
            list(partition_by),
        )
        self.append(name, df)
        return self.read(name)

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append `df` to the table. `partition_by` applies only if this creates the table."""
        schema = _get_schema_ddl(df)
        folder = f"{self.folder}/{name}"
        table = self.tables.setdefault(
            name, _TableSnapshot(df.sparkSession, folder, schema, list(partition_by))
        )
        if table.schema != schema:
            raise ValueError(
                f"{table.folder} holds ({table.schema}) and cannot take ({schema})"
            )
        writer = df.write.options(**self.write_options)
        writer.parquet(
            table.path(self.number),
            partitionBy=table.partition_by or None,
            compression="zstd",
        )
        table.versions.append(self.number)

    def merge(
        self,
        name: str,
        df: DataFrame,
        withdrawn: DataFrame,
        among: Column | str = "true",
    ) -> RewriteStats:
        """Delete the existing rows that match `withdrawn` on all of its columns, and insert `df`.

        `among` is a predicate that prunes the scan, ideally on partition columns. Every row to delete must satisfy it.
        """
        table = self.tables.get(name)
        key_cols = withdrawn.columns
        touched_files = {}
        if table:
            matched_df = lookup_join(
                table.scan().filter(among).select(*key_cols, table.file()),
                withdrawn,
                key_cols,
                "semi",
            )
            # Collects at most one entry per file, which is less than Spark already holds to plan the scan.
            touched_files = dict(matched_df.agg(F.collect_set("_file")).first()[0])
        if not touched_files:
            self.append(name, df)
            return RewriteStats()
        existing_df = (
            table.scan().filter(table.is_among(touched_files)).select(*df.columns)
        )
        return self._rewrite(
            name,
            touched_files,
            lookup_join(existing_df, withdrawn, key_cols, "anti"),
            df,
        )

    def merge_many(
        self,
        name: str,
        df: DataFrame,
        withdrawn: DataFrame,
        among: Column | str = "true",
        order: Sequence[str] = (),
    ) -> RewriteStats:
        """Like `merge`, but for a `withdrawn` key set that is too large to pass through the driver.

        A sort-merge join on the keys finds the file and row index of each row to delete. Only a bitmap of those
        positions is broadcast, so the full rows are never shuffled. Output is sorted by `order` within partitions.
        """
        table = self.tables.get(name)
        key_cols = withdrawn.columns
        touched_files = {}
        if table:
            position_cols = [table.file(), F.col("_metadata.row_index").alias("_row")]
            matched_df = lookup_join(
                table.scan().filter(among).select(*key_cols, *position_cols),
                withdrawn.hint("merge"),
                key_cols,
                "semi",
            )
            deletion_bitmap, metrics = broadcast_and_measure(
                build_bitmap(matched_df, "_row", "_file"),
                "gone",
                files=F.collect_set("_group"),
            )
            touched_files = dict(metrics["files"] or ())
        if not touched_files:
            self.append(name, _sort_within_partitions(df, order))
            return RewriteStats()
        existing_df = (
            table.scan()
            .filter(table.is_among(touched_files))
            .select(*df.columns, *position_cols)
        )
        retained_df = join_bitmap(
            existing_df, deletion_bitmap, "anti", "_row", "_file"
        ).select(*df.columns)
        return self._rewrite(name, touched_files, retained_df, df, order)

    def upsert(self, name: str, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert `df`, replacing the existing rows that match on `key_cols`. `df` is computed only once."""
        df = broadcast_if_small(df, "upsert") if name in self.tables else df
        self.merge(name, df, df.select(*key_cols))

    def _rewrite(
        self,
        name: str,
        touched_files: Mapping[str, int],
        retained_df: DataFrame,
        new_df: DataFrame,
        order: Sequence[str] = (),
    ) -> RewriteStats:
        copy_metrics = Observation()
        self.tables[name].retire(touched_files)
        # A union runs in the session of its left side, and observed metrics only reach the session that registered
        # them. Keep `retained_df` on the left, since `new_df` may belong to another session, such as a stream's.
        self.append(
            name,
            _sort_within_partitions(
                retained_df.observe(copy_metrics, F.count("*").alias("n")).union(
                    new_df
                ),
                order,
            ),
        )
        return RewriteStats(
            len(touched_files),
            sum(touched_files.values()),
            copy_metrics.get.get("n", 0),
        )


@dataclass
class _TableSnapshot:
    """A point-in-time view of a table: the files in its `versions` folders, excluding the `retired` ones.

    Files are identified by their path relative to the version folder.
    """

    spark: SparkSession
    folder: str
    schema: str
    partition_by: list[str] = field(default_factory=list)
    versions: list[int] = field(default_factory=list)
    retired: list[str] = field(default_factory=list)
    _listings: dict[tuple[int, ...], DataFrame] = field(default_factory=dict)

    def description(self) -> dict:
        return {
            name: getattr(self, name)
            for name in ("schema", "partition_by", "versions", "retired")
        }

    def path(self, version: int) -> str:
        return f"{self.folder}/_version={version}"

    def file_sql(self) -> str:
        return (
            f"substring_index(_metadata.file_path, '/', -{len(self.partition_by) + 1})"
        )

    def file(self) -> Column:
        return F.expr(
            f"struct({self.file_sql()} AS name, _metadata.file_size AS size) AS _file"
        )

    def is_among(self, files: Iterable[str]) -> str:
        """Return a SQL predicate selecting `files`, which Spark uses to prune files before reading any."""
        return f"{self.file_sql()} IN ({', '.join(map(literal, files))})"

    def is_live(self) -> str:
        retired_filter = (
            f" AND NOT {self.is_among(self.retired)}" if self.retired else ""
        )
        return f"_version IN ({', '.join(map(str, self.versions))}){retired_filter}"

    def scan(self, written_after: int = 0) -> DataFrame:
        """Return the live rows with their `_version` and `_metadata` columns. File listings are cached across scans."""
        versions = tuple(
            [version for version in self.versions if version > written_after]
            or self.versions[-1:]
        )
        if versions not in self._listings:
            reader = self.spark.read.schema(f"{self.schema}, _version int").option(
                "basePath", self.folder
            )
            self._listings[versions] = reader.parquet(*map(self.path, versions))
        return self._listings[versions].filter(
            f"{self.is_live()} AND _version > {written_after}"
        )

    def read(self, written_after: int = 0) -> DataFrame:
        return self.scan(written_after).select(*self.names())

    def names(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def retire(self, files: Iterable[str]) -> None:
        retired = {*self.retired, *files}
        files_by_version = defaultdict(set)
        for path in self.scan().inputFiles():
            version, _, name = path.rpartition("/_version=")[2].partition("/")
            files_by_version[int(version)].add(name)
        self.versions = [
            version for version in self.versions if files_by_version[version] - retired
        ]
        self.retired = sorted(
            name
            for version in self.versions
            for name in files_by_version[version] & retired
        )

    def unused_paths(self, before: int) -> list[str]:
        all_versions = sorted(
            int(entry.removeprefix("_version="))
            for entry in Folder(self.spark, self.folder).names()
        )
        return [
            self.path(version)
            for version in all_versions
            if version < before and version not in self.versions
        ]


def _sort_within_partitions(df: DataFrame, order: Sequence[str]) -> DataFrame:
    return df.sortWithinPartitions(*order) if order else df


def _get_schema_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()
