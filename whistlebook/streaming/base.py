"""Base classes and helpers for the streaming jobs: startup, checkpoint recovery and deduplication.

None of the jobs uses a watermark. Responses can arrive days late and must still be processed, so state never expires.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from whistlebook.operators.generic.skew import lookup_join
from whistlebook.sources.constants import create_empty_df
from whistlebook.sources.lookups import build_pushdown_filter
from whistlebook.sources.scratch import materialize, scratch_scope
from whistlebook.sources.tables import Transaction, TableStore

COHORT = "cohort"


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    A streaming `dropDuplicates` would shuffle every duplicate, sending all those of a continuously polled page to
    one task. Partial aggregation collapses the duplicates within each input task first. The state holds the
    timestamps of the first and last batch that contained a row, which are equal only in the first batch.
    """
    return _track_first_seen(stream).filter("is_new").select(*stream.columns)


def _track_first_seen(stream: DataFrame) -> DataFrame:
    """Return each batch's distinct rows with their first-seen timestamp (`first_batch`) and an `is_new` flag."""
    first_seen = F.min("batch_time")
    last_seen = F.max("batch_time")
    timestamped_df = stream.withColumn("batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*stream.columns).agg(
        first_seen.alias("first_batch"), (first_seen == last_seen).alias("is_new")
    )


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in `folder`, and resumes from there on restart.

    `reads` lists the input tables in the order their streams are passed. Any streaming source can supply them.
    """

    reads: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. "1 minute"), or with `availableNow` if none is given."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .foreachBatch(self.process)
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, then stop and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the stream whose micro-batches are passed to `process`."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changes. The last batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""


class TableStreamJob(StreamJob):
    """A streaming job that updates its tables atomically and exactly once per micro-batch.

    `schemas` declares the tables; the first is the result. Batches look up existing rows by `lookup_columns`.
    """

    schemas: ClassVar[dict[str, str]]
    lookup_columns: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.tables = TableStore(spark, self.folder, self.lookup_columns)

    @abstractmethod
    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        """Write one micro-batch's changes within `txn`."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            # Every batch, even one already committed, must be computed exactly once for the stream's state to advance.
            # Reading it back in the job's own session re-enables adaptive query execution, which streaming disables.
            materialized_df = materialize(batch_df, "batch", reader=self.spark)
            if self.tables.position() != batch_id and not materialized_df.isEmpty():
                with self.tables.change(position=batch_id) as txn:
                    self.apply(materialized_df, txn)

    def stored(self, name: str) -> DataFrame:
        """Read a table as of the last committed batch, or return an empty DataFrame if it does not exist yet."""
        return (
            self.tables.read(name)
            if name in self.tables
            else create_empty_df(self.spark, self.schemas[name])
        )

    def result(self) -> DataFrame:
        return self.stored(next(iter(self.schemas)))


class KeyedStreamJob(TableStreamJob):
    """A streaming job that reconciles each new row with the stored history of its `key`.

    A hot key's history is too large for the state store, so it is kept in tables. The state only holds a pointer:
    the key's `COHORT`, which identifies the batch that first saw it. Rows are stored with their cohort, and each batch
    pushes a cohort filter down to the scan. A batch spans few cohorts regardless of its number of keys, because
    matches on the same day are polled together.
    """

    key: ClassVar[str]

    @abstractmethod
    def observe(self, *streams: DataFrame) -> DataFrame:
        """Project the input streams to the narrow rows the job needs. Duplicates are removed downstream."""

    @abstractmethod
    def revise(
        self, new_df: DataFrame, history_filter: Column, txn: Transaction
    ) -> None:
        """Update the tables from `new_df`, whose last column is `COHORT`.

        All existing rows for the keys in `new_df` satisfy `history_filter`.
        """

    def prepare(self, *streams: DataFrame) -> DataFrame:
        # Emit a null sentinel with each row to track when the key itself was first seen.
        return _track_first_seen(
            self.observe(*streams).selectExpr(
                self.key, "explode(array(struct(*), NULL)) AS row"
            )
        )

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        cohort = F.unix_millis("first_batch").cast("string").alias(COHORT)
        cohorts = batch_df.filter("row IS NULL").select(self.key, cohort)
        new_df = lookup_join(
            batch_df.filter("row IS NOT NULL AND is_new").select("row.*"),
            cohorts,
            [self.key],
        )
        new_df = materialize(new_df.sortWithinPartitions(COHORT), "rows")
        self.revise(new_df, build_pushdown_filter(new_df, COHORT), txn)

    def result(self) -> DataFrame:
        return super().result().drop(COHORT)
