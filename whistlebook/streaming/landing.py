"""Streaming ingestion of responses into the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from whistlebook.codes import DEFAULT_SOURCE
from whistlebook.plans.raw_table import RawTable
from whistlebook.streaming.base import StreamJob


class RawLandingJob(StreamJob):
    """Upserts a stream of responses into the raw table in `folder`.

    The upsert ignores records that are not newer than the existing row, so out-of-order arrivals and replayed
    batches do not affect the result.
    """

    reads = ("match_responses",)

    def __init__(
        self, spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE
    ) -> None:
        super().__init__(spark, folder)
        self.raw = RawTable(spark, self.folder)
        self.source = source

    def prepare(self, responses: DataFrame) -> DataFrame:
        return responses

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.raw.upsert(batch_df, self.source)

    def result(self) -> DataFrame:
        return self.raw.read()
