"""Storage for data quality findings that need manual review, such as bad pages, missing responses or flagged matches."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from whistlebook.sources.tables import TableStore

logger = logging.getLogger(__name__)


class FindingsStore:
    """A directory with one table per finding type. Findings are persisted and logged, but no data is repaired."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.tables = TableStore(spark, folder)

    def record(
        self, name: str, df: DataFrame, needs_attention: Column | None = None
    ) -> DataFrame:
        """Overwrite the findings table `name` and return the written table.

        Logs a warning with the number of rows matching `needs_attention` (default: all rows), if there are any.
        """
        observation = Observation()
        count_expr = (
            F.count("*") if needs_attention is None else F.count_if(needs_attention)
        )
        written_df = self.tables.replace(
            name, df.observe(observation, count_expr.alias("flagged"))
        )
        if flagged_count := observation.get.get("flagged"):
            logger.warning(
                "%d rows of %s/%s need attention",
                flagged_count,
                self.tables.folder,
                name,
            )
        return written_df

    def read(self, name: str) -> DataFrame:
        """Read the findings table `name` from the latest run of that check."""
        return self.tables.read(name)
