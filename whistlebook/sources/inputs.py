"""Batch and streaming readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from whistlebook.sources.catalog import register_parquet
from whistlebook.sources.schemas import INPUT_SCHEMAS

# By default, the file stream source ignores files last modified more than a week before the newest file.
_UNLIMITED_FILE_AGE = "36500d"


class InputTables:
    """A directory containing each table in `INPUT_SCHEMAS` as `<table>.parquet`, either a file or a directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, table: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(self._path(table))

    def stream(self, table: str, files_per_batch: int = 1000) -> DataFrame:
        """Read the table as a file stream, including files that arrive later."""
        options = {
            "maxFilesPerTrigger": files_per_batch,
            "maxFileAge": _UNLIMITED_FILE_AGE,
        }
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table]).options(**options)
        # The file stream source rejects a plain path to a single file, but a glob can match a file or a directory.
        return reader.parquet(self._path("{" + table + "}"))

    def register(self, table: str, name: str) -> None:
        """Register the table in the catalog as external table `name`, without moving its data."""
        register_parquet(self.spark, name, INPUT_SCHEMAS[table], self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
