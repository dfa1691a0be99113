"""Scratch space on the cluster's shared storage, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from whistlebook.sources.folder import TemporaryFolder

# Per-application scratch directories, keyed by application ID and scratch root.
_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path below `spark.checkpoint.dir`. It lasts as long as the application, or the `scratch_scope`."""
    folder = _scope_folder.get() or _get_application_folder(spark)
    return f"{folder.uri}/{purpose}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit so that it does not accumulate in long-running jobs."""
    folder = TemporaryFolder(spark, _get_application_folder(spark).uri)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame, purpose: str, reader: SparkSession | None = None
) -> DataFrame:
    """Eagerly write `rows` to scratch space and read them back, using the `reader` session if given.

    Use this when several steps reuse an expensive result. Unlike a cache, the table survives executor loss,
    supports column pruning for each consumer, and gives Spark an accurate size for choosing a join strategy.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, purpose: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result along with the values of `aggregates`, computed in the same pass.

    Any metric may be None if the input is empty.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    materialized_df = materialize(observed_df, purpose)
    return materialized_df, dict.fromkeys(aggregates) | observation.get


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    scratch_root = _get_scratch_root(spark)
    if (app_id, scratch_root) not in _application_folders:
        _application_folders[app_id, scratch_root] = TemporaryFolder(
            spark, scratch_root
        )
    return _application_folders[app_id, scratch_root]


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return tempfile.gettempdir()
