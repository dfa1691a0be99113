"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import golden
from tests.builders import write_inputs
from whistlebook.operators.warehouse.staging import scan_raw
from whistlebook.session import build_session
from whistlebook.sources.findings import FindingsStore
from whistlebook.sources.inputs import InputTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, so these three settings reduce job startup overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.files.minPartitionNum": "2",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def golden_dir(spark, tmp_path_factory):
    """Return an input directory whose raw table contains the golden dataset."""
    return write_inputs(tmp_path_factory.mktemp("golden"), raw_partido=golden.RAW_ROWS)


@pytest.fixture
def make_inputs(spark, tmp_path_factory):
    """Return a factory that writes the given rows as input tables in a new directory."""
    return lambda **tables: InputTables(
        spark, write_inputs(tmp_path_factory.mktemp("inputs"), **tables)
    )


@pytest.fixture
def make_payloads(make_inputs):
    """Return a factory that writes raw rows and scans them with `scan_raw`."""
    return lambda *rows: scan_raw(make_inputs(raw_partido=rows).read("raw_partido"))


@pytest.fixture
def findings(spark, tmp_path):
    return FindingsStore(spark, tmp_path / "findings")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config for one test. The original values are restored on teardown."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
