"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from cohortkit.session import build_session, session_settings
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a time zone with daylight saving time, to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Copenhagen",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.maxMetadataStringLength": "1000",
        # On tables this small, building plan descriptions and compiling generated code dominate the runtime.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.cache.maxEntries": "3000",
    }
    session = build_session("cohortkit tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def tiny_dir():
    """Directory of sample tables with about 200 patients."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of sample tables with about 2,000 patients."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of edge-case tables with nulls, NaN, infinities, malformed strings, ties, duplicates and hot keys."""
    return awkward_tables.write_all(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory with an empty version of every table."""
    return awkward_tables.write_empty(tmp_path_factory.mktemp("empty"))
